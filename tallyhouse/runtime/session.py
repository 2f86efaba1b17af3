"""SparkSession setup for the CLI and tests. The library itself works with any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

COMMON_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Optimize skewed joins even when that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording a Python call site for every column makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs repeat many short plans, so share the codegen cache across jobs and their streams.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}

SINGLE_MACHINE_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.defaultJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages",
    # Listing 1,000 date partitions on local disk is faster than launching a parallel listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
    # Opening a file per date partition dominates write time, so use all cores even for small tables.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
}


def is_single_machine(spark: SparkSession) -> bool:
    return spark.sparkContext.master.split("[")[0] == "local"


def create_cluster_session(app_name: str) -> SparkSession:
    """Create a session that takes master, memory and shuffle partitions from ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name).config(map=COMMON_SETTINGS).getOrCreate()
    )


def create_local_session(
    app_name: str,
    cores: int,
    memory: str = "8g",
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Create a local-mode session with ``cores`` worker threads."""
    resource_settings = {
        "spark.sql.shuffle.partitions": str(cores),
        "spark.driver.memory": memory,
    }
    conf = {
        **COMMON_SETTINGS,
        **SINGLE_MACHINE_SETTINGS,
        **resource_settings,
        **(settings or {}),
    }
    builder = SparkSession.builder.appName(app_name).master(f"local[{cores}]")
    return builder.config(map=conf).getOrCreate()
