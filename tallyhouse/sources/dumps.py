"""Read and write directories of JSON Lines dumps as (``file_name``, ``line``) rows.

A dump is either a single text file or, if too large for one writer, a ``dump=_<name>`` partition
directory. Names too long for a directory are hashed, with the mapping stored in ``_long_names``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    concat,
    length,
    lit,
    replace,
    sha2,
    substr,
    url_decode,
    url_encode,
    when,
)

from tallyhouse.runtime.folders import Folder
from tallyhouse.schemas import STRING, build_struct
from tallyhouse.sources.source import UNLIMITED_FILE_AGE_OPTIONS

TEXT_LINE_SCHEMA = build_struct(line=STRING)

# Prevents Spark from inferring a partition value as a number, date or null.
FILE_NAME_PREFIX = "_"
MAX_NAME_LENGTH = 80
LONG_NAME_SCHEMA = build_struct(dump=STRING, long_name=STRING)


def write_dumps(lines: DataFrame, path: str) -> None:
    """Write the lines unchanged to a new directory, with one partition per ``file_name``."""
    encoded_name = concat(lit(FILE_NAME_PREFIX), url_encode("file_name"))
    is_too_long = length(encoded_name) > MAX_NAME_LENGTH
    partition_value = when(
        is_too_long, concat(lit("x"), sha2("file_name", 256))
    ).otherwise(encoded_name)
    output_df = lines.select("line", partition_value.alias("dump")).hint(
        "rebalance", "dump"
    )
    output_df.write.partitionBy("dump").text(path, lineSep="\n")
    long_names = (
        lines.filter(is_too_long)
        .select(partition_value, "file_name")
        .toDF(*LONG_NAME_SCHEMA.names)
    )
    if not long_names.isEmpty():
        long_names.distinct().write.parquet(_long_names(lines.sparkSession, path).path)


def read_dumps(spark: SparkSession, path: str) -> DataFrame:
    return _read_lines(spark.read, path)


def stream_dumps(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    rate_limit = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return _read_lines(
        spark.readStream.options(**UNLIMITED_FILE_AGE_OPTIONS, **rate_limit), path
    )


def _long_names(spark: SparkSession, path: str) -> Folder:
    return Folder(spark, path) / "_long_names" / "all"


def _read_lines(reader, path: str) -> DataFrame:
    # Split on line feeds only, since a carriage return is valid JSON whitespace.
    lines = reader.schema(TEXT_LINE_SCHEMA).text(path, lineSep="\n")
    if "dump" in lines.columns:
        file_name = url_decode(substr("dump", lit(len(FILE_NAME_PREFIX) + 1)))
        if (lookup_dir := _long_names(lines.sparkSession, path)).exists():
            long_names = lines.sparkSession.read.schema(LONG_NAME_SCHEMA).parquet(
                lookup_dir.path
            )
            lines = lines.join(long_names, "dump", "left")
            file_name = coalesce("long_name", file_name)
    else:
        # Spark reports URI-encoded file names. Escape "+" so it is not decoded as a space.
        file_name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
    return lines.select(file_name.alias("file_name"), "line")
