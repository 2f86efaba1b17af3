"""Ingest dump files into the raw layer as they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, when

from tallyhouse.functions.json_values import is_blank
from tallyhouse.functions.values import first_matching_label, coalesce_zero
from tallyhouse.plans.facts import PULL_REQUEST, PUSH
from tallyhouse.plans.lines import with_fields
from tallyhouse.runtime.parallel import run_parallel
from tallyhouse.streaming.runner import Progress
from tallyhouse.warehouse import Warehouse, layout

DOCUMENT_CATEGORIES = ["pushes", "pull_requests", "other_events"]
CATEGORIES = ["blank_lines", "bad_lines", *DOCUMENT_CATEGORIES]


def land_dumps(lines: DataFrame, warehouse: Warehouse, progress: Progress) -> DataFrame:
    """Store streamed JSON objects, quarantine invalid lines and return line counts per file."""
    documents = warehouse.open(layout.RAW_DOCUMENTS)
    quarantine = warehouse.open(layout.REJECTED_LINES)
    file_stats = warehouse.open(layout.LANDED_FILES)
    category = col("category")

    def process_batch(batch_name: str, batch_df: DataFrame) -> None:
        valid_df = batch_df.filter(category.isin(DOCUMENT_CATEGORIES))
        rejected_df = batch_df.filter(category == "bad_lines").withColumn(
            "reason", lit("not_an_object")
        )
        counts_df = batch_df.groupBy("file_name", "category").agg(
            count("*").alias("line_count")
        )
        run_parallel(
            warehouse.spark,
            lambda: documents.write_batch(
                batch_name, valid_df.withColumnRenamed("line", "document")
            ),
            lambda: quarantine.write_batch(batch_name, rejected_df),
            lambda: file_stats.write_batch(batch_name, counts_df),
        )

    progress.run_kept(_categorise(lines), process_batch)
    line_count = col("line_count")
    category_totals = (
        coalesce_zero(F.sum(when(category == c, line_count))).alias(c)
        for c in CATEGORIES
    )
    return (
        file_stats.read()
        .groupBy("file_name")
        .agg(F.sum(line_count).alias("line_count"), *category_totals)
    )


def _categorise(lines: DataFrame) -> DataFrame:
    category = first_matching_label(
        blank_lines=is_blank("line"),
        bad_lines=isnull("fields"),
        pushes=col("event_type") == PUSH.event_type,
        pull_requests=col("event_type") == PULL_REQUEST.event_type,
    ).otherwise("other_events")
    return with_fields(lines).select(
        "file_name", "line", "event_type", category.alias("category")
    )
