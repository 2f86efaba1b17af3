"""Detection of near-duplicate names that the warehouse treats as distinct keys."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collate, count, min_by, struct, trim

from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.facts import Facts


def find_name_variants(facts: Facts) -> DataFrame:
    """Return actor and repository names that differ only in case, padding or Unicode form.

    Each variant includes its fact row count and ``usual_name``, the most frequent spelling.
    """
    variants = (
        facts.activity()
        .unpivot([], ["actor", "repo"], "kind", "name")
        .groupBy("kind", "name")
        .agg(count("*").alias("fact_rows"))
        .withColumn("reading", collate(trim("name"), "UNICODE_CI"))
    )
    canonical_name = min_by("name", struct(-col("fact_rows"), "name")).alias(
        "usual_name"
    )
    groups = variants.groupBy("kind", "reading").agg(
        canonical_name, count("*").alias("spellings")
    )
    duplicate_groups = groups.filter(col("spellings") > 1)
    return lookup_join(variants, duplicate_groups, ["kind", "reading"]).drop("reading")
