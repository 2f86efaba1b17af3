"""Apply the retention policy by deleting dormant accounts from the fact tables and marts."""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyhouse.jobs.fact_tables import FactTables
from tallyhouse.operators.joins import broadcast_if_small
from tallyhouse.periods import Days
from tallyhouse.plans.facts import Facts
from tallyhouse.plans.marts import repository_stats
from tallyhouse.runtime.parallel import map_parallel, run_parallel
from tallyhouse.runtime.scratch import ScratchSpace
from tallyhouse.warehouse import Warehouse, layout
from tallyhouse.warehouse.tables import DailyTable

log = logging.getLogger(__name__)


def find_dormant_accounts(facts: Facts, cutoff: date) -> DataFrame:
    """Return the actors whose last activity was before ``cutoff``."""
    last_activity = (
        facts.activity().groupBy("actor").agg(F.max("event_date").alias("last_day"))
    )
    return last_activity.filter(col("last_day") < cutoff).select("actor")


def erase_dormant(warehouse: Warehouse, cutoff: date) -> DataFrame:
    """Delete dormant accounts' facts and user mart rows, and return the repository mart.

    Affected repository mart rows are recomputed from the remaining facts, and only changed
    partitions are rewritten. Facts are deleted last because they identify the remaining work, so
    an interrupted run needs no checkpoint and no deleted account names have to be retained.
    """
    spark = warehouse.spark
    tables, user_mart, repo_mart = run_parallel(
        spark,
        lambda: FactTables(warehouse),
        lambda: warehouse.open(layout.USER_ACTIVITY),
        lambda: warehouse.open(layout.REPOSITORY_STATS),
    )
    with ScratchSpace(spark, "retention") as scratch:
        dormant = broadcast_if_small(
            scratch.keep(find_dormant_accounts(tables.read(), cutoff))
        )

        def rebuild_repo_stats() -> None:
            dormant_activity = (
                tables.read(Days(last=cutoff)).matching(dormant).activity()
            )
            affected_keys = scratch.keep(
                dormant_activity.select(*repo_mart.spec.key).distinct()
            )
            days = Days.found_in(affected_keys)
            rebuilt = repository_stats(
                tables.read(days).without(dormant).matching(affected_keys)
            )
            unchanged = repo_mart.read(days).join(
                affected_keys, affected_keys.columns, "left_anti"
            )
            repo_mart.rewrite_days(unchanged.unionByName(rebuilt), days)

        def delete_dormant_rows(table: DailyTable) -> None:
            days = Days.found_in(table.read().join(dormant, "actor", "left_semi"))
            table.rewrite_days(
                table.read(days).join(dormant, "actor", "left_anti"), days
            )

        run_parallel(spark, rebuild_repo_stats, lambda: delete_dormant_rows(user_mart))
        map_parallel(spark, delete_dormant_rows, tables.tables.values())
    for table in (*tables.tables.values(), user_mart):
        for copy in table.leftover_copies():
            log.warning(
                "a killed job left %s, which may hold erased rows; remove it", copy.path
            )
    return repo_mart.read()
