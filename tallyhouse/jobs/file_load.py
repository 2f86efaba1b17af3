"""Load a folder of JSON Lines dumps into the fact tables."""

from pyspark.sql.functions import col, isnotnull

from tallyhouse.jobs.fact_tables import FactTables
from tallyhouse.plans.facts import Facts
from tallyhouse.plans.lines import OK, parse_line_events
from tallyhouse.runtime.parallel import run_parallel
from tallyhouse.runtime.scratch import ScratchSpace
from tallyhouse.sources.dumps import read_dumps
from tallyhouse.warehouse import Warehouse, layout


def load_dumps(folder: str, warehouse: Warehouse) -> Facts:
    """Upsert valid lines, quarantine invalid ones, and return the updated fact tables.

    Lines have no arrival order, so deduplication keeps the row with the greatest values per key.
    """
    spark = warehouse.spark
    tables = FactTables(warehouse)
    quarantine = warehouse.open(layout.REJECTED_LINES)
    with ScratchSpace(spark, "file-load") as scratch:
        events = scratch.keep(parse_line_events(read_dumps(spark, folder)))
        rejected_lines = events.filter(isnotnull("line")).withColumnRenamed(
            "verdict", "reason"
        )
        run_parallel(
            spark,
            lambda: quarantine.add(rejected_lines),
            lambda: tables.upsert(events.filter(col("verdict") == OK)),
        )
    return tables.read()
