"""Test dormant account erasure and small-file compaction."""

from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from tallyhouse import schemas
from tallyhouse.jobs.fact_tables import FactTables, compact_finished_days, read_facts
from tallyhouse.jobs.retention import erase_dormant
from tallyhouse.plans.facts import PUSH
from tallyhouse.warehouse import layout
from tallyhouse.warehouse.tables import DailyTable
from tests.building import SimulatedCrash, at, list_data_files, day, stopped_at
from tests.comparing import assert_rows, collect_row_counts


@pytest.mark.parametrize("stop_after_write", [1, 3])
def test_interrupted_erasure_completes_on_retry_and_purges_account_data(
    build, warehouse, tmp_path, stop_after_write
):
    activity = [
        (1, "gone", "shared"),
        (1, "ann", "shared"),
        (2, "gone", "own"),
        (9, "ann", "shared"),
    ]
    pushes = [
        (at("00:00", number), actor, repo, "", 2) for number, actor, repo in activity
    ]
    facts = build.facts(pushes, [(at("23:59:59", 8), "gone", "own", 1, "opened")])
    users = [
        (day(n), actor, 7, 7, 7, None)
        for n, actor in [(1, "gone"), (1, "ann"), (20, "gone")]
    ]
    stale_rows = [
        (day(n), repo, 7, *[None] * 9)
        for n, repo in [(1, "other"), (2, "own"), (8, "own")]
    ]
    warehouse.initial_rows = facts.table_rows() | {
        layout.USER_ACTIVITY: build.frame(users, schemas.USER_DAY),
        layout.REPOSITORY_STATS: build.frame(stale_rows, schemas.REPOSITORY_DAY),
    }
    for spec in warehouse.initial_rows:
        warehouse.open(spec)
    with stopped_at(DailyTable, "overwrite", stop_after_write, SimulatedCrash):
        erase_dormant(warehouse, day(9))

    rebuilt_row = (day(1), "shared", 1, 2, at("00:00"), 1, *[None] * 6)
    assert_rows(erase_dormant(warehouse, day(9)), [stale_rows[0], rebuilt_row])
    assert_rows(warehouse.read(layout.USER_ACTIVITY), [users[1]])
    assert_rows(read_facts(warehouse).tagged().select("actor"), [("ann",)] * 2)
    files = list_data_files(tmp_path / "warehouse")
    assert not any("gone" in str(pq.read_table(file).to_pydict()) for file in files)
    erase_dormant(warehouse, day(9))
    assert list_data_files(tmp_path / "warehouse") == files


@pytest.fixture
def hourly_table(spark, warehouse) -> DailyTable:
    table = FactTables(warehouse).tables[PUSH]
    for hour in range(6):
        time_expr = (
            f"make_timestamp_ntz(2015, 1, int(id % 2) + 1, {hour}, 0, 0) AS created_at"
        )
        value_exprs = (
            "sha(string(id)) AS actor",
            "'o/a' AS repo",
            "'' AS ref",
            "1 AS commit_count",
        )
        table.append(
            PUSH.table_rows(
                spark.range(hour, 6000, 6 + 1).selectExpr(time_expr, *value_exprs)
            )
        )
    return table


@pytest.mark.parametrize("file_bytes, files", [(2**27, 1), (50_000, 3)])
def test_compacts_finished_days_idempotently(
    warehouse, hourly_table, tmp_path, file_bytes, files
):
    row_counts = collect_row_counts(hourly_table.read())
    files_before = list_data_files(tmp_path / "warehouse")
    report = compact_finished_days(warehouse, day(2), file_bytes).drop(
        "event_type", "fact_rows"
    )
    assert_rows(report, [(day(1), 6, 6, files), (day(2), 6, 6, 6)])
    assert collect_row_counts(hourly_table.read()) == row_counts

    files_after = list_data_files(tmp_path / "warehouse")
    assert {file.parent.name for file in files_before ^ files_after} == {
        f"event_date={day(1)}"
    }
    compact_finished_days(warehouse, day(2), file_bytes)
    assert list_data_files(tmp_path / "warehouse") == files_after


def test_compaction_rolls_back_if_rows_change(warehouse, hourly_table):
    row_counts = collect_row_counts(hourly_table.read())
    original_write = DailyTable._insert_overwrite

    def corrupt_first_write(table, df):
        patcher.stop()
        original_write(table, df.withColumn("ref", lit("changed")))

    patcher = patch.object(DailyTable, "_insert_overwrite", corrupt_first_write)
    patcher.start()
    with pytest.raises(RuntimeError, match="would have changed"):
        compact_finished_days(warehouse, day(2))
    assert collect_row_counts(warehouse.read(layout.PUSH_EVENTS)) == row_counts
