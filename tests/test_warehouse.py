"""Test write semantics, failure handling and crash recovery for warehouse tables."""

from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from tallyhouse.periods import Days
from tallyhouse.schemas import DATE, INT, STRING, build_struct
from tallyhouse.warehouse import Warehouse
from tallyhouse.warehouse.tables import BatchTable, DailyTable, Table, TableSpec
from tests.building import SimulatedCrash, list_data_files, day, stopped_at
from tests.comparing import assert_rows

SCHEMA = build_struct(event_date=DATE, name=STRING, value=INT)
DAILY_SPEC = TableSpec(DailyTable, "test", "daily", SCHEMA, key=("event_date", "name"))
NAME_KEYED_SPEC = TableSpec(DailyTable, "test", "by_name", SCHEMA, key=("name",))
UNPARTITIONED_SPEC = TableSpec(Table, "test", "plain", SCHEMA)
BATCH_SPEC = TableSpec(
    BatchTable, "test", "batches", build_struct(SCHEMA, batch=STRING)
)

STORED_ROWS = [(day(1), "a", 1), (day(1), "b", 2), (day(2), "a", 3), (day(3), "a", 4)]


@pytest.fixture
def rows(build):
    return lambda *records: build.frame(records, SCHEMA)


@pytest.fixture
def table(warehouse, rows) -> DailyTable:
    daily_table = warehouse.open(DAILY_SPEC)
    daily_table.overwrite(rows(*STORED_ROWS))
    return daily_table


def with_failing_column(df):
    return df.withColumn("value", raise_error("computation failed").cast("int"))


def test_upsert_rewrites_only_affected_partitions(table, rows, tmp_path):
    existing_files = list_data_files(tmp_path / "warehouse")
    affected_days = table.upsert(rows((day(1), "a", None), (day(4), "c", 5)))
    assert_rows(table.read(), [(day(1), "a", None), *STORED_ROWS[1:], (day(4), "c", 5)])
    assert affected_days.only == {day(1), day(4)}
    changed_files = existing_files ^ list_data_files(tmp_path / "warehouse")
    assert {file.parent.name for file in changed_files} == {
        f"event_date={day(n)}" for n in (1, 4)
    }


def test_upsert_appends_keys_above_existing_range_idempotently(
    warehouse, rows, tmp_path
):
    table = warehouse.open(NAME_KEYED_SPEC)
    table.upsert(rows(*STORED_ROWS[:2]))
    existing_files = list_data_files(tmp_path / "warehouse")
    batch = [(day(1), "c", 5), (day(2), "d", 6)]
    table.upsert(rows(*batch))
    assert existing_files < list_data_files(tmp_path / "warehouse")
    table.upsert(rows(*batch))
    assert_rows(table.read(), STORED_ROWS[:2] + batch)


def test_upsert_of_late_new_key_and_unchanged_rows_preserves_existing_files(
    table, rows, tmp_path
):
    existing_files = list_data_files(tmp_path / "warehouse")
    late_row = (day(1), "ab", 5)
    table.upsert(rows(late_row, *STORED_ROWS))
    assert_rows(table.read(), [*STORED_ROWS, late_row])
    assert len(list_data_files(tmp_path / "warehouse") - existing_files) == 1
    assert existing_files < list_data_files(tmp_path / "warehouse")


def test_hourly_upserts_with_late_rows_avoid_write_amplification(
    warehouse, rows, tmp_path
):
    table = warehouse.open(DAILY_SPEC)
    expected = []
    file_row_counts = {}
    for hour in range(24):
        batch = [(day(3), f"{n}-{hour}", n) for n in range(20)] + [
            (day(hour % 2), str(hour), 0)
        ]
        table.upsert(rows(*batch, *expected[:2]))
        expected += batch
        file_row_counts |= {
            f: pq.read_metadata(f).num_rows
            for f in list_data_files(tmp_path / "warehouse")
        }
    assert_rows(table.read(), expected)
    assert sum(file_row_counts.values()) == len(expected)


def test_orphaned_task_output_is_never_committed(warehouse, rows, tmp_path):
    table = warehouse.open(NAME_KEYED_SPEC)
    batch_table = warehouse.open(BATCH_SPEC)
    table.upsert(rows(STORED_ROWS[0]))
    batch_table.write_batch("x", rows(STORED_ROWS[0]))
    for file in list_data_files(tmp_path / "warehouse"):
        orphaned_dir = (
            file.parents[1] / "_temporary" / "0" / "task_0_0_m_0" / file.parent.name
        )
        orphaned_dir.mkdir(parents=True)
        (orphaned_dir / "abandoned.parquet").write_bytes(file.read_bytes())
    table.upsert(rows(STORED_ROWS[1]))
    batch_table.write_batch("x", rows(STORED_ROWS[1]))
    assert_rows(table.read(), STORED_ROWS[:2])
    assert_rows(batch_table.read_batch("x"), [STORED_ROWS[1]])


def test_warehouse_name_cannot_be_reused_with_different_root(spark, tmp_path):
    Warehouse(spark, str(tmp_path / "one 1%"), "taken").open(UNPARTITIONED_SPEC)
    with pytest.raises(ValueError, match="belongs to another folder"):
        Warehouse(spark, str(tmp_path / "other"), "taken").open(UNPARTITIONED_SPEC)


@pytest.mark.parametrize("bad_row", [(day(1), None, 1), (None, "a", 1)])
def test_upsert_with_null_key_fails_and_leaves_table_unchanged(table, rows, bad_row):
    with pytest.raises(PySparkException, match="must not be null"):
        table.upsert(rows((day(1), "a", 9), bad_row))
    assert_rows(table.read(), STORED_ROWS)


@pytest.mark.parametrize("error", [RuntimeError, SimulatedCrash])
def test_interrupted_commit_causes_no_data_loss(warehouse, table, rows, error):
    def clear_partition_and_fail(_df):
        patcher.stop()
        table.replace_days(rows(), Days.single(day(1)))
        raise error

    patcher = patch.object(table, "overwrite", clear_partition_and_fail)
    patcher.start()
    with pytest.raises(error):
        table.upsert(rows((day(1), "a", 9)))
    if error is SimulatedCrash:
        with pytest.raises(RuntimeError, match="needs a rerun"):
            warehouse.read(DAILY_SPEC)
        warehouse.open(DAILY_SPEC)
    assert_rows(warehouse.read(DAILY_SPEC), STORED_ROWS)

    warehouse.open(DAILY_SPEC).upsert(rows((day(1), "a", 9)))
    assert_rows(warehouse.open(DAILY_SPEC).read(), [(day(1), "a", 9), *STORED_ROWS[1:]])


def test_replace_days_durably_clears_partitions_with_no_new_rows(
    spark, warehouse, table, rows
):
    table.replace_days(
        rows((day(2), "z", 9), (day(3), "outside", 9)), Days(day(1), day(2))
    )
    expected = [(day(2), "z", 9), (day(3), "a", 4)]
    assert_rows(table.read(), expected)
    assert table.days() == {day(2), day(3)}
    assert_rows(
        Warehouse(spark, warehouse.root.path, "found_again").read(DAILY_SPEC), expected
    )


def test_initial_load_is_retried_after_crash_but_not_after_success(warehouse, rows):
    warehouse.initial_rows[DAILY_SPEC] = rows(*STORED_ROWS[:2])
    with stopped_at(DailyTable, "overwrite"):
        warehouse.open(DAILY_SPEC)
    warehouse.initial_rows[DAILY_SPEC] = rows(*STORED_ROWS)
    assert_rows(warehouse.open(DAILY_SPEC).read(), STORED_ROWS)

    warehouse.open(DAILY_SPEC).replace_days(rows(), Days.single(day(1)))
    assert_rows(warehouse.open(DAILY_SPEC).read(), STORED_ROWS[2:])


def test_failed_full_refresh_preserves_existing_rows(spark, warehouse, rows, tmp_path):
    warehouse.replace(UNPARTITIONED_SPEC, rows(*STORED_ROWS))
    with pytest.raises(PySparkException, match="computation failed"):
        warehouse.replace(UNPARTITIONED_SPEC, with_failing_column(rows(*STORED_ROWS)))
    assert_rows(warehouse.read(UNPARTITIONED_SPEC), STORED_ROWS)
    assert_rows(warehouse.replace(UNPARTITIONED_SPEC, rows()), [])
    assert spark.catalog.listTables(f"{warehouse.name}_staging") == []
    assert list(Path(tmp_path, "warehouse", "staging").iterdir()) == []


def test_write_batch_overwrites_only_matching_batch(warehouse, rows):
    batch_table = warehouse.open(BATCH_SPEC)
    writes = [
        ("x", STORED_ROWS[:1]),
        ("y", STORED_ROWS),
        ("y", STORED_ROWS[3:]),
        ("z", STORED_ROWS),
        ("z", []),
    ]
    for batch_id, records in writes:
        batch_table.write_batch(batch_id, rows(*records))
    assert_rows(batch_table.read(), [(*STORED_ROWS[0], "x"), (*STORED_ROWS[3], "y")])


def test_add_appends_batches_idempotently(warehouse, rows):
    batch_table = warehouse.open(BATCH_SPEC)
    for records in (STORED_ROWS[:2], STORED_ROWS[2:], [], STORED_ROWS[1::-1]):
        batch_table.add(rows(*records))
    assert_rows(batch_table.read().drop("batch"), STORED_ROWS)


def test_warehouse_root_supports_special_characters(spark, rows, tmp_path):
    root = tmp_path / "it's a 100% warehouse"
    table = Warehouse(
        spark, str(root), initial_rows={DAILY_SPEC: rows(*STORED_ROWS)}
    ).open(DAILY_SPEC)
    table.upsert(rows(STORED_ROWS[0]))
    assert_rows(table.read(), STORED_ROWS)
    assert len(list_data_files(root)) == 3
