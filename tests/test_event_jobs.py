"""Test the event jobs on one day of documents against hand-computed results."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyhouse import schemas
from tallyhouse.jobs.catch_up import catch_up
from tallyhouse.jobs.export import export_in_time_order
from tallyhouse.jobs.fact_tables import FactTables, partition_facts, read_facts
from tallyhouse.jobs.file_load import load_dumps
from tallyhouse.jobs.late_events import load_late_documents
from tallyhouse.periods import Hours
from tallyhouse.plans.facts import PULL_REQUEST, PUSH
from tallyhouse.warehouse import layout
from tallyhouse.warehouse.layout import REPOSITORY_STATS, USER_ACTIVITY
from tallyhouse.warehouse.tables import Table
from tests.building import (
    at,
    list_data_files,
    day,
    document,
    pull_request,
    push,
    stopped_at,
)
from tests.comparing import assert_rows

DOCUMENTS = [
    push(1, at("00:00"), commits=2),
    push(2, at("00:00"), ref="refs/heads/dev", commits=3),
    push(3, at("00:59:59"), "bob", ref="refs/tags/v1", commits=None),
    push(4, at("01:00"), ref=None),
    push(5, at("02:00"), "bob", "o/b", "refs/heads/x/refs/heads/y", commits=0),
    pull_request(6, at("03:00"), number=9),
    pull_request(7, at("04:00"), "cy", action="closed", number=9),
    pull_request(8, at("05:00"), "cy", action="closed", number=4),
    pull_request(9, at("06:00"), "cy", "o/c", action="reopened"),
    document(10, "WatchEvent", at("07:00"), "dee"),
    push(11, at("00:00", 2)),
]
FIRST_DAY = Hours(at("00:00"), at("00:00", 2))

PUSHES = [
    (at("00:00"), "ann", "o/a", "dev", 3),
    (at("00:59:59"), "bob", "o/a", "refs/tags/v1", 0),
    (at("01:00"), "ann", "o/a", "", 1),
    (at("02:00"), "bob", "o/b", "x/y", 0),
]
PULL_REQUESTS = [
    (at("03:00"), "ann", "o/a", 9, "opened"),
    (at("04:00"), "cy", "o/a", 9, "closed"),
    (at("05:00"), "cy", "o/a", 4, "closed"),
    (at("06:00"), "cy", "o/c", 1, "reopened"),
]
USER_DAYS = [
    (day(1), "ann", 2, 1, 4, at("03:00")),
    (day(1), "bob", 2, None, 0, at("02:00")),
    (day(1), "cy", None, 3, None, at("06:00")),
]
REPOSITORY_DAYS = [
    (day(1), "o/a", 3, 4, at("01:00"), 2, 1, 9, at("03:00"), 2, 9, at("05:00")),
    (day(1), "o/b", 1, 0, at("02:00"), 1, *[None] * 6),
    (day(1), "o/c", *[None] * 10),
]

OLD_USER_DAYS = [(day(n), "old", *[None] * 4) for n in (1, 2, 3)]
OLD_REPOSITORY_DAYS = [(day(n), "o/old", *[None] * 10) for n in (1, 2, 3)]


@pytest.fixture
def published(build, warehouse):
    """Return a warehouse whose marts are seeded with three days of stale data."""
    warehouse.open(USER_ACTIVITY).overwrite(
        build.frame(OLD_USER_DAYS, schemas.USER_DAY)
    )
    stale_repositories_df = build.frame(OLD_REPOSITORY_DAYS, schemas.REPOSITORY_DAY)
    warehouse.open(REPOSITORY_STATS).overwrite(stale_repositories_df)
    return warehouse


def assert_facts(warehouse, expected_pushes, expected_pull_requests) -> None:
    facts = read_facts(warehouse)
    assert_rows(facts.pushes.select(*PUSH.columns), expected_pushes)
    assert_rows(
        facts.pull_requests.select(*PULL_REQUEST.columns), expected_pull_requests
    )


def assert_marts(warehouse, expected_user_days, expected_repository_days) -> None:
    assert_rows(warehouse.read(USER_ACTIVITY), expected_user_days)
    assert_rows(warehouse.read(REPOSITORY_STATS), expected_repository_days)


@pytest.mark.parametrize(
    "step", [(Table, "append"), (FactTables, "upsert")], ids=lambda s: s[1]
)
def test_resumed_catch_up_reports_same_counts_as_uninterrupted_run(
    build, warehouse, step
):
    existing_facts = build.facts([(at("00:00"), "ann", "o/a", None, None)])
    warehouse.initial_rows.update(existing_facts.table_rows())
    source = build.source(DOCUMENTS)
    hours = Hours(at("00:00"), at("02:00"))
    with stopped_at(*step):
        catch_up(source, warehouse, hours)
    expected_report = [
        ("PushEvent", at("00:00"), 3, 0, "loaded", 1, 1),
        ("PushEvent", at("01:00"), 1, 0, "loaded", 1, 0),
    ]
    assert_rows(catch_up(source, warehouse, hours), expected_report)
    assert_facts(warehouse, PUSHES[:3], [])


def test_catch_up_skips_completed_hours_and_loads_corrected_hours(
    build, warehouse, tmp_path
):
    valid_push = push(1, at("00:00"))
    catch_up(build.source([valid_push, push(2, at("00:00", 2), actor=None)]), warehouse)
    original_files = list_data_files(tmp_path / "warehouse" / "facts")
    report_df = catch_up(build.source([valid_push, push(2, at("00:00", 2))]), warehouse)
    assert_rows(
        report_df, [("PushEvent", at("00:00", n), 1, 0, "loaded", 1, 0) for n in (1, 2)]
    )
    assert original_files < list_data_files(tmp_path / "warehouse" / "facts")


def test_late_events_refresh_affected_partitions_after_interruption(
    build, published, tmp_path
):
    unaffected_files = {
        f
        for f in list_data_files(tmp_path / "warehouse")
        if str(day(2)) in f.parent.name
    }
    invalid_documents = [push(20, "yesterday"), push(21, at("00:00", 2), actor=None)]
    with stopped_at(FactTables, "upsert"):
        load_late_documents(build.source(DOCUMENTS[:10] + invalid_documents), published)
    load_late_documents(build.source([push(30, at("12:00", 3))]), published)

    late_user_row = (day(3), "ann", 1, None, 1, at("12:00", 3))
    late_repository_row = (day(3), "o/a", 1, 1, at("12:00", 3), 1, *[None] * 6)
    assert_marts(
        published,
        [*USER_DAYS, OLD_USER_DAYS[1], late_user_row],
        [*REPOSITORY_DAYS, OLD_REPOSITORY_DAYS[1], late_repository_row],
    )
    assert len(unaffected_files) == 2 and unaffected_files < list_data_files(
        tmp_path / "warehouse"
    )
    assert_rows(published.read(layout.DAYS_TO_REFRESH), [])
    quarantined_df = published.read(layout.REJECTED_DOCUMENTS).select(
        "seq", "reason", "payload.ref"
    )
    ref = "refs/heads/main"
    assert_rows(quarantined_df, [(20, "bad_time", ref), (21, "no_actor", ref)])


def test_dump_lines_are_loaded_or_quarantined_with_raw_text(warehouse, tmp_path):
    # The truncated line and the line with a type mismatch are synthetic test data.
    truncated_line = '{"type": "PushEv'
    wrong_type_line = json.dumps(pull_request(1, at("09:00"), number="7"))
    dump_dir = tmp_path / "dumps"
    dump_dir.mkdir()
    lines = [*map(json.dumps, DOCUMENTS[:10]), "", truncated_line, wrong_type_line]
    (dump_dir / "a b+c.json").write_text("\n".join(lines))
    load_dumps(str(dump_dir), warehouse)
    assert_facts(
        warehouse, [(at("00:00"), "ann", "o/a", "main", 2), *PUSHES[1:]], PULL_REQUESTS
    )
    expected_rejects = [
        ("a b+c.json", truncated_line, "not_an_object"),
        ("a b+c.json", wrong_type_line, "bad_payload"),
    ]
    assert_rows(warehouse.read(layout.REJECTED_LINES).drop("batch"), expected_rejects)


def test_partition_facts_is_idempotent(build, warehouse):
    for _ in range(2):
        partition_facts(build.facts(PUSHES, PULL_REQUESTS), warehouse)
    assert_facts(warehouse, PUSHES, PULL_REQUESTS)


def test_export_file_name_order_matches_event_order(spark, build, configure, tmp_path):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    documents = [push(seq, at(f"{seq * 7 % 24:02d}:00")) for seq in range(200)]
    export_in_time_order(spark, build.source(documents), str(tmp_path / "export"))
    files = sorted(Path(tmp_path, "export", "PushEvent").glob("*.parquet"))
    rows = [row for file in files for row in pq.read_table(file).to_pylist()]
    sorted_documents = sorted(
        documents, key=lambda doc: (doc["created_at"], doc["seq"])
    )
    assert len(files) > 1
    assert [(row["row_position"], row["seq"]) for row in rows] == [
        (position, doc["seq"]) for position, doc in enumerate(sorted_documents, 1)
    ]
