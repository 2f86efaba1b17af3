"""Test that streams recover from a crash between the sink write and the checkpoint commit."""

from collections import Counter
from contextlib import contextmanager
from os import utime

import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse import schemas
from tallyhouse.plans.facts import Facts
from tallyhouse.sources.dumps import stream_dumps
from tallyhouse.streaming import (
    Progress,
    documents,
    dumps,
    facts,
    pull_requests,
    sensors,
)
from tallyhouse.streaming.replay import Replay
from tallyhouse.warehouse import Warehouse, layout
from tallyhouse.warehouse.tables import BatchTable, DailyTable
from tests.building import (
    at,
    list_data_files,
    day,
    document,
    pull_request,
    push,
    stopped_at,
)
from tests.comparing import assert_rows, collect_row_counts


def stream_facts(spark, push_source, pr_source) -> Facts:
    return Facts(
        push_source.stream(spark, schemas.PUSH),
        pr_source.stream(spark, schemas.PULL_REQUEST),
    )


@contextmanager
def unreadable(folder, event_date):
    """Temporarily corrupt the files in a date partition so that any job reading them fails."""
    backups = {
        f: f.read_bytes()
        for f in list_data_files(folder)
        if f"event_date={event_date}" in f.parts
    }
    assert backups
    for file, contents in backups.items():
        file.write_bytes(bytes(len(contents)))
    yield
    for file, contents in backups.items():
        file.write_bytes(contents)


@pytest.mark.parametrize("files", [1, 6])
def test_replay_emits_each_row_once_across_three_batches(spark, build, tmp_path, files):
    readings = [(i // 2, None, None, 20, "In") for i in range(30)]
    table_path = tmp_path / "sensor_readings.parquet"
    build.frame(readings, schemas.READING).repartition(files).write.parquet(
        str(table_path)
    )
    batches = []
    with Replay(spark, str(tmp_path)) as replay:
        stream = replay.stream("sensor_readings")
        replay.progress.run(
            stream,
            lambda _batch_id, batch_df: batches.append(collect_row_counts(batch_df)),
        )
    assert len(batches) == 3
    assert sum(batches, Counter()) == Counter(readings)
    assert len(list_data_files(table_path)) == files


def test_stream_with_trigger_interval_picks_up_new_files(spark, build, tmp_path):
    source = build.source([push(1, None)])
    processed_rows = []

    def collect_batch_and_add_file(_batch_id, batch_df):
        processed_rows.extend(batch_df.select("seq").collect())
        if len(processed_rows) == 2:
            raise RuntimeError("seen enough")
        build.deliver(source, [push(2, None)])

    progress = Progress(str(tmp_path / "progress"), every="100 milliseconds")
    with pytest.raises(StreamingQueryException, match="seen enough"):
        progress.run(source.stream(spark, schemas.DOCUMENT), collect_batch_and_add_file)
    assert processed_rows == [(1,), (2,)]


def test_stream_reads_file_with_old_modification_time(spark, build, progress):
    source = build.source([push(1, None)])
    processed_rows = []
    stream = source.stream(spark, schemas.DOCUMENT).select("seq")
    progress.run(
        stream, lambda _batch_id, batch_df: processed_rows.extend(batch_df.collect())
    )
    utime(build.deliver(source, [push(2, None)]), (1_000_000_000,) * 2)
    progress.run(
        stream, lambda _batch_id, batch_df: processed_rows.extend(batch_df.collect())
    )
    assert processed_rows == [(1,), (2,)]


def test_streams_do_not_overwrite_each_others_quarantined_rows(
    build, warehouse, tmp_path
):
    for seq in (1, 2):
        progress = Progress(str(tmp_path / f"stream-{seq}"))
        documents.ingest_documents(build.source([push(seq, None)]), warehouse, progress)
    assert_rows(warehouse.read(layout.REJECTED_DOCUMENTS).select("seq"), [(1,), (2,)])


def test_hourly_counts_ignore_late_duplicates(build, warehouse, progress):
    events = [
        document(1, "Fork", at("10:00")),
        document(2, None, at("10:30"), event_id=None),
    ]
    source = build.source([*events, document(3, "Fork", at("10:00", 300))])
    build.deliver(source, events)
    with stopped_at(BatchTable, "write_batch", call=2):
        documents.count_events_by_hour(source, warehouse, progress)
    expected = [
        (at("10:00"), "Fork", 1),
        (at("10:00"), None, 2),
        (at("10:00", 300), "Fork", 1),
    ]
    assert_rows(documents.count_events_by_hour(source, warehouse, progress), expected)


def test_late_opened_event_does_not_reopen_pull_request(build, warehouse, progress):
    source = build.source([pull_request(1, at("10:00", 5), None, action="closed")])
    with stopped_at(DailyTable, "upsert"):
        pull_requests.track_pull_requests(source, warehouse, progress)
    build.deliver(source, [pull_request(2, at("09:00"))])
    state_df = pull_requests.track_pull_requests(source, warehouse, progress)
    assert_rows(state_df, [("o/a", 1, "closed", at("10:00", 5), None, at("09:00"))])


def test_pull_request_state_update_prunes_unaffected_partitions(
    build, warehouse, progress, tmp_path
):
    source = build.source([pull_request(n, at("10:00", n), number=n) for n in (1, 2)])
    pull_requests.track_pull_requests(source, warehouse, progress)
    build.deliver(source, [pull_request(3, at("10:00", 9), action="closed", number=2)])
    with unreadable(tmp_path / "warehouse", day(1)):
        state_df = pull_requests.track_pull_requests(source, warehouse, progress)
    assert_rows(state_df.select("pr_number", "state"), [(1, "open"), (2, "closed")])


def test_push_to_pull_request_join_prunes_partitions_outside_window(
    spark, build, warehouse, progress, tmp_path
):
    push_source = build.source(
        [(at("23:30", n), "ann", "o/a", "", n) for n in (1, 8)], schemas.PUSH
    )
    pr_source = build.source([], schemas.PULL_REQUEST)
    streams = stream_facts(spark, push_source, pr_source)
    facts.match_pushes_to_openings(streams, warehouse, progress)
    build.deliver(
        pr_source, [(at("00:10", 9), "ann", "o/a", 1, "opened")], schemas.PULL_REQUEST
    )
    with unreadable(tmp_path / "warehouse", day(1)):
        matched_df = facts.match_pushes_to_openings(streams, warehouse, progress)
    assert_rows(matched_df.select("commit_count"), [(8,)])


def test_user_activity_mart_counts_late_facts_exactly_once(
    spark, build, warehouse, progress
):
    push_source = build.source([(at("10:00"), "ann", "o/a", "", 2)], schemas.PUSH)
    pr_source = build.source(
        [(at("10:00", 90), "ann", "o/a", 1, None)], schemas.PULL_REQUEST
    )
    build.deliver(push_source, [(at("09:00"), "ann", "o/a", "", 3)], schemas.PUSH)
    streams = stream_facts(spark, push_source, pr_source)
    with stopped_at(DailyTable, "upsert", call=2):
        facts.maintain_user_activity(streams, warehouse, progress)
    expected = [
        (day(1), "ann", 2, None, 5, at("10:00")),
        (day(90), "ann", None, 1, None, at("10:00", 90)),
    ]
    assert_rows(facts.maintain_user_activity(streams, warehouse, progress), expected)


def test_busy_repository_alert_is_raised_then_updated(
    spark, build, warehouse, progress
):
    def make_pushes(*times):
        return [(at(time), "ann", "o/a", "", None) for time in times]

    source = build.source(make_pushes("10:00", "10:30", "10:59"), schemas.PUSH)
    build.deliver(source, make_pushes("10:01", "11:00"), schemas.PUSH)
    stream = source.stream(spark, schemas.PUSH)
    with stopped_at(BatchTable, "write_batch", call=2):
        facts.alert_on_busy_repositories(stream, warehouse, progress)
    expected = [
        ("o/a", at("10:00"), 4, 0, at("10:59")),
        ("o/a", at("10:15"), 3, 0, at("11:00")),
    ]
    expected += [
        ("o/a", at("09:45"), 3, 0, at("10:30")),
        ("o/a", at("10:30"), 3, 0, at("11:00")),
    ]
    assert_rows(facts.alert_on_busy_repositories(stream, warehouse, progress), expected)


def test_join_keeps_all_matches_when_one_stream_lags(spark, build, warehouse, progress):
    opened_events = [
        (at("10:30", number), "ann", "o/a", number, "opened") for number in (1, 200)
    ]
    push_source = build.source(
        [(at("10:00", 200), "ann", "o/a", None, None)], schemas.PUSH
    )
    streams = stream_facts(
        spark, push_source, build.source(opened_events, schemas.PULL_REQUEST)
    )
    with stopped_at(BatchTable, "write_batch"):
        facts.match_pushes_to_openings(streams, warehouse, progress)
    push_times = ["09:29:59", "09:30", "10:30", "10:30:01"]
    build.deliver(
        push_source,
        [(at(time), "ann", "o/a", "", 1) for time in push_times],
        schemas.PUSH,
    )
    matched_df = facts.match_pushes_to_openings(streams, warehouse, progress)
    expected = [(1, at("09:30")), (1, at("10:30")), (200, at("10:00", 200))]
    assert_rows(matched_df.select("pr_number", "pushed_at"), expected)


def test_dump_lines_are_ingested_exactly_once(spark, warehouse, progress, tmp_path):
    dump_dir = tmp_path / "dumps"
    dump_dir.mkdir()
    # The malformed line is synthetic test data.
    (dump_dir / "first.json").write_text('{"type": "PushEvent"}\n\n{"cut\n')
    with stopped_at(BatchTable, "write_batch", call=2):
        dumps.land_dumps(stream_dumps(spark, str(dump_dir)), warehouse, progress)
    (dump_dir / "second.json").write_text("{}\n{}\n")
    report_df = dumps.land_dumps(
        stream_dumps(spark, str(dump_dir)), warehouse, progress
    )

    assert_rows(
        report_df, [("first.json", 3, 1, 1, 1, 0, 0), ("second.json", 2, 0, 0, 0, 0, 2)]
    )
    raw_df = warehouse.read(layout.RAW_DOCUMENTS).select("document")
    assert_rows(raw_df, [('{"type": "PushEvent"}',), ("{}",), ("{}",)])
    rejected_df = warehouse.read(layout.REJECTED_LINES).select("file_name", "line")
    assert_rows(rejected_df, [("first.json", '{"cut')])


def test_wider_outlier_bounds_include_previously_excluded_reading(
    spark, build, warehouse, progress
):
    initial_readings = [(1, 1, "01-01-2015", 20, "In")] * 30 + [
        (1, 1, "02-01-2015", 5, "In")
    ]
    source = build.source(initial_readings, schemas.READING)
    stream = source.stream(spark, schemas.READING)
    with stopped_at(Warehouse, "replace"):
        sensors.maintain_extreme_days(stream, warehouse, progress, k=1)
    max_temp_row = (day(1), "max_temp_day")
    assert_rows(
        warehouse.read(layout.EXTREME_DAYS), [(day(1), "min_temp_day"), max_temp_row]
    )

    build.deliver(source, [(1, 1, None, 0, "Out")] * 5, schemas.READING)
    result_df = sensors.maintain_extreme_days(stream, warehouse, progress, k=1)
    assert_rows(result_df, [(day(2), "min_temp_day"), max_temp_row])
