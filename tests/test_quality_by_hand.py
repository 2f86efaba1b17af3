"""Test each data quality report on small inputs against hand-computed results.

The malformed lines and dates are synthetic test data.
"""

import json

import pytest

from tallyhouse import schemas
from tallyhouse.jobs.queries import load_event_files
from tallyhouse.plans.events import preview_documents, get_hourly_rejects
from tallyhouse.plans.facts import PUSH
from tallyhouse.quality import coverage, documents, lines, names, queries, readings
from tallyhouse.streaming.queries import stream_event_files
from tests.building import at, day, document, pull_request, push
from tests.comparing import assert_rows


@pytest.fixture
def history(build):
    return lambda *rows: build.frame(rows, schemas.DOCUMENT)


def test_preview_documents(history):
    result = preview_documents(
        history(push(5, at("10:00")), document(-1, None, "soon", None))
    )
    assert_rows(result, [(-1, None, "soon", None, "o/a")])


def test_rejected_documents(history):
    rejects_by_reason = {
        "no_time": push(1, None, None),
        "bad_time": push(2, "2015-02-30T10:00:00Z"),
        "before_start": push(3, at("23:59:59", 0), None),
        "no_actor": push(4, at("10:00"), None, None),
        "no_repo": push(5, at("10:00"), repo=None),
        "no_payload": document(6, "PushEvent", at("10:00"), payload=None),
        "failed_hour": push(7, at("10:59:59")),
    }
    not_rejected = (
        push(8, at("11:00")),
        pull_request(9, at("10:00")),
        document(10, "Fork", None),
    )
    result = get_hourly_rejects(history(*rejects_by_reason.values(), *not_rejected))
    assert_rows(result.select("seq", "reason"), enumerate(rejects_by_reason, 1))


def test_upsert_preview(build, history):
    stored = [
        (at("10:00"), actor, "o/a", ref, 1)
        for actor, ref in zip("abc", ["", None, "x"])
    ]
    batch = history(
        *(push(seq, at("10:00"), actor, ref=None) for seq, actor in enumerate("abd"))
    )
    result = documents.preview_upsert(batch, build.facts(stored).pushes, PUSH)
    expected = [("a", "same", "", "", 1, 1), ("b", "update", None, "", 1, 1)]
    expected += [("c", "kept", "x", None, 1, None), ("d", "insert", None, "", None, 1)]
    assert_rows(result.drop("created_at", "repo"), expected)


def test_key_collisions(history):
    events = [(7, 2), (7, 3), (None, 4), (None, 5)]
    rows = [
        push(n, at("10:00"), commits=c) | {"event_id": e}
        for n, (e, c) in enumerate(events)
    ]
    redelivered = [pull_request(seq, at("10:00")) | {"event_id": 8} for seq in (5, 6)]
    result = documents.find_key_collisions(history(*rows, *redelivered))
    assert_rows(result, [("PushEvent", at("10:00"), "ann", "o/a", 4, 3, 3, 7)])


def test_late_arrival_counts_and_delay_percentiles(history):
    arrivals = [at("10:29"), at("10:59:59"), at("11:00"), at("00:00", 2), None]
    df = history(*(push(1, at("10:30")) | {"received_at": time} for time in arrivals))
    assert_rows(
        documents.count_late_arrivals(df),
        [("PushEvent", at("10:00"), 5, 2, 1, 1, 48_600)],
    )
    expected_delays = [(25, -60, 4), (50, 1799, 4), (90, 48_600, 4)]
    assert_rows(documents.compute_arrival_delays(df, [25, 50, 90]), expected_delays)


def test_line_audit(build):
    def make_line(event_type: str, payload, **overrides) -> str:
        return json.dumps(
            document(1, event_type, at("10:00"), payload=payload) | overrides
        )

    cases = [
        ("  ", "blank"),
        ("{} {}", "not_an_object"),
        ('{"a": NaN}', "not_an_object"),
        (make_line("pushevent", {}), "other_type"),
        (make_line("PushEvent", {}, created_at=5), "bad_time"),
        (make_line("PushEvent", {}, actor={"login": 5}), "bad_key"),
        (make_line("PushEvent", {"ref": None}), "bad_payload"),
        (make_line("PullRequestEvent", {"action": "opened"}), "bad_payload"),
        (make_line("PushEvent", {"commits": None}), "ok"),
        (make_line("PullRequestEvent", {"action": None, "number": None}), "ok"),
    ]
    df = build.frame(
        [(n, "f", case[0]) for n, case in enumerate(cases)], schemas.EVENT_LINE
    )
    assert_rows(
        lines.audit_lines(df), [(n, "f", case[1]) for n, case in enumerate(cases)]
    )


def test_field_inventory(build):
    texts = [
        '{"type":"A", "x":{"y":[1], "z":null}}',
        '{"type":"A", "x":1.5}',
        "[]",
        '{"x":1}',
    ]
    df = build.frame(
        [(n, "f", text) for n, text in enumerate(texts)], schemas.EVENT_LINE
    )
    expected = [("A", "type", "string", 2, 0), ("A", "x", "object", 1, 0)]
    expected += [("A", "x.y", "array", 1, 0), ("A", "x.z", "null", 1, 0)]
    expected += [("A", "x", "number", 1, 1), (None, "x", "number", 1, 3)]
    assert_rows(lines.build_field_inventory(df), expected)


def make_pushes_at(*timestamps) -> list[tuple]:
    return [
        (time, f"actor {number}", "o/a", "", 1)
        for number, time in enumerate(timestamps)
    ]


def test_missing_hours(build):
    facts = build.facts(make_pushes_at(at("21:00"), at("22:59:59"), at("01:00", 2)))
    gap = ("PushEvent", "2015-01-01T23:00:00Z", "2015-01-02T01:00:00Z", 2, "2015_01_01")
    assert_rows(coverage.find_missing_hours(facts), [gap])


def test_low_volume_hours(build):
    volumes = {1: 4, 8: 4, 15: 4, 22: 2, 29: 1, 2: 1}
    timestamps = (
        at("10:00", number) for number, count in volumes.items() for _ in range(count)
    )
    result = coverage.find_low_volume_hours(build.facts(make_pushes_at(*timestamps)))
    assert_rows(result, [("PushEvent", at("10:00", 29), 1, 4)])


def test_mart_totals(build):
    users = [(day(1), "a", 1, 9, None, None), (day(1), "b", 2, 9, None, None)]
    users += [(day(2), "a", 1, None, 0, None)]
    repos = [
        {"event_date": day(n), "repo": "r", "total_pushes": p}
        for n, p in [(1, 3), (2, 1)]
    ]
    result = coverage.compare_mart_totals(
        build.frame(users, schemas.USER_DAY), build.frame(repos, schemas.REPOSITORY_DAY)
    )
    assert_rows(
        result, [(day(1), 3, None, 3, None, True), (day(2), 1, 0, 1, None, False)]
    )


def test_stale_mart_days(build):
    counts = {0: (1, None, 1), 1: (1, 0, 1), 9: (1, None, 1)}
    users = [
        (day(1), f"actor {number}", *values, None) for number, values in counts.items()
    ]
    result = coverage.reconcile_marts(
        build.facts(make_pushes_at(*[at("10:00")] * 3)),
        build.frame(users, schemas.USER_DAY),
        build.frame([], schemas.REPOSITORY_DAY),
    )
    assert_rows(result, [("user", day(1), 1, 1, 1, 1), ("repo", day(1), 1, 0, 0, 0)])


def test_name_variants(build):
    rows = [
        (at("10:00", n), a, "o/a", "", 1)
        for n, a in enumerate(["ann", "ann", "Ann ", "bob"])
    ]
    result = names.find_name_variants(build.facts(rows))
    assert_rows(result, [("actor", "ann", 2, "ann", 2), ("actor", "Ann ", 1, "ann", 2)])


def test_reading_audit(build):
    cases = [("1-1-2015", 20, "In")] * 17 + [(None, 20, "In"), ("31-2-2015", 20, "In")]
    cases += [
        (None, 19, "In"),
        (None, 21, "In"),
        (None, None, "In"),
        (None, None, "In "),
    ]
    result = readings.audit_readings(
        build.frame([(1, None, *c) for c in cases], schemas.READING)
    )
    statuses = [
        "kept_undated",
        "bad_date",
        "below_band",
        "above_band",
        "no_temp",
        "not_indoor",
    ]
    expected_counts = {"kept": 17} | dict.fromkeys(statuses, 1)
    assert_rows(result, [(None, *count, 20, 20) for count in expected_counts.items()])
