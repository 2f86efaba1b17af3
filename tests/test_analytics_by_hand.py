"""Test each analytics report on small inputs against hand-computed results.

Day 1 is Thursday, 1 January 2015, so weeks start on days 5, 12, 19 and 26.
"""

import pytest

from tallyhouse import schemas
from tallyhouse.analytics import (
    funnel,
    pull_requests,
    pushes,
    repositories,
    rooms,
    users,
)
from tests.building import at, day, document, pull_request, push
from tests.comparing import assert_close_rows, assert_rows


def pushed(
    number, actor="ann", repo="o/a", clock="10:00", ref="main", commits=1
) -> tuple:
    return at(clock, number), actor, repo, ref, commits


def changed(number, pr_number, action, actor="ann", clock="10:00") -> tuple:
    return at(clock, number), actor, "o/a", pr_number, action


@pytest.fixture
def readings(build):
    def create_readings_df(*rows):
        """Build a DataFrame from (day number or date string, temp[, placement[, room]]) tuples."""
        rows_with_defaults = ((*row, *("In", 1)[len(row) - 2 :]) for row in rows)
        records = [
            (
                id_,
                room,
                f"{noted_date}-1-2015" if isinstance(noted_date, int) else noted_date,
                temp,
                placement,
            )
            for id_, (noted_date, temp, placement, room) in enumerate(
                rows_with_defaults
            )
        ]
        return build.frame(records, schemas.READING)

    return create_readings_df


def test_monthly_rollup(build):
    daily_counts = [(30, 2, None, 5), (31, 1, 1, None), (32, None, None, None)]
    mart_rows = [
        (day(number), "ann", *counts, at("10:00", number))
        for number, *counts in daily_counts
    ]
    expected = [(day(1), "ann", 2, 3, 1, 5, at("10:00", 31), day(30))]
    expected += [(day(32), "ann", 1, None, None, None, at("10:00", 32), day(32))]
    assert_rows(
        users.compute_monthly_rollup(build.frame(mart_rows, schemas.USER_DAY)), expected
    )


def test_rolling_active_users(build):
    facts = build.facts(
        [
            pushed(1),
            pushed(7, "bob"),
            pushed(8, "bob"),
            pushed(28, "cy"),
            pushed(29, "cy"),
        ]
    )
    expected = [(1, 1, 1, 1), (7, 1, 2, 2), (8, 1, 1, 2), (28, 1, 1, 3), (29, 1, 1, 2)]
    assert_rows(
        users.count_rolling_active_users(facts),
        [(day(number), *counts) for number, *counts in expected],
    )


def test_weekly_retention(build):
    facts = build.facts(
        [
            pushed(5),
            pushed(11, "bob", clock="23:59:59"),
            pushed(12, "cy", clock="00:00"),
        ],
        [changed(19, 1, None)],
    )
    expected = [(day(5), 0, 2, 2, 1.0), (day(5), 2, 2, 1, 0.5), (day(12), 0, 1, 1, 1.0)]
    assert_rows(users.compute_cohort_retention(facts), expected)


def test_growth_accounting_reports_churn_in_inactive_weeks(build):
    facts = build.facts([pushed(5), pushed(6, "bob"), pushed(19), pushed(26)])
    expected = [(5, 2, 0, 0, 0), (12, 0, 0, 0, 2), (19, 0, 0, 1, 0), (26, 0, 1, 0, 0)]
    assert_rows(
        users.compute_growth_accounting(facts),
        [(day(number), *counts) for number, *counts in expected],
    )


def test_streaks(build):
    facts = build.facts(
        [*map(pushed, (1, 2, 4, 5)), pushed(6, "bob")], [changed(2, 1, None)]
    )
    assert_rows(
        users.streaks(facts), [("ann", 4, 2, 2, day(1), 0), ("bob", 1, 1, 1, day(6), 1)]
    )


def test_sessionize(build):
    facts = build.facts(
        [pushed(1, repo="o/b", commits=3), pushed(1, clock="11:00:01", commits=None)],
        [changed(1, 1, None, clock="10:30")],
    )
    expected = [("ann", at("10:00"), at("10:30"), 1, 1, 3, 2)]
    expected += [("ann", at("11:00:01"), at("11:00:01"), 1, 0, 0, 1)]
    assert_rows(users.sessionize(facts), expected)


def test_peak_hours(build):
    events = [("10:00", "o/a"), ("10:59:59", "o/b"), ("11:00", "o/b"), ("15:00", "o/c")]
    rows = [pushed(1, repo=repo, clock=clock) for clock, repo in events]
    assert_rows(
        users.find_peak_hours(build.facts(rows).pushes), [("ann", 4, 2, at("10:00"), 2)]
    )


PULL_REQUESTS = [
    changed(1, 1, "opened", "bob"),
    changed(2, 1, "closed", "bob"),
    changed(3, 1, "reopened", "bob"),
    changed(1, 2, "closed", "cy"),
    changed(2, 2, "opened", "cy"),
    changed(1, 3, "opened"),
    changed(2, 3, "closed"),
    changed(3, 3, "closed"),
    changed(4, None, "opened"),
    changed(5, 3, "Closed"),
]


def test_pull_request_lifecycles(build):
    day1_ts, day2_ts = at("10:00"), at("10:00", 2)
    expected = [
        ("o/a", 1, day1_ts, "bob", day2_ts, "bob", 86_400, 1, "open"),
        ("o/a", 2, day2_ts, "cy", day1_ts, "cy", None, 0, "open"),
        ("o/a", 3, day1_ts, "ann", day2_ts, "ann", 86_400, 0, "closed"),
    ]
    assert_rows(
        pull_requests.compute_lifecycles(build.facts([], PULL_REQUESTS).pull_requests),
        expected,
    )


def test_survival_curve_censors_reopened_and_prematurely_closed_pull_requests(build):
    result_df = pull_requests.compute_survival_curve(
        build.facts([], PULL_REQUESTS).pull_requests
    )
    assert_close_rows(result_df, [(1, 3, 1, 2 / 3), (3, 2, 0, 2 / 3), (4, 1, 0, 2 / 3)])


def test_daily_backlog(build):
    result_df = pull_requests.compute_daily_backlog(
        build.facts([], PULL_REQUESTS).pull_requests
    )
    assert_rows(
        result_df,
        [("o/a", day(1), 2, 2), ("o/a", day(2), 1, -1), ("o/a", day(3), 2, 1)],
    )


def test_last_push_before_opening(build):
    rows = [
        pushed(2, "bob", ref="b"),
        pushed(2, ref=None),
        pushed(1, repo="o/b"),
        pushed(4),
    ]
    facts = build.facts(
        rows, [changed(number, number, "opened") for number in (1, 2, 3)]
    )
    result_df = pull_requests.join_openings_to_last_push(facts)
    expected = [(1, None, None, None), (2, "ann", None, 0), (3, "ann", None, 86_400)]
    assert_rows(
        result_df.select("pr_number", "pushed_by", "ref", "seconds_since_push"),
        expected,
    )


def test_pushes_while_open(build):
    rows = [
        pushed(1, clock="09:59"),
        pushed(1, commits=2),
        pushed(2, commits=None),
        pushed(9),
    ]
    result_df = pull_requests.count_pushes_while_open(build.facts(rows, PULL_REQUESTS))
    day1_ts, day2_ts = at("10:00"), at("10:00", 2)
    expected = [
        (1, day1_ts, day2_ts, 1, 2),
        (2, day2_ts, None, 2, 1),
        (3, day1_ts, day2_ts, 1, 2),
    ]
    assert_rows(result_df.drop("repo"), expected)


def test_contributor_growth(build):
    rows = [pushed(1), pushed(1, clock="11:00"), pushed(3), pushed(3, "Ann"), pushed(4)]
    expected = [
        ("o/a", day(1), 1, 1, 1),
        ("o/a", day(3), 2, 1, 2),
        ("o/a", day(4), 1, 0, 2),
    ]
    assert_rows(
        repositories.compute_contributor_growth(build.facts(rows).pushes), expected
    )


def test_daily_top_repositories(build):
    rows = [pushed(1, repo="b", commits=2), pushed(1, repo="a"), pushed(1, "bob", "a")]
    rows += [pushed(1, repo="c"), pushed(2, commits=None)]
    expected = [
        (day(1), 1, "a", 2, 2, 2),
        (day(1), 2, "b", 2, 1, 1),
        (day(2), 1, "o/a", 0, 1, 1),
    ]
    assert_rows(
        repositories.get_daily_top_repositories(build.facts(rows).pushes, k=2), expected
    )


def test_weekly_trending_repositories(build):
    rows = [pushed(5), pushed(12), pushed(12, "bob"), pushed(19), pushed(33, "cy")]
    weekly_growth = [(5, 1, 0, 1), (12, 2, 1, 1), (33, 1, 0, 1)]
    expected = [(day(number), 1, "o/a", *counts) for number, *counts in weekly_growth]
    assert_rows(
        repositories.get_weekly_trending_repositories(build.facts(rows)), expected
    )


def test_monthly_totals(build):
    rows = [
        pushed(1),
        pushed(31, repo="o/b", commits=2),
        pushed(2, "bob", "p", commits=None),
    ]
    expected = [
        ("repo", "o", "o/a", 1, 1, 1, 1),
        ("repo", "o", "o/b", 1, 2, 1, 1),
        ("repo", "p", "p", 1, None, 1, 1),
        ("owner", "o", None, 2, 3, 1, 2),
        ("owner", "p", None, 1, None, 1, 1),
        ("site", None, None, 3, 3, 2, 3),
    ]
    result_df = repositories.compute_monthly_totals(build.facts(rows).pushes)
    assert_rows(result_df, [(day(1), *row) for row in expected])


def test_branch_activity(build):
    refs = ["b", "a", None, "", "refs/tags/v1", "refs/tags/v1"]
    rows = [pushed(number, ref=ref) for number, ref in enumerate(refs, 1)]
    expected = [
        ("b", "branch", 1, 1, 1, at("10:00", 1), False),
        ("a", "branch", 1, 1, 1, at("10:00", 2), True),
        ("", "unknown", 2, 2, 1, at("10:00", 4), False),
        ("refs/tags/v1", "tag", 2, 2, 1, at("10:00", 6), False),
    ]
    assert_rows(
        repositories.compute_branch_activity(build.facts(rows).pushes).drop("repo"),
        expected,
    )


def test_contributor_concentration(build):
    rows = [pushed(number, actor) for number, actor in enumerate("bbaacdef", 1)]
    result_df = repositories.compute_contributor_concentration(build.facts(rows).pushes)
    assert_rows(result_df, [("o/a", 8, 6, "a", 0.25, 2)])


def test_contribution_funnel(build):
    def make_event(event_type: str, clock: str, actor, repo: str = "o/a") -> dict:
        return document(0, event_type, at(clock), actor, repo, payload=None)

    documents = [
        make_event("WatchEvent", "10:00", actor)
        for actor in ("a", "a", "b", "c", "d", None)
    ]
    documents += [
        make_event("ForkEvent", "10:00", "a"),
        pull_request(0, at("10:01"), "a"),
    ]
    documents += [make_event("ForkEvent", clock, "b") for clock in ("09:00", "11:00")]
    documents += [
        pull_request(0, at(clock), "b") for clock in ("10:30", "12:00", "13:00")
    ]
    documents += [
        make_event("ForkEvent", "11:00", "c"),
        pull_request(0, at("12:00"), "c", action=None),
    ]
    documents += [
        pull_request(0, at("12:00"), "d"),
        make_event("WatchEvent", "10:00", "a", "o/b"),
    ]
    documents += [
        make_event("ForkEvent", "10:00", "a", "o/c"),
        document(0, "WatchEvent", "soon", "e"),
    ]
    result_df = funnel.funnel(build.frame(documents, schemas.DOCUMENT))
    assert_rows(result_df, [("o/a", 4, 3, 2, 60), ("o/b", 1, 0, 0, None)])


def test_trimmed_mean_sizes(build):
    sizes = [0, *[2] * 19, 46, None]
    rows = [pushed(number, commits=size) for number, size in enumerate(sizes, 1)]
    assert_rows(
        pushes.compute_trimmed_mean_sizes(build.facts(rows).pushes),
        [("o/a", 21, 2, 2, 19, 2.0, 4.0)],
    )


def test_gap_percentiles(build):
    rows = [pushed(1, clock=clock) for clock in ("10:00", "10:00:10", "10:01:10")]
    rows += [pushed(1, "bob"), pushed(2, clock="10:01:10"), pushed(9, repo="o/b")]
    result_df = pushes.compute_gap_percentiles(
        build.facts(rows).pushes, [25, 50, 51, 99]
    )
    assert_rows(result_df, [(25, 0, 4), (50, 10, 4), (51, 60, 4), (99, 86_400, 4)])


def test_distinct_commits(build):
    duplicate_sha_push = push(3, at("09:00"), "bob")
    duplicate_sha_push["payload"]["commits"] = [
        {"sha": "0", "author": "z"},
        {"sha": "0", "author": "a"},
        None,
    ]
    documents = [push(1, at("10:00"), commits=2), push(2, None), duplicate_sha_push]
    expected = [
        ("0", 2, at("09:00"), "bob", "z", None),
        ("1", 1, at("10:00"), "ann", None, None),
    ]
    assert_rows(
        pushes.commits(build.frame(documents, schemas.DOCUMENT)).drop("repo"), expected
    )


def test_extreme_days_by_room(readings):
    rows = (
        [(1, 20)] * 10
        + [(2, 20), (2, 22), (2, 22), (3, 85), (3, -40)]
        + [(4, 21, "Out")] * 6
    )
    result_df = rooms.find_extreme_days_by_room(
        readings(*rows, (5, 21, "In", None)), k=1
    )
    assert_rows(
        result_df,
        [(1, day(1), "min_temp_day", 1, 20), (1, day(2), "max_temp_day", 1, 22)],
    )


def test_indoor_and_outdoor_medians(readings):
    rows = [
        (1, 20),
        (1, 22),
        (1, None),
        (1, 5, "Out"),
        (1, 99, "in"),
        (2, 7, "Out"),
        (None, 1),
    ]
    expected = [(1, day(1), 2, 1, 20, 5, 15), (1, day(2), 0, 1, None, 7, None)]
    assert_rows(rooms.compare_indoor_outdoor(readings(*rows)), expected)


def test_insulation(readings):
    rows = [(1, 20), (1, 0, "Out"), (2, 22), (2, 8, "Out"), (3, 99)]
    rows += [(1, 20, "In", 2), (1, 5, "Out", 2)]
    assert_rows(
        rooms.estimate_insulation(readings(*rows)),
        [(1, 2, 17.0, 0.25), (2, 1, 15.0, None)],
    )


def test_warm_spells(readings):
    warm_day_temps = {3: 21, 4: 25, 5: 21, 8: 30, 9: 30}
    rows = [(number, warm_day_temps.get(number, 20)) for number in range(1, 21)]
    assert_rows(
        rooms.find_warm_spells(readings(*rows)), [(1, day(3), day(5), 3, 25, 20)]
    )


def test_outages(readings):
    timestamps = ["1-1-2015 10:00", "3-1-2015 10:00", "4-1-2015", "5-1-2015 10:01"]
    result_df = rooms.detect_outages(
        readings(*((ts, 20) for ts in timestamps), ("4-1-2015 10:00", None))
    )
    assert_rows(result_df, [(1, at("10:00", 3), at("10:01", 5), 2881)])


def test_interpolates_missing_days(readings):
    result_df = rooms.interpolate_missing_days(
        readings((1, 20), (1, 30), (3, 21), (4, 0, "Out"))
    )
    assert_rows(
        result_df, [(1, day(1), 2, 20.0), (1, day(2), 0, 20.5), (1, day(3), 1, 21.0)]
    )


def test_anomalies(readings):
    result_df = rooms.detect_anomalies(
        readings((9, 26), (9, 25), *[(1, 20)] * 5, ("1-2-2015", 85))
    )
    assert_rows(result_df, [(0, 1, "9-1-2015", "In", 26, 20, 0)])
