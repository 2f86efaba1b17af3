"""Test sketch estimates against exact counts on inputs large enough to force approximation."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from tallyhouse.periods import Days
from tallyhouse.sketches import contributors, frequent, queries, temperatures
from tests.building import day
from tests.comparing import assert_rows, connect


def test_small_repository_counts_are_exact_and_include_empty_login(spark, awkward_dir):
    with connect(awkward_dir) as connection:
        expected = connection.sql(
            "SELECT repo.name, count(*), count(DISTINCT actor.login) FROM event_history "
            "WHERE repo.name IS NOT NULL AND actor.login IS NOT NULL GROUP BY 1"
        ).fetchall()
    assert_rows(queries.approx_repository_contributors(spark, awkward_dir), expected)


def test_large_repository_estimate_is_within_tolerance_and_ignores_duplicates(spark):
    documents = spark.range(0, 60_000, 1, 4).selectExpr(
        "named_struct('name', 'o/a') AS repo",
        "named_struct('login', string(id)) AS actor",
    )
    baseline = contributors.estimate_actors_per_repository(documents).first()
    duplicated = contributors.estimate_actors_per_repository(
        documents.union(documents).repartition(1)
    ).first()
    assert baseline.approx_actors == pytest.approx(60_000, rel=0.03)
    assert (duplicated.documents, duplicated.approx_actors) == (
        120_000,
        baseline.approx_actors,
    )


def test_rolling_contributor_estimates_are_within_tolerance(spark, sample_dir):
    with connect(sample_dir) as connection:
        expected = connection.sql("""
            SELECT repo, day, count(DISTINCT actor) FILTER (created_at::DATE > day - 7),
                   count(DISTINCT actor)
            FROM (SELECT DISTINCT repo, created_at::DATE AS day FROM stored_pushes)
            JOIN stored_pushes USING (repo)
            WHERE created_at::DATE BETWEEN day - 27 AND day GROUP BY ALL""").fetchall()
    result = queries.approx_rolling_contributors(spark, sample_dir).collect()
    for estimated, exact in zip(sorted(result), sorted(expected), strict=True):
        assert estimated[:2] == exact[:2]
        assert estimated[2:] == pytest.approx(exact[2:], rel=0.05, abs=1)


def test_daily_sketches_have_bounded_size_and_merge_across_days(spark, warehouse):
    # Three days with 40,000 actors each and a 50% overlap between consecutive days.
    pushes = spark.range(120_000).selectExpr(
        "'o/a' AS repo",
        "string(id - id DIV 40000 * 20000) AS actor",
        "timestamp_ntz'2015-01-01' + make_dt_interval(id DIV 40000) AS created_at",
    )
    sketches = contributors.publish_daily_sketches(pushes, warehouse)
    assert all(len(row.contributors) < 17_000 for row in sketches.collect())
    merged = contributors.estimate_contributors_for_days(
        sketches, Days(day(2), day(3))
    ).first()
    assert merged.contributors == pytest.approx(60_000, rel=0.03)


def test_heavy_hitters_exclude_names_just_below_threshold_at_high_cardinality(spark):
    name = """CASE WHEN id % 3 = 0 THEN 'giant' WHEN id % 600 IN (1, 2, 4) THEN ''
                   WHEN id % 780 IN (5, 7, 8) THEN 'near miss' ELSE string(id) END"""
    documents = spark.range(0, 300_000, 1, 5).selectExpr(
        f"named_struct('name', {name}) AS repo",
        "named_struct('login', CASE WHEN id < 10 THEN 'only' END) AS actor",
    )
    result = {
        row[:2]: row.approx_documents
        for row in frequent.find_heavy_hitters(documents).collect()
    }
    expected = {("repo", "giant"): 100_000, ("repo", ""): 1_500, ("actor", "only"): 10}
    assert result == pytest.approx(expected, abs=150)


def test_estimated_percentiles_are_observed_values_within_rank_tolerance(spark):
    readings = spark.range(0, 150_000, 1, 4).selectExpr(
        "CASE WHEN id < 3 THEN 1L WHEN id % 3 > 0 THEN 2L END AS room_id",
        "CASE WHEN id % 50 > 0 THEN hash(id) END AS temp",
    )
    groups = defaultdict(list)
    for room, temp in readings.dropna(subset="temp").orderBy("temp").collect():
        groups["all", None].append(temp)
        if room is not None:
            groups["room", room].append(temp)
    bands = temperatures.estimate_temperature_bands(readings).collect()
    assert len(bands) == len(groups)
    for band in bands:
        values = groups[band.scope, band.room_id]
        tolerance = 0.001 * len(values) + 1
        assert band.readings == len(values)
        for quantile, estimate in [
            (0.05, band.low),
            (0.5, band.middle),
            (0.95, band.high),
        ]:
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(values)
                <= max_rank + tolerance
            )
