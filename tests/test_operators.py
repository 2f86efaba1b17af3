"""Test the generic DataFrame operators against plain Python reference results."""

from datetime import timedelta
from itertools import pairwise
from random import Random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, floor, spark_partition_id

from tallyhouse.operators import (
    joins,
    keyed,
    ordered,
    percentiles,
    skew,
    timeline,
    unions,
)
from tallyhouse.runtime.scratch import ScratchSpace
from tests.building import at, day
from tests.comparing import assert_rows, get_executed_plan


def test_latest_by_key_is_independent_of_row_order(build):
    rows = [
        ("a", 1, "z"),
        ("a", 2, None),
        ("b", None, "x"),
        ("b", None, "y"),
        ("b", None, None),
    ]
    for input_rows in (rows, rows[::-1]):
        df = build.frame(input_rows, "key string, seq int, value string").repartition(3)
        latest = keyed.latest_by_key(df, ["key"], ["seq"])
        assert_rows(latest, [("a", 2, None), ("b", None, "y")])


def test_upsert_overwrites_newer_stored_rows_unless_keep_newer_is_set(build):
    schema = "key string, seq int, value string"
    stored = build.frame([("a", 9, "old"), ("b", None, "old"), ("c", 1, "old")], schema)
    batch = build.frame(
        [("a", 1, "new"), ("a", 2, None), ("b", 1, "new"), ("d", 1, "new")], schema
    )
    other_rows = [("b", 1, "new"), ("c", 1, "old"), ("d", 1, "new")]
    assert_rows(
        keyed.merge_by_key(stored, batch, ["key"], ["seq"]),
        [("a", 2, None), *other_rows],
    )
    merged = keyed.merge_by_key(stored, batch, ["key"], ["seq"], keep_newer=True)
    assert_rows(merged, [("a", 9, "old"), *other_rows])


def test_null_in_required_column_raises(build):
    df = build.frame([("a", 1), (None, 2)], "key string, value int")
    with pytest.raises(PySparkException, match="key must not be null"):
        keyed.require_not_null(df, ["key"]).collect()


def test_tagged_union_pads_with_nulls(build):
    dfs = {
        "x": build.frame([(1, 2)], "a int, b int"),
        "y": build.frame([(3, 4)], "c int, a int"),
    }
    assert_rows(
        unions.union_tagged("part", dfs), [("x", 1, 2, None), ("y", 4, None, 3)]
    )


@pytest.mark.parametrize("bucket_width", [None, 1, 7])
def test_running_totals_are_independent_of_bucket_width(build, bucket_width):
    rng = Random(1)
    amounts = [None, -1, 5]
    rows = [
        (key, t, rng.choice(amounts)) for key in "ab" for t in rng.sample(range(60), 25)
    ]
    bucket = bucket_width and floor(col("time") / bucket_width)
    df = build.frame(rows, "key string, time int, amount int")
    expected = [
        (*r, sum(n or 0 for k, t, n in rows if k == r[0] and t <= r[1])) for r in rows
    ]
    assert_rows(
        ordered.with_running_totals(df, ["key"], "time", {"sum": "amount"}, bucket),
        expected,
    )


def test_consecutive_pairs_span_empty_buckets(build):
    values = {"a": [-11, -10, 0, 1, 9, 10, 95], "b": [3], "c": [4, 50]}
    df = build.frame(
        [(key, v) for key in values for v in values[key]], "key string, v int"
    )
    pairs = ordered.consecutive_pairs(df, ["key"], "v", floor(col("v") / 10))
    assert_rows(
        pairs, [(key, *pair) for key in values for pair in pairwise(values[key])]
    )


def test_day_streaks_span_year_boundaries_but_not_gaps(build):
    rows = [("a", day(number)) for number in (0, 1, 2, 4)] + [("b", day(3))]
    df = build.frame(rows, "key string, d date")
    expected = [
        ("a", day(0), day(2), 3),
        ("a", day(4), day(4), 1),
        ("b", day(3), day(3), 1),
    ]
    assert_rows(ordered.find_day_streaks(df, ["key"], "d"), expected)


def test_rows_are_numbered_across_partitions_with_skewed_sort_key(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = spark.range(1000).selectExpr("if(id < 700, 5, id % 10) AS time", "id")
    numbered = ordered.with_row_number(
        df, ["time", "id"], "position", ScratchSpace(spark, "test")
    )
    expected = [
        (*row, position) for position, row in enumerate(sorted(df.collect()), 1)
    ]
    assert [tuple(row) for row in numbered.collect()] == expected
    partition_sizes = numbered.groupBy(spark_partition_id()).count().collect()
    assert max(size["count"] for size in partition_sizes) < 400


def test_hot_keys_are_counted_across_inputs_and_sorted_by_frequency(build, monkeypatch):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 2)
    left = build.frame(zip("aabbbcc"), "key string")
    right = build.frame(zip([*"aa", *[None] * 9]), "key string")
    assert skew.find_hot_keys("key", left, right) == ["a", "b"]
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 1)
    assert skew.find_hot_keys("key", left, right) == ["a"]


@pytest.mark.parametrize("hot_key_rows", [0, 30, 1000])
def test_asof_join_matches_brute_force_search(build, monkeypatch, hot_key_rows):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", hot_key_rows)
    rng = Random(2)

    def random_time():
        return at("00:00") + timedelta(hours=6 * rng.randrange(40))

    left = [(rng.choice("abc"), random_time()) for _ in range(60)] + [
        (None, random_time()),
        ("a", None),
    ]
    right = [(rng.choice("ab"), random_time(), rng.randrange(9)) for _ in range(30)]

    def find_match(key, as_of):
        candidates = [(t, v) for k, t, v in right if k == key and as_of and t <= as_of]
        return max(candidates, key=lambda row: (row[0], -row[1]), default=(None, None))

    joined = timeline.asof_join(
        build.frame(left, "key string, asked timestamp_ntz"),
        build.frame(right, "key string, found timestamp_ntz, value int"),
        "key",
        "asked",
        "found",
    )
    assert_rows(joined, [(*row, *find_match(*row)) for row in left])


def test_broadcasts_only_within_row_limit(spark):
    df, lookup_df = spark.range(100), spark.range(10)
    assert "BroadcastHashJoin" in get_executed_plan(
        df.join(joins.broadcast_if_small(lookup_df, 10), "id")
    )
    assert "Broadcast" not in get_executed_plan(
        df.join(joins.broadcast_if_small(lookup_df, 9), "id")
    )


def test_lookup_join_allows_aqe_skew_handling(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    df = spark.range(0, 50_000, 1, 8).selectExpr("if(id % 50 = 0, id, 0) AS key", "id")
    joined = joins.lookup_join(df, df.groupBy("key").count(), ["key"])
    assert "skew=true" in get_executed_plan(joined)


PERCENTS = (0, 5, 7, 50, 95, 100)
FRACTIONS = {f"p{percent}": percent / 100 for percent in PERCENTS}


def expected_percentiles(values: list) -> list:
    return [
        sorted(values)[max(0, (len(values) * percent + 99) // 100 - 1)]
        for percent in PERCENTS
    ]


def test_percentiles_use_nearest_rank_for_every_group_size(build):
    sizes = range(1, 121)
    rows = [(size, value) for size in sizes for value in [None, *range(size)]]
    counts = percentiles.count_values(
        build.frame(rows, "size int, value int"), ["size"], "value"
    )
    result = percentiles.percentiles(counts, ["size"], "value", FRACTIONS)
    assert_rows(
        result, [(size, size, *expected_percentiles(range(size))) for size in sizes]
    )


@pytest.mark.parametrize("values_per_task", [20, 200, 201])
def test_overall_percentiles_are_exact_within_and_above_per_task_limit(
    build, configure, monkeypatch, values_per_task
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    monkeypatch.setattr(percentiles, "VALUES_PER_TASK", values_per_task)
    rng = Random(3)
    values = [rng.uniform(-500, 500) for _ in range(200)] + [0.25] * 100
    counts = percentiles.count_values(
        build.frame(zip(values), "value double"), [], "value"
    )
    result = percentiles.overall_percentiles(counts, "value", FRACTIONS)
    assert list(result.values()) == expected_percentiles(values)
