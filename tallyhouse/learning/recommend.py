"""Recommend repositories that a user has not interacted with but their peers have.

Users are grouped by the repository owner they have the most events with (the ``circle`` column).
A repository's score for a group is a weighted average of its share of that group's interactions
(distinct user-repository pairs) and its share of all interactions.

This avoids a cross join of users and repositories. Scores depend only on the group, so there is one
ranked list per group and one global list. For a user with ``n`` repositories, the top ``k`` unseen
ones are within the first ``n + k`` entries of those two lists, so the result is exact.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    desc,
    explode,
    greatest,
    isnull,
    least,
    lit,
    min_by,
    sequence,
    struct,
)

from tallyhouse.functions.values import repository_owner
from tallyhouse.operators.joins import (
    attach_scalars,
    explode_shards,
    lookup_join,
    assign_shard,
    shard_count,
)
from tallyhouse.operators.ordered import with_row_number
from tallyhouse.operators.ranking import top_k_per_group
from tallyhouse.operators.unions import union_padded
from tallyhouse.periods import ONE_DAY, Days
from tallyhouse.plans.facts import Facts
from tallyhouse.runtime.scratch import ScratchSpace, materialize

POSITIONS_PER_PAGE = 10_000
READERS_PER_SHARD = 256


def recommend(
    facts: Facts, cutoff: date, k: int = 10, circle_weight: float = 0.5
) -> DataFrame:
    """Return each user's top ``k`` unseen repositories, using only activity before ``cutoff``."""
    history = facts.on_days(Days(last=cutoff - ONE_DAY)).activity()
    with ScratchSpace(history.sparkSession, "recommend") as scratch:
        interactions = scratch.keep(
            history.groupBy("actor", "repo").agg(count("*").alias("events"))
        )
        user_groups = scratch.keep(_assign_user_groups(interactions))
        by_group = interactions.join(user_groups, "actor").groupBy("circle", "repo")
        group_counts = scratch.keep(by_group.agg(count("*").alias("ties")))
        ranked_lists = _build_candidate_lists(group_counts, circle_weight, scratch)
        readers = union_padded(user_groups, user_groups.drop("circle"))
        bounds = scratch.keep(_compute_list_bounds(ranked_lists, readers))
        entries = _with_list_bounds(ranked_lists, bounds).withColumn(
            "shard", explode_shards(_shard_count(k))
        )
        candidates = (
            _positions_to_read(_with_list_bounds(readers, bounds), k)
            .join(entries, ["position", "shard"])
            .groupBy("actor", "repo")
            .agg(F.max("score").alias("score"))
            .join(interactions, ["actor", "repo"], "left_anti")
        )
        top_k = top_k_per_group(candidates, ["actor"], [desc("score"), "repo"], k)
        return materialize(top_k.select("actor", "place", "repo", "score"))


def _assign_user_groups(interactions: DataFrame) -> DataFrame:
    """Return each user's group (``circle``) and repository count (``repos``)."""
    return (
        interactions.groupBy("actor", repository_owner("repo").alias("owner"))
        .agg(F.sum("events").alias("events"), count("*").alias("repos"))
        .groupBy("actor")
        .agg(
            min_by("owner", struct(-col("events"), "owner")).alias("circle"),
            F.sum("repos").alias("repos"),
        )
    )


def _build_candidate_lists(
    group_counts: DataFrame, circle_weight: float, scratch: ScratchSpace
) -> DataFrame:
    """Concatenate the ranked lists by ``position``, with the global list (null circle) first."""
    repo_counts = group_counts.groupBy("repo").agg(F.sum("ties").alias("links"))
    global_list = attach_scalars(
        repo_counts, group_counts.agg(F.sum("ties").alias("total"))
    ).select("repo", ((1 - circle_weight) * col("links") / col("total")).alias("score"))
    group_totals = group_counts.groupBy("circle").agg(F.sum("ties").alias("total"))
    blended_score = col("score") + circle_weight * col("ties") / col("total")
    group_lists = lookup_join(
        lookup_join(group_counts, group_totals, ["circle"]), global_list, ["repo"]
    )
    all_lists = union_padded(
        group_lists.select("circle", "repo", blended_score.alias("score")), global_list
    )
    order = [asc_nulls_first("circle"), desc("score"), "repo"]
    return with_row_number(all_lists, order, "position", scratch)


def _compute_list_bounds(ranked_lists: DataFrame, readers: DataFrame) -> DataFrame:
    """Return each list's position bounds, reader count and total reader interactions."""
    return (
        union_padded(
            ranked_lists.select("circle", "position"), readers.select("circle", "repos")
        )
        .groupBy("circle")
        .agg(
            F.min("position").alias("first"),
            F.max("position").alias("last"),
            count("repos").alias("readers"),
            F.sum("repos").alias("reader_links"),
        )
    )


def _with_list_bounds(rows: DataFrame, bounds: DataFrame) -> DataFrame:
    is_global = isnull("circle")
    global_rows = attach_scalars(
        rows.filter(is_global), bounds.filter(is_global).drop("circle")
    )
    return lookup_join(rows, bounds, ["circle"]).unionByName(global_rows)


def _shard_count(k: int) -> Column:
    """Return the number of shards used to salt the join on ``position``.

    The join is skewed because every user reads the top of a list. Reading d entries further
    requires having d repositories, which bounds the reader count without an aggregation.
    """
    depth = greatest(col("position") - col("first") + 1 - k, lit(1))
    return shard_count(least("readers", col("reader_links") / depth), READERS_PER_SHARD)


def _positions_to_read(readers: DataFrame, k: int) -> DataFrame:
    """Return one row per user and candidate ``position`` in their two lists, with its ``shard``.

    Long position ranges are split into pages and repartitioned across tasks before being exploded.
    """
    last_position = least("last", col("first") + col("repos") + k - 1)
    page_end = least(last_position, col("page") + POSITIONS_PER_PAGE - 1)
    return (
        readers.withColumn(
            "page", explode(sequence("first", last_position, lit(POSITIONS_PER_PAGE)))
        )
        .repartition("actor", "page")
        .withColumn("position", explode(sequence("page", page_end)))
        .select(
            "actor", "position", assign_shard("actor", _shard_count(k)).alias("shard")
        )
    )
