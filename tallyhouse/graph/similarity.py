"""Exact set-similarity joins on repository contributors, without comparing all pairs.

A self-join on actor is quadratic in actor degree, which is high for automated accounts. Both
searches use prefix filtering instead (Bayardo, Ma and Srikant, 2007): with each repository's
actors sorted by ascending degree, two repositories with enough overlap must share an actor in
their prefixes. High-degree actors are only looked up to verify the resulting candidate pairs.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, least, struct

from tallyhouse.graph.model import ACTOR, REPO, Graph
from tallyhouse.operators.joins import (
    explode_shards,
    lookup_join,
    assign_shard,
    shard_count,
)
from tallyhouse.operators.ordered import with_running_totals
from tallyhouse.runtime.scratch import materialize

REPOSITORIES_PER_BLOCK = 500


def find_shared_contributor_pairs(graph: Graph) -> DataFrame:
    """Return all repository pairs with two or more ``shared_actors``, and their ``jaccard``.

    Each repository's highest-degree actor is excluded from candidate generation.
    """
    edges = _filter_multi_repo_actor_edges(graph)
    top_actors = edges.groupBy(REPO).agg(
        F.max(struct("actor_links", ACTOR)).alias("widest")
    )
    prefixes = graph.keep(
        lookup_join(edges, top_actors, [REPO]).filter("actor <> widest.actor")
    )

    # Of the two excluded actors, only the lower-degree one can belong to both repositories.
    actor_to_check = least("a.widest", "b.widest")[ACTOR]
    repo_to_check = expr("if(a.widest < b.widest, b.repo, a.repo)")
    pairs = (
        _block_join_on_actor(prefixes, prefixes)
        .filter("a.repo < b.repo")
        .groupBy(
            *_pair_columns(), actor_to_check.alias(ACTOR), repo_to_check.alias(REPO)
        )
        .count()
        .join(edges, [ACTOR, REPO], "left")
        .withColumn(
            "shared_actors", col("count") + isnotnull("actor_links").cast("long")
        )
        .filter(col("shared_actors") >= 2)
    )
    return _with_repo_names(
        graph, pairs.withColumn("jaccard", _jaccard()), "shared_actors", "jaccard"
    )


def find_similar_repositories(
    graph: Graph, threshold: float = 0.6, min_contributors: int = 3
) -> DataFrame:
    """Return all repository pairs whose Jaccard ``similarity`` is at least ``threshold``."""
    # Express the threshold as the fraction p / q so that all comparisons use integers.
    p, q = Fraction(threshold).limit_denominator(1000).as_integer_ratio()
    repo_degree = col("repo_links")
    remaining = col("remaining")
    edges = _filter_multi_repo_actor_edges(graph).filter(
        repo_degree >= min_contributors
    )

    # Actors of equal degree form one tier, so a window has at most sqrt(2 * edge count) rows. A
    # pair's overlap is bounded by the actors remaining from the tier of its first shared actor.
    tiers = (
        edges.groupBy(REPO, "actor_links")
        .count()
        .withColumn("rank", -col("actor_links"))
    )
    tiers = with_running_totals(tiers, [REPO], "rank", {"remaining": "count"}).drop(
        "rank", "count"
    )
    ranked_edges = lookup_join(edges, tiers, [REPO, "actor_links"])
    probe_prefixes = graph.keep(ranked_edges.filter(remaining * q >= repo_degree * p))
    index_prefixes = probe_prefixes.filter(remaining * (p + q) >= repo_degree * 2 * p)

    def meets_threshold(overlap_col: str) -> Column:
        return col(overlap_col) * (p + q) >= col("sizes") * p

    candidates = (
        _block_join_on_actor(index_prefixes, probe_prefixes)
        .filter("(a.repo_links, a.repo) < (b.repo_links, b.repo)")
        .select(*_pair_columns(), least("a.remaining", "b.remaining").alias("at_most"))
        .filter(meets_threshold("at_most"))
        .drop("at_most")
        .distinct()
    )
    repo_actors = edges.select(REPO, ACTOR)
    pairs = (
        candidates.withColumn(REPO, col("one"))
        .join(repo_actors, REPO)
        .withColumn(REPO, col("other"))
        .join(repo_actors, [REPO, ACTOR], "left_semi")
        .groupBy(*candidates.columns)
        .agg(count("*").alias("shared_actors"))
        .filter(meets_threshold("shared_actors"))
    )
    return _with_repo_names(
        graph, pairs.withColumn("similarity", _jaccard()), "similarity"
    )


def _filter_multi_repo_actor_edges(graph: Graph) -> DataFrame:
    return graph.edges.filter(col("actor_links") > 1)


def _block_join_on_actor(left: DataFrame, right: DataFrame) -> DataFrame:
    """Join left and right edges on actor, returning each match as structs ``a`` and ``b``.

    An actor's left edges are split into blocks that join its right edges in separate tasks. The
    partition count is fixed because adaptive execution would size tasks by their small input.
    """
    num_blocks = shard_count("actor_links", REPOSITORIES_PER_BLOCK)
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def partition_by_block(edges: DataFrame, alias: str, block: Column) -> DataFrame:
        repo_struct = struct(*edges.drop(ACTOR, "actor_links").columns).alias(alias)
        blocked_edges = edges.select(ACTOR, block.alias("block"), repo_struct)
        return blocked_edges.repartition(num_partitions, ACTOR, "block")

    a = partition_by_block(left, "a", assign_shard(REPO, num_blocks))
    b = partition_by_block(right, "b", explode_shards(num_blocks))
    return a.join(b.hint("merge"), [ACTOR, "block"]).select("a", "b")


def _pair_columns() -> list[Column]:
    """Return columns for a candidate pair's repository ids and the sum of their degrees."""
    degree_sum = col("a.repo_links") + col("b.repo_links")
    return [
        col("a.repo").alias("one"),
        col("b.repo").alias("other"),
        degree_sum.alias("sizes"),
    ]


def _jaccard() -> Column:
    return col("shared_actors") / (col("sizes") - col("shared_actors"))


def _with_repo_names(graph: Graph, pairs: DataFrame, *metric_cols: str) -> DataFrame:
    repo_names = graph.nodes_of(REPO).select("id", "name")
    return materialize(
        pairs.join(repo_names.toDF("one", "a"), "one")
        .join(repo_names.toDF("other", "b"), "other")
        .selectExpr("least(a, b) AS repo_a", "greatest(a, b) AS repo_b", *metric_cols)
    )
