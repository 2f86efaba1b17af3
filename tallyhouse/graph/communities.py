"""Community detection on the bipartite graph of actors and repositories.

The objective is Barber's bipartite modularity: the fraction of edges within communities minus
the fraction expected at random. Plain label propagation lacks the second term, so one hub's
label can spread to the whole graph. With one side's labels fixed, each node on the other side
can be assigned its best community independently, so updates alternate between sides. Single-node
moves cannot join two halves of a community, so whole communities are merged between rounds.
"""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    max_by,
    stack,
    struct,
    xxhash64,
)

from tallyhouse.functions.values import min_where
from tallyhouse.graph.model import ACTOR, REPO, Graph
from tallyhouse.operators.joins import lookup_join
from tallyhouse.runtime.scratch import materialize


def detect_communities(graph: Graph) -> DataFrame:
    """Return each node with its ``community`` and that community's size.

    Communities are named after their highest-degree repository. Merging continues while modularity
    improves, and the best assignment is returned. A community never spans separate components.
    """
    # Labels break ties, so derive them from names: ids are not stable across runs.
    initial_labels = graph.nodes_of(REPO).select(
        "id", "links", xxhash64("name").alias("community")
    )
    actors = _propagate_labels(graph, initial_labels)
    repos = _propagate_labels(graph, actors)
    best_modularity = _compute_modularity(graph, repos)
    while True:
        merged_actors = _propagate_labels(graph, _merge(graph, actors, repos))
        merged_repos = _propagate_labels(graph, merged_actors)
        if (modularity := _compute_modularity(graph, merged_repos)) <= best_modularity:
            break
        actors = merged_actors
        repos = merged_repos
        best_modularity = modularity

    kind = col("kind")
    degree_desc_key = struct(-col("links"), "name")
    members = graph.nodes.join(actors.union(repos).select("id", "community"), "id")
    representative = coalesce(
        min_where(kind == REPO, degree_desc_key), F.min(degree_desc_key)
    )
    summaries = members.groupBy("community").agg(
        representative["name"].alias("namesake"),
        count_if(kind == ACTOR).alias("community_actors"),
        count_if(kind == REPO).alias("community_repos"),
    )
    return materialize(
        lookup_join(members, summaries, ["community"]).selectExpr(
            "kind",
            "name",
            "namesake AS community",
            "community_actors",
            "community_repos",
        )
    )


def _propagate_labels(graph: Graph, labels: DataFrame) -> DataFrame:
    """Given one side's ``labels``, assign the best community to each node on the other side.

    ``surplus`` is the node's edge count into that community minus the count expected at random.
    """
    expected_edges = col("links") / max(graph.edge_count, 1) * col("volume")
    ranking_key = struct((col("count") - expected_edges).alias("surplus"), "community")
    return graph.keep(
        graph.send(
            lookup_join(labels, _compute_community_volumes(labels), ["community"])
        )
        .groupBy("id", "links", "community", "volume")
        .count()
        .groupBy("id", "links")
        .agg(F.max(ranking_key).alias("best"))
        .select("id", "links", "best.*")
    )


def _compute_modularity(graph: Graph, latest_labels: DataFrame) -> Decimal:
    """Compute modularity from the side updated last. Decimals make the sum order-independent."""
    surplus = latest_labels.agg(F.sum(col("surplus").cast("decimal(28, 9)"))).first()[0]
    return (surplus or Decimal(0)) / max(graph.edge_count, 1)


def _merge(graph: Graph, actors: DataFrame, repos: DataFrame) -> DataFrame:
    """Merge communities and return the updated repository labels.

    Two communities merge if each is the other's best partner. Any community whose best partner
    is one of the two is merged with them.
    """
    candidates = graph.keep(_find_merge_candidates(graph, actors, repos))
    min_label = least("community", "partner")
    max_label = greatest("community", "partner")
    mutual_pairs = (
        candidates.withColumn(
            "is_mutual", count("*").over(Window.partitionBy(min_label, max_label)) == 2
        )
        .filter("is_mutual")
        .select("partner", min_label.alias("merged"))
    )
    label_mapping = candidates.join(mutual_pairs, "partner")
    merged_label = coalesce("merged", "community").alias("community")
    return repos.join(label_mapping, "community", "left").select(
        "id", "links", merged_label
    )


def _find_merge_candidates(
    graph: Graph, actors: DataFrame, repos: DataFrame
) -> DataFrame:
    """Find each community's merge ``partner`` with the largest positive modularity gain, if any."""
    both_directions = stack(lit(2), "community", "partner", "partner", "community")
    edge_counts = (
        graph.send(actors.withColumnRenamed("community", "partner"))
        .groupBy("id", "partner")
        .count()
        .join(repos, "id")
        .filter("community <> partner")
        .select(both_directions.alias("community", "partner"), "count")
        .groupBy("community", "partner")
        .agg(F.sum("count").alias("count"))
    )
    volumes = _compute_community_volumes(actors).join(
        _compute_community_volumes(repos), "community", "full"
    )
    own_volumes = volumes.toDF("community", "own_actors", "own_repos").fillna(0)
    partner_volumes = own_volumes.toDF("partner", "other_actors", "other_repos")
    total_edges = max(graph.edge_count, 1)
    expected_edges = col("own_actors") / total_edges * col("other_repos")
    expected_edges += col("other_actors") / total_edges * col("own_repos")
    return (
        lookup_join(
            lookup_join(edge_counts, own_volumes, ["community"]),
            partner_volumes,
            ["partner"],
        )
        .withColumn("gain", col("count") - expected_edges)
        .filter(col("gain") > 0)
        .groupBy("community")
        .agg(max_by("partner", struct("gain", "partner")).alias("partner"))
    )


def _compute_community_volumes(labels: DataFrame) -> DataFrame:
    return labels.groupBy("community").agg(F.sum("links").alias("volume"))
