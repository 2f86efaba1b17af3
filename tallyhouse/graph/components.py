"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    floor,
    greatest,
    least,
    lit,
    log2,
    min_by,
    pmod,
    when,
    xxhash64,
)

from tallyhouse.functions.values import min_where
from tallyhouse.graph.model import ACTOR, REPO, Graph
from tallyhouse.operators.joins import lookup_join
from tallyhouse.runtime.scratch import materialize

DEGREE_BUCKETS = 64


def find_connected_components(graph: Graph) -> DataFrame:
    """Return each node with its component's label (the minimum repository name) and size."""
    kind = col("kind")
    nodes = graph.nodes.withColumn("id", _encode_id_with_degree("id", "links"))
    members = graph.keep(
        nodes.join(_compute_component_labels(graph), "id").select(
            "kind", "name", "leader"
        )
    )
    summaries = members.groupBy("leader").agg(
        min_where(kind == REPO, "name").alias("component"),
        count_if(kind == ACTOR).alias("component_actors"),
        count_if(kind == REPO).alias("component_repos"),
    )
    return materialize(lookup_join(members, summaries, ["leader"]).drop("leader"))


def _compute_component_labels(graph: Graph) -> DataFrame:
    """Assign each ``id`` a ``leader`` that nodes share if and only if they are connected.

    Each round contracts nodes with the same leader and shrinks the graph by a constant factor on
    average, so the number of rounds is logarithmic regardless of the graph's diameter.
    """
    endpoints = (
        _encode_id_with_degree(kind, f"{kind}_links") for kind in (ACTOR, REPO)
    )
    edges = graph.edges.select(*endpoints).toDF("one", "other")
    leaders_by_round = []
    while not leaders_by_round or not edges.isEmpty():
        leaders_by_round.append(
            graph.keep(_choose_leaders(edges, seed=len(leaders_by_round)))
        )
        edges = graph.keep(_contract_edges(edges, leaders_by_round[-1]))

    # Compose the mappings in reverse, smallest first, so each join is only as large as its round.
    labels = leaders_by_round.pop()
    for leaders in reversed(leaders_by_round):
        joined = leaders.join(labels.toDF("leader", "final"), "leader", "left")
        labels = joined.select("id", coalesce("final", "leader").alias("leader"))
    return labels


def _encode_id_with_degree(id_col: str, degree_col: str) -> Column:
    """Encode a node id with ``floor(log2(degree))`` in the low bits."""
    return col(id_col) * DEGREE_BUCKETS + floor(log2(degree_col))


def _random_priority(id_col: str, seed: int) -> Column:
    """Return a priority that is lowest for hubs, so their neighbours contract into them at once.

    A seeded hash breaks ties within a degree bucket.
    """
    return (
        pmod(xxhash64(lit(seed), id_col), lit(2**48))
        - col(id_col) % DEGREE_BUCKETS * 2**48
    )


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Pick each node's leader by lowest priority value among the node and its neighbours."""
    node_priority = _random_priority("one", seed)
    neighbour_priority = _random_priority("other", seed)
    leader = when(neighbour_priority < node_priority, col("other")).otherwise(
        col("one")
    )
    return (
        edges.union(edges.select("other", "one"))
        .groupBy("one")
        .agg(min_by("other", neighbour_priority).alias("other"))
        .select(col("one").alias("id"), leader.alias("leader"))
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    return (
        edges.join(leaders.toDF("one", "a"), "one")
        .join(leaders.toDF("other", "b"), "other")
        .filter(col("a") != col("b"))
        .select(least("a", "b").alias("one"), greatest("a", "b").alias("other"))
        .distinct()
    )
