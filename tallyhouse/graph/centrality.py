"""Node centrality measures: PageRank, hop distance from the hub, and k-core membership."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from tallyhouse.graph.model import REPO, Graph
from tallyhouse.runtime.scratch import ScratchSpace

CHECKPOINT_INTERVAL = 5


def compute_page_rank(
    graph: Graph, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return each node's ``links`` and ``score`` after exactly ``iterations``; scores sum to 1."""
    uniform_score = 1 / max(graph.nodes.count(), 1)
    contribution = (col("score") / col("links")).alias("share")
    new_score = ((1 - damping) * uniform_score + damping * F.sum("share")).alias(
        "score"
    )
    scores = graph.nodes.select("id", "links", lit(uniform_score).alias("score"))
    for iteration in range(iterations):
        if iteration and iteration % CHECKPOINT_INTERVAL == 0:
            scores = graph.keep(scores)
        messages = graph.send(scores.select("id", "links", contribution))
        scores = messages.groupBy("id", "links").agg(new_score)
    return graph.named(scores, "links", "score")


def compute_hop_distances(graph: Graph) -> DataFrame:
    """Return each node's ``hops`` from the highest-degree repository, or null if unreachable.

    The graph is bipartite, so a level's neighbours are in either the previous or the next level.
    The breadth-first search therefore never has to read the full visited set.
    """
    levels = ScratchSpace(graph.spark, "levels", graph.scratch.folder)
    source_node = graph.nodes_of(REPO).orderBy(desc("links"), "name").limit(1)
    frontier = source_node.select("id", "links")
    previous_level = source_node.limit(0)
    for hops in count():
        level = levels.keep(frontier.withColumn("hops", lit(hops)))
        if level.isEmpty():
            break
        neighbours = graph.send(level.drop("hops")).distinct()
        frontier = neighbours.join(previous_level, ["id", "links"], "left_anti")
        previous_level = level
    return graph.named(levels.read_all(level.schema), "hops", how="left")


def find_k_core(graph: Graph, k: int = 3) -> DataFrame:
    """Return the nodes of the k-core with their degrees in the core and in the full graph.

    Repeatedly remove nodes with degree below ``k`` and send their neighbours a decrement, until
    no such nodes remain. Each edge carries at most one decrement in each direction.
    """
    core_degree = col("core_links")
    core_nodes = graph.nodes.select("id", "links", col("links").alias("core_links"))
    while not (pruned_nodes := core_nodes.filter(core_degree < k)).isEmpty():
        decrements = graph.send(pruned_nodes.withColumn("core_links", lit(-1)))
        # Removed nodes sum to a negative degree, and nodes at zero have no neighbours to update.
        core_nodes = graph.keep(
            core_nodes.filter(core_degree >= k)
            .unionByName(decrements)
            .groupBy("id", "links")
            .agg(F.sum(core_degree).alias("core_links"))
            .filter(core_degree > 0)
        )
    return graph.named(core_nodes, "core_links", "links").withColumnRenamed(
        "links", "all_links"
    )
