"""Connected components of a graph with integer node ids, labelled by their minimum id."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, min_by, xxhash64

from tallyhouse.llm.support.arrays import label_components
from tallyhouse.llm.support.frames import Steps
from tallyhouse.operators.joins import lookup_join

MAX_LOCAL_EDGES = 200_000


def connected_components(
    edges: DataFrame, checkpoints: Steps, remainder_links: int = MAX_LOCAL_EDGES
) -> DataFrame:
    """Return ``node`` and ``component_id`` for every id in the two-column edge list ``edges``.

    Each iteration merges the nodes that choose the same neighbour. It uses only partial aggregates,
    so high-degree nodes cause no skew. Once at most ``remainder_links`` edges remain between the
    merged nodes, a single task resolves them, which avoids a long tail of small iterations.
    """
    edges = edges.toDF("node", "other")
    leader_mappings = []
    while not leader_mappings or edges.count() > remainder_links:
        leader_mappings.append(
            checkpoints.keep(_choose_leaders(edges, len(leader_mappings)))
        )
        edges = checkpoints.keep(_contract_edges(edges, leader_mappings[-1]))

    labels = edges.coalesce(1).mapInArrow(
        _merge_remaining_components, "node long, leader long"
    )
    for leaders in reversed(leader_mappings):
        joined = leaders.join(labels.toDF("leader", "final"), "leader", "left")
        labels = joined.select("node", coalesce("final", "leader").alias("leader"))
    return labels.toDF("node", "component_id")


def _choose_leaders(edges: DataFrame, iteration: int) -> DataFrame:
    """Map each node to the leader it is merged into.

    Even iterations choose the minimum id, which collapses a cluster of duplicates in one step. Odd
    iterations choose by hash, which shortens any long path by a constant factor. Both preserve a
    component's minimum id.
    """
    neighbours = edges.union(edges.select("other", "node"))
    if iteration % 2 == 0:
        return neighbours.groupBy("node").agg(
            least("node", F.min("other")).alias("leader")
        )
    choices = (
        neighbours.union(neighbours.select("node", "node"))
        .groupBy("node")
        .agg(min_by("other", xxhash64(lit(iteration), "other")).alias("choice"))
    )
    leaders = choices.groupBy("choice").agg(F.min("node").alias("leader"))
    return lookup_join(choices, leaders, ["choice"]).select("node", "leader")


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    return (
        edges.join(leaders.toDF("node", "a"), "node")
        .join(leaders.toDF("other", "b"), "other")
        .filter(col("a") != col("b"))
        .select(greatest("a", "b").alias("node"), least("a", "b").alias("other"))
        .distinct()
    )


def _merge_remaining_components(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if endpoints := [np.stack([batch["node"], batch["other"]]) for batch in batches]:
        nodes, (src, dst) = np.unique(np.hstack(endpoints), return_inverse=True)
        leaders = nodes[label_components(len(nodes), src, dst)]
        yield pa.record_batch({"node": nodes, "leader": leaders})
