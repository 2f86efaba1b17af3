"""The collaboration graph as DataFrames, with the message-passing step its algorithms share."""

from __future__ import annotations

from functools import cached_property
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, monotonically_increasing_id

from tallyhouse.operators.joins import explode_shards, assign_shard, shard_count
from tallyhouse.runtime.scratch import ScratchSpace, materialize

ACTOR, REPO = "actor", "repo"

EDGES_PER_SHARD = 50_000
EDGES_PER_PARTITION = 2_000_000


class Graph:
    """A bipartite graph of the input's distinct (``actor``, ``repo``) pairs, with numeric ids.

    ``nodes`` has ``kind``, ``name``, ``links`` (the degree) and ``id``. ``edges`` has the ids
    ``actor`` and ``repo`` with their degrees ``actor_links`` and ``repo_links``. Both, along with
    any iteration checkpoints, are stored in the shared directory until the context manager exits.
    """

    def __init__(
        self, activity: DataFrame, links_per_shard: int = EDGES_PER_SHARD
    ) -> None:
        self.spark = activity.sparkSession
        self.links_per_shard = links_per_shard
        self.scratch = ScratchSpace(self.spark, "graph")
        self.keep = self.scratch.keep
        self._arcs: DataFrame | None = None

        edges = self.keep(activity.select(ACTOR, REPO).distinct())
        self.nodes = self.keep(
            edges.unpivot([], [ACTOR, REPO], "kind", "name")
            .groupBy("kind", "name")
            .agg(count("*").alias("links"))
            .withColumn("id", monotonically_increasing_id())
        )
        for kind in (ACTOR, REPO):
            endpoints = self.nodes_of(kind).selectExpr(
                f"name AS {kind}", "id", f"links AS {kind}_links"
            )
            edges = edges.join(endpoints, kind).drop(kind).withColumnRenamed("id", kind)
        self.edges = self.keep(edges)

    def __enter__(self) -> Graph:
        return self

    def __exit__(self, *exc_info) -> None:
        if self._arcs is not None:
            self._arcs.unpersist()
        self.scratch.remove()

    @cached_property
    def edge_count(self) -> int:
        return self.edges.count()

    def nodes_of(self, kind: str) -> DataFrame:
        return self.nodes.filter(col("kind") == kind)

    def send(self, senders: DataFrame) -> DataFrame:
        """Send each row to all neighbours of its node: ``id`` and ``links`` become the receiver's.

        To limit skew, a node's edges are sharded and its row is replicated to each shard, which
        spreads a high-degree node across many tasks.
        """
        num_shards = shard_count("links", self.links_per_shard)
        messages = senders.withColumn("shard", explode_shards(num_shards)).drop("links")
        return (
            messages.join(self._partitioned_arcs(), ["id", "shard"])
            .drop("id", "shard")
            .withColumnsRenamed({"receiver": "id", "receiver_links": "links"})
        )

    def named(
        self, node_values: DataFrame, *columns: str, how: str = "inner"
    ) -> DataFrame:
        """Join values to nodes on ``id`` and return ``kind``, ``name`` and ``columns``.

        The result is materialized so it remains readable after the graph is cleaned up.
        """
        joined = self.nodes.join(node_values.drop("links"), "id", how)
        return materialize(joined.select("kind", "name", *columns))

    def _partitioned_arcs(self) -> DataFrame:
        """Return edges in both directions, partitioned by sender and cached to avoid reshuffles."""
        if self._arcs is None:
            forward = self.edges.select(ACTOR, "actor_links", REPO, "repo_links")
            backward = self.edges.select(REPO, "repo_links", ACTOR, "actor_links")
            shard = assign_shard("receiver", shard_count("links", self.links_per_shard))
            self._arcs = (
                forward.union(backward)
                .toDF("id", "links", "receiver", "receiver_links")
                .select("id", shard.alias("shard"), "receiver", "receiver_links")
                .repartition(self._partition_count(2 * self.edge_count), "id", "shard")
                .sortWithinPartitions("id", "shard")
                .persist()
            )
        return self._arcs

    def _partition_count(self, num_arcs: int) -> int:
        parallelism = min(
            self.spark.sparkContext.defaultParallelism, num_arcs // self.links_per_shard
        )
        return max(1, parallelism, ceil(num_arcs / EDGES_PER_PARTITION))
