"""Graph queries that run against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.graph import centrality, similarity
from tallyhouse.graph.communities import detect_communities
from tallyhouse.graph.components import find_connected_components
from tallyhouse.graph.model import Graph
from tallyhouse.sources.dataset import Dataset


def collaboration_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of the user-repository graph."""
    with _build_activity_graph(spark, data_dir) as graph:
        return find_connected_components(graph)


def repository_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PageRank of every user and repository."""
    with _build_activity_graph(spark, data_dir) as graph:
        return centrality.compute_page_rank(graph)


def collaboration_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's hop distance from the highest-degree repository."""
    with _build_activity_graph(spark, data_dir) as graph:
        return centrality.compute_hop_distances(graph)


def collaboration_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the k-core: the users and repositories left after pruning low-degree nodes."""
    with _build_activity_graph(spark, data_dir) as graph:
        return centrality.find_k_core(graph)


def contributor_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return densely connected communities of users and repositories."""
    with _build_activity_graph(spark, data_dir) as graph:
        return detect_communities(graph)


def shared_contributor_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all repository pairs with at least two pushers in common."""
    with Graph(Dataset(spark, data_dir).pushes) as graph:
        return similarity.find_shared_contributor_pairs(graph)


def approx_similar_repositories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return repository pairs with similar pusher sets (e.g. mirrors), with no false negatives."""
    with Graph(Dataset(spark, data_dir).pushes) as graph:
        return similarity.find_similar_repositories(graph)


def _build_activity_graph(spark: SparkSession, data_dir: str) -> Graph:
    return Graph(Dataset(spark, data_dir).facts.activity())
