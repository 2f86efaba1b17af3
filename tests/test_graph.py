"""Test graph algorithms against pure-Python references, with shards small enough to split every hub."""

from collections import Counter, defaultdict
from itertools import combinations, product
from random import Random

import pytest

from tallyhouse.graph import centrality, queries, similarity
from tallyhouse.graph.communities import detect_communities
from tallyhouse.graph.components import find_connected_components
from tallyhouse.graph.model import Graph
from tests.comparing import assert_rows, connect

EDGE_SCHEMA = "actor string, repo string"


def generate_edges() -> set[tuple[str, str]]:
    """Generate random edges plus a hub repository, three bots (two identical), mirrors and an isolated pair."""
    rng = Random(4)
    edges = {(f"a{rng.randrange(60)}", f"r{rng.randrange(40)}") for _ in range(110)}
    edges |= {(f"a{i}", "hub") for i in range(45)}
    edges |= set(product(["twin1", "twin2"], [f"r{i}" for i in range(12)]))
    edges |= {("crawler", f"r{i}") for i in range(5, 40)}
    edges |= set(product(["a1", "a2", "a3", ""], ["mirror1", "mirror2", "a1"]))
    return edges | {("alone", "alone")}


EDGES = generate_edges()


def build_adjacency(edges) -> dict[tuple, set[tuple]]:
    adjacency = defaultdict(set)
    for actor, repo in edges:
        adjacency["actor", actor].add(("repo", repo))
        adjacency["repo", repo].add(("actor", actor))
    return adjacency


ADJACENCY = build_adjacency(EDGES)


@pytest.fixture(scope="module")
def graph(spark):
    with Graph(
        spark.createDataFrame(sorted(EDGES) * 2, EDGE_SCHEMA), links_per_shard=4
    ) as sharded_graph:
        yield sharded_graph


def compute_repo_overlaps(min_contributors: int = 1):
    repos = sorted(
        n for n in ADJACENCY if n[0] == "repo" and len(ADJACENCY[n]) >= min_contributors
    )
    for a, b in combinations(repos, 2):
        shared_count = len(ADJACENCY[a] & ADJACENCY[b])
        yield a[1], b[1], shared_count, shared_count / len(ADJACENCY[a] | ADJACENCY[b])


def test_page_rank(graph):
    scores = dict.fromkeys(ADJACENCY, 1 / len(ADJACENCY))
    for _ in range(7):
        contributions = {node: scores[node] / len(ADJACENCY[node]) for node in scores}
        incoming_rank = {
            node: sum(map(contributions.get, ADJACENCY[node])) for node in scores
        }
        scores = {
            node: 0.15 / len(scores) + 0.85 * incoming_rank[node] for node in scores
        }
    rows = centrality.compute_page_rank(graph, iterations=7).collect()
    assert {(row.kind, row.name): row.score for row in rows} == pytest.approx(scores)


def test_hop_distances(graph):
    hops = {("repo", "hub"): 0}
    queue = [("repo", "hub")]
    for node in queue:
        for neighbour in ADJACENCY[node] - hops.keys():
            hops[neighbour] = hops[node] + 1
            queue.append(neighbour)
    assert_rows(
        centrality.compute_hop_distances(graph),
        [(*node, hops.get(node)) for node in ADJACENCY],
    )


def compute_k_core(adjacency: dict, k: int) -> list[tuple]:
    core_nodes = set(adjacency)
    while low_degree_nodes := {
        node for node in core_nodes if len(adjacency[node] & core_nodes) < k
    }:
        core_nodes -= low_degree_nodes
    return [
        (*node, len(adjacency[node] & core_nodes), len(adjacency[node]))
        for node in core_nodes
    ]


@pytest.mark.parametrize("k", [1, 3, 9])
def test_k_core(graph, k):
    assert_rows(centrality.find_k_core(graph, k), compute_k_core(ADJACENCY, k))


def test_finds_pairs_with_at_least_two_shared_contributors(graph, monkeypatch):
    monkeypatch.setattr(similarity, "REPOSITORIES_PER_BLOCK", 3)
    expected = [pair for pair in compute_repo_overlaps() if pair[2] >= 2]
    assert_rows(similarity.find_shared_contributor_pairs(graph), expected)


@pytest.mark.parametrize("threshold", [0.25, 0.6, 1.0])
def test_finds_pairs_meeting_jaccard_threshold(graph, monkeypatch, threshold):
    monkeypatch.setattr(similarity, "REPOSITORIES_PER_BLOCK", 3)
    expected = [
        (a, b, jaccard)
        for a, b, _, jaccard in compute_repo_overlaps(3)
        if jaccard >= threshold
    ]
    assert expected
    assert_rows(similarity.find_similar_repositories(graph, threshold), expected)


def test_high_degree_actor_does_not_cause_pair_explosion(spark):
    # Generating all pairs of the crawler's repositories would produce about 5,000,000,000 rows.
    actor_expr = "explode(array('crawler', 'a' || id, 'a' || (id + 1))) AS actor"
    with Graph(
        spark.range(100_000).selectExpr(actor_expr, "string(id) AS repo")
    ) as skewed_graph:
        assert similarity.find_shared_contributor_pairs(skewed_graph).count() == 99_999
        assert similarity.find_similar_repositories(skewed_graph).isEmpty()


def test_connected_components_on_long_chain(build):
    chain_edges = [
        (f"a{i}", f"r{i + offset:04d}") for i in range(500) for offset in (0, 1)
    ]
    with Graph(build.frame([*chain_edges, ("r0000", "x")], EDGE_SCHEMA)) as chain_graph:
        nodes_df = find_connected_components(chain_graph).drop("name")
    result_df = nodes_df.groupBy(*nodes_df.columns).count()
    expected = [("actor", "r0000", 500, 501, 500), ("repo", "r0000", 500, 501, 501)]
    assert_rows(result_df, [*expected, ("actor", "x", 1, 1, 1), ("repo", "x", 1, 1, 1)])


def test_communities_linked_by_hub_and_bot_are_not_merged(build):
    rng, teams = Random(5), "ABCDE"
    members = list(product(teams, range(12)))
    edges = [
        (f"{t}{a}", f"{t}/{r}") for t, a in members for r in rng.sample(range(6), 4)
    ]
    edges += [(f"{team}{i}", "hub") for team in teams for i in range(4)]
    edges += [("machine", f"{team}/{i}") for team in teams for i in range(2)]
    with Graph(build.frame(edges, EDGE_SCHEMA), links_per_shard=4) as connected_graph:
        rows = detect_communities(connected_graph).collect()
    assignments = {(row.name[0], row.community) for row in rows if row.name[0] in teams}
    assert (
        len(assignments)
        == len({community for _, community in assignments})
        == len(teams)
    )


def test_large_communities_are_not_split(build):
    rng = Random(7)
    members = product("ABCDEFGH", range(6000), range(4))
    edges = [
        (f"{team}{actor}", f"{team}/{rng.randrange(3000)}")
        for team, actor, _ in members
    ]
    with Graph(build.frame(edges, EDGE_SCHEMA)) as team_graph:
        assignments = (
            detect_communities(team_graph)
            .selectExpr("left(name, 1)", "community")
            .distinct()
            .collect()
        )
    assert sorted(team for team, _ in assignments) == list("ABCDEFGH")


def load_sample_edges(sample_dir: str) -> list[tuple[str, str]]:
    sql = "SELECT actor, repo FROM stored_pushes UNION SELECT actor, repo FROM stored_pull_requests"
    with connect(sample_dir) as connection:
        return connection.sql(sql).fetchall()


def test_k_core_on_sample_data(spark, sample_dir):
    expected = compute_k_core(build_adjacency(load_sample_edges(sample_dir)), 3)
    assert_rows(queries.collaboration_core(spark, sample_dir), expected)


def test_communities_have_high_modularity_on_sample_data(spark, sample_dir):
    edges = load_sample_edges(sample_dir)
    rows = queries.contributor_communities(spark, sample_dir).collect()
    community_by_node = {(row.kind, row.name): row.community for row in rows}
    assert len(rows) == len(build_adjacency(edges))
    edge_communities = [
        (community_by_node["actor", actor], community_by_node["repo", repo])
        for actor, repo in edges
    ]
    volumes = Counter(community for pair in edge_communities for community in pair)
    null_model_fraction = sum(
        (volume / 2 / len(edges)) ** 2 for volume in volumes.values()
    )
    assert (
        sum(a == b for a, b in edge_communities) / len(edges) - null_model_fraction
        > 0.7
    )
