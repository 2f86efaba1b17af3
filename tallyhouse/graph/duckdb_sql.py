"""DuckDB reference queries for testing the graph analyses that can be expressed in SQL."""

from tallyhouse.plans import duckdb_sql as plans

_GRAPH_CTES = f"""
links AS (
    SELECT DISTINCT {{'kind': 'actor', 'name': actor}} AS a, {{'kind': 'repo', 'name': repo}} AS b
    FROM ({plans.STORED_FACTS})),
arcs AS MATERIALIZED (SELECT a AS node, b AS neighbour FROM links UNION ALL SELECT b, a FROM links),
nodes AS MATERIALIZED (SELECT node, count(*) AS links FROM arcs GROUP BY node)"""

_OVERLAPS = """
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY repo) AS size
    FROM (SELECT DISTINCT repo, actor FROM stored_pushes))
SELECT a.repo AS repo_a, b.repo AS repo_b, least(a.size, b.size) AS smaller_size,
       count(*) AS shared_actors, count(*) / (a.size + b.size - count(*)) AS jaccard
FROM members AS a JOIN members AS b ON a.actor = b.actor AND a.repo < b.repo
GROUP BY a.repo, b.repo, a.size, b.size"""

COLLABORATION_COMPONENTS = f"""
WITH RECURSIVE {_GRAPH_CTES},
labels(node, component) USING KEY (node) AS (
    SELECT node, min(if(node.kind = 'repo', node.name, neighbour.name)) FROM arcs GROUP BY node
    UNION ALL
    SELECT neighbour, min(labels.component)
    FROM labels JOIN arcs USING (node) JOIN recurring.labels AS known ON known.node = neighbour
    WHERE labels.component < known.component GROUP BY neighbour)
SELECT node.kind AS kind, node.name AS name, component,
       count(*) FILTER (node.kind = 'actor') OVER (PARTITION BY component) AS component_actors,
       count(*) FILTER (node.kind = 'repo') OVER (PARTITION BY component) AS component_repos
FROM labels"""

_PAGE_RANK_ITERATIONS = ",".join(
    f"""
scores_{step + 1} AS MATERIALIZED (
    SELECT neighbour AS node, count(*) AS links,
           0.15 / (SELECT count(*) FROM nodes) + 0.85 * sum(previous.score / previous.links)
               AS score
    FROM scores_{step} AS previous JOIN arcs USING (node) GROUP BY neighbour)"""
    for step in range(20)
)

REPOSITORY_INFLUENCE = f"""
WITH {_GRAPH_CTES},
scores_0 AS (SELECT *, 1 / count(*) OVER () AS score FROM nodes), {_PAGE_RANK_ITERATIONS}
SELECT node.kind AS kind, node.name AS name, links, score FROM scores_20"""

COLLABORATION_DISTANCE = f"""
WITH RECURSIVE {_GRAPH_CTES},
reached(node, hops) USING KEY (node) AS (
    (SELECT node, 0 FROM nodes WHERE node.kind = 'repo' ORDER BY links DESC, node.name LIMIT 1)
    UNION ALL
    SELECT DISTINCT neighbour, hops + 1 FROM reached JOIN arcs USING (node)
    ANTI JOIN recurring.reached AS known ON known.node = neighbour)
SELECT node.kind AS kind, node.name AS name, hops FROM nodes LEFT JOIN reached USING (node)"""

SHARED_CONTRIBUTOR_PAIRS = f"""
SELECT repo_a, repo_b, shared_actors, jaccard FROM ({_OVERLAPS}) WHERE shared_actors >= 2"""

APPROX_SIMILAR_REPOSITORIES = f"""
SELECT repo_a, repo_b, jaccard AS similarity FROM ({_OVERLAPS})
WHERE smaller_size >= 3 AND jaccard >= 3 / 5"""
