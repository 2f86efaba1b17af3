"""What the queries return, as DuckDB SQL that the tests compare them with.

The SQL takes the obvious way, with all pairs and all windows, where the operators do not.
"""

from tallyhouse.llm.queries import URL_RULES
from tallyhouse.llm.support.words import WORD_PATTERN


def _lower(text: str) -> str:
    return (
        f"translate({text}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


def _words(text: str) -> str:
    return f"regexp_extract_all(coalesce({text}, ''), '{WORD_PATTERN}')"


def _reached(table: str, id_column: str) -> str:
    """Each ``id`` with every ``other`` one that the pairs in ``links`` connect it with."""
    return f"""
reached(id, other) AS (
    SELECT {id_column}, {id_column} FROM {table}
    UNION SELECT reached.id, links.other FROM reached JOIN links ON links.id = reached.other)"""


NEAR_DUPLICATE_DOCUMENTS = f"""
WITH RECURSIVE sets AS (
    SELECT doc_id, if(words = [], [], list_distinct(
        [array_to_string(words[i:i + 2], ' ') FOR i IN range(1, greatest(len(words) - 1, 2))]
    )) AS shingles
    FROM (SELECT doc_id, {_words(_lower("text"))} AS words FROM documents)),
members AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.doc_id AS id, b.doc_id AS other FROM members AS a JOIN members AS b USING (shingle)
    GROUP BY id, other, a.size, b.size HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))),
{_reached("documents", "doc_id")}
SELECT doc_id, len(shingles) AS n_shingles, min(other) AS component_id, min(other) = doc_id AS kept
FROM sets JOIN reached ON id = doc_id GROUP BY doc_id, n_shingles"""

REPEATED_PASSAGES = f"""
WITH words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT doc_id, {_words("text")} AS words FROM documents)),
windows AS (
    SELECT *, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING) AS run
    FROM words),
repeats AS (
    SELECT *, len(run) = 20 AND row_number() OVER (PARTITION BY run ORDER BY doc_id, place) > 1
              AS starts_repeat
    FROM windows),
judged AS (
    SELECT *, bool_or(starts_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING)
              AS removed
    FROM repeats)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), ''))
           AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id"""

NEAR_DUPLICATE_EMBEDDINGS = f"""
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])
      AND list_bool_or([x <> 0 FOR x IN embedding])),
links AS (
    SELECT a.vec_id AS id, b.vec_id AS other FROM usable AS a JOIN usable AS b USING (label)
    WHERE id <> other AND list_cosine_similarity(a.vector, b.vector) >= 0.93),
{_reached("embeddings", "vec_id")}
SELECT id AS vec_id, (SELECT count(*) FROM links WHERE links.id = reached.id) AS n_links,
       min(other) AS component_id, min(other) = id AS kept
FROM reached GROUP BY id"""

URL_VERDICTS = f"""
WITH rules(verdict, name, prefix) AS (VALUES {", ".join(map(str, URL_RULES))}),
parts AS (
    SELECT page_id, {_lower("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT page_id, host, path, name || prefix AS rule, coalesce(verdict, 'allow') AS verdict
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || name) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1"""
