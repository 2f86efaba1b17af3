from collections import defaultdict
from random import Random

import pyarrow as pa
import pytest

from tallyhouse.llm.lempel_ziv import parse_blocks
from tallyhouse.llm.substrings import (
    drop_duplicate_spans,
    find_duplicate_spans,
    remove_duplicate_spans,
)
from tests.comparing import assert_rows
from tests.llm import brute_force, texts
from tests.llm.brute_force import split_words
from tests.llm.texts import (
    DOC_TEXT_SCHEMA,
    EDGE_CASE_TEXTS,
    apply_random_edits,
    assign_random_ids,
    generate_words,
)


def factorize_blocks(window: int, *blocks: str) -> list[tuple]:
    block_records = [
        {"doc_id": id_, "start": 0, "text": text} for id_, text in enumerate(blocks)
    ]
    return list(zip(*parse_blocks(window, pa.array([block_records])), strict=True))


def test_parser_selects_longest_match_among_reference_blocks():
    assert factorize_blocks(2, "a b c x", "y a b c d e", "a b c d e z") == [
        (2, 0, 5, 1, 1)
    ]


def test_parser_finds_window_spanning_factor_boundary():
    assert factorize_blocks(3, "a b c d", "c d e", "a b c d e") == [
        (2, 0, 4, 0, 0),
        (2, 2, 3, 1, 0),
    ]


def test_matches_can_self_reference_but_not_span_block_boundaries():
    assert factorize_blocks(2, "x a", "b y", "a b a b a b") == [(2, 2, 4, 2, 0)]


@pytest.mark.parametrize("window, block_windows", [(2, 3), (7, 5), (20, 256)])
def test_spans_cover_exactly_the_repeated_windows_and_reference_earlier_source(
    build, window, block_windows
):
    rng = Random(window)
    passage = generate_words(rng, 90)
    long_doc = generate_words(rng, 20_000)
    corpus = [generate_words(rng, rng.randrange(80), vocabulary=2) for _ in range(60)]
    corpus += [apply_random_edits(rng, passage, rng.randrange(4)) for _ in range(40)]
    for _ in range(150):
        start = rng.randrange(70)
        excerpt = passage[start : start + window + rng.randrange(-1, 3)]
        corpus.append(
            generate_words(rng, rng.randrange(9)) + excerpt + generate_words(rng, 3, 3)
        )
    corpus = assign_random_ids(
        rng,
        [
            *corpus,
            long_doc,
            long_doc[-window:],
            long_doc[5000:9000],
            *EDGE_CASE_TEXTS * 2,
        ],
    )
    docs = build.frame(corpus.items(), DOC_TEXT_SCHEMA)

    words_by_id = {id_: split_words(text) for id_, text in corpus.items()}
    covered_positions = defaultdict(set)
    for id_, start, size, source_id, source_start in find_duplicate_spans(
        docs, window, block_windows
    ).collect():
        assert size >= window and (source_id, source_start) < (id_, start)
        assert (
            words_by_id[id_][start : start + size]
            == words_by_id[source_id][source_start : source_start + size]
        )
        covered_positions[id_].update(range(start, start + size))
    assert {
        id_: covered_positions[id_] for id_ in corpus
    } == brute_force.find_repeated_positions(corpus, window)


def test_removes_only_words_in_duplicate_spans(build):
    cases = [
        (1, "a b c", "a b c", 3, 0),
        (2, " x\n\na  b\tc\ny \n", " x\n\ny \n", 5, 3),
        (3, "é a b c", "é ", 4, 3),
        (4, "A b c", "A b c", 3, 0),
        (5, "x a b", "", 3, 3),
        (6, "z z z z z", "z ", 5, 4),
        (7, None, None, 0, 0),
        (8, "", "", 0, 0),
        (None, "a b c", "a b c", 3, 0),
    ]
    rows = [case[:2] for case in cases] + [(1, "a b c"), (4, "A")]
    docs = texts.with_conflicting_columns(build.frame(rows, DOC_TEXT_SCHEMA), "n_words")
    cleaned = remove_duplicate_spans(docs, window=3)
    actual = cleaned.select("doc_id", "text", "n_words", "n_removed")
    assert_rows(actual, [(case[0], *case[2:]) for case in cases])
    texts.assert_conflicting_columns_preserved(cleaned)


def test_drops_fully_duplicated_documents_but_keeps_originally_empty_ones(build):
    rows = [(1, "a b c"), (2, "a b"), (3, "b c d"), (4, ""), (5, None)]
    docs = texts.with_conflicting_columns(
        build.frame(rows, DOC_TEXT_SCHEMA), "n_words", "n_removed"
    )
    deduplicated = drop_duplicate_spans(docs, window=2)
    assert deduplicated.columns == docs.columns
    assert_rows(
        deduplicated.select("doc_id", "text"),
        [(1, "a b c"), (3, "d"), (4, ""), (5, None)],
    )
    texts.assert_conflicting_columns_preserved(deduplicated, "n_words", "n_removed")


def test_empty_input_returns_no_rows(build):
    assert_rows(remove_duplicate_spans(build.frame([], DOC_TEXT_SCHEMA)), [])
