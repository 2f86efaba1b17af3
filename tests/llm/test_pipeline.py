from collections import Counter
from random import Random

import pytest

import corpus_pipeline
from tallyhouse.llm import queries
from tallyhouse.llm.bpe import decode_tokens
from tallyhouse.runtime.scratch import materialize
from tests.comparing import assert_rows
from tests.llm import texts
from tests.llm.texts import EDGE_CASE_TEXTS, apply_random_edits, generate_words

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def write_corpus(build, tmp_path):
    def write(docs: list[tuple], labels: list[tuple]) -> str:
        build.frame(docs, DOCUMENT_SCHEMA).write.parquet(
            f"{tmp_path}/documents.parquet"
        )
        build.frame(labels, "doc_id long, toxic int").write.parquet(
            f"{tmp_path}/labels.parquet"
        )
        return str(tmp_path)

    return write


def test_each_stage_changes_only_its_target_documents(spark, write_corpus):
    rng = Random(14)
    clean = [generate_words(rng, 150) for _ in range(120)]
    # "grobnik" is an insult made up for the test.
    toxic = [generate_words(rng, 100) + ["grobnik"] * 3 for _ in range(30)]
    duplicates = [clean[0], apply_random_edits(rng, clean[1], 2)]
    overlapping = [generate_words(rng, 90) + clean[2][:size] for size in (51, 49)]
    corpus = dict(
        enumerate([*map(" ".join, clean + toxic + duplicates + overlapping), None, ""])
    )
    sources = ["large"] * 8 + ["a small one", None]
    rows = [
        (id_, text, None, sources[id_ % 10], len(text or ""))
        for id_, text in corpus.items()
    ]
    data_dir = write_corpus(rows, [(id_, int(id_ >= 120)) for id_ in range(0, 150, 2)])

    docs = texts.with_conflicting_columns(
        queries.read_table(spark, data_dir, "documents")
    )
    input_dtypes, results = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, data_dir))
        results.append(docs)
    non_toxic, deduplicated, spans_removed, mixed, tokenized = results

    expected = {id_: text for id_, text in corpus.items() if id_ not in range(120, 150)}
    assert_rows(non_toxic.select("doc_id", "text"), expected.items())
    del expected[150], expected[151]
    assert_rows(deduplicated.select("doc_id", "text"), expected.items())
    expected[152] = " ".join(overlapping[0][:90]) + " "
    assert_rows(spans_removed.select("doc_id", "text"), expected.items())
    assert spans_removed.filter("n_chars <> length(text)").isEmpty()

    copy_counts = Counter(row.doc_id for row in mixed.collect())
    assert {copy_counts[id_] for id_ in expected if id_ % 10 == 8} == {3}
    assert {copy_counts[id_] for id_ in expected if id_ % 10 < 8} == {0, 1}
    decoded = decode_tokens(tokenized, queries.default_vocabulary()).select(
        "doc_id", "decoded"
    )
    assert_rows(decoded, [(id_, expected[id_] or "") for id_ in copy_counts.elements()])
    texts.assert_conflicting_columns_preserved(tokenized)


def test_each_stage_handles_edge_case_rows(spark, write_corpus):
    rng = Random(15)
    long_text, passage = (
        " ".join(generate_words(rng, size, 10**6)) for size in (60_000, 60)
    )
    unique_rows = [
        *enumerate([*EDGE_CASE_TEXTS[:3], long_text, passage]),
        (6, "twice"),
        (7, "b greater"),
    ]
    duplicate_row = (5, passage)
    null_id_rows = [(None, passage), (None, passage), (None, None)]
    all_rows = [
        *unique_rows,
        duplicate_row,
        *null_id_rows,
        (6, "twice"),
        (7, "a lesser"),
    ]
    data_dir = write_corpus(
        [(*row, None, None, None) for row in all_rows], [(None, 1), (3, None)]
    )
    docs = texts.with_conflicting_columns(
        queries.read_table(spark, data_dir, "documents")
    )

    *results, tokenized = (
        stage(spark, docs, data_dir) for _, stage in corpus_pipeline.STAGES
    )
    expected = [
        all_rows,
        unique_rows + null_id_rows,
        unique_rows + null_id_rows,
        [*unique_rows, duplicate_row],
    ]
    for result, rows in zip(results, expected, strict=True):
        assert result.dtypes == docs.dtypes
        assert_rows(result.select("doc_id", "text"), rows)
    decoded = decode_tokens(tokenized, queries.default_vocabulary()).select(
        "doc_id", "decoded"
    )
    assert_rows(decoded, [(id_, text or "") for id_, text in all_rows])


def test_fails_fast_when_output_path_exists(spark, tmp_path):
    with pytest.raises(FileExistsError):
        corpus_pipeline.write_tokenized_corpus(
            spark, f"{tmp_path}/absent", str(tmp_path)
        )


def test_empty_corpus_returns_no_tokens(spark, write_corpus):
    result = corpus_pipeline.run(spark, write_corpus([], []))
    assert result.columns == [
        "doc_id",
        "lang",
        "source",
        "n_chars",
        "token_ids",
        "n_tokens",
    ]
    assert_rows(result, [])
