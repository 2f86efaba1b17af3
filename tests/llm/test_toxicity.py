import os
import tracemalloc
from pathlib import Path
from random import Random
from string import ascii_lowercase

import numpy as np
import pytest
from pyspark.sql.functions import col, crc32, when

from tallyhouse.llm import queries, toxicity
from tallyhouse.llm.classifier_chain import Features, fit_chain, predict_chain
from tallyhouse.llm.stored_features import StoredFeatures
from tallyhouse.llm.support.batches import map_slices
from tallyhouse.llm.support.frames import Steps
from tallyhouse.llm.toxicity import (
    Training,
    drop_toxic,
    score_toxicity,
    train_toxicity_model,
)
from tests.comparing import assert_rows
from tests.llm import texts
from tests.llm.texts import DOC_TEXT_SCHEMA, EDGE_CASE_TEXTS, generate_words

# Two stems that are made up for the tests stand for two kinds of abuse.
STEMS = {"rude": "grobnik", "menacing": "zarvok"}
LABEL_SCHEMA = "doc_id long, rude int, menacing int, toxic int"


def make_text_with_stems(random: Random, stems: list[str]) -> str:
    words = generate_words(random, random.randrange(20, 120))
    words += [stem + random.choice(["", "s", "ING!", "é"]) for stem in stems * 2]
    return " ".join(random.sample(words, len(words)))


@pytest.fixture(scope="module")
def model(spark):
    random, docs, labels = Random(10), [], []
    for id_ in range(600):
        flags = [int(random.random() < 0.1) for _ in STEMS]
        stems = [stem for stem, flag in zip(STEMS.values(), flags, strict=True) if flag]
        docs.append((id_, make_text_with_stems(random, stems)))
        labels.append((id_, flags[0] if id_ % 5 else None, flags[1], max(flags)))
    docs += [docs[0], (None, "no id"), (700, None), (701, "")]
    labels += [
        labels[0],
        (None, 1, 1, 1),
        (700, 0, 0, 0),
        (701, None, None, None),
        (999, 1, 1, 1),
    ]
    docs = texts.with_conflicting_columns(
        spark.createDataFrame(docs, DOC_TEXT_SCHEMA), "toxic", "lot", "labels"
    )
    labels = spark.createDataFrame(labels, LABEL_SCHEMA)
    return train_toxicity_model(
        docs, labels, [*STEMS, "toxic"], {}, Training(sample_rows=500)
    )


def test_later_models_learn_from_out_of_fold_probabilities_of_earlier_ones():
    random = np.random.default_rng(11)
    has = random.random((800, 4)) < 0.15
    features = Features(*has.nonzero(), np.ones(has.sum()), has.shape)
    # No feature speaks for the second category; only the first one's probability explains it.
    labels = np.column_stack([has[:, 0], ~has[:, 0]]).astype(float)
    folds = np.arange(800) % 4
    links, unseen = fit_chain(features, labels, folds)
    assert not links[1].features.any() and links[1].context[1] < -3
    assert ((predict_chain(links, features) > 0.5) == labels).all()

    labels[folds == 0, 0] = 1 - labels[folds == 0, 0]
    assert (
        fit_chain(features, labels, folds)[1][folds == 0, 0] == unseen[folds == 0, 0]
    ).all()


def test_categories_are_told_apart_in_new_texts(build, model):
    random, (rude, menacing) = Random(12), STEMS.values()
    cases = [[], [rude], [menacing], [rude, menacing]] * 20
    docs = build.frame(
        enumerate(make_text_with_stems(random, stems) for stems in cases),
        DOC_TEXT_SCHEMA,
    )
    scored = score_toxicity(docs, model)
    found = scored.selectExpr(
        "doc_id", "rude_score > 0.5", "menacing_score > 0.5", "kept"
    )
    assert_rows(
        found, [(n, rude in c, menacing in c, not c) for n, c in enumerate(cases)]
    )
    assert min(model.accuracy.values()) > 0.99


def test_whole_texts_count_and_odd_rows_are_kept_with_their_columns(build, model):
    long = " ".join(generate_words(Random(13), 20_000))
    clean = [
        *enumerate([*EDGE_CASE_TEXTS, f"{long} grobnik"]),
        (0, None),
        (None, "fine"),
    ]
    toxic = [(50, long + " grobnik" * 400), (None, "ZARVOK, zarvoks!")]
    docs = texts.with_conflicting_columns(
        build.frame(clean + toxic, DOC_TEXT_SCHEMA), "toxic_score", "kept"
    )
    kept = drop_toxic(docs, model)
    assert kept.columns == docs.columns
    assert_rows(kept.select("doc_id", "text"), clean)
    texts.assert_conflicting_columns_preserved(kept, "toxic_score", "kept")


def test_without_labels_nothing_is_rejected(build):
    docs = build.frame([(1, "grobnik")], DOC_TEXT_SCHEMA)
    untaught = train_toxicity_model(docs, build.frame([], LABEL_SCHEMA))
    assert_rows(
        score_toxicity(docs, untaught).select("toxic_score", "kept"), [(0.5, True)]
    )
    assert_rows(score_toxicity(build.frame([], DOC_TEXT_SCHEMA), untaught), [])


def test_held_out_documents_of_the_sample(spark, sample_dir):
    folder = str(Path(sample_dir).with_name("sf0.1"))
    docs, labels = (
        queries.read_table(spark, folder, name) for name in ("documents", "labels")
    )
    # Split by text, so that no copy of a held-out document is trained on.
    labelled = docs.join(labels, "doc_id").withColumn(
        "held_out", crc32("text") % 4 == 0
    )
    trained = train_toxicity_model(docs, labelled.filter("NOT held_out"))
    scored = score_toxicity(labelled.filter("held_out"), trained)
    counts = {
        row[:2]: row[2] for row in scored.groupBy("toxic", "kept").count().collect()
    }
    assert trained.categories == ("insult", "contempt", "threat", "toxic")
    assert counts[1, False] > 9 * counts.get((1, True), 0)
    assert counts[0, True] > 99 * counts.get((0, False), 0)


def test_held_out_recall_when_copies_of_a_toxic_text_are_a_third_of_the_labels(build):
    random, (rude, menacing) = Random(14), STEMS.values()
    rows = [
        (make_text_with_stems(random, [rude] * (n % 8 == 0)), int(n % 8 == 0))
        for n in range(800)
    ]
    copied = [*generate_words(random, 900), *[menacing] * 9]
    copies = [
        (" ".join(texts.apply_random_edits(random, copied, n % 3)), 1)
        for n in range(300)
    ]
    labelled = [(id_, *row) for id_, row in enumerate(rows + copies)]
    labelled = build.frame(labelled, f"{DOC_TEXT_SCHEMA}, toxic int")
    trained = train_toxicity_model(labelled, labelled.filter("doc_id >= 200"), seeds={})
    scored = score_toxicity(labelled.filter("doc_id < 200"), trained)
    assert_rows(
        scored.groupBy("toxic", "kept").count(), [(1, False, 25), (0, True, 175)]
    )
    once = train_toxicity_model(
        labelled, labelled.filter("doc_id BETWEEN 200 AND 800"), seeds={}
    )
    assert np.array_equal(trained.grams, once.grams)


def test_every_telling_gram_is_fitted_and_scored(build):
    # Made-up terms of abuse, every other one in a script whose bytes have their top bit set.
    random = Random(15)
    scripts = [ascii_lowercase, "абвгдежзиклмнопрст"]
    stems = ["".join(random.choices(script, k=14)) for script in scripts * 40]
    rows = [(stem, 1) for stem in stems * 12] + [("", 0)] * 5000
    rows = [
        (n, " ".join([stem, *generate_words(random, 5)]), toxic)
        for n, (stem, toxic) in enumerate(rows)
    ]
    labelled = build.frame(rows, f"{DOC_TEXT_SCHEMA}, toxic int")
    trained = train_toxicity_model(labelled, labelled, seeds={})
    assert_rows(
        drop_toxic(build.frame(enumerate(["w1", *stems]), DOC_TEXT_SCHEMA), trained),
        [(0, "w1")],
    )
    assert len(trained.grams) > 3000 and (trained.grams[:-1] < trained.grams[1:]).all()


def test_fits_read_the_whole_matrix_in_the_python_workers_of_the_other_steps(spark):
    rows = spark.range(900).selectExpr(
        "id DIV 301 AS block",
        "id AS lot",
        "array(id) AS columns",
        "array(0.5D) AS `values`",
    )
    rows = rows.withColumn("block", when(col("lot") > 2, col("block")).otherwise(-1))
    daemon = (
        map_slices(spark.range(1), lambda _: [[os.getppid()]], "pid long")
        .collect()[0]
        .pid
    )
    calls = [
        lambda _: os.getppid(),
        lambda matrix: matrix.times(np.arange(900) * 2).tolist(),
    ]
    batch_bytes = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    with Steps(spark, "test") as steps:
        assert StoredFeatures.keep(rows, 900, steps).apply_each(calls) == [
            daemon,
            [*range(900)],
        ]
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == batch_bytes


def test_batches_of_long_texts_need_little_working_memory(build, monkeypatch):
    def within_50_mb(kernel):
        def measured(*arguments):
            tracemalloc.start()
            result = kernel(*arguments)
            _, peak = tracemalloc.get_traced_memory()
            tracemalloc.stop()
            if peak > 50e6:
                raise MemoryError(f"{kernel.__name__} took {peak} bytes")
            return result

        return measured

    for name in ("_sum_features", "_features"):
        monkeypatch.setattr(toxicity, name, within_50_mb(getattr(toxicity, name)))
    # Made-up long words, since those have the most grams for their size.
    random, rows = Random(16), []
    words = ["".join(random.choices(ascii_lowercase, k=11)) for _ in range(3000)]
    for id_ in range(400):
        toxic = int(id_ % 8 == 0)
        text = " ".join(random.choices(words, k=1500) + [STEMS["rude"]] * 40 * toxic)
        rows.append((id_, text, toxic))
    labelled = build.frame(rows, f"{DOC_TEXT_SCHEMA}, toxic int")
    trained = train_toxicity_model(labelled, labelled, seeds={})
    scored = score_toxicity(labelled, trained)
    assert_rows(
        scored.groupBy("toxic", "kept").count(), [(1, False, 50), (0, True, 350)]
    )
    assert_rows(drop_toxic(labelled, trained).groupBy("toxic").count(), [(0, 350)])


def test_every_document_of_the_sample_is_scored_the_same_in_a_rerun(
    spark, sample_dir, configure
):
    first = sorted(queries.toxicity_scores(spark, sample_dir).collect())
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 31)
    assert sorted(queries.toxicity_scores(spark, sample_dir).collect()) == first
    assert [row.doc_id for row in first] == sorted(texts.load_sample_texts(sample_dir))
