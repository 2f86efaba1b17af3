"""Five-stage pipeline that converts raw documents into training tokens.

Each stage takes a SparkSession, the previous stage's output, and the corpus directory. All but the
last preserve the ``documents`` schema. Extra columns pass through, and empty input produces empty
output. To run all stages on a cluster::

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py CORPUS TARGET
"""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tallyhouse.llm import queries
from tallyhouse.llm.bpe import encode_texts
from tallyhouse.llm.mixing import apply_mix
from tallyhouse.llm.near_duplicates import drop_near_duplicates
from tallyhouse.llm.substrings import drop_duplicate_spans
from tallyhouse.llm.support.frames import Steps
from tallyhouse.llm.toxicity import drop_toxic
from tallyhouse.runtime.folders import Folder
from tallyhouse.runtime.session import create_cluster_session


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop toxic documents using a classifier chain trained on the labelled data in ``sf_dir``.

    Scores each row's full text, treating null as empty. Keeps all rows if there are no labels.
    """
    return drop_toxic(docs, queries.default_toxicity_model(spark, sf_dir))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents at 80% five-word shingle similarity, keeping the first per cluster.

    Rows with no words or a null id are kept. Duplicate ids are resolved by keeping the row whose
    text sorts last.
    """
    return drop_near_duplicates(docs)


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate spans of 50 or more words, keeping the first, and recompute ``n_chars``.

    Documents that lose all their words are dropped; those that had none are kept. Rows with a null
    id keep their text. Duplicate ids are resolved by keeping the row whose text sorts last.
    """
    deduplicated = drop_duplicate_spans(docs)
    return deduplicated.withColumn("n_chars", length("text").cast("long"))


def mixed_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target, returning one row per sampled copy.

    A null source forms its own group, and null text counts as zero words. Rows are deduplicated
    by id, and null ids are dropped because sampling is keyed on the id.
    """
    return apply_mix(docs, queries.default_mix(docs))


def as_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``, overwriting them if they exist.

    Tokenizes every row, including duplicates, without truncation. Null or empty text has no tokens.
    """
    return encode_texts(docs, queries.default_vocabulary()).drop("text")


STAGES = [
    ("toxicity", without_toxic_documents),
    ("near_duplicates", without_near_duplicates),
    ("substrings", without_repeated_passages),
    ("mixing", mixed_by_source),
    ("tokens", as_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each output to Parquet."""
    with Steps(spark, "pipeline") as checkpoints:
        return checkpoints.result(_apply_stages(spark, sf_dir, checkpoints))


def write_tokenized_corpus(
    spark: SparkSession, corpus_dir: str, output_dir: str
) -> None:
    """Like :func:`run`, but write the result to ``output_dir``, which must not exist yet."""
    if Folder(spark, output_dir).exists():
        raise FileExistsError(output_dir)
    with Steps(spark, "pipeline") as checkpoints:
        _apply_stages(spark, corpus_dir, checkpoints).write.parquet(output_dir)


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(description="Filter, deduplicate, mix and encode a corpus.")
    parser.add_argument(
        "corpus", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("target", help="new folder for the tokens")
    args = parser.parse_args(argv)
    write_tokenized_corpus(
        create_cluster_session("corpus pipeline"), args.corpus, args.target
    )


def _apply_stages(
    spark: SparkSession, corpus_dir: str, checkpoints: Steps
) -> DataFrame:
    docs = queries.read_table(spark, corpus_dir, "documents")
    *upstream_stages, final_stage = (stage for _, stage in STAGES)
    for stage in upstream_stages:
        docs = checkpoints.keep(stage(spark, docs, corpus_dir))
    return final_stage(spark, docs, corpus_dir)


if __name__ == "__main__":
    main()
