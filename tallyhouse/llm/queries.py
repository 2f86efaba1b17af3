"""Queries that run the operators with production settings on the tables in a corpus directory.

The directory contains ``documents``, ``labels``, ``embeddings``, ``pages`` and ``conversations``,
each as ``<name>.parquet``. Text and token outputs are reported as digests.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    trim,
)

from tallyhouse.llm import bpe, mixing, quality, sharding, toxicity
from tallyhouse.llm.embeddings import cluster_embeddings
from tallyhouse.llm.minhash import MinHash
from tallyhouse.llm.near_duplicates import cluster_near_duplicates
from tallyhouse.llm.substrings import remove_duplicate_spans
from tallyhouse.llm.urls import ALLOW, BLOCK, classify_urls
from tallyhouse.runtime.scratch import new_scratch_path, materialize

SOURCE_WEIGHTS = (5, 2, 1)
SHARDS = range(64)
TOKENIZER_FILE = "byte_bpe_50k.json"
URL_RULES = [
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def default_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the 50k byte-level vocabulary from ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    directory = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return bpe.Vocabulary.from_file(os.path.join(directory, TOKENIZER_FILE))


def default_mix(docs: DataFrame) -> DataFrame:
    """Plan a mix that splits the total word count across sources, weighted 5, 2, 1 round-robin."""
    weights = mixing.assign_round_robin_weights(docs, SOURCE_WEIGHTS)
    return mixing.plan_mix(mixing.measure_documents(docs), weights, max_epochs=3)


def default_toxicity_model(
    spark: SparkSession, data_dir: str
) -> toxicity.ToxicityModel:
    """Train the toxicity classifier chain on the labelled documents in ``data_dir``."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return toxicity.train_toxicity_model(docs, labels)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a three-word shingle similarity threshold of 0.85."""
    docs = read_table(spark, data_dir, "documents")
    return cluster_near_duplicates(docs, MinHash(shingle_words=3, threshold=0.85))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, along with its source's target."""
    plan = default_mix(read_table(spark, data_dir, "documents"))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def document_shards(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the documents to 64 shards and read back each one's shard, slot and byte length."""
    docs = read_table(spark, data_dir, "documents")
    sharded = sharding.write_shards(
        docs, target or new_scratch_path(spark, "shards"), SHARDS
    )
    text_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    return sharded.select("doc_id", "shard", "slot", text_bytes.alias("text_bytes"))


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    vocabulary = default_vocabulary(tokenizer_dir)
    return bpe.encode_texts(docs, vocabulary, packed=True, decode_again=True).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 20-word spans and return word counts and a digest of each remaining text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    cleaned = remove_duplicate_spans(docs, window=20)
    normalized_text = regexp_replace(
        coalesce("text", lit("")), r"[\x20\x09-\x0D]+", " "
    )
    digest = sha2(trim(normalized_text), 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize per-document metrics and failure bits, then apply ``BASE`` and ``STANDARD``."""
    ledger = materialize(_build_quality_ledger(spark, data_dir))
    base_results = quality.apply_policy(ledger, quality.BASE).withColumn(
        "base_failed", ~col("kept")
    )
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return quality.apply_policy(base_results, quality.STANDARD).select(
        "doc_id", *metric_cols, "base_failed", "kept", "policy", "failure_bits"
    )


def quality_rule_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count what each rule of the standard policy rejects, both exclusively and in total."""
    return quality.compute_rule_ablations(
        _build_quality_ledger(spark, data_dir), quality.STANDARD
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's links and cluster within its label, at cosine similarity >= 0.93."""
    return cluster_embeddings(read_table(spark, data_dir, "embeddings"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, applied rule and verdict. Unmatched pages are allowed."""
    rules = spark.createDataFrame(URL_RULES, "verdict string, host string, path string")
    classified = classify_urls(read_table(spark, data_dir, "pages"), rules)
    return classified.select("page_id", "host", "path", "rule", "verdict")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability per category and whether it passes the filter."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return toxicity.score_toxicity(docs, default_toxicity_model(spark, data_dir)).drop(
        "text"
    )


def _build_quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.build_quality_ledger(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
