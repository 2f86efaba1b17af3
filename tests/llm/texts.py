"""Synthetic text and table helpers for the tests."""

from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

DOC_TEXT_SCHEMA = "doc_id long, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "\n one \n",
    "two words",
    "no\u00a0break\u2003and\x1cother\x85spaces",
    "É é e\u0301 İ \U0001f600 \x00 漢字",
    "a " * 3000,
    "x" * 70_000,
    "line\nline\r\nline\n\n \nline \nline",
]

# Output and intermediate column names used by the operators, plus two names that need quoting.
CONFLICTING_COLUMN_NAMES = [
    "result",
    "Rank",
    "spans",
    "score",
    "copies",
    "matches",
    "key",
    "a.b",
    "c`d",
]


def generate_words(rng: Random, length: int, vocabulary: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(length)]


def apply_random_edits(rng: Random, words: list[str], num_edits: int) -> list[str]:
    edited_words = list(words)
    for index in rng.sample(range(len(words)), num_edits):
        edited_words[index] = f"edit{rng.getrandbits(40)}"
    return edited_words


def assign_random_ids(rng: Random, texts: list) -> dict:
    """Return the texts keyed by unique random IDs, including negative and large values."""
    ids = rng.sample(range(-len(texts), 3 * len(texts)), len(texts))
    joined_texts = (
        " ".join(text) if isinstance(text, list) else text for text in texts
    )
    return {id_ * 2**40: text for id_, text in zip(ids, joined_texts, strict=True)}


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.select(
        "*",
        *(
            lit("mine").alias(name)
            for name in (*CONFLICTING_COLUMN_NAMES, *extra_columns)
        ),
    )


def assert_conflicting_columns_preserved(df: DataFrame, *extra_columns: str) -> None:
    assert len({name.lower() for name in df.columns}) == len(df.columns)
    assert {
        row[name]
        for row in df.collect()
        for name in (*CONFLICTING_COLUMN_NAMES, *extra_columns)
    } == {"mine"}


def table_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in table.to_pylist()]


def load_sample_texts(data_dir: str) -> dict:
    return dict(table_rows(data_dir, "documents", "doc_id", "text"))
