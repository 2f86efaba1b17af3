from collections import Counter

import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.sharding import assign_shards, assign_slots, write_shards
from tests.building import list_data_files
from tests.comparing import assert_rows, get_executed_plan
from tests.llm import texts
from tests.llm.texts import DOC_TEXT_SCHEMA, EDGE_CASE_TEXTS


@pytest.mark.parametrize(
    "shards, size", [(1, 2), (7, 7), (64, 65_537), (1000, 100_003)]
)
def test_slots_are_balanced_across_shards(shards, size):
    counts = Counter(assign_slots(range(shards), size))
    assert set(counts) == set(range(shards))
    assert max(counts.values()) - min(counts.values()) <= 1


def test_removing_a_shard_reassigns_few_slots_of_other_shards():
    before = assign_slots(range(64))
    after = assign_slots(set(range(64)) - {17})
    n_reassigned = sum(
        old != new for old, new in zip(before, after, strict=True) if old != 17
    )
    assert n_reassigned < 0.01 * len(before)


@pytest.mark.parametrize("shards, size", [(0, 7), (8, 7), (2, 9), (2, 2**31 - 1)])
def test_rejects_invalid_table_size(shards, size):
    with pytest.raises(ValueError, match="prime size"):
        assign_slots(range(shards), size)


def test_assigns_shards_with_broadcast_join_and_no_python_udf(build):
    rows = [*enumerate(EDGE_CASE_TEXTS), (0, "again"), (None, "a"), (None, "b")]
    docs = texts.with_conflicting_columns(
        build.frame(rows, DOC_TEXT_SCHEMA), "slot", "shard"
    )
    sharded = assign_shards(docs, range(5), table_size=101)
    shard_by_slot = assign_slots(range(5), 101)
    assert_rows(sharded.select("doc_id", "text"), rows)
    assert all(row.shard == shard_by_slot[row.slot] for row in sharded.collect())
    assert sharded.select("doc_id", "slot").distinct().count() == len(dict(rows))
    texts.assert_conflicting_columns_preserved(sharded)
    plan = get_executed_plan(sharded)
    assert "BroadcastHashJoin" in plan
    assert not any(node in plan for node in ("Shuffle", "Python", "ExistingRDD"))


def test_skewed_shard_is_written_by_multiple_tasks(spark, configure, tmp_path):
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    docs = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS doc_id", "md5(hex(id)) AS text"
    )
    written = write_shards(docs, str(tmp_path / "shards"), range(8))
    (hot_key_row,) = written.filter("doc_id = 0").select("shard").distinct().collect()
    assert written.count() == 30_000
    assert len(list_data_files(tmp_path / "shards" / f"shard={hot_key_row.shard}")) > 1


def test_empty_input_writes_no_shards(build, tmp_path):
    assert_rows(
        write_shards(
            build.frame([], DOC_TEXT_SCHEMA), str(tmp_path / "shards"), range(3)
        ),
        [],
    )


def test_assigns_each_sample_document_to_expected_shard(spark, sample_dir):
    actual = queries.document_shards(spark, sample_dir)
    shard_by_slot = assign_slots(queries.SHARDS)
    expected = [
        (id_, len(text.encode()))
        for id_, text in texts.load_sample_texts(sample_dir).items()
    ]
    assert_rows(actual.select("doc_id", "text_bytes"), expected)
    assert all(row.shard == shard_by_slot[row.slot] for row in actual.collect())
