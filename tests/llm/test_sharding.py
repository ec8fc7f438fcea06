"""Tests for sharding by stratified interleaving."""

import zlib
from collections import Counter

import pytest

from tests.llm.corpus import documents, make_edge_case_rows
from tests.support import collect_sorted_tuples
from wattshed.llm import queries
from wattshed.llm.sharding import assign_shards, write_shards

SOURCES = ["hot"] * 700 + ["b"] * 203 + [None] * 90 + ["rare"] * 3
ROWS = [(n, f"text {n}", source) for n, source in enumerate(SOURCES)] + [
    (5, "text 5", "hot"),
    (None, None, None),
] * 2


def assert_balanced_and_contiguous(rows, num_shards):
    slots = [
        sorted(row.slot for row in rows if row.shard == shard)
        for shard in range(num_shards)
    ]
    assert all(shard_slots == list(range(len(shard_slots))) for shard_slots in slots)
    assert (
        sum(map(len, slots)) == len(rows)
        and max(map(len, slots)) - min(map(len, slots)) <= 1
    )


def test_shards_are_stratified_by_source_and_shuffled(spark):
    actual = assign_shards(documents(spark, ROWS), 7).orderBy("shard", "slot").collect()
    assert Counter(row.doc_id for row in actual) == Counter(row[0] for row in ROWS)
    assert_balanced_and_contiguous(actual, 7)
    source_shard_counts = Counter((row.source, row.shard) for row in actual)
    for source, row_count in Counter(row[2] for row in ROWS).items():
        assert all(
            abs(source_shard_counts[source, shard] - row_count / 7) <= 2
            for shard in range(7)
        )
    assert max(row.doc_id for row in actual[:50] if row.source == "hot") > 500


def test_assignment_depends_on_seed_not_row_order_or_partitioning(spark):
    baseline = collect_sorted_tuples(assign_shards(documents(spark, ROWS, 1), 4))
    assert (
        collect_sorted_tuples(assign_shards(documents(spark, ROWS[::-1], 5), 4))
        == baseline
    )
    assert (
        collect_sorted_tuples(assign_shards(documents(spark, ROWS, 1), 4, seed=1))
        != baseline
    )


@pytest.mark.parametrize("count", [0, 3])
def test_fewer_rows_than_shards(spark, count):
    actual = assign_shards(documents(spark, ROWS[:count]), 8).collect()
    assert len(actual) == count
    assert_balanced_and_contiguous(actual, 8)


def test_writes_every_row_exactly_once(spark, tmp_path):
    docs = documents(spark, make_edge_case_rows() + ROWS[-8:])
    write_shards(docs, str(tmp_path / "shards"), 3)
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_sorted_tuples(written_df.select("row.*")) == collect_sorted_tuples(
        docs
    )
    assert_balanced_and_contiguous(written_df.collect(), 3)


def test_query_returns_text_size_and_checksum(spark, tiny_tables):
    actual = queries.document_shards(spark, tiny_tables).collect()
    texts = {
        row.doc_id: row.text.encode()
        for row in queries.read_corpus(spark, tiny_tables).collect()
    }
    expected = {
        doc_id: (len(text) + 1, zlib.crc32(text), "rows", None)
        for doc_id, text in texts.items()
    }
    assert {
        row.doc_id: (row.size, row.text_crc32, row.law, row.grown_shard)
        for row in actual
    } == expected
    assert_balanced_and_contiguous(actual, 8)
