"""Tests for word splitting, batching, lookup joins and connected components."""

import random

import pyarrow as pa
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, spark_partition_id

from tests.llm.corpus import documents, words
from tests.support import create_df, collect_sorted_tuples
from wattshed.llm.batches import (
    CHUNK_BYTES,
    split_batches,
    map_text_batches,
    align_batches_to_groups,
)
from wattshed.llm.components import connected_components
from wattshed.llm.rows import select_kept_documents, look_up, bloom_semi_join, text_tag
from wattshed.llm.words import split_words
from wattshed.runtime import materialize


@settings(
    database=None,
    deadline=None,
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)
@given(st.lists(st.none() | st.text("aé \t\n\v\f\r\x1c\x85\xa0\x00", max_size=12)))
def test_chunked_word_splitting_matches_regex(texts):
    batch = pa.record_batch({"text": pa.array(texts, pa.string())})
    results = [split_words(chunk["text"]) for chunk in split_batches([batch], limit=10)]
    assert [count for result in results for count in result.counts] == [
        len(words(text)) for text in texts
    ]
    assert [word for result in results for word in result.flat.to_pylist()] == [
        w for text in texts for w in words(text)
    ]


def test_aligned_batches_do_not_split_groups():
    batches = [
        pa.record_batch({"key": keys}) for keys in ([1, 1], [1, 2], [2], [2, 3, 4])
    ]
    assert [
        batch["key"].to_pylist() for batch in align_batches_to_groups(batches, ["key"])
    ] == [[1, 1, 1], [2, 2, 2, 3], [4]]


def test_lookup_distributes_hot_key_across_partitions(spark):
    df = spark.range(3000).selectExpr(
        "id", "case when id < 2000 then null when id < 2990 then id end as key"
    )
    lookup_table = create_df(spark, "key long, n long", (None, 2010), (2000, 1)).hint(
        "merge"
    )
    result = look_up(df, lookup_table, "key", "n", spread_by="id")
    assert collect_sorted_tuples(result.groupBy("n").count()) == [
        (None, 989),
        (1, 1),
        (2010, 2010),
    ]
    partition_counts = result.groupBy(spark_partition_id()).agg(F.count("n")).collect()
    assert (
        len(partition_counts) == 8 and max(count for _, count in partition_counts) < 400
    )


def test_select_kept_documents_shuffles_each_side_once_with_map_side_dedup(
    spark, request
):
    conf_key = "spark.sql.autoBroadcastJoinThreshold"
    spark.conf.set(conf_key, "-1")
    request.addfinalizer(lambda: spark.conf.unset(conf_key))
    docs = materialize(
        documents(spark, [(1, "a", None), (1, "a", None), (2, "b", None)])
    )
    result = select_kept_documents(
        docs, docs.select("doc_id", text_tag(), expr("doc_id = 1 as kept"))
    )
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert (
        plan.count("Exchange hashpartitioning")
        - plan.count("Exchange hashpartitioning(_grouping")
        == 2
    )
    assert "row_number(), 1, Partial" in plan
    assert collect_sorted_tuples(result, "doc_id", "text") == [(1, "a")]


def test_connected_components_handles_chain_star_and_degenerate_edges(spark):
    chain_nodes = random.Random(1).sample(range(60), 60)
    star_edges = [(500, leaf) for leaf in range(100, 400)]
    edges = [
        *zip(chain_nodes, chain_nodes[1:]),
        *star_edges,
        (700, 700),
        (None, 800),
        (901, 900),
        (900, 901),
    ]
    expected = [(node, 0) for node in range(60)] + [
        (node, 100) for node in [*range(100, 400), 500]
    ]
    result = connected_components(create_df(spark, "left long, right long", *edges))
    assert collect_sorted_tuples(result) == [*expected, (900, 900), (901, 900)]


def test_bloom_semi_join_has_no_false_negatives_at_any_filter_size(spark):
    df = spark.range(5000)
    members = df.filter("id % 50 = 0")
    large_filter_ids, small_filter_ids = (
        {row.id for row in bloom_semi_join(df, members, "id", size).collect()}
        for size in (128, 1)
    )
    assert set(range(0, 5000, 50)) <= large_filter_ids & small_filter_ids
    assert len(large_filter_ids) < 110 < len(small_filter_ids)


def test_map_text_batches_limits_batch_size_for_long_texts(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"texts": [len(batch)]}) for batch in batches)

    texts = spark.range(20, numPartitions=1).selectExpr(
        f"repeat('x', {CHUNK_BYTES // 4}) as text"
    )
    batch_sizes = [
        row.texts
        for row in map_text_batches(texts, get_batch_sizes, "texts long").collect()
    ]
    assert sum(batch_sizes) == 20 and max(batch_sizes) <= 5
