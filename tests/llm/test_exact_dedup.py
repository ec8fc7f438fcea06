"""Tests for exact deduplication."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql.functions import lit, lower

from tests.llm.corpus import documents, make_edge_case_rows
from tests.support import assert_same_rows, run_reference_query, collect_sorted_tuples
from wattshed.llm import exact_dedup, queries
from wattshed.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates


@pytest.mark.parametrize(
    ("keep", "fan_in", "verify_text"),
    [("smallest", 2, True), ("largest", 3, True), ("largest", 8, False)],
)
def test_duplicate_groups_match_python_reference(spark, keep, fan_in, verify_text):
    rows = [
        *make_edge_case_rows(),
        *(
            (n, "hot" if n % 3 == 0 else f"text {n % 211}", "a")
            for n in range(200, 900)
        ),
    ]
    ids_by_text = defaultdict(list)
    for doc_id, text, _ in rows:
        ids_by_text[text or ""].append(doc_id)
    select_keep_id = {"smallest": min, "largest": max}[keep]
    expected = [
        (
            doc_id,
            select_keep_id(ids),
            len(ids),
            doc_id == select_keep_id(ids),
            hashlib.sha256(text.encode()).digest(),
        )
        for text, ids in ids_by_text.items()
        for doc_id in ids
    ]
    result = find_exact_duplicates(
        documents(spark, rows, 7), keep, verify_text=verify_text, fan_in=fan_in
    )
    assert collect_sorted_tuples(result.drop("text_tag")) == sorted(expected)


def test_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "_digest", lambda text: lit(b"one digest"))
    docs = documents(
        spark,
        [(n, f"text {n % 2}", None) for n in range(40)] + [(40, "alone", None)],
        5,
    )
    result = find_exact_duplicates(docs, fan_in=2)
    assert collect_sorted_tuples(result, "doc_id", "keep_id", "group_size") == [
        *((n, n % 2, 20) for n in range(40)),
        (40, 40, 1),
    ]


def test_keeps_one_full_row_per_text_with_duplicate_and_null_ids(spark):
    rows = [
        (1, "a"),
        (1, "a"),
        (1, "b"),
        (2, "A"),
        (None, "a"),
        (None, "c"),
        (None, "c"),
        (3, None),
        (4, ""),
    ]
    docs = documents(spark, [(*row, "web") for row in rows])
    deduped_docs = drop_exact_duplicates(docs, normalise=lower)
    assert deduped_docs.columns == docs.columns
    assert collect_sorted_tuples(deduped_docs, "doc_id", "text") == [
        (None, "c"),
        (1, "a"),
        (1, "b"),
        (3, None),
    ]


def test_handles_empty_input(spark):
    assert drop_exact_duplicates(documents(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, small_tables):
    expected = run_reference_query(small_tables, "exact_duplicates")
    assert_same_rows(queries.exact_duplicates(spark, small_tables), expected)
