"""Tests for applying keep/drop decisions to document rows."""

import pytest
from pyspark.sql.functions import expr

from tests.llm.corpus import documents
from tests.support import collect_sorted_tuples
from wattshed.llm.rows import (
    BLOOM_FILTER_WORDS,
    document_id,
    select_kept_documents,
    text_tag,
)


@pytest.mark.parametrize("filter_words", [1, 4, BLOOM_FILTER_WORDS])
def test_returns_each_kept_row_once_regardless_of_bloom_filter_saturation(
    spark, filter_words
):
    rows_to_keep = [
        (None, "stay", None),
        *((n, "stay", "web") for n in range(100)),
        (500, None, None),
    ]
    rows_to_drop = [(None, "go", None), *((n, "go", "web") for n in range(50, 150))]
    docs = documents(
        spark,
        [*rows_to_keep, *rows_to_drop, *rows_to_keep[:3] * 40, *rows_to_drop[:3] * 2],
    )
    decisions = docs.select(
        document_id(), text_tag(), expr("text is distinct from 'go'").alias("kept")
    )
    result = select_kept_documents(docs, decisions, filter_words)
    assert result.dtypes == docs.dtypes
    assert collect_sorted_tuples(result, "doc_id", "text", "source") == rows_to_keep
