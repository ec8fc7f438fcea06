"""Tests for the corpus pipeline, from documents to packed sequences."""

from collections import Counter

import corpus_pipeline
from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from wattshed.runtime import materialize


def test_each_stage_output_propagates_downstream(spark, tmp_path):
    clean = [
        (200 + n, generate_text(n + 1, 80), ("a", "b", None)[n % 3]) for n in range(30)
    ]
    exact_dup = (300, clean[0][1], "a")
    near_dup = (301, clean[1][1].replace(" ", "  "), "a")
    docs = input_df = documents(
        spark,
        [
            *make_edge_case_rows()[:10],
            *clean,
            clean[5],
            exact_dup,
            near_dup,
            (None, generate_text(99, 80), None),
        ],
    )
    id_counts = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_df.dtypes
        docs = materialize(stage(spark, docs, str(tmp_path)))
        id_counts[name] = Counter(
            row.doc_id for row in docs.collect() if row.asDict().get("start", 0) == 0
        )

    valid_ids = Counter([*range(200, 230), 300, 301, None])
    assert id_counts["quality_rules"] == valid_ids + Counter([205])
    assert id_counts["exact_dedup"] == valid_ids - Counter([200])
    assert id_counts["near_dedup"] == valid_ids - Counter([200, 301])
    assert id_counts["mix_sources"].keys() <= id_counts["near_dedup"].keys()
    assert (
        abs(id_counts["mix_sources"].total() - 1.5 * 31) <= 1.5
        and max(id_counts["mix_sources"].values()) == 2
    )
    assert id_counts["pack_sequences"] == id_counts["mix_sources"]


def test_returns_empty_result_when_all_documents_are_filtered_out(spark, tmp_path):
    documents(spark, [(1, None, None)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert packed_df.isEmpty() and "sequence_id" in packed_df.columns
