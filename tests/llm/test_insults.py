"""Tests for learning insult terms from toxicity labels. The texts and insults are synthetic."""

import pytest

from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tests.support import create_df, run_reference_query, collect_sorted_tuples
from wattshed.llm import queries
from wattshed.llm.insults import TERMS_PER_TEXT, build_insult_rule, learn_insults
from wattshed.llm.quality import evaluate_quality, filter_by_quality, rules_from_labels

LABEL_SCHEMA = "doc_id long, toxic int"
NON_TOXIC_DOCS = [
    (1000 + n, f"everyday {generate_text(n, 60)}", "web") for n in range(200)
]
TOXIC_DOCS = [
    (2000 + n, f"Zörg! everyday {generate_text(500 + n, 60)} (quux)", "web")
    for n in range(8)
]


def create_labels_df(spark, non_toxic_rows, toxic_rows, *extra_labels):
    labels = [(row[0], 0) for row in non_toxic_rows] + [
        (row[0], 1) for row in toxic_rows
    ]
    return create_df(spark, LABEL_SCHEMA, *labels, *extra_labels).selectExpr(
        "*", "'extra' as text", "'extra' as term"
    )


def test_learned_terms_filter_unlabelled_documents(spark):
    unlabelled_rows = [
        (1, f"{generate_text(900, 60)} QUUX, zörg.", None),
        (2, f"everyday {generate_text(901, 60)} everyday quux", None),
    ]
    docs = documents(spark, [*NON_TOXIC_DOCS, *TOXIC_DOCS, *unlabelled_rows])
    labels = create_labels_df(spark, NON_TOXIC_DOCS, TOXIC_DOCS)
    assert learn_insults(docs, labels) == ["quux", "zörg"]
    filtered_docs = filter_by_quality(docs, rules_from_labels(docs, labels))
    assert collect_sorted_tuples(filtered_docs, "doc_id", "text", "source") == [
        unlabelled_rows[1],
        *NON_TOXIC_DOCS,
    ]


def test_duplicated_toxic_text_does_not_blocklist_all_its_words(spark):
    exact_duplicates = [(3000 + n, "xa xb xc xd", None) for n in range(50)]
    near_duplicates = [(4000 + n, f"ya yb yc yd ye yf {n}", None) for n in range(50)]
    learned_terms = learn_insults(
        documents(spark, NON_TOXIC_DOCS + exact_duplicates + near_duplicates),
        create_labels_df(spark, NON_TOXIC_DOCS, exact_duplicates + near_duplicates),
    )
    assert learned_terms == ["ya", "yb", "yc", "yd"][:TERMS_PER_TEXT]


def test_ignores_common_words_even_when_frequent_in_toxic_texts(spark):
    toxic_rows = [(5000 + n, f"everyday {n}", None) for n in range(1000)]
    assert (
        learn_insults(
            documents(spark, NON_TOXIC_DOCS + toxic_rows),
            create_labels_df(spark, NON_TOXIC_DOCS, toxic_rows),
        )
        == []
    )


def test_handles_edge_case_texts_and_null_duplicate_conflicting_and_orphan_labels(
    spark,
):
    conflicting_rows = [(6000 + n, f"wox {n}", None) for n in range(8)]
    docs = documents(
        spark,
        [
            *NON_TOXIC_DOCS,
            *TOXIC_DOCS,
            *conflicting_rows,
            *make_edge_case_rows(),
            (None, "wox", None),
        ],
    )
    non_toxic_rows = [*NON_TOXIC_DOCS, *conflicting_rows, *make_edge_case_rows()]
    toxic_rows = [*TOXIC_DOCS, *TOXIC_DOCS, *conflicting_rows]
    assert learn_insults(
        docs,
        create_labels_df(
            spark, non_toxic_rows, toxic_rows, (None, 1), (2000, None), (777, 1)
        ),
    ) == ["quux", "zörg"]


def test_learns_no_terms_with_insufficient_labels(spark):
    docs = documents(spark, NON_TOXIC_DOCS + TOXIC_DOCS)
    assert (
        learn_insults(
            docs, create_labels_df(spark, NON_TOXIC_DOCS, TOXIC_DOCS), labelled_ids=99
        )
        == []
    )
    assert learn_insults(documents(spark, []), create_labels_df(spark, [], [])) == []


def test_insult_rule_rejects_sql_injection():
    with pytest.raises(ValueError):
        build_insult_rule(["') or ('"])


def test_high_recall_and_low_false_positive_rate_on_held_out_documents(
    spark, medium_tables
):
    docs, labels = (
        queries.read_corpus(spark, medium_tables, table)
        for table in ("documents", "labels")
    )
    assert (
        learn_insults(docs, labels)
        == run_reference_query(medium_tables, "learned_insults")["term"].to_pylist()
    )

    is_held_out = "crc32(string(doc_id)) % 4 = 0"
    rule = build_insult_rule(learn_insults(docs, labels.filter(f"not {is_held_out}")))
    held_out_labels = labels.filter(is_held_out)
    evaluated_docs = evaluate_quality(
        docs.join(held_out_labels, "doc_id"), {"insults": rule}
    ).join(held_out_labels, "doc_id")
    rejection_rates = dict(
        collect_sorted_tuples(
            evaluated_docs.selectExpr("toxic", "double(not kept) as hit")
            .groupBy("toxic")
            .avg("hit")
        )
    )
    assert rejection_rates[1] > 0.9 and rejection_rates[0] < 0.003
