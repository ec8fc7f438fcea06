"""Tests for the quality rules and the filter cascade."""

from collections import Counter

import pytest

from tests.llm.corpus import documents, make_edge_case_rows, generate_text, words
from tests.support import assert_same_rows, run_reference_query, collect_sorted_tuples
from wattshed.llm import quality, queries
from wattshed.llm.quality import (
    METRIC_COLUMNS,
    RuleEstimate,
    evaluate_quality,
    filter_by_quality,
    order_rules,
    plan_cascade,
)

# Synthetic texts that each violate exactly one rule.
LOW_QUALITY_TEXTS = {
    "too_short": generate_text(1, 49),
    "repeated_phrases": " ".join([generate_text(2, 30)] * 2),
    "symbols": generate_text(3, 60).replace(" ", " | "),
    "repeated_lines": generate_text(4, 60)
    + "".join(f"\nmore\n{generate_text(n, 1)}\nless" for n in range(8)),
    "shouting": generate_text(5, 60).upper(),
    "few_letters": " ".join(str(n**3) for n in range(100, 160)),
    "insults": f"{generate_text(6, 60)} you Idiot, you stupid clown",
}


def reference_metrics(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, gram in enumerate(trigrams)
        if counts[gram] > 1
        for offset in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(tokens),
        len("".join(tokens)),
        symbol_count,
        len(lines),
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_metrics_match_brute_force(spark):
    texts = [
        *LOW_QUALITY_TEXTS.values(),
        "a a a",
        "a a a a",
        "a b c x a b c y a b",
        "ab c d a bc d",
    ]
    rows = [
        *make_edge_case_rows(),
        *((200 + n, text, None) for n, text in enumerate(texts)),
    ]
    expected = sorted((doc_id, *reference_metrics(text)) for doc_id, text, _ in rows)
    assert (
        collect_sorted_tuples(
            evaluate_quality(documents(spark, rows)), "doc_id", *METRIC_COLUMNS
        )
        == expected
    )


def test_rules_reject_violations_and_preserve_clean_rows(spark):
    clean = [
        (None, generate_text(7, 50), None),
        *[(20, f"{generate_text(8, 200)} take the trash out", "web")] * 2,
    ]
    docs = documents(
        spark,
        [
            *((n, text, "web") for n, text in enumerate(LOW_QUALITY_TEXTS.values())),
            (9, None, None),
            *clean,
        ],
    )
    rejected_df = evaluate_quality(docs).filter("not kept")
    assert collect_sorted_tuples(rejected_df, "doc_id", "rejected_by") == [
        *enumerate(LOW_QUALITY_TEXTS),
        (9, "too_short"),
    ]
    filtered_df = filter_by_quality(docs)
    assert filtered_df.columns == docs.columns
    assert collect_sorted_tuples(filtered_df, "doc_id", "text", "source") == clean


def test_rules_are_ordered_by_marginal_rejections_per_second():
    seconds = {"cheap": 1.0, "shadowed": 1.5, "costly": 10.0}
    outcomes = {
        frozenset(): 40,
        frozenset({"cheap", "shadowed"}): 20,
        frozenset({"costly"}): 40,
    }
    assert order_rules(seconds, outcomes) == [
        ("cheap", 1.0, 0.2),
        ("costly", 10.0, 0.5),
        ("shadowed", 1.5, 0.0),
    ]


def test_estimates_rejection_rates_from_sample(spark):
    docs = documents(
        spark, [(n, "short" if n % 2 else "rather long", None) for n in range(2000)]
    )
    first, second = plan_cascade(
        docs, {"never": "n_words > 5", "half": "n_words = 1"}, sample_rows=400
    )
    assert (first.rule, first.rejected, second.rejected) == (
        "half",
        pytest.approx(0.5, abs=0.1),
        0,
    )


def test_cascade_short_circuits_on_rejection(spark, monkeypatch):
    rules = {"empty": "n_words = 0", "long_words": "word_chars / n_words > 5"}
    monkeypatch.setattr(
        quality, "plan_cascade", lambda *_: [RuleEstimate(rule, 1, 0) for rule in rules]
    )
    docs = documents(
        spark, [(1, "", None), (2, "fine", None), (3, "interminable", None)]
    )
    assert collect_sorted_tuples(filter_by_quality(docs, rules), "doc_id") == [(2,)]


def test_handles_empty_input(spark):
    assert filter_by_quality(documents(spark, [])).isEmpty()


def test_query_matches_reference_sql_and_labels(spark, small_tables):
    verdicts = queries.quality_verdicts(spark, small_tables).toArrow()
    assert_same_rows(verdicts, run_reference_query(small_tables, "quality_verdicts"))
    labels = queries.read_corpus(spark, small_tables, "labels").toArrow()
    labeled = [
        row
        for row in verdicts.join(labels, "doc_id", join_type="inner").to_pylist()
        if not row["base_failed"]
    ]
    assert {
        row["kept"] for row in labeled if row["quality"] == 1 and row["toxic"] == 0
    } == {True}
    assert {row["kept"] for row in labeled if row["quality"] == 0} == {False}
    # The labeled set is too small to learn most insults in the other languages.
    toxic_verdicts = Counter(
        row["kept"] for row in labeled if row["quality"] == 1 and row["toxic"] == 1
    )
    assert toxic_verdicts[False] > toxic_verdicts[True]
