"""Tests for passage-level deduplication."""

import random
import re
from collections import Counter

import pytest

from tests.llm.corpus import documents, make_edge_case_rows, generate_text, words
from tests.support import collect_sorted_tuples
from wattshed.llm import queries
from wattshed.llm.passages import remove_repeated_passages
from wattshed.llm.words import WORD_PATTERN


def assert_equals_brute_force(actual, texts, window):
    tokens = {doc_id: words(text) for doc_id, text in sorted(texts.items())}
    ngrams = {
        doc_id: [
            hash(tuple(doc_tokens[n : n + window]))
            for n in range(len(doc_tokens) - window + 1)
        ]
        for doc_id, doc_tokens in tokens.items()
    }
    counts = Counter(ngram for doc_ngrams in ngrams.values() for ngram in doc_ngrams)
    seen = set()
    assert sorted(row.doc_id for row in actual) == list(tokens)
    for row in sorted(actual):
        repeated, removed, text = set(), set(), texts[row.doc_id] or ""
        for start, ngram in enumerate(ngrams[row.doc_id]):
            repeated.update(range(start, start + window * (counts[ngram] > 1)))
            removed.update(range(start, start + window * (ngram in seen)))
            seen.add(ngram)
        assert (row.n_words, row.repeated_words, row.removed_words) == (
            len(words(text)),
            len(repeated),
            len(removed),
        )
        assert words(row.text) == [
            word for n, word in enumerate(words(text)) if n not in removed
        ]
        assert len(row.text) == len(text) - sum(
            end - start for start, end in row.removed_spans
        )
        offsets = [match.span() for match in re.finditer(WORD_PATTERN, text)]
        for spans, expected in (
            (row.repeated_spans, repeated),
            (row.removed_spans, removed),
        ):
            assert {
                n
                for lo, hi in spans
                for n, pos in enumerate(offsets)
                if lo <= pos[0] < pos[1] <= hi
            } == expected


@pytest.mark.parametrize(
    ("window", "contexts_per_gram"), [(1, 1000), (12, 1000), (12, 20), (100, 2)]
)
def test_two_word_vocabulary_matches_brute_force(spark, window, contexts_per_gram):
    rng = random.Random(window)
    shared = rng.choices("ab", k=130)
    parts = (
        [
            *rng.choices("ab", k=n),
            *shared[n % 20 : 130 * (n % 2)],
            *rng.choices("ab", k=9),
        ]
        for n in range(50)
    )
    texts = {
        doc_id: " ".join(part) for doc_id, part in zip(rng.sample(range(99), 50), parts)
    }
    docs = documents(spark, [(*row, None) for row in texts.items()])
    assert_equals_brute_force(
        remove_repeated_passages(docs, window, contexts_per_gram).collect(),
        texts,
        window,
    )


def test_removes_only_passages_of_at_least_fifty_words(spark):
    passages = (
        generate_text(1, 50),
        generate_text(2, 49),
        generate_text(1, 50).replace(" ", "\n\t"),
    )
    passage_rows = [
        (200 + n, f"😀{n} {passages[n % 3]} end{n} {generate_text(n + 9, 30)}", None)
        for n in range(330)
    ]
    rows = [*make_edge_case_rows(), *passage_rows]
    actual = remove_repeated_passages(
        documents(spark, rows), contexts_per_gram=100
    ).collect()
    assert_equals_brute_force(actual, {doc_id: text for doc_id, text, _ in rows}, 50)
    by_id = {row.doc_id: (row.repeated_words, row.removed_words) for row in actual}
    assert [by_id[doc_id] for doc_id in range(200, 205)] == [
        (50, 0),
        (0, 0),
        (50, 50),
        (50, 50),
        (0, 0),
    ]


def test_handles_duplicate_rows_and_null_ids(spark):
    texts = [
        (5, "a b c"),
        (5, "a b c"),
        (5, "x y z"),
        (None, "a b c d"),
        (4, "x y z"),
        (None, None),
    ]
    result_df = remove_repeated_passages(
        documents(spark, [(*row, None) for row in texts]), 3
    )
    expected = [
        (None, ""),
        (None, " d"),
        (4, "x y z"),
        (5, ""),
        (5, "a b c"),
        (5, "a b c"),
    ]
    assert collect_sorted_tuples(result_df, "doc_id", "text") == expected


def test_handles_empty_input(spark):
    assert remove_repeated_passages(documents(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, small_tables):
    texts = {
        row.doc_id: row.text
        for row in queries.read_corpus(spark, small_tables).collect()
    }
    assert_equals_brute_force(
        queries.repeated_passages(spark, small_tables).collect(), texts, 50
    )
