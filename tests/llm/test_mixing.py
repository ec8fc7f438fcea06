"""Tests for mixing sources according to target weights."""

import math
import random
from collections import Counter, defaultdict

import pytest

from tests.llm.corpus import documents, make_edge_case_rows, words
from tests.support import collect_sorted_tuples
from wattshed.llm.mixing import Mixture, compute_document_copies, mix

MIXTURE = Mixture((3, 1, 2), budget=1.5)


def make_skewed_rows():
    rng = random.Random(3)
    sources = (
        ["big"] * 500
        + ["Z"] * 30
        + ["a"] * 400
        + ["ü"] * 90
        + ["😀"] * 120
        + ["￿"] * 5
        + [None] * 100
    )
    return [
        (1000 + n, "w " * int(rng.lognormvariate(3, 1)), source)
        for n, source in enumerate(sources)
    ]


def reference_targets(source_sizes):
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[n % 3] for n, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        budget_per_weight = (
            1.5 * sum(source_sizes.values()) - sum(targets.values())
        ) / sum(weights.values())
        capped_sources = [
            source
            for source in weights
            if budget_per_weight * weights[source] > 2 * source_sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: budget_per_weight * weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 2 * source_sizes[source]
            del weights[source]


@pytest.mark.parametrize(
    "rows",
    [make_skewed_rows(), [*make_edge_case_rows(), (500, None, "only empty")]],
    ids=["uneven", "odd"],
)
def test_sampling_rates_and_copy_counts_meet_targets_within_tolerance(spark, rows):
    result = compute_document_copies(documents(spark, rows), MIXTURE).collect()
    assert {row.doc_id: row.size for row in result} == {
        doc_id: len(words(text)) for doc_id, text, _ in rows
    }
    rows_by_source = defaultdict(list)
    for row in result:
        rows_by_source[row.source].append(row)
    source_sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    for source, target in reference_targets(source_sizes).items():
        source_rows = rows_by_source[source]
        assert all(
            row.source_size == source_sizes[source]
            and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert sum(row.rate * row.size for row in source_rows) == pytest.approx(
            target, abs=0.1
        )
        assert (
            abs(sum(row.copies * row.size for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2 + 0.1
        )
        assert all(
            math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 2
            for row in source_rows
        )
        tilt_params = [
            math.log(row.rate) / row.size for row in source_rows if 0 < row.rate < 2
        ]
        assert tilt_params == pytest.approx(tilt_params[:1] * len(tilt_params))


def test_mix_replicates_full_rows_regardless_of_order_and_partitioning(spark):
    rows = [
        *make_skewed_rows(),
        (7, "said twice", "a"),
        (7, "said twice", "a"),
        (None, "no id", "a"),
    ]
    expected = Counter()
    for row in compute_document_copies(documents(spark, rows, 1), MIXTURE).collect():
        expected[row.doc_id] += row.copies
    docs = documents(spark, rows[::-1], 7)
    mixed_docs = mix(docs, MIXTURE)
    assert mixed_docs.columns == docs.columns
    assert Counter(row.doc_id for row in mixed_docs.collect()) == expected
    assert not any(
        keyword in mixed_docs._jdf.queryExecution().toString()
        for keyword in ("Python", "Pandas", "MapInArrow")
    )


def test_named_weights_exclude_unlisted_sources(spark):
    rows = [
        (n, "one two three four", source)
        for n, source in enumerate(["a", "b", None] * 10)
    ]
    result = compute_document_copies(
        documents(spark, rows), Mixture({"a": 3, None: 1}, budget=1, max_copies=3)
    )
    assert collect_sorted_tuples(result.groupBy("source", "target").sum("copies")) in (
        [(None, 30.0, null_copies), ("a", 90.0, a_copies), ("b", 0.0, 0)]
        for null_copies in (7, 8)
        for a_copies in (22, 23)
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None, None), (2, " ", "a")]], ids=["no rows", "no words"]
)
def test_mix_is_empty_when_input_has_no_words(spark, rows):
    assert mix(documents(spark, rows), MIXTURE).isEmpty()


def test_rejects_negative_weights():
    with pytest.raises(ValueError):
        Mixture((1, -1))
