"""Tests for SimHash near-duplicate detection."""

import random

import numpy as np
import pytest
import xxhash

from tests.llm.corpus import (
    documents,
    lowercase_words,
    make_edge_case_rows,
    generate_text,
)
from tests.support import create_df, collect_sorted_tuples
from wattshed.llm import queries
from wattshed.llm.bit_planes import find_component_roots
from wattshed.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    build_fingerprint_edges,
)
from wattshed.runtime import materialize


def reference_fingerprint(text):
    tokens = lowercase_words(text)
    shingles = [
        " ".join(tokens[n : n + 3]) for n in range(max(len(tokens) - 2, bool(tokens)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def reference_components(hashes, radius):
    edges = (
        (a, b)
        for a in hashes
        for b in hashes
        if (hashes[a] ^ hashes[b]).bit_count() <= radius
    )
    return find_connected_components(hashes, edges)


def make_fingerprint_cluster(count, max_distance):
    """Generate distinct fingerprints within Hamming distance ``max_distance`` of a random centre."""
    rng = random.Random(count)
    centre = rng.getrandbits(64)
    flipped_bits = (
        rng.sample(range(40, 64), rng.randint(0, max_distance)) for _ in range(count)
    )
    return list({centre ^ sum(1 << bit for bit in bits) for bits in flipped_bits})


@pytest.mark.parametrize("radius", range(6))
def test_bit_sliced_comparison_matches_popcount(radius):
    buckets = [make_fingerprint_cluster(size, 9) for size in (1, 70, 2, 200, 64, 3)]
    bucket_ends, expected = [], {}
    for bucket in buckets:
        expected |= reference_components(
            dict(enumerate(bucket, len(bucket_ends))), radius
        )
        bucket_ends += [len(bucket_ends) + len(bucket)] * len(bucket)
    fingerprints = np.array(
        [value for bucket in buckets for value in bucket], np.uint64
    )
    assert (
        dict(
            enumerate(find_component_roots(fingerprints, np.array(bucket_ends), radius))
        )
        == expected
    )


@pytest.mark.parametrize("bucket_limit", [40, 8192])
def test_splitting_oversized_buckets_preserves_components(spark, bucket_limit):
    fingerprints = dict(enumerate(make_fingerprint_cluster(900, 6)))
    signed = np.array(list(fingerprints.values()), np.uint64).view(np.int64).tolist()
    nodes_df = materialize(
        create_df(spark, "node long, fingerprint long", *enumerate(signed))
    )
    edges = build_fingerprint_edges(nodes_df, 2, bucket_limit).collect()
    expected = reference_components(fingerprints, 2)
    assert 1 < len(set(expected.values())) < len(fingerprints)
    assert find_connected_components(fingerprints, edges) == expected


def test_edge_cases_and_near_duplicates_match_brute_force(spark):
    near_dups = [
        (200 + n, generate_text(n % 3, 400) + " " + generate_text(n, n % 9), "web")
        for n in range(150)
    ]
    rows = [
        *make_edge_case_rows(),
        *near_dups,
        *((500 + n, "Hot  COPY", "web") for n in range(120)),
    ]
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text, _ in rows}
    expected = reference_components(fingerprints, 2)
    actual = find_near_duplicates(documents(spark, rows)).collect()
    assert {row.doc_id: row.fingerprint % 2**64 for row in actual} == fingerprints
    assert {row.doc_id: row.component_id for row in actual} == expected
    assert len(set(expected.values())) < len(set(fingerprints.values()))


def test_keeps_one_full_row_per_component(spark):
    texts = [
        (2, "a b"),
        (2, "a b"),
        (5, "A  b"),
        (None, "a b"),
        (None, "c"),
        (None, "c"),
        (3, None),
        (4, " "),
    ]
    docs = documents(spark, [(*row, None) for row in texts])
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert collect_sorted_tuples(deduped_df, "doc_id", "text") == [
        (None, "c"),
        (2, "a b"),
        (3, None),
    ]


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, small_tables):
    fingerprints = {
        row.doc_id: reference_fingerprint(row.text)
        for row in queries.read_corpus(spark, small_tables).collect()
    }
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", root)
        for doc_id, root in reference_components(fingerprints, 2).items()
    ]
    assert collect_sorted_tuples(
        queries.near_duplicates(spark, small_tables)
    ) == sorted(expected)
