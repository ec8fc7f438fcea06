"""Tests for the log-bilinear language model."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    documents,
    lowercase_words,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows, create_df, collect_sorted_tuples
from wattshed.llm import queries
from wattshed.llm.language_model import (
    LanguageModel,
    ModelSettings,
    assign_training_shards,
)
from wattshed.llm.log_bilinear import (
    END,
    Scorer,
    Weights,
    accumulate_gradient,
    build_contexts,
    init_parameters,
)

SMALL_MODEL_SETTINGS = ModelSettings(
    word_symbols=12,
    ending_classes=7,
    width=6,
    phases=2,
    shard_tokens=9000,
    frequent_tokens=64,
)


def random_parameters(num_symbols, embedding_dim):
    return np.random.default_rng(0).normal(
        0, 0.5, len(init_parameters(num_symbols, embedding_dim, 0))
    )


def assert_unigram_metrics(scored_rows, texts_by_id, training_texts):
    counts = Counter(
        token for text in training_texts for token in [*lowercase_words(text), None]
    )
    smoothed_total = counts.total() + len(counts) + 1
    assert len(scored_rows) == len(texts_by_id)
    for row in scored_rows:
        token_counts = [
            counts[token] for token in [*lowercase_words(texts_by_id[row.doc_id]), None]
        ]
        assert (row.n_tokens, row.n_known) == (
            len(token_counts),
            sum(map(bool, token_counts)),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((count + 1) / smoothed_total) for count in token_counts)
        )
        assert -math.inf < row.score < 0


def test_contexts_do_not_cross_document_boundaries():
    assert build_contexts(np.array([5, 6, END, 7, END])).tolist() == [
        [END, END],
        [END, 5],
        [5, 6],
        [END, END],
        [END, 7],
    ]


def test_nce_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    flat_params = random_parameters(5, 3)
    contexts = rng.integers(5, size=(6, 2))
    targets = rng.integers(5, size=6)
    noise = rng.integers(5, size=(2, 4))

    def compute_nce_loss(parameters):
        weights = Weights.within(parameters, 5, 3)
        logits = (
            weights.context_vectors(contexts) @ weights.positions @ weights.outputs.T
            + weights.bias
            - math.log(4)
        )
        noise_logits = np.take_along_axis(logits, np.repeat(noise, 3, axis=0), axis=1)
        return (
            np.logaddexp(0, -logits[np.arange(6), targets]).sum()
            + np.logaddexp(0, noise_logits).sum()
        )

    gradient = np.zeros_like(flat_params)
    accumulate_gradient(
        Weights.within(flat_params, 5, 3),
        Weights.within(gradient, 5, 3),
        contexts,
        targets,
        noise,
    )
    numerical_gradient = [
        (compute_nce_loss(flat_params + step) - compute_nce_loss(flat_params - step))
        / 2e-6
        for step in np.eye(len(flat_params)) * 1e-6
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=1e-5)


def test_symbol_probabilities_sum_to_one_in_every_context():
    scorer = Scorer(random_parameters(15, 4), np.full(15, 1 / 15), 4)
    trigrams = np.indices((15, 15, 15)).reshape(3, -1).T
    probabilities = np.exp(scorer.log_probabilities(trigrams[:, :2], trigrams[:, 2]))
    assert probabilities.reshape(-1, 15).sum(axis=1) == pytest.approx(1, abs=1e-5)


def test_first_token_probabilities_sum_to_one_over_vocabulary(spark):
    texts = [generate_text(n, 40) for n in range(20)]
    model = LanguageModel.fit(
        documents(spark, [(n, text, None) for n, text in enumerate(texts)]),
        SMALL_MODEL_SETTINGS,
    )
    oov_words = [f"unseen{n}" for n in range(200)]
    oov_word_by_class = dict(
        zip(model.lexicon.look_up(pa.array(oov_words))[0], oov_words)
    )
    first_tokens = [
        "",
        *sorted({word for text in texts for word in lowercase_words(text)}),
        *oov_word_by_class.values(),
    ]
    scores = model.score(
        documents(spark, [(n, word, None) for n, word in enumerate(first_tokens)])
    ).orderBy("doc_id")
    symbols = model.lexicon.look_up(pa.array(first_tokens))[0]
    end_symbols = np.full_like(symbols, END)
    scorer = Scorer(model.parameters, model.lexicon.unigram, SMALL_MODEL_SETTINGS.width)
    end_probs = np.where(
        symbols == END,
        1,
        np.exp(
            scorer.log_probabilities(
                np.column_stack([end_symbols, symbols]), end_symbols
            )
        ),
    )
    assert (
        10 ** np.array([row.score for row in scores.collect()]) / end_probs
    ).sum() == pytest.approx(1, abs=1e-4)


def test_counts_are_exact_and_scores_are_independent_of_partitioning(spark):
    training_rows = [*make_edge_case_rows(), *[(300, generate_text(3, 500), None)] * 2]
    rows = [*make_edge_case_rows(), (None, generate_text(4, 300) + " NEVER seen", None)]
    single_partition_scores, multi_partition_scores = (
        LanguageModel.fit(
            documents(spark, training_rows, num_partitions), SMALL_MODEL_SETTINGS
        ).score(documents(spark, rows, num_partitions))
        for num_partitions in (1, 5)
    )
    assert_unigram_metrics(
        single_partition_scores.collect(),
        {row[0]: row[1] for row in rows},
        [row[1] for row in training_rows],
    )
    assert dict(
        collect_sorted_tuples(single_partition_scores, "doc_id", "score")
    ) == pytest.approx(
        dict(collect_sorted_tuples(multi_partition_scores, "doc_id", "score"))
    )
    assert_same_rows(
        single_partition_scores.drop("score", "perplexity"),
        multi_partition_scores.drop("score", "perplexity"),
    )


def test_duplicate_rows_are_distributed_evenly_across_shards(spark):
    streams = create_df(
        spark,
        "draw long, symbols binary",
        *[(2**63 - 1, b"hot")] * 400,
        (-1, b"one"),
        (6, b"two"),
    )
    shard_counts = (
        assign_training_shards(streams.repartition(3), 4)
        .groupBy("symbols", "shard")
        .count()
    )
    assert collect_sorted_tuples(shard_counts) == [
        *((b"hot", shard, 100) for shard in range(4)),
        (b"one", 3, 1),
        (b"two", 2, 1),
    ]


def test_model_learns_word_order(spark):
    rng = random.Random(0)

    def generate_sentences():
        return " ".join(
            f"the {rng.choice(['cat', 'dog'])} {rng.choice(['ran', 'sat'])} home"
            for _ in range(20)
        )

    model = LanguageModel.fit(
        documents(spark, [(n, generate_sentences(), None) for n in range(400)]),
        SMALL_MODEL_SETTINGS,
    )
    unseen_text = generate_sentences()
    eval_rows = [
        (1, unseen_text, None),
        (2, " ".join(rng.sample(unseen_text.split(), 80)), None),
    ]
    in_order, shuffled = (
        model.score(documents(spark, eval_rows)).orderBy("doc_id").collect()
    )
    assert (
        in_order.perplexity < 1.8
        and shuffled.score < shuffled.base_score < in_order.score
    )


def test_empty_training_set_yields_uniform_distribution(spark):
    model = LanguageModel.fit(documents(spark, []), SMALL_MODEL_SETTINGS)
    scored_rows = model.score(documents(spark, [(1, "two words", None)] * 2)).collect()
    assert [(row.n_known, row.base_score, row.perplexity) for row in scored_rows] == [
        (0, 0, pytest.approx(20))
    ] * 2
    assert model.score(documents(spark, [])).isEmpty()


def test_query_outperforms_unigram_baseline_on_held_out_documents(spark, small_tables):
    texts = {
        row.doc_id: row.text
        for row in queries.read_corpus(spark, small_tables).collect()
    }
    training_texts = {
        doc_id: text
        for doc_id, text in texts.items()
        if zlib.crc32(str(doc_id).encode()) % 7 != 2
    }
    scored_rows = queries.language_model_scores(spark, small_tables).collect()
    assert_unigram_metrics(scored_rows, texts, training_texts.values())
    held_out_rows = [row for row in scored_rows if row.held_out]
    assert {row.doc_id for row in held_out_rows} == texts.keys() - training_texts.keys()
    assert {row.train_tokens for row in scored_rows} == {
        sum(row.n_tokens for row in scored_rows if not row.held_out)
    }
    assert sum(row.score for row in held_out_rows) > 0.95 * sum(
        row.base_score for row in held_out_rows
    )
