"""The log-bilinear model (Mnih and Hinton, 2007), trained with noise-contrastive estimation (Mnih and Teh, 2012).

The embeddings of the two preceding tokens are multiplied by per-position matrices and summed into a predicted vector.
A token's logit is the dot product of that vector and its output embedding, plus a bias and its unigram log
probability. The unigram distribution is also the noise distribution, so an untrained model is the unigram model.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

END = 0
CONTEXT = 2
NOISE_SAMPLES = 8
EXAMPLES_PER_NOISE_DRAW = 16
MIN_BATCH_SIZE = 64
WEIGHT_DECAY = 0.05
ADAM_BETAS = (0.9, 0.99)
CONTEXTS_PER_MATMUL = 128
TOKENS_PER_MATMUL = 8192


class Weights(NamedTuple):
    """Views into a flat parameter or gradient vector."""

    inputs: np.ndarray
    positions: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray

    @classmethod
    def within(cls, flat: np.ndarray, vocab_size: int, width: int) -> Weights:
        split_points = np.cumsum(
            [vocab_size * width, CONTEXT * width * width, vocab_size * width]
        )
        *matrices, bias = np.split(flat, split_points)
        return cls(*(matrix.reshape(-1, width) for matrix in matrices), bias)

    def context_vectors(self, contexts: np.ndarray) -> np.ndarray:
        """Return the concatenated input embeddings of each context."""
        return self.inputs.take(contexts, axis=0).reshape(
            len(contexts), len(self.positions)
        )


def init_parameters(vocab_size: int, width: int, seed: int) -> np.ndarray:
    """Initialise random input embeddings, identity position matrices, and zero output embeddings and biases."""
    params = np.zeros(
        vocab_size * (2 * width + 1) + CONTEXT * width * width, np.float32
    )
    weights = Weights.within(params, vocab_size, width)
    weights.inputs[:] = np.random.default_rng(seed).normal(0, 0.1, weights.inputs.shape)
    weights.positions[:] = np.tile(np.eye(width), (CONTEXT, 1))
    return params


def build_contexts(tokens: np.ndarray) -> np.ndarray:
    """Return the two tokens before each token in a stream of whole documents, left-padding documents with ``END``."""
    padded = np.concatenate([[END, END], tokens])
    previous = padded[1:-1]
    return np.column_stack([np.where(previous == END, END, padded[:-2]), previous])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _scatter_add(table: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    flat_indices = rows.reshape(-1, 1) * table.shape[1] + np.arange(table.shape[1])
    np.add.at(table.reshape(-1), flat_indices.reshape(-1), values.reshape(-1))


def accumulate_gradient(
    weights: Weights,
    gradient: Weights,
    contexts: np.ndarray,
    targets: np.ndarray,
    noise: np.ndarray,
) -> None:
    """Add the noise-contrastive loss gradient to ``gradient``. Each group of examples shares one row of ``noise``."""
    n_groups, n_samples = noise.shape
    vectors = weights.context_vectors(contexts)
    predicted = vectors @ weights.positions
    grouped = predicted.reshape(n_groups, -1, predicted.shape[1])
    target_outputs = weights.outputs.take(targets, axis=0)
    noise_outputs = weights.outputs.take(noise, axis=0)
    offsets = weights.bias - float(np.log(n_samples))

    target_error = (
        _sigmoid(np.einsum("nd,nd->n", predicted, target_outputs) + offsets[targets])
        - 1
    )
    noise_error = _sigmoid(
        grouped @ noise_outputs.transpose(0, 2, 1) + offsets[noise][:, None, :]
    )
    grad_predicted = target_error[:, None] * target_outputs + (
        noise_error @ noise_outputs
    ).reshape(predicted.shape)

    _scatter_add(gradient.inputs, contexts, grad_predicted @ weights.positions.T)
    gradient.positions[:] += vectors.T @ grad_predicted
    _scatter_add(gradient.outputs, targets, target_error[:, None] * predicted)
    _scatter_add(gradient.outputs, noise, noise_error.transpose(0, 2, 1) @ grouped)
    np.add.at(gradient.bias, targets, target_error)
    np.add.at(gradient.bias, noise.reshape(-1), noise_error.sum(axis=1).reshape(-1))


def train(
    initial_params: np.ndarray,
    unigram: np.ndarray,
    width: int,
    tokens: np.ndarray,
    learning_rates: np.ndarray,
    seed: list[int],
) -> np.ndarray:
    """Return the parameters after one shuffled epoch of Adam over ``tokens``, with at most one step per learning rate."""
    rng = np.random.default_rng(seed)
    contexts = build_contexts(tokens)
    params, gradient, moment1, moment2 = np.zeros((4, len(initial_params)), np.float32)
    params[:] = initial_params
    weights, gradient_views = (
        Weights.within(vector, len(unigram), width) for vector in (params, gradient)
    )
    # Pad the last group with examples from the first.
    n_groups = -(-len(tokens) // EXAMPLES_PER_NOISE_DRAW)
    order = np.resize(rng.permutation(len(tokens)), (n_groups, EXAMPLES_PER_NOISE_DRAW))
    n_steps = int(np.clip(len(tokens) // MIN_BATCH_SIZE, 1, len(learning_rates)))
    beta1, beta2 = ADAM_BETAS
    for step, batch in enumerate(np.array_split(order, n_steps), 1):
        indices = batch.reshape(-1)
        noise = rng.choice(len(unigram), (len(batch), NOISE_SAMPLES), p=unigram)
        gradient[:] = 0
        accumulate_gradient(
            weights,
            gradient_views,
            contexts.take(indices, axis=0),
            tokens[indices],
            noise,
        )
        moment1 += (1 - beta1) * (gradient - moment1)
        moment2 += (1 - beta2) * (gradient * gradient - moment2)
        update = (
            moment1 / (1 - beta1**step) / (np.sqrt(moment2 / (1 - beta2**step)) + 1e-6)
        )
        params -= float(learning_rates[(step - 1) * len(learning_rates) // n_steps]) * (
            update + WEIGHT_DECAY * params
        )
    return params


class Scorer:
    """Computes exactly normalised log probabilities, caching the normaliser of each context."""

    def __init__(self, params: np.ndarray, unigram: np.ndarray, width: int) -> None:
        self._weights = Weights.within(params, len(unigram), width)
        self._bias = (self._weights.bias + np.log(unigram)).astype(np.float32)
        self._normalisers = np.full(len(unigram) ** CONTEXT, np.nan, np.float32)

    def log_probabilities(self, contexts: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each token given its context."""
        context_ids = contexts[:, 0] * len(self._bias) + contexts[:, 1]
        self._normalise(
            np.flatnonzero(
                np.bincount(context_ids[np.isnan(self._normalisers[context_ids])])
            )
        )
        log_probs = (self._bias[tokens] - self._normalisers[context_ids]).astype(float)
        for start in range(0, len(tokens), TOKENS_PER_MATMUL):
            batch = slice(start, start + TOKENS_PER_MATMUL)
            outputs = self._weights.outputs.take(tokens[batch], axis=0)
            log_probs[batch] += np.einsum(
                "nd,nd->n", self._predicted(contexts[batch]), outputs
            )
        return log_probs

    def _predicted(self, contexts: np.ndarray) -> np.ndarray:
        return self._weights.context_vectors(contexts) @ self._weights.positions

    def _normalise(self, context_ids: np.ndarray) -> None:
        for start in range(0, len(context_ids), CONTEXTS_PER_MATMUL):
            batch_ids = context_ids[start : start + CONTEXTS_PER_MATMUL]
            logits = (
                self._predicted(np.column_stack(np.divmod(batch_ids, len(self._bias))))
                @ self._weights.outputs.T
            )
            logits += self._bias
            max_logits = logits.max(axis=1)
            logits -= max_logits[:, None]
            self._normalisers[batch_ids] = max_logits + np.log(
                np.exp(logits, out=logits).sum(axis=1)
            )
