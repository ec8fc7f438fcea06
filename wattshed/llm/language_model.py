"""Score documents with a log-bilinear language model trained on the corpus itself.

A text is tokenized into ASCII-lower-cased words plus an end token. The network predicts symbols:
each of the most frequent words has its own, and all other words are hashed into classes by suffix.
A class distributes its probability over its words by their exact counts, and reserves Good-Turing
mass for an unseen word. Probabilities therefore sum to 1 over the vocabulary, regardless of its size.

Counts cover every training token and stay in a DataFrame. Tasks receive only a bounded subset, the
frequent tokens; the rest are looked up with a join. Only unseen or very long tokens can be hot keys
in that join, and both sides are plain tables, so Spark can split the skewed partitions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    length,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    xxhash64,
    zeroifnull,
)

from wattshed.llm.batches import (
    Batches,
    to_list_array,
    split_batches,
    lengths_to_offsets,
    segment_sums,
)
from wattshed.llm.log_bilinear import (
    END,
    Scorer,
    build_contexts,
    init_parameters,
    train,
)
from wattshed.llm.rows import document_id, bloom_semi_join, bloom_anti_join
from wattshed.llm.words import null_to_empty, split_words
from wattshed.operators.ordering import with_rank
from wattshed.runtime import materialize

END_TOKEN = ""
ENDING_BYTES = 3
FREQUENT_TOKEN_BYTES = 64
SYMBOL_TYPE = np.dtype("<u2")
FIXED_POINT = 2**24


@dataclass(frozen=True)
class ModelSettings:
    """Model size and training hyperparameters.

    Training makes one pass over all tokens, partitioned into shards of about ``shard_tokens``. In
    each of the ``phases`` phases, that phase's shards train in parallel for up to ``steps`` steps and
    their parameters are averaged. At most ``frequent_tokens`` counts are sent to the tasks.
    """

    word_symbols: int = 511
    ending_classes: int = 512
    width: int = 16
    phases: int = 4
    steps: int = 128
    shard_tokens: int = 2**20
    learning_rate: float = 0.03
    frequent_tokens: int = 2**18
    seed: int = 0

    @property
    def symbols(self) -> int:
        """Total number of symbols. In id order: the end symbol, the suffix classes, the word symbols."""
        return 1 + self.ending_classes + self.word_symbols


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the dictionary of distinct tokens, each token's index into it, and the token count per text."""
    words = split_words(pc.ascii_lower(texts))
    encoded = words.flat.dictionary_encode()
    token_ids = np.insert(
        encoded.indices.to_numpy(),
        lengths_to_offsets(words.counts)[1:],
        len(encoded.dictionary),
    )
    return (
        pa.concat_arrays([encoded.dictionary, pa.array([END_TOKEN])]),
        token_ids,
        words.counts + 1,
    )


def _hash_token_classes(tokens: pa.Array, num_classes: int) -> np.ndarray:
    """Map each token to a class symbol by a multiplicative hash of its suffix. The end token maps to ``END``."""
    padded = pc.ascii_lpad(tokens, ENDING_BYTES).cast(pa.binary())
    suffixes = pc.binary_slice(padded, -ENDING_BYTES).cast(pa.binary(ENDING_BYTES))
    suffix_bytes = np.frombuffer(
        suffixes.buffers()[1], np.uint8, len(tokens) * ENDING_BYTES
    ).reshape(-1, ENDING_BYTES)
    hashes = (suffix_bytes @ 256 ** np.arange(ENDING_BYTES)) * 2654435761 % 2**32
    return np.where(
        pc.binary_length(tokens).to_numpy() > 0, 1 + (hashes * num_classes >> 32), END
    )


def count_tokens(docs: DataFrame, num_classes: int) -> DataFrame:
    """Return ``(token, symbol, count)`` for every distinct token, where ``symbol`` identifies its suffix class."""

    def count_batches(batches: Batches) -> Batches:
        for chunk in split_batches(batches):
            tokens, token_ids, _ = _tokenize(chunk["text"])
            yield pa.record_batch(
                {
                    "token": tokens,
                    "symbol": _hash_token_classes(tokens, num_classes),
                    "count": np.bincount(token_ids),
                }
            )

    partial_counts = docs.select(null_to_empty().alias("text")).mapInArrow(
        count_batches, "token string, symbol long, count long"
    )
    return partial_counts.groupBy("token", "symbol").agg(F.sum("count").alias("count"))


def _is_frequent(counts: DataFrame, limit: int) -> Column:
    """Build a predicate that matches the end token and at most ``limit`` short, frequent tokens.

    The count threshold is the lowest power of two that stays within the limit.
    """
    min_count, num_tokens = 1, 0
    for bit_length, bucket_size in sorted(
        counts.groupBy(length(F.bin("count"))).count().collect(), reverse=True
    ):
        num_tokens += bucket_size
        if num_tokens > limit:
            min_count = 2**bit_length
            break
    return (col("count") >= min_count) & (
        octet_length("token") <= FREQUENT_TOKEN_BYTES
    ) | (col("token") == END_TOKEN)


@dataclass(frozen=True)
class Lexicon:
    """The bounded subset of the vocabulary sent to tasks: frequent tokens and per-symbol totals."""

    tokens: pa.Array
    counts: np.ndarray
    symbols: np.ndarray
    classes: int
    seen: np.ndarray
    unseen: np.ndarray

    @classmethod
    def collect(
        cls, frequent: DataFrame, rare: DataFrame, settings: ModelSettings
    ) -> Lexicon:
        table = frequent.toArrow().sort_by(
            [("count", "descending"), ("token", "ascending")]
        )
        counts = table["count"].to_numpy()
        symbols = table["symbol"].to_numpy().copy()
        top_word_indices = np.flatnonzero(symbols != END)[: settings.word_symbols]
        symbols[top_word_indices] = (
            1 + settings.ending_classes + np.arange(len(top_word_indices))
        )

        seen, singletons, unseen = np.zeros((3, settings.symbols), np.int64)
        for symbol, *totals in (
            rare.groupBy("symbol")
            .agg(F.sum("count"), count_if(col("count") == 1))
            .collect()
        ):
            seen[symbol], singletons[symbol] = totals
        np.add.at(seen, symbols, counts)
        np.add.at(singletons, symbols, counts == 1)
        class_slice = slice(1, 1 + settings.ending_classes)
        unseen[class_slice] = singletons[class_slice] + 1
        tokens = table["token"].combine_chunks().cast(pa.string())
        return cls(tokens, counts, symbols, settings.ending_classes, seen, unseen)

    @property
    def mass(self) -> np.ndarray:
        """Seen plus unseen count per symbol, used to normalise the probabilities of its tokens."""
        return np.maximum(self.seen + self.unseen, 1)

    @property
    def unigram(self) -> np.ndarray:
        """Smoothed unigram distribution over symbols."""
        return (self.seen + 0.5) / (self.seen + 0.5).sum()

    def look_up(self, tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's symbol and count. The count is 0 for tokens outside the lexicon."""
        indices = pc.index_in(tokens, value_set=self.tokens).fill_null(-1).to_numpy()
        symbols = _hash_token_classes(tokens, self.classes)
        counts = np.zeros(len(tokens), np.int64)
        found = indices >= 0
        symbols[found], counts[found] = (
            self.symbols[indices[found]],
            self.counts[indices[found]],
        )
        return symbols, counts


def _encode_documents(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Encode each document as ``(draw, symbols)``, where ``draw`` is a hash of its id and text used as the shard key."""

    def encode_batches(batches: Batches) -> Batches:
        for chunk in split_batches(batches):
            tokens, token_ids, lengths = _tokenize(chunk["text"])
            symbols = lexicon.look_up(tokens)[0].astype(SYMBOL_TYPE)[token_ids]
            sequences = [
                sequence.tobytes()
                for sequence in np.split(symbols, lengths_to_offsets(lengths)[1:-1])
            ]
            yield pa.record_batch(
                {"draw": chunk["draw"], "symbols": pa.array(sequences, pa.binary())}
            )

    shard_key = xxhash64(document_id(), null_to_empty()).alias("draw")
    return docs.select(shard_key, null_to_empty().alias("text")).mapInArrow(
        encode_batches, "draw long, symbols binary"
    )


def assign_training_shards(sequences: DataFrame, num_shards: int) -> DataFrame:
    """Map ``(draw, symbols)`` rows to ``(shard, symbols)`` by the ``draw`` hash, regardless of input partitioning.

    Duplicate rows are assigned round-robin to consecutive shards; otherwise they would all land in one task.
    """
    indexed = materialize(sequences.withColumn("row", monotonically_increasing_id()))
    duplicate_keys = materialize(indexed.groupBy("draw").count().filter("count > 1"))
    ranked_duplicates = materialize(
        with_rank(
            bloom_semi_join(indexed, duplicate_keys, "draw"), ["row"], "turn", ["draw"]
        )
    )
    unique_rows = bloom_anti_join(indexed, duplicate_keys, "draw").withColumn(
        "turn", lit(1)
    )
    return unique_rows.unionByName(ranked_duplicates).selectExpr(
        f"(pmod(draw, {num_shards}) + turn - 1) % {num_shards} as shard", "symbols"
    )


def _train_phase(
    sequences: DataFrame,
    initial_parameters: np.ndarray,
    unigram: np.ndarray,
    learning_rates: np.ndarray,
    settings: ModelSettings,
) -> np.ndarray:
    """Train each shard from ``initial_parameters`` and average the results, in fixed point to be order-independent."""

    def train_shard(shard):
        symbols = np.frombuffer(
            b"".join(sorted(shard["symbols"].to_pylist())), SYMBOL_TYPE
        ).astype(np.int64)
        trained = train(
            initial_parameters,
            unigram,
            settings.width,
            symbols,
            learning_rates,
            [settings.seed, shard["shard"][0].as_py()],
        )
        return pa.table(
            {
                "place": np.arange(len(trained)),
                "value": np.rint(trained * FIXED_POINT).astype(np.int64),
            }
        )

    shard_parameters = sequences.groupBy("shard").applyInArrow(
        train_shard, "place long, value long"
    )
    means = (
        shard_parameters.groupBy("place")
        .agg((F.sum("value") / count("*") / FIXED_POINT).alias("value"))
        .toArrow()
    )
    return (
        means.sort_by("place")["value"].to_numpy().astype(np.float32)
        if len(means)
        else initial_parameters
    )


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``rare`` holds the counts of the tokens that are not in ``lexicon``."""

    settings: ModelSettings
    lexicon: Lexicon
    rare: DataFrame
    parameters: np.ndarray
    train_tokens: int
    distinct_tokens: int

    @classmethod
    def fit(
        cls, docs: DataFrame, settings: ModelSettings = ModelSettings()
    ) -> LanguageModel:
        """Train on every token of ``docs``. A null text yields only the end token, and duplicate rows are each counted.

        If ``docs`` is empty, all symbols are equally likely.
        """
        counts = materialize(count_tokens(docs, settings.ending_classes))
        is_frequent = _is_frequent(counts, settings.frequent_tokens)
        rare = counts.filter(~is_frequent)
        lexicon = Lexicon.collect(counts.filter(is_frequent), rare, settings)
        train_tokens = int(lexicon.seen.sum())

        num_shards = settings.phases * max(
            math.ceil(train_tokens / settings.shard_tokens / settings.phases), 1
        )
        sequences = assign_training_shards(_encode_documents(docs, lexicon), num_shards)
        parameters = init_parameters(settings.symbols, settings.width, settings.seed)
        lr_schedule = np.linspace(
            settings.learning_rate, 0, settings.phases * settings.steps, endpoint=False
        )
        for phase, learning_rates in enumerate(np.split(lr_schedule, settings.phases)):
            phase_sequences = sequences.filter(col("shard") % settings.phases == phase)
            parameters = _train_phase(
                phase_sequences, parameters, lexicon.unigram, learning_rates, settings
            )
        return cls(settings, lexicon, rare, parameters, train_tokens, counts.count())

    def score(self, docs: DataFrame) -> DataFrame:
        """Score each row independently, returning ``(doc_id, n_tokens, n_known, base_score, score, perplexity)``.

        ``score`` is the log10 probability of the whole text under this model, and ``base_score`` under an
        add-one smoothed unigram model. A null text is treated as empty, and ``doc_id`` may be duplicated or null.
        """
        scored = materialize(
            self._score_with_lexicon(docs).withColumn(
                "row", monotonically_increasing_id()
            )
        )
        log_unseen_count = lit(np.log10(np.maximum(self.lexicon.unseen, 1)))[
            col("symbol").cast("int")
        ]
        corrections = (
            scored.select("row", explode("rare").alias("token"))
            .join(self.rare, "token")
            .groupBy("row")
            .agg(
                count("*").alias("more_known"),
                F.sum(log10(col("count") + 1)).alias("more_log_counts"),
                F.sum(log10("count") - log_unseen_count).alias("more_score"),
            )
        )
        log_total = math.log10(self.train_tokens + self.distinct_tokens + 1)
        score = col("score") + zeroifnull("more_score")
        return scored.join(corrections, "row", "left").select(
            "doc_id",
            "n_tokens",
            (col("n_known") + zeroifnull("more_known")).alias("n_known"),
            (
                col("log_counts")
                + zeroifnull("more_log_counts")
                - col("n_tokens") * log_total
            ).alias("base_score"),
            score.alias("score"),
            F.pow(10, -score / col("n_tokens")).alias("perplexity"),
        )

    def _score_with_lexicon(self, docs: DataFrame) -> DataFrame:
        """Score documents, treating tokens outside the lexicon as unseen and listing them in the ``rare`` column."""
        lexicon = self.lexicon
        parameters = self.parameters
        width = self.settings.width

        def score_batches(batches: Batches) -> Batches:
            scorer = Scorer(parameters, lexicon.unigram, width)
            for chunk in split_batches(batches):
                tokens, token_ids, lengths = _tokenize(chunk["text"])
                symbols, counts = lexicon.look_up(tokens)
                emission_probs = (
                    np.where(counts > 0, counts, np.maximum(lexicon.unseen[symbols], 1))
                    / lexicon.mass[symbols]
                )
                sequence = symbols[token_ids]
                is_rare = (counts == 0)[token_ids]
                scores = (
                    scorer.log_probabilities(build_contexts(sequence), sequence)
                    / math.log(10)
                    + np.log10(emission_probs)[token_ids]
                )
                rare_counts = segment_sums(is_rare, lengths)
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"],
                        "n_tokens": lengths,
                        "n_known": lengths - rare_counts,
                        "log_counts": segment_sums(
                            np.log10(counts + 1)[token_ids], lengths
                        ),
                        "score": segment_sums(scores, lengths),
                        "rare": to_list_array(
                            tokens.take(token_ids[is_rare]), rare_counts
                        ),
                    }
                )

        schema = "doc_id long, n_tokens long, n_known long, log_counts double, score double, rare array<string>"
        return docs.select(document_id(), null_to_empty().alias("text")).mapInArrow(
            score_batches, schema
        )
