"""Text tokenization using a vocabulary file from the ``tokenizers`` library."""

from __future__ import annotations

import os
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from wattshed.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
)
from wattshed.llm.words import split_words

ID_TYPE = np.dtype("<u4")
REMEMBERED_WORDS = 2**19
WORDS_PER_CALL = 256
WORD_CACHE_SCHEMA = pa.schema(
    {"word": pa.string(), "ids": pa.list_(pa.uint32()), "uses": pa.int64()}
)


def read_vocabulary(name: str, tokenizer_dir: str | None = None) -> str:
    """Read a vocabulary file on the driver. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name).read_text(
        encoding="utf-8"
    )


class Encoder:
    """Encodes whole texts, without truncation, padding or added special tokens.

    If the vocabulary uses an end-of-word suffix and drops whitespace, a word's token ids do not depend on
    context. Words are then encoded once and cached; a full cache evicts its least frequently used half.
    """

    def __init__(self, vocabulary: str) -> None:
        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        has_word_suffix = bool(
            getattr(self._tokenizer.model, "end_of_word_suffix", None)
        )
        self._by_word = has_word_suffix and self._ids(" a \t\n\v\f\rb ") == self._ids(
            "a"
        ) + self._ids("b")
        self._known = pa.record_batch([[], [], []], schema=WORD_CACHE_SCHEMA)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count per text."""
        if not self._by_word:
            encoded = [self._ids(text or "") for text in texts.to_pylist()]
            return np.fromiter(chain.from_iterable(encoded), ID_TYPE), np.fromiter(
                map(len, encoded), np.int64
            )
        words = split_words(texts)
        dict_encoded = words.flat.dictionary_encode()
        token_ids = self._recall(dict_encoded.dictionary)
        indices = dict_encoded.indices.to_numpy()
        starts = token_ids.offsets.to_numpy()[indices]
        lengths = token_ids.value_lengths().to_numpy()[indices]
        return token_ids.values.to_numpy()[
            concat_ranges(starts, lengths)
        ], segment_sums(lengths, words.counts)

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _recall(self, words: pa.Array) -> pa.ListArray:
        """Look up the token ids of distinct words in the cache, encoding and caching any misses."""
        cache = self._known
        if len(cache) > REMEMBERED_WORDS:
            cache = cache.sort_by([("uses", "descending")])[: REMEMBERED_WORDS // 2]
        # Build the hash table on the few requested words and probe with the many cached ones, so it fits in CPU cache.
        word_indices = (
            pc.index_in(cache["word"], value_set=words).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(word_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[hits]] = hits
        misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(cache) + np.arange(len(misses))
        updated = pa.record_batch(
            [
                cache["word"],
                cache["ids"],
                pc.add(cache["uses"], 1 * (word_indices >= 0)),
            ],
            WORD_CACHE_SCHEMA,
        )
        added = pa.record_batch(
            [
                misses,
                self._word_ids(misses.to_pylist()),
                np.ones(len(misses), np.int64),
            ],
            WORD_CACHE_SCHEMA,
        )
        self._known = pa.concat_batches([updated, added])
        return self._known["ids"].take(cache_indices)

    def _word_ids(self, words: list[str]) -> pa.ListArray:
        """Encode words in batches, mapping each token back to its word by start offset."""
        ids, lengths = [], []
        for batch in batched(words, WORDS_PER_CALL):
            encoded = self._tokenizer.encode(" ".join(batch), add_special_tokens=False)
            word_starts = lengths_to_offsets([len(word) + 1 for word in batch])
            ids += encoded.ids
            lengths += np.diff(
                np.searchsorted([start for start, _ in encoded.offsets], word_starts)
            ).tolist()
        return to_list_array(np.array(ids, ID_TYPE), lengths)
