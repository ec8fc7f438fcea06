"""What a word is: a run of characters other than ASCII white space. Column expressions come first, then Arrow."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, regexp_extract_all, size

from wattshed.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
)

WORD_CHARACTER = r"[^\x20\x09-\x0D]"
WORD_PATTERN = WORD_CHARACTER + "+"


def null_to_empty(column: str = "text") -> Column:
    """A text column with null read as the empty text."""
    return coalesce(col(column).cast("string"), lit(""))


def extract_words(text: Column) -> Column:
    """The array of a text's words."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    """The number of a text's words."""
    return size(extract_words(text)).cast("long")


class Words(NamedTuple):
    """The words of many texts, end to end, and how many belong to each text."""

    flat: pa.Array
    counts: np.ndarray

    @property
    def starts(self) -> np.ndarray:
        """Where each text's words begin."""
        return lengths_to_offsets(self.counts)[:-1]

    def phrases(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Runs of words, each joined by single spaces."""
        runs = to_list_array(self.flat.take(concat_ranges(starts, lengths)), lengths)
        return pc.binary_join(runs, " ")


def split_words(texts: pa.Array) -> Words:
    """Split texts into words. A null text has none."""
    pieces = pc.ascii_split_whitespace(texts.cast(pa.string()).fill_null(""))
    flat = pieces.flatten()
    is_word = pc.binary_length(flat).to_numpy() > 0
    return Words(
        flat.filter(is_word), segment_sums(is_word, pieces.value_lengths().to_numpy())
    )
