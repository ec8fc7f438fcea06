"""Helpers for building small test corpora. All texts, pages and chat turns here and in the tests are synthetic."""

from __future__ import annotations

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession

from tests.support import create_df

DOCUMENT_SCHEMA = "doc_id long, text string, source string"
CLASHING_NAMES = """row name size words lines rate copies place slot shard content fingerprint digest kept text_tag
    n_words partition length token symbol _slice _probe _hot""".split()
ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprst" for vowel in "aeioué"]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t\n\v\f\r]+", text or "")


def lowercase_words(text: str | None) -> list[str]:
    return words((text or "").translate(ASCII_LOWER))


def generate_text(seed: int, num_words: int) -> str:
    """Generate deterministic text from random pseudo-words, making repeated phrases unlikely."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "One",
    "two WORDS",
    "ÉCOLE İstanbul ΟΔΟΣ Straße é ́x",
    "no break wide\x1cunit\x85next \x00 nul",
    "😀 😀 😀 😀 <|endoftext|> it's 1234",
    "same\nsame\nsame \n\n\n \nsame\r\nsame",
    "a " * 300,
    "x" * 5000,
    generate_text(0, 30_000),
]


def make_edge_case_rows() -> list[tuple]:
    """Build edge-case rows with boundary IDs, two duplicated texts, and named, empty and null sources."""
    ids = [-(2**63), 2**63 - 1, *range(-3, 100)]
    texts = [*EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[4], EDGE_CASE_TEXTS[-3]]
    return [
        (doc_id, text, ("web", None, "", "é")[n % 4])
        for n, (doc_id, text) in enumerate(zip(ids, texts))
    ]


def documents(
    spark: SparkSession, rows: list[tuple], num_partitions: int = 3
) -> DataFrame:
    """Create a ``(doc_id, text, source)`` DataFrame with extra columns that collide with operators' column names."""
    docs = create_df(spark, DOCUMENT_SCHEMA, *rows).repartition(num_partitions)
    return docs.selectExpr(
        "*", *(f"'extra' as `{name}`" for name in CLASHING_NAMES), "map(1, 2) as `a.b`"
    )
