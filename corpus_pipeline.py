"""Pipeline from raw documents to packed training sequences: quality filtering, deduplication, mixing and packing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattshed.llm import queries
from wattshed.llm.exact_dedup import drop_exact_duplicates
from wattshed.llm.mixing import mix
from wattshed.llm.quality import filter_by_quality
from wattshed.llm.simhash import drop_near_duplicates
from wattshed.runtime import materialize


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass all quality rules, learning insult terms from labels. Null texts fail as too short."""
    return filter_by_quality(docs, queries.build_corpus_rules(docs, sf_dir))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest ID. Null text is treated as an empty string."""
    return drop_exact_duplicates(docs, queries.KEEP_STRATEGY)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ID in each near-duplicate cluster. Texts without words form one cluster."""
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.HAMMING_RADIUS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample rows to match the source mixture. Copies share a ``doc_id``; texts without words are dropped."""
    return mix(docs, queries.MIXTURE)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return packed pieces with token IDs for every row, including copies. Null text yields only the EOS token."""
    return queries.pack_corpus(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("mix_sources", mix_sources),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = queries.read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
