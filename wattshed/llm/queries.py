"""Corpus queries that apply the operators, with production settings, to the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    expr,
    format_string,
    length,
    lit,
    lower,
    octet_length,
)

from wattshed.llm.chats import format_chats
from wattshed.llm.exact_dedup import find_exact_duplicates
from wattshed.llm.language_model import LanguageModel
from wattshed.llm.main_text import (
    extract_main_text,
    load_labelled_examples,
    train_block_tree,
)
from wattshed.llm.mixing import Mixture, compute_document_copies
from wattshed.llm.packing import PackingConfig, pack
from wattshed.llm.passages import remove_repeated_passages
from wattshed.llm.quality import BASE_RULES, RULES, evaluate_quality, rules_from_labels
from wattshed.llm.sharding import assign_shards
from wattshed.llm.simhash import find_near_duplicates
from wattshed.llm.tokenizing import read_vocabulary
from wattshed.llm.words import null_to_empty
from wattshed.sources.files import FileSystem

MIXTURE = Mixture(weights=(3, 1, 2), budget=1.5, max_copies=2)
PACKING = PackingConfig(length=4096, end_id=2)
VOCABULARY_FILE = "word_bpe_49k.json"
KEEP_STRATEGY = "largest"
SHINGLE_WORDS = 3
HAMMING_RADIUS = 2
SHARDS = 8
FOLDS = 7
HELD_OUT_FOLD = 2


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read all columns of ``<data_dir>/<table>.parquet``, which may be a file or a directory."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, with its source's size and target."""
    sampled_words = (col("size") * col("copies")).alias("taken")
    copies_df = compute_document_copies(read_corpus(spark, data_dir), MIXTURE)
    return copies_df.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on six of seven folds and its unigram baseline."""
    docs = read_corpus(spark, data_dir)
    is_held_out = (crc32(col("doc_id").cast("string")) % FOLDS).eqNullSafe(
        HELD_OUT_FOLD
    )
    model = LanguageModel.fit(docs.filter(~is_held_out))
    train_tokens = lit(model.train_tokens).cast("long").alias("train_tokens")
    return model.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def pack_corpus(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack ``docs`` into training sequences and return each segment with its token ids and their checksum."""
    segments_df = pack(docs, read_vocabulary(VOCABULARY_FILE, tokenizer_dir), PACKING)
    checksum = crc32("ids").alias("ids_crc32")
    return segments_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document segment in the packed training sequences."""
    return pack_corpus(read_corpus(spark, data_dir), tokenizer_dir).drop("ids")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest ``doc_id`` in its near-duplicate component."""
    components_df = find_near_duplicates(
        read_corpus(spark, data_dir), SHINGLE_WORDS, HAMMING_RADIUS
    )
    return components_df.select(
        "doc_id",
        format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing boilerplate and markup."""
    tree = train_block_tree(load_labelled_examples(spark))
    texts_df = extract_main_text(read_corpus(spark, data_dir, "pages"), tree)
    return texts_df.withColumn("n_chars", length("text").cast("long"))


def build_corpus_rules(docs: DataFrame, data_dir: str) -> dict[str, str]:
    """Build the quality rules for ``docs``, learning extra offensive terms from the ``labels`` table if it exists."""
    spark = docs.sparkSession
    path = f"{data_dir}/labels.parquet"
    return (
        rules_from_labels(docs, spark.read.parquet(path))
        if FileSystem(spark, path).exists(path)
        else RULES
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, whether it is too short or repetitive, and whether it passes all rules."""
    base_failed = expr(" or ".join(BASE_RULES.values())).alias("base_failed")
    docs = read_corpus(spark, data_dir)
    return evaluate_quality(docs, build_corpus_rules(docs, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed,
        "kept",
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format logged conversations as ChatML with training spans, dropping any that are a prefix of another."""
    return format_chats(read_corpus(spark, data_dir, "conversations"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repeated passages of 50 or more words, and its text with later occurrences removed."""
    return remove_repeated_passages(read_corpus(spark, data_dir))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot. Shards are balanced by row count and stratified by source."""
    text_stats = [
        (octet_length(null_to_empty()).cast("long") + 1).alias("size"),
        crc32(null_to_empty()).alias("text_crc32"),
    ]
    balance_by = lit("rows").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    assignments_df = assign_shards(
        read_corpus(spark, data_dir), SHARDS, carry=text_stats
    )
    return assignments_df.select(
        "doc_id",
        "size",
        "text_crc32",
        balance_by,
        "shard",
        "slot",
        grown_shard,
        "source",
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group size and the id to keep, which is the largest in the group."""
    duplicates_df = find_exact_duplicates(read_corpus(spark, data_dir), KEEP_STRATEGY)
    return duplicates_df.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
    )


QUERIES = (
    source_mixture,
    language_model_scores,
    packed_sequences,
    near_duplicates,
    page_main_text,
    quality_verdicts,
    formatted_chats,
    repeated_passages,
    document_shards,
    exact_duplicates,
)
