"""Blocklist for the abusive-language quality rule: common English terms plus terms learned from labels.

No fixed list covers every language, so ``learn_insults`` finds the terms associated with documents
that people have labelled as toxic. It uses only DataFrame operations, and returns a plain list
that can be reviewed and edited before it is used in a rule.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    bool_and,
    broadcast,
    col,
    count_if,
    desc,
    explode,
    expr,
    md5,
    row_number,
)

from wattshed.llm.rows import document_id
from wattshed.llm.words import null_to_empty
from wattshed.runtime import materialize

MAX_LABELLED_IDS = 10_000
MAX_LEARNED_TERMS = 2000
TERMS_PER_TEXT = 3
TOXIC_ODDS = 4
HARMLESS_PERCENT = 1

# A term is a lower-cased sequence of letters, so surrounding punctuation does not prevent a match.
TERMS_EXPR = r"regexp_extract_all(lower(text), r'[\p{L}\p{M}]+', 0)"

# Common English insults. Several also have harmless meanings, so the rule checks their density.
ENGLISH_INSULTS = (
    "asshole bastard bitch clown cretin disgusting dumbass idiot imbecile jerk loser moron pathetic scum scumbag "
    "stupid trash worthless"
).split()


def build_insult_rule(extra_terms: Iterable[str] = ()) -> str:
    """Build a SQL predicate that matches ``text`` with at least two insults and at least one per 1000 characters."""
    english_terms = {term + suffix for term in ENGLISH_INSULTS for suffix in ("", "s")}
    terms = sorted(english_terms | {term.lower() for term in extra_terms})
    if any("'" in term for term in terms):
        raise ValueError("a term is a run of letters")
    term_literals = ", ".join(f"r'{term}'" for term in terms)
    return f"size(filter({TERMS_EXPR}, term -> term in ({term_literals}))) >= greatest(2, length(text) / 1000)"


def _sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, labelled_ids: int
) -> DataFrame:
    """Return ``(example, toxic, terms)`` for each distinct text among the sampled document ids."""
    valid_labels = labels.select(document_id(), col("toxic").cast("boolean")).dropna()
    doc_labels = valid_labels.groupBy("doc_id").agg(bool_and("toxic").alias("toxic"))
    sampled_labels = doc_labels.orderBy(md5(col("doc_id").cast("string"))).limit(
        labelled_ids
    )
    return (
        docs.select(document_id(), null_to_empty().alias("text"))
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("text")
        .agg(bool_and("toxic").alias("toxic"))
        .selectExpr(
            "xxhash64(text) as example",
            "toxic",
            f"array_distinct({TERMS_EXPR}) as terms",
        )
    )


def learn_insults(
    docs: DataFrame,
    labels: DataFrame,
    labelled_ids: int = MAX_LABELLED_IDS,
    max_terms: int = MAX_LEARNED_TERMS,
) -> list[str]:
    """Return up to ``max_terms`` terms that indicate toxicity, ranked by how many toxic texts vote for them.

    Fits on a hash-based sample of at most ``labelled_ids`` ids from ``labels`` ``(doc_id, toxic)``.
    With add-one smoothing of its harmless count, a term qualifies if it occurs in at least ``TOXIC_ODDS``
    times as many toxic texts as harmless ones, and in at most ``HARMLESS_PERCENT`` percent of harmless texts.
    Each toxic text then votes for only its top ``TERMS_PER_TEXT`` terms by odds, so its near-duplicates cannot
    put all its rare words on the list. Each language needs harmless examples too, or its common words will look toxic.

    Duplicate texts count once, and as harmless if any of their labels is harmless. Labels with a null or
    with no matching document are ignored. The result is empty if there are too few harmless texts.
    """
    examples = materialize(_sample_labelled_examples(docs, labels, labelled_ids))
    max_harmless_count = examples.filter("not toxic").count() * HARMLESS_PERCENT // 100
    occurrences = examples.select("example", "toxic", explode("terms").alias("term"))
    candidates = (
        occurrences.groupBy("term")
        .agg(
            count_if("toxic").alias("in_toxic"),
            expr("count_if(not toxic) + 1").alias("in_harmless"),
        )
        .filter(
            f"in_toxic >= {TOXIC_ODDS} * in_harmless and in_harmless <= {max_harmless_count}"
        )
        .selectExpr("term", "in_toxic / in_harmless as odds")
    )
    odds_rank = row_number().over(
        Window.partitionBy("example").orderBy(desc("odds"), "term")
    )
    ranked = (
        occurrences.filter("toxic")
        .join(candidates, "term")
        .withColumn("strength", odds_rank)
    )
    term_votes = (
        ranked.filter(col("strength") <= TERMS_PER_TEXT).groupBy("term").count()
    )
    return [
        row.term
        for row in term_votes.orderBy(desc("count"), "term").limit(max_terms).collect()
    ]
