"""Extract the main text of web pages by classifying their flat text blocks (Kohlschütter et al., 2010).

A decision tree is trained on the ``html_blocks`` features of a small table of labelled
pages. Extraction is then a single pass over the pages, without a shuffle.
"""

from __future__ import annotations

from importlib.resources import files
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from wattshed.llm.batches import Batches, split_batches
from wattshed.llm.html_blocks import BlockFeatures, extract_text_blocks
from wattshed.llm.words import null_to_empty
from wattshed.operators.frames import records_to_df

BLOCK_SEPARATOR = "\n\n"
MAX_TRAINING_PAGES = 1000
MAIN_TEXT_MARK = "¶"


class SplitNode(NamedTuple):
    """An internal decision tree node. Leaves are plain bools indicating whether the block is main text."""

    feature: str
    threshold: float
    at_most: SplitNode | bool
    above: SplitNode | bool


Tree = SplitNode | bool


def is_main_text(tree: Tree, features: BlockFeatures) -> bool:
    """Return whether the tree classifies a block as main text."""
    while not isinstance(tree, bool):
        tree = (
            tree.at_most
            if getattr(features, tree.feature) <= tree.threshold
            else tree.above
        )
    return tree


def _find_best_split(
    values: np.ndarray, labels: np.ndarray, min_samples_leaf: int
) -> tuple[float, float]:
    """Return the Gini impurity and threshold of the best split on one feature."""
    order = np.argsort(values, kind="stable")
    values, n_left = values[order], np.arange(1, len(values))
    n_right = len(values) - n_left
    left_positives = np.cumsum(labels[order])[:-1]
    right_positives = labels.sum() - left_positives
    impurity = left_positives * (1 - left_positives / n_left) + right_positives * (
        1 - right_positives / n_right
    )
    impurity[
        (values[1:] == values[:-1]) | (np.minimum(n_left, n_right) < min_samples_leaf)
    ] = np.inf
    best = impurity.argmin()
    return float(impurity[best]), float(values[best : best + 2].mean())


def fit_tree(
    features: np.ndarray, labels: np.ndarray, max_depth: int, min_samples_leaf: int
) -> Tree:
    """Fit a classification tree greedily, as in CART. Ties at a leaf are classified as main text."""
    majority = bool(2 * labels.sum() >= len(labels))
    if max_depth == 0 or labels.all() or not labels.any():
        return majority
    splits = [
        _find_best_split(values, labels, min_samples_leaf) for values in features.T
    ]
    column = min(range(len(splits)), key=lambda i: splits[i][0])
    impurity, threshold = splits[column]
    if np.isinf(impurity):
        return majority
    is_left = features[:, column] <= threshold
    left, right = (
        fit_tree(features[mask], labels[mask], max_depth - 1, min_samples_leaf)
        for mask in (is_left, ~is_left)
    )
    return (
        left
        if left == right
        else SplitNode(BlockFeatures._fields[column], threshold, left, right)
    )


def load_labelled_examples(spark: SparkSession) -> DataFrame:
    """Load the bundled ``(html, main_text)`` examples, a small set of synthetic pages in common layouts."""
    _, *pages = (
        files(__package__)
        .joinpath("labelled_pages.html")
        .read_text(encoding="utf-8")
        .split("<!DOCTYPE html>")
    )
    rows = []
    for page in pages:
        marked = BLOCK_SEPARATOR.join(
            text
            for text, _ in extract_text_blocks(page)
            if text.startswith(MAIN_TEXT_MARK)
        )
        rows.append(
            {
                "html": page.replace(MAIN_TEXT_MARK, ""),
                "main_text": marked.replace(MAIN_TEXT_MARK, ""),
            }
        )
    return records_to_df(spark, rows, "html string, main_text string")


def train_block_tree(
    labelled_pages: DataFrame,
    max_pages: int = MAX_TRAINING_PAGES,
    max_depth: int = 7,
    min_samples_leaf: int = 2,
) -> Tree:
    """Train the block classifier on at most ``max_pages`` rows of ``(html, main_text)``, sampled by hash.

    A block is labelled as main text if it equals one of the blank-line-separated blocks of ``main_text``.
    Nulls are treated as empty strings. If the input has no blocks, the resulting tree keeps everything.
    """
    pages = labelled_pages.select(
        null_to_empty("html").alias("html"),
        null_to_empty("main_text").alias("main_text"),
    )
    features, labels = [], []
    for html, main_text in (
        pages.orderBy(xxhash64("html", "main_text")).limit(max_pages).collect()
    ):
        main_blocks = {
            " ".join(block.split()) for block in main_text.split(BLOCK_SEPARATOR)
        }
        for text, block_features in extract_text_blocks(html):
            features.append(block_features)
            labels.append(text in main_blocks)
    return fit_tree(
        np.array(features, float), np.array(labels, bool), max_depth, min_samples_leaf
    )


def extract_page_text(html: str | None, tree: Tree) -> str:
    """Return the main text blocks of one page, in order and separated by blank lines."""
    return BLOCK_SEPARATOR.join(
        text
        for text, features in extract_text_blocks(html)
        if is_main_text(tree, features)
    )


def extract_main_text(pages: DataFrame, tree: Tree) -> DataFrame:
    """Map each ``(page_id, url, html)`` row to ``(page_id, url, text)``, parsing each page in full and independently.

    The text is empty if the HTML is null or has no main text. IDs and URLs pass through, even if null or duplicated.
    """

    def extract_partition(batches: Batches) -> Batches:
        for chunk in split_batches(batches):
            texts = [
                extract_page_text(html, tree) for html in chunk["text"].to_pylist()
            ]
            yield chunk.drop_columns("text").append_column(
                "text", pa.array(texts, chunk["text"].type)
            )

    raw_pages = pages.select("page_id", "url", col("html").cast("string").alias("text"))
    return raw_pages.mapInArrow(extract_partition, raw_pages.schema.toNullable())
