"""Main text extraction from web pages, using gradient-boosted trees over DOM nodes.

The model predicts the log odds that each node contains main content. Decoding then finds the most likely selection
that includes the parent of every selected node. This prevents keeping a long comment inside a rejected comment
section, or dropping a high-scoring article because of a low-scoring wrapper. Extraction is a single pass without
a shuffle.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, xxhash64

from platescore.llm.arrays import Ragged
from platescore.llm.boosting import BoostedTrees
from platescore.llm.node_features import Forest, compute_node_features
from platescore.llm.page_layouts import generate_labelled_pages
from platescore.llm.shingles import splitmix64
from platescore.llm.tasks import Batches, iter_row_blocks, map_partitions, map_texts

TRAINING_PAGES = 1_500
TRAINING_NODES_PER_PAGE = 48
TREES, TREE_DEPTH = 60, 6


def train(
    labelled_pages: DataFrame,
    max_pages: int = TRAINING_PAGES,
    nodes_per_page: int = TRAINING_NODES_PER_PAGE,
) -> BoostedTrees:
    """Train on pages with ``html`` and ``main_text`` (one block per line), skipping rows where either is null.

    Up to ``max_pages`` pages and ``nodes_per_page`` nodes per page are sampled by hash. A node is labelled as main
    content if a text block in its subtree matches a line of ``main_text``. Raises ``ValueError`` if there are no
    usable pages.
    """

    def build_training_examples(batches: Batches) -> Batches:
        for block in iter_row_blocks(batches):
            forest = Forest(block["text"].to_pylist())
            page_idx = Ragged(forest.number, forest.page_offsets).owners
            main_lines = [
                set(main_text.split("\n")) - {""}
                for main_text in block["main_text"].to_pylist()
            ]
            is_main = (
                forest.in_subtree(
                    [
                        text in main_lines[idx]
                        for idx, text in zip(page_idx.tolist(), forest.texts)
                    ]
                )
                > 0
            )
            position = forest.number - forest.root
            sample_keys = splitmix64(
                (block["draw"].to_numpy()[page_idx] ^ position).view(np.uint64)
            ).view(np.int64)
            sampled_idx = np.lexsort([sample_keys, page_idx])[position < nodes_per_page]
            features = Ragged.of(
                compute_node_features(forest)[sampled_idx]
            ).to_binaries()
            yield pa.record_batch(
                {
                    "draw": sample_keys[sampled_idx],
                    "features": features,
                    "is_main": is_main[sampled_idx],
                }
            )

    pages = labelled_pages.select(
        col("html").alias("text"), "main_text", xxhash64("html").alias("draw")
    ).dropna()
    sample = pages.orderBy("draw").limit(max_pages)
    nodes = map_partitions(
        sample, build_training_examples, "draw bigint, features binary, is_main boolean"
    ).toArrow()
    if not nodes.num_rows:
        raise ValueError("There is no labelled page to learn from.")
    features = Ragged.of_bytes(nodes["features"].combine_chunks()).values.view(
        np.float32
    )
    return BoostedTrees.fit(
        features.reshape(nodes.num_rows, -1),
        nodes["is_main"].to_numpy(),
        TREES,
        TREE_DEPTH,
    )


def train_default_model(spark: SparkSession) -> BoostedTrees:
    """Train a model on synthetic page layouts, for use until real labelled pages are available."""
    return train(generate_labelled_pages(spark, TRAINING_PAGES))


def decode(forest: Forest, logits: np.ndarray) -> np.ndarray:
    """Return the node mask that maximizes the sum of logits, subject to including every selected node's parent.

    Subtrees with exactly zero gain are dropped.
    """
    gains = logits.tolist()
    parents = forest.parent.tolist()
    for node in reversed(range(len(gains))):
        if gains[node] > 0 and parents[node] != node:
            gains[parents[node]] += gains[node]
    return forest.on_path(np.array(gains) <= 0) == 0


def extract_main_text_batch(pages: pa.Array, model: BoostedTrees) -> pa.Array:
    forest = Forest(pages.to_pylist())
    keep_mask = decode(forest, model.logits(compute_node_features(forest))).tolist()
    texts = [text if keep else "" for text, keep in zip(forest.texts, keep_mask)]
    return pa.array(
        [
            "\n".join(filter(None, texts[start:stop]))
            for start, stop in pairwise(forest.page_offsets)
        ]
    )


def main_text(html: Column | str, model: BoostedTrees) -> Column:
    """Extract the main text blocks in document order, one per line, decoding entities and collapsing whitespace.

    Line break tags also end a block. Returns "" for null or empty pages and pages without main content.
    """
    return map_texts(
        html, lambda pages: extract_main_text_batch(pages, model), "string"
    )


def extract_pages(pages: DataFrame, model: BoostedTrees) -> DataFrame:
    """Replace ``html`` with the extracted ``text`` and ``n_chars`` in every row of ``pages``, including duplicates.

    Existing columns with those two names are overwritten. All others pass through unchanged, including nulls.
    """
    extracted = pages.withColumn("text", main_text("html", model)).drop("html")
    return extracted.withColumn("n_chars", length("text").cast("bigint"))
