"""Document fingerprints that keep every shingle hash below a fixed fraction of the hash range.

These sketches (FracMinHash; Irber et al., 2022) grow with document size and sample shingles consistently across
documents. This supports estimating the containment of a short text in a much longer one, and makes the sketch of a
union of documents equal to the union of their sketches.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_union,
    col,
    count,
    explode,
    explode_outer,
    lit,
    lpad,
    size,
    sort_array,
    transform,
    try_divide,
    when,
)

from platescore.llm.arrays import Ragged
from platescore.llm.corpus import select_texts
from platescore.llm.shingles import SHINGLE_WORDS, compute_shingle_sets
from platescore.llm.skew import salted_join
from platescore.llm.tasks import map_texts

DEFAULT_SAMPLE_FRACTION = 1 / 8


def _hash_threshold(fraction: float) -> int:
    if not 0 < fraction <= 1:
        raise ValueError("The fraction must be above 0 and at most 1.")
    return int(fraction * 2**63) - 1


def compute_sketch(
    text: Column | str,
    fraction: float = DEFAULT_SAMPLE_FRACTION,
    shingle_size: int = SHINGLE_WORDS,
) -> Column:
    """Return the sorted 63-bit word shingle hashes that fall in the lowest ``fraction`` of the hash range.

    If no hash qualifies, the minimum is kept so that short texts remain distinguishable; containment estimates
    exclude it to stay unbiased. Null text or text without words produces an empty sketch.
    """
    threshold = _hash_threshold(fraction)

    def sketch_batch(texts: pa.Array) -> pa.Array:
        shingle_sets = compute_shingle_sets(texts, shingle_size)
        hashes = Ragged((shingle_sets.values >> 1).view(np.int64), shingle_sets.offsets)
        keep_mask = hashes.values <= threshold
        keep_mask[hashes.offsets[:-1][hashes.lengths > 0]] = True
        return hashes.where(keep_mask).to_lists()

    return map_texts(text, sketch_batch, "array<bigint>")


def fingerprint_documents(
    documents: DataFrame, fraction: float = DEFAULT_SAMPLE_FRACTION
) -> DataFrame:
    """Return ``doc_id`` and ``sketch`` for every row, including duplicates and null ids. Other columns are ignored."""
    return select_texts(documents).select(
        "doc_id", compute_sketch("text", fraction).alias("sketch")
    )


def sketch_to_hex(sketch: Column) -> Column:
    """Encode a sketch as a string of 16 hexadecimal digits per hash."""
    return array_join(transform(sketch, lambda value: lpad(F.hex(value), 16, "0")), "")


def downsample_sketch(
    sketch: Column, fraction: float = DEFAULT_SAMPLE_FRACTION
) -> Column:
    """Keep only hashes within the threshold for ``fraction``, which may be below the sketch's original fraction."""
    return F.filter(sketch, lambda value: value <= _hash_threshold(fraction))


def merge(
    left: Column, right: Column, fraction: float = DEFAULT_SAMPLE_FRACTION
) -> Column:
    """Return the sketch of the union of two documents' shingles."""
    merged = sort_array(array_union(left, right))
    return F.filter(
        merged, lambda value, idx: (idx == 0) | (value <= _hash_threshold(fraction))
    )


def estimate_jaccard(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity of two documents. Return 1 if both sketches are empty."""
    total_size = size(left) + size(right)
    intersection_size = size(array_intersect(left, right))
    return when(total_size == 0, 1.0).otherwise(
        try_divide(intersection_size, total_size - intersection_size)
    )


def estimate_containment(
    query: Column, reference: Column, fraction: float = DEFAULT_SAMPLE_FRACTION
) -> Column:
    """Estimate the proportion of ``query``'s shingles in ``reference``; null if ``query`` has no sampled hashes."""
    query_hashes = downsample_sketch(query, fraction)
    return try_divide(
        size(array_intersect(query_hashes, reference)), size(query_hashes)
    )


def merge_sketches(
    fingerprints: DataFrame, fraction: float = DEFAULT_SAMPLE_FRACTION
) -> DataFrame:
    """Merge document sketches into a corpus sketch, with one ``hash`` per row because it grows with the corpus."""
    return fingerprints.select(
        explode(downsample_sketch(col("sketch"), fraction)).alias("hash")
    ).distinct()


def estimate_corpus_containment(
    fingerprints: DataFrame,
    corpus_sketch: DataFrame,
    fraction: float = DEFAULT_SAMPLE_FRACTION,
) -> DataFrame:
    """Estimate the containment of each ``doc_id`` in a corpus sketch built by :func:`merge_sketches`.

    See :func:`estimate_containment` for the definition.
    """
    hashes = fingerprints.select(
        "doc_id",
        explode_outer(downsample_sketch(col("sketch"), fraction)).alias("hash"),
    )
    joined = salted_join(
        hashes,
        corpus_sketch.select("hash", lit(True).alias("found")),
        "hash",
        "doc_id",
        "left",
    )
    return joined.groupBy("doc_id").agg(
        try_divide(count("found"), count("hash")).alias("containment")
    )
