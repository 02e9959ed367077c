"""Pack related documents into the same training sequence using BM25 retrieval.

The first pass computes corpus-wide term statistics. The second shards documents by their highest-weighted term,
so documents on the same topic tend to be co-located. Each shard builds an inverted index, starts a window with a
seed document and fills it with the seed's top-scoring unused neighbours. A document that overflows is split and
seeds the next window, so only a shard's last window has padding. Texts are shuffled once and encoded once.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import pmod, xxhash64

from platescore.llm.arrays import (
    Ragged,
    run_start_mask,
    lengths_to_offsets,
    concat_ranges,
)
from platescore.llm.corpus import select_texts
from platescore.llm.shingles import PUNCTUATION_TABLE, hash_words
from platescore.llm.tasks import (
    Batches,
    iter_row_blocks,
    map_groups,
    map_partitions,
    iter_text_blocks,
)
from platescore.llm.vocabulary import Tokenizer

PIECE_SCHEMA = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"

SHARD_BYTES = 8 << 20
QUERY_TERMS = 32
# Corpus statistics are aggregated by term hash bucket, so their size is bounded regardless of vocabulary size.
TERM_BUCKETS = 1 << 18

# Standard BM25 parameters: term frequency saturation and document length normalization.
_K1, _B = 1.2, 0.75
_TERM_BITS = 32
_DOCUMENT_OVERHEAD_BYTES = 64
_ROUTES_PER_SHARD = 4


class _Postings(NamedTuple):
    """One posting per distinct (document, term) pair, in document order."""

    terms: Ragged
    counts: np.ndarray
    document_words: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Postings":
        words = hash_words(texts, PUNCTUATION_TABLE)
        keys = words.owners << _TERM_BITS | (words.values >> (64 - _TERM_BITS)).view(
            np.int64
        )
        keys.sort()
        run_starts = np.flatnonzero(run_start_mask(keys))
        terms = Ragged(
            keys[run_starts].astype(np.uint32),
            np.searchsorted(run_starts, words.offsets),
        )
        return cls(
            terms,
            np.diff(run_starts, append=len(keys)).astype(np.float32),
            words.lengths,
        )

    @property
    def buckets(self) -> np.ndarray:
        return (self.terms.values & (TERM_BUCKETS - 1)).astype(np.intp)


def _estimate_sizes(texts: pa.Array) -> np.ndarray:
    return Ragged.of_bytes(texts).lengths + _DOCUMENT_OVERHEAD_BYTES


@dataclass(frozen=True)
class _CorpusStatistics:
    """Inverse document frequency and total bytes of matching documents for each term bucket."""

    idf: np.ndarray
    bytes_with_term: np.ndarray
    mean_words: float
    total_bytes: int

    @classmethod
    def of(cls, texts: DataFrame) -> "_CorpusStatistics":
        partial_df = map_partitions(
            texts,
            _count_terms,
            "bucket bigint, documents bigint, bytes bigint, words bigint",
        )
        totals = (
            partial_df.groupBy("bucket").sum("documents", "bytes", "words").toArrow()
        )
        counts = np.zeros((3, TERM_BUCKETS + 1), np.int64)
        counts[:, totals["bucket"].to_numpy()] = [
            column.to_numpy() for column in totals.columns[1:]
        ]
        num_docs, total_bytes, num_words = counts[:, TERM_BUCKETS].tolist()
        idf = np.log1p((num_docs - counts[0] + 0.5) / (counts[0] + 0.5)).astype(
            np.float32
        )
        return cls(idf, counts[1], max(num_words, 1) / max(num_docs, 1), total_bytes)

    def weights(self, postings: _Postings) -> np.ndarray:
        """Return the BM25 weight of each posting."""
        length_norm = (
            _K1 * (1 - _B + _B * postings.document_words / self.mean_words)
        ).astype(np.float32)
        saturated_tf = (
            postings.counts
            * (_K1 + 1)
            / (postings.counts + np.repeat(length_norm, postings.terms.lengths))
        )
        return self.idf[postings.buckets] * saturated_tf

    def routes(self, texts: pa.Array) -> np.ndarray:
        """Return the bucket of each text's top-weighted term, preferring repeated terms; ``TERM_BUCKETS`` if none."""
        postings = _Postings.of(texts)
        # Positive floats sort in the same order as their integer bit patterns.
        priority = (postings.counts > 1) << 32 | self.weights(postings).view(np.int32)
        rank_keys = priority * TERM_BUCKETS + postings.buckets
        routes = np.full(len(texts), TERM_BUCKETS)
        has_terms = postings.document_words > 0
        routes[has_terms] = (
            np.maximum.reduceat(rank_keys, postings.terms.offsets[:-1][has_terms])
            % TERM_BUCKETS
        )
        return routes


def _count_terms(batches: Batches) -> Batches:
    """Aggregate a partition's counts by term bucket. The extra bucket ``TERM_BUCKETS`` holds the overall totals."""
    doc_counts, sizes, word_counts = np.zeros((3, TERM_BUCKETS + 1), np.int64)
    for block in iter_row_blocks(batches):
        postings = _Postings.of(block["text"])
        text_sizes = _estimate_sizes(block["text"])
        buckets = postings.buckets
        np.add.at(doc_counts, buckets, 1)
        np.add.at(sizes, buckets, np.repeat(text_sizes, postings.terms.lengths))
        doc_counts[TERM_BUCKETS] += len(block)
        sizes[TERM_BUCKETS] += text_sizes.sum()
        word_counts[TERM_BUCKETS] += postings.document_words.sum()
    seen = np.flatnonzero(doc_counts)
    yield pa.record_batch(
        {
            "bucket": seen,
            "documents": doc_counts[seen],
            "bytes": sizes[seen],
            "words": word_counts[seen],
        }
    )


class _ShardIndex:
    """Inverted index for one shard, mapping each term to its documents and their BM25 weights."""

    def __init__(self, texts: pa.Array, stats: _CorpusStatistics):
        block_postings = [_Postings.of(block) for block in iter_text_blocks(texts)]
        weights = np.concatenate(
            [stats.weights(postings) for postings in block_postings]
        )
        offsets = lengths_to_offsets(
            np.concatenate([postings.terms.lengths for postings in block_postings])
        )
        keys = (
            np.concatenate(
                [postings.terms.values for postings in block_postings], dtype=np.uint64
            )
            << _TERM_BITS
        )
        keys |= np.arange(len(keys), dtype=np.uint64)
        keys.sort()
        term_order = keys.astype(np.uint32).astype(np.intp)
        is_list_start = run_start_mask(keys >> _TERM_BITS)
        self._list_offsets = np.append(np.flatnonzero(is_list_start), len(keys))
        self._lists_of = Ragged(np.empty(len(keys), np.intp), offsets)
        self._lists_of.values[term_order] = np.cumsum(is_list_start) - 1
        self._documents = self._lists_of.owners[term_order]
        self._weights = weights[term_order]
        is_shared = np.diff(self._list_offsets) > 1
        self._salience = Ragged(weights * is_shared[self._lists_of.values], offsets)

    def scores(self, seed_idx: int) -> np.ndarray:
        """Return each document's BM25 score, querying with the top-weighted terms the seed shares with others."""
        query = self._lists_of[seed_idx]
        if len(query) > QUERY_TERMS:
            query = query[
                np.argpartition(self._salience[seed_idx], -QUERY_TERMS)[-QUERY_TERMS:]
            ]
        starts = self._list_offsets[query]
        postings = concat_ranges(starts, self._list_offsets[query + 1] - starts)
        return np.bincount(
            self._documents[postings], self._weights[postings], len(self._lists_of)
        )


def _iter_packing_order(
    index: _ShardIndex, lengths: list[int], window: int
) -> Iterator[int]:
    """Yield document indices in greedy packing order, breaking ties by lowest index."""
    is_packed = np.zeros(len(lengths), bool)
    scores, window_offset = np.zeros(len(lengths)), 0
    for _ in lengths:
        doc_idx = int(scores.argmax())
        yield doc_idx
        is_packed[doc_idx], scores[doc_idx] = True, -1
        starts_window = window_offset == 0 or window_offset + lengths[doc_idx] > window
        window_offset = (window_offset + lengths[doc_idx]) % window
        if starts_window:
            scores = np.where(is_packed, -1.0, index.scores(doc_idx))


def _pack_shard(
    shard: pa.RecordBatch,
    stats: _CorpusStatistics,
    tokenizer: Tokenizer,
    window: int,
    eos_id: int,
) -> dict:
    shard = shard.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    ids = tokenizer.encode(shard["text"], eos_id)
    order = np.fromiter(
        _iter_packing_order(
            _ShardIndex(shard["text"], stats), ids.lengths.tolist(), window
        ),
        int,
    )
    stream = Ragged.of([ids[doc_idx] for doc_idx in order])
    boundaries = np.union1d(stream.offsets, np.arange(0, len(stream.values), window))
    doc_positions = np.searchsorted(stream.offsets, boundaries[:-1], side="right") - 1
    return {
        "doc_id": shard["doc_id"].take(order[doc_positions]),
        "start": boundaries[:-1] - stream.offsets[doc_positions],
        "length": np.diff(boundaries),
        "doc_tokens": stream.lengths[doc_positions],
        "sequence_id": (shard["shard"][0].as_py() << 32) + boundaries[:-1] // window,
        "offset": boundaries[:-1] % window,
        "ids": Ragged(
            stream.values.astype("<u4", copy=False), boundaries
        ).to_binaries(),
    }


def pack_related_documents(
    documents_df: DataFrame,
    tokenizer: Tokenizer,
    window: int = 1024,
    eos_id: int = 0,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and pack the result into sequences of ``window`` tokens.

    Returns one row per document piece. A piece covers ``length`` of the ``doc_tokens`` tokens of ``doc_id``,
    beginning at ``start``, and is placed at ``offset`` in ``sequence_id``. ``ids`` holds its token ids as
    little-endian uint32. Each token belongs to exactly one piece, and the result is independent of input partitioning.

    A null or empty text encodes to just ``eos_id``. Duplicate rows are each packed, a null ``doc_id`` is preserved,
    other columns are ignored, and empty input returns no rows. Ties between neighbours are broken by ``doc_id``.
    """
    texts_df = select_texts(documents_df)
    stats = _CorpusStatistics.of(texts_df.select("text"))
    sc = documents_df.sparkSession.sparkContext
    broadcast_stats = sc.broadcast(stats)
    broadcast_tokenizer = sc.broadcast(tokenizer)

    def add_routes(batches: Batches) -> Batches:
        corpus_stats = broadcast_stats.value
        for block in iter_row_blocks(batches):
            routes = corpus_stats.routes(block["text"])
            # A route only receives documents containing its term, so this many salts keep each part well below a shard.
            num_salts = (
                corpus_stats.bytes_with_term[routes] * _ROUTES_PER_SHARD // shard_bytes
                + 1
            )
            yield block.append_column("route", pa.array(routes)).append_column(
                "parts", pa.array(num_salts)
            )

    routed_df = map_partitions(
        texts_df, add_routes, "doc_id bigint, text string, route bigint, parts bigint"
    )
    salt = pmod(xxhash64("doc_id", "text"), "parts")
    shard_id = pmod(
        xxhash64("route") + salt, max(1, math.ceil(stats.total_bytes / shard_bytes))
    )
    return map_groups(
        routed_df.select("doc_id", "text", shard_id.alias("shard")),
        ["shard"],
        lambda shard: _pack_shard(
            shard, broadcast_stats.value, broadcast_tokenizer.value, window, eos_id
        ),
        PIECE_SCHEMA,
    )
