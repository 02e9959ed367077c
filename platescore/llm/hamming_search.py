"""Exact nearest neighbour search over binary codes using multi-index hashing (Norouzi et al., 2012).

Each code is split into m segments of 16 bits, with one hash table per segment. Two codes within distance m * r + j
differ by at most r bits in one of the first j + 1 segments, or by at most r - 1 in another. The search therefore
increases the radius one segment at a time, verifies the candidates, and stops once the k-th best distance is within
the exhaustively searched range.

Codes are partitioned into shards and queries into blocks, both of bounded size. Every block searches every shard, in
progressively larger batches of shards. Each query uses its k-th best hit from earlier batches as an upper bound, so in
most shards its radii stay as small as with a single global index, and only the few rows that improve on it are shuffled.
"""

import math
from collections.abc import Iterator
from functools import cache
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    explode,
    get,
    length,
    lit,
    lpad,
    nanvl,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    unhex,
    when,
    xxhash64,
)

from platescore.llm.arrays import Ragged, lengths_to_offsets, concat_ranges
from platescore.llm.tasks import map_groups
from platescore.sources.scratch import materialize
from platescore.sources.tables import empty_table

SEGMENT_BITS = 16
# Multi-index hashing is fastest with about one code per hash bucket.
SHARD_ROWS = 1 << SEGMENT_BITS
# Codes are replicated per block and queries per shard, so equal sizes minimize shuffle volume.
QUERIES_PER_BLOCK = SHARD_ROWS

_HIT_SCHEMA = "query_id bigint, neighbour_id bigint, distance bigint"
_SHARD_BATCH_GROWTH = 8
_QUERIES_PER_BATCH = 32
_ROW_BITS, _DISTANCE_BITS = 32, 24


def binary_quantize(vector: Column) -> Column:
    """Quantize a vector to one bit per dimension (1 if positive), packed into bytes.

    Null and NaN elements map to 0. An empty vector returns null.
    """

    def encode_hex_byte(start: Column) -> Column:
        values = [nanvl(get(vector, start + bit), lit(0.0)) for bit in range(8)]
        bits = [
            when(value > 0, 0x80 >> bit).otherwise(0)
            for bit, value in enumerate(values)
        ]
        return lpad(F.hex(sum(bits)), 2, "0")

    starts = sequence(lit(0), size(vector) - 1, lit(8))
    return when(
        size(vector) > 0, unhex(array_join(transform(starts, encode_hex_byte), ""))
    )


@cache
def _bit_flip_masks(radius: int) -> np.ndarray:
    """Return every segment value with exactly ``radius`` bits set."""
    return np.flatnonzero(np.bitwise_count(np.arange(1 << SEGMENT_BITS)) == radius)


def _split_into_segments(codes: pa.Array) -> np.ndarray:
    """Convert equal-length codes to a matrix with one row per code and one column per segment."""
    code_bytes = Ragged.of_bytes(codes).values.reshape(len(codes), -1)
    return np.ascontiguousarray(
        np.pad(code_bytes, ((0, 0), (0, code_bytes.shape[1] % 2)))
    ).view(np.uint16)


class MultiIndex:
    """Per-segment hash tables for one shard. Distance ties are broken by the lower row index."""

    def __init__(self, codes: np.ndarray, k: int):
        self._k = k
        self._by_segment = np.ascontiguousarray(codes.T)
        # Only the first k rows with the same code can be in the top k, so drop the rest to keep buckets small.
        _, code_idx, code_counts = np.unique(
            codes, axis=0, return_inverse=True, return_counts=True
        )
        rows = np.argsort(code_idx.ravel(), kind="stable")[
            concat_ranges(0, code_counts) < k
        ]
        self._tables = [
            Ragged(
                rows[np.argsort(values)],
                lengths_to_offsets(np.bincount(values, minlength=1 << SEGMENT_BITS)),
            )
            for values in self._by_segment[:, rows]
        ]

    def search(
        self, queries: np.ndarray, limits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find the k nearest rows within each query's distance limit, for a small batch of queries.

        Return the query index, distance and row index of each hit.
        """
        num_segments = len(self._tables)
        kth_distance = limits.copy()
        top_k = np.empty(0, np.int64)
        for min_unseen_distance, (radius, segment) in enumerate(
            product(range(SEGMENT_BITS + 1), range(num_segments))
        ):
            active_idx = np.flatnonzero(kth_distance >= min_unseen_distance)
            if not len(active_idx):
                break
            buckets = self._tables[segment].take(
                (queries[active_idx, segment, None] ^ _bit_flip_masks(radius)).ravel()
            )
            row_idx = buckets.values
            query_idx = np.repeat(
                active_idx, np.diff(buckets.offsets[:: len(_bit_flip_masks(radius))])
            )
            distance = np.zeros(len(row_idx), np.int64)
            for code_segment, query_segment in zip(self._by_segment, queries.T):
                distance += np.bitwise_count(
                    code_segment[row_idx] ^ query_segment[query_idx]
                )
            in_range = distance <= kth_distance[query_idx]
            top_k = np.union1d(
                top_k,
                (query_idx[in_range] << _DISTANCE_BITS | distance[in_range])
                << _ROW_BITS
                | row_idx[in_range],
            )
            query_idx, distance, _ = _unpack_hits(top_k)
            rank = concat_ranges(1, np.bincount(query_idx))
            kth_distance[query_idx[rank == self._k]] = distance[rank == self._k]
            top_k = top_k[rank <= self._k]
        return _unpack_hits(top_k)


def _unpack_hits(hits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    high_bits, row_idx = np.divmod(hits, 1 << _ROW_BITS)
    return *np.divmod(high_bits, 1 << _DISTANCE_BITS), row_idx


def _search_tile(tile: pa.RecordBatch, k: int) -> dict:
    tile = tile.sort_by([("is_query", "ascending"), ("id", "ascending")])
    num_indexed = len(tile) - tile["is_query"].true_count
    ids = tile["id"].to_numpy()
    codes = _split_into_segments(tile["code"])
    limits = (
        tile["kth_distance"].fill_null(codes.shape[1] * SEGMENT_BITS + 1).to_numpy()
    )
    kth_ids = tile["kth_id"].fill_null(0).to_numpy()
    index = MultiIndex(codes[:num_indexed], k)
    hits = [np.empty((3, 0), np.int64)]
    for start in (
        range(num_indexed, len(tile), _QUERIES_PER_BATCH) if num_indexed else []
    ):
        batch = slice(start, start + _QUERIES_PER_BATCH)
        query_idx, distance, row_idx = index.search(codes[batch], limits[batch])
        beats_kth = (distance < limits[batch][query_idx]) | (
            ids[row_idx] < kth_ids[batch][query_idx]
        )
        hits.append(
            np.stack([ids[batch][query_idx], ids[row_idx], distance])[:, beats_kth]
        )
    return dict(
        zip(["query_id", "neighbour_id", "distance"], np.concatenate(hits, axis=1))
    )


def find_nearest_codes(
    codes: DataFrame,
    queries: DataFrame,
    k: int = 10,
    shard_rows: int = SHARD_ROWS,
    block_queries: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Find each query's ``k`` nearest codes by Hamming distance.

    Both inputs need ``id`` and a binary ``code``; other columns are ignored. The result has ``query_id``, ``rank``,
    ``neighbour_id`` and ``distance``. Ties are broken by the smaller id, and a query present in ``codes`` matches
    itself. Only codes of equal length are compared.

    Rows with a null id or a null or empty code are dropped, and the rest are deduplicated by id, keeping the smallest
    code. If there are fewer than ``k`` codes, all are returned, so an empty input produces no rows.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    codes = _deduplicate_codes(codes)
    queries = _deduplicate_codes(queries)
    num_shards = math.ceil(codes.count() / shard_rows) or 1
    min_blocks = math.ceil(queries.count() / block_queries)
    spark = codes.sparkSession
    sharded_codes = codes.withColumn("shard", _hash_bucket(num_shards))
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy("distance", "neighbour_id")
    )
    top_k = empty_table(spark, f"{_HIT_SCHEMA}, rank int")
    for shard_batch in _iter_shard_batches(num_shards):
        kth_hits = (
            top_k.where(col("rank") == k)
            .drop("rank")
            .toDF("id", "kth_id", "kth_distance")
        )
        num_blocks = max(
            min_blocks,
            math.ceil(spark.sparkContext.defaultParallelism / len(shard_batch)),
        )
        hits = _search_shards(
            sharded_codes,
            shard_batch,
            queries.join(kth_hits, "id", "left"),
            num_blocks,
            k,
        )
        top_k = materialize(
            hits.union(top_k.drop("rank"))
            .withColumn("rank", rank)
            .where(col("rank") <= k)
        )
    return top_k.select("query_id", "rank", "neighbour_id", "distance")


def _iter_shard_batches(num_shards: int) -> Iterator[range]:
    start = 0
    while start < num_shards:
        shard_batch = range(start, min(num_shards, start * _SHARD_BATCH_GROWTH or 1))
        yield shard_batch
        start = shard_batch.stop


def _search_shards(
    codes: DataFrame, shards: range, queries: DataFrame, num_blocks: int, k: int
) -> DataFrame:
    """Return each query's top-k hits per shard that rank ahead of its ``kth_distance`` and ``kth_id``."""
    code_rows = codes.where(col("shard").between(shards[0], shards[-1]))
    code_rows = code_rows.withColumn(
        "block", _explode_buckets(range(num_blocks))
    ).withColumn("is_query", lit(False))
    query_rows = queries.select(
        "*",
        _explode_buckets(shards).alias("shard"),
        _hash_bucket(num_blocks).alias("block"),
    )
    tiles = code_rows.unionByName(
        query_rows.withColumn("is_query", lit(True)), allowMissingColumns=True
    )
    tiles = tiles.withColumn("code_bytes", length("code"))
    return map_groups(
        tiles,
        ["shard", "block", "code_bytes"],
        lambda tile: _search_tile(tile, k),
        _HIT_SCHEMA,
    )


def _hash_bucket(num_buckets: int) -> Column:
    return pmod(xxhash64("id"), num_buckets).cast("int")


def _explode_buckets(buckets: range) -> Column:
    return explode(sequence(lit(buckets[0]), lit(buckets[-1])))


def _deduplicate_codes(codes: DataFrame) -> DataFrame:
    valid_codes = codes.select(col("id").cast("bigint"), "code").where(
        col("id").isNotNull() & (length("code") > 0)
    )
    return materialize(valid_codes.groupBy("id").agg(F.min("code").alias("code")))
