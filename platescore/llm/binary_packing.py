"""Best-fit-decreasing packing of token ids into matrices that a trainer can load directly.

Only documents longer than the context window are split (Ding et al., 2024, "Fewer truncations improve language
modeling"). Each task packs its own partition, so no shuffle is needed. Documents are packed in bounded pools that are
large enough to leave almost no padding.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

from platescore.llm.arrays import Ragged, lengths_to_offsets, concat_ranges
from platescore.llm.corpus import select_texts
from platescore.llm.tasks import Batches, iter_row_blocks, map_partitions
from platescore.llm.vocabulary import ENCODING_BLOCK_BYTES, Tokenizer

_CONTENT_SCHEMA = """n_tokens int, input_ids binary, position_ids binary, cu_seqlens array<int>,
    doc_ids array<bigint>, doc_starts array<bigint>"""
SEQUENCE_SCHEMA = f"sequence_id bigint, {_CONTENT_SCHEMA}"

POOL_TOKENS = 1 << 23
_POSITION_DTYPE = np.dtype("<u2")
_TOKENS_PER_BATCH = 1 << 18


class OpenBins:
    """Bins indexed by remaining capacity. A segment tree over the capacities finds the best fit in logarithmic time."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._largest_room = [0] * (2 * self._leaves)
        self._bins: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, bin_id: int, remaining: int) -> None:
        self._bins[remaining].append(bin_id)
        self._set(remaining, remaining)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Pop the best-fit bin for ``size`` and return its id and remaining capacity, or None if no bin fits."""
        if self._largest_room[1] < size:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest_room[2 * node] < size)
        remaining = node - self._leaves
        bin_id = self._bins[remaining].pop()
        if not self._bins[remaining]:
            self._set(remaining, 0)
        return bin_id, remaining

    def _set(self, remaining: int, value: int) -> None:
        tree = self._largest_room
        node = self._leaves + remaining
        while node and tree[node] != value:
            tree[node] = value
            value = max(value, tree[node ^ 1])
            node = node // 2


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's zero-based bin id. Sizes must be from 1 to ``capacity``; ties are placed in input order."""
    open_bins = OpenBins(capacity)
    bin_ids = np.empty(len(sizes), np.int64)
    n_bins = 0
    order = np.argsort(-sizes, kind="stable")
    for index, size in zip(order.tolist(), sizes[order].tolist()):
        bin_id, remaining = open_bins.take_tightest(size) or (n_bins, capacity)
        bin_ids[index], n_bins = bin_id, max(n_bins, bin_id + 1)
        open_bins.add(bin_id, remaining - size)
    return bin_ids


class _Segment(NamedTuple):
    doc_id: int | None
    start: int
    ids: np.ndarray


def _iter_segment_pools(
    batches: Batches, tokenizer: Tokenizer, window: int, end_id: int, pool_tokens: int
) -> Iterator[list[_Segment]]:
    """Tokenize a partition into segments of at most ``window`` tokens, yielding pools of about ``pool_tokens`` tokens."""
    id_dtype = "<u2" if max(tokenizer.size, end_id + 1) <= 1 << 16 else "<u4"
    pool, n_tokens = [], 0
    for block in iter_row_blocks(batches, ENCODING_BLOCK_BYTES):
        for doc_id, ids in zip(
            block["doc_id"].to_pylist(), tokenizer.encode(block["text"], end_id)
        ):
            pool += (
                _Segment(doc_id, i, ids[i : i + window].astype(id_dtype))
                for i in range(0, len(ids), window)
            )
            # Apply a minimum size to account for the fixed memory overhead of short segments.
            n_tokens += max(len(ids), 64)
            if n_tokens >= pool_tokens:
                yield pool
                pool, n_tokens = [], 0
    if pool:
        yield pool


def _build_sequence_batch(
    pool: list[_Segment], bins: Ragged, window: int, pad_id: int
) -> pa.RecordBatch:
    """Build a record batch with one padded sequence per bin. Each bin lists the indices of its segments in ``pool``."""
    doc_ids, starts, token_arrays = zip(
        *(pool[index] for index in bins.values.tolist())
    )
    segments = Ragged.of(token_arrays)
    row_offsets = segments.offsets[bins.offsets]
    n_tokens = np.diff(row_offsets)
    is_token = np.arange(window) < n_tokens[:, None]
    input_ids = np.full(is_token.shape, pad_id, segments.values.dtype)
    positions = np.zeros(is_token.shape, _POSITION_DTYPE)
    input_ids[is_token], positions[is_token] = segments.values, concat_ranges(
        0, segments.lengths
    )
    n_bounds = bins.lengths + 1
    cu_seqlens = segments.offsets[
        concat_ranges(bins.offsets[:-1], n_bounds)
    ] - np.repeat(row_offsets[:-1], n_bounds)
    padded_offsets = np.arange(len(bins) + 1) * window
    return pa.record_batch(
        {
            "n_tokens": n_tokens.astype(np.int32),
            "input_ids": Ragged(input_ids.ravel(), padded_offsets).to_binaries(),
            "position_ids": Ragged(positions.ravel(), padded_offsets).to_binaries(),
            "cu_seqlens": Ragged(
                cu_seqlens.astype(np.int32), lengths_to_offsets(n_bounds)
            ).to_lists(),
            "doc_ids": pa.ListArray.from_arrays(
                bins.offsets, pa.array(doc_ids, pa.int64())
            ),
            "doc_starts": Ragged(np.array(starts), bins.offsets).to_lists(),
        }
    )


def pack_best_fit(
    documents: DataFrame,
    tokenizer: Tokenizer,
    window: int = 2048,
    end_id: int | None = None,
    pool_tokens: int = POOL_TOKENS,
) -> DataFrame:
    """Tokenize documents, append ``end_id`` to each, and pack them into ``window``-token sequences, one per row.

    ``input_ids`` is one row of the token id matrix, encoded as little-endian uint16, or uint32 if the ids require it.
    It is padded after ``n_tokens`` with ``end_id``, which defaults to the vocabulary size.
    ``position_ids`` (uint16) reset to 0 at each segment and are 0 for padding. ``cu_seqlens`` holds the segment
    boundaries; segment ``i`` comes from document ``doc_ids[i]``, starting at token offset ``doc_starts[i]``.

    Null or empty text produces only ``end_id``. Duplicate rows are each packed, null ids are preserved, other columns
    are ignored, and empty input produces no sequences. Segments of equal length are placed in input order.
    """
    if not 0 < window <= 1 << 16:
        raise ValueError("The window must hold from 1 to 65,536 tokens.")
    end_id = tokenizer.size if end_id is None else end_id
    broadcast_tokenizer = documents.sparkSession.sparkContext.broadcast(tokenizer)
    rows_per_batch = _TOKENS_PER_BATCH // window

    def pack_partition(batches: Batches) -> Batches:
        for pool in _iter_segment_pools(
            batches, broadcast_tokenizer.value, window, end_id, pool_tokens
        ):
            bin_ids = best_fit_decreasing(
                np.array([len(segment.ids) for segment in pool]), window
            )
            bins = Ragged(
                np.argsort(bin_ids, kind="stable"),
                lengths_to_offsets(np.bincount(bin_ids)),
            )
            for start in range(0, len(bins), rows_per_batch):
                batch_bins = bins.take(
                    np.arange(start, min(start + rows_per_batch, len(bins)))
                )
                yield _build_sequence_batch(pool, batch_bins, window, end_id)

    packed = map_partitions(select_texts(documents), pack_partition, _CONTENT_SCHEMA)
    return packed.select(monotonically_increasing_id().alias("sequence_id"), "*")


def write_sequences(sequences: DataFrame, path: str) -> None:
    """Write packed sequences to a new directory as Parquet. The ``input_ids`` in each file form one matrix."""
    sequences.write.option("compression", "zstd").option(
        "parquet.enable.dictionary", "false"
    ).parquet(path)


def read_sequences(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SEQUENCE_SCHEMA).parquet(path)


def to_matrices(sequences: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return zero-copy token id and position matrices for a data loader, one row per sequence of a non-empty batch."""
    positions = (
        Ragged.of_bytes(sequences["position_ids"])
        .values.view(_POSITION_DTYPE)
        .reshape(len(sequences), -1)
    )
    id_bytes = Ragged.of_bytes(sequences["input_ids"]).values
    return (
        id_bytes.view(f"<u{len(id_bytes) // positions.size}").reshape(positions.shape),
        positions,
    )
