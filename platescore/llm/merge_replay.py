"""Byte-level BPE encoding and decoding, with merges replayed over many documents at once.

Instead of searching for the best pair word by word, each task collects the distinct words in its partition and
indexes the positions of every adjacent token pair. It then applies the merges in rank order. Each merge is applied
to all occurrences at once, and only the pairs adjacent to the merged positions are reindexed. Documents are
processed within their partition, so no shuffle is needed.
"""

import heapq
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from platescore.llm.arrays import (
    Ragged,
    run_start_mask,
    lengths_to_offsets,
    chunk_bounds,
)
from platescore.llm.corpus import select_texts
from platescore.llm.tasks import Batches, iter_row_blocks, map_partitions
from platescore.llm.vocabulary import SPLIT_PATTERN, make_word_splitter

# A replay starts once the buffered input reaches any of these limits; together they bound a task's memory.
REPLAY_WORDS = 1 << 23
REPLAY_DISTINCT_WORDS = 1 << 18
REPLAY_CHARACTERS = 1 << 25

_SYMBOLS_PER_REPLAY = 1 << 22
_CHUNK_SIZE = 1 << 16
_GAP, _GONE = -1, -2


class MergeTable:
    """BPE merge rules derived from token ranks: token ``rank`` is the merge of ``left[rank]`` and ``right[rank]``."""

    def __init__(self, ranks: dict[bytes, int]):
        token_by_rank = {rank: token for token, rank in ranks.items()}
        size = max(token_by_rank) + 1
        self.spellings = Ragged.of_bytes(
            pa.array([token_by_rank.get(rank) for rank in range(size)], pa.binary())
        )
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self.left, self.right = np.full((2, size), _GONE)
        for token, rank in ranks.items():
            if len(token) > 1:
                self.left[rank], self.right[rank] = _find_merge_pair(token, ranks)
        merge_ranks = np.flatnonzero(self.left >= 0)
        keys = _pair_keys(self.left[merge_ranks], self.right[merge_ranks])
        order = np.argsort(keys)
        self._keys = np.append(keys[order], np.iinfo(np.int64).max)
        self._ranks = merge_ranks[order]

    def find(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the mergeable pairs and the ranks of those pairs."""
        keys = _pair_keys(left, right)
        indices = self._keys.searchsorted(keys)
        found = self._keys[indices] == keys
        return found, self._ranks[indices[found]]


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _find_merge_pair(token: bytes, ranks: dict[bytes, int]) -> tuple[int, int]:
    """Find the ranks of the two tokens that form ``token`` by applying lower-ranked merges to its bytes."""
    token_rank = ranks[token]
    parts = [token[i : i + 1] for i in range(len(token))]
    while len(parts) > 2:
        pair_ranks = [
            ranks.get(left + right, token_rank) for left, right in pairwise(parts)
        ]
        min_rank = min(pair_ranks)
        if min_rank >= token_rank:
            raise ValueError(f"The token {token!r} is not a merge of two earlier ones.")
        i = pair_ranks.index(min_rank)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return ranks[parts[0]], ranks[parts[1]]


class _MergeReplayer:
    """Applies merges to a linked list of tokens using a pair-to-positions index. ``_GAP`` sentinels delimit words."""

    def __init__(self, words: Ragged, merges: MergeTable):
        self._merges = merges
        self._tokens = np.insert(merges.byte_ids[words.values], words.offsets, _GAP)
        self._gaps = words.offsets + np.arange(len(words) + 1)
        positions = np.arange(len(self._tokens), dtype=np.int32)
        self._next = positions + 1
        self._previous = positions - 1
        # Mergeable pairs are keyed by their merge rank.
        self._index: dict[int, list[np.ndarray]] = {}
        self._due: list[int] = []
        for start in range(0, len(positions), 4 * _CHUNK_SIZE):
            self._post(positions[:-1][start : start + 4 * _CHUNK_SIZE])

    def run(self) -> Ragged:
        """Apply all merges in rank order and return the token ids of each word."""
        while self._due:
            self._merge(heapq.heappop(self._due))
        return Ragged(self._tokens, self._gaps).where(self._tokens >= 0)

    def _post(self, positions: np.ndarray) -> None:
        """Index the mergeable pairs that begin at ``positions``."""
        found, ranks = self._merges.find(
            self._tokens[positions], self._tokens[self._next[positions]]
        )
        entries = np.sort(ranks << 32 | positions[found])
        ranks = entries >> 32
        positions = entries.astype(np.int32)
        starts = np.flatnonzero(run_start_mask(ranks))
        for rank, (start, stop) in zip(
            ranks[starts].tolist(), pairwise([*starts.tolist(), len(ranks)])
        ):
            if rank not in self._index:
                heapq.heappush(self._due, rank)
            self._index.setdefault(rank, []).append(positions[start:stop])

    def _merge(self, rank: int) -> None:
        tokens = self._tokens
        left = self._merges.left[rank]
        right = self._merges.right[rank]
        positions = np.concatenate(self._index.pop(rank), dtype=np.intp)
        positions = positions[
            (tokens[positions] == left) & (tokens[self._next[positions]] == right)
        ]
        if not len(positions):
            return
        if left == right:
            positions = self._without_overlaps(np.sort(positions))
        right_positions = self._next[positions]
        next_positions = self._next[right_positions]
        tokens[positions], tokens[right_positions] = rank, _GONE
        self._next[positions], self._previous[next_positions] = (
            next_positions,
            positions,
        )
        prev_positions = self._previous[positions]
        self._post(
            np.concatenate([prev_positions[tokens[prev_positions] != rank], positions])
        )

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Drop overlapping pairs in runs of a repeated token, keeping every other pair from the left."""
        indices = np.arange(len(positions))
        continues_run = np.append(False, self._next[positions[:-1]] == positions[1:])
        return positions[
            (indices - np.maximum.accumulate(np.where(continues_run, 0, indices))) % 2
            == 0
        ]


def encode_words(words: pa.Array, merges: MergeTable) -> Ragged:
    """Return the token ids of each word."""
    bounds = list(
        chunk_bounds(Ragged.of_bytes(words).lengths + 1, _SYMBOLS_PER_REPLAY)
    ) or [(0, 0)]
    encoded_chunks = (
        _MergeReplayer(Ragged.of_bytes(words[start:stop]), merges).run()
        for start, stop in bounds
    )
    return reduce(Ragged.followed_by, encoded_chunks)


def _iter_word_chunks(
    batches: Batches, pattern: str
) -> Iterator[tuple[pa.Array, list[tuple[pa.Array, Ragged]]]]:
    """Yield size-bounded chunks of a partition: the distinct words, and blocks of doc ids with their word indices."""
    split = make_word_splitter(pattern)
    blocks = iter_row_blocks(batches)
    while True:
        word_index, buffered_blocks, n_words, n_chars = (
            defaultdict(count().__next__),
            [],
            0,
            0,
        )
        for block in blocks:
            texts = block["text"].to_pylist()
            indices = Ragged.of(
                [
                    np.fromiter(map(word_index.__getitem__, split(text)), np.int32)
                    for text in texts
                ]
            )
            buffered_blocks.append(
                (pa.array(block["doc_id"].to_pylist(), pa.int64()), indices)
            )
            n_words = n_words + len(indices.values) + len(texts)
            n_chars = n_chars + sum(map(len, texts))
            if (
                n_words >= REPLAY_WORDS
                or len(word_index) >= REPLAY_DISTINCT_WORDS
                or n_chars >= REPLAY_CHARACTERS
            ):
                break
        if not buffered_blocks:
            return
        distinct_words = pa.array(list(word_index), pa.large_string())
        word_index.clear()
        yield distinct_words, buffered_blocks


def encode(
    documents: DataFrame,
    merges: MergeTable,
    pattern: str = SPLIT_PATTERN,
    with_decoded: bool = False,
) -> DataFrame:
    """Return ``doc_id`` and ``ids`` per row, encoding each match of ``pattern`` separately, without special tokens.

    ``with_decoded`` adds the output of :func:`decode` in the same pass, for round-trip validation.
    Null or empty text produces no tokens. Duplicate rows and null doc ids are kept, other columns are ignored, and
    empty input returns no rows. When occurrences of the same merge overlap, the leftmost is applied.
    """
    merges_broadcast = documents.sparkSession.sparkContext.broadcast(merges)

    def encode_partition(batches: Batches) -> Batches:
        for words, blocks in _iter_word_chunks(batches, pattern):
            word_token_ids = encode_words(words, merges_broadcast.value)
            for doc_ids, word_indices in blocks:
                ids = word_indices.substitute(word_token_ids)
                columns = {"doc_id": doc_ids, "ids": ids.to_lists()}
                if with_decoded:
                    columns["decoded"] = _decode_ids(ids, merges_broadcast.value)
                yield pa.record_batch(columns)

    schema = "doc_id bigint, ids array<int>" + (
        ", decoded binary" if with_decoded else ""
    )
    return map_partitions(select_texts(documents), encode_partition, schema)


def decode(encoded: DataFrame, merges: MergeTable) -> DataFrame:
    """Return ``doc_id`` and ``decoded`` bytes per row. Null ``ids`` decode to empty bytes; an unknown id raises."""
    merges_broadcast = encoded.sparkSession.sparkContext.broadcast(merges)

    def decode_partition(batches: Batches) -> Batches:
        for batch in batches:
            lengths = batch["ids"].value_lengths().fill_null(0).to_numpy()
            for start, stop in chunk_bounds(lengths + 1, _CHUNK_SIZE):
                values = batch["ids"][start:stop].flatten().fill_null(_GONE).to_numpy()
                decoded = _decode_ids(
                    Ragged(values, lengths_to_offsets(lengths[start:stop])),
                    merges_broadcast.value,
                )
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][start:stop], "decoded": decoded}
                )

    rows = encoded.select(col("doc_id").cast("bigint"), "ids")
    return map_partitions(rows, decode_partition, "doc_id bigint, decoded binary")


def _decode_ids(ids: Ragged, merges: MergeTable) -> pa.Array:
    if ids.values.min(initial=0) < 0 or ids.values.max(initial=0) >= len(
        merges.spellings
    ):
        raise ValueError("An id lies outside the vocabulary.")
    return ids.substitute(merges.spellings).to_binaries()
