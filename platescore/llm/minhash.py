"""MinHash signatures and partition-local similarity matching.

A *cell* is a size-bounded bucket of indexed documents, its *members*. A *visitor* is a query document that is
matched against a cell.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate, groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from platescore.llm.arrays import Ragged, concat_ranges
from platescore.llm.shingles import SHINGLE_WORDS, odd_multipliers, compute_shingle_sets
from platescore.llm.tasks import Batches, iter_row_blocks

SKETCH_SCHEMA = (
    "doc_id bigint, n_shingles bigint, set_digest binary, signature array<bigint>"
)
LINK_SCHEMA = "visitor bigint, member bigint"

NUM_PERMUTATIONS = 128
_PERMUTATION_BITS = 7
_LINKS_PER_BATCH = 10_000


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents are linked if the Jaccard similarity of their ``width``-word shingles is at least ``threshold``.

    ``miss_rate`` bounds the false negative rate: the probability that a pair exactly at the threshold has too few
    collisions to become a candidate. That probability falls steeply for more similar pairs.
    """

    threshold: float = 0.75
    width: int = SHINGLE_WORDS
    miss_rate: float = 2e-6

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.width < 1:
            raise ValueError(
                "The threshold must be above 0 and at most 1, and the width at least 1."
            )

    @cached_property
    def min_collisions(self) -> int:
        """The minimum collision count for a candidate pair, from the binomial CDF: 72 of 128 by default."""
        p = self.threshold
        q = 1 - self.threshold
        n = NUM_PERMUTATIONS
        cdf = accumulate(math.comb(n, k) * p**k * q ** (n - k) for k in range(n))
        return max(1, sum(probability <= self.miss_rate for probability in cdf))

    @cached_property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    def is_met(self, intersection: np.ndarray, union: np.ndarray) -> np.ndarray:
        return intersection * self._ratio.denominator >= union * self._ratio.numerator


def compute_signatures(sets: Ragged) -> np.ndarray:
    """Compute a MinHash signature per set. Each key is a minimum hash with its permutation index in the low bits.

    The signature of an empty set is not meaningful.
    """
    non_empty = sets.lengths > 0
    starts = sets.offsets[:-1][non_empty]
    permuted = np.empty_like(sets.values)
    min_hashes = np.zeros((len(sets), NUM_PERMUTATIONS), np.uint64)
    minima = [
        np.minimum.reduceat(np.multiply(sets.values, multiplier, out=permuted), starts)
        for multiplier in odd_multipliers(NUM_PERMUTATIONS)
    ]
    min_hashes[non_empty] = np.stack(minima, axis=1)
    return (min_hashes << _PERMUTATION_BITS).view(np.int64) | np.arange(
        NUM_PERMUTATIONS
    )


def sketch_texts(batches: Batches, similarity: SimilarityConfig) -> Batches:
    """Compute a MinHash sketch for each document and yield ``SKETCH_SCHEMA`` batches."""
    for block in iter_row_blocks(batches):
        sets = compute_shingle_sets(block["text"], similarity.width)
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "n_shingles": sets.lengths,
                "set_digest": [hashlib.sha256(hashes).digest()[:16] for hashes in sets],
                "signature": Ragged(
                    compute_signatures(sets).ravel(),
                    np.arange(len(sets) + 1) * NUM_PERMUTATIONS,
                ).to_lists(),
            }
        )


class _Document(NamedTuple):
    """A cell member (no ``prefix``) or a query. ``label`` is the id of a document known to be in the same component."""

    cell: tuple[int, int]
    label: int
    prefix: np.ndarray | None
    shingles: np.ndarray
    signature: np.ndarray


class _CellIndex:
    """An inverted index from signature keys (permutation-hash pairs) to the members of a cell."""

    def __init__(self, members: list[_Document], similarity: SimilarityConfig):
        self._similarity = similarity
        self._labels = np.array([member.label for member in members])
        self._signatures = np.stack([member.signature for member in members])
        order = np.argsort(self._signatures, axis=None)
        self._keys = self._signatures.ravel()[order]
        self._posted = order // NUM_PERMUTATIONS
        sets = Ragged.of([member.shingles for member in members])
        self._shingles, shingle_indices = np.unique(sets.values, return_inverse=True)
        self._sets = Ragged(shingle_indices, sets.offsets)

    def link(self, query: _Document) -> list[int]:
        """Return the labels newly linked to ``query``, and merge them so that none is verified twice."""
        label, linked_labels = query.label, []
        candidates = self._matching(query)
        for batch in (candidates[:1], candidates[1:]):
            if len(batch := batch[self._labels[batch] != label]) and len(
                matches := self._confirmed(query, batch)
            ):
                linked_labels += np.unique(self._labels[matches]).tolist()
                self._labels[np.isin(self._labels, [label, *linked_labels])] = label = (
                    linked_labels[0]
                )
        return linked_labels

    def _matching(self, query: _Document) -> np.ndarray:
        """Return the members with at least ``min_collisions`` collisions, by descending collision count.

        The posting lists of the query's prefix (its rarest keys) are merged and counted. The long lists are skipped:
        they are too few to reach the threshold alone, so their keys are only checked for existing candidates.
        """
        starts = self._keys.searchsorted(query.prefix)
        stops = self._keys.searchsorted(query.prefix, "right")
        prefix_hits = np.bincount(
            self._posted[concat_ranges(starts, stops - starts)],
            minlength=len(self._labels),
        )
        candidates = np.flatnonzero(prefix_hits)
        skipped = np.ones(NUM_PERMUTATIONS, bool)
        skipped[query.prefix % NUM_PERMUTATIONS] = False
        collisions = prefix_hits[candidates] + (
            (self._signatures[candidates] == query.signature) & skipped
        ).sum(axis=1)
        order = np.argsort(-collisions)
        return candidates[order[collisions[order] >= self._similarity.min_collisions]]

    def _confirmed(self, query: _Document, candidates: np.ndarray) -> np.ndarray:
        """Return the ``candidates`` whose exact Jaccard similarity to ``query`` meets the threshold."""
        indices = self._shingles.searchsorted(query.shingles) % len(self._shingles)
        is_shared = np.zeros(len(self._shingles), bool)
        is_shared[indices[self._shingles[indices] == query.shingles]] = True
        sets = self._sets.take(candidates)
        intersection = np.add.reduceat(
            is_shared[sets.values], sets.offsets[:-1], dtype=np.int64
        )
        return candidates[
            self._similarity.is_met(
                intersection, sets.lengths + len(query.shingles) - intersection
            )
        ]


def _documents(batches: Batches, width: int) -> Iterator[_Document]:
    for block in iter_row_blocks(batches):
        sets = compute_shingle_sets(block["text"], width)
        cells = zip(block["cell"].to_pylist(), block["salt"].to_pylist())
        prefixes = block["prefix"].to_numpy(zero_copy_only=False)
        documents = map(
            _Document,
            cells,
            block["label"].to_pylist(),
            prefixes,
            sets,
            compute_signatures(sets),
        )
        yield from (document for document in documents if len(document.shingles))


def link_visitors(batches: Batches, similarity: SimilarityConfig) -> Batches:
    """Match query documents against their cell and yield the links between labels as ``LINK_SCHEMA`` batches.

    Rows must be grouped by cell, members first. Only the members are held in memory.
    """
    links: list[tuple[int, int]] = []
    for _, documents in groupby(
        _documents(batches, similarity.width), attrgetter("cell")
    ):
        members, cell_index = [], None
        for document in documents:
            if document.prefix is None:
                members.append(document)
                continue
            cell_index = cell_index or _CellIndex(members, similarity)
            links += ((document.label, label) for label in cell_index.link(document))
        if len(links) >= _LINKS_PER_BATCH:
            yield _build_link_batch(links)
            links = []
    yield _build_link_batch(links)


def _build_link_batch(links: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.record_batch(
        list(np.array(links, np.int64).reshape(-1, 2).T), ["visitor", "member"]
    )
