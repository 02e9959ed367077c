from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow.parquet as pq
from hypothesis import given
from hypothesis import strategies as st

from platescore.llm.binary_packing import (
    to_matrices,
    best_fit_decreasing,
    pack_best_fit,
    read_sequences,
    write_sequences,
)
from tests.llm.support import EDGE_CASE_ROWS, make_documents_df, prose


@given(
    st.integers(1, 40).flatmap(
        lambda capacity: st.tuples(
            st.just(capacity), st.lists(st.integers(1, capacity), min_size=1)
        )
    )
)
def test_best_fit_decreasing_matches_linear_search(case):
    capacity, sizes = case
    loads: list[int] = []
    for size in sorted(sizes, reverse=True):
        if candidate_loads := [load for load in loads if load + size <= capacity]:
            loads[loads.index(max(candidate_loads))] += size
        else:
            loads.append(size)
    assert sorted(
        np.bincount(best_fit_decreasing(np.array(sizes), capacity), sizes)
    ) == sorted(loads)


def test_sequence_files_round_trip_all_documents(spark, tokenizer, true_ids, tmp_path):
    rows = EDGE_CASE_ROWS + [(100 + seed, prose(seed, seed)) for seed in range(150)]
    path = str(tmp_path / "sequences")
    write_sequences(
        pack_best_fit(
            make_documents_df(spark, rows), tokenizer, window=256, pool_tokens=5000
        ),
        path,
    )

    batch = pq.read_table(path).combine_chunks().to_batches()[0]
    packed_tokens = Counter()
    for row, ids, positions in zip(
        batch.to_pylist(), *(matrix.tolist() for matrix in to_matrices(batch))
    ):
        bounds, padding = row["cu_seqlens"], 256 - row["n_tokens"]
        assert (bounds[0], bounds[-1]) == (0, row["n_tokens"]) and ids[
            bounds[-1] :
        ] == [50256] * padding
        assert (
            positions
            == [pos for start, stop in pairwise(bounds) for pos in range(stop - start)]
            + [0] * padding
        )
        for doc_id, doc_start, (start, stop) in zip(
            row["doc_ids"], row["doc_starts"], pairwise(bounds), strict=True
        ):
            assert doc_start % 256 == 0
            packed_tokens.update(
                (doc_id, *token) for token in enumerate(ids[start:stop], doc_start)
            )
    assert packed_tokens == Counter(
        (doc_id, *token)
        for doc_id, text in rows
        for token in enumerate([*true_ids(text), 50256])
    )
    assert read_sequences(spark, path).select("sequence_id").distinct().count() == len(
        batch
    )


def test_padding_is_below_one_percent(spark, tokenizer):
    documents = make_documents_df(
        spark, [(seed, prose(seed, seed % 97)) for seed in range(1000)]
    ).coalesce(1)
    assert (
        pack_best_fit(documents, tokenizer, window=512)
        .groupBy()
        .avg("n_tokens")
        .first()[0]
        > 0.99 * 512
    )


def test_large_token_ids_use_four_bytes(spark, tokenizer):
    packed = pack_best_fit(
        make_documents_df(spark, [(1, "!")]), tokenizer, window=3, end_id=70_000
    )
    ids, positions = to_matrices(packed.toArrow().combine_chunks().to_batches()[0])
    assert (ids.tolist(), positions.tolist()) == ([[0, 70_000, 70_000]], [[0, 1, 0]])


def test_empty_input(spark, tokenizer):
    assert pack_best_fit(make_documents_df(spark, []), tokenizer).collect() == []
