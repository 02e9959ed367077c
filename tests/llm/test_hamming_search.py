import random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from platescore.llm.hamming_search import (
    MultiIndex,
    find_nearest_codes,
    binary_quantize,
)
from tests.support import collect_tuples


def make_codes_df(spark, rows):
    extra_columns = {
        name: lit("extra")
        for name in ("shard", "block", "is_query", "distance", "rank")
    }
    return spark.createDataFrame(rows, "id bigint, code binary").withColumns(
        extra_columns
    )


def brute_force_knn(codes, queries, k):
    for query_id, query in queries:
        distances = [
            ((int.from_bytes(query) ^ int.from_bytes(code)).bit_count(), code_id)
            for code_id, code in codes
        ]
        yield from (
            (query_id, rank, code_id, distance)
            for rank, (distance, code_id) in enumerate(sorted(distances)[:k], 1)
        )


@pytest.mark.parametrize("code_bytes", [1, 5, 8, 16])
def test_search_is_exact_across_shards_with_ties_and_duplicates(spark, code_bytes):
    rng = random.Random(code_bytes)
    codes = [
        (code_id, rng.randbytes(code_bytes) if code_id % 3 else bytes(code_bytes))
        for code_id in range(-450, 450)
    ]
    queries = codes[::20]
    neighbors = find_nearest_codes(
        make_codes_df(spark, codes),
        make_codes_df(spark, queries),
        k=7,
        shard_rows=300,
        block_queries=40,
    )
    assert sorted(collect_tuples(neighbors)) == list(brute_force_knn(codes, queries, 7))


def test_multi_round_search_is_exact_with_shards_smaller_than_k(spark):
    rng = random.Random(0)
    codes = [
        (code_id, rng.randbytes(3) if code_id % 3 else bytes(3))
        for code_id in range(-60, 60)
    ]
    neighbors = find_nearest_codes(
        make_codes_df(spark, codes), make_codes_df(spark, codes[::5]), k=9, shard_rows=6
    )
    assert sorted(collect_tuples(neighbors)) == list(
        brute_force_knn(codes, codes[::5], 9)
    )


def test_distance_limit_is_inclusive():
    index = MultiIndex(np.array([[0b1], [0b11], [0b111]], np.uint16), k=3)
    query_indices, distances, _ = index.search(
        np.zeros((2, 1), np.uint16), limits=np.array([0, 2])
    )
    assert (query_indices.tolist(), distances.tolist()) == ([1, 1], [1, 2])


def test_edge_case_rows(spark):
    rows = [
        (1, b"\x00"),
        (1, b"\x00"),
        (2, b"\xff"),
        (3, None),
        (4, b""),
        (None, b"\x01"),
        (5, b"\x00\x00"),
    ]
    codes_df = make_codes_df(spark, rows)
    empty_df = make_codes_df(spark, [])
    assert sorted(collect_tuples(find_nearest_codes(codes_df, codes_df))) == [
        (1, 1, 1, 0),
        (1, 2, 2, 8),
        (2, 1, 2, 0),
        (2, 2, 1, 8),
        (5, 1, 5, 0),
    ]
    assert (
        find_nearest_codes(empty_df, codes_df).collect()
        == find_nearest_codes(codes_df, empty_df).collect()
        == []
    )


def test_binary_quantize_sets_bits_for_positive_values(spark):
    vectors = [
        ([1.0, -1.0, 0.0, None, float("nan"), 2.0, 0.1, -3.0, 4.0],),
        ([],),
        (None,),
    ]
    quantized = spark.createDataFrame(vectors, "vector array<float>").select(
        binary_quantize(col("vector"))
    )
    assert collect_tuples(quantized) == [
        (bytes([0b10000110, 0b10000000]),),
        (None,),
        (None,),
    ]
