import math

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from platescore.llm.queries import RANKS_FILE, VOCABULARY_FILE
from platescore.llm.token_counts import (
    compute_length_histogram,
    compute_quantiles,
    compute_totals,
    compute_truncated_totals,
)
from platescore.llm.vocabulary import read_ranks, get_vocabulary_path
from tests.llm.support import EDGE_CASE_ROWS, make_documents_df, prose
from tests.support import collect_tuples


@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(
        st.text() | st.text("ab's 1.\n\t\x1c\xa0\u3000") | st.text("a \n\xa0"),
        min_size=1,
    )
)
def test_token_ids_match_tokenizers_library(tokenizer, true_ids, texts):
    assert [ids.tolist() for ids in tokenizer.encode(pa.array(texts))] == [
        true_ids(text) for text in texts
    ]


def test_encodes_long_whitespace_run(tokenizer, true_ids):
    text = "before" + " " * 1_100_000 + "after\n\n"
    assert tokenizer.encode(pa.array([text]))[0].tolist() == true_ids(text)


def test_read_ranks_is_consistent_across_file_formats():
    assert read_ranks(get_vocabulary_path(VOCABULARY_FILE)) == read_ranks(
        get_vocabulary_path(RANKS_FILE)
    )
    with pytest.raises(ValueError, match="byte-level"):
        read_ranks(get_vocabulary_path("word_bpe_49k.json"))


def test_histogram_statistics_match_raw_lengths(
    spark, tokenizer, true_ids, many_partitions
):
    rows = EDGE_CASE_ROWS + [(100 + seed, prose(seed, seed % 17)) for seed in range(90)]
    lengths = sorted(len(true_ids(text)) for _, text in rows)
    histogram_df = compute_length_histogram(make_documents_df(spark, rows), tokenizer)

    assert sorted(collect_tuples(histogram_df)) == [
        (
            limit,
            lengths.count(limit),
            sum(length >= limit for length in lengths),
            sum(length for length in lengths if length >= limit),
            sum(length <= limit for length in lengths) / 100,
            sum(min(length, limit) for length in lengths),
        )
        for limit in sorted(set(lengths))
    ]
    assert collect_tuples(compute_totals(histogram_df)) == [(100, sum(lengths))]
    assert collect_tuples(
        compute_quantiles(histogram_df, [0, 0.07, 0.5, 0.995, 1])
    ) == [
        (percentile / 100, lengths[max(math.ceil(percentile) - 1, 0)])
        for percentile in (0, 7, 50, 99.5, 100)
    ]
    limits = [0, 1, 10, 1000, 10**9]
    assert collect_tuples(compute_truncated_totals(histogram_df, limits)) == [
        (
            limit,
            sum(min(length, limit) for length in lengths),
            sum(length > limit for length in lengths),
        )
        for limit in limits
    ]


def test_handles_empty_table(spark, tokenizer):
    histogram_df = compute_length_histogram(make_documents_df(spark, []), tokenizer)
    assert collect_tuples(histogram_df) == []
    assert collect_tuples(compute_totals(histogram_df)) == [(0, 0)]
    assert collect_tuples(compute_quantiles(histogram_df, [0.5])) == [(0.5, None)]
    assert collect_tuples(compute_truncated_totals(histogram_df, [8])) == [(8, 0, 0)]
