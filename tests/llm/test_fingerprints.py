import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from platescore.llm.fingerprints import (
    sketch_to_hex,
    estimate_containment,
    estimate_corpus_containment,
    fingerprint_documents,
    merge,
    merge_sketches,
    estimate_jaccard,
    compute_sketch,
)
from platescore.llm.shingles import compute_shingle_sets
from tests.llm.support import EDGE_CASE_ROWS, make_documents_df, prose
from tests.support import collect_tuples


@given(st.lists(st.text("abAB\x00é \n\x0b\xa0", max_size=60), min_size=2, max_size=5))
def test_hashed_shingle_overlap_matches_word_shingle_overlap(texts):
    def get_word_shingles(text: str) -> set[tuple]:
        words = text.encode().lower().split()
        return {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }

    hash_sets = [
        set(hashes.tolist()) for hashes in compute_shingle_sets(pa.array(texts))
    ]
    assert [len(left & right) for left in hash_sets for right in hash_sets] == [
        len(get_word_shingles(left) & get_word_shingles(right))
        for left in texts
        for right in texts
    ]


def test_sketch_keeps_all_hashes_below_threshold(spark):
    row = (
        make_documents_df(spark, [(1, prose(1, 4004))])
        .select(compute_sketch("text", 1.0), compute_sketch("text", 0.25))
        .first()
    )
    assert len(row[0]) == 4000
    assert row[1] == [value for value in row[0] if value < 2**61]
    assert 900 < len(row[1]) < 1100


def test_containment_detects_passage_in_100x_longer_text(spark):
    passage = prose(1, 400)
    long_text = f"{prose(2, 20_000)} {passage} {prose(3, 20_000)}"
    pair_df = spark.createDataFrame([(passage, long_text)], "short string, long string")
    short = compute_sketch("short")
    long = compute_sketch("long")
    estimates = (
        estimate_containment(short, long),
        estimate_containment(long, short),
        estimate_jaccard(short, long),
    )
    short_in_long, long_in_short, jaccard = pair_df.select(*estimates).first()
    assert short_in_long == 1.0
    assert long_in_short == jaccard == pytest.approx(0.01, abs=0.004)


def test_merged_sketches_equal_full_text_sketch(spark):
    words = prose(1, 600).split()
    splits = [
        (words[:304], words[300:], words),
        (words[:5], words[1:6], words[:6]),
        ([], words, words),
    ]
    texts = [tuple(map(" ".join, split)) for split in splits]
    splits_df = spark.createDataFrame(
        texts, "first string, second string, whole string"
    )
    for merged, expected in collect_tuples(
        splits_df.select(
            merge(compute_sketch("first"), compute_sketch("second")),
            compute_sketch("whole"),
        )
    ):
        assert merged == expected


def test_containment_in_merged_corpus(spark, small_salts):
    corpus = merge_sketches(
        fingerprint_documents(
            make_documents_df(spark, [(1, prose(1, 2000)), (2, prose(2, 2000))])
        )
    )
    rows = [
        (-1, None),
        (-2, prose(3, 2000)),
        (-3, f"{prose(2, 2000)} {prose(4, 2000)}"),
    ]
    rows += [(doc_id, prose(1, 200)) for doc_id in range(20)]
    containment = dict(
        collect_tuples(
            estimate_corpus_containment(
                fingerprint_documents(make_documents_df(spark, rows)), corpus
            )
        )
    )
    assert containment == {
        -1: None,
        -2: 0.0,
        -3: pytest.approx(0.5, abs=0.08),
    } | dict.fromkeys(range(20), 1.0)


def test_edge_case_rows(spark):
    sketch = col("sketch")
    rows = collect_tuples(
        fingerprint_documents(make_documents_df(spark, EDGE_CASE_ROWS)).select(
            "doc_id", sketch_to_hex(sketch), estimate_jaccard(sketch, sketch)
        )
    )
    ids, hex_sketches, similarities = zip(*rows)
    assert list(ids) == [doc_id for doc_id, _ in EDGE_CASE_ROWS]
    assert (
        hex_sketches[:3] == ("", "", "")
        and len(hex_sketches[3]) == 16
        and hex_sketches[5] == hex_sketches[6]
    )
    assert len(set(hex_sketches)) == 7 and set(similarities) == {1.0}
    assert fingerprint_documents(make_documents_df(spark, [])).collect() == []
