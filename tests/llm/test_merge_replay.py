import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from platescore.llm import merge_replay
from platescore.llm.merge_replay import MergeTable, decode, encode, encode_words
from platescore.llm.queries import RANKS_FILE
from platescore.llm.vocabulary import SPLIT_PATTERN, read_ranks, get_vocabulary_path
from tests.llm.support import EDGE_CASE_ROWS, make_documents_df, prose
from tests.support import collect_tuples

BYTE_VOCAB = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module", params=[RANKS_FILE, "byte_bpe_multi_50k.tiktoken"])
def ranks(request) -> dict[bytes, int]:
    return read_ranks(get_vocabulary_path(request.param))


@pytest.fixture(scope="module")
def merges(ranks) -> MergeTable:
    return MergeTable(ranks)


@pytest.fixture(scope="module")
def unsplit(ranks) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "unsplit", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={}
    )


@settings(deadline=None, max_examples=200)
@given(
    words=st.lists(
        st.text(min_size=1) | st.text("a=- .0é", min_size=1, max_size=80), max_size=8
    )
)
def test_encode_words_matches_tiktoken(merges, unsplit, words):
    encoded = encode_words(pa.array(words, pa.string()), merges)
    assert [ids.tolist() for ids in encoded] == [
        unsplit.encode_ordinary(word) for word in words
    ]


def test_edge_case_rows_match_tiktoken_and_round_trip(spark, ranks, merges):
    reference_tokenizer = tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    rows = EDGE_CASE_ROWS + [
        (
            20,
            "".join(
                f"{chr(code_point)}'s " for code_point in range(0xE000, 0x40000, 7)
            ),
        )
    ]
    expected = [
        (doc_id, reference_tokenizer.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in rows
    ]
    documents = make_documents_df(spark, rows)
    assert collect_tuples(encode(documents, merges, with_decoded=True)) == expected
    assert collect_tuples(decode(encode(documents, merges), merges)) == [
        (doc_id, data) for doc_id, _, data in expected
    ]
    assert decode(encode(make_documents_df(spark, []), merges), merges).collect() == []


def test_encodes_partition_exceeding_distinct_word_limit(spark):
    rows = [
        (seed, prose(seed, merge_replay.REPLAY_DISTINCT_WORDS // 4))
        for seed in range(8)
    ]
    encoded = encode(
        make_documents_df(spark, rows).coalesce(1),
        MergeTable(BYTE_VOCAB | {b"st": 256}),
        with_decoded=True,
    )
    assert collect_tuples(
        encoded.selectExpr("doc_id", "size(ids)", "string(decoded)")
    ) == [(doc_id, len(text) - text.count("st"), text) for doc_id, text in rows]


def test_merge_table_rejects_tokens_without_valid_merge():
    with pytest.raises(ValueError, match="not a merge"):
        MergeTable(BYTE_VOCAB | {b"abc": 256})


def test_decode_handles_null_and_rejects_unknown_ids(spark):
    df = spark.createDataFrame([(1, None), (2, [256])], "doc_id bigint, ids array<int>")
    assert collect_tuples(decode(df.where("doc_id = 1"), MergeTable(BYTE_VOCAB))) == [
        (1, b"")
    ]
    with pytest.raises(PythonException, match="outside the vocabulary"):
        decode(df, MergeTable(BYTE_VOCAB)).collect()
