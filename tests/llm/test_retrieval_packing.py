import math
from collections import Counter, defaultdict

import numpy as np

from platescore.llm.retrieval_packing import pack_related_documents
from tests.llm.support import EDGE_CASE_ROWS, make_documents_df, prose
from tests.support import collect_tuples


def test_packs_each_token_exactly_once_without_gaps(spark, tokenizer, true_ids):
    rows = EDGE_CASE_ROWS + [(100 + seed, prose(seed, 3 * seed)) for seed in range(60)]
    chunks = pack_related_documents(
        make_documents_df(spark, rows), tokenizer, window=128, shard_bytes=50_000
    ).collect()

    packed_tokens = Counter()
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        ids = np.frombuffer(chunk.ids, "<u4").tolist()
        assert (
            chunk.length == len(ids) > 0
            and chunk.offset == sequence_lengths[chunk.sequence_id]
        )
        sequence_lengths[chunk.sequence_id] += chunk.length
        packed_tokens.update(
            (chunk.doc_id, chunk.doc_tokens, position, token)
            for position, token in enumerate(ids, chunk.start)
        )
    encoded = [(doc_id, [*true_ids(text), 0]) for doc_id, text in rows]
    assert packed_tokens == Counter(
        (doc_id, len(ids), *token)
        for doc_id, ids in encoded
        for token in enumerate(ids)
    )
    shards = {sequence_id >> 32 for sequence_id in sequence_lengths}
    assert (
        max(sequence_lengths.values()) == 128
        and sum(length < 128 for length in sequence_lengths.values()) <= len(shards) > 1
    )


def test_packs_window_in_bm25_score_order(spark, tokenizer):
    texts = ["red fox den", "hen", "red red red hen pen", "Fox, den!", "red"]
    texts += ["fox in a long long story of foxes", "den"]
    corpus = [text.lower().replace(",", "").replace("!", "").split() for text in texts]
    mean_length = sum(map(len, corpus)) / len(corpus)

    def bm25_score(document: list[str]) -> float:
        total = 0.0
        for term in corpus[0]:
            doc_freq = sum(term in doc_terms for doc_terms in corpus)
            term_freq = document.count(term)
            idf = math.log(1 + (len(corpus) - doc_freq + 0.5) / (doc_freq + 0.5))
            total += (
                idf
                * term_freq
                * 2.2
                / (term_freq + 1.2 * (0.25 + 0.75 * len(document) / mean_length))
            )
        return total

    chunks_df = pack_related_documents(
        make_documents_df(spark, list(enumerate(texts))), tokenizer
    ).orderBy("offset")
    assert [chunk.doc_id for chunk in chunks_df.collect()] == [
        0,
        *sorted(range(1, 7), key=lambda i: -bm25_score(corpus[i])),
    ]


def test_packs_same_topic_documents_together(spark, tokenizer):
    rows = [
        (doc_id, f"{prose(doc_id % 20, 6)} " * 2 + prose(100 + doc_id, 6))
        for doc_id in range(400)
    ]
    chunks_df = pack_related_documents(
        make_documents_df(spark, rows), tokenizer, window=256, shard_bytes=30_000
    )
    topics = [
        chunk.doc_id % 20
        for chunk in chunks_df.where("start = 0")
        .orderBy("sequence_id", "offset")
        .collect()
    ]
    assert np.mean(np.diff(topics) == 0) > 0.9


def test_distributes_duplicates_across_shards_regardless_of_partitioning(
    spark, tokenizer
):
    documents_df = make_documents_df(
        spark, [(doc_id, prose(0, 50)) for doc_id in range(600)]
    )
    chunks_df, multi_partition_df = (
        pack_related_documents(
            documents_df.repartition(num_partitions), tokenizer, shard_bytes=25_000
        )
        for num_partitions in (1, 5)
    )
    assert sorted(collect_tuples(chunks_df)) == sorted(
        collect_tuples(multi_partition_df)
    )
    assert (
        max(Counter(chunk.sequence_id >> 32 for chunk in chunks_df.collect()).values())
        < 120
    )


def test_handles_empty_table_and_blank_documents(spark, tokenizer):
    assert (
        pack_related_documents(make_documents_df(spark, []), tokenizer).collect() == []
    )
    chunks_df = pack_related_documents(
        make_documents_df(spark, [(2, None), (1, "")]), tokenizer
    )
    assert collect_tuples(chunks_df) == [
        (1, 0, 1, 1, 0, 0, bytes(4)),
        (2, 0, 1, 1, 0, 1, bytes(4)),
    ]
