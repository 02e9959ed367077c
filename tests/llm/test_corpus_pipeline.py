from itertools import islice

import numpy as np
from pyspark.sql.functions import col, length, when

import corpus_pipeline
from platescore.sources.scratch import materialize
from tests.llm.support import EDGE_CASE_ROWS, make_documents_df, prose


def make_corpus_df(spark, rows):
    language = when(col("doc_id") > 4, "aa")
    return make_documents_df(spark, rows).withColumns(
        {"lang": language, "n_chars": length("text").cast("bigint")}
    )


def test_output_is_filtered_deduplicated_and_redacted(spark, true_ids, tmp_path):
    # The password is a dummy test value.
    rows = [
        (10, prose(1, 200)),
        (11, prose(1, 190)),
        (12, "12345"),
        (13, None),
        (14, "use password=letmein1 here"),
    ]
    make_corpus_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    segments = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {
        segment.doc_id: np.frombuffer(segment.ids, "<u4").tolist()
        for segment in segments
    } == {
        10: [*true_ids(prose(1, 200)), 0],
        14: [*true_ids("use password=[REDACTED] here"), 0],
    }


def test_all_stages_handle_edge_case_rows_and_extra_columns(spark):
    docs = input_docs = make_corpus_df(spark, EDGE_CASE_ROWS)
    for _, stage in islice(corpus_pipeline.STAGES, 3):
        docs = materialize(stage(spark, docs, ""))
        assert docs.dtypes == input_docs.dtypes
    assert sorted(row.doc_id for row in input_docs.exceptAll(docs).collect()) == [
        1,
        2,
        3,
    ]
    assert (
        corpus_pipeline.pack_sequences(spark, docs, "").where("start = 0").count()
        == len(EDGE_CASE_ROWS) - 3
    )


def test_masking_updates_n_chars_and_preserves_null_text(spark):
    # The token is a dummy test value.
    masked = corpus_pipeline.mask_secrets(
        spark, make_corpus_df(spark, [(1, None), (2, "token: abcdef")]), ""
    )
    assert [(row.text, row.n_chars) for row in masked.collect()] == [
        (None, None),
        ("token: [REDACTED]", 17),
    ]


def test_empty_input(spark, tmp_path):
    make_corpus_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
