import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from platescore.llm.byte_cnn import WINDOW_SIZE, ByteCnn
from platescore.llm.language_id import identify_languages, filter_by_language, train
from platescore.llm.queries import document_languages
from tests.llm.support import EDGE_CASE_ROWS, make_documents_df, prose
from tests.support import data_dir, collect_tuples


def foreign(seed: int, words: int) -> str:
    """Generate text in a second synthetic language."""
    return prose(seed, words).translate(str.maketrans("lmnrst", "žkßvbh"))


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (seed, (prose if seed % 2 else foreign)(seed, 60)) for seed in range(60)
    ] + [(61, None), (63, "42")]
    language = when(col("doc_id") % 2 == 1, "aa").when(col("doc_id") > 0, "bb")
    return make_documents_df(spark, rows).withColumn("lang", language)


@pytest.fixture(scope="module")
def model(labelled):
    return train(labelled, max_windows=100, steps=60)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteCnn(
        *(weights.astype(float) for weights in vars(ByteCnn.untrained(3, rng)).values())
    )
    windows = rng.integers(256, size=(4, WINDOW_SIZE))
    labels = np.array([0, 1, 2, 1])

    def compute_loss() -> float:
        return -np.log(network.probabilities(windows)[np.arange(4), labels]).mean()

    for weights, gradient in zip(
        vars(network).values(), network.gradients(windows, labels), strict=True
    ):
        max_index = np.unravel_index(np.abs(gradient).argmax(), weights.shape)
        base_loss = compute_loss()
        weights[max_index] += 1e-7
        assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
            gradient[max_index], rel=1e-3
        )


def test_held_out_accuracy(spark):
    input_dir = data_dir("sf0.01")
    predictions = document_languages(spark, input_dir).join(
        spark.read.parquet(f"{input_dir}/documents.parquet"), "doc_id"
    )
    is_correct = [
        row.lang == row.lang_pred for row in predictions.where("held_out").collect()
    ]
    assert len(is_correct) > 150 and np.mean(is_correct) > 0.98


def test_prediction_uses_full_text(spark, model):
    (prediction,) = identify_languages(
        make_documents_df(spark, [(1, f"{prose(1, 3000)} {foreign(2, 7000)}")]), model
    ).collect()
    assert prediction.lang_pred == "bb" and prediction.score == pytest.approx(
        0.73, abs=0.05
    )


def test_training_is_independent_of_partitioning(labelled, model):
    retrained = train(labelled.repartition(3), max_windows=100, steps=60)
    assert retrained.languages == ("aa", "bb") and np.array_equal(
        retrained.network.filters, model.network.filters
    )


def test_edge_case_rows(spark, model):
    documents = make_documents_df(spark, [*EDGE_CASE_ROWS, (20, "1 + 2 🙂")])
    predictions = collect_tuples(identify_languages(documents, model))
    assert [row[0] for row in predictions] == [
        row.doc_id for row in documents.collect()
    ] and predictions[5] == predictions[6]
    assert [row for row in predictions if row[1] == "und"] == [
        (doc_id, "und", 0.0) for doc_id in (1, 2, 3, 20)
    ]
    assert all(
        0.5 <= score <= 1 for _, language, score in predictions if language != "und"
    )
    assert (
        collect_tuples(filter_by_language(documents, model))
        == collect_tuples(documents)[3:-1]
    )
    assert identify_languages(make_documents_df(spark, []), model).collect() == []


def test_filter_keeps_only_requested_language(labelled, model):
    assert [
        row.doc_id
        for row in filter_by_language(labelled, model, languages=["bb"]).collect()
    ] == [*range(0, 60, 2)]


def test_model_trained_without_labels_predicts_undetermined(spark):
    documents = make_documents_df(spark, [(1, "words"), (2, "3")]).withColumn(
        "lang", lit(None).cast("string")
    )
    model = train(documents)
    assert collect_tuples(identify_languages(documents, model)) == [
        (1, "und", 0.0),
        (2, "und", 0.0),
    ]
    assert [row.doc_id for row in filter_by_language(documents, model).collect()] == [1]
