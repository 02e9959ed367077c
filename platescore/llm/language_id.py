"""Language identification with a byte-level convolutional network.

The network is trained on a bounded sample of labelled windows. At inference it scores every window of a text and
averages the probabilities, weighted by each window's byte count.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    inline,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    substring,
    transform,
    xxhash64,
)

from platescore.llm.arrays import Ragged
from platescore.llm.byte_cnn import (
    STRIDE,
    WINDOW_SIZE,
    ByteCnn,
    split_into_windows,
    extract_windows,
)
from platescore.llm.tasks import map_texts
from platescore.sources.scratch import materialize, scratch_scope

UNDETERMINED = "und"
TRAINING_WINDOWS = 40_000
TRAINING_STEPS = 600
MAX_LANGUAGES = 1024
MIN_SCORE = 0.5

_LETTER_PATTERN = regex.compile(r"\p{L}")
_SAMPLING_RANGE = 1 << 52


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier. ``network`` has one class per language, or is None if there was no training data."""

    languages: tuple[str, ...]
    network: ByteCnn | None

    def predict(self, texts: pa.Array) -> pa.StructArray:
        probs = np.zeros((len(texts), 1 + len(self.languages)))
        if self.network:
            text_bytes = Ragged.of_bytes(texts)
            windows, text_idx, byte_counts = split_into_windows(text_bytes)
            weights = byte_counts / text_bytes.lengths[text_idx]
            np.add.at(
                probs[:, 1:],
                text_idx,
                self.network.probabilities(windows) * weights[:, None],
            )
            probs[[not _LETTER_PATTERN.search(text) for text in texts.to_pylist()]] = 0
        language = pa.array([UNDETERMINED, *self.languages]).take(probs.argmax(axis=1))
        return pa.StructArray.from_arrays(
            [language, probs.max(axis=1).clip(0, 1)], ["lang_pred", "score"]
        )


def train(
    documents: DataFrame,
    max_windows: int = TRAINING_WINDOWS,
    steps: int = TRAINING_STEPS,
) -> LanguageModel:
    """Train on up to ``max_windows`` windows, sampled from anywhere in the texts and balanced across languages.

    Rows with a null ``lang`` or no letters in ``text`` are skipped. ``doc_id`` is only used to seed the sampling, so
    the model does not depend on row order or partitioning.
    """
    labelled_docs = documents.where(
        col("lang").isNotNull() & col("text").rlike(_LETTER_PATTERN.pattern)
    ).select(
        "doc_id",
        "lang",
        "text",
        ceil(octet_length("text") / STRIDE).cast("int").alias("windows"),
    )

    def compute_sample_key(window_idx: Column) -> Column:
        return (
            pmod(xxhash64("doc_id", "windows", window_idx), _SAMPLING_RANGE)
            / _SAMPLING_RANGE
        )

    def build_window(window_idx: Column) -> Column:
        content = substring(
            col("text").cast("binary"), window_idx * STRIDE + 1, WINDOW_SIZE
        )
        return struct(
            (compute_sample_key(window_idx) / col("rate")).alias("draw"),
            content.alias("content"),
        )

    with scratch_scope():
        window_counts = materialize(
            labelled_docs.groupBy("lang").agg(F.sum("windows").alias("available"))
        )
        languages = sorted(row["lang"] for row in window_counts.take(MAX_LANGUAGES + 1))
        if len(languages) > MAX_LANGUAGES:
            raise ValueError(
                f"There are more than {MAX_LANGUAGES} different values of lang."
            )
        if not languages:
            return LanguageModel((), None)
        sampling_rates = window_counts.select(
            "lang", (max_windows / len(languages) / col("available")).alias("rate")
        )
        sampled_idx = F.filter(
            sequence(lit(0), col("windows") - 1),
            lambda window_idx: compute_sample_key(window_idx) < col("rate"),
        )
        windows = labelled_docs.join(broadcast(sampling_rates), "lang").select(
            "lang", inline(transform(sampled_idx, build_window))
        )
        sample = windows.orderBy("draw", "lang", "content").limit(max_windows).toArrow()

    contents = Ragged.of_bytes(sample["content"].combine_chunks())
    labels = np.array(
        [languages.index(language) for language in sample["lang"].to_pylist()]
    )
    inputs = extract_windows(contents.values, contents.offsets[:-1], contents.lengths)
    return LanguageModel(
        tuple(languages),
        ByteCnn.fit(inputs, labels, len(languages), steps) if len(labels) else None,
    )


def predict_language(text: Column | str, model: LanguageModel) -> Column:
    """Return a struct of the most likely language, ``lang_pred``, and its probability, ``score``.

    The result is ``und`` with score 0 if the text is null or has no letters, or if the model is untrained.
    Ties are broken alphabetically.
    """
    return map_texts(text, model.predict, "lang_pred string, score double")


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id`` and the :func:`predict_language` fields for every row, including duplicates and null ids.

    Predictions depend only on ``text``.
    """
    return documents.select(
        "doc_id", predict_language("text", model).alias("found")
    ).select("doc_id", "found.*")


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float = MIN_SCORE,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Keep rows whose predicted language is in ``languages`` with a score of at least ``min_score``.

    Rows are returned unchanged, and ``languages`` defaults to all of the model's languages. An untrained model only
    filters out texts without letters.
    """
    if not model.network:
        return documents.where(col("text").rlike(_LETTER_PATTERN.pattern))
    prediction = predict_language("text", model)
    allowed_languages = model.languages if languages is None else languages
    return documents.where(
        prediction["lang_pred"].isin(*allowed_languages)
        & (prediction["score"] >= min_score)
    )
