"""Sentiment classification of review text as Positive or Negative, using naive Bayes on unigrams and bigrams."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count_if,
    exp,
    explode,
    get,
    lit,
    log,
    lower,
    pmod,
    posexplode_outer,
    regexp_extract_all,
    when,
)

from platescore.functions.scoring import (
    NEGATIVE,
    POSITIVE,
    has_scoring_label,
    is_negative,
)
from platescore.functions.times import is_before
from platescore.operators.redelivery import deduplicate_reviews
from platescore.sources.scratch import materialize

# Feature hashing bounds the model size regardless of the vocabulary size.
_NUM_FEATURES = 2**20
# Log-likelihood ratios are summed in fixed point, so identical texts score the same in any summation order.
_FIXED_POINT_SCALE = 10**6


def predict_labels_from_text(reviews: DataFrame, train_before: date) -> DataFrame:
    """Train on Positive and Negative reviews before ``train_before`` and classify all other reviews with text.

    Reviews are deduplicated first. Class priors are uniform because Negative reviews are rare and
    would otherwise hardly ever be predicted.
    """
    deduped = deduplicate_reviews(
        reviews, "evaluation", "review_text", "reviewed_at"
    ).where(col("review_text") != "")
    is_training = has_scoring_label() & is_before(col("reviewed_at"), train_before)
    texts = materialize(
        deduped.select(
            "review_id", "evaluation", "review_text", is_training.alias("trains")
        )
    )
    log_odds = coalesce(F.sum("evidence"), lit(0)) / _FIXED_POINT_SCALE
    negative_score = 1 / (1 + exp(-log_odds))
    return (
        _extract_ngram_features(texts.where(~col("trains")))
        .join(
            broadcast(
                _fit_log_likelihood_ratios(
                    _extract_ngram_features(texts.where("trains"))
                )
            ),
            "feature",
            "left",
        )
        .groupBy("review_id", "evaluation")
        .agg(
            when(negative_score >= 0.5, NEGATIVE)
            .otherwise(POSITIVE)
            .alias("predicted_evaluation"),
            negative_score.alias("negative_score"),
        )
    )


def _extract_ngram_features(texts: DataFrame) -> DataFrame:
    """Return one hashed feature row per unigram and bigram. Bigrams capture phrases such as "not good"."""
    words = regexp_extract_all(lower("review_text"), lit(r"[^\s\p{Punct}]+"), 0)
    word = col("word")
    next_word = get("words", col("position") + 1)
    term_hashes = array(F.hash(word), F.hash(word, lit(" "), next_word))
    return (
        texts.select("review_id", "evaluation", words.alias("words"))
        .select("*", posexplode_outer("words").alias("position", "word"))
        .select("review_id", "evaluation", explode(term_hashes).alias("term"))
        .select(
            "review_id", "evaluation", pmod("term", lit(_NUM_FEATURES)).alias("feature")
        )
    )


def _fit_log_likelihood_ratios(features: DataFrame) -> DataFrame:
    """Compute each feature's Negative-to-Positive log-likelihood ratio, with add-one smoothing."""
    counts = materialize(
        features.groupBy("feature").agg(
            (count_if(is_negative()) + 1).alias("negative"),
            (count_if(~is_negative()) + 1).alias("positive"),
        )
    )
    total_count_ratio = counts.select(F.sum("negative") / F.sum("positive")).scalar()
    log_ratio = log(col("negative") / col("positive") / total_count_ratio)
    return counts.select(
        "feature", (log_ratio * _FIXED_POINT_SCALE).cast("bigint").alias("evidence")
    )
