"""Restaurant scores adjusted for reviewer bias."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence

from platescore.functions.scoring import average_points
from platescore.operators.partitioning import with_salt
from platescore.operators.summary import roll_up, summarize
from platescore.sources.scratch import materialize

_ITERATIONS_PER_PLAN = 5


def compute_adjusted_scores(
    reviews: DataFrame,
    iterations: int = 10,
    prior_reviews: float = 5,
    max_pairs_per_salt: int = 100_000,
) -> DataFrame:
    """Return each restaurant's raw average and its adjusted score (global mean plus restaurant effect).

    Signed points are modelled as the global mean plus a reviewer effect and a restaurant effect. The effects are
    fitted alternately, each shrunk toward zero by ``prior_reviews`` pseudo-observations. Reviews are
    pre-aggregated by reviewer and restaurant, and the iterations run on those pairs, with hot keys salted.
    """
    if iterations < 1:
        raise ValueError("At least one iteration is needed.")
    valid_reviews = reviews.dropna(subset=["reviewer_id", "restaurant_id"])
    totals = materialize(summarize(valid_reviews, "reviewer_id", "restaurant_id"))
    global_mean = roll_up(totals).select(average_points()).first()[0] or 0.0
    centered_score = col("score") - col("total_reviews") * global_mean
    pairs = totals.select(
        "reviewer_id", "restaurant_id", "total_reviews", centered_score.alias("excess")
    )
    for key, other_key in (
        ("reviewer_id", "restaurant_id"),
        ("restaurant_id", "reviewer_id"),
    ):
        pairs = with_salt(pairs, f"{key}_salt", key, other_key, max_pairs_per_salt)
    pairs = materialize(pairs)

    pairs_with_effects = pairs.withColumn("effect", lit(0.0))
    for iteration in range(1, iterations + 1):
        reviewer_effects = _fit_effects(
            pairs_with_effects, "reviewer_id", prior_reviews
        )
        restaurant_effects = _fit_effects(
            _join_effects(pairs, reviewer_effects, "reviewer_id"),
            "restaurant_id",
            prior_reviews,
        )
        if iteration % _ITERATIONS_PER_PLAN == 0:
            restaurant_effects = materialize(restaurant_effects)
        pairs_with_effects = _join_effects(pairs, restaurant_effects, "restaurant_id")
    return (
        roll_up(totals, "restaurant_id")
        .join(restaurant_effects, "restaurant_id")
        .withColumns(
            {
                "avg_points": average_points(),
                "adjusted_points": global_mean + col("effect"),
            }
        )
        .select("restaurant_id", "total_reviews", "avg_points", "adjusted_points")
    )


def _fit_effects(
    pairs_with_effects: DataFrame, key: str, prior_reviews: float
) -> DataFrame:
    """Fit one effect per ``key`` on the residuals after subtracting the other factor's ``effect``."""
    residual_sum = F.sum(col("excess") - col("total_reviews") * col("effect"))
    effect = residual_sum / (F.sum("total_reviews") + prior_reviews)
    return pairs_with_effects.groupBy(key).agg(
        effect.alias("effect"), F.max(f"{key}_salt").alias("last_salt")
    )


def _join_effects(pairs: DataFrame, effects: DataFrame, key: str) -> DataFrame:
    """Join effects to pairs on the salted key.

    Within one plan Spark shuffles the pairs once per key, and a shuffle hash join avoids sorting them each time.
    """
    salted_effects = effects.select(
        key, "effect", explode(sequence(lit(0), "last_salt")).alias(f"{key}_salt")
    )
    return pairs.join(salted_effects.hint("shuffle_hash"), [key, f"{key}_salt"])
