"""Logistic regression for the probability that a user rates an offered candidate within an hour.

Features are point-in-time correct: they use only data that had arrived by the time of the request,
which avoids training-serving skew.
"""

from dataclasses import dataclass
from datetime import timedelta
from math import log
from typing import Self

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cotally.functions.dates import shift_timestamp, utc_date
from cotally.functions.vectors import dot
from cotally.models.base import TableModel
from cotally.operators.backtest import (
    CHOICE_KEY,
    audience_sizes_as_of,
    rating_history_as_of,
)
from cotally.operators.candidates import offers
from cotally.operators.conversions import find_first_conversions
from cotally.operators.ratings import (
    USER_ITEM_KEY,
    aggregate_rating_pairs,
    filter_valid_ratings,
)
from cotally.plans.joins import lookup, materialize_lookup_table
from cotally.plans.scratch import materialize

# Lookback window of each feature that flags whether the user rated anything before the request.
ACTIVITY_WINDOWS = {
    "just_active": timedelta(minutes=10),
    "lately_active": timedelta(hours=1),
}

# Log-odds are clipped to this bound so that a probability is never exactly 0 or 1.
_MAX_LOG_ODDS = 20.0


def build_conversion_examples(requests: DataFrame, ratings: DataFrame) -> DataFrame:
    """Build one labelled example per request and offered item, skipping requests without a user.

    Returns `request_id`, `item_id`, `requested_at`, `features` and `converted`. The features cover
    the candidate count, whether the user has rated the item or was recently active, and the item's
    popularity and affinity to the user's rated items, both raw and relative to the request mean.
    """
    ratings = filter_valid_ratings(ratings)
    examples = offers(requests.filter("user_id IS NOT NULL"), "requested_at")
    examples = materialize(examples.withColumn("day", utc_date("requested_at")))
    first_ratings = aggregate_rating_pairs(
        ratings, first_at=F.min("arrived_at")
    ).select(*USER_ITEM_KEY, "first_at")
    first_ratings = materialize(first_ratings)

    conversions = find_first_conversions(
        examples, ratings.filter("rated_at IS NOT NULL")
    )
    enriched = lookup(
        examples, _compute_affinity_features(examples, first_ratings), CHOICE_KEY
    ).join(first_ratings, USER_ITEM_KEY, "left")
    enriched = enriched.join(conversions, ["request_id", "item_id"], "left")
    for name, lookback in ACTIVITY_WINDOWS.items():
        enriched = enriched.join(
            _requests_with_recent_activity(examples, ratings, lookback, name),
            "request_id",
            "left",
        )

    request_window = Window.partitionBy("request_id")
    metrics = ["popularity", "surprise", "cosine"]
    features = F.array(
        F.ln(F.count("*").over(request_window)),
        F.expr("double((first_at <= requested_at) IS TRUE)"),
        *(F.col(name).isNotNull().cast("double") for name in ACTIVITY_WINDOWS),
        F.col("is_new").cast("double"),
        *metrics,
        *(F.col(name) - F.avg(name).over(request_window) for name in metrics),
    )
    converted = F.col("rated_at").isNotNull().alias("converted")
    return materialize(
        enriched.select(
            "request_id",
            "item_id",
            "requested_at",
            features.alias("features"),
            converted,
        )
    )


def _compute_affinity_features(
    examples: DataFrame, first_ratings: DataFrame
) -> DataFrame:
    """Compute popularity and affinity per distinct user, candidate and day from earlier days."""
    daily_ratings = first_ratings.select(
        *USER_ITEM_KEY, utc_date("first_at").alias("day")
    )
    history = rating_history_as_of(
        examples,
        daily_ratings.withColumns({"n_ratings": F.lit(1), "rating": F.lit(1.0)}),
    )
    history = materialize(history.select(*CHOICE_KEY, "rated_item", "co"))
    item_days = examples.select("item_id", "day").union(
        history.select("rated_item", "day")
    )
    audiences = materialize_lookup_table(audience_sizes_as_of(item_days, daily_ratings))
    total_users = audience_sizes_as_of(
        *(df.withColumn("item_id", F.lit("")) for df in (examples, daily_ratings))
    )
    mean_affinities = (
        history.join(audiences, ["item_id", "day"], "left")
        .join(audiences.toDF("rated_item", "day", "n_raters"), ["rated_item", "day"])
        .transform(lookup, total_users.selectExpr("day", "n_users AS crowd"), "day")
        .fillna(0, ["co", "n_users"])
        .groupBy(*CHOICE_KEY)
        .agg(
            F.expr("avg(ln((co + 1) / (n_users / crowd * n_raters + 1))) AS surprise"),
            F.expr("avg(co / sqrt(n_users + 1) / sqrt(n_raters + 1)) AS cosine"),
        )
    )
    features = (
        examples.select(*CHOICE_KEY)
        .distinct()
        .join(audiences, ["item_id", "day"], "left")
    )
    features = features.join(mean_affinities, CHOICE_KEY, "left").selectExpr(
        *CHOICE_KEY,
        "cosine IS NULL AS is_new",
        "log1p(n_users) AS popularity",
        "surprise",
        "cosine",
    )
    return features.fillna(0.0)


def _requests_with_recent_activity(
    examples: DataFrame, ratings: DataFrame, lookback: timedelta, flag_col: str
) -> DataFrame:
    """Return the requests made within `lookback` after any rating by the same user arrived."""
    dummy_item = F.lit("").alias("item_id")
    window_start = shift_timestamp("requested_at", -lookback)
    shifted_requests = examples.select(
        "request_id", "user_id", dummy_item, window_start.alias("requested_at")
    ).distinct()
    arrivals = ratings.select(
        "user_id", dummy_item, F.col("arrived_at").alias("rated_at")
    )
    return find_first_conversions(shifted_requests, arrivals, lookback).selectExpr(
        "request_id", f"true AS {flag_col}"
    )


@dataclass(frozen=True)
class ConversionModel(TableModel):
    """Logistic regression model of conversion probability.

    `coefficients` has one row with the `intercept` and feature `weights`, both null if untrained.
    """

    coefficients: DataFrame

    @classmethod
    def fit(cls, examples: DataFrame) -> Self:
        """Train on the output of `build_conversion_examples`.

        If all examples have the same label, only the base rate is learned.
        """
        n_examples, n_converted = examples.agg(
            F.count("*"), F.count_if("converted")
        ).first()
        if 0 < n_converted < n_examples:
            labelled = examples.select(
                array_to_vector("features"), F.col("converted").cast("double")
            )
            regression = LogisticRegression(regParam=1e-3, maxIter=25)
            fitted = regression.fit(labelled.toDF("features", "label"))
            row = fitted.intercept, fitted.coefficients.toArray().tolist()
        else:
            row = (
                log((n_converted + 1) / (n_examples - n_converted + 1))
                if n_examples
                else None
            ), None
        schema = "intercept double, weights array<double>"
        return cls(examples.sparkSession.createDataFrame([row], schema))

    def predict(self, examples: DataFrame) -> DataFrame:
        """Add each example's conversion `probability`; null if the model had no training data."""
        intercept, weights = self.coefficients.first()
        if intercept is None:
            return examples.withColumn("probability", F.lit(None).cast("double"))
        log_odds = intercept + (
            dot("features", F.lit(weights)) if weights else F.lit(0.0)
        )
        clipped = F.greatest(
            F.lit(-_MAX_LOG_ODDS), F.least(log_odds, F.lit(_MAX_LOG_ODDS))
        )
        return examples.withColumn("probability", 1 / (1 + F.exp(-clipped)))
