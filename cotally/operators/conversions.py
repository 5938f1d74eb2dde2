"""Conversion attribution: match offered items to the user's subsequent ratings."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cotally.functions.dates import period_index, shift_timestamp
from cotally.operators.ratings import USER_ITEM_KEY

CONVERSION_WINDOW = timedelta(hours=1)


def find_first_conversions(
    offers: DataFrame, ratings: DataFrame, within: timedelta = CONVERSION_WINDOW
) -> DataFrame:
    """Find the user's first rating of each offered item, at most `within` after `requested_at`.

    Returns `request_id`, `item_id`, `rated_at`. To avoid a range join, offers and ratings are
    unioned and sorted per user, item and time bucket, and each offer takes the next rating.
    """
    period = period_index("requested_at", within)
    offer_events = offers.select(
        *USER_ITEM_KEY,
        "request_id",
        F.col("requested_at").alias("at"),
        F.explode(F.array(period, period + 1)).alias("period"),
    )
    rating_events = ratings.select(
        *USER_ITEM_KEY,
        "rated_at",
        F.col("rated_at").alias("at"),
        period_index("rated_at", within).alias("period"),
    )
    lookahead_window = Window.partitionBy(*USER_ITEM_KEY, "period").orderBy(
        F.desc("at")
    )
    return (
        offer_events.unionByName(rating_events.distinct(), allowMissingColumns=True)
        .withColumn("rated_at", F.min("rated_at").over(lookahead_window))
        .filter(
            F.col("request_id").isNotNull()
            & (F.col("rated_at") <= shift_timestamp("at", within))
        )
        .groupBy("request_id", "item_id")
        .agg(F.min("rated_at").alias("rated_at"))
    )


def summarize_conversions(requests: DataFrame, conversions: DataFrame) -> DataFrame:
    """Return the converted item count and first conversion time for each distinct `request_id`."""
    joined = (
        requests.select("request_id").distinct().join(conversions, "request_id", "left")
    )
    return joined.groupBy("request_id").agg(
        F.count_distinct("item_id").alias("n_converted"),
        F.min("rated_at").alias("first_rated_at"),
    )
