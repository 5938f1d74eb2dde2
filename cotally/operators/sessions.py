"""Sessionize each user's ratings by inactivity gap.

An activity DataFrame has `user_id`, `item_id`, `n_ratings` and a `first_at` to `last_at` interval
known to lie within one session. Time is bucketed into slots the length of the gap. A user's rows
that start in the same slot share a session, so only one row per user and slot needs to be sorted.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cotally.functions.dates import period_index, shift_timestamp
from cotally.operators.ratings import USER_ITEM_KEY, filter_valid_ratings
from cotally.plans.joins import lookup
from cotally.plans.scratch import materialize

SESSION_GAP = timedelta(minutes=30)
SESSION_KEY = ["user_id", "first_at", "last_at"]


def aggregate_activity(ratings: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Aggregate valid ratings with a non-null `rated_at` to one row per user, item and time slot."""
    timestamped = filter_valid_ratings(ratings).filter(F.col("rated_at").isNotNull())
    return (
        timestamped.groupBy(*USER_ITEM_KEY, period_index("rated_at", gap).alias("slot"))
        .agg(
            F.min("rated_at").alias("first_at"),
            F.max("rated_at").alias("last_at"),
            F.count("*").alias("n_ratings"),
        )
        .drop("slot")
    )


def extend_sessions(
    existing: DataFrame, new: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Return the existing and new rows of every session that contains new activity.

    Adds `is_new` and the session bounds, `opened_at` and `closed_at`. Sessions are separated by
    inactivity longer than `gap`, so new activity may merge two existing sessions.
    """
    existing = existing.withColumn("is_new", F.lit(False))
    new = new.withColumn("is_new", F.lit(True))
    activity = existing.unionByName(new).withColumn(
        "slot", period_index("first_at", gap)
    )
    slots = activity.groupBy("user_id", "slot").agg(
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.max("is_new").alias("is_new"),
    )
    user_window = Window.partitionBy("user_id").orderBy("slot")
    previous_end = F.max("last_at").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = slots.withColumn(
        "after_pause", F.col("first_at") > shift_timestamp(previous_end, gap)
    )
    sessionized = flagged.withColumn(
        "session", F.count_if("after_pause").over(user_window)
    )
    session_window = Window.partitionBy("user_id", "session")
    session_bounds = sessionized.select(
        "user_id",
        "slot",
        F.min("first_at").over(session_window).alias("opened_at"),
        F.max("last_at").over(session_window).alias("closed_at"),
        F.max("is_new").over(session_window).alias("touched"),
    )
    return lookup(activity, session_bounds.filter("touched"), ["user_id", "slot"]).drop(
        "slot", "touched"
    )


def build_session_baskets(sessionized: DataFrame) -> DataFrame:
    """Aggregate the output of `extend_sessions` to activity with one row per session and item."""
    activity = sessionized.withColumns(
        {"first_at": F.col("opened_at"), "last_at": F.col("closed_at")}
    )
    return activity.groupBy(*SESSION_KEY, "item_id").agg(
        F.sum("n_ratings").alias("n_ratings")
    )


def summarize_sessions(baskets: DataFrame) -> DataFrame:
    """Count the ratings and distinct items in each session."""
    return baskets.groupBy(*SESSION_KEY).agg(
        F.sum("n_ratings").alias("n_ratings"), F.count("*").alias("n_items")
    )


def build_session_pairs(ratings: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Build rating pairs that treat each session as a separate `user_id`."""
    activity = materialize(aggregate_activity(ratings, gap))
    baskets = build_session_baskets(extend_sessions(activity.limit(0), activity, gap))
    return baskets.select(
        F.struct("user_id", "first_at").alias("user_id"), "item_id", "n_ratings"
    )
