"""Rating history as validity intervals (SCD Type 2)."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotally.operators.changes import filter_valid_changes
from cotally.operators.ratings import USER_ITEM_KEY, filter_valid_ratings
from cotally.plans.ordering import with_row_number, with_running_totals
from cotally.plans.scratch import materialize


def build_rating_history(ratings: DataFrame, changes: DataFrame) -> DataFrame:
    """Build one row per user-item pair and interval of constant `score`, with a 1-based `version`.

    Each interval covers [`valid_from`, `valid_to`), and `ended_by` is `replaced` or `withdrawn`.
    `valid_to` and `ended_by` are null while it is current. A rating takes effect on arrival. Ties
    on timestamp go to the highest `change_id`, or to the highest score if there is no change.

    Consecutive events are joined on a global row number, so no task has to hold a pair's entire
    history.
    """
    rating_events = filter_valid_ratings(ratings).selectExpr(
        *USER_ITEM_KEY, "arrived_at AS at", "score"
    )
    change_events = filter_valid_changes(changes).selectExpr(
        *USER_ITEM_KEY,
        "changed_at AS at",
        "change_id",
        "IF(withdrawn, NULL, score) AS score",
    )
    by_timestamp = rating_events.unionByName(
        change_events, allowMissingColumns=True
    ).groupBy(*USER_ITEM_KEY, "at")
    states = by_timestamp.agg(
        F.max(F.struct("change_id", "score")).score.alias("score")
    )

    states = _with_offset_state(
        with_row_number(states, "step", [*USER_ITEM_KEY, "at"]), -1
    )
    transitions = materialize(
        states.filter("NOT score <=> other_score").select(*USER_ITEM_KEY, "at", "score")
    )
    counters = {"step": F.lit(1), "version": F.col("score").isNotNull().cast("int")}
    transitions = materialize(
        with_running_totals(transitions, ["at"], counters, USER_ITEM_KEY)
    )
    end_reason = "IF(other_score IS NULL, 'withdrawn', 'replaced')"
    intervals = _with_offset_state(transitions, 1).filter("score IS NOT NULL")
    return intervals.selectExpr(
        *USER_ITEM_KEY,
        "int(version) AS version",
        "score",
        "at AS valid_from",
        "other_at AS valid_to",
        f"IF(other_at IS NULL, NULL, {end_reason}) AS ended_by",
    )


def get_ratings_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return each user-item pair's `score` as of the given timestamp."""
    not_expired = F.col("valid_to").isNull() | (F.col("valid_to") > as_of)
    return history.filter((F.col("valid_from") <= as_of) & not_expired).select(
        *USER_ITEM_KEY, "score"
    )


def _with_offset_state(states: DataFrame, offset: int) -> DataFrame:
    """Add `other_at` and `other_score` from the same pair's row at `step` + `offset` (lead/lag)."""
    shifted = states.selectExpr(
        *USER_ITEM_KEY,
        f"step - ({offset}) AS step",
        "at AS other_at",
        "score AS other_score",
    )
    return states.join(shifted, [*USER_ITEM_KEY, "step"], "left")
