"""Point-in-time backtesting: replay each request using only ratings that arrived before its day.

Nothing is rebuilt per day. Co-occurrence counts and audience sizes are stored as daily increments,
and a running sum gives their values on only the requested days.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cotally.functions.dates import utc_date
from cotally.kernels.packs import deal
from cotally.kernels.running import totals_before
from cotally.operators.candidates import offers
from cotally.operators.conversions import find_first_conversions
from cotally.operators.cooccurrence import CELL
from cotally.operators.ratings import USER_ITEM_KEY, filter_valid_ratings
from cotally.plans.joins import (
    self_join_by_key,
    grid_join,
    lookup,
    materialize_lookup_table,
)
from cotally.plans.partitions import hash_bucket, choose_partition_count
from cotally.plans.scratch import materialize

CHOICE_KEY = [*USER_ITEM_KEY, "day"]

INCREMENTS_PER_TASK = 1_500_000


def replay_requests(requests: DataFrame, ratings: DataFrame) -> DataFrame:
    """Evaluate the recommender and a popularity baseline on historical requests.

    Returns one row per request with a user and an unrated candidate: `request_id`, the top-scoring
    `item_id`, its `score`, `hit` (whether the user rated it within an hour), the `popular_item`
    with the most users, and its `popular_hit`. Ties go to the candidate listed first.
    """
    ratings = filter_valid_ratings(ratings)
    daily_ratings = ratings.groupBy(*USER_ITEM_KEY, utc_date("arrived_at").alias("day"))
    daily_ratings = materialize(
        daily_ratings.agg(
            F.count("*").alias("n_ratings"), F.max("score").alias("rating")
        )
    )
    first_ratings = daily_ratings.groupBy(*USER_ITEM_KEY).agg(
        F.min("day").alias("first_day")
    )

    offered = offers(requests.filter("user_id IS NOT NULL"), "requested_at")
    offered = offered.withColumn("day", utc_date("requested_at")).join(
        first_ratings, USER_ITEM_KEY, "left"
    )
    candidates = materialize(offered.filter("first_day IS NULL OR first_day >= day"))

    scores = (
        rating_history_as_of(candidates, daily_ratings)
        .groupBy(*CHOICE_KEY)
        .agg(F.expr("sum(rating * co) AS score"))
    )
    hits = find_first_conversions(candidates, ratings.filter("rated_at IS NOT NULL"))
    labelled = (
        lookup(candidates, scores, CHOICE_KEY, "left")
        .transform(
            lookup,
            audience_sizes_as_of(candidates, daily_ratings),
            ["item_id", "day"],
            "left",
        )
        .join(hits, ["request_id", "item_id"], "left")
        .fillna(0, ["score", "n_users"])
    )

    def select_top_by(metric: str) -> Column:
        hit = F.col("rated_at").isNotNull().alias("hit")
        return F.max(F.struct(metric, -F.col("position"), "item_id", hit))

    top_scored = select_top_by("score")
    most_popular = select_top_by("n_users")
    return labelled.groupBy("request_id").agg(
        *(top_scored[name].alias(name) for name in ("item_id", "score", "hit")),
        most_popular.item_id.alias("popular_item"),
        most_popular.hit.alias("popular_hit"),
    )


def audience_sizes_as_of(lookup_keys: DataFrame, daily_ratings: DataFrame) -> DataFrame:
    """Count the `n_users` who had rated each `item_id` in `lookup_keys` before its `day`.

    Keys with no earlier ratings are omitted.
    """
    first_ratings = daily_ratings.groupBy(*USER_ITEM_KEY).agg(F.min("day").alias("day"))
    increments = first_ratings.groupBy("item_id", "day").count()
    item_days = (
        lookup_keys.select("item_id", "day")
        .distinct()
        .withColumn("is_asked", F.lit(True))
    )
    # An item has at most two rows per day, so window partitions stay small.
    running_window = Window.partitionBy("item_id").orderBy(
        "day", F.desc_nulls_last("is_asked")
    )
    combined = item_days.unionByName(increments, allowMissingColumns=True)
    totals = combined.withColumn("n_users", F.sum("count").over(running_window)).filter(
        "is_asked"
    )
    return totals.select("item_id", "day", "n_users").dropna()


def rating_history_as_of(candidates: DataFrame, daily_ratings: DataFrame) -> DataFrame:
    """Join each distinct `CHOICE_KEY` to its user's `rated_item` and `rating` rows before that day.

    `daily_ratings` holds `n_ratings` and the highest `rating` per user, item and `day`. In the
    result, `co` is the two items' co-occurrence count before that day, or null.
    """
    user_days = candidates.selectExpr("user_id", "day AS asked_on").distinct()
    history = grid_join(user_days, daily_ratings, ["user_id"]).filter("day < asked_on")
    history = history.groupBy(
        "user_id", F.expr("asked_on AS day"), F.expr("item_id AS rated_item")
    )
    history = materialize(history.agg(F.max("rating").alias("rating")))
    terms = grid_join(
        candidates.select(*CHOICE_KEY).distinct(), history, ["user_id", "day"]
    )
    terms = materialize(terms.select(*CHOICE_KEY, "rated_item", "rating"))
    cell_key = (
        F.least("item_id", "rated_item"),
        F.greatest("item_id", "rated_item"),
        F.col("day"),
    )

    # Two ratings start to co-occur on the day that the later one arrives.
    entries = daily_ratings.select(
        "user_id", F.struct("item_id", "day").alias("entry"), "n_ratings"
    )
    increments = self_join_by_key(entries, "user_id").selectExpr(
        "entry_a.item_id AS item_a",
        "entry_b.item_id AS item_b",
        "greatest(entry_a.day, entry_b.day) AS day",
        "n_ratings_a * n_ratings_b AS added",
    )
    counts_per_user = daily_ratings.groupBy("user_id").agg(F.count("*").alias("n"))
    (n_increments,) = counts_per_user.agg(
        F.expr("coalesce(sum(n * (n - 1) DIV 2), 0)")
    ).first()
    cells = _cooccurrences_as_of(
        terms.select(*cell_key).toDF(*CELL, "day"),
        increments,
        n_increments + terms.count(),
    )
    cells = materialize_lookup_table(cells.withColumnRenamed("day", "cell_day"))
    join_condition = [
        key_expr == F.col(name)
        for key_expr, name in zip(cell_key, [*CELL, "cell_day"], strict=True)
    ]
    return terms.join(cells, join_condition, "left").select(*terms.columns, "co")


def _cooccurrences_as_of(
    lookup_keys: DataFrame, increments: DataFrame, n_rows: int
) -> DataFrame:
    """Sum `added` over earlier days, if any, as `co` for each cell and `day` in `lookup_keys`.

    Both inputs, `n_rows` in total, are shuffled once in compressed batches. Each batch has at most
    one row per cell and day, so a popular cell does not become a hot key.
    """
    n_partitions = choose_partition_count(
        lookup_keys.sparkSession, n_rows, INCREMENTS_PER_TASK
    )
    combined = lookup_keys.selectExpr(
        *CELL, "day", "1L AS asked", "bigint(NULL) AS added"
    )
    combined = combined.union(increments.selectExpr(*CELL, "day", "0L", "added"))
    schema = combined.selectExpr(*CELL, "day", "added AS total").schema.toNullable()
    return (
        combined.withColumn("part", hash_bucket(CELL, n_partitions))
        .mapInArrow(partial(deal, amounts=["asked", "added"]), "part int, pack binary")
        .repartitionById(n_partitions, "part")
        .mapInArrow(partial(totals_before, key=CELL), schema)
        .withColumnRenamed("total", "co")
    )
