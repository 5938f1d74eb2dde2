"""Popularity-based fallback for users with no co-occurrence recommendations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotally.operators.ratings import count_users_per_item
from cotally.operators.scoring import LIST_LENGTH
from cotally.plans.joins import materialize_lookup_table
from cotally.plans.ordering import top_k_per_group, with_row_number

PAGE_PLACES = 1024


def recommend_popular_items(
    pairs: DataFrame, users: DataFrame, n: int = LIST_LENGTH
) -> DataFrame:
    """Return the n most popular unrated items for every user in `pairs` or `users`.

    To avoid a user-item cross join, items are ranked globally by user count, and each user gets
    the first n ranks whose items they have not rated.
    """
    order_by = [F.desc("n_users"), "item_id"]
    item_ranks = materialize_lookup_table(
        with_row_number(count_users_per_item(pairs), "place", order_by)
    )
    rated_ranks = pairs.join(item_ranks, "item_id").select("user_id", "place")
    all_users = (
        pairs.select("user_id").union(users.select("user_id")).dropna().distinct()
    )
    unrated_ranks = _find_unrated_ranks(
        rated_ranks.union(all_users.withColumn("place", F.lit(0))), n
    )
    top_ranks = top_k_per_group(unrated_ranks, ["user_id"], ["place"], n)
    return top_ranks.join(item_ranks, "place").select(
        "user_id", "rank", "item_id", "n_users"
    )


def _find_unrated_ranks(rated_ranks: DataFrame, n: int) -> DataFrame:
    """Return at least each user's first n unrated ranks. Every user needs a sentinel `place` of 0.

    Ranks are split into pages so that no row holds an entire basket. A page with fewer than n
    unrated ranks has a rated one among its last n, which causes the next page to be included too.
    """
    page_size = max(PAGE_PLACES, n)
    pages = F.expr(f"sequence(place div {page_size}, (place + {n}) div {page_size})")
    paged_ranks = rated_ranks.select("user_id", "place", F.explode(pages).alias("page"))
    per_page = paged_ranks.groupBy("user_id", "page").agg(
        F.collect_list("place").alias("taken")
    )
    page_start = F.col("page") * page_size
    candidate_ranks = F.sequence(
        page_start, page_start + F.least(F.size("taken") + n, F.lit(page_size)) - 1
    )
    unrated_ranks = F.slice(F.array_except(candidate_ranks, "taken"), 1, n)
    return per_page.select("user_id", F.explode(unrated_ranks).alias("place"))
