"""Capacity-constrained allocation of one item per user, with a quota on each item."""

from functools import partial

from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotally.kernels import wishes
from cotally.operators.scoring import recommend_exact
from cotally.plans.partitions import choose_partition_count
from cotally.plans.scratch import materialize

OPTIONS_PER_TASK = 10_000_000


def allocate(pairs: DataFrame, users_per_offer: int = 50) -> DataFrame:
    """Allocate offers greedily by descending positive score, breaking ties by user and item.

    A pair becomes an offer if its user has none yet and its item is below its quota: one offer per
    `users_per_offer` users, rounded up. Returns `user_id`, `item_id`, `score` and `choice`, the
    item's rank in the user's preference list.

    Implemented with deferred acceptance (Gale and Shapley, 1962), which gives the same result and
    runs in parallel: each user proposes to their best item that would not reject them, and each
    item rejects proposals beyond its quota. At most `users_per_offer` items can reach their quota,
    which bounds the list length, the rejection table and the number of rounds. The lists stay on
    the executors as flat arrays, and each round shuffles at most one proposal per user.
    """
    n_users = pairs.select("user_id").distinct().count()
    quota = -(-n_users // users_per_offer)
    option = F.struct(F.col("rank").alias("choice"), "item_id", "score")
    preferences = recommend_exact(pairs, users_per_offer + 1).groupBy("user_id")
    preferences = materialize(
        preferences.agg(F.sort_array(F.collect_list(option)).alias("options"))
    )

    n_partitions = choose_partition_count(
        pairs.sparkSession, n_users * (users_per_offer + 1), OPTIONS_PER_TASK
    )
    packed_batches = (
        preferences.coalesce(n_partitions)
        .mapInArrow(wishes.pack_batches, "pack binary")
        .rdd
    )
    preference_arrays = (
        packed_batches.keys()
        .flatMap(wishes.unpack_lists)
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    cutoffs = {}
    try:
        while new_cutoffs := _find_rejection_cutoffs(preference_arrays, cutoffs, quota):
            cutoffs |= new_cutoffs
    finally:
        preference_arrays.unpersist()

    schema = preferences.selectExpr("user_id", "options[0] AS option").schema
    offers = preferences.mapInArrow(
        partial(wishes.first_wishes, refused=cutoffs), schema
    )
    return offers.select("user_id", "option.item_id", "option.score", "option.choice")


def _find_rejection_cutoffs(preference_arrays: RDD, refused: dict, quota: int) -> dict:
    """Return the score and user of the first rejected proposal for each item over its quota."""
    queues = preference_arrays.flatMap(
        partial(wishes.queues, refused=refused, length=quota + 1)
    )
    queues = queues.reduceByKey(partial(wishes.merged, length=quota + 1))
    over_quota = queues.filter(lambda kv: len(kv[1][0]) > quota)
    return over_quota.mapValues(
        lambda queue: (queue[0][-1], queue[1][-1])
    ).collectAsMap()
