"""Near-duplicate document detection using an exact Jaccard similarity join on word shingles.

1. Deduplicate identical texts and compute PartEnum signatures for each distinct text.
2. Drop texts that share too few signatures to have a match. The rest keep their rarest signatures,
   and texts with the same signature form a bucket.
3. Verify each text against its leader, the most typical text in its buckets. This alone connects
   most of a near-duplicate group, however large, with one comparison per member.
4. Verify buckets that still contain several groups in tiles of bounded size, and only where a
   link would merge two groups. Candidate pairs are never materialized as rows.

Near duplicates share almost all their signatures, so texts are partitioned into shards of bounded
size and bucket aggregates are sent once per shard rather than once per member.
"""

import sys
from collections.abc import Callable
from itertools import count
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cotally.llm.arrays import (
    flatten_binary_array,
    flatten_list_array,
    lists,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
    run_start_mask,
)
from cotally.llm.batches import map_texts, to_utf8_bytes
from cotally.llm.corpus import (
    distinct_texts,
    run_with_shuffle_cleanup,
    task_count,
    text_key,
)
from cotally.llm.partenum import PartEnum
from cotally.llm.sieve import find_duplicate_entries
from cotally.operators.graphs import find_connected_components
from cotally.plans.joins import lookup, materialize_lookup_table
from cotally.plans.partitions import hash_bucket, explode_buckets, repartition_by_keys
from cotally.plans.scratch import materialize

SHINGLE_WORDS = 5
MIN_PERCENT = 80

# Target shingle count for one side of a tile. Each text adds `_TEXT_OVERHEAD` to its own count.
BLOCK_SHINGLES = 2**19
_TEXT_OVERHEAD = 256

# Target shingle count per shard, including the same per-text overhead.
SHARD_SHINGLES = 2**20

# Per-pass growth factor for the number of blocks probed by texts outside a pool's main label.
_WIDENING = 16

# Bitmap size for `_prefilter_by_id_bitmap`. A fuller bitmap only causes more false positives.
_FILTER_BITS = 2**24

_TILE = ["leader", "probe_block", "block"]
_MEMBER = ["shard", "text_id", "oddness", "weight", "signatures"]


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = MIN_PERCENT
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `component_id` for every row.

    Text is split into words on ASCII whitespace, with A to Z lowercased. Its shingle set contains
    the distinct n-grams of `shingle_words` words, or the whole sequence if it is shorter. Two rows
    are linked if their Jaccard similarity is at least `percent` percent, and `component_id` is the
    smallest id in the connected component. Null or blank texts are never linked, even to each
    other. Rows that share an id are still compared by their own text, and a null id is never the
    smallest.
    """
    grouped = lookup(
        _select_text_keys(docs),
        _build_duplicate_groups(docs, PartEnum(shingle_words, percent)),
        "text_key",
    )
    component_id_expr = "IF(n_shingles = 0, doc_id, component_id) AS component_id"
    return grouped.selectExpr("doc_id", "n_shingles", component_id_expr)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = MIN_PERCENT
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each of the `near_duplicate_groups`.

    Ties are broken by the smallest text digest, and repeated rows are deduplicated. Null or blank
    texts form singleton groups, so they are all kept.
    """

    def row_key(text_digest: Column, id_column: str) -> Column:
        """Build a key that includes the id, so copies of one text do not skew a single task."""
        return F.concat(text_digest, to_utf8_bytes(F.col(id_column))).alias("key")

    representatives = _build_duplicate_groups(
        docs, PartEnum(shingle_words, percent)
    ).where("is_first")
    representatives = representatives.select(
        row_key(F.col("text_key"), "component_id"), "is_first"
    )
    rows = docs.select(
        row_key(text_key(F.col("text")), "doc_id"), F.struct("*").alias("row")
    )
    rows = lookup(rows.dropDuplicates(["key"]), representatives, "key", "left")
    return rows.where(r"is_first OR (row.text RLIKE '\\S') IS NOT TRUE").select("row.*")


def similar_pairs(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = MIN_PERCENT
) -> DataFrame:
    """Return the links behind `near_duplicate_groups`: `doc_a` < `doc_b` and their `similarity`.

    Each text is represented by its smallest id. Every link between two distinct texts is listed,
    and exact duplicates are linked only to their representative. Rows with a null id are ignored.
    A group of n near duplicates can have n * n / 2 links, so prefer the groups where they suffice.
    """
    spark = docs.sparkSession
    scheme = PartEnum(shingle_words, percent)
    docs = docs.where("doc_id IS NOT NULL")

    def build_pairs() -> DataFrame:
        texts, sets = _texts_and_candidates(docs, scheme)
        tile_assignments = _seats(
            _pool_by_leader(materialize(_shared_bucket_members(sets)))
        )
        links = _verify(sets, tile_assignments, percent, every_link=True)
        for end in ("source", "target"):
            ids = texts.selectExpr(f"text_id AS {end}", f"first_doc AS {end}_doc")
            links = lookup(links, ids, end)
        pair_exprs = (
            "least(source_doc, target_doc) AS doc_a",
            "greatest(source_doc, target_doc) AS doc_b",
        )
        duplicated_texts = texts.where("copies > 1 AND n_shingles > 0").select(
            "text_key", "first_doc"
        )
        exact_pairs = lookup(
            _select_text_keys(docs), duplicated_texts, "text_key"
        ).selectExpr("first_doc", "doc_id", "1D")
        return (
            links.selectExpr(*pair_exprs, "similarity")
            .union(exact_pairs)
            .where("doc_a < doc_b")
            .distinct()
        )

    return run_with_shuffle_cleanup(spark, build_pairs)


def _select_text_keys(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", text_key(F.col("text")).alias("text_key"))


def _texts_and_candidates(
    docs: DataFrame, scheme: PartEnum
) -> tuple[DataFrame, DataFrame]:
    profile = map_texts(
        F.col("text"), scheme.profile, "n_shingles long, min_shared long"
    )
    texts = distinct_texts(docs).withColumn("profile", profile)
    texts = materialize(texts.select("*", "profile.*").drop("profile"))
    return texts, run_with_shuffle_cleanup(
        docs.sparkSession, lambda: _find_candidates(texts, scheme)
    )


def _build_duplicate_groups(docs: DataFrame, scheme: PartEnum) -> DataFrame:
    """Return `n_shingles`, `component_id` and `is_first` (group representative) per `text_key`."""
    spark = docs.sparkSession

    def build_groups() -> DataFrame:
        texts, sets = _texts_and_candidates(docs, scheme)
        texts = texts.select("text_id", "text_key", "n_shingles", "first_doc")
        labelled = texts.join(
            _label_components(sets, scheme.percent), "text_id", "left"
        )
        labelled = materialize(
            labelled.withColumn("label", F.coalesce("label", "text_id"))
        )
        sort_key = F.struct(F.isnull("first_doc"), "first_doc", "text_key")
        representatives = labelled.groupBy("label").agg(F.min(sort_key).alias("first"))
        return lookup(labelled, representatives, "label").selectExpr(
            "text_key",
            "n_shingles",
            "first.first_doc AS component_id",
            "first.text_key = text_key AS is_first",
        )

    return run_with_shuffle_cleanup(spark, build_groups)


def _find_candidates(texts: DataFrame, scheme: PartEnum) -> DataFrame:
    """Apply `PartEnum.rarest` to texts that may have a match, and add `weight` and `shard`."""
    n_texts, n_shingles = texts.selectExpr(
        "count(*)", "coalesce(sum(n_shingles), 0)"
    ).first()
    n_shards = ceil((n_shingles + n_texts * _TEXT_OVERHEAD) / SHARD_SHINGLES)
    shard = hash_bucket(
        ["text_id"], max(n_shards, task_count(texts.sparkSession))
    ).alias("shard")

    postings = find_duplicate_entries(
        texts.select("text_id", "text"),
        scheme.postings,
        {"signature": np.int64, "text_id": np.int64},
        key=["signature"],
        expected=n_shingles,
    )
    shared = postings.groupBy("text_id").agg(
        F.collect_list("signature").alias("shared")
    )
    candidates = shared.join(texts.select("text_id", "min_shared"), "text_id")
    candidates = materialize(candidates.where("size(shared) >= min_shared"))

    members = candidates.select(shard, F.col("shared").alias("signatures"))
    sets = _apply_per_shard(
        _prefilter_by_id_bitmap(texts.select(shard, "text_id", "text"), candidates),
        _aggregate_buckets(members, F.count("*").alias("frequency")).where(
            "frequency > 1"
        ),
        lambda texts, signature_counts: pa.Table.from_batches(
            scheme.rarest(texts, signature_counts)
        ),
        "text_id long, shingles binary, signatures array<long>, oddness double",
    )
    weight = F.length("shingles") / 8 + _TEXT_OVERHEAD
    return sets.where("size(signatures) > 0").select("*", weight.alias("weight"), shard)


def _repartition_by_shard(df: DataFrame) -> DataFrame:
    return df.repartitionById(task_count(df.sparkSession), "shard")


def _aggregate_buckets(members: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate members by `signature`, emitting the result once per `shard` that has a member.

    Each shard is partially aggregated before the shuffle, so a bucket receives at most one row per
    shard, however many texts it contains.
    """
    postings = _repartition_by_shard(members).withColumn(
        "signature", F.explode("signatures")
    )
    buckets = postings.groupBy("signature").agg(
        F.collect_set("shard").alias("shards"), *aggregates
    )
    return buckets.withColumn("shard", F.explode("shards")).drop("shards")


def _apply_per_shard(
    texts: DataFrame,
    buckets: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup texts with their `_aggregate_buckets` rows by shard and apply `func` to each shard."""
    grouped_texts, grouped_buckets = (
        _repartition_by_shard(df).groupBy("shard") for df in (texts, buckets)
    )
    return grouped_texts.cogroup(grouped_buckets).applyInArrow(func, schema)


def _prefilter_by_id_bitmap(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """Drop most `texts` whose `text_id` is not in `ids`, to avoid shuffling these large rows.

    The ids are hashed into a bitmap of bounded size, so it can be broadcast for any corpus.
    """
    bit_index = hash_bucket(["text_id"], _FILTER_BITS)
    word_index = F.shiftright(bit_index, 6)
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index % 64)
    bitmap = materialize(
        ids.groupBy(word_index.alias("word")).agg(F.bit_or(bit_mask).alias("bits"))
    )
    is_bit_set = (word_index == F.col("word")) & (
        F.col("bits").bitwiseAND(bit_mask) != 0
    )
    return texts.join(F.broadcast(bitmap), is_bit_set, "left_semi")


def _label_components(sets: DataFrame, percent: int) -> DataFrame:
    """Assign each candidate `text_id` a `label`: the id of one text in its connected component."""
    members = sets.select(*_MEMBER)
    labels = materialize(_init_labels_from_leaders(sets, percent))
    for iteration in count():
        max_blocks = _WIDENING**iteration
        unresolved = materialize(
            _unresolved_bucket_members(members.join(labels, "text_id"))
        )
        pool_members = materialize(_pool_by_leader(unresolved))
        largest_pool_blocks = pool_members.agg(F.max("n_blocks")).first()[0]
        if largest_pool_blocks is None:
            return labels
        components = find_connected_components(
            _verify(sets, _seats(pool_members, max_blocks), percent)
        )
        labels = lookup(labels, components.toDF("label", "joined"), "label", "left")
        labels = materialize(
            labels.selectExpr("text_id", "coalesce(joined, label) AS label")
        )
        if largest_pool_blocks <= max_blocks:
            return labels
        # A pool within the block limit is fully verified, even if it still has several labels.
        pending_leaders = (
            pool_members.where(F.col("n_blocks") > max_blocks)
            .select("leader")
            .distinct()
        )
        members = lookup(unresolved, pending_leaders, "leader", "left_semi").select(
            *_MEMBER
        )


def _init_labels_from_leaders(sets: DataFrame, percent: int) -> DataFrame:
    """Label each text with its most typical bucket leader if they match, else with its own id."""
    followers = _shared_bucket_members(sets).groupBy("text_id", "weight")
    followers = followers.agg(
        F.min(F.struct("leader_oddness", "leader")).leader.alias("leader")
    )
    followers = materialize(followers.where("leader != text_id"))
    # With a single probe, small blocks are cheap and spread a large group across many tasks.
    n_blocks = _n_blocks(_WIDENING * F.sum("weight"))
    block_counts = materialize_lookup_table(
        followers.groupBy("leader").agg(n_blocks.alias("n_blocks"))
    )
    targets = followers.join(block_counts, "leader").withColumn(
        "block", _assign_block("n_blocks")
    )
    probes = block_counts.selectExpr("*", "leader AS text_id")
    probes = probes.withColumn("block", explode_buckets(F.col("n_blocks")))
    tile_assignments = _union_probes_and_targets(
        probes, targets, ["leader", "block", "text_id"]
    )
    tile_assignments = tile_assignments.withColumns(
        {"label": F.col("text_id"), "probe_block": F.lit(0)}
    )
    links = _verify(sets, tile_assignments, percent).selectExpr(
        "source AS leader", "target AS text_id"
    )
    labels = sets.select("text_id").join(links, "text_id", "left")
    return labels.selectExpr("text_id", "coalesce(leader, text_id) AS label")


def _shared_bucket_members(sets: DataFrame) -> DataFrame:
    """Return `_unresolved_bucket_members` with every text treated as its own group."""
    return _unresolved_bucket_members(
        sets.select(*_MEMBER, F.col("text_id").alias("label"))
    )


def _unresolved_bucket_members(members: DataFrame) -> DataFrame:
    """Return the members of buckets with several labels, one row per member and `leader`.

    A bucket's leader is its most typical text. A row keeps only its leader's bucket `signatures`.
    """
    buckets = _aggregate_buckets(
        members,
        F.min(F.struct("oddness", "text_id")).text_id.alias("leader"),
        F.min("oddness").alias("leader_oddness"),
        (F.min("label") != F.max("label")).alias("is_open"),
    )
    return _apply_per_shard(
        members,
        buckets.where("is_open").drop("is_open"),
        _split_by_leader,
        "shard int, text_id long, oddness double, weight double, label long, "
        "leader long, leader_oddness double, signatures array<long>",
    )


def _split_by_leader(members: pa.Table, buckets: pa.Table) -> pa.Table:
    """Group each member's signatures by their bucket's leader, and drop those without a bucket."""
    signatures, offsets = flatten_list_array(members["signatures"].combine_chunks())
    member_idx = offsets_to_row_indices(offsets)
    leaders = buckets["leader"].to_numpy()
    bucket_idx = pd.Index(buckets["signature"].to_numpy()).get_indexer(signatures)
    matched = np.flatnonzero(bucket_idx >= 0)
    matched = matched[np.lexsort((leaders[bucket_idx[matched]], member_idx[matched]))]
    member_idx = member_idx[matched]
    bucket_idx = bucket_idx[matched]
    group_starts = np.flatnonzero(
        run_start_mask(member_idx) | run_start_mask(leaders[bucket_idx])
    )
    rows = members.drop_columns("signatures").take(member_idx[group_starts])
    for name in ("leader", "leader_oddness"):
        rows = rows.append_column(name, buckets[name].take(bucket_idx[group_starts]))
    return rows.append_column(
        "signatures",
        [lists(signatures[matched], np.append(group_starts, len(matched)))],
    )


def _pool_by_leader(members: DataFrame) -> DataFrame:
    """Combine the texts of all buckets with the same `leader` into one pool.

    Adds the pool's `n_blocks`, its `main` label (largest total weight), and `n_probe_blocks` for
    the remaining labels.
    """
    pooled = members.select("leader", "text_id", "label", "weight")
    label_weights = pooled.groupBy("leader", "label").agg(
        F.sum("weight").alias("weight")
    )
    pools = label_weights.groupBy("leader").agg(
        F.max(F.struct("weight", "label")).label.alias("main"),
        _n_blocks(F.sum("weight")).alias("n_blocks"),
        _n_blocks(F.sum("weight") - F.max("weight")).alias("n_probe_blocks"),
    )
    return lookup(pooled, pools, "leader")


def _seats(roster: DataFrame, reach: int = sys.maxsize) -> DataFrame:
    """Assign tiles so that texts outside each pool's main label probe its first `reach` blocks."""
    probes = roster.where("label != main").withColumn(
        "probe_block", _assign_block("n_probe_blocks")
    )
    probes = probes.withColumn(
        "block", explode_buckets(F.least("n_blocks", F.lit(reach)).cast("int"))
    )
    targets = roster.withColumn("block", _assign_block("n_blocks")).where(
        F.col("block") < reach
    )
    targets = targets.withColumn(
        "probe_block", explode_buckets(F.col("n_probe_blocks"))
    )
    return _union_probes_and_targets(probes, targets, [*_TILE, "text_id", "label"])


def _n_blocks(weight: Column) -> Column:
    return F.ceil(weight / BLOCK_SHINGLES).cast("int")


def _assign_block(n_blocks_column: str) -> Column:
    return hash_bucket(["text_id"], F.col(n_blocks_column))


def _union_probes_and_targets(
    probes: DataFrame, targets: DataFrame, columns: list[str]
) -> DataFrame:
    probes = probes.select(*columns, F.lit(True).alias("is_probe"))
    return probes.union(targets.select(*columns, F.lit(False)))


def _verify(
    sets: DataFrame, seats: DataFrame, percent: int, every_link: bool = False
) -> DataFrame:
    """Return the links between each tile's probes and targets as `source` and `target` labels."""
    seats = materialize(seats)
    assigned_sets = _prefilter_by_id_bitmap(
        sets.select("text_id", "shingles", "signatures"), seats
    )
    tiles = seats.join(assigned_sets.hint("merge"), "text_id")
    return (
        repartition_by_keys(tiles, *_TILE)
        .groupBy(*_TILE)
        .applyInArrow(
            lambda tile: _verify_links_in_tile(tile, percent, every_link),
            "source long, target long, similarity double",
        )
    )


class _EncodedSets:
    """Sets of hashes, dictionary-encoded so intersections can be counted with a boolean mask."""

    def __init__(self, hashes: np.ndarray, offsets: np.ndarray):
        self._codes, distinct = pd.factorize(hashes)
        self._offsets = offsets
        self.sizes = np.diff(offsets)
        self._marks = np.zeros(len(distinct), bool)

    def overlaps(self, probe: int, targets: np.ndarray) -> np.ndarray:
        """Return the intersection size of the `probe` set with each of the `targets`."""
        probe_codes = self._codes[self._offsets[probe] : self._offsets[probe + 1]]
        self._marks[probe_codes] = True
        in_probe = self._marks[
            self._codes[concat_ranges(self._offsets[targets], self.sizes[targets])]
        ]
        self._marks[probe_codes] = False
        return row_sums(in_probe, lengths_to_offsets(self.sizes[targets]))


def _verify_links_in_tile(tile: pa.Table, percent: int, every_link: bool) -> pa.Table:
    """Verify each probe against the targets that share a signature and have a different label.

    Unless `every_link` is set, linked texts take the probe's label and are not compared again.
    """
    data, offsets = flatten_binary_array(tile["shingles"].combine_chunks())
    shingles = _EncodedSets(data.view(np.uint64), offsets // 8)
    signatures = _EncodedSets(*flatten_list_array(tile["signatures"].combine_chunks()))
    labels = tile["label"].to_numpy().copy()
    is_probe = tile["is_probe"].to_numpy()
    links = [(labels[:0], labels[:0], np.zeros(0))]
    for probe in np.flatnonzero(is_probe):
        targets = np.flatnonzero(~is_probe & (labels != labels[probe]))
        targets = targets[signatures.overlaps(probe, targets) > 0]
        intersection = shingles.overlaps(probe, targets)
        union = shingles.sizes[probe] + shingles.sizes[targets] - intersection
        is_link = 100 * intersection >= percent * union
        linked_labels, first_idx = np.unique(
            labels[targets[is_link]], return_index=True
        )
        similarities = (intersection / union)[is_link][first_idx]
        links.append(
            (np.full_like(linked_labels, labels[probe]), linked_labels, similarities)
        )
        if not every_link:
            labels[np.isin(labels, linked_labels)] = labels[probe]
    return pa.table(
        list(map(np.concatenate, zip(*links))), ["source", "target", "similarity"]
    )
