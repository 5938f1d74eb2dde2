"""Inverted index and TF-IDF. `postings` has one row per `file_name` and `word`, with its `cnt`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotally.plans.blocks import split_into_sorted_blocks
from cotally.plans.joins import lookup, total
from cotally.plans.ordering import top_k_per_group
from cotally.plans.scratch import materialize


def build_inverted_index(postings: DataFrame, block_size: int = 1000) -> DataFrame:
    """Return each word's postings sorted by file name, split into blocks to bound the row size."""
    blocks = split_into_sorted_blocks(
        postings.select("word", "file_name", "cnt"), "word", block_size
    )
    return blocks.toDF("word", "block_no", "n_files", "postings")


def extract_file_keywords(postings: DataFrame, k: int = 5) -> DataFrame:
    """Return the top k words per file by TF-IDF `weight`, cnt * ln(total files / n_files)."""
    postings = materialize(postings)
    idf = F.ln(total(postings, F.count_distinct("file_name")) / F.col("n_files"))
    doc_frequencies = postings.groupBy("word").agg(F.count("*").alias("n_files"))
    weighted = lookup(postings, doc_frequencies, "word").withColumn(
        "weight", F.col("cnt") * idf
    )
    # Treat weights equal to nine decimal places as ties. `round` would use slow decimal arithmetic.
    order_by = [F.rint(F.col("weight") * 1e9).desc(), "word"]
    ranked = top_k_per_group(weighted, ["file_name"], order_by, k)
    return ranked.select("file_name", "rank", "word", "cnt", "n_files", "weight")
