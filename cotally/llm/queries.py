"""Predefined reports on the `documents` table of a data directory, with one row per document.

Large results, such as token ids or retained bytes, are reported as digests. Use the underlying
operators to get the full results.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cotally.llm.bpe import round_trip_documents
from cotally.llm.corpus import read_documents, read_table
from cotally.llm.decontamination import find_contamination
from cotally.llm.language import LanguageModel, identify_language
from cotally.llm.license_templates import FAMILY_NAMES
from cotally.llm.licenses import scan_licenses
from cotally.llm.near_duplicates import near_duplicate_groups
from cotally.llm.quality import QualityModel, score_quality
from cotally.llm.repeats import remove_repeats
from cotally.llm.secrets import BASE_RULES, find_secrets
from cotally.llm.token_files import read_token_files, write_token_files
from cotally.llm.tokenizing import LibraryEncoder, resolve_tokenizer_path
from cotally.llm.toxicity import ToxicityModel, score_toxicity
from cotally.plans.scratch import new_scratch_path

TOKENIZER = "word_bpe_49k.json"
END_ID = 2

N_FOLDS = 4
HELD_OUT_FOLD = 2

MIN_SHARED_WORDS = 51


def _digest(parts: Column, separator: str) -> Column:
    return F.sha2(F.array_join(parts.cast("array<string>"), separator), 256)


def _array_size(array: Column) -> Column:
    return F.size(array).cast("long")


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's `n_tokens` and digests of its token ids and decoded text."""
    return round_trip_documents(
        read_documents(spark, sf_dir), resolve_tokenizer_path(TOKENIZER)
    ).select(
        "doc_id",
        _array_size(F.col("ids")).alias("n_tokens"),
        _digest(F.col("ids"), " ").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def license_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the licenses that each document mentions or quotes.

    `n_base`, `first_word`, `last_word` and `base_labels` describe matches on license family names.
    `labels` also includes recognized notices, and `score` is the best match score, or 0 if none.
    """

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matches["label"])), ",")

    matches = F.col("matches")
    family_matches = F.filter(matches, lambda match: match.template < len(FAMILY_NAMES))
    return scan_licenses(read_documents(spark, sf_dir)).select(
        "doc_id",
        "n_words",
        _array_size(family_matches).alias("n_base"),
        F.array_min(family_matches["start"]).alias("first_word"),
        F.array_max(family_matches["start"]).alias("last_word"),
        format_labels(family_matches).alias("base_labels"),
        format_labels(matches).alias("labels"),
        F.coalesce(F.array_max(matches["score"]), F.lit(0.0)).alias("score"),
    )


def contamination_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's 13-gram overlap with `benchmark`: words covered and items matched."""
    docs = read_documents(spark, sf_dir)
    benchmark = read_table(spark, sf_dir, "benchmark")
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size(F.col("items")).alias("n_items"),
        _digest(F.col("items"), ",").alias("items_sha256"),
        "contaminated",
    )


def train_toxicity_model(spark: SparkSession, sf_dir: str) -> ToxicityModel:
    """Train a severity model on the `toxic` flags in `labels`."""
    docs, labels = (read_table(spark, sf_dir, name) for name in ("documents", "labels"))
    return ToxicityModel.fit_flags(docs, labels)


def toxicity_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's expected `severity` (0 to 3), `grade` and `toxic` flag."""
    return score_toxicity(
        read_documents(spark, sf_dir), train_toxicity_model(spark, sf_dir)
    )


def token_file_index(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write token files and read back each document's `start`, `n_tokens` and checksum.

    If no `output` directory is given, the files are temporary and last until the application ends.
    """
    output = output or new_scratch_path(spark)
    encoder = LibraryEncoder(resolve_tokenizer_path(TOKENIZER))
    write_token_files(read_table(spark, sf_dir, "documents"), output, encoder, END_ID)
    tokenized_docs = read_token_files(spark, output, packed=True)
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def language_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the ids are `held_out` from training."""
    fold = F.crc32(F.col("doc_id").cast("string")) % N_FOLDS
    model = LanguageModel.fit(
        read_table(spark, sf_dir, "documents").filter(fold != HELD_OUT_FOLD)
    )
    return identify_language(read_documents(spark, sf_dir), model).select(
        "doc_id", fold.eqNullSafe(HELD_OUT_FOLD).alias("held_out"), "lang_pred", "score"
    )


def repeated_passage_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove repeated passages of 400+ bytes and report counts and a digest of the retained bytes.

    `n_shared_words` counts the words in passages of over 50 words that also occur in another
    document, including passages retained because they are shorter than 400 bytes.
    """
    docs = read_table(spark, sf_dir, "documents")
    return remove_repeats(docs, min_words=MIN_SHARED_WORDS).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        _array_size(F.col("spans")).alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        "n_shared_words",
    )


def quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's word, symbol and repetition counts and its `kept` flag."""
    docs, labels = (read_table(spark, sf_dir, name) for name in ("documents", "labels"))
    return score_quality(read_documents(spark, sf_dir), QualityModel.fit(docs, labels))


def secret_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's secrets as `kind:start:end`, with base rule counts and digest."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.stop)
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(read_documents(spark, sf_dir)).select(
        "doc_id",
        *(_array_size(filter_spans(kind)).alias(f"n_{kind}") for kind in base_kinds),
        _digest(format_spans(filter_spans(*base_kinds)), ",").alias("base_sha256"),
        F.array_join(format_spans(F.col("spans")), ",").alias("spans"),
    )


def near_duplicate_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's 5-word shingle count and the lowest id in its near-duplicate group."""
    return near_duplicate_groups(read_table(spark, sf_dir, "documents"))


REPORTS = (
    language_report,
    quality_report,
    toxicity_report,
    license_report,
    secret_report,
    near_duplicate_report,
    repeated_passage_report,
    contamination_report,
    bpe_round_trip,
    token_file_index,
)
