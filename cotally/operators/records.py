"""Parse text lines into typed rows. Malformed records are kept and tagged with a `reason`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cotally.functions.numbers import parse_decimal, parse_integer
from cotally.functions.text import tokenize_words

RATING_FIELDS = ("user_id", "item_id", "score")
COUNT_FIELDS = ("word", "cnt")


def parse_rating_lines(lines: DataFrame, keep_blank: bool = False) -> DataFrame:
    """One row per `user,item,score` record in `text`; white space separates records.

    Replaces `text` by `pos` (from 1), `record`, the three typed fields and `reason`, which names
    the first fault: `short`, `user`, `item` or `score`. The fields are null where there is a
    fault. Fields after the third are ignored. With `keep_blank`, a line without records gives one
    row with a null `pos`.
    """
    explode_fn = F.posexplode_outer if keep_blank else F.posexplode
    records = lines.select(
        "*", explode_fn(tokenize_words("text")).alias("pos", "record")
    ).drop("text")
    records = records.withColumns(
        {"pos": F.col("pos") + 1, "parts": F.split("record", ",", 4)}
    )
    user, item, score = (F.get("parts", index) for index in range(3))
    fields = {
        "user_id": parse_integer(user),
        "item_id": item,
        "score": parse_decimal(score),
    }
    reason = (
        F.when(F.col("is_short"), "short")
        .when(F.col("user_id").isNull(), "user")
        .when(F.col("item_id") == "", "item")
        .when(F.col("score").isNull(), "score")
    )
    return _with_validation_columns(records, fields, score.isNull(), reason).drop(
        "parts"
    )


def split_key_values(lines: DataFrame) -> DataFrame:
    """Split `text` on the first tab to add `key` and `value`. `value` is null if there is no tab."""
    parts = F.split("text", "\t", 2)
    return lines.withColumns({"key": F.get(parts, 0), "value": F.get(parts, 1)})


def parse_count_lines(lines: DataFrame) -> DataFrame:
    """Parse each non-null `word<TAB>count` line in `text` into a row, without trimming the word.

    Replaces `text` with `record`, `word`, `cnt` and `reason`, the first validation error: `short`,
    `word` or `count`. The typed fields are null for invalid records.
    """
    records = split_key_values(lines.dropna(subset="text")).withColumnRenamed(
        "text", "record"
    )
    fields = {"word": F.col("key"), "cnt": parse_integer(F.col("value"))}
    reason = (
        F.when(F.col("is_short"), "short")
        .when(F.col("word") == "", "word")
        .when(F.col("cnt").isNull(), "count")
    )
    return _with_validation_columns(
        records, fields, F.col("value").isNull(), reason
    ).drop("key", "value")


def _with_validation_columns(
    records: DataFrame, fields: dict[str, Column], is_short: Column, reason: Column
) -> DataFrame:
    """Add the typed `fields` and `reason`, an expression over those fields and `is_short`.

    The fields are emitted by a single-row generator. With a plain projection, the optimizer would
    inline the parsing into every downstream filter and parse each record dozens of times.
    """
    parsed = F.inline(F.array(F.struct(*fields.values(), is_short))).alias(
        *fields, "is_short"
    )
    validated = (F.when(reason.isNull(), F.col(name)).alias(name) for name in fields)
    return records.select("*", parsed).select(
        *records.columns, *validated, reason.alias("reason")
    )


def get_valid_records(records: DataFrame) -> DataFrame:
    """Return the successfully parsed records with their typed fields."""
    return records.filter(F.col("reason").isNull()).drop("reason")


def get_rejected_records(records: DataFrame) -> DataFrame:
    """Return the malformed records with their source, raw text and rejection reason."""
    return records.filter(F.col("reason").isNotNull()).drop(
        *RATING_FIELDS, *COUNT_FIELDS
    )


def get_valid_records_or_fail(records: DataFrame) -> DataFrame:
    """Like `get_valid_records`, but fail the query when a malformed record is read."""
    message = F.format_string("malformed record (%s): %s", "reason", "record")
    valid_or_raise = F.when(F.col("reason").isNull(), True).otherwise(
        F.raise_error(message)
    )
    return records.filter(valid_or_raise).drop("reason")
