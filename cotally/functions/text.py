"""Word tokenization and normalization."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exactly five characters separate words: space, tab, line feed, carriage return and form feed.
# Vertical tabs, no-break spaces and other Unicode spaces are treated as part of a word.
SEPARATORS = " \t\n\r\f"

_OUTER_PUNCTUATION = r"\A\p{P}+|(?<!\p{P})\p{P}++\z"


def split_at_separators(text: Column | str) -> Column:
    """Split text on separators, keeping empty tokens.

    Splitting on a single literal character needs no regular expression and is faster than
    matching words, so the other separators are first replaced with spaces.
    """
    normalized = F.coalesce(text, F.lit(""))
    for separator in SEPARATORS.replace(" ", ""):
        normalized = F.replace(normalized, F.lit(separator), F.lit(" "))
    return F.split(normalized, " ")


def tokenize_words(text: Column | str) -> Column:
    """Split text into words, preserving order, case and punctuation. Null gives an empty array."""
    return F.array_remove(split_at_separators(text), "")


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the pattern matches the entire text, including any trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def is_word(text: Column) -> Column:
    """Check whether the text is a single word as defined by `tokenize_words`."""
    return is_full_match(text, f"[^{SEPARATORS}]+")


def has_words(text: Column) -> Column:
    """Check whether the text contains at least one word."""
    return text.rlike(f"[^{SEPARATORS}]")


def normalize_word(word: Column | str) -> Column:
    """Strip surrounding punctuation and lowercase the word, independent of the system locale."""
    stripped = F.regexp_replace(word, _OUTER_PUNCTUATION, "")
    return F.lower(F.collate(stripped, "UNICODE")).cast("binary").cast("string")
