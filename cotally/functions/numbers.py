"""Strict parsing of numeric strings, and arithmetic on large counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cotally.functions.text import is_full_match

# A plain cast also accepts padding, "NaN" and suffixes such as "1d", so validate the format first.
INTEGER_PATTERN = r"[+-]?[0-9]+"
DECIMAL_PATTERN = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"

# Critical value of the log-likelihood ratio for significance at p < 0.001.
LLR_SIGNIFICANCE_THRESHOLD = 10.83


def is_finite(number: Column) -> Column:
    """Return false for null, NaN and infinite values. Spark orders NaN above positive infinity."""
    return number.isNotNull() & (number > float("-inf")) & (number < float("inf"))


def parse_integer(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a long, or return null if invalid or out of range."""
    return F.when(is_full_match(text, INTEGER_PATTERN), text.try_cast("long"))


def parse_decimal(text: Column) -> Column:
    """Parse a decimal such as `4.`, `-.5` or `2e1` as a finite double, or return null."""
    number = text.try_cast("double")
    return F.when(is_full_match(text, DECIMAL_PATTERN) & is_finite(number), number)


def widen_count(count_col: str) -> Column:
    """Cast a 64-bit count to decimal so that sums do not overflow."""
    return F.col(count_col).cast("decimal(19, 0)")


def coalesce_to_zero(col_name: str) -> Column:
    """Replace nulls with zero, preserving the column name."""
    return F.coalesce(col_name, F.lit(0)).alias(col_name)


def log_likelihood_ratio(*cells: tuple[Column, Column]) -> Column:
    """Compute the log-likelihood ratio from (observed, expected) counts per cell (Dunning, 1993).

    This is twice the sum of observed * ln(observed / expected). The residuals sum to zero, and
    subtracting each from its own term avoids rounding errors with very large counts.
    """
    llr = F.lit(0.0)
    for observed, expected in cells:
        residual = observed - expected
        log_ratio = F.coalesce(F.log1p(F.try_divide(residual, expected)), F.lit(0.0))
        llr += 2 * (observed * log_ratio - residual)
    return llr
