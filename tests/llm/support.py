"""Synthetic test documents, including edge cases that every operator must handle."""

import random
from collections.abc import Callable, Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Row = tuple[int | None, str | None]

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMNS = (
    "spans found key label text_key text_id lot grade n_words ids score kept row component_id "
    "n_shingles piece trigram shard verdict"
).split()

SYLLABLES = "ka lo mi ru te sa no vi du pe ga zo".split()


def generate_text(seed: int, n_words: int, syllables: list[str] = SYLLABLES) -> str:
    """Generate `n_words` words of one to four random syllables each."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def make_edge_case_rows() -> list[Row]:
    """Return null, empty, blank and very long texts, null and duplicate IDs, and a duplicate row."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n\x0b\x0c\r "),
        (9004, "Éa\u00a0b \U0001f600\u0301 İ ΣΑΣ \x00 x\u2028y \ufeffz"),
        (9005, generate_text(9005, 40_000)),
        (9006, "z" * 3000),
        (None, generate_text(9007, 90)),
        (9008, generate_text(9008, 90)),
        (9008, generate_text(9008, 90)),
        (9008, generate_text(9009, 70)),
        (-(2**62), "1 2 3"),
    ]


def make_documents_df(spark: SparkSession, rows: Iterable[Row]) -> DataFrame:
    """Build a multi-partition DataFrame with extra columns to expose name collisions."""
    df = spark.createDataFrame(list(rows), "doc_id long, text string")
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sorted as `tests.support.rows` sorts."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def expected_per_text(
    rows: Iterable[Row], reference_fn: Callable[[str], tuple]
) -> list[tuple]:
    """Return each row's ID with the expected values for its text, treating null text as empty."""
    return sort_rows((doc_id, *reference_fn(text or "")) for doc_id, text in rows)


def read_table_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as row tuples."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*(table[column].to_pylist() for column in columns)))
