"""Property-based tests on generated text and ratings. All data is synthetic."""

import math
import re
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cotally.functions.text import tokenize_words
from cotally.operators.cooccurrence import build_cooccurrence_matrix
from cotally.operators.ratings import aggregate_rating_pairs
from cotally.operators.records import (
    RATING_FIELDS,
    get_valid_records,
    parse_rating_lines,
)
from cotally.operators.scoring import recommend
from cotally.operators.words import word_count
from tests.support import rows

RATING_SCHEMA = "user_id long, item_id string, score double"

text_lists = st.lists(
    st.text(" \t\n\r\f\x0b\xa0\x85\0aA.\\𝐤", max_size=12), min_size=30, max_size=60
)
fields = st.text("0129+-.e", max_size=4) | st.sampled_from(
    ["NaN", "1e999", "1_0", str(2**63), "7"]
)
record_lists = st.lists(
    st.lists(fields, min_size=2, max_size=4), min_size=40, max_size=80
)
ratings = st.lists(
    st.tuples(
        st.integers(-1, 4), st.text("07", max_size=2), st.sampled_from([-1.0, 0.0, 2.5])
    ),
    min_size=8,
    max_size=30,
)


def hypothesis_settings(max_examples: int) -> settings:
    """Return deterministic settings with few examples, since each one runs Spark jobs."""
    return settings(
        max_examples=max_examples,
        deadline=None,
        derandomize=True,
        database=None,
        suppress_health_check=list(HealthCheck),
    )


def parsed_in_python(record: list[str]) -> tuple | None:
    try:
        user = int(record[0])
        item = record[1]
        score = float(record[2])
    except (IndexError, ValueError):
        return None
    has_no_underscores = "_" not in record[0] + record[2]
    is_valid = has_no_underscores and item and user < 2**63 and math.isfinite(score)
    return (user, item, score) if is_valid else None


@hypothesis_settings(8)
@given(text_lists)
def test_tokenizer_splits_only_on_five_whitespace_delimiters(spark, lines):
    df = spark.createDataFrame([(line,) for line in lines], "text string")
    expected = [re.findall(r"[^ \t\n\r\f]+", line) for line in lines]
    assert [
        words for (words,) in df.select(tokenize_words("text")).collect()
    ] == expected
    assert dict(word_count(df).collect()) == Counter(sum(expected, []))


@hypothesis_settings(8)
@given(record_lists)
def test_record_parsing_matches_python_reference(spark, records):
    lines_df = spark.createDataFrame(
        [(" ".join(map(",".join, records)),)], "text string"
    )
    actual_df = get_valid_records(parse_rating_lines(lines_df)).select(*RATING_FIELDS)
    assert rows(actual_df) == sorted(filter(None, map(parsed_in_python, records)))


@hypothesis_settings(4)
@given(ratings)
def test_cooccurrence_matrix_is_symmetric_and_counts_all_rating_pairs(spark, records):
    matrix_df = build_cooccurrence_matrix(
        aggregate_rating_pairs(spark.createDataFrame(records, RATING_SCHEMA))
    )
    pair_counts = {(a, b): count for a, b, count in matrix_df.collect()}
    assert all(pair_counts[b, a] == count for (a, b), count in pair_counts.items())
    ratings_per_user = Counter(user for user, _, _ in records).values()
    assert sum(pair_counts.values()) == sum(n * (n - 1) for n in ratings_per_user)


@hypothesis_settings(3)
@given(ratings)
def test_scores_cover_unrated_pairs_regardless_of_row_order_or_partitioning(
    spark, records
):
    scores = rows(recommend(spark.createDataFrame(records, RATING_SCHEMA).coalesce(1)))
    all_pairs = {(user, item) for user, _, _ in records for _, item, _ in records}
    assert [score[:2] for score in scores] == sorted(
        all_pairs - {row[:2] for row in records}
    )
    shuffled_df = spark.createDataFrame(records[::-1], RATING_SCHEMA).repartition(7)
    assert rows(recommend(shuffled_df)) == scores
