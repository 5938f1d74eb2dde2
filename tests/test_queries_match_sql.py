"""Check that every query with an exact result matches its reference SQL."""

import pytest

from cotally.queries import (
    corpora_sql,
    items_sql,
    ratings_sql,
    recommendations_sql,
    streams_sql,
    updates_sql,
    words_sql,
)
from cotally.queries.catalog import all_queries
from tests.support import assert_matches_sql

QUERIES = all_queries()
SQL_STATEMENTS = {
    name: getattr(module, name.upper())
    for module in (
        words_sql,
        corpora_sql,
        ratings_sql,
        items_sql,
        recommendations_sql,
        updates_sql,
        streams_sql,
    )
    for name in QUERIES
    if hasattr(module, name.upper())
}


def test_only_estimates_and_models_lack_reference_sql():
    modules = {
        QUERIES[name].__module__ for name in QUERIES.keys() - SQL_STATEMENTS.keys()
    }
    assert modules == {"cotally.queries.estimates", "cotally.queries.learning"}


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_matches_sql_on_sample_tables(spark, small_tables, name):
    assert_matches_sql(
        QUERIES[name](spark, small_tables), SQL_STATEMENTS[name], small_tables
    )


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_matches_sql_on_edge_cases_in_non_utc_time_zone(
    spark, odd_tables, configure, name
):
    configure({"spark.sql.session.timeZone": "America/St_Johns"})
    assert_matches_sql(
        QUERIES[name](spark, odd_tables), SQL_STATEMENTS[name], odd_tables
    )
