"""Check that each named query with a SQL equivalent returns the same columns and rows."""

import pytest

from meterloom.cli import discover_queries
from meterloom.plans import (
    exports_sql,
    history_sql,
    ingestion_sql,
    periods_sql,
    replies_sql,
    usage_sql,
)
from tests.compare import assert_matches_sql

QUERY_SQL_PAIRS = {
    name: (query, getattr(sql_module, name.upper()))
    for sql_module in (
        exports_sql,
        history_sql,
        ingestion_sql,
        periods_sql,
        replies_sql,
        usage_sql,
    )
    for name, query in discover_queries().items()
    if hasattr(sql_module, name.upper())
}


def assert_query_matches_sql(spark, name: str, data_dir: str) -> None:
    query, sql = QUERY_SQL_PAIRS[name]
    assert_matches_sql(query(spark, data_dir), sql, data_dir)


@pytest.mark.parametrize("name", QUERY_SQL_PAIRS)
def test_matches_sql_on_sample_data(spark, sample_dir, name):
    assert_query_matches_sql(spark, name, sample_dir)


@pytest.mark.parametrize("name", QUERY_SQL_PAIRS)
def test_matches_sql_on_edge_cases(spark, awkward_dir, name):
    assert_query_matches_sql(spark, name, awkward_dir)


@pytest.mark.parametrize(
    "name", ["responses_to_inferred_table", "top_entities_job", "usage_totals_merge"]
)
def test_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_query_matches_sql(spark, name, empty_dir)
