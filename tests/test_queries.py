"""Compare every query that has a SQL equivalent with DuckDB on realistic, edge-case and empty tables."""

import pytest

from obslake.queries import all_queries, list_sql_queries, load_sql
from tests.support import assert_matches_sql

# Taking the square root of a least-squares residual loses half of its significant digits.
TOLERANCES = {"fit_daily_temperature_cycle": 1e-6}


@pytest.mark.parametrize("name", list_sql_queries())
def test_query_matches_reference_sql(spark, tables, name):
    assert_matches_sql(
        all_queries()[name](spark, tables),
        load_sql(name),
        tables,
        TOLERANCES.get(name, 1e-9),
    )
