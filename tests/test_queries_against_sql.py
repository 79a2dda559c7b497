"""Tests that each query with a SQL spec returns exactly the same result as that SQL."""

import pytest

from lotline.catalog import discover_queries
from lotline.operators import joins
from lotline.specs import load_sql_specs
from tests.support.compare import assert_matches_sql

QUERIES = discover_queries()
SPECS = load_sql_specs()


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", [name for name in QUERIES if name in SPECS])
def test_query_matches_sql_spec(spark, request, monkeypatch, name, tables):
    if tables == "awkward_dir":
        # Every key in this small dataset is hot, so joins are salted as on large tables.
        monkeypatch.setattr(joins, "SMALL_INPUT_BYTES", -1)
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(QUERIES[name](spark, data_dir), SPECS[name], data_dir)


@pytest.mark.parametrize("name", [name for name in QUERIES if name not in SPECS])
def test_estimates_and_models_return_no_rows_for_empty_input(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []
