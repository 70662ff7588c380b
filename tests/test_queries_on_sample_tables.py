"""Check each query on the sample tables at default sizes against its SQL version, if any, or its brute-force model."""

import pytest

from strandloom.queries.sql import list_sql_queries
from tests.catalog import QUERIES, get_model_module, running, run_sql_query
from tests.comparing import assert_matches_model, assert_same_rows, collect_rows
from tests.models.dataset import Dataset


@pytest.fixture(scope="module")
def data(data_dir):
    return Dataset(data_dir / "sf0.01")


@pytest.fixture(scope="module")
def results(request, spark, data):
    with running(request, spark, data.folder) as futures:
        yield futures


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql_or_model(name, results, data):
    result = results[name].result()
    assert result.num_rows
    if name in list_sql_queries():
        expected = run_sql_query(name, data.folder)
        assert [(field.name, field.type.id) for field in result.schema] == [
            (field.name, field.type.id) for field in expected.schema
        ]
        assert_same_rows(result, collect_rows(expected))
    else:
        assert_matches_model(get_model_module(name), name, data, collect_rows(result))
