"""Test that each query with a SQL definition returns the same result as that definition."""

import pytest

from caderneta import definitions
from caderneta.cli import query_functions
from tests.support import assert_matches_sql_definition, submit_selected_checks

QUERIES_WITH_DEFINITIONS = {
    name: query_fn
    for name, query_fn in query_functions().items()
    if name in definitions.names()
}


@pytest.fixture(scope="module")
def definition_checks(
    request, spark, shuffling_spark, sample_dir, awkward_dir, empty_dir
):
    inputs = {
        "sample": (spark, sample_dir),
        "awkward": (shuffling_spark, awkward_dir),
        "empty": (spark, empty_dir),
    }

    def check_query(dataset: str, query_name: str) -> None:
        session, data_dir = inputs[dataset]
        assert_matches_sql_definition(
            QUERIES_WITH_DEFINITIONS[query_name](session, data_dir),
            query_name,
            data_dir,
        )

    yield from submit_selected_checks(request, check_query, "tables", "name")


@pytest.mark.parametrize("name", QUERIES_WITH_DEFINITIONS)
@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_query_matches_sql_definition(definition_checks, tables, name):
    definition_checks[tables, name].result()
