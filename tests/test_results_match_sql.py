"""Compare every job that has an exact result against its DuckDB reference query."""

import pytest

from tests.statements import REFERENCE_QUERIES, assert_job_matches_sql
from tests.support import name_of, run_cases_concurrently


@pytest.fixture(scope="module")
def outcomes(request, spark, huge, shop, odd_shop, empty_shop):
    scenarios = {
        "shop_data": (spark, shop),
        "odd_rows_with_hot_keys_split": (huge, odd_shop),
        "empty_tables": (spark, empty_shop),
    }

    def run_case(job, tables):
        assert_job_matches_sql(job, *scenarios[tables])

    return run_cases_concurrently(request, test_result_equals_sql, run_case)


@pytest.mark.parametrize("job", REFERENCE_QUERIES, ids=name_of)
@pytest.mark.parametrize(
    "tables", ["shop_data", "odd_rows_with_hot_keys_split", "empty_tables"]
)
def test_result_equals_sql(request, outcomes, job, tables):
    outcomes[request.node.name].result()
