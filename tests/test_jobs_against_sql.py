"""Check that each job with an exact result returns the same rows as its DuckDB reference query."""

import inspect

import pytest

from kentro.plans import (
    applications,
    applications_sql,
    assigning,
    assigning_sql,
    choosing,
    choosing_sql,
    drawing,
    drawing_sql,
    fitting,
    fitting_sql,
    loading,
    loading_sql,
    reporting,
    reporting_sql,
    streams,
    streams_sql,
    upkeep,
    upkeep_sql,
    variants,
    variants_sql,
)
from tests.compare import assert_same_rows, connect_duckdb
from tests.helpers import get_executed_plan, run_cases_concurrently

SQL_MODULES = {
    applications: applications_sql,
    assigning: assigning_sql,
    choosing: choosing_sql,
    drawing: drawing_sql,
    fitting: fitting_sql,
    loading: loading_sql,
    reporting: reporting_sql,
    streams: streams_sql,
    upkeep: upkeep_sql,
    variants: variants_sql,
}
CASES = [
    pytest.param(getattr(job_module, name.lower()), sql, id=name.lower())
    for job_module, sql_module in SQL_MODULES.items()
    for name, sql in vars(sql_module).items()
    if name.isupper()
    and inspect.getmodule(vars(job_module).get(name.lower())) is job_module
]


@pytest.fixture(scope="module")
def job_outcomes(request, spark, small_tables, awkward_tables, empty_tables):
    data_dirs = {
        "small": small_tables,
        "awkward": awkward_tables,
        "empty": empty_tables,
    }

    def run_case(job, sql, tables):
        result = job(spark, data_dirs[tables])
        expected = connect_duckdb(data_dirs[tables]).sql(sql)
        return result.toArrow(), expected.to_arrow_table(), get_executed_plan(result)

    return run_cases_concurrently(request, run_case)


@pytest.mark.parametrize("tables", ["small", "awkward", "empty"])
@pytest.mark.parametrize(("job", "sql"), CASES)
def test_job_matches_reference_sql(request, job_outcomes, job, sql, tables):
    actual, expected, plan = job_outcomes[request.node.name].result()
    assert_same_rows(actual, expected)
    for forbidden_operator in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython"):
        assert forbidden_operator not in plan
