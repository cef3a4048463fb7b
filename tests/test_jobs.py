"""Checks that apply to every job."""

import pytest

from sitemill.catalog import JOBS, get_reference_sql
from sitemill.operators.ordered import SLICE_ROWS_SETTING
from tests.comparison import assert_matches_sql
from tests.plans import UNSCALABLE_OPERATORS, executed_plans

JOBS_WITH_SQL = [name for name, job in JOBS.items() if get_reference_sql(job)]
ORDER_DEPENDENT_JOBS = [
    "clicked_article_versions",
    "crawl_snapshot",
    "page_transitions",
    "site_page_speed",
    "site_peak_concurrency",
    "user_value_deltas",
]


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql_on_sample_data(spark, sample_data, name):
    with executed_plans(spark) as plans:
        assert_matches_sql(
            JOBS[name](spark, sample_data), get_reference_sql(JOBS[name]), sample_data
        )
    assert plans and not any(map(UNSCALABLE_OPERATORS.search, plans))


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql_on_edge_case_data(spark, odd_data, name):
    assert_matches_sql(
        JOBS[name](spark, odd_data), get_reference_sql(JOBS[name]), odd_data
    )


@pytest.mark.parametrize(
    "name", [name for name in JOBS if name != "sales_quality_audit"]
)
def test_job_returns_no_rows_for_empty_tables(spark, empty_data, name):
    assert JOBS[name](spark, empty_data).collect() == []


def test_quality_audit_reports_every_rule_for_empty_tables(spark, empty_data):
    assert [
        row[1:] for row in JOBS["sales_quality_audit"](spark, empty_data).collect()
    ] == [(0, 0)] * 10


@pytest.mark.parametrize("name", ORDER_DEPENDENT_JOBS)
def test_job_matches_reference_sql_when_keys_are_split_into_slices(
    spark, configure, odd_data, name
):
    configure({SLICE_ROWS_SETTING: "2"})
    assert_matches_sql(
        JOBS[name](spark, odd_data), get_reference_sql(JOBS[name]), odd_data
    )
