"""Physical plans: pushed-down cursor bounds, pruned columns, no Python UDFs, broadcast dimensions."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

import pytest

from folders import tables
from starload.operators.fact import star_key_join
from starload.operators.incremental import range_filter
from starload.plans import quality, reports
from starload.plans.sales import DIMENSIONS, MEASURES, with_measures
from starload.sources.files import read_table


def plan(df) -> str:
    out = io.StringIO()
    with redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_cursor_bounds_reach_the_parquet_scan(spark):
    sales = read_table(spark, tables("sf0.001"), "car_sales")
    text = plan(range_filter(sales, "date_id", "DT20240630", "DT20251231"))
    assert "PushedFilters" in text
    assert "GreaterThan(date_id,DT20240630)" in text
    assert "LessThanOrEqual(date_id,DT20251231)" in text


def test_a_report_reads_only_its_columns(spark):
    text = plan(reports.monthly_branch_revenue_job(spark, tables("sf0.001")))
    scan = [line for line in text.splitlines() if line.strip().startswith("ReadSchema")][0]
    assert "dealer_name" not in scan and "product_name" not in scan
    assert "branch_id" in scan and "revenue" in scan


@pytest.mark.parametrize(
    "job",
    [
        reports.dealer_activity_span_job,
        reports.category_month_pivot_job,
        reports.top_dealers_per_year_job,
        quality.source_column_profile_job,
        quality.conflicting_member_names_job,
        quality.calendar_consistency_job,
    ],
)
def test_no_python_in_the_plans(spark, job):
    text = plan(job(spark, tables("sf0.001")))
    assert "Python" not in text and "ArrowEval" not in text


def test_dimensions_are_broadcast_to_the_fact_rows(spark):
    folder = tables("sf0.001")
    dims = [(spec, read_table(spark, folder, spec.table)) for spec in DIMENSIONS]
    text = plan(star_key_join(with_measures(read_table(spark, folder, "car_sales")), dims, MEASURES))
    assert text.count("BroadcastHashJoin") >= 4


def test_top_k_is_limited_per_task_before_the_shuffle(spark):
    text = plan(reports.top_dealers_per_year_job(spark, tables("sf0.001")))
    assert "WindowGroupLimit" in text
