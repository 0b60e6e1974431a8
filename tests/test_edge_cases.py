"""Single odd values that once changed a result: time zones, empty ids, line breaks, years out of range. All rows are made up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from starload.functions.columns import date_of_date_id
from starload.plans.reports import approx_dealers_per_branch_year
from starload.streaming.jobs import hourly_inserts


def test_hours_do_not_depend_on_the_session_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        rows = spark.sql("SELECT timestamp_ntz'2024-03-31 02:30:15.25' AS inserted_at, 5L AS revenue")
        assert [tuple(r) for r in hourly_inserts(rows).collect()] == [(dt.datetime(2024, 3, 31, 2), dt.datetime(2024, 3, 31, 3), 1, 5)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_an_empty_dealer_id_counts(spark):
    rows = spark.createDataFrame([("B1", d, 2024) for d in ["", "D1", "D2", "D3", "D3", None]], "branch_id string, dealer_id string, year int")
    assert [r["approx_dealers"] for r in approx_dealers_per_branch_year(rows).collect()] == [4.0]


def test_a_date_id_with_a_line_break_is_no_date(spark):
    rows = spark.createDataFrame([("DT20240101",), ("DT20240101\n",), ("DT20240230",)], "date_id string")
    assert [r[0] for r in rows.select(date_of_date_id(F.col("date_id"))).collect()] == [dt.date(2024, 1, 1), None, None]
