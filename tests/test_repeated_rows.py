"""Audits of repeated rows and names: what they group, and how."""

from __future__ import annotations

from pyspark.sql import functions as F

from starload.plans import quality
from starload.plans.sales import SOURCE_TABLE_COLUMNS
from test_plans import plan
from test_streaming import FIRST, SCHEMA, SECOND


def test_only_rows_of_repeated_groups_are_grouped_whole(spark, monkeypatch):
    sales = spark.createDataFrame(FIRST + SECOND, SCHEMA)
    for most in (4_000_000, 0):  # hashes sent to all, or met in a shuffle
        monkeypatch.setattr(quality, "BROADCAST_KEYS", most)
        assert quality.rows_in_groups(sales, SOURCE_TABLE_COLUMNS, F.count(F.lit(1)) > 1).count() == 2
        assert [r["copies"] for r in quality.duplicate_source_rows(sales).collect()] == [2]
        assert [(r["copies"], r["loads"]) for r in quality.reloaded_source_rows(sales).collect()] == [(3, 2)]


def test_names_are_grouped_without_sorting_the_source(spark):
    # Made-up renames; one member has no date.
    rows = [("B1", "Old", "DT20240101"), ("B1", "New", None), ("B1", "New", "DT2024-02-01"), ("B2", "a", None), ("B2", "A ", None)]
    sales = spark.createDataFrame([(*r, None, None) for r in rows], "branch_id string, branch_name string, date_id string, dealer_id string, dealer_name string")
    conflicts = quality.conflicting_member_names(sales)
    assert "SortAggregate" not in plan(conflicts)
    assert sorted(map(tuple, conflicts.collect())) == [
        ("branch", "B1", 2, ["New", "Old"], 2, "DT2024-02-01", "DT20240101"), ("branch", "B2", 2, ["A ", "a"], 1, None, None),
    ]
