"""Repairs of a published star: late rows and duplicate members; all sales are made up."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException

from starload.plans.loads import publish_fact, resolve_fact_rows
from starload.plans.repairs import repair_duplicate_members
from starload.plans.sales import DIMENSIONS, FACT_COLUMNS, FACT_TABLE
from starload.sources.store import Lake

SCHEMA = (
    "branch_id string, dealer_id string, model_id string, revenue bigint, units_sold bigint, date_id string, "
    "branch_name string, dealer_name string, at string"
)


def _source(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).selectExpr("*", "cast(at as timestamp_ntz) as inserted_at").drop("at")


FIRST = [("B1", "D1", "A-1", 10, 1, "DT20240105", "North", "Ames", "2024-01-06"), (None, "D2", "A-1", 5, 1, "DT20240103", None, "Bell", "2024-01-04")]
SECOND = [("B1", "D1", "A-1", 20, 1, "DT20240110", "North II", "Ames", "2024-01-11")]
LATE = [
    ("B1", "D1", "A-1", 10, 1, "DT20240105", "Old North", "Ames", "2024-01-08"),  # all ids of a stored row, and an older name
    ("B7", "D1", "A-1", 7, 1, "DT20240101", "New", "Old Ames", "2024-01-09"),
    ("B1", "D2", "A-1", 8, 1, "DT20240110", "North III", "Bell", "2024-01-12"),
    ("B1", "D2", "A-1", 9, 1, None, "No date", "Bell", "2024-01-12"),
]


@pytest.fixture()
def doubled(spark, tmp_path):
    """A star whose dealer D1 sits on three rows and branch B1 on two."""
    tables = {
        "dim_dealer": [("D1", "a", 9), ("D1", "b", 4), ("D1", "c", 7), ("D2", "d", 5), (None, "e", 1), (None, "f", 2)],
        "dim_branch": [("B1", "a", 2), ("B1", "b", 1)], "dim_model": [("A-1", "A", 1)], "dim_date": [("DT20240105", 40), ("DT20240103", 1)],
    }
    for spec in DIMENSIONS:
        spark.createDataFrame(tables[spec.table], spec.schema).write.parquet(str(tmp_path / spec.table))
    lake = Lake(spark, str(tmp_path / "lake"))
    lake.adopt({t: str(tmp_path / t) for t in tables}, None)
    return lake


def test_each_sale_of_a_duplicate_member_stands_once_after_the_repair(spark, doubled):
    sales = _source(spark, [*FIRST, FIRST[0], FIRST[0]])
    publish_fact(doubled, resolve_fact_rows(doubled, sales, {d.table: doubled.state().entries[f"gold/{d.table}"] for d in DIMENSIONS}))
    assert doubled.table(FACT_TABLE).count() == 19
    state = repair_duplicate_members(doubled)
    rows = sorted(tuple(r) for r in doubled.table(FACT_TABLE).select("revenue", "dim_dealer_key", "dim_date_key").collect())
    assert rows == [(5, 5, 1), *[(10, 4, 40)] * 3]
    assert sorted(map(tuple, doubled.table("dim_dealer").collect()), key=repr) == [("D1", "b", 4), ("D2", "d", 5), (None, "e", 1)]
    assert repair_duplicate_members(doubled) == state


def test_a_fact_that_does_not_fit_the_copies_is_left_alone(spark, doubled):
    state = publish_fact(doubled, spark.createDataFrame([(10, 1, 10.0, 9, 1, 1, 1)], ", ".join(
        f"{c} {'double' if c == 'revenue_per_unit' else 'long'}" for c in FACT_COLUMNS)))
    with pytest.raises(PySparkException, match="don't match"):
        repair_duplicate_members(doubled)
    assert doubled.state(refresh=True) == state


def test_late_rows_are_found_without_a_shuffle_of_the_source(spark, tmp_path):
    import json

    from starload.plans.repairs import late_rows
    from starload.sources.store import LakeState
    from test_plans import plan

    # Made-up sales of three dates, one in a thousand inserted late.
    rows = spark.range(100_000).selectExpr(
        "concat('DT2024010', id % 3 + 1) AS date_id", "md5(string(id)) AS dealer_id",
        "CAST(if(id % 1000 = 0, '2024-03-01', '2024-01-05') AS timestamp_ntz) AS inserted_at",
    )
    rows.write.parquet(str(tmp_path / "source"))
    taken = json.dumps({"lo": None, "hi": "DT20240102", "seen": "2024-02-01 00:00:00"})
    late = late_rows(spark.read.parquet(str(tmp_path / "source")), LakeState(1, {"taken/000001": taken}))
    assert "hashpartitioning" not in plan(late)
    assert late.count() == rows.where("inserted_at > '2024-02-01' AND date_id <= 'DT20240102'").count() > 0
