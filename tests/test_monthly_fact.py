"""The fact stored by sale month, on made-up rows."""

from __future__ import annotations

import pytest

from starload.operators.upsert import AmbiguousMergeError
from starload.plans.monthly_fact import MONTHLY_FACT, merge_by_month, merged_month_rows, store_by_month
from starload.plans.sales import DIM_DATE, FACT_COLUMNS
from starload.sources.files import materialize
from starload.sources.store import Lake

SCHEMA = ", ".join(f"{c} {'double' if c == 'revenue_per_unit' else 'bigint'}" for c in FACT_COLUMNS)
DATES = [("DT20240105", 1), ("DT2024-01-09", 2), ("DT20240203", 3), ("odd/date", 4), (None, 5)]


def _rows(spark, *rows):
    """Rows of (revenue, dealer key, date key)."""
    return spark.createDataFrame([(r, 1, float(r), dealer, 1, 1, date) for r, dealer, date in rows], SCHEMA)


@pytest.fixture()
def lake(spark, tmp_path):
    spark.createDataFrame(DATES, DIM_DATE.schema).write.parquet(str(tmp_path / "dim_date"))
    made = Lake(spark, str(tmp_path / "lake"))
    made.adopt({"dim_date": str(tmp_path / "dim_date")}, None)
    store_by_month(made, _rows(spark, (10, 1, 1), (11, 1, 1), (12, 1, 2), (13, None, 2), (20, 1, 3), (30, 1, 4), (40, 1, 5), (50, 1, None)))
    return made


def _stored(lake):
    return sorted((r["revenue"], r["dim_dealer_key"], r["dim_date_key"]) for r in lake.table(MONTHLY_FACT).where("dim_dealer_key is not null and dim_date_key is not null").collect())


def test_a_merge_rewrites_only_its_months(spark, lake):
    before = lake.partitions(MONTHLY_FACT)
    assert set(before) == {"202401", "202402", "__HIVE_DEFAULT_PARTITION__"}
    merge_by_month(lake, _rows(spark, (99, 1, 1), (7, 8, 2), (14, None, 2)))
    after = lake.partitions(MONTHLY_FACT)
    assert {m for m in before if before[m] != after[m]} == {"202401"}
    assert _stored(lake) == [(7, 8, 2), (12, 1, 2), (20, 1, 3), (30, 1, 4), (40, 1, 5), (99, 1, 1), (99, 1, 1)]
    assert lake.table(MONTHLY_FACT).count() == 10  # a null key matches nothing, so its row is added


def test_two_rows_for_one_fact_row_change_nothing(spark, lake):
    state = lake.state()
    with pytest.raises(AmbiguousMergeError):
        merge_by_month(lake, _rows(spark, (98, 1, 1), (99, 1, 1), (21, 1, 3)))
    assert lake.state(refresh=True) == state
    assert merge_by_month(lake, _rows(spark, (1, 1, 1)).limit(0)) == state


def test_stored_rows_are_not_shuffled_for_a_small_batch(spark, lake):
    target = lake.table(MONTHLY_FACT).select(*FACT_COLUMNS)
    merged = merged_month_rows(target, materialize(_rows(spark, (99, 1, 1)), "batch"))
    plan = merged._jdf.queryExecution().executedPlan().toString()
    shuffled = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert len(shuffled) == 1, plan  # the keys that matched
    assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan
