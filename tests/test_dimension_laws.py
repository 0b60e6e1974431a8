"""Dimension loads, whose key values are open: members and names against SQL, plus key laws."""

from __future__ import annotations

import pytest

import oracle
from folders import tables
from starload.plans import loads
from starload.plans.sales import DIMENSIONS_BY_NAME

SCALES = ["sf0.001", "odd"]


def _member_sql(spec, rows_sql: str) -> str:
    if spec.attribute is None:
        return f"SELECT DISTINCT {spec.natural_key} AS nk, NULL AS attr FROM ({rows_sql}) r"
    attr = spec.attribute
    if spec.attribute == "model_category":
        attr = "split_part(model_id, '-', 1)"
    return f"""
        SELECT {spec.natural_key} AS nk, max(a) FILTER (WHERE date_id = last_date) AS attr
        FROM (SELECT {spec.natural_key}, {attr} AS a, date_id,
                     max(date_id) OVER (PARTITION BY {spec.natural_key}) AS last_date
              FROM ({rows_sql}) r) x
        GROUP BY 1"""


def _pairs(df, spec):
    attr = spec.attribute
    return {(r[spec.natural_key], r[attr] if attr else None) for r in df.collect()}


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("table", ["dim_branch", "dim_dealer", "dim_model", "dim_date"])
def test_initial_dimension(spark, scale, table):
    spec = DIMENSIONS_BY_NAME[table]
    folder = tables(scale)
    dim = loads.initial_dimension_job(spark, folder, table)
    _, expected = oracle.reference_rows(
        folder, _member_sql(spec, "SELECT * FROM car_sales WHERE date_id IS NOT NULL")
    )
    rows = dim.collect()
    assert len(rows) == len(expected)
    assert _pairs(dim, spec) == {tuple(r) for r in expected}
    keys = [r[spec.surrogate_key] for r in rows]
    assert len(set(keys)) == len(keys) and min(keys) > 0


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("table", ["dim_branch", "dim_dealer", "dim_model", "dim_date"])
def test_incremental_dimension(spark, scale, table):
    spec = DIMENSIONS_BY_NAME[table]
    folder = tables(scale)
    prior = spark.read.parquet(f"{folder}/{table}.parquet").collect()
    prior_keys = {r[spec.surrogate_key] for r in prior}
    out = loads.incremental_dimension_job(spark, folder, table).collect()
    batch = (
        "SELECT * FROM car_sales WHERE date_id > (SELECT last_load FROM load_watermark)"
        " AND date_id <= (SELECT max(date_id) FROM car_sales)"
    )
    _, members = oracle.reference_rows(folder, _member_sql(spec, batch))
    latest = {m[0]: m[1] for m in members}
    attr = spec.attribute
    # Every existing row keeps its key; a matched one takes the member's attribute.
    by_key = {r[spec.surrogate_key]: r for r in out}
    for old in prior:
        new = by_key[old[spec.surrogate_key]]
        assert new[spec.natural_key] == old[spec.natural_key]
        if attr:
            want = latest[old[spec.natural_key]] if old[spec.natural_key] in latest else old[attr]
            assert new[attr] == want
    # New members: one per unmatched natural key, keys distinct and above every existing key.
    known = {r[spec.natural_key] for r in prior}
    added = [r for r in out if r[spec.surrogate_key] not in prior_keys]
    assert {r[spec.natural_key] for r in added} == {k for k in latest if k not in known}
    assert len(added) == len({k for k in latest if k not in known})
    new_keys = [r[spec.surrogate_key] for r in added]
    assert len(set(new_keys)) == len(new_keys)
    assert all(k > max(prior_keys) for k in new_keys)
    if attr:
        assert all(r[attr] == latest[r[spec.natural_key]] for r in added)


STAR_ROWS_SQL = """
WITH taken AS (SELECT * FROM car_sales WHERE date_id IS NOT NULL),
bn AS (SELECT branch_id, max(branch_name) FILTER (WHERE date_id = d) AS name
       FROM (SELECT *, max(date_id) OVER (PARTITION BY branch_id) AS d FROM taken) x GROUP BY 1),
dn AS (SELECT dealer_id, max(dealer_name) FILTER (WHERE date_id = d) AS name
       FROM (SELECT *, max(date_id) OVER (PARTITION BY dealer_id) AS d FROM taken) x GROUP BY 1)
SELECT t.branch_id, bn.name AS branch_name, t.dealer_id, dn.name AS dealer_name, t.model_id,
       split_part(t.model_id, '-', 1) AS model_category, t.date_id, t.revenue, t.units_sold,
       CAST(t.revenue AS DOUBLE) / nullif(t.units_sold, 0) AS revenue_per_unit
FROM taken t LEFT JOIN bn ON bn.branch_id = t.branch_id LEFT JOIN dn ON dn.dealer_id = t.dealer_id
"""


def test_initial_fact_load_job_keeps_rows_and_sums(spark):
    folder = tables("sf0.001")
    fact = loads.initial_fact_load_job(spark, folder)
    silver = loads.first_load_rows(spark, folder)
    got = fact.selectExpr("count(*)", "sum(revenue)", "sum(units_sold)").first()
    want = silver.selectExpr("count(*)", "sum(revenue)", "sum(units_sold)").first()
    assert tuple(got) == tuple(want)


YEARLY_SQL = """
WITH r AS (SELECT *, TRY_CAST(substr(date_id, 3, 4) AS INTEGER) AS y FROM car_sales
           WHERE regexp_matches(date_id, '^DT[0-9]{4}')),
m AS (SELECT dealer_id, min(y) AS first_year, max(date_id) AS last_date FROM r GROUP BY 1)
SELECT m.dealer_id, max(r.dealer_name) FILTER (WHERE r.date_id = m.last_date) AS dealer_name, m.first_year
FROM m JOIN r ON r.dealer_id IS NOT DISTINCT FROM m.dealer_id GROUP BY m.dealer_id, m.first_year
"""
