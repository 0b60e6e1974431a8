"""Every query with a fixed result equals its reference SQL run by DuckDB on the same tables."""

from __future__ import annotations

import pytest

import oracle
from folders import tables
from starload.plans import loads, reports

# The odd copy holds nulls, repeated rows and repeated keys in every table.
SCALES = ["sf0.001", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_revenue_bridge_equals_reference_sql_to_the_cent(spark, scale):
    names, rows = oracle.reference_rows(tables(scale), reports.REVENUE_BRIDGE_SQL)
    bridge = reports.revenue_bridge_job(spark, tables(scale))
    assert bridge.columns == names
    got = {tuple(r[:2]): tuple(r[2:]) for r in bridge.collect()}
    assert got.keys() == {r[:2] for r in rows}
    for branch, year, *parts in rows:
        assert got[branch, year] == pytest.approx(parts, rel=1e-12, abs=0.0101)
        assert sum(got[branch, year][1:]) == pytest.approx(parts[0], abs=0.02)
