"""Approximate reports against exact brute-force answers, within their stated errors."""

from __future__ import annotations

import oracle
from folders import tables
from starload.plans import reports


def test_approx_distinct_dealers_within_five_percent(spark):
    folder = tables("sf0.01")
    got = {(r[0], r[1]): r[2] for r in reports.approx_dealers_per_branch_year_job(spark, folder).collect()}
    _, exact = oracle.reference_rows(
        folder,
        "SELECT branch_id, year, count(DISTINCT dealer_id) FROM car_sales "
        "WHERE branch_id IS NOT NULL AND year IS NOT NULL GROUP BY 1, 2",
    )
    assert set(got) == {(r[0], r[1]) for r in exact}
    for b, y, n in exact:
        assert abs(got[(b, y)] - n) <= 0.05 * n


def test_quantiles_within_rank_error(spark):
    folder = tables("sf0.01")
    got = reports.approx_revenue_quantiles_job(spark, folder).collect()
    con = oracle.duck(folder)
    con.execute(
        "CREATE TEMP TABLE r AS SELECT split_part(model_id, '-', 1) AS c, revenue FROM car_sales "
        "WHERE model_id IS NOT NULL AND revenue IS NOT NULL"
    )
    sizes = dict(con.sql("SELECT c, count(*) FROM r GROUP BY 1").fetchall())
    assert {row[0] for row in got} == set(sizes)
    for c, p50, p90, p99 in got:
        n = sizes[c]
        for q, v in ((0.5, p50), (0.9, p90), (0.99, p99)):
            below, at_or_below = con.execute(
                "SELECT count(*) FILTER (WHERE revenue < ?), count(*) FILTER (WHERE revenue <= ?) FROM r WHERE c = ?",
                [v, v, c],
            ).fetchone()
            assert below <= (q + 0.01) * n
            assert at_or_below >= (q - 0.01) * n


def test_heavy_dealers(spark):
    folder = tables("sf0.01")
    got = {r[0]: r[1] for r in reports.approx_heavy_dealers_job(spark, folder).collect()}
    _, exact = oracle.reference_rows(folder, "SELECT dealer_id, count(*) FROM car_sales GROUP BY 1")
    total = sum(n for _, n in exact)
    counts = dict(exact)
    for d, n in exact:
        if n >= 0.01 * total:
            assert d in got
    for d, approx in got.items():
        assert counts[d] >= 0.009 * total
        assert abs(approx - counts[d]) <= 0.001 * total
