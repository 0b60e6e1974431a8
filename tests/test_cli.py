"""The command line runs a scheduled load, stops early when nothing is new, and prints the report."""

from __future__ import annotations

import json

from folders import tables
from starload.__main__ import main
from starload.sources.store import Lake


def test_run_twice_then_report(tmp_path, capsys, spark):
    source = f"{tables('sf0.001')}/car_sales.parquet"
    lake = str(tmp_path / "lake")
    assert main(["run", "--source", source, "--lake", lake, "--schema", "gold_cli_test"]) == 0
    first = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert main(["run", "--source", source, "--lake", lake]) == 0
    second = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert first == second and first["run"] == 1
    stored = Lake(spark, lake).table("fact_sales")
    named = spark.table("gold_cli_test.fact_sales").select(*stored.columns)
    assert stored.count() and named.exceptAll(stored).isEmpty() and named.count() == stored.count()
    assert main(["report", "--source", source, "--limit", "2"]) == 0
    assert "total_units_sold" in capsys.readouterr().out
