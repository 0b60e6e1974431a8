"""Structured Streaming jobs on small made-up source rows arriving as files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from starload.sources.store import Lake
from starload.streaming import jobs as streams

SCHEMA = (
    "branch_id string, dealer_id string, model_id string, revenue bigint, units_sold bigint, date_id string, "
    "day int, month int, year int, branch_name string, dealer_name string, product_name string, "
    "inserted_at timestamp_ntz"
)


def _row(branch, dealer, revenue, units, date_id, at):
    # Made-up sale lines for these tests.
    y, m, d = int(date_id[2:6]), int(date_id[6:8]), int(date_id[8:10])
    return (branch, dealer, "Ash-M1", revenue, units, date_id, d, m, y, f"N{branch}", f"N{dealer}", "Ash", at)


T0 = dt.datetime(2024, 7, 1, 9, 15)
FIRST = [
    _row("B1", "D1", 100, 1, "DT20240630", T0),
    _row("B1", "D1", 100, 1, "DT20240630", T0),
    _row("B2", "D2", 50, 0, "DT20240701", T0 + dt.timedelta(minutes=50)),
]
SECOND = [
    _row("B1", "D1", 100, 1, "DT20240630", T0 + dt.timedelta(days=3)),
    _row("B2", "D3", 70, 2, "DT20240702", T0 + dt.timedelta(days=3, hours=1)),
    _row(None, "D3", 20, 1, "DT20240601", T0 + dt.timedelta(days=3, hours=2)),
]


def _arrive(spark, folder, n, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{folder}/arrival={n}")


def _stream(spark, folder):
    return streams.source_stream(spark, folder, spark.createDataFrame([], SCHEMA).schema, max_files_per_trigger=1)


def _bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_bronze_stream_restarts_from_its_checkpoint(spark, tmp_path):
    src, bronze, ckpt = str(tmp_path / "in"), str(tmp_path / "bronze"), str(tmp_path / "ckpt")
    _arrive(spark, src, 1, FIRST)
    streams.land_to_bronze(_stream(spark, src), bronze, ckpt)
    _arrive(spark, src, 2, SECOND)
    streams.land_to_bronze(_stream(spark, src), bronze, ckpt)
    streams.land_to_bronze(_stream(spark, src), bronze, ckpt)
    assert _bag(spark.read.parquet(bronze)) == _bag(spark.createDataFrame(FIRST + SECOND, SCHEMA))


def test_dedup_drops_exact_repeats_only(spark, tmp_path):
    src = str(tmp_path / "in")
    _arrive(spark, src, 1, FIRST)
    _arrive(spark, src, 2, SECOND)
    got = streams.dedup_to_bronze(_stream(spark, src), str(tmp_path / "b"), str(tmp_path / "c"))
    assert got.count() == 5
    assert _bag(got) == _bag(spark.createDataFrame(FIRST + SECOND, SCHEMA).distinct())


def test_running_totals_and_hourly_windows(spark, tmp_path):
    src = str(tmp_path / "in")
    _arrive(spark, src, 1, FIRST)
    _arrive(spark, src, 2, SECOND)
    rows = spark.createDataFrame(FIRST + SECOND, SCHEMA)
    totals = streams.run_into_table(
        streams.year_branch_totals(_stream(spark, src)), Lake(spark, str(tmp_path / "l1")),
        "totals", ["year", "branch_name"], str(tmp_path / "c1"),
    )
    want = rows.groupBy("year", "branch_name").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("units_sold").alias("total_units_sold"),
        F.sum("revenue").alias("total_revenue"),
    )
    assert _bag(totals) == _bag(want)
    hourly = streams.run_into_table(
        streams.hourly_inserts(_stream(spark, src)), Lake(spark, str(tmp_path / "l2")),
        "hourly", ["window_start"], str(tmp_path / "c2"),
    )
    assert sorted((r["window_start"], r["rows"]) for r in hourly.collect()) == [
        (dt.datetime(2024, 7, 1, 9), 2),
        (dt.datetime(2024, 7, 1, 10), 1),
        (dt.datetime(2024, 7, 4, 9), 1),
        (dt.datetime(2024, 7, 4, 10), 1),
        (dt.datetime(2024, 7, 4, 11), 1),
    ]


def test_cursor_per_micro_batch_skips_rows_at_or_below_it(spark, tmp_path):
    src = str(tmp_path / "in")
    _arrive(spark, src, 1, FIRST)
    _arrive(spark, src, 2, SECOND)
    lake = Lake(spark, str(tmp_path / "lake"))
    lake.adopt({}, "DT20240630")
    batches = streams.cursor_extract(_stream(spark, src), lake, str(tmp_path / "c"))
    got = sorted(r["date_id"] for r in spark.read.parquet(*batches).collect())
    assert got == ["DT20240701", "DT20240702"]
    assert lake.state(refresh=True).watermark == "DT20240702"


def test_the_cursor_moves_once_per_insert_year_however_files_fall(spark, tmp_path):
    old, new, newest = dt.datetime(2023, 5, 1), dt.datetime(2024, 5, 1), dt.datetime(2025, 5, 1)
    a, b = _row("B1", "D1", 1, 1, "DT20230401", old), _row("B1", "D1", 2, 1, "DT20230301", old)
    c, d = _row("B1", "D1", 3, 1, "DT20240401", new), _row("B1", "D1", 4, 1, "DT20230401", new)  # d comes too late
    late = _row("B1", "D1", 5, 1, "DT20240801", old)  # its year is taken when it arrives
    e, f = _row("B1", "D1", 6, 1, "DT20240801", newest), _row("B1", "D1", 7, 1, "DT20250301", newest)
    src, lake = str(tmp_path / "in"), Lake(spark, str(tmp_path / "lake"))
    lake.adopt({}, "DT20230101")

    def run(ended=False):
        paths = streams.cursor_extract_by_year(_stream(spark, src), lake, str(tmp_path / "years"), str(tmp_path / "ckpt"), ended)
        return sorted(r["revenue"] for r in spark.read.parquet(*paths).collect()), lake.state().watermark

    for n, rows in enumerate([[a, d], [c, b]]):
        _arrive(spark, src, n, rows)
    assert run() == ([1, 2], "DT20230401")  # 2024 may go on
    _arrive(spark, src, 2, [late, e])
    assert run() == ([1, 2, 3, 5], "DT20240801")
    _arrive(spark, src, 3, [f])
    assert run(ended=True) == run(ended=True) == ([1, 2, 3, 5, 7], "DT20250301")


def test_one_day_of_a_deduplicated_stream_is_written_by_several_tasks(spark, tmp_path):
    rows = [_row("B1", f"D{i}", i, 1, "DT20240630", T0) for i in range(4000)]
    _arrive(spark, str(tmp_path / "in"), 1, rows + rows[:50])
    coalesce = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # so few rows would end up in one task
    try:
        landed = streams.dedup_to_bronze(_stream(spark, str(tmp_path / "in")), str(tmp_path / "bronze"), str(tmp_path / "ckpt"))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesce)
    assert landed.count() == 4000
    assert len(list((tmp_path / "bronze" / "batch=0" / "insert_day=2024-07-01").glob("*.parquet"))) > 1


def test_a_larger_backlog_needs_no_more_micro_batches(spark, tmp_path):
    src = str(tmp_path / "in")
    spark.createDataFrame(FIRST * 30, SCHEMA).repartition(30).write.parquet(f"{src}/arrival=0")
    files = streams.files_per_batch(spark, src, batches=3)
    assert (files, streams.files_per_batch(spark, src, batches=3, least=40)) == (10, 40)
    schema = spark.createDataFrame([], SCHEMA).schema
    query = streams.land_to_bronze(streams.source_stream(spark, src, schema, files), str(tmp_path / "b"), str(tmp_path / "c"))
    assert len([p for p in query.recentProgress if p["numInputRows"]]) == 3
    assert spark.read.parquet(str(tmp_path / "b")).count() == 90


def test_a_deduplicated_stream_without_arrivals_is_empty(spark, tmp_path):
    (tmp_path / "in").mkdir()
    landed = streams.dedup_to_bronze(_stream(spark, str(tmp_path / "in")), str(tmp_path / "bronze"), str(tmp_path / "ckpt"))
    assert landed.count() == 0 and len(landed.columns) == 13


def test_running_totals_keep_their_state_in_one_partition_a_core(spark, tmp_path):
    src, partitions = str(tmp_path / "in"), spark.conf.get("spark.sql.shuffle.partitions")
    _arrive(spark, src, 1, FIRST)
    streams.run_into_table(
        streams.hourly_inserts(_stream(spark, src)), Lake(spark, str(tmp_path / "lake")), "hourly", ["window_start"], str(tmp_path / "c")
    )
    state = [p for p in (tmp_path / "c" / "state" / "0").iterdir() if p.name.isdigit()]
    assert len(state) == spark.sparkContext.defaultParallelism < int(partitions)
    assert spark.conf.get("spark.sql.shuffle.partitions") == partitions
