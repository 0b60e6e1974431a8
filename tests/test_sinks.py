"""Micro-batch sinks take effect once per batch id, even when a batch is replayed."""

from __future__ import annotations

from starload.sources.store import Lake
from starload.streaming.sinks import PartSink, UpsertSink


def test_upsert_sink_applies_each_batch_once(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / "lake"))
    sink = UpsertSink(lake, "totals", ["k"])
    first = spark.createDataFrame([("a", 1), (None, 2)], "k string, n bigint")
    sink(first, 0)
    runs_after_first = lake.state().run
    sink(first, 0)  # a replay of batch 0 after a failure changes nothing
    assert lake.state(refresh=True).run == runs_after_first
    sink(spark.createDataFrame([("a", 5), ("b", 1), (None, 7)], "k string, n bigint"), 1)
    got = sorted((tuple(r) for r in sink.result().collect()), key=repr)
    assert got == sorted([("a", 5), ("b", 1), (None, 7)], key=repr)


def test_part_sink_writes_each_batch_once(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / "lake"))

    def split(batch):
        return {"good": batch.where("n > 0"), "bad": batch.where("n <= 0")}

    sink = PartSink(lake, "load", split)
    batch = spark.createDataFrame([("a", 1), ("b", -1)], "k string, n bigint")
    sink(batch, 0)
    sink(batch, 0)
    sink(spark.createDataFrame([("c", 2)], "k string, n bigint"), 1)
    good = spark.read.parquet(*sink.parts("good"))
    bad = spark.read.parquet(*sink.parts("bad"))
    assert sorted(r["k"] for r in good.collect()) == ["a", "c"]
    assert [r["k"] for r in bad.collect()] == ["b"]
