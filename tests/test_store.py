"""The snapshot store: run manifest, first-load tables, catalog publishing."""

from __future__ import annotations

import pytest

from starload.plans.sales import DIM_BRANCH
from starload.sources import store
from starload.sources.store import Lake


def test_commits_follow_each_other_and_survive_a_new_reader(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / "lake"))
    assert lake.state().run == 0
    lake.adopt({}, "DT1")
    with pytest.raises(RuntimeError):
        lake.commit(3, {"x": "y"})
    lake.commit(2, {"watermark": "DT2", "extra": "v"})
    lake.commit(3, {"extra": None})
    again = Lake(spark, str(tmp_path / "lake")).state()
    assert (again.run, again.watermark, "extra" in again.entries) == (3, "DT2", False)


def test_table_or_empty_before_the_first_load_and_publishing(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / "lake"), catalog_schema="gold_store_test")
    empty = lake.table_or_empty("dim_branch", DIM_BRANCH.schema)
    assert empty.count() == 0 and empty.schema == DIM_BRANCH.schema
    first = spark.createDataFrame([("B1", "North", 1)], DIM_BRANCH.schema)
    path = lake.write_snapshot("dim_branch", 1, first)
    lake.commit(1, {"gold/dim_branch": path})
    assert [tuple(r) for r in spark.table("gold_store_test.dim_branch").collect()] == [("B1", "North", 1)]
    second = spark.createDataFrame([("B1", "North II", 1), ("B2", "South", 2)], DIM_BRANCH.schema)
    lake.commit(2, {"gold/dim_branch": lake.write_snapshot("dim_branch", 2, second)})
    assert spark.table("gold_store_test.dim_branch").count() == 2
    # The first snapshot is untouched: readers of run 1 still see it.
    assert spark.read.parquet(path).count() == 1


def test_first_load_table_helpers(spark, tmp_path):
    df = spark.createDataFrame([("B1", "North", 1)], DIM_BRANCH.schema)
    name = "gold_helpers_test.dim_branch"
    assert store.table_or_empty(spark, name, df).count() == 0
    store.table_publish(spark, df, name, str(tmp_path / "dim_branch"))
    assert store.table_scan(spark, name).count() == 1
    assert store.table_or_empty(spark, name, df).count() == 1


def test_partitioned_table_rewrites_only_touched_partitions(spark, tmp_path):
    from pyspark.sql import functions as F

    lake = Lake(spark, str(tmp_path / "lake"), catalog_schema="gold_parts_test")
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (40, "c"), (None, "n")], "k bigint, v string")
    bucket = (F.col("k") / 32).cast("long")
    lake.commit(1, lake.write_partitions("t", 1, rows.withColumn("p", bucket), "p", ["0", "1", store.NULL_PARTITION]))
    first = lake.partitions("t")
    named = spark.table("gold_parts_test.t")
    assert sorted(r["v"] for r in named.collect()) == ["a", "b", "c", "n"]
    more = spark.createDataFrame([(3, "d"), (70, "e")], "k bigint, v string")
    lake.commit(2, lake.write_partitions("t", 2, more.withColumn("p", bucket), "p", ["0", "2"]))
    parts = lake.partitions("t")
    assert parts["1"] == first["1"] and parts["0"] != first["0"]
    assert sorted(r["v"] for r in lake.table("t").collect()) == ["c", "d", "e", "n"]
    assert sorted(r["v"] for r in spark.table("gold_parts_test.t").collect()) == ["c", "d", "e", "n"]
    assert [r["v"] for r in spark.table("gold_parts_test.t").where("p is null").collect()] == ["n"]
