"""Edge cases of the column functions and operators, on small rows built here."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType

from starload.functions.columns import date_of_date_id, is_bad_number, model_category, revenue_per_unit, whole_number
from starload.operators.dimension import Dimension, assign_surrogate_keys, latest_members, scd1
from starload.operators.fact import star_key_join
from starload.operators.incremental import incremental_extract, range_filter, watermark_advance
from starload.operators.upsert import AmbiguousMergeError, upsert

DIM = Dimension("dim_dealer", "dealer_id", "dealer_name", "dim_dealer_key")


def test_model_category_cases(spark):
    df = spark.createDataFrame([("A-B-C",), ("X",), ("-A",), ("",), (None,)], "m string")
    got = [r[0] for r in df.select(model_category("m")).collect()]
    assert got == ["A", "X", "", "", None]


def test_revenue_per_unit_is_null_for_zero_or_null_units(spark):
    df = spark.createDataFrame([(10, 4), (5, 0), (None, 2), (3, None), (-9, 2)], "r bigint, u bigint")
    got = [r[0] for r in df.select(revenue_per_unit("r", "u")).collect()]
    assert got == [2.5, None, None, None, -4.5]


@pytest.mark.parametrize(
    ("text", "value", "bad"),
    [
        ("12.7", 12, False),
        ("-12.7", -12, False),
        (" 42 ", 42, False),
        ("+7", 7, False),
        ("", None, False),
        ("   ", None, False),
        (None, None, False),
        ("abc", None, True),
        ("N/A", None, True),
        ("12,5", None, True),
        ("1O0", None, True),
        ("--", None, True),
        ("#VALUE!", None, True),
        ("9223372036854775808", None, True),
        ("9223372036854775807", 9223372036854775807, False),
    ],
)
def test_whole_number_conversion(spark, text, value, bad):
    df = spark.createDataFrame([(text,)], "t string")
    row = df.select(whole_number("t", LongType()), is_bad_number("t", LongType())).first()
    assert (row[0], row[1]) == (value, bad)


def test_int_overflow_is_bad(spark):
    df = spark.createDataFrame([("2147483648",), ("2147483647",)], "t string")
    got = [tuple(r) for r in df.select(whole_number("t", IntegerType()), is_bad_number("t", IntegerType())).collect()]
    assert got == [(None, True), (2147483647, False)]


def test_date_of_date_id(spark):
    df = spark.createDataFrame([("DT20240229",), ("DT20230229",), ("DT2018-05-22",), (None,), ("DT2024011",)], "d string")
    got = [r[0] for r in df.select(date_of_date_id("d")).collect()]
    assert [str(g) if g else None for g in got] == ["2024-02-29", None, None, None, None]


def test_range_filter_bounds_and_string_order(spark):
    df = spark.createDataFrame([("DT10",), ("DT5",), ("DT7",), (None,)], "c string")
    # Binary string order: DT10 < DT5 < DT7, so a watermark DT9 takes nothing new.
    assert range_filter(df, "c", "DT9", "DT9").count() == 0
    assert [r[0] for r in range_filter(df, "c", "DT5", "DT7").collect()] == ["DT7"]
    batch, hi = incremental_extract(df, "DT5", "c")
    assert hi == "DT7" and [r[0] for r in batch.collect()] == ["DT7"]
    empty, same = incremental_extract(df, "DT7", "c")
    assert empty.count() == 0 and same == "DT7"


def test_watermark_never_moves_backwards_or_to_null():
    assert watermark_advance("DT5", "DT4") == "DT5"
    assert watermark_advance("DT5", None) == "DT5"
    assert watermark_advance(None, "DT1") == "DT1"
    assert watermark_advance("DT1", "DT2") == "DT2"


def test_upsert_updates_inserts_keeps_and_sets_null(spark):
    target = spark.createDataFrame([(1, "a"), (1, "a2"), (2, "b"), (None, "n")], "k bigint, v string")
    source = spark.createDataFrame([(1, None), (3, "c"), (3, "c2"), (None, "m")], "k bigint, v string")
    got = sorted((tuple(r) for r in upsert(target, source, ["k"]).collect()), key=repr)
    # Both target rows with key 1 are updated (to null); unmatched source rows,
    # duplicates included, are inserted; a null key never matches.
    assert got == sorted([(1, None), (1, None), (2, "b"), (None, "n"), (3, "c"), (3, "c2"), (None, "m")], key=repr)


def test_upsert_rejects_two_source_rows_for_one_target_row(spark):
    target = spark.createDataFrame([(1, "a")], "k bigint, v string")
    source = spark.createDataFrame([(1, "x"), (1, "y")], "k bigint, v string")
    with pytest.raises(AmbiguousMergeError):
        upsert(target, source, ["k"])


def test_latest_member_takes_greatest_name_of_latest_date(spark):
    rows = spark.createDataFrame(
        [("D1", "Old", "DT1"), ("D1", "New", "DT2"), ("D1", "Alt", "DT2"), ("D2", None, "DT3"), ("D2", "X", "DT1")],
        "dealer_id string, dealer_name string, date_id string",
    )
    got = dict(tuple(r) for r in latest_members(rows, DIM, "date_id").collect())
    assert got == {"D1": "New", "D2": None}


def test_scd1_on_empty_dimension_starts_at_one_and_keeps_one_null_member(spark):
    empty = spark.createDataFrame([], DIM.schema)
    rows = spark.createDataFrame(
        [("D2", "B", "DT1"), (None, "N", "DT1"), ("D1", "A", "DT1"), (None, "N2", "DT2")],
        "dealer_id string, dealer_name string, date_id string",
    )
    first = scd1(rows, empty, DIM)
    assert sorted((tuple(r) for r in first.collect()), key=repr) == sorted(
        [(None, "N2", 1), ("D1", "A", 2), ("D2", "B", 3)], key=repr
    )
    again = spark.createDataFrame([(None, "N3", "DT3"), ("D0", "Z", "DT3")], "dealer_id string, dealer_name string, date_id string")
    second = scd1(again, first, DIM)
    assert sorted((tuple(r) for r in second.collect()), key=repr) == sorted(
        [(None, "N3", 1), ("D1", "A", 2), ("D2", "B", 3), ("D0", "Z", 4)], key=repr
    )


def test_scd1_updates_every_row_of_a_repeated_natural_key(spark):
    dim = spark.createDataFrame([("D1", "A", 10), ("D1", "A ", 20), ("D2", "B", 5)], DIM.schema)
    rows = spark.createDataFrame([("D1", None, "DT9")], "dealer_id string, dealer_name string, date_id string")
    got = sorted((tuple(r) for r in scd1(rows, dim, DIM).collect()), key=repr)
    assert got == sorted([("D1", None, 10), ("D1", None, 20), ("D2", "B", 5)], key=repr)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.text(alphabet="AB-é東 ", min_size=0, max_size=4), min_size=1, max_size=40, unique=True))
def test_surrogate_keys_do_not_depend_on_partitioning(spark, ids):
    df = spark.createDataFrame([(i,) for i in ids], "id string")
    one = {r[0]: r[1] for r in assign_surrogate_keys(df, ["id"], 5, "k", partitions=1, single_task_limit=0).collect()}
    seven = {
        r[0]: r[1]
        for r in assign_surrogate_keys(df.repartition(3), ["id"], 5, "k", partitions=7, single_task_limit=0).collect()
    }
    single = {r[0]: r[1] for r in assign_surrogate_keys(df.repartition(2), ["id"], 5, "k").collect()}
    assert one == seven == single
    assert sorted(one.values()) == list(range(5, 5 + len(ids)))
    assert [one[i] for i in sorted(ids, key=lambda s: s.encode())] == sorted(one.values())


def test_star_key_join_keeps_rows_and_totals(spark):
    rows = spark.createDataFrame(
        [("D1", 10, 2), ("D9", 5, 1), (None, 7, 1), ("D1", 3, 0)], "dealer_id string, revenue bigint, units_sold bigint"
    )
    dim = spark.createDataFrame([("D1", "A", 1), (None, "N", 2)], DIM.schema)
    out = star_key_join(rows, [(DIM, dim)], ["revenue", "units_sold"])
    got = sorted((tuple(r) for r in out.collect()), key=repr)
    assert got == sorted([(10, 2, 1), (5, 1, None), (7, 1, None), (3, 0, 1)], key=repr)
    assert out.agg(F.sum("revenue")).first()[0] == 25


def test_member_lookup_split_and_union(spark):
    from starload.operators.dimension import (
        dim_key_lookup,
        distinct_members,
        existing_members,
        new_members,
        union_members,
    )

    rows = spark.createDataFrame(
        [("D1", "A"), ("D1", "A"), ("D1", "B"), (None, "N"), ("D3", "C")], "dealer_id string, dealer_name string"
    )
    members = distinct_members(rows, ["dealer_id", "dealer_name"])
    assert members.count() == 4
    dim = spark.createDataFrame([("D1", "A", 7), (None, "N", 9)], DIM.schema)
    looked = sorted((tuple(r) for r in dim_key_lookup(members, dim, DIM).collect()), key=repr)
    assert looked == sorted([("D1", "A", 7), ("D1", "B", 7), (None, "N", 9), ("D3", "C", None)], key=repr)
    old = existing_members(members, dim, DIM)
    new = new_members(members, dim, DIM)
    assert sorted((r[0] for r in new.collect()), key=repr) == ["D3"]
    both = union_members(new.withColumn("dim_dealer_key", F.lit(10).cast("long")), old)
    assert both.count() == 4


def test_sql_on_an_unregistered_parquet_folder(spark, tmp_path):
    from starload.sources.files import parquet_path_sql

    spark.createDataFrame([(1, "a"), (2, "b")], "k bigint, v string").write.parquet(str(tmp_path / "t"))
    out = parquet_path_sql(spark, "sum(k) AS s", str(tmp_path / "t"))
    assert out.first()["s"] == 3
