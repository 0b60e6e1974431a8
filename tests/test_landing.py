"""Landing loads: all-or-nothing files, quarantine, restart-safe loads, CSV reading and JDBC."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F


def _line(file, no, revenue="10", units="1", day="1"):
    # Made-up landing lines for these tests.
    return (file, no, "B1", "D1", "M-1", revenue, units, "DT20240101", day, "1", "2024", "North", "Ames", "Car")


def test_line_numbers_span_blocks_of_a_split_file(spark, tmp_path):
    from starload.sources.files import with_line_numbers

    path = tmp_path / "lines.txt"
    path.write_text("".join(f"line {i:05d}\n" for i in range(1, 3001)), encoding="utf-8")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        lines = spark.read.text(str(path)).select(
            F.col("_metadata.file_path").alias("f"), F.col("_metadata.file_block_start").alias("b"), "value"
        )
        assert lines.rdd.getNumPartitions() > 10
        got = {r["value"]: r["line_no"] for r in with_line_numbers(lines, "f", "b", first_line=1).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == {f"line {i:05d}": i for i in range(1, 3001)}
