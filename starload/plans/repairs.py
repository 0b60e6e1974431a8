"""Repairs of a published star: sales that no run took, and members that a dimension holds twice."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.operators.dimension import Dimension
from starload.plans.loads import (
    dimension_entries,
    merge_fact,
    prior_lake,
    publish_fact,
    refine_to_silver,
    resolve_fact_rows,
    stage_fact_rows,
    update_dimensions,
)
from starload.plans.runs import FIRST_RUN_AT, STAR_OF_TAKEN_SQL, TAKEN, replay, star_rows
from starload.plans.sales import CURSOR, DIMENSIONS, FACT_COLUMNS, FACT_TABLE, INSERTED_AT
from starload.session import run_concurrently, scratch_dir
from starload.sources.files import materialize, parquet_batch_write, parquet_scan, read_table
from starload.sources.store import Lake, LakeState

CAUGHT_UP = "caught_up"


class RepairError(RuntimeError):
    """The stored tables don't fit the repair; nothing was published."""


# ---------------------------------------------------------------------------
# Late rows


def late_rows(source: DataFrame, state: LakeState) -> DataFrame:
    """Source rows with a sale date that a run has passed, inserted after that run (and after any catch-up).

    Every run notes its cursor bounds and the last insert time that it saw.  Bounds never overlap, so a sale
    date belongs to one run; the notes (a row per run) are matched with the distinct sale dates, and
    those with the source.  The dates are stored in between, so that the planner knows how few they are
    and doesn't shuffle the source for them.
    """
    spark, until = source.sparkSession, state.entries.get(CAUGHT_UP)
    notes = [json.loads(v) for k, v in state.entries.items() if k.startswith(TAKEN)]
    bounds = [(n["lo"], n["hi"], max(n["seen"], until or "")) for n in notes if n["seen"]]
    taken = spark.createDataFrame(bounds, "lo string, hi string, seen string")
    covered = (F.col("lo").isNull() | (F.col(CURSOR) > F.col("lo"))) & (F.col(CURSOR) <= F.col("hi"))
    passed = source.select(CURSOR).distinct().join(F.broadcast(taken), covered).select(
        F.col(CURSOR).alias("_date"), F.col("seen").cast("timestamp_ntz").alias("_seen")
    )
    passed = materialize(passed, "passed-dates")
    joined = source.join(passed, (F.col(CURSOR) == F.col("_date")) & (F.col(INSERTED_AT) > F.col("_seen")))
    return joined.select(*source.columns)


def catch_up(lake: Lake, source: DataFrame) -> LakeState:
    """Add the late rows of ``source`` to the star, each once, as new fact rows; the cursor stays.

    Existing fact rows and surrogate keys stay too, and a late row renames a member only if no
    later sale has named it.  A second catch-up finds nothing new and commits nothing.
    """
    state = lake.state()
    until = source.agg(F.max(INSERTED_AT)).first()[0]
    if until is None or not any(k.startswith(TAKEN) for k in state.entries):
        return state
    run = state.run + 1
    there = source.where(F.col(INSERTED_AT) <= F.lit(until.isoformat(sep=" ")).cast("timestamp_ntz"))
    parquet_batch_write(late_rows(there, state), lake.bronze_path(run))
    bronze = parquet_scan(lake.spark, lake.bronze_path(run))
    if bronze.isEmpty():
        return state
    silver = refine_to_silver(lake, bronze)
    updates = update_dimensions(lake, run, DIMENSIONS, silver, state)
    rows = stage_fact_rows(lake, run, silver, {t: u.path for t, u in updates.items()})
    entries = {**dimension_entries(updates), **merge_fact(lake, run, rows, state, DataFrame.unionByName)}
    entries[f"bronze/{run:06d}"] = lake.bronze_path(run)
    entries[CAUGHT_UP] = until.isoformat(sep=" ")
    return lake.commit(run, entries)


def late_rows_catch_up_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two scheduled runs, the first over the source as of July 2024, then the catch-up; the whole star."""
    source = read_table(spark, data_dir, "car_sales")
    lake = Lake(spark, scratch_dir(spark, "late-rows"))
    replay(lake, source, [FIRST_RUN_AT, None])
    return star_rows(lake, catch_up(lake, source))


# ---------------------------------------------------------------------------
# Duplicate members


def members_to_keep(dim: DataFrame, spec: Dimension) -> DataFrame:
    """Every row of ``dim`` with ``kept``, the smallest surrogate key of its natural key, and ``copies``, the member's rows.

    Null ids are one member.
    """
    key = spec.natural_key
    first = dim.groupBy(key).agg(F.min(spec.surrogate_key).alias("kept"), F.count(F.lit(1)).alias("copies"))
    return dim.join(first.withColumnRenamed(key, "_id"), F.col(key).eqNullSafe(F.col("_id"))).drop("_id")


def repoint(fact: DataFrame, moved: dict[str, DataFrame]) -> DataFrame:
    """Fact rows with the kept keys, each sale once.

    ``moved`` has key, kept and copies by surrogate key column, for members with several rows only.  A join with
    such a dimension gave each sale one fact row per copy.  With the kept keys these rows are
    equal, so of every group of equal rows one in ``copies`` stays (of several dimensions, the product).  A number of rows that doesn't
    divide so is an error: those sales were loaded against other members.
    """
    copies, out = F.lit(1), fact
    for key, keys in moved.items():
        side = keys.select(F.col("key").alias(f"_{key}"), F.col("kept").alias(f"_kept_{key}"), F.col("copies").alias(f"_copies_{key}"))
        out = out.join(side, out[key] == side[f"_{key}"], "left")
        copies = copies * F.coalesce(f"_copies_{key}", F.lit(1))
    columns = [F.coalesce(f"_kept_{c}", c).alias(c) if c in moved else F.col(c) for c in fact.columns]
    out = out.select(*columns, copies.alias("_copies"))
    counted = out.where("_copies > 1").groupBy(*fact.columns, "_copies").agg(F.count(F.lit(1)).alias("_rows"))
    whole = F.when(F.col("_rows") % F.col("_copies") == 0, (F.col("_rows") / F.col("_copies")).cast("int"))
    message = F.lit("fact rows of a duplicate member don't match its copies")
    again = F.explode(F.array_repeat(F.lit(1), F.coalesce(whole, F.raise_error(message).cast("int"))))
    return out.where("_copies = 1").select(*fact.columns).unionByName(counted.select(*fact.columns, again.alias("_one")).drop("_one"))


def repair_duplicate_members(lake: Lake) -> LakeState:
    """Leave each natural key its row with the smallest surrogate key, and point the fact at it.

    Dimensions and fact are published together.  A second repair finds no duplicates and commits nothing.
    """
    state = lake.state()
    run, entries, moved = state.run + 1, {}, {}

    def examine(spec: Dimension) -> tuple[Dimension, DataFrame, bool]:
        members = members_to_keep(lake.table(spec.table, state), spec)
        return spec, members, not members.where("copies > 1").isEmpty()

    for spec, members, doubled in run_concurrently([lambda s=s: examine(s) for s in DIMENSIONS]):
        if doubled:
            kept = members.where(F.col("kept") == F.col(spec.surrogate_key)).drop("kept", "copies")
            entries[f"gold/{spec.table}"] = lake.write_snapshot(spec.table, run, kept)
            moved[spec.surrogate_key] = members.where("copies > 1").select(F.col(spec.surrogate_key).alias("key"), "kept", "copies")
    if not moved:
        return state
    current = lake.partitions(FACT_TABLE, state)
    if current:
        fact = materialize(repoint(lake.table(FACT_TABLE, state).select(*FACT_COLUMNS), moved), "repointed-fact")
        entries.update({f"parts/{FACT_TABLE}/{value}": None for value in current})
        entries.update(merge_fact(lake, run, fact, LakeState()))
    return lake.commit(run, entries)


def repair_duplicate_members_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exported dimensions with every source row loaded against them, then repaired; returns the fact."""
    lake = prior_lake(spark, data_dir, "duplicate-members")
    sales = read_table(spark, data_dir, "car_sales")
    publish_fact(lake, resolve_fact_rows(lake, sales, {d.table: lake.state().entries[f"gold/{d.table}"] for d in DIMENSIONS}))
    return lake.table(FACT_TABLE, repair_duplicate_members(lake)).select(*FACT_COLUMNS)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, tables registered as views under their names).

LATE_ROWS_CATCH_UP_SQL = f"WITH taken AS (SELECT * FROM car_sales WHERE date_id IS NOT NULL), {STAR_OF_TAKEN_SQL}"

REPAIR_DUPLICATE_MEMBERS_SQL = """
SELECT s.revenue, s.units_sold, CAST(s.revenue AS DOUBLE) / nullif(s.units_sold, 0) AS revenue_per_unit,
       (SELECT min(dim_dealer_key) FROM dim_dealer d WHERE d.dealer_id = s.dealer_id) AS dim_dealer_key,
       (SELECT min(dim_model_key) FROM dim_model d WHERE d.model_id = s.model_id) AS dim_model_key,
       (SELECT min(dim_branch_key) FROM dim_branch d WHERE d.branch_id = s.branch_id) AS dim_branch_key,
       (SELECT min(dim_date_key) FROM dim_date d WHERE d.date_id = s.date_id) AS dim_date_key
FROM car_sales s
"""
