"""A fact stored by sale month: a merge rewrites the months it touches and moves only its own rows.

Each month is a partition that the run manifest names, so months without a change keep their files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.operators.upsert import check_unambiguous
from starload.plans.sales import CURSOR, DIM_DATE, FACT_COLUMNS, FACT_KEYS
from starload.sources.files import materialize
from starload.sources.store import NULL_PARTITION, Lake, LakeState

MONTHLY_FACT = "fact_sales_by_month"
SALE_MONTH = "sale_month"


def with_sale_month(rows: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Fact rows with the month (yyyymm) of their date key; null without a key, or if its id is no date."""
    month = F.regexp_extract(CURSOR, r"^DT(\d{4})-?(\d{2})-?\d{2}\z", 1), F.regexp_extract(CURSOR, r"^DT(\d{4})-?(\d{2})-?\d{2}\z", 2)
    months = dim_date.select(DIM_DATE.surrogate_key, F.nullif(F.concat(*month), F.lit("")).alias(SALE_MONTH))
    return rows.select(*FACT_COLUMNS).join(months, DIM_DATE.surrogate_key, "left").select(*FACT_COLUMNS, SALE_MONTH)


def _months(rows: DataFrame) -> list[str]:
    """The months that occur, as folder names."""
    return [NULL_PARTITION if r[0] is None else r[0] for r in rows.select(SALE_MONTH).distinct().collect()]


def store_by_month(lake: Lake, rows: DataFrame) -> LakeState:
    """First load of the fact, from rows with resolved keys."""
    run = lake.state().run + 1
    dated = materialize(with_sale_month(rows, lake.table(DIM_DATE.table)), "fact-by-month")
    return lake.commit(run, lake.write_partitions(MONTHLY_FACT, run, dated, SALE_MONTH, _months(dated), [DIM_DATE.surrogate_key]))


def merged_month_rows(target: DataFrame, batch: DataFrame) -> DataFrame:
    """``target`` with the measures of ``batch`` where all four keys match, and the batch's other rows added.

    The stored rows stay in the tasks that read them as long as the batch is small enough for Spark to
    broadcast it; only keys that matched are shuffled.  Null keys match nothing.
    """
    columns = [c for c in target.columns if c not in FACT_KEYS]
    new = batch.select(*FACT_KEYS, F.struct(*columns).alias("_new"))
    both = target.join(new, FACT_KEYS, "left")
    updated = both.select(*FACT_KEYS, *[F.when(F.col("_new").isNotNull(), F.col(f"_new.{c}")).otherwise(F.col(c)).alias(c) for c in columns])
    matched = target.select(*FACT_KEYS).join(batch.select(*FACT_KEYS), FACT_KEYS, "left_semi").distinct()
    return updated.unionByName(batch.join(matched, FACT_KEYS, "left_anti"))


def merge_by_month(lake: Lake, rows: DataFrame) -> LakeState:
    """Upsert rows with resolved keys into the fact; two rows that match one fact row are an error, and nothing changes."""
    state = lake.state()
    run, stored = state.run + 1, lake.partitions(MONTHLY_FACT, state)
    dim_date = lake.table(DIM_DATE.table, state)
    batch = materialize(with_sale_month(rows, dim_date), "restated")
    months = _months(batch)
    if not months:
        return state
    merged, paths = batch, [stored[m] for m in months if m in stored]
    if paths:
        target = with_sale_month(lake.spark.read.parquet(*paths), dim_date)
        check_unambiguous(target, batch, FACT_KEYS)
        merged = merged_month_rows(target, batch)
    folder = lake.snapshot_path(MONTHLY_FACT, run)
    merged.write.mode("overwrite").partitionBy(SALE_MONTH).parquet(folder)
    return lake.commit(run, {f"parts/{MONTHLY_FACT}/{m}": f"{folder}/{SALE_MONTH}={m}" for m in months})
