"""Load stages of the sales star: bronze extract, silver, dimensions and fact.

Each stage reads what the previous one wrote and writes its own output
once; tables are published through the lake's run manifest (see
``starload.sources.store``), so a failed stage never leaves a half-published
table behind.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.operators.dimension import Dimension, scd1_update
from starload.operators.fact import star_key_join
from starload.operators.incremental import high_watermark, is_new, range_filter, watermark_advance
from starload.operators.upsert import upsert
from starload.plans.quality import stored_watermark
from starload.plans.sales import (
    CURSOR,
    DIMENSIONS,
    DIMENSIONS_BY_NAME,
    DIM_DATE,
    FACT_COLUMNS,
    FACT_KEYS,
    FACT_TABLE,
    MEASURES,
    build_silver,
    with_measures,
)
from starload.session import run_concurrently, scratch_dir
from starload.sources.files import parquet_batch_write, parquet_overwrite, parquet_scan, read_table
from starload.sources.store import NULL_PARTITION, WATERMARK, Lake, LakeState


# ---------------------------------------------------------------------------
# Stages


def extract_to_bronze(lake: Lake, source: DataFrame, run: int, lo: str | None, hi: str) -> DataFrame:
    """Land the rows with ``lo < cursor <= hi`` unchanged as bronze batch ``run``; read it back."""
    path = lake.bronze_path(run)
    parquet_batch_write(range_filter(source, CURSOR, lo, hi), path)
    return parquet_scan(lake.spark, path)


def load_bronze(lake: Lake, source: DataFrame) -> tuple[LakeState, DataFrame | None]:
    """Extract what is new since the stored watermark into a bronze batch and advance the watermark.

    The watermark is committed only after the batch is written, never
    moves backwards, and a run that finds nothing new commits nothing.
    """
    state = lake.state()
    lo = state.watermark
    hi = high_watermark(source, CURSOR)
    if not is_new(lo, hi):
        return state, None
    run = state.run + 1
    bronze = extract_to_bronze(lake, source, run, lo, hi)
    new_state = lake.commit(
        run, {f"bronze/{run:06d}": lake.bronze_path(run), WATERMARK: watermark_advance(lo, hi)}
    )
    return new_state, bronze


def refine_to_silver(lake: Lake, bronze: DataFrame) -> DataFrame:
    """Overwrite the silver folder with the refined batch and read it back."""
    parquet_overwrite(build_silver(bronze), lake.silver_path)
    return parquet_scan(lake.spark, lake.silver_path)


@dataclass(frozen=True)
class DimensionUpdate:
    """A written (not yet published) dimension snapshot and the next free key after it."""

    table: str
    path: str
    next_key: int

    def entries(self) -> dict[str, str | None]:
        return {f"gold/{self.table}": self.path, f"next_key/{self.table}": str(self.next_key)}


def update_dimension(
    lake: Lake, run: int, spec: Dimension, silver: DataFrame, state: LakeState
) -> DimensionUpdate:
    """Type-1 update of one dimension from the silver rows; writes (not yet publishes) its snapshot.

    The next free key is carried in the manifest, so only a dimension the
    lake did not build itself is scanned for its largest key.
    """
    current = lake.table(spec.table, state)
    if current is None:
        current = lake.spark.createDataFrame([], spec.schema)
    known = state.entries.get(f"next_key/{spec.table}")
    result = scd1_update(silver, current, spec, CURSOR, next_key=int(known) if known else None)
    return DimensionUpdate(spec.table, lake.write_snapshot(spec.table, run, result.table), result.next_key)


def update_dimensions(
    lake: Lake, run: int, specs: list[Dimension], silver: DataFrame, state: LakeState
) -> dict[str, DimensionUpdate]:
    """Update several dimensions side by side (they never read each other)."""
    updates = run_concurrently([lambda s=s: update_dimension(lake, run, s, silver, state) for s in specs])
    return {u.table: u for u in updates}


def dimension_entries(updates: dict[str, DimensionUpdate]) -> dict[str, str | None]:
    entries: dict[str, str | None] = {}
    for u in updates.values():
        entries.update(u.entries())
    return entries


def resolve_fact_rows(lake: Lake, silver: DataFrame, dim_paths: dict[str, str]) -> DataFrame:
    """Measures of every silver row with the surrogate keys of the given dimension snapshots."""
    dims = [(spec, parquet_scan(lake.spark, dim_paths[spec.table])) for spec in DIMENSIONS]
    return star_key_join(with_measures(silver), dims, MEASURES)


def stage_fact_rows(lake: Lake, run: int, silver: DataFrame, dim_paths: dict[str, str]) -> DataFrame:
    """Resolve the batch's fact rows once and store them, so the merge and its checks read them back."""
    path = f"{lake.root}/staging/fact_rows/batch={run:06d}"
    resolve_fact_rows(lake, silver, dim_paths).write.mode("overwrite").parquet(path)
    return parquet_scan(lake.spark, path)


# The fact is stored in ranges of this many consecutive date keys.
FACT_PARTITION = "date_bucket"
FACT_PARTITION_WIDTH = 32


def fact_partition() -> F.Column:
    """The fact partition of a row: its date key's range (null for a null date key)."""
    return F.floor(F.col("dim_date_key") / F.lit(FACT_PARTITION_WIDTH)).cast("long")


def merge_fact(
    lake: Lake,
    run: int,
    rows: DataFrame,
    state: LakeState,
    merge: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
    dealt: bool = False,
) -> dict[str, str | None]:
    """Bring resolved rows into the fact; returns manifest entries.

    The first load creates the fact.  Later loads upsert on the four keys: a
    matched row takes the new measures, and two source rows matching one fact
    row is an error.  ``merge`` (of stored and new rows) can be another way,
    such as :func:`add_measures` or ``DataFrame.union``; it also makes the first load.  With ``dealt``
    its rows already lie in ranges of the date key and are written from where they are.

    Because the date key is one of the merge keys, a row can only match rows
    of its own date-key range, so only the partitions the batch touches are
    read, merged and rewritten (to new folders, never over the fact being
    read); every other partition stays where it is.
    """
    rows = rows.select(*FACT_COLUMNS)
    touched = [
        NULL_PARTITION if r[0] is None else str(r[0])
        for r in rows.select(fact_partition()).distinct().collect()
    ]
    current = lake.partitions(FACT_TABLE, state)
    target_paths = [current[p] for p in touched if p in current]
    merged = rows
    if target_paths:
        target = lake.spark.read.parquet(*target_paths).select(*FACT_COLUMNS)
        merged = merge(target, rows) if merge else upsert(target, rows, FACT_KEYS)
    elif merge:
        merged = merge(rows.limit(0), rows)
    return lake.write_partitions(
        FACT_TABLE,
        run,
        merged.withColumn(FACT_PARTITION, fact_partition()),
        FACT_PARTITION,
        touched,
        cluster_by=["dim_date_key"],
        dealt=dealt,
    )


def add_measures(stored: DataFrame, new: DataFrame) -> DataFrame:
    """One fact row per combination of keys (null equals null), its measures summed over both sides.

    Both sides are shuffled once, by ranges of the keys with the date key first, which also suits the
    fact's partitions.  A day with many sales is spread over several ranges.
    """
    both = stored.select("revenue", "units_sold", *FACT_KEYS).unionByName(new.select("revenue", "units_sold", *FACT_KEYS))
    both = both.repartitionByRange(*sorted(FACT_KEYS, key=lambda k: k != DIM_DATE.surrogate_key))
    summed = both.groupBy(*FACT_KEYS).agg(F.sum("revenue").alias("revenue"), F.sum("units_sold").alias("units_sold"))
    return with_measures(summed).select(*FACT_COLUMNS)


def publish_fact(lake: Lake, rows: DataFrame) -> LakeState:
    """Create or merge the fact from already resolved rows in a run of its own."""
    state = lake.state()
    run = state.run + 1
    return lake.commit(run, merge_fact(lake, run, rows, state))


# ---------------------------------------------------------------------------
# Lakes for the jobs below


# Catalog schema in which the dimension jobs register the tables they publish.
GOLD_SCHEMA = "gold"


def prior_lake(
    spark: SparkSession, data_dir: str, name: str, with_dims: bool = True, catalog_schema: str | None = None
) -> Lake:
    """A new lake started from the exported watermark and (optionally) the exported dimensions."""
    lake = Lake(spark, scratch_dir(spark, name), catalog_schema)
    lo = stored_watermark(read_table(spark, data_dir, "load_watermark"))
    tables = {d.table: f"{data_dir.rstrip('/')}/{d.table}.parquet" for d in DIMENSIONS} if with_dims else {}
    lake.adopt(tables, lo)
    return lake


def first_load_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a first full load lands in silver: every source row with a non-null cursor."""
    return build_silver(read_table(spark, data_dir, "car_sales").where(F.col(CURSOR).isNotNull()))


def publish_dimensions(lake: Lake, silver: DataFrame, names: list[str] | None = None) -> LakeState:
    """Update and publish the named dimensions (all four by default) in one run."""
    state = lake.state()
    run = state.run + 1
    specs = [DIMENSIONS_BY_NAME[n] for n in names] if names else DIMENSIONS
    return lake.commit(run, dimension_entries(update_dimensions(lake, run, specs, silver, state)))


def initial_star(lake: Lake, silver: DataFrame) -> LakeState:
    """First load: the four dimensions from ``silver``, then the fact resolved against them."""
    state = publish_dimensions(lake, silver)
    run = state.run + 1
    dim_paths = {d.table: state.entries[f"gold/{d.table}"] for d in DIMENSIONS}
    return lake.commit(run, merge_fact(lake, run, stage_fact_rows(lake, run, silver, dim_paths), state))


# ---------------------------------------------------------------------------
# Jobs over a folder of exported tables


def extract_bronze_batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the rows newer than the stored watermark into a new bronze batch."""
    lake = prior_lake(spark, data_dir, "extract-bronze", with_dims=False)
    _, bronze = load_bronze(lake, read_table(spark, data_dir, "car_sales"))
    if bronze is None:
        return read_table(spark, data_dir, "car_sales").limit(0)
    return bronze


def build_silver_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the current bronze batch, then overwrite silver with its refined rows."""
    lake = prior_lake(spark, data_dir, "build-silver", with_dims=False)
    _, bronze = load_bronze(lake, read_table(spark, data_dir, "car_sales"))
    if bronze is None:
        return build_silver(read_table(spark, data_dir, "car_sales").limit(0))
    return refine_to_silver(lake, bronze)


def initial_dimension_job(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """First load of one dimension from every source row with a non-null cursor."""
    lake = Lake(spark, scratch_dir(spark, f"initial-{table}"), GOLD_SCHEMA)
    state = publish_dimensions(lake, first_load_rows(spark, data_dir), [table])
    return lake.table(table, state).select(*DIMENSIONS_BY_NAME[table].columns)


def incremental_dimension_job(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Type-1 update of the exported dimension from the batch above the stored watermark."""
    lake = prior_lake(spark, data_dir, f"incremental-{table}", catalog_schema=GOLD_SCHEMA)
    source = read_table(spark, data_dir, "car_sales")
    state, bronze = load_bronze(lake, source)
    if bronze is not None:
        silver = refine_to_silver(lake, bronze)
        state = publish_dimensions(lake, silver, [table])
    return lake.table(table, state).select(*DIMENSIONS_BY_NAME[table].columns)


def initial_dim_branch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return initial_dimension_job(spark, data_dir, "dim_branch")


def initial_dim_dealer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return initial_dimension_job(spark, data_dir, "dim_dealer")


def initial_dim_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return initial_dimension_job(spark, data_dir, "dim_model")


def initial_dim_date_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return initial_dimension_job(spark, data_dir, "dim_date")


def incremental_dim_branch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return incremental_dimension_job(spark, data_dir, "dim_branch")


def incremental_dim_dealer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return incremental_dimension_job(spark, data_dir, "dim_dealer")


def incremental_dim_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return incremental_dimension_job(spark, data_dir, "dim_model")


def incremental_dim_date_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return incremental_dimension_job(spark, data_dir, "dim_date")


def initial_fact_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """First load of the whole star; returns the fact."""
    lake = Lake(spark, scratch_dir(spark, "initial-fact"))
    state = initial_star(lake, first_load_rows(spark, data_dir))
    return lake.table(FACT_TABLE, state)


def star_key_resolution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every source row's measures with surrogate keys from the exported dimensions."""
    dims = [(spec, read_table(spark, data_dir, spec.table)) for spec in DIMENSIONS]
    return star_key_join(with_measures(read_table(spark, data_dir, "car_sales")), dims, MEASURES)


def star_year_branch_report(fact: DataFrame, dim_branch: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Yearly units and revenue per branch, read from the star.

    The fact is first summed per (date key, branch key), so the joins to the
    two dimensions only see one row per key pair.
    """
    per_keys = fact.groupBy("dim_date_key", "dim_branch_key").agg(
        F.sum("units_sold").alias("u"), F.sum("revenue").alias("r")
    )
    dates = dim_date.select("dim_date_key", F.substring("date_id", 3, 4).try_cast("int").alias("year"))
    branches = dim_branch.select("dim_branch_key", "branch_id", "branch_name")
    return (
        per_keys.join(dates, "dim_date_key", "left")
        .join(branches, "dim_branch_key", "left")
        .groupBy("year", "branch_id", "branch_name")
        .agg(F.sum("u").alias("total_units_sold"), F.sum("r").alias("total_revenue"))
    )


def star_year_branch_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """First full load of the star, then the yearly branch report read from it."""
    lake = Lake(spark, scratch_dir(spark, "star-report"))
    state = initial_star(lake, first_load_rows(spark, data_dir))
    return star_year_branch_report(
        lake.table(FACT_TABLE, state), lake.table("dim_branch", state), lake.table("dim_date", state)
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, tables registered as views under their names).

# The batch above the stored watermark, up to the source's high watermark.
EXTRACT_BRONZE_BATCH_SQL = """
SELECT s.* FROM car_sales s
WHERE s.date_id > (SELECT last_load FROM load_watermark)
  AND s.date_id <= (SELECT max(date_id) FROM car_sales)
"""

BUILD_SILVER_SQL = f"""
SELECT b.*, split_part(b.model_id, '-', 1) AS model_category,
       CAST(b.revenue AS DOUBLE) / nullif(b.units_sold, 0) AS revenue_per_unit
FROM ({EXTRACT_BRONZE_BATCH_SQL}) b
"""

STAR_KEY_RESOLUTION_SQL = """
SELECT s.revenue, s.units_sold, CAST(s.revenue AS DOUBLE) / nullif(s.units_sold, 0) AS revenue_per_unit,
       dd.dim_dealer_key, dm.dim_model_key, db.dim_branch_key, dt.dim_date_key
FROM car_sales s
LEFT JOIN dim_dealer dd ON dd.dealer_id = s.dealer_id
LEFT JOIN dim_model dm ON dm.model_id = s.model_id
LEFT JOIN dim_branch db ON db.branch_id = s.branch_id
LEFT JOIN dim_date dt ON dt.date_id = s.date_id
"""

STAR_YEAR_BRANCH_REPORT_SQL = """
WITH r AS (SELECT * FROM car_sales WHERE date_id IS NOT NULL),
names AS (
  SELECT branch_id, max(branch_name) FILTER (WHERE date_id = last_date) AS branch_name
  FROM (SELECT *, max(date_id) OVER (PARTITION BY branch_id) AS last_date FROM r) x
  WHERE branch_id IS NOT NULL GROUP BY 1)
SELECT TRY_CAST(substr(r.date_id, 3, 4) AS INTEGER) AS year, r.branch_id, names.branch_name,
       CAST(sum(r.units_sold) AS BIGINT) AS total_units_sold, CAST(sum(r.revenue) AS BIGINT) AS total_revenue
FROM r LEFT JOIN names ON names.branch_id = r.branch_id
GROUP BY 1, 2, 3
"""
