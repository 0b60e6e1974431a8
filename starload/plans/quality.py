"""Data-quality audits: checks to run before rows reach the star.

Every audit is a distributed aggregation over whole tables; the only values
brought to the driver are single scalars such as the stored watermark.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload.functions.columns import date_of_date_id
from starload.operators.dimension import Dimension
from starload.operators.fact import star_key_join
from starload.plans.sales import (
    CURSOR,
    DIM_BRANCH,
    DIM_DATE,
    DIM_DEALER,
    DIM_MODEL,
    DIMENSIONS,
    SOURCE_COLUMNS,
    SOURCE_TABLE_COLUMNS,
    with_measures,
)
from starload.sources.files import materialize, read_table


def stored_watermark(state: DataFrame) -> str | None:
    """``last_load`` of the watermark table's single row."""
    row = state.select("last_load").first()
    return None if row is None else row[0]


def watermark_cutoff(lo: str) -> dt.datetime:
    """Midnight starting the day after the watermark's date (``DT20240630`` gives 2024-07-01)."""
    day = dt.datetime.strptime(lo[2:10], "%Y%m%d")
    return day + dt.timedelta(days=1)


def source_column_profile(sales: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Rows, nulls and exact distinct values of every column.

    Columns are unpivoted to (column, value) text pairs and counted per
    pair with a map-side combine, so one pass covers every column and a hot
    value costs one partial row per task.  Text keeps distinct values
    distinct for the numeric, text and timestamp columns profiled here.
    """
    columns = columns or sales.columns
    as_text = sales.select(*[F.col(c).cast("string").alias(c) for c in columns])
    long = as_text.unpivot([], columns, "column_name", "value")
    per_value = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    return per_value.groupBy("column_name").agg(
        F.sum("n").alias("total_rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("long").alias(
            "null_count"
        ),
        F.count("value").alias("distinct_count"),
    )


# Up to this many hashes are sent to every executor; more meet the rows in a shuffle.
BROADCAST_KEYS = 4_000_000


def rows_in_groups(df: DataFrame, columns: list[str], condition: Column) -> DataFrame:
    """The rows of the groups of equal ``columns`` that meet ``condition``, an aggregate.

    Where few groups do, this spares the others' whole rows a shuffle: groups are found by a hash of the
    columns.  Different groups may share a hash, so the caller groups the result by the columns themselves.
    """
    keyed = df.withColumn("_key", F.xxhash64(*columns))
    found = keyed.groupBy("_key").agg(condition.alias("_meets")).where("_meets").select("_key")
    keys = materialize(found, "row-groups")
    if keys.count() <= BROADCAST_KEYS:
        keys = F.broadcast(keys)
    return keyed.join(keys, "_key", "left_semi").drop("_key")


def duplicate_source_rows(sales: DataFrame) -> DataFrame:
    """Groups of rows equal in every column (nulls equal) with two or more rows."""
    return (
        rows_in_groups(sales, SOURCE_TABLE_COLUMNS, F.count(F.lit(1)) > 1)
        .groupBy(*SOURCE_TABLE_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def reloaded_source_rows(sales: DataFrame) -> DataFrame:
    """Sale lines that reached the source at two or more distinct insert times."""
    return (
        rows_in_groups(sales, SOURCE_COLUMNS, F.min("inserted_at") < F.max("inserted_at"))
        .groupBy(*SOURCE_COLUMNS)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("inserted_at").alias("loads"),
            F.min("inserted_at").alias("first_inserted"),
            F.max("inserted_at").alias("last_inserted"),
        )
        .where(F.col("loads") > 1)
    )


def calendar_consistency(sales: DataFrame) -> DataFrame:
    """Rows whose date id is missing, not a real ``DTyyyymmdd`` date, or disagrees with day, month, year."""
    d = date_of_date_id("date_id")
    parts_missing = F.col("day").isNull() | F.col("month").isNull() | F.col("year").isNull()
    differs = (
        (F.col("day") != F.dayofmonth(d)) | (F.col("month") != F.month(d)) | (F.col("year") != F.year(d))
    )
    issue = (
        F.when(F.col("date_id").isNull(), "missing_date_id")
        .when(d.isNull(), "bad_date_id")
        .when(parts_missing, "missing_parts")
        .when(differs, "mismatch")
    )
    return (
        sales.select(issue.alias("issue"), "date_id", "day", "month", "year")
        .where(F.col("issue").isNotNull())
        .groupBy("issue", "date_id", "day", "month", "year")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def amount_anomalies(sales: DataFrame) -> DataFrame:
    """Zero-unit, missing-amount and negative-revenue lines per branch (null branch included)."""
    return sales.groupBy("branch_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("units_sold") == 0).alias("zero_unit_rows"),
        F.count_if(F.col("revenue").isNull() | F.col("units_sold").isNull()).alias("null_amount_rows"),
        F.count_if(F.col("revenue") < 0).alias("negative_revenue_rows"),
    )


def prior_dim_integrity(dims: list[tuple[str, Dimension, DataFrame]]) -> DataFrame:
    """Natural keys (null included) held by two or more rows of an existing dimension."""
    parts = []
    for label, spec, dim in dims:
        attrs = (
            F.array_sort(F.collect_set(spec.attribute))
            if spec.attribute
            else F.array().cast("array<string>")
        )
        parts.append(
            dim.groupBy(F.col(spec.natural_key).alias("natural_key"))
            .agg(
                F.count(F.lit(1)).alias("rows"),
                F.array_sort(F.collect_list(spec.surrogate_key)).alias("surrogate_keys"),
                attrs.alias("attributes"),
            )
            .where(F.col("rows") > 1)
            .select(F.lit(label).alias("dimension"), "*")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _fold(c):
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def conflicting_member_names(sales: DataFrame) -> DataFrame:
    """Branch and dealer ids with several distinct names, and how many remain after folding.

    ``folded_count`` counts names after trimming white space and lower-casing:
    1 means spelling noise, more means a true rename.  Each row is unpivoted
    into its branch and dealer (id, name) pair, so one scan feeds both.  The
    distinct dates are numbered in order first: the least and greatest of numbers
    are kept as rows are grouped, where those of texts need every row sorted.
    """
    dates = sales.select(F.col(CURSOR).alias("_date")).distinct().where("_date IS NOT NULL")
    dates = materialize(dates.withColumn("_place", F.row_number().over(Window.orderBy("_date"))), "dates")
    pairs = sales.join(dates, F.col(CURSOR) == F.col("_date"), "left").select(
        "_place",
        F.explode(
            F.array(
                F.struct(F.lit("branch").alias("dimension"), F.col("branch_id").alias("natural_key"),
                         F.col("branch_name").alias("name")),
                F.struct(F.lit("dealer").alias("dimension"), F.col("dealer_id").alias("natural_key"),
                         F.col("dealer_name").alias("name")),
            )
        ).alias("p"),
    ).select("_place", "p.*")
    per_name = (
        pairs.where(F.col("natural_key").isNotNull())
        .groupBy("dimension", "natural_key", "name")
        .agg(F.min("_place").alias("_first"), F.max("_place").alias("_last"))
    )
    conflicts = (
        per_name.groupBy("dimension", "natural_key")
        .agg(
            F.count("name").alias("name_count"),
            F.array_sort(F.collect_list("name")).alias("names"),
            F.count_distinct(_fold(F.col("name"))).alias("folded_count"),
            F.min("_first").alias("_first"),
            F.max("_last").alias("_last"),
        )
        .where(F.col("name_count") > 1)
    )
    for at, name in (("_first", "first_date"), ("_last", "last_date")):
        conflicts = conflicts.join(dates.select(F.col("_place").alias(at), F.col("_date").alias(name)), at, "left")
    return conflicts.drop("_first", "_last")


def late_arrivals_audit(sales: DataFrame, lo: str) -> DataFrame:
    """Rows inserted after the watermark was set but dated at or before it, per sale month.

    The cursor never extracts them.  The delay is whole days from the sale
    date's midnight to the insert time.
    """
    cut = watermark_cutoff(lo)
    stranded = sales.where(
        (F.col("inserted_at") >= F.lit(cut.isoformat(sep=" ")).cast("timestamp_ntz"))
        & (F.col(CURSOR).isNull() | (F.col(CURSOR) <= F.lit(lo)))
    )
    delay = F.datediff(F.to_date("inserted_at"), date_of_date_id(CURSOR))
    return stranded.groupBy(F.substring(CURSOR, 3, 6).alias("sale_month")).agg(
        F.count(F.lit(1)).alias("stranded_rows"),
        F.sum("revenue").alias("stranded_revenue"),
        F.max(delay).cast("long").alias("max_delay_days"),
    )


def load_reconciliation(sales: DataFrame, lo: str | None) -> DataFrame:
    """What one incremental run offers, takes and skips, in one row (one pass over the source)."""
    in_batch = F.col(CURSOR).isNotNull() & (F.col(CURSOR) > F.lit(lo) if lo is not None else F.lit(True))
    skipped = F.col(CURSOR) <= F.lit(lo) if lo is not None else F.lit(False)
    return sales.agg(
        F.lit(lo).cast("string").alias("lo"),
        F.max(CURSOR).alias("hi"),
        F.count_if(in_batch).alias("batch_rows"),
        F.sum(F.when(in_batch, F.col("units_sold"))).alias("batch_units"),
        F.sum(F.when(in_batch, F.col("revenue"))).alias("batch_revenue"),
        F.count_if(skipped).alias("skipped_rows"),
        F.count_if(F.col(CURSOR).isNull()).alias("null_cursor_rows"),
    )


def unresolved_fact_keys(sales: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Source natural keys (null included) that find no dimension member, with rows and revenue.

    Each row is unpivoted into its four (dimension, natural key) pairs.  Rows are summed per
    pair first, so only distinct keys meet the known ones.  A null key never matches, so it
    is always reported.
    """
    labels = [(spec.table.removeprefix("dim_"), spec.natural_key) for spec in DIMENSIONS]
    known = None
    for spec in DIMENSIONS:
        part = dims[spec.table].select(
            F.lit(spec.table.removeprefix("dim_")).alias("dimension"), F.col(spec.natural_key).alias("natural_key")
        )
        known = part if known is None else known.unionByName(part)
    known = known.where(F.col("natural_key").isNotNull())
    keys = sales.select(
        "revenue",
        F.explode(
            F.array(*[F.struct(F.lit(label).alias("dimension"), F.col(col).alias("natural_key")) for label, col in labels])
        ).alias("k"),
    ).select("revenue", "k.*")
    totals = keys.groupBy("dimension", "natural_key").agg(F.count(F.lit(1)).alias("rows"), F.sum("revenue").alias("revenue"))
    return totals.join(known, ["dimension", "natural_key"], "left_anti")


def fact_grain_duplicates(resolved: DataFrame) -> DataFrame:
    """Four-key combinations held by several fact rows, with their exact repeats.

    Two grouping passes: rows per (keys, measures) with nulls equal, then per
    keys, so ``exact_repeats`` is rows minus distinct measure triples.
    """
    keys = [d.surrogate_key for d in DIMENSIONS]
    complete = resolved
    for k in keys:
        complete = complete.where(F.col(k).isNotNull())
    per_triple = complete.groupBy(*keys, "revenue", "units_sold", "revenue_per_unit").agg(
        F.count(F.lit(1)).alias("n"), F.sum("revenue").alias("_rev")
    )
    return (
        per_triple.groupBy(*keys)
        .agg(
            F.sum("n").alias("rows"),
            F.sum("_rev").alias("total_revenue"),
            (F.sum("n") - F.count(F.lit(1))).alias("exact_repeats"),
        )
        .where(F.col("rows") > 1)
    )


def dimension_changes(batch: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Existing branch and dealer rows whose name the next type-1 load will overwrite.

    The batch is unpivoted into its branch and dealer (id, name) pairs, so
    one scan and one aggregation give the incoming name of every member of
    both dimensions (the greatest name among its rows with the greatest
    date id); null ids match null ids.
    """
    specs = (DIM_BRANCH, DIM_DEALER)
    pairs = batch.select(
        CURSOR,
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(spec.table.removeprefix("dim_")).alias("dimension"),
                        F.col(spec.natural_key).alias("natural_key"),
                        F.col(spec.attribute).alias("name"),
                    )
                    for spec in specs
                ]
            )
        ).alias("p"),
    ).select(CURSOR, "p.*")
    latest = F.max(F.struct(F.col(CURSOR).alias("o"), F.col("name").alias("a")))
    members = pairs.groupBy("dimension", "natural_key").agg(latest.getField("a").alias("new_value"))
    existing = None
    for spec in specs:
        part = dims[spec.table].select(
            F.lit(spec.table.removeprefix("dim_")).alias("dimension"),
            F.col(spec.natural_key).alias("natural_key"),
            F.col(spec.surrogate_key).alias("surrogate_key"),
            F.col(spec.attribute).alias("old_value"),
        )
        existing = part if existing is None else existing.unionByName(part)
    d, m = existing.alias("d"), members.alias("m")
    cond = (F.col("d.dimension") == F.col("m.dimension")) & F.col("d.natural_key").eqNullSafe(
        F.col("m.natural_key")
    )
    return (
        d.join(m, cond, "inner")
        .where(~F.col("d.old_value").eqNullSafe(F.col("m.new_value")))
        .select("d.dimension", "d.natural_key", "d.surrogate_key", "d.old_value", "m.new_value")
    )


# ---------------------------------------------------------------------------
# Jobs over a folder of exported tables


def _sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "car_sales")


def _prior_dims(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {d.table: read_table(spark, data_dir, d.table) for d in DIMENSIONS}


def _lo(spark: SparkSession, data_dir: str) -> str | None:
    return stored_watermark(read_table(spark, data_dir, "load_watermark"))


def source_column_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return source_column_profile(_sales(spark, data_dir))


def duplicate_source_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_source_rows(_sales(spark, data_dir))


def reloaded_source_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reloaded_source_rows(_sales(spark, data_dir))


def calendar_consistency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendar_consistency(_sales(spark, data_dir))


def amount_anomalies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return amount_anomalies(_sales(spark, data_dir))


def prior_dim_integrity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    dims = _prior_dims(spark, data_dir)
    return prior_dim_integrity(
        [
            ("branch", DIM_BRANCH, dims["dim_branch"]),
            ("dealer", DIM_DEALER, dims["dim_dealer"]),
            ("model", DIM_MODEL, dims["dim_model"]),
            ("date", DIM_DATE, dims["dim_date"]),
        ]
    )


def conflicting_member_names_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return conflicting_member_names(_sales(spark, data_dir))


def late_arrivals_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_arrivals_audit(_sales(spark, data_dir), _lo(spark, data_dir))


def load_reconciliation_figures_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_reconciliation(_sales(spark, data_dir), _lo(spark, data_dir))


def unresolved_fact_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return unresolved_fact_keys(_sales(spark, data_dir), _prior_dims(spark, data_dir))


def fact_grain_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    dims = _prior_dims(spark, data_dir)
    resolved = star_key_join(
        with_measures(_sales(spark, data_dir)),
        [(d, dims[d.table]) for d in DIMENSIONS],
        ["revenue", "units_sold", "revenue_per_unit"],
    )
    return fact_grain_duplicates(resolved)


def dimension_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    # Every non-null cursor is at most the high watermark, so the batch is
    # the rows above the stored watermark.
    batch = _sales(spark, data_dir).where(F.col(CURSOR) > F.lit(_lo(spark, data_dir)))
    return dimension_changes(batch, _prior_dims(spark, data_dir))



# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, tables registered as views under their names).
# Each states what the audit of the same name returns; tests compare the two.

SOURCE_COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) AS total_rows, count(*) - count({c}) AS null_count, "
    f"count(DISTINCT {c}) AS distinct_count FROM car_sales"
    for c in SOURCE_TABLE_COLUMNS
)

DUPLICATE_SOURCE_ROWS_SQL = f"""
SELECT {', '.join(SOURCE_TABLE_COLUMNS)}, count(*) AS copies
FROM car_sales GROUP BY ALL HAVING count(*) > 1
"""

RELOADED_SOURCE_ROWS_SQL = f"""
SELECT {', '.join(SOURCE_COLUMNS)}, count(*) AS copies, count(DISTINCT inserted_at) AS loads,
       min(inserted_at) AS first_inserted, max(inserted_at) AS last_inserted
FROM car_sales GROUP BY ALL HAVING count(DISTINCT inserted_at) > 1
"""

CALENDAR_CONSISTENCY_SQL = """
WITH c AS (
  SELECT date_id, day, month, year,
         CASE WHEN regexp_full_match(date_id, 'DT[0-9]{8}')
              THEN CAST(try_strptime(substr(date_id, 3, 8), '%Y%m%d') AS DATE) END AS d
  FROM car_sales),
i AS (
  SELECT CASE WHEN date_id IS NULL THEN 'missing_date_id'
              WHEN d IS NULL THEN 'bad_date_id'
              WHEN day IS NULL OR month IS NULL OR year IS NULL THEN 'missing_parts'
              WHEN day <> day(d) OR month <> month(d) OR year <> year(d) THEN 'mismatch' END AS issue,
         date_id, day, month, year
  FROM c)
SELECT issue, date_id, day, month, year, count(*) AS rows
FROM i WHERE issue IS NOT NULL GROUP BY ALL
"""

AMOUNT_ANOMALIES_SQL = """
SELECT branch_id, count(*) AS lines,
       count(*) FILTER (WHERE units_sold = 0) AS zero_unit_rows,
       count(*) FILTER (WHERE revenue IS NULL OR units_sold IS NULL) AS null_amount_rows,
       count(*) FILTER (WHERE revenue < 0) AS negative_revenue_rows
FROM car_sales GROUP BY branch_id
"""

PRIOR_DIM_INTEGRITY_SQL = """
SELECT 'branch' AS dimension, branch_id AS natural_key, count(*) AS rows,
       list_sort(list(dim_branch_key)) AS surrogate_keys,
       list_sort(list(DISTINCT branch_name) FILTER (WHERE branch_name IS NOT NULL)) AS attributes
FROM dim_branch GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'dealer', dealer_id, count(*), list_sort(list(dim_dealer_key)),
       list_sort(list(DISTINCT dealer_name) FILTER (WHERE dealer_name IS NOT NULL))
FROM dim_dealer GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'model', model_id, count(*), list_sort(list(dim_model_key)),
       list_sort(list(DISTINCT model_category) FILTER (WHERE model_category IS NOT NULL))
FROM dim_model GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'date', date_id, count(*), list_sort(list(dim_date_key)), CAST([] AS VARCHAR[])
FROM dim_date GROUP BY 2 HAVING count(*) > 1
"""

CONFLICTING_MEMBER_NAMES_SQL = """
SELECT 'branch' AS dimension, branch_id AS natural_key, count(DISTINCT branch_name) AS name_count,
       list_sort(list(DISTINCT branch_name) FILTER (WHERE branch_name IS NOT NULL)) AS names,
       count(DISTINCT lower(regexp_replace(branch_name, '^\\s+|\\s+$', '', 'g'))) AS folded_count,
       min(date_id) AS first_date, max(date_id) AS last_date
FROM car_sales WHERE branch_id IS NOT NULL GROUP BY 2 HAVING count(DISTINCT branch_name) > 1
UNION ALL
SELECT 'dealer', dealer_id, count(DISTINCT dealer_name),
       list_sort(list(DISTINCT dealer_name) FILTER (WHERE dealer_name IS NOT NULL)),
       count(DISTINCT lower(regexp_replace(dealer_name, '^\\s+|\\s+$', '', 'g'))),
       min(date_id), max(date_id)
FROM car_sales WHERE dealer_id IS NOT NULL GROUP BY 2 HAVING count(DISTINCT dealer_name) > 1
"""

LATE_ARRIVALS_AUDIT_SQL = """
WITH w AS (SELECT last_load AS lo,
                  CAST(strptime(substr(last_load, 3, 8), '%Y%m%d') AS DATE) + 1 AS cut
           FROM load_watermark)
SELECT substr(s.date_id, 3, 6) AS sale_month, count(*) AS stranded_rows,
       CAST(sum(s.revenue) AS BIGINT) AS stranded_revenue,
       CAST(max(CAST(s.inserted_at AS DATE) - CAST(try_strptime(
           CASE WHEN regexp_full_match(s.date_id, 'DT[0-9]{8}') THEN substr(s.date_id, 3, 8) END,
           '%Y%m%d') AS DATE)) AS BIGINT) AS max_delay_days
FROM car_sales s, w
WHERE s.inserted_at >= CAST(w.cut AS TIMESTAMP) AND (s.date_id IS NULL OR s.date_id <= w.lo)
GROUP BY 1
"""

LOAD_RECONCILIATION_SQL = """
WITH w AS (SELECT last_load AS lo FROM load_watermark)
SELECT w.lo AS lo, max(s.date_id) AS hi,
       count(*) FILTER (WHERE s.date_id > w.lo) AS batch_rows,
       CAST(sum(s.units_sold) FILTER (WHERE s.date_id > w.lo) AS BIGINT) AS batch_units,
       CAST(sum(s.revenue) FILTER (WHERE s.date_id > w.lo) AS BIGINT) AS batch_revenue,
       count(*) FILTER (WHERE s.date_id <= w.lo) AS skipped_rows,
       count(*) FILTER (WHERE s.date_id IS NULL) AS null_cursor_rows
FROM car_sales s, w GROUP BY w.lo
"""

UNRESOLVED_FACT_KEYS_SQL = """
SELECT 'dealer' AS dimension, dealer_id AS natural_key, count(*) AS rows,
       CAST(sum(revenue) AS BIGINT) AS revenue
FROM car_sales WHERE dealer_id IS NULL OR dealer_id NOT IN (
  SELECT dealer_id FROM dim_dealer WHERE dealer_id IS NOT NULL) GROUP BY 2
UNION ALL
SELECT 'model', model_id, count(*), CAST(sum(revenue) AS BIGINT)
FROM car_sales WHERE model_id IS NULL OR model_id NOT IN (
  SELECT model_id FROM dim_model WHERE model_id IS NOT NULL) GROUP BY 2
UNION ALL
SELECT 'branch', branch_id, count(*), CAST(sum(revenue) AS BIGINT)
FROM car_sales WHERE branch_id IS NULL OR branch_id NOT IN (
  SELECT branch_id FROM dim_branch WHERE branch_id IS NOT NULL) GROUP BY 2
UNION ALL
SELECT 'date', date_id, count(*), CAST(sum(revenue) AS BIGINT)
FROM car_sales WHERE date_id IS NULL OR date_id NOT IN (
  SELECT date_id FROM dim_date WHERE date_id IS NOT NULL) GROUP BY 2
"""

# Source rows resolved to surrogate keys through the exported dimensions.
RESOLVED_ROWS_SQL = """
SELECT s.revenue, s.units_sold, CAST(s.revenue AS DOUBLE) / nullif(s.units_sold, 0) AS revenue_per_unit,
       dd.dim_dealer_key, dm.dim_model_key, db.dim_branch_key, dt.dim_date_key
FROM car_sales s
LEFT JOIN dim_dealer dd ON dd.dealer_id = s.dealer_id
LEFT JOIN dim_model dm ON dm.model_id = s.model_id
LEFT JOIN dim_branch db ON db.branch_id = s.branch_id
LEFT JOIN dim_date dt ON dt.date_id = s.date_id
"""

FACT_GRAIN_DUPLICATES_SQL = f"""
WITH r AS ({RESOLVED_ROWS_SQL})
SELECT dim_dealer_key, dim_model_key, dim_branch_key, dim_date_key, count(*) AS rows,
       CAST(sum(revenue) AS BIGINT) AS total_revenue,
       count(*) - count(DISTINCT (revenue, units_sold, revenue_per_unit)) AS exact_repeats
FROM r
WHERE dim_dealer_key IS NOT NULL AND dim_model_key IS NOT NULL AND dim_branch_key IS NOT NULL
  AND dim_date_key IS NOT NULL
GROUP BY 1, 2, 3, 4 HAVING count(*) > 1
"""

DIMENSION_CHANGES_SQL = """
WITH w AS (SELECT (SELECT last_load FROM load_watermark) AS lo, (SELECT max(date_id) FROM car_sales) AS hi),
b AS (SELECT s.* FROM car_sales s, w WHERE s.date_id > w.lo AND s.date_id <= w.hi),
mb AS (SELECT branch_id, max(branch_name) FILTER (WHERE date_id = md) AS name FROM (
         SELECT *, max(date_id) OVER (PARTITION BY branch_id) AS md FROM b) x GROUP BY 1),
md AS (SELECT dealer_id, max(dealer_name) FILTER (WHERE date_id = mdd) AS name FROM (
         SELECT *, max(date_id) OVER (PARTITION BY dealer_id) AS mdd FROM b) x GROUP BY 1)
SELECT 'branch' AS dimension, d.branch_id AS natural_key, d.dim_branch_key AS surrogate_key,
       d.branch_name AS old_value, mb.name AS new_value
FROM dim_branch d JOIN mb ON d.branch_id IS NOT DISTINCT FROM mb.branch_id
WHERE d.branch_name IS DISTINCT FROM mb.name
UNION ALL
SELECT 'dealer', d.dealer_id, d.dim_dealer_key, d.dealer_name, md.name
FROM dim_dealer d JOIN md ON d.dealer_id IS NOT DISTINCT FROM md.dealer_id
WHERE d.dealer_name IS DISTINCT FROM md.name
"""
