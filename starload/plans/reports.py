"""Reports over the typed source rows (sales analytics).

Each report is a pure function of the ``car_sales`` rows; the ``*_job``
functions read the table from a folder of exported tables.  Aggregations
combine map-side before their shuffle, so a dealer or branch holding a large
share of all rows costs one partial row per task, not a hot partition.
Top-k reports filter a ranking window, which Spark turns into a per-task
group limit ahead of the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload.functions.columns import date_of_date_id, model_category, revenue_per_unit
from starload.plans.sales import build_silver, units_sold_as_text
from starload.sources.files import materialize, read_table


def _not_null(*names: str):
    cond = F.lit(True)
    for n in names:
        cond = cond & F.col(n).isNotNull()
    return cond


def sales_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed source table ``car_sales`` of an exported folder."""
    return read_table(spark, data_dir, "car_sales")


# ---------------------------------------------------------------------------
# Revenue and volume reports


def monthly_branch_revenue(sales: DataFrame) -> DataFrame:
    """Lines, units and revenue per (year, month, branch): the base of branch dashboards."""
    return (
        sales.where(_not_null("year", "month", "branch_id"))
        .groupBy("year", "month", "branch_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("units_sold").alias("units"),
            F.sum("revenue").alias("revenue"),
        )
    )


def _top_per_group(totals: DataFrame, group: str, item: str, value: str, k: int) -> DataFrame:
    ordering = Window.partitionBy(group).orderBy(F.col(value).desc(), F.col(item).asc())
    return totals.withColumn("rank", F.row_number().over(ordering)).where(F.col("rank") <= k)


def top_dealers_per_year(sales: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` dealers with the highest revenue in each year (ties by dealer id)."""
    totals = (
        sales.where(_not_null("year", "dealer_id"))
        .groupBy("year", "dealer_id")
        .agg(F.sum("revenue").alias("total_revenue"))
        .where(F.col("total_revenue").isNotNull())
    )
    return _top_per_group(totals, "year", "dealer_id", "total_revenue", k).select(
        "year", "rank", "dealer_id", "total_revenue"
    )


def top_models_per_branch(sales: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best-selling models by units in each branch (ties by model id)."""
    totals = (
        sales.where(_not_null("branch_id", "model_id"))
        .groupBy("branch_id", "model_id")
        .agg(F.sum("units_sold").alias("total_units"))
        .where(F.col("total_units").isNotNull())
    )
    return _top_per_group(totals, "branch_id", "model_id", "total_units", k).select(
        "branch_id", "rank", "model_id", "total_units"
    )


def dealer_rank_in_branch(sales: DataFrame) -> DataFrame:
    """Each dealer's revenue rank within its branch (ties share a rank) and share of the branch.

    Dealers are dealt into ranges of (branch, revenue), so a large branch spreads over many
    tasks; a rank is the one within its range plus the branch's dealers in earlier ranges.
    """
    totals = (
        sales.where(_not_null("branch_id", "dealer_id"))
        .groupBy("branch_id", "dealer_id")
        .agg(F.sum("revenue").alias("total_revenue"))
        .where(F.col("total_revenue").isNotNull())
    )
    order = [F.col("branch_id"), F.col("total_revenue").desc()]
    ranged = materialize(totals.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()), "dealer-revenue")
    ahead = Window.partitionBy("branch_id").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    slices = ranged.groupBy("branch_id", "_part").agg(F.count(F.lit(1)).alias("_n"), F.sum("total_revenue").alias("_revenue")).select(
        "branch_id",
        "_part",
        F.coalesce(F.sum("_n").over(ahead), F.lit(0)).alias("_ahead"),
        F.sum("_revenue").over(Window.partitionBy("branch_id")).alias("_branch_revenue"),
    )
    in_slice = F.rank().over(Window.partitionBy("branch_id", "_part").orderBy(F.col("total_revenue").desc()))
    return ranged.withColumn("_rank", in_slice).join(slices, ["branch_id", "_part"]).select(
        "branch_id",
        "dealer_id",
        "total_revenue",
        (F.col("_rank") + F.col("_ahead")).cast("int").alias("revenue_rank"),
        F.try_divide(F.col("total_revenue").cast("double"), F.col("_branch_revenue").cast("double")).alias("branch_share"),
    )


def category_year_share(sales: DataFrame) -> DataFrame:
    """Units per model category and year, with the category's share of the year's units."""
    totals = (
        sales.where(_not_null("model_id", "year"))
        .groupBy(model_category("model_id").alias("model_category"), "year")
        .agg(F.sum("units_sold").alias("units"))
    )
    year = Window.partitionBy("year")
    return totals.withColumn(
        "share_of_year",
        F.try_divide(F.col("units").cast("double"), F.sum("units").over(year).cast("double")),
    )


def branch_yoy_growth(sales: DataFrame) -> DataFrame:
    """Each branch's yearly revenue against the year before, with growth as a ratio."""
    totals = (
        sales.where(_not_null("branch_id", "year"))
        .groupBy("branch_id", "year")
        .agg(F.sum("revenue").alias("revenue"))
    )
    # A range frame of exactly the previous calendar year: null when the
    # branch has no rows that year (a gap is not the previous year).
    previous = Window.partitionBy("branch_id").orderBy("year").rangeBetween(-1, -1)
    with_prev = totals.withColumn("prev_revenue", F.sum("revenue").over(previous))
    return with_prev.withColumn(
        "growth",
        F.try_divide(F.col("revenue").cast("double"), F.col("prev_revenue").cast("double")) - 1.0,
    )


def dealer_running_revenue(sales: DataFrame) -> DataFrame:
    """Daily revenue per dealer with its running total to date (dates in binary order)."""
    daily = (
        sales.where(_not_null("dealer_id", "date_id"))
        .groupBy("dealer_id", "date_id")
        .agg(F.sum("revenue").alias("day_revenue"))
    )
    to_date = (
        Window.partitionBy("dealer_id")
        .orderBy("date_id")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return daily.withColumn("running_revenue", F.sum("day_revenue").over(to_date))


def dealer_activity_span(sales: DataFrame) -> DataFrame:
    """Per dealer: first and last sale, active days, lines and the longest pause between sales.

    Rows are first reduced to one row per (dealer, date id) with its line
    count, so the per-dealer window sees at most one row per sale date; the
    final grouping reuses the window's partitioning by dealer.
    """
    per_day = (
        sales.where(F.col("dealer_id").isNotNull())
        .groupBy("dealer_id", "date_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("sale_date", date_of_date_id("date_id"))
    )
    # Valid date ids map one to one to dates; invalid ones have no date and
    # sort first, so they never stand between two real sale dates.
    by_date = Window.partitionBy("dealer_id").orderBy(F.col("sale_date").asc_nulls_first())
    gaps = per_day.withColumn("gap", F.datediff("sale_date", F.lag("sale_date").over(by_date)))
    return gaps.groupBy("dealer_id").agg(
        F.sum("n").alias("lines"),
        F.min("date_id").alias("first_date"),
        F.max("date_id").alias("last_date"),
        F.count("date_id").alias("active_days"),
        F.max("gap").cast("int").alias("longest_gap_days"),
    )


def branch_year_rollup(sales: DataFrame) -> DataFrame:
    """Units and revenue by (year, branch) with yearly subtotals and a grand total."""
    rolled = (
        sales.where(_not_null("year", "branch_id"))
        .rollup("year", "branch_id")
        .agg(
            F.sum("units_sold").alias("units"),
            F.sum("revenue").alias("revenue"),
            F.grouping_id().alias("_g"),
        )
    )
    level = (
        F.when(F.col("_g") == 0, "branch").when(F.col("_g") == 1, "year").otherwise("all")
    )
    return rolled.select(level.alias("level"), "year", "branch_id", "units", "revenue")


MONTHS = list(range(1, 13))


def category_month_pivot(sales: DataFrame) -> DataFrame:
    """Units per model category and year, one column per calendar month (m01 to m12)."""
    pivoted = (
        sales.where(_not_null("model_id", "year", "month"))
        .groupBy(model_category("model_id").alias("model_category"), "year")
        .pivot("month", MONTHS)
        .agg(F.sum("units_sold"))
    )
    return pivoted.select(
        "model_category", "year", *[F.col(str(m)).alias(f"m{m:02d}") for m in MONTHS]
    )


def dealers_per_branch_year(sales: DataFrame) -> DataFrame:
    """Exact number of distinct dealers and the lines per (branch, year)."""
    return (
        sales.where(_not_null("branch_id", "year"))
        .groupBy("branch_id", "year")
        .agg(F.count_distinct("dealer_id").alias("dealers"), F.count(F.lit(1)).alias("lines"))
    )


def dealer_name_history(sales: DataFrame) -> DataFrame:
    """Every name a dealer traded under, with the period and lines it was seen in."""
    return (
        sales.where(_not_null("dealer_id", "dealer_name"))
        .groupBy("dealer_id", "dealer_name")
        .agg(
            F.min("date_id").alias("first_date"),
            F.max("date_id").alias("last_date"),
            F.count(F.lit(1)).alias("lines"),
        )
    )


def dealer_branch_spread(sales: DataFrame) -> DataFrame:
    """Per dealer: branches sold through, the main branch and the share of lines there."""
    pairs = (
        sales.where(F.col("dealer_id").isNotNull())
        .groupBy("dealer_id", "branch_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    # Most lines first, then the smallest branch id: the minimum of (-n, id).
    main = F.min(F.when(F.col("branch_id").isNotNull(), F.struct((-F.col("n")).alias("k"), "branch_id")))
    spread = pairs.groupBy("dealer_id").agg(
        F.sum("n").alias("lines"),
        F.count("branch_id").alias("branches"),
        main.alias("_main"),
        F.sum(F.when(F.col("branch_id").isNotNull(), F.col("n"))).alias("_branch_lines"),
    )
    return spread.select(
        "dealer_id",
        "lines",
        "branches",
        F.col("_main.branch_id").alias("main_branch"),
        F.try_divide((-F.col("_main.k")).cast("double"), F.col("_branch_lines").cast("double")).alias(
            "main_share"
        ),
    )


def year_branch_report(silver: DataFrame) -> DataFrame:
    """Yearly units and revenue per branch name, in report order with a ``position`` column.

    Order: year ascending (null first), units descending (null last), then
    branch name (null first).  The report holds one row per (year, name),
    so numbering it in one ordered window is bounded by the report's size.
    """
    totals = silver.groupBy("year", "branch_name").agg(
        F.sum("units_sold").alias("total_units_sold"), F.sum("revenue").alias("total_revenue")
    )
    order = Window.orderBy(
        F.col("year").asc_nulls_first(),
        F.col("total_units_sold").desc_nulls_last(),
        F.col("branch_name").asc_nulls_first(),
    )
    return totals.withColumn("position", F.row_number().over(order).cast("long")).orderBy("position")


def sort_report(report: DataFrame) -> DataFrame:
    """Report order: year ascending, units sold descending, then branch name (ties are ordered)."""
    return report.orderBy(F.asc("year"), F.desc("total_units_sold"), F.asc("branch_name"))


def sales_by_year_branch(silver: DataFrame) -> DataFrame:
    """The silver step's report without positions, sorted (ties broken by branch name)."""
    return sort_report(
        silver.groupBy("year", "branch_name").agg(
            F.sum("units_sold").alias("total_units_sold"), F.sum("revenue").alias("total_revenue")
        )
    )


# ---------------------------------------------------------------------------
# Approximate reports (cheap at scale, bounded error)


def approx_dealers_per_branch_year(sales: DataFrame, precision: int = 14) -> DataFrame:
    """Estimated distinct dealers per (branch, year), from one sketch of ``2 ** precision`` places each.

    The sketch lists its values while they are few, so small groups are exact; the relative
    error of large ones is below 1 %.  Sketches pass over empty texts, so each id gets a letter before it.
    """
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("d"), "dealer_id"), F.lit(precision)))
    return sales.where(_not_null("branch_id", "year")).groupBy("branch_id", "year").agg(
        F.coalesce(estimate, F.lit(0)).cast("double").alias("approx_dealers")
    )


def approx_revenue_quantiles(sales: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of line revenue per model category.

    Greenwald-Khanna summaries merge across tasks; the rank error is at most
    ``1 / accuracy`` of the category's rows.
    """
    q = F.percentile_approx("revenue", [0.5, 0.9, 0.99], accuracy)
    return (
        sales.where(_not_null("model_id", "revenue"))
        .groupBy(model_category("model_id").alias("model_category"))
        .agg(q.alias("_q"))
        .select(
            "model_category",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
    )


def approx_heavy_dealers(sales: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Dealers (null included) holding at least ``min_share`` of all sale lines.

    Counting per dealer combines map-side, so the shuffle carries one row per
    dealer per task and the counts are exact, well inside any error bound.
    """
    total = sales.count()
    counts = sales.groupBy("dealer_id").agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") >= F.lit(min_share * total)).select(
        "dealer_id", F.col("n").cast("double").alias("approx_rows")
    )


def revenue_per_unit_outliers(sales: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Lines whose revenue per unit lies more than ``threshold`` deviations from their model's mean.

    Per-model mean and population deviation are aggregated (map-side
    combined, so a hot model is no hot partition) and joined back to the lines;
    adaptive execution splits a model that holds a large share of them.
    """
    lines = (
        sales.withColumn("revenue_per_unit", revenue_per_unit("revenue", "units_sold"))
        .where(_not_null("model_id", "revenue_per_unit"))
    )
    stats = lines.groupBy("model_id").agg(
        F.avg("revenue_per_unit").alias("_mean"), F.stddev_pop("revenue_per_unit").alias("_sd")
    )
    z = (F.col("revenue_per_unit") - F.col("_mean")) / F.col("_sd")
    return (
        lines.join(stats, "model_id")
        .where((F.col("_sd") > 0) & (F.abs(F.col("revenue_per_unit") - F.col("_mean")) > threshold * F.col("_sd")))
        .select("model_id", "dealer_id", "date_id", "revenue", "units_sold", "revenue_per_unit", z.alias("z"))
    )


# ---------------------------------------------------------------------------
# Jobs over a folder of exported tables


def monthly_branch_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_branch_revenue(sales_table(spark, data_dir))


def top_dealers_per_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_dealers_per_year(sales_table(spark, data_dir))


def top_models_per_branch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_models_per_branch(sales_table(spark, data_dir))


def dealer_rank_in_branch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dealer_rank_in_branch(sales_table(spark, data_dir))


def category_year_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_year_share(sales_table(spark, data_dir))


def branch_yoy_growth_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return branch_yoy_growth(sales_table(spark, data_dir))


def dealer_running_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dealer_running_revenue(sales_table(spark, data_dir))


def dealer_activity_span_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dealer_activity_span(sales_table(spark, data_dir))


def branch_year_rollup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return branch_year_rollup(sales_table(spark, data_dir))


def category_month_pivot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_month_pivot(sales_table(spark, data_dir))


def dealers_per_branch_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dealers_per_branch_year(sales_table(spark, data_dir))


def dealer_name_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dealer_name_history(sales_table(spark, data_dir))


def dealer_branch_spread_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dealer_branch_spread(sales_table(spark, data_dir))


def approx_dealers_per_branch_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_dealers_per_branch_year(sales_table(spark, data_dir))


def approx_revenue_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_revenue_quantiles(sales_table(spark, data_dir))


def approx_heavy_dealers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_heavy_dealers(sales_table(spark, data_dir))


def revenue_per_unit_outliers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue_per_unit_outliers(sales_table(spark, data_dir))


def year_branch_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The silver report after a first full load: every row with a non-null date id."""
    silver = build_silver(sales_table(spark, data_dir).where(F.col("date_id").isNotNull()))
    return year_branch_report(silver)


def units_sold_as_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return units_sold_as_text(sales_table(spark, data_dir))


def revenue_bridge(sales: DataFrame) -> DataFrame:
    """Each branch's change in revenue against the year before, split by cause.

    Models sold in both years give the volume effect (more or fewer units at last year's revenue per unit)
    and the price effect (the rest); all other models count as new or dropped.  Every model's
    year also counts as the next one's year before, so sums are compared without a join.  Both effects are
    sums of doubles: one that lies halfway between two cents can be rounded either way.
    """
    sold = (
        sales.where("branch_id is not null and year is not null")
        .groupBy("branch_id", F.col("year").cast("long").alias("year"), "model_id")
        .agg(F.coalesce(F.sum("units_sold"), F.lit(0)).alias("u"), F.coalesce(F.sum("revenue"), F.lit(0)).alias("r"))
    )
    years = F.explode(F.array(F.struct("year", F.lit(True).alias("now")), F.struct((F.col("year") + 1).alias("year"), F.lit(False).alias("now"))))
    sides = sold.select("branch_id", "model_id", "u", "r", years.alias("at")).select("branch_id", "model_id", "u", "r", "at.*")

    def side(column: str, now: bool) -> Column:
        return F.sum(F.when(F.col("now") == now, F.col(column)).otherwise(0))

    models = sides.groupBy("branch_id", "year", "model_id").agg(
        side("u", True).alias("u1"), side("r", True).alias("r1"), side("u", False).alias("u0"), side("r", False).alias("r0"),
        F.bool_or("now").alias("sold_now"), F.bool_or(~F.col("now")).alias("sold_before"),
    )
    stays = (F.col("u0") > 0) & (F.col("u1") > 0)
    per_unit = F.col("r0").cast("double") / F.when(stays, F.col("u0"))

    def total(value: Column) -> Column:
        return F.coalesce(F.sum(value), F.lit(0))

    return (
        models.groupBy("branch_id", "year")
        .agg(
            total(F.col("r1") - F.col("r0")).alias("revenue_change"),
            F.round(total((F.col("u1") - F.col("u0")) * per_unit), 2).alias("volume_effect"),
            F.round(total(F.col("r1") - F.col("u1") * per_unit), 2).alias("price_effect"),
            total(F.when(~stays, F.col("r1"))).alias("new_models"),
            total(F.when(~stays, -F.col("r0"))).alias("dropped_models"),
            F.bool_or("sold_now").alias("sold_now"),
            F.bool_or("sold_before").alias("sold_before"),
        )
        .where("sold_now and sold_before")
        .select("branch_id", F.col("year").cast("int").alias("year"), "revenue_change", "volume_effect", "price_effect", "new_models", "dropped_models")
    )


def revenue_bridge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each branch's yearly change in revenue by volume, price, new and dropped models, over the whole source."""
    return revenue_bridge(read_table(spark, data_dir, "car_sales"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, tables registered as views under their names).
# Each states what the report of the same name returns; tests compare the two.

MONTHLY_BRANCH_REVENUE_SQL = """
SELECT year, month, branch_id, count(*) AS lines,
       CAST(sum(units_sold) AS BIGINT) AS units, CAST(sum(revenue) AS BIGINT) AS revenue
FROM car_sales
WHERE year IS NOT NULL AND month IS NOT NULL AND branch_id IS NOT NULL
GROUP BY year, month, branch_id
"""

TOP_DEALERS_PER_YEAR_SQL = """
SELECT year, CAST(rank AS INTEGER) AS rank, dealer_id, total_revenue FROM (
  SELECT year, dealer_id, total_revenue,
         row_number() OVER (PARTITION BY year ORDER BY total_revenue DESC, dealer_id ASC) AS rank
  FROM (SELECT year, dealer_id, CAST(sum(revenue) AS BIGINT) AS total_revenue
        FROM car_sales WHERE year IS NOT NULL AND dealer_id IS NOT NULL
        GROUP BY year, dealer_id) t
  WHERE total_revenue IS NOT NULL) r
WHERE rank <= 10
"""

TOP_MODELS_PER_BRANCH_SQL = """
SELECT branch_id, CAST(rank AS INTEGER) AS rank, model_id, total_units FROM (
  SELECT branch_id, model_id, total_units,
         row_number() OVER (PARTITION BY branch_id ORDER BY total_units DESC, model_id ASC) AS rank
  FROM (SELECT branch_id, model_id, CAST(sum(units_sold) AS BIGINT) AS total_units
        FROM car_sales WHERE branch_id IS NOT NULL AND model_id IS NOT NULL
        GROUP BY branch_id, model_id) t
  WHERE total_units IS NOT NULL) r
WHERE rank <= 5
"""

DEALER_RANK_IN_BRANCH_SQL = """
SELECT branch_id, dealer_id, total_revenue,
       CAST(rank() OVER (PARTITION BY branch_id ORDER BY total_revenue DESC) AS INTEGER) AS revenue_rank,
       total_revenue / nullif(CAST(sum(total_revenue) OVER (PARTITION BY branch_id) AS DOUBLE), 0)
         AS branch_share
FROM (SELECT branch_id, dealer_id, CAST(sum(revenue) AS BIGINT) AS total_revenue
      FROM car_sales WHERE branch_id IS NOT NULL AND dealer_id IS NOT NULL
      GROUP BY branch_id, dealer_id) t
WHERE total_revenue IS NOT NULL
"""

CATEGORY_YEAR_SHARE_SQL = """
SELECT model_category, year, units,
       units / nullif(CAST(sum(units) OVER (PARTITION BY year) AS DOUBLE), 0) AS share_of_year
FROM (SELECT split_part(model_id, '-', 1) AS model_category, year,
             CAST(sum(units_sold) AS BIGINT) AS units
      FROM car_sales WHERE model_id IS NOT NULL AND year IS NOT NULL
      GROUP BY 1, 2) t
"""

BRANCH_YOY_GROWTH_SQL = """
WITH t AS (
  SELECT branch_id, year, CAST(sum(revenue) AS BIGINT) AS revenue
  FROM car_sales WHERE branch_id IS NOT NULL AND year IS NOT NULL GROUP BY 1, 2)
SELECT t.branch_id, t.year, t.revenue, p.revenue AS prev_revenue,
       t.revenue / nullif(CAST(p.revenue AS DOUBLE), 0) - 1 AS growth
FROM t LEFT JOIN t AS p ON p.branch_id = t.branch_id AND p.year = t.year - 1
"""

DEALER_RUNNING_REVENUE_SQL = """
SELECT dealer_id, date_id, day_revenue,
       CAST(sum(day_revenue) OVER (PARTITION BY dealer_id ORDER BY date_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_revenue
FROM (SELECT dealer_id, date_id, CAST(sum(revenue) AS BIGINT) AS day_revenue
      FROM car_sales WHERE dealer_id IS NOT NULL AND date_id IS NOT NULL GROUP BY 1, 2) t
"""

DEALER_ACTIVITY_SPAN_SQL = """
WITH d AS (
  SELECT DISTINCT dealer_id,
         CAST(try_strptime(substr(date_id, 3, 8), '%Y%m%d') AS DATE) AS sale_date
  FROM car_sales
  WHERE dealer_id IS NOT NULL AND regexp_full_match(date_id, 'DT[0-9]{8}')),
g AS (
  SELECT dealer_id, max(gap) AS longest_gap_days FROM (
    SELECT dealer_id, sale_date - lag(sale_date) OVER (PARTITION BY dealer_id ORDER BY sale_date) AS gap
    FROM d WHERE sale_date IS NOT NULL) x GROUP BY 1)
SELECT s.dealer_id, s.lines, s.first_date, s.last_date, s.active_days,
       CAST(g.longest_gap_days AS INTEGER) AS longest_gap_days
FROM (SELECT dealer_id, count(*) AS lines, min(date_id) AS first_date, max(date_id) AS last_date,
             count(DISTINCT date_id) AS active_days
      FROM car_sales WHERE dealer_id IS NOT NULL GROUP BY 1) s
LEFT JOIN g ON g.dealer_id = s.dealer_id
"""

BRANCH_YEAR_ROLLUP_SQL = """
SELECT CASE grouping(year, branch_id) WHEN 0 THEN 'branch' WHEN 1 THEN 'year' ELSE 'all' END AS level,
       year, branch_id, CAST(sum(units_sold) AS BIGINT) AS units, CAST(sum(revenue) AS BIGINT) AS revenue
FROM car_sales WHERE year IS NOT NULL AND branch_id IS NOT NULL
GROUP BY ROLLUP (year, branch_id)
"""

CATEGORY_MONTH_PIVOT_SQL = """
SELECT split_part(model_id, '-', 1) AS model_category, year,
""" + ",\n".join(
    f"       CAST(sum(units_sold) FILTER (WHERE month = {m}) AS BIGINT) AS m{m:02d}" for m in MONTHS
) + """
FROM car_sales WHERE model_id IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL
GROUP BY 1, 2
"""

DEALERS_PER_BRANCH_YEAR_SQL = """
SELECT branch_id, year, count(DISTINCT dealer_id) AS dealers, count(*) AS lines
FROM car_sales WHERE branch_id IS NOT NULL AND year IS NOT NULL GROUP BY 1, 2
"""

DEALER_NAME_HISTORY_SQL = """
SELECT dealer_id, dealer_name, min(date_id) AS first_date, max(date_id) AS last_date, count(*) AS lines
FROM car_sales WHERE dealer_id IS NOT NULL AND dealer_name IS NOT NULL GROUP BY 1, 2
"""

DEALER_BRANCH_SPREAD_SQL = """
WITH p AS (
  SELECT dealer_id, branch_id, count(*) AS n FROM car_sales WHERE dealer_id IS NOT NULL GROUP BY 1, 2),
m AS (
  SELECT dealer_id, branch_id AS main_branch, n AS main_n FROM (
    SELECT *, row_number() OVER (PARTITION BY dealer_id ORDER BY n DESC, branch_id ASC) AS r
    FROM p WHERE branch_id IS NOT NULL) x WHERE r = 1)
SELECT a.dealer_id, a.lines, a.branches, m.main_branch,
       m.main_n / nullif(CAST(a.branch_lines AS DOUBLE), 0) AS main_share
FROM (SELECT dealer_id, CAST(sum(n) AS BIGINT) AS lines, count(branch_id) AS branches,
             sum(n) FILTER (WHERE branch_id IS NOT NULL) AS branch_lines
      FROM p GROUP BY 1) a
LEFT JOIN m ON m.dealer_id = a.dealer_id
"""

YEAR_BRANCH_REPORT_SQL = """
SELECT year, branch_name, total_units_sold, total_revenue,
       row_number() OVER (ORDER BY year ASC NULLS FIRST, total_units_sold DESC NULLS LAST,
                          branch_name ASC NULLS FIRST) AS position
FROM (SELECT year, branch_name, CAST(sum(units_sold) AS BIGINT) AS total_units_sold,
             CAST(sum(revenue) AS BIGINT) AS total_revenue
      FROM car_sales WHERE date_id IS NOT NULL GROUP BY 1, 2) t
"""

UNITS_SOLD_AS_TEXT_SQL = """
SELECT branch_id, dealer_id, model_id, revenue, CAST(units_sold AS VARCHAR) AS units_sold, date_id,
       day, month, year, branch_name, dealer_name, product_name, inserted_at
FROM car_sales
"""

REVENUE_PER_UNIT_OUTLIERS_SQL = """
WITH l AS (
  SELECT model_id, dealer_id, date_id, revenue, units_sold,
         CAST(revenue AS DOUBLE) / nullif(units_sold, 0) AS revenue_per_unit
  FROM car_sales),
s AS (
  SELECT model_id, avg(revenue_per_unit) AS mean, stddev_pop(revenue_per_unit) AS sd
  FROM l WHERE model_id IS NOT NULL AND revenue_per_unit IS NOT NULL GROUP BY 1)
SELECT l.model_id, l.dealer_id, l.date_id, l.revenue, l.units_sold, l.revenue_per_unit,
       (l.revenue_per_unit - s.mean) / s.sd AS z
FROM l JOIN s ON s.model_id = l.model_id
WHERE l.revenue_per_unit IS NOT NULL AND s.sd > 0 AND abs(l.revenue_per_unit - s.mean) > 3 * s.sd
"""

REVENUE_BRIDGE_SQL = """
WITH s AS (
  SELECT branch_id, year, model_id, coalesce(sum(units_sold), 0) AS u, coalesce(sum(revenue), 0) AS r
  FROM car_sales WHERE branch_id IS NOT NULL AND year IS NOT NULL GROUP BY 1, 2, 3),
branch_years AS (
  SELECT DISTINCT a.branch_id, a.year FROM s a JOIN s b ON b.branch_id = a.branch_id AND b.year = a.year - 1),
models AS (SELECT DISTINCT y.branch_id, y.year, s.model_id
           FROM branch_years y JOIN s ON s.branch_id = y.branch_id AND s.year IN (y.year, y.year - 1)),
m AS (
  SELECT k.branch_id, k.year, coalesce(a.u, 0) AS u1, coalesce(a.r, 0) AS r1, coalesce(b.u, 0) AS u0, coalesce(b.r, 0) AS r0
  FROM models k
  LEFT JOIN s a ON a.branch_id = k.branch_id AND a.year = k.year AND a.model_id IS NOT DISTINCT FROM k.model_id
  LEFT JOIN s b ON b.branch_id = k.branch_id AND b.year = k.year - 1 AND b.model_id IS NOT DISTINCT FROM k.model_id)
SELECT branch_id, year, CAST(sum(r1 - r0) AS BIGINT) AS revenue_change,
       round(coalesce(sum(CAST(u1 - u0 AS DOUBLE) * r0 / u0) FILTER (WHERE u0 > 0 AND u1 > 0), 0), 2) AS volume_effect,
       round(coalesce(sum(r1 - CAST(u1 AS DOUBLE) * r0 / u0) FILTER (WHERE u0 > 0 AND u1 > 0), 0), 2) AS price_effect,
       CAST(coalesce(sum(r1) FILTER (WHERE NOT (u0 > 0 AND u1 > 0)), 0) AS BIGINT) AS new_models,
       CAST(coalesce(sum(-r0) FILTER (WHERE NOT (u0 > 0 AND u1 > 0)), 0) AS BIGINT) AS dropped_models
FROM m GROUP BY 1, 2
"""
