"""What the next scheduled run would change, without publishing anything."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.operators.dimension import Dimension, scd1_update
from starload.operators.incremental import high_watermark, is_new, range_filter
from starload.plans.loads import prior_lake
from starload.plans.sales import CURSOR, DIMENSIONS, build_silver
from starload.session import run_concurrently
from starload.sources.files import materialize, read_table
from starload.sources.store import Lake


def snapshot_changes(old: DataFrame, new: DataFrame, spec: Dimension) -> DataFrame:
    """Every row of the dimension's ``new`` snapshot with its value in the ``old`` one.

    ``change`` is 'added', 'renamed' or 'unchanged'.  Surrogate keys never move, so rows are matched by them.
    """
    value = F.col(spec.attribute) if spec.attribute else F.lit(None).cast("string")
    before = old.select(F.col(spec.surrogate_key).alias("old_key"), value.alias("old_value"))
    after = new.select(F.col(spec.natural_key).alias("natural_key"), F.col(spec.surrogate_key).alias("_key"), value.alias("new_value"))
    same = F.col("old_value").eqNullSafe(F.col("new_value"))
    change = F.when(F.col("old_key").isNull(), "added").when(same, "unchanged").otherwise("renamed")
    return after.join(before, F.col("_key") == F.col("old_key"), "left").select(
        F.lit(spec.table.removeprefix("dim_")).alias("dimension"), "natural_key", "old_key", "old_value", "new_value", change.alias("change")
    )


def next_load_changes(lake: Lake, source: DataFrame) -> DataFrame:
    """Each dimension's published snapshot compared with the one that the next run over ``source`` would publish."""
    state = lake.state()
    lo, hi = state.watermark, high_watermark(source, CURSOR)
    batch = range_filter(source, CURSOR, lo, hi) if is_new(lo, hi) else source.limit(0)
    silver = materialize(build_silver(batch), "next-load")

    def compare(spec: Dimension) -> DataFrame:
        old = lake.table_or_empty(spec.table, spec.schema, state)
        current = lake.table(spec.table, state)
        new = scd1_update(silver, old if current is None else current, spec, CURSOR).table
        return snapshot_changes(old, materialize(new, f"next-{spec.table}"), spec)

    return reduce(DataFrame.unionByName, run_concurrently([lambda s=s: compare(s) for s in DIMENSIONS]))


def dimension_snapshot_diff_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exported dimensions against those that a load of the current batch would publish."""
    return next_load_changes(prior_lake(spark, data_dir, "snapshot-diff"), read_table(spark, data_dir, "car_sales"))


# Reference SQL (DuckDB dialect, tables registered as views under their names).
DIMENSION_SNAPSHOT_DIFF_SQL = """
WITH b AS (SELECT * FROM car_sales WHERE date_id > (SELECT last_load FROM load_watermark)),
loaded AS (
  SELECT 'branch' AS dimension, branch_id AS id, max(branch_name) FILTER (WHERE date_id = last_date) AS v
  FROM (SELECT *, max(date_id) OVER (PARTITION BY branch_id) AS last_date FROM b) x GROUP BY 2
  UNION ALL
  SELECT 'dealer', dealer_id, max(dealer_name) FILTER (WHERE date_id = last_date)
  FROM (SELECT *, max(date_id) OVER (PARTITION BY dealer_id) AS last_date FROM b) x GROUP BY 2
  UNION ALL SELECT DISTINCT 'model', model_id, split_part(model_id, '-', 1) FROM b
  UNION ALL SELECT DISTINCT 'date', date_id, NULL FROM b),
published AS (
  SELECT 'branch' AS dimension, branch_id AS id, dim_branch_key AS k, branch_name AS v FROM dim_branch
  UNION ALL SELECT 'dealer', dealer_id, dim_dealer_key, dealer_name FROM dim_dealer
  UNION ALL SELECT 'model', model_id, dim_model_key, model_category FROM dim_model
  UNION ALL SELECT 'date', date_id, dim_date_key, NULL FROM dim_date),
both_sides AS (
  SELECT coalesce(p.dimension, l.dimension) AS dimension, coalesce(p.id, l.id) AS natural_key, p.k AS old_key, p.v AS old_value,
         CASE WHEN l.dimension IS NULL THEN p.v ELSE l.v END AS new_value
  FROM published p FULL JOIN loaded l ON p.dimension = l.dimension AND p.id IS NOT DISTINCT FROM l.id)
SELECT *, CASE WHEN old_key IS NULL THEN 'added' WHEN old_value IS DISTINCT FROM new_value THEN 'renamed' ELSE 'unchanged' END AS change
FROM both_sides
"""
