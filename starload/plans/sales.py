"""The car-sales star: its columns, dimensions and the silver refinement.

This is the only module that knows the sales columns; every operator it
uses is schema-independent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType

from starload.functions.columns import model_category, revenue_per_unit
from starload.operators.dimension import Dimension
from starload.operators.transform import ColumnMapping

# Columns of the typed source table, in stored order.
SOURCE_COLUMNS = [
    "branch_id",
    "dealer_id",
    "model_id",
    "revenue",
    "units_sold",
    "date_id",
    "day",
    "month",
    "year",
    "branch_name",
    "dealer_name",
    "product_name",
]
# Source rows also carry the time they reached the source database.
INSERTED_AT = "inserted_at"
SOURCE_TABLE_COLUMNS = SOURCE_COLUMNS + [INSERTED_AT]

# The load cursor: the sale date id, ``DT`` and yyyymmdd, fixed width.
CURSOR = "date_id"

# Landing CSV header (lower-cased) -> source column and type.
LANDING_MAPPING = [
    ColumnMapping("branch_id", "branch_id"),
    ColumnMapping("dealer_id", "dealer_id"),
    ColumnMapping("model_id", "model_id"),
    ColumnMapping("revenue", "revenue", LongType()),
    ColumnMapping("units_sold", "units_sold", LongType()),
    ColumnMapping("date_id", "date_id"),
    ColumnMapping("day", "day", IntegerType()),
    ColumnMapping("month", "month", IntegerType()),
    ColumnMapping("year", "year", IntegerType()),
    ColumnMapping("branchname", "branch_name"),
    ColumnMapping("dealername", "dealer_name"),
    ColumnMapping("product_name", "product_name", StringType()),
]
# The landing CSV header as delivered.
LANDING_HEADER = [
    "Branch_ID",
    "Dealer_ID",
    "Model_ID",
    "Revenue",
    "Units_Sold",
    "Date_ID",
    "Day",
    "Month",
    "Year",
    "BranchName",
    "DealerName",
    "Product_Name",
]

DIM_BRANCH = Dimension("dim_branch", "branch_id", "branch_name", "dim_branch_key")
DIM_DEALER = Dimension("dim_dealer", "dealer_id", "dealer_name", "dim_dealer_key")
DIM_MODEL = Dimension("dim_model", "model_id", "model_category", "dim_model_key")
DIM_DATE = Dimension("dim_date", "date_id", None, "dim_date_key")
# The fact resolves its keys in this order.
DIMENSIONS = [DIM_DEALER, DIM_MODEL, DIM_BRANCH, DIM_DATE]
DIMENSIONS_BY_NAME = {d.table: d for d in DIMENSIONS}

MEASURES = ["revenue", "units_sold", "revenue_per_unit"]
FACT_TABLE = "fact_sales"
FACT_KEYS = [d.surrogate_key for d in DIMENSIONS]
FACT_COLUMNS = MEASURES + FACT_KEYS


def build_silver(bronze: DataFrame) -> DataFrame:
    """Silver rows: every bronze row unchanged plus ``model_category`` and ``revenue_per_unit``.

    Nothing is cleaned, dropped or deduplicated, so the row count is the
    bronze row count.
    """
    return bronze.withColumns(
        {
            "model_category": model_category("model_id"),
            "revenue_per_unit": revenue_per_unit("revenue", "units_sold"),
        }
    )


def with_measures(rows: DataFrame) -> DataFrame:
    """Add ``revenue_per_unit`` when the rows do not carry it yet."""
    if "revenue_per_unit" in rows.columns:
        return rows
    return rows.withColumn("revenue_per_unit", revenue_per_unit("revenue", "units_sold"))


def units_sold_as_text(rows: DataFrame) -> DataFrame:
    """The silver preview: ``units_sold`` as decimal text, every other column unchanged."""
    return rows.withColumn("units_sold", F.col("units_sold").cast("string"))
