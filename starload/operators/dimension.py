"""Type-1 dimensions: one row per natural key, attributes overwritten, stable surrogate keys.

``scd1`` composes the steps: pick one member per natural key from the batch,
look each up in the existing dimension, give new members keys above the
largest existing one, and merge the changes into the dimension on the
surrogate key.  Existing keys never move.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from starload.sources.files import materialize


@dataclass(frozen=True)
class Dimension:
    """A type-1 dimension: natural key, at most one attribute, surrogate key."""

    table: str
    natural_key: str
    attribute: str | None
    surrogate_key: str

    @property
    def columns(self) -> list[str]:
        attrs = [self.attribute] if self.attribute else []
        return [self.natural_key, *attrs, self.surrogate_key]

    @property
    def schema(self) -> StructType:
        fields = [StructField(self.natural_key, StringType())]
        if self.attribute:
            fields.append(StructField(self.attribute, StringType()))
        fields.append(StructField(self.surrogate_key, LongType()))
        return StructType(fields)


def _asc_nulls_first(names: list[str]) -> list[Column]:
    return [F.col(n).asc_nulls_first() for n in names]


def distinct_members(df: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct over the natural key and attribute together."""
    return df.select(*columns).distinct()


# Beside each attribute, dimensions keep the order value (the sale date) of the rows it came from.
AS_OF = "as_of"


def latest_members(rows: DataFrame, dim: Dimension, order_by: str) -> DataFrame:
    """One member per natural key with its latest attribute; see :func:`dated_members`."""
    return dated_members(rows, dim, order_by).drop(AS_OF)


def dated_members(rows: DataFrame, dim: Dimension, order_by: str) -> DataFrame:
    """One member per natural key (null forms one member).

    The attribute is the greatest non-null value among the member's rows
    with the greatest ``order_by`` value, null if all are null there; that
    value is kept as ``as_of``.  It is one ``max`` over a struct (order value
    first; a null attribute sorts below any value), so a hot key is combined
    map-side before the shuffle.
    """
    if dim.attribute is None:
        return rows.select(dim.natural_key).distinct()
    latest = F.max(F.struct(F.col(order_by).cast("string").alias(AS_OF), F.col(dim.attribute).alias("value")))
    return rows.groupBy(dim.natural_key).agg(latest.alias("_latest")).select(
        dim.natural_key, F.col("_latest.value").alias(dim.attribute), F.col(f"_latest.{AS_OF}").alias(AS_OF)
    )


def dim_key_lookup(members: DataFrame, dim: DataFrame, spec: Dimension) -> DataFrame:
    """Attach the existing surrogate key of each member, or null (null ids match null)."""
    m, d = members.alias("m"), dim.alias("d")
    cond = F.col(f"m.{spec.natural_key}").eqNullSafe(F.col(f"d.{spec.natural_key}"))
    return m.join(d.select(spec.natural_key, spec.surrogate_key).alias("d"), cond, "left").select(
        "m.*", F.col(f"d.{spec.surrogate_key}")
    )


def existing_members(members: DataFrame, dim: DataFrame, spec: Dimension) -> DataFrame:
    """Members already in the dimension, once per existing row, with their incoming attributes."""
    m = members.alias("m")
    d = dim.select(spec.natural_key, spec.surrogate_key).alias("d")
    cond = F.col(f"m.{spec.natural_key}").eqNullSafe(F.col(f"d.{spec.natural_key}"))
    return m.join(d, cond, "inner").select("m.*", F.col(f"d.{spec.surrogate_key}"))


def new_members(members: DataFrame, dim: DataFrame, spec: Dimension) -> DataFrame:
    """Members with no row in the dimension (written as an anti join, which Spark keeps)."""
    m = members.alias("m")
    d = dim.select(spec.natural_key).alias("d")
    cond = F.col(f"m.{spec.natural_key}").eqNullSafe(F.col(f"d.{spec.natural_key}"))
    return m.join(d, cond, "left_anti")


def next_surrogate_key(dim: DataFrame, key: str) -> int:
    """1 for an empty dimension, otherwise the largest key plus 1."""
    largest = dim.agg(F.max(key)).first()[0]
    return 1 if largest is None else int(largest) + 1


# New members numbered in one ordered task when at most this many (counted
# first); more are numbered by the distributed range-partitioned path.
SINGLE_TASK_KEY_LIMIT = 200_000


@dataclass(frozen=True)
class KeyedMembers:
    """Rows with their new surrogate keys, and the next free key after them."""

    rows: DataFrame
    next_key: int


def assign_surrogate_keys_counted(
    df: DataFrame,
    order_by: list[str],
    start: int,
    key: str,
    partitions: int | None = None,
    single_task_limit: int = SINGLE_TASK_KEY_LIMIT,
    total: int | None = None,
) -> KeyedMembers:
    """Give each row a unique long ``start, start + 1, ...`` in ``order_by`` order (nulls first).

    The rows are first stored (a written table in the shared checkpoint
    folder), so they cannot change on recomputation, and counted.  A count within
    ``single_task_limit`` (a proven bound) is numbered by one ordered window.
    Beyond it the rows are range-partitioned and sorted on the order columns,
    stored again so the ranges cannot shift, and numbered by the
    running count of rows in earlier partitions plus the position within
    their own partition; only per-partition counts (one row per partition)
    are broadcast, and no task holds more than its range.

    When the caller passes ``total``, ``df`` must already be stored with
    that many rows; it is then used as it is.
    """
    spark = df.sparkSession
    order = _asc_nulls_first(order_by)
    if total is None:
        staged = materialize(df, "new-members")
        total = staged.count()
    else:
        staged = df
    if total <= single_task_limit:
        position = F.row_number().over(Window.orderBy(*order))
        rows = staged.withColumn(key, (F.lit(start - 1) + position).cast("long"))
        return KeyedMembers(rows, start + total)
    n = partitions or max(1, spark.sparkContext.defaultParallelism)
    ranged = (
        staged.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
    )
    ranged = materialize(ranged, "ranged-members")
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    position = F.col("_row") - F.shiftleft(F.col("_part").cast("long"), 33)
    rows = (
        ranged.join(F.broadcast(offsets), "_part")
        .withColumn(key, (F.lit(start) + F.col("_offset") + position).cast("long"))
        .drop("_part", "_row", "_offset")
    )
    return KeyedMembers(rows, start + total)


def assign_surrogate_keys(
    df: DataFrame,
    order_by: list[str],
    start: int,
    key: str,
    partitions: int | None = None,
    single_task_limit: int = SINGLE_TASK_KEY_LIMIT,
) -> DataFrame:
    """Rows with unique keys from ``start`` in ``order_by`` order; see :func:`assign_surrogate_keys_counted`."""
    return assign_surrogate_keys_counted(df, order_by, start, key, partitions, single_task_limit).rows


def union_members(new: DataFrame, existing: DataFrame) -> DataFrame:
    """Newly keyed members followed by existing ones, matched by column name."""
    return new.unionByName(existing)


@dataclass(frozen=True)
class Scd1Result:
    """A type-1 update: the whole new dimension and the next free surrogate key."""

    table: DataFrame
    next_key: int


def scd1_update(
    rows: DataFrame,
    dim: DataFrame,
    spec: Dimension,
    order_by: str = "date_id",
    next_key: int | None = None,
    single_task_limit: int = SINGLE_TASK_KEY_LIMIT,
) -> Scd1Result:
    """Type-1 update of ``dim`` from a batch of ``rows``.

    Every existing row is kept.  An existing row whose natural key matches a
    batch member takes the member's attribute, even a null; when a natural
    key sits on several existing rows, each of them does.  Only where ``dim``
    says that its attribute comes from later rows (``as_of``) does the
    attribute stay, so late rows never bring back an older name.  Members
    with no existing row are added with keys from ``next_key`` (by default
    the largest existing key plus 1), in natural-key order.  Keys never change.

    One full outer join of the dimension with the batch members (null keys
    match null keys) yields both the updated existing rows and the new
    members; it is the merge on the surrogate key in one pass.  Its result,
    the size of the dimension, is stored once (a written table in the shared
    checkpoint folder), so the batch is aggregated once, and one pass over
    the stored rows counts the new members (and finds the largest key when
    ``next_key`` is unknown).
    """
    dated = [AS_OF] if spec.attribute else []
    known = F.col(AS_OF) if AS_OF in dim.columns else F.lit(None).cast("string")
    dim = dim.select(*spec.columns, *[known.alias(c) for c in dated])
    members = dated_members(rows, spec, order_by).withColumn("_member", F.lit(True))
    d, m = dim.alias("d"), members.alias("m")
    cond = F.col(f"d.{spec.natural_key}").eqNullSafe(F.col(f"m.{spec.natural_key}"))
    existing = F.col(f"d.{spec.surrogate_key}").isNotNull()
    cols = [
        F.when(existing, F.col(f"d.{spec.natural_key}")).otherwise(F.col(f"m.{spec.natural_key}")).alias(
            spec.natural_key
        )
    ]
    if spec.attribute:
        held, brought = (F.struct(F.col(f"{side}.{AS_OF}"), F.col(f"{side}.{spec.attribute}")) for side in "dm")
        undated = F.col(f"d.{AS_OF}").isNull() | F.col(f"m.{AS_OF}").isNull()
        wins = F.col("m._member").isNotNull() & (undated | (brought > held))
        cols += [F.when(wins, F.col(f"m.{c}")).otherwise(F.col(f"d.{c}")).alias(c) for c in (spec.attribute, AS_OF)]
    cols.append(F.col(f"d.{spec.surrogate_key}").alias(spec.surrogate_key))
    merged = materialize(d.join(m, cond, "full").select(*cols), f"merge-{spec.table}")
    is_new = F.col(spec.surrogate_key).isNull()
    largest, new_count = merged.agg(F.max(spec.surrogate_key), F.count_if(is_new)).first()
    if next_key is None:
        next_key = 1 if largest is None else int(largest) + 1
    new = merged.where(is_new).drop(spec.surrogate_key)
    keyed = assign_surrogate_keys_counted(
        new,
        [spec.natural_key],
        next_key,
        spec.surrogate_key,
        single_task_limit=single_task_limit,
        total=int(new_count),
    )
    table = merged.where(~is_new).unionByName(keyed.rows.select(*spec.columns, *dated))
    return Scd1Result(table, keyed.next_key)


def scd1(rows: DataFrame, dim: DataFrame, spec: Dimension, order_by: str = "date_id") -> DataFrame:
    """Type-1 update of ``dim`` from a batch of ``rows``; returns the whole new dimension."""
    return scd1_update(rows, dim, spec, order_by).table.select(*spec.columns)
