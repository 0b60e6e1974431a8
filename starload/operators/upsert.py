"""Keyed upsert (merge) for tables without a transactional format.

Target rows the source does not mention are kept and nothing is deleted.  A
matched target row takes every column of its source row, and a source row
that matches nothing is inserted.  Keys compare with ``=``, so a null key
never matches.  The result is a new DataFrame; the caller writes it to a new
snapshot folder, never over the target it reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MARK = "_upsert_source_row"


class AmbiguousMergeError(ValueError):
    """Several source rows match one target row."""


def check_unambiguous(target: DataFrame, source: DataFrame, keys: list[str]) -> None:
    """Raise :class:`AmbiguousMergeError` when two source rows match one target row.

    Only source keys held by several source rows can be ambiguous.  When
    there are none, the target is not read at all; otherwise the repeated
    keys meet one scan of the target keys.
    """
    not_null = F.lit(True)
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()
    repeated = (
        source.where(not_null)
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("source_rows"))
        .where(F.col("source_rows") > 1)
    )
    if repeated.isEmpty():
        return
    bad = repeated.join(target.select(*keys), keys, "left_semi").limit(1).collect()
    if bad:
        raise AmbiguousMergeError(f"several source rows match one target row on {keys}: {bad[0]}")


def upsert(
    target: DataFrame, source: DataFrame, keys: list[str], check: bool = True, null_safe: bool = False
) -> DataFrame:
    """Merge ``source`` into ``target`` on ``keys``: update all columns when matched, else insert.

    With ``null_safe`` a null key matches a null key (result tables whose
    groups include a null group); otherwise keys compare with ``=``.

    Implemented as a full outer join against the source rows carrying a
    marker, taking the source's row wherever the marker is set.  This keeps
    duplicate target rows (each is updated) and updates to null, which a
    column-wise ``coalesce`` or an anti-join plus union would lose.
    """
    columns = target.columns
    if check:
        check_unambiguous(target, source, keys)
    t = target.alias("t")
    s = source.select(*columns).withColumn(_MARK, F.lit(True)).alias("s")
    if null_safe:
        cond = [F.col(f"t.{k}").eqNullSafe(F.col(f"s.{k}")) for k in keys]
    else:
        cond = [F.col(f"t.{k}") == F.col(f"s.{k}") for k in keys]
    joined = t.join(s, cond, "full")
    take_source = F.col(f"s.{_MARK}").isNotNull()
    return joined.select(
        *[F.when(take_source, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c) for c in columns]
    )
