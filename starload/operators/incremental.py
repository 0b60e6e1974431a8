"""High-watermark extraction: a batch cursor over a source column.

The cursor is compared in the column's own order (binary order for
strings), so string cursors must be fixed width.  A row whose cursor is at
or below the stored watermark, or null, is never extracted: late rows are
skipped by design and can be audited separately.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def range_filter(df: DataFrame, column: str, lo: str | None, hi: str) -> DataFrame:
    """Rows with ``lo < column <= hi``; nulls drop out.  No lower bound when ``lo`` is None.

    The bounds are literals, so Parquet and JDBC scans receive them as pushed filters.
    """
    cond = F.col(column) <= F.lit(hi)
    if lo is not None:
        cond = (F.col(column) > F.lit(lo)) & cond
    return df.where(cond)


def high_watermark(df: DataFrame, column: str) -> str | None:
    """Largest cursor value of the whole source; None when it is empty or all null."""
    return df.agg(F.max(column)).first()[0]


def is_new(lo: str | None, hi: str | None) -> bool:
    """True when a run with upper bound ``hi`` has anything to extract above ``lo``."""
    return hi is not None and (lo is None or hi > lo)


def incremental_extract(
    source: DataFrame, lo: str | None, column: str, hi: str | None = None
) -> tuple[DataFrame, str | None]:
    """Rows above the stored watermark ``lo`` up to the current high watermark.

    Returns the batch and its upper bound.  When nothing is new the batch is
    empty and the bound stays ``lo``.
    """
    if hi is None:
        hi = high_watermark(source, column)
    if not is_new(lo, hi):
        return source.limit(0), lo
    return range_filter(source, column, lo, hi), hi


def watermark_advance(current: str | None, hi: str | None) -> str | None:
    """The watermark to store after a successful run: never backwards, never to null."""
    if hi is None:
        return current
    if current is None:
        return hi
    return max(current, hi)
