"""Column mapping and typed conversion at ingestion."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType

from starload.functions.columns import is_bad_number, whole_number


@dataclass(frozen=True)
class ColumnMapping:
    """One column of an ingestion: source name, target name and target type."""

    source: str
    target: str
    data_type: DataType = StringType()

    @property
    def is_text(self) -> bool:
        return isinstance(self.data_type, StringType)


def column_map(df: DataFrame, mapping: list[ColumnMapping]) -> DataFrame:
    """Select the mapped columns by name and rename them, leaving values untouched."""
    return df.select(*[F.col(m.source).alias(m.target) for m in mapping])


def converted(m: ColumnMapping, column: Column | None = None) -> Column:
    """The converted value of one mapped text column (whole numbers truncate toward zero)."""
    c = column if column is not None else F.col(m.source)
    if m.is_text:
        return c.cast("string")
    return whole_number(c, m.data_type)


def bad_value(m: ColumnMapping, column: Column | None = None) -> Column:
    """True when the text field cannot be converted to the mapped type."""
    if m.is_text:
        return F.lit(False)
    c = column if column is not None else F.col(m.source)
    return is_bad_number(c, m.data_type)


def typed_convert(df: DataFrame, mapping: list[ColumnMapping], keep: list[str] | None = None) -> DataFrame:
    """Rename and convert; ``keep`` lists extra columns carried through unchanged.

    Adds ``_bad_columns``: the target names of fields that could not be
    converted (empty when the row is good).
    """
    bad = F.array_compact(
        F.array(*[F.when(bad_value(m), F.lit(m.target)) for m in mapping if not m.is_text])
    )
    return df.select(
        *[F.col(k) for k in (keep or [])],
        *[converted(m).alias(m.target) for m in mapping],
        bad.alias("_bad_columns"),
    )


def project(df: DataFrame, columns: list[str | Column]) -> DataFrame:
    """Keep the chosen columns."""
    return df.select(*columns)
