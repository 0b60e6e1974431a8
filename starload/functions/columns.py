"""Scalar column expressions used across the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegerType, LongType

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def model_category(model_id: ColumnOrName) -> Column:
    """Text before the first hyphen of a model id.

    ``A-B-C`` gives ``A``; an id without a hyphen is returned whole; a
    leading hyphen gives the empty string; null stays null.  Case is kept.
    """
    return F.substring_index(_col(model_id), "-", 1)


def revenue_per_unit(revenue: ColumnOrName, units: ColumnOrName) -> Column:
    """Revenue divided by units as an unrounded double; null for zero or null units."""
    return F.try_divide(_col(revenue).cast("double"), _col(units).cast("double"))


def as_text(c: ColumnOrName) -> Column:
    """Decimal text of a number (``-3`` gives ``'-3'``); null stays null."""
    return _col(c).cast("string")


# A number as the landing files write it: optional sign, digits, optional
# fraction.  Surrounding white space is ignored before matching.
_DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"
_WHITESPACE_EDGES = r"^\s+|\s+$"


def _trimmed(c: ColumnOrName) -> Column:
    return F.regexp_replace(_col(c), _WHITESPACE_EDGES, "")


def is_blank(c: ColumnOrName) -> Column:
    """True when a text field is null, empty or only white space."""
    return _col(c).isNull() | (_trimmed(c) == F.lit(""))


def whole_number(c: ColumnOrName, data_type: DataType = LongType()) -> Column:
    """Convert numeric text to a whole number, truncating any fraction toward zero.

    Blank text gives null.  Text that is not a signed decimal number, or
    whose whole part does not fit ``data_type``, also gives null; use
    :func:`is_bad_number` to tell the two apart.
    """
    text = _trimmed(c)
    whole = F.regexp_extract(text, r"^([+-]?[0-9]*)", 1)
    whole = F.when(whole.isin("", "+", "-"), F.lit("0")).otherwise(whole)
    return F.when(text.rlike(_DECIMAL_PATTERN), whole.try_cast(data_type))


def is_bad_number(c: ColumnOrName, data_type: DataType = LongType()) -> Column:
    """True when a non-blank text field cannot become a whole number of ``data_type``."""
    return ~is_blank(c) & whole_number(c, data_type).isNull()


def date_of_date_id(date_id: ColumnOrName) -> Column:
    """The calendar date of a ``DTyyyymmdd`` id; null when it is not a real date."""
    c = _col(date_id)
    written = F.concat_ws("-", F.substring(c, 3, 4), F.substring(c, 7, 2), F.substring(c, 9, 2))
    # A cast of yyyy-mm-dd takes a fraction of the time of a parse by pattern.
    return F.when(c.rlike(r"^DT[0-9]{8}\z"), written.try_cast("date"))


INT = IntegerType()
LONG = LongType()
