"""Star-key resolution: swap natural keys for surrogate keys from the dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.operators.dimension import Dimension


def star_key_join(
    rows: DataFrame,
    dims: list[tuple[Dimension, DataFrame]],
    measures: list[str],
) -> DataFrame:
    """Left-join ``rows`` to each dimension on its natural key (``=``) and keep measures and keys.

    Unmatched or null natural keys give a null surrogate key.  A natural key
    held by several dimension rows yields one output row per match, as a
    relational join does.  Nothing is aggregated.

    Dimensions are read from Parquet, so Spark's planner knows their size
    and broadcasts one only below ``spark.sql.autoBroadcastJoinThreshold``,
    joining a larger one by shuffle (where adaptive execution splits skewed
    keys).
    """
    carried = list(dict.fromkeys([*measures, *[spec.natural_key for spec, _ in dims]]))
    out = rows.select(*carried)
    sides = [
        dim.select(F.col(spec.natural_key).alias(f"_nk_{spec.table}"), F.col(spec.surrogate_key)).where(
            F.col(f"_nk_{spec.table}").isNotNull()
        )
        for spec, dim in dims
    ]
    for (spec, _), side in zip(dims, sides):
        out = out.join(side, out[spec.natural_key] == side[f"_nk_{spec.table}"], "left").drop(
            f"_nk_{spec.table}"
        )
    return out.select(*measures, *[spec.surrogate_key for spec, _ in dims])
