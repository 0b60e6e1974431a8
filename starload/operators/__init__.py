"""Schema-independent DataFrame operators: cursor extract, type-1 dimension, upsert, star-key join."""

from starload.operators.dimension import Dimension, assign_surrogate_keys, scd1, scd1_update
from starload.operators.fact import star_key_join
from starload.operators.incremental import high_watermark, incremental_extract, range_filter, watermark_advance
from starload.operators.transform import ColumnMapping, column_map, typed_convert
from starload.operators.upsert import AmbiguousMergeError, upsert

__all__ = [
    "AmbiguousMergeError",
    "ColumnMapping",
    "Dimension",
    "assign_surrogate_keys",
    "column_map",
    "high_watermark",
    "incremental_extract",
    "range_filter",
    "scd1",
    "scd1_update",
    "star_key_join",
    "typed_convert",
    "upsert",
    "watermark_advance",
]
