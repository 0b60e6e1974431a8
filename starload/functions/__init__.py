"""Scalar column expressions."""

from starload.functions.columns import (
    as_text,
    date_of_date_id,
    is_bad_number,
    is_blank,
    model_category,
    revenue_per_unit,
    whole_number,
)

__all__ = [
    "as_text",
    "date_of_date_id",
    "is_bad_number",
    "is_blank",
    "model_category",
    "revenue_per_unit",
    "whole_number",
]
