"""Held-out rows and bounded training samples, chosen by hashes of doc_id so that every run agrees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the third of the documents that no model learns from; rows without an id are not held out."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def learnable(doc_id: str = "doc_id") -> Column:
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 != 1, F.lit(False))


def sampled(share: Column, doc_id: str = "doc_id") -> Column:
    """True for about ``share`` of the ids."""
    return F.pmod(F.xxhash64(F.col(doc_id)), F.lit(1_000_003)) < share * 1_000_003
