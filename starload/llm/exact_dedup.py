"""Exact duplicates, looked up in a minimal perfect hash over the digests seen before.

The distinct digests of a corpus are dealt into small buckets.  Each bucket of m digests
gets a minimal perfect hash: a seed per group of about four digests sends every digest to
its own slot of 0..m-1 (hash, displace).  A slot holds the full digest and where the kept
copy lives.  A row finds its slot from its digest and its bucket's seeds alone; comparing
the slot's digest byte for byte tells members from strangers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.sources.files import materialize, read_table

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PRIME = 2147483647
_BUCKET_DIGESTS = 64
_GROUP_DIGESTS = 4


@dataclass
class DigestIndex:
    """``seeds``: bucket, size, seeds.  ``slots``: bucket, slot, digest, keep_id, group_size."""

    buckets: int
    seeds: DataFrame
    slots: DataFrame


def text_digest(text: Column) -> Column:
    """SHA-256 (hex) of a text after lower-casing A-Z only; a null text is an empty one."""
    return F.sha2(F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER).cast("binary"), 256)


def _word(digest: Column, number: int) -> Column:
    """Seven hexadecimal digits of the digest as a number below 2**28."""
    return F.conv(F.substring(digest, 1 + 7 * number, 7), 16, 10).cast("long")


def _slot(base: Column, step: Column, seed: Column, size: Column) -> Column:
    return F.pmod(F.pmod(base + seed * step, F.lit(_PRIME)), size).cast("int")


def _seeds_of(group: np.ndarray, base: np.ndarray, step: np.ndarray) -> list[int]:
    """A seed per group such that all digests of the bucket land in different slots."""
    size = len(group)
    taken, seeds = np.zeros(size, dtype=bool), [0] * (-(-size // _GROUP_DIGESTS))
    for g in np.argsort(-np.bincount(group, minlength=len(seeds)), kind="stable"):
        own = group == g
        if not own.any():
            continue
        seed = 0
        while True:
            tries = np.arange(seed, seed + 64, dtype=np.int64)[:, None]
            slots = (base[own] + tries * step[own]) % _PRIME % size
            order = np.sort(slots, axis=1)
            free = ~taken[slots].any(axis=1) & (order[:, 1:] != order[:, :-1]).all(axis=1)
            if free.any():
                first = int(np.argmax(free))
                taken[slots[first]] = True
                seeds[g] = seed + first
                break
            seed += 64
            if seed >= 1 << 28:
                raise ValueError("two digests of a bucket agree in all bits used for hashing")
    return seeds


def _build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        seeds = []
        for members in batch["members"]:
            rows = np.stack(list(members)).astype(np.int64)
            seeds.append(_seeds_of(rows[:, 0] % -(-len(rows) // _GROUP_DIGESTS), rows[:, 1], rows[:, 2]))
        yield pd.DataFrame({"bucket": batch["bucket"], "size": [len(m) for m in batch["members"]], "seeds": seeds})


def _with_words(df: DataFrame, buckets: int) -> DataFrame:
    return df.select(
        "*",
        F.pmod(_word(F.col("digest"), 0) * 268435456 + _word(F.col("digest"), 1), F.lit(buckets)).alias("bucket"),
        _word(F.col("digest"), 2).alias("group"),
        _word(F.col("digest"), 3).alias("base"),
        (_word(F.col("digest"), 4) + 1).alias("step"),
    )


def _locate(df: DataFrame, index_seeds: DataFrame) -> DataFrame:
    """Adds the slot that the bucket's hash gives each digest; null where the bucket is empty."""
    groups = F.ceil(F.col("size") / _GROUP_DIGESTS)
    seed = F.element_at("seeds", (F.pmod(F.col("group"), groups) + 1).cast("int")).cast("long")
    return df.join(index_seeds, "bucket", "left").withColumn("slot", _slot(F.col("base"), F.col("step"), seed, F.col("size")))


def build_digest_index(digests: DataFrame) -> DigestIndex:
    """Index the distinct digests of ``digests`` (digest, doc_id); the largest doc_id of each is its kept copy.

    Rows of a digest are combined before the shuffle, so a text that fills a third of the
    corpus costs one row per task.
    """
    known = materialize(
        digests.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")),
        "digests",
    )
    buckets = max(1, known.count() // _BUCKET_DIGESTS)
    placed = _with_words(known, buckets)
    seeds = materialize(
        placed.groupBy("bucket")
        .agg(F.collect_list(F.array("group", "base", "step")).alias("members"))
        .mapInPandas(_build, "bucket long, size int, seeds array<int>"),
        "digest-seeds",
    )
    slots = _locate(placed, seeds).select("bucket", "slot", F.col("digest").alias("slot_digest"), "keep_id", "group_size")
    return DigestIndex(buckets, seeds, slots)


def look_up(rows: DataFrame, index: DigestIndex) -> DataFrame:
    """``rows`` (with digest) plus keep_id and group_size of the slot that holds the same digest, else null."""
    found = _locate(_with_words(rows, index.buckets), index.seeds).join(index.slots, ["bucket", "slot"], "left")
    member = F.col("slot_digest") == F.col("digest")
    return found.select(
        *rows.columns,
        F.when(member, F.col("keep_id")).alias("keep_id"),
        F.when(member, F.col("group_size")).alias("group_size"),
    )


def exact_duplicates(docs: DataFrame, history: DigestIndex | None = None) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Without ``history`` the documents are their own history: of equal texts the largest
    doc_id stays.  With it, rows whose text is in the history all go (keep_id names the
    historical copy), and the others are grouped among themselves.  Rows that repeat a
    doc_id together with its text share one fate; rows without a doc_id are never kept
    unless no copy has one.
    """
    rows = docs.select("doc_id", text_digest(F.col("text")).alias("digest"))
    own_id = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    if history is None:
        found = look_up(rows, build_digest_index(rows)).withColumn("kept", own_id)
    else:
        found = look_up(rows, history)
        strangers = found.where("group_size is null").select("doc_id", "digest")
        found = (
            found.where("group_size is not null").withColumn("kept", F.lit(False))
            .unionByName(look_up(strangers, build_digest_index(strangers)).withColumn("kept", own_id))
        )
    return found.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The documents without repeated texts, all columns kept; of equal texts the largest doc_id stays, once.

    What has to go is worked out on digests alone and stored.  The list grows with the corpus,
    so the texts meet it in a sort-merge join at every size.
    """
    keyed = docs.select(F.struct("*").alias("whole"), "doc_id", text_digest(F.col("text")).alias("digest"))
    rows = keyed.select("doc_id", "digest")
    copies = look_up(rows, build_digest_index(rows)).where("group_size > 1")
    listed = materialize(
        copies.groupBy(F.col("doc_id").alias("id"), F.col("digest").alias("of"))
        .agg(F.max(~F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("goes"), F.count(F.lit(1)).alias("rows")),
        "copies",
    )
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("digest") == F.col("of"))
    kept = keyed.join(listed.where("goes or rows > 1").hint("merge"), same, "left_anti")
    twins = listed.where("not goes and rows > 1")  # one document delivered twice: one row of it stays
    if not twins.isEmpty():
        kept = kept.unionByName(keyed.join(twins, same, "left_semi").dropDuplicates(["doc_id", "digest"]))
    return kept.select("whole.*")


def exact_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Exact duplicates of the whole ``documents`` table."""
    return exact_duplicates(read_table(spark, folder, "documents"))
