"""Exact top-k inner-product search with block-at-a-time pruning.

Vectors are ordered so that like signs lie together and cut into blocks, each with a
forward index (its vectors) and the largest and smallest value of every component.  For a
query these bound the scores of a block.  Blocks are scored in falling order of their bounds
until the bound is below the query's k-th best score.  Groups of queries meet ranges of
blocks in separate tasks, and the best k of all ranges are merged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload.sources.files import materialize, read_table

BLOCK = 64
RANGE_BLOCKS = 64
QUERY_GROUP = 4096
_NONE = np.iinfo(np.int64).min


def _matrix(vectors: pd.Series) -> np.ndarray:
    width = max(map(len, vectors), default=0)
    return np.stack([np.pad(np.asarray(v, dtype=np.int64), (0, width - len(v))) for v in vectors])


def _products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact integer inner products, in floating point where every sum fits its 53 bits."""
    width = min(queries.shape[1], vectors.shape[1])
    a, b = queries[:, :width], vectors[:, :width]
    if width * float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) < 2.0**53:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a @ b.T


def best_in_range(query_ids: np.ndarray, queries: np.ndarray, blocks: list[tuple[np.ndarray, np.ndarray]], k: int) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids (queries x k) of the best vectors in ``blocks`` (ids, vectors), ties to smaller ids.

    Missing places have the smallest 64-bit score.  A query's own id is no candidate.
    """
    scores, ids = np.full((len(queries), k), _NONE), np.full((len(queries), k), np.iinfo(np.int64).max)
    highest, lowest = (np.stack([f(v, axis=0) for _, v in blocks]) for f in (np.max, np.min))
    bounds = _products(np.maximum(queries, 0), highest) + _products(np.minimum(queries, 0), lowest)
    order = np.argsort(-bounds, axis=1, kind="stable")
    for step in range(len(blocks)):
        here = order[:, step]
        active = np.flatnonzero(bounds[np.arange(len(queries)), here] >= scores[:, -1])
        if not len(active):
            break
        for b in np.unique(here[active]):
            rows = active[here[active] == b]
            own_ids, vectors = blocks[b]
            new = _products(queries[rows], vectors)
            new[query_ids[rows][:, None] == own_ids[None, :]] = _NONE
            all_scores = np.concatenate((scores[rows], new), axis=1)
            all_ids = np.concatenate((ids[rows], np.broadcast_to(own_ids, new.shape)), axis=1)
            best = np.lexsort((all_ids, ~all_scores), axis=1)[:, :k]
            scores[rows], ids[rows] = np.take_along_axis(all_scores, best, 1), np.take_along_axis(all_ids, best, 1)
    return scores, ids


def whole_number_vectors(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """vec_id and floor(scale * component) of every vector that is complete and finite."""
    x = F.col("embedding")
    usable = x.isNotNull() & (F.size(x) > 0) & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return embeddings.where(usable & F.col("vec_id").isNotNull()).select(
        "vec_id", F.transform(x, lambda v: F.floor(v.cast("double") * scale)).alias("vector")
    )


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """query_id, rank, vec_id, score: the ``k`` best inner products of each query with ``vectors``.

    Both tables hold vec_id and vector (whole numbers; a shorter vector counts as ending in
    zeros).  Rows with the query's own vec_id are no candidates, and ties go to the smaller id.
    """

    def to_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = TaskContext.get().partitionId() << 32
        held = pd.DataFrame({"vec_id": [], "vector": []})
        for batch in chain(batches, [None]):
            held = held if batch is None else pd.concat([held, batch], ignore_index=True) if len(held) else batch
            while len(held) >= BLOCK or (batch is None and len(held)):
                part, held = held.iloc[:BLOCK], held.iloc[BLOCK:]
                data = _matrix(part["vector"])
                yield pd.DataFrame({
                    "block": [number], "width": [data.shape[1]],
                    "ids": [part["vec_id"].to_numpy(np.int64).tobytes()], "vectors": [data.tobytes()],
                })
                number += 1

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        names = {"query_id": "int64", "vec_id": "int64", "score": "int64"}
        if left.empty or right.empty:
            return pd.DataFrame(columns=list(names)).astype(names)
        width = int(right["width"].max())
        blocks = [
            (np.frombuffer(i, np.int64), np.pad(np.frombuffer(v, np.int64).reshape(-1, w), ((0, 0), (0, width - w))))
            for i, v, w in zip(right["ids"], right["vectors"], right["width"], strict=True)
        ]
        own = left["vec_id"].to_numpy(np.int64)
        scores, ids = best_in_range(own, _matrix(left["vector"]), blocks, k)
        found = scores != _NONE
        return pd.DataFrame({"query_id": np.repeat(own, k).reshape(-1, k)[found], "vec_id": ids[found], "score": scores[found]})

    signs = F.aggregate(F.slice("vector", 1, 16), F.lit(0), lambda a, v: a * 2 + (v > 0).cast("int"))
    ordered = vectors.select("vec_id", "vector", signs.alias("signs"))
    parts = max(1, math.ceil(vectors.count() / (BLOCK * RANGE_BLOCKS)))
    blocks = materialize(
        ordered.repartitionByRange(parts, "signs", "vec_id").sortWithinPartitions("signs", "vec_id").select("vec_id", "vector")
        .mapInPandas(to_blocks, "block long, width int, ids binary, vectors binary"), "vector-blocks",
    )
    asked = queries.dropDuplicates(["vec_id"])
    groups = max(1, math.ceil(asked.count() / QUERY_GROUP))
    # Every group of queries meets every range: each side is copied once per group of the other.
    group_of = F.pmod(F.xxhash64("vec_id"), F.lit(groups))
    left = asked.select("vec_id", "vector", group_of.alias("group"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))).alias("range"))
    right = blocks.select("*", F.shiftright("block", 32).alias("range"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))).alias("group"))
    found = left.groupBy("group", "range").cogroup(right.groupBy("group", "range")).applyInPandas(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def vector_search_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one, among all of the ``embeddings`` table."""
    vectors = whole_number_vectors(read_table(spark, folder, "embeddings"))
    return top_k(vectors, vectors.where("vec_id % 100 = 0"))
