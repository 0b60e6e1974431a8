"""Near-duplicate documents by the similarity of their word shingles.

Each distinct shingle set gets a fast similarity sketch: in round after round, every
shingle is hashed to a random coordinate and a value, and a coordinate keeps the smallest
value of the first round that reached it; the later rounds visit one coordinate each, so
none stays empty.  Two sets agree in a coordinate with the probability of their Jaccard
similarity.  Sets that agree in a whole band of coordinates form families, and the sets of
a family are compared exactly, in blocks of fixed size.  In a large family only sets that
share a band are compared.  Copies count as one set, and links are never dropped.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm.components import connected_components
from starload.llm.text import mix, word_hashes
from starload.sources.files import materialize, read_table

WORDS = 5
ROWS = 8  # coordinates that must agree in a band
MISSED = 1e-5  # chance that a pair at the threshold shares no band
_PLACES = 2.0**32
_BLOCK = 1 << 17  # about 128 average documents
_FEW_BLOCKS = 8  # larger families are compared head by head
_MATRIX = 1 << 22


def shingles(text: str | None, words: int = WORDS) -> np.ndarray:
    """The distinct shingles of a whole text as sorted hashes; a text with fewer words is one shingle."""
    each = word_hashes((text or "").encode("utf-8", "replace"))
    if not len(each):
        return each
    width = min(words, len(each))
    count, total = len(each) - width + 1, np.full(len(each) - width + 1, width, dtype=np.uint64)
    for k in range(width):
        total = mix(total * np.uint64(0x9E3779B97F4A7C15) + each[k : k + count])
    return np.unique(total)


def sketch(items: np.ndarray, size: int) -> np.ndarray:
    """Fast similarity sketch of a non-empty set: ``size`` coordinates, all filled."""
    out, first = np.full(size, np.iinfo(np.uint64).max, dtype=np.uint64), 0
    while first < size and out.max() == np.iinfo(np.uint64).max:
        rounds = np.arange(first, min(size, first + max(1, 6 * size // len(items))), dtype=np.uint64)
        hashed = mix(items[:, None] ^ mix(rounds + np.uint64(1)))
        places = (hashed >> np.uint64(32)).astype(np.int64) * size >> 32
        values = (rounds << np.uint64(32)) | (hashed & np.uint64(0xFFFFFFFF))
        np.minimum.at(out, places.ravel(), values.ravel())
        first += len(rounds)
    for place in np.flatnonzero(out == np.iinfo(np.uint64).max):  # the rounds of one coordinate each
        hashed = mix(items ^ mix(np.array([size + place + 1], dtype=np.uint64)))
        out[place] = (np.uint64(size + place) << np.uint64(32)) | (hashed.min() >> np.uint64(32))
    return out


def bands_for(threshold: float) -> int:
    """Bands of ROWS coordinates needed to miss a pair at ``threshold`` with a chance of MISSED at most."""
    return math.ceil(math.log(MISSED) / math.log(1 - threshold**ROWS)) if threshold < 1 else 1


def _set_key(items: np.ndarray) -> bytes:
    """128 bits that name a set."""
    return np.array([np.bitwise_xor.reduce(mix(items + np.uint64(i))) for i in (1, 2)], dtype="<u8").tobytes()


def _sketches(docs: DataFrame, bands: int, words: int) -> DataFrame:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = np.arange(bands, dtype=np.uint64)
        for batch in batches:
            sizes, keys, found = [], [], []
            for text in batch["text"]:
                items = shingles(text, words)
                sizes.append(len(items))
                keys.append(_set_key(items) if len(items) else None)
                if len(items):
                    grid, band = sketch(items, bands * ROWS).reshape(bands, ROWS), number
                    for k in range(ROWS):
                        band = mix(band * np.uint64(0x9E3779B97F4A7C15) + grid[:, k])
                    found.append(band.view(np.int64))
                else:
                    found.append(None)
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "n_shingles": sizes, "set_key": keys, "bands": found})

    return docs.select("doc_id", "text").mapInPandas(run, "doc_id long, n_shingles long, set_key binary, bands array<long>")


def _runs(batches: Iterator[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """Rows of equal ``key`` from batches sorted by it."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        if batch.empty:
            continue
        edges = np.flatnonzero(batch[key].to_numpy()[1:] != batch[key].to_numpy()[:-1]) + 1
        for part in (batch.iloc[a:b] for a, b in zip([0, *edges], [*edges, len(batch)], strict=True)):
            if held and held[0][key].iloc[0] != part[key].iloc[0]:
                yield pd.concat(held) if len(held) > 1 else held[0]
                held = []
            held.append(part)
    if held:
        yield pd.concat(held) if len(held) > 1 else held[0]


def similar_links(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Links (high, low) that connect all sets whose Jaccard similarity is ``percent`` % or more.

    Intersection sizes are exact: products of set-by-shingle 0/1 matrices, over the shingles
    that two sets or more hold.  Of the links found, only those that join two groups not yet
    connected are returned.
    """
    sizes = np.array([len(s) for s in sets])
    owner, items = np.repeat(np.arange(len(sets)), sizes), np.concatenate(sets)
    _, columns, counts = np.unique(items, return_inverse=True, return_counts=True)
    shared = counts > 1
    if not shared.any():
        return
    owner, columns = owner[shared[columns]], (np.cumsum(shared) - 1)[columns[shared[columns]]]
    both = np.zeros((len(sets), len(sets)), dtype=np.float64)
    width = max(1, _MATRIX // len(sets))
    order = np.argsort(columns, kind="stable")
    owner, columns = owner[order], columns[order]
    for start in range(0, int(shared.sum()), width):
        a, b = np.searchsorted(columns, [start, start + width])
        part = np.zeros((len(sets), min(width, int(shared.sum()) - start)), dtype=np.float32)
        part[owner[a:b], columns[a:b] - start] = 1
        both += part @ part.T
    union = sizes[:, None] + sizes[None, :] - both
    parent = np.arange(len(sets))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    for i, j in zip(*np.nonzero(np.triu(100 * both >= percent * union, 1)), strict=True):
        a, b = root(i), root(j)
        if a != b:
            parent[max(a, b)] = min(a, b)
            if ids[i] != ids[j]:  # an id can stand for several texts
                yield max(ids[i], ids[j]), min(ids[i], ids[j])


def _verified_links(docs: DataFrame, dealt: DataFrame, percent: int, words: int) -> DataFrame:
    """Links (high, low) between sets that meet in a task; ``dealt``: node, set_key, and the tasks (array<long>) that get its set."""

    def resolve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingles(t, words) for t in batch["text"]]
            right = np.array([bool(len(s)) and _set_key(s) == k for s, k in zip(sets, batch["set_key"], strict=True)], dtype=bool)
            out = batch[["node", "tasks"]].assign(items=[s.tobytes() for s in sets])
            yield out[right]  # an id can stand for several texts

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _runs(batches, "task"):
            rows = rows.drop_duplicates(["node", "items"])
            found = similar_links(rows["node"].to_numpy(), [np.frombuffer(b, dtype=np.uint64) for b in rows["items"]], percent)
            yield pd.DataFrame(list(found), columns=["high", "low"], dtype="int64")

    members = docs.select("doc_id", "text").join(dealt.hint("merge"), F.col("doc_id") == F.col("node"))
    sets = members.select("node", "set_key", "tasks", "text").mapInPandas(resolve, "node long, tasks array<long>, items binary")
    sent = sets.select("node", "items", F.explode("tasks").alias("task"))
    return sent.repartition("task").sortWithinPartitions("task").mapInPandas(compare, "high long, low long").distinct()


def _own(blocks: str) -> Column:
    """The block of a node, by its hash."""
    return F.pmod(F.xxhash64("node"), F.col(blocks))


def _each(blocks: str, task: Callable[[Column], Column]) -> Column:
    return F.transform(F.sequence(F.lit(0).cast("long"), F.col(blocks) - 1), task)


def _by_node(dealt: DataFrame, sets: DataFrame) -> DataFrame:
    """One row per node with all of its tasks, from (node, tasks)."""
    tasks = F.array_distinct(F.flatten(F.collect_list("tasks"))).alias("tasks")
    return dealt.groupBy("node").agg(tasks).join(sets.select("node", "set_key"), "node")


def family_links(near: DataFrame) -> DataFrame:
    """Links (high, low) that hold families together, from one row per node with its ``heads``.

    A node is linked with its smallest head only, and its other heads with that one.  Members of a
    large family share most of their heads, so there are hardly more links than nodes.
    """
    least = F.array_min("heads").alias("low")
    return near.select(F.explode(F.concat(F.array("node"), "heads")).alias("high"), least).where("high > low").distinct()


def _links_in_large_families(docs: DataFrame, large: DataFrame, near: DataFrame, percent: int, words: int) -> DataFrame:
    """Links among sets that share a band, in tasks of fixed size; ``large``: node, set_key, weight (in blocks).

    Sets that share a band share its smallest set, their head.  Every set first meets its heads, which
    joins most true copies.  Then only heads whose sets still form several groups are looked at: the
    sets outside the head's own group meet all others of that head.
    """
    none = F.array().cast("array<long>")
    nodes = large.join(near, "node", "left").select("node", "weight", F.coalesce("heads", none).alias("heads"))
    pairs = nodes.select("node", "weight", F.explode("heads").alias("low"))
    heads = pairs.groupBy("low").agg(F.ceil(F.sum("weight")).alias("blocks"))
    members = pairs.join(heads, "low").select("node", F.array(F.xxhash64("low", _own("blocks"))).alias("tasks"))
    firsts = heads.select(F.col("low").alias("node"), _each("blocks", lambda b: F.xxhash64("low", b)).alias("tasks"))
    met = materialize(_verified_links(docs, _by_node(members.unionByName(firsts), large), percent, words), "met-first")

    groups = nodes.join(connected_components(met), "node", "left").withColumn("component", F.coalesce("component", "node"))
    main = groups.select(F.col("node").alias("low"), F.col("component").alias("main"))
    placed = groups.select("node", "weight", "component", F.explode(F.concat(F.array("node"), "heads")).alias("low")).join(main, "low")
    rows = materialize(placed.select("low", "node", "weight", (F.col("component") != F.col("main")).alias("outside")), "heads")
    sizes = (
        rows.groupBy("low").agg(F.ceil(F.sum("weight")).alias("all"), F.ceil(F.sum(F.when(F.col("outside"), F.col("weight")))).alias("out"))
        .where("out is not null")
    )
    task = lambda out, of_all: F.xxhash64("low", out, of_all)
    with_out = _each("out", lambda o: task(o, _own("all")))
    with_all = F.when(F.col("outside"), _each("all", lambda a: task(_own("out"), a))).otherwise(none)
    crossed = rows.join(sizes, "low").select("node", F.concat(with_out, with_all).alias("tasks"))
    return met.unionByName(_verified_links(docs, _by_node(crossed, large), percent, words))


def near_duplicates(docs: DataFrame, threshold: float = 0.8, words: int = WORDS) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept.

    Documents are linked when the Jaccard similarity of their shingle sets is ``threshold``
    or more (in whole percent); a document without words is linked with none.
    ``component_id`` is the smallest doc_id that links reach, and that document is kept.
    Rows without a doc_id take the component of their text's copies and are never kept.
    """
    percent = round(100 * threshold)
    rows = materialize(_sketches(docs, bands_for(threshold), words), "sketches")
    known = rows.where("doc_id is not null and set_key is not null")
    sets = materialize(known.groupBy("set_key").agg(F.min("doc_id").alias("node"), F.max("n_shingles").alias("n_shingles")), "sets")
    banded = (
        known.join(sets.select("set_key", "node"), "set_key").where("doc_id = node")
        .select("node", F.explode("bands").alias("band"))
    )
    buckets = materialize(banded, "bands")
    heads = buckets.groupBy("band").agg(F.min("node").alias("head"), F.max("node").alias("last")).where("head < last")
    sharing = buckets.join(heads, "band").where("node != head")
    near = materialize(sharing.groupBy("node").agg(F.collect_set("head").alias("heads")), "near")
    grouped = connected_components(family_links(near)).withColumnRenamed("component", "family").join(sets, "node")
    grouped = grouped.withColumn("weight", (F.col("n_shingles") + 512) / _BLOCK)
    blocks = grouped.groupBy("family").agg(F.ceil(F.sum("weight")).alias("blocks"))
    families = materialize(grouped.join(blocks, "family").select("node", "family", "set_key", "weight", "blocks"), "families")
    pairs = _each("blocks", lambda b: F.xxhash64("family", F.least(b, _own("blocks")), F.greatest(b, _own("blocks"))))
    links = _verified_links(docs, families.where(F.col("blocks") <= _FEW_BLOCKS).select("node", "set_key", pairs.alias("tasks")), percent, words)
    large = families.where(F.col("blocks") > _FEW_BLOCKS)
    if not large.isEmpty():
        links = links.unionByName(_links_in_large_families(docs, large, near, percent, words))
    components = connected_components(links.distinct())
    resolved = sets.join(components, "node", "left").select("set_key", F.coalesce("component", "node").alias("component"))
    return rows.join(resolved, "set_key", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component", "doc_id").alias("component_id"),
        F.coalesce(F.col("doc_id") == F.coalesce("component", "doc_id"), F.lit(False)).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """One document of each near-duplicate group, all columns kept; documents without words all stay."""
    gone = materialize(
        near_duplicates(docs, threshold).where("not kept and doc_id is not null").select(F.col("doc_id").alias("gone")).distinct(),
        "near-copies",
    )
    carried = docs.select(F.struct("*").alias("whole"), "doc_id")
    return carried.join(gone.hint("merge"), F.col("doc_id") == F.col("gone"), "left_anti").select("whole.*")


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicates at 85 % similarity of the whole ``documents`` table."""
    return near_duplicates(read_table(spark, folder, "documents"), 0.85)
