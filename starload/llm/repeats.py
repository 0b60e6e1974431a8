"""Removing passages that occur more than once anywhere in a corpus, byte by byte.

A byte goes if a window of LENGTH bytes that covers it also starts elsewhere.  Every window
is named after one short anchor inside it, chosen by content alone, so equal windows have
equal anchors.  Neighbouring windows with one anchor form a stretch.  Equal stretches are
counted first; different stretches with one anchor meet in a suffix array.  Where too many
share an anchor for that, as around a passage that half the corpus quotes, they are split
into shorter stretches named after a longer anchor, and the same steps follow.

The suffix array is built in two stages: suffixes smaller than their successors are sorted
directly, and scans over the buckets of first bytes put all others in place.  A window is
repeated if it shares LENGTH bytes with a neighbour in that order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm.text import mix, powers
from starload.sources.files import materialize, read_table

LENGTH = 200
_ANCHOR = 48
_STEP = 1 << 19
_PLACE = np.uint64((1 << 20) - 1)
_SORTED_AT_ONCE = 1 << 18  # bytes in one suffix array
_MOST_STRETCHES = _SORTED_AT_ONCE // 280  # of one anchor: what one suffix array holds of average stretches
_SPLITS = (16, 4, 1)  # windows in a stretch after each split; the last leaves only equal ones together
_BASE = 0x9E3779B97F4A7C15
_POWERS, _INVERSE = powers(_BASE, _STEP + LENGTH), powers(pow(_BASE, -1, 2**64), _STEP + LENGTH)


def _prefix_sums(data: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _POWERS[: len(data)], out=sums[1:])
    return sums


def _least_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every ``width`` neighbours, from running minima of blocks in both directions."""
    count = len(values) - width + 1
    blocks = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    blocks[: len(values)] = values
    ahead = np.minimum.accumulate(blocks.reshape(-1, width), axis=1).ravel()
    behind = np.minimum.accumulate(blocks.reshape(-1, width)[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:count], ahead[width - 1 : width - 1 + count])


def stretches(data: np.ndarray) -> tuple[np.ndarray, ...]:
    """Anchor and content hashes, first and last window and place of the anchor of each stretch of a whole text."""
    out = [(np.zeros(0, np.int64),) * 5]
    for start in range(0, len(data) - LENGTH + 1, _STEP):
        part = data[start : start + _STEP + LENGTH - 1]
        sums = _prefix_sums(part)
        grams = mix((sums[_ANCHOR:] - sums[:-_ANCHOR]) * _INVERSE[: len(part) - _ANCHOR + 1])
        places = np.arange(len(grams), dtype=np.uint64)
        chosen = (_least_in_windows((grams & ~_PLACE) | places, LENGTH - _ANCHOR + 1) & _PLACE).astype(np.int64)
        first = np.flatnonzero(np.concatenate(([True], chosen[1:] != chosen[:-1])))
        last = np.concatenate((first[1:], [len(chosen)])) - 1
        content = mix((sums[last + LENGTH] - sums[first]) * _INVERSE[first] + (last - first).astype(np.uint64))
        out.append((grams[chosen[first]].view(np.int64), content.view(np.int64), first + start, last + start, chosen[first] + start))
    return tuple(np.concatenate(c) for c in zip(*out, strict=True))


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes of ``text`` (bytes) in the order of their first ``depth`` bytes, by two-stage sorting."""
    n = len(text)
    ends = np.append(np.flatnonzero(text[1:] != text[:-1]), n - 1)  # last places of runs of equal bytes
    rises = np.append(text[ends[:-1]] < text[ends[:-1] + 1], False)
    smaller = np.repeat(rises, np.diff(ends, prepend=-1))  # than the suffix one place on
    padded = np.concatenate((text, np.zeros(depth, dtype=np.uint8)))
    direct = np.flatnonzero(smaller)
    keys = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(padded, depth)[direct]).view(f"S{depth}").ravel()
    direct = direct[np.argsort(keys, kind="stable")]
    order, sizes = np.empty(n, dtype=np.int64), np.bincount(text, minlength=256)
    starts = np.concatenate(([0], np.cumsum(sizes)[:-1]))
    larger = np.bincount(text[~smaller], minlength=256)  # these come first in their bucket
    first_direct = starts + larger
    for byte, part in enumerate(np.split(direct, np.cumsum(sizes - larger)[:-1])):
        order[first_direct[byte] : first_direct[byte] + len(part)] = part
    filled = starts.copy()

    def induce(scanned: np.ndarray) -> None:
        before = scanned[scanned > 0] - 1
        before = before[~smaller[before]]
        before = before[np.argsort(text[before], kind="stable")]
        found, counts = np.unique(text[before], return_counts=True)
        within = np.arange(len(before)) - np.repeat(np.cumsum(counts) - counts, counts)
        order[np.repeat(filled[found], counts) + within] = before
        filled[found] += counts

    induce(np.array([n]))  # the empty suffix is the smallest
    for byte in np.flatnonzero(sizes):
        done = starts[byte]
        while done < filled[byte]:  # a run of one byte fills its own bucket step by step
            upto = filled[byte]
            induce(order[done:upto])
            done = upto
        induce(order[first_direct[byte] : starts[byte] + sizes[byte]])
    return order


def common_prefixes(text: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """Length, up to ``depth``, of the common prefix of each suffix and the next one in ``order``."""
    padded = np.lib.stride_tricks.sliding_window_view(np.concatenate((text, np.zeros(depth, dtype=np.uint8))), depth)
    out = np.empty(len(order) - 1, dtype=np.int64)
    for i in range(0, len(out), 1 << 16):
        a, b = order[i : i + (1 << 16)], order[i + 1 : i + 1 + (1 << 16)]
        differs = padded[a[: len(b)]] != padded[b]
        out[i : i + (1 << 16)] = np.where(differs.any(axis=1), differs.argmax(axis=1), depth)
    return out


def repeated_windows(parts: list[bytes]) -> list[np.ndarray]:
    """Of each stretch's windows, those that occur a second time in any of ``parts``."""
    lengths = np.array([len(p) + 1 for p in parts])
    # UTF-8 has no byte 255, so 0 is free to end each part.
    text = np.frombuffer(b"\xff".join([*parts, b""]), dtype=np.uint8) + np.uint8(1)
    order = suffix_order(text, LENGTH)
    starts = np.cumsum(lengths) - lengths
    window = np.zeros(len(text), dtype=bool)
    for s, n in zip(starts, lengths, strict=True):
        window[s : s + n - LENGTH] = True
    order = order[window[order]]  # equal windows stay neighbours
    if len(order) < 2:
        return [np.zeros(0, np.int64) for _ in parts]
    same = common_prefixes(text, order, LENGTH) == LENGTH
    found = np.zeros(len(text), dtype=bool)
    found[order[:-1][same]] = found[order[1:][same]] = True
    return [np.flatnonzero(found[s : s + n]) for s, n in zip(starts, lengths, strict=True)]


def _ranges(places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last of each run of consecutive places."""
    cuts = np.flatnonzero(np.diff(places) != 1)
    return places[np.concatenate(([0], cuts + 1))], places[np.concatenate((cuts, [len(places) - 1]))]


def _bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "replace"), dtype=np.uint8)


def split_stretch(part: np.ndarray, first: int, pin: int, width: int) -> Iterator[tuple[int, int, int, int]]:
    """New anchor, content, first and last window of a stretch cut where the distance to its old anchor passes ``width``.

    ``part`` holds the stretch's bytes from window ``first`` on, ``pin`` is the old anchor's place.
    The new anchor is all that the windows of one distance class have in common.
    """
    sums = _prefix_sums(part)
    last = first + len(part) - LENGTH
    for group in range((pin - last) // width, (pin - first) // width + 1):
        near, far = pin - group * width - first, pin - (group + 1) * width + 1 - first
        low, high = max(far, 0), min(near, last - first)
        hashes = (sums[[far + LENGTH, high + LENGTH]] - sums[[near, low]]) * _INVERSE[[near, low]]
        anchor, content = mix(hashes + np.array([group, high - low], dtype=np.uint64)).view(np.int64).tolist()
        yield anchor, content, low + first, high + first


def _find_stretches(docs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [stretches(_bytes(t)) for t in batch["text"]]
            sizes = np.array([len(f[0]) for f in found])
            columns = {n: np.concatenate([f[i] for f in found]) for i, n in enumerate(("anchor", "content", "first", "last", "pin"))}
            yield pd.DataFrame({"row": np.repeat(batch["row"].to_numpy(), sizes), **columns})

    return docs.where(F.octet_length("text") >= LENGTH).select(F.xxhash64("doc_id", "text").alias("row"), "text").mapInPandas(
        run, "row long, anchor long, content long, first int, last int, pin int"
    )


def _cut_out(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The wanted stretches with their bytes."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for text, row, asked in zip(batch["text"], batch["row"], batch["asked"], strict=True):
                data = _bytes(text)
                for anchor, first, last, pin, crowded in asked:
                    out.append((anchor, row, first, pin, bool(crowded), data[first : last + LENGTH].tobytes()))
            yield pd.DataFrame(out, columns=["anchor", "row", "first", "pin", "crowded", "part"])

    asked = wanted.groupBy("row").agg(
        F.collect_list(F.array("anchor", *[F.col(c).cast("long") for c in ("first", "last", "pin", "crowded")])).alias("asked")
    )
    texts = docs.select(F.xxhash64("doc_id", "text").alias("row"), "text").join(asked, "row")
    return texts.mapInPandas(run, "anchor long, row long, first int, pin int, crowded boolean, part binary")


def _split(parts: DataFrame, width: int) -> DataFrame:
    """Stretches of ``width`` windows at most, with their bytes."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for row, start, pin, part in zip(batch["row"], batch["first"], batch["pin"], batch["part"], strict=True):
                for anchor, content, first, last in split_stretch(np.frombuffer(part, dtype=np.uint8), start, pin, width):
                    out.append((row, anchor, content, first, last, pin, part[first - start : last - start + LENGTH]))
            yield pd.DataFrame(out, columns=["row", "anchor", "content", "first", "last", "pin", "part"])

    return parts.mapInPandas(run, "row long, anchor long, content long, first int, last int, pin int, part binary")


def _sorted_together(parts: DataFrame) -> DataFrame:
    """Ranges of repeated windows, from suffix arrays over whole anchors' stretches."""

    def compare(held: pd.DataFrame) -> pd.DataFrame:
        out = []
        for row, first, places in zip(held["row"], held["first"], repeated_windows(list(held["part"])), strict=True):
            if len(places):
                out += [(row, first + a, first + b) for a, b in zip(*_ranges(places), strict=True)]
        return pd.DataFrame(out, columns=["row", "first", "last"])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = pd.DataFrame()
        for batch in batches:
            held = pd.concat([held, batch], ignore_index=True) if len(held) else batch
            while len(held):
                sizes = held["part"].str.len().cumsum().to_numpy()
                if sizes[-1] < 2 * _SORTED_AT_ONCE:
                    break
                anchors = held["anchor"].to_numpy()
                whole = np.flatnonzero((anchors[1:] != anchors[:-1]) & (sizes[:-1] >= _SORTED_AT_ONCE))
                if not len(whole):
                    break
                yield compare(held.iloc[: whole[0] + 1])
                held = held.iloc[whole[0] + 1 :].reset_index(drop=True)
        if len(held):
            yield compare(held)

    return parts.repartition("anchor").sortWithinPartitions("anchor").mapInPandas(run, "row long, first int, last int")


def _count_equal(found: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Ranges of stretches that occur twice, and one of each content where contents share an anchor.

    The latter are marked ``crowded`` where one anchor has more than a suffix array takes.
    """
    anchors = (
        found.groupBy("anchor").agg(F.count(F.lit(1)).alias("uses"), F.min("content").alias("low"), F.max("content").alias("high"))
        .where("uses > 1").select("anchor", (F.col("low") != F.col("high")).alias("mixed"))
    )
    shared = materialize(found.join(anchors, "anchor"), "shared-stretches")
    equal = shared.groupBy("anchor", "content").agg(F.count(F.lit(1)).alias("copies"))
    known = shared.join(equal.where("copies > 1"), ["anchor", "content"]).select("row", "first", "last")
    place = [c for c in ("row", "first", "last", "pin", "part") if c in found.columns]
    one_each = shared.where("mixed").groupBy("anchor", "content").agg(F.min(F.struct(*place)).alias("one")).select("anchor", "one.*")
    crowds = one_each.groupBy("anchor").agg((F.count(F.lit(1)) > _MOST_STRETCHES).alias("crowded"))
    return known, one_each.join(crowds, "anchor")


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """row (a hash of doc_id and text), first, last: ranges of windows that also start elsewhere."""
    ranges, different = _count_equal(materialize(_find_stretches(docs), "stretches"))
    parts = materialize(_cut_out(docs, different), "stretch-texts")
    for width in _SPLITS:
        ranges = ranges.union(_sorted_together(parts.where("not crowded").select("anchor", "row", "first", "part")))
        crowded = parts.where("crowded")
        if crowded.isEmpty():
            return ranges
        known, different = _count_equal(materialize(_split(crowded, width), "split-stretches"))
        ranges, parts = ranges.union(known), materialize(different, "stretch-texts")
    return ranges


def remove_repeats(docs: DataFrame) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and the kept bytes of every document.

    ``n_spans`` counts maximal removed runs.  A null text is an empty one; texts shorter than
    LENGTH bytes stay whole.  Rows that repeat both doc_id and text repeat each other.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, ranges in zip(batch["text"], batch["ranges"], strict=True):
                data = _bytes(text)
                edges = np.zeros(len(data) + 1, dtype=np.int64)
                for first, last in () if ranges is None else ranges:
                    edges[first] += 1
                    edges[last + LENGTH] -= 1
                gone = np.cumsum(edges)[:-1] > 0
                spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                rows.append((len(data), int(gone.sum()), spans, data[~gone].tobytes()))
            out = pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])
            out.insert(0, "doc_id", batch["doc_id"].astype("Int64").array)
            yield out

    ranges = repeated_ranges(docs).groupBy("row").agg(F.collect_list(F.array("first", "last")).alias("ranges"))
    texts = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row")).join(ranges, "row", "left")
    return texts.select("doc_id", "text", "ranges").mapInPandas(run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeats_job(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document of the ``documents`` table; kept bytes are given by their digest."""
    kept = remove_repeats(read_table(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
