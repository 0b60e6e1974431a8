"""Removing passages of WORDS words or more that an earlier document already holds.

Every window of WORDS consecutive words gets a Rabin-Karp hash, and the hashes are counted
in ranges: all equal windows meet in one range.  A task first combines the windows of the
documents that it reads, so a passage quoted by half the corpus sends one hash from each
task.  A window goes if its hash has an earlier document; neighbouring windows that go merge
into one interval of removed words.

Windows are told apart by 64 bits and by their range, which comes from a second hash.  The
number of ranges grows with the corpus, so the share of windows mixed up by chance does not.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm.text import mix, run_hashes, word_hashes
from starload.sources.files import read_table

WORDS = 50
_COMBINED = 1 << 20  # windows that a task combines at once
_RANGE_BYTES = 24 << 20  # text behind the windows of one range
_FEWEST_RANGES = 64
_NO_ID = 2**63 - 1
_SECOND_BASE = 0xD6E8FEB86659FD93


def window_hashes(data: bytes, length: int = WORDS) -> np.ndarray:
    """The hashes of all windows of a text, in order of their first words."""
    return mix(run_hashes(word_hashes(data, fold=False), length))


def _sent(found: list[tuple[int, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    """Each window once with its first document, by range; windows of later documents are known to go."""
    found.sort(key=lambda f: f[0])
    docs = np.repeat(np.array([f[0] for f in found], dtype=np.int64), [len(f[1]) for f in found])
    hashes, ranges = np.concatenate([f[1] for f in found]), np.concatenate([f[2] for f in found])
    order = np.argsort(hashes, kind="stable")
    new = np.append(True, (np.diff(hashes[order]) != 0) | (np.diff(ranges[order]) != 0))
    first = docs[order][np.flatnonzero(new)][np.cumsum(new) - 1]
    known = docs[order] > first
    places, known = order[new | known], known[new | known]
    at = np.lexsort((places, ranges[places], known))
    places, known = places[at], known[at]
    cuts = np.flatnonzero(np.append(True, (np.diff(ranges[places]) != 0) | (np.diff(known) != 0)))
    offsets = pa.array(np.append(cuts, len(places)).astype(np.int32))
    return pa.RecordBatch.from_arrays(
        [
            pa.array(ranges[places][cuts]),
            pa.array(known[cuts]),
            pa.ListArray.from_arrays(offsets, pa.array(docs[places])),
            pa.ListArray.from_arrays(offsets, pa.array(hashes[places].view(np.int64))),
        ],
        names=["range", "known", "docs", "hashes"],
    )


def _windows(texts: DataFrame, ranges: int, length: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0
        for batch in batches:
            for doc, data in zip(batch.column("doc"), batch.column("data"), strict=True):
                words = word_hashes(data.as_py(), fold=False)
                if len(words) < length:
                    continue
                second = mix(run_hashes(words, length, _SECOND_BASE)) % np.uint64(ranges)
                found.append((doc.as_py(), mix(run_hashes(words, length)), second.astype(np.int32)))
                size += len(second)
                if size >= _COMBINED:
                    yield _sent(found)
                    found, size = [], 0
        if found:
            yield _sent(found)

    return texts.mapInArrow(run, "range int, known boolean, docs array<long>, hashes array<long>")


def _by_document(docs: np.ndarray, hashes: np.ndarray) -> pa.RecordBatch:
    order = np.argsort(docs, kind="stable")
    docs, hashes = docs[order], hashes[order]
    cuts = np.flatnonzero(np.append(np.ones(min(1, len(docs)), dtype=bool), np.diff(docs) != 0))
    offsets = pa.array(np.append(cuts, len(docs)).astype(np.int32))
    return pa.RecordBatch.from_arrays([pa.array(docs[cuts]), pa.ListArray.from_arrays(offsets, pa.array(hashes))], names=["doc", "gone"])


def _beaten(docs: np.ndarray, hashes: np.ndarray) -> pa.RecordBatch:
    """Of one range's windows, those with an earlier document."""
    order = np.lexsort((docs, hashes))
    docs, hashes = docs[order], hashes[order]
    new = np.append(True, np.diff(hashes) != 0)
    later = docs > docs[new][np.cumsum(new) - 1]
    return _by_document(docs[later], hashes[later])


def windows_to_remove(texts: DataFrame, length: int = WORDS) -> DataFrame:
    """doc, gone: hashes of each document's windows that also start in a smaller ``doc``.

    ``texts`` has doc (long, not null) and data (the text's bytes).  A document can have several rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        last = None
        for batch in batches:
            for number, known, docs, hashes in zip(*(batch.column(i) for i in range(4)), strict=True):
                pair = docs.values.to_numpy(), hashes.values.to_numpy()
                if known.as_py():
                    yield _by_document(*pair)
                    continue
                if number.as_py() != last and held:
                    yield _beaten(*(np.concatenate(x) for x in zip(*held, strict=True)))
                    held = []
                last = number.as_py()
                held.append(pair)
        if held:
            yield _beaten(*(np.concatenate(x) for x in zip(*held, strict=True)))

    size = texts.agg(F.sum(F.octet_length("data"))).first()[0] or 0
    ranges = max(_FEWEST_RANGES, size // _RANGE_BYTES)
    sent = _windows(texts, ranges, length).repartition("range").sortWithinPartitions("range")
    return sent.mapInArrow(run, "doc long, gone array<long>")


def remove_copied_passages(docs: DataFrame, length: int = WORDS) -> DataFrame:
    """doc_id, n_words, n_removed and the kept words, joined by single blanks, of every document.

    Words are runs of characters other than blanks, tabs and line breaks.  A null text is an
    empty one, and texts shorter than ``length`` words stay whole.  The document with the
    smallest doc_id keeps a passage, wherever it stands.  Rows with equal doc_ids are one
    document, so they don't remove each other's words; rows without a doc_id come last.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for data, gone in zip(batch["data"], batch["gone"], strict=True):
                words = data.split()
                removed = np.zeros(len(words), dtype=bool)
                if gone is not None and len(words) >= length:
                    starts = np.isin(window_hashes(data, length).view(np.int64), gone)
                    edges = np.zeros(len(words) + 1, dtype=np.int64)
                    edges[: len(starts)] += starts
                    edges[length:] -= starts
                    removed = np.cumsum(edges)[:-1] > 0
                    words = [w for w, r in zip(words, removed.tolist(), strict=True) if not r]
                rows.append((len(removed), int(removed.sum()), b" ".join(words)))
            out = pd.DataFrame(rows, columns=["n_words", "n_removed", "kept"])
            out.insert(0, "doc_id", batch["doc_id"].astype("Int64").array)
            yield out

    data = F.coalesce("text", F.lit("")).cast("binary").alias("data")
    texts = docs.select("doc_id", F.coalesce("doc_id", F.lit(_NO_ID)).cast("long").alias("doc"), data)
    gone = windows_to_remove(texts.select("doc", "data"), length).groupBy("doc").agg(F.flatten(F.collect_list("gone")).alias("gone"))
    joined = texts.join(gone.hint("merge"), "doc", "left").select("doc_id", "data", "gone")
    kept = joined.mapInPandas(run, "doc_id long, n_words long, n_removed long, kept binary")
    return kept.withColumn("kept", F.col("kept").cast("string"))


def copied_passages_job(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document of the ``documents`` table; kept words are given by their digest."""
    kept = remove_copied_passages(read_table(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
