"""Collocations: phrases whose words stand together more often than chance would have it.

The corpus is parsed into chunks that begin and end at words chosen by content, each
overlapping the next by OVERLAP words.  So copied passages give equal chunks, which are
counted once and weighted by how often they occur.  A phrase belongs to the chunk in which it
starts before the overlap, so overlaps count once.

Phrases are counted exactly, as strings.  Before that, pairs of words are counted by hash: a
longer phrase can only be frequent if all its pairs are.  The frequent pairs go to every task
as a bitmap of fixed size (2 ** PAIR_BITS bits).  Two pairs may share a bit, so the bitmap can
let a rare phrase through to the exact count, but it never hides a frequent one.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload.llm.text import mix, word_hashes
from starload.sources.files import materialize, read_table

LONGEST = 5
OVERLAP = LONGEST - 1
PAIR_BITS = 27
_CHUNK = 64  # average words between two triggers
_COMBINED = 1 << 21  # words that a task counts at once
_BREAKS = re.compile(rb"[.,;:!?\n-\r]+")
_BREAK = b"."  # stands between two pieces of a text; no word holds it
_BREAK_HASH = word_hashes(_BREAK)[0]


def parse_chunks(text: str | None) -> Iterator[tuple[str, int]]:
    """The chunks of a text and the number of words that each has before its overlap.

    A chunk ends with the OVERLAP tokens at which the next one begins; the text ends with as
    many breaks.  Tokens are words and the breaks between pieces, joined by single blanks.
    """
    data = _BREAKS.sub(b" . ", (text or "").encode("utf-8", "replace").lower())
    hashes = word_hashes(data)
    if not (hashes != _BREAK_HASH).any():
        return
    tokens = [*data.split(), *[_BREAK] * OVERLAP]
    hashes = np.append(hashes, np.full(OVERLAP, _BREAK_HASH))
    windows = hashes[: len(hashes) - OVERLAP + 1].copy()
    for k in range(1, OVERLAP):
        windows = mix(windows) + hashes[k : k + len(windows)]
    cuts = np.flatnonzero(mix(windows) % np.uint64(_CHUNK) == 0)
    end = len(tokens) - OVERLAP
    cuts = np.unique(np.concatenate(([0], cuts[cuts < end], [end])))
    words = np.concatenate(([0], np.cumsum(hashes != _BREAK_HASH)))
    for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
        yield b" ".join(tokens[a : b + OVERLAP]).decode(), int(words[b] - words[a])


def _dictionary(docs: DataFrame) -> DataFrame:
    """lang, chunk, words, uses: each distinct chunk of a language with its frequency in the parse."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names, rows = ["lang", "chunk", "words"], []
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"], strict=True):
                rows.extend((lang, *c) for c in parse_chunks(text))
                if len(rows) > 1 << 16:
                    yield pd.DataFrame(rows, columns=names)
                    rows = []
        yield pd.DataFrame(rows, columns=names)

    chunks = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").mapInPandas(run, "lang string, chunk string, words long")
    return chunks.groupBy("lang", "chunk", "words").agg(F.count(F.lit(1)).alias("uses"))


class _Tokens:
    """The tokens of many chunks in a row: their hashes, places in ``data``, weights, and whether a phrase may start there."""

    def __init__(self, chunks: list[str], uses: np.ndarray, lang: np.ndarray):
        self.data = " ".join(chunks).encode()
        array = np.frombuffer(self.data, dtype=np.uint8)
        blanks = np.flatnonzero(array == 32)
        self.starts, self.ends = np.append(0, blanks + 1), np.append(blanks, len(array))
        hashes = word_hashes(self.data)
        sizes = np.array([c.count(" ") + 1 for c in chunks])
        self.word = hashes != _BREAK_HASH
        self.hashes = mix(hashes + np.repeat(lang, sizes))
        self.uses = np.repeat(uses, sizes)
        self.start = self.word.copy()
        self.chunk = np.repeat(np.arange(len(chunks)), sizes)
        for k in range(1, OVERLAP + 1):
            self.start[np.cumsum(sizes) - k] = False

    def phrases(self, length: int) -> np.ndarray:
        """Hashes of the phrases of ``length`` words, by first word."""
        count = len(self.hashes) - length + 1
        out = self.hashes[:count]
        for k in range(1, length):
            out = mix(out * np.uint64(0x9E3779B97F4A7C15) + self.hashes[k : k + count])
        return out


def _counted(hashes: np.ndarray, uses: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each hash once, one of its places, and the sum of its uses."""
    distinct, places, group = np.unique(hashes, return_index=True, return_inverse=True)
    return distinct, places, np.bincount(group, uses, len(distinct)).astype(np.int64)


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, _Tokens]]:
    """Languages by chunk, and the tokens of the chunks, of some COMBINED words at a time."""

    def tokens(rows: pd.DataFrame) -> tuple[np.ndarray, _Tokens]:
        names = rows["lang"].to_numpy()
        seeds = {n: int.from_bytes(hashlib.blake2b(n.encode(), digest_size=8).digest(), "little") for n in set(names)}
        return names, _Tokens(rows["chunk"].tolist(), rows["uses"].to_numpy(), np.array([seeds[n] for n in names], dtype=np.uint64))

    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += int(batch["words"].sum())
        if size >= _COMBINED:
            yield tokens(pd.concat(held))
            held, size = [], 0
    if size:
        yield tokens(pd.concat(held))


def _frequent_pairs(dictionary: DataFrame, least: int) -> np.ndarray:
    """The bitmap of pairs that occur ``least`` times."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _, tokens in _blocks(batches):
            pair = np.flatnonzero(tokens.start[:-1] & tokens.word[1:])
            hashes, _, uses = _counted(tokens.phrases(2)[pair], tokens.uses[pair])
            yield pd.DataFrame({"pair": hashes.view(np.int64), "uses": uses})

    counts = dictionary.mapInPandas(run, "pair long, uses long").groupBy("pair").agg(F.sum("uses").alias("uses"))
    bit = F.col("pair").bitwiseAND(F.lit(2**PAIR_BITS - 1))
    parts = (
        counts.where(F.col("uses") >= least).select(F.shiftright(bit, 15).alias("part"), bit.bitwiseAND(F.lit(32767)).alias("bit"))
        .groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bits"))
    )
    out = np.zeros((2**PAIR_BITS >> 15, 4096), dtype=np.uint8)
    for row in parts.collect():  # 2 ** PAIR_BITS bits at most
        out[row["part"]] = np.frombuffer(row["bits"], dtype=np.uint8)
    return out.ravel()


def phrase_counts(dictionary: DataFrame, least: int) -> DataFrame:
    """lang, phrase, length, uses: all phrases of 1 to LONGEST words that occur ``least`` times."""
    frequent = dictionary.sparkSession.sparkContext.broadcast(_frequent_pairs(dictionary, least))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for langs, tokens in _blocks(batches):
            bit = (tokens.phrases(2) & np.uint64(2**PAIR_BITS - 1)).astype(np.int64)
            linked = tokens.word[:-1] & tokens.word[1:] & ((frequent.value[bit >> 3] >> (bit & 7)) & 1).astype(bool)
            able = tokens.start
            for length in range(1, LONGEST + 1):
                if length > 1:
                    able = able[:-1] & linked[length - 2 :]
                place = np.flatnonzero(able)
                if not len(place):
                    break
                _, one, uses = _counted(tokens.phrases(length)[place], tokens.uses[place])
                place = place[one]
                spans = zip(tokens.starts[place].tolist(), tokens.ends[place + length - 1].tolist(), strict=True)
                phrases = [tokens.data[a:b].decode() for a, b in spans]
                yield pd.DataFrame({"lang": langs[tokens.chunk[place]], "phrase": phrases, "length": length, "uses": uses})

    found = dictionary.mapInPandas(run, "lang string, phrase string, length int, uses long")
    return found.groupBy("lang", "phrase", "length").agg(F.sum("uses").alias("uses")).where(F.col("uses") >= least)


def _joined(first: Column, count: Column) -> Column:
    return F.array_join(F.slice("words", first, count), " ")


def collocations(docs: DataFrame, least: int = 100, absorbed: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` collocations of each language: lang, rank, phrase, a, l, r, n, score.

    Texts are lower-cased (A-Z) and split at punctuation and line breaks; phrases of 2 to 5
    words don't reach across.  ``a`` counts a phrase, ``l`` and ``r`` its two parts at the cut
    with the lowest score (the earliest of equal ones), and ``n`` all words of the language.
    The score is 1000 * a * n / (l * r), rounded down.  Phrases with ``a`` under ``least`` are
    left out, and so are those inside a longer phrase that occurs in ``absorbed`` percent of
    their places.  Equal scores rank by ``a``, then by phrase.  A null text is empty, a null
    lang is "und".
    """
    dictionary = materialize(_dictionary(docs), "chunks")
    totals = dictionary.groupBy("lang").agg(F.sum(F.col("words") * F.col("uses")).alias("n"))
    counts = materialize(phrase_counts(dictionary, least), "phrases")
    phrases = counts.where("length > 1").select("lang", "phrase", "length", F.col("uses").alias("a"), F.split("phrase", " ").alias("words"))

    inner = phrases.where("length > 2").select(
        "lang", "a", "length", "words", F.explode(F.sequence(F.lit(2), F.col("length") - 1)).alias("size")
    ).select("lang", "a", "size", "words", F.explode(F.sequence(F.lit(1), F.col("length") - F.col("size") + 1)).alias("at"))
    longer = inner.groupBy("lang", _joined(F.col("at"), F.col("size")).alias("phrase")).agg(F.max("a").alias("longer"))
    own = phrases.join(longer, ["lang", "phrase"], "left").where(f"longer is null or 100 * longer < {absorbed} * a")

    cut = F.col("cut")
    cuts = own.select("*", F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("cut")).select(
        "lang", "phrase", "a", "cut", _joined(F.lit(1), cut).alias("left"), _joined(cut + 1, F.col("length") - cut).alias("right")
    )
    left = counts.select("lang", F.col("phrase").alias("left"), F.col("uses").alias("l"))
    right = counts.select("lang", F.col("phrase").alias("right"), F.col("uses").alias("r"))
    wide = {c: f"cast({c} as decimal(19, 0))" for c in ("a", "n", "l", "r")}
    score = F.expr(f"({wide['a']} * (1000 * {wide['n']})) div ({wide['l']} * {wide['r']})")
    scored = cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"]).join(totals, "lang").withColumn("score", score)
    lowest = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("lowest"))
    ranked = lowest.select("lang", "phrase", "a", "lowest.l", "lowest.r", "n", "lowest.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def collocations_job(spark: SparkSession, folder: str) -> DataFrame:
    """The first 2,000 collocations of each language of the ``documents`` table."""
    return collocations(read_table(spark, folder, "documents").select("lang", "text"))
