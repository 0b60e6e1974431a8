"""Personal data in texts: fixed patterns, and words that give a protected value away.

E-mail addresses, IP addresses, payment cards and phone numbers are found by pattern.  Each
distinct value found is a protected entity.  How much a word reveals of an entity is
estimated from the whole corpus: the pointwise mutual information of word and entity over
documents, as a share of the entity's own information.  Copies and near copies count as one
document.  Words above a threshold are generalised wherever they stand, also in documents
without the value.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm.near_dedup import shingles, sketch
from starload.llm.text import mix, word_hashes
from starload.sources.files import materialize, read_table

KINDS = ("email", "ip", "card", "phone", "term")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_DIGIT = re.compile(r"[0-9]")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")  # possessive: no digit is tried twice
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_WORD = re.compile(r"[^\x09-\x0D\x20-/:-@\[-`{-~]+")  # blanks and ASCII punctuation part words
_PARTING = bytes(32 if b < 128 and not _WORD.match(chr(b)) else b for b in range(256))
_FILTER_BITS = 1 << 22
_BANDS, _ROWS = 16, 2  # texts that share half of their shingles share a band with a chance of 99 %


def _emails(text: str) -> Iterator[tuple[int, int]]:
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        at = text.find("@", domain.end() if domain else at + 1)


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def personal_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of every e-mail, IP address, card and phone number, in that order."""
    found = [(a, 0, b) for a, b in _emails(text)]
    if _DIGIT.search(text):
        for m in _IP.finditer(text):
            if all(len(p.lstrip("0")) <= 3 and int(p[-3:] if p.lstrip("0") else "0") <= 255 for p in m[0].split(".")):
                found.append((m.start(), 1, m.end()))
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and _luhn(digits):
                found.append((m.start(), 2, m.end()))
        for m in _PHONE.finditer(text):
            if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
                found.append((m.start(), 3, m.end()))
    return sorted(found)


def _without(text: str, spans: list[tuple[int, int, int]]) -> str:
    """The text with blanks in place of the protected values."""
    out, done = [], 0
    for start, _, end in spans:
        if end > done:
            start = max(start, done)
            out += [text[done:start], " " * (end - start)]
            done = end
    return "".join([*out, text[done:]])


def _terms(text: str) -> np.ndarray:
    """One hash per match of _WORD, in order."""
    return word_hashes(text.encode("utf-8", "surrogatepass").translate(_PARTING)).view(np.int64)


def _entities(text: str, spans: list[tuple[int, int, int]]) -> np.ndarray:
    values = {f"{kind}:{text[start:end]}".replace(" ", "") for start, kind, end in spans}
    return np.unique(word_hashes(" ".join(values).encode("utf-8", "replace"))).view(np.int64)


def _bands(text: str) -> np.ndarray:
    items = shingles(text)
    if not len(items):
        return items.view(np.int64)
    grid, band = sketch(items, _BANDS * _ROWS).reshape(_BANDS, _ROWS), np.arange(_BANDS, dtype=np.uint64)
    for k in range(_ROWS):
        band = mix(band * np.uint64(0x9E3779B97F4A7C15) + grid[:, k])
    return band.view(np.int64)


_SPAN = "array<struct<start:int,kind:int,end:int>>"


def _scan(docs: DataFrame) -> DataFrame:
    """Base spans and sketch bands of each row; its distinct entities, and its other words if it has any entity."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [t or "" for t in batch["text"]]
            spans = [personal_spans(t) for t in texts]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"].astype("Int64"),
                "text_key": batch["text_key"],
                "base": [[{"start": a, "kind": k, "end": b} for a, k, b in s] for s in spans],
                "bands": [_bands(t) for t in texts],
                "entities": [_entities(t, s) if s else [] for t, s in zip(texts, spans, strict=True)],
                "words": [np.unique(_terms(_without(t, s))) if s else [] for t, s in zip(texts, spans, strict=True)],
            })

    return docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text").mapInPandas(
        run, f"doc_id long, text_key long, base {_SPAN}, bands array<long>, entities array<long>, words array<long>"
    )


def _filter_of(terms: DataFrame) -> np.ndarray:
    """A bit field of fixed size that is true at the places of the given terms, and keeps most others out of a shuffle."""
    place = F.pmod("term", F.lit(_FILTER_BITS))
    rows = terms.groupBy((place / 64).cast("int").alias("at")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (place % 64).cast("int"))).alias("bits"))
    field = np.zeros(_FILTER_BITS // 64, dtype=np.int64)
    for row in rows.collect():  # _FILTER_BITS / 64 rows at most
        field[row["at"]] = row["bits"]
    return np.unpackbits(field.view(np.uint8), bitorder="little").astype(bool)


def _document_frequency(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """term and the number of documents of the whole corpus that hold it, for the given terms."""
    wanted = _filter_of(terms)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [np.unique(_terms(_without(t, personal_spans(t)))) for t in batch["text"] if t]
            every = np.concatenate([np.zeros(0, np.int64), *found])
            every, counts = np.unique(every[wanted[every % _FILTER_BITS]], return_counts=True)
            yield pd.DataFrame({"term": every, "docs": counts})

    counted = docs.select("text").mapInPandas(run, "term long, docs long").groupBy("term").agg(F.sum("docs").alias("term_docs"))
    return counted.join(terms, "term", "left_semi")


def _independent(texts: DataFrame, *by: str) -> DataFrame:
    """text_key of the texts that share no band with one of smaller key, within each group of ``by``."""
    first = texts.select(*by, "text_key", F.explode("bands").alias("band")).groupBy(*by, "band").agg(F.min("text_key").alias("text_key"))
    return first.groupBy(*by, "text_key").agg(F.count(F.lit(1)).alias("bands")).where(F.col("bands") == _BANDS).drop("bands")


def _independent_frequency(docs: DataFrame, terms: DataFrame, independent: DataFrame) -> DataFrame:
    """term and the number of independent texts that hold it, for the given terms."""
    wanted = _filter_of(terms)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [np.unique(_terms(_without(t, personal_spans(t)))) if t else np.zeros(0, np.int64) for t in batch["text"]]
            found = [each[wanted[each % _FILTER_BITS]] for each in found]
            keys = np.repeat(batch["text_key"].to_numpy(), [len(each) for each in found])
            yield pd.DataFrame({"text_key": keys, "term": np.concatenate([np.zeros(0, np.int64), *found])})

    held = docs.select(F.xxhash64("text").alias("text_key"), "text").mapInPandas(run, "text_key long, term long")
    return held.join(terms, "term", "left_semi").distinct().join(independent, "text_key").groupBy("term").agg(F.count(F.lit(1)).alias("independent_docs"))


def revealing_terms(docs: DataFrame, found: DataFrame, threshold: float = 0.8, support: int = 3) -> DataFrame:
    """The terms that disclose at least ``threshold`` of some entity's information.

    Disclosure is PMI(term; entity) / IC(entity), from counts of independent documents: of
    texts that are largely equal, one counts.  A pair counts with ``support`` of them or more.
    """
    holding = found.where(F.size("entities") > 0).select("text_key", "bands", F.explode("entities").alias("entity"))
    shared = holding.groupBy("entity").agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") >= support)
    evidence = materialize(_independent(holding.join(shared, "entity", "left_semi"), "entity"), "entity-texts")
    entities = evidence.groupBy("entity").agg(F.count(F.lit(1)).alias("entity_docs")).where(F.col("entity_docs") >= support)
    words = found.where(F.size("entities") > 0).select("text_key", "words").dropDuplicates(["text_key"])
    pairs = (
        evidence.join(entities, "entity").join(words, "text_key").select("entity", "entity_docs", F.explode("words").alias("term"))
        .groupBy("entity", "entity_docs", "term").agg(F.count(F.lit(1)).alias("both")).where(F.col("both") >= support)
    )
    pairs = materialize(pairs, "term-pairs")
    if pairs.isEmpty():
        return pairs.select("term")
    independent = materialize(_independent(found), "independent-texts")
    total = independent.count()
    copies = found.where(F.size("bands") > 0).count() - total
    # The disclosure reaches the threshold if the term is in this many documents at most.
    most = F.col("both") * F.pow(F.lit(float(total)) / F.col("entity_docs"), F.lit(1 - threshold)) * (1 + 1e-9)
    known = pairs.where(F.col("entity_docs") < total).groupBy("term").agg(F.max(most).alias("most"))
    # Counts with copies decide most terms; the others are counted again without them.
    known = materialize(known.join(_document_frequency(docs, known.select("term")), "term").where(F.col("term_docs") - copies <= F.col("most")), "rare-terms")
    clear, unclear = known.where("term_docs <= most").select("term"), known.where("term_docs > most")
    if unclear.isEmpty():
        return clear
    counted = unclear.join(_independent_frequency(docs, unclear.select("term"), independent), "term", "left")
    return clear.union(counted.where(F.coalesce("independent_docs", F.lit(0)) <= F.col("most")).select("term"))


def _occurrences(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """id, key and the spans of every occurrence of the given terms, for each document that has any."""
    wanted = _filter_of(terms)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, key, text in zip(batch["id"].astype("Int64"), batch["key"], batch["text"], strict=True):
                plain = _without(text, personal_spans(text)) if text else ""
                each = _terms(plain)
                hits = wanted[each % _FILTER_BITS]
                if hits.any():
                    rows += [(doc_id, key, t, *m.span()) for t, hit, m in zip(each.tolist(), hits, _WORD.finditer(plain), strict=True) if hit]
            yield pd.DataFrame(rows, columns=["id", "key", "term", "start", "end"]).astype({"id": "Int64"})

    words = docs.select(F.col("doc_id").alias("id"), F.xxhash64("text").alias("key"), "text").mapInPandas(
        run, "id long, key long, term long, start int, end int"
    )
    span = F.struct("start", F.lit(KINDS.index("term")).alias("kind"), "end")
    return words.join(terms, "term", "left_semi").groupBy("id", "key").agg(F.collect_set(span).alias("terms"))


def _with_terms(docs: DataFrame, threshold: float) -> tuple[DataFrame, DataFrame | None]:
    """Scanned rows, and the spans of revealing terms by doc_id and text, if there are any."""
    found = materialize(_scan(docs), "personal-data")
    terms = materialize(revealing_terms(docs, found, threshold), "revealing-terms")
    return found, None if terms.isEmpty() else materialize(_occurrences(docs, terms), "term-spans")


def find_personal_data(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """doc_id, base and spans of every row; both are sorted arrays of (start, kind, end) in code points.

    ``base`` holds what the patterns find, ``spans`` also the revealing words.  A null text is
    an empty one; kinds are numbered as in KINDS.
    """
    found, terms = _with_terms(docs, threshold)
    if terms is None:
        return found.select("doc_id", "base", F.col("base").alias("spans"))
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key"))
    return found.join(terms, same, "left").select(
        "doc_id", "base", F.array_sort(F.concat("base", F.coalesce("terms", F.array().cast(_SPAN)))).alias("spans")
    )


def _redacted(text: str, spans: list[tuple[int, int, int]]) -> str:
    out, done = [], 0
    for start, kind, end in sorted(spans):
        if start >= done:
            out += [text[done:start], f"[{KINDS[kind].upper()}]"]
        done = max(done, end)
    return "".join([*out, text[done:]])


def remove_personal_data(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``docs`` with every protected value and revealing word replaced by its kind in brackets.

    Other columns stay, except that n_chars follows the text.  A null text stays null.
    """
    _, terms = _with_terms(docs, threshold)

    @F.pandas_udf("string")
    def redact(texts: pd.Series, extra: pd.Series) -> pd.Series:
        out = [
            None if t is None else _redacted(t, personal_spans(t) + [(int(a), KINDS.index("term"), int(b)) for a, b in (() if x is None else x)])
            for t, x in zip(texts, extra, strict=True)
        ]
        return pd.Series(out, index=texts.index, dtype=object)

    carried = docs.select(F.struct("*").alias("whole"), "doc_id", "text")
    if terms is None:
        carried = carried.withColumn("terms", F.lit(None).cast("array<array<int>>"))
    else:
        listed = terms.withColumn("terms", F.transform("terms", lambda s: F.array(s["start"], s["end"])))
        same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.xxhash64("text") == F.col("key"))
        carried = carried.join(listed, same, "left")
    changed = carried.select("whole", redact("text", "terms").alias("redacted"))
    new = {"text": F.col("redacted")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.length("redacted").cast(docs.schema["n_chars"].dataType)
    return changed.select(*[new.get(c, F.col("whole")[c]).alias(c) for c in docs.columns])


def personal_data_job(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and positions of personal data in every document of the ``documents`` table."""
    found = find_personal_data(read_table(spark, folder, "documents").select("doc_id", "text"))
    names = F.array(*map(F.lit, KINDS))
    listed = lambda c: F.array_join(F.transform(c, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")
    count = lambda k: F.size(F.filter("base", lambda s: s["kind"] == k)).cast("long").alias(f"n_{KINDS[k]}")
    return found.select("doc_id", *map(count, range(4)), F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))
