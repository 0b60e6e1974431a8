"""Copied passages against brute force over all windows."""

from __future__ import annotations

import random

import pytest

from starload.llm import passages

WORDS = 5


def _texts():
    """Made-up texts of few different words, so that many windows repeat."""
    draw = random.Random(3)
    common = " ".join(draw.choice("abcdef") for _ in range(12))
    rows = [(i, " ".join(draw.choice("abcdef") for _ in range(draw.randint(0, 60)))) for i in range(60)]
    rows += [(i, f"x{i}\t{common}\n y{i}") for i in range(100, 400)]
    odd = [(500, None), (501, ""), (502, " \n "), (503, "a b"), (504, "A b c d e f"), (505, "a b c d e f " * 40), (505, "a b c d e f"), (505, "a b c d e f")]
    return [*rows, *odd, (None, common), (None, common + " é")]


def _expected(rows, length):
    first: dict[tuple, float] = {}
    split = [(float("inf") if i is None else i, (t or "").split()) for i, t in rows]
    for doc, words in split:
        for k in range(len(words) - length + 1):
            key = tuple(words[k : k + length])
            first[key] = min(first.get(key, doc), doc)
    out = []
    for (doc_id, _), (doc, words) in zip(rows, split, strict=True):
        gone = set()
        for k in range(len(words) - length + 1):
            if first[tuple(words[k : k + length])] < doc:
                gone |= set(range(k, k + length))
        out.append((doc_id, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    return sorted(out, key=repr)


@pytest.mark.parametrize("combined", [1, 1 << 21])
def test_passages_stay_in_the_first_document_only(spark, monkeypatch, combined):
    monkeypatch.setattr(passages, "_COMBINED", combined)
    rows = _texts()
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, text string, doc int, gone int").repartition(5)
    got = sorted((tuple(r) for r in passages.remove_copied_passages(docs, WORDS).collect()), key=repr)
    assert got == _expected(rows, WORDS)
    assert sum(r[2] for r in got) > 3000


def test_a_passage_of_exactly_the_window_goes(spark):
    passage = " ".join(f"w{i}" for i in range(passages.WORDS))
    rows = [(1, f"a {passage} b"), (2, f"c {passage} d"), (3, f"e {passage[3:]} f")]
    got = {r["doc_id"]: r["kept"] for r in passages.remove_copied_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: rows[0][1], 2: "c d", 3: rows[2][1]}


def test_an_empty_table_gives_an_empty_result(spark):
    assert passages.remove_copied_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
