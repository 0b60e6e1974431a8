"""Collocations against brute-force counts of all phrases."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from starload.llm import collocations


def _texts():
    """Made-up texts of few different words, with copies, breaks and odd characters."""
    draw = random.Random(5)
    common = [" ".join(draw.choice(["of", "The", "x'y", "é", "a", "b-c"]) for _ in range(n)) for n in (3, 30, 300)]
    rows = []
    for i in range(150):
        words = [draw.choice(["a", "B", "c", "dé", "rare%d" % draw.randint(0, 30), "a\tb", "e.", ",", "f\n g", "...", *common[:2]]) for _ in range(draw.randint(0, 60))]
        rows.append((draw.choice(["en", "fr", None, "und"]), " ".join(words)))
    return [*rows, *[("en", common[2])] * 40, ("en", None), ("fr", ""), ("xx", " . "), ("yy", "one word"), (None, None)]


def _expected(rows, least, absorbed, top):
    total, uses = Counter(), Counter()
    for lang, text in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for n in range(1, 6):
                uses.update((lang or "und", tuple(words[k : k + n])) for k in range(len(words) - n + 1))
    phrases = {p: a for p, a in uses.items() if len(p[1]) > 1 and a >= least}
    inside = {}
    for (lang, words), a in phrases.items():
        for n in range(2, len(words)):
            for k in range(len(words) - n + 1):
                key = lang, words[k : k + n]
                inside[key] = max(inside.get(key, 0), a)
    out = {}
    for (lang, words), a in phrases.items():
        if 100 * inside.get((lang, words), 0) >= absorbed * a:
            continue
        cuts = [(uses[lang, words[:k]], uses[lang, words[k:]]) for k in range(1, len(words))]
        score, _, left, right = min((1000 * a * total[lang] // (x * y), k, x, y) for k, (x, y) in enumerate(cuts))
        out.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), left, right))
    return sorted(
        (lang, rank, phrase.decode(), -a, left, right, total[lang], -score)
        for lang, found in out.items() for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1)
    )


@pytest.mark.parametrize(("least", "absorbed", "top", "combined", "bits"), [(20, 100, 2000, 1 << 21, 27), (5, 90, 30, 100, 15)])
def test_counts_and_scores_equal_brute_force(spark, monkeypatch, least, absorbed, top, combined, bits):
    monkeypatch.setattr(collocations, "_COMBINED", combined)
    monkeypatch.setattr(collocations, "PAIR_BITS", bits)
    rows = _texts()
    docs = spark.createDataFrame([(*r, 1, "n") for r in rows], "lang string, text string, uses int, phrase string").repartition(4)
    got = sorted(tuple(r) for r in collocations.collocations(docs, least, absorbed, top).collect())
    expected = _expected(rows, least, absorbed, top)
    assert len(expected) > 30
    assert got == expected


def test_products_beyond_64_bits_stay_exact(spark):
    uses = 3_000_000_000_017
    dictionary = spark.createDataFrame([("en", "a b . . . .", 2, uses)], "lang string, chunk string, words long, uses long")
    got = {r["phrase"]: r["uses"] for r in collocations.phrase_counts(dictionary, 100).collect()}
    assert got == {"a": uses, "b": uses, "a b": uses}


def test_chunks_hold_every_phrase_once():
    draw = random.Random(1)
    text = " ".join(str(draw.randint(0, 99)) for _ in range(3000))
    chunks = [(c.split(" "), n) for c, n in collocations.parse_chunks(text)]
    assert len(chunks) > 20
    assert [w for tokens, _ in chunks for w in tokens[: -collocations.OVERLAP]] == text.split()
    assert sum(n for _, n in chunks) == 3000


def test_an_empty_table_gives_an_empty_result(spark):
    assert collocations.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
