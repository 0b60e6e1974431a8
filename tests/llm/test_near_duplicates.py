"""Near-duplicates against the Jaccard similarity of all pairs; the texts are made up."""

from __future__ import annotations

import random

import pytest

from starload.llm import near_dedup


def _texts():
    """Two chains of slowly changing texts, many half-alike pages of one template, and odd rows."""
    draw = random.Random(4)
    word = lambda: "w%d" % draw.randint(0, 5000)
    rows, template = [], [word() for _ in range(60)]
    for chain in range(2):
        words = [word() for _ in range(80)]
        for i in range(60):
            words[draw.randrange(80)] = word()
            rows.append((1000 * chain + i, " ".join(words)))
    rows += [(3000 + i, " ".join([*template, *(word() for _ in range(40))])) for i in range(80)]
    rows += [(4000 + i, " ".join([*template, *rows[-1][1].split()[60:99], word()])) for i in range(20)]
    return [*rows, (1, "A b"), (2001, "a B"), (2002, None), (2003, " "), (2004, "a b c d e f"), (2005, rows[0][1].upper())]


def _expected(rows, percent):
    sets = {}
    for doc, text in rows:
        words = (text or "").lower().split()
        sets.setdefault(doc, set()).update({tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    root = {d: d for d in sets}

    def find(d):
        while root[d] != d:
            d = root[d]
        return d

    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1 :]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {d: (len(s), find(d), find(d) == d) for d, s in sets.items()}


@pytest.mark.parametrize("block", [1 << 17, 2000])
def test_components_equal_those_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(near_dedup, "_BLOCK", block)
    rows = list(dict(_texts()).items())
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in near_dedup.near_duplicates(docs, 0.85).collect()}
    assert got == _expected(rows, 85)
    assert len({c for _, c, _ in got.values()}) < len(got) - 60


def test_a_large_family_needs_hardly_more_links_than_members(spark):
    heads = list(range(20))
    near = spark.createDataFrame([(n, heads) for n in range(100, 400)] + [(1000, [999])], "node long, heads array<long>")
    links = {tuple(r) for r in near_dedup.family_links(near).collect()}
    assert links == {(n, 0) for n in [*range(1, 20), *range(100, 400)]} | {(1000, 999)}
