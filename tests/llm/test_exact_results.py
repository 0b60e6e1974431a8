"""Results that a few plain lines or another library also give; all texts are made up."""

from __future__ import annotations

import os
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from starload.llm import exact_dedup, langid, packing, pieces, privacy, quality

PARTS = [" ", "  ", "a", "The", "it's", "é", "é", "ﬁ", "①", "½", "ｱ", "ｶﾞ", "　", "\t", "Å", "한국", "東京都", "x1", "😀", "​", "™", "Ⅷ", "...", "\n", "İ", "don't", "<|endoftext|>"]


def _random_texts(count, most=15, seed=2):
    draw = random.Random(seed)
    return ["".join(draw.choice(PARTS) for _ in range(draw.randint(0, most))) for _ in range(count)]


def test_source_positions_equal_those_of_the_library():
    from sentencepiece import SentencePieceNormalizer

    library = SentencePieceNormalizer(rule_name="nmt_nfkc")
    own = pieces.Normalizer(library.serialized_model_proto())
    for text in _random_texts(3000):
        normal, places = library.normalize(text, with_offsets=True)
        want = [len(text[:p].encode()) for c, p in zip([*normal, ""], places, strict=True) for _ in range(len(c.encode()) or 1)]
        assert own.align(text).tolist() == want, text


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_equal_those_of_the_library(name):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    library, own = Tokenizer.from_file(path), packing.WordTokenizer(path)
    assert own.by_word == name.startswith("word")
    for text in _random_texts(2000, 30):
        assert own.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids, text


def test_remembered_words_stay_within_their_bytes(monkeypatch):
    monkeypatch.setattr(packing, "_REMEMBERED_BYTES", 1 << 20)
    own, draw = packing.WordTokenizer(packing.default_tokenizer()), random.Random(1)
    for _ in range(1500):
        own.encode("".join(chr(draw.randint(0x4E00, 0x9FFF)) for _ in range(200)))
        own.encode(" ".join("".join(chr(draw.randint(0x4E00, 0x9FFF)) for _ in range(8)) for _ in range(20)))
    held = [len(w) * 4 + len(ids) + packing._ENTRY_BYTES for half in (own._newer, own._older) for w, ids in half.items()]
    assert 1 << 19 < sum(held) < 1.01 * (1 << 20)


def test_groups_of_equal_texts(spark):
    rows = [(i, t.upper() if i % 3 else t) for i, t in enumerate(_random_texts(400, 2))] + [(900, None)]
    groups = defaultdict(list)
    fold = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    for i, t in rows:
        groups[fold(t)].append(i)
    got = {(r["doc_id"], r["keep_id"], r["group_size"], r["kept"]) for r in exact_dedup.exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {(i, max(groups[fold(t)]), len(groups[fold(t)]), i == max(groups[fold(t)])) for i, t in rows}


def _plain_spans(text):
    """Personal data by the plain patterns, match by match."""
    def luhn(digits):
        doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
        return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0

    patterns = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) < 256 for p in m.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(re.sub("[^0-9]", "", m)) <= 19 and luhn(re.sub("[^0-9]", "", m))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15),
    ]
    return sorted((m.start(), kind, m.end()) for kind, (p, fits) in enumerate(patterns) for m in re.finditer(p, text) if fits(m[0]))


def test_personal_data_equals_the_plain_patterns():
    draw = random.Random(8)
    parts = ["a", "b.c", "@", "@x.org", ".", "-", " ", "+1", "+", "(0)", "12", "255", "4539 1488 0343 6467", "10.0.0.1", "256", "%", "é", "0", "555-0100"]
    found = 0
    for _ in range(20_000):
        text = "".join(draw.choice(parts) for _ in range(draw.randint(1, 14)))
        want = _plain_spans(text)
        assert sorted(privacy.personal_spans(text)) == want, text
        found += len(want)
    assert found > 5000


def test_pairwise_terms_equal_the_explicit_sum():
    rng = np.random.default_rng(3)
    machine = quality.FactorisationMachine(0.3, rng.normal(size=50), rng.normal(size=(50, 8)))
    numbers, values = np.arange(5, 25), rng.normal(size=20)
    pairs = sum(values[i] * values[j] * machine.vectors[numbers[i]] @ machine.vectors[numbers[j]] for i in range(20) for j in range(i))
    assert machine.margin(numbers, values) == pytest.approx(0.3 + machine.weights[numbers] @ values + pairs)


def test_signs_are_no_letters(spark):
    rows = [(i, t, "en") for i, t in enumerate(["½ ² ①", "½ a", None, "12", "東"])]
    docs = spark.createDataFrame([*rows, *[(i, "Some plain words", "en") for i in range(10, 40)]], "doc_id long, text string, lang string")
    network = langid.train_language_model(docs)
    got = {r["doc_id"]: r["lang_pred"] for r in langid.identify_languages(docs.where("doc_id < 5"), network).collect()}
    assert got == {0: "und", 1: "en", 2: "und", 3: "und", 4: "en"}
    assert sorted(r["doc_id"] for r in langid.keep_identified(docs.drop("lang").where("doc_id < 5")).collect()) == [1, 4]
