"""Text-corpus operators against brute force, on small rows with nulls, ties, repeats and clashing columns."""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from starload.llm import exact_dedup, langid, near_dedup, packing, pieces, privacy, quality, repeats, text, vector_search, warc

PASSAGE = " ".join(f"shared{i}" for i in range(40))  # over 200 bytes
LONG = " ".join(f"word{i}" for i in range(400))
# Made-up texts for these tests: e-mail address, card and phone number are invented.
TEXTS = [
    (1, "Hello World"), (2, "hello world"), (3, None), (4, ""), (5, LONG), (6, LONG.replace("word7 ", "other ")),
    (7, f"before {PASSAGE} after"), (8, f"start {PASSAGE} end"), (9, "ab" * 300), (10, "mail a.b@mail.example.com or +1 (212) 555-0100"),
    (11, "card 4539 1488 0343 6467 at 10.0.0.256"), (12, "é — \x00 ß"), (12, "é — \x00 ß"), (None, "Hello World"),
]
SCHEMA = "doc_id long, text string, __id string, keep_id int, node int, row int"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(*r, "x", 1, 1, 1) for r in TEXTS], SCHEMA).repartition(3).cache()


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_exact_duplicates_keep_the_largest_id(docs):
    got = {(r["doc_id"], r["keep_id"], r["group_size"], r["kept"]) for r in exact_dedup.exact_duplicates(docs).collect()}
    assert {(1, 2, 3, False), (2, 2, 3, True), (None, 2, 3, False), (3, 4, 2, False), (4, 4, 2, True), (12, 12, 2, True)} <= got
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [2, 4, 5, 6, 7, 8, 9, 10, 11, 12]


def test_texts_in_the_history_all_go(spark, docs):
    seen = spark.createDataFrame([(90, exact_dedup_digest("hello world"))], "doc_id long, digest string")
    got = {r["doc_id"]: (r["keep_id"], r["kept"]) for r in exact_dedup.exact_duplicates(docs, exact_dedup.build_digest_index(seen)).collect()}
    assert got[1] == got[2] == (90, False)
    assert got[5] == (5, True)


def exact_dedup_digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_near_duplicates_form_one_component(docs):
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_dedup.near_duplicates(docs).collect() if r["doc_id"]}
    assert got[5] == (396, 5) and got[6] == (396, 5)
    assert got[1] == got[2] == (1, 1)
    assert got[3] == (0, 3) and got[4] == (0, 4)
    assert got[7][1] == 7


@pytest.mark.parametrize("most", [repeats._MOST_STRETCHES, 1])
def test_repeated_passages_equal_brute_force(docs, monkeypatch, most):
    monkeypatch.setattr(repeats, "_MOST_STRETCHES", most)
    texts = [(i, (t or "").encode()) for i, t in TEXTS]
    windows = Counter(t[s : s + 200] for _, t in texts for s in range(len(t) - 199))
    want = []
    for i, t in texts:
        gone = np.zeros(len(t), dtype=bool)
        for s in range(len(t) - 199):
            if windows[t[s : s + 200]] > 1:
                gone[s : s + 200] = True
        want.append((i, len(t), int(gone.sum()), bytes(np.frombuffer(t, np.uint8)[~gone])))
    got = [(r["doc_id"], r["n_bytes"], r["n_removed"], bytes(r["kept"])) for r in repeats.remove_repeats(docs).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_suffix_order_equals_sorted_suffixes():
    rng = np.random.default_rng(0)
    for _ in range(100):
        text = rng.integers(1, rng.integers(2, 6), rng.integers(1, 60)).astype(np.uint8)
        assert list(repeats.suffix_order(text, 60)) == sorted(range(len(text)), key=lambda i: bytes(text[i:]))


def test_packed_pieces_hold_each_id_once(docs):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(packing.default_tokenizer())
    rows = packing.pack_documents(docs, packing.default_tokenizer(), capacity=128).collect()
    want = {i: [*library.encode(t or "", add_special_tokens=False).ids, 2] for i, t in TEXTS}
    for i in (3, 5, 9, 11):
        own = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["start"])
        assert np.frombuffer(b"".join(r["tokens"] for r in own), "<u4").tolist() == want[i]
    for sequence in {r["sequence_id"] for r in rows}:
        own = sorted((r["offset"], r["length"]) for r in rows if r["sequence_id"] == sequence)
        assert [o for o, _ in own] == [sum(n for _, n in own[:k]) for k in range(len(own))]
        total = sum(n for _, n in own)
        assert total <= 128 and (total >= 124 or total & (total - 1) == 0)


def test_piece_spans_cover_the_original_bytes(docs):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = pieces.encode_pieces(docs, model)
    for r in encoded.withColumn("decoded", pieces.decode_pieces(model)).where("doc_id = 12 or doc_id = 5").collect():
        text = dict(TEXTS)[r["doc_id"]]
        assert r["decoded"] == text
        assert b"".join(text.encode()[a:b] for a, b in zip(r["starts"], r["ends"], strict=True)) == text.encode()


def test_personal_data_is_found_and_replaced(docs):
    got = {r["doc_id"]: r["text"] for r in privacy.remove_personal_data(docs).collect()}
    assert got[10] == "mail [EMAIL] or [PHONE]"
    assert got[11] == "card [CARD] at 10.0.0.256"
    assert got[3] is None and got[5] == LONG


def test_words_that_only_occur_with_a_value_reveal_it(spark):
    # Made-up sentences around an invented address.
    rows = [(i, f"one{i} two{i} zanzibar x@y.example.com three{i} four{i}") for i in range(6)]
    rows += [(10 + i, f"plain words number {i}") for i in range(30)]
    found = privacy.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    spans = {r["doc_id"]: [(s["start"], s["kind"]) for s in r["spans"]] for r in found.collect()}
    assert spans[0] == [(10, 4), (19, 0)]
    assert spans[10] == []


def test_revealing_words_are_replaced_wherever_they_stand(spark):
    # Made-up sentences around an invented name and address.
    far = lambda i: " ".join(f"w{i}x{k}" for k in range(30))
    rows = [(i, f"Zanzibar, {far(i)} x@y.example.com {far(50 + i)}") for i in range(6)]
    rows += [(10 + i, f"plain words number {i}") for i in range(200)] + [(300, "Here is (zanzibar) alone."), (None, "ZANZIBAR")]
    clean = privacy.remove_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    got = {r["doc_id"]: r["text"] for r in clean.collect()}
    assert got[0] == f"[TERM], {far(0)} [EMAIL] {far(50)}"
    assert got[300] == "Here is ([TERM]) alone." and got[None] == "[TERM]"
    assert got[10] == "plain words number 0"


def test_copies_neither_hide_nor_make_revealing_words(spark):
    # Made-up sentences around invented names and addresses.
    text = lambda i, name, address: " ".join([*(f"a{i}x{k}" for k in range(20)), name, address, *(f"b{i}x{k}" for k in range(20))])
    rows = [(i, text(i, "zanzibar", "x@y.example.com")) for i in range(4)]
    rows += [(100 + i, rows[3][1]) for i in range(60)]  # copies with the value
    rows += [(200 + i, "only zanzibar is named in this note") for i in range(60)]  # and without it
    near = text(9, "timbuktu", "z@y.example.com")
    rows += [(300 + i, near.replace(f"a9x{i} ", f"other{i} ")) for i in range(20)]
    rows += [(1000 + i, f"plain{i} words{i} number {i}") for i in range(3000)]
    found = privacy.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    texts = dict(rows)
    terms = {r["doc_id"]: [texts[r["doc_id"]][s["start"] : s["end"]] for s in r["spans"] if s["kind"] == 4] for r in found.collect()}
    assert terms[0] == terms[3] == terms[130] == terms[230] == ["zanzibar"]
    assert terms[300] == terms[319] == []


def test_vector_search_equals_brute_force(spark):
    rng = np.random.default_rng(2)
    rows = [(i, rng.normal(0, 1, 8).astype(float).tolist()) for i in range(300)]
    rows += [(301, None), (302, [None] * 8), (303, [float("nan")] * 8), (304, rows[5][1])]
    vectors = vector_search.whole_number_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    got = {(r["query_id"], r["rank"], r["vec_id"], r["score"]) for r in vector_search.top_k(vectors, vectors.where("vec_id % 100 = 0"), 4).collect()}
    data = {r["vec_id"]: np.array(r["vector"]) for r in vectors.collect()}
    want = set()
    for q in (0, 100, 200):
        best = sorted((-int(data[q] @ v), i) for i, v in data.items() if i != q)[:4]
        want |= {(q, k + 1, i, -s) for k, (s, i) in enumerate(best)}
    assert len(data) == 301 and got == want


def test_archive_gives_the_records_back(spark, tmp_path):
    rows = [(1, "http://a.example/", "<p>x</p>"), (2, None, "<p>x</p>"), (3, "http://b.example/ c", None), (4, "u", "é")]
    warc.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path / "archive"))
    assert spark.read.parquet(str(tmp_path / "archive/payloads")).count() == 3
    got = {r["page_id"]: r for r in warc.read_archive(spark, str(tmp_path / "archive")).collect()}
    assert (got[1]["record_type"], got[1]["refers_to"], got[2]["record_type"]) == ("revisit", 2, "response")
    assert got[4]["payload_digest"] == base64.b32encode(hashlib.sha1("é".encode()).digest()).decode()
    head, _, body = bytes(got[4]["record"]).partition(b"\r\n\r\n")
    assert int(re.search(rb"\nContent-Length: (\d+)", head)[1]) == len(body) - 4 and body.endswith("é\r\n\r\n".encode())


def test_archive_job_rebuilds_every_record(spark, tmp_path):
    rows = [(1, "http://a.example/", "<p>x</p>"), (2, "http://b.example/", "<p>x</p>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    pages.write.parquet(str(tmp_path / "pages.parquet"))
    warc.write_archive(pages, str(tmp_path / "archive"))
    want = {r["page_id"]: hashlib.sha256(r["record"]).hexdigest() for r in warc.read_archive(spark, str(tmp_path / "archive")).collect()}
    assert {r["page_id"]: r["record_sha256"] for r in warc.archive_job(spark, str(tmp_path)).collect()} == want


def test_models_learn_what_they_did_not_see(spark):
    # Made-up words: two alphabets as languages, shouting as low quality.
    rng, rows = np.random.default_rng(3), []
    for i in range(240):
        letters = "abcde" if i % 2 else "vwxyz"
        text = " ".join("".join(rng.choice(list(letters), 5)) for _ in range(30))
        rows.append((i, text.upper() if i % 3 == 0 else text, "one" if i % 2 else "two", int(i % 3 != 0)))
    docs = spark.createDataFrame([*rows, (900, None, "one", 1), (901, "123 !", None, None)], "doc_id long, text string, lang string, quality int")
    network = langid.train_language_model(docs)
    found = {r["doc_id"]: r for r in langid.identify_languages(docs, network).collect()}
    assert np.mean([found[i]["lang_pred"] == lang for i, _, lang, _ in rows]) > 0.97
    assert found[900]["lang_pred"] == found[901]["lang_pred"] == "und"
    unnamed = docs.withColumn("lang", F.expr("if(doc_id < 20, null, lang)"))
    kept = {r["doc_id"]: r["lang"] for r in langid.keep_identified(unnamed).collect()}
    assert kept == {i: lang for i, _, lang, _ in rows}
    machine = quality.train_quality_model(docs, docs.select("doc_id", "quality"))
    scores = {r["doc_id"]: r["score"] for r in quality.score_quality(docs, machine).collect()}
    assert np.mean([(scores[i] >= 0.5) == bool(good) for i, _, _, good in rows]) > 0.97
    assert 0 <= scores[900] <= 1


def test_every_language_is_learned(spark):
    rows = [(12 * i + k, f"word{i}", f"language{i}") for i in range(210) for k in range(12)]
    network = langid.train_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert len(network.languages) == 210


def test_texts_stay_where_no_language_is_known(spark):
    rows = [(1, "some words", None), (2, "123 !", None), (3, None, None), (4, "слово", None), (None, "word", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert _rows(langid.keep_identified(docs)) == sorted([rows[0], rows[3], rows[4]], key=repr)


@pytest.mark.parametrize("operator", [
    exact_dedup.exact_duplicates, near_dedup.near_duplicates, repeats.remove_repeats, privacy.find_personal_data,
    lambda d: packing.pack_documents(d, packing.default_tokenizer()), langid.keep_identified,
])
def test_empty_tables_give_empty_results(spark, operator):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert operator(empty).where(F.lit(True)).count() == 0


def test_words_longer_than_a_slice_have_hashes():
    data = b"ab " + b"x" * (3 << 20) + b" AB " + b"X" * (3 << 20)
    first, second = np.split(text.word_hashes(data), 2)
    assert (first == second).all()
