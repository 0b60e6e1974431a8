"""Packing tokenized documents into fixed-length training sequences.

Harmonic packing: a piece of between C/(k+1) and C/k tokens belongs to class k, and a
sequence of that class takes exactly k pieces, whatever the other classes do.  Documents
are first cut so that their pieces fill their class well: whole sequences, then halves,
quarters and so on down to 1/32 of a sequence, which leaves no padding, and one last piece
of 64 to 127 tokens.  Every task packs its own rows in one pass, with at most one open
sequence per class in memory.  At its end the pieces of the open sequences are joined and
cut again into full sequences, and the remainder into power-of-two lengths, which need no
padding.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.sources.files import read_table

CAPACITY = 4096
_REMEMBERED_BYTES = 192 << 20  # of words and their ids, in each worker
_ENTRY_BYTES = 200  # that a word takes besides its letters and ids
_LONGEST_REMEMBERED = 64
# The steps of a tokenizer file that make a text's ids those of its lower-cased words.
_WORD_NORMALIZERS = ["NFC", "Replace", "Lowercase"]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# A word of Latin letters whose lower case is one letter each, then ASCII marks.
_LATIN_WORD = re.compile(r"([A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u00FF]+)([!-/:-@\[-`{-~]*)")


class WordTokenizer:
    """Token ids of whole texts from a ``tokenizers`` file, as little-endian 32-bit numbers.

    Where the file lower-cases texts and cuts them into words, a text's ids are those of its
    words, and short words met lately are remembered: when the newer half of the memory is full,
    the older half is dropped.  With any other file the library encodes the whole text.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self._tokenizer = Tokenizer.from_file(path)
        self._as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        steps = json.loads(self._tokenizer.to_str())
        normalizers = [n["type"] for n in (steps["normalizer"] or {}).get("normalizers", [])]
        patterns = [p.get("pattern", {}).get("Regex") for p in (steps["pre_tokenizer"] or {}).get("pretokenizers", [])]
        self.by_word = normalizers == _WORD_NORMALIZERS and patterns == [_WORD_PATTERN, None]
        self._held = 0  # bytes in the newer half
        self._newer: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}

    def _ids(self, word: str) -> bytes:
        """The ids of a word not in the newer half."""
        ids = self._older.get(word)
        if ids is None:
            ids = self._encode(word)
        if len(word) > _LONGEST_REMEMBERED:
            return ids
        if self._held >= _REMEMBERED_BYTES // 2:
            self._newer, self._older, self._held = {}, self._newer, 0
        self._held += 4 * len(word) + len(ids) + _ENTRY_BYTES
        self._newer[word] = ids
        return ids

    def _encode(self, word: str) -> bytes:
        parts = _LATIN_WORD.fullmatch(word)
        # The tokenizer may keep an apostrophe with the letters behind it.
        if parts is None or parts[2].startswith("'"):
            return np.array(self._tokenizer.encode(word, add_special_tokens=False).ids, dtype="<u4").tobytes()
        letters, marks = parts[1].lower(), parts[2]
        if letters != word:
            return (self._newer.get(letters) or self._ids(letters)) + (self._mark_ids(marks) if marks else b"")
        tokens = self._tokenizer.model.tokenize(letters if letters.isascii() else self._as_bytes(letters)[0][0])
        return np.array([t.id for t in tokens], dtype="<u4").tobytes()

    def _mark_ids(self, marks: str) -> bytes:
        return self._newer.get(marks) or self._ids(marks)

    def encode(self, text: str) -> np.ndarray:
        if not self.by_word:
            return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4")
        words, known = text.replace("\n", " ").split(" "), self._newer.get
        parts = [known(w) for w in words]
        if None in parts:
            parts = [self._newer.get(w) or self._ids(w) if p is None else p for w, p in zip(words, parts, strict=True)]
        return np.frombuffer(b"".join(parts), dtype="<u4")


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


_tokenizers: dict[str, WordTokenizer] = {}


def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per worker process, so that its words stay known between tasks."""
    if path not in _tokenizers:
        _tokenizers[path] = WordTokenizer(path)
    return _tokenizers[path]


def cut_lengths(tokens: int, capacity: int = CAPACITY) -> list[int]:
    """Whole sequences, then falling power-of-two fractions; no cut leaves less than 1/64 of a sequence behind."""
    shortest = max(1, capacity // 64)
    lengths, size = [capacity] * (tokens // capacity), capacity // 2
    tokens %= capacity
    while tokens >= 2 * shortest:
        if tokens >= size and (tokens == size or tokens - size >= shortest):
            lengths.append(size)
            tokens -= size
        else:
            size //= 2
            if size < shortest:
                break
    return lengths + [tokens] * (tokens > 0)


class _Packer:
    """Pieces are (doc_id, start, doc_tokens, ids)."""

    def __init__(self, capacity: int, first_sequence: int):
        self.capacity, self.sequence, self.open = capacity, first_sequence, {}

    def _close(self, pieces: list[tuple]) -> Iterator[tuple]:
        offset = 0
        for doc_id, start, doc_tokens, ids in pieces:
            yield doc_id, start, len(ids), doc_tokens, self.sequence, offset, ids.tobytes()
            offset += len(ids)
        self.sequence += 1

    def add(self, doc_id: int, ids: np.ndarray) -> Iterator[tuple]:
        start = 0
        for length in cut_lengths(len(ids), self.capacity):
            per_sequence = self.capacity // length
            pieces = self.open.setdefault(per_sequence, [])
            pieces.append((doc_id, start, len(ids), ids[start : start + length]))
            start += length
            if len(pieces) == per_sequence:
                yield from self._close(self.open.pop(per_sequence))

    def finish(self) -> Iterator[tuple]:
        rest = [p for k in sorted(self.open) for p in self.open[k]]
        left, pieces = sum(len(p[3]) for p in rest), []
        room = size = self._next_size(left)
        while rest:
            doc_id, start, doc_tokens, ids = rest.pop(0)
            pieces.append((doc_id, start, doc_tokens, ids[:room]))
            if len(ids) > room:
                rest.insert(0, (doc_id, start + room, doc_tokens, ids[room:]))
            room -= len(pieces[-1][3])
            if room == 0:
                yield from self._close(pieces)
                left, pieces = left - size, []
                room = size = self._next_size(left)

    def _next_size(self, left: int) -> int:
        return self.capacity if left >= self.capacity else 1 << max(0, left.bit_length() - 1)


PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, tokens binary"


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 2, capacity: int = CAPACITY) -> DataFrame:
    """Pieces of the documents (doc_id, text) with their places in sequences of ``capacity`` tokens.

    ``tokens`` holds a piece's ids as little-endian unsigned 32-bit numbers; ``start`` counts
    the document's ids before it and ``offset`` those before it in its sequence.  Each document
    ends with ``end_id``, so an empty or null text is one piece of one token.  A sequence is
    shorter than ``capacity`` by at most 1/32, or its length is a power of two.  ``capacity``
    is a power of two.  Rows are packed where they are read: no shuffle.
    """

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = word_tokenizer(tokenizer).encode
        packer = _Packer(capacity, TaskContext.get().partitionId() << 40)
        end = np.array([end_id], dtype="<u4")
        names, rows, held = [c.split()[0] for c in PIECES.split(", ")], [], 0

        def frame() -> pd.DataFrame:
            out = pd.DataFrame(rows, columns=names)
            out["doc_id"] = out["doc_id"].astype("Int64")
            return out

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].astype("Int64"), batch["text"], strict=True):
                ids = np.concatenate((encode(text or ""), end))
                doc = None if doc_id is pd.NA else int(doc_id)
                rows.extend(packer.add(doc, ids))
                held += len(ids)
                if held > 1 << 21:
                    yield frame()
                    rows, held = [], 0
        rows.extend(packer.finish())
        yield frame()

    return docs.select("doc_id", "text").mapInPandas(pack, PIECES)


def pack_documents_job(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Every piece of the whole ``documents`` table, its ids given by their CRC-32.

    ``tokenizer`` defaults to the word tokenizer in the folder that TOKENIZER_DIR names.
    """
    pieces = pack_documents(read_table(spark, folder, "documents"), tokenizer or default_tokenizer())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
