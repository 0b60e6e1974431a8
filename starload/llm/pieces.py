"""SentencePiece encoding that knows where each piece came from, and decoding.

A text is normalised as the model asks: at each place the longest prefix in the model's
compiled character map is replaced, and every normalised byte remembers the source byte it
came from.  The pieces' lengths add up to the normalised text, which gives each piece a span
of the original bytes.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.sources.files import read_table

_SPACE = "▁".encode()


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Field numbers and values of a protocol buffer message."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        key = number()
        if key & 7 == 0:
            yield key >> 3, number()
        else:
            size = {1: 8, 5: 4}.get(key & 7) or number()
            yield key >> 3, data[at : at + size]
            at += size


class Normalizer:
    """The normalisation of a serialized SentencePiece model, with source positions."""

    def __init__(self, model: bytes):
        spec = dict(_fields(dict(_fields(model)).get(3, b"")))
        self.prefix, self.trim, self.escape = (bool(spec.get(n, 1)) for n in (3, 4, 5))
        table = spec.get(2, b"")
        size = int.from_bytes(table[:4], "little")
        self._units = np.frombuffer(table[4 : 4 + size], dtype="<u4").tolist() if table else []
        self._strings = table[4 + size :]

    def _longest(self, data: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest mapped prefix of ``data`` from ``at``, by the map's double-array trie."""
        offset = lambda unit: (unit >> 10) << ((unit & 512) >> 6)
        found, node = None, offset(self._units[0])
        for i in range(at, len(data)):
            node ^= data[i]
            unit = self._units[node]
            if unit & 0x800000FF != data[i]:
                break
            node ^= offset(unit)
            if unit & 256:
                start = self._units[node] & 0x7FFFFFFF
                found = i + 1 - at, self._strings[start : self._strings.index(b"\0", start)]
        return found

    def _plain(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Normalised bytes, spaces still plain, and the source position of each and of the end."""
        if not self._units:
            return np.frombuffer(data, dtype=np.uint8), np.arange(len(data) + 1)
        out, source, at = bytearray(), [], 0
        while at < len(data):
            mapped = self._longest(data, at)
            if mapped is None:
                first = data[at]
                length = 1 if first < 192 else 2 if first < 224 else 3 if first < 240 else 4
                mapped = length, data[at : at + length]
            out += mapped[1]
            source += [at] * len(mapped[1])
            at += mapped[0]
        return np.frombuffer(bytes(out), dtype=np.uint8), np.array([*source, len(data)])

    def align(self, text: str) -> np.ndarray:
        """For each byte of the normalised text, and its end, the byte of ``text`` it came from."""
        plain, source = self._plain(text.encode("utf-8", "replace"))
        keep, end = np.ones(len(plain), dtype=bool), source[-1:]
        if self.trim and len(plain):  # runs of spaces become one, none at either end
            blank = plain == 32
            keep[1:] = ~(blank[1:] & blank[:-1])
            inner = np.flatnonzero(~blank)
            keep[: inner[0] if len(inner) else len(plain)] = False
            last = inner[-1] + 1 if len(inner) else 0
            keep[last:], end = False, source[last : last + 1]
        plain, places = plain[keep], source[:-1][keep]
        if not len(plain):
            return end
        widths = np.where(plain == 32, len(_SPACE) if self.escape else 1, 1)
        width = (len(_SPACE) if self.escape else 1) * self.prefix
        return np.concatenate((np.repeat(places[:1], width), np.repeat(places, widths), end))


class PieceEncoder:
    """Ids and original byte spans of whole texts."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.library = SentencePieceProcessor(model_file=path)
        self.normalizer = Normalizer(self.library.serialized_model_proto())
        every = range(self.library.get_piece_size())
        self._bytes = np.array([
            0 if self.library.is_control(i) else 1 if self.library.is_byte(i) else len(self.library.id_to_piece(i).encode()) for i in every
        ])

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids with the end id, and where each begins in the UTF-8 bytes of ``text``; the last place is the end."""
        ids = np.array(self.library.encode(text, add_eos=True), dtype=np.int32)
        edges, source = np.concatenate(([0], np.cumsum(self._bytes[ids]))), self.normalizer.align(text)
        if edges[-1] != len(source) - 1:
            raise ValueError("the pieces do not cover the normalised text; the model needs byte pieces for unknown characters")
        return ids, source[edges].astype(np.int32)


_encoders: dict[str, PieceEncoder] = {}


def piece_encoder(path: str) -> PieceEncoder:
    """One encoder per worker process."""
    if path not in _encoders:
        _encoders[path] = PieceEncoder(path)
    return _encoders[path]


def encode_pieces(docs: DataFrame, model: str) -> DataFrame:
    """doc_id, ids, edges, starts and ends of every document; a null text is an empty one, which is just the end id.

    ``starts`` and ``ends`` are byte positions in the original text, and ``edges`` has both in one:
    each piece ends where the next begins.  The end id spans no bytes.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = piece_encoder(model)
        for batch in batches:
            for first in range(0, len(batch), 500):
                part = batch.iloc[first : first + 500]
                ids, edges = zip(*(encoder.encode(t or "") for t in part["text"]), strict=True)
                yield pd.DataFrame({"doc_id": part["doc_id"].astype("Int64").array, "ids": ids, "edges": edges})

    found = docs.select("doc_id", "text").mapInPandas(run, "doc_id long, ids array<int>, edges array<int>")
    return found.select("*", F.slice("edges", 1, F.size("ids")).alias("starts"), F.slice("edges", 2, F.size("ids")).alias("ends"))


def decode_pieces(model: str, ids: str = "ids") -> Column:
    """The text of an array of ids."""

    @F.pandas_udf("string")
    def decode(rows: pd.Series) -> pd.Series:
        library = piece_encoder(model).library
        return pd.Series([library.decode(r.tolist()) for r in rows], index=rows.index, dtype=object)

    return decode(ids)


def pieces_job(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """Encode and decode every document of the ``documents`` table; ids, texts and spans are given by their digests.

    ``model`` defaults to the SentencePiece model in the folder that TOKENIZER_DIR names.
    """
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = encode_pieces(read_table(spark, folder, "documents"), model)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(decode_pieces(model), 256).alias("decoded_sha256"),
        F.xxhash64("edges").alias("spans_hash"),
    )
