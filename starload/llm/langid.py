"""Language identification with a small convolutional network over bytes.

Filters of two, three and four bytes slide over windows of 256 bytes; each filter's largest
response in the window feeds a softmax over the languages.  The network is trained with
numpy on a bounded sample of labelled texts and applied to every window of a text; a text's
scores are the softmax of its windows' mean logits.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm.sampling import held_out, learnable, sampled
from starload.sources.files import read_table

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
UNDETERMINED = "und"
MOST_ROWS = 30_000
_LETTER = re.compile(r"[^\W\d_]")
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32  # A-Z
_FOLD[9:14] = 32


def has_letter(text: str | None) -> bool:
    """Signs such as fractions and circled digits are word characters, but no letters."""
    return any(m[0].isalpha() for m in _LETTER.finditer(text or ""))


def windows_of(text: str) -> np.ndarray:
    """The whole text as rows of WINDOW bytes, the last one padded with zeros."""
    data = np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8)
    out = np.zeros((max(1, -(-len(data) // WINDOW)), WINDOW), dtype=np.uint8)
    out.reshape(-1)[: len(data)] = _FOLD[data]
    return out


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


@dataclass
class ByteNetwork:
    """``filters[i]``: (width, 256, FILTERS), the response of each filter to each byte at each place."""

    languages: list[str]
    filters: list[np.ndarray]
    output: np.ndarray
    bias: np.ndarray

    def _responses(self, x: np.ndarray, table: np.ndarray) -> np.ndarray:
        width, span = len(table), x.shape[1] - len(table) + 1
        total = table[0][x[:, :span]]
        for k in range(1, width):
            total += table[k][x[:, k : k + span]]
        return total

    def logits(self, x: np.ndarray) -> np.ndarray:
        pooled = np.concatenate([self._responses(x, t).max(axis=1) for t in self.filters], axis=1)
        return np.maximum(pooled, 0) @ self.output + self.bias

    def gradients(self, x: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean cross-entropy by filters, output and bias; only a filter's best place counts."""
        rows, columns = np.arange(len(x))[:, None], np.arange(FILTERS)[None, :]
        best = [self._responses(x, t) for t in self.filters]
        places = [r.argmax(axis=1) for r in best]
        pooled = np.concatenate([r[rows, p, columns] for r, p in zip(best, places, strict=True)], axis=1)
        active = np.maximum(pooled, 0)
        error = _softmax(active @ self.output + self.bias)
        error[np.arange(len(y)), y] -= 1
        error /= len(y)
        back = (error @ self.output.T) * (pooled > 0)
        out = []
        for i, (table, place) in enumerate(zip(self.filters, places, strict=True)):
            grad = np.zeros_like(table)
            for k in range(len(table)):
                np.add.at(grad[k], (x[rows, place + k], columns), back[:, i * FILTERS : (i + 1) * FILTERS])
            out.append(grad)
        return [*out, active.T @ error, error.sum(axis=0)]

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Language and probability per text; ``und`` with 0 where there is no letter."""
        names, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
        known = [i for i, t in enumerate(texts) if has_letter(t)]
        at = 0
        while at < len(known):  # texts are gathered up to a few thousand windows at a time
            group, size = [], 0
            while at < len(known) and size < 4096:
                group.append(windows_of(texts[known[at]]))
                size += len(group[-1])
                at += 1
            x = np.concatenate(group)
            each = np.concatenate([self.logits(x[i : i + 64]) for i in range(0, len(x), 64)])
            starts = np.cumsum([0, *map(len, group[:-1])])
            means = np.add.reduceat(each, starts, axis=0) / np.array([len(g) for g in group])[:, None]
            p = _softmax(means)
            for i, row in zip(known[at - len(group) : at], p, strict=True):
                names[i], scores[i] = self.languages[int(row.argmax())], float(row.max())
        return names, scores


def fit_network(windows: np.ndarray, languages: np.ndarray, epochs: int = 10, seed: int = 7) -> ByteNetwork:
    """Adam on shuffled batches of 64 windows."""
    rng, names = np.random.default_rng(seed), sorted(set(languages))
    y = np.searchsorted(names, languages)
    scale = lambda *shape: rng.normal(0, 0.1, shape).astype(np.float32)
    net = ByteNetwork(names, [scale(w, 256, FILTERS) for w in WIDTHS], scale(len(WIDTHS) * FILTERS, len(names)), np.zeros(len(names), np.float32))
    weights = [*net.filters, net.output, net.bias]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(y))
        for i in range(0, len(order), 64):
            part, step = order[i : i + 64], step + 1
            for w, g, m, v in zip(weights, net.gradients(windows[part], y[part]), first, second, strict=True):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return net


def train_language_model(docs: DataFrame, rows_per_language: int = 250) -> ByteNetwork | None:
    """Learn from text and non-null lang of about ``rows_per_language`` rows of every language,
    fewer where that makes more than MOST_ROWS, never from held-out rows; None without labels.

    The whole texts of these rows are learned from and reach the driver.
    """
    labelled = docs.where(learnable() & F.col("lang").isNotNull()).select("doc_id", "text", "lang")
    counts = labelled.groupBy("lang").count().collect()
    if not counts:
        return None
    most = min(rows_per_language, MOST_ROWS / len(counts))
    shares = docs.sparkSession.createDataFrame([(r["lang"], min(1.0, most / r["count"])) for r in counts], "lang string, share double")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, lang in zip(batch["text"], batch["lang"], strict=True):
                if has_letter(text):
                    rows += [(lang, window.tobytes()) for window in windows_of(text)]
            yield pd.DataFrame(rows, columns=["lang", "bytes"])

    chosen = labelled.join(F.broadcast(shares), "lang").where(sampled(F.col("share"))).select("text", "lang")
    taken = chosen.mapInPandas(cut, "lang string, bytes binary").toPandas().sort_values(["lang", "bytes"])
    if taken.empty:
        return None
    windows = np.frombuffer(b"".join(taken["bytes"]), dtype=np.uint8).reshape(-1, WINDOW)
    return fit_network(windows, taken["lang"].to_numpy())


def identify_languages(docs: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """``docs`` with lang_pred and score (0 to 1); without a trained network everything is ``und``."""

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        names, scores = network.predict(list(texts)) if network else ([UNDETERMINED] * len(texts), 0.0)
        return pd.DataFrame({"lang_pred": names, "score": scores}, index=texts.index)

    once = predict.asNondeterministic()  # else a filter on the result computes it a second time
    return docs.withColumn("__language", once("text")).select(
        *[docs[c] for c in docs.columns if c not in ("lang_pred", "score")], "__language.lang_pred", "__language.score"
    )


def _has_letter() -> Callable[[str], Column]:
    @F.pandas_udf("boolean")
    def found(texts: pd.Series) -> pd.Series:
        return pd.Series([has_letter(t) for t in texts], index=texts.index, dtype=bool)

    return found


def keep_identified(docs: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """The documents whose language could be determined; texts without a letter go.

    A null ``lang`` is filled with the language found; all else stays unchanged, and a table without
    that column stays without it.
    Where no row has a language to learn from, every text with a letter stays.
    """
    names = docs.columns
    if "lang" not in names:
        docs = docs.withColumn("lang", F.lit(None).cast("string"))
    network = train_language_model(labelled or docs)
    if network is None:
        return docs.where(_has_letter()("text")).select(*names)
    found = identify_languages(docs.select(F.struct("*").alias("row"), "text"), network)
    filled = {"lang": F.coalesce("row.lang", "lang_pred")}
    return found.where(F.col("lang_pred") != UNDETERMINED).select(*[filled.get(c, F.col("row")[c]).alias(c) for c in names])


def language_job(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document of the ``documents`` table."""
    docs = read_table(spark, folder, "documents")
    found = identify_languages(docs.select("doc_id", "text"), train_language_model(docs))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
