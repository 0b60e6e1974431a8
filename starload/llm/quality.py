"""Text quality scores from a factorisation machine.

A text's features are its hashed words, statistics of its structure and its metadata, the
latter two as ranges.  The machine adds a weight per feature and the products of the
features' low-rank vectors.  All pairs are summed in linear time, because the sum of the
products of pairs is half the difference of the squared sum and the sum of squares.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm.sampling import held_out, learnable, sampled
from starload.llm.text import word_hashes
from starload.sources.files import read_table

WORD_FEATURES = 1 << 14
LEVELS = 16
RANK = 8
_KINDS = np.zeros(256, dtype=np.uint8)  # 0 other marks, then blank, lower case, upper case, digit, byte of a longer letter, line end
_KINDS[[32, *range(9, 14)]] = 1
_KINDS[97:123] = 2
_KINDS[65:91] = 3
_KINDS[48:58] = 4
_KINDS[128:] = 5
_KINDS[10] = 6


def text_features(text: str | None, n_chars: int | None) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers and values of a whole text; a null text is an empty one.

    Word values have length one together, so long texts do not outweigh the structure.
    """
    data = (text or "").encode("utf-8", "replace")
    words = word_hashes(data)
    kinds = np.bincount(_KINDS[np.frombuffer(data, dtype=np.uint8)], minlength=7) / max(1, len(data))
    distinct = np.unique(words)
    repeats = float((words[1:] == words[:-1]).mean()) if len(words) > 1 else 0.0
    logs = np.log2(1 + np.array([len(data), len(words), len(data) / max(1, len(words)), n_chars or 0])) / 20
    shares = np.concatenate((kinds, [repeats, len(distinct) / max(1, len(words))]))
    level = np.minimum((np.concatenate((np.sqrt(shares), logs)) * LEVELS).astype(np.int64), LEVELS - 1)
    structure = WORD_FEATURES + np.arange(len(level)) * LEVELS + level
    numbers, counts = np.unique((words % np.uint64(WORD_FEATURES)).astype(np.int64), return_counts=True)
    values = np.sqrt(counts)
    values /= max(1e-9, np.sqrt(np.square(values).sum()))
    return np.concatenate((structure, numbers)), np.concatenate((np.full(len(structure), 0.5), values)).astype(np.float32)


FEATURES = WORD_FEATURES + 13 * LEVELS


@dataclass
class FactorisationMachine:
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def margin(self, numbers: np.ndarray, values: np.ndarray) -> float:
        scaled = self.vectors[numbers] * values[:, None]
        total = scaled.sum(axis=0)
        return float(self.bias + self.weights[numbers] @ values + 0.5 * (total @ total - np.square(scaled).sum()))

    def score(self, text: str | None, n_chars: int | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.margin(*text_features(text, n_chars)), -30, 30))))


def fit_machine(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, epochs: int = 12, seed: int = 7) -> FactorisationMachine:
    """AdaGrad on the log loss, one row at a time in shuffled order."""
    rng = np.random.default_rng(seed)
    share = (labels.sum() + 1) / (len(labels) + 2)
    fm = FactorisationMachine(float(np.log(share / (1 - share))), np.zeros(FEATURES, np.float32), rng.normal(0, 0.05, (FEATURES, RANK)).astype(np.float32))
    squares, vector_squares = np.full(FEATURES, 1e-2, np.float32), np.full((FEATURES, RANK), 1e-2, np.float32)
    for _ in range(epochs):
        for i in rng.permutation(len(rows)):
            numbers, values = rows[i]
            error = 1 / (1 + np.exp(-np.clip(fm.margin(numbers, values), -30, 30))) - labels[i]
            own = fm.vectors[numbers]
            total = values @ own
            grad = error * values + 1e-5 * fm.weights[numbers]
            grads = error * values[:, None] * (total - own * values[:, None]) + 1e-5 * own
            squares[numbers] += grad * grad
            vector_squares[numbers] += grads * grads
            fm.bias -= 0.01 * error
            fm.weights[numbers] -= 0.1 * grad / np.sqrt(squares[numbers])
            fm.vectors[numbers] -= 0.05 * grads / np.sqrt(vector_squares[numbers])
    return fm


def _metadata(docs: DataFrame) -> DataFrame:
    length = F.length(F.coalesce("text", F.lit(""))).cast("long")
    return docs.select("doc_id", "text", (F.coalesce(F.col("n_chars").cast("long"), length) if "n_chars" in docs.columns else length).alias("n_chars"))


def train_quality_model(docs: DataFrame, labels: DataFrame, rows: int = 4000) -> FactorisationMachine | None:
    """Learn ``labels.quality`` from about ``rows`` labelled documents, never from held-out ones; None without labels.

    The ids are chosen first, so the labels that are broadcast and the features that reach
    the driver are bounded by ``rows``.  Rows that label an id twice count once, with the lower label.
    """
    known = labels.where(learnable() & F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    share = min(1.0, rows / max(1, known.count()))
    chosen = known.where(sampled(F.lit(share))).limit(2 * rows)

    def featurize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            made = [text_features(t, n) for t, n in zip(batch["text"], batch["n_chars"], strict=True)]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "quality": batch["quality"],
                "numbers": [n.astype("<i4").tobytes() for n, _ in made], "amounts": [v.astype("<f4").tobytes() for _, v in made],
            })

    taken = (
        _metadata(docs).join(F.broadcast(chosen), "doc_id")
        .mapInPandas(featurize, "doc_id long, quality int, numbers binary, amounts binary")
        .toPandas().sort_values(["doc_id", "numbers"])
    )
    if taken.empty:
        return None
    made = [(np.frombuffer(n, "<i4"), np.frombuffer(v, "<f4")) for n, v in zip(taken["numbers"], taken["amounts"], strict=True)]
    return fit_machine(made, taken["quality"].to_numpy(dtype=np.float64))


def score_quality(docs: DataFrame, machine: FactorisationMachine | None) -> DataFrame:
    """doc_id and score (0 to 1) per document; 0.5 for all without a trained machine."""

    @F.pandas_udf("double")
    def score(texts: pd.Series, lengths: pd.Series) -> pd.Series:
        if machine is None:
            return pd.Series(0.5, index=texts.index)
        return pd.Series([machine.score(t, n) for t, n in zip(texts, lengths, strict=True)], index=texts.index)

    return _metadata(docs).select("doc_id", score("text", "n_chars").alias("score"))


def quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document of the ``documents`` table, learned from ``labels``."""
    docs = read_table(spark, folder, "documents")
    scored = score_quality(docs, train_quality_model(docs, read_table(spark, folder, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
