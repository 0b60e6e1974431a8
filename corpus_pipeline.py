"""From raw documents to training sequences, one stage after another.

Each stage takes (spark, docs, folder) and returns the documents it keeps, with the columns
of ``documents``; the last returns the pieces of packed sequences.  Every stage's result is
stored before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starload.llm.exact_dedup import drop_exact_duplicates
from starload.llm.langid import keep_identified
from starload.llm.near_dedup import drop_near_duplicates
from starload.llm.packing import default_tokenizer, pack_documents
from starload.llm.privacy import remove_personal_data
from starload.sources.files import materialize, read_table


def language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language, null ones filled in; those without a letter go."""
    return keep_identified(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text, A-Z case aside."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    return drop_near_duplicates(docs)


def personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, personal data replaced by its kind."""
    return remove_personal_data(docs)


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of training sequences, with their token ids."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("language", language),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("personal_data", personal_data),
    ("packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the whole ``documents`` table."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name)
    return docs
