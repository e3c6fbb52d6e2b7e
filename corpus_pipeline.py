"""A corpus from raw documents to packed training sequences.

The stages run in order, each over all documents that the one before has kept.
Every stage's rows are written to shared storage and read again, so a failed
stage repeats alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scorewright.llm.language import drop_unknown_languages
from scorewright.llm.mixture import mix_documents
from scorewright.llm.near_duplicates import drop_near_duplicates
from scorewright.llm.packing import pack_corpus
from scorewright.llm.pseudonyms import pseudonymise, session_key
from scorewright.llm.storage import saved, table


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without text in a known language."""
    return drop_unknown_languages(docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by pseudonyms."""
    return pseudonymise(docs, session_key(spark))


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or thin out documents so that sources meet their target weights."""
    return mix_documents(docs)


def sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents' token ids into sequences."""
    return pack_corpus(docs)


STAGES = [
    ("language", known_languages),
    ("near duplicates", one_of_each_group),
    ("personal data", without_personal_data),
    ("mixture", mixed_sources),
    ("packing", sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
