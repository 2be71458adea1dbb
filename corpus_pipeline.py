"""Preparing a text corpus for language-model training, from documents to packed sequences.

Each stage works on all that the one before kept.  Between stages the documents
are a table in the shared folder, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelwatch.llm import language, packing, quality, secrets, simhash
from panelwatch.llm.tables import read_table
from panelwatch.session import run_dir


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the corpus's languages; texts without letters go."""
    return language.keep_known_languages(docs, language.train(docs))


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are more likely well made than not."""
    return quality.keep_good(docs, quality.train(quality.rated_documents(docs, read_table(spark, sf_dir, "labels"))))


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near duplicates."""
    return simhash.keep_one_of_each(docs)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials in their texts replaced by a mark."""
    return secrets.hide_secrets(docs, run_dir(spark, "ledger"))


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every piece of every document with its token ids and its place in a
    training sequence; ``packing.sequences`` joins them."""
    return packing.pack_documents(docs, keep_ids=True)


STAGES = [
    ("language", known_languages),
    ("quality", good_quality),
    ("near_duplicates", one_of_each),
    ("secrets", without_secrets),
    ("packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in turn over the documents in ``sf_dir``."""
    docs, base = read_table(spark, sf_dir, "documents"), run_dir(spark, "corpus")
    for name, stage in STAGES:
        path = f"{base}/{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
