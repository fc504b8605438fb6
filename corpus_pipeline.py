"""Preparing a training corpus from raw documents, stage by stage.

Each stage takes (spark, docs, tables_dir) and returns the documents it keeps.
Its result is written before the next stage reads it, so a failed run goes on
from the last written stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rxledger.llm.decontaminate import drop_leaks
from rxledger.llm.exact_dedup import drop_exact_copies
from rxledger.llm.jobs import LABELLED_ROWS, documents
from rxledger.llm.learning import labelled_sample
from rxledger.llm.mixing import mixed_documents
from rxledger.llm.similarity_join import drop_similar
from rxledger.llm.toxicity import drop_toxic, fit_toxic_words
from rxledger.session import written


def remove_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents with a toxic passage, as learned from the labelled ones."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return drop_toxic(docs, fit_toxic_words(labelled_sample(docs, labels, "toxic", LABELLED_ROWS)))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group with the same text but for white space."""
    return drop_exact_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies (five-word shingles, similarity 0.8)."""
    return drop_similar(docs)


def remove_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return drop_leaks(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents until every source has its share."""
    return mixed_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact dedup", remove_exact_copies),
    ("near dedup", remove_near_copies),
    ("decontamination", remove_benchmark),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of a folder; returns the mixed corpus."""
    docs = documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
