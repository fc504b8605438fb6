"""The jobs of this package over a folder of tables; each takes (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxledger.llm.decontaminate import find_leaks
from rxledger.llm.exact_dedup import exact_copies
from rxledger.llm.html import extract_main_text
from rxledger.llm.language import fit_languages, identify_languages
from rxledger.llm.learning import labelled_sample
from rxledger.llm.licenses import license_templates, scan_licenses
from rxledger.llm.line_dedup import drop_common_lines
from rxledger.llm.mixing import mix
from rxledger.llm.quality import fit_quality, score_quality
from rxledger.llm.similarity_join import similar_groups
from rxledger.llm.toxicity import fit_toxic_words, score_toxicity

#: At most so many labelled documents are used to fit the toxicity and the quality classifier.
LABELLED_ROWS = 8000
QUALITY_ROWS = 3000


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def exact_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the copy of it that stays."""
    return exact_copies(documents(spark, tables_dir)).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def common_lines_dropped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its count of lines dropped as common, and the digest of the rest."""
    kept = drop_common_lines(documents(spark, tables_dir))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the words that the mix takes of it."""
    taken = (F.col("copies") * F.col("size")).cast("long").alias("taken")
    return mix(documents(spark, tables_dir)).select("doc_id", "size", "source_size", "target", taken)


def held_out(parts: int, part: int) -> Column:
    """Whether a document is kept out of learning, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its quality."""
    docs, labels = documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/labels.parquet")
    weights = fit_quality(labelled_sample(docs, labels, "quality", QUALITY_ROWS, ~held_out(4, 2)))
    return score_quality(docs, weights).select(
        "doc_id", held_out(4, 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its toxicity and its toxic passages."""
    docs, labels = documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/labels.parquet")
    model = fit_toxic_words(labelled_sample(docs, labels, "toxic", LABELLED_ROWS, ~held_out(5, 0)))
    return score_toxicity(docs, model).select(
        "doc_id", held_out(5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its main language and the mixture it was found in."""
    docs = documents(spark, tables_dir)
    found = identify_languages(docs, fit_languages(docs, usable=~held_out(3, 1)))
    return found.select("doc_id", held_out(3, 1).alias("held_out"), "lang_pred", "score", "languages")


def similar_document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its group of near copies (three-word shingles, similarity 0.9)."""
    return similar_groups(documents(spark, tables_dir), words=3, similarity=0.9)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return find_leaks(documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    texts = extract_main_text(spark.read.parquet(f"{tables_dir}/pages.parquet"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the licences that it names or whose notices it carries."""
    found = scan_licenses(documents(spark, tables_dir), license_templates(spark))
    return found.select("doc_id", "n_words", F.col("n_exact").alias("n_base"), "first_word", "last_word",
                        F.array_join("exact_labels", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score")
