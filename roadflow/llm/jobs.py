"""The corpus jobs over the tables under a folder, with the settings used in production."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.llm import (
    benchmark_overlap,
    credentials,
    html_text,
    near_duplicates,
    packing,
    personal_data,
    quality_rules,
    repeated_lines,
    repeated_passages,
    similar_vectors,
    source_divergence,
)


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{table}.parquet")


def default_tokenizer() -> str:
    """The lower-casing word vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def run_best_fit_packing(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens."""
    return packing.pack_documents(read(spark, root, "documents"), default_tokenizer())


def run_shared_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines dropped from each document because an earlier document has them, and a digest of the rest."""
    kept = repeated_lines.drop_repeated_lines(read(spark, root, "documents"))
    digest = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256")
    return kept.select("doc_id", F.col("line_counts.total").alias("n_lines"), F.col("line_counts.dropped").alias("n_dropped"), digest)


def run_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """The quality counts of every document and whether it is kept."""
    return quality_rules.judge_documents(read(spark, root, "documents"), carry=["doc_id"]).select("doc_id", "quality.*")


def span_summary(found: DataFrame, kinds: list[str]) -> DataFrame:
    """Spans counted by kind, the digest of the spans of those kinds, and all spans as text."""

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    certain = F.filter("spans", lambda s: s["kind"].isin(kinds))
    digest = F.sha2(credentials.spans_text(certain).cast("binary"), 256)
    return found.select("doc_id", *map(count, kinds), digest.alias("base_sha256"), credentials.spans_text(F.col("spans")).alias("spans"))


def run_credential_search(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in every document."""
    return span_summary(credentials.find_credentials(read(spark, root, "documents")), list(credentials.CERTAIN))


def run_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates.near_duplicate_groups(read(spark, root, "documents"))


def run_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Words removed from each document as repeats of earlier passages, and a digest of the rest."""
    kept = repeated_passages.drop_repeated_passages(read(spark, root, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def run_benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """The benchmark items that documents contain."""
    return benchmark_overlap.find_benchmark_items(read(spark, root, "documents"), read(spark, root, "benchmark"))


def run_main_text(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    text = html_text.extract_main_text(read(spark, root, "pages")).select("page_id", "url", "text")
    return text.withColumn("n_chars", F.length("text").cast("long"))


def run_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document."""
    return span_summary(personal_data.find_personal_data(read(spark, root, "documents")), list(personal_data.RULES))


def run_source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """How the vocabulary of every source differs from the other sources and from its language."""
    return source_divergence.audit_sources(read(spark, root, "documents"))


def run_similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The links and the group of every embedding."""
    return similar_vectors.similar_vectors(read(spark, root, "embeddings"))
