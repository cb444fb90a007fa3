"""From raw documents to packed training sequences: quality, repeated lines, copies, benchmarks, packing.

Each stage takes all that the one before it kept and returns documents with the same columns; the
last returns the packing.  Between stages the documents are written and read back, so a stage
that fails can be repeated alone.  Texts of any length are worked on whole, and an empty table passes through
all stages.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.llm import benchmark_overlap, near_duplicates, packing, quality_rules, repeated_lines
from roadflow.llm.jobs import default_tokenizer, read
from roadflow.llm.storage import saved


# The columns that stages read or change; all others pass through untouched, whatever their names.
USED = ["doc_id", "text", "lang", "n_chars"]

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keeps_columns(stage: Stage) -> Stage:
    """``stage`` with the columns of its input as its output.

    Inside, columns that no stage uses have plain numbered names, which can't clash with those of the operators.
    """

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        names = [c if c in USED else f"extra_column_{i}" for i, c in enumerate(docs.columns)]
        return stage(spark, docs.toDF(*names), sf_dir).select(*names).toDF(*docs.columns)

    return run_stage


@keeps_columns
def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality rules reject, among them empty ones and those with a null text."""
    return quality_rules.accepted_documents(docs)


@keeps_columns
def without_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops lines that an earlier document has, and documents of which nothing is left.

    Rows without an id keep their lines, and ``n_chars`` follows the text.
    """
    kept = repeated_lines.drop_repeated_lines(docs).where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return kept.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else kept


@keeps_columns
def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near-duplicates, and repeated rows once.

    Rows without an id are in no group.
    """
    groups = near_duplicates.near_duplicate_groups(docs)
    copies = groups.where("component_id <> doc_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"])


@keeps_columns
def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that contain a benchmark item; rows without an id, and all rows if there are no items, stay."""
    found = benchmark_overlap.find_benchmark_items(docs, read(spark, sf_dir, "benchmark"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti")


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the documents into sequences of 2,048 tokens."""
    return packing.pack_documents(docs, default_tokenizer())


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", without_shared_lines),
    ("near-duplicate join", one_of_each_group),
    ("benchmark decontamination", without_benchmarks),
    ("best-fit packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` under ``sf_dir``."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
