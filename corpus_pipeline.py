"""Turn raw documents into token records for training.

``STAGES`` run in order; each takes the documents that the one before it kept.
All but the last return documents with the columns they came with. ``run``
stores the result of each stage, so that a later one never repeats its work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginlane.llm.decontaminate import remove_benchmark_text
from marginlane.llm.line_quality import keep_good_text
from marginlane.llm.near_duplicates import keep_one_of_each
from marginlane.llm.queries import document_records
from marginlane.llm.source_mix import take_mix
from marginlane.session import write_and_reread
from marginlane.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject poor documents and take template lines out of the others."""
    kept = keep_good_text(docs)
    return kept.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in docs.columns else kept


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_one_of_each(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark text."""
    return remove_benchmark_text(docs, read_table(spark, sf_dir, "benchmark"))


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents, some of them more than once, so that sources meet their target weights."""
    return take_mix(docs)


def token_output(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token records and return their index."""
    return document_records(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("source mixing", source_mixing),
    ("token output", token_output),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_and_reread(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
