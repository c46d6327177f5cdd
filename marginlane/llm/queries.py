"""Corpus jobs over a data folder: each applies one operator to a whole table and returns its report."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginlane.llm.decontaminate import find_benchmark_text, judge
from marginlane.llm.licences import find_licences
from marginlane.llm.line_quality import MEASURES, judge_quality
from marginlane.llm.near_duplicates import near_duplicates
from marginlane.llm.page_text import extract_page_text
from marginlane.llm.pseudonyms import replace_private_values
from marginlane.llm.repeated_bytes import remove_repeated_bytes
from marginlane.llm.repeated_passages import remove_repeated_passages
from marginlane.llm.source_mix import mix_sources
from marginlane.llm.term_divergence import source_divergence
from marginlane.llm.token_records import read_token_index, write_token_records
from marginlane.llm.uniform_shards import shard_uniformly
from marginlane.session import new_shared_folder
from marginlane.sources.tables import read_table

TOKENIZER = "byte_bpe_50k.json"
END_OF_TEXT = 2


def tokenizer_path(name: str = TOKENIZER) -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of every document and whether the quality rules keep it."""
    judged = judge_quality(read_table(spark, data_dir, "documents"))
    return judged.select("doc_id", *MEASURES, "kept", "n_template_words")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix by source weight takes."""
    mix = mix_sources(read_table(spark, data_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every document, and which documents are contaminated."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = judge(find_benchmark_text(docs, read_table(spark, data_dir, "benchmark")))
    items = F.sha2(F.array_join(F.array_sort("hit_items"), ","), 256)
    return found.select("doc_id", "n_words", "n_hit", "n_items", items.alias("items_sha256"), "contaminated")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document and its number of links."""
    return near_duplicates(read_table(spark, data_dir, "documents")).select("doc_id", "class_id", "n_links")


def repeated_byte_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without byte strings that stand more than once."""
    cut = remove_repeated_bytes(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence that every document is, and those that its lines name."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return find_licences(docs).select("doc_id", "whole_licence", "licences")


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages that an earlier one has."""
    cut = remove_repeated_passages(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def token_record_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token records and return their index, read back from the files."""
    return document_records(read_table(spark, data_dir, "documents"))


def pseudonymous_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with pseudonyms for personal numbers, dates and mail names.

    The key comes from ``PSEUDONYM_KEY``. Without one, a random key links equal
    values within this run, and nobody can reverse its pseudonyms later.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return replace_private_values(docs, os.environ.get("PSEUDONYM_KEY") or secrets.token_hex(32))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_page_text(read_table(spark, data_dir, "pages")).select("page_id", "url", "text", "n_chars")


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of every document in a uniform shuffle into 16 shards with equal numbers of rows."""
    docs = shard_uniformly(read_table(spark, data_dir, "documents").select("doc_id", "text"), shards=16)
    text = F.coalesce("text", F.lit("")).cast("binary")
    size = (F.octet_length(text) + 1).cast("bigint")
    return docs.select("doc_id", size.alias("size"), F.crc32(text).alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def source_term_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the terms of every source lie from those of the others in its language, and which terms it overuses."""
    return source_divergence(read_table(spark, data_dir, "documents"))


def document_records(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Write documents as token records to ``folder`` (a new shared one by default) and return their index."""
    folder = folder or new_shared_folder(docs.sparkSession, "token-records")
    write_token_records(docs, folder, tokenizer_path(), END_OF_TEXT)
    index = read_token_index(docs.sparkSession, folder)
    return index.select("doc_id", "start", "n_tokens", "ids_crc32", "part", "offset", "length")
