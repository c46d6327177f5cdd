"""Replay safety and deduplication controls for the settlement feed.

The source record key of a settlement line is (report id, row number in the
report) — never its content: identical content under two row numbers is two
real lines (possible business duplicates), kept and flagged; the same key
delivered again (a replayed file or an exact repeat) is one line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginlane.functions import SOLD_TYPES, parse_decimal
from marginlane.operators.staging import (
    SETTLEMENT_CONTENT,
    content_hash,
    earliest_per_key,
    settlement_lines,
    type_settlement_lines,
)
from marginlane.sources.tables import read_if_stored

LINE_KEY = ["settlement_id", "source_row"]


def _content_groups(lines: DataFrame) -> DataFrame:
    """Lines tagged with a hash of their raw content and their content group's facts."""
    h = lines.withColumn("_content", content_hash(SETTLEMENT_CONTENT))
    groups = h.groupBy("_content").agg(
        F.count(F.lit(1)).alias("source_rows"),
        F.min("source_row").alias("first_source_row"),
    )
    return h.join(groups, "_content")


def business_duplicates(raw: DataFrame) -> DataFrame:
    """Content groups spanning two or more source rows, one row per group."""
    lines = settlement_lines(raw)
    g = lines.withColumn("_content", content_hash(SETTLEMENT_CONTENT)).groupBy("_content").agg(
        F.first("settlement_id").alias("settlement_id"),
        F.min("source_row").alias("first_source_row"),
        F.count(F.lit(1)).alias("source_rows"),
        F.first("transaction_type").alias("transaction_type"),
        F.first("sku").alias("sku"),
        F.first("total").alias("total"),
    )
    return g.where(F.col("source_rows") >= 2).select(
        "settlement_id",
        "first_source_row",
        "source_rows",
        "transaction_type",
        "sku",
        "total",
        ((F.col("source_rows") - 1) * parse_decimal("total", 18, 2).cast("double")).alias(
            "affected_amount"
        ),
    )


def dedup_audit(raw: DataFrame) -> DataFrame:
    """Per delivered file: raw rows, published lines, replay repeats and business duplicates."""
    per_file = raw.groupBy("_source_file").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_distinct("_loaded_at").alias("loads"),
    )
    keys_in_file = raw.select("_source_file", *LINE_KEY).distinct()
    lines = _content_groups(settlement_lines(raw))
    flagged = lines.where(
        (F.col("source_rows") >= 2) & (F.col("source_row") > F.col("first_source_row"))
    ).select(
        *LINE_KEY,
        F.lit(True).alias("_flag"),
        parse_decimal("total", 18, 2).cast("double").alias("_amount"),
    )
    published = keys_in_file.join(flagged, LINE_KEY, "left").groupBy("_source_file").agg(
        F.count(F.lit(1)).alias("published_rows"),
        F.count_if(F.coalesce("_flag", F.lit(False))).alias("potential_business_duplicates"),
        F.sum(F.coalesce("_amount", F.lit(0.0))).alias("affected_amount"),
    )
    out = per_file.join(published, "_source_file", "left")
    return out.select(
        "_source_file",
        F.col("loads").cast("bigint").alias("loads"),
        F.col("raw_rows").cast("bigint").alias("raw_rows"),
        F.col("published_rows").cast("bigint").alias("published_rows"),
        (F.col("raw_rows") - F.col("published_rows")).cast("bigint").alias("replay_duplicates"),
        F.coalesce("potential_business_duplicates", F.lit(0)).cast("bigint").alias(
            "potential_business_duplicates"
        ),
        F.coalesce("affected_amount", F.lit(0.0)).alias("affected_amount"),
    )


REPLAY_COLUMNS = ["settlement_id", "source_row", "transaction_type", "posted_date", "sku", "total", "_loaded_at"]


def replay_batch(target_raw: DataFrame, batch_raw: DataFrame) -> DataFrame:
    """Typed lines of ``batch_raw`` whose source record key is not yet in the target.

    A left anti join on the key: running the same batch again against the
    target that already holds it yields nothing.
    """
    target_keys = target_raw.select(*LINE_KEY).distinct()
    new = earliest_per_key(batch_raw, LINE_KEY).join(target_keys, LINE_KEY, "left_anti")
    return type_settlement_lines(new).select(*REPLAY_COLUMNS)


def replay_load(raw: DataFrame, cutoff: str) -> DataFrame:
    """Lines loaded after ``cutoff`` whose key was not loaded by then."""
    ts = F.lit(cutoff).cast("timestamp")
    return replay_batch(raw.where(F.col("_loaded_at") <= ts), raw.where(F.col("_loaded_at") > ts))


def append_new_lines(
    spark: SparkSession, batch_raw: DataFrame, silver_path: str, load_id: str
) -> DataFrame:
    """Append the batch's new lines to a silver Parquet table without rewriting it.

    Each batch lands in its own ``load_id=`` partition written with dynamic
    partition overwrite, so a restarted run replaces only its own partition;
    keys already present in other partitions are skipped.
    """
    existing = read_if_stored(spark, silver_path)
    lines = earliest_per_key(batch_raw, LINE_KEY)
    if existing is not None:
        keys = existing.where(F.col("load_id") != load_id).select(*LINE_KEY)
        lines = lines.join(keys.distinct(), LINE_KEY, "left_anti")
    typed = type_settlement_lines(lines).withColumn("load_id", F.lit(load_id))
    (
        typed.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("load_id")
        .parquet(silver_path)
    )
    return typed


def quarantine(resolved: DataFrame) -> DataFrame:
    """Lines that cannot be published, first failing rule, with owner and exposure."""
    rule = (
        F.when(F.col("posted_date").isNull(), "BAD_DATE")
        .when(F.col("total").isNull(), "BAD_AMOUNT")
        .when(
            F.col("transaction_type").isin(*SOLD_TYPES) & F.col("canonical_sku").isNull(),
            "UNRESOLVED_SKU",
        )
    )
    q = resolved.withColumn("rule", rule).where(F.col("rule").isNotNull())
    return q.select(
        "settlement_id",
        "source_row",
        "rule",
        F.when(F.col("rule") == "UNRESOLVED_SKU", "catalog").otherwise("marketplace").alias("owner"),
        "raw_sku",
        F.abs("total").cast("double").alias("exposure"),
    )


def run_log(load_runs: DataFrame) -> DataFrame:
    """Per run: duration, row losses between layers and attention flags."""
    repeats = (
        load_runs.where(F.col("payload_hash").isNotNull())
        .groupBy("payload_hash")
        .agg(F.count(F.lit(1)).alias("_runs"))
    )
    j = load_runs.join(repeats, "payload_hash", "left")
    bronze_loss = F.col("source_row_count") - F.col("bronze_row_count")
    silver_loss = F.col("bronze_row_count") - F.col("silver_row_count")
    return j.select(
        "run_id",
        "source_object",
        "status",
        "started_at",
        # whole seconds elapsed, from the exact timestamps (not from their truncated seconds)
        F.timestamp_diff("SECOND", "started_at", "completed_at").cast("bigint").alias("duration_seconds"),
        bronze_loss.cast("bigint").alias("bronze_loss"),
        silver_loss.cast("bigint").alias("silver_loss"),
        (F.coalesce("_runs", F.lit(0)) > 1).alias("repeated_payload"),
        (
            (F.col("status") != "SUCCEEDED")
            | F.coalesce(bronze_loss > 0, F.lit(False))
            | F.coalesce(silver_loss > 0, F.lit(False))
        ).alias("needs_attention"),
    )
