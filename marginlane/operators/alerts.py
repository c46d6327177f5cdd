"""One list of breached feed checks, so that a person on duty reads one table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginlane.operators.common import union_all
from marginlane.operators.payloads import (
    NULL_RATE_FIELDS,
    exposed_amount,
    exposed_schema_drift,
    null_rate_profile,
    null_rate_vs_baseline,
    parsed,
    tolerant_extract,
)
from marginlane.operators.reconcile import volume_vs_baseline


def _alerts(breaches: DataFrame, kind: str, subject: Column, rows: str, severity: Column | None = None) -> DataFrame:
    return breaches.select(
        F.lit(kind).alias("alert_type"),
        subject.alias("subject"),
        (F.lit("WARN") if severity is None else severity).alias("severity"),
        F.col(rows).cast("bigint").alias("affected_rows"),
        F.col("exposure").cast("double").alias("exposure"),
        F.col("first_seen").cast("timestamp").alias("first_seen"),
    )


def late_loads(payloads: DataFrame, sla_seconds: int = 7200) -> DataFrame:
    """Payloads that arrived after the service level, per account and day."""
    late = F.unix_timestamp("received_at") - F.unix_timestamp("window_end") > sla_seconds
    return parsed(payloads.where(late)).groupBy("account_id", F.to_date("window_start").alias("window_date")).agg(
        F.count(F.lit(1)).alias("late_payloads"), F.sum(exposed_amount(F.col("v"))).alias("exposure"), F.min("window_start").alias("first_seen")
    )


def null_jumps(payloads: DataFrame) -> DataFrame:
    """Runs and fields whose null rate jumped, with the payloads that lack the field."""
    lacking = F.filter(F.array(*(F.when(F.col(f).isNull(), F.lit(f)) for f in NULL_RATE_FIELDS)), lambda f: f.isNotNull())
    amount = F.coalesce(F.abs("amount_value"), F.lit(0.0)).alias("amount")
    nulls = tolerant_extract(payloads, "run_id").select("run_id", "window_start", amount, F.explode(lacking).alias("field"))
    affected = nulls.groupBy("run_id", "field").agg(F.count(F.lit(1)).alias("nulls"), F.sum("amount").alias("exposure"), F.min("window_start").alias("first_seen"))
    return null_rate_vs_baseline(null_rate_profile(payloads)).join(affected, ["run_id", "field"])


def feed_alerts(payloads: DataFrame, contracts: DataFrame, silver: DataFrame) -> DataFrame:
    """Late loads, jumps of null rates, drifted payload keys and reports of unusual volume.

    Each alert names what it is about (``subject``), since when, and how many
    rows and how much money it touches. Retried payloads count each time.
    """
    volume = volume_vs_baseline(silver).withColumn("exposure", F.abs(F.col("amount") - F.col("baseline_amount"))).withColumn("first_seen", F.col("report_start"))
    removed = F.when(F.col("change_type") == "REMOVED", "ERROR").otherwise("WARN")
    return union_all(
        [
            _alerts(late_loads(payloads), "LATE_LOAD", F.concat_ws("|", "account_id", F.date_format("window_date", "yyyy-MM-dd")), "late_payloads"),
            _alerts(null_jumps(payloads), "NULL_RATE", F.concat_ws("|", "run_id", "field"), "nulls"),
            _alerts(exposed_schema_drift(payloads, contracts), "KEY_DRIFT", F.concat_ws("|", "contract_version", "field_path", "change_type"), "payloads", removed),
            _alerts(volume, "VOLUME_CHANGE", F.col("settlement_id"), "lines"),
        ]
    )
