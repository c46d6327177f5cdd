"""Keep a stored table of daily SKU profitability up to date after late loads.

Each refresh adds a folder that holds the touched days only, one subfolder per
day. Readers take every day from its last refresh, so nothing stored is ever
rewritten or deleted, and a refresh that was stopped can simply run again.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginlane.operators import staging
from marginlane.operators.margin import daily_sku_profitability
from marginlane.params import RunParams
from marginlane.plans.pipeline import ProfitRun
from marginlane.session import new_shared_folder


def write_days(daily: DataFrame, folder: str) -> DataFrame:
    """Add the days of ``daily`` to the table as their latest state, and return them as stored.

    Rows are dealt by day, and a day with very many rows is split over several tasks.
    """
    at = f"{folder}/refresh=r{datetime.now(timezone.utc):%Y%m%d%H%M%S%f}"
    daily.hint("rebalance", F.col("posted_date")).write.partitionBy("posted_date").parquet(at)
    return daily.sparkSession.read.schema(daily.schema).parquet(at).select(*daily.columns)


def read_days(spark: SparkSession, folder: str) -> DataFrame:
    """The table as of its last refresh."""
    stored = spark.read.parquet(folder)
    last = stored.groupBy("posted_date").agg(F.max("refresh").alias("refresh"))  # folder names only
    return stored.join(last, ["posted_date", "refresh"], "left_semi").drop("refresh")


def days_with_new_lines(tx: DataFrame, cutoff: str, touched_only: bool = True) -> DataFrame:
    """Daily profitability with ``new_lines``, those first loaded after ``cutoff``; by default only of days that have any."""
    new = F.count_if(F.col("_loaded_at") > F.lit(cutoff).cast("timestamp")).alias("new_lines")
    daily = daily_sku_profitability(tx, new)
    if not touched_only:
        return daily
    touched = daily.groupBy("posted_date").agg(F.sum("new_lines").alias("n")).where("n > 0").select("posted_date")
    return daily.join(touched, "posted_date", "left_semi")


def daily_margin_refresh(spark: SparkSession, data_dir: str, params: RunParams | None = None, cutoff: str = "2026-07-01 00:00:00", folder: str | None = None) -> DataFrame:
    """Store the daily table as the loads up to ``cutoff`` give it, then bring it up to date with the later ones.

    The table goes to ``folder``, or to a new shared one. Returns the rows that
    replaced touched days.
    """
    folder = folder or new_shared_folder(spark, "daily-margin")
    earlier = ProfitRun(spark, data_dir, params)
    earlier.settlement_silver = staging.settlement_silver(earlier.feeds.settlement_rows.where(F.col("_loaded_at") <= F.lit(cutoff).cast("timestamp")))
    write_days(days_with_new_lines(earlier.tx, cutoff, touched_only=False), folder)
    return write_days(days_with_new_lines(ProfitRun(spark, data_dir, params).tx, cutoff), folder)
