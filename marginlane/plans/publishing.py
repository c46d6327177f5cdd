"""Publish the tables of a run as a whole.

Tables are written to a new folder per run, where no reader looks. One small
file then names them all, and only with it do they become visible. A run that
stops half-way leaves what was published before.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from marginlane.operators.common import union_all

MANIFEST = "period_start date, period_end date, table_name string, rows bigint, folder string, run_id string, published_at timestamp"


def write_counted(df: DataFrame, folder: str, partition_by: tuple[str, ...] = ()) -> int:
    """Write a table and return its number of rows, counted on the way."""
    seen = Observation()
    df.observe(seen, F.count(F.lit(1)).alias("rows")).write.partitionBy(*partition_by).parquet(folder)
    return seen.get["rows"]


def publish(spark: SparkSession, out_dir: str, run_id: str, tables: Sequence[tuple[str, str, str, str, int]]) -> None:
    """Make tables visible: period start and end, name, folder below ``out_dir`` and rows of each."""
    entries = spark.createDataFrame(tables, "start string, end string, table_name string, folder string, rows bigint")
    entries = entries.withColumns(
        {
            "period_start": F.col("start").cast("date"),
            "period_end": F.col("end").cast("date"),
            "run_id": F.lit(run_id),
            "published_at": F.current_timestamp(),
        }
    )
    # one file, so that all of it appears at once
    entries.select(*(c.split()[0] for c in MANIFEST.split(", "))).coalesce(1).write.mode("append").parquet(f"{out_dir}/_published")


def published_tables(spark: SparkSession, out_dir: str) -> DataFrame:
    """What readers see: the last published folder of each table and period."""
    entries = spark.read.schema(MANIFEST).parquet(f"{out_dir}/_published")
    last = F.max_by(F.struct("rows", "folder", "run_id", "published_at"), F.struct("published_at", "run_id")).alias("last")
    return entries.groupBy("period_start", "period_end", "table_name").agg(last).select("period_start", "period_end", "table_name", "last.*")


def read_published(spark: SparkSession, out_dir: str, name: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """A published table over all periods, or one, with the columns ``period_start`` and ``period_end``.

    A period whose last run found no rows adds none.
    """
    found = published_tables(spark, out_dir).where((F.col("table_name") == name) & F.col("folder").isNotNull())
    for column, value in (("period_start", start), ("period_end", end)):
        found = found.where(F.col(column) == F.lit(value).cast("date")) if value else found
    parts = [
        spark.read.parquet(f"{out_dir}/{r.folder}").withColumns({"period_start": F.lit(r.period_start), "period_end": F.lit(r.period_end)})
        for r in found.orderBy("period_start", "period_end").collect()  # one row per period
    ]
    if not parts:
        raise ValueError(f"no table {name} is published in {out_dir}")
    return union_all(parts)
