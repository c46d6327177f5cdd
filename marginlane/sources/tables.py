"""Readers for the delivered feeds.

Every feed is one Parquet table per name inside a data folder. Readers only
declare the scan; Catalyst prunes columns and pushes filters into it.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

FEEDS = (
    "settlement_rows",
    "product_map",
    "sku_aliases",
    "case_packs",
    "brand_prefixes",
    "purchase_orders",
    "inventory_snapshots",
    "schema_contracts",
    "load_runs",
    "file_headers",
    "feed_payloads",
    "ledger_entries",
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one feed table stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_if_stored(spark: SparkSession, path: str) -> DataFrame | None:
    """A stored table, or None if nothing has been written there yet; any other error stands."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


class Feeds:
    """Lazy accessors for every feed of one data folder.

    Each table is declared once per instance, so every consumer in one run
    shares the same scan node (and Spark can reuse its exchanges).
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._scans: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name in FEEDS:
            if name not in self._scans:
                self._scans[name] = read_table(self.spark, self.data_dir, name)
            return self._scans[name]
        raise AttributeError(name)
