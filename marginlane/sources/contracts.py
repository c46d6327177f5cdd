"""Read field contracts that arrive as JSON files, in the columns of the contract table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CONTRACT_FILE = (
    "contract_version string, source string, object string, owner string, effective_from timestamp_ntz, effective_to timestamp_ntz, "
    "columns array<struct<name: string, type: string, required: boolean, mode: string, aliases: array<string>>>"
)


def read_json_contracts(spark: SparkSession, paths: str | list[str], effective_from: str = "1970-01-01") -> DataFrame:
    """One row per field of each contract file, as in the ``schema_contracts`` table.

    A file holds one contract: version, source, object and owner, and for each
    column a name, a type and whether it is required. Optional are the dates
    between which it holds, and a column's mode and accepted aliases. The owner
    counts as approver; a contract without an owner isn't approved.
    """
    files = spark.read.schema(CONTRACT_FILE).json(paths, multiLine=True)
    start = F.coalesce("effective_from", F.lit(effective_from).cast("timestamp_ntz"))
    fields = files.withColumn("start", start).select("*", F.explode("columns").alias("c"))
    return fields.select(
        F.col("source").alias("source_system"),
        F.col("object").alias("source_object"),
        "contract_version",
        F.col("c.name").alias("field_path"),
        F.upper("c.type").alias("expected_data_type"),
        F.coalesce(F.upper("c.mode"), F.lit("NULLABLE")).alias("expected_mode"),
        F.coalesce("c.required", F.lit(False)).alias("is_required"),
        F.coalesce("c.aliases", F.array().cast("array<string>")).alias("accepted_aliases"),
        F.col("start").alias("effective_from"),
        "effective_to",
        F.col("owner").alias("approved_by"),
        F.when(F.col("owner").isNotNull(), F.col("start")).alias("approved_at"),
    )
