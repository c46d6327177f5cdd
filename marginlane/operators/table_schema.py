"""Compare the schema of stored tables, nested fields included, with their field contracts."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from marginlane.functions import sha256_hex

SCHEMA_FIELDS = "source_object string, field_path string, data_type string, mode string, ordinal int"

# Contract type: the stored types that satisfy it.
TYPES = {
    "STRING": ("string",),
    "DATE": ("date",),
    "INTEGER": ("int", "bigint"),
    "NUMERIC": ("decimal", "double"),
    "FLOAT64": ("decimal", "double"),
}


def fields_of(schema: StructType, above: str = "") -> Iterator[tuple[str, str, str]]:
    """Dotted path, type and mode of every field; decimals of any size are ``decimal``."""
    for field in schema.fields:
        kind: DataType = field.dataType
        repeated = isinstance(kind, ArrayType)
        kind = kind.elementType if repeated else kind
        # columns of stored tables can always be null
        yield above + field.name, kind.simpleString().split("(")[0].split("<")[0], "REPEATED" if repeated else "NULLABLE"
        if isinstance(kind, StructType):
            yield from fields_of(kind, f"{above}{field.name}.")


def table_schema_fields(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per field of each table, named by its source object; the schemas alone are read."""
    rows = [(name, *field, i) for name, df in tables.items() for i, field in enumerate(fields_of(df.schema), 1)]
    return spark.createDataFrame(rows, SCHEMA_FIELDS)


def table_schema_snapshot(fields: DataFrame) -> DataFrame:
    """One row per table: number of fields and a hash of their names, types and modes in order."""
    parts = F.array_sort(F.collect_list(F.struct("ordinal", F.concat_ws(":", "field_path", "data_type", "mode").alias("text"))))
    return fields.groupBy("source_object").agg(F.count(F.lit(1)).alias("field_count"), sha256_hex(F.array_join(parts["text"], "|")).alias("schema_hash"))


def _plain(name: Column) -> Column:
    return F.replace(F.lower(F.trim(name)), F.lit("-"), F.lit("_"))


def contract_at(contracts: DataFrame, as_of: str) -> DataFrame:
    """The fields of the approved version of each source object in force at ``as_of``; the latest, if several are."""
    at = F.lit(as_of).cast("timestamp")
    live = contracts.where(F.col("approved_by").isNotNull() & (F.col("effective_from") <= at) & (F.col("effective_to").isNull() | (at < F.col("effective_to"))))
    best = live.groupBy(F.col("source_object").alias("_object")).agg(F.max(F.struct("effective_from", "contract_version")).alias("_best"))
    same = (F.col("source_object") == F.col("_object")) & (F.struct("effective_from", "contract_version") == F.col("_best"))
    return live.join(best, same, "left_semi")


def table_schema_drift(fields: DataFrame, contracts: DataFrame, as_of: str) -> DataFrame:
    """Fields added, missing, or of another type or mode than the contract in force says.

    Names are compared without regard to case and hyphens, accepted aliases
    included. A table without a contract gives no rows.
    """
    contract = contract_at(contracts, as_of).select("source_object", "field_path", "expected_data_type", "expected_mode", "is_required", "accepted_aliases")
    names = F.array_distinct(F.transform(F.concat(F.array("field_path"), F.coalesce("accepted_aliases", F.array().cast("array<string>"))), _plain))
    known = contract.select("source_object", F.explode(names).alias("_name"), F.col("field_path").alias("_field"), "expected_data_type", "expected_mode")
    observed = fields.join(contract.select("source_object").distinct(), "source_object").withColumn("_name", _plain(F.col("field_path")))
    met = observed.join(known, ["source_object", "_name"], "left")

    fits = F.lit(False)
    for expected, stored in TYPES.items():
        fits = fits | ((F.col("expected_data_type") == expected) & F.col("data_type").isin(*stored))
    change = (
        F.when(F.col("_field").isNull(), "ADDED_FIELD")
        .when(~F.coalesce(fits, F.lit(False)), "TYPE_CHANGE")
        .when(~F.col("expected_mode").eqNullSafe(F.col("mode")), "MODE_CHANGE")
    )
    columns = "source_object", "field_path", "change_type", "_required"
    changed = met.select("source_object", F.coalesce("_field", "field_path").alias("field_path"), change.alias("change_type"), F.lit(True).alias("_required")).where("change_type IS NOT NULL")
    seen = met.where("_field IS NOT NULL").select("source_object", F.col("_field").alias("field_path"))
    # a contract of an object that isn't stored here says nothing about missing fields
    here = contract.join(fields.select("source_object").distinct(), "source_object", "left_semi")
    removed = here.join(seen, ["source_object", "field_path"], "left_anti").select("source_object", "field_path", F.lit("REMOVED_FIELD").alias("change_type"), F.col("is_required").alias("_required"))
    warn = (F.col("change_type") == "ADDED_FIELD") | ((F.col("change_type") == "REMOVED_FIELD") & ~F.coalesce("_required", F.lit(False)))
    return (
        changed.unionByName(removed.select(*columns))
        .withColumn("severity", F.when(warn, "WARN").otherwise("ERROR"))
        .withColumn("publish_action", F.when(warn, "PRESERVE_BRONZE_AND_REVIEW").otherwise("BLOCK_SILVER_GOLD"))
        .drop("_required")
        .distinct()
    )
