"""Raw API payloads: landing, tolerant extraction, key profiles, null traps, freshness.

Payload text is parsed once into Spark's ``VARIANT`` type (``try_parse_json``,
null when the text is not JSON). Fields are read with ``try_variant_get``,
which tolerates numbers sent as text. For key profiles, payloads are counted
by the type of the whole variant, their shape; the few different shapes are
then taken apart into key paths, however deeply they are nested.
"""

from __future__ import annotations

import re
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from marginlane.functions import month_of, sha256_hex
from marginlane.operators.baselines import trailing_mean
from marginlane.operators.common import attach_one_row
from marginlane.operators.drift import contract_versions

# Tasks carry the functions of this module with them, so executors need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def parsed(payloads: DataFrame) -> DataFrame:
    """Payload rows plus ``v`` (variant, null when not JSON) and ``is_object``."""
    v = F.try_parse_json("payload")
    return payloads.withColumn("v", v).withColumn(
        "is_object", F.coalesce(F.schema_of_variant("v").startswith("OBJECT"), F.lit(False))
    )


def payload_bronze_landing(payloads: DataFrame) -> DataFrame:
    """Every payload kept (retries too) with its hash, JSON validity and load date."""
    p = parsed(payloads)
    return p.select(
        "payload_id",
        "source_system",
        "endpoint",
        "account_id",
        "window_start",
        "window_end",
        "run_id",
        "received_at",
        "payload",
        sha256_hex("payload").alias("payload_hash"),
        F.col("is_object").alias("is_valid_json"),
        F.to_date("received_at").alias("load_date"),
    )


def write_bronze_payloads(landed: DataFrame, path: str) -> None:
    """Write landed payloads partitioned by ``load_date``; a rerun replaces only its dates."""
    (
        landed.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("load_date")
        .parquet(path)
    )


def _num(v, path):
    """A finite number, or text that holds one; else null (a boolean is no number)."""
    number = F.try_variant_get(v, path, "double")
    kind = F.schema_of_variant(F.try_variant_get(v, path, "variant"))
    return F.when((kind != "BOOLEAN") & (F.abs(number) < float("inf")), number)


def exposed_amount(v: Column) -> Column:
    """Size of the amount in a payload, 0 where there is none that can be read."""
    return F.coalesce(F.abs(_num(v, "$.amount.value")), F.lit(0.0))


def tolerant_extract(payloads: DataFrame, *more: str) -> DataFrame:
    """Typed settlement events from payloads that parse as JSON objects; ``more`` names further columns to keep."""
    p = parsed(payloads).where("is_object")
    v = F.col("v")
    return p.select(
        "payload_id",
        "account_id",
        "window_start",
        "received_at",
        F.try_variant_get(v, "$.report_id", "string").alias("report_id"),
        F.try_to_date(F.try_variant_get(v, "$.posted_date", "string"), "yyyy-MM-dd").alias("posted_date"),
        F.try_variant_get(v, "$.sku", "string").alias("sku"),
        F.when(_num(v, "$.quantity").isNotNull(), F.try_variant_get(v, "$.quantity", "int")).alias("quantity"),
        _num(v, "$.amount.value").alias("amount_value"),
        F.try_variant_get(v, "$.amount.currency", "string").alias("currency"),
        _num(v, "$.fees.referral").alias("fee_referral"),
        F.coalesce(_num(v, "$.fees.fulfillment"), _num(v, "$.fees.fba")).alias("fee_fulfillment"),
        _num(v, "$.fees.tax_withheld.value").alias("tax_withheld"),
        F.try_variant_get(v, "$.promotion.id", "string").alias("promotion_id"),
        *more,
    )


def payload_quarantine(payloads: DataFrame) -> DataFrame:
    """Payloads that do not parse as a JSON object, kept with their id for follow-up."""
    return parsed(payloads).where(~F.col("is_object")).select(
        "payload_id", "account_id", "run_id", "received_at", "payload"
    )


KEY = re.compile(r"(?:`((?:[^`]|``)*)`|([^`:<>]*)): ")
PRIMITIVE = re.compile(r"[A-Z_]+(?:\([0-9, ]+\))?")
VALUE_TYPES = {"VOID": "null", "STRING": "string", "BOOLEAN": "boolean"}


def paths_of(shape: str) -> list[tuple[str, str]]:
    """Dotted key paths and value types in the type text of a variant, such as ``OBJECT<a: OBJECT<b: STRING>>``.

    What lies within arrays has no path.
    """
    found: list[tuple[str, str]] = []

    def read(at: int, path: str | None) -> tuple[int, str]:
        if shape.startswith("ARRAY<", at):
            return read(at + 6, None)[0] + 1, "array"
        if not shape.startswith("OBJECT<", at):
            kind = PRIMITIVE.match(shape, at)
            return kind.end(), VALUE_TYPES.get(kind[0], "number")
        at += 7
        while shape[at] != ">":
            key = KEY.match(shape, at)
            name = key[1].replace("``", "`") if key[1] is not None else key[2]
            below = None if path is None else f"{path}.{name}" if path else name
            at, value = read(key.end(), below)
            if below is not None:
                found.append((below, value))
            at += 2 if shape.startswith(", ", at) else 0
        return at + 1, "object"

    read(0, "")
    return found


@F.pandas_udf(ArrayType(StructType([StructField("key_path", StringType()), StructField("value_type", StringType())])))
def shape_paths(shapes: pd.Series) -> pd.Series:
    return shapes.map(lambda s: [{"key_path": k, "value_type": t} for k, t in dict(paths_of(s)).items()])


def payload_shapes(payloads: DataFrame, *groups: Column) -> DataFrame:
    """Payloads per group and shape, the type text of the whole payload; ``shape`` is null if it is no JSON object.

    Each payload is parsed once, and payloads of one shape are counted together,
    so later steps see the few different shapes and not the payloads.
    """
    v = F.try_parse_json("payload")
    shape = F.schema_of_variant(v)
    return payloads.groupBy(*groups, F.when(shape.startswith("OBJECT"), shape).alias("shape")).agg(
        F.count(F.lit(1)).alias("payloads"), F.min("window_start").alias("first_seen"), F.sum(exposed_amount(v)).alias("exposure")
    )


def json_key_profile(payloads: DataFrame) -> DataFrame:
    """Payloads per month showing each key path and value type, with share of the month."""
    shapes = payload_shapes(payloads, month_of("window_start").alias("month"))
    invalid = F.array(F.struct(F.lit("$invalid").alias("key_path"), F.lit(None).cast("string").alias("value_type")))
    paths = F.when(F.col("shape").isNull(), invalid).otherwise(shape_paths(F.coalesce("shape", F.lit("OBJECT<>"))))
    months = shapes.groupBy(F.col("month").alias("_month")).agg(F.sum("payloads").alias("_all"))
    shown = shapes.select("month", "payloads", F.explode(paths).alias("p")).groupBy("month", "p.key_path", "p.value_type").agg(F.sum("payloads").alias("payloads"))
    return shown.join(months, F.col("month").eqNullSafe(F.col("_month"))).select(
        "month", "key_path", "value_type", "payloads", (F.col("payloads") / F.col("_all")).alias("share")
    )


NULL_RATE_FIELDS = [
    "report_id",
    "posted_date",
    "sku",
    "quantity",
    "amount_value",
    "currency",
    "fee_referral",
    "fee_fulfillment",
    "promotion_id",
]


def null_rate_profile(payloads: DataFrame) -> DataFrame:
    """Null rate of each extracted field per ingestion run."""
    x = tolerant_extract(payloads, "run_id")
    per_field = x.select(
        "run_id",
        "received_at",
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(f).alias("field"), F.col(f).isNull().alias("_null"))
                    for f in NULL_RATE_FIELDS
                ]
            )
        ),
    )
    g = per_field.groupBy("run_id", "field").agg(
        F.min("received_at").alias("first_received_at"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if("_null").alias("nulls"),
    )
    return g.select(
        "run_id",
        "field",
        "first_received_at",
        "rows",
        "nulls",
        (F.col("nulls") / F.col("rows")).alias("null_rate"),
    )


def null_rate_vs_baseline(profile: DataFrame, k: int = 7, jump: float = 0.05) -> DataFrame:
    """Runs whose null rate for a field jumps above the mean of the field's previous runs."""
    bucket = F.coalesce(F.date_format("first_received_at", "yyyy-MM"), F.lit("0000-00"))
    b = trailing_mean(
        profile.select("run_id", "field", "first_received_at", "null_rate"),
        ["field"],
        ["first_received_at", "run_id"],
        ["null_rate"],
        k,
        bucket,
    )
    breach = (F.col("null_rate") > jump) & (
        F.col("baseline_null_rate").isNull() | (F.col("null_rate") > F.col("baseline_null_rate") + jump)
    )
    return b.where(breach).select(
        "run_id", "field", "null_rate", F.col("baseline_null_rate").alias("baseline")
    )


def feed_freshness(payloads: DataFrame, sla_seconds: int = 7200) -> DataFrame:
    lag = F.unix_timestamp("received_at") - F.unix_timestamp("window_end")
    g = payloads.groupBy("account_id", F.to_date("window_start").alias("window_date")).agg(
        F.count(F.lit(1)).alias("payloads"),
        F.count_if(lag > sla_seconds).alias("late_payloads"),
        F.max(lag).cast("bigint").alias("max_lag_seconds"),
        F.max("received_at").alias("last_received_at"),
    )
    return g.withColumn("status", F.when(F.col("late_payloads") > 0, "LATE").otherwise("ON_TIME"))


def _type_ok(expected: F.Column, observed: F.Column) -> F.Column:
    return F.when(observed == "string", expected.isin("STRING", "DATE")).when(
        observed == "number", expected.isin("INTEGER", "FLOAT64", "NUMERIC")
    ).when(observed == "boolean", expected == "BOOL").otherwise(F.lit(False))


def payload_schema_drift(payloads: DataFrame, contracts: DataFrame) -> DataFrame:
    """Leaf key paths added, removed or type-shifted against the API contract in force."""
    return exposed_schema_drift(payloads, contracts).drop("exposure")


def exposed_schema_drift(payloads: DataFrame, contracts: DataFrame) -> DataFrame:
    """Schema drift of payloads with ``exposure``, the amounts in the payloads concerned.

    Payloads are first counted per contract version and shape; only payloads
    that parse as objects have one.
    """
    versions = contract_versions(contracts).where(F.col("source_object") == "settlement_api")
    span = F.struct("effective_from", "contract_version", "effective_to")
    dated = attach_one_row(payloads, versions.agg(F.array_sort(F.collect_list(span)).alias("_versions")))
    start = F.col("window_start")
    live = F.filter("_versions", lambda v: (v["effective_from"] <= start) & (v["effective_to"].isNull() | (start < v["effective_to"])))
    version = F.try_element_at(live, F.lit(-1))["contract_version"]
    shapes = payload_shapes(dated, version.alias("contract_version")).where("contract_version IS NOT NULL AND shape IS NOT NULL")

    fields = versions.select("contract_version", F.explode("fields").alias("f")).select(
        "contract_version",
        F.col("f.field_path").alias("field_path"),
        F.col("f.required").alias("_required"),
        F.col("f.data_type").alias("_type"),
        F.array_union(F.array("f.path"), "f.aliases").alias("_names"),
    )
    leaves = shapes.select("contract_version", "shape", F.explode(shape_paths(F.col("shape"))).alias("p")).select("contract_version", "shape", "p.*")
    leaves = leaves.where(~F.col("value_type").isin("object", "null")).withColumn("_name", F.lower("key_path"))
    names = fields.select("contract_version", "field_path", "_type", F.explode("_names").alias("_name"))
    met = leaves.join(names, ["contract_version", "_name"], "left")
    key = ["contract_version", "shape"]
    change = F.when(F.col("field_path").isNull(), "ADDED").when(~_type_ok(F.col("_type"), F.col("value_type")), "TYPE_CHANGE")
    changed = met.select(*key, F.coalesce("field_path", "key_path").alias("field_path"), change.alias("change_type")).where("change_type IS NOT NULL")
    present = met.where("field_path IS NOT NULL").select(*key, "field_path")
    required = shapes.select(*key).join(fields.where("_required").select("contract_version", "field_path"), "contract_version")
    removed = required.join(present, [*key, "field_path"], "left_anti").withColumn("change_type", F.lit("REMOVED"))
    events = changed.unionByName(removed).distinct().join(shapes, key)
    return events.groupBy("contract_version", "field_path", "change_type").agg(F.sum("payloads").alias("payloads"), F.min("first_seen").alias("first_seen"), F.sum("exposure").alias("exposure"))
