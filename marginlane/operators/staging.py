"""Bronze to silver: typing, trimming and replay-free deduplication of the feeds.

Each function takes the bronze DataFrame(s) as delivered and returns the typed
silver DataFrame. Deduplication is a keyed aggregation (``min_by`` on the load
time), which Spark runs as a partial + final hash aggregate: no sort, no
window, and no single task ever sees more than one key's copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginlane.functions import (
    SETTLEMENT_MONEY,
    norm_key,
    parse_decimal,
    parse_feed_date,
    parse_int,
    sha256_hex,
)
from marginlane.operators.intervals import segment_lookup

SETTLEMENT_CLEAN_COLUMNS = [
    "settlement_id",
    "source_row",
    "transaction_type",
    "order_id",
    "posted_date",
    "sku",
    "quantity",
    *SETTLEMENT_MONEY,
    "marketplace",
    "account_id",
    "_source_file",
    "_loaded_at",
]

SETTLEMENT_CONTENT = [
    "settlement_id",
    "transaction_type",
    "order_id",
    "posted_date",
    "sku",
    "quantity",
    *SETTLEMENT_MONEY,
    "marketplace",
    "account_id",
]


def earliest_per_key(df: DataFrame, keys: list[str], ts: str = "_loaded_at") -> DataFrame:
    """One row per key: the copy with the earliest ``ts`` (replays collapse).

    Rows of equal key and ``ts`` are copies, so each column is picked by itself
    and Spark reads and shuffles only those that are used.
    """
    rest = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(*(F.min_by(c, ts).alias(c) for c in rest))
    return picked.select(*df.columns)


def content_hash(cols: list[str]) -> F.Column:
    """SHA-256 over raw text of ``cols`` with an explicit null marker."""
    return sha256_hex(
        F.concat_ws("\u001f", *[F.coalesce(F.col(c).cast("string"), F.lit("\u0000")) for c in cols])
    )


def settlement_lines(raw: DataFrame) -> DataFrame:
    """Raw settlement lines, one per (settlement_id, source_row), earliest load kept."""
    return earliest_per_key(raw, ["settlement_id", "source_row"])


def settlement_silver(raw: DataFrame) -> DataFrame:
    """Typed, replay-free settlement lines plus lineage columns.

    Adds ``posted_date_raw`` (for quarantine and parse audits),
    ``_source_record_key`` (report id + row number, never the content) and
    ``_row_hash`` (hash of the raw content, used to spot business duplicates).
    """
    return type_settlement_lines(settlement_lines(raw))


def type_settlement_lines(d: DataFrame) -> DataFrame:
    """Type already-deduplicated raw settlement lines."""
    typed = d.select(
        "settlement_id",
        "source_row",
        F.trim("transaction_type").alias("transaction_type"),
        F.when(F.trim("order_id") == "", F.lit(None).cast("string"))
        .otherwise(F.col("order_id"))
        .alias("order_id"),
        parse_feed_date("posted_date").alias("posted_date"),
        norm_key("sku").alias("sku"),
        parse_int("quantity").alias("quantity"),
        *[parse_decimal(c, 18, 2).alias(c) for c in SETTLEMENT_MONEY],
        "marketplace",
        "account_id",
        "_source_file",
        "_loaded_at",
        F.col("posted_date").alias("posted_date_raw"),
        F.concat_ws(":", "settlement_id", F.col("source_row").cast("string")).alias(
            "_source_record_key"
        ),
        content_hash(SETTLEMENT_CONTENT).alias("_row_hash"),
    )
    return typed


def settlement_clean(raw: DataFrame) -> DataFrame:
    """One typed silver row per (settlement_id, source_row)."""
    return settlement_silver(raw).select(*SETTLEMENT_CLEAN_COLUMNS)


def approved_alias_segments(aliases: DataFrame) -> DataFrame:
    """Approved alias windows cut into segments ``(alias_sku, seg_from, seg_to, canonical_sku)``.

    Where several approved aliases overlap, the smallest canonical SKU wins.
    """
    a = aliases.where(F.col("approved_by").isNotNull()).select(
        norm_key("alias_sku").alias("alias_sku"),
        norm_key("canonical_sku").alias("canonical_sku"),
        "valid_from",
        "valid_to",
    )
    return segment_lookup(a, "alias_sku", "canonical_sku", pick="min")


def case_pack_segments(case_packs: DataFrame) -> DataFrame:
    """Case-pack windows per SKU cut into segments; overlaps take the larger pack."""
    c = case_packs.select(
        norm_key("sku").alias("sku"), "case_pack", "valid_from", "valid_to"
    )
    return segment_lookup(c, "sku", "case_pack", pick="max")


def with_canonical(
    df: DataFrame, sku_col: str, day_col: str, alias_segs: DataFrame, out: str = "canonical_sku"
) -> DataFrame:
    """Add ``out``: the canonical SKU of an approved alias valid on ``day_col``, else the SKU."""
    seg = alias_segs.select(
        F.col("alias_sku").alias("_alias"),
        F.col("seg_from").alias("_af"),
        F.col("seg_to").alias("_at"),
        F.col("canonical_sku").alias("_acanon"),
    )
    day = F.col(day_col)
    cond = (
        (F.col(sku_col) == F.col("_alias"))
        & (day >= F.col("_af"))
        & (F.col("_at").isNull() | (day <= F.col("_at")))
    )
    return (
        df.join(seg, cond, "left")
        .withColumn(out, F.coalesce(F.col("_acanon"), F.col(sku_col)))
        .drop("_alias", "_af", "_at", "_acanon")
    )


PO_CLEAN_COLUMNS = [
    "_source_file",
    "source_row",
    "po_number",
    "po_date",
    "vendor",
    "sku",
    "canonical_sku",
    "qty",
    "unit_cost",
    "freight_duty_alloc",
    "total_cost",
    "case_pack",
    "sellable_units",
    "check_delta",
]


def purchase_order_silver(raw: DataFrame, aliases: DataFrame, case_packs: DataFrame) -> DataFrame:
    """Typed PO lines with canonical SKU, case pack and arithmetic check, plus ``po_date_raw``."""
    d = earliest_per_key(raw, ["_source_file", "source_row"])
    typed = d.select(
        "_source_file",
        "source_row",
        "po_number",
        parse_feed_date("po_date").alias("po_date"),
        "vendor",
        norm_key("sku").alias("sku"),
        parse_decimal("qty", 18, 4).alias("qty"),
        parse_decimal("unit_cost", 18, 4).alias("unit_cost"),
        parse_decimal("freight_duty_alloc", 18, 4).alias("freight_duty_alloc"),
        parse_decimal("total_cost", 18, 4).alias("total_cost"),
        F.col("po_date").alias("po_date_raw"),
        "_loaded_at",
    )
    typed = with_canonical(typed, "sku", "po_date", approved_alias_segments(aliases))
    packs = case_pack_segments(case_packs).select(
        F.col("sku").alias("_psku"),
        F.col("seg_from").alias("_pf"),
        F.col("seg_to").alias("_pt"),
        F.col("case_pack").alias("_pack"),
    )
    cond = (
        (F.col("canonical_sku") == F.col("_psku"))
        & (F.col("po_date") >= F.col("_pf"))
        & (F.col("_pt").isNull() | (F.col("po_date") <= F.col("_pt")))
    )
    j = typed.join(packs, cond, "left")
    return j.select(
        *[c for c in typed.columns if c not in ("po_date_raw", "_loaded_at")],
        F.coalesce(F.col("_pack"), F.lit(1)).cast("int").alias("case_pack"),
        (F.col("qty") * F.coalesce(F.col("_pack"), F.lit(1))).cast("decimal(18,4)").alias(
            "sellable_units"
        ),
        (
            F.col("qty") * F.col("unit_cost")
            + F.coalesce(F.col("freight_duty_alloc"), F.lit(0))
            - F.col("total_cost")
        )
        .cast("decimal(18,4)")
        .alias("check_delta"),
        "po_date_raw",
        "_loaded_at",
    )


def purchase_order_clean(raw: DataFrame, aliases: DataFrame, case_packs: DataFrame) -> DataFrame:
    """One typed silver row per (_source_file, source_row)."""
    return purchase_order_silver(raw, aliases, case_packs).select(*PO_CLEAN_COLUMNS)


def inventory_clean(raw: DataFrame, aliases: DataFrame) -> DataFrame:
    """One row per (snapshot_date, canonical SKU) over the distinct snapshot lines."""
    lines = raw.distinct().select(
        "snapshot_date",
        norm_key("sku").alias("sku"),
        norm_key("asin").alias("asin"),
        "fulfillable",
        "reserved",
        "unfulfillable",
        "inbound",
    )
    lines = with_canonical(lines, "sku", "snapshot_date", approved_alias_segments(aliases))
    def z(c: str) -> F.Column:
        return F.sum(F.coalesce(F.col(c), F.lit(0))).cast("bigint").alias(c)

    return lines.groupBy("snapshot_date", "canonical_sku").agg(
        F.min("asin").alias("asin"),
        z("fulfillable"),
        z("reserved"),
        z("unfulfillable"),
        z("inbound"),
        F.count(F.lit(1)).alias("lines"),
    )
