"""Catalog dimensions and the identifier bridge.

The catalog sheet is re-delivered over time; the current version of each SKU
is picked with a keyed ``max_by`` aggregate (no window). Brand spellings are
canonicalised through the brand-prefix sheet, which is small and fixed in
size, so it is broadcast; every other join here is left to adaptive execution,
which broadcasts a side only once its measured size is known to be small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marginlane.functions import blank_to_null, norm_key, sha256_hex

DIM_PRODUCT_COLUMNS = [
    "product_key",
    "sku",
    "asin",
    "brand",
    "product_name",
    "status",
    "versions",
    "first_loaded_at",
    "last_loaded_at",
]


def brand_spellings(prefixes: DataFrame) -> DataFrame:
    """Preferred spelling per brand key (trimmed upper brand) from the prefix sheet."""
    return (
        prefixes.where(F.col("brand").isNotNull())
        .groupBy(F.upper(F.trim("brand")).alias("brand_key"))
        .agg(F.min("brand").alias("brand_spelling"))
    )


def canonical_brand(df: DataFrame, brand_col: str, prefixes: DataFrame, out: str = "brand") -> DataFrame:
    """Replace ``brand_col`` by the prefix-sheet spelling of its key, else the key itself."""
    sp = brand_spellings(prefixes)
    k = F.upper(blank_to_null(brand_col))
    return (
        df.withColumn("_bkey", k)
        .join(sp, F.col("_bkey") == sp["brand_key"], "left")
        .withColumn(out, F.coalesce(F.col("brand_spelling"), F.col("_bkey")))
        .drop("_bkey", "brand_key", "brand_spelling")
    )


def _catalog_rows(product_map: DataFrame) -> DataFrame:
    return product_map.select(
        norm_key("sku").alias("sku"),
        norm_key("asin").alias("asin"),
        F.col("brand").alias("raw_brand"),
        "product_name",
        "status",
        "_loaded_at",
    ).where(F.col("sku").isNotNull())


def dim_product(product_map: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Current catalog row per SKU key, brand canonicalised, with version counts."""
    rows = _catalog_rows(product_map)
    cur = rows.groupBy("sku").agg(
        F.max_by(
            F.struct("asin", "raw_brand", "product_name", "status"),
            F.struct("_loaded_at", "status", "product_name", "asin"),
        ).alias("c"),
        F.count_distinct("_loaded_at").alias("versions"),
        F.min("_loaded_at").alias("first_loaded_at"),
        F.max("_loaded_at").alias("last_loaded_at"),
    )
    cur = cur.select(
        "sku",
        F.col("c.asin").alias("asin"),
        F.col("c.raw_brand").alias("raw_brand"),
        F.col("c.product_name").alias("product_name"),
        F.col("c.status").alias("status"),
        "versions",
        "first_loaded_at",
        "last_loaded_at",
    )
    cur = canonical_brand(cur, "raw_brand", prefixes)
    return cur.select(
        sha256_hex("sku").alias("product_key"),
        *[c for c in DIM_PRODUCT_COLUMNS if c != "product_key"],
    )


def product_history(product_map: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Type-2 history of the catalog: one row per SKU key and delivery time.

    ``valid_from`` is the delivery time, ``valid_to`` the next delivery of the
    same key (exclusive, null for the current row), ``is_current`` marks the
    latest. The window is partitioned by SKU, whose history is short.
    """
    rows = _catalog_rows(product_map)
    per_load = rows.groupBy("sku", "_loaded_at").agg(
        F.max(F.struct("status", "product_name", "asin", "raw_brand")).alias("c")
    )
    w = Window.partitionBy("sku").orderBy("_loaded_at")
    hist = per_load.select(
        "sku",
        F.col("c.asin").alias("asin"),
        F.col("c.raw_brand").alias("raw_brand"),
        F.col("c.product_name").alias("product_name"),
        F.col("c.status").alias("status"),
        F.col("_loaded_at").alias("valid_from"),
        F.lead("_loaded_at").over(w).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())
    hist = canonical_brand(hist, "raw_brand", prefixes)
    return hist.select(
        sha256_hex("sku").alias("product_key"),
        "sku",
        "asin",
        "brand",
        "product_name",
        "status",
        "valid_from",
        "valid_to",
        "is_current",
    )


def dim_brand(product_map: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Exactly one row per brand key, however the catalog spells it."""
    catalog_brands = product_map.select(F.trim("brand").alias("spelling")).where(
        F.col("spelling").isNotNull() & (F.col("spelling") != "")
    )
    keys = (
        catalog_brands.select(F.upper("spelling").alias("brand_key"))
        .unionByName(
            prefixes.where(F.col("brand").isNotNull()).select(
                F.upper(F.trim("brand")).alias("brand_key")
            )
        )
        .where(F.col("brand_key") != "")
        .distinct()
    )
    spellings = catalog_brands.groupBy(F.upper("spelling").alias("brand_key")).agg(
        F.count_distinct("spelling").alias("spellings")
    )
    skus = (
        dim_product(product_map, prefixes)
        .where(F.col("brand").isNotNull())
        .groupBy(F.upper("brand").alias("brand_key"))
        .agg(F.count_distinct("sku").alias("skus"))
    )
    pref = (
        prefixes.where(F.col("brand").isNotNull())
        .groupBy(F.upper(F.trim("brand")).alias("brand_key"))
        .agg(
            F.array_join(F.array_sort(F.collect_set("prefix")), "|").alias("prefixes"),
            F.min("brand").alias("brand_spelling"),
        )
    )
    out = keys.join(spellings, "brand_key", "left").join(skus, "brand_key", "left").join(
        pref, "brand_key", "left"
    )
    return out.select(
        sha256_hex("brand_key").alias("brand_key"),
        F.coalesce("brand_spelling", "brand_key").alias("brand"),
        F.coalesce("spellings", F.lit(0)).cast("bigint").alias("spellings"),
        F.coalesce("skus", F.lit(0)).cast("bigint").alias("skus"),
        "prefixes",
    )


def asin_holders(products: DataFrame) -> DataFrame:
    """Number of current catalog SKUs holding each non-null ASIN."""
    return (
        products.where(F.col("asin").isNotNull())
        .groupBy("asin")
        .agg(F.count_distinct("sku").alias("asin_skus"))
    )


BRIDGE_COLUMNS = [
    "identifier_type",
    "identifier_value",
    "canonical_sku",
    "brand",
    "match_method",
    "product_score",
    "brand_score",
    "is_approved",
    "valid_from",
    "valid_to",
]


def identifier_bridge(product_map: DataFrame, aliases: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Every identifier value that can name a product, with method, scores and approval."""
    products = dim_product(product_map, prefixes)
    nodate = F.lit(None).cast("date")

    sku_rows = products.select(
        F.lit("SKU").alias("identifier_type"),
        F.col("sku").alias("identifier_value"),
        F.col("sku").alias("canonical_sku"),
        "brand",
        F.lit("SKU_EXACT").alias("match_method"),
        F.lit(100).alias("product_score"),
        F.lit(100).alias("brand_score"),
        F.lit(True).alias("is_approved"),
        nodate.alias("valid_from"),
        nodate.alias("valid_to"),
    )

    a = aliases.select(
        norm_key("alias_sku").alias("identifier_value"),
        norm_key("canonical_sku").alias("canonical_sku"),
        "valid_from",
        "valid_to",
        F.col("approved_by").isNotNull().alias("is_approved"),
    )
    pb = products.select(F.col("sku").alias("_psku"), F.col("brand").alias("_pbrand"))
    a = a.join(pb, a["canonical_sku"] == pb["_psku"], "left")
    alias_rows = a.select(
        F.lit("ALIAS").alias("identifier_type"),
        "identifier_value",
        "canonical_sku",
        F.col("_pbrand").alias("brand"),
        F.when(F.col("is_approved"), "ALIAS_APPROVED").otherwise("ALIAS_UNAPPROVED").alias(
            "match_method"
        ),
        F.when(F.col("is_approved"), 95).otherwise(0).alias("product_score"),
        F.when(F.col("is_approved"), 100).otherwise(0).alias("brand_score"),
        "is_approved",
        "valid_from",
        "valid_to",
    )

    holders = asin_holders(products)
    p = products.where(F.col("asin").isNotNull()).join(holders, "asin")
    unique = F.col("asin_skus") == 1
    asin_rows = p.select(
        F.lit("ASIN").alias("identifier_type"),
        F.col("asin").alias("identifier_value"),
        F.col("sku").alias("canonical_sku"),
        "brand",
        F.when(unique, "ASIN_EXACT").otherwise("ASIN_CONFLICT").alias("match_method"),
        F.when(unique, 100).otherwise(0).alias("product_score"),
        F.when(unique, 100).otherwise(0).alias("brand_score"),
        unique.alias("is_approved"),
        nodate.alias("valid_from"),
        nodate.alias("valid_to"),
    )

    prefix_rows = prefixes.select(
        F.lit("PREFIX").alias("identifier_type"),
        norm_key("prefix").alias("identifier_value"),
        F.lit(None).cast("string").alias("canonical_sku"),
        "brand",
        F.lit("BRAND_PREFIX").alias("match_method"),
        F.lit(0).alias("product_score"),
        F.lit(60).alias("brand_score"),
        F.lit(True).alias("is_approved"),
        nodate.alias("valid_from"),
        nodate.alias("valid_to"),
    )
    return (
        sku_rows.unionByName(alias_rows)
        .unionByName(asin_rows)
        .unionByName(prefix_rows)
        .distinct()
        .select(*BRIDGE_COLUMNS)
    )


def alias_sheet_validation(aliases: DataFrame, product_map: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Alias rows with a problem, first match: inverted window, overlap, unapproved,
    alias shadowing a real SKU, unknown target."""
    a = aliases.select(
        norm_key("alias_sku").alias("alias_sku"),
        norm_key("canonical_sku").alias("canonical_sku"),
        "valid_from",
        "valid_to",
        "approved_by",
    ).withColumn("_rid", F.monotonically_increasing_id())
    b = a.select(
        F.col("alias_sku").alias("_oa"),
        F.col("canonical_sku").alias("_oc"),
        F.col("valid_from").alias("_of"),
        F.col("valid_to").alias("_ot"),
    )
    overlap_cond = (
        (a["alias_sku"] == b["_oa"])
        & ~a["canonical_sku"].eqNullSafe(b["_oc"])
        & (F.col("_ot").isNull() | (F.col("valid_from") <= F.col("_ot")))
        & (F.col("valid_to").isNull() | (F.col("_of") <= F.col("valid_to")))
    )
    overlapping = (
        a.join(b, overlap_cond, "left_semi").select("_rid").withColumn("_overlap", F.lit(True))
    )
    skus = dim_product(product_map, prefixes).select(F.col("sku").alias("_dsku"))
    shadow = skus.withColumnRenamed("_dsku", "_shadow_sku")
    target = skus.withColumnRenamed("_dsku", "_target_sku")
    j = (
        a.join(overlapping, "_rid", "left")
        .join(shadow, a["alias_sku"] == shadow["_shadow_sku"], "left")
        .join(target, a["canonical_sku"] == target["_target_sku"], "left")
    )
    problem = (
        F.when(F.col("valid_to") < F.col("valid_from"), "INVERTED_WINDOW")
        .when(F.col("_overlap"), "OVERLAP")
        .when(F.col("approved_by").isNull(), "UNAPPROVED")
        .when(F.col("_shadow_sku").isNotNull(), "SHADOWS_SKU")
        .when(F.col("_target_sku").isNull(), "UNKNOWN_TARGET")
    )
    return (
        j.withColumn("problem", problem)
        .where(F.col("problem").isNotNull())
        .select("alias_sku", "canonical_sku", "valid_from", "valid_to", "problem")
    )
