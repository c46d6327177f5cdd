"""Identity resolution: settlement lines to canonical SKU and brand.

Ladder, first hit wins, on the line's normalised SKU:

1. catalog SKU                                   SKU_EXACT       100 / 100
2. approved alias valid on the posted date       ALIAS_APPROVED   95 / 100
3. first '-' token equals a brand prefix         BRAND_PREFIX      0 /  60
4. nothing                                       UNRESOLVED        0 /   0

Plan shape: the settlement side is joined once to each lookup, and each
lookup has at most one match per line (the alias sheet is pre-cut into
non-overlapping segments), so no line is multiplied and no per-line regroup
is needed. Everything a downstream control needs about the matched product
(brand, current ASIN and how many SKUs share it) is attached to the lookup
tables before the join, on the small side. Lines without a SKU get a unique,
never-matching join key, so they spread over all shuffle partitions instead
of piling into the partition of the null key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginlane.functions import SOLD_TYPES, first_token, grade, norm_key, zero_if_null
from marginlane.operators.catalog import asin_holders
from marginlane.operators.common import attach_one_row

IDENTITY_COLUMNS = [
    "settlement_id",
    "source_row",
    "transaction_type",
    "posted_date",
    "raw_sku",
    "canonical_sku",
    "brand",
    "match_method",
    "product_score",
    "brand_score",
    "product_grade",
    "brand_grade",
    "needs_review",
]

# Version of the rules that resolve identity and attach costs; written with every fact they produce.
RULE_VERSION = "1"


def product_lookup(products: DataFrame) -> DataFrame:
    """SKU → brand, current ASIN and the number of catalog SKUs sharing that ASIN."""
    h = asin_holders(products)
    return products.join(h, "asin", "left").select(
        "sku", "brand", "asin", F.coalesce("asin_skus", F.lit(0)).alias("asin_skus")
    )


def resolve_identity(
    silver: DataFrame, products: DataFrame, alias_segs: DataFrame, prefixes: DataFrame
) -> DataFrame:
    """All silver columns plus ``raw_sku, canonical_sku, brand, match_method, scores,
    grades, needs_review, canonical_asin, canonical_asin_skus``."""
    look = product_lookup(products)
    p = look.select(
        F.col("sku").alias("_psku"),
        F.col("brand").alias("_pbrand"),
        F.col("asin").alias("_pasin"),
        F.col("asin_skus").alias("_pasin_skus"),
    )
    seg = alias_segs.join(
        look.select(
            F.col("sku").alias("canonical_sku"),
            F.col("brand").alias("_abrand"),
            F.col("asin").alias("_aasin"),
            F.col("asin_skus").alias("_aasin_skus"),
        ),
        "canonical_sku",
        "left",
    ).select(
        F.col("alias_sku").alias("_alias"),
        F.col("seg_from").alias("_af"),
        F.col("seg_to").alias("_at"),
        F.col("canonical_sku").alias("_acanon"),
        "_abrand",
        "_aasin",
        "_aasin_skus",
    )
    # The prefix sheet is small in practice, but its size is not bounded by
    # anything; adaptive execution broadcasts it only once it is measured.
    # Prefixes that differ only in case or blanks are one; the latest in force names the brand.
    pre = prefixes.groupBy(norm_key("prefix").alias("_prefix")).agg(
        F.max_by("brand", F.struct("effective_from", "brand")).alias("_prebrand")
    )

    s = silver.withColumn(
        "_jk",
        F.coalesce(
            F.col("sku"),
            F.concat(F.lit("\u0000"), F.col("settlement_id"), F.lit(":"), F.col("source_row").cast("string")),
        ),
    )
    day = F.col("posted_date")
    j = (
        s.join(p, s["_jk"] == p["_psku"], "left")
        .join(
            seg,
            (F.col("_jk") == F.col("_alias"))
            & (day >= F.col("_af"))
            & (F.col("_at").isNull() | (day <= F.col("_at"))),
            "left",
        )
        .join(pre, first_token(F.col("sku")) == pre["_prefix"], "left")
    )
    exact = F.col("_psku").isNotNull()
    alias = F.col("_acanon").isNotNull()
    prefix = F.col("_prefix").isNotNull()
    method = (
        F.when(exact, "SKU_EXACT")
        .when(alias, "ALIAS_APPROVED")
        .when(prefix, "BRAND_PREFIX")
        .otherwise("UNRESOLVED")
    )
    pscore = F.when(exact, 100).when(alias, 95).otherwise(0)
    bscore = F.when(exact | alias, 100).when(prefix, 60).otherwise(0)
    out = j.select(
        *[F.col(c) for c in silver.columns],
        F.col("sku").alias("raw_sku"),
        F.when(exact, F.col("_psku")).when(alias, F.col("_acanon")).alias("canonical_sku"),
        F.when(exact, F.col("_pbrand"))
        .when(alias, F.col("_abrand"))
        .when(prefix, F.col("_prebrand"))
        .alias("brand"),
        method.alias("match_method"),
        pscore.alias("product_score"),
        bscore.alias("brand_score"),
        F.when(exact, F.col("_pasin")).when(alias, F.col("_aasin")).alias("canonical_asin"),
        F.when(exact, F.col("_pasin_skus"))
        .when(alias, F.col("_aasin_skus"))
        .alias("canonical_asin_skus"),
    )
    return out.withColumns(
        {
            "product_grade": grade("product_score"),
            "brand_grade": grade("brand_score"),
            "needs_review": (F.col("product_score") < 95) | (F.col("brand_score") < 80),
        }
    )


def identity_resolved(resolved: DataFrame) -> DataFrame:
    return resolved.select(*IDENTITY_COLUMNS)


def sold_in_period(resolved: DataFrame, start: str, end: str) -> DataFrame:
    """Order and Refund lines posted inside the inclusive period."""
    return resolved.where(
        F.col("transaction_type").isin(*SOLD_TYPES)
        & F.col("posted_date").between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    )


def net_sales_col() -> F.Column:
    return zero_if_null("product_sales") + zero_if_null("promotional_rebates")


def exception_type() -> F.Column:
    """First identity exception that applies to a sold line, else null."""
    return (
        F.when(F.col("raw_sku").isNull(), "NULL_SKU")
        .when(F.col("match_method") == "UNRESOLVED", "UNRESOLVED")
        .when(F.col("match_method") == "BRAND_PREFIX", "PREFIX_ONLY")
        .when(F.col("canonical_asin_skus") > 1, "CONFLICTING_ASIN")
        .when(F.col("canonical_sku").isNotNull() & F.col("canonical_asin").isNull(), "MISSING_ASIN")
    )


def identity_exceptions(resolved: DataFrame) -> DataFrame:
    """Sold lines (all dates) whose identity is not publishable, first exception only."""
    sold = resolved.where(F.col("transaction_type").isin(*SOLD_TYPES))
    return (
        sold.withColumn("exception_type", exception_type())
        .where(F.col("exception_type").isNotNull())
        .select(
            "settlement_id",
            "source_row",
            "exception_type",
            "raw_sku",
            "canonical_sku",
            "brand",
            "posted_date",
            net_sales_col().alias("net_sales"),
            F.col("canonical_asin"),
        )
    )


def identity_exception_rollup(exceptions: DataFrame) -> DataFrame:
    """Exceptions per type and identifier, with the SKUs and brands they touch.

    The SKU and brand lists are sorted distinct sets built by a partial
    aggregate, so their size is bounded by the distinct catalog SKUs and
    brands behind an identifier, never by the number of lines.
    """
    asin_type = F.col("exception_type").isin("CONFLICTING_ASIN", "MISSING_ASIN")
    e = exceptions.withColumn(
        "identifier", F.when(asin_type, F.col("canonical_asin")).otherwise(F.col("raw_sku"))
    ).withColumn("_asin_type", asin_type)
    return e.groupBy("exception_type", "identifier").agg(
        F.coalesce(F.array_join(F.array_sort(F.collect_set("canonical_sku")), "|"), F.lit("")).alias(
            "affected_skus"
        ),
        F.coalesce(F.array_join(F.array_sort(F.collect_set("brand")), "|"), F.lit("")).alias(
            "affected_brands"
        ),
        F.count(F.lit(1)).alias("rows"),
        F.sum("net_sales").alias("net_sales"),
        F.when(F.max("_asin_type"), "marketplace").otherwise("catalog").alias("owner"),
        F.lit("OPEN").alias("status"),
    )


COVERAGE_DEFINITIONS = [
    # dimension, match_method, grade, score: the nine fixed coverage rows.
    ("product", "exact_canonical_sku", "A", 100),
    ("product", "approved_sku_alias", "A", 95),
    ("product", "unresolved", "F", 0),
    ("brand", "approved_product_mapping", "A", 100),
    ("brand", "prefix_inference", "C", 60),
    ("brand", "unresolved", "F", 0),
    ("asin_attribute", "unique_enriched_from_sku", "B", 90),
    ("asin_attribute", "conflicting_asin", "F", 0),
    ("asin_attribute", "missing", "F", 0),
]


def identity_coverage(resolved: DataFrame, start: str, end: str) -> DataFrame:
    """Share of sold lines and net sales by identity method for three dimensions.

    Each line contributes one row per dimension (an ``inline`` of three
    structs), then a single grouped aggregate counts them; the nine fixed rows
    are joined in afterwards so methods with no lines still appear.
    """
    spark = resolved.sparkSession
    sold = sold_in_period(resolved, start, end)
    product_m = (
        F.when(F.col("match_method") == "SKU_EXACT", "exact_canonical_sku")
        .when(F.col("match_method") == "ALIAS_APPROVED", "approved_sku_alias")
        .otherwise("unresolved")
    )
    brand_m = (
        F.when(F.col("canonical_sku").isNotNull(), "approved_product_mapping")
        .when(F.col("match_method") == "BRAND_PREFIX", "prefix_inference")
        .otherwise("unresolved")
    )
    asin_m = (
        F.when(F.col("canonical_sku").isNull() | F.col("canonical_asin").isNull(), "missing")
        .when(F.col("canonical_asin_skus") == 1, "unique_enriched_from_sku")
        .otherwise("conflicting_asin")
    )
    per_dim = sold.select(
        net_sales_col().alias("ns"),
        F.inline(
            F.array(
                F.struct(F.lit("product").alias("dimension"), product_m.alias("match_method")),
                F.struct(F.lit("brand").alias("dimension"), brand_m.alias("match_method")),
                F.struct(F.lit("asin_attribute").alias("dimension"), asin_m.alias("match_method")),
            )
        ),
    )
    counts = per_dim.groupBy("dimension", "match_method").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("ns").alias("net_sales"),
        F.sum(F.abs("ns")).alias("abs_ns"),
    )
    defs = spark.createDataFrame(
        COVERAGE_DEFINITIONS, "dimension string, match_method string, confidence_grade string, confidence_score int"
    )
    j = defs.join(counts, ["dimension", "match_method"], "left").select(
        "dimension",
        "match_method",
        "confidence_grade",
        "confidence_score",
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("net_sales", F.lit(0.0)).alias("net_sales"),
        F.coalesce("abs_ns", F.lit(0.0)).alias("abs_ns"),
    )
    totals = j.groupBy("dimension").agg(
        F.sum("rows").alias("_trows"), F.sum("abs_ns").alias("_tabs")
    )
    j = j.join(F.broadcast(totals), "dimension")
    return j.select(
        "dimension",
        "match_method",
        "confidence_grade",
        "confidence_score",
        "rows",
        F.when(F.col("_trows") == 0, F.lit(None).cast("double"))
        .otherwise(100.0 * F.col("rows") / F.col("_trows"))
        .alias("row_pct"),
        "net_sales",
        F.when(F.col("_tabs") == 0, F.lit(None).cast("double"))
        .otherwise(100.0 * F.col("abs_ns") / F.col("_tabs"))
        .alias("net_sales_pct"),
        F.when(F.col("confidence_grade").isin("A", "B"), "publish")
        .when(F.col("confidence_grade") == "C", "review")
        .otherwise("block")
        .alias("control_action"),
    )


def identity_quality(resolved: DataFrame) -> DataFrame:
    """Sold lines and sales per method, grade, review flag, marketplace and month,
    with the share of the grand total of absolute net sales.

    The grand total is a one-row aggregate joined back by broadcast, never a
    window without partition keys.
    """
    sold = resolved.where(F.col("transaction_type").isin(*SOLD_TYPES)).withColumn(
        "_ns", net_sales_col()
    )
    keys = [
        "transaction_type",
        "match_method",
        "product_grade",
        "brand_grade",
        "needs_review",
        "marketplace",
        "month",
    ]
    g = sold.withColumn("month", F.date_format("posted_date", "yyyy-MM")).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("_ns").alias("net_sales"),
        F.sum(F.abs("_ns")).alias("abs_net_sales"),
    )
    total = g.agg(F.sum("abs_net_sales").alias("_total"))
    return attach_one_row(g, total).select(
        *keys,
        "rows",
        "net_sales",
        "abs_net_sales",
        F.when(F.col("_total") == 0, F.lit(None).cast("double"))
        .otherwise(F.col("abs_net_sales") / F.col("_total"))
        .alias("share_of_abs_net_sales"),
    )


def gate_measures(start: str, end: str) -> dict[str, F.Column]:
    """What each line adds to the sums that the gate rests on; null outside its scope."""
    scope = F.col("transaction_type").isin(*SOLD_TYPES) & F.col("posted_date").between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    amount = F.abs(net_sales_col())
    unresolved = F.col("canonical_sku").isNull()
    conflicted = F.coalesce(exception_type() == "CONFLICTING_ASIN", F.lit(False))
    provisional = F.col("canonical_sku").isNotNull() & (F.col("product_score") < 95)
    measures = {
        "rows": F.lit(1),
        "unresolved_rows": unresolved.cast("int"),
        "conflicted_rows": conflicted.cast("int"),
        "_unres": F.when(unresolved, amount).otherwise(0.0),
        "_prov": F.when(provisional, amount).otherwise(0.0),
        "_total": amount,
    }
    return {name: F.when(scope, value) for name, value in measures.items()}


def identity_gate(resolved: DataFrame, start: str, end: str) -> DataFrame:
    """One-row gate: FAIL when unresolved or conflicted sales exceed their limits."""
    return gate_from_sums(resolved.agg(*(F.sum(c).alias(n) for n, c in gate_measures(start, end).items())))


def gate_from_sums(g: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The gate from one row with the sums of ``gate_measures``, and the columns to ``keep``."""
    g = g.withColumns({c: F.coalesce(c, F.lit(0)) for c in ("rows", "unresolved_rows", "conflicted_rows")})
    tot = F.col("_total")
    g = g.select(
        "rows",
        "unresolved_rows",
        "conflicted_rows",
        F.when(tot.isNull() | (tot == 0), F.lit(None).cast("double"))
        .otherwise(F.col("_unres") / tot)
        .alias("unresolved_share"),
        F.when(tot.isNull() | (tot == 0), F.lit(None).cast("double"))
        .otherwise(F.col("_prov") / tot)
        .alias("provisional_share"),
        tot.alias("_total"),
        *(c for c in keep if c != "_total"),
    )
    fail = (
        (F.col("rows") == 0)
        | F.col("_total").isNull()
        | (F.col("_total") == 0)
        | (F.col("unresolved_rows") > 0)
        | (F.col("conflicted_rows") > 0)
        | (F.col("unresolved_share") > 0.001)
        | (F.col("provisional_share") > 0.005)
    )
    return g.select(
        "rows",
        "unresolved_rows",
        "conflicted_rows",
        "unresolved_share",
        "provisional_share",
        F.when(fail, "FAIL").otherwise("PASS").alias("status"),
        *keep,
    )
