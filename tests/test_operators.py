"""Operators on small hand-built rows, checked against brute-force Python."""

from __future__ import annotations

import datetime as dt
import decimal
import random

from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from marginlane.functions import grade, norm_key, parse_decimal, parse_feed_date
from marginlane.operators.common import smallest_k_joined, union_all
from marginlane.operators.intervals import segment_lookup
from marginlane.operators.staging import earliest_per_key


def test_feed_date_formats(spark):
    texts = ["2026-04-01", " 04/01/2026 ", "2026-04-01 13:45:00", "2026-02-30", "N/A", "", None, "13/01/2026"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.d for r in df.select(parse_feed_date("t").alias("d")).collect()]
    april = dt.date(2026, 4, 1)
    assert got == [april, april, april, None, None, None, None, None]


def test_decimal_and_key_normal_form(spark):
    df = spark.createDataFrame(
        [("1,234.50", " ab-1 "), ("-0.07", ""), ("abc", None), ("", "Zx")], "m string, k string"
    )
    rows = df.select(parse_decimal("m").alias("m"), norm_key("k").alias("k")).collect()
    assert [r.m for r in rows] == [decimal.Decimal("1234.50"), decimal.Decimal("-0.07"), None, None]
    assert [r.k for r in rows] == ["AB-1", None, None, "ZX"]


def test_grades(spark):
    df = spark.createDataFrame([(100.0,), (95.0,), (94.9,), (80.0,), (50.0,), (49.0,)], "s double")
    assert [r.g for r in df.select(grade("s").alias("g")).collect()] == ["A", "A", "B", "B", "C", "F"]


def test_earliest_copy_wins(spark):
    t = dt.datetime
    rows = [
        ("S1", 1, "late", t(2026, 5, 2)),
        ("S1", 1, "early", t(2026, 5, 1)),
        ("S1", 2, "other", t(2026, 5, 3)),
        ("S1", 2, "other", t(2026, 5, 3)),  # exact copy
        ("S2", 1, "same text", t(2026, 5, 1)),
    ]
    schema = StructType(
        [
            StructField("settlement_id", StringType()),
            StructField("source_row", IntegerType()),
            StructField("v", StringType()),
            StructField("_loaded_at", TimestampType()),
        ]
    )
    out = earliest_per_key(spark.createDataFrame(rows, schema), ["settlement_id", "source_row"])
    got = sorted((r.settlement_id, r.source_row, r.v) for r in out.collect())
    assert got == [("S1", 1, "early"), ("S1", 2, "other"), ("S2", 1, "same text")]


def _brute_segments(sheet, pick):
    """Day-by-day value of each key over 2026 under the pick rule."""
    out = {}
    day0 = dt.date(2026, 1, 1)
    for i in range(365):
        d = day0 + dt.timedelta(days=i)
        for k in {s[0] for s in sheet}:
            vals = [v for kk, v, f, t in sheet if kk == k and f is not None and f <= d and (t is None or d <= t)]
            if vals:
                out[(k, d)] = min(vals) if pick == "min" else max(vals)
    return out


def test_segment_lookup_matches_day_by_day(spark):
    rng = random.Random(7)
    d0 = dt.date(2026, 1, 1)
    sheet = []
    for k in ("A", "B", "C"):
        for _ in range(4):
            f = d0 + dt.timedelta(days=rng.randrange(0, 300))
            t = None if rng.random() < 0.3 else f + dt.timedelta(days=rng.randrange(0, 80))
            sheet.append((k, rng.randrange(1, 9), f, t))
    sheet.append(("C", 5, None, None))  # no start date: ignored
    schema = StructType(
        [
            StructField("k", StringType()),
            StructField("v", IntegerType()),
            StructField("valid_from", DateType()),
            StructField("valid_to", DateType()),
        ]
    )
    for pick in ("min", "max"):
        segs = segment_lookup(spark.createDataFrame(sheet, schema), "k", "v", pick=pick).collect()
        got = {}
        for s in segs:
            d = s.seg_from
            end = s.seg_to or dt.date(2026, 12, 31)
            while d <= end and d.year == 2026:
                assert (s.k, d) not in got, "segments overlap"
                got[(s.k, d)] = s.v
                d += dt.timedelta(days=1)
        assert got == _brute_segments(sheet, pick)


def _brute_round(rows):
    """Largest-remainder rounding of (key, amount) rows to cents, as the allocation rule states."""
    cents = {k: decimal.Decimal(repr(a)) * 100 for k, a in rows}
    floors = {k: int(c.to_integral_value(rounding=decimal.ROUND_FLOOR)) for k, c in cents.items()}
    total = sum(decimal.Decimal(repr(a)) for _, a in rows)
    target = int((total * 100).to_integral_value(rounding=decimal.ROUND_HALF_UP))
    residual = target - sum(floors.values())
    order = sorted(cents, key=lambda k: (-(cents[k] - floors[k]), k))
    n = len(rows)
    out = {}
    for i, k in enumerate(order):
        out[k] = floors[k] + residual // n + (1 if i < residual % n else 0)
    return out


def test_smallest_k_joined_matches_brute_force(spark):
    rng = random.Random(7)
    rows = []
    # one hot group holding most rows, several small ones, repeated values and nulls
    for _ in range(3000):
        rows.append(("hot", f"v{rng.randint(0, 900):04d}"))
    for g in ("a", "b", "c"):
        for _ in range(rng.randint(1, 5)):
            rows.append((g, rng.choice(["x", "y", "y", None, "z"])))
    rows.append(("only_null", None))
    rows.append((None, "n1"))
    rows.append((None, "n0"))
    df = spark.createDataFrame(rows, "g string, v string")
    got = {r.g: r.v for r in smallest_k_joined(df, ["g"], "v", 3, salts=16).collect()}
    expected = {}
    for g in {g for g, _ in rows}:
        vals = sorted({v for gg, v in rows if gg == g and v is not None})
        if vals:
            expected[g] = "|".join(vals[:3])
    assert got == expected


def test_union_all_keeps_every_row(spark):
    frames = [spark.createDataFrame([(i, j) for j in range(i)], "i int, j int") for i in range(1, 8)]
    got = sorted(tuple(r) for r in union_all(frames).collect())
    assert got == sorted((i, j) for i in range(1, 8) for j in range(i))


def test_equal_rows_are_numbered_over_many_tasks(spark):
    from marginlane.operators.ranking import number_in_order

    df = spark.range(50_000).selectExpr("IF(id % 5 = 0, NULL, 'g') AS g", "0.5D AS rem", "lpad(id * 7919 % 50000, 5, '0') AS k")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # the table is small
    try:
        found = number_in_order(df, "g", [F.desc("rem"), F.asc("k")], "numbered-for-test")
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert found.select(F.spark_partition_id()).distinct().count() > 1
    rows = found.collect()
    for g in (None, "g"):
        own = sorted((r for r in rows if r.g == g), key=lambda r: r.k)
        assert [r.place for r in own] == list(range(len(own))) and {r["count"] for r in own} == {len(own)}


def test_key_paths_of_any_nesting_and_spelling(spark):
    import json

    from marginlane.operators.payloads import paths_of

    deep = {"a": {"b c": {"`d`: <x>": [{"no": 1}, 2], "e": None}, "": True}, "DECIMAL(1,2)": 1.25, "n": 3, "o": {}, "p.q": "x", "r": [], "s": [[1]]}
    shape = spark.createDataFrame([(json.dumps(deep),)], "j string").select(F.schema_of_variant(F.parse_json("j"))).first()[0]
    assert dict(paths_of(shape)) == {
        "a": "object", "a.b c": "object", "a.b c.`d`: <x>": "array", "a.b c.e": "null", "a.": "boolean",
        "DECIMAL(1,2)": "number", "n": "number", "o": "object", "p.q": "string", "r": "array", "s": "array",
    }
