"""Cost layers, stock roll-forward and refund cohorts on short tables made up for the tests."""

from __future__ import annotations

import random
from datetime import date, timedelta
from decimal import Decimal

from marginlane.operators.as_of import calendar_of, totals_as_of
from marginlane.operators.cost_layers import fifo_landed_cogs
from marginlane.operators.inventory import inventory_rollforward

PO = "canonical_sku string, po_date date, _source_file string, source_row bigint, qty decimal(18,4), sellable_units decimal(18,4), total_cost decimal(18,4)"
SOLD = "canonical_sku string, transaction_type string, posted_date date, quantity int"


def test_layers_equal_a_count_of_single_units(spark):
    r = random.Random(4)
    day = lambda: date(2026, 1, 1) + timedelta(r.randrange(200))
    skus = [f"S{i}" for i in range(40)]
    bought = [(r.choice(skus[:35]), day(), "f", i, Decimal(1), Decimal(r.randint(0, 9)), r.choice([None, *map(Decimal, range(1, 60))])) for i in range(400)]
    sold = [(s := r.choice(skus), t := r.choice(["Order", "Order", "Refund"]), r.choice([None, *[day() for _ in range(20)]]), r.randint(1, 6) * (1 if t == "Order" else -1)) for _ in range(700)]
    start, end = date(2026, 4, 1), date(2026, 6, 30)
    profit = spark.createDataFrame([(s, 1.0) for s in skus], "canonical_sku string, landed_cogs double")
    found = fifo_landed_cogs(spark.createDataFrame(sold, SOLD), spark.createDataFrame(bought, PO), profit, str(start), str(end))
    for x in found.collect():
        units = []
        for sku, on, _, _, _, n, cost in sorted((b for b in bought if b[0] == x.canonical_sku and b[1] <= end and b[5] > 0 and b[6] is not None), key=lambda b: (b[1], b[3])):
            units += [float(cost) / int(n)] * int(n)
        up_to = lambda last: max(0, sum(q for s, _, d, q in sold if s == x.canonical_sku and d is not None and d <= last))
        before, after = up_to(start - timedelta(1)), up_to(end)
        cogs = sum(units[:after]) - sum(units[:before]) if units else None
        want = (cogs, max(0, after - len(units)), len(units[after:]), sum(units[after:]))
        got = (x.fifo_cogs, x.short_units, x.remaining_units, x.remaining_value)
        assert all(a == b or abs(a - b) < 1e-6 for a, b in zip(got, want)), (x, want)


def test_running_totals_stand_until_the_next_change(spark):
    rows = spark.createDataFrame([("a", date(2026, 1, 5), 1), ("a", date(2026, 1, 31), 2), ("a", date(2026, 4, 2), 4), ("b", date(2026, 6, 1), 8), ("a", None, 16)], "k string, d date, n bigint")
    ends = calendar_of(spark.createDataFrame([(date(2026, m, 28),) for m in (1, 2, 3, 4)], "e date"), "e")
    show = lambda df: sorted((r.as_of.month, r.k, r.n) for r in df.collect())
    assert show(totals_as_of(rows, "k", "d", ends, ["n"])) == [(1, "a", 1), (2, "a", 3), (3, "a", 3), (4, "a", 7)]
    assert show(totals_as_of(rows, "k", "d", ends, ["n"], restart="quarter")) == [(1, "a", 1), (2, "a", 3), (3, "a", 3), (4, "a", 4)]


def test_stock_rolls_from_snapshot_to_snapshot(spark):
    stock = [(date(2026, 1, 31), "A", 10, 1, 0, 0), (date(2026, 2, 28), "A", 12, 0, 0, 5), (date(2026, 3, 31), "B", 1, 0, 0, 0)]
    inv = spark.createDataFrame(stock, "snapshot_date date, canonical_sku string, fulfillable bigint, reserved bigint, unfulfillable bigint, inbound bigint")
    po = [("A", date(2026, 1, 31), "f", 1, Decimal(1), Decimal(9), Decimal(18)), ("A", date(2026, 2, 1), "f", 2, Decimal(1), Decimal(6), Decimal(12)), ("C", date(2026, 3, 2), "f", 3, None, None, None), ("A", date(2026, 5, 1), "f", 4, Decimal(1), Decimal(1), Decimal(1))]
    sold = [("A", "Order", date(2026, 2, 28), 3), ("A", "Refund", date(2026, 2, 3), -1), ("A", "Order", None, 50), (None, "Order", date(2026, 2, 3), 50), ("A", "Adjustment", date(2026, 2, 3), 50)]
    found = inventory_rollforward(inv, spark.createDataFrame(sold, SOLD), spark.createDataFrame(po, PO)).collect()
    assert sorted((r.snapshot_date.month, *r[1:]) for r in found) == [
        (2, "A", 11, 6.0, 2, 17, 2.0, 4.0),
        (3, "A", 17, 0.0, 0, 0, -17.0, -34.0),
        (3, "B", 0, 0.0, 0, 1, 1.0, None),
        (3, "C", 0, 0.0, 0, 0, 0.0, None),
    ]
