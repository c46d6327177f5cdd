"""Exact shard sizes, gapless slots, nothing lost, and draws that follow the hypergeometric distribution."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from marginlane.llm.uniform_shards import hits_drawn, shard_uniformly


@pytest.mark.parametrize("total, hits, draws", [(50, 20, 15), (9, 8, 5), (10_000, 600, 5_000)])
def test_draws_follow_the_distribution(spark, total, hits, draws):
    n = 20_000
    chance = (F.col("id") + 0.5) / n  # evenly spread, so each number comes as often as it should
    drawn = hits_drawn(*(F.lit(x).cast("bigint") for x in (total, hits, draws)), chance)
    found = Counter(r.k for r in spark.range(n).select(drawn.alias("k")).collect())
    for k in range(max(0, draws + hits - total), min(hits, draws) + 1):
        expected = n * math.comb(hits, k) * math.comb(total - hits, draws - k) / math.comb(total, draws)
        assert abs(found[k] - expected) <= 1.01


@pytest.mark.parametrize("partitions, rows, shards", [(1, 10, 3), (7, 1_000, 16), (70, 500, 4), (3, 2, 5)])
def test_shards_are_even_and_whole(spark, partitions, rows, shards):
    docs = spark.range(0, rows, 1, partitions).select(F.col("id").alias("doc_id"), F.lit(None).cast("string").alias("text"), F.lit("x").alias("shard"))
    found = shard_uniformly(docs, shards=shards, rows_per_task=40).collect()
    assert sorted(r.doc_id for r in found) == list(range(rows))
    assert {r._input_2_shard for r in found} == {"x"}
    held = {}
    for r in found:
        held.setdefault(r.shard, []).append(r.slot)
    sizes = [len(held.get(s, [])) for s in range(shards)]
    assert max(sizes) - min(sizes) <= 1
    assert all(sorted(slots) == list(range(len(slots))) for slots in held.values())


def test_places_do_not_depend_on_where_rows_were(spark):
    n, partitions, shards = 40_000, 4, 5
    found = shard_uniformly(spark.range(0, n, 1, partitions), shards=shards, rows_per_task=3_000).collect()
    sent = Counter((r.id * partitions // n, r.shard) for r in found)
    assert all(abs(c - n / partitions / shards) < 6 * math.sqrt(n / partitions / shards) for c in sent.values())
    mean = n / shards / 2  # of the slots, also among the rows of one partition and one shard
    for cell in sent:
        slots = [r.slot for r in found if (r.id * partitions // n, r.shard) == cell]
        assert abs(sum(slots) / len(slots) - mean) < 6 * mean / math.sqrt(3 * len(slots))
    beside = sum(abs(a.slot - b.slot) < 80 for a, b in zip(*(iter(sorted(found, key=lambda r: r.id)),) * 2) if a.shard == b.shard)
    assert beside < 2 * 160 / 8_000 * n / 2 / shards


def test_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a")] * 5 + [(None, None)] * 4, "doc_id bigint, text string")
    found = shard_uniformly(docs, shards=2).collect()
    assert Counter((r.doc_id, r.text) for r in found) == {(1, "a"): 5, (None, None): 4}
    assert shard_uniformly(docs.limit(0)).collect() == []
