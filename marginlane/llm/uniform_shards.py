"""Shuffle a dataset uniformly into shards of exactly equal numbers of rows.

How many rows every partition sends to every shard follows the hypergeometric
distribution, as if all rows had been drawn one by one. These counts are drawn
first: partitions are halved again and again, and each half gets its share of
every shard's room. Then every partition puts its rows in random order and deals
them by its counts, and every shard puts what it receives in random order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginlane.llm.corpus import set_aside
from marginlane.llm.line_quality import let
from marginlane.session import write_and_reread

LARGEST_MATRIX = 1_000_000  # counts, of 8 bytes each
IN_TASK = (1 << 33) - 1  # the bits that number the rows of a task


def hits_drawn(total: Column, hits: Column, draws: Column, chance: Column) -> Column:
    """How many of ``draws`` rows out of ``total`` are among ``hits`` of them, for a ``chance`` in [0, 1).

    Numbers are gone through from the most likely one up and then down, until
    their probabilities add up to ``chance``. Beyond nine standard deviations
    they are too small for the precision of a double.
    """
    least, most = F.greatest(F.lit(0), draws + hits - total), F.least(draws, hits)
    mode = F.least(most, F.greatest(least, F.floor((draws + 1.0) * (hits + 1.0) / (total + 2.0))))
    rate = hits / total
    reach = F.ceil(9 * F.sqrt(draws * rate * (1 - rate) * (total - draws) / (total - 1))) + 20
    facts = [(mode, "mode"), (F.least(most - mode, reach), "up"), (F.least(mode - least, reach), "down"), (total - hits - draws, "rest"), (hits, "hits"), (draws, "draws"), (chance, "chance")]

    def pick(x: Column) -> Column:
        steps = F.sequence(F.lit(0).cast("bigint"), x["up"] + x["down"])

        def number(i: Column) -> Column:
            return F.when(i <= x["up"], x["mode"] + i).otherwise(x["mode"] - (i - x["up"]))

        def weight(i: Column, before: Column) -> Column:
            """Probability of a number over that of the mode, from that of its neighbour."""
            k = number(i)
            rise = before * (x["hits"] - k + 1.0) * (x["draws"] - k + 1.0) / (k * (x["rest"] + k).cast("double"))
            fall = F.when(i == x["up"] + 1, 1.0).otherwise(before) * (k + 1.0) * (x["rest"] + k + 1.0) / ((x["hits"] - k) * (x["draws"] - k).cast("double"))
            return F.when(i == 0, 1.0).when(i <= x["up"], rise).otherwise(fall)

        def add(s: Column, i: Column) -> Column:
            return let(weight(i, s["w"]), lambda w: F.struct(w.alias("w"), (s["sum"] + w).alias("sum")))

        def seek(goal: Column) -> Column:
            def go(s: Column, i: Column) -> Column:
                return let(weight(i, s["w"]), lambda w: F.struct(w.alias("w"), (s["sum"] + w).alias("sum"), F.when((s["k"] < 0) & (s["sum"] + w > goal), number(i)).otherwise(s["k"]).alias("k")))

            found = F.aggregate(steps, F.struct(F.lit(0.0).alias("w"), F.lit(0.0).alias("sum"), F.lit(-1).cast("bigint").alias("k")), go)["k"]
            return F.when(found < 0, x["mode"]).otherwise(found)

        whole = F.aggregate(steps, F.struct(F.lit(0.0).alias("w"), F.lit(0.0).alias("sum")), add)["sum"]
        return let(whole * x["chance"], seek)

    drawn = let(F.struct(*(c.alias(n) for c, n in facts)), pick)
    return F.when(least == most, least).otherwise(drawn).cast("bigint")


def added(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("bigint"), lambda a, b: a + b)


def given_room(room: Column, draws: Column, seed: Column) -> Column:
    """How many of ``draws`` rows go to each shard, out of all rows that are to fill ``room``."""

    def share(s: Column, hits: Column) -> Column:
        chance = F.shiftrightunsigned(F.xxhash64(seed, F.size(s["out"])), 11) / float(1 << 53)
        return let(
            hits_drawn(s["total"], hits, s["draws"], chance),
            lambda n: F.struct((s["total"] - hits).alias("total"), (s["draws"] - n).alias("draws"), F.concat(s["out"], F.array(n)).alias("out")),
        )

    start = F.struct(added(room).alias("total"), draws.alias("draws"), F.array().cast("array<bigint>").alias("out"))
    return F.aggregate(room, start, share)["out"]


def deal_counts(parts: DataFrame, room: list[int], n_parts: int, seed: int) -> DataFrame:
    """``part`` and ``room``: how many rows each partition (``part``, ``n``) sends to each shard."""
    blocks = parts.agg(F.sort_array(F.collect_list(F.struct("part", "n"))).alias("parts"))
    blocks = blocks.filter(F.size("parts") > 0).select("parts", F.array(*(F.lit(r).cast("bigint") for r in room)).alias("room"))
    for level in range(max(n_parts - 1, 0).bit_length()):
        half = F.floor(F.size("parts") / 2).cast("int")
        blocks = blocks.withColumn("left", F.slice("parts", F.lit(1), half)).withColumn("right", F.slice("parts", half + 1, F.size("parts")))
        given = given_room(F.col("room"), added(F.col("left")["n"]), F.xxhash64(F.lit(seed), F.lit(level), F.col("right")[0]["part"]))
        blocks = blocks.withColumn("given", given)
        kept = F.zip_with("room", "given", lambda a, b: a - b)
        halves = F.array(F.struct(F.col("left").alias("parts"), F.col("given").alias("room")), F.struct(F.col("right").alias("parts"), kept.alias("room")))
        blocks = blocks.select(F.explode(F.filter(halves, lambda h: F.size(h["parts"]) > 0)).alias("h")).select("h.*")
        if level == 5:  # from here on there is work for many tasks
            blocks = blocks.repartition(64, F.col("parts")[0]["part"])
    return blocks.select(F.col("parts")[0]["part"].alias("part"), "room")


def shard_uniformly(docs: DataFrame, shards: int = 16, seed: int = 11, rows_per_task: int = 50_000) -> DataFrame:
    """All rows with ``shard`` and ``slot``: every order of all rows over all slots is equally likely.

    Shards differ by one row at most; slots count from 0 in each shard without
    gaps. Rows are dealt whatever they hold: null, empty and repeated rows are
    rows like others, and an empty table gives none. The same files read in the
    same partitions give the same order. Input columns of the new names are
    renamed ``_input_<n>_<name>``.
    """
    docs, _ = set_aside(docs, ["shard", "slot", "_first", "_second", "_part", "_turn", "_room", "_piece", "_before"])
    columns = docs.columns
    local = docs.coalesce(max(1, LARGEST_MATRIX // shards)).withColumn("_first", F.rand(seed)).withColumn("_second", F.rand(seed + 1)).sortWithinPartitions("_first")
    local = local.withColumn("_part", F.spark_partition_id()).withColumn("_turn", F.monotonically_increasing_id().bitwiseAND(IN_TASK)).drop("_first")
    local = write_and_reread(local, "permuted-partitions")

    parts = write_and_reread(local.groupBy(F.col("_part").alias("part")).agg(F.count("*").alias("n")), "partition-sizes")
    n_parts, rows = parts.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    room = [rows // shards + (i < rows % shards) for i in range(shards)]
    counts = write_and_reread(deal_counts(parts, room, n_parts, seed).select(F.col("part").alias("_part"), F.col("room").alias("_room")), "shard-counts")

    # no more than LARGEST_MATRIX counts, so they fit every task
    dealt = local.join(F.broadcast(counts), "_part")
    ends = F.transform(F.sequence(F.lit(1), F.size("_room")), lambda i: added(F.slice("_room", F.lit(1), i)))
    dealt = dealt.withColumn("shard", let(ends, lambda e: F.size(F.filter(e, lambda x: x <= F.col("_turn")))))
    pieces = room[0] // rows_per_task + 1
    dealt = dealt.withColumn("_piece", F.floor(F.col("_second") * pieces)).drop("_part", "_turn", "_room")
    sizes = dealt.groupBy("shard", "_piece").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1))
    sizes = write_and_reread(sizes.select("shard", "_piece", F.coalesce(before, F.lit(0)).alias("_before")), "shard-pieces")
    turn = F.row_number().over(Window.partitionBy("shard", "_piece").orderBy("_second")) - 1
    slots = dealt.withColumn("slot", turn.cast("bigint")).join(sizes, ["shard", "_piece"]).withColumn("slot", F.col("slot") + F.col("_before"))
    return slots.select(*(F.col(f"`{c}`") for c in columns), "shard", "slot")
