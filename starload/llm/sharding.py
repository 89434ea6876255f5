"""Sharding by jump consistent hashing (Lamping and Veach, 2014).

A row's key alone decides its shard for a given number of shards. With one shard more,
a row either stays or moves to the new shard, so appending a shard to n moves 1/(n+1)
of the rows. There is no ring table to keep or ship.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starload.llm.tables import stored

# The generator's multiplier, 2862933555777941757, in limbs of 24, 24 and 16 bits.
_LOW, _MID, _HIGH = (2862933555777941757 >> shift & 0xFFFFFF for shift in (0, 24, 48))
_FIRST_STEPS = 32


def _step(state: Column, shards: int) -> Column:
    """One jump: advance the 64-bit generator in limbs, whose products fit in a long, and
    derive the next shard the key would jump to."""
    low = state["low"] * _LOW + 1
    mid = state["mid"] * _LOW + state["low"] * _MID + F.shiftright(low, 24)
    high = (state["high"] * _LOW + state["mid"] * _MID + state["low"] * _HIGH + F.shiftright(mid, 24)).bitwiseAND(0xFFFF)
    mask = F.lit(0xFFFFFF)
    top = F.shiftleft(high, 15) + F.shiftright(mid.bitwiseAND(mask), 9)
    target = F.floor((state["next"] + 1).cast("double") * (F.lit(float(1 << 31)) / (top + 1).cast("double")))
    moved = F.struct(
        low.bitwiseAND(mask).alias("low"), mid.bitwiseAND(mask).alias("mid"), high.alias("high"),
        state["next"].alias("shard"), target.cast("long").alias("next"),
    )
    return F.when(state["next"] >= shards, state).otherwise(moved)


def jump(key: Column, shards: int) -> Column:
    """A struct of ``shard``, from 0 to ``shards - 1``, and ``next``, the first shard
    number at or above ``shards`` to which the key would jump if there were enough
    shards. Adding one shard therefore moves the key only if ``next == shards``.

    ``key`` is a long and may be negative; a null key gives null."""
    if shards < 1:
        raise ValueError("shards must be at least 1")
    state = F.struct(
        key.bitwiseAND(0xFFFFFF).alias("low"),
        F.shiftright(key, 24).bitwiseAND(0xFFFFFF).alias("mid"),
        F.shiftright(key, 48).bitwiseAND(0xFFFF).alias("high"),
        F.lit(-1).cast("long").alias("shard"),
        F.lit(0).cast("long").alias("next"),
    )
    # Every jump goes up by one shard at least and most keys need few, about ln(shards).
    # The rare key that needs more than the first steps goes on in a second loop.
    state = F.aggregate(F.sequence(F.lit(1), F.lit(min(shards, _FIRST_STEPS))), state, lambda s, _: _step(s, shards))
    if shards > _FIRST_STEPS:
        rest = F.when(state["next"] >= shards, F.array().cast("array<int>")).otherwise(F.sequence(F.lit(1), F.lit(shards)))
        state = F.aggregate(rest, state, lambda s, _: _step(s, shards))
    return F.when(key.isNotNull(), state)


def assign_shards(rows: DataFrame, key: str, shards: int, blocks: int = 64) -> DataFrame:
    """The rows with their ``shard``, their ``slot`` in it (0, 1, 2, ... without gaps) and
    ``grown_shard``, the shard they would have with one shard more. Columns of these names
    in the input are replaced.

    The key column may have any type. Rows with equal keys share a shard, as do all rows
    without a key. Slots follow a hash of the whole row, not the key's order, so that each
    shard is numbered in ``blocks`` independent pieces. Equal rows take neighbouring slots
    in any order.
    """
    hashed = F.xxhash64(F.col(key).cast("string"))
    plain = rows.drop("shard", "slot", "grown_shard")
    placed = stored(
        plain.withColumn("shard", jump(hashed, shards)).select(
            *plain.columns,
            F.col("shard")["shard"].cast("int").alias("shard"),
            F.when(F.col("shard")["next"] == shards, shards).otherwise(F.col("shard")["shard"]).cast("int").alias("grown_shard"),
            F.xxhash64(*plain.columns).alias("_order"),
        ).withColumn("_block", F.pmod("_order", F.lit(blocks)).cast("int")),
        "shards",
    )
    counts = placed.groupBy("shard", "_block").agg(F.count("*").alias("_rows"))
    before = Window.partitionBy("shard").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "_block", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy("shard", "_block").orderBy("_order")
    numbered = placed.withColumn("_at", F.row_number().over(within))
    # At most one row for each shard and block, so this side is always small.
    numbered = numbered.join(F.broadcast(starts), ["shard", "_block"])
    return numbered.select(*plain.columns, "shard", (F.col("_start") + F.col("_at") - 1).alias("slot"), "grown_shard")


def write_shards(rows: DataFrame, path: str) -> None:
    """Write sharded rows with one folder per shard, several tasks sharing a large one."""
    rows.hint("rebalance", F.col("shard")).write.partitionBy("shard").parquet(path)
