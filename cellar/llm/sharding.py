"""Shards by jump consistent hashing, as plain column expressions.

A row's shard follows from its key and the number of shards alone. No ring or table of
shards is kept, and adding a shard moves only the rows that go into the new one, about
one in ``shards + 1``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellar.llm.support import shared_table

# Multiplier of the linear congruential generator that the published function steps with.
MULTIPLIER = 2862933555777941757
TWO_TO_64 = "cast(18446744073709551616 as decimal(20,0))"
STEPS_AT_ONCE = 64


def jump_hash(key: Column, shards: int) -> Column:
    """The shard, from 0 to ``shards - 1``, of a 64-bit integer key (read as unsigned).

    The generator's 64-bit products are taken as decimals, since long columns overflow.
    """
    if shards < 1:
        raise ValueError("at least one shard is needed")
    unsigned = key.cast("decimal(20,0)")
    unsigned = F.when(unsigned < 0, unsigned + F.expr(TWO_TO_64)).otherwise(unsigned)
    state = F.struct(
        F.lit(-1).cast("long").alias("shard"),
        F.lit(0).cast("long").alias("next"),
        unsigned.cast("decimal(20,0)").alias("seed"),
    )

    def jump(s: Column, _: Column) -> Column:
        seed = F.expr(f"cast({MULTIPLIER} as decimal(19,0))") * s["seed"] + F.lit(1)
        seed = (seed % F.expr(TWO_TO_64)).cast("decimal(20,0)")
        high = F.floor(seed / F.lit(2**33)).cast("double")
        landed = F.floor((s["next"] + 1).cast("double") * (F.lit(float(2**31)) / (high + 1)))
        moved = F.struct(
            s["next"].alias("shard"), landed.cast("long").alias("next"), seed.alias("seed")
        )
        return F.when(s["next"] < shards, moved).otherwise(s)

    def run(start: Column, steps: int) -> Column:
        return F.aggregate(F.sequence(F.lit(1), F.lit(steps)), start, jump)

    # Each jump goes up by one at least, so `shards` jumps always do; few need over 20.
    done = run(state, min(shards, STEPS_AT_ONCE))
    if shards > STEPS_AT_ONCE:
        done = F.when(done["next"] < shards, run(done, shards - STEPS_AT_ONCE)).otherwise(done)
    return done["shard"].cast("int")


def assign_shards(
    docs: DataFrame, shards: int, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Place every document in a shard by its id and number the rows of each shard.

    Returns ``doc_id, size, text_crc32, shard, slot, grown_shard``: ``size`` is the text's
    UTF-8 bytes plus 1, ``slot`` counts from 0 without gaps in each shard, and
    ``grown_shard`` is the shard when there is one more. Ids may be of any type and are
    mixed by a 64-bit hash first. Null ids share one shard, as repeated ids do; a null text
    has size 1 and the checksum of an empty one.

    Slots come from counts per block (what one task has read), so that no shard, nor any
    frequent id, is ever numbered in one task.
    """
    key = F.xxhash64(id_column)
    rows = shared_table(
        docs.select(
            F.col(id_column).alias("doc_id"),
            (F.coalesce(F.octet_length(text_column), F.lit(0)) + F.lit(1)).cast("long").alias("size"),
            F.crc32(F.coalesce(F.col(text_column), F.lit("")).cast("binary")).alias("text_crc32"),
            jump_hash(key, shards).alias("shard"),
            jump_hash(key, shards + 1).alias("grown_shard"),
            F.spark_partition_id().alias("block"),
        ),
        "shards",
    )
    earlier = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        rows.groupBy("shard", "block")
        .agg(F.count("*").alias("rows"))
        .select("shard", "block", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("offset"))
    )
    within = Window.partitionBy("shard", "block").orderBy("doc_id", "text_crc32")
    return (
        rows.withColumn("place", F.row_number().over(within) - 1)
        .join(offsets, ["shard", "block"])
        .select(
            "doc_id",
            "size",
            "text_crc32",
            "shard",
            (F.col("offset") + F.col("place")).alias("slot"),
            "grown_shard",
        )
    )
