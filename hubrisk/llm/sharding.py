"""Shuffle a table into shards so that any row's shard and slot can be computed.

Rows get global numbers, and a keyed Feistel permutation maps each number to
its place in the shuffled order. Place ``p`` is slot ``p div shards`` of shard
``p mod shards``, so shard sizes differ by one row at most. The permutation is
built from the row count and a seed alone: a reader can find any place without
a lookup table, and the same rows always come out in the same order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hubrisk.llm.ordering import running_total

ROUNDS = 4
MOST_STEPS = 64


def permuted(number: Column, count: Column, seed: int = 0) -> Column:
    """The place of row ``number`` (0 to ``count`` - 1) in the shuffled order of ``count`` rows.

    A number is split into two digits, ``a`` values by ``b`` values with
    ``a * b >= count``, and each round adds a hash of one digit to the other.
    A result of ``count`` or more is permuted again until it falls below it
    (cycle walking). Fewer than ``a`` values lie above, so ``a`` steps suffice
    for small counts; for large ones each step leaves under one row in 64, and
    64 steps leave none in practice. A row left over would raise an error.
    """
    a = F.ceil(F.sqrt(count.cast("double")))
    b = F.ceil(count / a)

    def once(value: Column) -> Column:
        digits = F.struct(F.pmod(value, a).alias("low"), F.floor(value / a).alias("high"))

        def one_round(digit: Column, key: Column) -> Column:
            low = F.pmod(digit["low"] + F.pmod(F.xxhash64(digit["high"], key, F.lit(seed)), a), a)
            high = F.pmod(digit["high"] + F.pmod(F.xxhash64(low, key, F.lit(seed + 1)), b), b)
            return F.struct(low.alias("low"), high.alias("high"))

        return F.aggregate(
            F.array(*map(F.lit, range(ROUNDS))), digits, one_round, lambda digit: digit["high"] * a + digit["low"]
        )

    steps = F.sequence(F.lit(1), F.least(a, F.lit(MOST_STEPS)).cast("int"))
    place = F.aggregate(steps, once(number), lambda value, _: F.when(value < count, value).otherwise(once(value)))
    return F.when(place < count, place).otherwise(F.raise_error(F.lit("the permutation did not end")).cast("long"))


def shard_rows(df: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (from 0, without gaps) to every row.

    Input columns of those names are replaced. NULLs are values like any
    other; equal rows get places of their own; an empty table stays empty.
    """
    kept = [F.col(f"`{name}`") for name in df.columns if name not in ("shard", "slot")]
    numbered = running_total(df.select(*kept), F.lit(1), "shard")
    return numbered.withColumn("shard", permuted(F.col("shard.before"), F.col("shard.total"), seed)).select(
        *kept,
        F.pmod("shard", F.lit(shards)).cast("int").alias("shard"),
        F.floor(F.col("shard") / shards).cast("long").alias("slot"),
    )
