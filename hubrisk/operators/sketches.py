"""Approximate answers with stated error: distinct counts, quantiles, samples and heavy hitters.

They run as ordinary aggregates whose partial states are small sketches
(HyperLogLog++ registers, quantile summaries), so one hot carrier costs a
sketch per task rather than its raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hubrisk import rules as R
from hubrisk.operators.connections import fact_connections


def approx_distinct(df: DataFrame, group: str, column: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-NULL values of ``column`` per non-NULL group (HyperLogLog++, relative sd ``rsd``)."""
    present = df.filter(F.col(group).isNotNull() & F.col(column).isNotNull())
    return present.groupBy(group).agg(F.approx_count_distinct(column, rsd).alias("n_aprox"))


def approx_quantiles(
    df: DataFrame, group: str, column: str, quantiles: dict[str, float], accuracy: int = 10000
) -> DataFrame:
    """Exact row count and approximate quantiles of ``column`` per group (rank error about 1/accuracy)."""
    probs = list(quantiles.values())
    q = F.percentile_approx(column, probs, accuracy)
    agg = df.filter(F.col(column).isNotNull()).groupBy(group).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select(group, "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(quantiles)])


def sampled_connections(
    legs: DataFrame, fraction: float = 0.01, seed: int = 42, rules: R.ConnectionRules = R.ConnectionRules()
) -> DataFrame:
    """Each connection kept independently with probability ``fraction``.

    A hash of the seed and both legs decides, so the same legs give the same
    sample however they are partitioned. Copies of a leg are numbered first and
    decide on their own.
    """
    columns = legs.columns
    copies = legs.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"))
    single = copies.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_n")))
    named = single.withColumn("_leg", F.xxhash64(*columns, "_copy"))
    fact = fact_connections(named, rules, inbound={"_in": "_leg"}, outbound={"_out": "_leg"})
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "_in", "_out"), 11) / F.lit(2.0**53)
    return fact.where(draw < fraction).select(*R.FACT_COLUMNS)


def heavy_hitters(df: DataFrame, keys: list[str], share: float = 0.02) -> DataFrame:
    """Keys holding at least ``share`` of all rows, with their counts.

    Counts come from a grouped aggregate whose map-side partial step keeps one
    counter per key and task, so the result is exact and a hot key never
    moves as raw rows; the threshold is applied against the total row count.
    """
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_aprox"))
    # One row per key after the aggregate: the total runs over those rows only.
    total = F.sum("n_aprox").over(Window.partitionBy())
    return counts.withColumn("_total", total).filter(F.col("n_aprox") >= F.col("_total") * share).drop("_total")
