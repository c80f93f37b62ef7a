"""Equi-join plus time band, without comparing every pair inside a key.

A plain join on the equality keys would test the band on every pair that
shares a key, so the work grows with the square of each key's rows and one
large key lands in one task. Here both sides also join on a time bin:

* a right row with time ``t`` sits in bin ``floor(t / width)``;
* a left row with time ``t`` is copied to the bins ``floor((t + low) / width)``
  through ``floor((t + high) / width)``, at most two of them,

with ``width = max(high - low, 1)``. Every right row within ``[t + low, t + high]``
lies in one of the left row's bins, and each right row lies in exactly one bin,
so no pair is produced twice. The exact band is applied after the join.

The rows of one key and bin meet in one task. Where they make too many pairs
for that, bins a fraction as wide split them, and left rows take more copies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hubrisk.functions.times import within_band

BIN = "_band_bin"
#: How many pairs of rows one row of ``band_join_counts`` stands for.
PAIRS = "n_pares"


def _binned(
    left: DataFrame, right: DataFrame, left_ts: str, right_ts: str, low: int, high: int, splits: int = 1
) -> tuple[DataFrame, DataFrame]:
    """Both sides with the bins in which their rows meet."""
    if high < low:
        raise ValueError("high must not be below low")
    width = max(int(high - low) // splits, 1)
    lt, rt = F.col(left_ts), F.col(right_ts)
    bins = F.sequence(F.floor((lt + low) / width), F.floor((lt + high) / width))
    return left.withColumn(BIN, F.explode(bins)), right.withColumn(BIN, F.floor(rt / width))


def pairing_load(
    left: DataFrame, right: DataFrame, on: Sequence[str], left_ts: str, right_ts: str, low: int, high: int
) -> tuple[int, int]:
    """How many pairs of rows ``band_join`` compares in all, and how many under its fullest key and bin.

    Rows are only counted per key and bin; no pair is built.
    """
    sides = _binned(left, right, left_ts, right_ts, low, high)
    lefts, rights = (side.groupBy(*on, BIN).agg(F.count("*").alias(n)) for side, n in zip(sides, ("_lefts", "_rights"), strict=True))
    pairs = F.col("_lefts") * F.col("_rights")
    total, most = lefts.join(rights, [*on, BIN]).agg(F.sum(pairs), F.max(pairs)).first()
    return total or 0, most or 0


def band_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    left_ts: str,
    right_ts: str,
    low: int,
    high: int,
    tasks: int | None = None,
    splits: int = 1,
) -> DataFrame:
    """Inner join of rows equal on ``on`` with ``low <= right_ts - left_ts <= high``.

    ``left_ts`` and ``right_ts`` are integer columns (e.g. epoch seconds) and
    ``low``/``high`` are in the same unit. The ``on`` columns must carry the
    same names on both sides and appear once in the result; all other column
    names must differ between the sides. NULL keys and NULL times never match.
    Repeated rows multiply pairs exactly as in a plain join.

    ``tasks`` deals the keys and bins over that many tasks. Left to itself,
    Spark sizes tasks by the bytes they read, and few rows can make many pairs.
    ``splits`` makes the bins that many times narrower (see ``pairing_load``).
    """
    binned_left, binned_right = _binned(left, right, left_ts, right_ts, low, high, splits)
    lt, rt = F.col(left_ts), F.col(right_ts)
    if tasks is not None:
        binned_left, binned_right = (side.repartition(tasks, *on, BIN) for side in (binned_left, binned_right))
    joined = binned_left.join(binned_right, [*on, BIN], "inner").drop(BIN)
    return joined.filter(within_band(rt - lt, low, high))


def band_join_counts(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    left_ts: str,
    right_ts: str,
    low: int,
    high: int,
) -> DataFrame:
    """The distinct rows of ``band_join``, each with ``n_pares``, the number of times that join returns it.

    Equal rows of a side are counted before they are joined. The pairs
    therefore grow with the distinct rows of each side, however many rows
    share a key and a time; select no more columns than the result needs.
    """
    lefts = left.groupBy(*left.columns).agg(F.count("*").alias("_lefts"))
    rights = right.groupBy(*right.columns).agg(F.count("*").alias("_rights"))
    joined = band_join(lefts, rights, on, left_ts, right_ts, low, high)
    return joined.withColumn(PAIRS, F.col("_lefts") * F.col("_rights")).drop("_lefts", "_rights")
