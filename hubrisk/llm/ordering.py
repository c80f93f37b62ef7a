"""Running totals over a whole table in a reproducible order, without a global sort.

Rows are dealt into a fixed number of buckets by a hash of all their columns,
summed within each bucket, and shifted by the totals of the buckets before.
Neither the number of partitions nor the input's file layout changes the order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 4096


def row_hash(df: DataFrame) -> Column:
    """A 64-bit hash of every column that can be hashed; equal rows share it."""
    hashable = [F.col(f"`{name}`") for name, kind in df.dtypes if "map<" not in kind and kind != "variant"]
    return F.xxhash64(*hashable) if hashable else F.lit(0).cast("long")


def running_total(df: DataFrame, size: Column, out: str, group: Column | None = None, buckets: int = BUCKETS) -> DataFrame:
    """Add ``out``: a struct of ``before`` (sum of ``size`` over all earlier rows) and ``total`` (over all rows).

    With ``group``, order and sums are kept apart for each of its values; NULL
    is a group of its own. A group however large is spread over all buckets.
    ``buckets`` is part of the order: another number gives another one.
    """
    label = F.lit("") if group is None else F.coalesce(F.concat(F.lit("="), group.cast("string")), F.lit(""))
    rows = df.select(  # the row travels as one value, so its column names can't clash with these
        F.struct(*(F.col(f"`{name}`") for name in df.columns)).alias("row"),
        label.alias("label"),
        row_hash(df).alias("hash"),
        size.cast("long").alias("size"),
    ).withColumn("bucket", F.pmod("hash", F.lit(buckets)).cast("int"))
    earlier = Window.partitionBy("label").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        rows.groupBy("label", "bucket")
        .agg(F.sum("size").alias("in_bucket"))
        .select(
            "label",
            "bucket",
            F.coalesce(F.sum("in_bucket").over(earlier), F.lit(0)).alias("offset"),
            F.sum("in_bucket").over(Window.partitionBy("label")).alias("total"),
        )
    )
    inside = Window.partitionBy("label", "bucket").orderBy("hash").rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("offset") + F.coalesce("inside", F.lit(0))
    return (
        rows.withColumn("inside", F.sum("size").over(inside))
        .join(offsets, ["label", "bucket"])
        .select(
            *(F.col(f"row.`{name}`") for name in df.columns if name != out),
            F.struct(before.alias("before"), F.col("total")).alias(out),
        )
    )
