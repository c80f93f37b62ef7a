"""Connected components of a large link table, in rounds of grouping and joining."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hubrisk.session import ensure_checkpoint_dir


def connected(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """One row ``(node, root)`` per linked node; ``root`` is the smallest node it can reach.

    Every round hangs each node's neighbours on the smallest one, first those
    above the node and then those below it, until all hang on their root. The
    number of rounds grows with the logarithm of the longest chain. Links of a
    node to itself and links with NULLs are ignored.
    """
    ensure_checkpoint_dir(links.sparkSession)
    ends = F.array_sort(F.array(a, b))
    edges = (
        links.where(F.col(a) != F.col(b))
        .select(ends[1].alias("node"), ends[0].alias("root"))
        .distinct()
        .checkpoint()
    )
    before = None
    while True:
        both = edges.union(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("least"))
        above = both.where("root > node").join(least, "node").select(F.col("root").alias("node"), F.col("least").alias("root"))
        above = above.distinct()
        least = above.groupBy("node").agg(F.min("root").alias("least"))
        below = above.join(least, "node")
        edges = (
            below.select(F.col("root").alias("node"), F.col("least").alias("root"))
            .union(least)
            .where("node != root")
            .distinct()
            .checkpoint()
        )
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if now == before:
            return edges
        before = now
