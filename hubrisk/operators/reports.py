"""Reports over the connection fact: counts, top-k and previews."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

TIGHTEST_ORDER = ("janela_conexao_min", "cd_icao_empresa", "nr_voo_chegada", "nr_voo_partida")

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("section", T.StringType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("cd_icao_empresa", T.StringType()),
        T.StructField("nr_voo_chegada", T.StringType()),
        T.StructField("nr_voo_partida", T.StringType()),
        T.StructField("janela_conexao_min", T.DoubleType()),
        T.StructField("desc_status_risco", T.StringType()),
        T.StructField("n", T.LongType()),
    ]
)


def row_counts(**frames: DataFrame) -> DataFrame:
    """One ``(stage, n_rows)`` row per named frame, as one distributed union of counts."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("stage"), "n_rows")
        for name, df in frames.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def risk_summary(fact: DataFrame) -> DataFrame:
    """Connections per risk label; labels with no rows are absent."""
    return fact.groupBy("desc_status_risco").count()


def tightest(fact: DataFrame, n: int = 10, order=TIGHTEST_ORDER) -> DataFrame:
    """The ``n`` smallest gaps, ties broken by carrier and flight numbers, NULLs first.

    Planned as a top-k (TakeOrderedAndProject): each task keeps its own ``n``
    best rows, so only ``n`` rows per task reach the final merge.
    """
    return fact.orderBy(*[F.col(c).asc_nulls_first() for c in order]).limit(n)


def preview(df: DataFrame, n: int = 5, order_by=None) -> DataFrame:
    """Any ``n`` rows, or the first ``n`` under ``order_by`` when given."""
    if order_by:
        df = df.orderBy(*order_by)
    return df.limit(n)


def _conform(df: DataFrame) -> DataFrame:
    cols = []
    for field in REPORT_SCHEMA.fields:
        if field.name in df.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def risk_report(fact: DataFrame, n: int = 10) -> DataFrame:
    """Total, the ``n`` tightest connections and counts per risk label, stacked by ``section``."""
    total = fact.agg(F.count(F.lit(1)).alias("n")).withColumn("section", F.lit("total"))
    top = tightest(fact.select(*TIGHTEST_ORDER, "desc_status_risco"), n)
    # The top-k holds at most n rows, so numbering it in one partition is bounded.
    ranked = top.withColumn(
        "rank",
        F.row_number().over(
            Window.orderBy(
                *[F.col(c).asc_nulls_first() for c in TIGHTEST_ORDER]
            )
        ),
    ).withColumn("section", F.lit("tightest"))
    by_risk = risk_summary(fact).withColumnRenamed("count", "n").withColumn("section", F.lit("by_risk"))
    return _conform(total).unionByName(_conform(ranked)).unionByName(_conform(by_risk))
