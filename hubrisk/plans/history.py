"""The history of every leg: which state each monthly file gave it, and from when to when that held.

The stored table holds one row per version, in one partition per file that
opened it. Its rows never change: when a version ended follows from the next
one and is worked out on reading. Adding a file therefore writes only what that
file changed, and adding the newest file again replaces its own rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hubrisk import rules as R
from hubrisk.plans.months import FILE, read_by_file, replace_file
from hubrisk.sources.layers import is_stored

LEG = ("cd_icao_empresa", "nr_voo", "cd_icao_origem", "cd_icao_destino", "dt_partida_prevista")
STATE = ("nm_situacao_voo", "dt_partida_real", "dt_chegada_real")
SINCE = "valido_de"


def reported_states(legs: DataFrame) -> DataFrame:
    """One state per leg of a file; of several, an operated one counts first, then the latest times.

    Legs that lack a part of their identity are left out.
    """
    likeliest = Window.partitionBy(*LEG).orderBy(
        F.when(F.col("nm_situacao_voo") == R.OPERATED, 0).otherwise(1),
        F.col("dt_chegada_real").desc_nulls_last(),
        F.col("dt_partida_real").desc_nulls_last(),
        F.col("nm_situacao_voo").asc_nulls_last(),
    )
    states = legs.dropna(subset=list(LEG)).select(*LEG, *STATE).distinct()
    return states.withColumn("_place", F.row_number().over(likeliest)).where("_place = 1").drop("_place")


def add_to_history(spark: SparkSession, path: str, legs: DataFrame, file_id: int, published) -> None:
    """Add one file's silver ``legs`` to the history stored at ``path``.

    Files are added in the order of their publication. The newest may be added
    again; an older one is refused, since later versions build on it.
    """
    opened = reported_states(legs)
    if is_stored(spark, path):
        history = read_by_file(spark, path)
        order = F.struct(SINCE, FILE)
        this = F.struct(F.lit(published).cast(history.schema[SINCE].dataType).alias(SINCE), F.lit(file_id).cast("long").alias(FILE))
        if not history.where(order > this).isEmpty():
            raise ValueError(f"file {file_id} was published before files that the history already holds")
        current = history.where(order < this).groupBy(*LEG).agg(F.max_by(F.struct(*STATE), order).alias("_current"))
        same = F.struct(*STATE).eqNullSafe(F.col("_current"))
        opened = opened.join(current, list(LEG), "left").where(F.col("_current").isNull() | ~same).drop("_current")
    rows = opened.withColumns({SINCE: F.lit(published), FILE: F.lit(file_id).cast("long")})
    replace_file(rows, path, file_id)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """All versions of all legs, numbered from 1, each with its time of validity; the current one has no end."""
    versions = Window.partitionBy(*LEG).orderBy(SINCE, FILE)
    return read_by_file(spark, path).select(
        *LEG,
        F.row_number().over(versions).alias("n_versao"),
        *STATE,
        SINCE,
        F.lead(SINCE).over(versions).alias("valido_ate"),
    )
