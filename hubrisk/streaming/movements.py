"""Hourly hub movements kept current as legs stream in.

A streaming aggregate in update mode emits, per batch, the new totals of the
hours the batch touched, late-reported legs included (there is no watermark,
so no leg is ever dropped as late; the state holds one row per hour). Each
batch's changed hours are stored under its id, and the current table keeps,
for every hour, the row of the latest batch that changed it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hubrisk import rules as R
from hubrisk.functions.times import hour_start
from hubrisk.operators.flights import standardize, touching_hub
from hubrisk.streaming.batches import BATCH, read_batches, write_batch


def hourly_updates(lines: DataFrame, hub: str = R.HUB, status: str = R.OPERATED) -> DataFrame:
    """Streaming aggregate of operated arrivals and departures per actual clock hour."""
    legs = standardize(touching_hub(lines, hub)).filter(F.col("nm_situacao_voo") == status)
    moves = F.explode(
        F.array(
            F.struct(F.when(F.col("cd_icao_destino") == hub, hour_start("dt_chegada_real")).alias("h"),
                     F.lit(1).alias("a"), F.lit(0).alias("d")),
            F.struct(F.when(F.col("cd_icao_origem") == hub, hour_start("dt_partida_real")).alias("h"),
                     F.lit(0).alias("a"), F.lit(1).alias("d")),
        )
    ).alias("m")
    return (
        legs.select(moves)
        .filter(F.col("m.h").isNotNull())
        .groupBy(F.col("m.h").alias("hora_inicio"))
        .agg(F.sum("m.a").cast("long").alias("n_chegadas"), F.sum("m.d").cast("long").alias("n_partidas"))
    )


def start_hourly(lines: DataFrame, table: str, checkpoint: str, hub: str = R.HUB):
    """Start the job; each batch upserts its changed hours into ``table``."""

    def upsert(changed: DataFrame, batch_id: int) -> None:
        write_batch(changed, table, batch_id)

    return (
        hourly_updates(lines, hub)
        .writeStream.outputMode("update")
        .foreachBatch(upsert)
        .option("checkpointLocation", checkpoint)
        .start()
    )


def current_hourly(spark: SparkSession, table: str) -> DataFrame:
    """For each hour, the totals written by the latest batch that changed it."""
    versions = read_batches(spark, table)
    latest = versions.groupBy("hora_inicio").agg(
        F.max_by(F.struct("n_chegadas", "n_partidas"), BATCH).alias("v")
    )
    return latest.select("hora_inicio", "v.n_chegadas", "v.n_partidas")
