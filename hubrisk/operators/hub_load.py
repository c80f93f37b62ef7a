"""How much the hub carries at a time: each carrier's banks, and the connections under way."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hubrisk import rules as R
from hubrisk.functions.times import epoch_seconds, hour_start
from hubrisk.operators.band_join import PAIRS
from hubrisk.operators.connections import connection_counts
from hubrisk.operators.flights import arrivals, departures, operated

BANK = ("n_chegadas", "n_partidas", "n_conexoes")


def bank_load(legs: DataFrame, rules: R.ConnectionRules = R.ConnectionRules()) -> DataFrame:
    """Operated arrivals and departures per carrier and clock hour, and the connections which those arrivals feed."""
    flown = operated(legs, rules.status)
    one = F.lit(1).cast("long")
    moves = (
        (arrivals(flown, rules.hub), "dt_chegada_real", one),
        (departures(flown, rules.hub), "dt_partida_real", one),
        (connection_counts(legs, rules), "dt_chegada_real", F.col(PAIRS)),
    )
    counted = None
    for name, (rows, time, n) in zip(BANK, moves, strict=True):
        measures = [(n if name == other else F.lit(0).cast("long")).alias(other) for other in BANK]
        part = rows.where(F.col(time).isNotNull()).select("cd_icao_empresa", hour_start(time).alias("hora_inicio"), *measures)
        counted = part if counted is None else counted.union(part)
    return counted.groupBy("cd_icao_empresa", "hora_inicio").agg(*(F.sum(name).alias(name) for name in BANK))


def peak_open_connections(counted: DataFrame) -> DataFrame:
    """Each date's greatest number of connections open at once, when it is first reached, and how many of them are critical.

    A connection is open from its arrival until just before its departure.
    ``counted`` holds rows of ``connection_counts``. Connections that last past
    midnight are split there, so each date is worked out on its own; a date has
    at most one row per minute by then.
    """
    def midnight(day):
        return day.cast("timestamp_ntz")

    day = F.explode(F.sequence(F.to_date("dt_chegada_real"), F.to_date("dt_partida_prevista"))).alias("dt_referencia")
    stays = counted.select("*", day).select(
        "dt_referencia",
        F.greatest(F.col("dt_chegada_real"), midnight(F.col("dt_referencia"))).alias("start"),
        F.col("dt_partida_prevista").alias("end"),
        F.col(PAIRS).alias("n"),
        F.when(F.col("desc_status_risco") == R.RISK_CRITICAL, F.col(PAIRS)).otherwise(0).alias("critical"),
    ).where(F.col("start") < F.col("end"))
    opened = stays.select("dt_referencia", F.col("start").alias("at"), "n", "critical")
    closed = stays.where(F.to_date("end") == F.col("dt_referencia")).select("dt_referencia", "end", -F.col("n"), -F.col("critical"))
    minutes = opened.union(closed).groupBy("dt_referencia", "at").agg(F.sum("n").alias("n"), F.sum("critical").alias("critical"))
    so_far = Window.partitionBy("dt_referencia").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    open_now = minutes.select("dt_referencia", "at", F.sum("n").over(so_far).alias("n"), F.sum("critical").over(so_far).alias("critical"))
    # The greatest number wins, then the earliest minute.
    peak = F.max(F.struct("n", (-epoch_seconds("at")).alias("earliest"), "at", "critical")).alias("peak")
    return open_now.groupBy("dt_referencia").agg(peak).select(
        "dt_referencia",
        F.col("peak.n").alias("n_pico"),
        F.col("peak.at").alias("inicio_pico"),
        F.col("peak.critical").alias("n_pico_critico"),
    )
