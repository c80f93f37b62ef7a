"""Daily load of the hub, and what to expect of the days after the record ends."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hubrisk import rules as R
from hubrisk.operators.flights import arrivals, departures, operated

MEASURES = ("chegadas", "partidas", "conexoes_criticas")
#: Standard deviations on either side of the forecast within which four days in five should fall.
SPREAD = 1.28


def _days(sample: DataFrame, first: date, last: date) -> DataFrame:
    """One row per day and measure; ``sample`` only lends its session."""
    days = F.explode(F.sequence(F.lit(first), F.lit(last))).alias("dia")
    return sample.sparkSession.range(1).select(days).select("dia", F.explode(F.array(*map(F.lit, MEASURES))).alias("medida"))


def daily_load(legs: DataFrame, fact: DataFrame, first: date, last: date, hub: str = R.HUB) -> DataFrame:
    """Operated arrivals and departures at the hub and critical connections of each day, days without any included."""
    flown = operated(legs)
    dated = (
        (arrivals(flown, hub), "dt_chegada_real"),
        (departures(flown, hub), "dt_partida_real"),
        (fact.where(F.col("desc_status_risco") == R.RISK_CRITICAL), "dt_partida_prevista"),
    )
    days = _days(legs, first, last)
    for measure, (rows, time) in zip(MEASURES, dated, strict=True):
        counts = rows.groupBy(F.to_date(time).alias("dia")).agg(F.count("*").alias(measure))
        days = days.join(counts, "dia", "left")
    chosen = F.coalesce(*(F.when(F.col("medida") == measure, F.col(measure)) for measure in MEASURES), F.lit(0))
    return days.select("dia", "medida", chosen.alias("n"))


def forecast_days(daily: DataFrame, first: date, last: date) -> DataFrame:
    """Expected load of each day from ``first`` to ``last``: ``previsto``, with ``minimo`` and ``maximo`` for four days in five.

    Each weekday's mean is pulled towards the mean of all days, the more so
    the less the weekdays differ beyond what chance explains. The plain mean
    of the weekday stands beside it as ``media_dia_semana``.
    """
    weekday = F.weekday("dia").alias("dia_semana")
    means = daily.groupBy("medida", weekday).agg(F.avg("n").alias("mean"), F.var_samp("n").alias("variance"), F.count("*").alias("days"))
    whole = Window.partitionBy("medida")
    level = F.sum(F.col("mean") * F.col("days")).over(whole) / F.sum("days").over(whole)
    noise = F.avg(F.coalesce(F.col("variance"), F.lit(0)) / F.col("days")).over(whole)
    means = means.select("*", level.alias("level"), noise.alias("noise"))
    apart = F.sum((F.col("mean") - F.col("level")) ** 2).over(whole)
    # Of seven means three are spent on the level and on judging how far they lie apart.
    trust = F.when(F.col("apart") > 0, F.greatest(1 - 4 * F.col("noise") / F.col("apart"), F.lit(0))).otherwise(0)
    means = means.select("*", apart.alias("apart")).select(
        "medida",
        "dia_semana",
        F.col("mean").alias("media_dia_semana"),
        (F.col("level") + trust * (F.col("mean") - F.col("level"))).alias("previsto"),
        (SPREAD * F.sqrt(F.avg("variance").over(whole))).alias("spread"),
    )
    days = _days(daily, first, last).withColumn("dia_semana", F.weekday("dia"))
    return days.join(means, ["medida", "dia_semana"]).select(
        "dia",
        "medida",
        "previsto",
        F.greatest(F.col("previsto") - F.col("spread"), F.lit(0)).alias("minimo"),
        (F.col("previsto") + F.col("spread")).alias("maximo"),
        "media_dia_semana",
    )
