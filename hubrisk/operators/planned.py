"""Connections as the timetable planned them, and what became of them.

The connection fact starts from what happened: it pairs actual arrivals. Here
scheduled arrivals are paired with scheduled departures, so connections that a
late arrival or a cancellation broke are seen as well.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hubrisk import rules as R
from hubrisk.functions.labels import risk_class
from hubrisk.functions.times import epoch_seconds, minutes_between
from hubrisk.operators.band_join import PAIRS, band_join, band_join_counts
from hubrisk.operators.flights import arrivals, departures, operated
from hubrisk.operators.next_event import next_event

NO_ARRIVAL, CANCELLED, NO_DEPARTURE, MISSED, KEPT = OUTCOMES = ("sem_chegada", "canceladas", "sem_partida", "perdidas", "mantidas")


def _planned_sides(legs: DataFrame, rules: R.ConnectionRules) -> tuple[DataFrame, DataFrame]:
    """Scheduled arrivals and departures of known carriers; actual times only of flights that were operated."""
    carried = F.col("cd_icao_empresa").isNotNull()
    inbound = arrivals(legs, rules.hub).where(carried).select(
        "cd_icao_empresa",
        F.col("nr_voo").alias("nr_voo_chegada"),
        F.when(F.col("nm_situacao_voo") == rules.status, F.col("dt_chegada_real")).alias("dt_chegada_real"),
        epoch_seconds("dt_chegada_prevista").alias("_chega"),
    )
    outbound = departures(legs, rules.hub).where(carried).select(
        "cd_icao_empresa",
        F.col("nr_voo").alias("nr_voo_partida"),
        "cd_icao_destino",
        "dt_partida_prevista",
        F.when(F.col("nm_situacao_voo") == rules.status, F.col("dt_partida_real")).alias("dt_partida_real"),
        (F.col("nm_situacao_voo") == R.CANCELLED).alias("_cancelada"),
        epoch_seconds("dt_partida_prevista").alias("_parte"),
    )
    return inbound, outbound


def _with_outcome(pairs: DataFrame, rules: R.ConnectionRules) -> DataFrame:
    """Add the planned gap and ``desfecho``, the first outcome that fits."""
    outcome = (
        F.when(F.col("dt_chegada_real").isNull(), NO_ARRIVAL)
        .when(F.col("_cancelada"), CANCELLED)
        .when(F.col("dt_partida_real").isNull(), NO_DEPARTURE)
        .when(minutes_between("dt_chegada_real", "dt_partida_real") < rules.min_gap, MISSED)
        .otherwise(KEPT)
    )
    gap = (F.col("_parte") - F.col("_chega")) / 60
    return pairs.withColumns({"janela_prevista_min": gap, "desfecho": outcome}).drop("_chega", "_parte", "_cancelada")


def _band(rules: R.ConnectionRules) -> tuple:
    return ["cd_icao_empresa"], "_chega", "_parte", 60 * rules.min_gap, 60 * rules.max_gap


def planned_connections(legs: DataFrame, rules: R.ConnectionRules = R.ConnectionRules()) -> DataFrame:
    """Every pair of one carrier's legs that the timetable let connect at the hub, with its ``desfecho``.

    The first outcome that fits counts: the inbound never arrived, the outbound
    was cancelled, it never left, it left less than ``min_gap`` minutes after
    the arrival, or the connection was kept. Repeated legs multiply pairs.
    """
    return _with_outcome(band_join(*_planned_sides(legs, rules), *_band(rules)), rules)


def planned_counts(legs: DataFrame, rules: R.ConnectionRules = R.ConnectionRules()) -> DataFrame:
    """The planned connections as counts: rows without flights and places, each standing for ``n_pares`` of them.

    ``n_voos`` of these columns is the number of departures that share the row's
    carrier, times and status.
    """
    inbound, outbound = _planned_sides(legs, rules)
    outbound = outbound.drop("nr_voo_partida", "cd_icao_destino")
    outbound = outbound.groupBy(*outbound.columns).agg(F.count("*").alias("n_voos"))
    counted = band_join_counts(inbound.drop("nr_voo_chegada"), outbound, *_band(rules))
    return _with_outcome(counted.withColumn(PAIRS, F.col(PAIRS) * F.col("n_voos")), rules)


def planned_outcomes(legs: DataFrame, rules: R.ConnectionRules = R.ConnectionRules()) -> DataFrame:
    """Planned connections per carrier and planned risk, split by outcome."""
    risk = risk_class("janela_prevista_min", rules.critical_below, rules.medium_below)
    return planned_counts(legs, rules).groupBy("cd_icao_empresa", risk.alias("risco_previsto")).agg(
        F.sum(PAIRS).alias("n_planejadas"),
        *(F.sum(F.when(F.col("desfecho") == name, F.col(PAIRS)).otherwise(0)).alias(f"n_{name}") for name in OUTCOMES),
    )


def recommended_connect_time(legs: DataFrame, rules: R.ConnectionRules = R.ConnectionRules(), share: float = 0.95) -> DataFrame:
    """Each carrier's shortest planned gap from which on at least ``share`` of the connections were kept.

    Only connections that were kept or missed count. The window runs over one
    row per carrier and planned gap, at most as many as the band has minutes.
    """
    n, kept = F.col(PAIRS), F.when(F.col("desfecho") == KEPT, F.col(PAIRS)).otherwise(0)
    gaps = (
        planned_counts(legs, rules)
        .where(F.col("desfecho").isin(MISSED, KEPT))
        .groupBy("cd_icao_empresa", F.col("janela_prevista_min").cast("int").alias("gap"))
        .agg(F.sum(n).alias("n"), F.sum(kept).alias("kept"))
    )
    longer = Window.partitionBy("cd_icao_empresa").orderBy(F.col("gap").desc()).rowsBetween(Window.unboundedPreceding, 0)
    served = gaps.withColumns({"served": F.sum("n").over(longer), "made": F.sum("kept").over(longer)})
    enough = F.col("made") / F.col("served") >= share
    return served.groupBy("cd_icao_empresa").agg(
        F.sum("n").alias("n_conexoes"),
        (F.sum("kept") / F.sum("n")).alias("taxa_mantida"),
        F.min(F.when(enough, F.col("gap"))).alias("tempo_minimo_min"),
        F.coalesce(F.max(F.when(enough, F.col("served"))), F.lit(0)).alias("n_atendidas"),
    )


def held_departures(legs: DataFrame, rules: R.ConnectionRules = R.ConnectionRules(), limits: Sequence[int] = (15, 30, 60)) -> DataFrame:
    """What holding departures for late passengers would save and cost, per carrier and longest hold allowed.

    A missed connection needs its departure held until ``min_gap`` minutes after
    the arrival. A departure waits for the greatest need within the limit.
    """
    need = (rules.min_gap - minutes_between("dt_chegada_real", "dt_partida_real")).cast("long")
    missed = planned_counts(legs, rules).where(F.col("desfecho") == MISSED).withColumn("need", need)

    def under(limit: int) -> Column:
        fits = F.col("need") <= limit
        return F.struct(
            F.lit(limit).alias("limite_min"),
            F.sum(F.when(fits, F.col(PAIRS)).otherwise(0)).alias("saved"),
            F.max(F.when(fits, F.col("need"))).alias("hold"),
        )

    flights = missed.groupBy("cd_icao_empresa", "dt_partida_prevista", "dt_partida_real", "n_voos").agg(
        F.sum(PAIRS).alias("missed"), F.array(*map(under, limits)).alias("limits")
    )
    return flights.select("cd_icao_empresa", "n_voos", "missed", F.inline("limits")).groupBy("cd_icao_empresa", "limite_min").agg(
        F.sum("missed").alias("n_perdidas"),
        F.sum("saved").alias("n_salvas"),
        F.sum(F.when(F.col("hold").isNotNull(), F.col("n_voos")).otherwise(0)).alias("n_partidas_retidas"),
        F.coalesce(F.sum(F.col("hold") * F.col("n_voos")), F.lit(0)).alias("espera_total_min"),
    )


def rebooked(legs: DataFrame, rules: R.ConnectionRules = R.ConnectionRules()) -> DataFrame:
    """Every missed or cancelled connection with the carrier's next flight to the same destination.

    The flight must have left ``min_gap`` minutes or more after the arrival,
    on whatever day; without one it is NULL, and so is the wait.
    """
    lost = planned_connections(legs, rules).where(F.col("desfecho").isin(CANCELLED, MISSED))
    lost = lost.withColumn("_pronto", F.col("dt_chegada_real") + F.make_dt_interval(mins=F.lit(rules.min_gap)))
    flown = departures(operated(legs, rules.status), rules.hub)
    found = next_event(lost, flown, ["cd_icao_empresa", "cd_icao_destino"], "_pronto", "dt_partida_real", "dt_proxima_partida")
    return found.select(
        "cd_icao_empresa",
        "nr_voo_chegada",
        F.col("nr_voo_partida").alias("nr_voo_perdido"),
        "cd_icao_destino",
        "dt_chegada_real",
        "dt_partida_prevista",
        "dt_proxima_partida",
        minutes_between("dt_chegada_real", "dt_proxima_partida").alias("espera_min"),
    )
