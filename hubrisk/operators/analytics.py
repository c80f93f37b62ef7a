"""Analyses over connections and silver legs: risk breakdowns, hub load, punctuality.

All of them are aggregations that Spark plans as a partial aggregate before
the shuffle, so a hot key (one carrier, one route) never travels as raw rows.
Summaries of connections take the rows of ``connections.connection_counts``, so
no connection is built only to be counted.
Windows only run over already-aggregated rows whose count is bounded by the
calendar or the number of carriers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hubrisk import rules as R
from hubrisk.functions.labels import airport_city, airport_name, carrier_name, readme_risk_class
from hubrisk.functions.times import date_key, hour_start, minutes_between, parse_time, weekday_name
from hubrisk.operators.band_join import PAIRS
from hubrisk.operators.flights import touching_hub
from hubrisk.operators.quality import nfc


def _count_if(cond) -> F.Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")


def _pairs_if(cond) -> F.Column:
    """Connections that meet ``cond``, over rows of ``connection_counts``."""
    return F.sum(F.when(cond, F.col(PAIRS)).otherwise(0))


def _risk_counts():
    label = F.col("desc_status_risco")
    return [
        _pairs_if(label == R.RISK_CRITICAL).alias("n_critico"),
        _pairs_if(label == R.RISK_MEDIUM).alias("n_medio"),
        _pairs_if(label == R.RISK_SAFE).alias("n_seguro"),
    ]


def connections_per_inbound(counted: DataFrame) -> DataFrame:
    """Onward options of each inbound flight by risk label, with its tightest gap."""
    return counted.groupBy("cd_icao_empresa", "nr_voo_chegada", "dt_chegada_real").agg(
        F.sum(PAIRS).alias("n_conexoes"),
        *_risk_counts(),
        F.min("janela_conexao_min").alias("min_janela_min"),
    )


def top_per_group(df: DataFrame, group: str, order, k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group under ``order`` (ascending, NULLs first), numbered 1..k.

    Spark plans a rank filter over a window as a group limit: every task keeps
    only its own first ``k`` rows per group before the shuffle, so a hot
    group sends ``k`` rows per task, not its raw rows, to the final window.
    """
    ordering = [F.col(c).asc_nulls_first() for c in order]
    ranked = df.withColumn(rank_col, F.row_number().over(Window.partitionBy(group).orderBy(*ordering)))
    return ranked.filter(F.col(rank_col) <= k)


def tightest_per_carrier(fact: DataFrame, k: int = 3) -> DataFrame:
    """Each carrier's ``k`` tightest connections."""
    order = ["janela_conexao_min", "nr_voo_chegada", "nr_voo_partida", "dt_chegada_real"]
    top = top_per_group(fact, "cd_icao_empresa", order, k)
    return top.select(
        "cd_icao_empresa",
        F.col("rank").cast("int").alias("rank"),
        "nr_voo_chegada",
        "nr_voo_partida",
        "dt_chegada_real",
        "dt_partida_prevista",
        "janela_conexao_min",
        "desc_status_risco",
    )


def realized_misses(counted: DataFrame, min_gap: float = 30) -> DataFrame:
    """Per risk label, connections whose outbound actually left less than ``min_gap`` minutes after the arrival."""
    real_gap = (F.unix_timestamp("dt_partida_real_saida") - F.unix_timestamp("dt_chegada_real")) / 60
    out = counted.groupBy("desc_status_risco").agg(
        F.sum(PAIRS).alias("n_conexoes"),
        _pairs_if(F.col("dt_partida_real_saida").isNotNull()).alias("n_com_partida_real"),
        _pairs_if(real_gap < min_gap).alias("n_perdidas"),
    )
    rate = F.when(F.col("n_com_partida_real") > 0, F.col("n_perdidas") / F.col("n_com_partida_real"))
    return out.withColumn("taxa_perda", rate)


def missed_rate_by_route(counted: DataFrame, min_gap: float = 30) -> DataFrame:
    """Per inbound origin and outbound destination, connections whose outbound actually left too soon.

    A connection counts as missed when the outbound's actual departure came
    less than ``min_gap`` minutes after the inbound's actual arrival, earlier
    departures included; the rate is over connections with a known actual
    departure.
    """
    real_gap = (F.unix_timestamp("dt_partida_real_saida") - F.unix_timestamp("dt_chegada_real")) / 60
    out = counted.groupBy("origem", "destino").agg(
        F.sum(PAIRS).alias("n_conexoes"),
        _pairs_if(F.col("dt_partida_real_saida").isNotNull()).alias("n_com_partida_real"),
        _pairs_if(real_gap < min_gap).alias("n_perdidas"),
    )
    rate = F.when(F.col("n_com_partida_real") > 0, F.col("n_perdidas") / F.col("n_com_partida_real"))
    return out.withColumn("taxa_perda", rate)


def risk_by_carrier_wave(counted: DataFrame) -> DataFrame:
    """Connections per carrier, hub wave (clock hour of the inbound's actual arrival) and risk label.

    Each row also carries the share of critical connections in its carrier's
    wave. The window runs over the aggregated rows of one (carrier, hour),
    at most one per risk label.
    """
    wave = F.hour("dt_chegada_real").cast("int").alias("hora_onda")
    counts = counted.groupBy("cd_icao_empresa", wave, "desc_status_risco").agg(F.sum(PAIRS).alias("n"))
    bank = Window.partitionBy("cd_icao_empresa", "hora_onda")
    critical = F.sum(F.when(F.col("desc_status_risco") == R.RISK_CRITICAL, F.col("n")).otherwise(0)).over(bank)
    return counts.select(
        "cd_icao_empresa",
        "hora_onda",
        "desc_status_risco",
        "n",
        (critical / F.sum("n").over(bank)).alias("share_critico_onda"),
    )


def delay_band(delay_min: str, edges=(0, 15, 60)) -> F.Column:
    """Label of a delay in minutes by band edges: below the first, each [edge, next), at or above the last.

    A NULL delay stays NULL.
    """
    d = F.col(delay_min)
    label = F.when(d < edges[0], F.lit(f"< {edges[0]} min"))
    for low, high in zip(edges, edges[1:]):
        label = label.when(d < high, F.lit(f"{low} a {high} min"))
    return label.when(d >= edges[-1], F.lit(f">= {edges[-1]} min"))


def delay_propagation_by_gap(counted: DataFrame, width: int = 10, edges=(0, 15, 60)) -> DataFrame:
    """How the inbound's arrival delay carries into the outbound, per scheduled-gap bin.

    Groups connections by ``width``-minute bin of the scheduled gap and by the
    inbound's arrival-delay band, and gives the connections, those whose
    outbound has an actual departure, and the outbound's mean actual departure
    delay (actual minus scheduled departure, in minutes) over them. Expects
    ``vl_atraso_chegada_min`` of the inbound and ``dt_partida_real_saida`` of
    the outbound beside the fact's columns.
    """
    bin_start = (F.floor(F.col("janela_conexao_min") / width) * width).cast("int")
    departure_delay = (
        F.unix_timestamp("dt_partida_real_saida") - F.unix_timestamp("dt_partida_prevista")
    ) / 60
    return counted.groupBy(
        bin_start.alias("bin_inicio"), delay_band("vl_atraso_chegada_min", edges).alias("faixa_atraso_chegada")
    ).agg(
        F.sum(PAIRS).alias("n_conexoes"),
        _pairs_if(F.col("dt_partida_real_saida").isNotNull()).alias("n_com_partida_real"),
        F.try_divide(F.sum(departure_delay * F.col(PAIRS)), _pairs_if(departure_delay.isNotNull())).alias("atraso_medio_partida_min"),
    )


def readme_thresholds(counted: DataFrame) -> DataFrame:
    """Connections per (code grading, published-description grading) combination."""
    return counted.groupBy(
        F.col("desc_status_risco").alias("label_codigo"),
        readme_risk_class("janela_conexao_min").alias("label_readme"),
    ).agg(F.sum(PAIRS).alias("n"))


def gap_histogram(counted: DataFrame, width: int = 10) -> DataFrame:
    """Connections per ``width``-minute gap bin, with the critical ones."""
    bin_start = (F.floor(F.col("janela_conexao_min") / width) * width).cast("int")
    return counted.groupBy(bin_start.alias("bin_inicio")).agg(
        F.sum(PAIRS).alias("n"),
        _pairs_if(F.col("desc_status_risco") == R.RISK_CRITICAL).alias("n_critico"),
    )


def risk_by_route_pair(counted: DataFrame) -> DataFrame:
    """Connections per inbound origin, outbound destination and risk label."""
    return counted.groupBy("origem", "destino", "desc_status_risco").agg(F.sum(PAIRS).alias("n"))


def risk_by_carrier(counted: DataFrame) -> DataFrame:
    """Connections per carrier and risk label, with the carrier's display name and share."""
    counts = counted.groupBy("cd_icao_empresa", "desc_status_risco").agg(F.sum(PAIRS).alias("n"))
    # One row per (carrier, label): the per-carrier window runs over at most three rows.
    total = F.sum("n").over(Window.partitionBy("cd_icao_empresa"))
    return counts.select(
        "cd_icao_empresa",
        carrier_name("cd_icao_empresa").alias("nm_empresa"),
        "desc_status_risco",
        "n",
        (F.col("n") / total).alias("share"),
    )


def risk_by_day(counted: DataFrame) -> DataFrame:
    """Connections per departure date and risk label, with the weekday name."""
    day = date_key("dt_partida_prevista").alias("sk_data")
    counts = counted.groupBy(day, "desc_status_risco").agg(F.sum(PAIRS).alias("n"))
    return counts.select("sk_data", weekday_name("sk_data").alias("nm_dia_semana"), "desc_status_risco", "n")


def risk_by_arrival_hour(counted: DataFrame) -> DataFrame:
    """Connections per wall-clock hour of the inbound's actual arrival and risk label."""
    return counted.groupBy(F.hour("dt_chegada_real").cast("int").alias("hora"), "desc_status_risco").agg(
        F.sum(PAIRS).alias("n")
    )


def daily_risk_trend(counted: DataFrame, days: int = 7) -> DataFrame:
    """Daily connections and critical ones, with sums over a trailing ``days``-day calendar window."""
    daily = counted.groupBy(date_key("dt_partida_prevista").alias("sk_data")).agg(
        F.sum(PAIRS).alias("n"),
        _pairs_if(F.col("desc_status_risco") == R.RISK_CRITICAL).alias("n_critico"),
    )
    # One row per calendar date: the unpartitioned window is bounded by the span of dates.
    trailing = Window.orderBy(F.unix_date("sk_data")).rangeBetween(-(days - 1), 0)
    out = daily.select(
        "sk_data",
        "n",
        "n_critico",
        F.sum("n").over(trailing).alias("n_7d"),
        F.sum("n_critico").over(trailing).alias("n_critico_7d"),
    )
    return out.withColumn("share_critico_7d", F.col("n_critico_7d") / F.col("n_7d"))


def carrier_hub_share(legs: DataFrame, hub: str = R.HUB, status: str = R.OPERATED) -> DataFrame:
    """Each carrier's operated arrivals and departures at the hub and its share of all movements."""
    flown = legs.filter(F.col("nm_situacao_voo") == status)
    counts = flown.groupBy("cd_icao_empresa").agg(
        _count_if(F.col("cd_icao_destino") == hub).alias("n_chegadas"),
        _count_if(F.col("cd_icao_origem") == hub).alias("n_partidas"),
    )
    moves = F.col("n_chegadas") + F.col("n_partidas")
    # One row per carrier: the global sum runs over a bounded number of rows.
    share = moves / F.sum(moves).over(Window.partitionBy())
    return counts.select("cd_icao_empresa", "n_chegadas", "n_partidas", share.alias("share_movimentos"))


def hub_movements_per_hour(legs: DataFrame, hub: str = R.HUB, status: str = R.OPERATED) -> DataFrame:
    """Operated arrivals (by actual arrival) and departures (by actual departure) per clock hour."""
    flown = legs.filter(F.col("nm_situacao_voo") == status)
    moves = F.explode(
        F.array(
            F.struct(
                F.when(F.col("cd_icao_destino") == hub, hour_start("dt_chegada_real")).alias("h"),
                F.lit(1).alias("a"),
                F.lit(0).alias("d"),
            ),
            F.struct(
                F.when(F.col("cd_icao_origem") == hub, hour_start("dt_partida_real")).alias("h"),
                F.lit(0).alias("a"),
                F.lit(1).alias("d"),
            ),
        )
    ).alias("m")
    return (
        flown.select(moves)
        .filter(F.col("m.h").isNotNull())
        .groupBy(F.col("m.h").alias("hora_inicio"))
        .agg(F.sum("m.a").cast("long").alias("n_chegadas"), F.sum("m.d").cast("long").alias("n_partidas"))
    )


def route_volume(legs: DataFrame) -> DataFrame:
    """Legs per route with how many operated, were cancelled or went unreported."""
    status = F.col("nm_situacao_voo")
    return legs.groupBy("cd_icao_origem", "cd_icao_destino").agg(
        F.count(F.lit(1)).alias("n_legs"),
        _count_if(status == R.OPERATED).alias("n_realizados"),
        _count_if(status == R.CANCELLED).alias("n_cancelados"),
        _count_if(status.isNull() | ~status.isin(R.OPERATED, R.CANCELLED)).alias("n_outros"),
    )


def _flown_arrivals_with_delay(legs: DataFrame, hub: str, status: str) -> DataFrame:
    return legs.filter(
        (F.col("nm_situacao_voo") == status)
        & (F.col("cd_icao_destino") == hub)
        & F.col("vl_atraso_chegada_min").isNotNull()
    )


def on_time_by_carrier(legs: DataFrame, hub: str = R.HUB, status: str = R.OPERATED) -> DataFrame:
    """Arrival punctuality at the hub per carrier."""
    delay = F.col("vl_atraso_chegada_min")
    return _flown_arrivals_with_delay(legs, hub, status).groupBy("cd_icao_empresa").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(delay).alias("atraso_medio_min"),
        F.max(delay).alias("atraso_max_min"),
        F.avg(F.when(delay > 15, 1.0).otherwise(0.0)).alias("share_atraso_15"),
        F.avg(F.when(delay < 0, 1.0).otherwise(0.0)).alias("share_antecipado"),
    )


def delay_by_origin_airport(legs: DataFrame, hub: str = R.HUB, status: str = R.OPERATED) -> DataFrame:
    """Mean and worst arrival delay into the hub per origin airport, with its display labels."""
    delay = F.col("vl_atraso_chegada_min")
    counts = _flown_arrivals_with_delay(legs, hub, status).groupBy("cd_icao_origem").agg(
        F.count(F.lit(1)).alias("n"), F.avg(delay).alias("atraso_medio_min"), F.max(delay).alias("atraso_max_min")
    )
    return counts.select(
        "cd_icao_origem",
        airport_name("cd_icao_origem").alias("nm_aeroporto"),
        airport_city("cd_icao_origem").alias("nm_cidade"),
        "n",
        "atraso_medio_min",
        "atraso_max_min",
    )


def cancellation_rate(legs: DataFrame) -> DataFrame:
    """Share of legs cancelled per carrier and month of scheduled departure."""
    month = F.trunc(F.to_date("dt_partida_prevista"), "month").alias("mes")
    out = legs.filter(F.col("dt_partida_prevista").isNotNull()).groupBy("cd_icao_empresa", month).agg(
        F.count(F.lit(1)).alias("n_legs"),
        _count_if(F.col("nm_situacao_voo") == R.CANCELLED).alias("n_cancelados"),
    )
    return out.withColumn("taxa_cancelamento", F.col("n_cancelados") / F.col("n_legs"))


def star_fact(fact_with_keys: DataFrame) -> DataFrame:
    """The fact with its calendar key and the airport keys of the inbound origin and outbound destination."""
    return fact_with_keys.select(
        *R.FACT_COLUMNS,
        date_key("dt_partida_prevista").alias("sk_data"),
        "cd_icao_origem",
        "cd_icao_destino",
    )


def disruption_reasons(lines: DataFrame, hub: str = R.HUB) -> DataFrame:
    """Stated reasons of hub lines with the lines, cancellations and arrival delays that go with each.

    Case, spacing and Unicode form of a reason don't matter. Lines are counted
    per text as written first, so each text is normalised once.
    """
    delay = F.when(F.col("situacao_voo") == R.OPERATED, minutes_between(parse_time("chegada_prevista"), parse_time("chegada_real")))
    written = (
        touching_hub(lines, hub)
        .select("justificativa", "situacao_voo", F.when(delay > 0, delay).alias("delay"))
        .groupBy("justificativa")
        .agg(F.count("*").alias("n"), _count_if(F.col("situacao_voo") == R.CANCELLED).alias("cancelled"), F.count("delay").alias("late"), F.sum("delay").alias("delay"))
    )
    reason = F.nullif(F.trim(F.regexp_replace(F.lower(nfc("justificativa")), r"[\s\p{Z}]+", " ")), F.lit(""))
    return written.groupBy(reason.alias("motivo")).agg(
        F.sum("n").alias("n_linhas"),
        F.sum("cancelled").alias("n_cancelados"),
        F.sum("late").alias("n_com_atraso"),
        F.try_divide(F.sum("delay"), F.sum("late")).alias("atraso_medio_min"),
    )
