"""The timetable behind the flight record: which flights were scheduled when, and legs on which reports disagree."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hubrisk import rules as R
from hubrisk.functions.times import parse_time

FLIGHT = ("cd_icao_empresa", "nr_voo", "cd_icao_origem", "cd_icao_destino", "horario_partida")


def rebuild_timetable(legs: DataFrame, longest_pause: int = 7) -> DataFrame:
    """One row per flight and period: first and last date, number of dates and weekdays (1 is Monday).

    A flight is a carrier, number, route and time of day, NULL being a value of
    its own. A period ends where the next date lies more than ``longest_pause``
    days ahead. Repeated legs count once: each flight has at most one row per
    calendar day when its dates are put in order.
    """
    time = F.date_format("dt_partida_prevista", "HH:mm").alias("horario_partida")
    dates = legs.where("dt_partida_prevista is not null").select(*FLIGHT[:-1], time, F.to_date("dt_partida_prevista").alias("dia")).distinct()
    in_order = Window.partitionBy(*FLIGHT).orderBy("dia")
    starts = F.coalesce(F.date_diff("dia", F.lag("dia").over(in_order)) > longest_pause, F.lit(True))
    numbered = dates.withColumn("_novo", starts.cast("int")).withColumn("_periodo", F.sum("_novo").over(in_order))
    return (
        numbered.groupBy(*FLIGHT, "_periodo")
        .agg(
            F.min("dia").alias("inicio"),
            F.max("dia").alias("fim"),
            F.count("*").alias("n_dias"),
            F.array_sort(F.collect_set(F.weekday("dia") + 1)).alias("dias_semana"),
        )
        .drop("_periodo")
    )


def conflicting_reports(lines: DataFrame, fields: Sequence[str] = R.RAW_COLUMNS) -> DataFrame:
    """Legs that are reported in several versions, with the fields that disagree.

    Lines report one leg if carrier, number, route and scheduled departure are
    equal and known. A first pass keeps two numbers per leg and finds those
    with different lines; only their lines are compared field by field, each
    field with a constant state, so a leg with many reports is no burden.
    """
    leg = ["sigla_icao_empresa", "numero_voo", "sigla_icao_origem", "sigla_icao_destino", "dt_partida_prevista"]
    version = F.xxhash64(*(F.struct(F.col(name).isNull(), F.col(name)) for name in fields))
    reports = lines.withColumn("dt_partida_prevista", parse_time("partida_prevista")).dropna(subset=leg).withColumn("_versao", version)
    several = reports.groupBy(*leg).agg(F.min("_versao").alias("low"), F.max("_versao").alias("high")).where("low != high").select(*leg)
    others = [name for name in fields if name not in leg]

    def disagree(name: str) -> Column:
        known = F.count(name)
        return (F.min(name) != F.max(name)) | ((known > 0) & (known < F.count("*")))

    return (
        reports.join(several, leg, "left_semi")
        .groupBy(*leg)
        .agg(
            F.count("*").alias("n_linhas"),
            F.count_distinct("_versao").alias("n_versoes"),
            F.count_distinct("id_arquivo").alias("n_arquivos"),
            F.array_compact(F.array(*(F.when(disagree(name), name) for name in sorted(others)))).alias("campos_divergentes"),
        )
    )
