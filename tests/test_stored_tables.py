"""Timetable, rebooking, repair, table checks and forecast on rows made up for the tests."""

import datetime as dt
import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from hubrisk import rules as R
from hubrisk.operators.forecast import MEASURES, forecast_days
from hubrisk.operators.next_event import next_event
from hubrisk.operators.repair import repair_lines
from hubrisk.operators.timetable import rebuild_timetable
from hubrisk.plans import queries as Q
from hubrisk.plans import quarantine
from hubrisk.plans import tables as T

SEVEN = "cd_icao_empresa string, nr_voo_chegada string, nr_voo_partida string, dt_chegada_real timestamp_ntz, dt_partida_prevista timestamp_ntz, janela_conexao_min double, desc_status_risco string"


def rows(df):
    return Counter(map(str, df.collect()))


def test_next_event_is_found_days_later(spark):
    draw = random.Random(3)
    start = dt.datetime(2025, 1, 1)

    def times(n):
        return [(draw.choice(["a", "b", None]), start + dt.timedelta(minutes=draw.choice([draw.randrange(20_000), 30]))) for _ in range(n)]

    asked, events = [*times(200), ("a", None)], times(40)
    found = next_event(
        spark.createDataFrame(asked, "k string, at timestamp_ntz"), spark.createDataFrame(events, "k string, t timestamp_ntz"), ["k"], "at", "t", "next"
    )
    expected = [(k, at, min((t for e, t in events if k and at and e == k and t >= at), default=None)) for k, at in asked]
    assert Counter(map(tuple, found.collect())) == Counter(expected)


def test_timetable_breaks_at_pauses(spark):
    days = [dt.datetime(2025, 1, day, 8, 5) for day in (1, 1, 8, 15, 23, 24)]
    legs = spark.createDataFrame([(None, "1", "SBGR", "SBSP", day) for day in [*days, None]], "cd_icao_empresa string, nr_voo string, cd_icao_origem string, cd_icao_destino string, dt_partida_prevista timestamp_ntz")
    found = sorted(tuple(row)[4:] for row in rebuild_timetable(legs).collect())
    assert found == [("08:05", dt.date(2025, 1, 1), dt.date(2025, 1, 15), 3, [3]), ("08:05", dt.date(2025, 1, 23), dt.date(2025, 1, 24), 2, [4, 5])]


REPAIRS = [  # time text, as repaired
    ("01/02/2025 10:00", "01/02/2025 10:00"), ("1/2/2025 10:00", "01/02/2025 10:00"), (" 1/12/2025 10:00:59\t", "01/12/2025 10:00"),
    ("2025-02-01 23:59", "01/02/2025 23:59"), ("2025-02-01 23:59:00", "2025-02-01 23:59:00"), ("31/02/2025 10:00", "31/02/2025 10:00"),
    ("1/2/2025 24:00", "1/2/2025 24:00"), ("1/2/25 10:00", "1/2/25 10:00"), ("1/2/2025 10:00:60", "1/2/2025 10:00:60"), ("  ", None), (None, None),
    ("1/2/2025 9:00", "1/2/2025 9:00"), ("2025-2-1 10:00", "2025-2-1 10:00"), ("1/2/2025 10:61", "1/2/2025 10:61"),
]


def line(**fields):
    base = {name: None for name in R.RAW_COLUMNS} | {
        "sigla_icao_empresa": "TAM", "numero_voo": "1", "sigla_icao_origem": "SBGR", "sigla_icao_destino": "SBSP", "situacao_voo": "REALIZADO",
    }
    return tuple((base | fields)[name] for name in R.RAW_COLUMNS)


def lines_of(spark, *lines):
    kinds = ", ".join(f"{name} {'int' if name == 'numero_assentos' else 'string'}" for name in R.RAW_COLUMNS)
    return spark.createDataFrame([(1, *one) for one in lines], f"id_arquivo long, {kinds}")


def test_repairs_change_form_only(spark):
    found = repair_lines(lines_of(spark, *(line(partida_real=text) for text, _ in REPAIRS))).select("partida_real", "reasons").collect()
    assert [row["partida_real"] for row in found] == [repaired for _, repaired in REPAIRS]
    codes = line(sigla_icao_empresa=" tam\n", sigla_icao_origem="　", situacao_voo="não informado ", justificativa=" as it is ")
    row = repair_lines(lines_of(spark, codes)).first()
    assert (row["sigla_icao_empresa"], row["sigla_icao_origem"], row["situacao_voo"], row["justificativa"]) == ("TAM", None, "NÃO INFORMADO", " as it is ")
    assert row["reasons"] == ["airport_missing"]


def test_repair_moves_every_line_once(spark, scratch, monkeypatch):
    lines = lines_of(spark, line(), line(sigla_icao_empresa="tam"), line(sigla_icao_empresa="tam"), line(numero_voo=None))
    folder = f"{scratch}/q"
    quarantine.store_checked(lines, folder)

    def held():
        return quarantine.clean_lines(spark, folder).count(), quarantine.quarantined_lines(spark, folder).count()

    assert held() == (1, 3)
    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped midway"):
        stop = F.raise_error(F.lit("stopped midway")).cast("string")
        patch.setattr(quarantine, "repair_lines", lambda found: repair_lines(found).withColumn("justificativa", stop))
        quarantine.repair_quarantine(spark, folder)
    assert held() == (1, 3)
    for _ in range(2):
        assert quarantine.repair_quarantine(spark, folder).count() == 3
        assert held() == (3, 1)


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_forecast_follows_weekdays_only_if_they_differ(spark):
    first, last = dt.date(2025, 1, 6), dt.date(2025, 3, 2)  # eight whole weeks
    days = [first + dt.timedelta(days=i) for i in range(56)]
    draw = random.Random(5)
    load = {"chegadas": lambda day: 100 + 50 * (day.weekday() == 4), "partidas": lambda day: 100 + draw.randrange(-9, 10), "conexoes_criticas": lambda day: 0}
    daily = spark.createDataFrame([(day, name, load[name](day)) for day in days for name in MEASURES], "dia date, medida string, n long")
    found = {(row["medida"], row["dia"].weekday()): row for row in forecast_days(daily, last + dt.timedelta(days=1), last + dt.timedelta(days=7)).collect()}
    assert found["chegadas", 4]["previsto"] == pytest.approx(150) and found["chegadas", 0]["previsto"] == pytest.approx(100)
    level = sum(found["partidas", day]["media_dia_semana"] for day in range(7)) / 7
    assert all(abs(found["partidas", day]["previsto"] - level) <= abs(found["partidas", day]["media_dia_semana"] - level) for day in range(7))
    assert all(row["minimo"] <= row["previsto"] <= row["maximo"] for row in found.values()) and found["conexoes_criticas", 1]["previsto"] == 0


def test_forecast_of_april_beats_weekday_means(spark, data_root):
    from hubrisk.operators.forecast import daily_load

    root = str(data_root / "sf0.1")
    daily = daily_load(T.silver_legs(spark, root), T.connections(spark, root), dt.date(2025, 1, 1), dt.date(2025, 4, 30)).toPandas()
    past = spark.createDataFrame(daily[daily["dia"] < dt.date(2025, 4, 1)], "dia date, medida string, n long")
    both = forecast_days(past, dt.date(2025, 4, 1), dt.date(2025, 4, 30)).toPandas().merge(daily, on=["dia", "medida"])
    errors = {way: ((both[way] - both["n"]).abs() / both.groupby("medida")["n"].transform("mean")).mean() for way in ("previsto", "media_dia_semana")}
    assert errors["previsto"] < errors["media_dia_semana"]
    assert ((both["n"] >= both["minimo"]) & (both["n"] <= both["maximo"])).mean() > 0.6


def test_forecast_covers_the_next_month(spark, data_root):
    found = Q.forecast_next_month(spark, os.path.join(data_root, "sf0.001")).collect()
    assert {row["dia"] for row in found} == {dt.date(2025, 5, day) for day in range(1, 32)} and len(found) == 93
