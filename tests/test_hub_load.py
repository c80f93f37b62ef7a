"""Load of the hub and planned connections on a few legs made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from hubrisk import rules as R
from hubrisk.functions.places import great_circle_km
from hubrisk.operators.connections import connection_counts, fact_connections
from hubrisk.operators.detours import hub_dependent_pairs
from hubrisk.operators.hub_load import bank_load, peak_open_connections
from hubrisk.operators.planned import held_departures, recommended_connect_time

SCHEMA = ", ".join(
    f"{name} {'timestamp_ntz' if name.startswith('dt_') else 'double' if name.startswith('vl_') else 'string'}" for name in R.SILVER_COLUMNS
)


def leg(carrier, number, origin, destination, status=R.OPERATED, **times):
    """A leg whose times are given as (day of January, hour, minute)."""
    row = dict.fromkeys(R.SILVER_COLUMNS) | {
        "cd_icao_empresa": carrier, "nr_voo": number, "cd_icao_origem": origin, "cd_icao_destino": destination, "nm_situacao_voo": status,
    }
    return tuple((row | {name: dt.datetime(2025, 1, *time) for name, time in times.items()}).values())


def arrival(carrier, planned, actual, origin="SBRJ"):
    return leg(carrier, "1", origin, R.HUB, dt_chegada_prevista=planned, dt_chegada_real=actual)


def departure(carrier, planned, actual, destination="SBSP"):
    return leg(carrier, "2", R.HUB, destination, dt_partida_prevista=planned, dt_partida_real=actual)


def test_counts_stand_for_every_connection(spark):
    rows = [arrival("TAM", (5, 10, 0), (5, 10, 0))] * 3 + [departure("TAM", (5, 11, 0), (5, 11, 0))] * 4
    rows += [departure("TAM", (5, 10, 29), (5, 10, 29)), arrival(None, (5, 10, 0), (5, 10, 0))]
    legs = spark.createDataFrame(rows, SCHEMA)
    counted = connection_counts(legs).collect()
    assert [(row["n_pares"], row["janela_conexao_min"], row["desc_status_risco"]) for row in counted] == [(12, 60.0, R.RISK_MEDIUM)]
    assert fact_connections(legs).count() == 12
    assert connection_counts(legs.where("false")).count() == 0


def test_peak_past_midnight(spark):
    legs = spark.createDataFrame(
        [
            arrival("TAM", (5, 23, 0), (5, 23, 0)),
            departure("TAM", (6, 0, 0), (6, 0, 0)),  # closes at midnight, so it is not open on the 6th
            departure("TAM", (6, 1, 0), (6, 1, 0)),
            arrival("GLO", (6, 1, 0), (6, 1, 0)),  # opens in the minute the other one closes
            departure("GLO", (6, 1, 40), (6, 1, 40)),
        ],
        SCHEMA,
    )
    peaks = {row["dt_referencia"].day: tuple(row)[1:] for row in peak_open_connections(connection_counts(legs)).collect()}
    assert peaks == {5: (2, dt.datetime(2025, 1, 5, 23), 0), 6: (1, dt.datetime(2025, 1, 6), 0)}


def test_banks_count_hours_without_connections(spark):
    legs = spark.createDataFrame(
        [arrival("TAM", (5, 10, 0), (5, 10, 5)), departure("TAM", (5, 10, 50), (5, 11, 0)), arrival(None, (5, 10, 0), (5, 10, 59))], SCHEMA
    )
    rows = {(row["cd_icao_empresa"], row["hora_inicio"].hour): tuple(row)[2:] for row in bank_load(legs).collect()}
    assert rows == {("TAM", 10): (1, 0, 1), ("TAM", 11): (0, 1, 0), (None, 10): (1, 0, 0)}


def test_minimum_connect_time(spark):
    late = [arrival("TAM", (day, 10, 0), (day, 10, 20)) for day in (5, 6)]
    legs = late + [departure("TAM", (5, 10, 40), (5, 10, 40)), departure("TAM", (6, 11, 0), (6, 11, 0))]
    legs += [arrival("GLO", (5, 10, 0), (5, 10, 20)), departure("GLO", (5, 10, 30), (5, 10, 30))]
    found = {row[0]: tuple(row)[1:] for row in recommended_connect_time(spark.createDataFrame(legs, SCHEMA)).collect()}
    assert found == {"TAM": (2, 0.5, 60, 1), "GLO": (1, 0.0, None, 0)}


def test_departures_wait_for_the_last_passenger_within_the_limit(spark):
    legs = [arrival("TAM", (5, 9, 0), (5, 9, late)) for late in (40, 50)] + [arrival("TAM", (5, 9, 0), (5, 11, 0))]
    legs += [departure("TAM", (5, 10, 0), (5, 10, 0))] * 2  # two flights alike, both held
    found = {row["limite_min"]: tuple(row)[2:] for row in held_departures(spark.createDataFrame(legs, SCHEMA)).collect()}
    assert found == {15: (6, 2, 2, 20), 30: (6, 4, 2, 40), 60: (6, 4, 2, 40)}


def test_detours(spark):
    places = spark.createDataFrame([("AAAA", 0.0, 0.0), ("SBGR", 0.0, 90.0)], "cd_icao string, latitude double, longitude double")
    counted = spark.createDataFrame([("AAAA", "AAAA", 2), ("AAAA", None, 1)], "origem string, destino string, n_pares long")
    lines = spark.createDataFrame([("AAAA", "AAAA", R.OPERATED)], "sigla_icao_origem string, sigla_icao_destino string, situacao_voo string")
    quarter = 6371 * 3.141592653589793 / 2
    found = {row["destino"]: row for row in hub_dependent_pairs(counted, lines, places).collect()}
    assert (found["AAAA"]["n_diretos"], found["AAAA"]["km_direto"], found["AAAA"]["fator_desvio"]) == (1, 0.0, None)
    assert abs(found["AAAA"]["km_via_hub"] - 2 * quarter) < 1e-6
    assert tuple(found[None])[2:] == (1, 0, None, None, None)
    assert spark.range(1).select(great_circle_km(*(F.lit(None).cast("double"),) * 4)).first()[0] is None
