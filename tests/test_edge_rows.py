"""Connection rules, dimensions and file handling on hand-written edge rows."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from hubrisk import rules as R
from hubrisk.operators.connections import fact_connections
from hubrisk.operators.dimensions import dim_airports, dim_calendar, dim_carriers
from hubrisk.operators.flights import silver, touching_hub
from hubrisk.operators.reports import risk_report, risk_summary
from hubrisk.sources.extract import read_extract, read_months
from hubrisk.functions.times import parse_time
from tests import edge_rows as E

NINE = list(R.SILVER_SOURCES.values())


def _legs(spark, path, encoding="UTF-8"):
    return silver(touching_hub(read_extract(spark, path, encoding=encoding, required=NINE)))


@pytest.fixture()
def legs(spark, tmp_path):
    return _legs(spark, E.write_csv(tmp_path / "vra_2025_01.csv"))


def test_bronze_keeps_hub_lines(spark, tmp_path):
    raw = read_extract(spark, E.write_csv(tmp_path / "x.csv"), required=NINE)
    assert raw.count() == 23
    assert touching_hub(raw).count() == 22


def test_connections_match_expected_pairs(legs):
    got = Counter(
        (r.cd_icao_empresa, r.nr_voo_chegada, r.nr_voo_partida, r.janela_conexao_min, r.desc_status_risco)
        for r in fact_connections(legs).collect()
    )
    assert got == Counter(E.EXPECTED_CONNECTIONS)


def test_fact_schema(legs):
    fact = fact_connections(legs)
    assert fact.columns == list(R.FACT_COLUMNS)
    types = dict(fact.dtypes)
    assert types["janela_conexao_min"] == "double"
    assert types["dt_chegada_real"].startswith("timestamp")


def test_risk_summary_and_report(legs):
    fact = fact_connections(legs)
    counts = {r.desc_status_risco: r["count"] for r in risk_summary(fact).collect()}
    assert counts == {"Risco Crítico": 4, "Risco Médio": 3, "Seguro": 3}
    report = risk_report(fact).collect()
    total = [r for r in report if r.section == "total"]
    assert total[0].n == 10
    tight = sorted((r for r in report if r.section == "tightest"), key=lambda r: r.rank)
    assert [r.rank for r in tight] == list(range(1, 11))
    assert [r.janela_conexao_min for r in tight][:3] == [30.0, 50.0, 50.0]


def test_arrival_delay(legs):
    delays = {r.nr_voo: r.vl_atraso_chegada_min for r in legs.collect()}
    assert delays["0100"] == 10.0
    assert delays["4000"] == -15.0
    assert delays["2000"] == -120.0
    assert delays["9000"] == 0.0
    assert delays["1000"] is None


def test_dimensions_keep_null_members(legs):
    airports = {r.cd_icao: (r.nm_aeroporto, r.nm_cidade) for r in dim_airports(legs).collect()}
    other = ("Outros", "Interior/Outros")
    assert airports == {
        "SBGR": ("Guarulhos", "São Paulo"), "SBRJ": ("Santos Dumont", "Rio de Janeiro"), "SBGL": ("Galeão", "Interior/Outros"),
        "SBSP": ("Congonhas", "Interior/Outros"), "SBBR": other, "SBPA": other, "KMIA": other, "LPPT": other, None: other,
    }
    carriers = {r.cd_icao_empresa: r.nm_empresa for r in dim_carriers(legs).collect()}
    assert carriers == {
        "GLO": "Gol Linhas Aéreas", "TAM": "LATAM Brasil", "AZU": "Azul Linhas Aéreas", "PTB": "VoePass",
        "AAL": "Empresa - AAL", "TAP": "Empresa - TAP", None: None,
    }
    calendar = {tuple(r) for r in dim_calendar(legs).collect()}
    assert calendar == {
        (dt.date(2025, 1, 15), 2025, 1, 15, "Wednesday", 1), (dt.date(2025, 1, 20), 2025, 1, 20, "Monday", 1),
        (dt.date(2025, 1, 31), 2025, 1, 31, "Friday", 1), (dt.date(2025, 2, 1), 2025, 2, 1, "Saturday", 1),
        (dt.date(2025, 4, 1), 2025, 4, 1, "Tuesday", 2), (None,) * 6,
    }


@pytest.mark.parametrize("encoding,bom", [("utf-8", False), ("utf-8", True), ("latin-1", False)])
def test_charsets_give_the_same_silver(spark, tmp_path, encoding, bom):
    spark_charset = "ISO-8859-1" if encoding == "latin-1" else "UTF-8"
    path = E.write_csv(tmp_path / "f.csv", encoding=encoding, bom=bom)
    got = sorted(map(tuple, _legs(spark, path, spark_charset).collect()), key=str)
    want = sorted(map(tuple, _legs(spark, E.write_csv(tmp_path / "g.csv")).collect()), key=str)
    assert got == want


def test_utf8_read_as_latin1_resolves_garbled_headers(spark, tmp_path):
    path = E.write_csv(tmp_path / "f.csv")
    legs = _legs(spark, path, "ISO-8859-1")
    assert Counter(
        (r.cd_icao_empresa, r.nr_voo_chegada, r.nr_voo_partida) for r in fact_connections(legs).collect()
    ) == Counter((c, a, b) for c, a, b, _, _ in E.EXPECTED_CONNECTIONS)
    status = {r.nr_voo: r.nm_situacao_voo for r in legs.collect()}
    assert status["0082"] == "NÃO INFORMADO".encode("utf-8").decode("latin-1")


def test_extra_and_shuffled_columns(spark, tmp_path):
    header = E.HEADER.split(";")
    order = [8, 3, 0, 5, 1, 7, 2, 6, 4]
    rows = [";".join([r.split(";")[i] for i in order] + ["extra"]) for r in E.ROWS]
    path = E.write_csv(tmp_path / "f.csv", rows=rows, header=";".join([header[i] for i in order] + ["Outra"]))
    raw = read_extract(spark, path, required=NINE)
    assert "Outra" in raw.columns
    got = sorted(map(tuple, silver(touching_hub(raw)).collect()), key=str)
    want = sorted(map(tuple, _legs(spark, E.write_csv(tmp_path / "g.csv")).collect()), key=str)
    assert got == want


def test_missing_header_is_named(spark, tmp_path):
    header = E.HEADER.replace("Situação Voo", "Status")
    path = E.write_csv(tmp_path / "f.csv", header=header)
    with pytest.raises(ValueError, match="Situação Voo"):
        read_extract(spark, path, required=NINE)


def test_inference_turns_flight_numbers_into_ints(spark, tmp_path):
    raw = read_extract(spark, E.write_csv(tmp_path / "f.csv"), infer_schema=True, required=NINE)
    types = dict(raw.dtypes)
    assert types["numero_voo"] == "int"
    assert types["partida_prevista"] == "string"
    assert 100 in {r.numero_voo for r in raw.collect()}


@pytest.mark.parametrize("text", ["31/02/2025 10:00", "1/1/2025 10:00", "01/01/2025 10:00:30", "01/01/2025 24:00",
                                  " ", "2025-01-01 10:00", "01/01/25 10:00", "00/00/0000 00:00",
                                  " 01/01/2025 10:00", "01/01/2025 10:00\n"])
def test_bad_times_are_null_or_raise_when_strict(spark, text):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_time("t")).first()[0] is None
    with pytest.raises(Exception):
        df.select(parse_time("t", strict=True)).collect()


def test_good_time_is_wall_clock(spark):
    df = spark.createDataFrame([("15/01/2025 08:50",), (None,)], "t string")
    assert [r[0] for r in df.select(parse_time("t")).collect()] == [dt.datetime(2025, 1, 15, 8, 50), None]


def test_months_loaded_together_keep_cross_month_pairs(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    january = [r for r in E.ROWS if "/02/2025" not in r]
    february = [r for r in E.ROWS if "/02/2025" in r]
    E.write_csv(landing / "VRA_2025_01.csv", rows=january)
    E.write_csv(landing / "vra_2025_02.csv", rows=february)
    raw = read_months(spark, str(landing), [(2025, 1), (2025, 2)], with_file=False, required=NINE)
    fact = fact_connections(silver(touching_hub(raw.select(*[F.col(c) for c in raw.columns]))))
    azul = [r for r in fact.collect() if r.cd_icao_empresa == "AZU"]
    assert len(azul) == 2
    with pytest.raises(FileNotFoundError, match="2025-03"):
        read_months(spark, str(landing), [(2025, 1), (2025, 3)], required=NINE)


def test_header_order_drift_is_an_error(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    E.write_csv(landing / "VRA_2025_01.csv")
    header = E.HEADER.split(";")
    swapped = ";".join([header[1], header[0], *header[2:]])
    rows = [";".join([r.split(";")[1], r.split(";")[0], *r.split(";")[2:]]) for r in E.ROWS]
    E.write_csv(landing / "VRA_2025_02.csv", rows=rows, header=swapped)
    with pytest.raises(Exception):
        read_months(spark, str(landing), [(2025, 1), (2025, 2)], with_file=False, required=NINE).collect()
