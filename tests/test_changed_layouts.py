"""Monthly files whose columns moved, went missing or were added. The files are made up for the tests."""

import datetime as dt

import pytest
from hubrisk.sources.extract import field_name

ORIGIN, DESTINATION = "Sigla ICAO Aeroporto Origem", "Sigla ICAO Aeroporto Destino"
PERIODS = [(2025, 1), (2025, 2)]


@pytest.fixture()
def manifest(spark):
    rows = [(month, f"VRA_2025_{month:02d}.csv", charset, dt.date(2025, month, 1)) for month, charset in ((1, "UTF-8"), (2, "ISO-8859-1"))]
    return spark.createDataFrame(rows, "id_arquivo long, nome_arquivo string, codificacao string, publicado_em date")


def land(folder, month, charset, *lines):
    (folder / f"VRA_2025_{month:02d}.csv").write_text("\n".join(lines) + "\n", encoding=charset)


def test_field_names():
    assert [field_name(header) for header in ("Referência", " Nº de  Assentos ", "id")] == ["referencia", "no_de_assentos", "id"]
