"""The stored history of legs, on legs and files made up for the tests."""

import datetime as dt
import os

import pytest

from hubrisk import rules as R
from hubrisk.plans.history import add_to_history, read_history
from tests.test_hub_load import SCHEMA, leg

PUBLISHED = {1: dt.datetime(2025, 2, 1), 2: dt.datetime(2025, 3, 1), 3: dt.datetime(2025, 4, 1)}


def report(number, status, **times):
    return leg("TAM", number, "SBRJ", R.HUB, status, dt_partida_prevista=(5, 10, 0), **times)


def test_files_open_and_close_versions(spark, scratch):
    path = f"{scratch}/history"
    files = {
        1: [report("1", None), report("2", R.OPERATED, dt_chegada_real=(5, 11, 0)), report(None, R.OPERATED)],
        # Of two states in one file the operated one counts; flight 2 is reported as before.
        2: [report("1", R.CANCELLED), report("1", R.OPERATED), report("2", R.OPERATED, dt_chegada_real=(5, 11, 0))],
        3: [report("2", R.OPERATED, dt_chegada_real=(5, 11, 0))] * 2,
    }

    def add(file):
        add_to_history(spark, path, spark.createDataFrame(files[file], SCHEMA), file, PUBLISHED[file])

    def versions():
        names = ("nr_voo", "n_versao", "nm_situacao_voo", "valido_de", "valido_ate")
        return sorted((tuple(row[name] for name in names) for row in read_history(spark, path).collect()), key=lambda row: row[:2])

    add(1)
    first = [name for _, _, names in os.walk(f"{path}/id_arquivo=1") for name in names]
    add(2)
    expected = [
        ("1", 1, None, PUBLISHED[1], PUBLISHED[2]),
        ("1", 2, R.OPERATED, PUBLISHED[2], None),
        ("2", 1, R.OPERATED, PUBLISHED[1], None),
    ]
    assert versions() == expected
    add(2)
    assert versions() == expected
    add(3)  # changes nothing
    assert versions() == expected
    assert [name for _, _, names in os.walk(f"{path}/id_arquivo=1") for name in names] == first
    with pytest.raises(ValueError, match="published before"):
        add(1)
