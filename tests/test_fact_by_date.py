"""The connection fact as it is stored and compared by date of departure. Legs are made up for the tests."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from hubrisk import rules as R
from hubrisk.operators.connections import fact_by_date, fact_connections

ARRIVAL = ("TAM", "1", "SBRJ", "SBGR", None, "2025-01-01 22:00")
DEPARTURES = [("TAM", "2", "SBGR", "SBSP", f"2025-01-0{day}", None) for day in ("1 23:00", "2 00:00", "2 01:00", "2 02:00", "2 02:01")]


def legs(spark, rows):
    texts = spark.createDataFrame(rows, "cd_icao_empresa string, nr_voo string, cd_icao_origem string, cd_icao_destino string, dep string, arr string")
    times = {"dt_partida_prevista": "dep", "dt_chegada_real": "arr", "dt_partida_real": "dep", "dt_chegada_prevista": "arr"}
    typed = texts.withColumns({name: F.col(text).cast("timestamp_ntz") for name, text in times.items()})
    return typed.withColumns({"nm_situacao_voo": F.lit(R.OPERATED), "vl_atraso_chegada_min": F.lit(0.0)}).select(*R.SILVER_COLUMNS)


def test_connections_come_by_date_without_being_moved(spark):
    rows = legs(spark, [ARRIVAL, ARRIVAL, *DEPARTURES])
    fact = fact_by_date(rows)
    want = fact_connections(rows).withColumn(R.PARTITION_COLUMN, F.to_date("dt_partida_prevista"))
    assert Counter(map(tuple, fact.collect())) == Counter(map(tuple, want.collect()))
    assert fact.count() == 8  # four departures within 30 to 240 minutes, each for both copies of the arrival
    plan = fact._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan[: plan.index("SortMergeJoin")]
    parts = fact.select(F.spark_partition_id(), R.PARTITION_COLUMN).collect()
    assert all(a[1] <= b[1] for a, b in zip(parts, parts[1:]) if a[0] == b[0])
