"""Layer writes, partition overwrites, reruns and streaming jobs that restart."""

import os
import time

import pytest
from pyspark.sql import functions as F

from hubrisk import rules as R
from hubrisk.functions.times import parse_time, valid_time_text
from hubrisk.plans import tables as T
from hubrisk.sources.layers import overwrite_partitions, publish_path_view, publish_table, read_layer, write_layer
from hubrisk.streaming import ingest, movements, quarantine


def test_partitioned_only_when_column_present(spark, scratch):
    df = spark.createDataFrame([(1, "2025-01-01"), (2, "2025-01-02")], "x int, dt_referencia string")
    write_layer(df, f"{scratch}/with")
    write_layer(df.drop("dt_referencia"), f"{scratch}/without")
    assert any(name.startswith("dt_referencia=") for name in os.listdir(f"{scratch}/with"))
    assert not any(name.startswith("dt_referencia=") for name in os.listdir(f"{scratch}/without"))


def test_dynamic_overwrite_keeps_other_partitions(spark, scratch):
    path = f"{scratch}/p"
    first = spark.createDataFrame([(1, "a"), (2, "b")], "x int, part string")
    overwrite_partitions(first, path, ["part"])
    overwrite_partitions(spark.createDataFrame([(3, "a")], "x int, part string"), path, ["part"])
    got = sorted((r.x, r.part) for r in read_layer(spark, path).collect())
    assert got == [(2, "b"), (3, "a")]


def test_view_reads_the_latest_files(spark, scratch):
    path = f"{scratch}/silver"
    cols = ["a", "b"]
    write_layer(spark.createDataFrame([(1, 2)], "a int, b int"), path)
    view = publish_path_view(spark, path, "v_latest", cols)
    assert view.count() == 1
    write_layer(spark.createDataFrame([(1, 2), (3, 4)], "a int, b int"), path)
    assert spark.table("v_latest").count() == 2


def test_publish_table_twice_does_not_double(spark, scratch):
    spark.sql(f"CREATE DATABASE IF NOT EXISTS gold_test LOCATION '{scratch}/gold'")
    df = spark.createDataFrame([(1,), (2,)], "x int")
    publish_table(df, "t", f"{scratch}/gold/t", schema="gold_test")
    spark.sql("DROP TABLE gold_test.t")
    publish_table(df, "t", f"{scratch}/gold/t", schema="gold_test")
    assert publish_table(df, "t", f"{scratch}/gold/t", schema="gold_test").count() == 2


def _drive(spark, root, scratch, start):
    lines = T.extract_lines(spark, root)
    source = f"{scratch}/source"
    ids = [r.id_arquivo for r in lines.select("id_arquivo").distinct().orderBy("id_arquivo").collect()]
    lines.filter(F.col("id_arquivo") == ids[0]).write.parquet(source)

    def stream():
        return spark.readStream.schema(lines.schema).option("maxFilesPerTrigger", 2).parquet(source)

    query = start(stream(), f"{scratch}/checkpoint")
    query.processAllAvailable()
    for i, file_id in enumerate(ids[1:]):
        lines.filter(F.col("id_arquivo") == file_id).write.mode("append").parquet(source)
        if i == 0:
            query.stop()
            query = start(stream(), f"{scratch}/checkpoint")
        query.processAllAvailable()
    query.stop()


def test_streamed_hourly_movements_equal_batch(spark, data_root, scratch):
    from hubrisk.operators.analytics import hub_movements_per_hour

    root = str(data_root / "sf0.001")
    table = f"{scratch}/hourly"
    _drive(spark, root, scratch, lambda s, c: movements.start_hourly(s, table, c))
    got = sorted(tuple(r) for r in movements.current_hourly(spark, table).collect())
    want = sorted(tuple(r) for r in hub_movements_per_hour(T.silver_legs(spark, root)).collect())
    assert got == want


def test_failed_rewrite_keeps_the_old_rows(spark, scratch):
    path = f"{scratch}/layer"
    good = spark.createDataFrame([(1,), (2,)], "x int")
    bad = spark.range(3).select(F.when(F.col("id") == 2, F.raise_error(F.lit("stopped midway"))).otherwise(F.col("id")).cast("int").alias("x"))
    spark.sql(f"CREATE DATABASE IF NOT EXISTS gold_safe LOCATION '{scratch}/gold'")
    write_layer(good, path)
    publish_table(good, "t", f"{scratch}/gold/t", schema="gold_safe")
    with pytest.raises(Exception, match="stopped midway"):
        write_layer(bad, path)
    with pytest.raises(Exception, match="stopped midway"):
        publish_table(bad, "t", f"{scratch}/gold/t", schema="gold_safe")
    assert read_layer(spark, path).count() == 2
    assert spark.table("gold_safe.t").count() == 2


def test_layer_can_be_rebuilt_from_itself(spark, scratch):
    path = f"{scratch}/layer"
    write_layer(spark.range(4), path)
    write_layer(read_layer(spark, path).filter("id > 0"), path)
    assert read_layer(spark, path).count() == 3
    assert [name for name in os.listdir(scratch) if "staged" in name] == []


def _line(**fields):
    """One extract line made up for the test."""
    return tuple(fields.get(name) for name in R.RAW_COLUMNS)


def _leg(number, origin, target, departure, arrival):
    return _line(
        sigla_icao_empresa="AAA", numero_voo=number, sigla_icao_origem=origin, sigla_icao_destino=target,
        partida_prevista=departure, partida_real=departure, chegada_prevista=arrival, chegada_real=arrival,
        situacao_voo=R.OPERATED,
    )


def _lines(spark, *rows):
    schema = ", ".join(f"{name} string" for name in R.RAW_COLUMNS)
    return spark.createDataFrame(list(rows), schema).withColumn("id_arquivo", F.lit(1))


def test_stream_without_bad_lines(spark, scratch):
    rows = _lines(
        spark,
        _leg("1", "SBGL", R.HUB, "01/01/2025 08:00", "01/01/2025 10:00"),
        _leg("2", "SBGL", "SBSP", "01/01/2025 08:00", "01/01/2025 10:00"),
    )
    rows.write.parquet(f"{scratch}/source")
    stream = spark.readStream.schema(rows.schema).parquet(f"{scratch}/source")
    query = quarantine.start_quarantine(stream, f"{scratch}/bad", f"{scratch}/clean", f"{scratch}/checkpoint")
    query.processAllAvailable()
    query.stop()
    assert quarantine.stored_quarantine(spark, f"{scratch}/bad").count() == 0
    assert [r.nr_voo for r in read_layer(spark, f"{scratch}/clean").collect()] == ["1"]


def test_lines_are_checked_without_building_their_times(spark):
    texts = "'29/02/2024 23:59', '29/02/2023 10:00', '29/02/1900 10:00', '31/04/2025 10:00', '01/01/2025 24:00', '1/01/2025 10:00', '', NULL"
    times = spark.sql(f"SELECT explode(array({texts})) AS text").select("text", valid_time_text("text").alias("valid"), parse_time("text").alias("time"))
    assert [row.valid for row in times.collect()] == [row.time is not None for row in times.collect()] == [True] + [False] * 7
    checked = times.select("valid")
    assert "timestamp" not in checked._jdf.queryExecution().optimizedPlan().toString()


def test_files_are_taken_once_whatever_their_dates(spark, scratch):
    landing, day = f"{scratch}/landing", 86400
    os.makedirs(landing)
    published = [("a.csv", 1, "UTF-8")]

    def land(name, number, age):
        leg = _leg(number, "SBGL", R.HUB, "01/01/2025 08:00", "01/01/2025 10:00")
        with open(f"{landing}/{name}", "w", encoding="utf-8") as file:
            file.write(";".join(R.RAW_COLUMNS) + "\n" + ";".join(value or "" for value in leg) + "\n")
        os.utime(f"{landing}/{name}", (time.time() - age * day,) * 2)
        query.processAllAvailable()

    def manifest():
        return spark.createDataFrame(published, "nome_arquivo string, id_arquivo int, codificacao string")

    query = ingest.start_bronze_ingest(spark, landing, f"{scratch}/bronze", f"{scratch}/checkpoint", manifest)
    land("a.csv", "1", 90)
    published += [("b.csv", 2, "UTF-8"), ("c.csv", 3, "UTF-8")]  # known only after the start
    land("b.csv", "2", 30)
    land("a.csv", "1", 0)  # again under its old name
    land("c.csv", "3", 60)  # older than the newest
    query.stop()
    got = sorted((r.id_arquivo, r.numero_voo) for r in ingest.stored_bronze(spark, f"{scratch}/bronze").collect())
    assert got == [(1, "1"), (2, "2"), (3, "3")]
