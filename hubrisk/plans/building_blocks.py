"""Single operators run over the whole extract table, one job each.

Each function applies one building block of the pipeline (a scan, a filter,
a projection, the pair join, a count, a distinct, a top-k, a parse) to the
tables of a data folder, so every block can be run and checked on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hubrisk import rules as R
from hubrisk.functions.times import minutes_between, parse_time
from hubrisk.operators.band_join import PAIRS
from hubrisk.operators.connections import fact_connections, pair_legs
from hubrisk.operators.dimensions import airport_codes, flight_dates, members
from hubrisk.operators.flights import arrivals, departures, operated, touching_hub
from hubrisk.operators.reports import TIGHTEST_ORDER, tightest
from hubrisk.plans import tables as T
from hubrisk.session import work_dir
from hubrisk.sources.layers import query_path, read_layer, write_layer

TIME_FIELDS = ("partida_prevista", "partida_real", "chegada_prevista", "chegada_real")


def scan_parquet(spark: SparkSession, root: str) -> DataFrame:
    """Every extract line, read from its Parquet table."""
    return read_layer(spark, f"{root.rstrip('/')}/vra_voos.parquet")


def scan_parquet_sql(spark: SparkSession, root: str) -> DataFrame:
    """Codes, times and status of every line, queried from the Parquet path in SQL."""
    cols = ["id_arquivo", "sigla_icao_empresa", "numero_voo", "sigla_icao_origem", "sigla_icao_destino",
            *TIME_FIELDS, "situacao_voo"]
    return query_path(spark, f"{root.rstrip('/')}/vra_voos.parquet", cols)


def sink_parquet(spark: SparkSession, root: str) -> DataFrame:
    """The hub lines written as Snappy Parquet twice into one folder, then read back (no doubling)."""
    path = f"{work_dir(spark, 'sink')}/vra_hub"
    hub = touching_hub(T.extract_lines(spark, root))
    write_layer(hub, path)
    write_layer(hub, path)
    return read_layer(spark, path)


def filter_hub(spark: SparkSession, root: str) -> DataFrame:
    """Lines whose origin or destination is exactly the hub."""
    return touching_hub(T.extract_lines(spark, root))


def filter_operated(spark: SparkSession, root: str) -> DataFrame:
    """Silver legs whose status is exactly 'REALIZADO'."""
    return operated(T.silver_legs(spark, root))


def filter_direction(spark: SparkSession, root: str) -> DataFrame:
    """Silver legs split into arrivals and departures at the hub (a hub-to-hub leg is both)."""
    legs = T.silver_legs(spark, root)
    return arrivals(legs).withColumn("sentido", F.lit("chegada")).unionByName(
        departures(legs).withColumn("sentido", F.lit("partida"))
    )


def join_connections(spark: SparkSession, root: str) -> DataFrame:
    """Ungraded connection pairs with their gap, from the binned band join."""
    return pair_legs(T.silver_legs(spark, root))


def count_by_risk(spark: SparkSession, root: str) -> DataFrame:
    """Connections per risk label."""
    return T.counted_connections(spark, root).groupBy("desc_status_risco").agg(F.sum(PAIRS).alias("n"))


def distinct_codes(spark: SparkSession, root: str) -> DataFrame:
    """Distinct carrier codes of silver legs, NULL included."""
    return members(T.silver_legs(spark, root), "cd_icao_empresa")


def distinct_dates(spark: SparkSession, root: str) -> DataFrame:
    """Distinct scheduled departure dates of silver legs, NULL included."""
    return flight_dates(T.silver_legs(spark, root))


def union_airports(spark: SparkSession, root: str) -> DataFrame:
    """Distinct airport codes at either end of silver legs, from one scan."""
    return airport_codes(T.silver_legs(spark, root))


def topk_tightest(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ten tightest connections: gap, carrier, flight numbers and label."""
    return tightest(T.connections(spark, root).select(*TIGHTEST_ORDER, "desc_status_risco"), n)


def parse_times(spark: SparkSession, root: str) -> DataFrame:
    """Every line's four time texts beside their parsed values (NULL when the text is not a real minute)."""
    lines = T.extract_lines(spark, root)
    return lines.select(
        *[F.col(c) for c in TIME_FIELDS],
        *[parse_time(c).alias(f"dt_{c}") for c in TIME_FIELDS],
    )


def arrival_delay(spark: SparkSession, root: str) -> DataFrame:
    """Each line's arrival delay in minutes (actual minus scheduled arrival)."""
    lines = T.extract_lines(spark, root)
    delay = minutes_between(parse_time("chegada_prevista"), parse_time("chegada_real"))
    return lines.select("id_arquivo", "sigla_icao_empresa", "numero_voo", delay.alias("vl_atraso_chegada_min"))


def connection_gap(spark: SparkSession, root: str) -> DataFrame:
    """Gap and risk label of every connection."""
    return fact_connections(T.silver_legs(spark, root)).select(
        "cd_icao_empresa", "nr_voo_chegada", "nr_voo_partida", "janela_conexao_min", "desc_status_risco"
    )


def project_staging(spark: SparkSession, root: str) -> DataFrame:
    """Silver legs in the staging view's fixed column order."""
    from hubrisk.operators.flights import staging

    return staging(T.silver_legs(spark, root)).select(*R.SILVER_COLUMNS)
