"""The input tables of a data folder and the frames every job derives from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hubrisk import rules as R
from hubrisk.operators.connections import connection_counts, fact_connections
from hubrisk.operators.flights import standardize, touching_hub


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A Parquet table ``name`` of the data folder ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def extract_lines(spark: SparkSession, root: str) -> DataFrame:
    """All extract lines, one row per line of a monthly file, tagged with ``id_arquivo``."""
    return table(spark, root, "vra_voos")


def manifest(spark: SparkSession, root: str) -> DataFrame:
    """The manifest of published monthly files."""
    return table(spark, root, "vra_arquivos")


def airport_register(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "aerodromos")


def carrier_register(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "empresas_aereas")


def bronze_lines(spark: SparkSession, root: str, hub: str = R.HUB) -> DataFrame:
    """Hub lines of all files (the bronze rows), with ``id_arquivo``."""
    return touching_hub(extract_lines(spark, root), hub)


def silver_legs(spark: SparkSession, root: str, hub: str = R.HUB, keep=()) -> DataFrame:
    """Silver legs of all files, computed in one projection over the hub lines."""
    return standardize(bronze_lines(spark, root, hub), keep=keep)


def connections(spark: SparkSession, root: str, rules: R.ConnectionRules = R.ConnectionRules(), **extra) -> DataFrame:
    """The connection fact over all files."""
    return fact_connections(silver_legs(spark, root, rules.hub), rules, **extra)


def counted_connections(spark: SparkSession, root: str, rules: R.ConnectionRules = R.ConnectionRules(), **extra) -> DataFrame:
    """The connections over all files as counts per carrier and pair of minutes, for summaries."""
    return connection_counts(silver_legs(spark, root, rules.hub), rules, **extra)
