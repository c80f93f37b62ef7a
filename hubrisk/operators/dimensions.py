"""Gold dimensions: airports, carriers and calendar dates seen in silver legs.

Each dimension reads all silver legs, operated or not, keeps codes as exact
text and keeps one NULL member when the input has a NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hubrisk.functions.labels import airport_city, airport_name, carrier_name
from hubrisk.functions.times import date_key, date_parts, weekday_name


def members(legs: DataFrame, column: str) -> DataFrame:
    """Distinct values of one column, NULL included (partial aggregate before the shuffle)."""
    return legs.select(column).distinct()


def airport_codes(legs: DataFrame) -> DataFrame:
    """Distinct codes seen as origin or destination, from one scan."""
    both = F.explode(F.array(F.col("cd_icao_origem"), F.col("cd_icao_destino")))
    return legs.select(both.alias("cd_icao")).distinct()


def flight_dates(legs: DataFrame) -> DataFrame:
    """Distinct dates of scheduled departure, NULL included; missing days are not filled."""
    return legs.select(date_key("dt_partida_prevista").alias("sk_data")).distinct()


def dim_airports(legs: DataFrame) -> DataFrame:
    """Airports at either end of a leg, with their display name and city."""
    codes = airport_codes(legs)
    return codes.select(
        "cd_icao",
        airport_name("cd_icao").alias("nm_aeroporto"),
        airport_city("cd_icao").alias("nm_cidade"),
    )


def dim_carriers(legs: DataFrame) -> DataFrame:
    """Carriers seen in any leg, with their display name."""
    return members(legs, "cd_icao_empresa").select(
        "cd_icao_empresa", carrier_name("cd_icao_empresa").alias("nm_empresa")
    )


def dim_calendar(legs: DataFrame) -> DataFrame:
    """Dates of scheduled departure with year, month, day, English weekday and quarter."""
    dates = flight_dates(legs)
    parts = date_parts("sk_data")
    return dates.select(
        "sk_data",
        parts["nr_ano"].alias("nr_ano"),
        parts["nr_mes"].alias("nr_mes"),
        parts["nr_dia"].alias("nr_dia"),
        weekday_name("sk_data").alias("nm_dia_semana"),
        parts["nr_trimestre"].alias("nr_trimestre"),
    )
