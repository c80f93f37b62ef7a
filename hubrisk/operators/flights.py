"""Extract lines to silver legs: hub filter, renaming, typing and arrival delay."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hubrisk import rules as R
from hubrisk.functions.times import minutes_between, parse_time


def touching_hub(raw: DataFrame, hub: str = R.HUB, origin: str = "sigla_icao_origem",
                 destination: str = "sigla_icao_destino") -> DataFrame:
    """Lines whose origin or destination is exactly the hub; one NULL end is fine."""
    return raw.filter((F.col(origin) == hub) | (F.col(destination) == hub))


def require_columns(df: DataFrame, columns, what: str = "input") -> None:
    """Raise a ValueError naming every required column the frame lacks."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks required column(s): {', '.join(missing)}")


def silver_columns(strict: bool = False) -> list:
    """The ten silver column expressions over raw extract fields.

    Codes, flight number and status are copied unchanged (no trimming or case
    folding); the four times are parsed from ``dd/MM/yyyy HH:mm``; the arrival
    delay is actual minus scheduled arrival in minutes.
    """
    times = {
        name: parse_time(F.col(R.SILVER_SOURCES[name]), strict)
        for name in ("dt_partida_prevista", "dt_partida_real", "dt_chegada_prevista", "dt_chegada_real")
    }
    cols = []
    for name in R.SILVER_COLUMNS:
        if name in times:
            cols.append(times[name].alias(name))
        elif name == "vl_atraso_chegada_min":
            cols.append(minutes_between(times["dt_chegada_prevista"], times["dt_chegada_real"]).alias(name))
        else:
            cols.append(F.col(R.SILVER_SOURCES[name]).cast("string").alias(name))
    return cols


def standardize(raw: DataFrame, strict: bool = False, keep=()) -> DataFrame:
    """Silver legs from raw extract lines, in one projection; no row is dropped.

    ``keep`` carries extra raw columns (such as ``id_arquivo``) in front of
    the ten silver columns.
    """
    require_columns(raw, [*R.SILVER_SOURCES.values(), *keep], "extract")
    return raw.select(*[F.col(c) for c in keep], *silver_columns(strict))


def silver(bronze: DataFrame, strict: bool = False, keep=()) -> DataFrame:
    """Silver legs from bronze lines (the hub lines of the extract)."""
    return standardize(bronze, strict, keep)


def staging(silver_legs: DataFrame) -> DataFrame:
    """The staging view's ten columns, in their fixed order."""
    require_columns(silver_legs, R.SILVER_COLUMNS, "silver")
    return silver_legs.select(*R.SILVER_COLUMNS)


def operated(legs: DataFrame, status: str = R.OPERATED) -> DataFrame:
    """Legs whose status is exactly ``status``; NULL and other spellings are dropped."""
    return legs.filter(F.col("nm_situacao_voo") == status)


def arrivals(legs: DataFrame, hub: str = R.HUB) -> DataFrame:
    """Legs that end at the hub."""
    return legs.filter(F.col("cd_icao_destino") == hub)


def departures(legs: DataFrame, hub: str = R.HUB) -> DataFrame:
    """Legs that start at the hub."""
    return legs.filter(F.col("cd_icao_origem") == hub)
