"""Airport pairs that travellers reach through the hub, and what the detour costs them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hubrisk import rules as R
from hubrisk.functions.places import great_circle_km
from hubrisk.operators.band_join import PAIRS


def hub_dependent_pairs(counted: DataFrame, lines: DataFrame, airports: DataFrame, hub: str = R.HUB) -> DataFrame:
    """Connections per origin and destination with the direct flights between them and the distance by either way.

    ``counted`` holds rows of ``connection_counts`` with ``origem`` and ``destino``.
    Everything is counted per route before it is joined, so no airport is a
    hot key. A distance is NULL when the register lacks an airport it needs.
    """
    routes = counted.groupBy("origem", "destino").agg(F.sum(PAIRS).alias("n_conexoes")).withColumn("hub", F.lit(hub))
    direct = (
        lines.where(F.col("situacao_voo") == R.OPERATED)
        .groupBy(F.col("sigla_icao_origem").alias("_from"), F.col("sigla_icao_destino").alias("_to"))
        .agg(F.count("*").alias("n_diretos"))
    )
    found = routes.join(direct, (F.col("origem") == F.col("_from")) & (F.col("destino") == F.col("_to")), "left")
    for end in ("origem", "destino", "hub"):
        place = airports.select(
            F.col("cd_icao").alias(f"_{end}"), F.col("latitude").alias(f"{end}_lat"), F.col("longitude").alias(f"{end}_lon")
        )
        found = found.join(place, F.col(end) == F.col(f"_{end}"), "left")

    def km(start: str, end: str):
        return great_circle_km(*(F.col(f"{place}_{part}") for place in (start, end) for part in ("lat", "lon")))

    return found.select(
        "origem",
        "destino",
        "n_conexoes",
        F.coalesce("n_diretos", F.lit(0)).alias("n_diretos"),
        km("origem", "destino").alias("km_direto"),
        (km("origem", "hub") + km("hub", "destino")).alias("km_via_hub"),
    ).withColumn("fator_desvio", F.try_divide("km_via_hub", "km_direto"))
