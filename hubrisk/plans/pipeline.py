"""Layer builds and the full refresh: landed CSV -> bronze -> silver -> view -> gold.

Each step replaces its output, so the refresh can be rerun after a stop
without clean-up: files of an unfinished write are never committed, and the
next run overwrites every layer whole.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hubrisk import rules as R
from hubrisk.operators.connections import fact_connections
from hubrisk.operators.dimensions import dim_airports, dim_calendar, dim_carriers
from hubrisk.operators.flights import silver, staging, touching_hub
from hubrisk.sources.extract import read_months, tag_files
from hubrisk.sources.layers import ensure_schema, publish_path_view, publish_table, read_layer, write_layer

GOLD_BUILDS = {
    R.FACT_TABLE: lambda legs, rules: fact_connections(legs, rules),
    R.DIM_AIRPORTS: lambda legs, rules: dim_airports(legs),
    R.DIM_CARRIERS: lambda legs, rules: dim_carriers(legs),
    R.DIM_CALENDAR: lambda legs, rules: dim_calendar(legs),
}


def bronze(raw: DataFrame, hub: str = R.HUB) -> DataFrame:
    """Bronze rows: the lines touching the hub, every source field unchanged."""
    return touching_hub(raw, hub)


def bronze_with_counts(raw: DataFrame, hub: str = R.HUB):
    """Bronze rows plus an observation that counts lines read and kept while they are written.

    Returns ``(frame, observation)``; ``observation.get`` holds
    ``{'n_read': ..., 'n_kept': ...}`` once an action over ``frame`` finished.
    Both counts come from the single scan of the write.
    """
    from pyspark.sql import Observation

    obs = Observation("bronze_counts")
    is_hub = (F.col("sigla_icao_origem") == hub) | (F.col("sigla_icao_destino") == hub)
    flagged = raw.withColumn("_hub", F.coalesce(is_hub, F.lit(False)))
    counted = flagged.observe(
        obs, F.count(F.lit(1)).alias("n_read"), F.sum(F.col("_hub").cast("long")).alias("n_kept")
    )
    return counted.filter("_hub").drop("_hub"), obs


def gold_paths(warehouse: str) -> dict[str, str]:
    base = warehouse.rstrip("/")
    return {
        "bronze": f"{base}/bronze/vra_hub",
        "silver": f"{base}/silver/{R.STAGING_VIEW}",
        "gold": f"{base}/gold",
        **{name: f"{base}/gold/{name}" for name in GOLD_BUILDS},
    }


def build_gold(
    spark: SparkSession,
    legs: DataFrame,
    warehouse: str,
    rules: R.ConnectionRules = R.ConnectionRules(),
    tables: Iterable[str] = tuple(GOLD_BUILDS),
    schema: str = R.GOLD_SCHEMA,
) -> dict[str, DataFrame]:
    """Write the gold tables from staged legs into ``schema`` at fixed paths; returns them as stored."""
    paths = gold_paths(warehouse)
    ensure_schema(spark, schema, paths["gold"])
    return {name: publish_table(GOLD_BUILDS[name](legs, rules), name, paths[name], schema) for name in tables}


def refresh(
    spark: SparkSession,
    landing: str,
    periods: Iterable[tuple[int, int]],
    warehouse: str,
    rules: R.ConnectionRules = R.ConnectionRules(),
    encodings: Mapping[str, str] | None = None,
    manifest: DataFrame | None = None,
) -> DataFrame:
    """Rebuild bronze, silver, the staging view and the four gold tables; return each one's row count.

    A requested period without a file fails before anything is written.
    Every layer is replaced whole, so running twice, or again after a stop,
    or with an emptied catalog, gives the same tables.
    """
    paths = gold_paths(warehouse)
    raw = read_months(spark, landing, list(periods), encodings=encodings, with_file=True)
    if manifest is not None:
        raw = tag_files(raw, manifest)
    write_layer(bronze(raw, rules.hub), paths["bronze"])
    write_layer(silver(read_layer(spark, paths["bronze"])), paths["silver"])
    view = publish_path_view(spark, paths["silver"], R.STAGING_VIEW, R.SILVER_COLUMNS)
    gold = build_gold(spark, staging(view), warehouse, rules)
    counted = {
        "bronze": read_layer(spark, paths["bronze"]),
        "silver": read_layer(spark, paths["silver"]),
        R.STAGING_VIEW: spark.table(R.STAGING_VIEW),
        **gold,
    }
    parts = [
        df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows")
        for name, df in counted.items()
    ]
    return reduce(DataFrame.unionByName, parts)
