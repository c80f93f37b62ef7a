"""Named jobs over a data folder holding the extract tables.

Each function takes a session and the folder holding ``vra_voos``,
``vra_arquivos``, ``aerodromos`` and ``empresas_aereas`` as Parquet, runs one
job over the whole tables and returns its result as a DataFrame. Jobs that
store a layer write it under a fresh folder of the session's checkpoint
location and return what was stored.
"""

from __future__ import annotations

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hubrisk import rules as R
from hubrisk.operators import analytics as A
from hubrisk.operators import detours
from hubrisk.operators import hub_load as H
from hubrisk.operators import quality as Q
from hubrisk.operators.band_join import PAIRS
from hubrisk.operators.connections import fact_by_date, fact_connections, nearest_onward, tightest_candidates, too_tight_pairs
from hubrisk.operators.dimensions import dim_airports, dim_calendar, dim_carriers
from hubrisk.operators.flights import silver, standardize
from hubrisk.operators.forecast import daily_load, forecast_days
from hubrisk.operators.planned import held_departures, planned_outcomes, rebooked, recommended_connect_time
from hubrisk.operators.reports import preview, risk_report
from hubrisk.operators.timetable import conflicting_reports
from hubrisk.operators.timetable import rebuild_timetable as timetable
from hubrisk.plans import tables as T
from hubrisk.plans.history import add_to_history, read_history
from hubrisk.plans.pipeline import GOLD_BUILDS, bronze, build_gold, gold_paths
from hubrisk.plans.quarantine import quarantined_lines, repair_quarantine, store_checked
from hubrisk.session import work_dir
from hubrisk.sources.layers import publish_path_view, read_layer, write_layer

RULES = R.ConnectionRules()


# --- layers -----------------------------------------------------------------


def transform_silver(spark: SparkSession, root: str) -> DataFrame:
    """Store the hub lines as bronze, then silver from stored bronze; return stored silver."""
    paths = gold_paths(work_dir(spark, "silver"))
    write_layer(bronze(T.extract_lines(spark, root)), paths["bronze"])
    write_layer(silver(read_layer(spark, paths["bronze"])), paths["silver"])
    return read_layer(spark, paths["silver"])


def publish_staging_view(spark: SparkSession, root: str) -> DataFrame:
    """Store silver and expose it as the view ``stg_anac_vra`` over its path."""
    paths = gold_paths(work_dir(spark, "staging"))
    write_layer(T.silver_legs(spark, root), paths["silver"])
    return publish_path_view(spark, paths["silver"], R.STAGING_VIEW, R.SILVER_COLUMNS)


def _gold(spark: SparkSession, root: str, name: str) -> DataFrame:
    warehouse = work_dir(spark, "gold")
    return build_gold(spark, T.silver_legs(spark, root), warehouse, RULES, tables=[name])[name]


def build_fact_connections(spark: SparkSession, root: str) -> DataFrame:
    """The connection fact, stored as gold table ``fato_conexoes``."""
    return _gold(spark, root, R.FACT_TABLE)


def build_dim_airports(spark: SparkSession, root: str) -> DataFrame:
    """The airport dimension, stored as gold table ``dim_aeroportos``."""
    return _gold(spark, root, R.DIM_AIRPORTS)


def build_dim_carriers(spark: SparkSession, root: str) -> DataFrame:
    """The carrier dimension, stored as gold table ``dim_empresas``."""
    return _gold(spark, root, R.DIM_CARRIERS)


def build_dim_calendar(spark: SparkSession, root: str) -> DataFrame:
    """The calendar dimension, stored as gold table ``dim_calendario``."""
    return _gold(spark, root, R.DIM_CALENDAR)


def risk_report_query(spark: SparkSession, root: str) -> DataFrame:
    """Total, ten tightest and per-label counts, read from the stored fact."""
    warehouse = work_dir(spark, "report")
    build_gold(spark, T.silver_legs(spark, root), warehouse, RULES, tables=[R.FACT_TABLE])
    return risk_report(read_layer(spark, gold_paths(warehouse)[R.FACT_TABLE]))


def preview_silver(spark: SparkSession, root: str) -> DataFrame:
    """Five silver rows for a person to look at."""
    return preview(T.silver_legs(spark, root), 5)


def count_stage_rows(spark: SparkSession, root: str) -> DataFrame:
    """Lines read, hub lines kept and connections produced, over all files."""
    lines = T.extract_lines(spark, root)
    is_hub = (F.col("sigla_icao_origem") == RULES.hub) | (F.col("sigla_icao_destino") == RULES.hub)
    scan = lines.agg(
        F.count(F.lit(1)).alias("read"), F.sum(F.when(is_hub, 1).otherwise(0)).cast("long").alias("hub")
    )
    stages = scan.select(F.explode(F.array(
        F.struct(F.lit("read").alias("stage"), F.col("read").alias("n_rows")),
        F.struct(F.lit("hub").alias("stage"), F.col("hub").alias("n_rows")),
    )).alias("s")).select("s.stage", "s.n_rows")
    fact = T.counted_connections(spark, root, RULES)
    made = fact.agg(F.coalesce(F.sum(PAIRS), F.lit(0)).alias("n_rows")).select(F.lit("connections").alias("stage"), "n_rows")
    return stages.unionByName(made)


def write_fact_partitioned(spark: SparkSession, root: str) -> DataFrame:
    """The fact stored with one folder per departure date (``dt_referencia``), read back."""
    path = f"{work_dir(spark, 'fact-by-date')}/{R.FACT_TABLE}"
    write_layer(fact_by_date(T.silver_legs(spark, root), RULES), path, grouped=True)
    return read_layer(spark, path).select(*R.FACT_COLUMNS, R.PARTITION_COLUMN)


# --- connection analyses ----------------------------------------------------


def connections_across_files(spark: SparkSession, root: str) -> DataFrame:
    """Connections whose two legs come from different monthly files."""
    legs = T.silver_legs(spark, root, keep=["id_arquivo"])
    fact = fact_connections(
        legs, RULES, inbound={"id_arquivo_chegada": "id_arquivo"}, outbound={"id_arquivo_partida": "id_arquivo"}
    )
    return fact.filter(F.col("id_arquivo_chegada") != F.col("id_arquivo_partida"))


def too_tight(spark: SparkSession, root: str) -> DataFrame:
    """Same-carrier pairs scheduled less than the minimum gap apart."""
    return too_tight_pairs(T.silver_legs(spark, root), RULES)


def nearest_onward_connection(spark: SparkSession, root: str) -> DataFrame:
    """Earliest onward departure of each connected arrival, with ties counted."""
    return nearest_onward(T.silver_legs(spark, root), RULES).select(*R.FACT_COLUMNS[:2], *R.FACT_COLUMNS[3:], "n_opcoes")


def connections_per_inbound(spark: SparkSession, root: str) -> DataFrame:
    return A.connections_per_inbound(T.counted_connections(spark, root, RULES, inbound={"nr_voo_chegada": "nr_voo"}))


def tightest_per_carrier(spark: SparkSession, root: str) -> DataFrame:
    return A.tightest_per_carrier(tightest_candidates(T.silver_legs(spark, root), 3, RULES), 3)


def realized_connection_misses(spark: SparkSession, root: str) -> DataFrame:
    fact = T.counted_connections(spark, root, RULES, outbound={"dt_partida_real_saida": "dt_partida_real"})
    return A.realized_misses(fact, RULES.min_gap)


def risk_readme_thresholds(spark: SparkSession, root: str) -> DataFrame:
    return A.readme_thresholds(T.counted_connections(spark, root, RULES))


def connection_gap_histogram(spark: SparkSession, root: str) -> DataFrame:
    return A.gap_histogram(T.counted_connections(spark, root, RULES), 10)


def risk_by_route_pair(spark: SparkSession, root: str) -> DataFrame:
    fact = T.counted_connections(spark, root, RULES, inbound={"origem": "cd_icao_origem"}, outbound={"destino": "cd_icao_destino"})
    return A.risk_by_route_pair(fact)


def missed_connection_rate_by_route(spark: SparkSession, root: str) -> DataFrame:
    """Realized missed-connection rate per inbound origin and outbound destination."""
    fact = T.counted_connections(
        spark,
        root,
        RULES,
        inbound={"origem": "cd_icao_origem"},
        outbound={"destino": "cd_icao_destino", "dt_partida_real_saida": "dt_partida_real"},
    )
    return A.missed_rate_by_route(fact, RULES.min_gap)


def risk_by_carrier_wave(spark: SparkSession, root: str) -> DataFrame:
    """Connections per carrier, arrival wave and risk label, with each wave's critical share."""
    return A.risk_by_carrier_wave(T.counted_connections(spark, root, RULES))


def delay_propagation_by_gap(spark: SparkSession, root: str) -> DataFrame:
    """Outbound departure delay per scheduled-gap bin and inbound arrival-delay band."""
    fact = T.counted_connections(
        spark,
        root,
        RULES,
        inbound={"vl_atraso_chegada_min": "vl_atraso_chegada_min"},
        outbound={"dt_partida_real_saida": "dt_partida_real"},
    )
    return A.delay_propagation_by_gap(fact)


def connections_distinct_legs(spark: SparkSession, root: str) -> DataFrame:
    """Connections per label from distinct lines beside those from all lines.

    Identical hub lines are grouped once, with their number of copies, and
    the distinct lines are paired with one band join. A pair of distinct
    lines stands for (copies of the arrival) x (copies of the departure)
    pairs of the raw lines, so both counts come from the same join.
    """
    hub_lines = T.bronze_lines(spark, root).select(*R.RAW_COLUMNS)
    distinct_lines = hub_lines.groupBy(*R.RAW_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    pairs = fact_connections(
        standardize(distinct_lines, keep=["_copies"]),
        RULES,
        inbound={"_copies_in": "_copies"},
        outbound={"_copies_out": "_copies"},
    )
    counts = pairs.groupBy("desc_status_risco").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("_copies_in") * F.col("_copies_out")).alias("n_bruto")
    )
    return counts.select("desc_status_risco", F.col("n").cast("long"), F.col("n_bruto").cast("long"))


def risk_by_carrier(spark: SparkSession, root: str) -> DataFrame:
    return A.risk_by_carrier(T.counted_connections(spark, root, RULES))


def risk_by_day(spark: SparkSession, root: str) -> DataFrame:
    return A.risk_by_day(T.counted_connections(spark, root, RULES))


def risk_by_arrival_hour(spark: SparkSession, root: str) -> DataFrame:
    return A.risk_by_arrival_hour(T.counted_connections(spark, root, RULES))


def daily_risk_trend(spark: SparkSession, root: str) -> DataFrame:
    return A.daily_risk_trend(T.counted_connections(spark, root, RULES), 7)


def fact_connections_star(spark: SparkSession, root: str) -> DataFrame:
    """The fact with date and airport keys, stored as gold table ``fato_conexoes_estrela`` beside its dimensions."""
    from hubrisk.sources.layers import publish_table

    fact = T.connections(
        spark, root, RULES, inbound={"cd_icao_origem": "cd_icao_origem"}, outbound={"cd_icao_destino": "cd_icao_destino"}
    )
    warehouse = work_dir(spark, "star")
    paths = gold_paths(warehouse)
    build_gold(spark, T.silver_legs(spark, root), warehouse, RULES, (R.DIM_AIRPORTS, R.DIM_CARRIERS, R.DIM_CALENDAR))
    return publish_table(A.star_fact(fact), "fato_conexoes_estrela", f"{paths['gold']}/fato_conexoes_estrela")


def planned_connection_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """What became of the connections that the timetable offered, per carrier and planned risk."""
    return planned_outcomes(T.silver_legs(spark, root), RULES)


def rebook_lost_connections(spark: SparkSession, root: str) -> DataFrame:
    """The next flight to the same destination for every connection that was missed or cancelled."""
    return rebooked(T.silver_legs(spark, root), RULES)


def recommend_connect_time(spark: SparkSession, root: str) -> DataFrame:
    """Each carrier's minimum connect time, under which 95 percent of the planned connections were kept."""
    return recommended_connect_time(T.silver_legs(spark, root), RULES)


def hold_late_departures(spark: SparkSession, root: str) -> DataFrame:
    """Connections saved and minutes lost if departures waited up to 15, 30 or 60 minutes for late passengers."""
    return held_departures(T.silver_legs(spark, root), RULES)


def peak_open_connections(spark: SparkSession, root: str) -> DataFrame:
    """The moment of each day at which a disruption of the hub would hit the most connections."""
    return H.peak_open_connections(T.counted_connections(spark, root, RULES))


def hub_dependent_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Airport pairs connected through the hub, with their direct flights and the length of the detour."""
    counted = T.counted_connections(spark, root, RULES, inbound={"origem": "cd_icao_origem"}, outbound={"destino": "cd_icao_destino"})
    return detours.hub_dependent_pairs(counted, T.extract_lines(spark, root), T.airport_register(spark, root), RULES.hub)


# --- stored tables ----------------------------------------------------------


def _all_gold(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Silver, its staging view and all gold tables built from it, as stored."""
    warehouse = work_dir(spark, "gold")
    silver_path = gold_paths(warehouse)["silver"]
    write_layer(T.silver_legs(spark, root), silver_path)
    view = publish_path_view(spark, silver_path, R.STAGING_VIEW, R.SILVER_COLUMNS)
    return {R.STAGING_VIEW: view} | build_gold(spark, view, warehouse, RULES, tables=list(GOLD_BUILDS))


def snapshot_leg_history(spark: SparkSession, root: str) -> DataFrame:
    """Every state that the monthly files gave each hub leg, from a stored history to which the files are added in turn."""
    path = f"{work_dir(spark, 'history')}/historico_voos"
    legs = T.silver_legs(spark, root, keep=["id_arquivo"])
    for file in T.manifest(spark, root).orderBy("publicado_em", "id_arquivo").collect():
        add_to_history(spark, path, legs.where(F.col("id_arquivo") == file["id_arquivo"]), file["id_arquivo"], file["publicado_em"])
    return read_history(spark, path)


# --- leg analyses -----------------------------------------------------------


def carrier_hub_share(spark: SparkSession, root: str) -> DataFrame:
    return A.carrier_hub_share(T.silver_legs(spark, root), RULES.hub)


def hub_movements_per_hour(spark: SparkSession, root: str) -> DataFrame:
    return A.hub_movements_per_hour(T.silver_legs(spark, root), RULES.hub)


def bank_load_by_carrier_hour(spark: SparkSession, root: str) -> DataFrame:
    """The size of each carrier's connecting banks, hour by hour."""
    return H.bank_load(T.silver_legs(spark, root), RULES)


def disruption_reasons(spark: SparkSession, root: str) -> DataFrame:
    """The reasons given for cancelled and delayed hub legs, and how often."""
    return A.disruption_reasons(T.extract_lines(spark, root), RULES.hub)


def route_volume(spark: SparkSession, root: str) -> DataFrame:
    return A.route_volume(T.silver_legs(spark, root))


def rebuild_timetable(spark: SparkSession, root: str) -> DataFrame:
    """Each flight at the hub with the periods over which it was scheduled."""
    return timetable(T.silver_legs(spark, root))


def on_time_by_carrier(spark: SparkSession, root: str) -> DataFrame:
    return A.on_time_by_carrier(T.silver_legs(spark, root), RULES.hub)


def delay_by_origin_airport(spark: SparkSession, root: str) -> DataFrame:
    return A.delay_by_origin_airport(T.silver_legs(spark, root), RULES.hub)


def cancellation_rate_by_carrier_month(spark: SparkSession, root: str) -> DataFrame:
    return A.cancellation_rate(T.silver_legs(spark, root))


# --- data quality -----------------------------------------------------------


def validate_extract(spark: SparkSession, root: str) -> DataFrame:
    return Q.validate(T.extract_lines(spark, root))


def quarantine_bad_lines(spark: SparkSession, root: str) -> DataFrame:
    """Store all lines, split into clean and quarantined ones; return the latter with their reasons."""
    folder = work_dir(spark, "quarantine")
    store_checked(T.extract_lines(spark, root), folder)
    return quarantined_lines(spark, folder)


def repair_quarantined_lines(spark: SparkSession, root: str) -> DataFrame:
    """Repair the quarantined lines and release those that then pass; return all of them with the reasons that remain."""
    folder = work_dir(spark, "quarantine")
    store_checked(T.extract_lines(spark, root), folder)
    return repair_quarantine(spark, folder)


def conflicting_leg_reports(spark: SparkSession, root: str) -> DataFrame:
    """Legs that the extract reports in several versions, with the fields that disagree."""
    return conflicting_reports(T.extract_lines(spark, root))


def duplicate_lines_report(spark: SparkSession, root: str) -> DataFrame:
    return Q.duplicate_lines(T.extract_lines(spark, root))


def late_reported_legs(spark: SparkSession, root: str) -> DataFrame:
    return Q.late_reported(T.extract_lines(spark, root), T.manifest(spark, root))


def unknown_codes_report(spark: SparkSession, root: str) -> DataFrame:
    return Q.unknown_codes(T.extract_lines(spark, root), T.airport_register(spark, root), T.carrier_register(spark, root))


def status_values_profile(spark: SparkSession, root: str) -> DataFrame:
    return Q.status_profile(T.extract_lines(spark, root))


def manifest_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return Q.manifest_reconciliation(T.extract_lines(spark, root), T.manifest(spark, root))


def dim_airports_register(spark: SparkSession, root: str) -> DataFrame:
    return Q.airports_with_register(dim_airports(T.silver_legs(spark, root)), T.airport_register(spark, root))


def dim_carriers_register(spark: SparkSession, root: str) -> DataFrame:
    return Q.carriers_with_register(T.silver_legs(spark, root), T.carrier_register(spark, root))


# --- route network ----------------------------------------------------------


def route_components(spark: SparkSession, root: str) -> DataFrame:
    """Connected parts of the operated route network, to spot airports cut off from the hub."""
    from hubrisk.operators.graph import connected_components, operated_edges

    return connected_components(operated_edges(T.extract_lines(spark, root)), RULES.hub)


def airport_rank(spark: SparkSession, root: str) -> DataFrame:
    """Airports ranked by a damped random walk over operated line counts."""
    from hubrisk.operators.graph import operated_edges, rank_airports

    return rank_airports(operated_edges(T.extract_lines(spark, root)))


def hops_from_hub(spark: SparkSession, root: str) -> DataFrame:
    """Fewest operated legs from the hub to each reachable airport."""
    from hubrisk.operators.graph import hops_from, operated_edges

    return hops_from(operated_edges(T.extract_lines(spark, root)), RULES.hub)


def earliest_arrival_from_hub(spark: SparkSession, root: str, start: str = "2025-01-15 06:00:00") -> DataFrame:
    """Earliest reachable arrival per airport leaving the hub at ``start``, with 30-minute connections."""
    from hubrisk.operators.graph import earliest_arrivals, usable_legs

    return earliest_arrivals(usable_legs(T.extract_lines(spark, root)), start, RULES.hub, RULES.min_gap)


# --- approximate answers ----------------------------------------------------


def approx_distinct_flights(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct flight numbers per carrier at the hub."""
    from hubrisk.operators.sketches import approx_distinct

    out = approx_distinct(T.silver_legs(spark, root), "cd_icao_empresa", "nr_voo", 0.01)
    return out.select("cd_icao_empresa", F.col("n_aprox").alias("n_voos_aprox"))


def approx_delay_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Median, 90th and 99th percentile arrival delay into the hub per carrier."""
    from hubrisk.operators.sketches import approx_quantiles

    legs = T.silver_legs(spark, root).filter(
        (F.col("nm_situacao_voo") == RULES.status) & (F.col("cd_icao_destino") == RULES.hub)
    )
    return approx_quantiles(legs, "cd_icao_empresa", "vl_atraso_chegada_min", {"p50": 0.5, "p90": 0.9, "p99": 0.99})


def approx_gap_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """10th percentile and median connection gap per carrier."""
    from hubrisk.operators.sketches import approx_quantiles

    return approx_quantiles(T.connections(spark, root, RULES), "cd_icao_empresa", "janela_conexao_min",
                            {"p10": 0.1, "p50": 0.5})


def sample_connections(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """A repeatable one-percent Bernoulli sample of connections."""
    from hubrisk.operators.sketches import sampled_connections

    return sampled_connections(T.silver_legs(spark, root), 0.01, seed, RULES)


def heavy_hitter_routes(spark: SparkSession, root: str) -> DataFrame:
    """Hub routes carrying at least two percent of hub lines."""
    from hubrisk.operators.sketches import heavy_hitters

    return heavy_hitters(T.silver_legs(spark, root), ["cd_icao_origem", "cd_icao_destino"], 0.02)


# --- models -----------------------------------------------------------------


def forecast_next_month(spark: SparkSession, root: str) -> DataFrame:
    """Expected arrivals, departures and critical connections for each day of the month after the last available file."""
    months = T.manifest(spark, root).where("disponivel").select(F.make_date("ano", "mes", F.lit(1)).alias("month"))
    first, last, end = months.agg(
        F.min("month"), F.last_day(F.max("month")), F.last_day(F.add_months(F.max("month"), 1))
    ).first()
    daily = daily_load(T.silver_legs(spark, root), T.connections(spark, root, RULES), first, last, RULES.hub)
    return forecast_days(daily, last + timedelta(days=1), end)
