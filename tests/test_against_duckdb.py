"""Every job with an exact answer equals the plain DuckDB SQL stating that answer."""

import pytest

from hubrisk.plans import duckdb_sql as S
from hubrisk.plans import queries as Q
from tests.compare import same_rows

CASES = [
    (Q.transform_silver, S.TRANSFORM_SILVER),
    (Q.publish_staging_view, S.TRANSFORM_SILVER),
    (Q.build_fact_connections, S.FACT_CONNECTIONS),
    (Q.risk_report_query, S.RISK_REPORT),
    (Q.count_stage_rows, S.COUNT_STAGE_ROWS),
    (Q.write_fact_partitioned, S.WRITE_FACT_PARTITIONED),
    (Q.connections_across_files, S.CONNECTIONS_ACROSS_FILES),
    (Q.too_tight, S.TOO_TIGHT_PAIRS),
    (Q.nearest_onward_connection, S.NEAREST_ONWARD_CONNECTION),
    (Q.connections_per_inbound, S.CONNECTIONS_PER_INBOUND),
    (Q.tightest_per_carrier, S.TIGHTEST_PER_CARRIER),
    (Q.realized_connection_misses, S.REALIZED_CONNECTION_MISSES),
    (Q.risk_readme_thresholds, S.RISK_README_THRESHOLDS),
    (Q.connection_gap_histogram, S.CONNECTION_GAP_HISTOGRAM),
    (Q.risk_by_route_pair, S.RISK_BY_ROUTE_PAIR),
    (Q.connections_distinct_legs, S.CONNECTIONS_DISTINCT_LEGS),
    (Q.missed_connection_rate_by_route, S.MISSED_CONNECTION_RATE_BY_ROUTE),
    (Q.risk_by_carrier_wave, S.RISK_BY_CARRIER_WAVE),
    (Q.delay_propagation_by_gap, S.DELAY_PROPAGATION_BY_GAP),
    (Q.risk_by_carrier, S.RISK_BY_CARRIER),
    (Q.risk_by_day, S.RISK_BY_DAY),
    (Q.risk_by_arrival_hour, S.RISK_BY_ARRIVAL_HOUR),
    (Q.daily_risk_trend, S.DAILY_RISK_TREND),
    (Q.carrier_hub_share, S.CARRIER_HUB_SHARE),
    (Q.hub_movements_per_hour, S.HUB_MOVEMENTS_PER_HOUR),
    (Q.route_volume, S.ROUTE_VOLUME),
    (Q.on_time_by_carrier, S.ON_TIME_BY_CARRIER),
    (Q.delay_by_origin_airport, S.DELAY_BY_ORIGIN_AIRPORT),
    (Q.cancellation_rate_by_carrier_month, S.CANCELLATION_RATE_BY_CARRIER_MONTH),
    (Q.duplicate_lines_report, S.DUPLICATE_LINES_REPORT),
    (Q.late_reported_legs, S.LATE_REPORTED_LEGS),
    (Q.unknown_codes_report, S.UNKNOWN_CODES_REPORT),
    (Q.status_values_profile, S.STATUS_VALUES_PROFILE),
    (Q.manifest_reconciliation, S.MANIFEST_RECONCILIATION),
    (Q.fact_connections_star, S.FACT_CONNECTIONS_STAR),
    (Q.validate_extract, S.VALIDATE_EXTRACT),
    (Q.quarantine_bad_lines, S.QUARANTINE_BAD_LINES),
    (Q.planned_connection_outcomes, S.PLANNED_CONNECTION_OUTCOMES),
    (Q.rebook_lost_connections, S.REBOOK_LOST_CONNECTIONS),
    (Q.rebuild_timetable, S.REBUILD_TIMETABLE),
    (Q.conflicting_leg_reports, S.CONFLICTING_LEG_REPORTS),
    (Q.snapshot_leg_history, S.SNAPSHOT_LEG_HISTORY),
    (Q.recommend_connect_time, S.RECOMMEND_CONNECT_TIME),
    (Q.hold_late_departures, S.HOLD_LATE_DEPARTURES),
    (Q.peak_open_connections, S.PEAK_OPEN_CONNECTIONS),
    (Q.bank_load_by_carrier_hour, S.BANK_LOAD_BY_CARRIER_HOUR),
    (Q.disruption_reasons, S.DISRUPTION_REASONS),
    (Q.hub_dependent_pairs, S.HUB_DEPENDENT_PAIRS),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_equals_sql(spark, data_root, folder, job, sql):
    root = str(data_root / folder)
    ok, message = same_rows(job(spark, root), sql, root)
    assert ok, message


LABELS = ("nm_aeroporto", "nm_cidade", "nm_empresa", "nr_ano", "nr_mes", "nr_dia", "nm_dia_semana", "nr_trimestre")
MEMBERS = [
    (Q.build_dim_airports, S.AIRPORT_CODES),
    (Q.build_dim_carriers, S.CARRIER_CODES),
    (Q.build_dim_calendar, S.DEPARTURE_DATES),
    (Q.dim_airports_register, S.AIRPORT_REGISTER_ENTRIES),
    (Q.dim_carriers_register, S.CARRIER_REGISTER_ENTRIES),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", MEMBERS, ids=[c[0].__name__ for c in MEMBERS])
def test_dimension_members_equal_sql(spark, data_root, folder, job, sql):
    """Which members a dimension has; their labels are tested on hand-written rows."""
    root = str(data_root / folder)
    ok, message = same_rows(job(spark, root).drop(*LABELS), sql, root)
    assert ok, message


def test_fact_at_larger_scale(spark, data_root):
    root = str(data_root / "sf0.01")
    ok, message = same_rows(Q.build_fact_connections(spark, root), S.FACT_CONNECTIONS, root)
    assert ok, message
