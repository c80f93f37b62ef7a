"""Each single-operator job over the tables equals its DuckDB statement."""

import pytest

from hubrisk.plans import building_blocks as B
from hubrisk.plans import duckdb_sql as S
from tests.compare import same_rows

CASES = [
    (B.scan_parquet, S.ALL_LINES),
    (B.scan_parquet_sql, S.LINE_CODES_AND_TIMES),
    (B.sink_parquet, S.HUB_LINES),
    (B.filter_hub, S.HUB_LINES),
    (B.project_staging, S.TRANSFORM_SILVER),
    (B.filter_operated, S.OPERATED_LEGS),
    (B.filter_direction, S.LEGS_BY_DIRECTION),
    (B.join_connections, S.CONNECTION_PAIRS),
    (B.connection_gap, S.CONNECTION_GAPS),
    (B.count_by_risk, S.CONNECTIONS_PER_RISK),
    (B.distinct_codes, S.CARRIER_CODES),
    (B.distinct_dates, S.DEPARTURE_DATES),
    (B.union_airports, S.AIRPORT_CODES),
    (B.topk_tightest, S.TEN_TIGHTEST),
    (B.parse_times, S.PARSED_TIMES),
    (B.arrival_delay, S.LINE_ARRIVAL_DELAY),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_block_equals_sql(spark, data_root, job, sql):
    root = str(data_root / "odd")
    ok, message = same_rows(job(spark, root), sql, root)
    assert ok, message
