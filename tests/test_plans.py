"""The connection plan joins on carrier and time bin, pushes filters to the scan and stays in the JVM."""

from hubrisk.plans import tables as T


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_plan(spark, data_root):
    fact = T.connections(spark, str(data_root / "sf0.01"))
    plan = _plan(fact)
    assert "_band_bin" in plan
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan
    assert "PushedFilters: [IsNotNull(situacao_voo)" in plan or "EqualTo(situacao_voo,REALIZADO)" in plan
    formatted = fact._jdf.queryExecution().simpleString()
    assert "ReadSchema" in formatted
    assert "justificativa" not in plan.split("ReadSchema")[1]


def test_fact_without_broadcast_uses_sort_merge_on_bins(spark, data_root):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(T.connections(spark, str(data_root / "sf0.01")))
        assert "SortMergeJoin" in plan or "ShuffledHashJoin" in plan
        assert "_band_bin" in plan
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_late_legs_are_counted_before_meeting_the_manifest(spark, data_root):
    from hubrisk.plans import queries as Q

    logical = Q.late_reported_legs(spark, str(data_root / "sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    lines = logical.splitlines()
    join_at = next(i for i, line in enumerate(lines) if "Join" in line)
    aggregate_at = next(i for i, line in enumerate(lines) if "Aggregate" in line)
    assert join_at < aggregate_at


PLANNED_JOBS = [
    "transform_silver", "build_fact_connections", "risk_report_query", "connections_per_inbound",
    "nearest_onward_connection", "tightest_per_carrier", "risk_by_route_pair", "risk_by_carrier_wave", "delay_propagation_by_gap",
    "missed_connection_rate_by_route", "hub_movements_per_hour", "validate_extract", "duplicate_lines_report",
    "late_reported_legs", "unknown_codes_report", "manifest_reconciliation", "quarantine_bad_lines",
]


def test_jobs_plan_no_pair_products_and_no_python(spark, data_root):
    from hubrisk.plans import queries as Q

    root = str(data_root / "sf0.001")
    for name in PLANNED_JOBS:
        plan = _plan(getattr(Q, name)(spark, root))
        for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
            assert bad not in plan, (name, bad)
