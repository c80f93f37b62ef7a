"""Approximate answers stay within their stated error; models agree with direct computation."""

import math
from collections import defaultdict

import duckdb
import numpy as np
from pyspark.sql import functions as F
from hubrisk.operators.sketches import sampled_connections
from hubrisk.plans import duckdb_sql as S
from hubrisk.plans import queries as Q
from hubrisk.plans import tables as T


def _exact(sql, root):
    con = duckdb.connect()
    for name in ("vra_voos", "vra_arquivos", "aerodromos", "empresas_aereas"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con.sql(sql).fetchall()


def test_distinct_flights_within_five_percent(spark, data_root):
    root = str(data_root / "sf0.01")
    exact = dict(_exact(
        f"SELECT cd_icao_empresa, count(DISTINCT nr_voo) FROM ({S.SILVER_LEGS}) "
        "WHERE cd_icao_empresa IS NOT NULL AND nr_voo IS NOT NULL GROUP BY 1", root))
    got = {r.cd_icao_empresa: r.n_voos_aprox for r in Q.approx_distinct_flights(spark, root).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def _rank_ok(values, estimate, q):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    positions = [i + 1 for i, v in enumerate(values) if v == estimate]
    return any(abs(p - target) <= 0.01 * n for p in positions)


def test_delay_quantiles_within_rank_error(spark, data_root):
    root = str(data_root / "sf0.01")
    rows = _exact(
        f"SELECT cd_icao_empresa, vl_atraso_chegada_min FROM ({S.SILVER_LEGS}) WHERE nm_situacao_voo = 'REALIZADO' "
        "AND cd_icao_destino = 'SBGR' AND vl_atraso_chegada_min IS NOT NULL", root)
    by = defaultdict(list)
    for k, v in rows:
        by[k].append(v)
    got = Q.approx_delay_quantiles(spark, root).collect()
    assert {r.cd_icao_empresa for r in got} == set(by)
    for r in got:
        vals = by[r.cd_icao_empresa]
        assert r.n == len(vals)
        assert r.p50 <= r.p90 <= r.p99
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(vals, est, q), (r, q)


def test_gap_quantiles_within_rank_error(spark, data_root):
    root = str(data_root / "sf0.01")
    by = defaultdict(list)
    for k, v in _exact(f"SELECT cd_icao_empresa, janela_conexao_min FROM ({S.FACT_CONNECTIONS})", root):
        by[k].append(v)
    for r in Q.approx_gap_quantiles(spark, root).collect():
        vals = by[r.cd_icao_empresa]
        assert r.n == len(vals) and 30 <= r.p10 <= r.p50 <= 240
        assert _rank_ok(vals, r.p10, 0.1) and _rank_ok(vals, r.p50, 0.5)


def test_sample_is_a_sub_multiset_of_plausible_size(spark, data_root):
    from collections import Counter

    root = str(data_root / "sf0.01")
    fact = Counter(tuple(r) for r in Q.build_fact_connections(spark, root).collect())
    sample = Counter(tuple(r) for r in Q.sample_connections(spark, root).collect())
    assert not (sample - fact)
    n = sum(fact.values())
    k = sum(sample.values())
    assert abs(k - 0.01 * n) <= 5 * math.sqrt(0.01 * n) + 1
    legs = T.silver_legs(spark, root).repartition(7, "nr_voo")
    assert Counter(tuple(r) for r in sampled_connections(legs).collect()) == sample


def test_heavy_hitter_routes(spark, data_root):
    root = str(data_root / "sf0.01")
    counts = {(a, b): c for a, b, c in _exact(
        f"SELECT cd_icao_origem, cd_icao_destino, count(*) FROM ({S.SILVER_LEGS}) GROUP BY ALL", root)}
    total = sum(counts.values())
    got = {(r.cd_icao_origem, r.cd_icao_destino): r.n_aprox for r in Q.heavy_hitter_routes(spark, root).collect()}
    for key, c in counts.items():
        if c >= 0.022 * total:
            assert key in got
        if c < 0.018 * total:
            assert key not in got
    assert all(abs(got[k] - counts[k]) <= 0.002 * total for k in got)


def test_each_copy_of_a_leg_is_drawn_on_its_own(spark):
    """One arrival and one departure of the same carrier, reported 100 times each."""
    at = {"dt_partida_prevista": "2025-01-01 12:00", "dt_chegada_real": "2025-01-01 11:00"}
    ends = [("TAM", "1", "SBRJ", "SBGR", "REALIZADO"), ("TAM", "2", "SBGR", "SBSP", "REALIZADO")] * 100
    legs = spark.createDataFrame(ends, "cd_icao_empresa string, nr_voo string, cd_icao_origem string, cd_icao_destino string, nm_situacao_voo string")
    legs = legs.withColumns({name: F.lit(time).cast("timestamp_ntz") for name, time in at.items()})
    assert 800 < sampled_connections(legs, 0.1).count() < 1200
    assert sampled_connections(legs, 1.0).count() == 10_000
