"""Route-network jobs against small brute-force implementations."""

import datetime as dt
from collections import defaultdict, deque

import numpy as np

from hubrisk.operators.graph import connected_components, earliest_arrivals, hops_from, rank_airports


def _edges(spark, pairs):
    return spark.createDataFrame(pairs, "src string, dst string")


# A made-up network: a hub component with a cycle and a dead end, a separate
# pair, a self-loop and a repeated edge.
PAIRS = [("SBGR", "AAAA"), ("AAAA", "BBBB"), ("BBBB", "SBGR"), ("BBBB", "CCCC"), ("SBGR", "AAAA"),
         ("XXXX", "YYYY"), ("DDDD", "DDDD"), ("CCCC", "EEEE")]


def test_components(spark):
    got = {r.cd_icao: (r.componente, r.n_aeroportos, r.contem_hub) for r in connected_components(_edges(spark, PAIRS)).collect()}
    assert got["EEEE"] == ("AAAA", 5, True)
    assert got["SBGR"] == ("AAAA", 5, True)
    assert got["YYYY"] == ("XXXX", 2, False)
    assert got["DDDD"] == ("DDDD", 1, False)
    assert len(got) == 8


def test_hops(spark):
    got = {r.cd_icao: r.saltos for r in hops_from(_edges(spark, PAIRS), "SBGR").collect()}
    assert got == {"SBGR": 0, "AAAA": 1, "BBBB": 2, "CCCC": 3, "EEEE": 4}


def _pagerank(pairs, damping=0.85):
    nodes = sorted({a for a, _ in pairs} | {b for _, b in pairs})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for a, b in pairs:
        if a != b:
            w[idx[a], idx[b]] += 1
    out = w.sum(1)
    r = np.full(n, 1.0 / n)
    for _ in range(10000):
        flow = (r[out > 0] / out[out > 0]) @ w[out > 0]
        new = (1 - damping) / n + damping * (flow + r[out == 0].sum() / n)
        if np.abs(new - r).max() < 1e-15:
            break
        r = new
    return {node: r[idx[node]] for node in nodes}


def test_rank(spark):
    got = {r.cd_icao: r.score for r in rank_airports(_edges(spark, PAIRS)).collect()}
    want = _pagerank(PAIRS)
    assert set(got) == set(want)
    assert max(abs(got[k] - want[k]) for k in want) < 1e-8
    assert abs(sum(got.values()) - 1) < 1e-9


def _legs(spark, rows):
    return spark.createDataFrame(rows, "src string, dst string, dep timestamp_ntz, arr timestamp_ntz")


def t(h, m=0):
    return dt.datetime(2025, 1, 15, h, m)


def test_earliest_arrival_prefers_fewer_legs_at_the_same_time(spark):
    # Made-up legs: two ways into AAAA (one leg late, two legs early), then a leg to CCCC that both can catch.
    rows = [
        ("SBGR", "BBBB", t(6), t(7)),
        ("BBBB", "AAAA", t(7, 30), t(8)),
        ("SBGR", "AAAA", t(8), t(9)),
        ("AAAA", "CCCC", t(10), t(11)),
        ("AAAA", "DDDD", t(8, 10), t(8, 40)),  # too soon after the 08:00 arrival (needs 30 minutes)
        ("SBGR", "EEEE", t(5), t(6)),  # leaves before the start
    ]
    got = {r.cd_icao: (r.chegada_mais_cedo, r.n_legs) for r in earliest_arrivals(_legs(spark, rows), t(6)).collect()}
    assert got == {"BBBB": (t(7), 1), "AAAA": (t(8), 2), "CCCC": (t(11), 2)}


def test_graph_jobs_on_data(spark, data_root):
    from hubrisk.plans import queries as Q

    import duckdb

    root = str(data_root / "sf0.001")
    pairs = duckdb.sql(
        f"SELECT sigla_icao_origem, sigla_icao_destino FROM read_parquet('{root}/vra_voos.parquet') "
        "WHERE situacao_voo = 'REALIZADO' AND sigla_icao_origem IS NOT NULL AND sigla_icao_destino IS NOT NULL"
    ).fetchall()
    adj = defaultdict(set)
    for a, b in pairs:
        adj[a].add(b)
    dist = {"SBGR": 0}
    queue = deque(["SBGR"])
    while queue:
        u = queue.popleft()
        for v in adj[u]:
            if v not in dist:
                dist[v] = dist[u] + 1
                queue.append(v)
    assert {r.cd_icao: r.saltos for r in Q.hops_from_hub(spark, root).collect()} == dist
    got = {r.cd_icao: r.score for r in Q.airport_rank(spark, root).collect()}
    want = _pagerank(pairs)
    assert max(abs(got[k] - want[k]) for k in want) < 1e-8
