"""The next and the tightest connections equal those picked from the whole fact, and need far fewer rows."""

from collections import Counter

from pyspark.sql import functions as F

from hubrisk import rules as R
from hubrisk.operators import connections
from hubrisk.operators.analytics import tightest_per_carrier
from hubrisk.operators.connections import fact_connections, nearest_onward, tightest_candidates

SCHEMA = (
    "cd_icao_empresa string, nr_voo string, cd_icao_origem string, cd_icao_destino string, nm_situacao_voo string, "
    "dt_chegada_real timestamp_ntz, dt_partida_prevista timestamp_ntz"
)


def busy_minutes(spark, copies):
    """Made up for the test: ``copies`` flights of one carrier in each arrival and departure minute, some without a number."""
    times = [("in", "2025-01-01 23:00"), ("in", "2025-01-01 23:10"), ("out", "2025-01-01 23:40"), ("out", "2025-01-02 01:00")]
    values = [
        f"('AAA', {'NULL' if n == 3 else repr(str(n % 7))}, '{'SBSP' if way == 'in' else R.HUB}', '{R.HUB if way == 'in' else 'SBSP'}', "
        f"'{R.OPERATED}', timestamp_ntz'{at}', timestamp_ntz'{at}')"
        for way, at in times
        for n in range(copies)
    ]
    values.append(f"('BBB', '1', 'SBSP', '{R.HUB}', '{R.OPERATED}', timestamp_ntz'2025-01-01 10:00', NULL)")
    values.append(f"('BBB', '2', '{R.HUB}', 'SBSP', '{R.OPERATED}', NULL, timestamp_ntz'2025-01-01 14:00')")
    names = ", ".join(field.split()[0] for field in SCHEMA.split(", "))
    return spark.sql(f"SELECT * FROM VALUES {', '.join(values)} AS t({names})")


def test_next_departure_is_looked_up_once_per_arrival(spark):
    found = nearest_onward(busy_minutes(spark, 10))
    got = Counter((r.cd_icao_empresa, r.dt_partida_prevista.strftime("%H:%M"), r.janela_conexao_min, r.n_opcoes) for r in found.collect())
    assert got == {("AAA", "23:40", 40.0, 10): 10, ("AAA", "23:40", 30.0, 10): 10, ("BBB", "14:00", 240.0, 1): 1}


def test_tightest_connections_come_from_few_candidates(spark):
    legs = busy_minutes(spark, 20)
    candidates = tightest_candidates(legs, 3)
    assert candidates.count() <= 3 * 3 + 1
    want = Counter(tuple(r) for r in tightest_per_carrier(fact_connections(legs), 3).collect())
    assert Counter(tuple(r) for r in tightest_per_carrier(candidates, 3).collect()) == want


def test_pairing_takes_more_tasks_for_more_legs(spark, monkeypatch):
    monkeypatch.setattr(connections, "LEGS_PER_TASK", 50)
    at = "timestamp_ntz'2025-01-01 00:00' + make_dt_interval(0, int(id div 2))"
    way = "if(id % 2 = 0, '{}', '{}')"
    legs = spark.range(2000).selectExpr(
        "'AAA' as cd_icao_empresa", "string(id) as nr_voo", f"{way.format('SBSP', R.HUB)} as cd_icao_origem",
        f"{way.format(R.HUB, 'SBSP')} as cd_icao_destino", f"'{R.OPERATED}' as nm_situacao_voo",
        f"{at} as dt_chegada_real", f"{at} as dt_partida_prevista",
    )
    per_task = [row["count"] for row in fact_connections(legs).groupBy(F.spark_partition_id()).count().collect()]
    assert sum(per_task) == 999 + 998 + 997 + 996  # every arrival meets the departures of one to four hours later
    assert len(per_task) > 8 and max(per_task) < sum(per_task) / 4


def test_a_busy_hour_is_dealt_over_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(connections, "LEGS_PER_TASK", 200)
    monkeypatch.setattr(connections, "PAIRS_PER_TASK", 500)
    at = "timestamp_ntz'2025-01-01 {}' + make_dt_interval(0, 0, int(id % 60))"
    flight = "'AAA' as cd_icao_empresa", "string(id) as nr_voo", f"'{R.OPERATED}' as nm_situacao_voo"
    times = f"{at.format('10:00')} as dt_chegada_real", f"{at.format('12:00')} as dt_partida_prevista"
    inbound = spark.range(300).selectExpr(*flight, "'SBSP' as cd_icao_origem", f"'{R.HUB}' as cd_icao_destino", *times)
    outbound = spark.range(300).selectExpr(*flight, f"'{R.HUB}' as cd_icao_origem", "'SBSP' as cd_icao_destino", *times)
    pairs = fact_connections(inbound.union(outbound))
    per_task = [row["count"] for row in pairs.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(per_task) == 300 * 300 and pairs.distinct().count() == 300 * 300
    assert max(per_task) < sum(per_task) / 5
