"""The binned band join equals a nested loop, as multisets, on random inputs."""

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hubrisk.operators.band_join import band_join

keys = st.one_of(st.none(), st.sampled_from(["a", "b"]))
times = st.one_of(st.none(), st.integers(min_value=-500, max_value=500))
rows = st.lists(st.tuples(keys, times), max_size=25)


def nested_loop(left, right, low, high):
    out = Counter()
    for i, (lk, lt) in enumerate(left):
        for j, (rk, rt) in enumerate(right):
            if lk is not None and lk == rk and lt is not None and rt is not None and low <= rt - lt <= high:
                out[(lk, lt, rt)] += 1
    return out


@settings(max_examples=40, deadline=None)
@given(left=rows, right=rows, low=st.integers(-50, 50), span=st.integers(0, 120))
def test_band_join_matches_nested_loop(spark, left, right, low, span):
    high = low + span
    ldf = spark.createDataFrame(left, "k string, lt long")
    rdf = spark.createDataFrame(right, "k string, rt long")
    got = Counter((r.k, r.lt, r.rt) for r in band_join(ldf, rdf, ["k"], "lt", "rt", low, high).collect())
    assert got == nested_loop(left, right, low, high)


def test_pairs_are_dealt_over_the_tasks_asked_for(spark):
    left = spark.range(400).selectExpr("'a' as k", "id * 100 as lt")
    right = spark.range(400).selectExpr("'a' as k", "id * 100 as rt")
    pairs = band_join(left, right, ["k"], "lt", "rt", 0, 1000, tasks=16)
    per_task = [row["count"] for row in pairs.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(per_task) == 400 * 11 - 55
    assert len(per_task) > 8 and max(per_task) < sum(per_task) / 3
