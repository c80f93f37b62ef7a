"""The operated route network as a graph, processed with iterative DataFrame joins.

Nodes are airport codes (exact text) and edges come from operated lines with
both ends known. Each algorithm repeats a join of the current labels with the
edges and an aggregate per node until nothing changes. The result
is checkpointed to the session's checkpoint folder every round (every ten
rounds for the airport rank), so plans stay short and a lost executor
recomputes little. The
figures that decide whether to go on (changed labels, largest change) are
observed while the checkpoint is written, so a round costs one Spark job.
(Caching between checkpoints was measured slower on these small per-node
frames.)
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from hubrisk import rules as R
from hubrisk.functions.times import parse_time
from hubrisk.session import ensure_checkpoint_dir

#: So many airports, of some 50 bytes each, are sent to every executor at most; more are joined by a shuffle.
BROADCAST_NODES = 100_000


def _cut(df: DataFrame) -> DataFrame:
    """Checkpoint a frame reliably in the session's checkpoint folder, cutting its plan."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


_observations = count()


def _cut_measured(df: DataFrame, **metrics):
    """Checkpoint a frame and return it with aggregate ``metrics`` computed in the same job.

    The metrics are observed on the rows as the checkpoint is written (the
    final, result stage of that job, whose task updates Spark applies once
    per partition), so reading them takes no second pass.
    """
    observation = Observation(f"hubrisk_round_{next(_observations)}")
    cut = _cut(df.observe(observation, *[expr.alias(name) for name, expr in metrics.items()]))
    return cut, observation.get


def operated_edges(lines: DataFrame, status: str = R.OPERATED) -> DataFrame:
    """One row per operated line with both ends known: ``src``, ``dst``."""
    return lines.filter(
        (F.col("situacao_voo") == status)
        & F.col("sigla_icao_origem").isNotNull()
        & F.col("sigla_icao_destino").isNotNull()
    ).select(F.col("sigla_icao_origem").alias("src"), F.col("sigla_icao_destino").alias("dst"))


def nodes_of(edges: DataFrame) -> DataFrame:
    return edges.select(F.explode(F.array("src", "dst")).alias("node")).distinct()


def connected_components(edges: DataFrame, hub: str = R.HUB) -> DataFrame:
    """Each node's component, named by its smallest code, with the component's size and whether it holds the hub.

    Min-label propagation over the undirected distinct edges: every round a
    node takes the smallest label among itself and its neighbours.
    """
    pairs = edges.select("src", "dst").distinct()
    undirected = pairs.unionByName(pairs.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()
    undirected = _cut(undirected)
    labels = _cut(nodes_of(pairs).select("node", F.col("node").alias("label")))
    for round_no in count(1):
        offered = undirected.join(labels, undirected["src"] == labels["node"]).select(
            F.col("dst").alias("node"), F.col("label").alias("offer")
        )
        best = offered.groupBy("node").agg(F.min("offer").alias("offer"))
        updated = labels.join(best, "node", "left").select(
            "node", F.least("label", F.coalesce("offer", "label")).alias("label"), (F.col("offer") < F.col("label")).alias("_changed")
        )
        updated, seen = _cut_measured(
            updated, changed=F.count_if(F.coalesce("_changed", F.lit(False)))
        )
        changed = seen["changed"]
        labels = updated.drop("_changed")
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(
        F.count(F.lit(1)).alias("n_aeroportos"), F.max((F.col("node") == hub).cast("int")).alias("_hub")
    )
    return labels.join(sizes, "label").select(
        F.col("node").alias("cd_icao"),
        F.col("label").alias("componente"),
        "n_aeroportos",
        (F.col("_hub") == 1).alias("contem_hub"),
    )


def rank_airports(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-9,
    rounds_per_cut: int = 10,
) -> DataFrame:
    """Damped random-walk score (PageRank) over line counts; dangling nodes spread evenly.

    The score solves r = (1 - d)/N + d * (sum of r(u) w(u,v)/W(u) + dangling mass / N).
    Because dangling nodes spread their mass evenly, just like the teleport
    term, r equals the solution x of x = (1 - d)/N + d * sum of x(u) w(u,v)/W(u)
    (dangling nodes passing nothing on) scaled to sum 1. Solving for x needs
    no per-round total, so ``rounds_per_cut`` rounds share one plan and one
    checkpoint; the last round of each block yields the largest change and
    the sum of x, and iteration stops once the change relative to that sum is
    below ``tolerance``. Self-loops are ignored.
    """
    nodes = _cut(nodes_of(edges))
    weights = edges.filter(F.col("src") != F.col("dst")).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("w"))
    out_weight = weights.groupBy("src").agg(F.sum("w").alias("w_total"))
    transitions = _cut(
        weights.join(out_weight, "src").select("src", "dst", (F.col("w") / F.col("w_total")).alias("p"))
    )
    n = nodes.count()
    if n == 0:
        return nodes.select(F.col("node").alias("cd_icao"), F.lit(0.0).alias("score"))
    base = (1.0 - damping) / n

    zeros = nodes.select("node", F.lit(0.0).alias("c"))

    def step(x: DataFrame) -> DataFrame:
        # Each round reads the previous ranks once (the fixed node list gives
        # nodes without inflow their base score), so a block's plan grows
        # linearly with its rounds.
        inflow = transitions.join(x.withColumnRenamed("node", "src"), "src").select(
            F.col("dst").alias("node"), (F.col("x") * F.col("p")).alias("c")
        )
        return inflow.unionByName(zeros).groupBy("node").agg(
            (F.lit(base) + damping * F.sum("c")).alias("x")
        )

    x = nodes.select("node", F.lit(1.0 / n).alias("x"))
    total = 1.0
    while True:
        before = x
        for _ in range(rounds_per_cut):
            before, x = x, step(x)
        compared = x.join(before.withColumnRenamed("x", "_old"), "node")
        x, seen = _cut_measured(
            compared, delta=F.max(F.abs(F.col("x") - F.col("_old"))), total=F.sum("x")
        )
        x = x.drop("_old")
        total = seen["total"] or 1.0
        if (seen["delta"] or 0.0) / total < tolerance:
            break
    return x.select(F.col("node").alias("cd_icao"), (F.col("x") / F.lit(total)).alias("score"))


def hops_from(edges: DataFrame, source: str = R.HUB) -> DataFrame:
    """Fewest directed edges from ``source`` to every reachable node (breadth-first, one join per level)."""
    pairs = _cut(edges.select("src", "dst").distinct())
    spark = edges.sparkSession
    reached = spark.createDataFrame([(source, 0)], "cd_icao string, saltos int")
    frontier = reached
    for level in count(1):
        step = pairs.join(frontier, pairs["src"] == frontier["cd_icao"]).select(F.col("dst").alias("cd_icao")).distinct()
        fresh = step.join(reached, "cd_icao", "left_anti").select("cd_icao", F.lit(level).alias("saltos"))
        fresh, seen = _cut_measured(fresh, n=F.count(F.lit(1)))
        if seen["n"] == 0:
            break
        reached = reached.unionByName(fresh)
        reached = _cut(reached)
        frontier = fresh
    return reached


def usable_legs(lines: DataFrame, status: str = R.OPERATED) -> DataFrame:
    """Operated legs with known ends and valid actual times, arrival after departure."""
    legs = lines.filter(
        (F.col("situacao_voo") == status)
        & F.col("sigla_icao_origem").isNotNull()
        & F.col("sigla_icao_destino").isNotNull()
    ).select(
        F.col("sigla_icao_origem").alias("src"),
        F.col("sigla_icao_destino").alias("dst"),
        parse_time("partida_real").alias("dep"),
        parse_time("chegada_real").alias("arr"),
    )
    return legs.filter(F.col("dep").isNotNull() & F.col("arr").isNotNull() & (F.col("arr") > F.col("dep")))


def earliest_arrivals(
    legs: DataFrame, start, source: str = R.HUB, min_connection_min: int = 30
) -> DataFrame:
    """Earliest arrival at every airport reachable from ``source`` leaving at or after ``start``.

    Round k extends the best arrival of every airport using at most k - 1
    legs by one more leg that leaves at least ``min_connection_min`` minutes
    after that arrival (the first leg only needs to leave at or after
    ``start``). Arriving earlier never hurts, so round k yields the earliest
    arrival with at most k legs; the first round that reaches an airport's
    final earliest time gives its fewest legs. Stops when a round improves
    nothing.
    """
    spark = legs.sparkSession
    gap = F.make_dt_interval(mins=F.lit(int(min_connection_min)))
    start_ts = F.lit(start).cast("timestamp_ntz")
    usable = legs.filter(F.col("dep") >= start_ts)
    usable = _cut(usable)
    # Ready time at an airport: when a leg may leave from it.
    best = spark.createDataFrame([(source,)], "node string").select(
        "node", start_ts.alias("arrival"), F.lit(0).alias("n_legs"), start_ts.alias("ready")
    )
    airports = 1
    for round_no in count(1):
        ready = best.select("node", "ready")
        ready = F.broadcast(ready) if airports <= BROADCAST_NODES else ready
        reach = usable.join(ready, usable["src"] == ready["node"]).filter(
            F.col("dep") >= F.col("ready")
        )
        offer = reach.groupBy(F.col("dst").alias("node")).agg(F.min("arr").alias("offer"))
        merged = best.join(offer, "node", "full")
        improved = F.col("offer").isNotNull() & (F.col("arrival").isNull() | (F.col("offer") < F.col("arrival")))
        updated = merged.select(
            "node",
            F.when(improved, F.col("offer")).otherwise(F.col("arrival")).alias("arrival"),
            F.when(improved, F.lit(round_no)).otherwise(F.col("n_legs")).alias("n_legs"),
            F.when(improved, F.col("offer") + gap).otherwise(F.col("ready")).alias("ready"),
            improved.alias("_improved"),
        )
        updated, seen = _cut_measured(updated, progressed=F.count_if("_improved"), airports=F.count(F.lit(1)))
        progressed, airports = seen["progressed"], seen["airports"]
        best = updated.drop("_improved")
        if progressed == 0:
            break
    return best.filter(F.col("node") != source).select(
        F.col("node").alias("cd_icao"), F.col("arrival").alias("chegada_mais_cedo"), F.col("n_legs").cast("int").alias("n_legs")
    )
