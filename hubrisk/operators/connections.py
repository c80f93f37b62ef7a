"""The connection fact: feasible same-carrier arrival -> departure pairs at the hub."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hubrisk import rules as R
from hubrisk.functions.labels import risk_class
from hubrisk.functions.times import epoch_seconds
from hubrisk.operators.band_join import PAIRS, band_join, band_join_counts, pairing_load
from hubrisk.operators.flights import arrivals, departures, operated
from hubrisk.operators.next_event import next_event

DEFAULT_RULES = R.ConnectionRules()

#: One task pairs about as many connections as this many legs have,
LEGS_PER_TASK = 50_000
#: and compares about this many pairs of legs, twice as many at most under one carrier and time bin.
PAIRS_PER_TASK = 10_000_000

_T_IN = "_t_chegada"
_T_OUT = "_t_partida"


def _hub_sides(
    legs: DataFrame, outbound_legs: DataFrame, rules: R.ConnectionRules, inbound: Mapping[str, str], outbound: Mapping[str, str]
) -> tuple[DataFrame, DataFrame]:
    """Operated arrivals and departures of known carriers, each with its time and the named columns."""
    carried = F.col("cd_icao_empresa").isNotNull()
    arr = arrivals(operated(legs, rules.status), rules.hub).filter(carried).select(
        "cd_icao_empresa",
        "dt_chegada_real",
        epoch_seconds("dt_chegada_real").alias(_T_IN),
        *[F.col(src).alias(dst) for dst, src in inbound.items()],
    )
    dep = departures(operated(outbound_legs, rules.status), rules.hub).filter(carried).select(
        "cd_icao_empresa",
        "dt_partida_prevista",
        epoch_seconds("dt_partida_prevista").alias(_T_OUT),
        *[F.col(src).alias(dst) for dst, src in outbound.items()],
    )
    return arr, dep


def _gap() -> Column:
    return ((F.col(_T_OUT) - F.col(_T_IN)) / 60).alias("janela_conexao_min")


def _pairing_tasks(legs: int, arr: DataFrame, dep: DataFrame, low: int, high: int) -> dict[str, int]:
    """How ``band_join`` deals the pairing of so many legs over tasks; nothing leaves it to Spark, where one task is enough.

    Connections grow with the square of the traffic. Tasks in proportion to the
    connections, and narrower time bins for the busiest hours, keep each task's
    share the same.
    """
    if legs // LEGS_PER_TASK <= 1:
        return {}
    total, most = pairing_load(arr, dep, ["cd_icao_empresa"], _T_IN, _T_OUT, low, high)
    return {"tasks": max(legs // LEGS_PER_TASK, total // PAIRS_PER_TASK), "splits": 1 + most // (2 * PAIRS_PER_TASK)}


def pair_legs(
    legs: DataFrame,
    rules: R.ConnectionRules = DEFAULT_RULES,
    low_min: float | None = None,
    high_min: float | None = None,
    inbound: Mapping[str, str] | None = None,
    outbound: Mapping[str, str] | None = None,
    outbound_legs: DataFrame | None = None,
) -> DataFrame:
    """Every pair (inbound a, outbound b) of operated silver legs of one carrier.

    a ends at the hub, b starts there, b's scheduled departure is strictly
    later than a's actual arrival and the gap in minutes lies in
    ``[low_min, high_min]`` (the rules' band by default). Returns the carrier,
    both flight numbers, a's actual arrival, b's scheduled departure and the
    gap ``janela_conexao_min``, plus ``inbound``/``outbound`` extra columns given
    as ``{output name: silver column}``. Repeated legs multiply pairs.
    Outbound legs come from ``outbound_legs`` when given, else from ``legs``.
    """
    low = rules.min_gap if low_min is None else low_min
    high = rules.max_gap if high_min is None else high_min
    inbound = dict(inbound or {})
    outbound = dict(outbound or {})
    arr, dep = _hub_sides(
        legs,
        legs if outbound_legs is None else outbound_legs,
        rules,
        {"nr_voo_chegada": "nr_voo"} | inbound,
        {"nr_voo_partida": "nr_voo"} | outbound,
    )
    n_legs = sum(side.count() for side in (legs, outbound_legs) if side is not None)
    first, last = int(low * 60), int(high * 60)
    dealt = _pairing_tasks(n_legs, arr, dep, first, last)
    pairs = band_join(arr, dep, ["cd_icao_empresa"], _T_IN, _T_OUT, first, last, **dealt)
    return pairs.filter(F.col(_T_OUT) > F.col(_T_IN)).select(
        "cd_icao_empresa",
        "nr_voo_chegada",
        "nr_voo_partida",
        "dt_chegada_real",
        "dt_partida_prevista",
        _gap(),
        *inbound.keys(),
        *outbound.keys(),
    )


def pairs_by_date(
    legs: DataFrame, rules: R.ConnectionRules, inbound: Mapping[str, str], outbound: Mapping[str, str], counted: Sequence[str] = ()
) -> DataFrame:
    """Connections of the named columns with their gap, label and ``dt_referencia``, the date of departure, in the order of that date.

    Legs are brought together by date before they are paired, so the
    connections, of which there are many more, need not be moved or sorted to be
    stored or summed by date. Equal legs are merged first if ``counted`` names
    columns to sum over them.
    """
    arr, dep = _hub_sides(legs, legs, rules, inbound, outbound)
    low, high = int(rules.min_gap * 60), int(rules.max_gap * 60)
    if counted:
        arr, dep = (_merged(side, [name for name in side.columns if name in counted]) for side in (arr, dep))
    first, last = (F.to_date(F.col("dt_chegada_real") + F.make_dt_interval(secs=F.lit(secs))) for secs in (low, high))
    arr = arr.withColumn(R.PARTITION_COLUMN, F.explode(F.sequence(first, last)))
    dep = dep.withColumn(R.PARTITION_COLUMN, F.to_date("dt_partida_prevista"))
    # Only a merge join returns its rows in the order of its keys.
    pairs = band_join(arr.hint("merge"), dep, [R.PARTITION_COLUMN, "cd_icao_empresa"], _T_IN, _T_OUT, low, high)
    later = pairs.filter(F.col(_T_OUT) > F.col(_T_IN))
    return grade(later.select("*", _gap()).drop(_T_IN, _T_OUT), rules)


def _merged(side: DataFrame, counted: Sequence[str]) -> DataFrame:
    keys = [name for name in side.columns if name not in counted]
    return side.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in counted))


def fact_by_date(legs: DataFrame, rules: R.ConnectionRules = DEFAULT_RULES) -> DataFrame:
    """The connection fact with ``dt_referencia``, ready to be stored by that date (see ``write_layer``)."""
    pairs = pairs_by_date(legs, rules, {"nr_voo_chegada": "nr_voo"}, {"nr_voo_partida": "nr_voo"})
    return pairs.select(*R.FACT_COLUMNS, R.PARTITION_COLUMN)


def connection_counts(
    legs: DataFrame,
    rules: R.ConnectionRules = DEFAULT_RULES,
    inbound: Mapping[str, str] | None = None,
    outbound: Mapping[str, str] | None = None,
    outbound_legs: DataFrame | None = None,
) -> DataFrame:
    """Connections counted without building each of them, for summaries of the fact.

    One row per carrier, arrival minute, departure minute and ``inbound`` and
    ``outbound`` columns, with the gap, its risk label and ``n_pares``, the number
    of connections that it stands for. Legs of one minute are counted before
    they are paired, so the rows stop growing once every minute has a flight,
    while the connections grow with the square of the traffic. Outbound legs
    come from ``outbound_legs`` when given, else from ``legs``.
    """
    arr, dep = _hub_sides(
        legs, legs if outbound_legs is None else outbound_legs, rules, dict(inbound or {}), dict(outbound or {})
    )
    low, high = int(rules.min_gap * 60), int(rules.max_gap * 60)
    pairs = band_join_counts(arr, dep, ["cd_icao_empresa"], _T_IN, _T_OUT, low, high).filter(F.col(_T_OUT) > F.col(_T_IN))
    return grade(pairs.withColumn("janela_conexao_min", _gap()).drop(_T_IN, _T_OUT), rules)


def grade(pairs: DataFrame, rules: R.ConnectionRules = DEFAULT_RULES) -> DataFrame:
    """Add ``desc_status_risco`` from the gap, placed after it."""
    label = risk_class("janela_conexao_min", rules.critical_below, rules.medium_below)
    cols = list(pairs.columns)
    pos = cols.index("janela_conexao_min") + 1
    return pairs.select(*cols[:pos], label.alias("desc_status_risco"), *cols[pos:])


def fact_connections(
    legs: DataFrame,
    rules: R.ConnectionRules = DEFAULT_RULES,
    inbound: Mapping[str, str] | None = None,
    outbound: Mapping[str, str] | None = None,
    outbound_legs: DataFrame | None = None,
) -> DataFrame:
    """The connection fact: graded pairs in the fact's seven columns (plus any extras)."""
    return grade(pair_legs(legs, rules, inbound=inbound, outbound=outbound, outbound_legs=outbound_legs), rules)


def too_tight_pairs(legs: DataFrame, rules: R.ConnectionRules = DEFAULT_RULES) -> DataFrame:
    """Pairs like connections but scheduled less than ``min_gap`` minutes apart (0 < gap < min_gap)."""
    pairs = pair_legs(legs, rules, low_min=0, high_min=rules.min_gap)
    gap = F.col("janela_conexao_min")
    return pairs.filter((gap > 0) & (gap < rules.min_gap))


def nearest_onward(legs: DataFrame, rules: R.ConnectionRules = DEFAULT_RULES) -> DataFrame:
    """The earliest connection of every arrival that has one, with ``n_opcoes``, the departures that share its minute.

    Each arrival looks up the carrier's next departure time, so no other
    connection is built. Repeated arrivals stay separate rows.
    """
    arr, dep = _hub_sides(legs, legs, rules, {"nr_voo_chegada": "nr_voo"}, {})
    first = F.make_dt_interval(secs=F.lit(max(int(rules.min_gap * 60), 1)))
    times = dep.groupBy("cd_icao_empresa", "dt_partida_prevista", _T_OUT).agg(F.count("*").alias("n_opcoes"))
    ready = arr.withColumn("_pronto", F.col("dt_chegada_real") + first)
    found = next_event(ready, times, ["cd_icao_empresa"], "_pronto", "dt_partida_prevista", "dt_partida_prevista")
    near = found.where(epoch_seconds("dt_partida_prevista") - F.col(_T_IN) <= int(rules.max_gap * 60))
    options = near.join(times, ["cd_icao_empresa", "dt_partida_prevista"])
    return grade(
        options.select("cd_icao_empresa", "nr_voo_chegada", "dt_chegada_real", "dt_partida_prevista", _gap(), "n_opcoes"), rules
    )


def tightest_candidates(legs: DataFrame, k: int, rules: R.ConnectionRules = DEFAULT_RULES) -> DataFrame:
    """Connections among which each carrier's ``k`` tightest are, ties broken by flight numbers (NULLs first) and arrival.

    Connections are counted per pair of minutes to find the gap within which a
    carrier has ``k`` of them. Only pairs of minutes that close are built, and
    of each minute's flights only the ``k`` with the lowest numbers, since any
    other flight comes after ``k`` connections of the same gap.
    """
    arr, dep = _hub_sides(legs, legs, rules, {"nr_voo_chegada": "nr_voo"}, {"nr_voo_partida": "nr_voo"})
    gap, minutes = "janela_conexao_min", connection_counts(legs, rules)
    closer = Window.partitionBy("cd_icao_empresa").orderBy(gap).rowsBetween(Window.unboundedPreceding, -1)
    per_gap = minutes.groupBy("cd_icao_empresa", gap).agg(F.sum(PAIRS).alias("_n"))
    needed = per_gap.withColumn("_closer", F.coalesce(F.sum("_n").over(closer), F.lit(0))).where(F.col("_closer") < k)

    def lowest(side: DataFrame, time: str, flight: str) -> DataFrame:
        order = Window.partitionBy("cd_icao_empresa", time).orderBy(F.col(flight).asc_nulls_first())
        return side.withColumn("_place", F.row_number().over(order)).where(F.col("_place") <= k).select("cd_icao_empresa", time, flight)

    return (
        minutes.join(needed.select("cd_icao_empresa", gap), ["cd_icao_empresa", gap])
        .join(lowest(arr, "dt_chegada_real", "nr_voo_chegada"), ["cd_icao_empresa", "dt_chegada_real"])
        .join(lowest(dep, "dt_partida_prevista", "nr_voo_partida"), ["cd_icao_empresa", "dt_partida_prevista"])
        .select(*R.FACT_COLUMNS)
    )
