"""Data-quality checks on extract lines: rule failures, quarantine, copies, late legs, unknown codes.

Every rule looks at the raw text of one line, so checks run as one projection
over the scan. Only the copy rule needs to compare lines, and it does so with
one grouped aggregate whose partial step merges copies before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hubrisk import rules as R
from hubrisk.functions.times import parse_time, valid_time_text

TIME_FIELDS = ("partida_prevista", "partida_real", "chegada_prevista", "chegada_real")
REPEATED_LINE = "repeated_line"


def _hub(origin: str = "sigla_icao_origem", destination: str = "sigla_icao_destino", hub: str = R.HUB):
    return F.coalesce((F.col(origin) == hub) | (F.col(destination) == hub), F.lit(False))


def line_rules() -> dict[str, F.Column]:
    """Rule name -> boolean column that is true when the line fails the rule (never NULL)."""
    carrier = F.col("sigla_icao_empresa")
    airports = [F.col("sigla_icao_origem"), F.col("sigla_icao_destino")]
    status = F.col("situacao_voo")

    def any_of(conds):
        out = conds[0]
        for c in conds[1:]:
            out = out | c
        return F.coalesce(out, F.lit(False))

    return {
        "airport_missing": any_of([a.isNull() for a in airports]),
        "airport_not_clean": any_of([a.isNotNull() & ~a.rlike(r"^[A-Z]{4}\z") for a in airports]),
        "carrier_missing": carrier.isNull(),
        "carrier_not_clean": F.coalesce(carrier.isNotNull() & ~carrier.rlike(r"^[A-Z]{3}\z"), F.lit(False)),
        "flight_missing": F.col("numero_voo").isNull(),
        "status_unknown": F.coalesce(~status.isin(*R.KNOWN_STATUSES), F.lit(True)),
        "time_unparseable": any_of([F.col(t).isNotNull() & ~valid_time_text(t) for t in TIME_FIELDS]),
    }



def rule_names() -> list[str]:
    """All rule names in ascending order, the copy rule included."""
    return sorted([*line_rules().keys(), REPEATED_LINE])


def validate(lines: DataFrame, fields=R.RAW_COLUMNS) -> DataFrame:
    """Per file and rule: the file's line count and how many lines fail the rule.

    Identical lines of a file are grouped first (one shuffle, with copies
    merged map-side); the rules are evaluated once per distinct line and
    weighted by its number of copies. A line's second and later copies fail
    the copy rule.
    """
    rules = line_rules()
    grouped = lines.groupBy("id_arquivo", *fields).agg(F.count(F.lit(1)).alias("_copies"))
    copies = F.col("_copies")
    per_file = grouped.groupBy("id_arquivo").agg(
        F.sum(copies).alias("n_lines"),
        *[F.sum(F.when(cond, copies).otherwise(0)).alias(name) for name, cond in rules.items()],
        F.sum(copies - 1).alias(REPEATED_LINE),
    )
    names = rule_names()
    stacked = F.explode(
        F.array(*[F.struct(F.lit(n).alias("rule"), F.col(n).cast("long").alias("n_failed")) for n in names])
    ).alias("r")
    return per_file.select("id_arquivo", F.col("n_lines").cast("long").alias("n_lines"), stacked).select(
        "id_arquivo", "r.rule", "n_lines", "r.n_failed"
    )


def with_reasons(lines: DataFrame) -> DataFrame:
    """Lines with ``reasons``: the names of the line rules they fail, sorted, no repeats."""
    rules = line_rules()
    # Rule names are distinct and listed in ascending order, so dropping the
    # NULLs of passed rules already leaves a sorted list without repeats.
    names = F.array(*[F.when(cond, F.lit(name)) for name, cond in sorted(rules.items())])
    return lines.withColumn("reasons", F.array_compact(names))


def quarantine_split(lines: DataFrame) -> DataFrame:
    """Lines with their reasons and a ``quarentena`` flag: true when any line rule fails."""
    flagged = with_reasons(lines)
    return flagged.withColumn("quarentena", F.size("reasons") > 0)


def duplicate_lines(lines: DataFrame, fields=R.RAW_COLUMNS, hub: str = R.HUB) -> DataFrame:
    """Per file: lines, distinct lines, excess copies, repeated distinct lines and those touching the hub."""
    grouped = lines.groupBy("id_arquivo", *fields).agg(F.count(F.lit(1)).alias("_copies"))
    repeated = F.col("_copies") > 1
    out = grouped.groupBy("id_arquivo").agg(
        F.sum("_copies").cast("long").alias("n_linhas"),
        F.count(F.lit(1)).alias("n_distintas"),
        F.sum(F.when(repeated, 1).otherwise(0)).cast("long").alias("n_repetidas"),
        F.sum(F.when(repeated & _hub(hub=hub), 1).otherwise(0)).cast("long").alias("n_repetidas_hub"),
    )
    return out.select(
        "id_arquivo",
        "n_linhas",
        "n_distintas",
        (F.col("n_linhas") - F.col("n_distintas")).alias("n_excesso"),
        "n_repetidas",
        "n_repetidas_hub",
    )


def late_reported(lines: DataFrame, manifest: DataFrame, hub: str = R.HUB) -> DataFrame:
    """Lines whose scheduled departure month is earlier than their file's month, per file and month.

    Lines are counted per (file, flight month) first, with a map-side partial
    count, so only those few counts meet the manifest in the join.
    """
    months = manifest.select("id_arquivo", F.make_date("ano", "mes", F.lit(1)).alias("_mes_arquivo"))
    flight_month = F.trunc(F.to_date(parse_time("partida_prevista")), "month")
    dated = lines.select("id_arquivo", flight_month.alias("mes_voo"), _hub(hub=hub).alias("_hub"))
    counts = dated.filter(F.col("mes_voo").isNotNull()).groupBy("id_arquivo", "mes_voo").agg(
        F.count(F.lit(1)).alias("n_linhas"),
        F.sum(F.col("_hub").cast("long")).alias("n_hub"),
    )
    late = counts.join(months, "id_arquivo").filter(F.col("mes_voo") < F.col("_mes_arquivo"))
    return late.select("id_arquivo", "mes_voo", "n_linhas", "n_hub")


def unknown_codes(lines: DataFrame, airports: DataFrame, carriers: DataFrame, hub: str = R.HUB) -> DataFrame:
    """Carrier and airport codes the registers lack, with the lines using them.

    Lines are counted per code first (a map-side partial count), so the
    anti-joins with the registers see one row per code, however many lines
    a code has.
    """
    hub_flag = _hub(hub=hub).cast("long").alias("_hub")

    def per_code(used: DataFrame) -> DataFrame:
        return used.filter(F.col("code").isNotNull()).groupBy("code").agg(
            F.count(F.lit(1)).alias("n_linhas"), F.sum("_hub").alias("n_hub")
        )

    carrier_counts = per_code(lines.select(F.col("sigla_icao_empresa").alias("code"), hub_flag))
    known_carriers = carriers.select(F.col("cd_icao").alias("code"))
    unknown_carriers = carrier_counts.join(known_carriers, "code", "left_anti").withColumn("kind", F.lit("carrier"))
    ends = F.explode(F.array_distinct(F.array("sigla_icao_origem", "sigla_icao_destino"))).alias("code")
    airport_counts = per_code(lines.select(ends, hub_flag))
    known_airports = airports.select(F.col("cd_icao").alias("code"))
    unknown_airports = airport_counts.join(known_airports, "code", "left_anti").withColumn("kind", F.lit("airport"))
    both = unknown_carriers.unionByName(unknown_airports)
    return both.select("kind", "code", "n_linhas", "n_hub")


@F.pandas_udf(T.StringType())
def nfc(values):
    """Unicode NFC form of each text (a per-value helper for small, aggregated inputs)."""
    import unicodedata

    return values.map(lambda v: None if v is None else unicodedata.normalize("NFC", v))


def status_profile(lines: DataFrame, hub: str = R.HUB, status: str = R.OPERATED) -> DataFrame:
    """Each raw status value with its lines, hub lines, normal form and whether it counts as operated.

    Values are aggregated first, so the Python normalization only sees one
    row per distinct status.
    """
    counts = lines.groupBy("situacao_voo").agg(
        F.count(F.lit(1)).alias("n_linhas"), F.sum(_hub(hub=hub).cast("long")).alias("n_hub")
    )
    return counts.select(
        "situacao_voo",
        "n_linhas",
        "n_hub",
        F.upper(F.trim(nfc("situacao_voo"))).alias("forma_normal"),
        F.coalesce(F.col("situacao_voo") == status, F.lit(False)).alias("conta_como_realizado"),
    )


def manifest_reconciliation(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Match published files against landed lines: missing files, empty files, unlisted files."""
    counts = lines.groupBy("id_arquivo").agg(F.count(F.lit(1)).alias("_n"))
    listed = manifest.select("id_arquivo", "nome_arquivo", "ano", "mes", "disponivel", F.lit(True).alias("_listed"))
    both = listed.join(counts, "id_arquivo", "full")
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("long")
    state = (
        F.when(F.col("_listed").isNull(), F.lit("nao_listado"))
        .when(~F.col("disponivel"), F.lit("ausente"))
        .when(n == 0, F.lit("vazio"))
        .otherwise(F.lit("ok"))
    )
    return both.select("id_arquivo", "nome_arquivo", "ano", "mes", "disponivel", n.alias("n_linhas"), state.alias("estado"))


def airports_with_register(dim: DataFrame, register: DataFrame) -> DataFrame:
    """The airport dimension with the register's name, city, state, country and UTC offset."""
    reg = register.select(
        F.col("cd_icao").alias("_code"),
        F.col("nome").alias("nome_registro"),
        F.col("cidade").alias("cidade_registro"),
        "uf",
        "pais",
        "fuso_utc_min",
    )
    joined = dim.join(reg, dim["cd_icao"] == reg["_code"], "left")
    return joined.select(
        "cd_icao", "nm_aeroporto", "nm_cidade", "nome_registro", "cidade_registro", "uf", "pais",
        F.col("fuso_utc_min").cast("int").alias("fuso_utc_min"),
        F.col("_code").isNotNull().alias("no_registro"),
    )


def carriers_with_register(legs: DataFrame, register: DataFrame, status: str = R.OPERATED) -> DataFrame:
    """The carrier dimension with the register's name, IATA code, country and certification, and operated legs.

    The member list and the operated counts come from one aggregate over the legs.
    """
    from hubrisk.functions.labels import carrier_name

    members = legs.groupBy("cd_icao_empresa").agg(
        F.sum(F.when(F.col("nm_situacao_voo") == status, 1).otherwise(0)).cast("long").alias("n_realizados")
    )
    reg = register.select(
        F.col("cd_icao").alias("_code"), F.col("nome").alias("nome_registro"), "cd_iata", "pais", "ativa"
    )
    joined = members.join(reg, members["cd_icao_empresa"] == reg["_code"], "left")
    return joined.select(
        "cd_icao_empresa",
        carrier_name("cd_icao_empresa").alias("nm_empresa"),
        "nome_registro",
        "cd_iata",
        "pais",
        "ativa",
        F.col("_code").isNotNull().alias("no_registro"),
        "n_realizados",
    )
