"""Repairs for extract lines whose fault is one of form: stray white space, letter case, other ways to write a time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hubrisk.operators.quality import TIME_FIELDS, nfc, with_reasons

CODES = ("sigla_icao_empresa", "sigla_icao_origem", "sigla_icao_destino")
STATUS = "situacao_voo"
#: Day first with one or two digits each, seconds allowed; or year first without seconds.
DAY_FIRST = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{2}):([0-9]{2})(?::([0-9]{2}))?\z"
YEAR_FIRST = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2})\z"


def stripped(text: str) -> Column:
    """The text without white space of any script at both ends; NULL if nothing is left."""
    return F.nullif(F.regexp_replace(text, r"(?U)^[\s\x1C-\x1F]+|[\s\x1C-\x1F]+\z", ""), F.lit(""))


def rewritten_time(text: Column) -> Column:
    """A time in one of the known layouts as ``dd/MM/yyyy HH:mm``, if it names a real minute; any other text as it is."""

    def parts(layout: str, order: tuple[int, ...]) -> list[Column]:
        return [F.regexp_extract(text, layout, i) for i in order]

    def written(year: Column, month: Column, day: Column, hour: Column, minute: Column, second: Column) -> Column:
        numbers = [part.try_cast("int") for part in (year, month, day, hour, minute)]
        real = F.try_make_timestamp_ntz(*numbers, F.lit(0)).isNotNull() & (F.coalesce(second.try_cast("int"), F.lit(0)) < 60)
        return F.when(real, F.format_string("%s/%s/%s %s:%s", F.lpad(day, 2, "0"), F.lpad(month, 2, "0"), year, hour, minute))

    day_first = F.when(text.rlike(DAY_FIRST), written(*parts(DAY_FIRST, (3, 2, 1, 4, 5, 6))))
    year_first = F.when(text.rlike(YEAR_FIRST), written(*parts(YEAR_FIRST, (1, 2, 3, 4, 5)), F.lit("0")))
    return F.coalesce(day_first, year_first, text)


def repair_lines(lines: DataFrame) -> DataFrame:
    """The lines after repair, with ``reasons``: the rules that they still fail, none for a line that can be released.

    Codes, status and times lose white space at both ends. Codes and status are
    written in upper case, the status with composed accents, times day first.
    """
    clean = lines.withColumns({name: stripped(name) for name in (*CODES, STATUS, *TIME_FIELDS)})
    clean = clean.withColumns({name: F.upper(name) for name in CODES} | {name: rewritten_time(F.col(name)) for name in TIME_FIELDS})
    return with_reasons(clean.withColumn(STATUS, nfc(F.upper(STATUS))))
