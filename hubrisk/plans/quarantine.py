"""Stored clean and quarantined lines, and the way back from quarantine.

A check writes all lines once, split by whether they failed. A repair never
touches what the check stored: it writes every quarantined line again, as
repaired, in one step that counts only once it is complete. Which lines are
clean and which are in quarantine follows from both, so a repair that stops
midway or runs twice neither loses nor doubles a line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hubrisk import rules as R
from hubrisk.operators.quality import quarantine_split
from hubrisk.operators.repair import repair_lines
from hubrisk.sources.extract import path_exists
from hubrisk.sources.layers import read_layer

CHECKED, REPAIRED = "conferidas", "reparadas"
FIELDS = ("id_arquivo", *R.RAW_COLUMNS)


def store_checked(lines: DataFrame, folder: str) -> None:
    """Check all lines and store them in one write, split by whether they failed a rule.

    An earlier repair is of other lines then, so ``folder`` must be new.
    """
    quarantine_split(lines).write.partitionBy("quarentena").parquet(f"{folder}/{CHECKED}")


def _checked(spark: SparkSession, folder: str, failed: bool) -> DataFrame:
    return read_layer(spark, f"{folder}/{CHECKED}").where(F.col("quarentena") == failed)


def repair_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Repair all lines that the check put into quarantine; returns each as repaired, with the reasons that remain."""
    lines = _checked(spark, folder, True).select(*FIELDS)
    repair_lines(lines).write.mode("overwrite").parquet(f"{folder}/{REPAIRED}")
    return read_layer(spark, f"{folder}/{REPAIRED}").select(*FIELDS, "reasons")


def _repaired(spark: SparkSession, folder: str) -> DataFrame | None:
    """The repaired lines, if a repair has been completed."""
    done = path_exists(spark, f"{folder}/{REPAIRED}/_SUCCESS")
    return read_layer(spark, f"{folder}/{REPAIRED}").select(*FIELDS, "reasons") if done else None


def clean_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines that silver can be built from: those that passed the check, and those released by a repair."""
    passed, repaired = _checked(spark, folder, False).select(*FIELDS), _repaired(spark, folder)
    return passed if repaired is None else passed.union(repaired.where("size(reasons) = 0").drop("reasons"))


def quarantined_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines in quarantine with their reasons."""
    repaired = _repaired(spark, folder)
    return _checked(spark, folder, True).select(*FIELDS, "reasons") if repaired is None else repaired.where("size(reasons) > 0")
