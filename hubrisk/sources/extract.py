"""Monthly extract files: `;`-separated CSV with a header line, one file per month.

Files are published as ``VRA_{YYYY}_{MM}.csv`` (also found locally as
``vra_{YYYY}_{MM}.csv``), each in its own charset. Columns are matched by
header name, under the correct spelling or the garbled one a UTF-8 header
takes when read as Latin-1, and renamed to the raw field names.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hubrisk import rules as R

PUBLISHED_NAME = "VRA_{year}_{month:02d}.csv"
LOCAL_NAME = "vra_{year}_{month:02d}.csv"
#: Without these two columns a line cannot be told to touch the hub.
AIRPORT_CODES = ("sigla_icao_origem", "sigla_icao_destino")
_BOMS = ("﻿", R.garbled("﻿"))


def _strip_bom(name: str) -> str:
    for bom in _BOMS:
        if name.startswith(bom):
            return name[len(bom):]
    return name


def header_map() -> dict[str, str]:
    """Every accepted header spelling -> raw field name (correct and garbled spellings)."""
    found = {}
    for header, raw in R.HEADER_TO_RAW.items():
        found[header] = raw
        found[R.garbled(header)] = raw
    return found


def repair_headers(raw: DataFrame, required: Iterable[str] = R.RAW_COLUMNS) -> DataFrame:
    """Rename extract headers, correct or garbled, to raw field names.

    Columns with unknown headers are kept under their own names. A required
    field found under neither spelling raises a ValueError naming its header.
    """
    spellings = header_map()
    names = []
    for col in raw.columns:
        clean = _strip_bom(col)
        names.append(spellings.get(clean, clean))
    missing = [f for f in required if f not in names]
    if missing:
        wanted = {v: k for k, v in R.HEADER_TO_RAW.items()}
        raise ValueError(
            "extract lacks required column(s): "
            + ", ".join(f"{wanted.get(f, f)!r} ({f})" for f in missing)
        )
    return raw.toDF(*names)


def read_extract(
    spark: SparkSession,
    paths: str | Sequence[str],
    sep: str = ";",
    encoding: str = "UTF-8",
    infer_schema: bool = False,
    required: Iterable[str] = R.RAW_COLUMNS,
    with_file: bool = False,
) -> DataFrame:
    """Read extract files of one charset into raw fields.

    One header line per file; empty fields become NULL; without inference
    every field is a string. Files whose header differs from the first
    file's are an error (``enforceSchema`` off), never a silent column mix-up.
    With ``with_file`` a ``nome_arquivo`` column names the file of each line.
    """
    reader = (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("encoding", encoding)
        .option("inferSchema", infer_schema)
        .option("enforceSchema", False)
        .option("mode", "FAILFAST")
    )
    df = repair_headers(reader.csv(list(paths) if not isinstance(paths, str) else paths), required)
    if with_file:
        name = F.element_at(F.split(F.col("_metadata.file_path"), "/"), -1)
        df = df.select(name.alias("nome_arquivo"), *[F.col(f"`{c}`") for c in df.columns])
    return df


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-compatible file system."""
    fs, jpath = _hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def month_file(spark: SparkSession, root: str, year: int, month: int) -> str:
    """Path of a period's file in a landing folder, under its published or local name."""
    root = root.rstrip("/")
    candidates = [
        f"{root}/{PUBLISHED_NAME.format(year=year, month=month)}",
        f"{root}/{LOCAL_NAME.format(year=year, month=month)}",
        f"{root}/{year}/{PUBLISHED_NAME.format(year=year, month=month)}",
    ]
    for path in candidates:
        if path_exists(spark, path):
            return path
    raise FileNotFoundError(f"no extract file for {year}-{month:02d} under {root}")


def read_months(
    spark: SparkSession,
    root: str,
    periods: Iterable[tuple[int, int]],
    encodings: Mapping[str, str] | None = None,
    default_encoding: str = "UTF-8",
    sep: str = ";",
    with_file: bool = True,
    required: Iterable[str] = R.RAW_COLUMNS,
) -> DataFrame:
    """Read the files of the given (year, month) periods from a landing folder as one frame.

    Every period must have a file, else a FileNotFoundError names the month
    before anything is read. ``encodings`` maps a file name to its charset;
    files are read in one scan per charset. Files must share one header
    order: any drift raises a ValueError.
    """
    encodings = dict(encodings or {})
    paths = [month_file(spark, root, y, m) for y, m in periods]
    by_charset: dict[str, list[str]] = {}
    for path in paths:
        charset = encodings.get(path.rsplit("/", 1)[-1], default_encoding)
        by_charset.setdefault(charset, []).append(path)
    frames = [
        read_extract(spark, group, sep=sep, encoding=charset, with_file=with_file, required=required)
        for charset, group in by_charset.items()
    ]
    first = frames[0].columns
    for frame in frames[1:]:
        if frame.columns != first:
            raise ValueError(f"header order differs between files: {first} vs {frame.columns}")
    out = frames[0]
    for frame in frames[1:]:
        out = out.union(frame)
    return out


def field_name(header: str) -> str:
    """A column name made from a header: lower case, no accents, words joined by ``_``."""
    letters = "".join(c for c in unicodedata.normalize("NFKD", header.lower()) if not unicodedata.combining(c))
    return re.sub(r"\W+", "_", letters).strip("_")


def read_changed_layouts(
    spark: SparkSession,
    root: str,
    periods: Iterable[tuple[int, int]],
    encodings: Mapping[str, str] | None = None,
    default_encoding: str = "UTF-8",
    sep: str = ";",
    required: Iterable[str] = AIRPORT_CODES,
) -> DataFrame:
    """Read the files of the given (year, month) periods, each with columns and an order of its own.

    Columns are found by their headers. The raw fields come first; a field that
    a file lacks is NULL in its lines, unless it is ``required``: then a
    ValueError names file and column before any line is read. Columns that only
    some files have follow under their ``field_name``. ``nome_arquivo`` names
    the file of each line.
    """
    encodings = dict(encodings or {})
    frames = []
    for path in [month_file(spark, root, year, month) for year, month in periods]:
        name = path.rsplit("/", 1)[-1]
        charset = encodings.get(name, default_encoding)
        try:
            lines = read_extract(spark, path, sep=sep, encoding=charset, required=required, with_file=True)
        except ValueError as problem:
            raise ValueError(f"{name}: {problem}") from problem
        names = [field_name(column) for column in lines.columns]
        if twice := sorted({column for column in names if names.count(column) > 1}):
            raise ValueError(f"{name}: several columns are named {', '.join(twice)}")
        frames.append(lines.toDF(*names))
    out = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), frames)
    fields = [F.col(f) if f in out.columns else F.lit(None).cast("string").alias(f) for f in R.RAW_COLUMNS]
    added = [F.col(f) for f in out.columns if f not in ("nome_arquivo", *R.RAW_COLUMNS)]
    return out.select("nome_arquivo", *fields, *added)


def tag_files(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Replace ``nome_arquivo`` by the manifest's ``id_arquivo`` of that file.

    The manifest has one row per published month; Spark broadcasts it when
    its size estimate is under the broadcast threshold and shuffles both
    sides otherwise.
    """
    ids = manifest.select("nome_arquivo", "id_arquivo")
    # Local spellings of a file name map to the same manifest entry.
    ids = ids.unionByName(ids.select(F.lower("nome_arquivo").alias("nome_arquivo"), "id_arquivo")).distinct()
    tagged = lines.join(ids, "nome_arquivo", "left")
    return tagged.select("id_arquivo", *[c for c in lines.columns if c != "nome_arquivo"])
