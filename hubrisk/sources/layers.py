"""Stored layers: Parquet reads and writes, views and catalog tables."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from hubrisk import rules as R


def read_layer(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored Parquet layer; a missing path raises Spark's PATH_NOT_FOUND."""
    return spark.read.parquet(path)


def _file_system(spark: SparkSession, path: str) -> tuple:
    """The file system that holds ``path``, and the path as that system takes it."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target


def is_stored(spark: SparkSession, path: str) -> bool:
    """Whether anything is stored at ``path``."""
    files, target = _file_system(spark, path)
    return files.exists(target)


def query_path(spark: SparkSession, path: str, columns: Sequence[str] = ("*",)) -> DataFrame:
    """Query a Parquet folder from SQL without registering a table."""
    return spark.sql(f"SELECT {', '.join(columns)} FROM parquet.`{_quoted(path)}`")


def _quoted(path: str) -> str:
    return path.replace("`", "``")


def write_layer(
    df: DataFrame,
    path: str,
    compression: str = "snappy",
    partition_if_present: Sequence[str] = (R.PARTITION_COLUMN,),
    grouped: bool = False,
) -> None:
    """Replace a layer with Parquet files, partitioned by any of ``partition_if_present`` the frame has.

    Old files go only after all new rows have been computed and stored beside
    them (see ``staged``); a new layer is written once. ``grouped`` says that
    the rows come in the order of their partitions and need not be moved.
    """
    by = [c for c in partition_if_present if c in df.columns]
    with staged(df, path) as rows:
        if by and not grouped:
            rows = rebalanced(rows, by)
        writer = rows.write.mode("overwrite").option("compression", compression)
        if by:
            writer = writer.partitionBy(*by)
        writer.parquet(path)


def rebalanced(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Group rows of each output partition into few tasks before a partitioned write.

    The rebalance hint lets adaptive execution split a partition value that
    holds many rows across tasks and merge small ones, so a partitioned write
    produces few files per value without one task taking a hot value whole.
    """
    return df.hint("rebalance", *by)


@contextmanager
def staged(df: DataFrame, path: str) -> Iterator[DataFrame]:
    """The rows of ``df`` for a block that writes them to ``path``, safe from what the write deletes.

    Where nothing is stored at ``path`` yet, these are simply the rows of ``df``,
    which the block then writes once. Otherwise they are first computed in full
    and stored in a new folder beside ``path`` while the block runs.

    Replacing a layer deletes its old files first. Doing so only from staged
    rows means that a failed computation leaves the old layer as it was, and
    that a layer may be rebuilt from itself. If the block fails, the staged
    folder stays, since it then holds the only full copy.
    """
    spark = df.sparkSession
    if not is_stored(spark, path):
        yield df
        return
    folder = f"{path.rstrip('/')}-staged-{uuid.uuid4().hex[:12]}"
    df.write.parquet(folder)
    yield spark.read.schema(df.schema).parquet(folder)
    files, target = _file_system(spark, folder)
    files.delete(target, True)


def overwrite_partitions(
    df: DataFrame, path: str, by: Sequence[str], compression: str = "snappy", grouped: bool = False
) -> None:
    """Replace only the partitions present in ``df``; other partitions keep their files. ``grouped`` as in ``write_layer``."""
    (
        (df if grouped else rebalanced(df, by)).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", compression)
        .partitionBy(*by)
        .parquet(path)
    )


def empty_partition(like: DataFrame, path: str, by: str, value: object) -> None:
    """Replace one partition by no rows; ``like`` gives the layer's columns.

    An overwrite by partition only touches partitions that the new rows name,
    so one that lost all its rows has to be replaced by itself.
    """
    like.drop(by).limit(0).write.mode("overwrite").parquet(f"{path.rstrip('/')}/{by}={value}")


def publish_view(df: DataFrame, name: str) -> None:
    """Expose a query under a name, storing no data."""
    df.createOrReplaceTempView(name)


def publish_path_view(spark: SparkSession, path: str, name: str, columns: Sequence[str]) -> DataFrame:
    """A named view over a stored Parquet path, with fixed columns.

    The view keeps only its SQL text, so every read lists the folder again
    and sees the rows written there last.
    """
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY VIEW {name} AS "
        f"SELECT {', '.join(columns)} FROM parquet.`{_quoted(path)}`"
    )
    return spark.table(name)


def ensure_schema(spark: SparkSession, schema: str, location: str) -> None:
    """Create a catalog schema whose default location is ``location``, if it is missing."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {schema} LOCATION '{location}'")


def publish_table(
    df: DataFrame,
    name: str,
    path: str,
    schema: str = R.GOLD_SCHEMA,
    partition_if_present: Sequence[str] = (R.PARTITION_COLUMN,),
    compression: str = "snappy",
) -> DataFrame:
    """Rebuild a Parquet catalog table ``schema.name`` stored at ``path``, replacing earlier files.

    Works whether or not the catalog already knows the table and whether or
    not files are already at the path. A failed computation leaves the old
    table as it was. Returns the table as stored.
    """
    spark = df.sparkSession
    full = f"{schema}.{name}"
    by = [c for c in partition_if_present if c in df.columns]
    with staged(df, path) as rows:
        if by:
            rows = rebalanced(rows, by)
        writer = rows.write.mode("overwrite").format("parquet").option("path", path).option("compression", compression)
        if by:
            writer = writer.partitionBy(*by)
        writer.saveAsTable(full)
    return spark.table(full)
