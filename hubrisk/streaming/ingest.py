"""Bronze ingestion of monthly CSV files as they land in a watched folder.

The file source records every file it hands out in its checkpoint and never
forgets one, so each file lands in exactly one micro-batch, however old its
date, and a file landing twice under the same name is taken once. A batch reads its few new files in their charsets and
writes their hub lines under its id, so a replay after a stop rewrites that
batch instead of adding to it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hubrisk import rules as R
from hubrisk.operators.flights import touching_hub
from hubrisk.plans.ingest import manifest_encodings
from hubrisk.sources.extract import read_extract, tag_files
from hubrisk.streaming.batches import read_batches, write_batch


#: By default the source forgets files a week older than the newest, takes them again and skips late ones.
NEVER_FORGET = "36500d"

BINARY_FILE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType(), False),
        T.StructField("modificationTime", T.TimestampType(), False),
        T.StructField("length", T.LongType(), False),
        T.StructField("content", T.BinaryType(), True),
    ]
)


def landed_files(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """Stream of newly landed ``.csv`` paths (file contents are not read here)."""
    return (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("pathGlobFilter", "*.csv")
        .option("maxFilesPerTrigger", files_per_batch)
        .option("maxFileAge", NEVER_FORGET)
        .load(landing)
        .select("path")
    )


def start_bronze_ingest(
    spark: SparkSession,
    landing: str,
    bronze: str,
    checkpoint: str,
    manifest: Callable[[], DataFrame],
    hub: str = R.HUB,
    files_per_batch: int = 1,
):
    """Start the job; each batch stores the hub lines of its files, all 17 fields plus ``id_arquivo``.

    ``manifest`` reads the list of published files, with their charsets. It is
    called for every batch, so months published after the start are known. A
    file that it does not list stops the job with a ValueError; the file is
    taken again once it is listed and the job restarted.
    """

    def ingest(batch: DataFrame, batch_id: int) -> None:
        # A batch names at most files_per_batch paths.
        paths = [row["path"] for row in batch.collect()]
        if not paths:
            return
        published = manifest()
        encodings = manifest_encodings(published)
        unknown = [path for path in paths if path.rsplit("/", 1)[-1] not in encodings]
        if unknown:
            raise ValueError(f"files missing from the manifest: {unknown}")
        groups: dict[str, list[str]] = {}
        for path in paths:
            groups.setdefault(encodings[path.rsplit("/", 1)[-1]] or "UTF-8", []).append(path)
        frames = [read_extract(spark, group, encoding=charset, with_file=True) for charset, group in groups.items()]
        lines = frames[0]
        for frame in frames[1:]:
            lines = lines.unionByName(frame)
        tagged = tag_files(lines.select("nome_arquivo", *R.RAW_COLUMNS), published)
        write_batch(touching_hub(tagged, hub), bronze, batch_id)

    return (
        landed_files(spark, landing, files_per_batch)
        .writeStream.foreachBatch(ingest)
        .option("checkpointLocation", checkpoint)
        .start()
    )


def stored_bronze(spark: SparkSession, bronze: str) -> DataFrame:
    return read_batches(spark, bronze).drop("batch_id").select("id_arquivo", *R.RAW_COLUMNS)
