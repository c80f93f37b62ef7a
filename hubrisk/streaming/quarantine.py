"""Line validation on the stream: bad lines to quarantine, clean lines onward to silver."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hubrisk import rules as R
from hubrisk.operators.flights import standardize, touching_hub
from hubrisk.operators.quality import quarantine_split
from hubrisk.streaming.batches import read_batches, write_batch


def start_quarantine(lines: DataFrame, quarantine: str, clean_silver: str, checkpoint: str):
    """Start the job; each batch writes quarantined lines (all fields, reasons) and silver from the clean hub lines."""

    def route(batch: DataFrame, batch_id: int) -> None:
        # Checking a line again costs less than keeping all lines of a batch for the second write.
        split = quarantine_split(batch)
        write_batch(split.filter("quarentena").drop("quarentena"), quarantine, batch_id)
        clean = touching_hub(split.filter(~F.col("quarentena")).drop("quarentena", "reasons"))
        write_batch(standardize(clean, keep=["id_arquivo"]), clean_silver, batch_id)

    return lines.writeStream.foreachBatch(route).option("checkpointLocation", checkpoint).start()


def stored_quarantine(spark: SparkSession, quarantine: str) -> DataFrame:
    return read_batches(spark, quarantine).select("id_arquivo", *R.RAW_COLUMNS, "reasons")
