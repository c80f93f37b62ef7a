"""The carrier dimension upserted as new carrier codes appear in the stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hubrisk import rules as R
from hubrisk.operators.dimensions import dim_carriers
from hubrisk.operators.flights import standardize, touching_hub
from hubrisk.streaming.batches import BATCH, read_batches, write_batch


def start_carrier_upsert(lines: DataFrame, table: str, checkpoint: str, hub: str = R.HUB):
    """Start the job; each batch merges the carrier codes not yet stored (NULL included) into ``table``."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        seen = dim_carriers(standardize(touching_hub(batch, hub)))
        stored = read_batches(spark, table)
        if stored is not None:
            stored = stored.filter(F.col(BATCH) < batch_id)
            known = stored.select("cd_icao_empresa")
            seen = seen.join(known, seen["cd_icao_empresa"].eqNullSafe(known["cd_icao_empresa"]), "left_anti")
        write_batch(seen, table, batch_id)

    return lines.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint).start()


def stored_carriers(spark: SparkSession, table: str) -> DataFrame:
    return read_batches(spark, table).select("cd_icao_empresa", "nm_empresa")
