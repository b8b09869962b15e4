"""Exactly-once ingestion of the intake log into an append-only table.

Repeated deliveries are dropped across micro-batches by keeping the ids seen
so far in the state store; the Parquet sink's commit log and the checkpoint
make a restart resume exactly where the last committed batch ended.  Late
rows are kept: no watermark ever discards them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def ingest(stream: DataFrame, table: str, checkpoint: str, key: str = "application_id",
           available_now: bool = True):
    distinct = stream.dropDuplicates([key])
    writer = distinct.writeStream.format("parquet").outputMode("append") \
        .option("path", table).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
