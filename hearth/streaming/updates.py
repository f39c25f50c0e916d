"""Streaming merge of monthly change records into the stored sales table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hearth.operators.updates import merge_into_table
from hearth.sales import UPDATES_SCHEMA
from hearth.streaming.extracts import landed_files


def update_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Change records as a stream, in arrival order."""
    return landed_files(spark, UPDATES_SCHEMA, landing_dir, files_per_trigger)


def start_apply_updates(spark: SparkSession, landing_dir: str, table_path: str, checkpoint: str,
                        files_per_trigger: int | None = None,
                        available_now: bool = True) -> StreamingQuery:
    """Merge each arriving micro-batch of change records into the table at ``table_path``.

    The merge is idempotent and never lets an older batch override a newer one,
    so a micro-batch replayed after a restart leaves the table unchanged.
    """
    def merge(batch: DataFrame, _batch_id: int) -> None:
        merge_into_table(batch.sparkSession, table_path, batch)

    w = update_stream(spark, landing_dir, files_per_trigger).writeStream.option(
        "checkpointLocation", checkpoint).foreachBatch(merge)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="60 seconds")
    return w.start()
