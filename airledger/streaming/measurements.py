"""Stream landed rows into the keyed measurements table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airledger.plans.measurements import upsert_landed
from airledger.sources.tables import KeyedTable
from airledger.streaming.sources import run_batches


def stream_upsert(
    spark: SparkSession,
    landed: DataFrame,
    table: KeyedTable,
    checkpoint: str,
    until_caught_up: bool = True,
    every: str = "1 hour",
):
    """Upsert each micro-batch of landed rows; the greatest seq wins per key.

    Winners are chosen by the stored seq, so the final table does not depend
    on how the rows were split into micro-batches, and a replayed batch
    changes nothing.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        upsert_landed(spark, batch, table)

    return run_batches(landed, handle, checkpoint, until_caught_up, every)
