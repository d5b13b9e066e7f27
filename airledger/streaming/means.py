"""Daily means of a feed that never rewrites a reading, kept as running state.

``streaming.daily`` stores every reading, since a rewrite has to take back the
value that it replaces. A feed without rewrites needs only a sum and a count
for each mean: Spark keeps them in its state store, and no reading is read twice.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger import schemas
from airledger.operators.daily import DAILY_GROUP, in_range
from airledger.sources.tables import KeyedTable, daily_table
from airledger.streaming.sources import run_batches


def means_table(path: str) -> KeyedTable:
    """Daily means with a row for each name and unit that a day's readings carry."""
    return replace(daily_table(path), key=tuple(DAILY_GROUP))


def running_means(readings: DataFrame, late_by: str | None = None) -> DataFrame:
    """The mean of plausible readings per station, UTC day, name, pollutant and unit.

    Without ``late_by`` every reading counts, however late, and the state holds
    a sum and a count for each mean of the whole history. With it (``"90 days"``,
    say) a day's state is dropped once the newest reading is that much later;
    readings that arrive after that are left out.
    """
    rows = in_range(readings)
    if late_by:
        rows = rows.withWatermark("measure_date", late_by)
    group = [c for c in DAILY_GROUP if c != "day"]
    means = rows.groupBy(*group, F.window("measure_date", "1 day").alias("span")).agg(
        F.avg(F.col("value").cast("double")).cast("float").alias("avg_value")
    )
    return means.withColumn("day", F.to_date("span.start")).select(*schemas.DAILY_COLUMNS)


def stream_means(
    spark: SparkSession,
    readings: DataFrame,
    table: KeyedTable,
    checkpoint: str,
    late_by: str | None = None,
    until_caught_up: bool = True,
    every: str = "1 hour",
):
    """Upsert the means that each micro-batch changes. A replayed batch writes the same rows."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        # The upsert reads its rows more than once; the state is updated only once.
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            table.upsert(spark, batch, prefer_new=True)
        finally:
            batch.unpersist()

    return run_batches(running_means(readings, late_by), handle, checkpoint, until_caught_up, every, output="update")
