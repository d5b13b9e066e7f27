"""Plausible-range filter and daily means."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger import schemas

DAILY_GROUP = ["station_id", "day", "name", "parameter", "unit"]


def in_range(
    readings: DataFrame, lo: float = schemas.VALID_MIN, hi: float = schemas.VALID_MAX
) -> DataFrame:
    """Readings with ``lo <= value <= hi``; null, NaN and infinities are dropped.

    Both bounds are pushed down to the Parquet scan when reading a table.
    NaN compares greater than every number in Spark, so ``<= hi`` drops it.
    """
    return readings.filter((F.col("value") >= F.lit(lo)) & (F.col("value") <= F.lit(hi)))


def local_day(ts: Column, tz: str = "UTC") -> Column:
    """The calendar date of a UTC instant in time zone ``tz`` (session in UTC)."""
    if tz.upper() in ("UTC", "Z", "+00:00"):
        return F.to_date(ts)
    return F.to_date(F.from_utc_timestamp(ts, tz))


def daily_means(readings: DataFrame, tz: str = "UTC") -> DataFrame:
    """Mean value per station, day, name, pollutant and unit.

    Unweighted; no minimum count and no gap filling. Null group values form
    their own groups. The mean is taken in double and stored as float. Planned
    as a partial aggregate before the shuffle and a final one after it.
    """
    return (
        readings.withColumn("day", local_day(F.col("measure_date"), tz))
        .groupBy(*DAILY_GROUP)
        .agg(F.avg(F.col("value").cast("double")).cast("float").alias("avg_value"))
        .select(*schemas.DAILY_COLUMNS)
    )
