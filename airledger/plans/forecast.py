"""Forecast each series' daily mean one day ahead, from earlier days only."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airledger.operators.report import SERIES
from airledger.plans.aggregate import daily_aggregation
from airledger.session import use_utc

# Rules that compete for each forecast: the mean of this many latest daily means.
# Where none has erred less than the others, the first counts.
LATEST_MEANS = (7, 1, 3, 14, 30, 90)


def forecast_days(daily: DataFrame, latest_means: tuple[int, ...] = LATEST_MEANS) -> DataFrame:
    """A forecast for each day of a series but its first, and for the day after its last.

    Each day takes the rule whose forecasts for the series' earlier days had
    the smallest total error. ``daily`` has one row per station, pollutant and
    day; rows without a pollutant or a finite mean are left out.

    A series is one day long per day of history, so its windows are bounded by
    the calendar. All of them share one shuffle by series.
    """
    mean = F.col("avg_value").cast("double")
    rows = daily.filter(F.col("parameter").isNotNull() & (F.abs(mean) < float("inf")))
    in_order = Window.partitionBy(*SERIES).orderBy("day")
    own = F.struct("day", F.col("avg_value").alias("actual"))
    following = F.struct(F.date_add("day", 1).alias("day"), F.lit(None).cast("float").alias("actual"))
    is_last = F.lead("day").over(in_order).isNull()
    days = rows.select(*SERIES, F.when(is_last, F.array(own, following)).otherwise(F.array(own)).alias("days"))
    days = days.select(*SERIES, F.inline("days"))

    actual = F.col("actual").cast("double")
    guesses = days.select("*", *[F.avg(actual).over(in_order.rowsBetween(-n, -1)).alias(f"mean_{n}") for n in latest_means])
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    rules = [
        F.struct(
            F.coalesce(F.sum(F.abs(F.col(f"mean_{n}") - actual)).over(before), F.lit(0.0)).alias("error"),
            F.lit(place).alias("place"),
            F.col(f"mean_{n}").alias("forecast"),
        )
        for place, n in enumerate(latest_means)
    ]
    best = guesses.withColumn("best", F.least(*rules) if len(rules) > 1 else rules[0])
    return best.filter(F.col("best.forecast").isNotNull()).select(
        *SERIES, "day", F.col("best.forecast").alias("forecast"), "actual"
    )


def pollution_forecast(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Aggregate the daily means, then forecast every series a day ahead, past days included."""
    use_utc(spark)
    return forecast_days(daily_aggregation(spark, tables_dir, work))
