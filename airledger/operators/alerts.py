"""Smog alerts: stretches of days on which a station's daily mean stays above a guideline level.

An alert is one row per station, pollutant and first day, with its last day,
length and peak. When the means of some days change, existing alerts are cut at
those days, the days that are high now are added, and neighbouring pieces are
joined again. Alerts thus grow, join, split or go without a look at the means
of all their other days.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airledger import schemas
from airledger.operators.keyed import latest_per_key
from airledger.sources.tables import greatest_name_and_unit_first

SERIES = ["station_id", "parameter"]
PIECE = [*SERIES, "first_day", "last_day", "peak", "peak_day"]


def level_of(parameter: Column, levels: Mapping[str, float] = schemas.GUIDELINE_LEVELS) -> Column:
    """The guideline level of a pollutant code by exact match; null for others."""
    found = F.lit(None).cast("double")
    for code, level in levels.items():
        found = F.when(parameter == code, F.lit(float(level))).otherwise(found)
    return found


def judged_days(daily: DataFrame, levels: Mapping[str, float] = schemas.GUIDELINE_LEVELS) -> DataFrame:
    """One mean per station, pollutant and day, of pollutants with a level: adds ``high``.

    Of several means of one day, that of the greatest (name, unit) counts. A day
    without a mean is not high.
    """
    rated = daily.withColumn("level", level_of(F.col("parameter"), levels)).filter("level IS NOT NULL")
    single = latest_per_key(rated, schemas.DAILY_KEY, greatest_name_and_unit_first())
    high = F.coalesce(F.col("avg_value") > F.col("level"), F.lit(False))
    return single.select(*schemas.DAILY_KEY, "avg_value", high.alias("high"))


def single_days(days: DataFrame) -> DataFrame:
    """High days as pieces of one day each."""
    return days.filter("high").select(
        *SERIES,
        F.col("day").alias("first_day"),
        F.col("day").alias("last_day"),
        F.col("avg_value").alias("peak"),
        F.col("day").alias("peak_day"),
    )


def joined_pieces(pieces: DataFrame) -> DataFrame:
    """Alerts from disjoint pieces: those that follow each other without a day between become one."""
    by_day = Window.partitionBy(*SERIES).orderBy("first_day")
    opens = F.lag("last_day").over(by_day) < F.date_sub("first_day", 1)
    numbered = pieces.withColumn("opens", F.coalesce(opens, F.lit(False)).cast("int"))
    stretch = F.sum("opens").over(by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    # The greatest peak, and of equal ones the earliest day.
    highest = F.max(F.struct("peak", F.datediff(F.lit("1970-01-01"), "peak_day").alias("early"), "peak_day"))
    return (
        numbered.withColumn("stretch", stretch)
        .groupBy(*SERIES, "stretch")
        .agg(F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"), highest.alias("top"))
        .select(
            *SERIES,
            "first_day",
            "last_day",
            (F.datediff("last_day", "first_day") + 1).alias("days"),
            F.col("top.peak").alias("peak"),
            F.col("top.peak_day").alias("peak_day"),
        )
    )


def smog_alerts(daily: DataFrame, levels: Mapping[str, float] = schemas.GUIDELINE_LEVELS) -> DataFrame:
    """All alerts of a table of daily means."""
    return joined_pieces(single_days(judged_days(daily, levels)))


def cut_at(alerts: DataFrame, days: DataFrame) -> DataFrame:
    """What is left of the alerts without the given days (station_id, parameter, day), as pieces.

    A piece keeps its alert's peak if it holds the peak's day. Others have no
    peak yet. A series has at most one row per calendar day, so its days fit a row.
    """
    listed = days.groupBy(*SERIES).agg(F.sort_array(F.collect_set("day")).alias("cuts"))
    inner = F.filter("cuts", lambda d: (d >= F.col("first_day")) & (d <= F.col("last_day")))
    before = F.date_sub("first_day", 1)
    edges = F.concat(F.array(before), F.col("inner"), F.array(F.date_add("last_day", 1)))
    cut = alerts.join(listed, SERIES).withColumn("inner", inner).withColumn("edges", edges)
    places = F.sequence(F.lit(0), F.size("inner"))
    pieces = F.transform(
        places,
        lambda i: F.struct(
            F.date_add(F.get("edges", i), 1).alias("first"), F.date_sub(F.get("edges", i + 1), 1).alias("last")
        ),
    )
    cut = cut.withColumn("piece", F.explode(pieces)).filter("piece.first <= piece.last")
    holds_peak = F.col("peak_day").between(F.col("piece.first"), F.col("piece.last"))
    return cut.select(
        *SERIES,
        F.col("piece.first").alias("first_day"),
        F.col("piece.last").alias("last_day"),
        F.when(holds_peak, F.col("peak")).alias("peak"),
        F.when(holds_peak, F.col("peak_day")).alias("peak_day"),
    )


def with_peaks(pieces: DataFrame, daily: DataFrame) -> DataFrame:
    """Look up the peaks of pieces that have none among one mean per station, pollutant and day."""
    known = pieces.filter("peak_day IS NOT NULL")
    unknown = pieces.filter("peak_day IS NULL").drop("peak", "peak_day")
    means = daily.select(*[F.col(c).alias(f"_{c}") for c in SERIES], "day", "avg_value")
    inside = F.col("day").between(F.col("first_day"), F.col("last_day"))
    for column in SERIES:
        inside &= F.col(column) == F.col(f"_{column}")
    top = F.max(F.struct("avg_value", F.datediff(F.lit("1970-01-01"), "day").alias("early"), "day")).alias("top")
    found = unknown.join(means, inside).groupBy(*SERIES, "first_day", "last_day").agg(top)
    return known.select(*PIECE).union(
        found.select(*SERIES, "first_day", "last_day", F.col("top.avg_value"), F.col("top.day"))
    )


def alert_changes(alerts: DataFrame, revised: DataFrame) -> DataFrame:
    """Rows by which ``revised`` alerts differ from ``alerts``.

    An alert that no longer begins on its first day comes without a last day.
    """
    gone = alerts.join(revised.select(*SERIES, "first_day"), [*SERIES, "first_day"], "left_anti")
    withdrawn = gone.select(
        *SERIES,
        "first_day",
        *[F.lit(None).cast(alerts.schema[c].dataType).alias(c) for c in ("last_day", "days", "peak", "peak_day")],
    )
    return revised.select(*withdrawn.columns).subtract(alerts.select(*withdrawn.columns)).union(withdrawn)
