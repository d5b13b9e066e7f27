"""Report building blocks over the daily-means table.

Report order is station id as text, then pollutant, then day, ascending,
nulls last. Every per-series and per-station choice is an aggregate
(``min_by`` over an ordering struct), planned with partial aggregation, so a
station with many rows never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airledger import schemas
from airledger.functions import day_start, guideline_level, null_as_text
from airledger.session import maybe_broadcast

SERIES = ["station_id", "parameter"]


def report_order() -> list[Column]:
    return [
        F.col("station_id").asc_nulls_last(),
        F.col("parameter").asc_nulls_last(),
        F.col("day").asc_nulls_last(),
    ]


def _first_in_station_order() -> Column:
    # Rows of a station in report order: non-null pollutants first, then by
    # pollutant, then by day.
    return F.struct(F.col("parameter").isNull(), F.col("parameter"), F.col("day"))


def station_display_names(daily: DataFrame) -> DataFrame:
    """One name per station: the name on its first row by pollutant, then day."""
    return daily.groupBy("station_id").agg(
        F.min_by("name", _first_in_station_order()).alias("name")
    )


def series_units(daily: DataFrame) -> DataFrame:
    """One unit per station and pollutant (null pollutant included): that of its earliest day."""
    return daily.groupBy(*SERIES).agg(F.min_by("unit", "day").alias("unit"))


def with_guidelines(
    daily: DataFrame, levels: Mapping[str, float] | DataFrame | None = None
) -> DataFrame:
    """Add ``guideline``: the level of the row's pollutant, null when it has none.

    ``levels`` is a mapping (default: the WHO levels), looked up as a literal
    map with no join, or a DataFrame (parameter, norm), joined on the exact
    pollutant code.
    """
    if isinstance(levels, DataFrame):
        norms = maybe_broadcast(levels.select("parameter", F.col("norm").cast("double").alias("guideline")))
        return daily.join(norms, "parameter", "left")
    return daily.withColumn("guideline", guideline_level(F.col("parameter"), levels))


def series_label() -> Column:
    """``<parameter> (<unit>)``, a null part printed as ``null``."""
    return F.concat(null_as_text(F.col("parameter")), F.lit(" ("), null_as_text(F.col("unit")), F.lit(")"))


def guideline_label() -> Column:
    """``WHO guideline (<parameter>)`` when a level exists, else null."""
    return F.when(
        F.col("guideline").isNotNull(),
        F.concat(F.lit("WHO guideline ("), null_as_text(F.col("parameter")), F.lit(")")),
    )


def station_title() -> Column:
    """Chart title of a station."""
    return F.concat(
        F.lit("Daily pollutant means for station: "),
        null_as_text(F.col("station_name")),
        F.lit(" (ID: "),
        null_as_text(F.col("station_id")),
        F.lit(")"),
    )


def series_attributes(daily: DataFrame, levels=None) -> DataFrame:
    """Per series with a pollutant code: station_name, unit and guideline."""
    named = daily.filter(F.col("parameter").isNotNull())
    per_series = named.groupBy(*SERIES).agg(F.min_by("unit", "day").alias("unit"))
    names = station_display_names(daily).withColumnRenamed("name", "station_name")
    return with_guidelines(per_series.join(names, "station_id", "left"), levels)


def build_series(daily: DataFrame, levels=None) -> DataFrame:
    """One row per station and pollutant: its day-ordered points and attributes.

    A series holds at most one point per calendar day, so its array is
    bounded by the length of the history, not by the volume of readings.
    """
    points = (
        daily.filter(F.col("parameter").isNotNull())
        .groupBy(*SERIES)
        .agg(F.array_sort(F.collect_list(F.struct("day", "avg_value"))).alias("points"))
    )
    return series_attributes(daily, levels).join(points, SERIES, "inner").select(
        "station_id", "parameter", "station_name", "unit", "guideline", "points"
    )


def report_rows(daily: DataFrame, levels=None) -> DataFrame:
    """Chart-ready rows: one per daily row with a pollutant code, with labels."""
    attrs = series_attributes(daily, levels)
    rows = daily.filter(F.col("parameter").isNotNull()).select(
        "station_id", "parameter", "day", "avg_value"
    )
    return rows.join(attrs, SERIES, "inner").select(
        "station_id",
        "parameter",
        "day",
        "avg_value",
        "station_name",
        "unit",
        series_label().alias("label"),
        "guideline",
    )


def series_labels(daily: DataFrame, levels=None) -> DataFrame:
    """Display labels per series: series, guideline line and station title."""
    return series_attributes(daily, levels).select(
        "station_id",
        "parameter",
        series_label().alias("series_label"),
        guideline_label().alias("guideline_label"),
        station_title().alias("title"),
    )


def station_charts(daily: DataFrame, levels=None) -> DataFrame:
    """One figure per station: title and series with label, guideline line and points.

    All figures order their series alike: as the pollutants first appear in
    report order. A station without pollutant codes has an empty list.
    """
    first = daily.groupBy("parameter").agg(
        F.min(F.struct(F.col("station_id").isNull(), F.col("station_id"))).alias("first")
    )
    axis = F.transform(
        "points", lambda p: F.struct(day_start(p["day"]).alias("time"), p["avg_value"].alias("avg_value"))
    )
    line = F.struct(
        "parameter",
        series_label().alias("label"),
        "guideline",
        guideline_label().alias("guideline_label"),
        axis.alias("points"),
    )
    series = (
        build_series(daily, levels)
        .join(maybe_broadcast(first), "parameter")
        .groupBy("station_id")
        .agg(F.array_sort(F.collect_list(F.struct("first", "parameter", line.alias("line")))).alias("lines"))
    )
    titles = station_display_names(daily).withColumnRenamed("name", "station_name")
    return titles.join(series, "station_id", "left").select(
        "station_id",
        station_title().alias("title"),
        F.coalesce(F.transform("lines", lambda s: s["line"]), F.array()).alias("series"),
    )


def preview(daily: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows in report order (ties by name, then unit); a top-k plan."""
    order = report_order() + [F.col("name").asc_nulls_last(), F.col("unit").asc_nulls_last()]
    return daily.orderBy(*order).limit(n).select(*schemas.DAILY_COLUMNS)


def summarize(daily: DataFrame) -> DataFrame:
    """Row count, distinct stations and distinct non-null pollutant codes."""
    return daily.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("station_id").alias("stations"),
        F.count_distinct("parameter").alias("parameters"),
    )


def first_appearance(daily: DataFrame) -> DataFrame:
    """Stations and pollutants ranked by their first appearance in report order.

    Each value's first position is an aggregate over its rows; only the
    distinct values (one row per station or pollutant code) are then ranked.
    """
    stations = daily.select("station_id").distinct().select(
        F.lit("station").alias("kind"),
        F.col("station_id").alias("value"),
        F.struct(F.col("station_id").isNull(), F.col("station_id")).alias("_first"),
    )
    params = daily.groupBy("parameter").agg(
        F.min(
            F.struct(
                F.col("station_id").isNull(),
                F.col("station_id"),
                F.col("parameter").isNull(),
                F.col("parameter"),
                F.col("day").isNull(),
                F.col("day"),
            )
        ).alias("_pos")
    ).select(
        F.lit("parameter").alias("kind"),
        F.col("parameter").alias("value"),
        F.col("_pos").alias("_first"),
    )
    ranked_stations = stations.withColumn(
        "rank", F.row_number().over(Window.partitionBy("kind").orderBy("_first"))
    )
    ranked_params = params.withColumn(
        "rank", F.row_number().over(Window.partitionBy("kind").orderBy("_first"))
    )
    return ranked_stations.drop("_first").unionByName(ranked_params.drop("_first")).select(
        "kind", "value", F.col("rank").cast("int").alias("rank")
    )
