"""Jobs that judge stored readings: guideline compliance, town trends, gaps and an audit.

Every job first reduces readings to hours, days or months. The windows that
follow run over those, so their length is bounded by the calendar and not by
the number of readings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airledger.functions import guideline_level
from airledger.operators.daily import daily_means, in_range, local_day
from airledger.plans.measurements import latest_landed, storable
from airledger.plans.statements import DAILY_AVERAGES, VALID_READINGS
from airledger.schemas import DAILY_KEY, GUIDELINE_LEVELS
from airledger.session import maybe_broadcast, read_table, use_utc

# The averaging period that each pollutant's guideline level is meant for.
YEARLY = ("pm25", "pm10", "no2")
DAILY = ("so2", "co")
EIGHT_HOURLY = ("o3",)

HOUR = 3600
# Daily means are stored as float; smaller differences are rounding.
MEAN_TOLERANCE = 1e-6


def _valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return in_range(latest_landed(read_table(spark, tables_dir, "landed_readings")))


def guideline_compliance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station, pollutant and year: how many averaging periods exceed the guideline.

    Ozone is judged by the mean of every eight hours that end with an hour
    that has a reading; other pollutants by calendar day or year.
    """
    readings = _valid(spark, tables_dir).filter(F.col("parameter").isin(*GUIDELINE_LEVELS))
    value = F.col("value").cast("double") * F.when(F.col("unit") == "mg/m³", 1000.0).otherwise(1.0)
    hours = readings.groupBy(
        "station_id", "parameter", F.date_trunc("hour", "measure_date").alias("hour")
    ).agg(F.sum(value).alias("total"), F.count(F.lit(1)).alias("n"))

    eight = (
        Window.partitionBy("station_id", "parameter")
        .orderBy(F.unix_timestamp("hour"))
        .rangeBetween(-7 * HOUR, 0)
    )
    rolling = hours.filter(F.col("parameter").isin(*EIGHT_HOURLY)).select(
        "station_id",
        "parameter",
        F.year("hour").alias("year"),
        (F.sum("total").over(eight) / F.sum("n").over(eight)).alias("mean"),
    )
    period = F.when(F.col("parameter").isin(*DAILY), F.date_trunc("day", "hour")).otherwise(
        F.date_trunc("year", "hour")
    )
    calendar = (
        hours.filter(F.col("parameter").isin(*YEARLY, *DAILY))
        .groupBy("station_id", "parameter", period.alias("period"))
        .agg((F.sum("total") / F.sum("n")).alias("mean"))
        .select("station_id", "parameter", F.year("period").alias("year"), "mean")
    )
    level = guideline_level(F.col("parameter"))
    return (
        rolling.union(calendar)
        .groupBy("station_id", "parameter", "year")
        .agg(
            F.count(F.lit(1)).alias("periods"),
            F.count(F.when(F.col("mean") > level, 1)).alias("exceeded"),
            F.max("mean").alias("highest"),
        )
        .select("station_id", "parameter", "year", level.alias("guideline"), "periods", "exceeded", "highest")
    )


GUIDELINE_COMPLIANCE = f"""
WITH readings AS (
  SELECT station_id, parameter, timezone('UTC', measure_date) AS moment,
         CAST(value AS DOUBLE) * CASE WHEN unit = 'mg/m³' THEN 1000 ELSE 1 END AS v
  FROM ({VALID_READINGS}) WHERE parameter IN ('pm25', 'pm10', 'no2', 'so2', 'co', 'o3')
),
ends AS (SELECT DISTINCT station_id, date_trunc('hour', moment) AS hour FROM readings WHERE parameter = 'o3'),
means AS (
  SELECT station_id, parameter, year(moment) AS year, avg(v) AS mean
  FROM readings WHERE parameter IN ('pm25', 'pm10', 'no2') GROUP BY ALL
  UNION ALL
  SELECT station_id, parameter, year(day), mean FROM (
    SELECT station_id, parameter, CAST(moment AS DATE) AS day, avg(v) AS mean
    FROM readings WHERE parameter IN ('so2', 'co') GROUP BY ALL)
  UNION ALL
  SELECT station_id, 'o3', year(hour), mean FROM (
    SELECT e.station_id, e.hour, avg(v) AS mean FROM ends e JOIN readings r
    ON r.station_id = e.station_id AND r.parameter = 'o3'
    AND r.moment >= e.hour - INTERVAL 7 HOUR AND r.moment < e.hour + INTERVAL 1 HOUR GROUP BY ALL)
),
levels AS (
  SELECT * FROM (VALUES ('pm25', 5.0), ('pm10', 15.0), ('no2', 10.0), ('so2', 40.0), ('co', 4000.0), ('o3', 100.0))
  AS t(parameter, guideline)
)
SELECT station_id, parameter, year, CAST(guideline AS DOUBLE) AS guideline, count(*) AS periods,
       count(*) FILTER (WHERE mean > guideline) AS exceeded, max(mean) AS highest
FROM means JOIN levels USING (parameter) GROUP BY station_id, parameter, year, guideline
"""


def station_places(catalog: DataFrame) -> DataFrame:
    """Each station's country and town (null for some), from its latest catalogue row."""
    latest = catalog.groupBy(F.col("id").cast("string").alias("station_id")).agg(
        F.max_by(
            F.struct("country_id", "locality"), F.struct("page", "scanned_at", "country_id", "locality")
        ).alias("place")
    )
    return latest.select("station_id", "place.country_id", F.col("place.locality").alias("town"))


def town_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly mean per town and pollutant, its rank in the country and change on the year before.

    A station's town is the one of its latest catalogue row; stations without
    a town, and daily means that are not finite, are left out.
    """
    use_utc(spark)
    towns = station_places(read_table(spark, tables_dir, "station_catalog"))
    towns = maybe_broadcast(towns.filter(F.col("town").isNotNull()))

    mean = F.col("avg_value").cast("double")
    daily = read_table(spark, tables_dir, "stored_daily").filter(
        F.col("parameter").isNotNull() & (F.abs(mean) < float("inf"))
    )
    group = ["country_id", "town", "parameter", "month"]
    per_station = (
        daily.join(towns, "station_id")
        .groupBy(*group[:3], F.trunc("day", "month").alias("month"), "station_id")
        .agg(F.sum(mean).alias("total"), F.count(F.lit(1)).alias("n"))
    )
    months = per_station.groupBy(*group).agg(
        (F.sum("total") / F.sum("n")).alias("mean"), F.count(F.lit(1)).alias("stations")
    )
    in_country = Window.partitionBy("country_id", "parameter", "month").orderBy(F.desc("mean"))
    number = F.year("month") * 12 + F.month("month")
    year_before = Window.partitionBy("country_id", "town", "parameter").orderBy(number).rangeBetween(-12, -12)
    return months.select(
        *group,
        "mean",
        "stations",
        F.rank().over(in_country).alias("rank"),
        (F.col("mean") - F.first("mean").over(year_before)).alias("change"),
    )


TOWN_TRENDS = """
WITH places AS (
  SELECT CAST(id AS VARCHAR) AS station_id, country_id, locality AS town FROM station_catalog
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY page DESC NULLS LAST, scanned_at DESC NULLS LAST,
    country_id DESC NULLS LAST, locality DESC NULLS LAST) = 1
),
months AS (
  SELECT country_id, town, parameter, CAST(date_trunc('month', day) AS DATE) AS month,
         avg(CAST(avg_value AS DOUBLE)) AS mean, count(DISTINCT station_id) AS stations
  FROM stored_daily JOIN places USING (station_id)
  WHERE town IS NOT NULL AND parameter IS NOT NULL AND isfinite(avg_value) GROUP BY ALL
)
SELECT m.*, rank() OVER (PARTITION BY m.country_id, m.parameter, m.month ORDER BY m.mean DESC) AS rank,
       m.mean - b.mean AS change
FROM months m LEFT JOIN months b ON b.country_id IS NOT DISTINCT FROM m.country_id AND b.town = m.town
  AND b.parameter = m.parameter AND b.month = m.month - INTERVAL 1 YEAR
"""


def daily_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare every stored daily mean with the one its readings give now.

    ``status`` is missing (not stored), orphaned (no readings), changed or same.
    """
    readings = _valid(spark, tables_dir)
    stored = read_table(spark, tables_dir, "stored_daily")
    counts = readings.groupBy(
        "station_id", "parameter", local_day(F.col("measure_date")).alias("day")
    ).agg(F.count(F.lit(1)).alias("n"))
    mean = F.struct("name", "unit", "avg_value")
    nothing, none = F.lit(None), F.lit(0).cast("long")

    def side(rows: DataFrame, fresh: Column, old: Column, n: Column) -> DataFrame:
        return rows.select(*DAILY_KEY, fresh.alias("fresh"), old.alias("stored"), n.alias("n"))

    # One grouping aligns all three by key, null pollutants included.
    every = (
        side(daily_means(readings), mean, nothing, none)
        .union(side(stored, nothing, mean, none))
        .union(side(counts, nothing, nothing, F.col("n")))
    )
    keys = every.groupBy(*DAILY_KEY).agg(
        F.max("fresh").alias("fresh"), F.max("stored").alias("stored"), F.sum("n").alias("readings")
    )
    old, new = F.col("stored.avg_value"), F.col("fresh.avg_value")
    same = (
        F.col("stored.name").eqNullSafe(F.col("fresh.name"))
        & F.col("stored.unit").eqNullSafe(F.col("fresh.unit"))
        & ~F.isnan(old)
        & (F.abs(old.cast("double") - new.cast("double")) <= MEAN_TOLERANCE)
    )
    status = (
        F.when(F.col("stored").isNull(), "missing")
        .when(F.col("fresh").isNull(), "orphaned")
        .when(same, "same")
        .otherwise("changed")
    )
    return keys.select(
        *DAILY_KEY[:2], "day", old.alias("stored_value"), new.alias("fresh_value"), "readings", status.alias("status")
    )


DAILY_AUDIT = f"""
WITH fresh AS (
  SELECT * FROM ({DAILY_AVERAGES})
  QUALIFY row_number() OVER (PARTITION BY station_id, parameter, day
    ORDER BY name DESC NULLS LAST, unit DESC NULLS LAST) = 1
),
stored AS (
  SELECT * FROM stored_daily
  QUALIFY row_number() OVER (PARTITION BY station_id, parameter, day
    ORDER BY name DESC NULLS LAST, unit DESC NULLS LAST, avg_value DESC NULLS LAST) = 1
),
counts AS (
  SELECT station_id, parameter, CAST(timezone('UTC', measure_date) AS DATE) AS day, count(*) AS n
  FROM ({VALID_READINGS}) GROUP BY ALL
),
keys AS (
  SELECT station_id, parameter, day FROM fresh UNION SELECT station_id, parameter, day FROM stored
)
SELECT k.station_id, k.parameter, k.day, s.avg_value AS stored_value, f.avg_value AS fresh_value,
       coalesce(c.n, 0) AS readings,
       CASE WHEN s.day IS NULL THEN 'missing' WHEN f.day IS NULL THEN 'orphaned'
            WHEN s.name IS DISTINCT FROM f.name OR s.unit IS DISTINCT FROM f.unit OR s.avg_value IS NULL
              OR isnan(s.avg_value) OR abs(CAST(s.avg_value AS DOUBLE) - f.avg_value) > 0.000001
            THEN 'changed' ELSE 'same' END AS status
FROM keys k
LEFT JOIN fresh f ON f.station_id = k.station_id AND f.parameter IS NOT DISTINCT FROM k.parameter AND f.day = k.day
LEFT JOIN stored s ON s.station_id = k.station_id AND s.parameter IS NOT DISTINCT FROM k.parameter AND s.day = k.day
LEFT JOIN counts c ON c.station_id = k.station_id AND c.parameter IS NOT DISTINCT FROM k.parameter AND c.day = k.day
"""


def reading_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The runs of hours without any reading inside each station's series of a pollutant.

    Which write of a reading won does not matter here, so hours are taken
    from the landed rows without looking for the last write.
    """
    use_utc(spark)
    landed = storable(read_table(spark, tables_dir, "landed_readings"))
    hours = (
        landed.filter(F.col("parameter").isNotNull())
        .select("station_id", "parameter", F.date_trunc("hour", "measure_date").alias("hour"))
        .distinct()
    )
    following = F.lead("hour").over(Window.partitionBy("station_id", "parameter").orderBy("hour"))
    absent = (F.unix_timestamp("gap_end") - F.unix_timestamp("hour")) / HOUR - 1
    return (
        hours.withColumn("gap_end", following)
        .withColumn("hours", absent.cast("long"))
        .filter("hours > 0")
        .select(
            "station_id", "parameter", (F.col("hour") + F.expr("INTERVAL 1 HOUR")).alias("gap_start"), "gap_end", "hours"
        )
    )


READING_GAPS = """
WITH hours AS (
  SELECT DISTINCT station_id, parameter, date_trunc('hour', measure_date) AS hour
  FROM landed_readings WHERE value IS NOT NULL AND parameter IS NOT NULL
),
pairs AS (
  SELECT *, lead(hour) OVER (PARTITION BY station_id, parameter ORDER BY hour) AS gap_end FROM hours
)
SELECT station_id, parameter, hour + INTERVAL 1 HOUR AS gap_start, gap_end,
       date_diff('hour', hour, gap_end) - 1 AS hours
FROM pairs WHERE date_diff('hour', hour, gap_end) > 1
"""
