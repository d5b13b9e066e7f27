"""Find sensors that drift: each station against the others of its town, hour by hour."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airledger.operators.daily import in_range
from airledger.plans.assessment import station_places
from airledger.plans.measurements import latest_landed
from airledger.plans.statements import VALID_READINGS
from airledger.session import maybe_broadcast, read_table, use_utc

TOWN = ["country_id", "town"]
# Stations that one 64-bit word can mark as present; the sign bit is left out.
WORD = 63


def numbered_stations(places: DataFrame) -> DataFrame:
    """Stations that have a town, numbered from 0 inside it."""
    in_town = Window.partitionBy(*TOWN).orderBy("station_id")
    return places.filter(F.col("town").isNotNull()).withColumn("number", F.row_number().over(in_town) - 1)


def with_median_of_others(rows: DataFrame, value: str, group: list[str], tie: str) -> DataFrame:
    """Add ``others``: the median of ``value`` over the group's other rows, null for a row alone.

    Leaving out one value moves the places behind it up by one, so the median
    of the rest lies among the three middle values of the whole group.
    """
    whole = Window.partitionBy(*group)
    ranked = rows.withColumn("_rank", F.row_number().over(whole.orderBy(value, tie))).withColumn(
        "_size", F.count(F.lit(1)).over(whole)
    )
    rank = F.col("_rank")
    lower, upper = F.floor(F.col("_size") / 2), F.floor((F.col("_size") + 1) / 2)

    def at(place: Column) -> Column:
        return F.max(F.when(rank == place, F.col(value))).over(whole)

    middle = ranked.select("*", at(lower).alias("_low"), at(lower + 1).alias("_middle"), at(upper + 1).alias("_high"))
    first = F.when(lower < rank, F.col("_low")).otherwise(F.col("_middle"))
    second = (
        F.when(upper >= rank, F.col("_high")).when(lower == upper, F.col("_low")).otherwise(F.col("_middle"))
    )
    others = F.when(F.col("_size") > 1, (first + second) / 2)
    return middle.withColumn("others", others).drop("_rank", "_size", "_low", "_middle", "_high")


def compare_with_town(readings: DataFrame, places: DataFrame) -> DataFrame:
    """Monthly comparison of each station's hourly values with the median of its town's other stations.

    ``readings`` are plausible readings; ``places`` has station_id, country_id
    and town. A station without a town, or alone in an hour, has no peers then.

    Readings are averaged by hour before they meet their town, so a busy
    station sends one row an hour. The peers met in a month are gathered as
    bits, one per station of the town, never as pairs of stations.
    """
    stations = numbered_stations(places)
    words = (stations.agg(F.max("number")).first()[0] or 0) // WORD + 1
    value = F.col("value").cast("double") * F.when(F.col("unit") == "mg/m³", 1000.0).otherwise(1.0)
    hours = (
        readings.filter(F.col("parameter").isNotNull())
        .groupBy("station_id", "parameter", F.date_trunc("hour", "measure_date").alias("hour"))
        .agg(F.avg(value).alias("own"))
        .join(maybe_broadcast(stations), "station_id", "left")
        # Stations without a town stay apart from each other.
        .withColumn("alone", F.when(F.col("town").isNull(), F.col("station_id")))
    )
    group = [*TOWN, "alone", "parameter", "hour"]
    bit = F.expr(f"shiftleft(1L, CAST(number % {WORD} AS INT))")
    whole = Window.partitionBy(*group)
    present = [
        F.bit_or(F.when(F.floor(F.col("number") / WORD) == w, bit).otherwise(F.lit(0).cast("long"))).over(whole)
        for w in range(words)
    ]
    compared = with_median_of_others(hours, "own", group, "station_id").select(
        "*", *[c.alias(f"present_{w}") for w, c in enumerate(present)]
    )
    met = F.col("others").isNotNull()
    months = compared.groupBy("station_id", "parameter", F.trunc("hour", "month").alias("month")).agg(
        F.count_if(met).alias("hours"),
        F.avg(F.when(met, F.col("own"))).alias("own_mean"),
        F.avg("others").alias("peers_mean"),
        F.count_if(F.col("own") > F.col("others")).alias("hours_above"),
        *[F.bit_or(F.when(met, F.col(f"present_{w}"))).alias(f"met_{w}") for w in range(words)],
    )
    seen = sum((F.coalesce(F.bit_count(f"met_{w}"), F.lit(0)) for w in range(words)), F.lit(0).cast("long"))
    # The station itself is among those present.
    peers = F.when(F.col("hours") > 0, seen - 1).otherwise(F.lit(0).cast("long"))
    return months.select(
        "station_id", "parameter", "month", "hours", peers.alias("peers"), "own_mean", "peers_mean", "hours_above"
    )


def sensor_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station, pollutant and month: how it reads beside the other stations of its town."""
    use_utc(spark)
    readings = in_range(latest_landed(read_table(spark, tables_dir, "landed_readings")))
    return compare_with_town(readings, station_places(read_table(spark, tables_dir, "station_catalog")))


# The same comparison, pairing every station with each of its peers.
SENSOR_DRIFT = f"""
WITH places AS (
  SELECT CAST(id AS VARCHAR) AS station_id, country_id, locality AS town FROM station_catalog
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY page DESC NULLS LAST, scanned_at DESC NULLS LAST,
    country_id DESC NULLS LAST, locality DESC NULLS LAST) = 1
),
hours AS (
  SELECT station_id, parameter, date_trunc('hour', timezone('UTC', measure_date)) AS hour,
         avg(CAST(value AS DOUBLE) * CASE WHEN unit = 'mg/m³' THEN 1000 ELSE 1 END) AS own
  FROM ({VALID_READINGS}) WHERE parameter IS NOT NULL GROUP BY ALL
),
placed AS (SELECT h.*, country_id, town FROM hours h LEFT JOIN places USING (station_id)),
pairs AS (
  SELECT a.station_id, a.parameter, a.hour, a.own, b.station_id AS peer, b.own AS other
  FROM placed a JOIN placed b ON a.country_id = b.country_id AND a.town = b.town
    AND a.parameter = b.parameter AND a.hour = b.hour AND a.station_id <> b.station_id
),
medians AS (SELECT station_id, parameter, hour, own, median(other) AS peers_value FROM pairs GROUP BY ALL),
met AS (
  SELECT station_id, parameter, date_trunc('month', hour) AS month, count(DISTINCT peer) AS peers FROM pairs GROUP BY ALL
),
compared AS (
  SELECT station_id, parameter, date_trunc('month', hour) AS month, count(*) AS hours, avg(own) AS own_mean,
         avg(peers_value) AS peers_mean, count(*) FILTER (WHERE own > peers_value) AS hours_above
  FROM medians GROUP BY ALL
),
months AS (SELECT DISTINCT station_id, parameter, date_trunc('month', hour) AS month FROM hours)
SELECT station_id, parameter, CAST(month AS DATE) AS month, coalesce(hours, 0) AS hours, coalesce(peers, 0) AS peers,
       own_mean, peers_mean, coalesce(hours_above, 0) AS hours_above
FROM months LEFT JOIN compared USING (station_id, parameter, month) LEFT JOIN met USING (station_id, parameter, month)
"""
