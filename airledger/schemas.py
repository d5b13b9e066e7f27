"""Table schemas, keys and domain constants shared by all jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

# Columns of the keyed measurements table, in stored order.
MEASUREMENT_COLUMNS = ["station_id", "name", "value", "unit", "parameter", "measure_date"]

MEASUREMENTS = T.StructType(
    [
        T.StructField("station_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("value", T.FloatType()),
        T.StructField("unit", T.StringType()),
        T.StructField("parameter", T.StringType()),
        T.StructField("measure_date", T.TimestampType()),
    ]
)

# Columns of the daily-means table, in stored order.
DAILY_COLUMNS = ["station_id", "name", "day", "avg_value", "unit", "parameter"]

DAILY = T.StructType(
    [
        T.StructField("station_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("day", T.DateType()),
        T.StructField("avg_value", T.FloatType()),
        T.StructField("unit", T.StringType()),
        T.StructField("parameter", T.StringType()),
    ]
)

CURSORS = T.StructType(
    [T.StructField("station_id", T.StringType()), T.StructField("cursor", T.TimestampType())]
)

STATIONS = T.StructType(
    [T.StructField("station_id", T.StringType()), T.StructField("name", T.StringType())]
)

# Record layout inside a fetched page of readings.
PAGE_RECORD = T.StructType(
    [
        T.StructField("value", T.StringType()),
        T.StructField(
            "parameter",
            T.StructType(
                [T.StructField("name", T.StringType()), T.StructField("units", T.StringType())]
            ),
        ),
        T.StructField(
            "period",
            T.StructType(
                [
                    T.StructField(
                        "datetime_from",
                        T.StructType(
                            [
                                T.StructField("utc", T.StringType()),
                                T.StructField("local", T.StringType()),
                            ]
                        ),
                    ),
                    T.StructField(
                        "datetime_to",
                        T.StructType(
                            [
                                T.StructField("utc", T.StringType()),
                                T.StructField("local", T.StringType()),
                            ]
                        ),
                    ),
                ]
            ),
        ),
    ]
)

# A reading is identified by station, pollutant and the start of its period.
MEASUREMENT_KEY = ("station_id", "parameter", "measure_date")
# The narrower key that omits the pollutant: two pollutants measured at one
# station and time then overwrite each other.
STATION_TIME_KEY = ("station_id", "measure_date")
# One daily mean per station, pollutant and day.
DAILY_KEY = ("station_id", "parameter", "day")

# Start of history for a station that has no cursor yet.
DEFAULT_START = dt.datetime(2016, 1, 1, tzinfo=dt.timezone.utc)

# Plausible range of a reading, both ends inclusive.
VALID_MIN = 0.0
VALID_MAX = 1000.0

# Paging of the measurement service: records per page and pages per fetch.
PAGE_SIZE = 1000
MAX_PAGES = 50

# WHO air-quality guideline levels drawn against the daily means, by pollutant code.
GUIDELINE_LEVELS = {"pm25": 5.0, "pm10": 15.0, "o3": 100.0, "no2": 10.0, "so2": 40.0, "co": 4000.0}

# Catalogue selection used to build the station list: country id and towns.
DEFAULT_COUNTRY = 77
DEFAULT_TOWNS = (
    "Brzezina Dolna",
    "Kępnica Zdrój",
    "Żarnowiec Górny",
    "Łękawa Stara",
    "Ościsłowo",
    "Grądy Wielkie",
    "Wierzbno Śląskie",
    "Dąbrówka Leśna",
)
