"""Turning page records into typed readings, and isolating bad records.

A record is accepted when its value parses as a number (NaN included), its
parameter and period are present, and its start time is an ISO-8601
date-time with a zone. Anything else is rejected with a reason; the rest of
its page carries on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.functions import parse_instant, parse_number


def classify_records(records: DataFrame) -> DataFrame:
    """Add typed columns and ``reason`` (null when accepted) to page records.

    Input has a ``record`` struct column; output adds value (float), unit,
    parameter, measure_date (UTC timestamp) and reason.
    """
    r = F.col("record")
    value_text = r["value"]
    utc_text = r["period"]["datetime_from"]["utc"]
    value = parse_number(value_text)
    measure_date = parse_instant(utc_text)
    reason = (
        F.when(r.isNull(), F.lit("record is null"))
        .when(value_text.isNull(), F.lit("value is missing"))
        .when(value.isNull(), F.lit("value is not a number"))
        .when(r["parameter"].isNull(), F.lit("parameter is missing"))
        .when(r["period"].isNull(), F.lit("period is missing"))
        .when(r["period"]["datetime_from"].isNull(), F.lit("period start is missing"))
        .when(utc_text.isNull(), F.lit("period start time is missing"))
        .when(measure_date.isNull(), F.lit("period start time is not an ISO-8601 instant"))
    )
    return records.select(
        "*",
        value.alias("value"),
        r["parameter"]["units"].alias("unit"),
        r["parameter"]["name"].alias("parameter"),
        measure_date.alias("measure_date"),
        reason.alias("reason"),
    )


def accepted_readings(classified: DataFrame) -> DataFrame:
    """Accepted records only, without the reason column."""
    return classified.filter(F.col("reason").isNull()).drop("reason")


def rejected_records(classified: DataFrame) -> DataFrame:
    """Rejected records with the raw record as JSON text and the reason."""
    return classified.filter(F.col("reason").isNotNull()).withColumn(
        "raw", F.coalesce(F.to_json(F.col("record")), F.lit("null"))
    )
