"""Smog alerts against a day-by-day search, over made-up readings in many small batches."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import types as T

from airledger import schemas
from airledger.streaming import alerts as al

LANDED = T.StructType([T.StructField("seq", T.LongType()), *schemas.MEASUREMENTS.fields])
START = dt.datetime(2023, 12, 20, tzinfo=dt.timezone.utc)


def made_up_rows(n: int = 900) -> list[tuple]:
    """Made-up readings near the level of 15, many of them revised, out of order or implausible."""
    rnd = random.Random(9)
    rows = []
    for seq in range(n):
        at = START + dt.timedelta(days=rnd.randrange(25), hours=rnd.choice([0, 12]))
        value = rnd.choice([14.0, 15.0, 16.0, 20.0, 20.0, 30.0, 5000.0, None])
        parameter = rnd.choice(["pm10", "pm10", "pm10", "unknown", None])
        rows.append((seq, rnd.choice("12"), rnd.choice(["A", "B", None]), value, "ug", parameter, at))
    return rows


def searched(rows: list[tuple]) -> set[tuple]:
    """Alerts found by walking over the days of every station."""
    last = {}
    for seq, station, name, value, unit, parameter, at in rows:
        if value is not None and parameter == "pm10":
            key = (station, at)
            last[key] = max(last.get(key, (-1,)), (seq, name or "", value))
    by_day: dict[tuple, dict[str, list[float]]] = {}
    for (station, at), (_, name, value) in last.items():
        if value <= 1000:
            by_day.setdefault((station, at.date()), {}).setdefault(name, []).append(value)
    mean = {key: sum(names[max(names)]) / len(names[max(names)]) for key, names in by_day.items()}
    found = set()
    for station, day in mean:
        one = dt.timedelta(days=1)
        if mean[station, day] <= 15 or mean.get((station, day - one), 0) > 15:
            continue
        days = []
        while mean.get((station, day), 0) > 15:
            days.append(day)
            day += one
        peak = max(mean[station, d] for d in days)
        top = next(d for d in days if mean[station, d] == peak)
        found.add((station, "pm10", days[0], days[-1], len(days), peak, top))
    return found


def reading(seq: int, day: int, value: float) -> tuple:
    return (seq, "1", "A", value, "ug", "pm10", START + dt.timedelta(days=day))


def test_late_readings_join_split_and_withdraw_alerts(spark, work):
    tables = al.AlertTables.under(work)

    def after(number: int, rows: list[tuple]) -> list[tuple]:
        al.revise_alerts(spark, spark.createDataFrame(rows, LANDED), tables, f"{work}/changes/{number}")
        found = al.read_alerts(spark, tables.alerts).orderBy("first_day").collect()
        return [((r.first_day - START.date()).days, r.days, r.peak) for r in found]

    assert after(0, [reading(1, 1, 20.0), reading(2, 2, 40.0), reading(3, 4, 30.0)]) == [(1, 2, 40.0), (4, 1, 30.0)]
    assert after(1, [reading(4, 3, 16.0)]) == [(1, 4, 40.0)]
    assert after(2, [reading(5, 2, 1.0)]) == [(1, 1, 20.0), (3, 2, 30.0)]
    # An implausible revision leaves the day without a mean.
    assert after(3, [reading(6, 1, 5000.0)]) == [(3, 2, 30.0)]
    assert after(4, []) == [(3, 2, 30.0)]
