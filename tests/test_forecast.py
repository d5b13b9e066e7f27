"""Forecasts against a plain loop, on made-up series, and against repeating the day before."""

from __future__ import annotations

import datetime as dt
import random
import statistics

from pyspark.sql import functions as F

from airledger import schemas
from airledger.plans.forecast import forecast_days
from tests.conftest import data_dir

START = dt.date(2024, 1, 1)


def by_hand(series: dict, rules: tuple[int, ...]) -> dict:
    days, errors, found = sorted(series), [0.0] * len(rules), {}
    for i in range(1, len(days) + 1):
        past = [series[d] for d in days[:i]]
        guesses = [statistics.fmean(past[-n:]) for n in rules]
        day = days[i] if i < len(days) else days[-1] + dt.timedelta(1)
        found[day] = guesses[errors.index(min(errors))]
        if i < len(days):
            errors = [e + abs(g - series[day]) for e, g in zip(errors, guesses)]
    return found


def test_each_day_takes_the_rule_that_was_best_before_it(spark):
    pick = random.Random(3)
    level, series = 8.0, {}
    for n in range(60):
        level += pick.choice([-2.0, 2.0]) if n < 30 else 0.0
        if pick.random() < 0.8:
            series[START + dt.timedelta(n)] = level + pick.choice([0.0, 0.5, 4.0])
    rows = [("1", "A", d, v, None, "no2") for d, v in series.items()]
    rows += [("2", "A", START, 5.0, None, "no2"), ("2", "A", START, 5.0, None, None)]
    rows += [("3", "A", START, float("nan"), None, "no2")]
    daily = spark.createDataFrame(rows, schemas.DAILY)
    got = forecast_days(daily, (4, 1)).collect()
    expected = by_hand(series, (4, 1))
    first = {r.day: r.forecast for r in got if r.station_id == "1"}
    assert first.keys() == expected.keys()
    assert all(abs(first[d] - expected[d]) < 1e-9 for d in expected)
    assert [tuple(r) for r in got if r.station_id != "1"] == [("2", "no2", START + dt.timedelta(1), 5.0, None)]


def test_later_days_change_nothing_and_errors_are_smaller_than_by_repeating(spark):
    daily = spark.read.parquet(f"{data_dir('sf0.01')}/stored_daily.parquet").dropDuplicates(list(schemas.DAILY_KEY))
    whole = forecast_days(daily)
    half = forecast_days(daily.filter("day < '2022-01-01'")).filter("actual IS NOT NULL").drop("actual")
    assert half.count() > 0
    same = half.join(whole.withColumnRenamed("forecast", "again"), ["station_id", "parameter", "day"])
    assert same.filter("abs(forecast - again) < 1e-9").count() == half.count()

    def error(rows):
        return rows.agg(F.sum(F.abs(F.col("forecast") - F.col("actual")))).first()[0]

    assert error(whole) <= 0.9 * error(forecast_days(daily, (1,)))
