"""Versions of daily means: small made-up histories, and the daily table as it stood after single runs."""

from __future__ import annotations

import datetime as dt

import pytest

from airledger.plans.versions import daily_mean_versions, mean_changes, means_by_run, versions
from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck

LANDED = (
    "seq long, station_id string, name string, value float, unit string, parameter string,"
    " measure_date timestamp, fetched_at timestamp"
)

# The daily table of a run that knows only rows fetched before it.
TABLE_AFTER_RUN = """
WITH readings AS (
  SELECT * FROM landed_readings WHERE value IS NOT NULL AND fetched_at < $run
  QUALIFY row_number() OVER (PARTITION BY station_id, parameter, measure_date ORDER BY seq DESC) = 1
)
SELECT station_id, parameter, CAST(timezone('UTC', measure_date) AS DATE) AS day, name, unit,
       CAST(avg(CAST(value AS DOUBLE)) AS FLOAT) AS avg_value
FROM readings WHERE value BETWEEN 0 AND 1000 GROUP BY 1, 2, 3, 4, 5
QUALIFY row_number() OVER (PARTITION BY station_id, parameter, day
                           ORDER BY name DESC NULLS LAST, unit DESC NULLS LAST) = 1
"""


def at(day: int, hour: int) -> dt.datetime:
    return dt.datetime(2024, 1, day, hour, tzinfo=dt.timezone.utc)


def test_a_mean_is_revised_kept_and_renamed(spark):
    rows = [
        (1, "1", "A", 2.0, None, None, at(1, 5), at(1, 6)),
        (2, "1", "A", 4.0, None, None, at(1, 6), at(2, 4)),  # the run of 04:00 does not know it yet
        (3, "1", "A", 4.0, None, None, at(1, 6), at(4, 1)),  # the same again
        (4, "1", "A", -1.0, None, None, at(1, 5), at(5, 1)),
        (5, "1", "A", -1.0, None, None, at(1, 6), at(6, 1)),  # no mean is left: the version stays
        (6, "1", "B", 4.0, None, None, at(1, 6), at(7, 1)),
        (0, "1", "Z", 9.0, None, None, at(1, 6), at(8, 1)),  # arrives late, but was written first
    ]
    got = versions(means_by_run(mean_changes(spark.createDataFrame(rows, LANDED)))).orderBy("version").collect()
    day = dt.date(2024, 1, 1)
    runs = [at(2, 4), at(3, 4), at(5, 4), at(7, 4), None]
    means = [("A", 2.0), ("A", 3.0), ("A", 4.0), ("B", 4.0)]
    expected = [
        ("1", None, day, n + 1, runs[n], runs[n + 1], name, None, mean) for n, (name, mean) in enumerate(means)
    ]
    plain = [tuple(v.replace(tzinfo=dt.timezone.utc) if isinstance(v, dt.datetime) else v for v in r) for r in got]
    assert plain == expected


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_versions_in_force_are_the_daily_table_of_that_run(spark, scale):
    """A key that has lost its mean keeps its version, so only keys with a mean are compared."""
    found = daily_mean_versions(spark, data_dir(scale)).persist()
    tables = duck(scale)
    for run in (dt.datetime(2020, 3, 1, 4), dt.datetime(2022, 7, 9, 4), dt.datetime(2026, 1, 1, 4)):
        run = run.replace(tzinfo=dt.timezone.utc)
        expected = tables.execute(TABLE_AFTER_RUN, {"run": run}).fetchall()
        valid = found.filter((found.valid_from <= run) & (found.valid_to.isNull() | (found.valid_to > run)))
        keys = {row[:3] for row in expected}
        rows = [tuple(r) for r in valid.select("station_id", "parameter", "day", "name", "unit", "avg_value").collect()]
        assert len({row[:3] for row in rows}) == len(rows)
        assert_same_rows([row for row in rows if row[:3] in keys], expected)
    found.unpersist()


def test_readings_are_shuffled_once(spark):
    landed = spark.createDataFrame([(1, "1", "A", 2.0, None, None, at(1, 5), at(1, 6))], LANDED)
    found = versions(means_by_run(mean_changes(landed)))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == plan.count("Exchange") == 1
