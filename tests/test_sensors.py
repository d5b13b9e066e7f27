"""Sensor comparison on made-up hours, against medians taken by hand and by brute force."""

from __future__ import annotations

import datetime as dt
import random
import statistics

from airledger import schemas
from airledger.plans.sensors import compare_with_town

PLACES = "station_id string, country_id int, town string"
HOUR = dt.datetime(2024, 3, 1, 5)


def reading(station, hour, value, unit="µg/m³", parameter="pm10"):
    return (station, "any", value, unit, parameter, HOUR + dt.timedelta(hours=hour, minutes=7))


def test_stations_alone_or_without_a_town_have_no_peers(spark):
    rows = [reading("1", 0, 4.0), reading("2", 0, 1.0), reading("2", 0, 3.0), reading("3", 0, 9.0), reading("4", 0, 9.0)]
    rows += [reading("1", 1, 0.5, "mg/m³"), reading("1", 0, 1.0, parameter=None)]
    places = spark.createDataFrame([("1", 1, "A"), ("2", 1, "A"), ("3", 1, None)], PLACES)
    got = compare_with_town(spark.createDataFrame(rows, schemas.MEASUREMENTS), places)
    found = {r.station_id: tuple(r)[3:] for r in got.collect()}
    nothing = (0, 0, None, None, 0)
    assert found == {"1": (1, 1, 4.0, 2.0, 1), "2": (1, 1, 2.0, 4.0, 0), "3": nothing, "4": nothing}


def test_a_large_town_equals_brute_force(spark):
    pick = random.Random(5)
    stations = [str(n) for n in range(150)]
    values = {(s, h): float(pick.randrange(12)) for s in stations for h in range(6) if pick.random() < 0.3}
    rows = [reading(s, h, v) for (s, h), v in values.items()]
    places = spark.createDataFrame([(s, 1, "A") for s in stations], PLACES)
    got = compare_with_town(spark.createDataFrame(rows, schemas.MEASUREMENTS), places).collect()
    assert len(got) == len({s for s, _ in values})
    for row in got:
        own = {h: v for (s, h), v in values.items() if s == row.station_id}
        others = {h: [v for (s, k), v in values.items() if k == h and s != row.station_id] for h in own}
        medians = {h: statistics.median(v) for h, v in others.items()}
        assert row.peers == len({s for s, h in values if h in own and s != row.station_id})
        assert (row.hours, row.hours_above) == (len(own), sum(own[h] > medians[h] for h in own))
        assert abs(row.peers_mean - statistics.fmean(medians.values())) < 1e-9
