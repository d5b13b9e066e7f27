"""A made-up measurement service for tests: deterministic pages, one failing station."""

from __future__ import annotations

import datetime as dt

# Made-up stations: "1" has 25 hourly readings, "2" fails on its second page,
# "3" has none.
READINGS = {"1": 25, "2": 30, "3": 0}
START = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def fetch(station_id: str, start: dt.datetime, page: int, limit: int) -> list[dict]:
    if station_id == "2" and page == 2:
        raise ConnectionError("service unavailable")
    times = [START + dt.timedelta(hours=h) for h in range(READINGS.get(station_id, 0))]
    times = [t for t in times if t >= start]
    chunk = times[(page - 1) * limit : page * limit]
    return [
        {
            "value": f"{(t - START) // dt.timedelta(hours=1)}.5",
            "parameter": {"name": "pm10", "units": "ug"},
            "period": {
                "datetime_from": {"utc": t.strftime("%Y-%m-%dT%H:%M:%SZ"), "local": None},
                "datetime_to": None,
            },
        }
        for t in chunk
    ]


# Made-up catalogue: country 77 has three pages of two stations, then an empty
# page; country 5 fails on its second page.
def catalog(country_id: int, page: int) -> list[dict]:
    if country_id == 5 and page == 2:
        raise ConnectionError("connection reset")
    if page > 3:
        return []
    return [
        {"id": country_id * 1000 + page * 10 + i, "name": f"Town {page}, ul. {i}", "locality": f"Town {page}"}
        for i in range(2)
    ]
