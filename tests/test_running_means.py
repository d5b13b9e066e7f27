"""Running daily means over a restart, and the newest readings of a stored table."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from airledger.plans.measurements import stored_history
from airledger.sources.tables import measurements_table

FIRST = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def reading(station: str, hours: int, value: float | None, name: str = "A", parameter: str | None = "no2"):
    return (station, name, value, None, parameter, FIRST + dt.timedelta(hours=hours))


@pytest.mark.parametrize("buckets", [1, 3])
def test_older_days_are_not_read_for_the_newest_rows(spark, work, buckets):
    rows = [(*reading(s, 24 * d + h, float(d)), d) for s in "12" for d in range(12) for h in (1, 2) if s == "1" or d < 9]
    table = measurements_table(f"{work}/measurements", buckets=buckets)
    table.create(spark, spark.createDataFrame(rows, table.schema))
    whole = [r.measure_date.day for r in stored_history(spark, table, "2", 100).collect()]
    assert whole == [d for d in range(9, 0, -1) for _ in range(2)]
    # Days are opened 1, 2 and 4 at a time: the first five stay closed. They are damaged for the test.
    for day in range(1, 6):
        for file in Path(work, "measurements", f"day=2024-01-0{day}").rglob("*.parquet"):
            file.write_bytes(b"not a table")
            file.with_name(f".{file.name}.crc").unlink(missing_ok=True)
    newest = stored_history(spark, table, "2", 3).collect()
    assert [r.measure_date.day for r in newest] == [9, 9, 8]
    assert stored_history(spark, table, "3", 0).count() == 0
