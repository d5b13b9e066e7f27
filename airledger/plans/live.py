"""Fetch new readings from the measurement service until it has nothing new.

Each pass plans from the stored cursors, asks the service, lands its raw answers
and ingests what has landed; cursors are written last. A pass that stops
anywhere is thus made good by the next one, and a later call starts where the
cursors stand.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger import schemas
from airledger.operators.cursors import plan_fetch
from airledger.plans.ingest import IngestTables, ingest_pages
from airledger.sources import cursors as cur
from airledger.sources import snapshots
from airledger.sources.pages import record_count
from airledger.sources.service import fetch_pages

# Asks the service: a plan (station_id, name, start_from) and the number of the pass give pages.
Request = Callable[[DataFrame, int], DataFrame]

FINISHED, MORE, FAILED = "finished", "more", "failed"


def request_with(spark: SparkSession, fetcher: str, **settings) -> Request:
    """Requests through ``sources.service.fetch_pages`` with a fetcher function and its settings."""
    return lambda plan, number: fetch_pages(spark, plan, fetcher, run_id=number, **settings)


def answers(pages: DataFrame, plan: DataFrame) -> DataFrame:
    """How each planned station's request ended: its last page is empty, failed, or neither.

    A request whose last page still has records was cut at the page cap. One
    without any page counts as failed.
    """
    last = F.max_by(F.struct("error", record_count().alias("records")), "page").alias("last")
    ended = pages.groupBy("station_id").agg(last)
    state = (
        F.when(F.col("last").isNull() | F.col("last.error").isNotNull() | F.col("last.records").isNull(), FAILED)
        .when(F.col("last.records") > 0, MORE)
        .otherwise(FINISHED)
    )
    return plan.join(ended, "station_id", "left").select("station_id", "start_from", state.alias("state"))


def ingest_live(
    spark: SparkSession,
    stations: DataFrame,
    tables: IngestTables,
    request: Request,
    landing: str,
    default_start: dt.datetime = schemas.DEFAULT_START,
    max_failures: int = 3,
) -> DataFrame:
    """Ingest all that the service has after the stored cursors; return the state of unfinished stations.

    A pass asks only stations that the one before left unfinished. A failed
    request stops its own station, and the next pass asks again, until
    ``max_failures`` passes in a row have brought no station forward.

    Raises an error when a request's pages all hold readings of one instant: a
    request can't start within an instant, so such a station would never finish.
    """
    open_stations = stations.select("station_id", "name")
    failures = 0
    while True:
        plan = plan_fetch(open_stations, cur.read_cursors(spark, tables.cursors), default_start)
        path = snapshots.next_path(spark, landing)
        number = len(snapshots.committed(spark, landing))
        # Landed before anything is parsed: the service is asked once.
        request(plan, number).write.parquet(path)
        pages = spark.read.parquet(path)
        state_path = snapshots.next_path(spark, f"{landing}-states")
        answers(pages, plan).write.parquet(state_path)
        states = spark.read.parquet(state_path)
        ingest_pages(spark, pages, open_stations, tables, default_start=default_start)

        left = states.filter(F.col("state") != FINISHED)
        moved = left.join(cur.read_cursors(spark, tables.cursors), "station_id").filter("cursor > start_from")
        total, cut = left.agg(F.count(F.lit(1)), F.count_if(F.col("state") == MORE)).first()
        if total == 0:
            return left
        if moved.isEmpty():
            if cut:
                raise RuntimeError("a station has more readings of one instant than one request returns")
            failures += 1
            if failures == max_failures:
                return left
        else:
            failures = 0
        open_stations = stations.join(left.select("station_id"), "station_id", "left_semi").select("station_id", "name")
