"""Streaming ingest of landed reading pages, and per-station cursor tracking."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from airledger import schemas
from airledger.operators.cursors import advance_cursors, newest_per_station
from airledger.operators.readings import accepted_readings, classify_records
from airledger.plans.ingest import IngestTables, ingest_pages
from airledger.sources import cursors as cur
from airledger.sources import pages as pg
from airledger.streaming.sources import run_batches


def stream_ingest(
    spark: SparkSession,
    pages: DataFrame,
    stations: DataFrame,
    tables: IngestTables,
    checkpoint: str,
    max_pages: int = schemas.MAX_PAGES,
    default_start: dt.datetime = schemas.DEFAULT_START,
    until_caught_up: bool = True,
    every: str = "1 hour",
):
    """Ingest each micro-batch of pages like an hourly run.

    Micro-batches must hold whole fetches. Each batch upserts readings and
    quarantines rejects (both keyed, so a replayed batch changes nothing),
    then advances the stored cursors.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        ingest_pages(spark, batch, stations, tables, max_pages, default_start)

    return run_batches(pages, handle, checkpoint, until_caught_up, every)


def track_cursors(
    spark: SparkSession,
    pages: DataFrame,
    cursors_folder: str,
    checkpoint: str,
    until_caught_up: bool = True,
    every: str = "1 hour",
):
    """Keep a per-station high-water mark while pages stream in.

    Each station has its own mark: a record older than its station's cursor
    is simply not newer, and is never dropped because another station is
    further ahead, as a single global watermark would do. Cursors are stored
    after every micro-batch and never move back.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        accepted = accepted_readings(classify_records(pg.page_records(batch)))
        old = cur.read_cursors(spark, cursors_folder)
        cur.write_cursors(spark, advance_cursors(old, newest_per_station(accepted)), cursors_folder)

    return run_batches(pages, handle, checkpoint, until_caught_up, every)
