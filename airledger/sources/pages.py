"""Reading pages fetched from the measurement service.

Each row of the pages table is one fetched page: ``results`` holds up to a
page of nested reading records, oldest first. A fetch (one run for one
station) reads pages 1, 2, ... and ends at the first empty page or at a
failed page (``error`` set, ``results`` null); pages before a failure count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger import schemas
from airledger.session import maybe_broadcast, new_work_folder

FETCH = ("run_id", "station_id")


def is_stop_page() -> F.Column:
    """A page that ends its fetch: failed, or with no records."""
    results = F.col("results")
    return F.col("error").isNotNull() | results.isNull() | (F.size(results) == 0)


def record_count() -> F.Column:
    """Records on a page: 0 for an empty list, null when the page failed."""
    return F.when(F.col("results").isNotNull(), F.size("results"))


def counted_pages(pages: DataFrame, max_pages: int = schemas.MAX_PAGES) -> DataFrame:
    """Pages whose records a fetch keeps.

    Per fetch, pages count in page order up to, not including, the first
    empty or failed page, and at most ``max_pages`` of them. A failure ends
    only its own fetch.
    """
    stops = pages.filter(is_stop_page()).groupBy(*[F.col(c).alias(f"_{c}") for c in FETCH])
    path = new_work_folder(pages.sparkSession, "stop-pages")
    stops.agg(F.min("page").alias("_stop")).write.parquet(path)
    # The stops are a small table of their own, so pages are joined where they are read.
    stops = maybe_broadcast(pages.sparkSession.read.parquet(path))
    ended = F.col("page") >= F.col("_stop")
    for column in FETCH:
        ended &= F.col(column).eqNullSafe(F.col(f"_{column}"))
    return pages.filter(F.col("page") <= max_pages).join(stops, ended, "left_anti")


def page_records(pages: DataFrame, *more: str) -> DataFrame:
    """One row per record of each page: page columns, any ``more``, ``position`` and ``record``."""
    keep = [c for c in ("page_id", "run_id", "station_id", "page", "fetched_at") if c in pages.columns]
    keep += more
    return pages.select(*keep, F.posexplode("results").alias("position", "record"))


def flatten_record(records: DataFrame) -> DataFrame:
    """The raw record fields as flat text columns, nothing parsed."""
    r = F.col("record")
    return records.select(
        *[c for c in records.columns if c != "record"],
        r["value"].alias("value"),
        r["parameter"]["name"].alias("parameter_name"),
        r["parameter"]["units"].alias("units"),
        r["period"]["datetime_from"]["utc"].alias("datetime_from_utc"),
    )


def paged_readings(pages: DataFrame, max_pages: int = schemas.MAX_PAGES) -> DataFrame:
    """Records of the counted pages of every fetch, raw and flat."""
    return flatten_record(page_records(counted_pages(pages, max_pages)))
