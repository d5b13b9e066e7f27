"""The station catalogue after complete and broken scans, on made-up pages."""

from __future__ import annotations

import datetime as dt

from airledger.plans.catalog import catalog_refresh, current_stations, scan_outcomes

SCHEMA = (
    "page_id long, scan_id long, provider_id long, page int, fetched_at timestamp, error string, "
    "results array<struct<id:bigint,name:string,locality:string,country_id:int>>"
)
AT = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def page(page_id: int, provider: int, scan: int, number: int, stations: str | None, error: str | None = None) -> tuple:
    """A made-up page; each letter is a station named after it and its scan."""
    records = None if stations is None else [(ord(s), f"{s}{scan}", "Town", 7) if s != "-" else (None, "?", None, 7) for s in stations]
    return (page_id, scan, provider, number, AT, error, records)


PAGES = [
    # Provider 1: complete, broken, complete without c, then broken on its second page.
    page(1, 1, 1, 1, "ab"), page(2, 1, 1, 2, "c"), page(3, 1, 1, 3, ""),
    page(4, 1, 3, 1, "d"), page(5, 1, 3, 2, None, "reset"),
    page(6, 1, 5, 1, "ab-"), page(7, 1, 5, 2, ""), page(8, 1, 5, 3, "x"),
    page(9, 1, 7, 1, "be"), page(10, 1, 7, 2, None, "timeout"), page(11, 1, 7, 3, "y"),
    # Provider 2 has only broken scans; one has no last page. Provider 3 ends with an empty scan.
    page(12, 2, 2, 1, "a"), page(13, 2, 4, 1, "b"), page(14, 2, 4, 2, "b"),
    page(15, 3, 1, 1, "a"), page(16, 3, 1, 2, ""), page(17, 3, 2, 1, ""),
]


def test_complete_scans_replace_and_broken_ones_add(spark):
    pages = spark.createDataFrame(PAGES, SCHEMA)
    outcomes = scan_outcomes(pages)
    broken = {(r.provider_id, r.scan_id): (r.page, r.error) for r in outcomes.filter("NOT complete").collect()}
    assert broken == {(1, 3): (2, "reset"), (1, 7): (2, "timeout"), (2, 2): (1, None), (2, 4): (2, None)}
    got = {(r.provider_id, r.name, r.last_scan) for r in current_stations(pages, outcomes).collect()}
    assert got == {(1, "a5", 5), (1, "b7", 7), (1, "e7", 7), (2, "a2", 2), (2, "b4", 4)}
