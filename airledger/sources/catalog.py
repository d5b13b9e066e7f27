"""The station catalogue, as scanned page by page from the monitoring service."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger import schemas

CATALOG_COLUMNS = ["id", "name", "locality", "country_id", "page"]


def catalog_records(catalog: DataFrame, countries: Iterable[int] | None = None) -> DataFrame:
    """Flat catalogue records of every scanned page, pages concatenated.

    A station seen on two pages yields two rows; nothing is trimmed, re-cased
    or de-duplicated. ``countries`` restricts the scan to those country ids.
    """
    df = catalog
    if countries is not None:
        df = df.filter(F.col("country_id").isin(list(countries)))
    return df.select(*CATALOG_COLUMNS)


def select_stations(
    catalog: DataFrame,
    country: int = schemas.DEFAULT_COUNTRY,
    towns: Iterable[str] = schemas.DEFAULT_TOWNS,
) -> DataFrame:
    """Catalogue rows of one country whose locality is exactly one of ``towns``.

    The match is exact: case, accents and surrounding spaces all count, and a
    null locality never matches. Repeated records are kept. Returns id, name.
    """
    return catalog.filter(
        (F.col("country_id") == F.lit(country)) & F.col("locality").isin(list(towns))
    ).select("id", "name")


def latest_catalog_record(catalog: DataFrame) -> DataFrame:
    """One catalogue row per station id: the one on the last page, then last scanned."""
    return (
        catalog.groupBy("id")
        .agg(F.max_by(F.struct(*catalog.columns), F.struct("page", "scanned_at")).alias("r"))
        .select("r.*")
    )
