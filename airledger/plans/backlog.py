"""Read long station histories to their end in passes of a limited number of pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airledger.operators.readings import accepted_readings, classify_records
from airledger.schemas import MAX_PAGES
from airledger.session import maybe_broadcast, new_work_folder, read_table, use_utc
from airledger.sources.pages import FETCH, is_stop_page, page_records


def page_passes(pages: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """The pass that reads each usable page, and how many pages that pass leaves.

    Usable pages of a fetch end before its first failed or empty one. Only
    page numbers and record counts are shuffled, never the records.
    """
    fetch = Window.partitionBy(*FETCH)
    in_order = fetch.orderBy("page", "page_id")
    narrow = pages.select(
        "page_id", *FETCH, "page", F.size("results").alias("records"), is_stop_page().alias("stop")
    )
    usable = narrow.withColumn("stopped", F.max("stop").over(in_order)).filter(~F.col("stopped"))
    placed = usable.withColumn("place", F.row_number().over(in_order)).withColumn(
        "total", F.count(F.lit(1)).over(fetch)
    )
    number = F.ceil(F.col("place") / max_pages).cast("int")
    left = F.greatest(F.lit(0), F.col("total") - number * max_pages).cast("int")
    return placed.select(
        "page_id", *FETCH, "page", number.alias("pass"), "records", left.alias("pages_left")
    )


def with_pass(pages: DataFrame, passes: DataFrame) -> DataFrame:
    """Add to each usable page the pass that reads it.

    A pass reads a stretch of a fetch's pages, so one row for each stretch is
    joined where the pages are read, and their records stay in place.
    """
    place = F.struct("page", "page_id")
    stretches = passes.groupBy(*[F.col(c).alias(f"_{c}") for c in FETCH], "pass").agg(
        F.min(place).alias("_first"), F.max(place).alias("_last")
    )
    inside = F.struct(pages["page"], pages["page_id"]).between(F.col("_first"), F.col("_last"))
    for column in FETCH:
        inside &= pages[column] == F.col(f"_{column}")
    return pages.join(maybe_broadcast(stretches), inside).select(*[pages[c] for c in pages.columns], "pass")


def unfinished_fetches(passes: DataFrame) -> DataFrame:
    """Fetches that the first pass leaves unfinished, with the number of pages left."""
    return passes.filter("pass = 1 AND pages_left > 0").select(*FETCH, "pages_left").distinct()


def ingest_page_cap(
    spark: SparkSession, tables_dir: str, max_pages: int = MAX_PAGES, path: str | None = None
) -> DataFrame:
    """Store the accepted records of every pass and return the pages with their passes.

    Writes three tables under ``path``: ``passes``, ``readings`` (partitioned
    by pass; together they equal one read without a cap) and ``unfinished``.
    """
    use_utc(spark)
    path = path or new_work_folder(spark, "backlog")
    pages = read_table(spark, tables_dir, "backlog_pages")
    page_passes(pages, max_pages).write.parquet(f"{path}/passes")
    passes = spark.read.parquet(f"{path}/passes")
    unfinished_fetches(passes).write.parquet(f"{path}/unfinished")
    read = page_records(with_pass(pages, passes), "pass")
    accepted_readings(classify_records(read)).drop("record").write.partitionBy("pass").parquet(f"{path}/readings")
    return passes


INGEST_PAGE_CAP = """
WITH pages AS (
  SELECT *, max(error IS NOT NULL OR coalesce(len(results), 0) = 0)
    OVER (PARTITION BY run_id, station_id ORDER BY page, page_id ROWS UNBOUNDED PRECEDING) AS stopped
  FROM backlog_pages
),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY run_id, station_id ORDER BY page, page_id) AS place,
         count(*) OVER (PARTITION BY run_id, station_id) AS total
  FROM pages WHERE NOT stopped
)
SELECT page_id, run_id, station_id, page, (place - 1) // 50 + 1 AS pass, len(results) AS records,
       greatest(0, total - ((place - 1) // 50 + 1) * 50) AS pages_left
FROM placed
"""
