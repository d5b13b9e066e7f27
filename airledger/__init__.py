"""airledger: air-quality monitoring pipelines on Spark.

Selects monitoring stations from a catalogue, ingests their paged readings
with a cursor per station, quarantines malformed records, upserts the rest
into keyed Parquet tables, filters implausible values, computes daily means
per station and pollutant, and builds chart-ready report series alongside
health guideline levels. Every job is a DataFrame or Structured Streaming
plan; nothing is pulled through the driver except small control lists.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
