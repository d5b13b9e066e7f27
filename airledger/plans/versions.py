"""What the daily table said after each morning's aggregation, rebuilt from landed rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airledger import schemas
from airledger.operators.keyed import latest_per_key
from airledger.plans.measurements import storable
from airledger.session import read_table, use_utc

# The aggregation runs every day at this hour, UTC.
RUN_HOUR = 4
# A mean that differs by less than this part of it is the same mean.
TOLERANCE = 1e-6

KEY = list(schemas.DAILY_KEY)
GROUP = [*KEY, "name", "unit"]


def first_run_after(time: str, hour: int = RUN_HOUR) -> Column:
    """The first daily run that starts later than ``time``."""
    return F.expr(f"date_trunc('DAY', {time} - INTERVAL {hour} HOUR) + INTERVAL 1 DAY + INTERVAL {hour} HOUR")


def mean_changes(landed: DataFrame, lo: float = schemas.VALID_MIN, hi: float = schemas.VALID_MAX) -> DataFrame:
    """By how much each run changes the sum and the number of plausible readings behind a mean.

    Between two runs, the last write of each reading counts. It replaces what
    earlier runs knew unless they already knew a later one. ``nonzero`` counts
    readings above zero, so that a mean of zeros is known to be exactly zero.

    Rows are shuffled once, by the key of their mean: every later step, those of
    ``means_by_run`` and ``versions`` included, groups by that key and more. A
    key holds one day of one sensor, however long the history is.
    """
    reading = [*KEY, "measure_date"]
    rows = storable(landed).select(
        "seq",
        first_run_after("fetched_at").alias("run"),
        F.to_date("measure_date").alias("day"),
        *schemas.MEASUREMENT_COLUMNS,
    )
    last = latest_per_key(rows.repartition(*KEY), [*reading, "run"], [F.col("seq").desc()])
    by_run = Window.partitionBy(*reading).orderBy("run")
    known = F.max("seq").over(by_run.rowsBetween(Window.unboundedPreceding, -1))
    writes = last.withColumn("known", known).filter("known IS NULL OR seq > known")
    content = F.struct("name", "unit", "value")
    writes = writes.select(*reading, "run", content.alias("new"), F.lag(content).over(by_run).alias("old"))
    sides = F.array(F.struct(F.lit(1).alias("sign"), F.col("new").alias("of")), F.struct(F.lit(-1).alias("sign"), F.col("old").alias("of")))
    parts = writes.select(*KEY, "run", F.inline(sides))
    value, sign = F.col("of.value").cast("double"), F.col("sign")
    return (
        parts.filter((value >= lo) & (value <= hi))
        .groupBy(*KEY, F.col("of.name").alias("name"), F.col("of.unit").alias("unit"), "run")
        .agg(
            F.sum(sign * value).alias("total"),
            F.sum(sign).alias("n"),
            F.sum(F.when(value > 0, sign).otherwise(0)).alias("nonzero"),
        )
    )


def means_by_run(changes: DataFrame) -> DataFrame:
    """Each key's mean after every run that changed one of its readings.

    A day's readings may carry several names or units. Each such group then
    has a mean of its own, and the greatest (name, unit) counts.
    """
    change = F.struct("name", "unit", "total", "n", "nonzero")
    groups = F.collect_set(F.struct("name", "unit")).over(Window.partitionBy(*KEY))
    first = F.row_number().over(Window.partitionBy(*KEY, "run").orderBy("name", "unit")) == 1
    known = changes.select(*KEY, "run", change.alias("change"), groups.alias("groups"), first.alias("first"))
    # Each run also gets a change by nothing for every group, so that all have a mean then.
    nothing = F.transform(
        "groups",
        lambda g: F.struct(
            g["name"].alias("name"),
            g["unit"].alias("unit"),
            F.lit(0.0).alias("total"),
            F.lit(0).cast("long").alias("n"),
            F.lit(0).cast("long").alias("nonzero"),
        ),
    )
    own = F.array("change")
    every = known.select(*KEY, "run", F.inline(F.when(F.col("first"), F.concat(own, nothing)).otherwise(own)))
    steps = every.groupBy(*GROUP, "run").agg(*[F.sum(c).alias(c) for c in ("total", "n", "nonzero")])
    so_far = Window.partitionBy(*GROUP).orderBy("run").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total, n, nonzero = (F.sum(c).over(so_far).alias(c) for c in ("total", "n", "nonzero"))
    mean = F.when(F.col("nonzero") == 0, 0.0).otherwise(F.col("total") / F.col("n")).cast("float")
    return (
        steps.select(*GROUP, "run", total, n, nonzero)
        .filter("n > 0")
        .groupBy(*KEY, "run")
        .agg(F.max(F.struct("name", "unit", mean.alias("avg_value"))).alias("mean"))
    )


def versions(means: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """The successive versions of each key: a mean counts as new when it differs from the version in force.

    A key's means are folded in the order of their runs; there is at most one a
    day, so the list is bounded by the calendar.
    """
    mean = F.struct("run", "mean.name", "mean.unit", "mean.avg_value")
    listed = means.groupBy(*KEY).agg(F.array_sort(F.collect_list(mean)).alias("means"))

    def add(kept: Column, new: Column) -> Column:
        old = F.element_at(kept, -1)
        before, after = old["avg_value"].cast("double"), new["avg_value"].cast("double")
        same = (
            old["name"].eqNullSafe(new["name"])
            & old["unit"].eqNullSafe(new["unit"])
            & (F.abs(after - before) <= F.abs(before) * tolerance)
        )
        return F.when(same, kept).otherwise(F.concat(kept, F.array(new)))

    kept = F.aggregate(F.slice("means", 2, F.size("means")), F.slice("means", 1, 1), add)
    numbered = listed.select(*KEY, kept.alias("kept")).select(*KEY, "kept", F.posexplode("kept").alias("place", "of"))
    return numbered.select(
        "station_id",
        "parameter",
        "day",
        (F.col("place") + 1).alias("version"),
        F.col("of.run").alias("valid_from"),
        F.get("kept", F.col("place") + 1)["run"].alias("valid_to"),
        "of.name",
        "of.unit",
        "of.avg_value",
    )


def daily_mean_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every daily mean, with the runs between which it was in force."""
    use_utc(spark)
    return versions(means_by_run(mean_changes(read_table(spark, tables_dir, "landed_readings"))))
