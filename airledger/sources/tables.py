"""Keyed tables of files with upsert.

Files (Parquet by default, or another format of Spark such as ORC) have no
MERGE, so an upsert is expressed with DataFrames: read the stored partitions that the batch touches, union them with the batch, keep one
row per key with a window, and write the result back with dynamic partition
overwrite, which replaces exactly the partitions present in the output and
leaves every other partition untouched. Tables are partitioned by a day that
is a function of the key, so a key never moves between partitions.

Winners are chosen by ordering columns stored with each row (for readings:
their arrival order), not by the order in which batches are applied. Replaying
a batch, or applying batches in any split, therefore gives the same table.

Limits: one writer per table at a time, and the commit of several partitions
is not atomic if the Spark driver itself dies in the middle of it (executor
loss is harmless: tasks write to staging files and are retried).
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airledger import schemas
from airledger.operators.keyed import latest_per_key
from airledger.sources import fs

PARTITION = "day"
BUCKET = "bucket"


@dataclass(frozen=True)
class KeyedTable:
    """A table of files with a primary key, partitioned by day (and optionally bucket).

    With ``buckets`` > 1 each day is split further by a hash of ``bucket_by``
    (a key column), so a batch that touches few stations of a day rewrites only
    their buckets of that day instead of the whole day.
    """

    path: str
    schema: T.StructType
    key: tuple[str, ...]
    # Ordering that puts the winning row of a key first.
    order: Callable[[], list[Column]]
    # The partition day of a row, computed from key columns.
    day_of: Callable[[], Column]
    # Columns that rows are clustered by inside each file, ascending ...
    cluster: tuple[str, ...] = field(default=())
    # ... then these, descending (newest first).
    cluster_desc: tuple[str, ...] = field(default=())
    buckets: int = 1
    bucket_by: str = "station_id"
    # Name of the partition column that ``day_of`` fills.
    partition: str = PARTITION
    # Spark's name of the storage format, and its read and write options.
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def partition_columns(self) -> list[str]:
        return [self.partition, BUCKET] if self.buckets > 1 else [self.partition]

    def read_schema(self) -> T.StructType:
        fields = list(self.schema.fields)
        if self.partition not in self.columns:
            fields.append(T.StructField(self.partition, T.DateType()))
        if self.buckets > 1:
            fields.append(T.StructField(BUCKET, T.IntegerType()))
        return T.StructType(fields)

    def exists(self, spark: SparkSession) -> bool:
        return fs.exists(spark, self.path)

    def read(self, spark: SparkSession, parts: Sequence | None = None) -> DataFrame:
        """The stored rows; with ``parts``, only those partitions are scanned.

        ``parts`` holds days (every bucket of them), or (day, bucket) pairs.
        """
        df = spark.read.format(self.format).options(**self.options).schema(self.read_schema()).load(self.path)
        if parts is None:
            return df
        parts = list(parts)
        if self.buckets == 1 or not all(isinstance(p, tuple) for p in parts):
            return df.filter(F.col(self.partition).isin([p[0] if isinstance(p, tuple) else p for p in parts]))
        names = [f"{d.isoformat()}/{b}" for d, b in parts]
        return df.filter(F.concat_ws("/", *self.partition_columns).isin(names))

    def read_station(self, spark: SparkSession, station: str, parts: Sequence) -> DataFrame:
        """One station's rows in the partitions ``parts``; only its own buckets are scanned."""
        rows = self.read(spark, parts).filter(F.col("station_id") == station)
        if self.buckets > 1 and self.bucket_by == "station_id":
            rows = rows.filter(F.col(BUCKET) == F.pmod(F.xxhash64(F.lit(station)), F.lit(self.buckets)).cast("int"))
        return rows

    def has_rows(self, spark: SparkSession) -> bool:
        return fs.has_data_files(spark, self.path)

    def create(self, spark: SparkSession, rows: DataFrame | None = None) -> None:
        """Create the table at a new path, optionally with initial rows.

        Several rows of one key collapse to the winner. An existing table is
        never replaced: creating over one raises an error.
        """
        if fs.exists(spark, self.path):
            raise FileExistsError(f"a table already exists at {self.path}")
        if rows is None:
            fs.mkdirs(spark, self.path)
            return
        rows = rows.select(*self.columns)
        self._write(latest_per_key(rows, self.key, self.order()), mode="errorifexists", dynamic=False)

    def _with_partition(self, df: DataFrame) -> DataFrame:
        if self.partition not in df.columns:
            df = df.withColumn(self.partition, self.day_of())
        if self.buckets > 1 and BUCKET not in df.columns:
            df = df.withColumn(
                BUCKET, F.pmod(F.xxhash64(self.bucket_by), F.lit(self.buckets)).cast("int")
            )
        return df

    def _touched(self, df: DataFrame) -> list[tuple]:
        # One row per touched partition: bounded by days x buckets, never by rows.
        return [tuple(r) for r in df.select(*self.partition_columns).distinct().collect()]

    def upsert(self, spark: SparkSession, batch: DataFrame, prefer_new: bool = False) -> list:
        """Merge ``batch`` into the table and return the touched partitions.

        Without ``prefer_new`` the winner of a key is chosen by ``order`` over
        stored and new rows together. With it, any new row replaces the stored
        row of its key, and ``order`` only chooses among new rows.
        """
        batch = self._with_partition(batch.select(*self.columns))
        parts = self._touched(batch)
        if not parts:
            return []
        if not self.exists(spark):
            fs.mkdirs(spark, self.path)
        order = self.order()
        if self.has_rows(spark):
            stored = self.read(spark, parts).withColumn("_new", F.lit(0))
            fresh = batch.withColumn("_new", F.lit(1))
            order = [F.col("_new").desc(), *order] if prefer_new else [*order, F.col("_new").desc()]
            merged = latest_per_key(stored.unionByName(fresh), self.key, order).drop("_new")
        else:
            merged = latest_per_key(batch, self.key, order)
        self._write(merged, mode="overwrite", dynamic=True)
        return parts

    def replace_where(self, spark: SparkSession, condition: Column, rows: DataFrame) -> list:
        """Delete stored rows matching ``condition`` and insert ``rows`` instead.

        ``condition`` must hold for every new row. Only partitions holding a
        deleted or a new row are rewritten.
        """
        rows = self._with_partition(rows.select(*self.columns))
        if not self.exists(spark):
            fs.mkdirs(spark, self.path)
        cols = self.partition_columns
        old = self.read(spark).filter(condition).select(*cols)
        parts = [tuple(r) for r in old.union(rows.select(*cols)).distinct().collect()]
        if not parts:
            return []
        kept = self.read(spark, parts).filter(~F.coalesce(condition, F.lit(False)))
        left = kept.unionByName(latest_per_key(rows, self.key, self.order()))
        filled = set(self._touched(left))
        self._write(left, mode="overwrite", dynamic=True)
        # Dynamic overwrite leaves a partition as it was when no row goes there.
        for part in parts:
            if part not in filled:
                self._empty(spark, part)
        return parts

    def _empty(self, spark: SparkSession, part: tuple) -> None:
        """Overwrite one partition with a file that holds no rows."""
        stored = [f for f in self.read_schema().fields if f.name not in self.partition_columns]
        folder = "/".join(f"{name}={value}" for name, value in zip(self.partition_columns, part))
        nothing = spark.createDataFrame([], T.StructType(stored))
        nothing.write.format(self.format).options(**self.options).mode("overwrite").save(f"{self.path}/{folder}")

    def _write(self, df: DataFrame, mode: str, dynamic: bool) -> None:
        df = self._with_partition(df).select(*self.read_schema().fieldNames())
        # Range partitioning keeps each output task on a contiguous run of days,
        # so a write produces few, evenly sized files per day. The task count is
        # fixed to the session's shuffle partitions: left to adaptive execution,
        # a small batch spread over many days would be coalesced into a single
        # task that writes every day's file one after another.
        writers = _writer_count(df.sparkSession)
        # The newest-first columns take part, so one busy station's day can be split too.
        df = df.repartitionByRange(
            writers, *self.partition_columns, *self.cluster, *self.cluster_desc
        )
        df = df.sortWithinPartitions(
            *self.partition_columns, *self.cluster, *[F.col(c).desc() for c in self.cluster_desc]
        )
        writer = df.write.format(self.format).options(**self.options).mode(mode)
        if dynamic:
            writer = writer.option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(*self.partition_columns).save(self.path)


def _writer_count(spark: SparkSession) -> int:
    # Without a default of ours: Spark checks that as a value and refuses any but a number.
    setting = spark.conf.get("spark.sql.shuffle.partitions")
    return int(setting) if str(setting).isdigit() else spark.sparkContext.defaultParallelism


def measurements_table(
    path: str,
    key: Sequence[str] = schemas.MEASUREMENT_KEY,
    order: Sequence[str] = ("seq",),
    order_types: Sequence[T.DataType] | None = None,
    buckets: int = 1,
) -> KeyedTable:
    """The keyed readings table; ``order`` names the stored arrival-order columns.

    The latest arrival wins. Rows are partitioned by their UTC measuring day
    (and, with ``buckets`` > 1, by a hash bucket of the station) and clustered
    by station, newest first. Choose buckets so that one day's bucket is about
    a gigabyte: late readings of one station then rewrite only its bucket.
    """
    order_types = order_types or [T.LongType()] * len(order)
    fields = list(schemas.MEASUREMENTS.fields) + [
        T.StructField(c, t) for c, t in zip(order, order_types)
    ]
    return KeyedTable(
        path=path,
        schema=T.StructType(fields),
        key=tuple(key),
        order=lambda: [F.col(c).desc() for c in order],
        day_of=lambda: F.to_date(F.col("measure_date")),
        cluster=("station_id",),
        cluster_desc=("measure_date",),
        buckets=buckets,
    )


def greatest_name_and_unit_first() -> list[Column]:
    """Order that puts the greatest (name, unit) first, nulls lowest."""
    return [F.col("name").desc_nulls_last(), F.col("unit").desc_nulls_last()]


def daily_table(path: str) -> KeyedTable:
    """The daily-means table, keyed by station, pollutant and day, partitioned by month.

    A day holds few means at any scale, so daily partitions would be tiny files.

    Among several candidate rows of one key the greatest (name, unit) wins,
    nulls lowest.
    """
    return KeyedTable(
        path=path,
        schema=schemas.DAILY,
        key=schemas.DAILY_KEY,
        order=greatest_name_and_unit_first,
        day_of=lambda: F.trunc("day", "month"),
        cluster=("station_id", "parameter"),
        partition="month",
    )


def quarantine_table(path: str) -> KeyedTable:
    """Rejected page records, keyed by page and position within the page."""
    schema = T.StructType(
        [
            T.StructField("page_id", T.LongType()),
            T.StructField("position", T.IntegerType()),
            T.StructField("run_id", T.LongType()),
            T.StructField("station_id", T.StringType()),
            T.StructField("fetched_at", T.TimestampType()),
            T.StructField("raw", T.StringType()),
            T.StructField("reason", T.StringType()),
        ]
    )
    return KeyedTable(
        path=path,
        schema=schema,
        key=("page_id", "position"),
        order=lambda: [F.col("fetched_at").desc()],
        day_of=lambda: F.to_date(F.col("fetched_at")),
        cluster=("page_id", "position"),
    )
