"""Session settings, working folders and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Dimension tables at or below this many rows are broadcast to every task.
BROADCAST_MAX_ROWS = 200_000
# ... unless they take more than this many bytes.
BROADCAST_MAX_BYTES = 64 << 20


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Stored times are UTC instants and days are UTC calendar days unless a job
    is given another zone explicitly, so the host's zone must never leak in.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder for intermediate tables and stream checkpoints.

    It is the session's checkpoint folder (``spark.checkpoint.dir``). When no
    folder is configured and Spark runs in local mode, a private folder is
    created and registered; on a cluster the setting is required.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="airledger-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one job run."""
    return f"{shared_folder(spark)}/airledger/{purpose}-{uuid.uuid4().hex[:12]}"


def _row_bytes(df: DataFrame) -> Column:
    """About how many bytes a row takes: text by its length, lists and the like by their JSON."""
    total = F.lit(8 * len(df.columns))
    for field in df.schema.fields:
        column = df[f"`{field.name}`"]
        if isinstance(field.dataType, (T.StringType, T.BinaryType)):
            total += F.coalesce(F.octet_length(column), F.lit(0))
        elif isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType)):
            total += F.coalesce(F.octet_length(F.to_json(F.struct(column.alias("c")))), F.lit(0))
    return total


def maybe_broadcast(
    df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, max_bytes: int = BROADCAST_MAX_BYTES
) -> DataFrame:
    """Mark ``df`` for broadcast only when it holds at most ``max_rows`` rows and ``max_bytes`` bytes.

    Meant for dimension tables (station lists, cursors) whose size is small
    but not fixed. Larger inputs are returned unmarked, so the join falls back
    to a shuffle join that adaptive execution may still convert at run time.
    """
    first = df.select(_row_bytes(df).alias("size")).limit(max_rows + 1)
    rows, size = first.agg(F.count(F.lit(1)), F.sum("size")).first()
    if rows <= max_rows and (size or 0) <= max_bytes:
        return F.broadcast(df)
    return df


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the source tables stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
