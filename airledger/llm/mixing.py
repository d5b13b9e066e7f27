"""Mix document sources towards target weights by weighted fair queueing.

The documents of a source are shuffled by a hash and queue up. A document's
virtual finish time is the number of words its source has delivered once it is
through, divided by the source's target. Sorted by that time over all sources,
the documents form one stream in which every source advances in proportion to
its target; at time 1 the word budget is spent and the stream ends. A source
whose target exceeds its size queues its documents once more. Whole documents
rarely end exactly at a target: where a long one does not fit any more, the
shorter ones behind it move up, and last the one that fills the gap best.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airledger.llm.tables import stored, unused_names
from airledger.session import maybe_broadcast, read_table

WEIGHTS = (3.0, 1.0, 2.0)
# Words the mix holds, as a multiple of all words.
BUDGET = 1.5
# How often a document may appear in the mix.
MAX_REPEATS = 2
# Each source's queue is summed up in this many parts, so no task orders a whole source.
QUEUE_PARTS_BITS = 12
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(
    sources: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    budget: float = BUDGET,
    max_repeats: int = MAX_REPEATS,
) -> DataFrame:
    """Target words per source, from (source, source_size).

    Sources in code point order, null last, take the weights in turn and share
    ``budget`` times all words. No target exceeds ``max_repeats`` times its
    source; what is cut off goes to the others by weight. Sorting sources by
    the level at which they fill up gives the final shares in one pass. The
    windows hold one row per source.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    everything = Window.partitionBy()
    ranked = (
        sources.withColumn("weight", F.get(cycle, place % len(weights)))
        .withColumn("most", F.col("source_size") * float(max_repeats))
        .withColumn("fills_at", F.col("most") / F.col("weight"))
    )
    by_level = Window.orderBy("fills_at", F.col("source").asc_nulls_last())
    earlier = by_level.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) * float(budget) - F.coalesce(
        F.sum("most").over(earlier), F.lit(0.0)
    )
    levels = ranked.withColumn("level", left / F.sum("weight").over(onwards))
    open_ = F.col("fills_at") > F.col("level")
    shared = F.max(F.when(open_, F.col("level"))).over(everything)
    return levels.withColumn(
        "target", F.when(open_, shared * F.col("weight")).otherwise(F.col("most"))
    ).select("source", "source_size", "target")


def queue_positions(sizes: DataFrame) -> DataFrame:
    """Words queued before each document of its source (``before``), from (source, turn, size).

    Parts of a queue are summed first, then documents inside each part, so a
    source with most of the rows is still spread over many tasks.
    """
    cut = sizes.withColumn("part", F.shiftright("turn", 64 - QUEUE_PARTS_BITS))
    parts = cut.groupBy("source", "part").agg(F.sum("size").alias("part_size"))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(
        F.col("source").alias("part_source"),
        F.col("part").alias("part_number"),
        F.coalesce(F.sum("part_size").over(earlier), F.lit(0)).alias("part_start"),
    )
    inside = (
        Window.partitionBy("source", "part")
        .orderBy("turn", "doc_id", "size")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    within = cut.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    same = F.col("source").eqNullSafe(F.col("part_source")) & (F.col("part") == F.col("part_number"))
    return within.join(parts, same).withColumn("before", F.col("part_start") + F.col("inside")).drop(
        "part", "part_source", "part_number", "part_start", "inside"
    )


def mix_documents(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    budget: float = BUDGET,
    max_repeats: int = MAX_REPEATS,
    seed: int = 17,
) -> DataFrame:
    """How often each document (doc_id, source, text) appears in the mix.

    Returns doc_id, size, source_size, target, copies, taken (copies times
    size) and ``finish``, the virtual finish time of the first copy. A
    document without words is never taken. Rows are judged one by one, also
    when an id repeats; other columns are ignored.
    """
    sizes = stored(
        docs.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            F.col("source").cast("string").alias("source"),
            word_count(F.col("text")).alias("size"),
            F.xxhash64(F.lit(seed), "doc_id").alias("turn"),
            # Tells rows apart that repeat an id; the written table keeps it.
            F.monotonically_increasing_id().alias("row"),
        ),
        "mix-sizes",
    )
    sources = source_targets(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights, budget, max_repeats
    )
    sources = maybe_broadcast(sources.withColumnRenamed("source", "of_source"))
    queued = queue_positions(sizes).join(sources, F.col("source").eqNullSafe(F.col("of_source")))
    end = F.col("before") + F.col("size")
    in_time = [
        F.when(F.col("size") > 0, (end + F.col("source_size") * k <= F.col("target")).cast("int"))
        for k in range(max_repeats)
    ]
    taken = stored(
        queued.withColumn("copies", F.coalesce(sum(in_time[1:], in_time[0]), F.lit(0)))
        .withColumn("finish", F.try_divide(end.cast("double"), F.col("target")))
        .drop("of_source", "before"),
        "mix-queue",
    )
    taken = taken.join(_moved_up(taken, max_repeats), "row", "left").withColumn(
        "copies", F.col("copies") + F.coalesce("extra", F.lit(0))
    )
    taken = stored(taken.drop("extra"), "mix-queue")
    return taken.join(_fillers(taken, max_repeats), "row", "left").select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("copies") + F.coalesce(F.col("extra"), F.lit(0))).alias("copies"),
        ((F.col("copies") + F.coalesce(F.col("extra"), F.lit(0))) * F.col("size")).alias("taken"),
        "finish",
    )


def _free(taken: DataFrame, max_repeats: int) -> DataFrame:
    """Documents that may be taken once more, with the words their source lacks (``gap``)."""
    gaps = taken.groupBy("source").agg(
        (F.first("target") - F.sum(F.col("copies") * F.col("size"))).alias("gap")
    )
    gaps = maybe_broadcast(gaps.withColumnRenamed("source", "of_source"))
    free = taken.filter((F.col("copies") < max_repeats) & (F.col("size") > 0))
    return free.join(gaps, F.col("source").eqNullSafe(F.col("of_source")))


def _moved_up(taken: DataFrame, max_repeats: int) -> DataFrame:
    """Documents that queue on for what a document too long has left over."""
    short = _free(taken, max_repeats).filter(F.col("size") <= F.col("gap"))
    queued = queue_positions(short.select("source", "turn", "doc_id", "size", "gap", "row"))
    fitting = queued.filter(F.col("before") + F.col("size") <= F.col("gap"))
    return fitting.select("row", F.lit(1).alias("extra"))


def _fillers(taken: DataFrame, max_repeats: int) -> DataFrame:
    """Per source, the document whose one further copy brings the source nearest to its target."""
    miss = F.abs(F.col("gap") - F.col("size"))
    best = (
        _free(taken, max_repeats)
        .filter(miss < F.col("gap"))
        .groupBy("source")
        .agg(F.min_by("row", F.struct(miss, "turn", "doc_id", "row")).alias("row"))
    )
    return best.select("row", F.lit(1).alias("extra"))


def mixed_stream(docs: DataFrame, **options) -> DataFrame:
    """The mixed documents themselves, with all their columns, in order of virtual finish time.

    A document appears as often as the mix takes it. Rows that share an id
    appear as often as the most taken of them.
    """
    plan = mix_documents(docs, **options).filter("copies > 0")
    plan = plan.groupBy("doc_id").agg(
        F.max("copies").alias("copies"),
        F.min("finish").alias("finish"),
        F.first(F.col("source_size") / F.col("target")).alias("lap"),
    )
    mixed_id, mixed_finish = unused_names(docs, "mixed_id", "mixed_finish")
    plan = plan.withColumn("lap_number", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))).select(
        F.col("doc_id").alias(mixed_id),
        (F.col("finish") + F.col("lap_number") * F.col("lap")).alias(mixed_finish),
    )
    columns = [docs[f"`{c}`"] for c in docs.columns]
    return (
        docs.join(plan, docs["doc_id"].eqNullSafe(F.col(mixed_id)))
        .orderBy(mixed_finish, mixed_id)
        .select(*columns)
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the mix takes of every row of ``documents``."""
    mixed = mix_documents(read_table(spark, tables_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies")
