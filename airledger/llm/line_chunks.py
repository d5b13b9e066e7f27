"""Remove multi-line passages that repeat across a corpus.

Every two neighbouring lines are hashed. Where such a hash is found again, its
neighbours tell how far the passage goes: hashes that stand between the same
two everywhere belong to one passage, any other is a passage of its own. All
places of a passage thus begin and end at the same lines, whatever surrounds
them. Of passages that are equal byte for byte, the first stays and later ones
are removed, so that each line stays at the first place it has in the corpus.
Blank lines belong to the line before them and are not compared. Everything
runs in Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.llm.tables import stored, unused_names
from airledger.session import maybe_broadcast, read_table

# A line feed before a line that is not blank.
LINE_START = r"\n(?=[^\S\n]*\S)"


def _bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and use it in ``body``."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def line_chunks(text: Column) -> Column:
    """The text as an array of its lines (number, body), each with the blank lines after it.

    Joined by line feeds they are the text.
    """
    return F.transform(
        F.split(text, LINE_START, -1), lambda body, k: F.struct(k.alias("number"), body.alias("body"))
    )


def _line(chunk: Column) -> Column:
    return F.substring_index(chunk["body"], "\n", 1)


def _line_pairs(text: Column) -> Column:
    """Neighbouring lines as an array of (number of the first, hash of both, hash of the lines around)."""

    def pairs(hashes: Column) -> Column:
        def pair(line: Column, k: Column) -> Column:
            both = F.xxhash64(line, F.get(hashes, k + 1))
            around = F.xxhash64(F.get(hashes, k - 1), F.get(hashes, k + 2), k == 0, k + 2 == F.size(hashes))
            return F.struct(k.alias("number"), both.alias("pair"), around.alias("around"))

        return F.slice(F.transform(hashes, pair), 1, F.greatest(F.size(hashes) - 1, F.lit(0)))

    # Only the first line can be blank.
    lines = F.filter(line_chunks(text), lambda c: c["body"].rlike(r"\S"))
    return _bound(F.transform(lines, lambda c: F.xxhash64(_line(c))), pairs)


def _passages(found: Column) -> Column:
    """Sorted places (number, alone) of repeated pairs as an array of passages (first, last line)."""

    def edges(places: Column, step: int) -> Column:
        def is_edge(place: Column, k: Column) -> Column:
            other = F.get(places, k + step)
            joined = ~place["alone"] & ~other["alone"] & (other["number"] == place["number"] + step)
            return ~F.coalesce(joined, F.lit(False))

        return F.filter(places, is_edge)

    return _bound(
        found,
        lambda places: F.zip_with(
            edges(places, -1),
            edges(places, 1),
            lambda a, b: F.struct(a["number"].alias("first"), (b["number"] + 1).alias("last")),
        ),
    )


def repeated_chunks(docs: DataFrame) -> DataFrame:
    """Passages to remove: (doc_id, text_hash, passages) for each document that repeats earlier ones.

    A passage is given by its first and last line, counted without a blank
    start. The first occurrence, by doc_id and position, is not listed.
    """
    named = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    pairs = named.select("doc_id", "text_hash", F.inline(_line_pairs(F.col("text"))))
    often = pairs.groupBy("pair").agg(
        F.count(F.lit(1)).alias("n"), (F.min("around") != F.max("around")).alias("alone")
    )
    often = stored(often.filter("n > 1").select("pair", "alone"), "repeated-pairs")
    places = pairs.join(maybe_broadcast(often), "pair").groupBy("doc_id", "text_hash")
    found = places.agg(
        _passages(F.sort_array(F.collect_set(F.struct("number", "alone")))).alias("passages")
    )
    found = maybe_broadcast(stored(found, "repeated-places")).withColumnsRenamed(
        {"doc_id": "_of", "text_hash": "_hash"}
    )
    same = named["doc_id"].eqNullSafe(found["_of"]) & (named["text_hash"] == found["_hash"])

    def bodies(lines: Column) -> Column:
        def body(p: Column) -> Column:
            return F.array_join(F.slice(lines, p["first"] + 1, p["last"] - p["first"] + 1), "\n")

        return F.transform(F.col("passages"), lambda p: F.struct(p.alias("passage"), body(p).alias("body")))

    lines = F.transform(F.filter(line_chunks(F.col("text")), lambda c: c["body"].rlike(r"\S")), _line)
    maybe = named.join(found, same).select("doc_id", "text_hash", F.inline(_bound(lines, bodies)))
    maybe = stored(maybe.withColumn("body_hash", F.xxhash64("body")), "repeated-lines")
    place = F.struct("doc_id", "text_hash", "passage")
    # Grouping by the body compares bytes, so equal hashes alone remove nothing.
    first = maybe.groupBy("body_hash", "body").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n"))
    first = first.filter("n > 1").select("body_hash", "body", "first")
    later = maybe.join(first, ["body_hash", "body"]).filter(~place.eqNullSafe(F.col("first")))
    return later.groupBy("doc_id", "text_hash").agg(F.collect_set("passage").alias("passages"))


def _cleaned(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with the passages to remove attached, and the name of that column."""
    of, text_hash, removed = unused_names(docs, "of", "text_hash", "removed")
    listed = stored(repeated_chunks(docs.select("doc_id", "text")), "removed-lines")
    listed = maybe_broadcast(listed.toDF(of, text_hash, removed))
    same = docs["doc_id"].eqNullSafe(listed[of]) & (F.xxhash64(docs["text"]) == listed[text_hash])
    return docs.join(listed, same, "left").drop(of, text_hash), removed


def _remaining(text: Column, removed: Column) -> Column:
    def kept(chunks: Column) -> Column:
        blank_start = F.when(F.get(chunks, F.lit(0))["body"].rlike(r"\S"), 0).otherwise(1)
        numbers = F.flatten(
            F.transform(removed, lambda p: F.sequence(p["first"] + blank_start, p["last"] + blank_start))
        )
        left = F.array_except(F.sequence(F.lit(0), F.size(chunks) - 1), numbers)
        return F.array_join(F.transform(left, lambda k: F.get(chunks, k)["body"]), "\n")

    return F.when(removed.isNull(), text).otherwise(_bound(line_chunks(text), kept))


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """The documents (doc_id, text, any other columns) without repeated passages.

    Documents of which nothing is left but white space are dropped; null and
    empty texts stay as they are. Rows that repeat both id and text count as
    one document.
    """
    cleaned, removed = _cleaned(docs)
    cleaned = cleaned.withColumn("text", _remaining(F.col("text"), F.col(removed)))
    left = F.col(removed).isNull() | F.col("text").rlike(r"\S")
    return cleaned.filter(left).select(*[F.col(f"`{c}`") for c in docs.columns])


def line_deduplication(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row of ``documents`` with its remaining text and the number of removed passages."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    cleaned, removed = _cleaned(docs)
    return cleaned.select(
        "doc_id",
        F.coalesce(F.size(removed), F.lit(0)).alias("n_removed_chunks"),
        _remaining(F.col("text"), F.col(removed)).alias("text"),
    )
