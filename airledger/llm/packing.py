"""Pack tokenized documents into as few fixed-size sequences as possible.

For packing, only a piece's length matters, and there are at most as many
lengths as a sequence has places. So a packing is written as patterns (which
lengths share a sequence) with the number of times each is used; its size does
not depend on the number of documents. A grouping genetic algorithm improves
such packings: a child takes whole well-filled patterns from one parent, keeps
what still fits of the other, and places the displaced lengths by best fit.
Islands evolve as separate Spark tasks and exchange their best packings.

Afterwards every document looks up its place: pieces of one length are
numbered in parallel, and the number falls into the range of one pattern.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airledger.llm.scan import text_slices
from airledger.llm.tables import stored
from airledger.llm.tokenizing import batch_tokenizer
from airledger.session import read_table

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
ISLANDS, EPOCHS, GENERATIONS, POPULATION = 6, 3, 6, 6
# Pieces of one length are numbered in so many parts, so no task numbers them all.
NUMBERING_PARTS = 1024

Packing = list[tuple[tuple[int, ...], int]]

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def tokenized_pieces(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Each document (doc_id, text) as pieces of at most ``size`` tokens, ids as a checksum.

    A document ends with ``END_OF_DOCUMENT``, so null and empty texts are one
    token long. Only longer documents are cut; their first piece is the short one.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = batch_tokenizer(tokenizer)
        for batch, texts in text_slices(batches):
            tokens, offsets = encoder.encode(texts)
            ids = np.full(len(tokens) + len(texts), END_OF_DOCUMENT, dtype="<u4")
            ids[np.arange(len(tokens)) + np.repeat(np.arange(len(texts)), np.diff(offsets))] = tokens
            first = offsets + np.arange(len(offsets))
            total = np.diff(first)
            pieces = -(-total // size)
            owner = np.repeat(np.arange(len(texts)), pieces)
            piece = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            short = (total - size * (pieces - 1))[owner]
            start = np.where(piece > 0, short + size * (piece - 1), 0)
            length = np.where(piece > 0, size, short)
            begin = first[owner] + start
            view = memoryview(ids).cast("B")
            crc = [zlib.crc32(view[4 * a: 4 * b]) for a, b in zip(begin.tolist(), (begin + length).tolist())]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").cast(pa.int64()).take(pa.array(owner)),
                    pa.array(piece.astype(np.int32)),
                    pa.array(start),
                    pa.array(length),
                    pa.array(crc, pa.int64()),
                ],
                names=["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return docs.select("doc_id", "text").mapInArrow(cut, PIECES)


def best_fit(left: np.ndarray, rng: np.random.Generator | None = None) -> Packing:
    """Fill sequences from ``left`` (pieces per length), longest first; uses ``left`` up.

    Each sequence takes one or two lengths that fill it exactly where it can,
    and the longest that fits otherwise. Every pattern is repeated until one
    of its lengths runs out.
    """
    size = len(left) - 1
    packing: Packing = []
    longest = size
    while True:
        while longest and not left[longest]:
            longest -= 1
        if not longest:
            return packing
        left[longest] -= 1
        pattern, space = [longest], size - longest
        while space:
            if left[space]:
                take = space
            else:
                there = left[1:space] > 0
                pairs = np.flatnonzero(there & there[::-1]) + 1
                if len(pairs):
                    take = int(pairs[-1] if rng is None else rng.choice(pairs))
                    if 2 * take == space and left[take] < 2:
                        take = 0
                else:
                    take = 0
                if not take:
                    fits = np.flatnonzero(there) + 1
                    if not len(fits):
                        break
                    take = int(fits[-1])
            left[take] -= 1
            pattern.append(take)
            space -= take
        lengths, used = np.unique(pattern, return_counts=True)
        more = int((left[lengths] // used).min())
        left[lengths] -= more * used
        packing.append((tuple(pattern), 1 + more))


def _cost(packing: Packing) -> tuple[int, float]:
    """Sequences used; among equals, packings with fuller and emptier sequences come first."""
    return sum(n for _, n in packing), -sum(n * sum(p) ** 2 for p, n in packing)


def cross(one: Packing, other: Packing, counts: np.ndarray, rng: np.random.Generator) -> Packing:
    """Inject well-filled patterns of ``one`` into ``other`` and best-fit what they displace."""
    size, left = len(counts) - 1, counts.copy()
    full = [g for g in one if sum(g[0]) == size and rng.random() < 0.5]
    child: Packing = []
    rest = sorted(other, key=lambda g: -sum(g[0]))
    for pattern, times in full + rest[: max(1, int(len(rest) * rng.uniform(0.5, 1)))]:
        lengths, used = np.unique(pattern, return_counts=True)
        times = min(times, int((left[lengths] // used).min()))
        if times:
            left[lengths] -= times * used
            child.append((pattern, times))
    return child + best_fit(left, rng)


def evolve(counts: np.ndarray, elites: list[Packing], seed: int) -> Packing:
    """One island's epoch: the best packing after some generations, starting from ``elites``."""
    rng = np.random.default_rng(seed)
    people = elites + [best_fit(counts.copy(), rng) for _ in range(POPULATION)]
    for _ in range(GENERATIONS):
        people = sorted(people, key=_cost)[:POPULATION]
        pairs = [rng.choice(len(people), 2, replace=len(people) < 2) for _ in range(POPULATION // 2)]
        people += [cross(people[a], people[b], counts, rng) for a, b in pairs]
    return min(people, key=_cost)


def pack_lengths(spark: SparkSession, counts: np.ndarray, islands: int = ISLANDS) -> Packing:
    """The best packing found for ``counts`` (pieces per length 0, 1, ... sequence size).

    Ends early when no packing can use fewer sequences.
    """
    size = len(counts) - 1
    bound = -(-int((counts * np.arange(size + 1)).sum()) // size)
    elites = [best_fit(counts.copy())]

    for epoch in range(EPOCHS):
        if _cost(elites[0])[0] <= bound:
            break

        def island(batches: Iterator[pa.RecordBatch], elites=elites, epoch=epoch) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for k in batch.column("id").to_pylist():
                    best = evolve(counts, elites, epoch * islands + k)
                    patterns, times = [list(p) for p, _ in best], [n for _, n in best]
                    yield pa.RecordBatch.from_pydict(
                        {"island": [k], "patterns": [patterns], "times": [times]},
                        schema=pa.schema(
                            [
                                ("island", pa.int64()),
                                ("patterns", pa.list_(pa.list_(pa.int32()))),
                                ("times", pa.list_(pa.int64())),
                            ]
                        ),
                    )

        found = spark.range(0, islands, 1, islands).mapInArrow(
            island, "island long, patterns array<array<int>>, times array<long>"
        )
        rows = sorted(found.collect(), key=lambda r: r["island"])
        migrants = [[(tuple(p), n) for p, n in zip(r["patterns"], r["times"])] for r in rows]
        elites = sorted(elites + migrants, key=_cost)[: POPULATION // 2]
    return elites[0]


def _slots(packing: Packing) -> list[tuple[int, int, int, int, int, int]]:
    """Per pattern and length: which numbers of that length it takes, and where they go.

    Rows are (length, from, to, per_sequence, first_sequence, offset).
    """
    used: dict[int, int] = {}
    slots, sequence = [], 0
    for pattern, times in packing:
        offset = 0
        for length in sorted(set(pattern), reverse=True):
            each = pattern.count(length)
            begin = used.get(length, 0)
            used[length] = begin + each * times
            slots.append((length, begin, used[length], each, sequence, offset))
            offset += each * length
        sequence += times
    return slots


def pack_pieces(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add sequence_id and offset to pieces (doc_id, piece, length, ...)."""
    spark = pieces.sparkSession
    counts = np.zeros(size + 1, dtype=np.int64)
    for row in pieces.groupBy("length").count().collect():  # at most one row per length
        counts[row["length"]] = row["count"]
    slots = spark.createDataFrame(
        _slots(pack_lengths(spark, counts)),
        "slot_length long, first long, last long, each long, sequence long, place long",
    )
    part = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(NUMBERING_PARTS))
    parted = pieces.withColumn("part", part)
    sums = parted.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(
        "length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")
    )
    inside = Window.partitionBy("length", "part").orderBy("doc_id", "piece")
    numbered = parted.withColumn("row", F.row_number().over(inside)).join(sums, ["length", "part"])
    numbered = numbered.withColumn("number", F.col("before") + F.col("row") - 1)
    # The slots are bounded by the lengths a sequence can hold, whatever the input.
    at = F.col("number") - F.col("first")
    placed = numbered.join(
        F.broadcast(slots),
        (F.col("length") == F.col("slot_length"))
        & (F.col("number") >= F.col("first"))
        & (F.col("number") < F.col("last")),
    )
    return placed.select(
        *pieces.columns,
        (F.col("sequence") + F.floor(at / F.col("each"))).alias("sequence_id"),
        (F.col("place") + F.pmod(at, F.col("each")) * F.col("length")).alias("offset"),
    )


def packed_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Pack every document (doc_id, text); rows that repeat an id are packed one by one.

    ``tokenizer`` is a vocabulary file that all executors can read; it defaults
    to the byte-level vocabulary in the folder named by TOKENIZER_DIR.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_pieces(stored(tokenized_pieces(docs, tokenizer), "pieces"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pieces of every row of ``documents`` with their place in the packed sequences."""
    return packed_documents(read_table(spark, tables_dir, "documents"))
