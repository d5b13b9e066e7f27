"""Remove long byte strings that occur more than once in a corpus, by suffix order.

Suffixes are sorted by their first 200 bytes. For each, the previous and next
smaller positions in that order give the longest match with an earlier one; at
200 bytes or more it is a repeat.
Sorting every suffix of a corpus would move each byte hundreds of times, so
the corpus is first divided such that no match is lost: every 200-byte window
belongs to the smallest hash among its 48-byte strings, and equal windows to
equal hashes. Only hashes that occur repeatedly can hold a match. Runs of
windows of one such hash are cut out as slices, equal slices are merged, and
the slices of each hash are sorted by suffix on their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.llm.scan import Texts, mix, powers, text_slices, texts_of
from airledger.llm.tables import stored
from airledger.session import maybe_broadcast, read_table

MATCH_BYTES = 200
GRAM_BYTES = 48
# Windows of one hash are cut into slices of at most this many window starts.
MAX_RUN = 256
# Slices are sorted by suffix in portions of about this many bytes, whole hashes only.
SORT_BYTES = 1 << 20

_WIDTH = MATCH_BYTES - GRAM_BYTES + 1


def _sliding(values: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """``best`` (minimum or maximum) over every ``width`` consecutive values."""
    n = len(values) - width + 1
    rows = -(-len(values) // width)
    padded = np.full(rows * width, values[-1], dtype=values.dtype)
    padded[: len(values)] = values
    blocks = padded.reshape(rows, width)
    ahead = best.accumulate(blocks, axis=1).reshape(-1)
    behind = best.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    return best(behind[:n], ahead[width - 1: width - 1 + n])


def window_runs(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of consecutive windows with one smallest hash: text index, start, count, hash, weight.

    The weight is 2 where the hash occurs more than once inside the run, which
    may then match itself.
    """
    nothing = np.zeros(0, np.int64)
    n = len(texts.data)
    if n < MATCH_BYTES:
        return nothing, nothing, nothing, nothing.astype(np.uint64), nothing
    prefix = texts.prefix_hash()
    grams = mix((prefix[GRAM_BYTES:] - prefix[:-GRAM_BYTES]) * powers(n + 1)[1][: n - GRAM_BYTES + 1])
    least = _sliding(grams, _WIDTH, np.minimum)
    highest = np.concatenate([np.zeros(_WIDTH - 1, np.uint64), least, np.zeros(_WIDTH - 1, np.uint64)])
    anchors = np.flatnonzero(_sliding(highest, _WIDTH, np.maximum) == grams)
    twin = np.zeros(len(anchors) + 1, np.int64)
    twin[2:] = np.cumsum(grams[anchors[1:]] == grams[anchors[:-1]])

    long = np.flatnonzero(np.diff(texts.offsets) >= MATCH_BYTES)
    change = np.zeros(len(least) + 1, np.int64)
    change[texts.offsets[long]] += 1
    np.add.at(change, texts.offsets[long + 1] - MATCH_BYTES + 1, -1)
    inside = np.cumsum(change[:-1]) > 0
    new = np.ones(len(least), dtype=bool)
    new[1:] = least[1:] != least[:-1]
    new[texts.offsets[long]] = True
    new |= np.concatenate([[True], inside[1:] != inside[:-1]])
    starts = np.flatnonzero(new)
    counts = np.diff(np.append(starts, len(least)))
    starts, counts = starts[inside[starts]], counts[inside[starts]]
    parts = -(-counts // MAX_RUN)
    which = np.repeat(np.arange(len(starts)), parts)
    place = np.arange(len(which)) - np.repeat(np.cumsum(parts) - parts, parts)
    begin = starts[which] + place * MAX_RUN
    count = np.minimum(MAX_RUN, starts[which] + counts[which] - begin)
    low = np.searchsorted(anchors, begin)
    high = np.searchsorted(anchors, begin + count + _WIDTH - 1)
    weight = 1 + (twin[high] > twin[np.minimum(low + 1, high)])
    owner = np.searchsorted(texts.offsets, begin, side="right") - 1
    return owner, begin - texts.offsets[owner], count, least[begin], weight


def _hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct window hashes of each document, with the weight of their runs."""
    for batch, texts in text_slices(batches):
        owner, _, _, key, weight = window_runs(texts)
        order = np.lexsort((key, owner))
        owner, key, weight = owner[order], key[order], weight[order]
        new = np.ones(len(key), dtype=bool)
        new[1:] = (owner[1:] != owner[:-1]) | (key[1:] != key[:-1])
        first = np.flatnonzero(new)
        total = np.add.reduceat(weight, first) if len(first) else weight
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id").cast(pa.int64()).take(pa.array(owner[first])),
                batch.column("version").take(pa.array(owner[first])),
                pa.array(key[first].view(np.int64)),
                pa.array(total.astype(np.int32)),
            ],
            names=["doc_id", "version", "key", "weight"],
        )


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the runs of the listed hashes out of each text."""
    for batch, texts in text_slices(batches):
        owner, start, count, key, _ = window_runs(texts)
        lists = batch.column("keys")
        listed = np.repeat(np.arange(len(texts)), lists.value_lengths().to_numpy())
        wanted = np.isin(_pair(owner, key), _pair(listed, lists.flatten().to_numpy().view(np.uint64)))
        owner, start, count, key = owner[wanted], start[wanted], count[wanted], key[wanted]
        data = texts.data.tobytes()
        begin = texts.offsets[owner] + start
        end = begin + count + MATCH_BYTES - 1
        prefix = texts.prefix_hash()
        hashes = mix((prefix[end] - prefix[begin]) * powers(len(prefix))[1][begin])
        cut = [data[a:b] for a, b in zip(begin.tolist(), end.tolist())]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id").cast(pa.int64()).take(pa.array(owner)),
                batch.column("version").take(pa.array(owner)),
                pa.array(start),
                pa.array(key.view(np.int64)),
                pa.array(hashes.view(np.int64)),
                pa.array(cut, pa.binary()),
            ],
            names=["doc_id", "version", "start", "key", "slice_hash", "slice"],
        )


def _pair(owner: np.ndarray, key: np.ndarray) -> np.ndarray:
    return mix(key + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def _ranks(*keys: np.ndarray) -> np.ndarray:
    """Dense ranks of the tuples formed by equally long arrays of ranks or codes."""
    rank = keys[0]
    for key in keys[1:]:
        bits = int(key.max(initial=0)).bit_length()
        if int(rank.max(initial=0)).bit_length() + bits > 63:
            rank = np.unique(rank, return_inverse=True)[1].astype(np.uint64)
        rank = rank << np.uint64(bits) | key
    return np.unique(rank, return_inverse=True)[1].astype(np.uint64)


def suffix_classes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Rank of the suffix at each start by its first 200 bytes; equal ones share a rank.

    Ranks by 8 bytes are combined into ranks by 24, 72 and 200 bytes, as when
    a suffix array is built by prefix doubling.
    """
    code = np.concatenate([data, np.zeros(MATCH_BYTES + 8, np.uint8)]).astype(np.uint64)
    for size in (1, 2, 4):
        code = code[:-size] << np.uint64(8 * size) | code[size:]
    rank = np.unique(code, return_inverse=True)[1].astype(np.uint64)
    for size in (8, 24):
        rank = _ranks(rank[: -2 * size], rank[size:-size], rank[2 * size:])
    return _ranks(rank[starts], rank[starts + 72], rank[starts + MATCH_BYTES - 72])


def previous_matches(rank: np.ndarray) -> np.ndarray:
    """For each suffix the nearest earlier one that shares its first 200 bytes, or -1.

    This is the array of longest previous factors, cut at 200 bytes. The longest
    earlier match of a suffix is with the nearest smaller position before or after
    it in suffix order. Suffixes of one rank stand in order of position, so the
    smaller position after one has another rank, and the one before it has the
    same rank exactly if there is a match of 200 bytes.
    """
    order = np.argsort(rank, kind="stable")
    previous = np.full(len(rank), -1)
    same = rank[order[1:]] == rank[order[:-1]]
    previous[order[1:][same]] = order[:-1][same]
    return previous


def repeated_starts(data: np.ndarray, starts: np.ndarray, keep_first: bool) -> np.ndarray:
    """Which starts (ascending) have a 200-byte match at another start, or an earlier one."""
    previous = previous_matches(suffix_classes(data, starts))
    found = previous >= 0
    if not keep_first:
        found[previous[found]] = True
    return found


def _matches(keep_first: bool):
    """Sort the slices of each key by suffix; list the repeated window starts of every slice."""

    def judge(table: pa.Table) -> pa.RecordBatch:
        slices = texts_of(table["slice"].combine_chunks())
        key, copies = table["key"].to_numpy(), table["copies"].to_numpy()
        alone = np.ones(len(key), dtype=bool)
        alone[1:] &= key[1:] != key[:-1]
        alone[:-1] &= key[:-1] != key[1:]
        count = np.diff(slices.offsets) - MATCH_BYTES + 1
        owner = np.repeat(np.arange(len(key)), count)
        first = np.cumsum(count) - count
        starts = slices.offsets[owner] + np.arange(len(owner)) - first[owner]
        # A slice with copies is repeated as a whole; one that stands alone needs no sorting then.
        found = (copies > 1)[owner] & (not keep_first)
        sort = ~(alone & (copies > 1))[owner] | keep_first
        if sort.any():
            found[sort] |= repeated_starts(slices.data, starts[sort], keep_first)
        edge = np.diff(np.concatenate([[0], found, [0]]).astype(np.int8))
        cut = np.zeros(len(found) + 1, dtype=bool)
        cut[first] = True
        before = np.concatenate([[False], found])
        opens = np.flatnonzero((edge == 1) | (cut & before & np.append(found, False)))
        closes = np.flatnonzero((edge == -1) | (cut & before & np.append(found, False)))
        at = owner[opens]
        return pa.RecordBatch.from_arrays(
            [
                pa.array(key[at]),
                pa.array(table["slice_hash"].to_numpy()[at]),
                pa.array((opens - first[at]).astype(np.int32)),
                pa.array((closes - first[at]).astype(np.int32)),
            ],
            names=["key", "slice_hash", "from", "to"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            waiting.append(batch)
            size += batch.nbytes
            if size < SORT_BYTES:
                continue
            table = pa.Table.from_batches(waiting)
            key = table["key"].to_numpy()
            ends = np.flatnonzero(key[1:] != key[:-1]) + 1
            if not len(ends):
                continue
            yield from portions(table, ends)
            waiting = table.slice(int(ends[-1])).combine_chunks().to_batches()
            size = sum(b.nbytes for b in waiting)
        if waiting and sum(b.num_rows for b in waiting):
            table = pa.Table.from_batches(waiting)
            key = table["key"].to_numpy()
            yield from portions(table, np.append(np.flatnonzero(key[1:] != key[:-1]) + 1, len(key)))

    def portions(table: pa.Table, ends: np.ndarray) -> Iterator[pa.RecordBatch]:
        total = texts_of(table["slice"].combine_chunks()).offsets
        start = 0
        while start < ends[-1]:
            fits = ends[(ends > start) & (total[ends] - total[start] <= SORT_BYTES)]
            stop = int(fits[-1] if len(fits) else ends[ends > start][0])
            yield judge(table.slice(start, stop - start))
            start = stop

    return run


def repeated_ranges(docs: DataFrame, keep_first: bool = False) -> DataFrame:
    """Byte ranges of 200-byte windows that also start elsewhere: doc_id, version, from, to.

    ``docs`` has doc_id, text and version (a hash of the text). A range lists
    window starts from ``from`` up to, not including, ``to``.
    """
    docs = docs.filter(F.octet_length("text") >= MATCH_BYTES)
    hashes = stored(docs.mapInArrow(_hashes, "doc_id long, version int, key long, weight int"), "hashes")
    often = hashes.groupBy("key").agg(F.sum("weight").alias("n")).filter("n > 1").select("key")
    listed = hashes.select("doc_id", "version", "key").join(often, "key", "left_semi")
    listed = listed.groupBy(F.col("doc_id").alias("of"), F.col("version").alias("of_version")).agg(
        F.collect_list("key").alias("keys")
    )
    # One of several equal texts stands for all of them; the others are repeated as a whole.
    copies = stored(copied_texts(docs), "copied-texts")
    later_copies = copies.filter("doc_id > first").select("doc_id", "version").distinct()
    listed = listed.join(later_copies, _same_text(later_copies), "left_anti")
    texts = docs.join(listed, _same_text(docs)).select("doc_id", "version", "text", "keys")
    # Both uses below read the one shuffle of the texts.
    slices = texts.mapInArrow(
        _slices, "doc_id long, version int, start long, key long, slice_hash long, slice binary"
    )
    place = F.struct("doc_id", "start", "version")
    distinct = slices.groupBy("key", "slice_hash").agg(
        F.count(F.lit(1)).alias("copies"), F.min(place).alias("first"), F.first("slice").alias("slice")
    )
    ordered = distinct.repartition("key").sortWithinPartitions("key", "first")
    found = ordered.select("key", "slice_hash", "copies", "slice").mapInArrow(
        _matches(keep_first), "key long, slice_hash long, from int, to int"
    )
    places = slices.select("doc_id", "version", "start", "key", "slice_hash")
    ranges = places.join(found, ["key", "slice_hash"]).select(
        "doc_id",
        "version",
        (F.col("start") + F.col("from")).alias("from"),
        (F.col("start") + F.col("to")).alias("to"),
    )
    copies = copies.filter("doc_id > first") if keep_first else copies
    ranges = ranges.union(copies.select("doc_id", "version", F.lit(0), F.col("bytes") - MATCH_BYTES + 1))
    if not keep_first:
        return ranges
    # Every copy of a slice but the first is a later copy as a whole.
    firsts = distinct.filter("copies > 1").select("key", "slice_hash", "first")
    later = slices.join(firsts, ["key", "slice_hash"]).filter(~place.eqNullSafe(F.col("first")))
    whole = F.col("start") + F.length("slice") - MATCH_BYTES + 1
    return ranges.union(later.select("doc_id", "version", F.col("start").alias("from"), whole.alias("to")))


def copied_texts(docs: DataFrame) -> DataFrame:
    """Documents whose whole text occurs again: doc_id, version, bytes, and the smallest id of that text."""
    marks = docs.select("doc_id", "version", F.xxhash64("text").alias("digest"), F.octet_length("text").alias("bytes"))
    text = ["digest", "version", "bytes"]
    several = marks.groupBy(*text).agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    return marks.join(several, text).select("doc_id", "version", "bytes", "first")


def _same_text(docs: DataFrame) -> Column:
    return docs["doc_id"].eqNullSafe(F.col("of")) & (docs["version"] == F.col("of_version"))


def without_repeats(docs: DataFrame, keep_first: bool = False) -> DataFrame:
    """Remove repeated 200-byte strings from every text (doc_id, text), seen as UTF-8 bytes.

    By default every occurrence goes, judged on the input; with ``keep_first``
    the first one in order of doc_id and position stays. Returns doc_id,
    n_bytes, n_removed, n_spans and kept (the remaining bytes). A null text is
    empty. Repeated rows are repeats of each other; other columns are ignored.
    """

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            removed, spans, kept = [], [], []
            for k, ranges in enumerate(batch.column("ranges").to_pylist()):
                data = texts.data[texts.offsets[k]: texts.offsets[k + 1]]
                change = np.zeros(len(data) + 1, np.int64)
                for r in ranges or ():
                    change[r["from"]] += 1
                    change[r["to"] + MATCH_BYTES - 1] -= 1
                gone = np.cumsum(change[:-1]) > 0
                removed.append(int(gone.sum()))
                spans.append(int((np.diff(np.concatenate([[0], gone]).astype(np.int8)) == 1).sum()))
                kept.append(data[~gone].tobytes())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").cast(pa.int64()),
                    pa.array(np.diff(texts.offsets)),
                    pa.array(removed, pa.int64()),
                    pa.array(spans, pa.int64()),
                    pa.array(kept, pa.binary()),
                ],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
            )

    named = docs.select("doc_id", "text", F.hash("text").alias("version"))
    ranges = stored(repeated_ranges(named, keep_first), "repeated-ranges")
    listed = ranges.groupBy(F.col("doc_id").alias("of"), F.col("version").alias("of_version")).agg(
        F.collect_set(F.struct("from", "to")).alias("ranges")
    )
    small = maybe_broadcast(listed)
    return named.join(small, _same_text(named), "left").select("doc_id", "text", "ranges").mapInArrow(
        remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every row of ``documents`` without repeated 200-byte strings."""
    cleaned = without_repeats(read_table(spark, tables_dir, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
