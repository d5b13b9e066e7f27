"""Find stretches of words that repeat with a short period, over a compressed form of the texts.

Pairs of neighbouring words that occur repeatedly are replaced by new symbols,
the more frequent of two competing pairs first, until no pair repeats (Re-Pair).
What is left of each document is paired up evenly, so that every document
becomes one symbol with a binary derivation. A periodic run lies across the
middle of exactly one symbol of its document's derivation. Each symbol is
therefore searched once for runs across its middle, however often it occurs, and
what was found is carried over to all places where the symbol stands. Runs that
go on beyond their symbol in a place are found again, whole, in a larger one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.llm.scan import Texts, mix, powers, span_hash, text_slices
from airledger.session import read_table

# A run holds its period at least this often, and this many words.
MIN_REPEATS = 4
MIN_WORDS = 6
# Periods are tried in portions of about this many at once.
TRIED_AT_ONCE = 1 << 21

RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


@dataclass
class Grammar:
    """Symbols with their two parts, word counts and one place each; words come first."""

    n_words: int
    left: list[np.ndarray] = field(default_factory=list)
    right: list[np.ndarray] = field(default_factory=list)
    place: list[np.ndarray] = field(default_factory=list)

    def __len__(self) -> int:
        return self.n_words + sum(map(len, self.left))

    def add(self, left: np.ndarray, right: np.ndarray, place: np.ndarray) -> None:
        self.left.append(left)
        self.right.append(right)
        self.place.append(place)


def compress(words: np.ndarray, offsets: np.ndarray) -> tuple[Grammar, np.ndarray, np.ndarray]:
    """A grammar of the documents' words, the one symbol of each document, and its first word.

    Document i is ``words[offsets[i]:offsets[i + 1]]``; empty ones are left out.
    """
    grammar = Grammar(int(words.max(initial=-1)) + 1)
    symbol, place = words.astype(np.int64), np.arange(len(words))
    last = np.zeros(len(words), dtype=bool)
    last[offsets[1:][np.diff(offsets) > 0] - 1] = True
    # Only a pair with a new symbol, or one that repeated before, can repeat.
    live = ~last
    while True:
        at = np.flatnonzero(live)
        if len(at) == 0:
            break
        pair = symbol[at] << 32 | symbol[at + 1]
        _, which, count = np.unique(pair, return_inverse=True, return_counts=True)
        again = count[which] > 1
        at, pair, count = at[again], pair[again], count[which][again]
        if len(at) == 0:
            break
        # Of pairs that overlap, the more frequent goes first; a hash decides between equals.
        weight = np.zeros(len(symbol) + 2, np.int64)
        weight[at + 1] = count << 31 | (mix(pair.view(np.uint64)) >> np.uint64(33)).astype(np.int64)
        best = (weight[at + 1] >= weight[at]) & (weight[at + 1] >= weight[at + 2])
        chosen = _every_other(at[best])
        live = np.zeros(len(symbol), dtype=bool)
        live[at] = True
        symbol, place, last, live = _join(grammar, symbol, place, last, live, chosen)
    while not last.all():
        first = np.flatnonzero(np.concatenate([[True], last[:-1]]))
        inner = np.arange(len(symbol)) - np.repeat(first, np.diff(np.append(first, len(symbol))))
        chosen = np.flatnonzero((inner % 2 == 0) & ~last)
        symbol, place, last, _ = _join(grammar, symbol, place, last, last, chosen)
    return grammar, symbol, place


def _every_other(at: np.ndarray) -> np.ndarray:
    """The first, third, fifth ... of every stretch of consecutive positions."""
    if len(at) == 0:
        return at
    opens = np.flatnonzero(np.concatenate([[True], np.diff(at) > 1]))
    inner = np.arange(len(at)) - np.repeat(opens, np.diff(np.append(opens, len(at))))
    return at[inner % 2 == 0]


def _join(grammar, symbol, place, last, live, chosen):
    """Replace the pairs that start at the chosen positions by one new symbol per distinct pair."""
    pair = symbol[chosen] << 32 | symbol[chosen + 1]
    _, sample, which = np.unique(pair, return_index=True, return_inverse=True)
    new = len(grammar) + which
    grammar.add(symbol[chosen[sample]], symbol[chosen[sample] + 1], place[chosen[sample]])
    symbol, last, live = symbol.copy(), last.copy(), live.copy()
    symbol[chosen] = new
    last[chosen] = last[chosen + 1]
    live[chosen] = True
    live[chosen[chosen > 0] - 1] = True
    kept = np.ones(len(symbol), dtype=bool)
    kept[chosen + 1] = False
    # A position before a joined pair may itself be the second half of another one.
    live[:-2][~kept[1:-1]] |= live[1:-1][~kept[1:-1]]
    symbol, place, last, live = symbol[kept], place[kept], last[kept], live[kept]
    return symbol, place, last, live & ~last


def _stretch(words: np.ndarray, low: int, high: int, middle: int, period: int) -> tuple[int, int]:
    """How far the words around ``middle`` keep a period, within ``low`` and ``high``."""
    end, step = middle, 64
    while end < high - period:
        stop = min(end + step, high - period)
        differ = np.flatnonzero(words[end:stop] != words[end + period: stop + period])
        if len(differ):
            end += int(differ[0])
            break
        end, step = stop, step * 4
    start, step = min(middle, high - period), 64
    while start > low:
        stop = max(start - step, low)
        differ = np.flatnonzero(words[stop:start] != words[stop + period: start + period])
        if len(differ):
            start = stop + int(differ[-1]) + 1
            break
        start, step = stop, step * 4
    return start, end + period


def runs_across(
    words: np.ndarray, low: np.ndarray, middle: np.ndarray, high: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Periodic runs across the middle of spans of words: span number, start, end and smallest period.

    A run that holds its period four times holds it twice on one side of the
    middle. So a period counts only if the words beside the middle repeat at once.
    """
    prefix = np.zeros(len(words) + 1, np.uint64)
    up, down = powers(len(words) + 1)
    np.cumsum(mix(words.astype(np.uint64) + np.uint64(1)) * up[:-1], out=prefix[1:])
    found = []
    for ahead in (True, False):
        side = high - middle if ahead else middle - low
        most = np.minimum(side // 2, (high - low) // MIN_REPEATS)
        portion = np.cumsum(most) // TRIED_AT_ONCE
        for part in np.split(np.arange(len(most)), np.flatnonzero(np.diff(portion)) + 1):
            span = np.repeat(part, most[part])
            period = np.arange(len(span)) - np.repeat(np.cumsum(most[part]) - most[part], most[part]) + 1
            at = middle[span]
            same = words[at] == words[at + period] if ahead else words[at - 1] == words[at - 1 - period]
            span, period, at = span[same], period[same], at[same]
            begin = at if ahead else at - 2 * period
            once = (prefix[begin + period] - prefix[begin]) * down[begin]
            twice = (prefix[begin + 2 * period] - prefix[begin + period]) * down[begin + period]
            found += _extended(words, low, middle, high, span[once == twice], period[once == twice], ahead)
    if not found:
        return (np.zeros(0, np.int64),) * 4
    return tuple(np.unique(np.array(found, dtype=np.int64), axis=0).T)


def _extended(words, low, middle, high, span, period, ahead):
    """Runs from repeats beside the middle, which come in order of span and period."""
    found = []
    opens = np.flatnonzero(np.concatenate([np.diff(span, prepend=-1) > 0, [True]]))
    for k, stop in zip(opens[:-1].tolist(), opens[1:].tolist()):
        s = int(span[k])
        lo, mid, hi = int(low[s]), int(middle[s]), int(high[s])
        while k < stop:
            q = int(period[k])
            start, end = _stretch(words, lo, hi, mid if ahead else mid - q, q)
            if start < mid < end and end - start >= max(MIN_WORDS, MIN_REPEATS * q):
                found.append((s, start, end, q))
            # Larger periods that stay inside this stretch are multiples of this one.
            reach = (end - mid if ahead else mid - start) // 2
            k = max(k + 1, k + int(np.searchsorted(period[k:stop], reach, side="right")))
    return found


def periodic_spans(words: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and period of all maximal runs in the documents, in order of start and period."""
    nothing = (np.zeros(0, np.int64),) * 3
    if len(words) == 0:
        return nothing
    grammar, roots, root_place = compress(words, offsets)
    if not grammar.left:
        return nothing
    left, right, place = map(np.concatenate, (grammar.left, grammar.right, grammar.place))
    size = np.ones(len(grammar), np.int64)
    first = grammar.n_words
    for a, b in zip(grammar.left, grammar.right):
        size[first: first + len(a)] = size[a] + size[b]
        first += len(a)
    own = size[grammar.n_words:]
    long = np.flatnonzero(own >= MIN_WORDS)
    low = place[long]
    which, start, end, period = runs_across(words, low, low + size[left[long]], low + own[long])
    if len(which) == 0:
        return nothing
    holder = long[which]
    start, end = start - place[holder], end - place[holder]

    # Only derivations that lead to a symbol with runs are followed down.
    leads = np.zeros(len(grammar), dtype=bool)
    leads[holder + grammar.n_words] = True
    first = grammar.n_words
    for a, b in zip(grammar.left, grammar.right):
        leads[first: first + len(a)] |= leads[a] | leads[b]
        first += len(a)
    begins = np.searchsorted(holder, np.arange(len(own) + 1))
    runs = []
    stands, at = roots[leads[roots]], root_place[leads[roots]]
    while len(stands):
        inner = stands >= grammar.n_words
        k, at = stands[inner] - grammar.n_words, at[inner]
        count = begins[k + 1] - begins[k]
        run = np.arange(count.sum()) + np.repeat(begins[k] - np.cumsum(count) + count, count)
        shift = np.repeat(at, count)
        runs.append(np.stack([start[run] + shift, end[run] + shift, period[run]]))
        stands = np.concatenate([left[k], right[k]])
        at = np.concatenate([at, at + size[left[k]]])
        at, stands = at[leads[stands]], stands[leads[stands]]
    start, end, period = np.concatenate(runs, axis=1)

    # A run that goes on beyond its symbol here is part of one found in a larger symbol.
    document = np.searchsorted(offsets, start, side="right") - 1
    before = np.maximum(start - 1, 0)
    behind = np.minimum(end, len(words) - 1)
    whole = (start == offsets[document]) | (words[before] != words[before + period])
    whole &= (end == offsets[document + 1]) | (words[behind] != words[behind - period])
    start, end, period = start[whole], end[whole], period[whole]
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    # The same stretch also keeps every multiple of its period.
    least = np.ones(len(start), dtype=bool)
    least[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    start, end, period = start[least], end[least], period[least]
    order = np.lexsort((period, start))
    return start[order], end[order], period[order]


def _collapsed(texts: Texts, begin: np.ndarray, end: np.ndarray, kept: np.ndarray, words_of: np.ndarray):
    """The kept words of every text joined by one space, as flat bytes with offsets."""
    owner = np.repeat(np.arange(len(texts)), np.diff(words_of))[kept]
    begin, length = begin[kept], (end - begin)[kept] + 1
    closes = np.cumsum(length)
    data = np.append(texts.data, np.uint8(32))
    out = data[np.arange(length.sum()) + np.repeat(begin - closes + length, length)]
    out[closes - 1] = 32
    # The space after each text's last word goes.
    last = np.flatnonzero(np.diff(owner, append=-1) != 0)
    out = np.delete(out, closes[last] - 1)
    size = np.zeros(len(texts), np.int64)
    np.add.at(size, owner, length)
    return out, np.concatenate([[0], np.cumsum(np.maximum(size - 1, 0))])


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Periodic runs of words in every text: doc_id, runs, collapsed.

    A run is a longest stretch of consecutive words in which words one period
    apart are equal, at least four periods and six words long; its period is the
    smallest that fits. ``runs`` lists start (word number from 0), length and
    period, by start and then period. ``collapsed`` is the text with only the
    first period of each run, its words joined by one space.

    Words are separated by ASCII white space. Null and empty texts have no runs
    and an empty ``collapsed``. Repeated rows give repeated results, and other
    columns are ignored. A text is searched whole, by one task; very long ones
    need about 200 bytes of memory a word.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            begin, end, offsets = texts.words()
            hashes = span_hash(texts.prefix_hash(), begin, end)
            words = np.unique(hashes, return_inverse=True)[1] if len(hashes) else np.zeros(0, np.int64)
            start, stop, period = periodic_spans(words, offsets)
            change = np.zeros(len(words) + 1, np.int64)
            np.add.at(change, start + period, 1)
            np.add.at(change, stop, -1)
            data, where = _collapsed(texts, begin, end, np.cumsum(change[:-1]) == 0, offsets)
            document = np.searchsorted(offsets, start, side="right") - 1
            runs = pa.StructArray.from_arrays(
                [pa.array(start - offsets[document]), pa.array(stop - start), pa.array(period)],
                names=["start", "length", "period"],
            )
            lists = np.searchsorted(document, np.arange(len(texts) + 1)).astype(np.int32)
            collapsed = pa.StringArray.from_buffers(
                len(texts), pa.py_buffer(where.astype(np.int32)), pa.py_buffer(data)
            )
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").cast(pa.int64()),
                    pa.ListArray.from_arrays(pa.array(lists), runs),
                    collapsed,
                ],
                names=["doc_id", "runs", "collapsed"],
            )

    return docs.select("doc_id", "text").mapInArrow(find, f"doc_id long, runs {RUNS}, collapsed string")


def run_digests(docs: DataFrame) -> DataFrame:
    """Per text, the number of periodic runs, the longest one, and digests of all and of the collapsed text.

    Of several longest runs the one with the smallest start counts, then the
    one with the smallest period. ``exponent_milli`` is a thousand times how
    often the longest run holds its period, rounded down.
    """
    found = periodic_runs(docs)
    # Runs come in order of start and period, so the first longest is the one wanted.
    longest = F.array_max(F.transform("runs", lambda r: r["length"]))
    best = F.get(F.filter("runs", lambda r: r["length"] == F.col("longest")), F.lit(0))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("longest", longest).withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.col("best.start").alias("start"),
        F.col("best.length").alias("length"),
        F.col("best.period").alias("period"),
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
