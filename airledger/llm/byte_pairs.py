"""Byte-level BPE encoding of whole texts by replaying merges over distinct words, and decoding.

A split pattern cuts texts into words. The words that a task hasn't met yet are
laid out one after the other, and an inverted index lists, for every pair of
neighbouring tokens that can merge, the positions where it stands. Merges are
applied in rank order at all listed positions; each changes only the index
entries of its two neighbours. Texts are then put together from their words' ids.

Every text is encoded by one task on its own, so nothing is shuffled, and each
distinct word is encoded about once a task however often it occurs.
"""

from __future__ import annotations

import base64
import os
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.llm.scan import text_slices
from airledger.llm.tokenizing import SPLIT
from airledger.session import read_table

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
# New words are collected from about this many bytes of text before merges are replayed.
REPLAY_BYTES = 8 << 20
# A worker forgets its encoded words when it holds more than this many.
REMEMBERED_WORDS = 400_000

DECODED = "doc_id long, ids array<int>, decoded binary"


def gather(pool: np.ndarray, begin: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The spans of ``pool`` that start at ``begin``, one after the other."""
    total = np.cumsum(length) - length
    return pool[np.arange(length.sum()) + np.repeat(begin - total, length)]


class WordSplitter:
    """Cuts texts at the split pattern, with the character classes that tiktoken knows.

    The two regular expression engines follow different Unicode versions.
    Characters that they class differently are replaced by plain ones of the
    right class before a text is cut.
    """

    def __init__(self, pattern: str = SPLIT):
        import tiktoken

        self._pattern = regex.compile(pattern)
        single = {bytes([b]): b for b in range(256)}
        engines = {
            kind: tiktoken.Encoding(kind, pat_str=kind, mergeable_ranks=single, special_tokens={})
            for kind in (r"\p{L}", r"\p{N}")
        }
        self._plain: dict[int, str] = {}
        for start in range(0, 0x110000, 0x800):
            if 0xD800 <= start < 0xE000:
                continue
            characters = "".join(map(chr, range(start, start + 0x800)))
            (letters, own_letters), (digits, own_digits) = (
                (set(engine.decode(engine.encode_ordinary(characters))), set(regex.findall(kind, characters)))
                for kind, engine in engines.items()
            )
            for c in (letters ^ own_letters) | (digits ^ own_digits):
                self._plain[ord(c)] = "a" if c in letters else "1" if c in digits else "."
        self._differ = frozenset(map(chr, self._plain))

    def words(self, text: str) -> list[str]:
        if text.isascii() or self._differ.isdisjoint(set(text)):
            return self._pattern.findall(text)
        return [text[m.start(): m.end()] for m in self._pattern.finditer(text.translate(self._plain))]


class MergeReplay:
    """A ranked vocabulary: token ids are merge ranks."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            pairs = (line.split() for line in file if line.strip())
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        # Stands between words, and where a merged token has left its place.
        self.gap = max(self.ranks.values()) + 1
        self._width = self.gap + 1
        # Which token two neighbouring tokens merge into, by pair in ascending order.
        merged = {
            self.ranks[token[:cut]] * self._width + self.ranks[token[cut:]]: rank
            for token, rank in self.ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in self.ranks and token[cut:] in self.ranks
        }
        self._pairs = np.array([*sorted(merged), 1 << 62])
        self._merged = np.array([*(merged[pair] for pair in self._pairs[:-1].tolist()), -1])
        self._byte_ids = np.full(256, self.gap)
        for token, rank in self.ranks.items():
            if len(token) == 1:
                self._byte_ids[token[0]] = rank

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Flat token ids of the words, and the number of tokens of each."""
        whole = np.array([self.ranks.get(w, -1) for w in words], dtype=np.int64)
        split = [w for w, rank in zip(words, whole.tolist()) if rank < 0]
        if not split:
            return whole, np.ones(len(words), np.int64)
        length = np.fromiter(map(len, split), np.int64, len(split)) + 1
        ends = np.cumsum(length)
        # Every word is followed by a gap; one more gap comes before the first.
        tokens = np.full(ends[-1] + 1, self.gap)
        inside = np.ones(ends[-1] + 1, dtype=bool)
        inside[0] = inside[ends] = False
        tokens[inside] = self._byte_ids[np.frombuffer(b"".join(split), np.uint8)]
        self._replay(tokens, ends)
        left = np.flatnonzero(tokens != self.gap)
        counts = np.ones(len(words), np.int64)
        counts[whole < 0] = np.diff(np.searchsorted(left, np.concatenate([[0], ends])))
        out = np.empty(counts.sum(), np.int64)
        merged = np.repeat(whole < 0, counts)
        out[~merged], out[merged] = whole[whole >= 0], tokens[left]
        return out, counts

    def _rank(self, first: np.ndarray | int, second: np.ndarray | int) -> np.ndarray:
        """The token that each pair of tokens merges into, or -1."""
        pair = first * self._width + second
        at = np.searchsorted(self._pairs, pair)
        return np.where(self._pairs[at] == pair, self._merged[at], -1)

    def _replay(self, token: np.ndarray, ends: np.ndarray) -> None:
        """Apply all merges, in place, to words whose tokens stand between gaps.

        ``ends`` holds the gap after each word. A merge at one place can bring up a
        pair of lower rank, which then goes first in this word. The word's later
        places of the current rank wait until the rank's turn comes again.
        """
        after, before = np.arange(1, len(token) + 1), np.arange(-1, len(token) - 1)
        index: dict[int, list[np.ndarray]] = {}
        due: list[int] = []

        def enter(ranks: np.ndarray, places: np.ndarray) -> None:
            known = np.flatnonzero(ranks >= 0)
            known = known[np.argsort(ranks[known], kind="stable")]
            ranks, places = ranks[known], places[known]
            cuts = np.flatnonzero(np.diff(ranks, prepend=-1)).tolist()
            for rank, start, stop in zip(ranks[cuts].tolist(), cuts, [*cuts[1:], len(ranks)]):
                if rank not in index:
                    index[rank] = []
                    heappush(due, rank)
                index[rank].append(places[start:stop])

        enter(self._rank(token[:-1], token[1:]), np.arange(len(token) - 1))
        while due:
            rank = heappop(due)
            places = np.sort(np.concatenate(index.pop(rank)))
            places = places[np.diff(places, prepend=-1) > 0]
            places = places[self._rank(token[places], token[after[places]]) == rank]
            if len(places) == 0:
                continue
            at = places
            touching = at[1:] == after[at[:-1]]
            if touching.any():
                # Of places that share a token, the first, third, fifth ... merge.
                opens = np.flatnonzero(np.concatenate([[True], ~touching]))
                at = at[(np.arange(len(at)) - np.repeat(opens, np.diff(np.append(opens, len(at))))) % 2 == 0]
            following = after[at]
            left = token[before[at]]
            left[1:][before[at[1:]] == following[:-1]] = rank
            wider, longer = self._rank(left, rank), self._rank(rank, token[after[following]])
            early = ((wider >= 0) & (wider < rank)) | ((longer >= 0) & (longer < rank))
            if early.any():
                limit = np.full(len(ends), len(token))
                np.minimum.at(limit, np.searchsorted(ends, at[early]), at[early])
                waiting = places[places > limit[np.searchsorted(ends, places)]]
                enter(np.full(len(waiting), rank), waiting)
                at = at[at <= limit[np.searchsorted(ends, at)]]
                following = after[at]
            token[at], token[following] = rank, self.gap
            right = after[at] = after[following]
            before[right] = at
            left = before[at]
            enter(
                np.concatenate([self._rank(token[left], token[at]), self._rank(token[at], token[right])]),
                np.concatenate([left, at]),
            )


class WordEncoder:
    """Encodes lists of words, remembering the ids of those already met."""

    def __init__(self, path: str):
        self._replay = MergeReplay(path)
        self._splitter = WordSplitter()
        self._forget()

    def _forget(self) -> None:
        self._known: defaultdict[str, int] = defaultdict()
        self._known.default_factory = self._known.__len__
        self._ids = np.zeros(0, np.int32)
        self._counts = np.zeros(0, np.int64)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Flat token ids of the texts, and the number of tokens of each."""
        if len(self._known) > REMEMBERED_WORDS:
            self._forget()
        old = len(self._known)
        number = self._known.__getitem__
        words = [np.fromiter(map(number, self._splitter.words(t)), np.int64) for t in texts]
        new = [w.encode() for w in list(self._known)[old:]]
        if new:
            ids, counts = self._replay.encode(new)
            self._ids = np.concatenate([self._ids, ids.astype(np.int32)])
            self._counts = np.concatenate([self._counts, counts])
        begin = np.cumsum(self._counts) - self._counts
        flat = np.concatenate([np.zeros(0, np.int64), *words])
        counts = self._counts[flat]
        total = np.concatenate([[0], np.cumsum(counts)])
        ends = np.cumsum([0, *map(len, words)])
        return gather(self._ids, begin[flat], counts), np.diff(total[ends])


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """The worker's encoder for a vocabulary file, loaded once."""
    return WordEncoder(path)


@lru_cache(maxsize=2)
def token_bytes(path: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all tokens one after the other, and each id's start and length there."""
    with open(path, "rb") as file:
        ranks = {int(r): base64.b64decode(t) for t, r in (line.split() for line in file if line.strip())}
    tokens = [ranks.get(k, b"") for k in range(max(ranks) + 1)]
    length = np.array([len(t) for t in tokens])
    return np.frombuffer(b"".join(tokens), np.uint8), np.cumsum(length) - length, length


def _vocabulary(folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def _encode(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    for batch, _ in text_slices(batches, max_bytes=REPLAY_BYTES):
        texts = [t or "" for t in batch.column("text").to_pylist()]
        ids, counts = word_encoder(path).encode(texts)
        offsets = pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").cast(pa.int64()), pa.ListArray.from_arrays(offsets, pa.array(ids))],
            names=["doc_id", "ids"],
        )


def _decode(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    pool, begin, length = token_bytes(path)
    for batch in batches:
        lists = batch.column("ids")
        ids = lists.flatten().to_numpy(zero_copy_only=False)
        counts = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        reached = np.concatenate([[0], np.cumsum(length[ids])])
        offsets = reached[np.concatenate([[0], np.cumsum(counts)])].astype(np.int32)
        data = gather(pool, begin[ids], length[ids])
        texts = pa.BinaryArray.from_buffers(
            pa.binary(), len(batch), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        )
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists, texts], names=["doc_id", "ids", "decoded"])


def encoded(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """The token ids of every text: doc_id, ids.

    ``folder`` holds the vocabulary file and must be readable by every
    executor; it defaults to the environment variable TOKENIZER_DIR. A null or
    empty text has no tokens. Repeated rows give repeated results, and other
    columns of ``docs`` are ignored. A text is encoded whole, however long; the
    task that does so needs about 50 times its size in memory.
    """
    path = _vocabulary(folder)
    return docs.select("doc_id", "text").mapInArrow(lambda batches: _encode(batches, path), "doc_id long, ids array<int>")


def decoded(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """The bytes that token ids stand for: doc_id, ids, decoded. Null ids give no bytes."""
    path = _vocabulary(folder)
    return rows.select("doc_id", "ids").mapInArrow(lambda batches: _decode(batches, path), DECODED)


def encoded_and_decoded(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """``decoded(encoded(docs))`` in one pass through Python."""
    path = _vocabulary(folder)
    return docs.select("doc_id", "text").mapInArrow(lambda batches: _decode(_encode(batches, path), path), DECODED)


def encoded_documents(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Encode every text of ``documents``, decode the ids again, and give digests of both."""
    written = F.concat_ws(",", F.transform("ids", lambda i: i.cast("string")))
    return encoded_and_decoded(read_table(spark, tables_dir, "documents"), folder).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(written, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
