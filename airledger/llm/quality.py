"""Quality rules: text statistics and a calibrated n-gram classifier.

A document first has to pass two plain rules: enough words, and few words in
passages that it repeats. Of the rest, a logistic regression over hashed word
and character n-grams decides. It is fitted on a bounded sample of labelled
documents, calibrated on a held-out part of it, and applied in Arrow batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from airledger.llm.learning import Rows, fit_calibration, fit_logistic, labelled_sample, sigmoid
from airledger.llm.scan import Texts, mix, owners, span_hash, text_slices, window_hash
from airledger.session import read_table

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
# A document is kept when its calibrated probability of good quality is at least this.
KEEP_PROBABILITY = 0.5
# At most so many labelled documents of each class are used to fit the classifier.
SAMPLE_PER_CLASS = 1500

SYMBOLS = np.zeros(256, dtype=bool)
SYMBOLS[[ord(c) for c in "#*$%&|<>"]] = True

# Hash buckets: character trigrams, single words and word pairs each have their own block.
BUCKETS = 1 << 16
BLOCKS = 3

SCHEMA = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
    "n_repeat_words long, base_failed boolean, kept boolean, probability double"
)


@dataclass
class QualityModel:
    """Bucket weights, bias, and the calibration line of the classifier."""

    weights: np.ndarray
    bias: float
    slope: float
    offset: float

    def probability(self, texts: Texts) -> np.ndarray:
        """Calibrated probability of good quality for each text."""
        score = np.full(len(texts), self.bias)
        for bucket, start, end in ngram_buckets(texts):
            total = np.zeros(len(bucket) + 1)
            np.cumsum(self.weights[bucket], out=total[1:])
            score += (total[end] - total[start]) / np.maximum(end - start, 1)
        return sigmoid(self.slope * score + self.offset)


def ngram_buckets(texts: Texts) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each feature block: the bucket of every n-gram, and each text's range among them."""
    data = texts.data.astype(np.uint32)
    if len(data) < 3:
        data = np.concatenate([data, np.zeros(3, np.uint32)])
    grams = data[:-2] | data[1:-1] << np.uint32(8) | data[2:] << np.uint32(16)
    start = np.minimum(texts.offsets[:-1], len(grams))
    yield (grams * np.uint32(2654435761)) >> np.uint32(16), start, np.maximum(
        start, texts.offsets[1:] - 2
    )
    starts, ends, first = texts.words()
    hashes = span_hash(texts.prefix_hash(), starts, ends)
    yield (hashes >> np.uint64(48)).astype(np.int64) + BUCKETS, first[:-1], first[1:]
    pairs = window_hash(hashes, 2)
    start = np.minimum(first[:-1], len(pairs))
    yield (pairs >> np.uint64(48)).astype(np.int64) + 2 * BUCKETS, start, np.maximum(
        start, first[1:] - 1
    )


def _sample_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document: its distinct buckets and the share of its n-grams in each."""
    for batch, texts in text_slices(batches):
        keys, values = [], []
        for bucket, start, end in ngram_buckets(texts):
            size = end - start
            owner = np.repeat(np.arange(len(texts)), size)
            place = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
            key, n = np.unique(
                owner * (BLOCKS * BUCKETS) + bucket[start[owner] + place], return_counts=True
            )
            keys.append(key)
            values.append(n / size[key // (BLOCKS * BUCKETS)])
        key, value = np.concatenate(keys), np.concatenate(values)
        order = np.argsort(key, kind="stable")
        key, value = key[order], value[order]
        cuts = np.searchsorted(key, np.arange(len(texts) + 1) * BLOCKS * BUCKETS).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                batch.column("label"),
                pa.ListArray.from_arrays(cuts, (key % (BLOCKS * BUCKETS)).astype(np.int32)),
                pa.ListArray.from_arrays(cuts, value.astype(np.float32)),
            ],
            names=["doc_id", "label", "index", "value"],
        )


def fit_quality(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> QualityModel:
    """Fit the classifier on labelled documents (labels: doc_id, quality 0 or 1).

    Uses at most ``per_class`` documents of each class, so what reaches the
    driver is bounded. Every fourth document only calibrates. Without documents
    of both classes the model keeps everything.
    """
    sample = labelled_sample(docs, labels, "quality", (per_class, per_class))
    table = sample.mapInArrow(
        _sample_features, "doc_id long, label int, index array<int>, value array<float>"
    ).toArrow()
    table = table.combine_chunks().sort_by([("label", "ascending"), ("doc_id", "ascending")])
    size = BLOCKS * BUCKETS
    target = table["label"].to_numpy().astype(float)
    if len(target) < 8 or target.min() == target.max():
        return QualityModel(np.zeros(size), 0.0, 0.0, 35.0)
    index, value = table["index"].combine_chunks(), table["value"].combine_chunks()
    starts = np.concatenate([[0], np.cumsum(index.value_lengths().to_numpy())])
    rows = Rows(index.flatten().to_numpy(), value.flatten().to_numpy().astype(float), starts)
    held_out = np.arange(len(target)) % 4 == 3
    weights, bias = fit_logistic(rows.take(~held_out), target[~held_out], size)
    slope, offset = fit_calibration(rows.take(held_out).dot(weights) + bias, target[held_out])
    return QualityModel(weights, bias, slope, offset)


def repeated_words(texts: Texts, width: int = REPEAT_WINDOW) -> np.ndarray:
    """Words of each text inside ``width``-word windows that the text holds twice or more."""
    starts, ends, first = texts.words()
    hashes = window_hash(span_hash(texts.prefix_hash(), starts, ends), width)
    owner = owners(first)
    inside = np.flatnonzero(owner[: len(hashes)] == owner[width - 1:])
    key = mix(hashes[inside] + owner[inside].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    _, which, n = np.unique(key, return_inverse=True, return_counts=True)
    found = inside[n[which] > 1]
    change = np.zeros(len(starts) + 1, dtype=np.int64)
    np.add.at(change, found, 1)
    np.add.at(change, np.minimum(found + width, len(starts)), -1)
    covered = np.concatenate([[0], np.cumsum(np.cumsum(change[:-1]) > 0)])
    return np.diff(covered[first])


def duplicate_lines(texts: Texts) -> np.ndarray:
    """Lines of each text that hold a word and equal an earlier line of the text."""
    starts, ends, first = texts.lines()
    word_starts, _, _ = texts.words()
    filled = np.searchsorted(word_starts, ends) > np.searchsorted(word_starts, starts)
    owner = owners(first)[filled]
    hashes = span_hash(texts.prefix_hash(), starts[filled], ends[filled])
    key = mix(hashes + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    _, earliest = np.unique(key, return_index=True)
    lines = np.bincount(owner, minlength=len(texts))
    return lines - np.bincount(owner[earliest], minlength=len(texts))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Statistics and verdict for every document (doc_id, text); other columns are ignored.

    A null or empty text has no words, so it fails the plain rules. Repeated
    rows are scored row by row.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            starts, _, first = texts.words()
            n_words = np.diff(first)
            inside = np.zeros(len(texts.data), dtype=bool)
            inside[:] = (texts.data & 0xC0) != 0x80
            inside &= ~np.isin(texts.data, (32, 9, 10, 11, 12, 13))
            repeats = repeated_words(texts)
            failed = (n_words < MIN_WORDS) | (100 * repeats > MAX_REPEATED_PERCENT * n_words)
            probability = model.probability(texts)
            columns = [
                batch.column("doc_id"),
                *map(
                    pa.array,
                    (
                        n_words,
                        texts.count(inside),
                        texts.count(SYMBOLS[texts.data]),
                        duplicate_lines(texts),
                        repeats,
                        failed,
                        ~failed & (probability >= KEEP_PROBABILITY),
                        probability,
                    ),
                ),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=[f.split()[0] for f in SCHEMA.split(", ")])

    return docs.select("doc_id", "text").mapInArrow(score, SCHEMA)


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality statistics and verdict of every row of ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    model = fit_quality(docs, read_table(spark, tables_dir, "labels"))
    return score_quality(docs, model)
