"""Toxicity severity by cumulative-link ordinal regression over sparse word features.

Severity grades are ordered: 0 is clean, higher is worse. One weight vector is
shared by all grade thresholds, so P(grade >= k) = sigmoid(w.x - threshold_k),
and a document's expected severity is the sum of these probabilities. Features
are the distinct words of a text and their beginnings, which catches inflected
forms; only those that mark toxic documents in the labelled sample are kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.llm.learning import Rows, labelled_sample, sigmoid
from airledger.llm.scan import Texts, owners, span_hash, text_slices
from airledger.session import read_table

# At most so many clean and toxic labelled documents are used to fit the model.
SAMPLE_SIZES = (6000, 2000)
# Grades above clean that labelled toxic documents are spread over.
GRADES = 3
# A document is toxic when it has a grade above 0 with this probability: a toxic
# document that stays is taken to do three times the harm of a clean one that goes.
TOXIC_PROBABILITY = 0.25
# Word beginnings used as features, in bytes.
STEMS = (4, 5, 6)
# Evidence a feature needs: toxic documents holding it times the log of its odds ratio.
# Which of these limits is used is decided on a fifth of the sample that is not fitted on.
EVIDENCE_LIMITS = (15.0, 11.0, 8.0)
MAX_FEATURES = 20_000

# Bytes between words: ASCII other than letters and digits.
NOT_LETTER = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])

SCHEMA = "doc_id long, severity double, toxic boolean"


@dataclass
class SeverityModel:
    """Sorted feature hashes, their shared weights, and one threshold per grade above 0."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def grade_probabilities(self, texts: Texts) -> np.ndarray:
        """P(grade >= k) for k = 1, 2, ... (one column each)."""
        owner, feature = matches(texts, self.features)
        score = np.bincount(owner, weights=self.weights[feature], minlength=len(texts))
        return sigmoid(score[:, None] - self.thresholds[None, :])


def word_features(texts: Texts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per feature kind: the document and the hash of every word or word beginning."""
    starts, ends, first = texts.words(NOT_LETTER)
    prefix, owner = texts.prefix_hash(lower=True), owners(first)
    yield owner, span_hash(prefix, starts, ends)
    for size in STEMS:
        longer = ends - starts > size
        begin = starts[longer]
        yield owner[longer], span_hash(prefix, begin, begin + size) ^ np.uint64(size)


def matches(texts: Texts, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (document, feature index) pairs for the given sorted feature hashes."""
    if len(features) == 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    maybe = np.zeros(1 << 16, dtype=bool)
    maybe[features >> np.uint64(48)] = True
    pairs = []
    for owner, hashes in word_features(texts):
        near = maybe[hashes >> np.uint64(48)]
        owner, hashes = owner[near], hashes[near]
        at = np.minimum(np.searchsorted(features, hashes), len(features) - 1)
        found = features[at] == hashes
        pairs.append(owner[found] * len(features) + at[found])
    return np.divmod(np.unique(np.concatenate(pairs)), len(features))


def feature_lists(sample: DataFrame) -> DataFrame:
    """The distinct features of each sampled document (doc_id, label, words), row by row."""

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            kinds = list(word_features(texts))
            owner = np.concatenate([k[0] for k in kinds])
            hashes = np.concatenate([k[1] for k in kinds])
            order = np.lexsort((hashes, owner))
            owner, hashes = owner[order], hashes[order]
            new = np.ones(len(owner), dtype=bool)
            new[1:] = (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1])
            cuts = np.searchsorted(owner[new], np.arange(len(texts) + 1)).astype(np.int32)
            words = pa.ListArray.from_arrays(cuts, hashes[new].view(np.int64))
            columns = [batch.column("doc_id"), batch.column("label"), words]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "label", "words"])

    columns = sample.select("doc_id", "label", "text")
    return columns.mapInArrow(features, "doc_id long, label int, words array<long>")


def possible_markers(lists: DataFrame) -> np.ndarray:
    """Features, sorted by hash, with at least half the least evidence that a marker needs.

    They are counted where the lists are, so only these few reach the driver.
    """
    rows, toxic = lists.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0))).first()
    if not 0 < toxic < rows:
        return np.zeros(0, np.uint64)
    held = lists.select("label", F.explode("words").alias("feature"))
    counts = held.groupBy("feature").agg(F.sum("label").alias("bad"), F.count(F.lit(1)).alias("all"))
    ratio = (F.col("bad") / toxic) / ((F.col("all") - F.col("bad") + 0.5) / (rows - toxic))
    evidence = (F.col("bad") * F.log(ratio)).alias("evidence")
    # A feature of a single toxic document tells nothing about others.
    found = counts.filter("bad > 1").select("feature", evidence)
    found = found.filter(F.col("evidence") >= min(EVIDENCE_LIMITS) / 2)
    best = found.orderBy(F.desc("evidence"), "feature").limit(MAX_FEATURES).select("feature").toArrow()
    return np.sort(best["feature"].to_numpy().view(np.uint64))


def held_features(lists: DataFrame, known: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which of the ``known`` features the documents hold, in order of their ids.

    Returns the label of every document, and the distinct (document, feature) pairs.
    """

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.fill_null(pc.list_value_length(batch.column("words")), 0).to_numpy(zero_copy_only=False)
            hashes = batch.column("words").flatten().to_numpy().view(np.uint64)
            useful = known[np.minimum(np.searchsorted(known, hashes), len(known) - 1)] == hashes
            cuts = np.concatenate([[0], np.cumsum(useful)])[np.concatenate([[0], np.cumsum(lengths)])]
            words = pa.ListArray.from_arrays(cuts.astype(np.int32), hashes[useful].view(np.int64))
            columns = [batch.column("doc_id"), batch.column("label"), words]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "label", "words"])

    table = lists.mapInArrow(keep, lists.schema).toArrow().sort_by([("label", "ascending"), ("doc_id", "ascending")])
    words = table["words"].combine_chunks()
    owner = np.repeat(np.arange(len(words)), words.value_lengths().to_numpy())
    return table["label"].to_numpy().astype(float), owner, words.flatten().to_numpy().view(np.uint64)


def marker_features(owner: np.ndarray, hashes: np.ndarray, toxic: np.ndarray, limit: float) -> np.ndarray:
    """Features found much more often in toxic than in clean documents, sorted by hash.

    ``owner`` and ``hashes`` are the distinct (document, feature) pairs of the sample.
    """
    known, which = np.unique(hashes, return_inverse=True)
    bad = np.bincount(which, weights=toxic[owner], minlength=len(known))
    good = np.bincount(which, minlength=len(known)) - bad
    ratio = (bad / max(toxic.sum(), 1)) / ((good + 0.5) / max((1 - toxic).sum(), 1))
    evidence = bad * np.log(np.maximum(ratio, 1e-9))
    best = np.argsort(-evidence, kind="stable")[:MAX_FEATURES]
    return np.sort(known[best[evidence[best] >= limit]])


def grades_of(toxic: np.ndarray, markers: np.ndarray, grades: int = GRADES) -> np.ndarray:
    """Severity grades of labelled documents: 0 if clean, else by how many markers they hold.

    Toxic documents are cut into ``grades`` groups of about equal size.
    """
    grade = np.zeros(len(toxic), dtype=np.int64)
    bad = toxic > 0
    if bad.any():
        limits = np.quantile(markers[bad], np.arange(1, grades) / grades)
        grade[bad] = 1 + np.searchsorted(limits, markers[bad], side="left")
    return grade


def fit_ordinal(
    rows: Rows, grade: np.ndarray, size: int, steps: int = 300, rate: float = 0.3, l2: float = 1e-4
) -> tuple[np.ndarray, np.ndarray]:
    """Shared weights and ascending thresholds by adaptive gradient steps on the likelihood."""
    top = int(grade.max())
    weights, thresholds = np.zeros(size), np.arange(1.0, top + 1)
    seen, seen_t = np.full(size, 1e-12), np.full(top, 1e-12)
    for _ in range(steps):
        reach = sigmoid(rows.dot(weights)[:, None] - thresholds[None, :])
        reach = np.hstack([np.ones((len(rows), 1)), reach, np.zeros((len(rows), 1))])
        at = np.arange(len(rows))
        above, below = reach[at, grade], reach[at, grade + 1]
        likely = np.maximum(above - below, 1e-12)
        slope = -(1 - above - below) / len(rows)
        gradient = rows.transposed_dot(slope, size) + l2 * weights
        push = np.zeros(top + 2)
        np.add.at(push, grade, above * (1 - above) / likely / len(rows))
        np.add.at(push, grade + 1, -below * (1 - below) / likely / len(rows))
        seen += gradient**2
        seen_t += push[1:-1] ** 2
        weights -= rate * gradient / np.sqrt(seen)
        thresholds = np.maximum.accumulate(thresholds - rate * push[1:-1] / np.sqrt(seen_t))
        thresholds += np.arange(top) * 1e-6
    return weights, thresholds


def _fitted(owner: np.ndarray, hashes: np.ndarray, toxic: np.ndarray, limit: float) -> SeverityModel:
    """The model of a sample, given its distinct (document, feature) pairs in order of document."""
    features = marker_features(owner, hashes, toxic, limit) if 0 < toxic.sum() < len(toxic) else hashes[:0]
    if len(features) == 0:
        return SeverityModel(features, np.zeros(0), np.full(1, 35.0))
    at = np.minimum(np.searchsorted(features, hashes), len(features) - 1)
    found = features[at] == hashes
    at = at[found]
    starts = np.searchsorted(owner[found], np.arange(len(toxic) + 1))
    grade = grades_of(toxic, np.diff(starts))
    weights, thresholds = fit_ordinal(Rows(at, np.ones(len(at)), starts), grade, len(features))
    return SeverityModel(features, weights, thresholds)


def evidence_limit(owner: np.ndarray, hashes: np.ndarray, toxic: np.ndarray) -> float:
    """The limit whose model tells best which documents of every fifth, left out of it, are toxic."""
    held = np.arange(len(toxic)) % 5 == 4
    if not 0 < toxic[held].sum() < held.sum():
        return EVIDENCE_LIMITS[0]
    inside, outside = ~held[owner], held[owner]
    number = np.cumsum(~held) - 1
    losses = []
    for limit in EVIDENCE_LIMITS:
        model = _fitted(number[owner[inside]], hashes[inside], toxic[~held], limit)
        score = np.zeros(len(toxic))
        if len(model.features):
            at = np.minimum(np.searchsorted(model.features, hashes[outside]), len(model.features) - 1)
            known = model.features[at] == hashes[outside]
            np.add.at(score, owner[outside][known], model.weights[at[known]])
        said = sigmoid(score[held] - model.thresholds[0])
        right = np.where(toxic[held] > 0, said, 1 - said)
        losses.append(-np.log(np.maximum(right, 1e-3)).sum())
    return EVIDENCE_LIMITS[int(np.argmin(losses))]


def fit_severity(
    docs: DataFrame, labels: DataFrame, at_most: tuple[int, int] = SAMPLE_SIZES
) -> SeverityModel:
    """Fit the model on labelled documents (labels: doc_id, toxic 0 or 1).

    At most ``at_most`` clean and toxic documents are used, so what reaches the
    driver is bounded. Without documents of both classes nothing is toxic.
    Labels have no grades, so severity is relative: toxic documents of the
    sample are graded by how many toxic features they hold.
    """
    lists = feature_lists(labelled_sample(docs, labels, "toxic", at_most)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        known = possible_markers(lists)
        if len(known) == 0:
            return _fitted(np.zeros(0, np.int64), known, np.zeros(0), EVIDENCE_LIMITS[0])
        toxic, owner, hashes = held_features(lists, known)
    finally:
        lists.unpersist()
    return _fitted(owner, hashes, toxic, evidence_limit(owner, hashes, toxic))


def score_severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Expected severity and verdict of every document (doc_id, text), row by row.

    Other columns are ignored. A null or empty text scores as one without markers.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            reach = model.grade_probabilities(texts)
            columns = [
                batch.column("doc_id"),
                pa.array(reach.sum(axis=1)),
                pa.array(reach[:, 0] >= TOXIC_PROBABILITY),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "severity", "toxic"])

    return docs.select("doc_id", "text").mapInArrow(score, SCHEMA)


def without_toxic(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """The rows whose text is not toxic, with all their columns; null texts stay."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            clean = model.grade_probabilities(texts)[:, 0] < TOXIC_PROBABILITY
            yield batch.filter(pa.array(clean))

    return docs.mapInArrow(keep, docs.schema)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected severity and verdict for every row of ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    return score_severity(docs, fit_severity(docs, read_table(spark, tables_dir, "labels")))
