"""Near-duplicate documents by b-bit MinHash.

Documents are compared by their sets of distinct word shingles. Each distinct
set gets 128 minima: groups of four form 32 band keys, and the lowest two bits
of each minimum are packed into a 256-bit signature. Documents that share a
band key are candidates; counting equal bits of their signatures, corrected
for chance collisions, estimates the similarity; the full sets confirm a link.

A band key may be shared by a large group. Its members are first compared with
one leader only, in a few rounds with other leaders each time, which brings
similar documents together without pairing them all up. Keys whose members
are all in one group then need nothing more. For the others, only members
outside the leader's group are compared with the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.llm.components import connected_components
from airledger.llm.scan import Texts, mix, owners, span_hash, text_slices, window_hash
from airledger.llm.tables import stored
from airledger.session import maybe_broadcast, read_table

SHINGLE_WORDS = 5
MIN_PERCENT = 75
# Two documents of similarity 0.75 share no band key once in about 200,000 times.
BANDS, ROWS = 32, 4
PERMUTATIONS = BANDS * ROWS
KEPT_BITS = 2
# More than four standard deviations below the similarity sought, so sampling error loses no link.
MIN_ESTIMATE = 0.56
# Rounds of comparing each document with leaders before the rest is compared in full.
LEADER_ROUNDS = 2

_FACTORS = np.random.Generator(np.random.PCG64(7)).integers(
    1, 1 << 63, size=PERMUTATIONS, dtype=np.uint64
) * np.uint64(2) + np.uint64(1)

SIGNATURE = [f"bits{k}" for k in range(PERMUTATIONS * KEPT_BITS // 64)]
SCHEMA = "doc_id long, n_shingles long, set_hash long, " + ", ".join(
    f"{name} long" for name in SIGNATURE
) + ", bands array<long>"


def shingle_sets(texts: Texts, width: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct 48-bit shingle hashes per document, sorted, with each document's offset.

    A text with fewer than ``width`` words is one shingle; one without words has none.
    """
    starts, ends, first = texts.words()
    words, owner = span_hash(texts.prefix_hash(lower=True), starts, ends), owners(first)
    hashes = window_hash(words, width)
    inside = np.flatnonzero(owner[: len(hashes)] == owner[width - 1:])
    keys = [_key(owner[inside], hashes[inside])]
    for size in range(1, width):
        short = np.flatnonzero(np.diff(first) == size)
        whole = window_hash(words, size)[first[short]] if len(short) else np.zeros(0, np.uint64)
        keys.append(_key(short, whole + np.uint64(size)))
    key = np.sort(np.concatenate(keys))
    if len(key):
        key = key[np.concatenate([[True], key[1:] != key[:-1]])]
    offsets = np.searchsorted(key, np.arange(len(texts) + 1, dtype=np.uint64) << np.uint64(48))
    return key & np.uint64((1 << 48) - 1), offsets


def _key(owner: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return owner.astype(np.uint64) << np.uint64(48) | hashes >> np.uint64(16)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, texts in text_slices(batches):
        hashes, offsets = shingle_sets(texts)
        sizes = np.diff(offsets)
        filled = np.flatnonzero(sizes)
        begin = offsets[:-1][filled]
        mixed = mix(hashes + np.uint64(1))
        minima = np.zeros((PERMUTATIONS, len(filled)), dtype=np.uint64)
        total = np.zeros(len(texts), dtype=np.uint64)
        if len(filled):
            for k, factor in enumerate(_FACTORS):
                np.minimum.reduceat(mixed * factor, begin, out=minima[k])
            total[filled] = np.add.reduceat(mix(mixed), begin)
        minima = mix(minima)
        low = minima & np.uint64((1 << KEPT_BITS) - 1)
        per_word = 64 // KEPT_BITS
        packed = np.zeros((len(SIGNATURE), len(texts)), dtype=np.uint64)
        for k in range(PERMUTATIONS):
            packed[k // per_word, filled] |= low[k] << np.uint64(KEPT_BITS * (k % per_word))
        bands = np.zeros((len(filled), BANDS), dtype=np.uint64)
        for b in range(BANDS):
            rows = minima[b * ROWS: (b + 1) * ROWS]
            bands[:, b] = window_hash(np.vstack([rows, np.full((1, len(filled)), b, np.uint64)]), ROWS + 1)[0]
        cuts = np.concatenate([[0], np.cumsum((sizes > 0) * BANDS)]).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id").cast(pa.int64()),
                pa.array(sizes),
                pa.array(total.view(np.int64)),
                *[pa.array(row.view(np.int64)) for row in packed],
                pa.ListArray.from_arrays(cuts, bands.reshape(-1).view(np.int64)),
            ],
            names=["doc_id", "n_shingles", "set_hash", *SIGNATURE, "bands"],
        )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, texts in text_slices(batches):
        hashes, offsets = shingle_sets(texts)
        shingles = pa.ListArray.from_arrays(offsets.astype(np.int32), hashes.view(np.int64))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").cast(pa.int64()), shingles], names=["doc", "shingles"]
        )


def estimated_similarity(left: str, right: str) -> Column:
    """Similarity of two signatures: share of equal minima, less those equal by chance."""
    differ = F.lit(0)
    for name in SIGNATURE:
        x = F.col(f"{left}.{name}").bitwiseXOR(F.col(f"{right}.{name}"))
        any_bit = x.bitwiseOR(F.shiftrightunsigned(x, 1)).bitwiseAND(F.lit(0x5555555555555555))
        differ = differ + F.bit_count(any_bit)
    chance = 0.5**KEPT_BITS
    return (1 - differ / PERMUTATIONS - chance) / (1 - chance)


def _may_match(left: str, right: str) -> Column:
    small = F.least(f"{left}.n_shingles", f"{right}.n_shingles")
    large = F.greatest(f"{left}.n_shingles", f"{right}.n_shingles")
    return (100 * small >= MIN_PERCENT * large) & (estimated_similarity(left, right) >= MIN_ESTIMATE)


def _similar(a: Column, b: Column) -> Column:
    """100 * shared >= 75 * (all - shared), written with one intersection."""
    shared = F.size(F.array_intersect(a, b))
    return (100 + MIN_PERCENT) * shared >= MIN_PERCENT * (F.size(a) + F.size(b))


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    a = sets.select(F.col("doc").alias("a"), F.col("shingles").alias("a_set"))
    b = sets.select(F.col("doc").alias("b"), F.col("shingles").alias("b_set"))
    both = pairs.join(a, "a").join(b, "b")
    return both.filter(_similar(F.col("a_set"), F.col("b_set"))).select("a", "b")


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Group documents (doc_id, text) linked by a Jaccard similarity of at least 0.75.

    Returns doc_id, n_shingles, component_id (the smallest doc_id that links
    lead to) and kept (true for that document). Documents without words are
    linked with nothing. Rows that repeat an id are copies of one document
    when their texts agree; other columns are ignored.
    """
    signed = stored(docs.select("doc_id", "text").mapInArrow(_signatures, SCHEMA), "signatures")
    same_set = ["n_shingles", "set_hash", "bits0"]
    filled = signed.filter("n_shingles > 0")
    first = filled.groupBy(*same_set).agg(F.min("doc_id").alias("doc"))
    # One row per distinct shingle set; copies rejoin at the end.
    distinct = filled.join(first.select(F.col("doc").alias("doc_id"), *same_set), ["doc_id", *same_set])
    distinct = stored(
        distinct.dropDuplicates(["doc_id", *same_set]).withColumnRenamed("doc_id", "doc"), "distinct-sets"
    )
    signatures = distinct.drop("bands", "set_hash")

    keys = distinct.select("doc", F.explode("bands").alias("key"))
    leaders = keys.groupBy("key").agg(F.min("doc").alias("lead"), F.max("doc").alias("last"))
    leaders = leaders.filter("lead < last").select("key", "lead")
    shared = stored(keys.join(leaders, "key"), "band-groups")

    involved = shared.select(F.col("doc").alias("doc_id")).distinct()
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(involved, "doc_id", "left_semi")
    sets = stored(texts.mapInArrow(_sets, "doc long, shingles array<long>").dropDuplicates(["doc"]), "sets")

    groups = connected_components(_leader_links(shared, None, signatures, sets))
    for turn in range(1, LEADER_ROUNDS):
        other = F.min_by("doc", F.xxhash64(F.lit(turn), "doc"))
        led = shared.drop("lead").join(shared.groupBy("key").agg(other.alias("lead")), "key")
        more = stored(_leader_links(led, groups, signatures, sets), "links")
        if more.isEmpty():
            break
        groups = connected_components(_stars(groups).union(more))
    rest = _links_between_groups(shared, groups, distinct, sets)
    every = connected_components(_stars(groups).union(rest))
    members = filled.select("doc_id", *same_set).join(first, same_set)
    placed = members.join(every, members["doc"] == every["node"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc").alias("component_id")
    )
    alone = signed.filter("n_shingles = 0").select(
        "doc_id", "n_shingles", F.col("doc_id").alias("component_id")
    )
    return placed.union(alone).withColumn("kept", F.col("doc_id") == F.col("component_id"))


def _stars(groups: DataFrame) -> DataFrame:
    """Links from every node to its group's smallest, which stand for all links found so far."""
    return groups.select(F.col("node").alias("a"), F.col("component").alias("b"))


def _leader_links(
    shared: DataFrame, groups: DataFrame | None, signatures: DataFrame, sets: DataFrame
) -> DataFrame:
    """Confirmed links of documents with the most similar leader outside their own group."""
    pairs = shared.filter("doc != lead").select("doc", "lead").distinct()
    if groups is not None:
        of_doc = groups.select(F.col("node").alias("doc"), F.col("component").alias("doc_group"))
        of_lead = groups.select(F.col("node").alias("lead"), F.col("component").alias("lead_group"))
        pairs = pairs.join(of_doc, "doc", "left").join(of_lead, "lead", "left")
        apart = F.coalesce("doc_group", "doc") != F.coalesce("lead_group", "lead")
        pairs = pairs.filter(apart).select("doc", "lead")
    own, other = signatures.alias("own"), signatures.withColumnRenamed("doc", "lead").alias("other")
    near = pairs.join(own, "doc").join(other, "lead").filter(_may_match("own", "other"))
    best = near.groupBy(F.col("doc").alias("a")).agg(
        F.max_by("lead", F.struct(estimated_similarity("own", "other"), -F.col("lead"))).alias("b")
    )
    return _confirmed(best, sets)


def _links_between_groups(
    shared: DataFrame, groups: DataFrame, distinct: DataFrame, sets: DataFrame
) -> DataFrame:
    """Links between documents that share a band key but are in different groups so far.

    The join compares full sets itself, each pair under the first key it
    shares, so it returns links only, however many documents are merely alike.
    """
    group = F.coalesce("component", "doc")
    placed = shared.join(groups, shared["doc"] == groups["node"], "left").select(
        "key", "doc", "lead", group.alias("group")
    )
    mixed = placed.groupBy("key").agg(
        F.min("group").alias("low"),
        F.max("group").alias("high"),
        F.max(F.when(F.col("doc") == F.col("lead"), F.col("group"))).alias("home"),
    )
    mixed = mixed.filter("low < high").select("key", "home")
    members = placed.join(mixed, "key").join(distinct.drop("set_hash"), "doc").join(sets, "doc")
    members = stored(members, "mixed-band-groups")
    a, b = members.alias("a"), members.alias("b")
    links = a.filter("a.group != a.home").join(
        b,
        (F.col("a.key") == F.col("b.key"))
        & (F.col("a.group") != F.col("b.group"))
        & ((F.col("b.group") == F.col("b.home")) | (F.col("a.doc") < F.col("b.doc")))
        & _may_match("a", "b")
        & (F.get(F.array_intersect("a.bands", "b.bands"), F.lit(0)) == F.col("a.key"))
        & _similar(F.col("a.shingles"), F.col("b.shingles")),
    )
    return links.select(F.col("a.doc").alias("a"), F.col("b.doc").alias("b"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every row of ``documents``."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """The documents (doc_id, text, any other columns) with one document left of each group.

    That is the one with the smallest id. Of rows that repeat both id and text
    one stays; rows without an id all stay.
    """
    dropped = near_duplicate_groups(docs).filter("not kept").select("doc_id").distinct()
    left = docs.join(maybe_broadcast(stored(dropped, "dropped-copies")), "doc_id", "left_anti")
    # Only rows with a repeated id are shuffled with their texts.
    repeated = docs.filter(F.col("doc_id").isNotNull()).groupBy("doc_id").count().filter("count > 1")
    repeated = maybe_broadcast(stored(repeated.select("doc_id"), "repeated-ids"))
    once = left.join(repeated, "doc_id", "left_anti")
    again = left.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return once.unionByName(again).select(*[F.col(f"`{c}`") for c in docs.columns])
