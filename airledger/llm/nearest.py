"""Exact top-k search by inner product with pivot-table elimination.

The distances of every vector to a fixed set of pivots are computed once. By
the triangle inequality they bound the distance between a query and a
candidate from below, and so their inner product from above. Candidates are
evaluated in the order of these bounds; a query stops as soon as no remaining
bound can reach its k-th best score, so the result is exact.

Queries meet all rows in blocks of bounded size, each its own Spark group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airledger.llm.tables import stored
from airledger.session import read_table

TOP = 10
SCALE = 1024
QUERY_EVERY = 100
PIVOTS = 32
# Rows of a candidate block and of a query block.
CANDIDATE_BLOCK, QUERY_BLOCK = 4096, 1024
# Candidates evaluated between two looks at the bounds.
STEP = 256


def _matrix(column: pa.Array) -> np.ndarray:
    """Integer vectors as rows; shorter ones are filled up with zeros."""
    sizes = column.value_lengths().to_numpy()
    flat = column.flatten().to_numpy().astype(np.int64)
    out = np.zeros((len(column), int(sizes.max(initial=0))), dtype=np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = flat
    return out


def integer_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """(vec_id, v) with every component as floor(scale * x); unusable vectors are left out.

    A vector is unusable if it is null or holds a null or non-finite component.
    """
    x = F.transform("vec", lambda c: c.cast("double"))
    usable = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    whole = F.transform(x, lambda c: F.floor(c * F.lit(float(scale))).cast("long"))
    named = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias("vec"))
    return named.filter(F.col("vec_id").isNotNull() & usable).select("vec_id", whole.alias("v"))


def _with_pivot_distances(whole: DataFrame, pivots: np.ndarray) -> DataFrame:
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            v = _matrix(batch.column("v")).astype(float)
            width = max(v.shape[1], pivots.shape[1])
            v = np.pad(v, ((0, 0), (0, width - v.shape[1])))
            p = np.pad(pivots, ((0, 0), (0, width - pivots.shape[1])))
            far = np.stack([np.sqrt(((v - one) ** 2).sum(axis=1)) for one in p], axis=1)
            cuts = np.arange(len(v) + 1, dtype=np.int32) * far.shape[1]
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("v"), pa.ListArray.from_arrays(cuts, far.reshape(-1))],
                names=["vec_id", "v", "far"],
            )

    return whole.mapInArrow(measure, "vec_id long, v array<long>, far array<double>")


def _best_in_block(top: int):
    def search(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        is_query = table["is_query"].to_numpy()
        ids = table["vec_id"].to_numpy()
        vectors = _matrix(table["v"].combine_chunks())
        far = np.stack(table["far"].to_numpy()) if len(table) else np.zeros((0, 1))
        norm = (vectors.astype(float) ** 2).sum(axis=1)
        order = np.flatnonzero(~is_query)
        order = order[np.argsort(ids[order], kind="stable")]
        found_q, found_v, found_s = [], [], []
        for q in np.flatnonzero(is_query):
            least = np.abs(far[order] - far[q]).max(axis=1)
            # One unit more than the bound covers rounding of the distances.
            bound = (norm[order] + norm[q] - least**2) / 2 * (1 + 1e-9) + 1
            bound[ids[order] == ids[q]] = -np.inf
            ranked = np.argsort(-bound, kind="stable")
            best_s, best_i = np.zeros(0, np.int64), np.zeros(0, np.int64)
            for at in range(0, len(ranked), STEP):
                some = ranked[at: at + STEP]
                some = some[bound[some] > -np.inf]
                if not len(some) or (len(best_s) == top and bound[some[0]] < best_s[-1]):
                    break
                rows = order[some]
                best_s = np.concatenate([best_s, vectors[rows] @ vectors[q]])
                best_i = np.concatenate([best_i, ids[rows]])
                first = np.lexsort((best_i, -best_s))[:top]
                best_s, best_i = best_s[first], best_i[first]
            found_q.append(np.full(len(best_s), ids[q]))
            found_v.append(best_i)
            found_s.append(best_s)
        none = [np.zeros(0, np.int64)]
        return pa.table(
            {
                "query_id": np.concatenate(found_q or none),
                "vec_id": np.concatenate(found_v or none),
                "score": np.concatenate(found_s or none),
            }
        )

    return search


def _own_block(blocks: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")


def _every_block(blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))


def top_inner_products(
    vectors: DataFrame, is_query: Column, top: int = TOP, pivots: int = PIVOTS
) -> DataFrame:
    """The ``top`` rows of highest integer inner product for every query row.

    ``vectors`` has vec_id and embedding; ``is_query`` is a condition on
    vec_id. A query's own id is no candidate; ties go to the smaller vec_id.
    """
    whole = integer_vectors(vectors)
    chosen = whole.orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots).toArrow()
    if not len(chosen):
        return whole.select(
            F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0).cast("long").alias("score")
        )
    table = stored(
        _with_pivot_distances(whole, _matrix(chosen["v"].combine_chunks()).astype(float)), "pivot-table"
    )
    counts = table.agg(F.count(F.lit(1)), F.count_if(is_query)).first()
    blocks, query_blocks = -(-counts[0] // CANDIDATE_BLOCK), max(1, -(-counts[1] // QUERY_BLOCK))
    candidates = table.withColumn("is_query", F.lit(False)).withColumn("block", _own_block(blocks))
    candidates = candidates.withColumn("query_block", _every_block(query_blocks))
    queries = table.filter(is_query).withColumn("is_query", F.lit(True))
    queries = queries.withColumn("query_block", _own_block(query_blocks))
    queries = queries.withColumn("block", _every_block(blocks))
    met = candidates.unionByName(queries).groupBy("block", "query_block")
    best = met.applyInArrow(_best_in_block(top), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).filter(F.col("rank") <= top).select(
        "query_id", "rank", "vec_id", "score"
    )


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best matches for every hundredth row of ``embeddings`` among all rows."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return top_inner_products(vectors, F.col("vec_id") % QUERY_EVERY == 0)
