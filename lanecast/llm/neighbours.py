"""Nearest neighbours by cosine, with randomly rotated one-bit codes.

Every vector is scaled to length one, rotated by one random matrix, and reduced to the signs of
its coordinates plus one scalar: how well the signs point in the vector's direction. From these an
inner product can be estimated, with an error that the scalar bounds with high probability. The
best estimates are compared exactly first; then only vectors whose upper bound reaches the k-th
best score so far are compared as well.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEED = 7
#: Width of the error bound in standard deviations of the estimate.
CONFIDENCE = 4.0
PART_VECTORS = 8192
PART_QUERIES = 4096
CHUNK = 128
PAIRS = 1 << 16


def rotation(dimension: int) -> np.ndarray:
    """A random orthogonal matrix, the same in every task."""
    q, r = np.linalg.qr(np.random.default_rng(SEED).standard_normal((dimension, dimension)))
    return q * np.sign(np.diag(r))


def encode(unit: np.ndarray, turned_by: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed signs of rotated unit vectors, and the inner product of each vector with its signs' direction."""
    turned = unit @ turned_by
    return np.packbits(turned > 0, axis=1), np.abs(turned).sum(axis=1) / np.sqrt(unit.shape[1])


def estimate(codes: np.ndarray, fit: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated inner products of rotated queries with coded vectors, and each vector's error bound."""
    dimension = queries.shape[1]
    signs = (2.0 * np.unpackbits(codes, axis=1, count=dimension) - 1).astype(np.float32)
    products = queries.astype(np.float32) @ signs.T / (np.sqrt(dimension) * fit)
    error = CONFIDENCE * np.sqrt(np.maximum(1 - fit**2, 0) / fit**2 / max(dimension - 1, 1))
    return products, error


def _matrix(table: pa.Table, name: str) -> np.ndarray:
    values = table.column(name).combine_chunks()
    flat = values.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(values), -1)


def _lengths(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", vectors, vectors))


def _cosines(q: np.ndarray, v: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Exact cosines of chosen pairs, a bounded number at a time."""
    q_length, v_length = _lengths(q), _lengths(v)
    found = np.empty(len(rows))
    for low in range(0, len(rows), PAIRS):
        i, j = rows[low : low + PAIRS], columns[low : low + PAIRS]
        found[low : low + PAIRS] = np.einsum("ij,ij->i", q[i], v[j]) / (q_length[i] * v_length[j])
    return found


def _best(rows: np.ndarray, columns: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of each row's k best pairs, ties to the smaller id."""
    order = np.lexsort((ids[columns], -scores, rows))
    sorted_rows = rows[order]
    first = np.searchsorted(sorted_rows, sorted_rows)
    return order[np.arange(len(order)) - first < k]


def _search(queries: pa.Table, vectors: pa.Table, k: int) -> pa.Table:
    names = ["query_id", "vec_id", "score"]
    found: list[tuple] = []
    if queries.num_rows and vectors.num_rows:
        asked, q = queries.column("id").to_numpy(), _matrix(queries, "vector")
        ids, v = vectors.column("id").to_numpy(), _matrix(vectors, "vector")
        q_length, v_length = _lengths(q), _lengths(v)
        turned_by = rotation(v.shape[1])
        codes, fit = encode(v / v_length[:, None], turned_by)
        for low in range(0, len(q), CHUNK):
            part = slice(low, low + CHUNK)
            products, error = estimate(codes, fit, (q[part] / q_length[part, None]) @ turned_by)
            own = asked[part, None] == ids[None, :]
            products[own] = -np.inf
            first = np.argpartition(-products, min(8 * k, len(ids)) - 1, axis=1)[:, : 8 * k]
            at = np.repeat(np.arange(len(first)), first.shape[1])
            scores = _cosines(q[part], v, at, first.ravel()).reshape(first.shape)
            scores[np.take_along_axis(own, first, axis=1)] = -np.inf
            scores = np.sort(scores, axis=1)
            limit = scores[:, -k] if scores.shape[1] >= k else np.full(len(scores), -np.inf)
            rows, columns = np.nonzero((products + error >= limit[:, None] - 1e-6) & ~own)
            exact = _cosines(q[part], v, rows, columns)
            best = _best(rows, columns, exact, ids, k)
            found.append((asked[part][rows[best]], ids[columns[best]], exact[best]))
    if not found:
        found.append((np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)))
    return pa.table([pa.array(np.concatenate(x)) for x in zip(*found)], names=names)


def _usable(vector: Column) -> Column:
    """Neither null nor zero, and without null, NaN or infinite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def nearest_neighbours(
    vectors: DataFrame, queries: Column, k: int = 5, vec_id: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """The `k` nearest other vectors of every row that `queries` selects.

    Returns `query_id`, `rank` (from 1), `vec_id` and `score`, the cosine in double precision;
    ties go to the smaller id, and a query with fewer than `k` candidates gets all of them. Rows
    without an id, and vectors that are null, zero or not finite take no part. Only vectors with
    equally many components are compared. Repeated rows are candidates each; a query never finds its own id. An empty
    table gives an empty result.
    """
    rows = vectors.select(
        F.col(vec_id).cast("long").alias("id"),
        F.col(vector).cast("array<double>").alias("vector"),
        F.size(vector).alias("size"),
        F.coalesce(queries, F.lit(False)).alias("asked"),
    ).where(F.col("id").isNotNull() & _usable(F.col("vector")))
    facts = rows.agg(F.count("*").alias("n"), F.count_if("asked").alias("asked")).first()
    # Every part of the queries meets every part of the vectors in a task of bounded size.
    parts, query_parts = 1 + facts["n"] // PART_VECTORS, 1 + facts["asked"] // PART_QUERIES

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def some(n: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")

    searched = rows.select("id", "vector", "size", some(parts).alias("part"), every(query_parts).alias("query_part"))
    asked = (
        rows.where("asked")
        .dropDuplicates(["id", "size"])
        .select("id", "vector", "size", every(parts).alias("part"), some(query_parts).alias("query_part"))
    )
    found = (
        asked.groupBy("size", "part", "query_part")
        .cogroup(searched.groupBy("size", "part", "query_part"))
        .applyInArrow(lambda a, b: _search(a, b, k), "query_id long, vec_id long, score double")
    )
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
