"""Nearest-neighbour search with randomly rotated one-bit codes (RaBitQ).

Each vector is encoded as the sign bits of its randomly rotated direction from the centroid.
Together with two scalars, the code gives an unbiased estimate of the distance to any query and an
error bound. Exact distances are computed only for vectors that the bound cannot prune.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from instep.llm.arrays import to_binary_array, to_struct_array, from_binary_array
from instep.llm.texts import share
from instep.runtime import collect_bounded

# Each task compares an index shard with a query block, each holding about this many vector elements.
TILE_NUMBERS = 1 << 22

_QUERIES_PER_BATCH = 256
_VECTORS_PER_BATCH = 2048
_ELEMENTS_PER_BATCH = 1 << 20


class Quantizer(NamedTuple):
    """RaBitQ parameters. ``rotation`` has one orthonormal row per dimension and one column per code bit."""

    centre: np.ndarray
    rotation: np.ndarray

    def rotate(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's rotated unit direction and its distance from the centroid."""
        residuals = vectors - self.centre
        norms = np.linalg.norm(residuals, axis=1)
        residuals[norms == 0, 0] = 1
        return (
            residuals / np.where(norms == 0, 1, norms)[:, None] @ self.rotation,
            norms,
        )


class VectorIndex(NamedTuple):
    """``rows`` holds each vector with its ``code``, residual ``norm`` and ``alignment``
    (the cosine similarity between the code and the rotated residual)."""

    rows: DataFrame
    size: int
    quantizer: Quantizer


def build_index(vectors: DataFrame, min_bits: int = 256, seed: int = 0) -> VectorIndex:
    """Build an index from ``vec_id`` and ``embedding``, encoding the rows without a shuffle.

    Codes have one bit per dimension. Vectors with fewer than ``min_bits`` dimensions are projected
    up to that many, which tightens the bounds. Rows with a null id are skipped, as are vectors that
    are null, all zero, not of the most common length, or contain a null or non-finite value.
    """
    dim_counts = (
        _filter_valid_vectors(vectors)
        .groupBy(F.size("embedding").alias("length"))
        .count()
    )
    dim, num_vectors = dim_counts.orderBy(F.desc("count"), "length").first() or (1, 0)
    valid_df = _filter_valid_vectors(vectors).filter(F.size("embedding") == dim)
    means = valid_df.select(F.posexplode("embedding")).groupBy("pos").agg(F.avg("col"))
    centroid = np.array(
        [mean for _, mean in sorted(collect_bounded(means, "dimensions"))] or [0.0]
    )
    num_bits = 8 * math.ceil(max(dim, min_bits) / 8)
    rotation = np.linalg.qr(
        np.random.default_rng(seed).standard_normal((num_bits, dim))
    )[0].T
    quantizer = Quantizer(centroid, rotation)
    get_quantizer = share(vectors.sparkSession, quantizer)

    def encode(column: pa.Array) -> pa.Array:
        directions, norms = get_quantizer().rotate(_to_matrix(column, dim))
        codes = to_binary_array(
            np.packbits(directions > 0), np.arange(len(column) + 1) * (num_bits // 8)
        )
        alignment = np.abs(directions).sum(axis=1) / math.sqrt(num_bits)
        return to_struct_array(code=codes, norm=norms, alignment=alignment)

    encoded = F.arrow_udf(encode, "code binary, norm double, alignment double")(
        "embedding"
    )
    return VectorIndex(
        valid_df.select("*", F.inline(F.array(encoded))), num_vectors, quantizer
    )


def search(
    index: VectorIndex, queries: DataFrame, k: int = 10, margin: float = 2.5
) -> DataFrame:
    """Return each query's k nearest neighbours as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    The score is the exact Euclidean distance, and ties go to the smaller id. A vector is pruned if
    its estimated distance exceeds the k-th best by ``margin`` standard errors. Queries have the same
    schema and validity rules as the indexed vectors. They are deduplicated by id and never match a
    row with their own id. Every query is compared with every code, in tiles of bounded size; the
    number of exact distance computations is not capped.
    """
    spark = queries.sparkSession
    dim = len(index.quantizer.centre)
    queries = _filter_valid_vectors(queries).filter(F.size("embedding") == dim)
    queries = queries.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    num_blocks = 1 + queries.count() * dim // TILE_NUMBERS
    parallelism = spark.sparkContext.defaultParallelism
    num_shards = max(1 + index.size * dim // TILE_NUMBERS, parallelism // num_blocks)
    get_quantizer = share(spark, index.quantizer)

    def assign_tiles(
        df: DataFrame,
        partition_col: str,
        num_partitions: int,
        replica_col: str,
        num_replicas: int,
    ) -> DataFrame:
        df = df.withColumn(
            partition_col, F.pmod(F.hash("vec_id"), F.lit(num_partitions))
        )
        return df.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
        )

    def search_tile(query_table: pa.Table, index_table: pa.Table) -> pa.Table:
        return _Shard(index_table, get_quantizer(), margin).search(query_table, k)

    query_tiles = assign_tiles(
        queries, "block", num_blocks, "shard", num_shards
    ).groupBy("block", "shard")
    index_tiles = assign_tiles(
        index.rows, "shard", num_shards, "block", num_blocks
    ).groupBy("block", "shard")
    schema = "query_id long, vec_id long, score double"
    candidates = query_tiles.cogroup(index_tiles).applyInArrow(search_tile, schema)
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    non_null_df = vectors.select(F.col("vec_id").cast("long"), "embedding").dropna()
    return non_null_df.filter(is_finite & F.exists("embedding", lambda x: x != 0))


def _to_matrix(column: pa.Array, dim: int) -> np.ndarray:
    return column.flatten().to_numpy().astype(np.float64).reshape(-1, dim)


class _Shard:
    """An in-memory index shard, sorted by id so that ties go to the smaller id."""

    def __init__(
        self, index_table: pa.Table, quantizer: Quantizer, margin: float
    ) -> None:
        index_table, (dim, num_bits) = (
            index_table.sort_by("vec_id"),
            quantizer.rotation.shape,
        )
        self._quantizer = quantizer
        self._ids = index_table["vec_id"].to_numpy()
        self._vectors = _to_matrix(index_table["embedding"].combine_chunks(), dim)
        self._codes = from_binary_array(index_table["code"])[0].reshape(
            -1, num_bits // 8
        )
        self._norms = index_table["norm"].to_numpy()
        alignment = index_table["alignment"].to_numpy()
        self._scales = 1 / (alignment * math.sqrt(num_bits))
        self._errors = margin * np.sqrt(
            np.maximum(alignment**-2 - 1, 0) / (num_bits - 1)
        )

    def search(self, query_table: pa.Table, k: int) -> pa.Table:
        query_ids = query_table["vec_id"].to_numpy()
        queries = _to_matrix(
            query_table["embedding"].combine_chunks(), len(self._quantizer.centre)
        )
        top_rows = np.zeros((len(query_ids), k), np.int64)
        top_scores = np.full((len(query_ids), k), np.inf)
        for start in range(0, len(query_ids), _QUERIES_PER_BATCH):
            part = slice(start, start + _QUERIES_PER_BATCH)
            self._improve(
                query_ids[part], queries[part], top_rows[part], top_scores[part]
            )
        query, rank = np.nonzero(top_scores < np.inf)
        columns = [
            query_ids[query],
            self._ids[top_rows[query, rank]],
            top_scores[query, rank],
        ]
        return pa.table(columns, names=["query_id", "vec_id", "score"])

    def _improve(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        top_rows: np.ndarray,
        top_scores: np.ndarray,
    ) -> None:
        (directions, norms), k = self._quantizer.rotate(queries), top_rows.shape[1]
        for start in range(0, len(self._ids), _VECTORS_PER_BATCH):
            part = slice(start, start + _VECTORS_PER_BATCH)
            lower_bounds = self._least_squared_distances(directions, norms, part)
            lower_bounds[query_ids[:, None] == self._ids[part]] = np.nan
            if start == 0:
                # Score the most promising candidates first to set the initial pruning threshold.
                candidates = np.argsort(lower_bounds, axis=1)[:, :k]
                query = np.repeat(np.arange(len(query_ids)), candidates.shape[1])
                not_self = query_ids[query] != self._ids[candidates.ravel()]
                self._measure(
                    queries,
                    query[not_self],
                    candidates.ravel()[not_self],
                    top_rows,
                    top_scores,
                )
                lower_bounds[query, candidates.ravel()] = np.nan
            query, row = np.nonzero(
                lower_bounds <= top_scores[:, -1:] ** 2 * (1 + 1e-9)
            )
            self._measure(queries, query, row + start, top_rows, top_scores)

    def _least_squared_distances(
        self, directions: np.ndarray, norms: np.ndarray, part: slice
    ) -> np.ndarray:
        signs = np.unpackbits(self._codes[part], axis=1).astype(np.float32) * 2 - 1
        cosines = (
            directions.astype(np.float32) @ signs.T * self._scales[part]
            + self._errors[part]
        )
        query_norms = norms[:, None]
        vector_norms = self._norms[part]
        return (
            query_norms**2 + vector_norms**2 - 2 * query_norms * vector_norms * cosines
        )

    def _measure(
        self,
        queries: np.ndarray,
        query: np.ndarray,
        row: np.ndarray,
        top_rows: np.ndarray,
        top_scores: np.ndarray,
    ) -> None:
        """Compute exact distances for the (query, row) pairs and update each query's top k in place."""
        num_elements = len(row) * queries.shape[1]
        batches = np.array_split(
            np.arange(len(row)), 1 + num_elements // _ELEMENTS_PER_BATCH
        )
        distances = [
            np.linalg.norm(queries[query[b]] - self._vectors[row[b]], axis=1)
            for b in batches
        ]
        num_queries, k = top_rows.shape
        query, row = np.append(np.arange(num_queries).repeat(k), query), np.append(
            top_rows, row
        )
        distances = np.concatenate([top_scores.ravel(), *distances])
        order = np.lexsort((row, distances, query))
        top_idx = order[
            np.searchsorted(query[order], np.arange(num_queries))[:, None]
            + np.arange(k)
        ]
        top_rows[:], top_scores[:] = row[top_idx], distances[top_idx]
