"""Nearest neighbours by randomly rotated one-bit codes.

Every vector is centred, rotated by one random rotation and kept as the signs
of its components, a bit each, with two scalars. Bits and scalars estimate the
inner product with a query without bias, and bound the error of the estimate.
Vectors whose lowest possible distance is beyond the k-th smallest highest
possible one are out. For the others, one matrix product gives the distances up
to rounding, and those that can be among the k nearest are compared exactly.

Queries and vectors meet in blocks of bounded size.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortspark.session import ship_by_value

# Rows that set the dimension and the centre; any centre gives right bounds.
SAMPLE_VECTORS = 5_000
BLOCK_VECTORS = 8_192
BLOCK_QUERIES = 2_048
# Queries of a block that are compared with its vectors at once.
BATCH_QUERIES = 16
# Width of the error bound, in standard deviations of the estimate.
BOUND = 4.0


def rotation(dimension: int, seed: int = 7) -> np.ndarray:
    """A random orthogonal matrix."""
    return np.linalg.qr(np.random.default_rng(seed).normal(size=(dimension, dimension)))[0]


def encoded(vectors: np.ndarray, centre: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed signs, distances from the centre, and each vector's inner product
    with the unit vector that its signs stand for."""
    moved = vectors - centre
    lengths = np.sqrt((moved ** 2).sum(axis=1))
    turned = moved @ turn / np.maximum(lengths, 1e-300)[:, None]
    return np.packbits(turned > 0, axis=1), lengths, np.abs(turned).sum(axis=1) / np.sqrt(vectors.shape[1])


def distance_bounds(queries: np.ndarray, codes: np.ndarray, lengths: np.ndarray, aligned: np.ndarray, centre: np.ndarray,
                    turn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lowest and highest likely squared distance of each encoded vector from
    one query, or from each of several."""
    dimension, moved = queries.shape[-1], queries - centre
    length = np.sqrt((moved ** 2).sum(axis=-1, keepdims=True))
    turned = moved @ turn / np.maximum(length, 1e-300)
    aligned = np.maximum(aligned, 1e-9)
    # The components with a set bit count twice, less all of them once.
    products = 2 * (turned @ np.unpackbits(codes, axis=1, count=dimension).T.astype(float)) - turned.sum(axis=-1, keepdims=True)
    estimate = products / (np.sqrt(dimension) * aligned)
    error = BOUND * np.sqrt(np.maximum(1 - aligned ** 2, 0) / max(dimension - 1, 1)) / aligned
    middle, scale = lengths ** 2 + length ** 2, 2 * lengths * length
    slack = 1e-9 * (1 + middle)
    return middle - scale * np.minimum(estimate + error, 1) - slack, middle - scale * np.maximum(estimate - error, -1) + slack


def product_bounds(queries: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Squared distance of each vector from each query by a matrix product,
    less and plus more than rounding can amount to."""
    middle = (queries ** 2).sum(axis=1)[:, None] + (vectors ** 2).sum(axis=1)
    distance = middle - 2 * (queries @ vectors.T)
    return distance - 1e-9 * middle, distance + 1e-9 * middle


def reach(highest: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Distance that the ``k`` nearest ids of each query can't exceed. ``ids``
    are sorted; rows that repeat one count as one, so each id has one bound."""
    first = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
    if len(first) <= k:
        return np.full((len(highest), 1), np.inf)
    return np.partition(np.minimum.reduceat(highest, first, axis=1), k - 1, axis=1)[:, k - 1:k]


def nearest(vectors: DataFrame, is_query: Column, k: int = 10, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The ``k`` nearest other vectors of every row where ``is_query`` holds.

    Returns (query_id, rank, id_column, score): ranks from 1, nearest first by
    Euclidean distance in double precision, ties to the smaller id. A query
    with fewer candidates gets them all. Null and zero vectors, vectors with
    null or non-finite components, vectors whose dimension isn't the usual one,
    and rows without an id take no part. Rows that repeat an id count as one,
    as near as the nearest of them. Other columns are ignored.
    """
    ship_by_value(sys.modules[__name__])
    valid = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    # Single precision stays as it is until the search, so that less is shuffled.
    vector = F.col(vector_column) if vectors.select(vector_column).dtypes[0][1] == "array<float>" else F.col(vector_column).cast("array<double>")
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), vector.alias("vector"), is_query.alias("is_query")) \
        .where(F.col("id").isNotNull() & F.col("vector").isNotNull() & valid)
    schema = f"query_id long, {id_column} long, score double"
    sizes = rows.groupBy(F.size("vector").alias("size")).agg(F.count(F.lit(1)).alias("n"), F.count_if("is_query").alias("queries")) \
        .orderBy(F.desc("n"), "size").limit(1).collect()
    if not sizes:
        return vectors.sparkSession.createDataFrame([], f"query_id long, rank int, {id_column} long, score double")
    dimension, count, queries = sizes[0]
    rows = rows.where(F.size("vector") == dimension)
    drawn = rows.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < min(1.0, SAMPLE_VECTORS / count) * (1 << 20)).select("vector").toArrow()["vector"]
    centre = np.mean([x.as_py() for x in drawn], axis=0) if len(drawn) else np.zeros(dimension)
    turn = rotation(dimension)
    slices, blocks = -(-count // BLOCK_VECTORS), max(1, -(-queries // BLOCK_QUERIES))

    def matrix(table: pa.Table) -> np.ndarray:
        return np.concatenate([np.zeros(0), *(chunk.flatten().to_numpy() for chunk in table["vector"].chunks)]).reshape(-1, dimension)

    def search(block: pa.Table, asked: pa.Table) -> pa.Table:
        """The k nearest of one block of vectors for one block of queries."""
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(block) and len(asked):
            by_id = np.argsort(block["id"].to_numpy())
            ids, content = block["id"].to_numpy()[by_id], matrix(block)[by_id]
            codes = encoded(content, centre, turn)
            for batch in (asked.slice(at, BATCH_QUERIES) for at in range(0, len(asked), BATCH_QUERIES)):
                query_ids, queries = batch["id"].to_numpy(), matrix(batch)
                own = ids == query_ids[:, None]
                low, high = distance_bounds(queries, *codes, centre, turn)
                left = ~own & (low <= reach(np.where(own, np.inf, high), ids, k))
                some = np.flatnonzero(left.any(axis=0))
                if not len(some):
                    continue
                left = left[:, some]
                low, high = product_bounds(queries - centre, content[some] - centre)
                left &= ~(low > reach(np.where(left, high, np.inf), ids[some], k))
                for query_id, query, chosen in zip(query_ids, queries, left):
                    near = some[chosen]
                    scores = np.sqrt(((content[near] - query) ** 2).sum(axis=1))
                    # A repeated id counts once.
                    order = np.lexsort((scores, ids[near]))
                    order = order[np.unique(ids[near][order], return_index=True)[1]]
                    order = order[np.lexsort((ids[near][order], scores[order]))][:k]
                    found.append((np.full(len(order), query_id), ids[near][order], scores[order]))
        return pa.table(dict(zip(("query_id", id_column, "score"), map(np.concatenate, zip(*found)))))

    everything = F.sequence(F.lit(0), F.lit(blocks - 1)), F.sequence(F.lit(0), F.lit(slices - 1))
    left = rows.select("id", "vector", F.pmod(F.xxhash64("id"), F.lit(slices)).cast("int").alias("slice"), F.explode(everything[0]).alias("block"))
    right = rows.where("is_query").select("id", "vector", F.explode(everything[1]).alias("slice"), F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"))
    found = left.groupBy("slice", "block").cogroup(right.groupBy("slice", "block")).applyInArrow(search, schema)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", id_column))
    return found.groupBy("query_id", id_column).agg(F.min("score").alias("score")).withColumn("rank", rank).where(F.col("rank") <= k) \
        .select("query_id", "rank", id_column, "score")
