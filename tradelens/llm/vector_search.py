"""Exact search for the vectors with the largest inner products.

Vectors are dealt to tiles of bounded size, and every tile of queries meets every
tile of candidates once. Within a pair of tiles, similar candidates lie together in
blocks. The largest and smallest value of each component in a block bound the score of
all its vectors. A query takes the blocks in the order of their bounds and stops when a
bound falls below its k-th best score so far.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelens.llm.storage import written

BLOCK = 256  # vectors
CANDIDATES, QUERIES = 16_384, 4_096  # of a tile
NO_ID = (1 << 63) - 1  # stands for a null vec_id, which comes last in ties
EXACT = 1 << 53  # up to here, sums of whole numbers are exact in floating point


def scaled_vectors(table: DataFrame, scale: int = 64) -> DataFrame:
    """vec_id and ``vector``, whose components are floor(scale * x). Vectors that are null
    or empty, or have a null or non-finite component, are left out."""
    x = F.transform("embedding", lambda v: v.cast("double"))
    usable = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return (table.select(F.col("vec_id").cast("long").alias("vec_id"), x.alias("vector"))
            .where(F.col("vector").isNotNull() & (F.size("vector") > 0) & usable)
            .select("vec_id", F.transform("vector", lambda v: F.floor(v * scale)).alias("vector")))


def _blocks(vectors: np.ndarray) -> np.ndarray:
    """An order of the vectors in which similar ones are neighbours: by their most similar pivot."""
    pivots = vectors[::max(1, len(vectors) // 64)]
    return np.argsort((vectors @ pivots.T).argmax(axis=1), kind="stable")


def best_matches(queries: np.ndarray, query_rows: np.ndarray, vectors: np.ndarray, rows: np.ndarray, ids: np.ndarray,
                 k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each query (ids, scores) of its ``k`` best vectors, ties to the smaller id. A
    vector whose row number is the query's own takes no part."""
    largest = int(np.abs(queries).max(initial=0)) * int(np.abs(vectors).max(initial=0)) * vectors.shape[1]
    kind = np.float64 if largest < EXACT else object
    order = _blocks(vectors.astype(np.float64))
    vectors, rows, ids, queries = vectors[order].astype(kind), rows[order], ids[order], queries.astype(kind)
    starts = range(0, len(vectors), BLOCK)
    high = np.stack([vectors[a:a + BLOCK].max(axis=0) for a in starts])
    low = np.stack([vectors[a:a + BLOCK].min(axis=0) for a in starts])
    bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    out = []
    for query, own, bound in zip(queries, query_rows, bounds):
        best_ids, best = np.zeros(0, np.int64), np.zeros(0, kind)
        for b in np.argsort(-bound, kind="stable"):
            if len(best) == k and bound[b] < best[-1]:
                break
            part = slice(b * BLOCK, (b + 1) * BLOCK)
            score = vectors[part] @ query
            keep = rows[part] != own
            if len(best) == k:
                keep &= score >= best[-1]
            best_ids, best = np.concatenate([best_ids, ids[part][keep]]), np.concatenate([best, score[keep]])
            top = np.lexsort((best_ids, -best))[:k]
            best_ids, best = best_ids[top], best[top]
        out.append((best_ids, best.astype(np.int64)))
    return out


def top_products(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of the ``k`` best other rows for every row of
    ``vectors`` (vec_id, vector of whole numbers) that ``is_query`` selects.

    Only vectors of the same length are compared. Rows that repeat a vec_id are separate
    rows, each with its own result. Scores must fit 64 bits.
    """
    own = written(vectors.select("vec_id", "vector", is_query.alias("asks"), F.size("vector").alias("length"))
                  .withColumn("row", F.monotonically_increasing_id()), "vectors")
    n, asking = own.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    tiles, groups = -(-n // CANDIDATES) or 1, -(-asking // QUERIES) or 1

    def spread(count: int) -> Column:
        return F.sequence(F.lit(0), F.lit(count - 1))

    code = F.xxhash64("row")
    asks = own.where("asks").select("*", F.pmod(code, F.lit(groups)).cast("int").alias("group"), F.explode(spread(tiles)).alias("tile"))
    held = own.withColumn("asks", F.lit(False)).select(
        "*", F.explode(spread(groups)).alias("group"), F.pmod(code, F.lit(tiles)).cast("int").alias("tile"))

    def matches(table: pa.Table) -> pa.Table:
        length = table.column("length")[0].as_py()
        data = table.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, length)
        ask = table.column("asks").to_numpy()
        row, ids = table.column("row").to_numpy(), table.column("vec_id").fill_null(NO_ID).to_numpy()
        found = [] if ask.all() or not ask.any() else best_matches(
            data[ask], row[ask], data[~ask], row[~ask], ids[~ask], k)
        sizes = [len(x) for x, _ in found]
        asked = table.column("vec_id").filter(pa.array(ask)).take(pa.array(np.repeat(np.arange(len(sizes)), sizes), pa.int64()))
        both = [np.concatenate([x[i] for x in found]) if found else np.zeros(0, np.int64) for i in (0, 1)]
        return pa.table({"query_row": pa.array(np.repeat(row[ask], sizes) if found else [], pa.int64()),
                         "query_id": asked, "vec_id": pa.array(both[0], pa.int64(), mask=both[0] == NO_ID), "score": pa.array(both[1], pa.int64())})

    cells = asks.unionByName(held).groupBy("length", "group", "tile")
    found = cells.applyInArrow(matches, "query_row long, query_id long, vec_id long, score long")
    best = Window.partitionBy("query_row").orderBy(F.desc("score"), F.asc_nulls_last("vec_id"))
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
