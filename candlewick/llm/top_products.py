"""Exact search for the vectors with the largest inner products with given ones.

Uses the threshold algorithm of Fagin, Lotem and Naor ("Optimal aggregation
algorithms for middleware").  Every dimension has a list of the vectors sorted by
that component.  A search reads all lists from their best end at once, scores
what it meets, and stops as soon as the components last read could not add up
to the k-th best score.  The table is cut into blocks of bounded size, each
block answers for itself, and the best answers of all blocks are kept.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.llm.common import ship_package, written

BLOCK_ROWS = 8192
# Scaled components stay below this, so that a sum over 2**17 products fits a long.
LARGEST = 1 << 23

ANSWER = "row long, query_id long, vec_id long, score long"

TOP_PRODUCTS_SQL = """
WITH whole AS (
  SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS v
  FROM embeddings
  WHERE embedding IS NOT NULL AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
)
SELECT q.vec_id AS query_id,
       row_number() OVER (PARTITION BY q.vec_id ORDER BY list_inner_product(q.v, c.v) DESC, c.vec_id)::INTEGER AS rank,
       c.vec_id, list_inner_product(q.v, c.v)::BIGINT AS score
FROM whole q JOIN whole c ON q.vec_id % 50 = 0 AND c.vec_id <> q.vec_id
QUALIFY rank <= 5
"""


def whole_vectors(table: DataFrame, query: Column, key: str, vector: str, scale: int) -> DataFrame:
    """``row, vec_id, vector, query`` with components scaled and rounded down; unusable rows are left out."""
    fits = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double") * scale) < LARGEST))
    return table.where(F.col(key).isNotNull() & F.col(vector).isNotNull() & fits).select(
        F.monotonically_increasing_id().alias("row"),
        F.col(key).cast("long").alias("vec_id"),
        F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("int")).alias("vector"),
        F.coalesce(query, F.lit(False)).alias("query"),
    )


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """The vectors of a column as rows; shorter ones are filled up with zeros."""
    lists = column.combine_chunks()
    lengths = lists.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(lengths), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


class Block:
    """Vectors with one sorted list per dimension."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray):
        self.vectors, self.ids = vectors, ids
        self.order = np.ascontiguousarray(np.argsort(vectors, axis=0, kind="stable").T)
        self.sorted = np.take_along_axis(vectors.T, self.order, axis=1)
        self.norm = float(np.sqrt((vectors.astype(float) ** 2).sum(axis=1).max(initial=0.0)))
        self.exact = {}

    def as_exact(self, query: np.ndarray) -> np.ndarray:
        """The vectors in the fastest number type that holds all their products with ``query`` exactly."""
        largest = self.norm * float(np.sqrt((query.astype(float) ** 2).sum()))
        kind = np.float32 if largest < 1 << 23 else np.float64 if largest < 1 << 52 else np.int64
        if kind not in self.exact:
            self.exact[kind] = self.vectors.astype(kind)
        return self.exact[kind]

    def best(self, query: np.ndarray, own: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and scores of the ``k`` best vectors but ``own``; ties go to the smaller id."""
        count = len(self.ids)
        vectors = self.as_exact(query)
        weights = query.astype(vectors.dtype)
        dims = np.flatnonzero(query) if query.any() else np.zeros(1, int)
        up, down = dims[query[dims] >= 0], dims[query[dims] < 0]
        done = own.copy()
        places, scores = np.zeros(0, int), np.zeros(0, np.int64)
        start, end = 0, min(count, max(k, count // 64))
        while start < count:
            met = np.zeros(count, bool)
            met[self.order[up, count - end : count - start]] = True
            met[self.order[down, start:end]] = True
            fresh = np.flatnonzero(met & ~done)
            done[fresh] = True
            # Reading all rows in order costs less than picking most of them.
            found = (vectors @ weights)[fresh] if 2 * len(fresh) > count else vectors[fresh] @ weights
            places, scores = np.append(places, fresh), np.append(scores, found.astype(np.int64))
            if len(scores) > k:
                keep = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
                keep = keep[np.lexsort((self.ids[places[keep]], -scores[keep]))[:k]]
                places, scores = places[keep], scores[keep]
            bound = query[up] @ self.sorted[up, count - end] + query[down] @ self.sorted[down, end - 1]
            if done.all() or len(scores) == k and scores.min() > bound:
                break
            start, end = end, min(count, 4 * end)
        return places, scores


def _search(vectors: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    """The best ``k`` of a block of vectors for every query of a block of queries."""
    out = []
    if vectors.num_rows and queries.num_rows:
        held, asked = vectors.column("vector"), queries.column("query_vector")
        width = max(1, *(pc.max(pc.list_value_length(c)).as_py() for c in (held, asked)))
        block = Block(_matrix(held, width), vectors.column("vec_id").to_numpy())
        rows = vectors.column("row").to_numpy()
        names = zip(queries.column("query_row").to_pylist(), queries.column("query_id").to_pylist())
        for (row, query_id), query in zip(names, _matrix(asked, width)):
            places, scores = block.best(query, rows == row, k)
            out.extend((row, query_id, i, s) for i, s in zip(block.ids[places].tolist(), scores.tolist()))
    names = ("row", "query_id", "vec_id", "score")
    return pa.table({n: pa.array([r[i] for r in out], pa.int64()) for i, n in enumerate(names)})


def top_products(
    table: DataFrame, query: Column, k: int = 5, key: str = "vec_id", vector: str = "embedding",
    scale: int = 256, block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` best rows for every row where ``query`` holds.

    Components are multiplied by ``scale`` and rounded down, scores are their
    integer inner products, and equal scores rank by the smaller ``key``.  A row
    is never its own answer, but a repeated row is an answer and a query of its
    own.  Rows with a NULL key take no part, nor do vectors that are NULL or hold
    a component that is NULL, not finite or 2**23 and more once scaled.  A shorter
    vector counts as filled up with zeros.  Other columns are ignored; an empty
    table, or one without queries, gives an empty result.
    """
    whole = written(whole_vectors(table, query, key, vector, scale), "vectors")
    rows, asked = whole.agg(F.count(F.lit(1)), F.count_if("query")).first()
    blocks, asking = -(-rows // block_rows) or 1, -(-asked // block_rows) or 1

    def dealt(parts: int) -> Column:
        return F.pmod(F.xxhash64("row"), F.lit(parts)).cast("int")

    def every(parts: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))

    candidates = whole.select("row", "vec_id", "vector", dealt(blocks).alias("block"), every(asking).alias("asking"))
    # Columns of their own names: counting the result would otherwise prune those that both sides share.
    queries = whole.where("query").select(
        F.col("row").alias("query_row"), F.col("vec_id").alias("query_id"), F.col("vector").alias("query_vector"),
        dealt(asking).alias("asking"), every(blocks).alias("block"),
    )
    ship_package(whole.sparkSession)
    found = (
        candidates.groupBy("block", "asking").cogroup(queries.groupBy("block", "asking"))
        .applyInArrow(partial(_search, k=k), ANSWER)
    )
    best = Window.partitionBy("row").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )
