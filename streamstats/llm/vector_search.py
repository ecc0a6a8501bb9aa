"""Nearest neighbours by inner product, with a vantage-point tree for each shard."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


class VantageTree:
    """Euclidean search over the rows of ``points``.

    Each inner node splits its points at the median distance from one of them, its
    vantage point. A search skips a side when the triangle inequality shows that it holds
    nothing nearer than the k found so far. ``relax`` above 1 skips sides that much more
    readily and may miss some; 1 is exact.
    """

    def __init__(self, points: np.ndarray, leaf: int = 512):
        self.points, self.leaf = points, leaf
        self.slack = 1e-7 * (1 + np.abs(points).max(initial=0))  # rounding in the distances
        self.root = self._build(np.arange(len(points)))

    def _build(self, rows: np.ndarray) -> tuple:
        if len(rows) <= self.leaf:
            return (rows,)
        # The point farthest from the first one lies at the rim, where distances spread most.
        vantage = rows[np.argmax(self._distances(self.points[rows[:1]], rows)[0])]
        distance = self._distances(self.points[[vantage]], rows)[0]
        radius = np.median(distance)
        inside = distance < radius
        if not inside.any():  # more than half are equally near
            inside = distance <= radius
        if inside.all():
            return (rows,)
        return vantage, radius, self._build(rows[inside]), self._build(rows[~inside])

    def _distances(self, queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
        points = self.points[rows]
        square = (queries ** 2).sum(1)[:, None] + (points ** 2).sum(1)[None, :] - 2 * queries @ points.T
        return np.sqrt(np.maximum(square, 0))

    def nearest(self, queries: np.ndarray, k: int, relax: float = 1.0) -> np.ndarray:
        """For each query the rows of its ``k`` nearest points, in no order; -1 where there are fewer."""
        return self._search(queries, k, relax)[0]

    def as_near(self, queries: np.ndarray, k: int, relax: float = 1.0) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(queries, rows), leaf by leaf: the ``k`` nearest points, and all that are as near as the last of them."""
        reach = self._search(queries, k, relax)[1].max(axis=1) + self.slack

        def visit(node: tuple, who: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
            if not len(who):
                return
            if len(node) == 1:
                query, point = np.nonzero(self._distances(queries[who], node[0]) <= reach[who][:, None])
                yield who[query], node[0][point]
                return
            vantage, radius, inside, outside = node
            gap = self._distances(queries[who], np.array([vantage]))[:, 0] - radius
            yield from visit(inside, who[(gap < 0) | (gap * relax <= reach[who])])
            yield from visit(outside, who[(gap >= 0) | (-gap * relax <= reach[who])])

        return visit(self.root, np.arange(len(queries)))

    def _search(self, queries: np.ndarray, k: int, relax: float) -> tuple[np.ndarray, np.ndarray]:
        """The rows and distances of the ``k`` nearest points."""
        found = np.full((len(queries), k), -1)
        reach = np.full((len(queries), k), np.inf)

        def visit(node: tuple, who: np.ndarray) -> None:
            if not len(who):
                return
            if len(node) == 1:
                rows = node[0]
                distance = np.concatenate([reach[who], self._distances(queries[who], rows)], axis=1)
                named = np.concatenate([found[who], np.broadcast_to(rows, (len(who), len(rows)))], axis=1)
                best = np.argpartition(distance, k - 1, axis=1)[:, :k]
                reach[who], found[who] = np.take_along_axis(distance, best, 1), np.take_along_axis(named, best, 1)
                return
            vantage, radius, inside, outside = node
            gap = self._distances(queries[who], np.array([vantage]))[:, 0] - radius
            near = gap < 0
            visit(inside, who[near])
            visit(outside, who[~near])
            open_side = np.abs(gap) * relax <= reach[who].max(axis=1) + self.slack
            visit(outside, who[near & open_side])
            visit(inside, who[~near & open_side])

        visit(self.root, np.arange(len(queries)))
        return found, reach


def _best(query: np.ndarray, point: np.ndarray, score: np.ndarray, ids: np.ndarray, k: int) -> list[np.ndarray]:
    """The ``k`` points of each query with the highest scores, ties to the smallest of ``ids``."""
    order = np.lexsort((ids[point], -score, query))
    query, point, score = query[order], point[order], score[order]
    first = np.flatnonzero(np.r_[True, query[1:] != query[:-1]]) if len(query) else np.zeros(0, dtype=np.int64)
    nth = np.arange(len(query)) - np.repeat(first, np.diff(np.r_[first, len(query)]))
    return [x[nth < k] for x in (query, point, score)]


def search_shard(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int,
                 relax: float = 1.0) -> pd.DataFrame:
    """(query_id, vec_id, score): each query's ``k`` best of one shard, itself left out, ties to the smaller id.

    One more coordinate brings all vectors to the length of the longest, so that the
    largest inner product becomes the least distance. Equal vectors are one point of the
    tree, which stands for their k + 1 smallest ids: no others can be among the k best.
    Of different points with equal products, those with the smallest ids are kept.
    """
    order = np.lexsort((ids, *vectors.T[::-1]))
    ids, vectors = ids[order], vectors[order]
    first = np.flatnonzero(np.r_[True, (vectors[1:] != vectors[:-1]).any(axis=1)])
    last = np.r_[first[1:], len(ids)]
    points = vectors[first]
    square = (points ** 2).sum(1)
    lifted = np.c_[points, np.sqrt(np.maximum(square.max() - square, 0))]
    kept = [np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros(0)]
    for query, point in VantageTree(lifted).as_near(np.c_[queries, np.zeros(len(queries))], min(k + 1, len(points)), relax):
        for at in range(0, len(query), 1 << 18):
            part = slice(at, at + (1 << 18))
            score = (queries[query[part]] * points[point[part]]).sum(axis=1)
            kept = _best(*map(np.concatenate, zip(kept, (query[part], point[part], score))), ids[first], k + 1)
    query, point, score = kept
    many = np.minimum(last[point] - first[point], k + 1)
    nth = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
    out = pd.DataFrame({
        "query_id": np.repeat(query_ids[query], many), "vec_id": ids[np.repeat(first[point], many) + nth],
        "score": np.repeat(score, many)})
    out = out[out["query_id"] != out["vec_id"]].drop_duplicates(["query_id", "vec_id"])
    return out.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True]).groupby("query_id").head(k)


def usable(vector: Column) -> Column:
    """Whether a vector is there, finite throughout and not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return vector.isNotNull() & F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20, relax: float = 1.0,
                    shard_rows: int = 16_384, block_rows: int = 16_384) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest ``vectors`` to each of ``queries`` (both: vec_id, embedding).

    Nearness is the inner product; ties go to the smaller vec_id, and a query's own id is
    no candidate. Shards of the vectors meet blocks of the queries, one pair to a task,
    so memory stays bounded at any size. Vectors that are null, zero, or hold a null or
    non-finite component take no part, nor do rows without an id; vectors of different
    lengths are not compared; rows that are repeated exactly count once.
    """
    def ready(df: DataFrame, query: bool) -> DataFrame:
        return df.filter(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).select(
            F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("embedding"),
            F.size("embedding").alias("length"), F.lit(query).alias("query"))

    n_shards = vectors.count() // shard_rows + 1
    n_blocks = queries.count() // block_rows + 1
    own = F.xxhash64("vec_id")

    def everywhere(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    base = ready(vectors, False).select("*", F.pmod(own, F.lit(n_shards)).cast("int").alias("shard"), everywhere(n_blocks).alias("block"))
    asked = ready(queries, True).select("*", everywhere(n_shards).alias("shard"), F.pmod(own, F.lit(n_blocks)).cast("int").alias("block"))

    def search(group: pd.DataFrame) -> pd.DataFrame:
        query = group["query"].to_numpy(dtype=bool)
        if query.all() or not query.any():
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": "int64", "vec_id": "int64"})
        matrix, ids = np.stack(group["embedding"].to_numpy()).astype(np.float64), group["vec_id"].to_numpy()
        return search_shard(ids[~query], matrix[~query], ids[query], matrix[query], k, relax)

    found = base.unionByName(asked).groupBy("shard", "block", "length").applyInPandas(
        search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    once = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return once.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
