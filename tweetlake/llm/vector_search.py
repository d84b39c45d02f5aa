"""Exact top-k search by inner product, pruned with segment statistics.

A vector is cut into segments, and of each segment only the mean and the
standard deviation are kept. The distance between two such summaries is a
lower bound of the distance between the vectors (Hwang, Han and Ahn, "A Fast
Nearest Neighbor Search Algorithm by Nonlinear Embedding", 2012). A lower
bound of a distance is an upper bound of the inner product, since
2 q.x = |q|^2 + |x|^2 - |q - x|^2. Bounds are taken coarse to fine: pairs that
cannot reach a query's k-th best score with a few long segments are dropped,
the others are bounded again with short ones, and products are computed only
for queries and candidates that still have a pair left.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tweetlake.session import RoundStore

#: Segments per resolution, coarse to fine.
RESOLUTIONS = (4, 16)
#: Candidates compared with all queries of a block at once.
ROWS = 512
#: Candidates compared first, while queries have fewer than k scores.
FIRST = 64

RESULT = "query_id long, vec_id long, score long"


def summaries(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Segment means and deviations, scaled so that their inner products bound those of the vectors."""
    parts = np.array_split(vectors, min(segments, vectors.shape[1]), axis=1)
    return np.concatenate([np.stack([p.mean(axis=1), p.std(axis=1)], axis=1) * math.sqrt(p.shape[1])
                           for p in parts], axis=1)


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of each row of ``a`` with each of ``b``: whole numbers, exact in 64 bits."""
    if a.size and b.size and np.abs(a).max() * np.abs(b).max() * a.shape[1] >= 2.0 ** 53:
        exact = [[sum(int(x) * int(y) for x, y in zip(r, s)) for s in b] for r in a]
        return np.array([[max(-2 ** 63, min(2 ** 63 - 1, x)) for x in row] for row in exact], dtype=np.int64)
    return np.rint(a @ b.T).astype(np.int64)


class BestScores:
    """The k best candidates of each query of a block so far."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.bounds = [summaries(vectors, n) for n in RESOLUTIONS]
        self.norms = np.sqrt((vectors ** 2).sum(axis=1))
        self.query = np.empty(0, dtype=np.int64)
        self.vec_id = np.empty(0, dtype=np.int64)
        self.score = np.empty(0, dtype=np.int64)
        self.least = np.full(len(ids), -np.inf)  # the k-th best score, once there are k

    def add(self, query: np.ndarray, vec_id: np.ndarray, score: np.ndarray) -> None:
        query, vec_id, score = (np.concatenate(pair) for pair in (
            (self.query, query), (self.vec_id, vec_id), (self.score, score)))
        order = np.lexsort((vec_id, ~score, query))  # ~score falls as score rises, without overflow
        query, vec_id, score = query[order], vec_id[order], score[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        best = rank < self.k
        self.query, self.vec_id, self.score = query[best], vec_id[best], score[best]
        last = rank[best] == self.k - 1
        self.least[self.query[last]] = self.score[last]

    def compare(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Offer candidates to all queries.

        Each resolution drops pairs, then the queries and candidates that have
        no pair left. What remains is small enough for one matrix product.
        """
        if len(ids) > FIRST and np.isneginf(self.least).any():
            self.compare(ids[:FIRST], vectors[:FIRST])  # gives the others a score to reach
            ids, vectors = ids[FIRST:], vectors[FIRST:]
        query, norms = np.arange(len(self.ids)), np.sqrt((vectors ** 2).sum(axis=1))
        open_pairs = self.ids[:, None] != ids[None, :]
        for bounds, segments in zip(self.bounds, RESOLUTIONS):
            # Room for rounding in the bounds, which are floating-point sums.
            slack = 1e-9 * np.outer(self.norms[query], norms) + 1e-6
            upper = bounds[query] @ summaries(vectors, segments).T + slack
            open_pairs &= upper >= self.least[query, None]
            q, r = open_pairs.any(axis=1), open_pairs.any(axis=0)
            if not q.any():
                return
            query, ids, vectors, norms, open_pairs = query[q], ids[r], vectors[r], norms[r], open_pairs[np.ix_(q, r)]
        score = products(self.vectors[query], vectors)
        q, r = np.nonzero(open_pairs & (score >= self.least[query, None]))
        if len(q):
            self.add(query[q], ids[r], score[q, r])


def _by_length(ids: pa.Array, vectors: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and a matrix for each vector length in a batch."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    for length in np.unique(lengths[lengths > 0]):
        rows = pa.array(np.flatnonzero(lengths == length))
        yield (ids.take(rows).to_numpy(zero_copy_only=False),
               vectors.take(rows).flatten().to_numpy(zero_copy_only=False).reshape(-1, int(length)).astype(np.float64))


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 5, block: int = 2048) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: each query's k greatest inner products.

    Both tables have ``vec_id`` (long) and ``vector`` (an array of doubles
    holding whole numbers); other columns are ignored. Ranks start at 1 and
    ties go to the smaller ``vec_id``. A vector is compared with those of its
    own length only, and never with rows of its own id. Rows with a null id or
    vector, a null element or no element take no part. Repeated candidates
    count each; of a repeated query id the greatest vector is asked. Scores
    beyond 64 bits are returned as the nearest 64-bit number.

    Queries are broadcast in blocks of about ``block`` vectors, so memory does
    not grow with their number; each block reads the candidates once.
    """
    spark = vectors.sparkSession
    store = RoundStore(spark, "vector-search")

    def usable(df: DataFrame) -> DataFrame:
        return (df.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("vector").cast("array<double>").alias("vector"))
                .filter(F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & (F.size("vector") > 0)
                        & ~F.exists("vector", lambda x: x.isNull())))

    asked, stats = store.write(usable(queries).groupBy("vec_id").agg(F.max("vector").alias("vector")), "queries",
                               [F.count(F.lit(1)).alias("n")])
    blocks = max(1, math.ceil(stats["n"] / block))
    candidates = usable(vectors)
    found = None
    for number in range(blocks):
        # About `block` rows, whatever the number of queries.
        own = asked.filter(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == number).toArrow().combine_chunks()
        shared = spark.sparkContext.broadcast(own)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            table = shared.value.to_batches()
            best = {v.shape[1]: BestScores(ids, v, k) for part in table
                    for ids, v in _by_length(part.column("vec_id"), part.column("vector"))}
            for batch in batches:
                for ids, matrix in _by_length(batch.column("vec_id"), batch.column("vector")):
                    if matrix.shape[1] in best:
                        for at in range(0, len(ids), ROWS):
                            best[matrix.shape[1]].compare(ids[at:at + ROWS], matrix[at:at + ROWS])
            for b in best.values():
                yield pa.RecordBatch.from_arrays([pa.array(b.ids[b.query]), pa.array(b.vec_id), pa.array(b.score)],
                                                 names=["query_id", "vec_id", "score"])

        part, _ = store.write(candidates.mapInArrow(search, RESULT), f"block-{number}")
        found = part if found is None else found.unionByName(part)
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
