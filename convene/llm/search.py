"""Exact nearest vectors by inner product, from an index that is read in order of impact.

Vectors are dealt into blocks of bounded size and stay there; every block gets all queries, a few at a time.
A block indexes its vectors by postings: for every dimension and every quantised value, its
impact, the vectors that have it there. Postings are added to all queries' scores from the highest impact
down. What is still to come for a vector is at most the length of its unread part times the
query's length, so after each round there is a proven range for every score. A query stops once
few vectors can still be among its best; only those are scored exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from convene.session import table_path

#: Neighbours to return for each query.
NEIGHBOURS = 5
#: Vectors in a block, about, and queries to answer at a time.
VECTOR_BLOCK = 4096
QUERY_BLOCK = 1024

_LEVELS = 32
#: A query stops when no more vectors than this can be among its best.
_FEW = 64
#: Share of the largest possible score that allows for rounding.
_ROUNDING = 1e-4
_NARROWER = 0.7


class ImpactIndex:
    """Postings of integer vectors by descending quantised impact, and the length of what each level leaves unread."""

    def __init__(self, vectors: np.ndarray) -> None:
        self.vectors = vectors
        step = max(1, math.ceil(np.abs(vectors).max(initial=0) / _LEVELS))
        levels = np.rint(vectors / step).astype(np.int64)
        self.step = step
        self.segments: list[tuple[list[tuple[int, int, np.ndarray]], np.ndarray]] = []
        for level in range(int(np.abs(levels).max(initial=0)), 0, -1):
            postings = []
            for sign in (1, -1):
                dimension, vector = np.nonzero((levels == sign * level).T)
                cuts = np.flatnonzero(np.diff(dimension)) + 1
                for own in np.split(np.arange(len(dimension)), cuts):
                    if len(own):
                        postings.append((int(dimension[own[0]]), sign * level, vector[own]))
            unread = vectors - np.where(np.abs(levels) >= level, levels * step, 0)
            self.segments.append((postings, np.sqrt((unread.astype(np.float64) ** 2).sum(axis=1))))

    def best(self, queries: np.ndarray, own: np.ndarray, count: int) -> list[np.ndarray]:
        """For each query, the numbers of all vectors that may be among its ``count`` best.

        ``own`` marks, for each vector and query, pairs that must not match.
        """
        weights = queries.astype(np.float32)
        lengths = np.sqrt((queries.astype(np.float64) ** 2).sum(axis=1))
        longest = np.sqrt((self.vectors.astype(np.float64) ** 2).sum(axis=1)).max()
        scores = np.where(own, np.float32(-np.inf), np.float32(0))
        active = np.arange(len(queries))
        found: list[np.ndarray] = [np.flatnonzero(~own[:, q]) for q in range(len(queries))]
        count = min(count, len(self.vectors))
        checked = longest
        for done, (postings, unread) in enumerate(self.segments, 1):
            for dimension, level, vectors in postings:
                scores[vectors] += weights[active, dimension] * np.float32(level * self.step)
            # Ranges are worth comparing again once they have narrowed by a good part.
            if unread.max() > _NARROWER * checked and done < len(self.segments):
                continue
            checked = unread.max()
            slack = ((unread[:, None] + _ROUNDING * longest) * lengths[active]).astype(np.float32)
            sure = np.partition(scores - slack, len(scores) - count, axis=0)[len(scores) - count]
            possible = scores + slack >= sure
            possible &= ~own[:, active]
            over = possible.sum(axis=0) <= _FEW
            for q in np.arange(len(active)) if done == len(self.segments) else np.flatnonzero(over):
                found[active[q]] = np.flatnonzero(possible[:, q])
            if over.all():
                break
            if over.any():
                # Rows must stay whole in memory, as postings add to rows.
                scores, active = np.ascontiguousarray(scores[:, ~over]), active[~over]
        return found


def _matrix(column: pa.ListArray, width: int | None = None) -> np.ndarray:
    """Lists as rows, filled up with zeros, or cut, to ``width`` (default: the longest)."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    longest = int(lengths.max(initial=0))
    out = np.zeros((len(column), max(longest, width or 0)), np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out if width is None else out[:, :width]


def _answer(index: ImpactIndex, ids: np.ndarray, queries: pa.RecordBatch, count: int) -> pa.RecordBatch:
    """The best of a block's vectors for each query."""
    asked, wanted = queries.column("id").to_numpy(), _matrix(queries.column("ints"), index.vectors.shape[1])
    out: list[tuple[int, int, int]] = []
    for query, values, few in zip(asked, wanted, index.best(wanted, ids[:, None] == asked, count), strict=True):
        scores = index.vectors[few] @ values
        order = np.lexsort((ids[few], -scores))[:count]
        out += [(query, ids[few[i]], scores[i]) for i in order]
    columns = np.array(out, np.int64).reshape(-1, 3).T
    return pa.record_batch([pa.array(column) for column in columns], names=["query_id", "vec_id", "score"])


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, bool, pa.RecordBatch]]:
    """Neighbouring rows of the same block and kind, at most ``QUERY_BLOCK`` at a time."""
    for batch in batches:
        block, asked = (batch.column(name).to_numpy(zero_copy_only=False) for name in ("block", "asked"))
        cuts = np.flatnonzero((np.diff(block) != 0) | (asked[1:] != asked[:-1])) + 1
        for first, end in zip([0, *cuts], [*cuts, len(block)], strict=True):
            for at in range(first, end, QUERY_BLOCK):
                yield int(block[at]), bool(asked[at]), batch.slice(at, min(QUERY_BLOCK, end - at))


def nearest_by_product(vectors: DataFrame, queries: DataFrame, count: int = NEIGHBOURS) -> DataFrame:
    """The ``count`` rows of ``vectors(id, ints)`` with the highest inner product for each row of ``queries(id, ints)``.

    Returns ``query_id, rank, vec_id, score``: all rows but the query's own, ties by smaller id. Scores are
    64-bit integers. A shorter vector counts as filled up with zeros. Queries with no other vector return no row.
    """
    blocks = max(1, math.ceil(vectors.count() / VECTOR_BLOCK))
    own = F.pmod(F.hash("id"), F.lit(blocks))
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    stay = vectors.select("id", "ints", own.alias("block"), F.lit(False).alias("asked"))
    travel = queries.select("id", "ints", every.alias("block"), F.lit(True).alias("asked"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, kept, index, ids = None, [], None, None
        for block, asked, rows in _runs(batches):
            if block != current:
                current, kept, index = block, [], None
            if not asked:
                kept.append(rows)
                continue
            if kept:
                index = ImpactIndex(_matrix(pa.concat_arrays([part.column("ints") for part in kept])))
                ids = np.concatenate([part.column("id").to_numpy() for part in kept])
                kept = []
            if index:
                yield _answer(index, ids, rows, count)

    # A block's vectors come before the queries, so only they are held in memory.
    dealt = stay.unionByName(travel).repartition("block").sortWithinPartitions("block", "asked")
    found = dealt.mapInArrow(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)
    return ranked.select("query_id", "rank", "vec_id", "score")


def whole_vectors(table: DataFrame) -> DataFrame:
    """``id`` and ``ints``, each component x as floor(256 * x), of vectors that are complete and finite."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    ints = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("long"))
    whole = F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite
    return table.where(whole).select(F.col("vec_id").alias("id"), ints.alias("ints"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest five rows of ``embeddings`` for every row whose id is divisible by 50."""
    vectors = whole_vectors(spark.read.parquet(table_path(folder, "embeddings")))
    return nearest_by_product(vectors, vectors.where(F.col("id") % 50 == 0))
