"""Exact nearest vectors by integer inner product, reading sorted lists without random access.

Vectors are compared in blocks.  Each block keeps one list per component, sorted by value.  A query
reads every list from the end where its products are largest, all lists down to the same product,
and adds what it reads to the partial score of each vector.  No unread product is above the largest
one that comes next, which bounds every score from above; the last entries of the lists bound it
from below.  A query stops reading when the vectors that could still enter its best are so few that
finishing their scores costs less than reading on.  The best scores found so far go on to the next
block, and the first blocks are small, so that later ones are left early.

All queries of a run are compared with all vectors.  They are sent to the tasks in groups of
bounded size, one pass over the vectors for each group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesdesk.scratch import Scratch

#: Queries sent to the tasks at once, about; queries whose partial scores are kept at once.
QUERY_GROUP, TOGETHER = 16_384, 256
#: Vectors in the first block and in the largest.
FIRST_BLOCK, BLOCK = 128, 4_096
#: Products down to which lists are read before bounds are compared, as shares of the largest one.
LEVELS = (1 / 4, 1 / 32, 0, -np.inf)


class _Best:
    """The best scores of each query so far, best first; smaller ids win ties."""

    def __init__(self, query_ids: np.ndarray, queries: np.ndarray, k: int):
        self.ids, self.queries, self.k = query_ids, queries, k
        self.found = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in query_ids]
        self.least = np.full(len(query_ids), -np.inf)

    def add(self, query: int, ids: np.ndarray, scores: np.ndarray) -> None:
        own = ids != self.ids[query]
        ids, scores = (np.concatenate(pair) for pair in zip(self.found[query], (ids[own], scores[own])))
        order = np.lexsort((ids, -scores))[: self.k]
        self.found[query] = ids[order], scores[order]
        if len(order) == self.k:
            self.least[query] = scores[order[-1]]


def _search(best: _Best, ids: np.ndarray, vectors: np.ndarray) -> int:
    """Compare one block of vectors with all queries; returns how many list entries were read."""
    n, size = vectors.shape
    largest = float(np.abs(vectors).max(initial=0)) * float(np.abs(best.queries).max(initial=0))
    if largest * size >= 2**53:
        # Partial scores would be rounded.
        for query, weights in enumerate(best.queries):
            best.add(query, ids, vectors @ weights)
        return n * size
    order = np.argsort(vectors, axis=0).T
    lists = np.take_along_axis(vectors.T, order, 1).astype(float)
    groups = (range(at, min(at + TOGETHER, len(best.ids))) for at in range(0, len(best.ids), TOGETHER))
    return sum(_read_lists(best, group, ids, vectors, order, lists) for group in groups)


def _read_lists(best: _Best, group: range, ids: np.ndarray, vectors: np.ndarray, order: np.ndarray, lists: np.ndarray) -> int:
    """Read the sorted ``lists`` (``order`` names the vector of each entry) for a group of queries."""
    n, size = vectors.shape
    weights = best.queries[group.start : group.stop].astype(float)
    rising = weights > 0
    component = np.arange(size)
    # Lists are read from the top for positive weights and from the bottom for negative ones.
    first = start = np.where(weights < 0, 0, n)
    least = np.where(rising, lists[:, 0], lists[:, -1]) * weights
    most = (np.where(rising, lists[:, -1], lists[:, 0]) * weights).max(1)
    score, seen, sure = (np.zeros((len(weights), n), kind) for kind in (float, np.int16, float))
    open_, read = np.arange(len(weights)), 0
    for level in LEVELS:
        stop = np.where(rising, 0, n)
        if np.isfinite(level):
            for c in component:
                up, down = np.flatnonzero(weights[:, c] > 0), np.flatnonzero(weights[:, c] < 0)
                stop[up, c] = np.searchsorted(lists[c], level * most[up] / weights[up, c], "right")
                stop[down, c] = np.searchsorted(lists[c], level * most[down] / weights[down, c], "left")
        stop = np.where(rising, np.minimum(stop, start), np.maximum(stop, start))
        unread = np.where(rising, stop, n - stop)
        following = lists[component, np.clip(np.where(rising, stop - 1, stop), 0, n - 1)] * weights
        # Lists not begun add at most their largest product, the others at most what comes next.
        begun = stop != first
        whole = np.where(~begun & (unread > 0), following, 0).sum(1)
        partly = begun & (unread > 0)
        bound = np.where(partly.any(1), np.where(partly, following, -np.inf).max(1), 0)
        going = []
        for query in open_:
            ends = np.sort([start[query], stop[query]], axis=0).T.tolist()
            at = np.concatenate([order[c, a:b] for c, (a, b) in enumerate(ends)])
            lengths = [b - a for a, b in ends]
            gain = np.concatenate([lists[c, a:b] for c, (a, b) in enumerate(ends)]) * np.repeat(weights[query], lengths)
            score[query] += np.bincount(at, gain, n)
            seen[query] += np.bincount(at, minlength=n).astype(np.int16)
            read += len(at)
            enough = best.least[group[query]]
            if np.isinf(enough) and n > best.k + 1:
                sure[query] += np.bincount(at, gain - np.repeat(least[query], lengths), n)
                # One more than k, since the query itself may be among them.
                enough = np.partition(sure[query], n - best.k - 1)[n - best.k - 1] + least[query].sum()
            able = np.flatnonzero(score[query] + whole[query] + (begun[query].sum() - seen[query]) * bound[query] >= enough)
            if len(able) * size <= unread[query].sum() or not unread[query].any():
                best.add(group[query], ids[able], vectors[able] @ best.queries[group[query]])
            else:
                going.append(query)
        open_, start = np.array(going, int), stop
        if not going:
            break
    return read


def top_k(vectors: DataFrame, is_query: Column, k: int, vec_id: str = "vec_id", vector: str = "embedding", scale: int = 256) -> DataFrame:
    """The ``k`` best rows for every query: ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``.

    Components are turned into ``floor(scale * x)``; the score is the integer inner product, which
    must fit 64 bits.  Queries are the rows for which ``is_query`` holds, and a row with the
    query's own id is no candidate.  Ties go to the smaller id.  Rows with a null id, and vectors
    that are null, empty or hold a null or non-finite component, take no part.  Vectors of
    different lengths are never compared.  Repeated rows are candidates one by one.  With fewer
    than ``k`` candidates all are returned; an empty table gives no rows.
    """
    spark, value = vectors.sparkSession, F.col(vector)
    sound = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col(vec_id).isNotNull() & value.isNotNull() & (F.size(value) > 0)).where(sound)
    scaled = F.transform(value, lambda x: F.floor(x.cast("double") * scale).cast("long"))
    rows = usable.select(F.col(vec_id).cast("long").alias("id"), scaled.alias("v"), F.coalesce(is_query, F.lit(False)).alias("q"))
    work = Scratch(spark, "nearest")
    queries = work.table(rows.where("q").select("id", "v").distinct(), "queries")
    groups = -(-queries.count() // QUERY_GROUP)

    def against(asked: dict[int, tuple[np.ndarray, np.ndarray]]):
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            best = {size: _Best(ids, q, k) for size, (ids, q) in asked.items()}
            block = FIRST_BLOCK
            for batch in batches:
                ids, lists = batch.column("id").to_numpy(), batch.column("v")
                ends, flat = lists.offsets.to_numpy(), lists.values.to_numpy()
                sizes = np.diff(ends)
                for size in set(sizes.tolist()) & best.keys():
                    own = np.flatnonzero(sizes == size)
                    while len(own):
                        part, own = own[:block], own[block:]
                        _search(best[size], ids[part], flat[ends[part][:, None] + np.arange(size)])
                        block = min(2 * block, BLOCK)
            for found in best.values():
                for query, (ids, scores) in zip(found.ids, found.found):
                    if len(ids):
                        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), query)), pa.array(ids), pa.array(scores)], names=["query_id", "vec_id", "score"])

        return search

    found = None
    for group in range(groups):
        own = queries.where(F.pmod(F.xxhash64("id"), F.lit(groups)) == group).collect()
        asked = {
            size: (np.array([r.id for r in own if len(r.v) == size]), np.array([r.v for r in own if len(r.v) == size], np.int64))
            for size in {len(r.v) for r in own}
        }
        part = rows.select("id", "v").mapInArrow(against(asked), "query_id long, vec_id long, score long")
        # Written before the next group is collected, so that one group at a time is held here.
        part = work.table(part, f"found-{group}")
        found = part if found is None else found.union(part)
    if found is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
