"""The best documents for each of many queries by their shared words, found in document trees.

Documents are cut down to the words that some query asks for.  A task arranges its documents, a block
at a time, as a tree in which documents with the same frequent words share their path from the root.
Every branch knows, per word, the largest number of times that one of its documents holds it, and the
smallest length of its documents.  Together they bound the score of everything below the branch.
Each query goes through the tree depth first, better branch first, and leaves out branches that cannot reach
its best documents so far.

Texts are read once for every group of queries.  Tasks return at most ``k`` documents per query.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesdesk.scratch import Scratch

#: What stands between two words: ASCII characters other than letters and digits.
BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Queries compared in one pass over the texts.
QUERY_GROUP = 1_024
#: Numbers held per block, documents per block at most, and documents in the smallest branches.
CELLS, BLOCK, LEAF = 1 << 23, 4_096, 32
#: Texts cut into words at once.
SLICE = 500
_RESULT = "item_id long, doc_id long, score long"


def _words(texts: pa.Array) -> pa.ListArray:
    """The words of each text, A-Z in lower case, with empty ones at the ends of some texts."""
    return pc.split_pattern_regex(pc.ascii_lower(pc.fill_null(texts, "")), BETWEEN)


def _scores(times: np.ndarray, length: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Scores of rows holding each word ``times`` often, at a relative ``length``; more times or a
    smaller length never give less."""
    return (10**9 * times // (1000 * times + 8 * length[:, None])) @ weights


class DocumentTree:
    """Documents (rows of ``times``, most frequent words first) in tree order, with bounds per branch."""

    def __init__(self, ids: np.ndarray, length: np.ndarray, times: np.ndarray):
        bits = np.packbits(times > 0, axis=1)
        order = np.argsort(bits.view(f"S{bits.shape[1]}").ravel(), kind="stable")[::-1]
        self.ids, self.length, self.times = ids[order], length[order], times[order]
        self.spans, self.children, self.most, self.least = [], [], [], []
        self._branch(0, len(ids))
        self.most, self.least = np.array(self.most), np.array(self.least)

    def _branch(self, first: int, after: int) -> int:
        node, rows = len(self.spans), self.times[first:after]
        for values in (self.spans, self.children, self.most, self.least):
            values.append(None)
        self.spans[node] = first, after
        # In tree order, what the first and last document share is shared by all between them.
        differ = (rows[0] > 0) != (rows[-1] > 0)
        if after - first < 2 * LEAF or not differ.any():
            self.most[node], self.least[node] = rows.max(0), self.length[first:after].min()
            return node
        # Those with the word come first.  Very small branches take in some of their neighbours.
        cut = first + np.count_nonzero(rows[:, differ.argmax()])
        cut = min(max(cut, first + LEAF), after - LEAF)
        a, b = self.children[node] = self._branch(first, cut), self._branch(cut, after)
        self.most[node], self.least[node] = np.maximum(self.most[a], self.most[b]), min(self.least[a], self.least[b])
        return node

    def search(self, terms: np.ndarray, weights: np.ndarray, best: Best) -> int:
        """Add the documents that belong to ``best``; returns how many were scored."""
        bound = _scores(self.most[:, terms].astype(np.int64), self.least, weights)
        open_, scored = [0], 0
        while open_:
            node = open_.pop()
            if bound[node] < best.least:
                continue
            if self.children[node]:
                open_ += sorted(self.children[node], key=bound.__getitem__)
                continue
            own = slice(*self.spans[node])
            best.add(self.ids[own], _scores(self.times[own, terms].astype(np.int64), self.length[own], weights))
            scored += own.stop - own.start
        return scored


class Best:
    """The ``k`` highest scores above zero so far, smaller ids first among equals."""

    def __init__(self, k: int):
        self.k, self.ids, self.scores, self.least = k, np.zeros(0, np.int64), np.zeros(0, np.int64), 1

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        able = scores >= self.least
        if able.any():
            ids, scores = np.concatenate([self.ids, ids[able]]), np.concatenate([self.scores, scores[able]])
            order = np.lexsort((ids, -scores))[: self.k]
            self.ids, self.scores = ids[order], scores[order]
            if len(order) == self.k:
                self.least = int(self.scores[-1])


def _restricted(vocabulary: list[str]):
    """Per document its number of words, and which words of ``vocabulary`` it holds how often."""

    def restrict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pa.array(vocabulary, pa.string())
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE):
                part = batch.slice(at, SLICE)
                lists = _words(part.column("text"))
                coded = lists.flatten().dictionary_encode()
                code, owner = coded.indices.to_numpy(), np.repeat(np.arange(len(part)), np.diff(lists.offsets.to_numpy()))
                real = pc.not_equal(coded.dictionary, "").to_numpy(zero_copy_only=False)
                place = pc.fill_null(pc.index_in(coded.dictionary, known), -1).to_numpy()
                n = np.bincount(owner[real[code]], minlength=len(part))
                asked = place[code] >= 0
                pairs, times = np.unique(owner[asked] * len(vocabulary) + place[code[asked]], return_counts=True)
                ends = pa.array(np.searchsorted(pairs, np.arange(len(part) + 1) * len(vocabulary)).astype(np.int32))
                columns = [part.column("doc_id"), pa.array(n)]
                columns += [pa.ListArray.from_arrays(ends, pa.array(v.astype(np.int32))) for v in (pairs % len(vocabulary), times)]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n", "terms", "times"])

    return restrict


def _searched(queries: dict[int, np.ndarray], weights: np.ndarray, column: np.ndarray, documents: int, words: int, k: int):
    """The best documents of a task for each query; ``column`` is each word's place by frequency."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {item: Best(k) for item in queries}
        rows = min(max(CELLS // len(column), LEAF), BLOCK)
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                part = batch.slice(at, rows)
                terms, counts = part.column("terms"), part.column("times")
                times = np.zeros((len(part), len(column)), np.int32)
                owner = np.repeat(np.arange(len(part)), np.diff(terms.offsets.to_numpy()))
                times[owner, column[terms.flatten().to_numpy()]] = counts.flatten().to_numpy()
                length = 10 + 90 * part.column("n").to_numpy() * documents // words
                tree = DocumentTree(part.column("doc_id").to_numpy(), length, times)
                for item, asked in queries.items():
                    tree.search(column[asked], weights[asked], best[item])
        for item, found in best.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found.ids), item)), pa.array(found.ids), pa.array(found.scores)], names=["item_id", "doc_id", "score"])

    return search


def rank_documents(
    docs: DataFrame, items: DataFrame, k: int = 10, doc_id: str = "doc_id", text: str = "text",
    item_id: str = "item_id", item_text: str = "text",
) -> DataFrame:
    """The ``k`` best documents for every item: ``item_id``, ``rank`` (from 1), ``doc_id``, ``score``.

    Words are runs of letters, digits and non-ASCII characters, A-Z in lower case.  A word weighs
    more the fewer documents hold it, and counts more the more often a document holds it for its
    length; the score adds up the item's distinct words in whole numbers.  Documents that share no
    word with an item are not returned, so items without words have no rows.  Equal scores go to
    the smaller id.  Rows with a null id are left out on both sides.  Rows of one item id are one
    item, while repeated documents are ranked, and counted, one by one.  Empty tables give no rows.
    """
    spark, work = docs.sparkSession, Scratch(docs.sparkSession, "ranked")
    texts = docs.where(F.col(doc_id).isNotNull()).select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    asked = work.table(items.where(F.col(item_id).isNotNull()).select(F.col(item_id).cast("long").alias("id"), F.col(item_text).alias("text")), "items")
    groups, found = -(-asked.select("id").distinct().count() // QUERY_GROUP), []
    for group in range(groups):
        own = asked.where(F.pmod(F.xxhash64("id"), F.lit(groups)) == group).collect()
        words: dict[int, set[str]] = {}
        for row, split in zip(own, _words(pa.array([r.text for r in own], pa.string())).to_pylist()):
            words.setdefault(row.id, set()).update(filter(None, split))
        vocabulary = sorted(set().union(*words.values()))
        if not vocabulary:
            continue
        held = work.table(texts.mapInArrow(_restricted(vocabulary), "doc_id long, n long, terms array<int>, times array<int>"), f"held-{group}")
        documents, length = held.where("n > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
        if not documents:
            continue
        holding = np.zeros(len(vocabulary), np.int64)
        for row in held.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            holding[row.term] = row["count"]
        weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holding.tolist()])
        column = np.argsort(np.argsort(-holding, kind="stable"))
        place = {word: k for k, word in enumerate(vocabulary)}
        queries = {item: np.array(sorted(map(place.__getitem__, own_words))) for item, own_words in words.items() if own_words}
        search = _searched(queries, weights, column, documents, length, k)
        found.append(work.table(held.where(F.size("terms") > 0).mapInArrow(search, _RESULT), f"found-{group}"))
    if not found:
        return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    every = found[0]
    for more in found[1:]:
        every = every.union(more)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return every.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
