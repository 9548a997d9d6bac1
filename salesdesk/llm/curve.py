"""Pack documents into fixed-length token sequences so that neighbours in a sequence are alike.

Each document's tokens are hashed into a vector, the vector is projected to a few dimensions, and
the documents are range-sorted by the position of that point on a Hilbert curve, which keeps near
points near each other.  Documents are then laid end to end along the curve and cut wherever a
sequence is full, so only the last sequence of each range has padding.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import cache
from math import erf

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from salesdesk.llm.vocabulary import SHOWN
from salesdesk.scratch import Scratch

#: Buckets that token ids are hashed into, dimensions kept of them, and bits per dimension.
BUCKETS, DIMENSIONS, BITS = 4096, 4, 15
#: The id that ends each document.
END = 0

PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

_PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


@cache
def _encoding(path: str) -> tiktoken.Encoding:
    """The merges of a ``tokenizers`` byte-level file, run by ``tiktoken``: the same ids, sooner.

    That needs ids in merge order, which byte-level vocabularies have.
    """
    tokenizer = Tokenizer.from_file(path)
    bytes_of = {c: b for b, c in SHOWN.items()}
    names = json.loads(tokenizer.to_str())["model"]["vocab"]
    ranks = {bytes(bytes_of[c] for c in t): i for t, i in names.items() if all(c in bytes_of for c in t)}
    special = {token.content for token in tokenizer.get_added_tokens_decoder().values()}
    ranks = {t: i for t, i in ranks.items() if t.decode("utf-8", "replace") not in special}
    return tiktoken.Encoding("packing", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


@cache
def _projection(size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per id its bucket and weight, and the signs that project buckets to dimensions.

    A byte-level vocabulary lists common tokens first, so the weight grows with the id.
    """
    chance = np.random.default_rng(20)
    weight = np.log2(2.0 + np.arange(size))
    return chance.integers(0, BUCKETS, size), weight, chance.choice([-1.0, 1.0], (BUCKETS, DIMENSIONS))


def curve_point(ids: np.ndarray, size: int) -> list[int]:
    """The cell, per dimension, of a document with these ids (``size``: ids of the vocabulary)."""
    bucket, weight, signs = _projection(size)
    vector = np.sqrt(np.bincount(bucket[ids], weight[ids], BUCKETS))
    spread = vector @ signs / (np.linalg.norm(vector) or 1.0)
    # Projections of unit vectors are near normal: their distribution function spreads them evenly.
    return [min(int((1 + erf(x / 2**0.5)) / 2 * 2**BITS), 2**BITS - 1) for x in spread]


def hilbert_key(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Position of each point (rows of cell numbers) on the Hilbert curve through all cells."""
    x = [column.astype(np.int64) for column in np.atleast_2d(points).T]
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for i in range(len(x)):
            on = (x[i] >> bit & 1).astype(bool)
            swap = np.where(on, 0, (x[0] ^ x[i]) & low)
            x[0] = np.where(on, x[0] ^ low, x[0] ^ swap)
            x[i] = x[i] ^ swap if i else x[0]
    for i in range(1, len(x)):
        x[i] = x[i] ^ x[i - 1]
    turn = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for column in x:
            key = key << 1 | ((column ^ turn) >> bit & 1)
    return key


def pack(docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text", length: int = 1024) -> DataFrame:
    """Pieces of all documents, as they lie in sequences of ``length`` tokens.

    ``tokenizer`` is the path of a byte-level ``tokenizers`` file.  A document is its text's ids
    and then :data:`END`.  Per piece: ``doc_id``, ``start`` (ids of the document before it),
    ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and
    ``offset`` in the sequence.

    A null or empty text is a document of one id.  Long documents span several sequences.  Rows
    are packed one by one, so repeated rows and null ids each keep their own pieces; documents at
    one point of the curve follow each other by id.  Other columns are not read, and an empty
    table gives no pieces.
    """

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(tokenizer)
        size = encoding.n_vocab + 1
        kind = np.uint16 if size <= 1 << 16 else np.uint32
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                ids = [np.array([*encoding.encode_ordinary(t or ""), END], kind) for t in part.column(1).to_pylist()]
                keys = hilbert_key(np.array([curve_point(i, size) for i in ids]))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(keys), pa.array([i.tobytes() for i in ids], pa.binary()), pa.array([i.itemsize for i in ids], pa.int32())],
                    names=["doc_id", "curve", "ids", "width"],
                )

    def lay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence, used = TaskContext.get().partitionId() << 32, 0
        names = [field.split()[0] for field in _PIECES.split(", ")]
        for batch in batches:
            rows: list[tuple] = []
            for key, raw, width in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "ids", "width"))):
                ids, start = np.frombuffer(raw, f"<u{width}").astype("<u4"), 0
                while start < len(ids):
                    if used == length:
                        sequence, used = sequence + 1, 0
                    piece = ids[start : start + length - used]
                    rows.append((key, start, len(piece), piece.tobytes(), len(ids), sequence, used))
                    start, used = start + len(piece), used + len(piece)
            kinds = [pa.binary() if n == "ids" else pa.int64() for n in names]
            columns = list(zip(*rows)) or [()] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    work = Scratch(docs.sparkSession, "packing")
    # Written once: range partitioning reads its input twice, first to find the bounds.
    placed = work.table(rows.mapInArrow(tokens, "doc_id long, curve long, ids binary, width int"), "tokens")
    return placed.repartitionByRange("curve", "doc_id").sortWithinPartitions("curve", "doc_id").mapInArrow(lay, _PIECES)
