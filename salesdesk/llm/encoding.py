"""Token ids for every text of a table, and texts from token ids.

Arrow batches go through the ``tokenizers`` library (:mod:`salesdesk.llm.vocabulary`).  Each byte
of a text is shown to the library as one printable character, and decoding turns the characters
of a token back into bytes, so a character split over several tokens comes back whole.

Null and empty texts have no ids; an empty or null id list decodes to no bytes.  Every row is
encoded whole and on its own, so repeated rows and ties change nothing, an empty table stays
empty, and the table's other columns are kept.  The result columns must have names that the table
does not use yet.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesdesk.llm.vocabulary import ByteBpe

#: Texts handled at once inside a batch.
SLICE = 500


@cache
def _encoder(path: str) -> ByteBpe:
    return ByteBpe.from_ranks(path)


@cache
def _decoder(path: str) -> ByteBpe:
    return ByteBpe.decoder(path)


def _slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Results go back to Spark slice by slice, so no task holds those of a whole batch."""
    for batch in batches:
        for at in range(0, len(batch), SLICE):
            yield batch.slice(at, SLICE)


def _new_columns(df: DataFrame, *names: str) -> None:
    taken = {c.lower() for c in df.columns} & {n.lower() for n in names}
    if taken:
        raise ValueError(f"the table already has columns named {sorted(taken)}")


def _lists(values: list[np.ndarray], kind: pa.DataType) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, values)], dtype=np.int32)
    flat = np.concatenate(values) if values else np.zeros(0)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat.astype(np.int32), kind))


def encode(df: DataFrame, text: str, ranks: str, into: str = "ids") -> DataFrame:
    """Add ``into``, the ids of column ``text`` by the rank file at path ``ranks``."""
    _new_columns(df, into)

    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = _encoder(ranks)
        for part in _slices(batches):
            yield _lists(list(vocabulary.encode(part)), pa.int32())

    return df.withColumn(into, ids(F.col(text)))


def token_offsets(df: DataFrame, ids: str, ranks: str, into: str = "offsets") -> DataFrame:
    """Add ``into``: per id, its first character in the text and the one after its last.

    Tokens that share a split character all cover it.
    """
    _new_columns(df, into)

    @F.arrow_udf("array<struct<first:int,after:int>>")
    def offsets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = _decoder(ranks)
        kind = pa.list_(pa.struct([("first", pa.int32()), ("after", pa.int32())]))
        for part in _slices(batches):
            spans = [vocabulary.character_offsets(np.array(row or [], np.int64)) for row in part.to_pylist()]
            yield pa.array([[{"first": a, "after": b} for a, b in row] for row in spans], kind)

    return df.withColumn(into, offsets(F.col(ids)))


def decode(df: DataFrame, ids: str, ranks: str, into: str = "decoded") -> DataFrame:
    """Add ``into``, the bytes that the id list in column ``ids`` stands for."""
    _new_columns(df, into)

    @F.arrow_udf("binary")
    def texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = _decoder(ranks)
        for part in _slices(batches):
            ends = part.offsets.to_numpy()
            flat = part.values.to_numpy(zero_copy_only=False)
            yield pa.array([vocabulary.decode(flat[a:b]) for a, b in zip(ends, ends[1:])], pa.binary())

    return df.withColumn(into, texts(F.col(ids)))
