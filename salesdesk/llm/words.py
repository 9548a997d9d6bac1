"""Hashed words and parts of words of Arrow text batches, computed once per distinct word."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Words(NamedTuple):
    """The words of a batch: per word its text and its place in ``distinct``."""

    text_of: np.ndarray
    code: np.ndarray
    distinct: np.ndarray
    texts: int

    def echoes(self) -> np.ndarray:
        """Per text, how many words equal the word before them."""
        same = (self.code[1:] == self.code[:-1]) & (self.text_of[1:] == self.text_of[:-1])
        return np.bincount(self.text_of[1:][same], minlength=self.texts)


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Words between ASCII white space; null texts have none."""
    texts = pc.fill_null(texts, "")
    lists = pc.split_pattern_regex(pc.ascii_lower(texts) if lower else texts, r"[\x20\x09-\x0D]+")
    coded = lists.flatten().dictionary_encode()
    text_of = np.repeat(np.arange(len(texts)), np.diff(lists.offsets.to_numpy()))
    distinct = coded.dictionary.to_numpy(zero_copy_only=False).astype(object)
    code = coded.indices.to_numpy()
    real = (distinct != "")[code] if len(distinct) else np.zeros(0, bool)
    return Words(text_of[real], code[real], distinct, len(texts))


def hashes(words: np.ndarray) -> np.ndarray:
    """A 64-bit hash per word, the same in every process."""
    return pd.util.hash_array(words, categorize=False) if len(words) else np.zeros(0, np.uint64)


def character_grams(words: np.ndarray, sizes: range, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """``(word index, bucket)`` of every character n-gram of ``<word>``."""
    marked = [f"<{w}>" for w in words]
    letters = np.frombuffer("".join(marked).encode("utf-32-le"), np.uint32).astype(np.uint64)
    lengths = np.fromiter(map(len, marked), np.int64, len(marked))
    word_of = np.repeat(np.arange(len(marked)), lengths)
    left = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(letters))
    owners, found = [], []
    rolling = np.zeros(len(letters), np.uint64)
    for n in range(1, sizes.stop):
        # One more letter: mix the letter n - 1 places on into the hash begun here.
        ahead = np.zeros(len(letters), np.uint64)
        ahead[: max(len(letters) - n + 1, 0)] = letters[n - 1 :]
        rolling = (rolling ^ ahead) * np.uint64(0x9E3779B97F4A7C15)
        rolling ^= rolling >> np.uint64(29)
        if n in sizes:
            fits = left >= n
            owners.append(word_of[fits])
            found.append((rolling[fits] % np.uint64(buckets)).astype(np.int64))
    return np.concatenate(owners), np.concatenate(found)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, doc_id: str, text: str) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` of at most ``rows`` labelled documents, the first by hash
    of their id.  Only the chosen ids are sent to the documents, so no text is shuffled."""
    chosen = labels.where(F.col(doc_id).isNotNull() & F.col(label).isNotNull())
    chosen = chosen.groupBy(F.col(doc_id).alias("doc_id")).agg(F.max(label).cast("int").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).join(F.broadcast(chosen), "doc_id")
