"""Score texts with a word language model smoothed by deleted interpolation.

The chance of a word is a mixture of its share after the word before it, its share overall, and an
equal share for every word.  The mixture depends on how often the word before occurs, in powers of
two, and its weights are learned by expectation-maximisation on documents held out of their own
counts.

Texts are handled in blocks of a few megabytes, written once and read in every pass, so that a block
is the same in all of them however tasks are dealt out.  A block sends each distinct word and word pair once,
as hashes with counts, to the range of hashes that the key falls in.  There the counts of all blocks
are added up, and each block gets the totals back in the order of its keys.  So frequent words
cost one entry per block, no key gathers rows, and the model never has to fit in one place.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesdesk.llm.words import hashes, split_words
from salesdesk.scratch import Scratch

#: Bytes of text in a block.
BLOCK_BYTES = 4 << 20
#: The end of a text, also what stands before its first word.
END = np.uint64(0x9E3779B97F4A7C15)
CLASSES = 48
_RESULT = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
)


class _Tokens(NamedTuple):
    """The tokens of a block: text, word and pair of each, and the distinct words and pairs."""

    text_of: np.ndarray
    word: np.ndarray
    before: np.ndarray
    pair: np.ndarray
    words: np.ndarray
    pairs: np.ndarray


def _tokens(texts: pa.Array) -> _Tokens:
    split = split_words(texts, lower=True)
    ends = np.searchsorted(split.text_of, np.arange(1, split.texts + 1))
    named = np.insert(hashes(split.distinct)[split.code], ends, END)
    text_of = np.insert(split.text_of, ends, np.arange(split.texts))
    words, word = np.unique(named, return_inverse=True)
    before = np.concatenate([word[-1:], word[:-1]])
    mixed = (words[before] ^ (words[before] >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9) + named
    mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    pairs, pair = np.unique(mixed ^ (mixed >> np.uint64(32)), return_inverse=True)
    return _Tokens(text_of, word, before, pair, words, pairs)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Numbered blocks of this task's rows, each compressed into one row."""
    number = TaskContext.get().partitionId() << 24

    def block(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, parts[0].schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
            stream.write_table(pa.Table.from_batches(parts))
        return pa.RecordBatch.from_arrays([pa.array([number]), pa.array([sink.getvalue().to_pybytes()], pa.binary())], names=["block", "rows"])

    held, size = [], 0
    for batch in batches:
        for at in range(0, batch.num_rows, 200):
            part = batch.slice(at, 200)
            held.append(part)
            size += part.column("text").nbytes
            if size >= BLOCK_BYTES:
                yield block(held)
                number, held, size = number + 1, [], 0
    if held:
        yield block(held)


def _rows(block: bytes) -> pa.Table:
    return pa.ipc.open_stream(block).read_all()


def _packed(numbers: np.ndarray) -> bytes:
    """Bytes of the same weight side by side, which compress better: most numbers are small."""
    return numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes()


def _unpacked(parts: Iterable[bytes], kind: str) -> np.ndarray:
    width = np.dtype(kind).itemsize
    columns = [np.frombuffer(part, np.uint8).reshape(width, len(part) // width) for part in parts]
    return np.concatenate([np.zeros((width, 0), np.uint8), *columns], axis=1).T.copy().view(kind).ravel()


def _counts(slices: int):
    """Per block and range of hashes: the sorted keys and how often learning documents hold them."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, raw in ((b, r) for batch in batches for b, r in zip(batch.column("block"), batch.column("rows"))):
            table = _rows(raw.as_py())
            tokens = _tokens(table["text"].combine_chunks())
            learned = table["learn"].to_numpy()[tokens.text_of].astype(np.float64)
            columns, cuts = {}, []
            for name, keys, key in (("words", tokens.words, tokens.word), ("pairs", tokens.pairs, tokens.pair)):
                times = np.bincount(key, learned, len(keys)).astype("<u4")
                place = (keys >> np.uint64(32)) * np.uint64(slices) >> np.uint64(32)
                cut = np.searchsorted(place, np.arange(slices + 1, dtype=np.uint64))
                columns[name] = [_packed(keys[a:b].astype("<u8")) for a, b in zip(cut, cut[1:])]
                columns[f"{name}_n"] = [_packed(times[a:b]) for a, b in zip(cut, cut[1:])]
                cuts.append(np.diff(cut))
            full = np.flatnonzero(sum(cuts))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(full), block.as_py())), pa.array(full.astype(np.int32)),
                 *(pa.array([column[k] for k in full], pa.binary()) for column in columns.values())],
                names=["block", "slice", *columns],
            )

    return count


def _add_up(rows: pd.DataFrame) -> pd.DataFrame:
    """Totals over all blocks, per block in the order of its keys; block -1 has the sums."""
    out = {"block": [*rows["block"], -1], "slice": [*rows["slice"], rows["slice"].iloc[0]]}
    for name in ("words", "pairs"):
        keys = _unpacked(rows[name], "<u8")
        _, place = np.unique(keys, return_inverse=True)
        totals = np.bincount(place, _unpacked(rows[f"{name}_n"], "<u4")).astype("<u8")
        ends = np.cumsum([0, *(len(k) // 8 for k in rows[name])])
        out[name] = [*(_packed(totals[place[a:b]]) for a, b in zip(ends, ends[1:])), b""]
        if name == "words":
            out["tokens"] = [0] * len(rows) + [int(totals.sum())]
            out["known"] = [0] * len(rows) + [int((totals > 0).sum())]
    return pd.DataFrame(out)


def _joined(texts: pd.DataFrame, totals: pd.DataFrame) -> tuple[pa.Table, _Tokens, np.ndarray, np.ndarray]:
    """A block's rows and tokens, with the totals of its words and of its pairs."""
    table = _rows(texts["rows"].iloc[0])
    totals = totals.sort_values("slice")
    words, pairs = (_unpacked(totals[name], "<u8").astype(np.float64) for name in ("words", "pairs"))
    return table, _tokens(table["text"].combine_chunks()), words, pairs


def _class(times: np.ndarray) -> np.ndarray:
    """How often the word before occurs, as a power of two; 0 for never."""
    return np.minimum(np.ceil(np.log2(times + 1)), CLASSES - 1).astype(np.int64)


def _own(text: np.ndarray, key: np.ndarray) -> np.ndarray:
    """How often each token's key occurs in its own text."""
    _, place, times = np.unique(text * (key.max(initial=0) + 1) + key, return_inverse=True, return_counts=True)
    return times[place]


def _held_out_shares(tokens: int):
    """Counts of learning tokens by class and by both shares, without the text's own counts."""

    def shares(texts: pd.DataFrame, totals: pd.DataFrame) -> pd.DataFrame:
        if texts.empty:
            return pd.DataFrame({"class": [], "after": [], "overall": [], "n": []})
        table, t, words, pairs = _joined(texts, totals)
        use = table["learn"].to_numpy()[t.text_of].astype(bool)
        own = _own(t.text_of, t.word)
        word = np.maximum(words[t.word] - own, 0)
        pair = np.maximum(pairs[t.pair] - _own(t.text_of, t.pair), 0)
        # The word before a token is the token before it; a first word follows an end, which each text has once.
        before = np.maximum(words[t.before] - np.roll(own, 1), 0)
        with np.errstate(divide="ignore", invalid="ignore"):
            after = np.where(pair > 0, np.round(-10 * np.log10(np.minimum(pair / before, 1))), -1)
            overall = np.where(word > 0, np.round(-10 * np.log10(word / tokens)), -1)
        frame = pd.DataFrame({"class": _class(before), "after": after, "overall": overall})[use]
        return frame.groupby(["class", "after", "overall"]).size().rename("n").reset_index()

    return shares


def learn_mixture(shares: pd.DataFrame, known: int, rounds: int = 50) -> np.ndarray:
    """Weights of the three estimates per class, by expectation-maximisation."""
    mixture = np.full((CLASSES, 3), 1 / 3)
    values = np.column_stack([
        np.where(shares["after"] < 0, 0, 10 ** (-shares["after"] / 10)),
        np.where(shares["overall"] < 0, 0, 10 ** (-shares["overall"] / 10)),
        np.full(len(shares), 1 / (known + 1)),
    ])
    kind, n = shares["class"].to_numpy(np.int64), shares["n"].to_numpy(np.float64)
    for _ in range(rounds):
        part = mixture[kind] * values
        part *= (n / part.sum(1))[:, None]
        # One made-up token per estimate keeps every weight above zero.
        gained = np.column_stack([np.bincount(kind, part[:, k], CLASSES) for k in range(3)]) + 1
        mixture = gained / gained.sum(1, keepdims=True)
    # After a word never seen there is no share to use.
    mixture[0] = [0, *(mixture[0, 1:] / mixture[0, 1:].sum())]
    return mixture


def _scores(tokens: int, known: int, mixture: np.ndarray):
    def score(texts: pd.DataFrame, totals: pd.DataFrame) -> pd.DataFrame:
        if texts.empty:
            return pd.DataFrame({field.split()[0]: [] for field in _RESULT.split(", ")})
        table, t, words, pairs = _joined(texts, totals)
        word, before = words[t.word], words[t.before]
        weight = mixture[_class(before)]
        chance = weight[:, 0] * pairs[t.pair] / np.maximum(before, 1) + weight[:, 1] * word / max(tokens, 1) + weight[:, 2] / (known + 1)

        def total(value: np.ndarray | None) -> np.ndarray:
            return np.bincount(t.text_of, value, table.num_rows)

        return pd.DataFrame({
            "doc_id": table["doc_id"].to_pandas(), "held_out": ~table["learn"].to_numpy().astype(bool),
            "n_tokens": total(None).astype(np.int64), "n_known": total(word > 0).astype(np.int64), "train_tokens": tokens,
            "base_score": total(np.log10((word + 1) / (tokens + known + 1))), "score": total(np.log10(chance)),
        })

    return score


def score_texts(docs: DataFrame, held_out: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probabilities of all texts under a model of those for which ``held_out`` is not true.

    A text is its words (A-Z as lower case) and one end.  Per row: ``doc_id``, ``held_out``,
    ``n_tokens``, ``n_known`` (tokens that learning texts hold), ``train_tokens``, ``base_score``
    (single words with one added to each count) and ``score``.  Null and empty texts are an end
    alone.  Repeated rows and null ids are scored, and learned from, one by one.  If no text is
    learned from, all words are equally likely.  Other columns are not read, and an empty table
    gives no rows.
    """
    spark = docs.sparkSession
    slices = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(
        F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"),
        (~F.coalesce(held_out, F.lit(False))).alias("learn"),
    )
    work = Scratch(spark, "language-model")
    blocks = work.table(rows.mapInArrow(_blocks, "block long, rows binary"), "blocks")
    counted = blocks.mapInArrow(_counts(slices), "block long, slice int, words binary, words_n binary, pairs binary, pairs_n binary")
    totals = work.table(
        counted.groupBy("slice").applyInPandas(_add_up, "block long, slice int, words binary, pairs binary, tokens long, known long"),
        "totals",
    )
    tokens, known = (n or 0 for n in totals.where("block < 0").agg(F.sum("tokens"), F.sum("known")).first())
    own = totals.where("block >= 0").select("block", "slice", "words", "pairs")

    def per_block(use, schema: str) -> DataFrame:
        return blocks.groupBy("block").cogroup(own.groupBy("block")).applyInPandas(use, schema)

    shares = per_block(_held_out_shares(max(tokens, 1)), "class long, after double, overall double, n long")
    shares = shares.groupBy("class", "after", "overall").agg(F.sum("n").alias("n")).toPandas()
    return per_block(_scores(tokens, known, learn_mixture(shares, known)), _RESULT)
