"""A text classifier from learned subword vectors.

Every word and every run of three to five of its characters is hashed to one of a fixed number of
vectors.  A document is the average of its vectors, a softmax over it gives the class, and vectors
and softmax are learned together by stochastic gradient descent in numpy.

The classifier is fitted on the driver, on a bounded sample of labelled documents.  Scoring runs
in the tasks over all documents: with the softmax fixed, each vector adds one number to the score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesdesk.llm.words import character_grams, hashes, labelled_sample, split_words

BUCKETS, SIZE, GRAMS = 1 << 17, 8, range(3, 6)
#: The vector of a word that repeats the one before it, whatever the word, and its weight.
ECHO, ECHO_WEIGHT = 0, 10
#: Labelled documents used at most.
SAMPLE_ROWS = 4_000
EPOCHS, RATE = 8, 0.5
#: Texts handled at once inside a batch.
SLICE = 1_000


def _features(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(word index, vector)`` for each distinct word and its character runs."""
    owner, gram = character_grams(words, GRAMS, BUCKETS)
    whole = (hashes(words) % np.uint64(BUCKETS)).astype(np.int64)
    return np.concatenate([np.arange(len(words)), owner]), np.concatenate([whole, gram])


def _document_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document its distinct vectors and how often each occurs."""
    for batch in batches:
        for at in range(0, batch.num_rows, 100):
            part = batch.slice(at, 100)
            words = split_words(part.column("text"))
            owner, feature = _features(words.distinct)
            order = np.argsort(owner, kind="stable")
            feature, ends = feature[order], np.searchsorted(owner[order], np.arange(len(words.distinct) + 1))
            found, echoes = [], words.echoes()
            for text in range(words.texts):
                code, times = np.unique(words.code[words.text_of == text], return_counts=True)
                own = [np.array([ECHO]), *(feature[ends[c] : ends[c + 1]] for c in code)]
                weight = np.repeat([ECHO_WEIGHT * echoes[text], *times], [len(f) for f in own])
                ids, place = np.unique(np.concatenate(own), return_inverse=True)
                found.append((ids.astype("<u4").tobytes(), np.bincount(place, weight, len(ids)).astype("<f4").tobytes()))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("label"), *(pa.array(c, pa.binary()) for c in zip(*found))],
                names=["doc_id", "label", "ids", "counts"],
            )


class SubwordClassifier:
    """Scores texts with the chance that their label is 1."""

    def __init__(self, adds: np.ndarray, bias: float):
        self.adds, self.bias = adds, bias

    @classmethod
    def fit(cls, docs: DataFrame, labels: DataFrame, label: str, doc_id: str = "doc_id", text: str = "text") -> SubwordClassifier:
        """Learn from the documents that ``labels`` (``doc_id`` and ``label``, 0 or 1) covers.

        At most :data:`SAMPLE_ROWS` of them are used.  Null labels and ids are ignored, and of
        several labels for one id the largest counts.  Without any label, every score is one half.
        """
        sample = labelled_sample(docs, labels, label, SAMPLE_ROWS, doc_id, text)
        rows = sample.mapInArrow(_document_features, "doc_id long, label int, ids binary, counts binary").collect()
        rows = sorted(rows, key=lambda row: (row.doc_id, row.label, row.ids))
        chance = np.random.default_rng(7)
        vectors = chance.uniform(-1 / SIZE, 1 / SIZE, (BUCKETS, SIZE)).astype(np.float32)
        softmax, bias = np.zeros((SIZE, 2), np.float32), np.zeros(2, np.float32)
        steps = EPOCHS * len(rows)
        for step in range(steps):
            if step % len(rows) == 0:
                order = chance.permutation(len(rows))
            row = rows[order[step % len(rows)]]
            ids, counts = np.frombuffer(row.ids, "<u4"), np.frombuffer(row.counts, "<f4")
            share = counts / max(counts.sum(), 1)
            own = vectors[ids]
            mean = share @ own
            odds = np.exp((z := mean @ softmax + bias) - z.max())
            error = odds / odds.sum()
            error[row.label] -= 1
            error *= RATE * (1 - step / steps)
            vectors[ids] = own - np.outer(share, softmax @ error) * SIZE
            softmax -= np.outer(mean, error)
            bias -= error * 0.1
        return cls((vectors @ (softmax[:, 1] - softmax[:, 0])).astype(np.float32), float(bias[1] - bias[0]))

    def scores(self, texts: pa.Array) -> np.ndarray:
        words = split_words(texts)
        owner, feature = _features(words.distinct)
        adds = np.bincount(owner, self.adds[feature], len(words.distinct))
        count = np.bincount(owner, minlength=len(words.distinct))
        echoes = words.echoes() * ECHO_WEIGHT
        total = np.bincount(words.text_of, adds[words.code], words.texts) + echoes * self.adds[ECHO]
        parts = np.bincount(words.text_of, count[words.code], words.texts) + echoes
        return 1 / (1 + np.exp(-(total / np.maximum(parts, 1) + self.bias)))

    def score(self, text: Column) -> Column:
        """The score, 0 to 1, of each whole text.  Null and blank texts get the score of a text
        without words; equal texts get equal scores."""

        @F.arrow_udf("double")
        def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                parts = [self.scores(batch.slice(at, SLICE)) for at in range(0, len(batch), SLICE)]
                yield pa.array(np.concatenate(parts) if parts else np.zeros(0))

        return scored(text)
