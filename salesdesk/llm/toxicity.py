"""A toxicity classifier trained by weak supervision.

Many weak voters look at every document: lexicons of whole words and of word beginnings found in
labelled documents, a lexicon of common insults per language, and patterns.  None is trusted.
From how often voters fire, and fire together, over all documents, a generative model estimates
each voter's accuracy and which voters repeat each other.  It turns the votes of a document into
the chance that it is toxic, and a sparse linear classifier over hashed words and word beginnings
learns from these chances, so that it also knows toxic words that no voter lists.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesdesk.llm.words import Words, hashes, labelled_sample, split_words

#: Common insults by language; each list is one voter.
INSULTS = {
    "en": "asshole bastard bitch clown disgusting fool idiot loser moron pathetic scum stupid trash worthless",
    "de": "abschaum arschloch blödmann dreckskerl dummkopf idiot schwachkopf trottel wertlos widerlich",
    "fr": "abruti connard crétin dégoûtant idiot imbécile minable ordure pathétique salaud stupide",
    "es": "asqueroso basura cabrón escoria estúpido gilipollas idiota imbécil inútil patético",
}
PATTERNS = (
    r"(?i)\b(you|du|tu|usted) (are|bist|es|eres) (a |an |ein |eine |un |une |una )?(idiot|moron|loser|fool|trottel|connard|imb[eé]cil)",
    r"(?i)\b(shut up|halt die klappe|ta gueule|cállate)\b",
    r"(?i)\b(hate|hasse|déteste|odio) (you|dich|te|toi)\b",
    r"[A-Z]{4,}!{2,}",
)
#: Lexicon voters learned from labels, for whole words and for each length of word beginning, and
#: as many again for those that a text uses more than once.
LEXICONS, BEGINNINGS = 6, (4, 5, 6, 7)
#: A word enters a lexicon if it stands in so many toxic documents and in few others.
LEAST_DOCUMENTS, LEAST_SHARE = 3, 0.8
#: How often a person's mark is taken to be right; it is one more vote.
PERSON = 0.995
#: Weight of a silent voter's evidence: most voters know the words of one language only, so their
#: silence on a text in another says little.
SILENCE = 0.25
#: Labelled documents used at most.
SAMPLE_ROWS = 4_000
BUCKETS = 1 << 20
SLICE = 1_000


def _units(words: np.ndarray) -> np.ndarray:
    """Buckets of each word: the whole word, then its beginning of each length."""
    kinds = [hashes(words)]
    for size in BEGINNINGS:
        start = np.array([w[:size] if len(w) > size else "" for w in words], object)
        kinds.append(hashes(start) * np.uint64(2 * size + 1))
        kinds[-1][start == ""] = kinds[0][start == ""]
    return (np.column_stack(kinds) % np.uint64(BUCKETS)).astype(np.int64).reshape(len(words), -1)


def _again(units: np.ndarray) -> np.ndarray:
    """Buckets that stand for the second use of a unit in one document."""
    return (units * 40_503 + 12_289) % BUCKETS


def _units_of_texts(words: Words, used: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each kind of unit ``(text, bucket)``, each pair once; then the same for units used again.

    A telling word may stand in a clean text once, but seldom twice.  With ``used``, a mark per
    bucket, only marked buckets are looked for.
    """
    for units in _units(words.distinct).T:
        at = words.text_of * BUCKETS + units[words.code]
        if used is not None:
            at = at[(used[units] | used[_again(units)])[words.code]]
        at, times = np.unique(at, return_counts=True)
        yield at // BUCKETS, at % BUCKETS
        at = at[times > 1]
        yield at // BUCKETS, _again(at % BUCKETS)


class Voters(NamedTuple):
    """``lexicon`` holds the voter of each bucket, -1 for none."""

    lexicon: np.ndarray

    @property
    def count(self) -> int:
        return 2 * LEXICONS * (1 + len(BEGINNINGS)) + len(INSULTS) + len(PATTERNS)

    def votes(self, texts: pa.Array, words: Words) -> np.ndarray:
        """A row of zeros and ones per text."""
        out = np.zeros((words.texts, self.count), bool)
        at = 0
        for text, unit in _units_of_texts(words, self.lexicon >= 0):
            voter = self.lexicon[unit]
            out[text[voter >= 0], at + voter[voter >= 0]] = True
            at += LEXICONS
        bare = np.array([w.strip(".,;:!?\"'()") for w in words.distinct], object)
        for insults in INSULTS.values():
            listed = np.isin(hashes(bare), hashes(np.array(insults.split(), object)))[words.code] if len(bare) else []
            out[words.text_of[listed] if len(bare) else [], at] = True
            at += 1
        for pattern in PATTERNS:
            out[:, at] = pc.match_substring_regex(pc.fill_null(texts, ""), pattern).to_numpy(zero_copy_only=False)
            at += 1
        return out


def build_voters(presence: list[np.ndarray], toxic: np.ndarray) -> Voters:
    """Lexicons of the buckets that stand almost only in documents labelled toxic."""
    with_unit = np.zeros((2, BUCKETS))
    for buckets, label in zip(presence, toxic):
        with_unit[label, buckets] += 1
    listed = (with_unit[1] >= LEAST_DOCUMENTS) & (with_unit[1] >= LEAST_SHARE * with_unit.sum(0))
    return Voters(np.where(listed, np.arange(BUCKETS) % LEXICONS, -1))


class LabelModel:
    """Chances of toxicity from votes: how often each voter fires on toxic and on clean documents,
    and how much of its evidence other voters repeat."""

    def __init__(self, together: np.ndarray, documents: int, prior: float):
        """``together[i, j]``: documents on which voters i and j both fire."""
        n = max(documents, 1)
        fires = np.diag(together) / n
        shared = together / n - np.outer(fires, fires)
        others = ~np.eye(len(fires), dtype=bool)
        # Independent voters agree only through the label: their covariance is a product a_i * a_j.
        trusted = others.copy()
        for _ in range(3):
            a = np.sqrt(np.clip(np.where(others, shared, 0).max(1, initial=0), 1e-9, None))
            for _ in range(50):
                top = (np.where(trusted, shared, 0) * a).sum(1)
                a = 0.5 * a + 0.5 * np.clip(top / np.maximum((trusted * a**2).sum(1), 1e-12), 0, None)
            rest = shared - np.outer(a, a)
            spread = np.sqrt(np.clip(fires * (1 - fires), 1e-9, None))
            self.correlation = np.where(others, rest / np.outer(spread, spread), 0)
            trusted = others & (np.abs(self.correlation) < 0.3)
        gap = a / np.sqrt(prior * (1 - prior))
        self.on_toxic = np.clip(fires + (1 - prior) * gap, 1e-3, 1 - 1e-3)
        self.on_clean = np.clip(fires - prior * gap, 1e-3, 1 - 1e-3)
        self.prior = prior
        self.weight = 1 / (1 + np.where(self.correlation >= 0.3, self.correlation, 0).sum(1))

    def chance(self, votes: np.ndarray, marked: np.ndarray) -> np.ndarray:
        """Chance per document, from its votes and from the mark (0 or 1) that a person gave it."""
        fired = np.log(self.on_toxic / self.on_clean) * self.weight
        silent = np.log((1 - self.on_toxic) / (1 - self.on_clean)) * self.weight * SILENCE
        odds = np.log(self.prior / (1 - self.prior)) + np.where(votes, fired, silent).sum(1)
        odds += np.where(marked == 1, 1, -1) * np.log(PERSON / (1 - PERSON))
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def _train(presence: list[np.ndarray], target: np.ndarray, penalty: float = 3e-4, rounds: int = 300) -> tuple[np.ndarray, float]:
    """Logistic regression with a penalty on the sum of weights, which leaves most at zero."""
    used, unit = np.unique(np.concatenate(presence), return_inverse=True)
    document = np.repeat(np.arange(len(presence)), [len(p) for p in presence])
    often = np.bincount(unit) >= 2
    keep = often[unit]
    unit, document = unit[keep], document[keep]
    weight, bias, pace = np.zeros(len(used)), float(np.log(target.mean() / (1 - target.mean()))), np.zeros(len(used))
    for _ in range(rounds):
        odds = np.bincount(document, weight[unit], len(presence)) + bias
        error = 1 / (1 + np.exp(-np.clip(odds, -30, 30))) - target
        slope = np.bincount(unit, error[document], len(used)) / len(presence)
        pace += slope**2
        step = 0.3 / np.sqrt(pace + 1e-12)
        moved = weight - step * slope
        weight = np.sign(moved) * np.clip(np.abs(moved) - step * penalty, 0, None)
        bias -= 0.5 * error.mean()
    out = np.zeros(BUCKETS)
    out[used] = weight
    return out, bias


class ToxicityClassifier:
    """Scores texts with the chance that they are toxic."""

    def __init__(self, weights: np.ndarray, bias: float):
        self.weights, self.bias = weights.astype(np.float32), bias

    @classmethod
    def fit(cls, docs: DataFrame, labels: DataFrame, label: str = "toxic", doc_id: str = "doc_id", text: str = "text") -> ToxicityClassifier:
        """Learn from all ``docs`` and from the ``labels`` (``doc_id`` and ``label``, 0 or 1).

        At most :data:`SAMPLE_ROWS` labelled documents find the lexicons and train the classifier;
        the voters are weighed on all documents.  Null labels and ids are ignored.  Without a
        label of either kind every score is the smoothed share of toxic labels.
        """
        sample = labelled_sample(docs, labels, label, SAMPLE_ROWS, doc_id, text)
        rows = sample.mapInArrow(_presence, "doc_id long, label int, units binary").collect()
        rows = sorted(rows, key=lambda row: (row.doc_id, row.label, row.units))
        presence, toxic = [np.frombuffer(row.units, np.int64) for row in rows], np.array([row.label for row in rows], int)
        prior = (toxic.sum() + 1) / (len(rows) + 2)
        if len(set(toxic)) < 2:
            return cls(np.zeros(BUCKETS), float(np.log(prior / (1 - prior))))
        voters = build_voters(presence, toxic)

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            together, documents = np.zeros((voters.count, voters.count), np.int64), 0
            for batch in batches:
                for at in range(0, batch.num_rows, SLICE):
                    texts = batch.column(0).slice(at, SLICE)
                    votes = voters.votes(texts, split_words(texts, lower=True)).astype(np.int64)
                    together, documents = together + votes.T @ votes, documents + len(votes)
            i, j = np.nonzero(together)
            columns = [np.append(i, -1), np.append(j, -1), np.append(together[i, j], documents)]
            yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], names=["i", "j", "n"])

        counted = docs.select(F.col(text).alias("text")).mapInArrow(count, "i long, j long, n long")
        together, documents = np.zeros((voters.count, voters.count)), 0
        for row in counted.groupBy("i", "j").agg(F.sum("n").alias("n")).collect():
            if row.i < 0:
                documents = row.n
            else:
                together[row.i, row.j] = row.n
        model = LabelModel(together, documents, prior)
        votes = sample.select("doc_id", "label", "text").mapInArrow(_votes_of(voters), "doc_id long, label int, votes binary, units binary").collect()
        votes = sorted(votes, key=lambda row: (row.doc_id, row.label, row.units))
        marked = np.array([row.label for row in votes])
        chances = model.chance(np.array([np.frombuffer(row.votes, bool) for row in votes]), marked)
        return cls(*_train([np.frombuffer(row.units, np.int64) for row in votes], chances))

    def scores(self, texts: pa.Array) -> np.ndarray:
        words = split_words(texts, lower=True)
        total = np.full(words.texts, self.bias)
        # Short words are their own beginnings; each unit counts once per text, as in training.
        found = np.unique(np.concatenate([text * BUCKETS + unit for text, unit in _units_of_texts(words, self.weights != 0)]))
        total += np.bincount(found // BUCKETS, self.weights[found % BUCKETS], words.texts)
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))

    def score(self, text: Column) -> Column:
        """The score, 0 to 1, of each whole text.  Null and blank texts get the score of a text
        without words; equal texts get equal scores."""

        @F.arrow_udf("double")
        def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                parts = [self.scores(batch.slice(at, SLICE)) for at in range(0, len(batch), SLICE)]
                yield pa.array(np.concatenate(parts) if parts else np.zeros(0))

        return scored(text)


def _distinct_units(words: Words) -> list[bytes]:
    found = np.unique(np.concatenate([text * BUCKETS + unit for text, unit in _units_of_texts(words)]))
    ends = np.searchsorted(found, np.arange(words.texts + 1) * BUCKETS)
    return [(found[a:b] % BUCKETS).tobytes() for a, b in zip(ends, ends[1:])]


def _presence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        units = _distinct_units(split_words(batch.column("text"), lower=True))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("label"), pa.array(units, pa.binary())], names=["doc_id", "label", "units"])


def _votes_of(voters: Voters):
    def votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = split_words(batch.column("text"), lower=True)
            fired = [row.tobytes() for row in voters.votes(batch.column("text"), words)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("label"), pa.array(fired, pa.binary()), pa.array(_distinct_units(words), pa.binary())],
                names=["doc_id", "label", "votes", "units"],
            )

    return votes
