"""Quality rules for documents: length and repetition, then a likelihood ratio of hashed n-grams.

Words and word pairs are hashed into a fixed number of buckets.  Their frequencies in trusted
documents and in the whole corpus give two multinomials, and a document's score is the mean log
ratio of the two over its n-grams.  Every document is compared with one threshold, so equal texts
always get equal verdicts.

Everything is built-in DataFrame functions.  Texts are never shuffled: the ids of trusted documents,
a bounded number, are sent to them.  Only the bucket counts are shuffled, and they alone reach the
driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Hash buckets of the two multinomials.
BUCKETS = 1 << 14
#: Mean log ratio below which a document is rejected.
THRESHOLD = -0.25

#: Trusted documents used at most, the first by hash of their id.
TRUSTED = 1_000_000

SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
TOKEN = r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]+"


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, also inside functions over arrays."""
    return F.transform(F.array(value), use)[0]


def _windows(words: Column) -> Column:
    """A hash of every three neighbouring words."""
    count = F.size(words) - 3
    starts = F.when(count >= 0, F.sequence(F.lit(0), count)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.xxhash64(words[i], words[i + 1], words[i + 2]))


def _repeated_words(windows: Column) -> Column:
    """How many words lie in a window that occurs more than once."""

    def covered(starts: Column) -> Column:
        # Windows are three words long and may overlap the next repeated one.
        return F.aggregate(
            F.transform(starts, lambda p, k: F.least(F.lit(3), F.coalesce(F.get(starts, k + 1) - p, F.lit(3)))),
            F.lit(0).cast("long"), lambda total, n: total + n,
        )

    def repeated(ordered: Column) -> Column:
        same = F.filter(
            ordered,
            lambda w, k: (F.get(ordered, k + 1)["hash"] == w["hash"]) | (F.get(ordered, k - 1)["hash"] == w["hash"]),
        )
        return _with(F.sort_array(F.transform(same, lambda w: w["at"])), covered)

    placed = F.transform(windows, lambda w, k: F.struct(w.alias("hash"), k.alias("at")))
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0).cast("long")).otherwise(
        _with(F.sort_array(placed), repeated)
    )


def measures(text: Column) -> dict[str, Column]:
    """Counts over a whole text; a null text has no words, symbols or lines.

    ``n_words`` and ``word_chars`` (its characters outside white space), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier line) and ``n_repeat_words`` (words in
    a three-word window found twice or more).
    """
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return {
        "n_words": F.size(words).cast("long"),
        "word_chars": F.length(F.translate(text, SPACE, "")).cast("long"),
        "n_symbols": (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long"),
        "n_dup_lines": _with(lines, lambda found: F.size(found) - F.size(F.array_distinct(found))).cast("long"),
        "n_repeat_words": _with(_with(words, _windows), _repeated_words),
    }


def _buckets(text: Column) -> Column:
    """The bucket of every word, or run of other signs, and of every pair of neighbours."""

    def hashed(tokens: Column) -> Column:
        pairs = F.transform(tokens, lambda t, k: F.pmod(F.xxhash64(t, F.get(tokens, k + 1)), F.lit(BUCKETS)).cast("int"))
        return F.concat(F.transform(tokens, lambda t: F.pmod(F.xxhash64(t), F.lit(BUCKETS)).cast("int")), pairs)

    return _with(F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(TOKEN), F.lit(0)), hashed)


def fit_ratios(docs: DataFrame, trusted: DataFrame, doc_id: str = "doc_id", text: str = "text", limit: int = TRUSTED) -> list[float]:
    """Per bucket, the log ratio of its frequency in trusted documents to that in all ``docs``.

    ``trusted`` holds ids in a column ``doc_id``; at most ``limit`` of them count as trusted.
    Without a trusted document all ratios are zero, so the ratio rejects nothing.
    """
    chosen = trusted.select(F.col(doc_id).alias("_id")).where("_id IS NOT NULL").distinct()
    chosen = chosen.orderBy(F.xxhash64("_id"), "_id").limit(limit).withColumn("_trusted", F.lit(1))
    grams = (
        docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("_text"))
        .join(F.broadcast(chosen), "_id", "left")
        .select("_trusted", F.explode(_buckets(F.col("_text"))).alias("bucket"))
    )
    counts = grams.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.count("_trusted").alias("t")).collect()
    raw, target = [0] * BUCKETS, [0] * BUCKETS
    for row in counts:
        raw[row.bucket], target[row.bucket] = row.n, row.t
    if not any(target):
        return [0.0] * BUCKETS
    all_raw, all_target = sum(raw) + BUCKETS, sum(target) + BUCKETS
    return [math.log((t + 1) / all_target) - math.log((n + 1) / all_raw) for t, n in zip(target, raw)]


def score(text: Column, ratios: list[float]) -> Column:
    """Mean log ratio over the n-grams of a text; 0 for a text without any."""
    table = F.split(F.lit(",".join(map(repr, ratios))), ",").cast("array<double>")
    return _with(
        _buckets(text),
        lambda found: F.when(F.size(found) == 0, F.lit(0.0)).otherwise(
            F.aggregate(found, F.lit(0.0), lambda total, b: total + table[b]) / F.size(found)
        ),
    )


def apply_rules(docs: DataFrame, trusted: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, the counts of :func:`measures`, ``base_failed``, ``score`` and ``kept`` per row.

    A text fails at once with fewer than 50 words, or if over half its words are in repeated
    windows; so null and empty texts fail.  Others are kept if their score reaches
    :data:`THRESHOLD`.  Rows are judged one by one: repeated rows and null ids keep their rows, and
    an empty table gives none.  Other columns are not read.
    """
    ratios = fit_ratios(docs, trusted, doc_id, text)
    out = docs.select(
        F.col(doc_id).cast("long").alias("doc_id"),
        *(value.alias(name) for name, value in measures(F.col(text)).items()),
        score(F.col(text), ratios).alias("score"),
    )
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return out.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("score") >= THRESHOLD))
