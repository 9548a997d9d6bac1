"""Drop lines that many documents share, such as menus, licence notes and copied passages.

Lines are exploded, normalised and hashed, and the documents holding each hash are counted.  Where
a line is too common, only one document keeps it; the others are put together again from the lines
left, in their old order.  Hashes have 128 bits, so different lines do not meet.

A line of very many documents is counted in partial sums before any shuffle, and its occurrences are
matched by a join whose busy partitions adaptive execution can split.  Texts are shuffled once, to
meet the positions of their dropped lines.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesdesk.scratch import Scratch

SPACE = " \t\n\x0b\f\r"


def drop_common_lines(
    docs: DataFrame, length: int = 40, documents: int = 5, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``doc_id``, ``n_lines``, ``n_dropped`` and ``kept``, the text that is left, per row of ``docs``.

    Lines are equal if they differ only in ASCII white space at their ends and in the case of A-Z.  A line of
    at least ``length`` characters in at least ``documents`` documents stays only in the document
    with the largest id, there as often as it occurs.  Null and empty texts are one empty line.
    Rows with the same id are one document when counting, and each loses its own lines.  Rows with a
    null id are not counted and lose nothing.  An empty table gives no rows; other columns are not
    read.
    """
    work = Scratch(docs.sparkSession, "common-lines")
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    # Tells rows with the same id apart.
    rows = rows.withColumn("digest", F.xxhash64("text"))
    line = F.translate(F.btrim("line", F.lit(SPACE)), string.ascii_uppercase, string.ascii_lowercase)
    lines = work.table(
        rows.where("doc_id IS NOT NULL")
        .select("doc_id", "digest", F.posexplode(F.split("text", "\n", -1)).alias("at", "line"))
        .where(F.length("line") >= length)
        .select("doc_id", "digest", "at", line.alias("key"))
        .where(F.length("key") >= length)
        .select("doc_id", "digest", "at", F.xxhash64("key").alias("a"), F.xxhash64(F.lit(1), "key").alias("b")),
        "lines",
    )
    common = work.table(
        lines.groupBy("a", "b")
        .agg(F.count_distinct("doc_id").alias("n"), F.max("doc_id").alias("last"))
        .where(F.col("n") >= documents)
        .drop("n"),
        "common",
    )
    dropped = work.table(
        lines.join(common, ["a", "b"])
        .where("doc_id <> last")
        .groupBy("doc_id", "digest")
        .agg(F.collect_set("at").alias("gone")),
        "dropped",
    )
    split = rows.join(dropped, ["doc_id", "digest"], "left").select("doc_id", "text", "gone", F.split("text", "\n", -1).alias("lines"))
    left = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "gone")
    # Computed once per row, not once per line.
    kept = F.transform(F.array(F.col("lines")), lambda all_: F.array_join(F.transform(left, lambda k: F.get(all_, k)), "\n"))[0]
    return split.select(
        "doc_id", F.size("lines").cast("long").alias("n_lines"),
        F.when(F.col("gone").isNull(), 0).otherwise(F.size("gone")).cast("long").alias("n_dropped"),
        F.when(F.col("gone").isNull(), F.col("text")).otherwise(kept).alias("kept"),
    )
