"""Write web pages as WARC archives and read archives back, telling records from look-alikes.

Archives are read by many tasks at once, cut at every ``WARC/1.0`` line.  Such a line can also stand
inside a payload, so each one is only a candidate.  A candidate's own length gives the offset where
the next record must start.  Following these offsets from the start of the file reaches every
record and nothing else.  Tasks first follow the chain inside their own block, then pointer jumping
connects the blocks, in a number of rounds that is the logarithm of the blocks per file.

Only offsets and headers are shuffled, never payloads, except those of records that contain a
``WARC/1.0`` line.  The list of offsets of one archive is sorted in one task, so archives should
have an ordinary size (about 1 GB).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesdesk.scratch import Scratch

MAGIC = "WARC/1.0\r\n"
BREAK = "\r\n\r\n"
#: Equal payloads of at least this many bytes are stored once.
SHARED_BYTES = 100


def plan_revisits(pages: DataFrame, page_id: str = "page_id", payload: str = "html") -> DataFrame:
    """What to store per page: ``page_id``, ``url``, ``payload``, its ``bytes`` and ``digest``, and
    ``refers_to``.

    Of pages with equal payloads of :data:`SHARED_BYTES` or more, the one with the smallest id
    keeps its payload and the others refer to it.  A null payload is empty.  Pages with null ids
    refer to a page with an id if there is one, else all keep their payload, as do repeated rows
    of the smallest id.
    """
    body = F.coalesce(F.col(payload), F.lit(""))
    work = Scratch(pages.sparkSession, "payload-digests")
    marks = pages.select(
        F.col(page_id).cast("long").alias("_id"), F.octet_length(body).alias("_size"), F.sha2(body, 256).alias("_digest")
    )
    repeated = work.table(
        marks.where(F.col("_size") >= SHARED_BYTES)
        .groupBy(F.col("_digest").alias("digest"))
        .agg(F.min("_id").alias("first"), F.count(F.lit(1)).alias("n"))
        .where("n > 1").drop("n"),
        "repeated",
    )
    own = pages.select(
        F.col(page_id).cast("long").alias("page_id"),
        *([F.col("url")] if "url" in pages.columns else [F.lit(None).cast("string").alias("url")]),
        body.alias("payload"), F.octet_length(body).cast("long").alias("bytes"), F.sha2(body, 256).alias("digest"),
    )
    return own.join(repeated, "digest", "left").withColumn(
        "refers_to", F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    ).drop("first")


def write_archives(planned: DataFrame, path: str, compression: str = "none") -> None:
    """Write the rows of :func:`plan_revisits` as WARC files in the new folder ``path``.

    Several tasks can read one archive, unless ``compression`` is one that cannot be split, as gzip.
    """

    def line(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))

    def urn(page: str) -> Column:
        return F.concat(F.lit("<urn:page:"), F.col(page).cast("string"), F.lit(">"))

    revisit = F.col("refers_to").isNotNull()
    stored = F.when(revisit, "").otherwise(F.col("payload"))
    header = F.concat(
        F.lit(MAGIC),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.coalesce(urn("page_id"), F.lit("<urn:page:>"))),
        line("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        # A line break in an address would end the header line.
        F.coalesce(line("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20\x7F]+", "")), F.lit("")),
        F.coalesce(line("WARC-Refers-To", urn("refers_to")), F.lit("")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        line("WARC-Payload-Length", F.col("bytes").cast("string")),
        F.lit("Content-Type: text/html; charset=utf-8\r\n"),
        F.lit("Content-Length: "), F.octet_length(stored).cast("string"), F.lit(BREAK),
    )
    planned.select(F.concat(header, stored).alias("value")).write.option("lineSep", BREAK).option(
        "compression", compression
    ).text(path)


def _pieces(spark: SparkSession, path: str, work: Scratch) -> DataFrame:
    """The text after each ``WARC/1.0`` line (first, what stands before any), in reading order.

    Archives are read, and pieces numbered, only once: another scan could cut the files elsewhere.
    """
    read = spark.read.option("lineSep", MAGIC).text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"), "value",
    )
    read.write.options(**{"compression": "zstd", "parquet.compression.codec.zstd.level": "9"}).parquet(work.path("pieces"))
    return spark.read.schema(read.schema).parquet(work.path("pieces"))


def _exits(block: pd.DataFrame) -> pd.DataFrame:
    """Per candidate, the first offset outside the block that its chain leads to."""
    block = block.sort_values("start")
    starts, exits = block["start"].to_numpy(), block["next"].to_numpy().copy()
    at = np.searchsorted(starts, exits)
    inside = (at < len(starts)) & (starts[np.minimum(at, len(starts) - 1)] == exits)
    for i in range(len(starts) - 1, -1, -1):
        if inside[i]:
            exits[i] = exits[at[i]]
    return pd.DataFrame({"file": block["file"], "start": starts, "next": exits})


def _follow(block: pd.DataFrame) -> pd.DataFrame:
    """The candidates that the chain from the block's entries passes."""
    block = block.sort_values("start")
    following = dict(zip(block["start"], block["next"]))
    kept = set()
    for start in block.loc[block["entry"], "start"]:
        while start in following and start not in kept:
            kept.add(start)
            start = following[start]
    return block.loc[block["start"].isin(kept), ["file", "start"]]


def _reachable(candidates: DataFrame, work: Scratch) -> DataFrame:
    """``(file, start)`` of the candidates that the chain from the start of their file reaches."""
    links = candidates.select("file", "block", "start", "next")
    jumps = work.table(links.groupBy("file", "block").applyInPandas(_exits, "file string, start long, next long"), "jumps-0")
    entries = work.table(jumps.where("start = 0").select("file", "start").distinct(), "entries-0")
    known, step = entries.count(), 0
    while True:
        step += 1
        onward = entries.join(jumps, ["file", "start"]).select("file", F.col("next").alias("start"))
        onward = onward.join(jumps.select("file", "start"), ["file", "start"], "left_semi")
        entries = work.table(entries.union(onward).distinct(), f"entries-{step}")
        before, known = known, entries.count()
        if known == before:
            break
        further = jumps.select("file", F.col("start").alias("next"), F.col("next").alias("after"))
        jumps = work.table(
            jumps.join(further, ["file", "next"], "left").select("file", "start", F.coalesce("after", "next").alias("next")),
            f"jumps-{step}",
        )
    marked = links.join(entries.withColumn("entry", F.lit(True)), ["file", "start"], "left").fillna({"entry": False})
    return marked.groupBy("file", "block").applyInPandas(_follow, "file string, start long")


def read_archives(spark: SparkSession, path: str, payloads: bool = False) -> DataFrame:
    """The records of all WARC files in folder ``path``.

    Per record: ``file``, ``start`` (its offset in the uncompressed file), ``header``,
    ``payload_bytes`` and ``payload_sha256`` of what the record holds and, with ``payloads``,
    ``payload`` itself.  Records after a damaged length, and files that do not begin with a
    record, cannot be reached and are left out.  An empty file has no records.
    """
    work = Scratch(spark, "warc")
    raw = F.col("value").cast("binary")
    head = F.substring_index("value", BREAK, 1)
    size = F.regexp_extract(head, r"(?im)^Content-Length:[ \t]*([0-9]{1,18})[ \t]*\r?$", 1)

    def body(whole: Column) -> Column:
        return F.substring(whole, F.octet_length("header") + len(BREAK) + 1, F.col("content").cast("int"))

    read = _pieces(spark, path, work)
    pieces = read.withColumns({"header": head, "content": F.when(size != "", size.cast("long"))})
    needed = F.octet_length("header") + len(BREAK) + F.col("content")
    pieces = pieces.withColumn("whole", needed <= F.octet_length("value"))
    columns = ["payload"] if payloads else []
    contents = pieces.select(
        "file", "block", "row", "header", "content", F.when(F.col("whole"), F.sha2(body(raw), 256)).alias("payload_sha256"),
        *([F.when(F.col("whole"), body(raw)).alias("payload")] if payloads else []),
    )
    order = Window.partitionBy("file").orderBy("block", "row")
    before = F.coalesce(F.sum(F.col("size") + len(MAGIC)).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = work.table(
        pieces.select("file", "block", "row", F.octet_length("value").cast("long").alias("size"), "content", needed.alias("needed"), "whole")
        .withColumn("start", before - len(MAGIC))
        .withColumn("next", F.col("start") + len(MAGIC) + F.col("needed") + len(BREAK)),
        "placed",
    )
    reached = work.table(_reachable(placed.where("start >= 0 AND content IS NOT NULL"), work), "reached")
    found = work.table(placed.join(reached.withColumn("real", F.lit(True)), ["file", "start"], "left"), "found")
    records = found.where("real").select("file", "block", "row", "start").join(contents, ["file", "block", "row"])

    # Payloads with a WARC/1.0 line inside: put their pieces together again.
    owner = F.last(F.when(F.col("real"), F.struct("start", "whole")), ignorenulls=True).over(order)
    torn = work.table(
        found.withColumn("owner", owner).where("NOT owner.whole").select("file", "block", "row", F.col("owner.start").alias("start")),
        "torn",
    )
    joined = (
        read.join(torn, ["file", "block", "row"])
        .groupBy("file", "start")
        .agg(F.array_sort(F.collect_list(F.struct("block", "row", "value"))).alias("parts"))
        .select("file", "start", F.array_join("parts.value", MAGIC).cast("binary").alias("text"))
    )
    mended = records.join(joined, ["file", "start"], "left")
    text = body(F.col("text"))
    return mended.select(
        "file", "start", "header", F.col("content").alias("payload_bytes"),
        F.coalesce("payload_sha256", F.sha2(text, 256)).alias("payload_sha256"),
        *(F.coalesce(c, text).alias(c) for c in columns),
    )


def field(name: str) -> Column:
    """The value of header line ``name`` of a record, or null."""
    found = F.regexp_extract("header", rf"(?im)^{name}:[ \t]*([^\r\n]*)", 1)
    return F.when(found != "", found)
