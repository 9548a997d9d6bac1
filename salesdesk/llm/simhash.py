"""Near-duplicate documents by SimHash: fingerprints, links of at most two bits, components.

Equal fingerprints are folded first, so exact copies cost one entry.  A 64-bit fingerprint is cut
into two halves; of two fingerprints that differ in at most two bits, one half differs in at most
one.  Every half is indexed once for each bit left out (a deletion variant), an equality join on
the variants finds the candidates, and the full distance decides.

Where very many fingerprints share a half, pairs of them are never formed.  Those fingerprints,
and all that could link to them, are instead joined through every value one bit away: two
fingerprints differ in at most two bits exactly if they have such a value (or themselves) in
common, and no value has more than 65 neighbours.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesdesk.operators.components import connected_components
from salesdesk.scratch import Scratch

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SEED = 42
HALVES = (0, 32)
LOW = 0xFFFFFFFF

#: A half shared by more fingerprints than this is joined through single-bit neighbours.
CROWD = 64

_LOWER = bytes(b + 32 if 0x41 <= b <= 0x5A else b for b in range(256))


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The SimHash of a text's word shingles, repeats included; 0 without a word."""
    words = WORD.findall((text or "").encode().translate(_LOWER).decode())
    if not words:
        return 0
    runs = list(zip(*(words[k:] for k in range(shingle)))) or [tuple(words)]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(" ".join(run), SEED) for run in runs), np.uint64, len(runs))
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        counts += np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def _links(prints: DataFrame, work: Scratch) -> DataFrame:
    """Links ``(a, b)`` between the distinct fingerprints ``fp`` that connect all within two bits."""
    bit = F.explode(F.sequence(F.lit(0), F.lit(31)))
    halves = prints.select(
        "fp", F.explode(F.array(*(F.lit(s) for s in HALVES))).alias("side")
    ).withColumn("half", F.expr(f"shiftrightunsigned(fp, side) & {LOW}L"))
    halves = work.table(halves, "halves")
    crowded = work.table(
        halves.groupBy("side", "half").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > CROWD).select("side", "half"),
        "crowded",
    )

    # Ordinary halves: a deletion variant has at most 2 * CROWD fingerprints.
    own = halves.join(crowded, ["side", "half"], "left_anti")
    variants = own.withColumn("gap", bit).withColumn("rest", F.expr("half & ~shiftleft(1L, gap)"))
    variants = work.table(variants.select("side", "gap", "rest", "fp"), "variants")
    pairs = (
        variants.alias("x").join(variants.alias("y"), ["side", "gap", "rest"])
        .where("x.fp < y.fp AND bit_count(x.fp ^ y.fp) <= 2")
        .select(F.col("x.fp").alias("a"), F.col("y.fp").alias("b"))
    )

    # Crowded halves, and halves one bit from them: link through shared single-bit neighbours.
    near = work.table(
        crowded.select("side", F.explode(F.concat(F.array("half"), F.transform(
            F.sequence(F.lit(0), F.lit(31)), lambda k: F.col("half").bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), k))
        ))).alias("half")).distinct(),
        "near-crowded",
    )
    dense = halves.join(near, ["side", "half"], "left_semi").select("fp").distinct()
    around = dense.select("fp", F.explode(F.concat(F.array("fp"), F.transform(
        F.sequence(F.lit(0), F.lit(63)), lambda k: F.col("fp").bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), k))
    ))).alias("value"))
    around = work.table(around, "around")
    centre = around.groupBy("value").agg(F.min("fp").alias("b"))
    stars = around.join(centre, "value").where("fp <> b").select(F.col("fp").alias("a"), "b")
    return pairs.union(stars).distinct()


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id`` of every document.

    Documents whose fingerprints differ in at most two bits are linked, and ``component_id`` is
    the smallest id that links lead to, the document's own included.  Letters A-Z count as lower
    case.  A text of fewer than ``shingle`` words is one shingle; null, empty and blank texts have
    fingerprint zero and are linked like any other.  A row with a null id keeps its row, and its
    component is null only if no linked row has an id.  Repeated rows stay.  Other columns are not
    read, and an empty table gives an empty result.
    """

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t, shingle) for t in batch.column(1).to_pylist()), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], names=["doc_id", "fp"])

    work = Scratch(docs.sparkSession, "simhash")
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    marked = work.table(rows.mapInArrow(prints, "doc_id long, fp long"), "fingerprints")
    distinct = work.table(marked.groupBy("fp").agg(F.min("doc_id").alias("first")), "distinct")
    moved = connected_components(_links(distinct, work), "a", "b").withColumnRenamed("node", "fp")
    rooted = work.table(
        distinct.join(moved, "fp", "left").select("fp", "first", F.coalesce("component", "fp").alias("root")), "rooted"
    )
    names = work.table(rooted.groupBy("root").agg(F.min("first").alias("component_id")), "names")
    named = work.table(rooted.join(names, "root").select("fp", "component_id"), "named")
    return marked.join(named, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )
