"""Structured Streaming jobs over deals arriving as files.

Every job reads new files of a landing folder with the declared deal schema (never inferred),
keeps its progress in a checkpoint folder, and can be stopped and restarted at any point: a
restart resumes after the last committed micro-batch, so no row is lost or counted twice.

Sinks:

* Append-only results (landed deals, first deliveries, finalised days) use Spark's file sink,
  whose commit log makes each micro-batch land exactly once.
* Continuously updated results (totals and rankings) use ``foreachBatch``.  Each micro-batch
  writes the current result into its own ``batch_id=<n>`` folder of the published table; a
  retried batch rewrites only its own folder, and a run keeps only its last two snapshots.
  :func:`read_latest` reads the newest complete snapshot and :func:`read_upserts` folds an
  update log (per-caller totals, where each batch holds only the callers it changed) into
  current rows.

Stateful operators keep their state in the checkpoint (RocksDB when the session uses
:mod:`salesdesk.session`).  Group spaces are bounded: departments, countries, products and hours
of a one-year span; per-caller totals and the best salesperson grow with the number of employees.
Only de-duplication keeps every distinct deal.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from salesdesk import schemas
from salesdesk.functions.expressions import utc_date
from salesdesk.operators.ranking import best_per_group, top_per_group
from salesdesk.plans.quality import deals_rules, known_callers
from salesdesk.plans.reports import area_copies
from salesdesk.operators.rules import first_broken
from salesdesk.sources.csv import EMPTY_MARK, READ_OPTIONS, type_text
from salesdesk.sources.snapshots import complete_snapshots

log = logging.getLogger(__name__)

DEAL_COLUMNS = [f.name for f in schemas.DEALS.fields]
#: How folders of micro-batches are named.
BATCH = "batch_id="


def read_deal_stream(
    spark: SparkSession,
    source: str,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    schema: StructType = schemas.DEALS,
) -> DataFrame:
    """New deal files appearing in ``source`` as a streaming DataFrame with the declared schema.

    CSV files are read as text in the declared column order (their header line is skipped) and
    then typed, so that a quoted empty string stays ``""`` while an empty field is null.
    """
    if fmt != "csv":
        reader = spark.readStream.schema(schema).format(fmt)
    else:
        text = StructType([StructField(f.name, StringType()) for f in schema.fields])
        reader = spark.readStream.schema(text).format("csv").options(**READ_OPTIONS).option("emptyValue", EMPTY_MARK)
        # Quoted text may hold line breaks.
        reader = reader.option("multiLine", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.load(source)
    return type_text(stream, schema) if fmt == "csv" else stream


#: Static tables cached for queries under way, by the query's run id; :func:`run` releases them.
_cached: dict[str, DataFrame] = {}


def _start(writer, checkpoint: str, once: bool, static: DataFrame | None = None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="30 seconds")
    query = writer.start()
    if static is not None:
        _cached[query.runId] = static
    return query


#: State in RocksDB, which writes only what a micro-batch changed and shares one bounded cache per executor.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "1000",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state on disk instead of the heap, where every row seen would
    slow down garbage collection.  The session's own settings come back afterwards; a checkpoint
    keeps the kind of store it was begun with."""
    before = {key: spark.conf.get(key, None) for key in STATE_ON_DISK}
    try:
        for key, value in STATE_ON_DISK.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


#: Tasks that share the deals of one caller in a join with a static table.
CALLER_SHARES = 8
#: A static table with more rows, copies included, is not sent to every task but joined by a shuffle.
MOST_SENT_ROWS = 400_000


def _shared(static: DataFrame) -> DataFrame:
    """One copy of every static row for each share of a caller's deals, kept between micro-batches.

    The first column of ``static`` is the caller.  Rows are kept partitioned and sorted by what
    :func:`_join_caller` joins on, so that a micro-batch shuffles its deals only.
    """
    keys = [static.columns[0], "_share"]
    copies = static.withColumn("_share", F.explode(F.sequence(F.lit(0), F.lit(CALLER_SHARES - 1))))
    partitions = int(static.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return copies.repartition(partitions, *keys).sortWithinPartitions(*keys).cache()


def _join_caller(stream: DataFrame, static: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join deals with the static rows of their caller.

    Micro-batches run without adaptive execution, which would split a caller with very many deals,
    so each deal joins one of the copies made by :func:`_shared`, chosen by a hash of the deal.

    The planner guesses the static table's size without its copies, and would gather millions of rows on
    the driver to send them to every task; so they are counted.
    """
    if static.count() > MOST_SENT_ROWS:
        static = static.hint("merge")
    deals = stream.withColumn("_deal_share", F.pmod(F.xxhash64(*stream.columns), F.lit(CALLER_SHARES)).cast("int"))
    on = (deals["caller_id"] == static[key]) & (deals["_deal_share"] == static["_share"])
    return deals.join(static, on, how).drop("_deal_share", "_share")


def run(query: StreamingQuery) -> StreamingQuery:
    """Wait for a query started with ``once=True`` to process everything available, then stop."""
    try:
        query.awaitTermination()
    finally:
        if query.runId in _cached:
            _cached.pop(query.runId).unpersist()
    if query.exception():
        raise query.exception()
    return query


# --------------------------------------------------------------------------------------------
# Append-only sinks


def land_deals(stream: DataFrame, table: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Append every arriving deal to ``table``, partitioned by its UTC sale date."""
    dated = stream.withColumn("sale_date", utc_date("sold_at"))
    writer = dated.writeStream.format("parquet").partitionBy("sale_date").outputMode("append").option("path", table)
    return _start(writer, checkpoint, once)


def dedup_deals(
    stream: DataFrame, table: str, checkpoint: str, once: bool = True
) -> StreamingQuery:
    """Append the first delivery of each distinct deal row to ``table``, however late it comes.

    The rows seen so far are kept in the checkpoint's state store, which therefore grows with the
    distinct deals (on disk, with RocksDB); no deal is ever dropped for being late.
    """
    first = stream.dropDuplicates(DEAL_COLUMNS)
    writer = first.writeStream.format("parquet").outputMode("append").option("path", table)
    with _state_on_disk(stream.sparkSession):
        return _start(writer, checkpoint, once)


def daily_units_watermarked(
    stream: DataFrame, table: str, checkpoint: str, lateness: str = "2 days", once: bool = True
) -> StreamingQuery:
    """Units and deal rows per UTC day and country, each day written once when the watermark
    (latest sale time seen minus ``lateness``) passes its end; rows arriving later are dropped."""
    days = stream.withWatermark("sold_at", lateness).groupBy(F.window("sold_at", "1 day"), "country").agg(
        F.count(F.lit(1)).alias("deal_rows"), F.sum("quantity").alias("units")
    )
    out = days.select(
        F.col("window.start").alias("day_start"), "country", "deal_rows", "units"
    ).withColumn("day", utc_date("day_start")).drop("day_start")
    writer = out.select("day", "country", "deal_rows", "units").writeStream.format("parquet").outputMode(
        "append"
    ).option("path", table)
    return _start(writer, checkpoint, once)


# --------------------------------------------------------------------------------------------
# foreachBatch sinks


def _snapshot_writer(table: str, finish: Callable[[DataFrame], DataFrame] = lambda df: df, keep: int = 2):
    """Write each micro-batch's full result as ``table/batch_id=<n>``.

    Snapshots this run wrote more than ``keep`` batches ago are removed, so a long-running job
    does not pile up folders; readers take the newest complete one.  Folders of earlier runs are
    left alone.
    """
    written: list[str] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        path = f"{table.rstrip('/')}/batch_id={batch_id}"
        finish(batch).write.mode("overwrite").parquet(path)
        if path not in written:
            written.append(path)
        while len(written) > keep:
            _remove(batch.sparkSession, written.pop(0))

    return write


def _remove(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


def read_latest(spark: SparkSession, table: str) -> DataFrame:
    """The newest complete snapshot of a table published by a ``foreachBatch`` job."""
    batches = complete_snapshots(spark, table, BATCH)
    if not batches:
        raise FileNotFoundError(f"no complete snapshot in {table}")
    return spark.read.parquet(batches[-1][1])


def read_appended(spark: SparkSession, table: str) -> DataFrame:
    """All rows appended batch by batch to a table published by a ``foreachBatch`` job."""
    return spark.read.parquet(table).drop("batch_id")


def _latest_base(spark: SparkSession, table: str) -> tuple[int, str] | None:
    bases = complete_snapshots(spark, f"{table.rstrip('/')}/_base", "base_id=")
    return bases[-1] if bases else None


def read_upserts(spark: SparkSession, table: str, keys: list[str]) -> DataFrame:
    """Current rows of an update log: per key, the row of the latest batch.

    The newest compacted base (``_base/base_id=<n>``, hidden from plain reads of the table)
    stands for every batch up to ``n``; batches after it are applied on top.
    """
    base = _latest_base(spark, table)
    after = base[0] if base is not None else -1
    paths = [path for n, path in complete_snapshots(spark, table, BATCH) if n > after]
    # One scan of all batches, which are told apart by the names of their folders.
    parts = [spark.read.option("basePath", table).parquet(*paths).withColumn("batch_id", F.col("batch_id").cast("int"))] if paths else []
    if base is not None:
        parts.append(spark.read.parquet(base[1]).withColumn("batch_id", F.lit(base[0])))
    if not parts:
        raise FileNotFoundError(f"no complete batch in {table}")
    log_rows = parts[0]
    for part in parts[1:]:
        log_rows = log_rows.unionByName(part)
    values = [c for c in log_rows.columns if c not in keys and c != "batch_id"]
    # A batch has a key once, so all values come from the same row.  One struct of them would have to be sorted.
    return log_rows.groupBy(*keys).agg(*[F.max_by(c, "batch_id").alias(c) for c in values])


def _log_writer(table: str, keys: list[str], compact_every: int):
    """Write each micro-batch's changed rows as ``table/batch_id=<n>``; every ``compact_every``
    batches fold the log into a base ``table/_base/base_id=<n>`` and remove the batches and
    older bases this run wrote, so a long-running log stays small.  Earlier runs' files are
    left alone (the newest base supersedes them when reading)."""
    written: list[str] = []
    bases: list[str] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        path = f"{table.rstrip('/')}/batch_id={batch_id}"
        batch.write.mode("overwrite").parquet(path)
        if path not in written:
            written.append(path)
        if compact_every and (batch_id + 1) % compact_every == 0:
            spark = batch.sparkSession
            base = f"{table.rstrip('/')}/_base/base_id={batch_id}"
            read_upserts(spark, table, keys).write.mode("overwrite").parquet(base)
            for old in written:
                _remove(spark, old)
            written.clear()
            for old in bases:
                _remove(spark, old)
            bases[:] = [base]

    return write


def quarantine_deals(
    stream: DataFrame, activity: DataFrame, clean: str, quarantine: str, checkpoint: str, once: bool = True
) -> StreamingQuery:
    """Route each arriving deal to ``clean`` or, with the first rule it breaks, to ``quarantine``.

    Callers are checked against the distinct activity ids (a stream-static join).  Both tables
    get one ``batch_id=<n>`` folder per micro-batch, written from one cached batch.
    """
    static = _shared(known_callers(activity))
    flagged = _join_caller(stream, static, "_caller", "left")
    known = F.col("_caller").isNotNull()
    tagged = flagged.withColumn("reason", first_broken(deals_rules(known))).drop("_caller")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            batch.where(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(
                f"{clean.rstrip('/')}/batch_id={batch_id}"
            )
            batch.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(
                f"{quarantine.rstrip('/')}/batch_id={batch_id}"
            )
        finally:
            batch.unpersist()

    return _start(tagged.writeStream.foreachBatch(write), checkpoint, once, static)


def country_department_units(
    stream: DataFrame, activity: DataFrame, table: str, checkpoint: str, once: bool = True
) -> StreamingQuery:
    """Keep units and deal rows per (country, area) current; each deal meets every activity row
    of its caller (the static side is reduced to ``(id, area, copies)`` and cached)."""
    static = _shared(area_copies(activity))
    joined = _join_caller(stream, static, "id")
    totals = joined.groupBy("country", "area").agg(
        F.sum("copies").alias("deal_rows"), F.sum(F.col("quantity") * F.col("copies")).alias("units")
    )
    writer = totals.writeStream.outputMode("complete").foreachBatch(_snapshot_writer(table))
    return _start(writer, checkpoint, once, static)


def top_products(
    stream: DataFrame,
    activity: DataFrame,
    table: str,
    checkpoint: str,
    country: str = "Netherlands",
    n: int = 3,
    once: bool = True,
) -> StreamingQuery:
    """Keep the per-area top ``n`` products sold into ``country`` current (ties kept)."""
    sold = stream.where(F.col("country") == F.lit(country))
    static = _shared(area_copies(activity))
    joined = _join_caller(sold, static, "id")
    totals = joined.groupBy("area", "product_sold").agg(
        F.sum(F.col("quantity") * F.col("copies")).alias("total_quantity")
    )

    def finish(batch: DataFrame) -> DataFrame:
        return top_per_group(batch, ["area"], "total_quantity", n).select(
            "area", "product_sold", "total_quantity", "rank"
        )

    writer = totals.writeStream.outputMode("complete").foreachBatch(_snapshot_writer(table, finish))
    return _start(writer, checkpoint, once, static)


def best_salesperson(
    stream: DataFrame, staff: DataFrame, table: str, checkpoint: str, once: bool = True
) -> StreamingQuery:
    """Keep the best salesperson per country current by the report's rule: the name whose
    summed ``sales_amount`` over its deal rows there is largest, ties kept."""
    amounts = staff.groupBy("id", "name").agg(F.sum("sales_amount").alias("_amount"))
    static = _shared(amounts)
    joined = _join_caller(stream, static, "id")
    totals = joined.groupBy("country", "name").agg(F.sum("_amount").cast("decimal(38,2)").alias("total_sales"))

    def finish(batch: DataFrame) -> DataFrame:
        return best_per_group(batch, ["country"], "total_sales").select("country", "name", "total_sales", "rank")

    writer = totals.writeStream.outputMode("complete").foreachBatch(_snapshot_writer(table, finish))
    return _start(writer, checkpoint, once, static)


def hourly_country_units(stream: DataFrame, table: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Units and deal rows per country in one-hour event-time windows.  There is no watermark:
    a row counts in the window of its ``sold_at`` however late it arrives (the windows of a
    year per country bound the state)."""
    windows = stream.groupBy(F.window("sold_at", "1 hour"), "country").agg(
        F.count(F.lit(1)).alias("deal_rows"), F.sum("quantity").alias("units")
    )
    out = windows.select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
        "country", "deal_rows", "units",
    )
    writer = out.writeStream.outputMode("complete").foreachBatch(_snapshot_writer(table))
    return _start(writer, checkpoint, once)


def daily_units_restated(stream: DataFrame, table: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Keep each UTC sale day's units per country as they were known after every day of delivery.

    ``stream`` has ``delivered_at`` besides the deal's columns.  Every row counts, however late.  The
    state holds one row per sale day, country and day of delivery.
    """
    days = stream.groupBy(
        utc_date("sold_at").alias("sale_date"), "country", utc_date("delivered_at").alias("delivery_date")
    ).agg(F.count(F.lit(1)).alias("deal_rows"), F.sum(F.coalesce("quantity", F.lit(0))).alias("units"))

    def finish(batch: DataFrame) -> DataFrame:
        so_far = Window.partitionBy("sale_date", "country").orderBy("delivery_date")
        return batch.withColumn("units_known", F.sum("units").over(so_far))

    writer = days.writeStream.outputMode("complete").foreachBatch(_snapshot_writer(table, finish))
    return _start(writer, checkpoint, once)


def caller_running_totals(
    stream: DataFrame, table: str, checkpoint: str, once: bool = True, compact_every: int = 50
) -> StreamingQuery:
    """Running deal rows, units and latest sale time per caller.  Only callers changed by a
    micro-batch are written (update mode), as one ``batch_id=<n>`` folder of an update log that
    is compacted every ``compact_every`` batches; :func:`read_upserts` gives the current totals."""
    totals = stream.groupBy("caller_id").agg(
        F.count(F.lit(1)).alias("deal_rows"), F.sum("quantity").alias("units"), F.max("sold_at").alias("last_sold_at")
    )
    writer = totals.writeStream.outputMode("update").foreachBatch(_log_writer(table, ["caller_id"], compact_every))
    return _start(writer, checkpoint, once)


def silent_callers(stream: DataFrame, table: str, checkpoint: str, days: int = 30, once: bool = True) -> StreamingQuery:
    """Keep the alerts of callers without a sale for ``days`` days current.

    Per alert: ``caller_id``, ``last_sale``, ``alert_on`` and ``resumed_on``, the caller's next sale day.
    Today is the latest sale day of all, so a caller's silence shows as soon as others sell on.  The
    state holds each caller's distinct sale days, at most one entry a day; a late deal on a silent day
    withdraws the alert or moves it in the next snapshot.
    """
    callers = stream.groupBy("caller_id").agg(F.collect_set(utc_date("sold_at")).alias("_days"))

    def write(batch: DataFrame, batch_id: int) -> None:
        # Read twice: for today, then for the alerts.
        batch.persist()
        try:
            publish(batch, batch_id)
        finally:
            batch.unpersist()

    def alerts(batch: DataFrame) -> DataFrame:
        today = batch.agg(F.max(F.array_max("_days"))).first()[0]
        ordered = batch.select("caller_id", F.sort_array("_days").alias("_days"))
        sales = F.transform("_days", lambda day, k: F.struct(day.alias("last_sale"), F.get(F.col("_days"), k + 1).alias("resumed_on")))
        gap = F.datediff(F.coalesce(F.col("resumed_on"), F.date_add(F.lit(today).cast("date"), 1)), "last_sale")
        return ordered.select("caller_id", F.inline(sales)).where(gap > days).select(
            "caller_id", "last_sale", F.date_add("last_sale", days).alias("alert_on"), "resumed_on"
        )

    publish = _snapshot_writer(table, alerts)
    return _start(callers.writeStream.outputMode("complete").foreachBatch(write), checkpoint, once)


def match_deliveries(
    deals: DataFrame, deliveries: DataFrame, table: str, checkpoint: str, since: str = "2024-10-01T00:00:00Z",
    once: bool = True, compact_every: int = 50,
) -> StreamingQuery:
    """Count every deal sold from ``since`` on in both streams, to find what one of them lost or doubled.

    Deals are the same if all their columns are, nulls included.  Per deal: ``deal_rows``,
    ``log_rows`` and ``first_delivered_at``.  Either stream may be ahead by any time, so nothing is
    ever dropped as late: the state holds the distinct deals.  Only deals that a micro-batch
    changes are written, to an update log that :func:`read_upserts` reads by :data:`DEAL_COLUMNS`.
    """
    never = F.lit(None).cast("timestamp")
    sides = [
        deals.select(*DEAL_COLUMNS, F.lit(1).alias("_deal"), F.lit(0).alias("_log"), never.alias("_at")),
        deliveries.select(*DEAL_COLUMNS, F.lit(0).alias("_deal"), F.lit(1).alias("_log"), F.col("delivered_at").alias("_at")),
    ]
    start = F.to_timestamp(F.lit(since))
    matched = sides[0].union(sides[1]).where(F.col("sold_at") >= start).groupBy(*DEAL_COLUMNS).agg(
        F.sum("_deal").alias("deal_rows"), F.sum("_log").alias("log_rows"), F.min("_at").alias("first_delivered_at")
    )
    writer = matched.writeStream.outputMode("update").foreachBatch(_log_writer(table, DEAL_COLUMNS, compact_every))
    return _start(writer, checkpoint, once)


__all__ = [
    "best_salesperson",
    "caller_running_totals",
    "country_department_units",
    "daily_units_restated",
    "daily_units_watermarked",
    "dedup_deals",
    "hourly_country_units",
    "land_deals",
    "match_deliveries",
    "quarantine_deals",
    "read_appended",
    "read_deal_stream",
    "read_latest",
    "read_upserts",
    "run",
    "silent_callers",
    "top_products",
]
