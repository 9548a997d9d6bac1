"""Keep one history of clients' details over successive deliveries.

The history is a table of versions, each with the deliveries that held it.  It is stored as a folder
of complete snapshots, and merging a delivery adds a snapshot only if it changes something, so a
repeated or interrupted merge can simply be run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesdesk.scratch import Scratch
from salesdesk.sources.snapshots import complete_snapshots
from salesdesk.sources.tables import read_tables

DETAILS = ["client_identifier", "email", "country", "bitcoin_address", "credit_card_type"]
SNAPSHOT = "snapshot="


def client_details(clients: DataFrame, payments: DataFrame) -> DataFrame:
    """The distinct details of a delivery: each client row with every payment row of its id, or with
    nulls.  Names and card numbers are never read."""
    cards = payments.select("id", F.col("btc_a").alias("bitcoin_address"), F.col("cc_t").alias("credit_card_type")).distinct()
    known = clients.select("id", "email", "country").distinct()
    return known.join(cards, "id", "left").withColumnRenamed("id", "client_identifier").select(*DETAILS).distinct()


def merge(history: DataFrame | None, details: DataFrame, delivery: int) -> DataFrame:
    """``history`` with delivery number ``delivery``, the newest, merged in.

    A version runs from ``valid_from`` to ``valid_to``, null while the newest delivery holds it.
    Merging the newest delivery again replaces what it said before, so the same details change nothing.
    """
    now = details.select(*DETAILS, F.lit(None).cast("int").alias("since"), F.lit(True).alias("held"))
    if history is None:
        live, closed = now, None
    else:
        # Alive before this delivery, if it is new or if it had been merged already.
        alive = (F.col("valid_from") < delivery) & (F.col("valid_to").isNull() | (F.col("valid_to") == delivery - 1))
        closed = history.where(F.col("valid_to") < delivery - 1)
        live = history.where(alive).select(*DETAILS, F.col("valid_from").alias("since"), F.lit(None).cast("boolean").alias("held")).union(now)
    merged = live.groupBy(*DETAILS).agg(F.min("since").alias("since"), F.max("held").alias("held")).select(
        *DETAILS, F.coalesce("since", F.lit(delivery)).alias("valid_from"), F.when(F.col("held").isNull(), delivery - 1).alias("valid_to")
    )
    return merged if closed is None else closed.union(merged)


def read_history(spark: SparkSession, table: str) -> DataFrame | None:
    """The newest complete snapshot of a stored history, or None before the first delivery."""
    snapshots = complete_snapshots(spark, table, SNAPSHOT)
    return spark.read.parquet(snapshots[-1][1]) if snapshots else None


def store_delivery(spark: SparkSession, table: str, clients: DataFrame, payments: DataFrame, delivery: int) -> bool:
    """Merge a delivery into the history stored in folder ``table``; returns whether that changed it."""
    history = read_history(spark, table)
    merged = merge(history, client_details(clients, payments), delivery)
    if history is not None:
        merged = Scratch(spark, "client-history").table(merged, "merged")
        # Histories hold no row twice, so a row in only one of them is a change.
        both = merged.union(history).groupBy(*merged.columns).agg(F.count(F.lit(1)).alias("n"))
        if both.where("n = 1").isEmpty():
            return False
    number = max((n for n, _ in complete_snapshots(spark, table, SNAPSHOT)), default=0) + 1
    merged.write.mode("overwrite").parquet(f"{table.rstrip('/')}/{SNAPSHOT}{number}")
    return True


def client_history(spark: SparkSession, folder: str) -> DataFrame:
    """The history of both deliveries in ``folder``, merged one after the other into a new table."""
    table = Scratch(spark, "client-history").path("history")
    for delivery, names in enumerate((("traders", "financials"), ("traders_next", "financials_next")), 1):
        store_delivery(spark, table, *read_tables(spark, folder, *names), delivery)
    return read_history(spark, table)


_DELIVERY_SQL = """
SELECT DISTINCT t.id AS client_identifier, email, country, btc_a AS bitcoin_address, cc_t AS credit_card_type, {n} AS d
FROM {t} t LEFT JOIN {f} f ON t.id = f.id
"""
CLIENT_HISTORY_SQL = f"""
WITH d AS ({_DELIVERY_SQL.format(n=1, t="traders", f="financials")} UNION ALL {_DELIVERY_SQL.format(n=2, t="traders_next", f="financials_next")})
SELECT * EXCLUDE d, CAST(min(d) AS INTEGER) AS valid_from, CASE WHEN max(d) = 1 THEN 1 END AS valid_to FROM d GROUP BY ALL
"""
