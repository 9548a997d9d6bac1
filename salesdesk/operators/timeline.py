"""Look back along each group's timeline, without sorting a whole group in one task.

A group is cut into days.  What happened on earlier days is one number or row per day, so a window
over a group sees its days only, and a window over rows sees one day of a group only.  A company
with a third of all deals is thereby spread over as many tasks as it has days.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesdesk.functions.expressions import utc_date


def over_earlier(
    rows: DataFrame, keys: list[str], at: str, value: Column, into: str,
    total: Callable[[Column], Column], both: Callable[[Column, Column], Column],
) -> DataFrame:
    """Add ``into``: ``total`` (such as a maximum or sum) of ``value`` over the rows with the same
    ``keys`` and an earlier ``at``, null without any.

    ``both`` puts the totals of the day so far and of all days before together; either can be null.
    Keys and ``at`` must not be null; rows at the same moment are never before each other.
    """
    dated = rows.withColumns({"_day": utc_date(at), "_value": value, "_at": F.unix_micros(at)})
    days = dated.groupBy(*keys, "_day").agg(total(F.col("_value")).alias("_value"))
    by_day = Window.partitionBy(*keys).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(*keys, "_day", total(F.col("_value")).over(by_day).alias("_days"))
    today = Window.partitionBy(*keys, "_day").orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    placed = dated.withColumn("_today", total(F.col("_value")).over(today)).join(days, [*keys, "_day"])
    return placed.select(*rows.columns, both(F.col("_today"), F.col("_days")).alias(into))


def latest_before(rows: DataFrame, keys: list[str], at: str, event: Column, into: str) -> DataFrame:
    """Add ``into``: the largest ``event`` among earlier rows of the same ``keys``.

    ``event`` is a struct that begins with its time; rows where it is null are no events.
    """
    return over_earlier(rows, keys, at, event, into, F.max, F.coalesce)
