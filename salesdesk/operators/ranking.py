"""Ranking inside groups and global top-k.

Per-group limits filter a window function against a literal, so Spark plans a
``WindowGroupLimit`` on both sides of the shuffle: each map task keeps only its candidate top
rows of every group before anything moves.  A group holding a third of all rows therefore ships
at most ``n`` (plus ties) rows per task instead of all of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _desc(measure: str | Column) -> Column:
    col = F.col(measure) if isinstance(measure, str) else measure
    return col.desc_nulls_last()


def rank_within(df: DataFrame, by: Sequence[str], measure: str, name: str = "rank") -> DataFrame:
    """Add ``name``: rank of ``measure`` descending (nulls last) within ``by``; ties share a rank
    and leave a gap after them."""
    window = Window.partitionBy(*by).orderBy(_desc(measure))
    return df.withColumn(name, F.rank().over(window))


def top_per_group(df: DataFrame, by: Sequence[str], measure: str, n: int = 3, name: str = "rank") -> DataFrame:
    """Rows whose descending rank of ``measure`` within ``by`` is at most ``n``; ties are all
    kept, so a group can give more than ``n`` rows."""
    return rank_within(df, by, measure, name).where(F.col(name) <= F.lit(n))


def best_per_group(df: DataFrame, by: Sequence[str], measure: str, name: str = "rank") -> DataFrame:
    """Every row tied for the largest ``measure`` within ``by`` (``max_by`` would drop ties).
    A group whose measures are all null keeps all its rows."""
    return rank_within(df, by, measure, name).where(F.col(name) == F.lit(1))


def number_within(
    df: DataFrame, by: Sequence[str], order: Sequence[Column], k: int, name: str = "position"
) -> DataFrame:
    """Number rows 1, 2, ... within ``by`` in ``order`` and keep the first ``k``."""
    window = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(name, F.row_number().over(window)).where(F.col(name) <= F.lit(k))


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order`` (planned as a per-task top-k and one merge)."""
    return df.orderBy(*order).limit(k)
