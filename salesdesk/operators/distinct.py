"""Distinct counts per group from fixed-size sketches.

Each group is summarised by a theta sketch: partial sketches are built in every map task and only
they are shuffled, never the rows.  A sketch keeps at most ``2**lg_k`` hashes however many values
its group has.  Below that number the count is exact; above it the relative standard error is
about ``1 / sqrt(2**lg_k)``, 1.1% for the default.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_per_group(df: DataFrame, keys: Sequence[str], value: str, name: str, lg_k: int = 13) -> DataFrame:
    """Number of distinct non-null ``value`` per ``keys``, in one pass; null keys form a group."""
    sketch = F.theta_sketch_agg(F.col(value), lg_k)
    return df.groupBy(*keys).agg(F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("bigint").alias(name))
