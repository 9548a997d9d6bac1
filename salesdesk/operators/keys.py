"""Key multiplicities, so that aggregates can be taken before a many-to-many join.

The reports join every deal to every employee row with the same id, and repeated employee rows
multiply deals.  Summing after such a join ships every deal row through a shuffle on the join
key, and the busiest caller lands in one task.  Instead the deal side is aggregated first per
``(caller, group keys)`` (partial aggregation happens before any shuffle), the employee side is
reduced to ``(id, attributes, copies)``, and the small results are joined: a sum over the joined
rows equals ``sum(partial * copies)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_copies(df: DataFrame, keys: Sequence[str], name: str = "copies") -> DataFrame:
    """One row per distinct ``keys`` combination with the number of rows it stands for
    (null keys compare equal, as in ``GROUP BY``)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def distinct_keys(df: DataFrame, key: str, name: str | None = None) -> DataFrame:
    """The distinct non-null values of ``key`` (optionally renamed)."""
    out = df.select(F.col(key).alias(name or key)).where(F.col(name or key).isNotNull())
    return out.distinct()
