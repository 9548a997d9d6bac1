"""Rule-based quarantine: tag each row with the first rule it breaks.

A rule is ``(reason, condition)``; conditions must be true for a bad row and should treat nulls
explicitly (a null condition counts as not broken).  Clean rows and quarantined rows partition
the input exactly, so together they equal it as a multiset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Rule = tuple[str, Column]


def first_broken(rules: Sequence[Rule]) -> Column:
    """The reason of the first rule whose condition is true, or null if none is."""
    expr = F.lit(None).cast("string")
    for reason, condition in reversed(rules):
        expr = F.when(condition, F.lit(reason)).otherwise(expr)
    return expr


def split_by_rules(df: DataFrame, rules: Sequence[Rule], name: str = "reason") -> tuple[DataFrame, DataFrame]:
    """``(clean, quarantined)``: rows breaking no rule, and the others with a ``reason`` column."""
    tagged = df.withColumn(name, first_broken(rules))
    clean = tagged.where(F.col(name).isNull()).drop(name)
    quarantined = tagged.where(F.col(name).isNotNull())
    return clean, quarantined
