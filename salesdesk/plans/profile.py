"""Profile the columns of the input tables, to spot a broken delivery before any report reads it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesdesk import schemas
from salesdesk.sources.tables import read_table


def column_profile(table: DataFrame, name: str) -> DataFrame:
    """Per column of ``table``: rows, nulls, distinct values and rows with the most common value.

    One scan serves all columns.  Only 128-bit hashes of values are counted and shuffled, and no
    value is returned, so the profile holds no personal data.
    """
    values = F.array(*(
        F.struct(F.lit(c).alias("column_name"), F.when(F.col(c).isNotNull(), F.struct(F.xxhash64(c), F.xxhash64(F.lit(1), c))).alias("value"))
        for c in table.columns
    ))
    counts = table.select(F.inline(values)).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    found = F.col("value").isNotNull()
    # Columns of an empty table are listed too.
    listed = table.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, table.columns))).alias("column_name"))
    none = listed.select("column_name", F.lit(None).cast(counts.schema["value"].dataType).alias("value"), F.lit(0).cast("long").alias("n"))
    return counts.union(none).groupBy("column_name").agg(
        F.sum("n").alias("row_count"),
        F.sum(F.when(found, 0).otherwise(F.col("n"))).alias("null_count"),
        F.count("value").alias("distinct_count"),
        F.coalesce(F.max(F.when(found, F.col("n"))), F.lit(0)).alias("top_count"),
    ).select(F.lit(name).alias("table_name"), "*")


def input_profile(spark: SparkSession, folder: str) -> DataFrame:
    return reduce(DataFrame.union, (column_profile(read_table(spark, folder, name), name) for name in schemas.TABLES))


INPUT_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, '{field.name}' AS column_name, (SELECT count(*) FROM {name}) AS row_count,"
    f" (SELECT count(*) FROM {name} WHERE {field.name} IS NULL) AS null_count, (SELECT count(DISTINCT {field.name}) FROM {name}) AS distinct_count,"
    f" (SELECT coalesce(max(n), 0) FROM (SELECT count(*) AS n FROM {name} WHERE {field.name} IS NOT NULL GROUP BY {field.name})) AS top_count"
    for name, schema in schemas.TABLES.items()
    for field in schema.fields
)
