"""Tables stored as numbered folders, each a complete snapshot or batch."""

from __future__ import annotations

from pyspark.sql import SparkSession


def complete_snapshots(spark: SparkSession, table: str, prefix: str) -> list[tuple[int, str]]:
    """``(number, path)`` of the folders ``<prefix><number>`` in ``table`` that were written to the end."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(table)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    found = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith(prefix) and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            found.append((int(name.split("=", 1)[1]), status.getPath().toString()))
    return sorted(found)
