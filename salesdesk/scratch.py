"""Intermediate tables of one run, written to the session's shared checkpoint folder.

Writing a table and reading it back cuts its lineage, so a lost executor costs at most the step
under way, and gives the planner the table's real size.  A join of two such tables is a plain
shuffle join, whose skewed partitions adaptive execution can split.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from salesdesk.session import checkpoint_dir


class Scratch:
    """Parquet tables under a folder made for this run, readable back and removable one by one."""

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.root = f"{checkpoint_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"
        jvm = spark.sparkContext._jvm
        self._path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as table ``name`` and return the table as read back."""
        df.write.parquet(self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def drop(self, name: str) -> None:
        """Remove table ``name``, which this object wrote."""
        self._fs.delete(self._path(self.path(name)), True)
