"""Scan the input tables of a folder with their declared schemas.

A folder holds one dataset per table (``activity``, ``staff``, ``deals``, ``traders``,
``financials``) as Parquet (``<name>.parquet``) or as headed CSV (``<name>.csv``; a file or a
folder of part files).  The schema is always declared, never inferred, so a scan over many files
reads no footers up front and filters and projections reach the reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesdesk import schemas
from salesdesk.sources.csv import read_csv


def table_path(folder: str, name: str, fmt: str = "parquet") -> str:
    return f"{folder.rstrip('/')}/{name}.{fmt}"


def read_table(spark: SparkSession, folder: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read table ``name`` from ``folder`` with its declared schema."""
    schema = schemas.TABLES[name]
    path = table_path(folder, name, fmt)
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    if fmt == "csv":
        return read_csv(spark, path, schema)
    raise ValueError(f"unknown table format {fmt!r}")


def read_tables(spark: SparkSession, folder: str, *names: str, fmt: str = "parquet") -> list[DataFrame]:
    """Read several tables of ``folder`` in the order named."""
    return [read_table(spark, folder, name, fmt) for name in names]
