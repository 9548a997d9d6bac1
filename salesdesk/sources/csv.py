"""Headed CSV in and out, without losing values on the way.

Spark's CSV defaults are lossy for report data: the writer trims leading and trailing spaces,
escapes quotes with a backslash and keeps only milliseconds of a timestamp.  The options below
make a write followed by a read give back the same rows: quotes are doubled (RFC 4180), spaces
are kept, null is an empty field and the empty string is ``""``, and timestamps keep
microseconds and their offset.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from salesdesk.schemas import conform

log = logging.getLogger(__name__)

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "timestampFormat": TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
}
WRITE_OPTIONS = {**_COMMON, "emptyValue": '""', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
# Spark reads both an unquoted empty field and a quoted "" as null when nullValue is empty.  A
# quoted "" is read as this private-use character instead and turned back into "" for text.
EMPTY_MARK = "\ue000"

READ_OPTIONS = {**_COMMON, "emptyValue": "", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "mode": "FAILFAST"}


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    strict: bool = True,
    multiline: bool = False,
) -> DataFrame:
    """Read headed CSV.  Columns bind by header name, then take the declared types.

    Without a schema every column is a string named from the header.  With one, the file is read
    as text columns named by its header and then typed by name with :func:`conform`, so column
    order in the file does not matter and extra columns are ignored.  ``strict=False`` turns
    unparseable values into null instead of failing.  ``multiline`` allows line breaks inside
    quoted fields at the cost of reading each file in one task.
    """
    reader = spark.read.options(**READ_OPTIONS).option("multiLine", str(multiline).lower())
    header = _header(spark, path, reader)
    text_schema = StructType([StructField(name, StringType()) for name in header])
    raw = reader.option("emptyValue", EMPTY_MARK).schema(text_schema).option("enforceSchema", "false").csv(path)
    return type_text(raw, schema, strict)


def type_text(raw: DataFrame, schema: StructType | None = None, strict: bool = True) -> DataFrame:
    """Turn text columns read with ``emptyValue=EMPTY_MARK`` into their declared types: the mark
    becomes ``""`` in text columns and null elsewhere, then :func:`conform` types by name."""
    text_columns = (
        set(raw.columns) if schema is None else {f.name for f in schema.fields if isinstance(f.dataType, StringType)}
    )
    unmarked = raw.select(
        *[
            F.when(F.col(c) == EMPTY_MARK, F.lit("" if c in text_columns else None)).otherwise(F.col(c)).alias(c)
            for c in raw.columns
        ]
    )
    return unmarked if schema is None else conform(unmarked, schema, strict=strict)


def _header(spark: SparkSession, path: str, reader) -> list[str]:
    # The header of the first file names the columns; reading one line keeps this cheap.
    first = reader.option("inferSchema", "false").csv(path).columns
    return list(first)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", rows_per_file: int | None = None) -> None:
    """Write ``df`` as a folder of headed CSV part files, in parallel, replacing the folder.

    With ``rows_per_file`` the files are compressed with gzip.  Such a file is read by one task, so none
    has more rows than that.
    """
    writer = df.write.options(**WRITE_OPTIONS).mode(mode)
    if rows_per_file:
        writer = writer.options(compression="gzip", maxRecordsPerFile=str(rows_per_file))
    writer.csv(path)


def _jvm_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return jvm, fs, hpath


def _replace(spark: SparkSession, fs, local: bool, source, target) -> None:
    """Move ``source`` to ``target`` in one step, replacing an earlier ``target``."""
    jvm = spark.sparkContext._jvm
    if local:
        # A rename on the raw local file system is a POSIX rename, which replaces atomically.
        moved = fs.rename(source, target)
    else:
        context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
            target.toUri(), spark.sparkContext._jsc.hadoopConfiguration()
        )
        options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
        options[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
        context.rename(source, target, options)
        moved = True
    if not moved:
        raise RuntimeError(f"could not move {source} to {target}")


def in_one_partition(df: DataFrame) -> DataFrame:
    """All rows of ``df`` in one partition, in their order."""
    place = "_place"
    return df.withColumn(place, F.monotonically_increasing_id()).repartition(1).sortWithinPartitions(place).drop(place)


def publish_csv(df: DataFrame, folder: str, filename: str, ordered: bool = False) -> str:
    """Publish ``df`` as exactly one headed CSV file ``folder/filename``.

    The rows are written by one task into a uniquely named staging folder inside ``folder``;
    the single part file is then renamed to ``filename`` in one step that replaces an older one,
    and the staging folder is removed, also when the write fails.  Other files in ``folder`` are left
    alone, and two publishes into different folders cannot collide.

    One shuffle gathers the rows, so the upstream plan stays parallel.  ``ordered=True`` keeps the
    row order of a sorted ``df``: rows are numbered before the shuffle and sorted by number after it.
    """
    jvm, fs, target_dir = _jvm_fs(df.sparkSession, folder)
    fs.mkdirs(target_dir)
    # A checksummed (local) file system would move a hidden .crc file along with the data file;
    # moving on the raw file system leaves it in the staging folder, which is removed.
    checksummed = jvm.java.lang.Class.forName("org.apache.hadoop.fs.ChecksumFileSystem").isInstance(fs)
    mover = fs.getRawFileSystem() if checksummed else fs
    staging = jvm.org.apache.hadoop.fs.Path(target_dir, f"_staging-{uuid.uuid4().hex}")
    target = jvm.org.apache.hadoop.fs.Path(target_dir, filename)
    one = in_one_partition(df) if ordered else df.repartition(1)
    try:
        one.write.options(**WRITE_OPTIONS).mode("overwrite").csv(staging.toString())
        parts = [s.getPath() for s in fs.listStatus(staging) if s.getPath().getName().startswith("part-")]
        if len(parts) != 1:
            raise RuntimeError(f"expected one part file in {staging}, found {len(parts)}")
        _replace(df.sparkSession, mover, checksummed, parts[0], target)
        log.info("published %s", target.toString())
    finally:
        fs.delete(staging, True)
    return target.toString()


# Helpers under the names that existing report scripts call, so they can switch over unchanged.


def read_dataset(spark: SparkSession, file_name: str) -> DataFrame:
    """A headed CSV file with every column as text, named from its header."""
    return read_csv(spark, file_name)


def write_csv_to_location(df: DataFrame, location: str, filename: str) -> None:
    """Publish ``df`` as the single headed CSV file ``location/filename`` (see :func:`publish_csv`)."""
    publish_csv(df, location, filename)
