"""Jobs: read input files, run a report, a split or a stream, and publish the result.

Command line::

    python -m salesdesk.jobs sales-data --activity A.csv --staff S.csv --deals D.csv --out OUT
    python -m salesdesk.jobs client-data --traders T.csv --financials F.csv --out OUT \
        --filename clients.csv --countries "United Kingdom" Netherlands
    python -m salesdesk.jobs report it_data --input activity=A.csv --input staff=S.csv --out OUT --param area=HR
    python -m salesdesk.jobs quarantine deals --input deals=D.csv --input activity=A.csv --out OUT
    python -m salesdesk.jobs stream top_products --source LANDING --out TABLE --checkpoint CKPT \
        --input activity=A.parquet [--once]

Inputs are headed CSV read with the declared schemas (or Parquet with ``--format parquet``).
Each report is published as exactly one named CSV file in its own folder under ``--out``.
"""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from salesdesk import schemas
from salesdesk.plans import quality, reports
from salesdesk.scratch import Scratch
from salesdesk.sources.csv import publish_csv, read_csv, write_csv
from salesdesk.sources.tables import table_path
from salesdesk.streaming import deals as streams

log = logging.getLogger("salesdesk.jobs")


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in fields])


_S, _L, _I = StringType(), LongType(), IntegerType()
_RATE, _TOTAL = DecimalType(10, 2), DecimalType(38, 2)


@dataclass(frozen=True)
class Report:
    """How a report is run and published: its inputs, builder, folder, file name and schema."""

    inputs: tuple[str, ...]
    build: Callable[..., DataFrame]
    folder: str
    filename: str
    schema: StructType
    ordered: bool = False
    defaults: Mapping[str, object] = field(default_factory=dict)


REPORTS: dict[str, Report] = {
    "it_data": Report(
        ("activity", "staff"),
        reports.department_top_sellers,
        "it_data",
        "dataset_exercise1.csv",
        _schema(
            ("id", _L), ("area", _S), ("calls_made", _L), ("calls_successful", _L),
            ("name", _S), ("address", _S), ("sales_amount", schemas.MONEY),
        ),
        ordered=True,
    ),
    "marketing_address_info": Report(
        ("activity", "staff"),
        reports.mailing_list,
        "marketing_address_info",
        "dataset_exercise2.csv",
        _schema(("name", _S), ("city", _S), ("postal_code", _S)),
        ordered=True,
    ),
    "department_breakdown": Report(
        ("activity", "staff"),
        reports.department_breakdown,
        "department_breakdown",
        "dataset_exercise3.csv",
        _schema(
            ("area", _S), ("total", _TOTAL), ("total_calls_made", _L),
            ("total_calls_successful", _L), ("success_percentage", _RATE),
        ),
    ),
    "top_3": Report(
        ("activity", "staff"),
        reports.top_performers,
        "top_3",
        "dataset_exercise4.csv",
        _schema(("name", _S), ("area", _S), ("sales_amount", schemas.MONEY), ("success_rate", _RATE)),
        ordered=True,
    ),
    "top_3_most_sold_per_department_netherlands": Report(
        ("deals", "activity"),
        reports.top_products,
        "top_3_most_sold_per_department_netherlands",
        "dataset_exercise5.csv",
        _schema(("area", _S), ("product_sold", _S), ("total_quantity", _L), ("rank", _I)),
        ordered=True,
    ),
    "best_salesperson": Report(
        ("deals", "staff"),
        reports.best_salesperson,
        "best_salesperson",
        "dataset_exercise6.csv",
        _schema(("country", _S), ("name", _S), ("total_sales", _TOTAL), ("rank", _I)),
    ),
    "client_data": Report(
        ("traders", "financials"),
        reports.client_extract,
        "client_data",
        "client_data.csv",
        _schema(
            ("client_identifier", _L), ("email", _S), ("country", _S),
            ("bitcoin_address", _S), ("credit_card_type", _S),
        ),
    ),
}

# The six telesales reports, in the order the company numbers them.
SALES_REPORTS = (
    "it_data",
    "marketing_address_info",
    "department_breakdown",
    "top_3",
    "top_3_most_sold_per_department_netherlands",
    "best_salesperson",
)


def read_input(spark: SparkSession, table: str, path: str, fmt: str = "csv") -> DataFrame:
    """Read one input table from ``path`` with its declared schema (CSV or Parquet)."""
    schema = schemas.TABLES[table]
    if fmt == "csv":
        return read_csv(spark, path, schema)
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    raise ValueError(f"unknown input format {fmt!r}")


def run_report(
    spark: SparkSession,
    name: str,
    inputs: Mapping[str, str],
    out: str,
    fmt: str = "csv",
    filename: str | None = None,
    **params: object,
) -> str:
    """Read the report's inputs, build it and publish it as ``out/<folder>/<filename>``.

    ``inputs`` maps table names to paths; ``params`` override the report's defaults (for
    example ``area="HR"`` or ``countries=[...]``).  Returns the published file's path.
    """
    report = REPORTS[name]
    missing = [t for t in report.inputs if t not in inputs]
    if missing:
        raise ValueError(f"report {name} needs inputs {missing}")
    frames = [read_input(spark, t, inputs[t], fmt) for t in report.inputs]
    log.info("building %s from %s with %s", name, {t: inputs[t] for t in report.inputs}, params or "defaults")
    result = report.build(*frames, **{**report.defaults, **params})
    target = publish_csv(result, f"{out.rstrip('/')}/{report.folder}", filename or report.filename, report.ordered)
    log.info("report %s published to %s", name, target)
    return target


def read_published(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Read a published report file back with the report's declared column types."""
    return read_csv(spark, path, REPORTS[name].schema)


def run_all(spark: SparkSession, activity: str, staff: str, deals: str, out: str, fmt: str = "csv") -> dict[str, str]:
    """Run the six telesales reports from the three input paths; returns report -> file."""
    inputs = {"activity": activity, "staff": staff, "deals": deals}
    return {name: run_report(spark, name, inputs, out, fmt) for name in SALES_REPORTS}


def run_client_extract(
    spark: SparkSession,
    traders: str,
    financials: str,
    out: str,
    filename: str,
    countries: Sequence[str] = reports.DEFAULT_CLIENT_COUNTRIES,
    fmt: str = "csv",
) -> str:
    """Publish the client extract for ``countries`` as ``out/client_data/<filename>``."""
    inputs = {"traders": traders, "financials": financials}
    return run_report(spark, "client_data", inputs, out, fmt, filename=filename, countries=list(countries))


# --------------------------------------------------------------------------------------------
# Quarantine


def _splitter(table: str):
    return {
        "activity": (("activity",), quality.split_activity),
        "staff": (("staff",), quality.split_staff),
        "traders": (("traders",), quality.split_traders),
        "deals": (("deals", "activity"), quality.split_deals),
    }[table]


def run_quarantine(
    spark: SparkSession, table: str, inputs: Mapping[str, str], out: str, fmt: str = "csv"
) -> tuple[str, str]:
    """Split ``table`` into ``out/clean_<table>`` and ``out/quarantine_<table>`` (Parquet).

    Both outputs are written by one job each from the same tagged rows; together they hold
    every input row exactly once.  Rerunning replaces both.
    """
    needed, split = _splitter(table)
    frames = [read_input(spark, t, inputs[t], fmt) for t in needed]
    clean, bad = split(*frames)
    clean_path, bad_path = f"{out.rstrip('/')}/clean_{table}", f"{out.rstrip('/')}/quarantine_{table}"
    clean.write.mode("overwrite").parquet(clean_path)
    bad.write.mode("overwrite").parquet(bad_path)
    log.info("split %s into %s and %s", table, clean_path, bad_path)
    return clean_path, bad_path


def _quarantined(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Split ``table`` of a folder of Parquet tables, and read the quarantine table back."""
    needed, _ = _splitter(table)
    inputs = {name: table_path(folder, name) for name in needed}
    return spark.read.parquet(run_quarantine(spark, table, inputs, Scratch(spark, f"checked-{table}").root, "parquet")[1])


def activity_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Activity rows that the reports cannot use, after writing them and the clean rows as tables."""
    return _quarantined(spark, folder, "activity")


def staff_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Staff rows that the reports cannot use, after writing them and the clean rows as tables."""
    return _quarantined(spark, folder, "staff")


def traders_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Clients unusable for a mailing, after writing them and the clean rows as tables."""
    return _quarantined(spark, folder, "traders")


def deals_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Deals that the reports cannot use, after writing them and the clean rows as tables."""
    return _quarantined(spark, folder, "deals")


# --------------------------------------------------------------------------------------------
# CSV round trip


def csv_roundtrip(df: DataFrame, path: str, schema: StructType) -> DataFrame:
    """Write ``df`` as a folder of headed CSV files (in parallel, replacing the folder) and read
    it back with ``schema``."""
    write_csv(df, path)
    return read_csv(df.sparkSession, path, schema)


# --------------------------------------------------------------------------------------------
# Streaming


# Streaming jobs by name: the static tables each needs, and how to start it.
STREAM_JOBS = {
    "land": ((), lambda st, statics, out, ckpt, once: streams.land_deals(st, out, ckpt, once)),
    "dedup": ((), lambda st, statics, out, ckpt, once: streams.dedup_deals(st, out, ckpt, once=once)),
    "quarantine": (
        ("activity",),
        lambda st, statics, out, ckpt, once: streams.quarantine_deals(st, statics[0], *out.split(",", 1), ckpt, once),
    ),
    "country_department_units": (
        ("activity",),
        lambda st, statics, out, ckpt, once: streams.country_department_units(st, statics[0], out, ckpt, once),
    ),
    "top_products": (
        ("activity",),
        lambda st, statics, out, ckpt, once: streams.top_products(st, statics[0], out, ckpt, once=once),
    ),
    "best_salesperson": (
        ("staff",),
        lambda st, statics, out, ckpt, once: streams.best_salesperson(st, statics[0], out, ckpt, once),
    ),
    "hourly_country_units": ((), lambda st, statics, out, ckpt, once: streams.hourly_country_units(st, out, ckpt, once)),
    "daily_units": ((), lambda st, statics, out, ckpt, once: streams.daily_units_watermarked(st, out, ckpt, once=once)),
    "daily_units_restated": ((), lambda st, statics, out, ckpt, once: streams.daily_units_restated(st, out, ckpt, once)),
    "caller_running_totals": (
        (),
        lambda st, statics, out, ckpt, once: streams.caller_running_totals(st, out, ckpt, once),
    ),
}


def run_stream(
    spark: SparkSession,
    job: str,
    source: str,
    out: str,
    checkpoint: str,
    inputs: Mapping[str, str] | None = None,
    fmt: str = "csv",
    source_format: str = "parquet",
    once: bool = False,
):
    """Start streaming ``job`` over deal files landing in ``source``; with ``once`` process what
    has landed and return, otherwise run until stopped.  ``out`` names the published table (the
    quarantine job takes ``clean,quarantine``)."""
    needed, start = STREAM_JOBS[job]
    statics = [read_input(spark, t, (inputs or {})[t], fmt) for t in needed]
    schema = schemas.DEAL_ARRIVALS if job == "daily_units_restated" else schemas.DEALS
    stream = streams.read_deal_stream(spark, source, source_format, schema=schema)
    query = start(stream, statics, out, checkpoint, once)
    log.info("streaming job %s started from %s into %s", job, source, out)
    if once:
        return streams.run(query)
    query.awaitTermination()
    return query


# --------------------------------------------------------------------------------------------
# Command line


def _pairs(items: Sequence[str]) -> dict[str, str]:
    out = {}
    for item in items or []:
        key, _, value = item.partition("=")
        out[key] = value
    return out


def main(argv: Sequence[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="salesdesk", description=__doc__.splitlines()[0])
    parser.add_argument("--format", default="csv", choices=["csv", "parquet"], help="format of the input tables")
    parser.add_argument("--master", default=None, help="Spark master (default: from the environment)")
    parser.add_argument("--shuffle-partitions", type=int, default=None, help="about largest shuffle bytes / 256 MB")
    sub = parser.add_subparsers(dest="command", required=True)

    s = sub.add_parser("sales-data", help="run the six telesales reports")
    s.add_argument("--activity", required=True)
    s.add_argument("--staff", required=True)
    s.add_argument("--deals", required=True)
    s.add_argument("--out", required=True)

    c = sub.add_parser("client-data", help="publish the client extract")
    c.add_argument("--traders", required=True)
    c.add_argument("--financials", required=True)
    c.add_argument("--out", required=True)
    c.add_argument("--filename", required=True)
    c.add_argument("--countries", nargs="*", default=list(reports.DEFAULT_CLIENT_COUNTRIES))

    r = sub.add_parser("report", help="run one report")
    r.add_argument("name", choices=sorted(REPORTS))
    r.add_argument("--input", action="append", required=True, help="table=path")
    r.add_argument("--out", required=True)
    r.add_argument("--param", action="append", help="name=value (numbers are converted)")

    q = sub.add_parser("quarantine", help="split a table into clean and quarantined rows")
    q.add_argument("table", choices=["activity", "staff", "traders", "deals"])
    q.add_argument("--input", action="append", required=True, help="table=path")
    q.add_argument("--out", required=True)

    st = sub.add_parser("stream", help="run a streaming job over deal files landing in a folder")
    st.add_argument("job", choices=sorted(STREAM_JOBS))
    st.add_argument("--source", required=True, help="folder where deal files land")
    st.add_argument("--source-format", default="parquet", choices=["csv", "parquet"])
    st.add_argument("--out", required=True, help="table (or clean,quarantine tables) to publish")
    st.add_argument("--checkpoint", required=True)
    st.add_argument("--input", action="append", help="static table=path (activity or staff)")
    st.add_argument("--once", action="store_true", help="process what has landed, then stop")

    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    from salesdesk.session import build_session

    spark = build_session("salesdesk-" + args.command, master=args.master, shuffle_partitions=args.shuffle_partitions)
    if args.command == "sales-data":
        run_all(spark, args.activity, args.staff, args.deals, args.out, args.format)
    elif args.command == "client-data":
        run_client_extract(spark, args.traders, args.financials, args.out, args.filename, args.countries, args.format)
    elif args.command == "report":
        params = {k: (int(v) if v.lstrip("-").isdigit() else v) for k, v in _pairs(args.param).items()}
        run_report(spark, args.name, _pairs(args.input), args.out, args.format, **params)
    elif args.command == "quarantine":
        run_quarantine(spark, args.table, _pairs(args.input), args.out, args.format)
    else:
        run_stream(spark, args.job, args.source, args.out, args.checkpoint, _pairs(args.input), args.format,
                   args.source_format, args.once)
    return 0


def sales_data_command(argv: Sequence[str] | None = None) -> int:
    """``sales-data --activity A --staff S --deals D --out OUT``: the six telesales reports."""
    import sys

    return main(["sales-data", *(sys.argv[1:] if argv is None else argv)])


if __name__ == "__main__":
    raise SystemExit(main())
