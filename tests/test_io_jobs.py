"""CSV sources and sinks, the named export and the file-to-file jobs."""

from __future__ import annotations

import os
from collections import Counter
from decimal import Decimal

import pytest

from salesdesk import jobs, schemas
from salesdesk.sources import publish_csv, read_csv, write_csv


def _staff_rows():
    # Made-up staff rows with the awkward text a CSV must carry.
    return [
        (1, 'Anaïs "Nina" \'t Hooft', "Kade 1, 1000 AA, Dorp", Decimal("10.00")),
        (2, "  padded  ", "", Decimal("0.10")),
        (3, None, None, None),
        (4, "van der Berg-Zandvliet" * 20, "x" * 500, Decimal("12345678.90")),
        (5, "comma, inside", "1234AB", Decimal("-1.00")),
    ]


def test_csv_round_trip_keeps_every_value(spark, workdir):
    df = spark.createDataFrame(_staff_rows(), schemas.STAFF).repartition(3)
    back = jobs.csv_roundtrip(df, os.path.join(workdir, "staff"), schemas.STAFF)
    assert Counter(tuple(r) for r in back.collect()) == Counter(_staff_rows())
    assert back.schema == schemas.STAFF


def test_csv_round_trip_of_odd_tables(spark, odd_dir, workdir):
    for name in ("staff", "deals", "traders"):
        df = spark.read.parquet(f"{odd_dir}/{name}.parquet")
        back = jobs.csv_roundtrip(df, os.path.join(workdir, name), schemas.TABLES[name])
        assert Counter(tuple(r) for r in back.collect()) == Counter(tuple(r) for r in df.collect()), name


def test_read_csv_binds_columns_by_header_name(spark, workdir):
    path = os.path.join(workdir, "activity.csv")
    with open(path, "w") as f:
        f.write("calls_successful,id,extra,calls_made,area\n3,1,zzz,4,IT\n")
    row = read_csv(spark, path, schemas.ACTIVITY).collect()[0]
    assert tuple(row) == (1, "IT", 4, 3)


def test_read_csv_strict_fails_and_lenient_nulls_junk(spark, workdir):
    path = os.path.join(workdir, "junk.csv")
    # Made-up counts spoiled the way a hand-edited export might be.
    with open(path, "w") as f:
        f.write("id,area,calls_made,calls_successful\n1,IT,1.5, 7\n2,HR,-,+3\n3,HR,,12.0\n")
    with pytest.raises(Exception):
        read_csv(spark, path, schemas.ACTIVITY).collect()
    rows = sorted(tuple(r) for r in read_csv(spark, path, schemas.ACTIVITY, strict=False).collect())
    assert rows == [(1, "IT", None, 7), (2, "HR", None, 3), (3, "HR", None, None)]


def test_header_only_file_gives_no_rows(spark, workdir):
    path = os.path.join(workdir, "empty.csv")
    with open(path, "w") as f:
        f.write("id,area,calls_made,calls_successful\n")
    assert read_csv(spark, path, schemas.ACTIVITY).isEmpty()


def test_publish_writes_one_named_file_and_keeps_others(spark, workdir):
    folder = os.path.join(workdir, "out")
    os.makedirs(folder)
    with open(os.path.join(folder, "notes.txt"), "w") as f:
        f.write("kept\n")
    df = spark.createDataFrame(_staff_rows(), schemas.STAFF).repartition(4)
    publish_csv(df, folder, "staff.csv")
    publish_csv(df, folder, "staff.csv")
    assert sorted(os.listdir(folder)) == ["notes.txt", "staff.csv"]
    with open(os.path.join(folder, "notes.txt")) as f:
        assert f.read() == "kept\n"
    back = read_csv(spark, os.path.join(folder, "staff.csv"), schemas.STAFF)
    assert Counter(tuple(r) for r in back.collect()) == Counter(_staff_rows())


def test_publish_of_an_empty_result_writes_the_header(spark, workdir):
    df = spark.createDataFrame([], schemas.STAFF)
    target = publish_csv(df, workdir, "none.csv")
    with open(target.replace("file:", "")) as f:
        assert f.read().strip() == "id,name,address,sales_amount"


def test_publish_cleans_up_after_a_failed_write(spark, workdir):
    from pyspark.sql import functions as F

    bad = spark.range(3).select(F.raise_error(F.lit("boom")).alias("x"))
    with pytest.raises(Exception):
        publish_csv(bad, workdir, "bad.csv")
    assert os.listdir(workdir) == []


def test_publish_keeps_sorted_order(spark, workdir):
    df = spark.range(0, 5000, numPartitions=7).selectExpr("id", "5000 - id AS k").orderBy("k")
    target = publish_csv(df, workdir, "sorted.csv", ordered=True)
    with open(target.replace("file:", "")) as f:
        keys = [int(line.split(",")[1]) for line in f.read().splitlines()[1:]]
    assert keys == sorted(keys)


def _write_inputs(spark, odd_dir, workdir, names):
    paths = {}
    for name in names:
        paths[name] = os.path.join(workdir, f"{name}.csv")
        write_csv(spark.read.parquet(f"{odd_dir}/{name}.parquet"), paths[name])
    return paths


def test_run_all_publishes_six_reports_that_match_the_plans(spark, odd_dir, workdir):
    from salesdesk.plans import reports

    inputs = _write_inputs(spark, odd_dir, workdir, ["activity", "staff", "deals"])
    out = os.path.join(workdir, "reports")
    published = jobs.run_all(spark, inputs["activity"], inputs["staff"], inputs["deals"], out)
    assert sorted(os.listdir(out)) == sorted(jobs.REPORTS[n].folder for n in jobs.SALES_REPORTS)
    for name, path in published.items():
        folder = os.path.dirname(path.replace("file:", ""))
        assert os.listdir(folder) == [jobs.REPORTS[name].filename]
    got = jobs.read_published(spark, "department_breakdown", published["department_breakdown"])
    want = reports.department_breakdown_report(spark, odd_dir)
    assert Counter(tuple(r) for r in got.collect()) == Counter(tuple(r) for r in want.collect())
    got = jobs.read_published(spark, "it_data", published["it_data"])
    want = reports.it_data_report(spark, odd_dir)
    assert [r.id for r in got.collect()] == [r.id for r in want.collect()]


def test_report_parameters_and_client_file_name(spark, odd_dir, workdir):
    inputs = _write_inputs(spark, odd_dir, workdir, ["activity", "staff", "traders", "financials"])
    out = os.path.join(workdir, "reports")
    path = jobs.run_report(spark, "it_data", inputs, out, area="HR", k=5)
    rows = jobs.read_published(spark, "it_data", path).collect()
    assert len(rows) == 5 and {r.area for r in rows} == {"HR"}
    path = jobs.run_client_extract(spark, inputs["traders"], inputs["financials"], out, "uk.csv", ["United Kingdom"])
    assert path.endswith("client_data/uk.csv")
    rows = jobs.read_published(spark, "client_data", path).collect()
    assert rows and {r.country for r in rows} == {"United Kingdom"}


def test_quarantine_job_partitions_the_input(spark, odd_dir, workdir):
    inputs = _write_inputs(spark, odd_dir, workdir, ["deals", "activity"])
    clean, bad = jobs.run_quarantine(spark, "deals", inputs, workdir)
    original = spark.read.parquet(f"{odd_dir}/deals.parquet")
    clean_rows = spark.read.parquet(clean).collect()
    bad_rows = spark.read.parquet(bad).drop("reason").collect()
    assert Counter(tuple(r) for r in clean_rows + bad_rows) == Counter(tuple(r) for r in original.collect())


def test_command_line_runs_a_report(spark, odd_dir, workdir):
    inputs = _write_inputs(spark, odd_dir, workdir, ["activity", "staff"])
    out = os.path.join(workdir, "cli")
    code = jobs.main(
        ["report", "department_breakdown", "--input", f"activity={inputs['activity']}", "--input",
         f"staff={inputs['staff']}", "--out", out]
    )
    assert code == 0
    assert os.listdir(os.path.join(out, "department_breakdown")) == ["dataset_exercise3.csv"]


def test_read_csv_accepts_windows_line_ends_and_quoted_commas(spark, workdir):
    path = os.path.join(workdir, "staff.csv")
    # Made-up staff rows written with CRLF line ends.
    with open(path, "w", newline="") as f:
        f.write('id,name,address,sales_amount\r\n1,Ada,"Kade 1, 1000 AA, Dorp",10.50\r\n2,Bo,,\r\n')
    rows = sorted(tuple(r) for r in read_csv(spark, path, schemas.STAFF).collect())
    assert rows == [(1, "Ada", "Kade 1, 1000 AA, Dorp", Decimal("10.50")), (2, "Bo", None, None)]


def test_zero_padded_text_ids_join_once_typed(spark, workdir):
    from salesdesk.plans import reports

    a_path, s_path = os.path.join(workdir, "a.csv"), os.path.join(workdir, "s.csv")
    # Made-up rows: the same employee written as "01" in one file and "1" in the other.
    with open(a_path, "w") as f:
        f.write("id,area,calls_made,calls_successful\n01,IT,10,9\n")
    with open(s_path, "w") as f:
        f.write("id,name,address,sales_amount\n1,Ada,,5.00\n")
    activity, staff = read_csv(spark, a_path, schemas.ACTIVITY), read_csv(spark, s_path, schemas.STAFF)
    assert [r.id for r in reports.department_top_sellers(activity, staff).collect()] == [1]


def test_script_helpers_read_text_and_publish_one_file(spark, workdir):
    from salesdesk.sources import read_dataset, write_csv_to_location

    path = os.path.join(workdir, "activity.csv")
    # Made-up activity rows.
    with open(path, "w") as f:
        f.write("id,area,calls_made,calls_successful\n1,IT,10,9\n2,HR,,\n")
    df = read_dataset(spark, path)
    assert df.dtypes == [("id", "string"), ("area", "string"), ("calls_made", "string"), ("calls_successful", "string")]
    write_csv_to_location(df, os.path.join(workdir, "out"), "copy.csv")
    assert os.listdir(os.path.join(workdir, "out")) == ["copy.csv"]
    assert sorted(tuple(r) for r in read_dataset(spark, os.path.join(workdir, "out", "copy.csv")).collect()) == [
        ("1", "IT", "10", "9"), ("2", "HR", None, None)
    ]


@pytest.mark.parametrize("table", ["activity", "staff", "traders", "deals"])
def test_quarantine_queries_write_every_row_to_one_table(spark, small_dir, workdir, table):
    bad = getattr(jobs, f"{table}_quarantine")(spark, small_dir)
    (path,) = {f.rsplit("/quarantine_", 1)[0] for f in bad.inputFiles()}
    clean = spark.read.parquet(f"{path}/clean_{table}")
    rows = spark.read.parquet(f"{small_dir}/{table}.parquet")
    assert clean.count() + bad.count() == rows.count() and not bad.where("reason IS NULL").count()


def test_one_partition_keeps_the_order_of_many(spark):
    from salesdesk.sources.csv import in_one_partition

    df = in_one_partition(spark.range(5000).repartition(7).orderBy("id"))
    assert df.rdd.getNumPartitions() == 1 and [r.id for r in df.collect()] == list(range(5000))


def test_compressed_csv_copies_have_bounded_files_and_keep_their_rows(spark, workdir):
    from salesdesk.sources.csv import read_csv, write_csv

    # Invented text with commas, quotes and spaces at its ends.
    rows = spark.range(0, 35, 1, 1).selectExpr("id", """concat(' "a", ', id, ' ') text""")
    write_csv(rows, f"{workdir}/copy", rows_per_file=10)
    files = [name for name in os.listdir(f"{workdir}/copy") if name.endswith(".csv.gz")]
    assert len(files) == 4
    assert sorted(read_csv(spark, f"{workdir}/copy", rows.schema).collect()) == sorted(rows.collect())
