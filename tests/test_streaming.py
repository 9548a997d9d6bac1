"""Streaming jobs over deal files landing in two phases, with a stop and restart in between.
Each final result must equal the batch query over all rows."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from salesdesk import schemas
from salesdesk.functions.expressions import utc_date, utc_month
from salesdesk.plans import insights, quality, reports
from salesdesk.streaming import deals as S
from tests.oracle import rows_of


@pytest.fixture(scope="module")
def tables(spark, odd_dir):
    deals = spark.read.schema(schemas.DEALS).parquet(f"{odd_dir}/deals.parquet")
    activity = spark.read.schema(schemas.ACTIVITY).parquet(f"{odd_dir}/activity.parquet")
    staff = spark.read.schema(schemas.STAFF).parquet(f"{odd_dir}/staff.parquet")
    return deals, activity, staff


def _run_two_phases(spark, deals, base, start):
    landing = os.path.join(base, "landing")
    quarter = F.ceil(F.month(utc_month("sold_at")) / 3)
    for quarters in ((1, 2), (3, 4)):
        for q in quarters:
            deals.where(quarter == q).repartition(1).write.mode("append").parquet(landing)
        stream = S.read_deal_stream(spark, landing, max_files_per_trigger=1)
        S.run(start(stream, base))


def _same(a, b):
    assert Counter(rows_of(a)) == Counter(rows_of(b))


def test_landing_keeps_every_row_once(spark, tables, workdir):
    deals, _, _ = tables
    _run_two_phases(spark, deals, workdir, lambda s, b: S.land_deals(s, f"{b}/landed", f"{b}/ckpt"))
    landed = spark.read.parquet(f"{workdir}/landed")
    _same(landed.select(*S.DEAL_COLUMNS), deals)
    assert landed.where(F.col("sale_date") != utc_date("sold_at")).isEmpty()


def test_dedup_keeps_one_row_per_distinct_deal(spark, tables, workdir):
    deals, _, _ = tables
    _run_two_phases(spark, deals, workdir, lambda s, b: S.dedup_deals(s, f"{b}/first", f"{b}/ckpt"))
    _same(spark.read.parquet(f"{workdir}/first"), deals.distinct())


def test_dedup_keeps_deals_that_arrive_out_of_order(spark, tables, workdir):
    # The latest sales come first, copies come in a later file, and the job restarts in between.
    deals, _, _ = tables
    landing, quarter = f"{workdir}/landing", F.ceil(F.month(utc_month("sold_at")) / 3)
    copies = deals.where(F.pmod(F.xxhash64("sold_at"), F.lit(5)) == 0)
    for files in ([4, 1], [3, 2, None]):
        for q in files:
            part = copies if q is None else deals.where(quarter == q)
            part.repartition(1).write.mode("append").parquet(landing)
        stream = S.read_deal_stream(spark, landing, max_files_per_trigger=1)
        S.run(S.dedup_deals(stream, f"{workdir}/first", f"{workdir}/ckpt"))
    _same(spark.read.parquet(f"{workdir}/first"), deals.distinct())


def test_quarantine_stream_equals_batch_split(spark, tables, workdir):
    deals, activity, _ = tables
    _run_two_phases(
        spark, deals, workdir,
        lambda s, b: S.quarantine_deals(s, activity, f"{b}/clean", f"{b}/bad", f"{b}/ckpt"),
    )
    clean, bad = quality.split_deals(deals, activity)
    _same(S.read_appended(spark, f"{workdir}/bad").select(*bad.columns), bad)
    _same(S.read_appended(spark, f"{workdir}/clean").select(*clean.columns), clean)


def test_country_department_units_stream(spark, tables, workdir):
    deals, activity, _ = tables
    _run_two_phases(
        spark, deals, workdir, lambda s, b: S.country_department_units(s, activity, f"{b}/units", f"{b}/ckpt")
    )
    _same(S.read_latest(spark, f"{workdir}/units"), insights.country_department_units_of(deals, activity))


def test_top_products_stream(spark, tables, workdir):
    deals, activity, _ = tables
    cached = spark.sparkContext._jsc.getPersistentRDDs().size()
    _run_two_phases(spark, deals, workdir, lambda s, b: S.top_products(s, activity, f"{b}/top", f"{b}/ckpt"))
    assert spark.sparkContext._jsc.getPersistentRDDs().size() <= cached
    _same(S.read_latest(spark, f"{workdir}/top"), reports.top_products(deals, activity))


def test_best_salesperson_stream(spark, tables, workdir):
    deals, _, staff = tables
    _run_two_phases(spark, deals, workdir, lambda s, b: S.best_salesperson(s, staff, f"{b}/best", f"{b}/ckpt"))
    _same(S.read_latest(spark, f"{workdir}/best"), reports.best_salesperson(deals, staff))


def test_hourly_windows_stream(spark, tables, workdir):
    deals, _, _ = tables
    _run_two_phases(spark, deals, workdir, lambda s, b: S.hourly_country_units(s, f"{b}/hourly", f"{b}/ckpt"))
    start = F.timestamp_seconds(F.floor(F.unix_seconds("sold_at") / 3600) * 3600)
    want = deals.groupBy(start.alias("window_start"), "country").agg(
        F.count(F.lit(1)).alias("deal_rows"), F.sum("quantity").alias("units")
    ).select("window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"), "country",
             "deal_rows", "units")
    _same(S.read_latest(spark, f"{workdir}/hourly"), want)


def test_running_totals_stream(spark, tables, workdir):
    deals, _, _ = tables
    _run_two_phases(spark, deals, workdir, lambda s, b: S.caller_running_totals(s, f"{b}/running", f"{b}/ckpt"))
    want = deals.groupBy("caller_id").agg(
        F.count(F.lit(1)).alias("deal_rows"), F.sum("quantity").alias("units"), F.max("sold_at").alias("last_sold_at")
    )
    _same(S.read_upserts(spark, f"{workdir}/running", ["caller_id"]), want)


def test_daily_watermarked_stream_finalises_closed_days(spark, tables, workdir):
    deals, _, _ = tables
    _run_two_phases(spark, deals, workdir, lambda s, b: S.daily_units_watermarked(s, f"{b}/daily", f"{b}/ckpt"))
    daily = spark.read.parquet(f"{workdir}/daily")
    want = deals.groupBy(utc_date("sold_at").alias("day"), "country").agg(
        F.count(F.lit(1)).alias("deal_rows"), F.sum("quantity").alias("units")
    )
    # Files land in time order, so no row is late: every finalised day is complete, and only
    # the days still inside the lateness window at the end stay open.
    got = rows_of(daily)
    assert got and Counter(got) <= Counter(rows_of(want))
    last = deals.agg(F.max(utc_date("sold_at"))).first()[0]
    assert max(r[0] for r in got) < last


def test_restated_days_stream(spark, odd_dir, workdir):
    arrivals = spark.read.schema(schemas.DEAL_ARRIVALS).parquet(f"{odd_dir}/deal_arrivals.parquet")
    # Later deliveries come first, so every day is restated.
    late = F.pmod(F.xxhash64("sold_at"), F.lit(4))
    for files in ([3, 1], [0, 2]):
        for number in files:
            arrivals.where(late == number).repartition(1).write.mode("append").parquet(f"{workdir}/landing")
        stream = S.read_deal_stream(spark, f"{workdir}/landing", max_files_per_trigger=1, schema=schemas.DEAL_ARRIVALS)
        S.run(S.daily_units_restated(stream, f"{workdir}/restated", f"{workdir}/ckpt"))
    keys = [utc_date("sold_at").alias("sale_date"), "country", utc_date("delivered_at").alias("delivery_date")]
    days = arrivals.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.sum(F.coalesce("quantity", F.lit(0))).alias("units")).collect()
    want = Counter(
        (d.sale_date, d.country, d.delivery_date, d.n, d.units,
         sum(o.units for o in days if (o.sale_date, o.country) == (d.sale_date, d.country) and o.delivery_date <= d.delivery_date))
        for d in days
    )
    assert Counter(rows_of(S.read_latest(spark, f"{workdir}/restated"))) == want


def test_joins_share_the_deals_of_one_caller(spark, tables):
    deals, activity, _ = tables
    seller = deals.groupBy("caller_id").count().orderBy(F.desc("count")).first().caller_id
    own = S._join_caller(deals.where(F.col("caller_id") == seller), S._shared(activity.limit(0)), "id", "left")
    assert own.count() == deals.where(F.col("caller_id") == seller).count()
    shares = deals.select(F.pmod(F.xxhash64(*deals.columns), F.lit(S.CALLER_SHARES)).alias("s")).groupBy("s").count()
    assert shares.count() == S.CALLER_SHARES


def test_large_static_tables_are_not_gathered_on_the_driver(spark, tables):
    deals, _, _ = tables
    static = S._shared(spark.range(100_000).withColumnRenamed("id", "_caller"))
    try:
        joined = S._join_caller(deals, static, "_caller", "left")
        assert "Broadcast" not in joined._jdf.queryExecution().sparkPlan().toString()
        assert joined.count() == deals.count()
    finally:
        static.unpersist()


def test_update_log_is_read_in_one_scan_without_sorting(spark, workdir):
    # Made-up totals; a later batch may take a value back, and a key may be null.
    batches = {9: [(1, "a", 5), (2, "a", 7), (None, "a", 1)], 10: [(1, "a", None), (3, None, 8)], 11: [(None, "a", 2)]}
    for number, rows in batches.items():
        spark.createDataFrame(rows, "caller_id long, country string, units long").write.parquet(f"{workdir}/log/batch_id={number}")
    now = S.read_upserts(spark, f"{workdir}/log", ["caller_id", "country"])
    assert now.columns == ["caller_id", "country", "units"]
    assert Counter(rows_of(now)) == Counter([(1, "a", None), (2, "a", 7), (3, None, 8), (None, "a", 2)])
    plan = now._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("FileScan") == 1 and "SortAggregate" not in plan, plan


def test_micro_batches_shuffle_their_deals_only(spark, tables):
    deals, _, _ = tables
    static = S._shared(spark.range(100_000).withColumnRenamed("id", "_caller"))
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    try:
        static.count()
        # As in micro-batches.
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        plan = S._join_caller(deals, static, "_caller")._jdf.queryExecution().executedPlan().toString()
        joined, _, kept = plan.partition("InMemoryRelation")
        assert "SortMergeJoin" in joined and joined.count("Exchange") == 1 and kept, plan
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
        static.unpersist()


def test_command_line_streaming_job_resumes(spark, tables, workdir):
    from salesdesk import jobs

    deals, activity, _ = tables
    activity_path = os.path.join(workdir, "activity.parquet")
    activity.write.parquet(activity_path)
    landing, out, ckpt = (os.path.join(workdir, n) for n in ("landing", "units", "ckpt"))
    half = F.month(utc_month("sold_at")) <= 6
    for part in (deals.where(half), deals.where(~half)):
        part.repartition(1).write.mode("append").parquet(landing)
        args = ["--format", "parquet", "stream", "country_department_units", "--source", landing, "--out", out,
                "--checkpoint", ckpt, "--input", f"activity={activity_path}", "--once"]
        assert jobs.main(args) == 0
    _same(S.read_latest(spark, out), insights.country_department_units_of(deals, activity))


def test_snapshots_of_one_run_are_pruned(spark, tables, workdir):
    deals, activity, _ = tables
    landing = os.path.join(workdir, "landing")
    quarter = F.ceil(F.month(utc_month("sold_at")) / 3)
    for q in (1, 2, 3, 4):
        deals.where(quarter == q).repartition(1).write.mode("append").parquet(landing)
    stream = S.read_deal_stream(spark, landing, max_files_per_trigger=1)
    S.run(S.country_department_units(stream, activity, f"{workdir}/units", f"{workdir}/ckpt"))
    assert sorted(os.listdir(f"{workdir}/units")) == ["batch_id=2", "batch_id=3"]
    _same(S.read_latest(spark, f"{workdir}/units"), insights.country_department_units_of(deals, activity))


def test_running_totals_log_is_compacted(spark, tables, workdir):
    deals, _, _ = tables
    landing = os.path.join(workdir, "landing")
    quarter = F.ceil(F.month(utc_month("sold_at")) / 3)
    for q in (1, 2, 3, 4):
        deals.where(quarter == q).repartition(1).write.mode("append").parquet(landing)
    stream = S.read_deal_stream(spark, landing, max_files_per_trigger=1)
    S.run(S.caller_running_totals(stream, f"{workdir}/running", f"{workdir}/ckpt", compact_every=2))
    # Four batches: compacted after the second and the fourth, so only the last base remains.
    assert sorted(os.listdir(f"{workdir}/running/_base")) == ["base_id=3"]
    assert not [n for n in os.listdir(f"{workdir}/running") if n.startswith("batch_id=")]
    want = deals.groupBy("caller_id").agg(
        F.count(F.lit(1)).alias("deal_rows"), F.sum("quantity").alias("units"), F.max("sold_at").alias("last_sold_at")
    )
    _same(S.read_upserts(spark, f"{workdir}/running", ["caller_id"]), want)


def test_csv_deal_files_keep_empty_strings_and_nulls(spark, workdir):
    import datetime as dt

    from salesdesk.sources import write_csv

    # Made-up deals: an empty company name, a missing one, and a quoted comma.
    when = dt.datetime(2024, 5, 1, 8, 30, 15, 123456)
    rows = [(1, "", "Netherlands", "Pen", 2, when), (2, None, "Belgium", "Ink, blue", None, when),
            (3, "Acme BV", None, "Pad", -1, when)]
    deals = spark.createDataFrame(rows, schemas.DEALS)
    landing = os.path.join(workdir, "landing")
    write_csv(deals.limit(1), os.path.join(landing, "a"))
    stream = S.read_deal_stream(spark, os.path.join(landing, "*"), fmt="csv")
    write_csv(deals, os.path.join(landing, "b"))
    S.run(S.land_deals(stream, f"{workdir}/landed", f"{workdir}/ckpt"))
    landed = spark.read.parquet(f"{workdir}/landed").select(*S.DEAL_COLUMNS)
    assert Counter(rows_of(landed)) == Counter(rows_of(deals.limit(1).unionByName(deals)))


def test_compacted_log_survives_a_restart(spark, tables, workdir):
    deals, _, _ = tables
    landing = os.path.join(workdir, "landing")
    quarter = F.ceil(F.month(utc_month("sold_at")) / 3)
    for quarters in ((1, 2), (3, 4)):
        for q in quarters:
            deals.where(quarter == q).repartition(1).write.mode("append").parquet(landing)
        stream = S.read_deal_stream(spark, landing, max_files_per_trigger=1)
        S.run(S.caller_running_totals(stream, f"{workdir}/running", f"{workdir}/ckpt", compact_every=2))
    # Each run folds its own two batches into a base; the second run leaves the first run's base.
    assert sorted(os.listdir(f"{workdir}/running/_base")) == ["base_id=1", "base_id=3"]
    want = deals.groupBy("caller_id").agg(
        F.count(F.lit(1)).alias("deal_rows"), F.sum("quantity").alias("units"), F.max("sold_at").alias("last_sold_at")
    )
    _same(S.read_upserts(spark, f"{workdir}/running", ["caller_id"]), want)


def test_silent_callers_are_reported_until_late_deals_disprove_it(spark, workdir):
    import datetime as dt

    # Made-up sale days: caller 1 pauses for exactly 30 days and then 31, caller 2 stops, 3 sells on.
    def land(*sales):
        rows = [(c, "A", "Belgium", "Pen", None, dt.datetime(2024, 1, 1, 12) + dt.timedelta(days=d)) for c, d in sales]
        spark.createDataFrame(rows, schemas.DEALS).coalesce(1).write.mode("append").parquet(f"{workdir}/landing")
        stream = S.read_deal_stream(spark, f"{workdir}/landing")
        S.run(S.silent_callers(stream, f"{workdir}/alerts", f"{workdir}/ckpt"))
        start = dt.date(2024, 1, 1)
        days = lambda row: (None if d is None else (d - start).days for d in row)
        return {(r[0], *days(r[1:])) for r in S.read_latest(spark, f"{workdir}/alerts").collect()}

    assert land((1, 0), (2, 0), (3, 29)) == set()
    # Day 30 is the thirtieth day without a sale of callers 1 and 2.
    assert land((3, 30)) == {(1, 0, 30, None), (2, 0, 30, None)}
    assert land((1, 31), (1, 61), (3, 62), (1, 31)) == {(1, 0, 30, 31), (2, 0, 30, None), (3, 30, 60, 62)}
    # Late deals withdraw an alert and move another.
    assert land((1, 15), (2, 20)) == {(2, 20, 50, None), (3, 30, 60, 62)}


def test_deliveries_match_whichever_stream_is_ahead(spark, odd_dir, workdir):
    deals, log = (spark.read.schema(schemas.TABLES[n]).parquet(f"{odd_dir}/{n}.parquet") for n in ("deals", "deal_arrivals"))
    half = F.pmod(F.xxhash64("sold_at"), F.lit(2)) == 0
    for now, logged in ((half, ~half), (~half, half)):
        deals.where(now).repartition(2).write.mode("append").parquet(f"{workdir}/deals")
        log.where(logged).repartition(2).write.mode("append").parquet(f"{workdir}/log")
        streams = [S.read_deal_stream(spark, f"{workdir}/{n}", max_files_per_trigger=1, schema=s) for n, s in (("deals", schemas.DEALS), ("log", schemas.DEAL_ARRIVALS))]
        S.run(S.match_deliveries(*streams, f"{workdir}/matched", f"{workdir}/ckpt", compact_every=3))
    want = Counter()
    first = {}
    for row in deals.where("sold_at >= '2024-10-01'").collect():
        want[tuple(row), "deal"] += 1
    for row in log.where("sold_at >= '2024-10-01'").collect():
        key = tuple(row)[:6]
        want[key, "log"] += 1
        first[key] = min(first.get(key, row.delivered_at), row.delivered_at)
    got = S.read_upserts(spark, f"{workdir}/matched", S.DEAL_COLUMNS).collect()
    assert len(got) == len({key for key, _ in want})
    assert all((r.deal_rows, r.log_rows, r.first_delivered_at) == (want[tuple(r)[:6], "deal"], want[tuple(r)[:6], "log"], first.get(tuple(r)[:6])) for r in got)


def test_dedup_keeps_its_state_off_the_heap(spark, workdir):
    provider = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(provider)
    spark.createDataFrame([], schemas.DEALS).write.parquet(f"{workdir}/landing")
    spark.sql("SELECT 1L, 'a', 'b', 'c', 2L, timestamp'2024-01-01'").toDF(*S.DEAL_COLUMNS).write.mode("append").parquet(f"{workdir}/landing")
    S.run(S.dedup_deals(S.read_deal_stream(spark, f"{workdir}/landing"), f"{workdir}/first", f"{workdir}/ckpt"))
    assert spark.conf.get(provider) == before
    with open(f"{workdir}/ckpt/offsets/0") as progress:
        assert "RocksDBStateStoreProvider" in progress.read()
