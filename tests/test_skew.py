"""Hot keys: one caller holding a third of all deal rows, and one employee id repeated hundreds
of times in both activity and staff.  Results stay exact, raw-row joins split the hot partition,
and sums over (activity, staff) pairs are taken without forming the pairs."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from salesdesk.plans import accounts, quality, reports, steps
from tests.oracle import assert_matches

TABLES = ("activity", "staff", "deals", "traders", "financials")


@pytest.fixture(scope="module")
def skewed_dir(spark, odd_dir, tmp_path_factory):
    """The odd tables, with every third deal reassigned to one known caller."""
    folder = str(tmp_path_factory.mktemp("skewed"))
    for name in TABLES:
        if name != "deals":
            spark.read.parquet(f"{odd_dir}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    deals = spark.read.parquet(f"{odd_dir}/deals.parquet")
    hot = spark.read.parquet(f"{odd_dir}/activity.parquet").agg(F.min("id")).first()[0]
    pick = F.pmod(F.xxhash64(*[F.col(c) for c in deals.columns]), F.lit(3)) == 0
    deals.withColumn("caller_id", F.when(pick, F.lit(hot)).otherwise(F.col("caller_id"))).repartition(16).write.parquet(
        f"{folder}/deals.parquet"
    )
    return folder


@pytest.fixture()
def sort_merge_with_skew_splits(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1024",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1024",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        # Many small scan tasks, since a skewed partition is split along map outputs.
        "spark.sql.files.maxPartitionBytes": "65536",
        "spark.sql.files.openCostInBytes": "1024",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def unusable_deals(spark, folder):
    deals, activity = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("deals", "activity"))
    return quality.split_deals(deals, activity)[1]


def test_raw_row_joins_split_the_hot_caller(spark, skewed_dir, sort_merge_with_skew_splits):
    for build, sql in [
        (unusable_deals, quality.DEALS_QUARANTINE_SQL),
        (steps.deals_with_seller, steps.DEALS_WITH_SELLER_SQL),
    ]:
        df = build(spark, skewed_dir)
        assert_matches(df, skewed_dir, sql)
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin(skew=true)" in plan, build.__name__


def test_deal_sums_stay_exact_under_skew(spark, skewed_dir, sort_merge_with_skew_splits):
    for build, sql in [
        (reports.top_products_netherlands_report, reports.TOP_PRODUCTS_SQL),
        (reports.best_salesperson_report, reports.BEST_SALESPERSON_SQL),
        (quality.orphan_deal_callers, quality.ORPHAN_CALLERS_SQL),
    ]:
        assert_matches(build(spark, skewed_dir), skewed_dir, sql)


def test_timelines_of_a_hot_company_are_cut_into_days(spark, odd_dir, tmp_path, sort_merge_with_skew_splits):
    deals = spark.read.parquet(f"{odd_dir}/deals.parquet")
    pick = F.pmod(F.xxhash64(*deals.columns), F.lit(3)) == 0
    hot = deals.limit(6_000).withColumns({"company": F.when(pick, "Hot").otherwise(F.col("company")), "product_sold": F.when(pick, "Pen").otherwise(F.col("product_sold"))})
    hot.write.parquet(f"{tmp_path}/deals.parquet")
    for build, sql in [
        (accounts.account_handovers, accounts.HANDOVERS_SQL),
        (accounts.overlapping_accounts, accounts.OVERLAPS_SQL),
        (accounts.returned_sales, accounts.RETURNED_SALES_SQL),
    ]:
        assert_matches(build(spark, str(tmp_path)), str(tmp_path), sql)


@pytest.fixture(scope="module")
def shared_totals_dir(spark, tmp_path_factory):
    """Made-up deals: one caller has a third of them, many have equal units or share a moment, some come
    twice; some have no caller, units, texts or staff row, and some are returns."""
    folder = str(tmp_path_factory.mktemp("totals"))
    number = F.col("id")
    deals = spark.range(12_000).select(
        F.when(number % 997 != 0, F.when(number % 3 == 0, 7).otherwise(number % 900)).cast("long").alias("caller_id"),
        F.when(number % 11 != 0, F.concat(F.lit("Company "), (number % 13).cast("string"))).alias("company"),
        F.when(number % 17 != 0, F.lit("Belgium")).alias("country"), F.lit("Pen").alias("product_sold"),
        F.when(number % 19 != 0, F.pmod(F.xxhash64("id"), F.lit(6)) - 1).alias("quantity"),
        F.timestamp_seconds(F.lit(1_700_000_000) + F.floor(number / 900) * 40_000).alias("sold_at"),
    )
    deals.union(deals.where("quantity % 5 = 0")).write.parquet(f"{folder}/deals.parquet")
    staff = spark.range(800).select("id", (F.col("id") * 101.37 - 900).cast("decimal(18,2)").alias("sales_amount"))
    staff = staff.union(staff.where("id % 4 = 0").withColumn("sales_amount", F.lit(None).cast("decimal(18,2)")))
    staff.selectExpr("id", "'Ada' AS name", "'' AS address", "sales_amount").write.parquet(f"{folder}/staff.parquet")
    return folder


def test_cents_go_to_the_largest_parts_then_the_earliest_deals(spark, shared_totals_dir, sort_merge_with_skew_splits):
    assert_matches(accounts.deal_amounts(spark, shared_totals_dir), shared_totals_dir, accounts.DEAL_AMOUNTS_SQL)


def test_whole_deals_are_shuffled_once_to_share_out_totals(spark, shared_totals_dir):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # Only the few moments with too few cents are small enough to be sent to every task.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "6000")
    try:
        plan = accounts.deal_amounts(spark, shared_totals_dir)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plan.count("SortMergeJoin") == 1 and plan.count("BroadcastHashJoin") == 1, plan


def test_skewed_fixture_has_a_hot_caller(spark, skewed_dir):
    deals = spark.read.parquet(f"{skewed_dir}/deals.parquet")
    top = deals.groupBy("caller_id").count().orderBy(F.desc("count")).first()["count"]
    assert top >= deals.count() / 4
    assert os.path.isdir(f"{skewed_dir}/staff.parquet")


@pytest.fixture(scope="module")
def repeated_id_dir(spark, odd_dir, tmp_path_factory):
    """The odd tables plus 400 activity rows and 400 staff rows of one extra employee id."""
    folder = str(tmp_path_factory.mktemp("repeated"))
    for name in TABLES:
        df = spark.read.parquet(f"{odd_dir}/{name}.parquet")
        copies = spark.range(400).withColumnRenamed("id", "k")
        if name == "activity":
            df = df.unionByName(
                copies.select(
                    F.lit(10**9).alias("id"), F.lit("IT").alias("area"), (F.col("k") % 50 + 1).alias("calls_made"),
                    (F.col("k") % 7).alias("calls_successful"),
                )
            )
        if name == "staff":
            df = df.unionByName(
                copies.select(
                    F.lit(10**9).alias("id"), F.lit("Repeated Person").alias("name"), F.lit("Kade 1, 1000 AA, Dorp").alias("address"),
                    (F.col("k") * 10 + F.lit(200000.25)).cast("decimal(18,2)").alias("sales_amount"),
                )
            )
        df.write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_quartiles_weight_repeated_ids_without_pairs(spark, repeated_id_dir):
    import math
    from collections import defaultdict

    from salesdesk.plans import insights

    a = spark.read.parquet(f"{repeated_id_dir}/activity.parquet")
    s = spark.read.parquet(f"{repeated_id_dir}/staff.parquet")
    groups = defaultdict(list)
    for area, amount in a.join(s, "id").where("sales_amount IS NOT NULL").select("area", "sales_amount").collect():
        groups[area].append(amount)
    got = {r.area: r for r in insights.approx_sales_amount_quartiles(spark, repeated_id_dir).collect()}
    assert set(got) == set(groups)
    for area, values in groups.items():
        values.sort()
        n = len(values)
        assert got[area].n == n
        for q, name in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75")]:
            exact = math.ceil(q * n)
            positions = [i + 1 for i, v in enumerate(values) if v == getattr(got[area], name)]
            assert positions and min(abs(p - exact) for p in positions + [positions[0]]) <= 0.01 * n or (
                positions[0] <= exact <= positions[-1]
            ), (area, name)
