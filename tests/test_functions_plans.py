"""Column helpers against plain Python, and the shape of the physical plans."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from fractions import Fraction

import pytest

from salesdesk import schemas
from salesdesk.functions.expressions import (
    fold,
    percent,
    postcode_in,
    split_address_full,
    split_address_two_token,
    utc_date,
    utc_hour,
    utc_month,
    utc_weekday,
)
from salesdesk.plans import quality, reports


def round_half_away(x: Fraction) -> Decimal:
    """``x`` rounded to two places, halves away from zero, computed on exact fractions."""
    scaled = abs(x) * 100
    whole = int(scaled)
    if scaled - whole >= Fraction(1, 2):
        whole += 1
    sign = -1 if x < 0 else 1
    return (Decimal(sign * whole) / 100).quantize(Decimal("0.01"))


def test_percent_is_exact_half_up(spark):
    pairs = [(n, d) for d in range(1, 161) for n in range(0, d + 1, 3)]
    pairs += [(23, 160), (50, 64), (1, 3), (2, 3), (-1, 8), (1, -8), (-3, 400), (7, 7), (9, 4), (5, 0), (None, 4), (4, None)]
    pairs += [(123_456_789, 987_654_321), (10**12 + 7, 3 * 10**12)]
    df = spark.createDataFrame(pairs, "n long, d long")
    got = {(r.n, r.d): r.p for r in df.select("n", "d", percent("n", "d").alias("p")).collect()}
    for n, d in pairs:
        want = None if n is None or d in (None, 0) else round_half_away(Fraction(100 * n, d))
        assert got[(n, d)] == want, (n, d)


def test_utc_parts_ignore_the_session_time_zone(spark):
    stamps = [dt.datetime(2024, 3, 31, 23, 30, tzinfo=dt.timezone.utc), dt.datetime(2024, 1, 1, 0, 0, tzinfo=dt.timezone.utc),
              dt.datetime(2024, 12, 31, 23, 59, 59, 999999, tzinfo=dt.timezone.utc)]
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([(s,) for s in stamps], "t timestamp")
        rows = df.select(utc_date("t"), utc_month("t"), utc_hour("t"), utc_weekday("t")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    for s, (day, month, hour, weekday) in zip(stamps, rows):
        assert day == s.date() and month == s.date().replace(day=1) and hour == s.hour and weekday == s.isoweekday()


def test_address_rules(spark):
    # Made-up addresses of every shape.
    addresses = [
        "Kade 1, 1000 AA, Dorp",
        "2000 BB, Stad",
        " 9953 wd ,  Wierdorp ",
        "3000CC",
        "Lange Straat 5 1234 AB Dorp",
        "Weg 2,1234AB,Stad, Extra",
        "1234 AB",
        None,
        ", 1234 AB,",
    ]
    df = spark.createDataFrame([(a,) for a in addresses], "address string")
    city, postal = split_address_two_token("address")
    street, full_postal, full_city = split_address_full("address")
    rows = df.select("address", city, postal, street, full_postal, full_city, postcode_in("address")).collect()
    got = {r[0]: tuple(r[1:]) for r in rows}
    assert got["Kade 1, 1000 AA, Dorp"] == ("Kade 1", "1000 AA", "Kade 1", "1000 AA", "Dorp", "1000 AA")
    assert got["2000 BB, Stad"] == ("Stad", "2000 BB", None, "2000 BB", "Stad", "2000 BB")
    assert got[" 9953 wd ,  Wierdorp "] == ("Wierdorp", "9953 wd", None, None, None, "")
    assert got["3000CC"] == (None, None, None, "3000CC", None, "3000CC")
    assert got["Lange Straat 5 1234 AB Dorp"] == (None, None, None, None, None, "1234 AB")
    assert got["Weg 2,1234AB,Stad, Extra"] == ("Weg 2", "1234AB", "Weg 2", "1234AB", "Stad, Extra", "1234AB")
    assert got[None] == (None, None, None, None, None, None)
    assert got[", 1234 AB,"] == ("", "1234 AB", "", "1234 AB", "", "1234 AB")


def test_fold_trims_unicode_space_and_lowers(spark):
    df = spark.createDataFrame([("  Netherlands\t",), ("NL",), (None,)], "c string")
    assert [r[0] for r in df.select(fold("c")).collect()] == ["netherlands", "nl", None]


def test_lenient_typing_rule(spark):
    # Made-up text counts, some of them junk.
    raw = spark.createDataFrame(
        [("1", "IT", " 7", "+3"), ("2", "HR", "1.5", "12.0"), ("3", None, "", "-"), ("4", "IT", "-4", "99999999999999999999")],
        "id string, area string, calls_made string, calls_successful string",
    )
    rows = sorted(tuple(r) for r in quality.type_activity(raw).collect())
    assert rows == [(1, "IT", 7, 3), (2, "HR", None, None), (3, None, None, None), (4, "IT", -4, None)]
    with pytest.raises(Exception):
        schemas.conform(raw, schemas.ACTIVITY).collect()


# --------------------------------------------------------------------------------------------
# Plans


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_country_filter_reaches_the_scan(spark, small_dir):
    plan = _plan(reports.top_products_netherlands_report(spark, small_dir))
    deals_scan = next(line for line in plan.splitlines() if "deals.parquet" in line)
    assert "EqualTo(country,Netherlands)" in deals_scan.split("PushedFilters:")[1]


def test_deals_are_aggregated_before_the_join(spark, small_dir):
    plan = reports.top_products_netherlands_report(spark, small_dir)._jdf.queryExecution().sparkPlan().toString()
    # The deal scan feeds a partial aggregate, not the join.
    scan_at = plan.index("FileScan parquet [caller_id")
    assert "HashAggregate(keys=[caller_id" in plan[:scan_at]


def test_client_extract_never_reads_card_numbers(spark, small_dir):
    plan = _plan(reports.client_data_report(spark, small_dir))
    assert "cc_n" not in plan and "first_name" not in plan


def test_returns_are_looked_up_by_numbers_not_texts(spark):
    from salesdesk.plans.accounts import returns

    # Invented deals: a return of two units, and sales of three units before it and of one unit in between.
    deals = spark.createDataFrame(
        [(1, "A", "France", "Pen", 3, 10), (2, "A", "France", "Pen", 1, 20), (3, "A", None, "Pen", -2, 30), (3, None, None, "Pen", -2, 30)],
        "caller_id long, company string, country string, product_sold string, quantity long, at long",
    ).selectExpr("caller_id", "company", "country", "product_sold", "quantity", "timestamp_seconds(at) sold_at")
    found = returns(deals)
    assert {(r.company, r.seller_id, r.sale_quantity) for r in found.collect()} == {("A", 1, 3), (None, None, None)}
    # Each sale becomes several rows here, which must stay short.
    several = [line for line in found._jdf.queryExecution().sparkPlan().toString().splitlines() if "Generate explode" in line]
    assert several and not any("company" in line or "country" in line for line in several)


def test_rows_are_dealt_out_before_copies_are_counted(spark):
    from salesdesk.plans.quality import repeated_rows

    rows = spark.range(100).selectExpr("id % 99 id")
    counted = repeated_rows(rows)
    assert [(r.id, r.copies) for r in counted.collect()] == [(0, 2)]
    assert "RepartitionByExpression" in counted._jdf.queryExecution().optimizedPlan().toString()
