"""Reports on a handful of invented rows that pin their rules: numeric order, exact rounding,
strict thresholds, ties, address shapes, per-deal totals, namesakes and unknown callers."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import Row

from salesdesk import schemas
from salesdesk.plans import reports as R

# Invented employees, calls and deals for these tests.
ACTIVITY_ROWS = [
    (1, "IT", 64, 50),
    (2, "IT", 4, 3),
    (3, "IT", 10, 9),
    (4, "IT", 10, 8),
    (5, "IT", 5, 4),
    (6, "IT", 20, 20),
    (7, "Marketing", 160, 23),
    (10, "Marketing", 0, 0),
    (11, "Marketing", 0, 0),
    (12, "Marketing", 0, 0),
    (20, "HR", 0, 0),
    (30, "Games", 9, 9),
]
STAFF_ROWS = [
    (1, "Ada", None, Decimal("100000.00")),
    (2, "Bo", None, Decimal("200000.00")),
    (3, "Cy", None, Decimal("9000.00")),
    (4, "Di", None, Decimal("500.00")),
    (5, "Ed", None, Decimal("500.00")),
    (6, "Cy", None, Decimal("100.00")),
    (7, "Gus", "Kade 1, 1000 AA, Dorp", Decimal("10.00")),
    (10, "Hal", "2000 BB, Stad", Decimal("20.00")),
    (11, "Io", "3000CC", Decimal("30.00")),
    (12, "Jo", None, None),
    (20, "Kit", None, Decimal("40.00")),
]
DEAL_ROWS = [
    (1, "A", "Netherlands", "Pen", 5),
    (1, "A", "Netherlands", "Pen", 5),
    (2, "B", "Netherlands", "Ink", 10),
    (3, "C", "Netherlands", "Pad", 7),
    (4, "D", "Netherlands", "Cap", 1),
    (3, "E", "Belgium", "Pen", 99),
    (6, "F", "Belgium", "Pen", 1),
    (99, "G", "Germany", "Pen", 1),
]


@pytest.fixture(scope="module")
def tables(spark):
    import datetime as dt

    activity = spark.createDataFrame(ACTIVITY_ROWS, schemas.ACTIVITY)
    staff = spark.createDataFrame(STAFF_ROWS, schemas.STAFF)
    when = dt.datetime(2024, 3, 1, 12, 0)
    deals = spark.createDataFrame([(*r, when) for r in DEAL_ROWS], schemas.DEALS)
    return activity, staff, deals


def test_top_sellers_sort_amounts_as_numbers(tables):
    activity, staff, _ = tables
    ids = [r.id for r in R.department_top_sellers(activity, staff).collect()]
    assert ids == [2, 1, 3, 4, 5, 6]


def test_top_sellers_cut_at_k(tables):
    activity, staff, _ = tables
    assert [r.id for r in R.department_top_sellers(activity, staff, k=2).collect()] == [2, 1]


def test_mailing_list_reads_every_address_shape(tables):
    activity, staff, _ = tables
    rows = [tuple(r) for r in R.mailing_list(activity, staff).collect()]
    assert rows == [("Gus", "Kade 1", "1000 AA"), ("Hal", "Stad", "2000 BB"), ("Io", None, None), ("Jo", None, None)]


def test_department_breakdown_is_exact(tables):
    activity, staff, _ = tables
    got = {r.area: tuple(r)[1:] for r in R.department_breakdown(activity, staff).collect()}
    assert got == {
        "HR": (Decimal("40.00"), 0, 0, None),
        "IT": (Decimal("310100.00"), 113, 94, Decimal("83.19")),
        "Marketing": (Decimal("60.00"), 160, 23, Decimal("14.38")),
    }


def test_top_performers_threshold_is_strict_and_ties_are_kept(tables):
    activity, staff, _ = tables
    rows = [tuple(r) for r in R.top_performers(activity, staff).collect()]
    assert rows[:2] == [("Ada", "IT", Decimal("100000.00"), Decimal("78.13")), ("Cy", "IT", Decimal("9000.00"), Decimal("90.00"))]
    assert sorted(rows[2:]) == [("Di", "IT", Decimal("500.00"), Decimal("80.00")), ("Ed", "IT", Decimal("500.00"), Decimal("80.00"))]


def test_top_products_rank_leaves_a_gap_after_a_tie(tables):
    activity, _, deals = tables
    rows = sorted(tuple(r) for r in R.top_products(deals, activity).collect())
    assert rows == [("IT", "Ink", 10, 1), ("IT", "Pad", 7, 3), ("IT", "Pen", 10, 1)]


def test_best_salesperson_counts_the_amount_per_deal_and_merges_namesakes(tables):
    _, staff, deals = tables
    rows = sorted(tuple(r) for r in R.best_salesperson(deals, staff).collect())
    assert rows == [
        ("Belgium", "Cy", Decimal("9100.00"), 1),
        ("Netherlands", "Ada", Decimal("200000.00"), 1),
        ("Netherlands", "Bo", Decimal("200000.00"), 1),
    ]


def test_best_salesperson_by_employee_keeps_namesakes_apart(tables):
    _, staff, deals = tables
    rows = sorted(tuple(r) for r in R.best_salesperson(deals, staff, by_id=True).collect())
    assert ("Belgium", 3, "Cy", Decimal("9000.00"), 1) in rows


# --------------------------------------------------------------------------------------------
# Client extract (the filter-and-rename step and the personal-column guard)


def _clients(spark, countries):
    # Made-up clients with invented e-mail addresses.
    rows = [(i, "Name", "Surname", f"c{i}@example.test", c) for i, c in enumerate(countries, 1)]
    return spark.createDataFrame(rows, schemas.TRADERS)


@pytest.mark.parametrize(
    "countries, kept",
    [(None, [11, 12, 12]), (["France"], [14]), (["netherlands"], [15]), ([], [])],
)
def test_filter_data_matches_countries_exactly(spark, countries, kept):
    # Repeated ids stay; null, other case and surrounding spaces match only when asked for.
    seen = ["Netherlands", "United Kingdom", "United Kingdom", None, "France", "netherlands", " Netherlands"]
    ids = [11, 12, 12, 13, 14, 15, 16]
    rows = [(c, i, f"wallet-{k}", None) for k, (i, c) in enumerate(zip(ids, seen))]
    df = spark.createDataFrame(rows, "country string, id long, btc_a string, cc_t string")
    out = R.filter_data(df) if countries is None else R.filter_data(df, countries)
    assert sorted(r.client_identifier for r in out.collect()) == kept
    assert set(out.columns) == {"client_identifier", "country", "bitcoin_address", "credit_card_type"}


def test_client_extract_drops_personal_columns(spark):
    traders = _clients(spark, ["United Kingdom", "Netherlands", "France", None, "netherlands"])
    financials = spark.createDataFrame([(i, f"1btc{i}", "visa", "4111111111111111") for i in range(1, 6)], schemas.FINANCIALS)
    out = R.client_extract(traders, financials)
    assert out.columns == ["client_identifier", "email", "country", "bitcoin_address", "credit_card_type"]
    assert sorted(r.client_identifier for r in out.collect()) == [1, 2]
    folded = R.client_extract(traders, financials, folded=True)
    assert sorted(r.client_identifier for r in folded.collect()) == [1, 2, 5]
    assert R.client_extract(traders, financials, countries=[]).isEmpty()


def test_client_extract_refuses_a_missing_personal_column(spark):
    traders = _clients(spark, ["Netherlands"]).withColumnRenamed("last_name", "surname")
    financials = spark.createDataFrame([(1, "1btc", "visa", "4111")], schemas.FINANCIALS)
    with pytest.raises(ValueError):
        R.client_extract(traders, financials)


def test_rename_columns_swaps_at_once(spark):
    df = spark.createDataFrame([Row(a=1, b=2)])
    assert R.rename_columns(df, {"a": "b", "b": "a"}).columns == ["b", "a"]
    with pytest.raises(ValueError):
        R.rename_columns(df, {"a": "b"})
