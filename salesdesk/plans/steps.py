"""The building blocks of the reports, each runnable by itself over a folder of tables.

Every function takes ``(spark, folder)`` and returns one step of a report applied to the whole
input: a projection, a filter, a join, a grouped sum, a ranking, a sort or a column derivation.
They are useful to inspect an intermediate result of a report on real data, and each has
reference SQL next to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesdesk.functions.expressions import percent
from salesdesk.operators.ranking import rank_within, top_k
from salesdesk.plans.reports import (
    CLIENT_RENAMES,
    DEFAULT_CLIENT_COUNTRIES,
    drop_sensitive,
    filter_data,
    keep_values,
    rename_columns,
    units_by_area,
    with_success_rate,
)
from salesdesk.plans.sql import pct_sql
from salesdesk.sources.tables import read_tables


def sold_products(spark: SparkSession, folder: str) -> DataFrame:
    """Deals projected to who sold what and how many."""
    (deals,) = read_tables(spark, folder, "deals")
    return deals.select("caller_id", "product_sold", "quantity")


SOLD_PRODUCTS_SQL = "SELECT caller_id, product_sold, quantity FROM deals"


def clients_without_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Clients joined to their payment rows with names and card numbers removed."""
    traders, financials = read_tables(spark, folder, "traders", "financials")
    return drop_sensitive(traders.join(financials, "id"))


CLIENTS_WITHOUT_PERSONAL_DATA_SQL = """
SELECT t.id, t.email, t.country, f.btc_a, f.cc_t FROM traders t JOIN financials f ON t.id = f.id
"""


def payment_details_renamed(spark: SparkSession, folder: str) -> DataFrame:
    """Payment rows under business column names (card number excluded)."""
    (financials,) = read_tables(spark, folder, "financials")
    return rename_columns(financials.drop("cc_n"), CLIENT_RENAMES)


PAYMENT_DETAILS_RENAMED_SQL = (
    "SELECT id AS client_identifier, btc_a AS bitcoin_address, cc_t AS credit_card_type FROM financials"
)


def activity_with_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Every activity row with its rounded success percentage added."""
    (activity,) = read_tables(spark, folder, "activity")
    return with_success_rate(activity)


ACTIVITY_WITH_RATE_SQL = f"SELECT *, {pct_sql('calls_successful', 'calls_made')} AS success_rate FROM activity"


def it_employees(spark: SparkSession, folder: str) -> DataFrame:
    """Activity rows of the IT department, matched exactly."""
    (activity,) = read_tables(spark, folder, "activity")
    return keep_values(activity, "area", ["IT"])


IT_EMPLOYEES_SQL = "SELECT * FROM activity WHERE area = 'IT'"


def clients_of_extract_countries(spark: SparkSession, folder: str) -> DataFrame:
    """Clients whose country is one of the client extract's countries, matched exactly."""
    (traders,) = read_tables(spark, folder, "traders")
    return keep_values(traders, "country", DEFAULT_CLIENT_COUNTRIES)


CLIENTS_OF_EXTRACT_COUNTRIES_SQL = "SELECT * FROM traders WHERE country IN ('United Kingdom', 'Netherlands')"


def bonus_candidates(spark: SparkSession, folder: str, min_rate: float = 75) -> DataFrame:
    """Activity rows whose rounded success percentage is strictly over ``min_rate``."""
    (activity,) = read_tables(spark, folder, "activity")
    return with_success_rate(activity).where(F.col("success_rate") > F.lit(min_rate))


BONUS_CANDIDATES_SQL = f"SELECT * FROM ({ACTIVITY_WITH_RATE_SQL}) WHERE success_rate > 75"


def extract_payment_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Payment-enriched clients filtered to the extract's countries and renamed, as one step."""
    traders, financials = read_tables(spark, folder, "traders", "financials")
    joined = traders.join(financials, "id").select("id", "country", "btc_a", "cc_t")
    return filter_data(joined)


EXTRACT_PAYMENT_ROWS_SQL = """
SELECT t.id AS client_identifier, t.country, f.btc_a AS bitcoin_address, f.cc_t AS credit_card_type
FROM traders t JOIN financials f ON t.id = f.id WHERE t.country IN ('United Kingdom', 'Netherlands')
"""


def employees(spark: SparkSession, folder: str) -> DataFrame:
    """Activity joined to staff on the shared id, the key kept once."""
    activity, staff = read_tables(spark, folder, "activity", "staff")
    return activity.join(staff, "id")


EMPLOYEES_SQL = "SELECT a.*, s.name, s.address, s.sales_amount FROM activity a JOIN staff s ON a.id = s.id"


def deals_with_seller(spark: SparkSession, folder: str) -> DataFrame:
    """Every deal joined to its caller's staff rows; both keys kept."""
    deals, staff = read_tables(spark, folder, "deals", "staff")
    return deals.join(staff, deals["caller_id"] == staff["id"])


DEALS_WITH_SELLER_SQL = "SELECT d.*, s.* FROM deals d JOIN staff s ON d.caller_id = s.id"


def units_by_country_product(spark: SparkSession, folder: str) -> DataFrame:
    """Summed quantity per (country, product)."""
    (deals,) = read_tables(spark, folder, "deals")
    return deals.groupBy("country", "product_sold").agg(F.sum("quantity").alias("total_quantity"))


UNITS_BY_COUNTRY_PRODUCT_SQL = """
SELECT country, product_sold, CAST(sum(quantity) AS BIGINT) AS total_quantity FROM deals GROUP BY 1, 2
"""


def department_call_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per area of activity: summed calls made and successful, and the pooled success rate."""
    (activity,) = read_tables(spark, folder, "activity")
    totals = activity.groupBy("area").agg(
        F.sum("calls_made").alias("calls_made"), F.sum("calls_successful").alias("calls_successful")
    )
    return totals.withColumn("success_percentage", percent("calls_successful", "calls_made"))


DEPARTMENT_CALL_TOTALS_SQL = f"""
SELECT area, CAST(sum(calls_made) AS BIGINT) AS calls_made, CAST(sum(calls_successful) AS BIGINT) AS calls_successful,
  {pct_sql('sum(calls_successful)', 'sum(calls_made)')} AS success_percentage
FROM activity GROUP BY area
"""


def product_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Every (area, product) with its units over all countries and its rank within the area
    (descending, ties shared, gaps after ties), without a cut."""
    deals, activity = read_tables(spark, folder, "deals", "activity")
    units = units_by_area(deals, activity, ["product_sold"]).select("area", "product_sold", "units")
    return rank_within(units, ["area"], "units")


PRODUCT_RANKS_SQL = """
WITH u AS (SELECT a.area, d.product_sold, CAST(sum(d.quantity) AS BIGINT) AS units
  FROM deals d JOIN activity a ON a.id = d.caller_id GROUP BY 1, 2)
SELECT *, CAST(rank() OVER (PARTITION BY area ORDER BY units DESC NULLS LAST) AS INTEGER) AS rank FROM u
"""


def staff_by_amount(spark: SparkSession, folder: str) -> DataFrame:
    """All staff rows sorted by sales amount, largest first (nulls last), then id."""
    (staff,) = read_tables(spark, folder, "staff")
    return staff.orderBy(F.col("sales_amount").desc_nulls_last(), "id")


STAFF_BY_AMOUNT_SQL = "SELECT * FROM staff ORDER BY sales_amount DESC NULLS LAST, id"


def highest_amounts(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The ``k`` staff rows with the largest sales amounts (ties cut by id)."""
    (staff,) = read_tables(spark, folder, "staff")
    return top_k(staff, [F.col("sales_amount").desc_nulls_last(), F.col("id").asc()], k)


HIGHEST_AMOUNTS_SQL = "SELECT * FROM staff ORDER BY sales_amount DESC NULLS LAST, id LIMIT 100"


def address_first_piece(spark: SparkSession, folder: str) -> DataFrame:
    """Each staff address with its first and second comma-separated pieces, untrimmed."""
    (staff,) = read_tables(spark, folder, "staff")
    pieces = F.split("address", ",")
    return staff.select("id", "address", F.get(pieces, 0).alias("piece_1"), F.get(pieces, 1).alias("piece_2"))


ADDRESS_FIRST_PIECE_SQL = """
SELECT id, address, string_split(address, ',')[1] AS piece_1, string_split(address, ',')[2] AS piece_2 FROM staff
"""
