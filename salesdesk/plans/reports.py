"""The seven batch reports: six telesales reports and the client extract.

Every report is a lazy function of its input DataFrames.  Joins follow the reports' rule: every
row of one side meets every row of the other with the same key, so repeated rows multiply and
unmatched keys drop out.  Where a report sums deals per employee group, the deals are first
summed per caller (see :mod:`salesdesk.operators.keys`), which keeps the largest table's shuffle
proportional to callers, not deal rows, and takes the heat out of a caller with a third of the
rows.

Each ``*_SQL`` constant states the same result in DuckDB SQL over views named after the tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesdesk.functions.expressions import fold, percent, split_address_two_token
from salesdesk.operators.keys import with_copies
from salesdesk.operators.ranking import best_per_group, number_within, top_k, top_per_group
from salesdesk.plans.sql import pct_sql
from salesdesk.sources.tables import read_tables

# Personal columns the client extract must never publish.
PERSONAL_COLUMNS = ("first_name", "last_name", "cc_n")

# Business names of the client extract's key and payment columns.
CLIENT_RENAMES = {"id": "client_identifier", "btc_a": "bitcoin_address", "cc_t": "credit_card_type"}

DEFAULT_CLIENT_COUNTRIES = ("United Kingdom", "Netherlands")


# --------------------------------------------------------------------------------------------
# Department's top sellers


def seller_order() -> list:
    """Largest sales amount first (nulls last), then ascending id."""
    return [F.col("sales_amount").desc_nulls_last(), F.col("id").asc()]


def candidate_pairs(activity: DataFrame, staff: DataFrame, k: int, by: Sequence[str] = ("id",)) -> DataFrame:
    """Activity-staff pairs that can reach the first ``k`` by sales amount, without the rest.

    Pairs of one staff row with several activity rows of its id tie completely, and a staff row
    below its id's ``k`` largest amounts cannot reach the first ``k``; so each id keeps its ``k``
    largest staff rows and any ``k`` activity rows (per ``by``) before the join.  An id repeated
    on both sides then yields at most ``k * k`` pairs, not the product of its rows.
    """
    some = number_within(activity, list(by), [F.col("calls_made").desc_nulls_last()], k, "_n").drop("_n")
    best = number_within(staff, ["id"], [F.col("sales_amount").desc_nulls_last()], k, "_n").drop("_n")
    return some.join(best, "id")


def department_top_sellers(activity: DataFrame, staff: DataFrame, area: str = "IT", k: int = 100) -> DataFrame:
    """The ``k`` employees of ``area`` with the largest sales amounts (numeric order, nulls last,
    then ascending id so reruns agree), with their activity and staff columns."""
    joined = candidate_pairs(activity.where(F.col("area") == F.lit(area)), staff, k)
    return top_k(joined, seller_order(), k).select(
        "id", "area", "calls_made", "calls_successful", "name", "address", "sales_amount"
    )


def it_data_report(spark: SparkSession, folder: str) -> DataFrame:
    activity, staff = read_tables(spark, folder, "activity", "staff")
    return department_top_sellers(activity, staff)


IT_DATA_SQL = """
SELECT a.id, a.area, a.calls_made, a.calls_successful, s.name, s.address, s.sales_amount
FROM activity a JOIN staff s ON a.id = s.id
WHERE a.area = 'IT'
ORDER BY s.sales_amount DESC NULLS LAST, a.id
LIMIT 100
"""


# --------------------------------------------------------------------------------------------
# Mailing list


def mailing_list(activity: DataFrame, staff: DataFrame, area: str = "Marketing") -> DataFrame:
    """Names of ``area``'s employees with ``city`` and ``postal_code`` split from the address by
    the two-piece rule, ordered by employee id."""
    joined = activity.where(F.col("area") == F.lit(area)).join(staff, "id")
    city, postal_code = split_address_two_token("address")
    return joined.orderBy("id").select("name", city.alias("city"), postal_code.alias("postal_code"))


def marketing_address_report(spark: SparkSession, folder: str) -> DataFrame:
    activity, staff = read_tables(spark, folder, "activity", "staff")
    return mailing_list(activity, staff)


_T1 = "string_split(s.address, ',')[1]"
_T2 = "string_split(s.address, ',')[2]"
_T2_HAS_CODE = f"regexp_matches({_T2}, '[0-9]{{4}}\\s?[A-Z]{{2}}')"
MAILING_SQL_PARTS = {
    "city": f"CASE WHEN {_T2} IS NULL THEN NULL WHEN {_T2_HAS_CODE} THEN trim({_T1}, ' ') ELSE trim({_T2}, ' ') END",
    "postal_code": f"CASE WHEN {_T2} IS NULL THEN NULL WHEN {_T2_HAS_CODE} THEN trim({_T2}, ' ') ELSE trim({_T1}, ' ') END",
}

MARKETING_ADDRESS_SQL = f"""
SELECT s.name, {MAILING_SQL_PARTS['city']} AS city, {MAILING_SQL_PARTS['postal_code']} AS postal_code
FROM activity a JOIN staff s ON a.id = s.id
WHERE a.area = 'Marketing'
ORDER BY a.id
"""


# --------------------------------------------------------------------------------------------
# Department breakdown


def staff_amounts(staff: DataFrame) -> DataFrame:
    """``(id, _s_rows, _amount)``: staff rows per id and their summed sales amount."""
    return staff.groupBy("id").agg(F.count(F.lit(1)).alias("_s_rows"), F.sum("sales_amount").alias("_amount"))


def department_breakdown(activity: DataFrame, staff: DataFrame) -> DataFrame:
    """Per area: summed sales amount, summed calls made and successful, and the pooled success
    percentage ``100 * sum(successful) / sum(made)`` (not a mean of per-employee rates).

    The sums run over every (activity row, staff row) pair with the same id, but no pair is
    formed: each side is summed per id first and the sums are multiplied by the other side's
    row count, so an id repeated many times on both sides costs one row, not their product.
    """
    calls = activity.groupBy("id", "area").agg(
        F.count(F.lit(1)).alias("_a_rows"),
        F.sum("calls_made").alias("_made"),
        F.sum("calls_successful").alias("_won"),
    )
    joined = calls.join(staff_amounts(staff), "id")
    totals = joined.groupBy("area").agg(
        F.sum(F.col("_amount") * F.col("_a_rows")).cast("decimal(38,2)").alias("total"),
        F.sum(F.col("_made") * F.col("_s_rows")).alias("total_calls_made"),
        F.sum(F.col("_won") * F.col("_s_rows")).alias("total_calls_successful"),
    )
    return totals.withColumn("success_percentage", percent("total_calls_successful", "total_calls_made"))


def department_breakdown_report(spark: SparkSession, folder: str) -> DataFrame:
    activity, staff = read_tables(spark, folder, "activity", "staff")
    return department_breakdown(activity, staff)


def _breakdown_sql(activity: str, staff: str) -> str:
    return f"""
SELECT area, CAST(sum(sales_amount) AS DECIMAL(38,2)) AS total,
  CAST(sum(calls_made) AS BIGINT) AS total_calls_made,
  CAST(sum(calls_successful) AS BIGINT) AS total_calls_successful,
  {pct_sql('sum(calls_successful)', 'sum(calls_made)')} AS success_percentage
FROM {activity} a JOIN {staff} s ON a.id = s.id
GROUP BY area
"""


DEPARTMENT_BREAKDOWN_SQL = _breakdown_sql("activity", "staff")


# --------------------------------------------------------------------------------------------
# Top performers


def with_success_rate(activity: DataFrame, name: str = "success_rate") -> DataFrame:
    """Add the rounded success percentage of each activity row (null for zero or missing calls)."""
    return activity.withColumn(name, percent("calls_successful", "calls_made"))


def top_performers(activity: DataFrame, staff: DataFrame, min_rate: float = 75, n: int = 3) -> DataFrame:
    """Among employees whose rounded success rate is strictly over ``min_rate``, the ``n``
    largest sales amounts per area, ties kept, ordered by area and rank.

    The rate only qualifies an employee; the sales amount ranks them.
    """
    qualified = with_success_rate(activity).where(F.col("success_rate") > F.lit(min_rate))
    joined = qualified.join(staff, "id")
    ranked = top_per_group(joined, ["area"], "sales_amount", n)
    return ranked.orderBy("area", "rank").select("name", "area", "sales_amount", "success_rate")


def top_performers_report(spark: SparkSession, folder: str) -> DataFrame:
    activity, staff = read_tables(spark, folder, "activity", "staff")
    return top_performers(activity, staff)


TOP_PERFORMERS_SQL = f"""
WITH q AS (
  SELECT *, {pct_sql('calls_successful', 'calls_made')} AS success_rate FROM activity
), j AS (
  SELECT s.name, q.area, s.sales_amount, q.success_rate,
    rank() OVER (PARTITION BY q.area ORDER BY s.sales_amount DESC NULLS LAST) AS r
  FROM q JOIN staff s ON q.id = s.id
  WHERE q.success_rate > 75
)
SELECT name, area, sales_amount, success_rate FROM j WHERE r <= 3 ORDER BY area, r
"""


def top_rates(activity: DataFrame, staff: DataFrame, min_rate: float = 75, n: int = 3) -> DataFrame:
    """Per area, the ``n`` best rounded success rates over ``min_rate`` (strict), ties kept, with
    the employee's sales amount alongside: the rate-ranked form of :func:`top_performers`."""
    qualified = with_success_rate(activity).where(F.col("success_rate") > F.lit(min_rate))
    joined = qualified.join(staff, "id")
    ranked = top_per_group(joined, ["area"], "success_rate", n)
    return ranked.select("name", "area", "sales_amount", "success_rate", "rank")


def top_performers_by_rate(spark: SparkSession, folder: str) -> DataFrame:
    activity, staff = read_tables(spark, folder, "activity", "staff")
    return top_rates(activity, staff)


TOP_RATES_SQL = f"""
WITH q AS (
  SELECT *, {pct_sql('calls_successful', 'calls_made')} AS success_rate FROM activity
), j AS (
  SELECT s.name, q.area, s.sales_amount, q.success_rate,
    CAST(rank() OVER (PARTITION BY q.area ORDER BY q.success_rate DESC NULLS LAST) AS INTEGER) AS rank
  FROM q JOIN staff s ON q.id = s.id
  WHERE q.success_rate > 75
)
SELECT * FROM j WHERE rank <= 3
"""


# --------------------------------------------------------------------------------------------
# Top products


def area_copies(activity: DataFrame) -> DataFrame:
    """``(id, area, copies)``: how many activity rows pair a caller with an area."""
    return with_copies(activity.select("id", "area"), ["id", "area"])


def units_by_area(deals: DataFrame, activity: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum quantity and count deal rows per ``keys`` (deal columns) and the caller's area.

    Equals joining each deal to every activity row of its caller and aggregating, but sums
    deals per caller first, so the join sees one row per (caller, keys).
    """
    per_caller = deals.groupBy("caller_id", *keys).agg(
        F.sum("quantity").alias("_units"), F.count(F.lit(1)).alias("_rows")
    )
    joined = per_caller.join(area_copies(activity), per_caller["caller_id"] == F.col("id"))
    return joined.groupBy(*keys, "area").agg(
        F.sum(F.col("_units") * F.col("copies")).alias("units"),
        F.sum(F.col("_rows") * F.col("copies")).alias("deal_rows"),
    )


def top_products(deals: DataFrame, activity: DataFrame, country: str = "Netherlands", n: int = 3) -> DataFrame:
    """Per area, the ``n`` products with the largest summed quantity sold into ``country``,
    ties kept, with their rank; ordered by area and rank."""
    sold = deals.where(F.col("country") == F.lit(country))
    totals = units_by_area(sold, activity, ["product_sold"]).withColumnRenamed("units", "total_quantity")
    ranked = top_per_group(totals, ["area"], "total_quantity", n)
    return ranked.orderBy("area", "rank").select("area", "product_sold", "total_quantity", "rank")


def top_products_netherlands_report(spark: SparkSession, folder: str) -> DataFrame:
    deals, activity = read_tables(spark, folder, "deals", "activity")
    return top_products(deals, activity)


TOP_PRODUCTS_SQL = """
WITH t AS (
  SELECT a.area, d.product_sold, CAST(sum(d.quantity) AS BIGINT) AS total_quantity
  FROM deals d JOIN activity a ON a.id = d.caller_id
  WHERE d.country = 'Netherlands'
  GROUP BY a.area, d.product_sold
), r AS (
  SELECT *, CAST(rank() OVER (PARTITION BY area ORDER BY total_quantity DESC NULLS LAST) AS INTEGER) AS rank FROM t
)
SELECT area, product_sold, total_quantity, rank FROM r WHERE rank <= 3 ORDER BY area, rank
"""


# --------------------------------------------------------------------------------------------
# Best salesperson


def best_salesperson(deals: DataFrame, staff: DataFrame, by_id: bool = False) -> DataFrame:
    """Per country, the name with the largest sales amount summed over its deal rows there.

    As the report defines it, an employee's own ``sales_amount`` is added once per deal row they
    logged in the country (it measures amount times activity, not revenue), and employees who
    share a name are merged.  ``by_id=True`` groups by ``(id, name)`` to keep namesakes apart.
    All groups tied for first place are kept.
    """
    identity = ["id", "name"] if by_id else ["name"]
    deal_rows = deals.groupBy("caller_id", "country").agg(F.count(F.lit(1)).alias("_rows"))
    amounts = staff.groupBy("id", "name").agg(F.sum("sales_amount").alias("_amount"))
    joined = deal_rows.join(amounts, deal_rows["caller_id"] == amounts["id"])
    totals = joined.groupBy("country", *identity).agg(
        F.sum(F.col("_amount") * F.col("_rows")).cast("decimal(38,2)").alias("total_sales")
    )
    return best_per_group(totals, ["country"], "total_sales").select("country", *identity, "total_sales", "rank")


def best_salesperson_by_units(deals: DataFrame, staff: DataFrame) -> DataFrame:
    """Per country, the name with the most units sold there (joined as the report joins), ties kept."""
    units = deals.groupBy("caller_id", "country").agg(F.sum("quantity").alias("_units"))
    names = with_copies(staff.select("id", "name"), ["id", "name"])
    joined = units.join(names, units["caller_id"] == names["id"])
    totals = joined.groupBy("country", "name").agg(
        F.sum(F.col("_units") * F.col("copies")).alias("total_quantity")
    )
    return best_per_group(totals, ["country"], "total_quantity").select("country", "name", "total_quantity", "rank")


def best_salesperson_report(spark: SparkSession, folder: str) -> DataFrame:
    deals, staff = read_tables(spark, folder, "deals", "staff")
    return best_salesperson(deals, staff)


def best_salesperson_by_employee(spark: SparkSession, folder: str) -> DataFrame:
    deals, staff = read_tables(spark, folder, "deals", "staff")
    return best_salesperson(deals, staff, by_id=True)


def best_salesperson_by_units_from(spark: SparkSession, folder: str) -> DataFrame:
    deals, staff = read_tables(spark, folder, "deals", "staff")
    return best_salesperson_by_units(deals, staff)


def _best_sql(identity: str, measure: str, alias: str, cast: str) -> str:
    return f"""
WITH t AS (
  SELECT d.country, {identity}, CAST(sum({measure}) AS {cast}) AS {alias}
  FROM deals d JOIN staff s ON s.id = d.caller_id
  GROUP BY d.country, {identity}
), r AS (
  SELECT *, CAST(rank() OVER (PARTITION BY country ORDER BY {alias} DESC NULLS LAST) AS INTEGER) AS rank FROM t
)
SELECT * FROM r WHERE rank = 1
"""


BEST_SALESPERSON_SQL = _best_sql("s.name", "s.sales_amount", "total_sales", "DECIMAL(38,2)")
BEST_SALESPERSON_BY_EMPLOYEE_SQL = _best_sql("s.id, s.name", "s.sales_amount", "total_sales", "DECIMAL(38,2)")
BEST_SALESPERSON_BY_UNITS_SQL = _best_sql("s.name", "d.quantity", "total_quantity", "BIGINT")


# --------------------------------------------------------------------------------------------
# Client extract


def drop_sensitive(df: DataFrame, columns: Sequence[str] = PERSONAL_COLUMNS) -> DataFrame:
    """Drop personal columns, failing if one is missing (a renamed header must not let card
    numbers through silently, as a plain ``drop`` would)."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"personal columns {missing} not found; refusing to publish")
    return df.drop(*columns)


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename columns in place, all at once, so swaps work; the result must have unique names."""
    names = [mapping.get(c, c) for c in df.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"renaming gives duplicate column names: {names}")
    return df.toDF(*names)


def keep_values(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Rows whose ``column`` equals one of ``values`` exactly; null never matches."""
    return df.where(F.col(column).isin(list(values)))


def filter_data(df: DataFrame, countries: Sequence[str] = DEFAULT_CLIENT_COUNTRIES) -> DataFrame:
    """Keep clients of ``countries`` and give the key and payment columns business names."""
    return rename_columns(keep_values(df, "country", countries), CLIENT_RENAMES)


def client_extract(
    traders: DataFrame,
    financials: DataFrame,
    countries: Sequence[str] = DEFAULT_CLIENT_COUNTRIES,
    folded: bool = False,
) -> DataFrame:
    """Clients of ``countries`` with e-mail and payment details, without names or card number.

    ``folded=True`` also matches country spellings that differ only in case or surrounding white
    space (the stored spelling is output).
    """
    clients = drop_sensitive(traders.join(financials, "id"))
    if folded:
        wanted = [fold(F.lit(c)) for c in countries]
        kept = clients.where(fold("country").isin(wanted)) if wanted else clients.where(F.lit(False))
    else:
        kept = keep_values(clients, "country", countries)
    renamed = rename_columns(kept.select("id", "email", "country", "btc_a", "cc_t"), CLIENT_RENAMES)
    return renamed


def client_data_report(spark: SparkSession, folder: str) -> DataFrame:
    traders, financials = read_tables(spark, folder, "traders", "financials")
    return client_extract(traders, financials)


def client_extract_custom_countries(spark: SparkSession, folder: str) -> DataFrame:
    traders, financials = read_tables(spark, folder, "traders", "financials")
    return client_extract(traders, financials, ["Germany", "United States", "France"])


def client_extract_folded_countries_from(spark: SparkSession, folder: str) -> DataFrame:
    traders, financials = read_tables(spark, folder, "traders", "financials")
    return client_extract(traders, financials, folded=True)


def _client_sql(where: str) -> str:
    return f"""
SELECT t.id AS client_identifier, t.email, t.country, f.btc_a AS bitcoin_address, f.cc_t AS credit_card_type
FROM traders t JOIN financials f ON t.id = f.id
WHERE {where}
"""


CLIENT_DATA_SQL = _client_sql("t.country IN ('United Kingdom', 'Netherlands')")
CLIENT_CUSTOM_COUNTRIES_SQL = _client_sql("t.country IN ('Germany', 'United States', 'France')")
