"""Who to follow up: falling sellers, silent companies, lasting accounts, changed clients and late deals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesdesk.functions.expressions import percent, utc_date, utc_month
from salesdesk.plans.reports import DEFAULT_CLIENT_COUNTRIES, client_extract
from salesdesk.sources.tables import read_tables


def weekly_momentum(deals: DataFrame, weeks: int = 4) -> DataFrame:
    """Per caller and week (from Monday, UTC), units sold and how they compare with the average of
    the ``weeks`` weeks before.

    Every week from the caller's first sale to the last sale of all counts, with 0 units if there
    was none.  The average is null until the caller has that many weeks behind it.
    """
    week = F.trunc(utc_date("sold_at"), "week")
    sold = deals.groupBy("caller_id", week.alias("week")).agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("units"))
    last = deals.agg(F.max(week)).scalar()
    own = Window.partitionBy("caller_id").orderBy("week")
    # Each week also stands for the empty weeks up to the caller's next one.
    until = F.coalesce(F.date_sub(F.lead("week").over(own), 7), last)
    spread = sold.withColumn("until", until).select(
        "caller_id", "week", "units", F.explode(F.sequence("week", "until", F.expr("INTERVAL 7 DAYS"))).alias("week_start")
    )
    units = F.when(F.col("week") == F.col("week_start"), F.col("units")).otherwise(F.lit(0).cast("long"))
    by_week = Window.partitionBy("caller_id").orderBy("week_start")
    before = F.sum("units").over(by_week.rowsBetween(-weeks, -1)).cast("decimal(20,0)") / F.lit(weeks)
    return (
        spread.select("caller_id", "week_start", units.alias("units"))
        .withColumn("previous_avg", F.when(F.row_number().over(by_week) > weeks, before).cast("decimal(22,2)"))
        .withColumn("change", (F.col("units") - F.col("previous_avg")).cast("decimal(22,2)"))
    )


def caller_weekly_momentum(spark: SparkSession, folder: str) -> DataFrame:
    return weekly_momentum(*read_tables(spark, folder, "deals"))


WEEKLY_MOMENTUM_SQL = """
WITH w AS (
  SELECT caller_id, CAST(date_trunc('week', timezone('UTC', sold_at)) AS DATE) AS week, coalesce(sum(quantity), 0) AS units
  FROM deals GROUP BY 1, 2
), f AS (SELECT caller_id, min(week) AS first FROM w GROUP BY 1),
g AS (
  SELECT caller_id, CAST(unnest(generate_series(CAST(first AS TIMESTAMP), (SELECT CAST(max(week) AS TIMESTAMP) FROM w), INTERVAL 7 DAY)) AS DATE) AS week
  FROM f
), u AS (
  SELECT g.caller_id, g.week, CAST(coalesce(w.units, 0) AS BIGINT) AS units FROM g LEFT JOIN w ON g.caller_id = w.caller_id AND g.week = w.week
), p AS (
  SELECT *, CASE WHEN row_number() OVER (PARTITION BY caller_id ORDER BY week) > 4 THEN
    CAST(sum(units) OVER (PARTITION BY caller_id ORDER BY week ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS BIGINT) * 0.25 END AS average
  FROM u
)
SELECT caller_id, week AS week_start, units, average AS previous_avg, units - average AS change FROM p
"""


def due_for_call(deals: DataFrame) -> DataFrame:
    """Companies silent for longer than their usual gap between sale days, and who sold to them last.

    Today is the last sale day in ``deals``.  Companies with one sale day have no usual gap.
    """
    named = deals.where("company IS NOT NULL")
    # The complement of an id sorts the other way round, so the smallest caller wins a tie.
    latest = F.max(F.struct("sold_at", F.bitwise_not("caller_id").alias("caller"))).alias("latest")
    days = named.groupBy("company", utc_date("sold_at").alias("day")).agg(latest)
    spans = days.groupBy("company").agg(
        F.max("day").alias("last_sale"), F.datediff(F.max("day"), F.min("day")).alias("span"),
        (F.count(F.lit(1)) - 1).alias("gaps"), F.max("latest").alias("latest"),
    )
    today = named.agg(F.max(utc_date("sold_at"))).scalar()
    silent = spans.where("gaps > 0").withColumn("days_silent", F.datediff(today, F.col("last_sale")))
    gap = F.round(F.col("span").cast("decimal(10,0)") / F.col("gaps").cast("decimal(10,0)"), 2)
    return silent.where(F.col("days_silent") * F.col("gaps") > F.col("span")).select(
        "company", "last_sale", gap.cast("decimal(10,2)").alias("usual_gap"), "days_silent",
        F.bitwise_not("latest.caller").alias("last_caller_id"),
    )


def companies_due_for_call(spark: SparkSession, folder: str) -> DataFrame:
    return due_for_call(*read_tables(spark, folder, "deals"))


DUE_FOR_CALL_SQL = """
WITH d AS (SELECT *, CAST(timezone('UTC', sold_at) AS DATE) AS day FROM deals WHERE company IS NOT NULL),
c AS (
  SELECT company, max(day) AS last_sale, max(day) - min(day) AS span, count(DISTINCT day) - 1 AS gaps,
    (SELECT max(day) FROM d) - max(day) AS days_silent
  FROM d GROUP BY company
), l AS (
  SELECT company, caller_id FROM d QUALIFY row_number() OVER (PARTITION BY company ORDER BY sold_at DESC, caller_id) = 1
)
SELECT c.company, last_sale, CAST(round(CAST(span AS DECIMAL(18,6)) / gaps + 1e-9, 2) AS DECIMAL(10,2)) AS usual_gap, days_silent, l.caller_id
FROM c JOIN l ON c.company = l.company WHERE gaps > 0 AND days_silent * gaps > span
"""


def retention_cohorts(deals: DataFrame) -> DataFrame:
    """Per month of first sale (UTC) and number of months later, how many companies bought again."""
    named = deals.where("company IS NOT NULL").select("company", utc_month("sold_at").alias("month"))
    active = named.distinct().withColumn("cohort_month", F.min("month").over(Window.partitionBy("company")))
    later = F.months_between("month", "cohort_month").cast("int")
    counts = active.groupBy("cohort_month", later.alias("later")).agg(F.count(F.lit(1)).alias("n"))
    # One small map per month, so that months without a sale can be filled in.
    found = counts.groupBy("cohort_month").agg(F.map_from_entries(F.collect_list(F.struct("later", "n"))).alias("found"))
    last = named.agg(F.max("month")).scalar()
    months = F.sequence(F.lit(0), F.months_between(last, F.col("cohort_month")).cast("int"))
    grid = found.select("cohort_month", F.explode(months).alias("months_later"), "found").select(
        "cohort_month", "months_later", F.try_element_at("found", F.lit(0)).alias("companies"),
        F.coalesce(F.try_element_at("found", F.col("months_later")), F.lit(0).cast("long")).alias("active"),
    )
    return grid.withColumn("active_pct", percent("active", "companies").cast("decimal(5,2)"))


def company_retention_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    return retention_cohorts(*read_tables(spark, folder, "deals"))


RETENTION_SQL = """
WITH m AS (
  SELECT DISTINCT company, CAST(date_trunc('month', timezone('UTC', sold_at)) AS DATE) AS month FROM deals WHERE company IS NOT NULL
), c AS (SELECT company, min(month) AS cohort FROM m GROUP BY company),
s AS (SELECT cohort, count(*) AS companies FROM c GROUP BY cohort),
g AS (SELECT *, unnest(range(0, date_diff('month', cohort, (SELECT max(month) FROM m)) + 1)) AS later FROM s),
a AS (SELECT cohort, date_diff('month', cohort, month) AS later, count(*) AS active FROM m JOIN c USING (company) GROUP BY 1, 2)
SELECT g.cohort, g.later, companies, coalesce(active, 0) AS active,
  CAST(round(100.0 * coalesce(active, 0) / companies + 1e-9, 2) AS DECIMAL(5,2)) AS active_pct
FROM g LEFT JOIN a ON g.cohort = a.cohort AND g.later = a.later
"""


def extract_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows of clients that are in only one of two client extracts, as ``entered`` or ``left``."""

    def only(extract: DataFrame, other: DataFrame, change: str) -> DataFrame:
        kept = extract.join(other.select("client_identifier"), "client_identifier", "left_anti").distinct()
        return kept.select(F.lit(change).alias("change"), *extract.columns)

    return only(new, old, "entered").union(only(old, new, "left"))


def client_extract_changes(
    spark: SparkSession, folder: str, countries: Sequence[str] = DEFAULT_CLIENT_COUNTRIES
) -> DataFrame:
    traders, financials, traders_next, financials_next = read_tables(
        spark, folder, "traders", "financials", "traders_next", "financials_next"
    )
    return extract_changes(
        client_extract(traders, financials, countries), client_extract(traders_next, financials_next, countries)
    )


EXTRACT_CHANGES_SQL = """
WITH o AS (
  SELECT t.id, email, country, btc_a, cc_t FROM traders t JOIN financials f ON t.id = f.id WHERE country IN ('United Kingdom', 'Netherlands')
), n AS (
  SELECT t.id, email, country, btc_a, cc_t FROM traders_next t JOIN financials_next f ON t.id = f.id WHERE country IN ('United Kingdom', 'Netherlands')
)
SELECT DISTINCT 'entered', * FROM n WHERE id NOT IN (SELECT id FROM o)
UNION ALL SELECT DISTINCT 'left', * FROM o WHERE id NOT IN (SELECT id FROM n)
"""

#: Shares of deals, in thousandths, whose lateness is reported.
LATENESS_SHARES = {"p50": 500, "p90": 900, "p99": 990, "p999": 999}


def arrival_lateness(arrivals: DataFrame) -> DataFrame:
    """Per country, the whole seconds within which given shares of its deals arrive after the sale.

    Deals are counted per second of lateness first, so a country with very many deals sends one
    row per distinct lateness to its task.
    """
    late = F.unix_micros("delivered_at") - F.unix_micros("sold_at")
    seconds = F.expr("late div 1000000") + F.when(F.col("late") % 1_000_000 > 0, 1).otherwise(0)
    counts = arrivals.select("country", late.alias("late")).groupBy("country", seconds.alias("late")).agg(F.count(F.lit(1)).alias("n"))
    country = Window.partitionBy("country")
    placed = counts.withColumn("upto", F.sum("n").over(country.orderBy("late"))).withColumn("all", F.sum("n").over(country))
    return placed.groupBy("country").agg(
        F.sum("n").alias("deal_rows"),
        *(F.min(F.when(F.col("upto") * 1000 >= F.col("all") * share, F.col("late"))).alias(name) for name, share in LATENESS_SHARES.items()),
        F.max("late").alias("max_lateness"),
    )


def deal_arrival_lateness(spark: SparkSession, folder: str) -> DataFrame:
    return arrival_lateness(*read_tables(spark, folder, "deal_arrivals"))


ARRIVAL_LATENESS_SQL = """
WITH l AS (SELECT country, CAST(ceil((epoch_us(delivered_at) - epoch_us(sold_at)) / 1e6) AS BIGINT) AS late FROM deal_arrivals),
r AS (SELECT *, row_number() OVER (PARTITION BY country ORDER BY late) AS k, count(*) OVER (PARTITION BY country) AS n FROM l)
SELECT country, count(*), min(late) FILTER (WHERE k * 1000 >= n * 500), min(late) FILTER (WHERE k * 1000 >= n * 900),
  min(late) FILTER (WHERE k * 1000 >= n * 990), min(late) FILTER (WHERE k * 1000 >= n * 999), max(late)
FROM r GROUP BY country
"""
