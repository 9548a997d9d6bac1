"""Analytics over employees, deals and clients: scorecards, shares, bands, fits and sketches.

Deal-side sums go through :func:`salesdesk.plans.reports.units_by_area`, which aggregates deals
per caller before joining employees, so the largest table is shuffled as partial aggregates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesdesk.functions.expressions import fold, percent, ratio, utc_date, utc_hour, utc_month, utc_weekday
from salesdesk.operators.components import connected_groups
from salesdesk.operators.distinct import distinct_per_group
from salesdesk.operators.ranking import top_per_group
from salesdesk.plans.reports import DEFAULT_CLIENT_COUNTRIES, staff_amounts, units_by_area
from salesdesk.plans.sql import fold_sql, pct_sql
from salesdesk.sources.tables import read_tables


def _no_texts():
    return F.array().cast("array<string>")


# --------------------------------------------------------------------------------------------
# Employee scorecard


def scorecard(activity: DataFrame, staff: DataFrame, deals: DataFrame) -> DataFrame:
    """One row per employee id found in activity or staff, combining its areas, call totals and
    success rate, names, largest sales amount, and the deal rows and units it logged."""
    calls = activity.groupBy("id").agg(
        F.sort_array(F.collect_set("area")).alias("areas"),
        F.sum("calls_made").alias("calls_made"),
        F.sum("calls_successful").alias("calls_successful"),
    )
    people = staff.groupBy("id").agg(
        F.sort_array(F.collect_set("name")).alias("names"),
        F.max("sales_amount").alias("sales_amount"),
    )
    logged = deals.groupBy(F.col("caller_id").alias("id")).agg(
        F.count(F.lit(1)).alias("deal_rows"), F.sum("quantity").alias("units")
    )
    employees = calls.join(people, "id", "full").join(logged, "id", "left")
    return employees.select(
        "id",
        F.coalesce("areas", _no_texts()).alias("areas"),
        "calls_made",
        "calls_successful",
        percent("calls_successful", "calls_made").alias("success_rate"),
        F.coalesce("names", _no_texts()).alias("names"),
        "sales_amount",
        F.coalesce("deal_rows", F.lit(0).cast("bigint")).alias("deal_rows"),
        "units",
    )


def employee_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    activity, staff, deals = read_tables(spark, folder, "activity", "staff", "deals")
    return scorecard(activity, staff, deals)


EMPLOYEE_SCORECARD_SQL = f"""
WITH ids AS (SELECT id FROM activity UNION SELECT id FROM staff),
c AS (
  SELECT id, list_sort(list_distinct(list(area) FILTER (WHERE area IS NOT NULL))) AS areas,
    CAST(sum(calls_made) AS BIGINT) AS calls_made, CAST(sum(calls_successful) AS BIGINT) AS calls_successful
  FROM activity GROUP BY id
), p AS (
  SELECT id, list_sort(list_distinct(list(name) FILTER (WHERE name IS NOT NULL))) AS names, max(sales_amount) AS sales_amount
  FROM staff GROUP BY id
), d AS (
  SELECT caller_id AS id, count(*) AS deal_rows, CAST(sum(quantity) AS BIGINT) AS units FROM deals GROUP BY caller_id
)
SELECT ids.id, coalesce(c.areas, []::VARCHAR[]) AS areas, c.calls_made, c.calls_successful,
  {pct_sql('c.calls_successful', 'c.calls_made')} AS success_rate,
  coalesce(p.names, []::VARCHAR[]) AS names, p.sales_amount, coalesce(d.deal_rows, 0) AS deal_rows, d.units
FROM ids LEFT JOIN c ON ids.id = c.id LEFT JOIN p ON ids.id = p.id LEFT JOIN d ON ids.id = d.id
"""


# --------------------------------------------------------------------------------------------
# Units per country, department, product, month, weekday and hour


def country_department_units_of(deals: DataFrame, activity: DataFrame) -> DataFrame:
    """Units and deal rows per (country, area), every deal joined to its caller's areas."""
    return units_by_area(deals, activity, ["country"]).select("country", "area", "deal_rows", "units")


def country_department_units(spark: SparkSession, folder: str) -> DataFrame:
    deals, activity = read_tables(spark, folder, "deals", "activity")
    return country_department_units_of(deals, activity)


COUNTRY_DEPARTMENT_UNITS_SQL = """
SELECT d.country, a.area, count(*) AS deal_rows, CAST(sum(d.quantity) AS BIGINT) AS units
FROM deals d JOIN activity a ON a.id = d.caller_id
GROUP BY d.country, a.area
"""


def product_share(deals: DataFrame, activity: DataFrame) -> DataFrame:
    """Each product's units and its percentage share of its area's units, over all countries."""
    units = units_by_area(deals, activity, ["product_sold"]).select("area", "product_sold", "units")
    area_units = units.groupBy(F.col("area").alias("_area")).agg(F.sum("units").alias("area_units"))
    joined = units.join(area_units, units["area"].eqNullSafe(area_units["_area"]))
    return joined.select("area", "product_sold", "units", percent("units", "area_units").alias("share_pct"))


def product_share_by_department(spark: SparkSession, folder: str) -> DataFrame:
    deals, activity = read_tables(spark, folder, "deals", "activity")
    return product_share(deals, activity)


PRODUCT_SHARE_SQL = f"""
WITH u AS (
  SELECT a.area, d.product_sold, CAST(sum(d.quantity) AS BIGINT) AS units
  FROM deals d JOIN activity a ON a.id = d.caller_id GROUP BY 1, 2
), t AS (SELECT area, sum(units) AS area_units FROM u GROUP BY area)
SELECT u.area, u.product_sold, u.units, {pct_sql('u.units', 't.area_units')} AS share_pct
FROM u JOIN t ON u.area IS NOT DISTINCT FROM t.area
"""


def monthly_units(deals: DataFrame, activity: DataFrame) -> DataFrame:
    """Units and deal rows per UTC calendar month of sale and area."""
    dated = deals.withColumn("month", utc_month("sold_at"))
    return units_by_area(dated, activity, ["month"]).select("month", "area", "deal_rows", "units")


def monthly_department_units(spark: SparkSession, folder: str) -> DataFrame:
    deals, activity = read_tables(spark, folder, "deals", "activity")
    return monthly_units(deals, activity)


MONTHLY_UNITS_SQL = """
SELECT CAST(date_trunc('month', timezone('UTC', d.sold_at)) AS DATE) AS month, a.area,
  count(*) AS deal_rows, CAST(sum(d.quantity) AS BIGINT) AS units
FROM deals d JOIN activity a ON a.id = d.caller_id
GROUP BY 1, 2
"""


def weekday_hour_units(deals: DataFrame) -> DataFrame:
    """Deal rows and units per ISO weekday and hour of day of the sale, in UTC."""
    return deals.groupBy(utc_weekday("sold_at").alias("weekday"), utc_hour("sold_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("deal_rows"), F.sum("quantity").alias("units")
    )


def deals_by_weekday_hour(spark: SparkSession, folder: str) -> DataFrame:
    (deals,) = read_tables(spark, folder, "deals")
    return weekday_hour_units(deals)


WEEKDAY_HOUR_SQL = """
SELECT CAST(isodow(timezone('UTC', sold_at)) AS INTEGER) AS weekday, CAST(hour(timezone('UTC', sold_at)) AS INTEGER) AS hour,
  count(*) AS deal_rows, CAST(sum(quantity) AS BIGINT) AS units
FROM deals GROUP BY 1, 2
"""


def caller_country_activity(deals: DataFrame) -> DataFrame:
    """Per caller and country: deal rows, units and distinct companies."""
    # Summed per company first, so that companies can be counted in the same pass.
    per_company = deals.groupBy("caller_id", "country", "company").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("quantity").alias("_units")
    )
    return per_company.groupBy("caller_id", "country").agg(
        F.sum("_rows").alias("deal_rows"), F.sum("_units").alias("units"), F.count("company").alias("companies")
    )


def employee_country_activity(spark: SparkSession, folder: str) -> DataFrame:
    (deals,) = read_tables(spark, folder, "deals")
    return caller_country_activity(deals)


EMPLOYEE_COUNTRY_ACTIVITY_SQL = """
SELECT caller_id, country, count(*) AS deal_rows, CAST(sum(quantity) AS BIGINT) AS units,
  count(DISTINCT company) AS companies
FROM deals GROUP BY caller_id, country
"""


def top_companies(deals: DataFrame, n: int = 3) -> DataFrame:
    """Per country, the ``n`` companies that bought the most units, ties kept."""
    units = (
        deals.where(F.col("company").isNotNull())
        .groupBy("country", "company")
        .agg(F.sum("quantity").alias("units"))
    )
    return top_per_group(units, ["country"], "units", n).select("country", "company", "units", "rank")


def top_companies_per_country(spark: SparkSession, folder: str) -> DataFrame:
    (deals,) = read_tables(spark, folder, "deals")
    return top_companies(deals)


TOP_COMPANIES_SQL = """
WITH u AS (
  SELECT country, company, CAST(sum(quantity) AS BIGINT) AS units FROM deals WHERE company IS NOT NULL GROUP BY 1, 2
), r AS (SELECT *, CAST(rank() OVER (PARTITION BY country ORDER BY units DESC NULLS LAST) AS INTEGER) AS rank FROM u)
SELECT * FROM r WHERE rank <= 3
"""


# Country names and abbreviations seen in deliveries, folded, with the country they stand for.
COUNTRY_ALIASES = {
    "nl": "netherlands",
    "the netherlands": "netherlands",
    "holland": "netherlands",
    "nederland": "netherlands",
    "be": "belgium",
    "belgië": "belgium",
    "belgique": "belgium",
    "de": "germany",
    "deutschland": "germany",
    "fr": "france",
    "lu": "luxembourg",
    "uk": "united kingdom",
    "gb": "united kingdom",
}


def canonical_country(country: str = "country"):
    """The folded country with known aliases resolved (``"NL "`` and ``"Deutschland"`` become
    ``"netherlands"`` and ``"germany"``); a literal map, so it stays a plain expression."""
    folded = fold(country)
    aliases = F.create_map(*[F.lit(x) for pair in COUNTRY_ALIASES.items() for x in pair])
    return F.coalesce(F.try_element_at(aliases, folded), folded)


def units_per_canonical_country(deals: DataFrame) -> DataFrame:
    """Deal rows and units per canonical country, with the raw spellings that fed each."""
    per_spelling = deals.groupBy("country").agg(F.count(F.lit(1)).alias("_rows"), F.sum("quantity").alias("_units"))
    return per_spelling.groupBy(canonical_country("country").alias("country")).agg(
        F.sum("_rows").alias("deal_rows"),
        F.sum("_units").alias("units"),
        F.sort_array(F.collect_list("country")).alias("spellings"),
    )


def canonical_country_units(spark: SparkSession, folder: str) -> DataFrame:
    (deals,) = read_tables(spark, folder, "deals")
    return units_per_canonical_country(deals)


def _canonical_sql(col: str) -> str:
    cases = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in COUNTRY_ALIASES.items())
    folded = fold_sql(col)
    return f"CASE {folded} {cases} ELSE {folded} END"


CANONICAL_COUNTRY_UNITS_SQL = f"""
WITH s AS (SELECT country, count(*) AS n, sum(quantity) AS u FROM deals GROUP BY country)
SELECT {_canonical_sql('country')} AS country, CAST(sum(n) AS BIGINT) AS deal_rows, CAST(sum(u) AS BIGINT) AS units,
  coalesce(list_sort(list(country) FILTER (WHERE country IS NOT NULL)), []::VARCHAR[]) AS spellings
FROM s GROUP BY 1
"""


def activity_span(deals: DataFrame) -> DataFrame:
    """Per caller: first and last UTC sale date, days with at least one sale, deal rows and units."""
    per_day = deals.groupBy("caller_id", utc_date("sold_at").alias("day")).agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("quantity").alias("_units")
    )
    return per_day.groupBy("caller_id").agg(
        F.min("day").alias("first_sale_date"),
        F.max("day").alias("last_sale_date"),
        F.count(F.lit(1)).alias("active_days"),
        F.sum("_rows").alias("deal_rows"),
        F.sum("_units").alias("units"),
    )


def caller_activity_span(spark: SparkSession, folder: str) -> DataFrame:
    (deals,) = read_tables(spark, folder, "deals")
    return activity_span(deals)


CALLER_ACTIVITY_SPAN_SQL = """
SELECT caller_id, min(CAST(timezone('UTC', sold_at) AS DATE)) AS first_sale_date,
  max(CAST(timezone('UTC', sold_at) AS DATE)) AS last_sale_date,
  count(DISTINCT CAST(timezone('UTC', sold_at) AS DATE)) AS active_days,
  count(*) AS deal_rows, CAST(sum(quantity) AS BIGINT) AS units
FROM deals GROUP BY caller_id
"""


def calls_vs_deals(activity: DataFrame, deals: DataFrame) -> DataFrame:
    """Per employee id of activity or deals: successful calls reported in activity against deal
    rows logged in deals (each successful call should be one sale), and the gap between them."""
    reported = activity.groupBy("id").agg(F.sum("calls_successful").alias("calls_successful"))
    logged = deals.groupBy(F.col("caller_id").alias("id")).agg(F.count(F.lit(1)).alias("deal_rows"))
    both = reported.join(logged, "id", "full")
    deal_rows = F.coalesce("deal_rows", F.lit(0).cast("bigint"))
    return both.select(
        "id", "calls_successful", deal_rows.alias("deal_rows"), (deal_rows - F.col("calls_successful")).alias("gap")
    )


def successful_calls_vs_deals(spark: SparkSession, folder: str) -> DataFrame:
    activity, deals = read_tables(spark, folder, "activity", "deals")
    return calls_vs_deals(activity, deals)


SUCCESSFUL_CALLS_VS_DEALS_SQL = """
WITH r AS (SELECT id, CAST(sum(calls_successful) AS BIGINT) AS calls_successful FROM activity GROUP BY id),
l AS (SELECT caller_id AS id, count(*) AS deal_rows FROM deals GROUP BY caller_id)
SELECT coalesce(r.id, l.id) AS id, r.calls_successful, coalesce(l.deal_rows, 0) AS deal_rows,
  coalesce(l.deal_rows, 0) - r.calls_successful AS gap
FROM r FULL JOIN l ON r.id = l.id
"""


def accounts(deals: DataFrame) -> DataFrame:
    """Per company called (exact name): distinct callers, deal rows, units, the countries it was
    recorded under and its first and last sale."""
    named = deals.where(F.col("company").isNotNull())
    # A company's deals first shrink to a row per caller and country.
    parts = named.groupBy("company", "caller_id", "country").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("quantity").alias("_units"), F.min("sold_at").alias("_first"), F.max("sold_at").alias("_last")
    )
    return parts.groupBy("company").agg(
        F.count_distinct("caller_id").alias("callers"),
        F.sum("_rows").alias("deal_rows"),
        F.sum("_units").alias("units"),
        F.sort_array(F.collect_set("country")).alias("countries"),
        F.min("_first").alias("first_sold_at"),
        F.max("_last").alias("last_sold_at"),
    )


def company_accounts(spark: SparkSession, folder: str) -> DataFrame:
    (deals,) = read_tables(spark, folder, "deals")
    return accounts(deals)


COMPANY_ACCOUNTS_SQL = """
SELECT company, count(DISTINCT caller_id) AS callers, count(*) AS deal_rows, CAST(sum(quantity) AS BIGINT) AS units,
  coalesce(list_sort(list(DISTINCT country) FILTER (WHERE country IS NOT NULL)), []::VARCHAR[]) AS countries,
  min(sold_at) AS first_sold_at, max(sold_at) AS last_sold_at
FROM deals WHERE company IS NOT NULL GROUP BY company
"""


# --------------------------------------------------------------------------------------------
# Success rates and sales amounts


def rate_bands(activity: DataFrame, staff: DataFrame) -> DataFrame:
    """Joined employees and their summed sales amount per area and ten-point band of exact
    success rate (capped at 100; null band when the rate is undefined)."""
    tenths = F.try_divide(
        F.col("calls_successful").cast("decimal(20,0)") * 10, F.col("calls_made").cast("decimal(20,0)")
    )
    # least() skips nulls, so an undefined rate must stay null explicitly.
    band = F.when(tenths.isNotNull(), F.least(F.floor(tenths) * 10, F.lit(100))).cast("int")
    # Pairs are counted, not formed: activity rows per (id, area, band) times staff rows per id.
    banded = activity.groupBy("id", "area", band.alias("band")).agg(F.count(F.lit(1)).alias("_a_rows"))
    joined = banded.join(staff_amounts(staff), "id")
    return joined.groupBy("area", "band").agg(
        F.sum(F.col("_a_rows") * F.col("_s_rows")).alias("employees"),
        F.sum(F.col("_amount") * F.col("_a_rows")).cast("decimal(38,2)").alias("total"),
    )


def success_rate_bands(spark: SparkSession, folder: str) -> DataFrame:
    activity, staff = read_tables(spark, folder, "activity", "staff")
    return rate_bands(activity, staff)


RATE_BANDS_SQL = """
SELECT a.area,
  CASE WHEN a.calls_made = 0 OR a.calls_made IS NULL OR a.calls_successful IS NULL THEN NULL
    ELSE CAST(least(floor((10.0 * a.calls_successful) / a.calls_made) * 10, 100) AS INTEGER) END AS band,
  count(*) AS employees, CAST(sum(s.sales_amount) AS DECIMAL(38,2)) AS total
FROM activity a JOIN staff s ON a.id = s.id
GROUP BY 1, 2
"""


def bonus_qualifiers(activity: DataFrame, min_rate: float = 75) -> DataFrame:
    """Per area, activity rows passing the strict over-``min_rate`` rounded-rate rule, sitting
    exactly at it, falling below it, and without a rate."""
    rate = percent("calls_successful", "calls_made")
    bound = F.lit(min_rate)
    return activity.withColumn("_rate", rate).groupBy("area").agg(
        F.count_if(F.col("_rate") > bound).alias("passing"),
        F.count_if(F.col("_rate") == bound).alias("at_75"),
        F.count_if(F.col("_rate") < bound).alias("below"),
        F.count_if(F.col("_rate").isNull()).alias("undefined"),
    )


def bonus_qualifiers_per_department(spark: SparkSession, folder: str) -> DataFrame:
    (activity,) = read_tables(spark, folder, "activity")
    return bonus_qualifiers(activity)


BONUS_QUALIFIERS_SQL = f"""
WITH r AS (SELECT area, {pct_sql('calls_successful', 'calls_made')} AS rate FROM activity)
SELECT area, count(*) FILTER (WHERE rate > 75) AS passing, count(*) FILTER (WHERE rate = 75) AS at_75,
  count(*) FILTER (WHERE rate < 75) AS below, count(*) FILTER (WHERE rate IS NULL) AS undefined
FROM r GROUP BY area
"""


def _pair_moments(activity: DataFrame, staff: DataFrame, x_scale: float) -> DataFrame:
    """Per area, moments of ``x = x_scale * successful / made`` and ``y = sales_amount`` over every
    (activity row, staff row) pair with the same id, usable rows only (calls made > 0, counts
    and amount non-null) — computed without forming the pairs.

    Each side is reduced per id (per id and area for activity) to its count, mean and spread, so
    an id repeated on both sides costs one row, and each table's rows are shuffled once.  Means
    are then centred on those of the area, which keeps the precision of a two-pass variance;
    constant sides are detected exactly from min and max.
    Returns ``area, pairs, mx, my, sxy, sxx, syy, x_constant, y_constant``.
    """
    a = activity.where(
        (F.col("calls_made") > 0) & F.col("calls_successful").isNotNull()
    ).select("id", "area", (ratio("calls_successful", "calls_made") * x_scale).alias("x"))
    s = staff.where(F.col("sales_amount").isNotNull()).select("id", F.col("sales_amount").cast("double").alias("y"))
    def reduced(rows: DataFrame, keys: list[str], v: str) -> DataFrame:
        return rows.groupBy(*keys).agg(
            F.count(F.lit(1)).alias(f"n{v}"), F.avg(v).alias(f"a{v}"), (F.var_pop(v) * F.count(F.lit(1))).alias(f"q{v}"),
            F.min(v).alias(f"{v}_lo"), F.max(v).alias(f"{v}_hi"),
        )

    pairs = reduced(a, ["id", "area"], "x").join(reduced(s, ["id"], "y"), "id").withColumn("w", F.col("nx") * F.col("ny"))
    means = pairs.groupBy(F.col("area").alias("_area")).agg(
        *((F.sum(F.col("w") * F.col(f"a{v}")) / F.sum("w")).alias(f"m{v}") for v in "xy")
    )
    dx, dy = F.col("ax") - F.col("mx"), F.col("ay") - F.col("my")
    return pairs.join(means, F.col("area").eqNullSafe(F.col("_area"))).groupBy("area", "mx", "my").agg(
        F.sum("w").alias("pairs"),
        F.sum(F.col("w") * dx * dy).alias("sxy"),
        F.sum(F.col("ny") * F.col("qx") + F.col("w") * dx * dx).alias("sxx"),
        F.sum(F.col("nx") * F.col("qy") + F.col("w") * dy * dy).alias("syy"),
        (F.min("x_lo") == F.max("x_hi")).alias("x_constant"),
        (F.min("y_lo") == F.max("y_hi")).alias("y_constant"),
    )


def rate_amount_correlation(activity: DataFrame, staff: DataFrame) -> DataFrame:
    """Per area, the Pearson correlation of unrounded success rate and sales amount over joined
    employees with usable numbers; null with fewer than two pairs or a constant side."""
    m = _pair_moments(activity, staff, 1.0)
    defined = (F.col("pairs") >= 2) & ~F.col("x_constant") & ~F.col("y_constant")
    correlation = F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy"))
    return m.select("area", "pairs", F.when(defined, correlation).alias("correlation"))


def success_vs_sales_correlation(spark: SparkSession, folder: str) -> DataFrame:
    activity, staff = read_tables(spark, folder, "activity", "staff")
    return rate_amount_correlation(activity, staff)


CORRELATION_SQL = """
WITH p AS (
  SELECT a.area, a.calls_successful::DOUBLE / a.calls_made AS x, s.sales_amount::DOUBLE AS y
  FROM activity a JOIN staff s ON a.id = s.id
  WHERE a.calls_made > 0 AND a.calls_successful IS NOT NULL AND s.sales_amount IS NOT NULL
)
SELECT area, count(*) AS pairs,
  CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END AS correlation
FROM p GROUP BY area
"""


def rate_amount_fit(activity: DataFrame, staff: DataFrame) -> DataFrame:
    """Per area, the least-squares line ``sales_amount ~ intercept + slope * success_rate`` (rate
    in percent, unrounded); null with fewer than two pairs or a constant rate."""
    m = _pair_moments(activity, staff, 100.0)
    defined = (F.col("pairs") >= 2) & ~F.col("x_constant")
    slope = F.when(defined, F.col("sxy") / F.col("sxx"))
    return m.select(
        "area", "pairs", slope.alias("slope"), F.when(defined, F.col("my") - slope * F.col("mx")).alias("intercept")
    )


def sales_vs_success_fit(spark: SparkSession, folder: str) -> DataFrame:
    activity, staff = read_tables(spark, folder, "activity", "staff")
    return rate_amount_fit(activity, staff)


FIT_SQL = """
WITH p AS (
  SELECT a.area, 100.0 * a.calls_successful / a.calls_made AS x, s.sales_amount::DOUBLE AS y
  FROM activity a JOIN staff s ON a.id = s.id
  WHERE a.calls_made > 0 AND a.calls_successful IS NOT NULL AND s.sales_amount IS NOT NULL
)
SELECT area, count(*) AS pairs,
  CASE WHEN count(*) >= 2 AND var_pop(x) > 0 THEN regr_slope(y, x) END AS slope,
  CASE WHEN count(*) >= 2 AND var_pop(x) > 0 THEN regr_intercept(y, x) END AS intercept
FROM p GROUP BY area
"""


def amount_quartiles(activity: DataFrame, staff: DataFrame, k: int = 4096) -> DataFrame:
    """Per area, the number of (activity row, staff row) pairs with a sales amount and
    approximate quartiles of the amount over those pairs.

    The pairs are never formed.  Each id's amounts go into one KLL quantile sketch (in cents, so
    exact); every activity row of that id is joined to the sketch, which weights each amount by
    its number of pairs, and the sketches are merged per area.  Rows therefore grow with activity
    rows, not pairs, and partial merges run before the shuffle.  Answers are
    amounts of the group whose rank is within about 0.07% (k=4096) of the exact one.
    """
    cents = (F.col("sales_amount") * 100).cast("bigint")
    per_id = staff.where(F.col("sales_amount").isNotNull()).groupBy("id").agg(
        F.kll_sketch_agg_bigint(cents, k).alias("_sketch"), F.count(F.lit(1)).alias("_amounts")
    )
    merged = activity.select("id", "area").join(per_id, "id").groupBy("area").agg(
        F.sum("_amounts").alias("n"), F.kll_merge_agg_bigint("_sketch").alias("_sketch")
    )
    quartiles = F.kll_sketch_get_quantile_bigint("_sketch", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return merged.select(
        "area", "n", *[(quartiles[i] / 100).cast("decimal(18,2)").alias(name) for i, name in enumerate(["p25", "p50", "p75"])]
    )


def approx_sales_amount_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    activity, staff = read_tables(spark, folder, "activity", "staff")
    return amount_quartiles(activity, staff)


# --------------------------------------------------------------------------------------------
# Distinct counts over the whole deal history


def companies_per_country(deals: DataFrame) -> DataFrame:
    """Estimated distinct companies per country (exact for small counts)."""
    return distinct_per_group(deals, ["country"], "company", "companies")


def approx_distinct_companies_per_country(spark: SparkSession, folder: str) -> DataFrame:
    (deals,) = read_tables(spark, folder, "deals")
    return companies_per_country(deals)


def callers_per_product(deals: DataFrame) -> DataFrame:
    """Estimated distinct callers per (country, product) (exact for small counts)."""
    return distinct_per_group(deals, ["country", "product_sold"], "caller_id", "callers")


def approx_distinct_callers_per_product(spark: SparkSession, folder: str) -> DataFrame:
    (deals,) = read_tables(spark, folder, "deals")
    return callers_per_product(deals)


# --------------------------------------------------------------------------------------------
# Clients


def card_mix(traders: DataFrame, financials: DataFrame) -> DataFrame:
    """Per (country, card type), the number of distinct clients holding such a card record."""
    countries = traders.select("id", "country").distinct()
    cards = financials.select("id", "cc_t").distinct()
    joined = countries.join(cards, "id")
    return joined.groupBy("country", F.col("cc_t").alias("credit_card_type")).agg(F.count(F.lit(1)).alias("clients"))


def client_card_mix(spark: SparkSession, folder: str) -> DataFrame:
    traders, financials = read_tables(spark, folder, "traders", "financials")
    return card_mix(traders, financials)


CARD_MIX_SQL = """
SELECT t.country, f.cc_t AS credit_card_type, count(DISTINCT t.id) AS clients
FROM traders t JOIN financials f ON t.id = f.id GROUP BY 1, 2
"""


def normalized_email(email: str = "email"):
    """An e-mail address with surrounding white space removed and lower-cased."""
    return fold(email)


def email_domains(traders: DataFrame, countries: Sequence[str] = DEFAULT_CLIENT_COUNTRIES) -> DataFrame:
    """Per (country, domain), distinct normalized addresses and distinct clients, for clients
    of ``countries``.  The domain is the text after the last ``@`` (null without one)."""
    address = normalized_email()
    rows = traders.where(F.col("country").isin(list(countries)) & F.col("email").isNotNull()).select(
        "id", "country", address.alias("address")
    )
    domain = F.when(F.col("address").contains("@"), F.substring_index("address", "@", -1))
    rows = rows.withColumn("domain", domain)
    # One row per thing to count, so that a single pass finds the distinct ones of both kinds.
    no_id = F.lit(None).cast(traders.schema["id"].dataType)
    things = F.array(
        F.struct("address", no_id.alias("id")), F.struct(F.lit(None).cast("string").alias("address"), F.col("id"))
    )
    distinct = rows.select("country", "domain", F.inline(things)).distinct()
    return distinct.groupBy("country", "domain").agg(F.count("address").alias("addresses"), F.count("id").alias("clients"))


def email_domain_reach(spark: SparkSession, folder: str) -> DataFrame:
    (traders,) = read_tables(spark, folder, "traders")
    return email_domains(traders)


EMAIL_DOMAIN_SQL = f"""
WITH r AS (
  SELECT id, country, {fold_sql('email')} AS address FROM traders
  WHERE country IN ('United Kingdom', 'Netherlands') AND email IS NOT NULL
)
SELECT country, CASE WHEN contains(address, '@') THEN string_split(address, '@')[-1] END AS domain,
  count(DISTINCT address) AS addresses, count(DISTINCT id) AS clients
FROM r GROUP BY 1, 2
"""


# --------------------------------------------------------------------------------------------
# Territories and segments


def company_territories(deals: DataFrame) -> DataFrame:
    """Callers grouped into territories: connected when they sold to the same company, directly
    or through other callers.  ``group_id`` is the smallest caller id of the territory."""
    pairs = deals.where(F.col("company").isNotNull()).select("caller_id", "company")
    return connected_groups(pairs, "caller_id", "company")


def caller_company_groups(spark: SparkSession, folder: str) -> DataFrame:
    (deals,) = read_tables(spark, folder, "deals")
    return company_territories(deals)


def segments(activity: DataFrame, staff: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster employees by calls made, success rate and sales amount with k-means (MLlib).

    Features are per employee id (calls summed over activity rows, the largest sales amount),
    standardised so no unit dominates.  Employees missing a feature are returned without a
    segment.  Returns the features and the segment number; segment numbers carry no order.
    """
    from pyspark import StorageLevel
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    calls = activity.groupBy("id").agg(
        F.sum("calls_made").alias("calls_made"), F.sum("calls_successful").alias("calls_successful")
    )
    amounts = staff.groupBy("id").agg(F.max("sales_amount").alias("sales_amount"))
    features = (
        calls.join(amounts, "id", "full")
        .select(
            "id",
            F.col("calls_made").cast("double").alias("calls_made"),
            ratio("calls_successful", "calls_made").alias("success_rate"),
            F.col("sales_amount").cast("double").alias("sales_amount"),
        )
        .where("id IS NOT NULL")
    )
    measured = ["calls_made", "success_rate", "sales_amount"]
    complete = features.dropna(subset=measured)
    incomplete = features.where(" OR ".join(f"{name} IS NULL" for name in measured))
    none = F.lit(None).cast("int").alias("segment")
    if complete.isEmpty():
        return incomplete.select("id", *measured, none)
    assembled = VectorAssembler(inputCols=measured, outputCol="_raw").transform(complete)
    scaled = StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True).fit(assembled).transform(
        assembled
    )
    # k-means passes over the features once per iteration; keep them (one row per employee)
    # instead of re-running the aggregations and the join each time.
    scaled.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = KMeans(k=k, seed=seed, featuresCol="_features", predictionCol="segment").fit(scaled)
    finally:
        scaled.unpersist()
    found = model.transform(scaled).select("id", *measured, F.col("segment").cast("int").alias("segment"))
    return found.union(incomplete.select("id", *measured, none))


def employee_segments(spark: SparkSession, folder: str) -> DataFrame:
    activity, staff = read_tables(spark, folder, "activity", "staff")
    return segments(activity, staff)

