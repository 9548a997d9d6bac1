"""What to sell and stock next: product offers per company and weekly unit forecasts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesdesk.functions.expressions import fold, utc_date
from salesdesk.operators.ranking import top_per_group
from salesdesk.plans.sql import fold_sql
from salesdesk.sources.tables import read_tables


def next_offers(deals: DataFrame, n: int = 3) -> DataFrame:
    """Per company, the ``n`` products it has not bought that go best with those it has; ties kept.

    A product's score adds up, over the company's own products, how many companies bought both.
    Companies with the same products get the same offers, so scores are computed once for each
    distinct basket, and pairs of products are formed per basket instead of per company.
    """
    sold = deals.where("company IS NOT NULL AND product_sold IS NOT NULL")
    baskets = sold.groupBy("company").agg(F.sort_array(F.collect_set(fold("product_sold"))).alias("basket"))
    kinds = baskets.groupBy("basket").agg(F.count(F.lit(1)).alias("companies"))
    owned = kinds.select("basket", "companies", F.explode("basket").alias("own"))
    together = (
        owned.select("own", F.explode("basket").alias("product"), "companies").where("own <> product")
        .groupBy("own", "product").agg(F.sum("companies").alias("both"))
    )
    scores = (
        owned.select("basket", "own").join(together, "own")
        .where(~F.array_contains("basket", F.col("product")))
        .groupBy("basket", "product").agg(F.sum("both").alias("score"))
    )
    offers = top_per_group(scores, ["basket"], "score", n)
    return baskets.join(offers, "basket").select("company", "product", "score", "rank")


def next_offers_per_company(spark: SparkSession, folder: str) -> DataFrame:
    return next_offers(*read_tables(spark, folder, "deals"))


NEXT_OFFERS_SQL = f"""
WITH b AS (
  SELECT DISTINCT company, {fold_sql('product_sold')} AS product FROM deals WHERE company IS NOT NULL AND product_sold IS NOT NULL
), m AS (SELECT x.product AS own, y.product, count(*) AS n FROM b x JOIN b y ON x.company = y.company GROUP BY 1, 2),
s AS (
  SELECT b.company, m.product, CAST(sum(n) AS BIGINT) AS score FROM b JOIN m ON b.product = m.own
  WHERE (b.company, m.product) NOT IN (SELECT (company, product) FROM b) GROUP BY 1, 2
)
SELECT company, product, score, rank() OVER (PARTITION BY company ORDER BY score DESC) AS rank FROM s QUALIFY rank <= 3
"""

#: Weeks forecast, and weeks held back to check the forecast.
AHEAD = 4


def weekly_forecast(deals: DataFrame) -> DataFrame:
    """Units per country, product and week: the last four complete weeks and the four after them.

    Weeks run from Monday (UTC).  The forecast is the median of all earlier weeks, those without a
    sale included, which a few very large orders do not move.  For the last complete weeks, which
    have ``actual_units``, it knows only the weeks before the first of them, so that the two can be
    compared.  Without earlier weeks it is 0.
    """
    monday = F.trunc(utc_date("sold_at"), "week")
    # The week of the latest sale is not over yet; weeks are counted back from it.
    unfinished = deals.agg(F.max(monday)).scalar()
    weeks = F.floor(F.datediff(unfinished, deals.agg(F.min(monday)).scalar()) / 7).cast("int")
    ago = F.floor(F.datediff(unfinished, monday) / 7).cast("int")
    sold = deals.where("country IS NOT NULL AND product_sold IS NOT NULL").select("country", "product_sold", "quantity", ago.alias("ago"))
    weekly = sold.where("ago > 0").groupBy("country", "product_sold", "ago").agg(F.sum("quantity").alias("units"))
    # One entry per week, however many deals there are.
    pairs = weekly.groupBy("country", "product_sold").agg(F.map_from_entries(F.collect_list(F.struct("ago", "units"))).alias("found"))
    pairs = pairs.withColumn("weeks", weeks)

    def units(k: Column) -> Column:
        return F.coalesce(F.try_element_at("found", k), F.lit(0).cast("long"))

    def median_before(k: int) -> Column:
        known = F.when(F.col("weeks") > k, F.sort_array(F.transform(F.sequence(F.lit(k + 1), "weeks"), units)))
        middle = [F.get(known, F.floor((F.size(known) - odd) / 2).cast("int")) for odd in (0, 1)]
        return F.coalesce((middle[0] + middle[1]) / 2, F.lit(0.0))

    def week(k: int) -> Column:
        return F.struct(
            F.date_sub(unfinished, 7 * k).alias("week_start"),
            (units(F.lit(k)) if k > 0 else F.lit(None).cast("long")).alias("actual_units"),
            F.col("tested" if k > 0 else "next").alias("forecast_units"),
        )

    forecasts = pairs.withColumns({"tested": median_before(AHEAD), "next": median_before(0)})
    rows = F.array(*(week(k) for k in range(AHEAD, -AHEAD, -1)))
    return forecasts.select("country", "product_sold", F.inline(rows))


def weekly_units_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return weekly_forecast(*read_tables(spark, folder, "deals"))
