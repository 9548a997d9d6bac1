"""Who works which account, which sales came back, what a deal is worth and when sales levels changed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesdesk.functions.expressions import utc_date
from salesdesk.operators.timeline import latest_before, over_earlier
from salesdesk.scratch import Scratch
from salesdesk.sources.tables import read_tables

# --------------------------------------------------------------------------------------------
# Who works an account


def handovers(deals: DataFrame) -> DataFrame:
    """Every sale to a company by another caller than the one who sold to it last before.

    If several callers share the last moment before, the smallest id counts.
    """
    sales = deals.where("company IS NOT NULL").select("company", "sold_at", "caller_id").distinct()
    event = F.struct("sold_at", (-F.col("caller_id")).alias("caller"))
    before = latest_before(sales, ["company"], "sold_at", event, "before")
    return before.where("-before.caller <> caller_id").select(
        "company", "sold_at", "caller_id",
        (-F.col("before.caller")).alias("previous_caller_id"), F.col("before.sold_at").alias("previous_sold_at"),
    )


def account_handovers(spark: SparkSession, folder: str) -> DataFrame:
    return handovers(*read_tables(spark, folder, "deals"))


HANDOVERS_SQL = """
WITH r AS (SELECT DISTINCT company, sold_at, caller_id FROM deals WHERE company IS NOT NULL),
m AS (SELECT company, sold_at, min(caller_id) AS caller FROM r GROUP BY ALL),
p AS (
  SELECT *, lag(caller) OVER w AS previous_caller_id, lag(sold_at) OVER w AS previous_sold_at
  FROM m WINDOW w AS (PARTITION BY company ORDER BY sold_at)
)
SELECT r.company, r.sold_at, r.caller_id, previous_caller_id, previous_sold_at
FROM r JOIN p ON r.company = p.company AND r.sold_at = p.sold_at WHERE r.caller_id <> previous_caller_id
"""


def overlaps(deals: DataFrame) -> DataFrame:
    """Per company, its distinct callers, the most of them active at one moment, and the first such moment.

    A caller is active from the first to the last sale to the company, both included.
    """
    spans = deals.where("company IS NOT NULL").groupBy("company", "caller_id").agg(
        F.min("sold_at").alias("first"), F.max("sold_at").alias("last")
    )
    moments = spans.select("company", F.inline(F.array(
        F.struct(F.col("first").alias("at"), F.lit(1).alias("begins"), F.lit(0).alias("ends")),
        F.struct(F.col("last").alias("at"), F.lit(0).alias("begins"), F.lit(1).alias("ends")),
    )))
    moments = moments.groupBy("company", "at").agg(F.sum("begins").alias("begins"), F.sum("ends").alias("ends"))

    def both(today: Column, days: Column) -> Column:
        return F.coalesce(today, F.lit(0)) + F.coalesce(days, F.lit(0))

    active = over_earlier(moments, ["company"], "at", F.col("begins") - F.col("ends"), "before", F.sum, both)
    # Who ends at a moment is still active then.
    active = active.withColumn("active", F.col("before") + F.col("begins"))
    peak = F.max(F.struct("active", (-F.unix_micros("at")).alias("at")))
    return active.groupBy("company").agg(F.sum("begins").alias("callers"), peak.alias("peak")).select(
        "company", "callers", F.col("peak.active").alias("peak_callers"), F.timestamp_micros(-F.col("peak.at")).alias("peak_at")
    )


def overlapping_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return overlaps(*read_tables(spark, folder, "deals"))


OVERLAPS_SQL = """
WITH s AS (SELECT company, caller_id, min(sold_at) AS f, max(sold_at) AS l FROM deals WHERE company IS NOT NULL GROUP BY ALL),
a AS (
  SELECT x.company, x.f AS moment, (SELECT count(*) FROM s y WHERE y.company = x.company AND y.f <= x.f AND y.l >= x.f) AS n
  FROM (SELECT DISTINCT company, f FROM s) x
), p AS (SELECT company, n, moment FROM a QUALIFY row_number() OVER (PARTITION BY company ORDER BY n DESC, moment) = 1)
SELECT p.company, (SELECT count(*) FROM s WHERE s.company = p.company) AS callers, n AS peak_callers, moment AS peak_at FROM p
"""

# --------------------------------------------------------------------------------------------
# Returns


def returns(deals: DataFrame) -> DataFrame:
    """Every return with the sale it undoes: the latest earlier one of the same company and product
    with at least as many units; nulls without one.

    "At least as many" has to become an equality to be joined on.  Of two numbers, the larger has a
    one where they first differ in binary.  So a sale is listed under each of its ones, with the
    digits before it, and a return looks under each of its zeros; numbers that are equal are found
    under all their digits.  That is a few entries a row, whatever the size of the group.
    """
    work = Scratch(deals.sparkSession, "returns")
    goods = ["company", "product_sold"]
    sent_back = deals.where("quantity < 0").distinct()
    traced = sent_back.where("company IS NOT NULL AND product_sold IS NOT NULL").select(*goods, "sold_at", (-F.col("quantity")).alias("units")).distinct()
    groups = traced.groupBy(*goods).agg(F.min("units").alias("fewest"), F.max("sold_at").alias("latest"))
    # Numbers stand for the texts from here on; written, they stay the same.
    groups = work.table(groups.withColumn("group", F.monotonically_increasing_id()), "groups")

    def entries(digit: int) -> Column:
        """``(place, digits before it)`` of every place where ``units`` has ``digit``, and all digits."""
        places = F.filter(F.sequence(F.lit(0), F.lit(61)), lambda k: F.call_function("getbit", F.col("units"), k) == digit)
        listed = F.transform(places, lambda k: F.struct(k.alias("place"), F.call_function("shiftright", F.col("units"), k + 1).alias("digits")))
        return F.explode(F.concat(listed, F.array(F.struct(F.lit(-1).alias("place"), F.col("units").alias("digits")))))

    keys = ["group", "entry"]
    sold = F.struct("sold_at", (-F.col("caller_id")).alias("seller"), "quantity")
    sales = deals.where("quantity > 0").join(groups, goods).where("quantity >= fewest AND sold_at < latest")
    offers = sales.select("group", "sold_at", F.col("quantity").alias("units"), sold.alias("sale")).select("*", entries(1).alias("entry"))
    none = F.lit(None).cast(offers.schema["sale"].dataType)
    asked = traced.join(groups, goods).select("group", "sold_at", "units", none.alias("sale"), entries(0).alias("entry"))
    offers = offers.join(asked.select(*keys).distinct(), keys, "left_semi").select(*asked.columns)
    found = latest_before(asked.union(offers), keys, "sold_at", F.col("sale"), "found").where("sale IS NULL AND found IS NOT NULL")
    best = found.groupBy("group", "sold_at", "units").agg(F.max("found").alias("found"))
    best = best.join(groups, "group").select(*goods, "sold_at", (-F.col("units")).alias("quantity"), "found")
    return sent_back.join(best, [*goods, "sold_at", "quantity"], "left").select(
        *deals.columns, (-F.col("found.seller")).alias("seller_id"), F.col("found.sold_at").alias("sale_at"), F.col("found.quantity").alias("sale_quantity")
    )


def returned_sales(spark: SparkSession, folder: str) -> DataFrame:
    return returns(*read_tables(spark, folder, "deals"))


RETURNED_SALES_SQL = """
WITH d AS (SELECT DISTINCT * FROM deals), r AS (SELECT *, row_number() OVER () AS n FROM d WHERE quantity < 0)
SELECT r.* EXCLUDE n, s.caller_id AS seller_id, s.sold_at AS sale_at, s.quantity AS sale_quantity
FROM r LEFT JOIN d s ON s.company = r.company AND s.product_sold = r.product_sold AND s.sold_at < r.sold_at AND s.quantity >= -r.quantity
QUALIFY row_number() OVER (PARTITION BY r.n ORDER BY s.sold_at DESC, s.caller_id, s.quantity DESC) = 1
"""

# --------------------------------------------------------------------------------------------
# What a deal is worth


def shared_amounts(deals: DataFrame, staff: DataFrame) -> DataFrame:
    """Every deal with its ``amount``: its share, by units, of its caller's largest sales amount.

    Shares are cut to whole cents, and the cents left go to the deals with the largest parts cut
    off, the earliest first.  Deals of one caller with equal units have equal parts, so only one row
    per caller and number of units is needed to see who gets a cent.  Where there are fewer cents than
    equal parts, deals get one until a certain moment, which is found without their texts.  So whole
    deals are shuffled once; only those at such a moment are ranked, if it has too few cents for all.
    ``amount`` is null without a total of 0 or more, or without a deal of positive units.
    """
    work = Scratch(deals.sparkSession, "amounts")
    units = F.greatest(F.coalesce("quantity", F.lit(0)), F.lit(0))
    cents = staff.groupBy(F.col("id").alias("caller_id")).agg((F.max("sales_amount") * 100).cast("decimal(18,0)").alias("_cents"))
    caller = Window.partitionBy("caller_id")
    sizes = deals.groupBy("caller_id", units.alias("_units")).agg(F.count(F.lit(1)).alias("_n")).withColumn("_all", F.sum(F.col("_units") * F.col("_n")).over(caller))
    sizes = sizes.where("_all > 0").join(cents.where("_cents >= 0"), "caller_id")
    part = F.col("_cents") * F.col("_units").cast("decimal(19,0)")
    whole = F.col("_all").cast("decimal(19,0)")
    sizes = sizes.withColumns({"_rest": part % whole, "_share": F.call_function("div", part, whole)})
    left = F.col("_cents") - F.sum(F.col("_share").cast("decimal(18,0)") * F.col("_n")).over(caller)
    upto = F.sum("_n").over(caller.orderBy(F.desc("_rest")))
    sizes = sizes.withColumns({"_left": left.cast("long"), "_upto": upto, "_same": F.sum("_n").over(Window.partitionBy("caller_id", "_rest"))})
    # Cents for the deals of this part: for all of them, none, or the first few.
    sizes = sizes.select("caller_id", "_units", "_share", "_same", F.greatest(F.least(F.col("_left") - F.col("_upto") + F.col("_same"), "_same"), F.lit(0)).alias("_extra"))
    sizes = work.table(sizes, "sizes")
    divided = (F.col("_extra") > 0) & (F.col("_extra") < F.col("_same"))

    def of_caller(parts: DataFrame) -> Column:
        return (deals["caller_id"] == parts["caller_id"]) & (units == parts["_units"])

    def both(today: Column, days: Column) -> Column:
        return F.coalesce(today, F.lit(0)) + F.coalesce(days, F.lit(0))

    shared = sizes.where(divided)
    torn = work.table(deals.join(shared, of_caller(shared)).select(deals["caller_id"], "sold_at", "_extra"), "torn")
    placed = over_earlier(torn, ["caller_id"], "sold_at", F.lit(1), "_before", F.sum, both)
    ends = placed.where("_before < _extra").groupBy("caller_id", "sold_at", "_before", "_extra").agg(F.count(F.lit(1)).alias("_n"))
    # The last moment with a cent, and how many of its deals get one if not all do.
    few = F.when(F.col("_before") + F.col("_n") > F.col("_extra"), F.col("_extra") - F.col("_before"))
    ends = ends.where("_before + _n >= _extra").select("caller_id", F.col("sold_at").alias("_until"), few.alias("_few"))
    ends = work.table(shared.join(ends, "caller_id").select("caller_id", "_units", "_share", "_until", "_few"), "ends")
    work.drop("torn")
    # Not many, as a rule; in a table of their own, so that the planner knows.
    tied = work.table(ends.where("_few IS NOT NULL"), "tied")

    parts = sizes.where(~divided).select("caller_id", "_units", "_share", (F.col("_extra") > 0).alias("_gets")).unionByName(ends, allowMissingColumns=True)
    priced = deals.join(parts, of_caller(parts), "left").where(~F.coalesce(F.expr("_few IS NOT NULL AND sold_at = _until"), F.lit(False)))
    priced = priced.withColumn("_cent", F.coalesce("_gets", F.expr("sold_at <= _until")).cast("int"))
    order = [F.asc_nulls_last(c) for c in ("company", "country", "product_sold", "quantity")]
    place = F.row_number().over(Window.partitionBy(deals["caller_id"], "sold_at").orderBy(*order))
    ranked = deals.join(tied, of_caller(tied) & (deals["sold_at"] == tied["_until"])).withColumn("_cent", (place <= F.col("_few")).cast("int"))
    amount = ((F.col("_share") + F.col("_cent")).cast("decimal(18,0)") / 100).cast("decimal(18,2)").alias("amount")
    columns = [deals[c] for c in deals.columns]
    return priced.select(*columns, amount).union(ranked.select(*columns, amount))


def deal_amounts(spark: SparkSession, folder: str) -> DataFrame:
    return shared_amounts(*read_tables(spark, folder, "deals", "staff"))


DEAL_AMOUNTS_SQL = """
WITH t AS (SELECT id, CAST(max(sales_amount) * 100 AS HUGEINT) AS cents FROM staff GROUP BY id),
d AS (SELECT *, CAST(greatest(coalesce(quantity, 0), 0) AS HUGEINT) AS units FROM deals),
p AS (
  SELECT d.*, cents, CASE WHEN cents >= 0 AND sum(units) OVER w > 0 THEN cents * units // sum(units) OVER w END AS share,
    CASE WHEN cents >= 0 AND sum(units) OVER w > 0 THEN cents * units % sum(units) OVER w END AS rest
  FROM d LEFT JOIN t ON caller_id = id WINDOW w AS (PARTITION BY caller_id)
)
SELECT caller_id, company, country, product_sold, quantity, sold_at, CAST((share + CASE WHEN row_number() OVER (
    PARTITION BY caller_id ORDER BY rest DESC, sold_at, company NULLS LAST, country NULLS LAST, product_sold NULLS LAST, quantity NULLS LAST
  ) <= cents - sum(share) OVER (PARTITION BY caller_id) THEN 1 ELSE 0 END) AS DECIMAL(18,0)) * 0.01 AS amount
FROM p
"""

# --------------------------------------------------------------------------------------------
# Changed sales levels

#: Weeks on each side of a change, at least.
LEAST_WEEKS = 4


def level_shifts(deals: DataFrame) -> DataFrame:
    """Per country and product, the week from which weekly units differ most from those before.

    All complete weeks (from Monday, UTC) count, those without a sale too.  The change chosen is the one
    whose two means leave the smallest squared error, the earliest of equals; ``explained`` is the
    part of the variation that it removes.  Pairs with the same units every week have no change.
    """
    monday = F.trunc(utc_date("sold_at"), "week")
    first, unfinished = deals.agg(F.min(monday)).scalar(), deals.agg(F.max(monday)).scalar()

    def number(day: Column) -> Column:
        return F.floor(F.datediff(day, first) / 7).cast("int")

    pair = ["country", "product_sold"]
    weekly = (
        deals.where("country IS NOT NULL AND product_sold IS NOT NULL").groupBy(*pair, number(monday).alias("week"))
        .agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("units"))
        .withColumn("weeks", number(unfinished)).where("week < weeks")
    )
    # From here on there is one row per pair and week, however many deals there are.
    sums = weekly.groupBy(*pair, "weeks").agg(
        F.map_from_entries(F.collect_list(F.struct("week", "units"))).alias("found"),
        F.sum("units").alias("total"), F.sum(F.col("units").cast("double") ** 2).alias("squares"),
    )
    each = sums.where(F.col("weeks") >= 2 * LEAST_WEEKS).select("*", F.explode(F.sequence(F.lit(0), F.col("weeks") - 1)).alias("n"))
    earlier = Window.partitionBy(*pair).orderBy("n").rowsBetween(Window.unboundedPreceding, -1)
    each = each.withColumn("before", F.sum(F.coalesce(F.try_element_at("found", F.col("n")), F.lit(0))).over(earlier))
    each = each.where((F.col("n") >= LEAST_WEEKS) & (F.col("n") <= F.col("weeks") - LEAST_WEEKS))
    rest, after = F.col("weeks") - F.col("n"), F.col("total") - F.col("before")
    # Both sums of squares as whole numbers: a split leaves the less, the larger the gain.
    gain = (F.col("before") * rest - after * F.col("n")).cast("double") ** 2 / (F.col("n") * rest)
    spread = F.col("weeks") * F.col("squares") - F.col("total").cast("double") ** 2
    best = F.max(F.struct(
        gain.alias("gain"), (-F.col("n")).alias("n"), (F.col("before") / F.col("n")).alias("mean_before"), (after / rest).alias("mean_after"), spread.alias("spread"),
    ))
    return each.groupBy(*pair).agg(best.alias("best")).where("best.spread > 0").select(
        *pair, F.date_add(first, (-7 * F.col("best.n")).cast("int")).alias("shift_week"),
        "best.mean_before", "best.mean_after", (F.col("best.gain") / F.col("best.spread")).alias("explained"),
    )


def sales_level_shifts(spark: SparkSession, folder: str) -> DataFrame:
    return level_shifts(*read_tables(spark, folder, "deals"))


LEVEL_SHIFTS_SQL = """
WITH d AS (SELECT *, CAST(date_trunc('week', timezone('UTC', sold_at)) AS DATE) AS week FROM deals),
b AS (SELECT min(week) AS first, max(week) AS open FROM d),
w AS (SELECT CAST(first + CAST(7 * i AS INTEGER) AS DATE) AS week, i, (open - first) // 7 AS n FROM b, range(0, 60) r(i) WHERE first + CAST(7 * i AS INTEGER) < open),
p AS (SELECT DISTINCT country, product_sold FROM d WHERE country IS NOT NULL AND product_sold IS NOT NULL),
s AS (SELECT country, product_sold, week, sum(quantity) AS units FROM d GROUP BY ALL),
u AS (
  SELECT p.*, w.*, CAST(coalesce(units, 0) AS HUGEINT) AS units
  FROM p CROSS JOIN w LEFT JOIN s ON s.country = p.country AND s.product_sold = p.product_sold AND s.week = w.week
), c AS (
  SELECT *, coalesce(sum(units) OVER (PARTITION BY country, product_sold ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS x,
    sum(units) OVER q AS total, sum(units * units) OVER q AS squares FROM u WINDOW q AS (PARTITION BY country, product_sold)
), e AS (
  SELECT *, total - x AS y, CAST((x * (n - i) - (total - x) * i) ** 2 AS DOUBLE) / (i * (n - i)) AS gain
  FROM c WHERE i >= 4 AND n - i >= 4 AND n * squares > total * total
)
SELECT country, product_sold, week AS shift_week, CAST(x AS DOUBLE) / i AS mean_before, CAST(y AS DOUBLE) / (n - i) AS mean_after,
  gain / CAST(n * squares - total * total AS DOUBLE) AS explained
FROM e QUALIFY row_number() OVER (PARTITION BY country, product_sold ORDER BY gain DESC, i) = 1
"""
