"""Data-quality checks: quarantines with reasons, conflicting and repeated rows, join gaps and
spelling profiles.  They show what the reports' inner joins and exact matches silently drop or
double count, and let a job separate unusable rows before any report reads them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesdesk import schemas
from salesdesk.functions.expressions import POSTCODE, WHITE_SPACE_CLASS, fold, postcode_in, strip_space
from salesdesk.operators.keys import distinct_keys
from salesdesk.operators.rules import Rule, split_by_rules
from salesdesk.plans.reports import DEFAULT_CLIENT_COUNTRIES
from salesdesk.plans.sql import WHITE, fold_sql
from salesdesk.sources.tables import read_tables

# The five departments of the company, spelled as the reports expect them.
AREAS = ("Games", "Finance", "HR", "Marketing", "IT")

# Sales amounts at or above this are treated as entry errors.
AMOUNT_LIMIT = 10_000_000



# --------------------------------------------------------------------------------------------
# Quarantine rules


def activity_rules() -> list[Rule]:
    made, won = F.col("calls_made"), F.col("calls_successful")
    return [
        ("area_missing", F.col("area").isNull()),
        ("area_unknown", ~F.col("area").isin(list(AREAS))),
        ("calls_missing", made.isNull() | won.isNull()),
        ("calls_negative", (made < 0) | (won < 0)),
        ("success_exceeds_calls", won > made),
    ]


def staff_rules() -> list[Rule]:
    amount = F.col("sales_amount")
    return [
        ("name_missing", F.col("name").isNull()),
        ("amount_missing", amount.isNull()),
        ("amount_out_of_range", (amount < 0) | (amount >= F.lit(AMOUNT_LIMIT))),
        ("address_missing", F.col("address").isNull()),
        ("address_without_postcode", ~F.col("address").rlike(POSTCODE)),
    ]


def _trimmed_email() -> Column:
    return strip_space("email")


def traders_rules() -> list[Rule]:
    e = _trimmed_email()
    ats = F.size(F.split(e, "@")) - 1
    malformed = (ats != 1) | e.startswith("@") | e.endswith("@") | e.rlike(WHITE_SPACE_CLASS)
    return [
        ("email_missing", F.col("email").isNull() | (e == "")),
        ("email_malformed", malformed),
        ("country_missing", F.col("country").isNull()),
    ]


def deals_rules(known_caller: Column) -> list[Rule]:
    quantity = F.col("quantity")
    return [
        ("unknown_caller", ~known_caller),
        ("country_missing", F.col("country").isNull()),
        ("product_missing", F.col("product_sold").isNull()),
        ("quantity_missing", quantity.isNull()),
        ("quantity_not_positive", quantity <= 0),
    ]


def split_activity(activity: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(clean, quarantined)`` activity rows; quarantined rows carry the first broken rule."""
    return split_by_rules(activity, activity_rules())


def split_staff(staff: DataFrame) -> tuple[DataFrame, DataFrame]:
    return split_by_rules(staff, staff_rules())


def split_traders(traders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean clients, and quarantined clients without their names."""
    clean, bad = split_by_rules(traders, traders_rules())
    return clean, bad.select("id", "email", "country", "reason")


def known_callers(activity: DataFrame) -> DataFrame:
    """``_caller``: every distinct employee id of activity."""
    return distinct_keys(activity, "id", "_caller")


def split_deals(deals: DataFrame, activity: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(clean, quarantined)`` deal rows for the product and salesperson reports.

    Deals of unknown callers are found with a left-anti join and the rest with a left-semi join,
    both against the raw activity ids: these joins never multiply rows, so the ids need no
    de-duplication first, and each side stays a plain shuffle that adaptive execution can split
    when one caller holds a large share of the deals (a join against de-duplicated ids could not
    be split).
    """
    ids = activity.select(F.col("id").alias("_caller"))
    on = deals["caller_id"] == ids["_caller"]
    known = deals.join(ids, on, "left_semi")
    unknown = deals.join(ids, on, "left_anti").withColumn("reason", F.lit("unknown_caller"))
    clean, bad = split_by_rules(known, deals_rules(F.lit(True)))
    return clean, bad.unionByName(unknown)


ACTIVITY_QUARANTINE_SQL = """
SELECT *, CASE
  WHEN area IS NULL THEN 'area_missing'
  WHEN area NOT IN ('Games', 'Finance', 'HR', 'Marketing', 'IT') THEN 'area_unknown'
  WHEN calls_made IS NULL OR calls_successful IS NULL THEN 'calls_missing'
  WHEN calls_made < 0 OR calls_successful < 0 THEN 'calls_negative'
  WHEN calls_successful > calls_made THEN 'success_exceeds_calls' END AS reason
FROM activity WHERE reason IS NOT NULL
"""

STAFF_QUARANTINE_SQL = """
SELECT *, CASE
  WHEN name IS NULL THEN 'name_missing'
  WHEN sales_amount IS NULL THEN 'amount_missing'
  WHEN sales_amount < 0 OR sales_amount >= 10000000.00 THEN 'amount_out_of_range'
  WHEN address IS NULL THEN 'address_missing'
  WHEN NOT regexp_matches(address, '[0-9]{4}\\s?[A-Z]{2}') THEN 'address_without_postcode' END AS reason
FROM staff WHERE reason IS NOT NULL
"""

TRADERS_QUARANTINE_SQL = f"""
WITH t AS (SELECT *, regexp_replace(email, '^{WHITE}+|{WHITE}+$', '', 'g') AS e FROM traders)
SELECT id, email, country, CASE
  WHEN email IS NULL OR e = '' THEN 'email_missing'
  WHEN len(string_split(e, '@')) <> 2 OR starts_with(e, '@') OR ends_with(e, '@')
    OR regexp_matches(e, '{WHITE}') THEN 'email_malformed'
  WHEN country IS NULL THEN 'country_missing' END AS reason
FROM t WHERE reason IS NOT NULL
"""

DEALS_QUARANTINE_SQL = """
SELECT d.*, CASE
  WHEN d.caller_id NOT IN (SELECT id FROM activity WHERE id IS NOT NULL) THEN 'unknown_caller'
  WHEN d.country IS NULL THEN 'country_missing'
  WHEN d.product_sold IS NULL THEN 'product_missing'
  WHEN d.quantity IS NULL THEN 'quantity_missing'
  WHEN d.quantity <= 0 THEN 'quantity_not_positive' END AS reason
FROM deals d WHERE reason IS NOT NULL
"""


# --------------------------------------------------------------------------------------------
# Repeated and conflicting rows


def _row_variants(df: DataFrame, source: str) -> DataFrame:
    # Group by every column first (nulls group together), then count variants per id.
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_id = per_row.groupBy("id").agg(
        F.sum("_copies").alias("row_count"), F.count(F.lit(1)).alias("variants")
    )
    return per_id.where(F.col("variants") >= 2).select(F.lit(source).alias("source"), "id", "row_count", "variants")


def conflicting_ids(activity: DataFrame, staff: DataFrame) -> DataFrame:
    """Ids that appear in activity or staff with rows that differ, with row and variant counts."""
    return _row_variants(activity, "activity").unionByName(_row_variants(staff, "staff"))


def conflicting_employee_ids(spark: SparkSession, folder: str) -> DataFrame:
    activity, staff = read_tables(spark, folder, "activity", "staff")
    return conflicting_ids(activity, staff)


CONFLICTING_IDS_SQL = """
WITH a AS (SELECT id, sum(c) AS row_count, count(*) AS variants FROM (SELECT *, count(*) AS c FROM activity GROUP BY ALL) GROUP BY id),
s AS (SELECT id, sum(c) AS row_count, count(*) AS variants FROM (SELECT *, count(*) AS c FROM staff GROUP BY ALL) GROUP BY id)
SELECT 'activity' AS source, id, CAST(row_count AS BIGINT) AS row_count, variants FROM a WHERE variants >= 2
UNION ALL
SELECT 'staff', id, CAST(row_count AS BIGINT), variants FROM s WHERE variants >= 2
"""


#: Tasks that share the copies of one deal.
COPY_SHARES = 8


def repeated_rows(deals: DataFrame) -> DataFrame:
    """Deal rows delivered more than once, with their number of copies.

    Almost every row is its own group, so a task that counted a whole piece of a file would hold all of
    it.  Rows are dealt out first, to several tasks for the copies of one row, and counted in smaller pieces.
    """
    dealt = deals.repartition(*deals.columns, (F.rand(3) * COPY_SHARES).cast("int"))
    per_row = dealt.groupBy(*deals.columns).agg(F.count(F.lit(1)).alias("copies"))
    return per_row.where(F.col("copies") >= 2)


def repeated_deal_rows(spark: SparkSession, folder: str) -> DataFrame:
    (deals,) = read_tables(spark, folder, "deals")
    return repeated_rows(deals)


REPEATED_DEAL_ROWS_SQL = """
SELECT caller_id, company, country, product_sold, quantity, sold_at, count(*) AS copies
FROM deals GROUP BY ALL HAVING count(*) >= 2
"""


# --------------------------------------------------------------------------------------------
# Join gaps


def orphan_callers(deals: DataFrame, activity: DataFrame, staff: DataFrame) -> DataFrame:
    """Callers of deals missing from activity or from staff, with the deal rows and units that
    the reports' inner joins would lose."""
    per_caller = deals.groupBy("caller_id").agg(
        F.count(F.lit(1)).alias("deal_rows"), F.sum("quantity").alias("units")
    )
    in_activity = distinct_keys(activity, "id", "_a").withColumn("in_activity", F.lit(True))
    in_staff = distinct_keys(staff, "id", "_s").withColumn("in_staff", F.lit(True))
    joined = per_caller.join(in_activity, per_caller["caller_id"] == in_activity["_a"], "left").join(
        in_staff, per_caller["caller_id"] == in_staff["_s"], "left"
    )
    flags = joined.select(
        "caller_id",
        F.coalesce("in_activity", F.lit(False)).alias("in_activity"),
        F.coalesce("in_staff", F.lit(False)).alias("in_staff"),
        "deal_rows",
        "units",
    )
    return flags.where(~(F.col("in_activity") & F.col("in_staff")))


def orphan_deal_callers(spark: SparkSession, folder: str) -> DataFrame:
    deals, activity, staff = read_tables(spark, folder, "deals", "activity", "staff")
    return orphan_callers(deals, activity, staff)


ORPHAN_CALLERS_SQL = """
WITH d AS (SELECT caller_id, count(*) AS deal_rows, CAST(sum(quantity) AS BIGINT) AS units FROM deals GROUP BY caller_id)
SELECT caller_id,
  caller_id IN (SELECT id FROM activity WHERE id IS NOT NULL) AS in_activity,
  caller_id IN (SELECT id FROM staff WHERE id IS NOT NULL) AS in_staff, deal_rows, units
FROM d WHERE NOT (in_activity AND in_staff)
"""


def join_gaps(activity: DataFrame, staff: DataFrame) -> DataFrame:
    """Employee ids present in only one of activity and staff, with their row count there."""
    a = activity.groupBy("id").agg(F.count(F.lit(1)).alias("_in_activity"))
    s = staff.groupBy("id").agg(F.count(F.lit(1)).alias("_in_staff"))
    both = a.join(s, "id", "full").where(F.col("_in_activity").isNull() | F.col("_in_staff").isNull())
    return both.select(
        "id",
        F.when(F.col("_in_staff").isNull(), F.lit("staff")).otherwise(F.lit("activity")).alias("missing_from"),
        F.coalesce("_in_activity", "_in_staff").alias("row_count"),
    )


def employee_join_gaps(spark: SparkSession, folder: str) -> DataFrame:
    activity, staff = read_tables(spark, folder, "activity", "staff")
    return join_gaps(activity, staff)


JOIN_GAPS_SQL = """
WITH a AS (SELECT id, count(*) AS n FROM activity GROUP BY id), s AS (SELECT id, count(*) AS n FROM staff GROUP BY id)
SELECT coalesce(a.id, s.id) AS id, CASE WHEN s.id IS NULL THEN 'staff' ELSE 'activity' END AS missing_from,
  coalesce(a.n, s.n) AS row_count
FROM a FULL JOIN s ON a.id = s.id WHERE a.id IS NULL OR s.id IS NULL
"""


def namesakes(staff: DataFrame) -> DataFrame:
    """Names held by two or more employee ids, with the summed amount of their distinct
    ``(id, sales_amount)`` pairs: the people the best-salesperson report merges."""
    named = staff.where(F.col("name").isNotNull())
    amounts = named.select("name", "id", "sales_amount").distinct().groupBy("name").agg(
        F.sum("sales_amount").cast("decimal(38,2)").alias("total_amount")
    )
    ids = named.select("name", "id").distinct().groupBy("name").agg(F.count(F.lit(1)).alias("ids"))
    return ids.where(F.col("ids") >= 2).join(amounts, "name").select("name", "ids", "total_amount")


def namesake_employees(spark: SparkSession, folder: str) -> DataFrame:
    (staff,) = read_tables(spark, folder, "staff")
    return namesakes(staff)


NAMESAKES_SQL = """
WITH p AS (SELECT DISTINCT name, id, sales_amount FROM staff WHERE name IS NOT NULL)
SELECT name, count(DISTINCT id) AS ids, CAST(sum(sales_amount) AS DECIMAL(38,2)) AS total_amount
FROM p GROUP BY name HAVING count(DISTINCT id) >= 2
"""


def clients_without_cards(
    traders: DataFrame, financials: DataFrame, countries: Sequence[str] = DEFAULT_CLIENT_COUNTRIES
) -> DataFrame:
    """Clients of ``countries`` that the client extract leaves out for lack of a financial row."""
    chosen = traders.where(F.col("country").isin(list(countries)))
    # An anti join keeps each client row at most once, so the ids need no de-duplication.
    missing = chosen.join(financials.select("id"), "id", "left_anti")
    return missing.select(F.col("id").alias("client_identifier"), "email", "country")


def clients_without_financials(spark: SparkSession, folder: str) -> DataFrame:
    traders, financials = read_tables(spark, folder, "traders", "financials")
    return clients_without_cards(traders, financials)


CLIENTS_WITHOUT_FINANCIALS_SQL = """
SELECT id AS client_identifier, email, country FROM traders
WHERE country IN ('United Kingdom', 'Netherlands') AND id NOT IN (SELECT id FROM financials WHERE id IS NOT NULL)
"""


# --------------------------------------------------------------------------------------------
# Text profiles


def address_shapes(staff: DataFrame) -> DataFrame:
    """Staff addresses counted by shape, showing how many the two-piece mailing rule reads right."""
    pieces = F.split(F.col("address"), ",")
    first_has, second_has = F.get(pieces, 0).rlike(POSTCODE), F.get(pieces, 1).rlike(POSTCODE)
    n = F.size(pieces)
    shape = (
        F.when(F.col("address").isNull(), "null")
        .when(n == 1, "no_comma")
        .when(second_has, "postcode_second")
        .when(first_has, "postcode_first")
        .otherwise("other")
    )
    return staff.select(shape.alias("shape"), (F.col("address").isNotNull() & (n >= 3)).alias("_3plus")).groupBy(
        "shape"
    ).agg(F.count(F.lit(1)).alias("row_count"), F.count_if("_3plus").alias("pieces_3plus"))


def address_shape_profile(spark: SparkSession, folder: str) -> DataFrame:
    (staff,) = read_tables(spark, folder, "staff")
    return address_shapes(staff)


ADDRESS_SHAPES_SQL = """
WITH p AS (SELECT address, string_split(address, ',') AS pieces FROM staff)
SELECT CASE WHEN address IS NULL THEN 'null' WHEN len(pieces) = 1 THEN 'no_comma'
    WHEN regexp_matches(pieces[2], '[0-9]{4}\\s?[A-Z]{2}') THEN 'postcode_second'
    WHEN regexp_matches(pieces[1], '[0-9]{4}\\s?[A-Z]{2}') THEN 'postcode_first' ELSE 'other' END AS shape,
  count(*) AS row_count, count(*) FILTER (WHERE address IS NOT NULL AND len(pieces) >= 3) AS pieces_3plus
FROM p GROUP BY 1
"""


def _spellings(df: DataFrame, source: str) -> DataFrame:
    values = df.where(F.col("country").isNotNull()).groupBy("country").agg(F.count(F.lit(1)).alias("_rows"))
    folded = values.groupBy(fold("country").alias("folded")).agg(
        F.sort_array(F.collect_list("country")).alias("spellings"),
        F.sum("_rows").alias("row_count"),
    )
    return folded.where(F.size("spellings") > 1).select(F.lit(source).alias("source"), "folded", "spellings", "row_count")


def spelling_variants(deals: DataFrame, traders: DataFrame) -> DataFrame:
    """Country values of deals and traders that differ only in case or surrounding white space."""
    return _spellings(deals, "deals").unionByName(_spellings(traders, "traders"))


def country_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    deals, traders = read_tables(spark, folder, "deals", "traders")
    return spelling_variants(deals, traders)


def _spellings_sql(table: str) -> str:
    return f"""
SELECT '{table}' AS source, folded, list_sort(list(country)) AS spellings, CAST(sum(n) AS BIGINT) AS row_count
FROM (SELECT country, {fold_sql('country')} AS folded, count(*) AS n FROM {table} WHERE country IS NOT NULL GROUP BY 1, 2)
GROUP BY folded HAVING count(*) > 1
"""


SPELLING_VARIANTS_SQL = _spellings_sql("deals") + "UNION ALL" + _spellings_sql("traders")


def shared_emails(traders: DataFrame) -> DataFrame:
    """Normalized e-mail addresses used by two or more client ids, with those ids sorted."""
    pairs = traders.where(F.col("email").isNotNull()).select(fold("email").alias("address"), "id").distinct()
    per_address = pairs.groupBy("address").agg(
        F.count(F.lit(1)).alias("clients"), F.sort_array(F.collect_list("id")).alias("ids")
    )
    return per_address.where(F.col("clients") >= 2)


def shared_client_emails(spark: SparkSession, folder: str) -> DataFrame:
    (traders,) = read_tables(spark, folder, "traders")
    return shared_emails(traders)


SHARED_EMAILS_SQL = f"""
SELECT address, count(*) AS clients, list_sort(list(id)) AS ids
FROM (SELECT DISTINCT {fold_sql('email')} AS address, id FROM traders WHERE email IS NOT NULL)
GROUP BY address HAVING count(*) >= 2
"""


def postcodes(staff: DataFrame) -> DataFrame:
    """Every staff row with the first postal code found anywhere in its address."""
    return staff.select("id", "address", postcode_in("address").alias("postal_code"))


def staff_postcodes(spark: SparkSession, folder: str) -> DataFrame:
    (staff,) = read_tables(spark, folder, "staff")
    return postcodes(staff)


STAFF_POSTCODES_SQL = """
SELECT id, address, regexp_extract(address, '[0-9]{4}\\s?[A-Z]{2}', 0) AS postal_code FROM staff
"""


def type_activity(raw: DataFrame) -> DataFrame:
    """Type text activity columns as declared; values that do not spell an integer become null."""
    return schemas.conform(raw, schemas.ACTIVITY, strict=False)
