"""Declared schemas of the five input tables and helpers that type raw text columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(18, 2)

ACTIVITY = StructType(
    [
        StructField("id", LongType()),
        StructField("area", StringType()),
        StructField("calls_made", LongType()),
        StructField("calls_successful", LongType()),
    ]
)

STAFF = StructType(
    [
        StructField("id", LongType()),
        StructField("name", StringType()),
        StructField("address", StringType()),
        StructField("sales_amount", MONEY),
    ]
)

DEALS = StructType(
    [
        StructField("caller_id", LongType()),
        StructField("company", StringType()),
        StructField("country", StringType()),
        StructField("product_sold", StringType()),
        StructField("quantity", LongType()),
        StructField("sold_at", TimestampType()),
    ]
)

TRADERS = StructType(
    [
        StructField("id", LongType()),
        StructField("first_name", StringType()),
        StructField("last_name", StringType()),
        StructField("email", StringType()),
        StructField("country", StringType()),
    ]
)

FINANCIALS = StructType(
    [
        StructField("id", LongType()),
        StructField("btc_a", StringType()),
        StructField("cc_t", StringType()),
        StructField("cc_n", StringType()),
    ]
)

#: Deals with the time at which each was delivered.
DEAL_ARRIVALS = StructType([*DEALS.fields, StructField("delivered_at", TimestampType())])

#: Tables by name; ``_next`` ones are the following delivery of the same table.
TABLES: dict[str, StructType] = {
    "activity": ACTIVITY,
    "staff": STAFF,
    "deals": DEALS,
    "traders": TRADERS,
    "financials": FINANCIALS,
    "traders_next": TRADERS,
    "financials_next": FINANCIALS,
    "deal_arrivals": DEAL_ARRIVALS,
}

# An integer written as an optional sign and decimal digits, with white space around it.
INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"


def lenient_cast(column: Column, data_type: DataType) -> Column:
    """Cast text to ``data_type``, giving null instead of failing on values that do not parse.

    Integers accept only an optional sign and digits (surrounding white space allowed), so
    ``"1.5"``, ``"12.0"``, ``""`` and ``"-"`` become null rather than being truncated.
    """
    if isinstance(data_type, LongType):
        return F.when(column.rlike(INTEGER_TEXT), F.trim(column, F.lit(" \t\n\r\f\u000b")).try_cast(data_type))
    if isinstance(data_type, StringType):
        return column
    return column.try_cast(data_type)


def conform(df: DataFrame, schema: StructType, strict: bool = True) -> DataFrame:
    """Select the columns of ``schema`` by name and cast them to the declared types.

    ``strict=True`` uses plain casts, so junk fails under ANSI mode; ``strict=False`` turns
    anything unparseable into null.  Extra input columns are dropped; a missing column raises.
    """
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"input lacks columns {missing}")
    cols = []
    for field in schema.fields:
        source = F.col(field.name)
        typed = source.cast(field.dataType) if strict else lenient_cast(source, field.dataType)
        cols.append(typed.alias(field.name))
    return df.select(*cols)
