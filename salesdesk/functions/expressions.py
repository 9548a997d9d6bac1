"""Column helpers.  All are built-in Spark expressions, so they stay inside whole-stage codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# A Dutch postal code: four digits, an optional white-space character, two capital letters.
POSTCODE = r"[0-9]{4}\s?[A-Z]{2}"
POSTCODE_WHOLE = rf"^{POSTCODE}$"

RATE = DecimalType(10, 2)

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\u000b\u000c\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A Java regex class matching any one of them.
WHITE_SPACE_CLASS = "[" + "".join(f"\\x{{{ord(c):x}}}" for c in WHITE_SPACE) + "]"

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def percent(numerator: Column | str, denominator: Column | str, scale: int = 2) -> Column:
    """``100 * numerator / denominator`` rounded half up to ``scale`` places, as ``decimal(10,2)``.

    The division runs on wide decimals, so the rounding is exact (no float noise: 23/160 gives
    14.38).  Null when either side is null or the denominator is 0, under ANSI mode too.
    """
    num = _col(numerator).cast("decimal(20,0)")
    den = _col(denominator).cast("decimal(20,0)")
    return F.round(F.try_divide(num, den) * 100, scale).cast(DecimalType(10, scale))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Unrounded ``numerator / denominator`` as a double; null for a zero or null denominator."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def strip_space(text: Column | str) -> Column:
    """Remove Unicode white space (not only U+0020) from both ends."""
    return F.btrim(_col(text), F.lit(WHITE_SPACE))


def fold(text: Column | str) -> Column:
    """Remove Unicode white space at both ends and lower-case, so spelling variants compare equal."""
    return F.lower(strip_space(text))


def postcode_in(text: Column | str) -> Column:
    """The leftmost postal code in ``text``; ``""`` when there is none, null for null."""
    return F.regexp_extract(_col(text), POSTCODE, 0)


def has_postcode(text: Column | str) -> Column:
    return _col(text).rlike(POSTCODE)


def split_address_two_token(address: Column | str) -> tuple[Column, Column]:
    """Split an address into ``(city, postal_code)`` by the two-piece mailing rule.

    The address is cut at commas; only the first two pieces are read.  When the second piece
    holds a postal code anywhere, it is the postal code and the first piece is the city (so a
    "street, postcode, town" address yields the street as city).  Otherwise the first piece is
    the postal code and the second the city.  Both are null without a comma.  Spaces are trimmed.
    """
    pieces = F.split(_col(address), ",")
    t1 = F.get(pieces, 0)
    t2 = F.get(pieces, 1)
    second_has_code = t2.rlike(POSTCODE)
    city = F.when(t2.isNotNull(), F.trim(F.when(second_has_code, t1).otherwise(t2)))
    postal_code = F.when(t2.isNotNull(), F.trim(F.when(second_has_code, t2).otherwise(t1)))
    return city, postal_code


def split_address_full(address: Column | str) -> tuple[Column, Column, Column]:
    """Split an address into ``(street, postal_code, city)`` around its postal-code piece.

    Pieces are cut at commas and trimmed of spaces.  The first piece that is wholly a postal code
    splits the rest: the pieces before it form the street and those after it the city, each
    joined by ``", "``.  A missing part is null; without such a piece all three are null.
    """
    pieces = F.transform(F.split(_col(address), ","), lambda p: F.trim(p))
    at = F.array_position(F.transform(pieces, lambda p: p.rlike(POSTCODE_WHOLE)), True)
    n = F.size(pieces)
    street = F.when(at > 1, F.array_join(F.slice(pieces, F.lit(1), at - 1), ", "))
    postal_code = F.when(at > 0, F.element_at(pieces, at.cast("int")))
    city = F.when((at > 0) & (at < n), F.array_join(F.slice(pieces, at + 1, n - at), ", "))
    return street, postal_code, city


def _micros(ts: Column | str) -> Column:
    return F.unix_micros(_col(ts))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(_micros(ts) / _MICROS_PER_DAY).cast("int"))


def utc_month(ts: Column | str) -> Column:
    """First day of the UTC calendar month of an instant."""
    return F.trunc(utc_date(ts), "month")


def utc_hour(ts: Column | str) -> Column:
    """Hour of day (0-23) of an instant in UTC."""
    return F.floor(F.pmod(_micros(ts), F.lit(_MICROS_PER_DAY)) / _MICROS_PER_HOUR).cast("int")


def utc_weekday(ts: Column | str) -> Column:
    """ISO day of week (1 = Monday .. 7 = Sunday) of an instant in UTC."""
    days = F.floor(_micros(ts) / _MICROS_PER_DAY)
    # 1970-01-01, day 0, was a Thursday (ISO 4).
    return (F.pmod(days + 3, F.lit(7)) + 1).cast("int")
