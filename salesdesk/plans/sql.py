"""Pieces of DuckDB SQL shared by the reference SQL of the queries.

Each query module keeps, next to its code, a SQL text stating the same result over views named
after the input tables; the tests run both and compare.
"""


def pct_sql(num: str, den: str) -> str:
    """Exact ``100 * num / den`` rounded half away from zero to 2 places, as DECIMAL(10,2)."""
    return (
        f"CASE WHEN ({den}) = 0 OR ({den}) IS NULL OR ({num}) IS NULL THEN NULL ELSE "
        f"CAST(CAST(sign({num}) * sign({den}) * ((20000 * abs(CAST({num} AS HUGEINT)) + abs(CAST({den} AS HUGEINT)))"
        f" // (2 * abs(CAST({den} AS HUGEINT)))) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(10,2)) END"
    )


# Unicode white space (the White_Space property), as an RE2 character class.
WHITE = "[\\t\\n\\x0B\\f\\r \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"


def fold_sql(col: str) -> str:
    """Trim Unicode white space at both ends and lower-case."""
    return f"lower(regexp_replace({col}, '^{WHITE}+|{WHITE}+$', '', 'g'))"


POSTCODE_RE = "[0-9]{4}\\s?[A-Z]{2}"
