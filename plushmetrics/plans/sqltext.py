"""SQL fragments for the DuckDB statements that state what an analysis returns.

The statements are kept next to each analysis as independent, plain-SQL
definitions of the same result; tests run them on DuckDB and compare.  These
helpers spell out the exact half-away-from-zero rounding of a ratio with
integer arithmetic, as the Spark side does.
"""

from __future__ import annotations

# Each raw table once per id: copies repeat every column, so DISTINCT * suffices.
CLEAN = """
s AS (SELECT DISTINCT * FROM website_sessions),
pv AS (SELECT DISTINCT * FROM website_pageviews),
o AS (SELECT DISTINCT * FROM shop_orders),
i AS (SELECT DISTINCT * FROM order_items),
r AS (SELECT DISTINCT * FROM order_item_refunds),
p AS (SELECT DISTINCT * FROM products)
"""


def ratio_sql(num: str, den: str, factor: int = 1, num_scale: int = 0, den_scale: int = 0,
              out: str = "DECIMAL(38,2)") -> str:
    """``factor * num / den`` rounded half away from zero to 2 places; NULL if den = 0."""
    n = f"(CAST(({num}) * {10 ** num_scale} AS HUGEINT) * {factor * 100 * 10 ** den_scale})"
    d = f"(CAST(({den}) * {10 ** den_scale} AS HUGEINT) * {10 ** num_scale})"
    return (f"CAST(CASE WHEN {d} = 0 THEN NULL ELSE CAST(sign({n}) * sign({d}) * "
            f"((2 * abs({n}) + abs({d})) // (2 * abs({d}))) AS DECIMAL(38,0)) * 0.01 END AS {out})")


def pct_sql(num: str, den: str, out: str = "DECIMAL(12,2)") -> str:
    return ratio_sql(num, den, factor=100, out=out)


def money_pct_sql(num: str, den: str, out: str = "DECIMAL(12,2)") -> str:
    return ratio_sql(num, den, factor=100, num_scale=2, den_scale=2, out=out)


def money_per_sql(num: str, den: str, out: str = "DECIMAL(38,2)") -> str:
    return ratio_sql(num, den, num_scale=2, out=out)


def channel_sql(col: str = "utm_source") -> str:
    return (f"CASE WHEN lower(trim({col})) IS NULL OR lower(trim({col})) = '' THEN 'direct' "
            f"ELSE lower(trim({col})) END")


def path_sql(col: str = "pageview_url") -> str:
    stripped = f"rtrim(lower(split_part({col}, '?', 1)), '/')"
    return (f"CASE WHEN {stripped} = '' AND starts_with(lower(split_part({col}, '?', 1)), '/') "
            f"THEN '/' ELSE {stripped} END")
