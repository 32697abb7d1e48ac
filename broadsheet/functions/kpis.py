"""Advertising KPIs with exact half-up rounding.

Rounding a double quotient goes wrong at ties (57 / 800 is not exactly 0.07125 in
binary), so every ratio here is formed from integers: for ``n >= 0`` and ``d > 0``,
``round(n / d, k)`` is ``(2 * n * 10^k + d) div (2 * d) / 10^k``. The sign of a
negative numerator is applied afterwards (half away from zero).

A zero, negative or NULL denominator gives ``0.0``; a NULL numerator over a
positive denominator gives NULL.
"""

from __future__ import annotations

from math import gcd

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio_half_up(num: Column | str, den: Column | str, decimals: int, num_scale: int = 1,
                  den_scale: int = 1) -> Column:
    """``round((num * num_scale) / (den * den_scale), decimals)`` half up, from integer inputs.

    ``num`` and ``den`` must be integral. Returns a double.
    """
    n = _c(num).cast("bigint")
    d = _c(den).cast("bigint")
    p = 10 ** decimals
    # Without common factors the products stay within 64 bits for any sum that is.
    common = gcd(p * num_scale, den_scale)
    up, down = p * num_scale // common, den_scale // common
    whole = F.when(d > 0, d) * F.lit(down)
    # Of the numerator, whole multiples are set apart, so that only a remainder is scaled.
    mag = (F.call_function("div", F.abs(n), whole) * F.lit(up)
           + F.call_function("div", F.pmod(F.abs(n), whole) * F.lit(2 * up) + whole, whole * 2))
    signed = mag * F.when(n < 0, -1).otherwise(1)
    value = signed.cast("double") / F.lit(float(p))
    return F.when(d.isNull() | (d <= 0), F.lit(0.0)).when(n.isNull(), F.lit(None).cast("double")).otherwise(value)


def ctr(clicks: Column | str = "clicks", impressions: Column | str = "impression") -> Column:
    """Clicks per impression, 4 decimals, not capped at 1."""
    return ratio_half_up(clicks, impressions, 4)


def cpc_from_micros(cost_micros: Column | str, clicks: Column | str = "clicks") -> Column:
    """Cost per click, 2 decimals, from a cost in millionths of a currency unit."""
    return ratio_half_up(cost_micros, clicks, 2, den_scale=10**6)


def rpm_from_micros(revenue_micros: Column | str, impressions: Column | str = "impression") -> Column:
    """Revenue per thousand impressions, 2 decimals, from revenue in millionths."""
    return ratio_half_up(revenue_micros, impressions, 2, num_scale=1000, den_scale=10**6)


def cpc_from_cents(cost_cents: Column | str, clicks: Column | str = "clicks") -> Column:
    """Cost per click, 2 decimals, from a cost in hundredths."""
    return ratio_half_up(cost_cents, clicks, 2, den_scale=100)


def rpm_from_cents(revenue_cents: Column | str, impressions: Column | str = "impression") -> Column:
    """Revenue per thousand impressions, 2 decimals, from revenue in hundredths."""
    return ratio_half_up(revenue_cents, impressions, 2, num_scale=1000, den_scale=100)


def money_to_cents(c: Column | str) -> Column:
    """A money column (double with at most 2 decimals) as exact integer hundredths."""
    return F.round(_c(c).cast("decimal(38,2)") * 100, 0).cast("bigint")


def add_kpis(df: DataFrame, impression: str = "impression", clicks: str = "clicks", cost: str = "cost",
             revenue: str = "revenue") -> DataFrame:
    """Add ``calc_ctr``, ``calc_cpc`` and ``calc_rpm`` from count and money columns.

    Money columns are read as hundredths, as the synthetic measures and any
    two-decimal money column are.
    """
    return df.withColumns({
        "calc_ctr": ctr(clicks, impression),
        "calc_cpc": cpc_from_cents(money_to_cents(cost), clicks),
        "calc_rpm": rpm_from_cents(money_to_cents(revenue), impression),
    })


def add_kpis_from_micros(df: DataFrame, impression: str = "impression", clicks: str = "clicks",
                         cost_micros: str = "cost_micros", revenue_micros: str = "revenue_micros") -> DataFrame:
    """Add ``calc_ctr``, ``calc_cpc`` and ``calc_rpm`` from exact money sums in millionths."""
    return df.withColumns({
        "calc_ctr": ctr(clicks, impression),
        "calc_cpc": cpc_from_micros(cost_micros, clicks),
        "calc_rpm": rpm_from_micros(revenue_micros, impression),
    })


def ratio_half_up_sql(num: str, den: str, decimals: int, num_scale: int = 1, den_scale: int = 1) -> str:
    """:func:`ratio_half_up` as SQL text (DuckDB dialect), for cross-checking in another engine."""
    p = 10 ** decimals
    mag = f"((2 * abs({num}) * {p * num_scale} + ({den}) * {den_scale}) // (2 * ({den}) * {den_scale}))"
    return (f"(CASE WHEN ({den}) IS NULL OR ({den}) <= 0 THEN 0.0 WHEN ({num}) IS NULL THEN NULL "
            f"ELSE CAST(sign({num}) * {mag} AS DOUBLE) / {p} END)")
