"""Counted ad events and the delivery measures aggregated from them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from broadsheet.functions.kpis import add_kpis_from_micros
from broadsheet.functions.text import EVENT_TYPES, event_type

TYPE = "type"
# Columns the delivery reports read; the URL and arrival time stay out of the shuffle.
EVENT_COLUMNS = ("event_id", "event_ts", "ad_id", "article_id", "user_id", "cost_micros", "revenue_micros")


def counted_events(ad_events: DataFrame, columns: Sequence[str] = EVENT_COLUMNS) -> DataFrame:
    """Events of a known type, one row per event_id, with the normalised ``type`` column.

    Redelivered copies are identical rows, so removing them is a plain ``distinct`` over
    the projected columns: a hash aggregation keyed by the whole (small) row, with no
    sort, spread evenly whatever the ad. The type filter and the projection run first so
    that the shuffle only carries what counts.
    """
    cols = list(dict.fromkeys(["event_id", *columns]))
    typed = ad_events.select(*cols, event_type("event_type").alias(TYPE))
    return typed.filter(F.col(TYPE).isin(*EVENT_TYPES)).distinct()


def type_count(kind: str) -> Column:
    return F.count_if(F.col(TYPE) == F.lit(kind))


def delivery_aggs(impression: str = "impression", clicks: str = "clicks", conversions: str = "conversions",
                  ) -> list[Column]:
    """Counts per event type plus exact money sums in millionths (NULL adds nothing)."""
    return [
        type_count("impression").alias(impression),
        type_count("click").alias(clicks),
        type_count("conversion").alias(conversions),
        F.coalesce(F.sum("cost_micros"), F.lit(0)).cast("bigint").alias("cost_micros"),
        F.coalesce(F.sum("revenue_micros"), F.lit(0)).cast("bigint").alias("revenue_micros"),
    ]


def rollup_delivery(df: DataFrame, keys: Sequence[str | Column], impression: str = "impression",
                    clicks: str = "clicks", conversions: str = "conversions") -> DataFrame:
    """Re-aggregate already aggregated delivery rows to coarser ``keys``."""
    return df.groupBy(*keys).agg(
        F.sum(impression).cast("bigint").alias(impression),
        F.sum(clicks).cast("bigint").alias(clicks),
        F.sum(conversions).cast("bigint").alias(conversions),
        F.sum("cost_micros").cast("bigint").alias("cost_micros"),
        F.sum("revenue_micros").cast("bigint").alias("revenue_micros"),
    )


def finish_delivery(df: DataFrame, keys: Sequence[str], impression: str = "impression", clicks: str = "clicks",
                    conversions: str = "conversions", kpis: bool = True) -> DataFrame:
    """Money as currency units and, optionally, the three KPIs from exact sums."""
    out = df.withColumns({
        "cost": F.col("cost_micros") / F.lit(1e6),
        "revenue": F.col("revenue_micros") / F.lit(1e6),
    })
    cols = [*keys, impression, clicks, conversions, "cost", "revenue"]
    if kpis:
        out = add_kpis_from_micros(out, impression=impression, clicks=clicks)
        cols += ["calc_ctr", "calc_cpc", "calc_rpm"]
    return out.select(*cols)
