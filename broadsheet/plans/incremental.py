"""Incremental refresh of the daily per-ad KPI table from newly arrived events.

Events are applied in loads cut by arrival time (``ingested_at``). A load recomputes, from
every event that has arrived by the end of the load, each (ad_id, event_date) that the
load's own events touch, late days included, and upserts those rows. A state table
records the loads applied, so a rerun skips them, and re-applying one changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.functions.timecols import utc_date
from broadsheet.operators.events import EVENT_COLUMNS, counted_events
from broadsheet.operators.upsert import upsert_table
from broadsheet.plans.ad_analytics import ad_daily_kpis_df
from broadsheet.sources.tables import append_rows, read_source
from broadsheet.warehouse import Warehouse

KPI_KEYS = ("ad_id", "event_date")
KPI_COLUMNS = (*KPI_KEYS, "impression", "clicks", "conversions", "cost", "revenue", "calc_ctr", "calc_cpc", "calc_rpm")
APPLIED = "applied_loads"


def load_start(ingested_at: str = "ingested_at", unit: str = "day"):
    """Start of the load an event arrives in: its UTC day (or week) of arrival."""
    day = utc_date(ingested_at)
    return F.date_trunc("week", day).cast("date") if unit == "week" else day


def applied_loads(spark: SparkSession, wh: Warehouse) -> set:
    if not wh.exists(spark, "state", APPLIED):
        return set()
    return {r[0] for r in wh.table(spark, "state", APPLIED).select("load_start").collect()}


def record_load(spark: SparkSession, wh: Warehouse, load) -> None:
    row = spark.createDataFrame([(load,)], "load_start date")
    append_rows(row, wh, "state", APPLIED)


def apply_load(ad_events: DataFrame, load, unit: str, wh: Warehouse, table: str = "ad_daily_kpis") -> DataFrame:
    """Recompute the (ad_id, event_date) rows touched by one load and upsert them.

    Only events of the days that the load touches are read, and only these days' partitions
    of the KPI table are rewritten.
    """
    day = utc_date("event_ts")
    arrived = ad_events.filter(load_start("ingested_at", unit) <= F.lit(load))
    days = [r[0] for r in arrived.filter(load_start("ingested_at", unit) == F.lit(load)).select(day).distinct().collect()]
    events = counted_events(arrived.filter(day.isin(days)), (*EVENT_COLUMNS, "ingested_at"))
    touched = (events.filter(load_start("ingested_at", unit) == F.lit(load))
               .select("ad_id", day.alias("event_date")).distinct())
    recomputed = ad_daily_kpis_df(events).join(touched, list(KPI_KEYS), "left_semi")
    return upsert_table(recomputed, wh, "gold", table, list(KPI_KEYS), ("event_date",))


def run_incremental(spark: SparkSession, ad_events: DataFrame, wh: Warehouse, unit: str = "day",
                    table: str = "ad_daily_kpis") -> DataFrame:
    """Apply every load not yet recorded, in arrival order; return the KPI table."""
    done = applied_loads(spark, wh)
    # One row per load period, in order.
    loads = [r[0] for r in ad_events.select(load_start("ingested_at", unit).alias("load")).distinct().orderBy("load").collect()]
    for load in loads:
        if load in done:
            continue
        apply_load(ad_events, load, unit, wh, table)
        record_load(spark, wh, load)
    return wh.table(spark, "gold", table).select(*KPI_COLUMNS)


def incremental_ad_kpis_upsert(spark: SparkSession, tables_dir: str, unit: str = "week", wh: Warehouse | None = None) -> DataFrame:
    """Build the daily per-ad KPI table load by load (weekly arrival loads by default)."""
    wh = wh or Warehouse.fresh(spark)
    return run_incremental(spark, read_source(spark, tables_dir, "ad_events"), wh, unit)
