"""As-of joins: each event with the version of its key that was valid when it happened.

A window over a key's whole history would put a busy key on one task. Here events and
versions are matched within hours of a key, so a key's events spread over many tasks.
What was valid when an hour began is carried over from earlier hours in a table that has
one row for each key and hour, however many events these hold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from broadsheet.functions.timecols import MICROS_PER_HOUR

#: The hour of versions that were valid from the start.
ALWAYS = -(1 << 62)


def as_of_join(events: DataFrame, versions: DataFrame, key: str, event_ts: str, valid_from: str, columns: Sequence[str]) -> DataFrame:
    """``events`` with ``columns`` of the latest version of their ``key`` that is not after ``event_ts``.

    A NULL ``valid_from`` means valid from the start. Events before the first version of
    their key, or without any, stay with NULLs. Versions of a key differ in ``valid_from``.
    """
    def with_hour(df: DataFrame, ts: str, row: str, names: Sequence[str]) -> DataFrame:
        micros = F.unix_micros(ts)
        return df.select(F.col(key).alias("key"), F.coalesce(micros, F.lit(ALWAYS)).alias("at"),
                         F.coalesce(F.floor(micros / MICROS_PER_HOUR), F.lit(ALWAYS)).alias("hour"), F.struct(*names).alias(row))

    events_in = with_hour(events, event_ts, "event", events.columns)
    versions_in = with_hour(versions, valid_from, "version", columns)
    in_hour = Window.partitionBy("key", "hour").orderBy("at", F.col("event").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    found = (versions_in.unionByName(events_in, allowMissingColumns=True)
             .withColumn("found", F.last("version", ignorenulls=True).over(in_hour)).filter("event is not null"))
    # Within an hour the row that asks comes first, so it only sees earlier hours.
    asked = events_in.select("key", "hour").distinct()
    last = versions_in.groupBy("key", "hour").agg(F.max_by("version", "at").alias("version"))
    earlier = Window.partitionBy("key").orderBy("hour", F.col("version").isNotNull()).rowsBetween(Window.unboundedPreceding, -1)
    carried = (last.unionByName(asked, allowMissingColumns=True).withColumn("carried", F.last("version", ignorenulls=True).over(earlier))
               .filter("version is null").select("key", "hour", "carried"))
    return found.join(carried, ["key", "hour"]).select("event.*", F.coalesce("found", "carried").alias("version")).select(
        *events.columns, *(F.col(f"version.{c}").alias(c) for c in columns))
