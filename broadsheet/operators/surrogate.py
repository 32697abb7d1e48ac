"""Dense integer surrogate keys in hash-key order, without a global sort on one task.

``row_number() OVER (ORDER BY hash_key)`` would pull the whole table into a single
partition. SHA-256 keys are uniform, so instead rows are bucketed by a hex prefix of the
key, numbered within their bucket, and shifted by the number of rows in all earlier
buckets. The per-bucket counts are at most ``16 ** prefix`` rows, so they are summed on
one task and broadcast back: that side's size is bounded by the prefix, not the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKET = "__sk_bucket"
_OFFSET = "__sk_offset"


def _bucket(hash_col: str, prefix: int) -> Column:
    return F.substring(F.col(hash_col), 1, prefix)


def bucket_offsets(df: DataFrame, hash_col: str, prefix: int = 3, leading: tuple[str, ...] = ()) -> DataFrame:
    """Rows per (leading columns, hash-prefix) bucket and the number of rows in all earlier buckets."""
    keys = [*leading, _BUCKET]
    counts = df.groupBy(*leading, _bucket(hash_col, prefix).alias(_BUCKET)).agg(F.count(F.lit(1)).alias("__n"))
    earlier = Window.orderBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    return counts.select(*keys, F.coalesce(F.sum("__n").over(earlier), F.lit(0)).cast("bigint").alias(_OFFSET))


def assign_surrogate_keys(df: DataFrame, hash_col: str, out_col: str, start_after: Column | int = 0,
                          prefix: int = 3, leading: tuple[str, ...] = ()) -> DataFrame:
    """Add ``out_col`` = ``start_after`` + rank by (``leading``, ``hash_col``), 1-based, with no gaps.

    ``hash_col`` must be unique and hex-encoded. ``leading`` columns, when given, order
    before the hash (for example, the day a key first appeared); the bucket table then
    has one row per distinct leading value and prefix, so keep them coarse.
    ``start_after`` may be a literal or a column (for example, the current maximum key
    of a table being extended).
    """
    offsets = F.broadcast(bucket_offsets(df, hash_col, prefix, leading))
    within = Window.partitionBy(*leading, _BUCKET).orderBy(F.col(hash_col))
    start = F.lit(start_after) if isinstance(start_after, int) else start_after
    keyed = (df.withColumn(_BUCKET, _bucket(hash_col, prefix))
             .join(offsets, [*leading, _BUCKET])
             .withColumn(out_col, (start + F.col(_OFFSET) + F.row_number().over(within)).cast("bigint")))
    return keyed.select(*df.columns, out_col)
