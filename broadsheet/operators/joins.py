"""Joins against keyed dimensions, and products spread over tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame


def lookup(fact: DataFrame, dim: DataFrame, on: str | list[str], how: str = "left") -> DataFrame:
    """Join ``fact`` to a keyed ``dim``.

    Spark broadcasts the dimension where its size in bytes allows, also once the join is
    under way and the size is known; otherwise adaptive execution splits skewed keys.
    """
    return fact.join(dim, on, how)


# Output rows one task of a product or fan-out join should produce.
ROWS_PER_TASK = 2_000_000


def product_tasks(driver: DataFrame, fan_out: int, rows_per_task: int = ROWS_PER_TASK) -> int:
    """Tasks needed for a product whose driving side emits ``fan_out`` rows per row."""
    rows = driver.count()
    parallelism = driver.sparkSession.sparkContext.defaultParallelism
    return int(max(parallelism, -(-rows * max(fan_out, 1) // rows_per_task)))


def spread_for_product(driver: DataFrame, fan_out: int, key: str, rows_per_task: int = ROWS_PER_TASK,
                       tasks: int | None = None) -> DataFrame:
    """Hash-partition the side that drives a product so each task emits about ``rows_per_task`` rows.

    A small driving side (a few thousand readers) would otherwise sit in one partition
    and a single task would generate the whole product. ``fan_out`` is the number of
    output rows each driving row produces.
    """
    n = tasks if tasks is not None else product_tasks(driver, fan_out, rows_per_task)
    return driver.repartition(n, key)
