"""Increase parallelism for compute-heavy stages with small inputs, which Spark would run with too few tasks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def repartition_by(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by `keys`, or round-robin without any, using an explicit partition count to prevent AQE coalescing."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def is_small_scan(df: DataFrame) -> bool:
    """Return whether a file scan has so few partitions that at least half of the cores would be idle."""
    return (
        2 * df.rdd.getNumPartitions() <= df.sparkSession.sparkContext.defaultParallelism
    )


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a small file scan across all cores. Larger scans are returned unchanged."""
    return (
        df.repartition(df.sparkSession.sparkContext.defaultParallelism)
        if is_small_scan(df)
        else df
    )


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column through a generator, so that predicate pushdown does not re-evaluate it per filter."""
    return df.withColumn(name, F.explode(F.array(expr)))
