"""Join helpers for skewed keys and unreliable size estimates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashcast.session import materialize


def lookup(
    fact_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a fact table to a lookup table with few rows per key, allowing Spark to split skewed partitions.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from a
    shuffle and no downstream step relies on the join's partitioning. Neither holds for a plain join with
    an aggregate on the same keys. A null-safe comparison hashes differently, which satisfies both conditions.
    Null join keys are filtered out of `lookup_df`, so they still never match.
    """
    aliases = {key: f"detail_{key}" for key in keys}
    aliased_df = lookup_df.withColumnsRenamed(aliases)
    for alias in aliases.values():
        aliased_df = aliased_df.filter(F.col(alias).isNotNull())
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return fact_df.join(aliased_df, join_conditions, how).drop(*aliases.values())


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Materialize `df` and hint a broadcast join if it has at most `max_rows` rows, or a sort-merge join otherwise.

    Use this when the other side of the join is exploded. The planner estimates that side's size from
    the rows before the explode, and might broadcast it without a hint.
    """
    materialized_df = materialize(df)
    return materialized_df.hint(
        "broadcast" if materialized_df.count() <= max_rows else "merge"
    )
