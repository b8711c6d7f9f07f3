"""Deduplicate tables by keeping the latest row per key.

Uses a max over structs instead of a window function, so each task partially aggregates its rows
before the shuffle and a key with millions of duplicates does not cause skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LOADED_AT = "loaded_at"


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column], **aggs: Column
) -> DataFrame:
    """Return the greatest row per key by `order_by`, breaking ties on the remaining columns. Nulls sort lowest.

    Keyword arguments add aggregates computed over all rows for the key.
    """
    explicit_cols = {*keys, *(name for name in order_by if isinstance(name, str))}
    sort_cols = [*order_by, *(name for name in df.columns if name not in explicit_cols)]
    agg_exprs = [expr.alias(name) for name, expr in aggs.items()]
    latest_df = df.groupBy(*keys).agg(
        F.max(F.struct(*sort_cols)).alias("winner"), *agg_exprs
    )
    return latest_df.select(*keys, "winner.*", *aggs).select(*df.columns, *aggs)


def version_order_columns(df: DataFrame, key: str) -> list[str]:
    """Return the sort columns that determine a key's current row, in order of precedence."""
    return [LOADED_AT, *df.drop(key, LOADED_AT).columns]


def _prune_tiebreak_columns(
    df: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Drop the tie-break columns after the last requested column, since they cannot affect the result."""
    last_index = max(
        df.columns.index(name) for name in (key, *columns) if name != LOADED_AT
    )
    return df.select(*dict.fromkeys([*df.columns[: last_index + 1], LOADED_AT]))


def get_current_rows(
    df: DataFrame, key: str, *columns: str, **aggs: Column
) -> DataFrame:
    """Return the latest loaded row per non-null key; ties go to the greater value in the first differing column.

    Pass `columns` to prune unneeded columns from the scan and the shuffle.
    """
    valid_df = df.filter(F.col(key).isNotNull())
    if not columns:
        return get_latest_rows(valid_df, [key], [LOADED_AT], **aggs)
    latest_df = get_latest_rows(
        _prune_tiebreak_columns(valid_df, key, columns), [key], [LOADED_AT], **aggs
    )
    return latest_df.select(key, *columns, *aggs)


def get_current_collisions(crashes: DataFrame, *columns: str) -> DataFrame:
    """Return the latest row for each collision_id."""
    return get_current_rows(crashes, "collision_id", *columns)


def get_current_people(person: DataFrame, *columns: str) -> DataFrame:
    """Return the latest row for each unique_id."""
    return get_current_rows(person, "unique_id", *columns)


def get_current_forecasts(zip_predictions: DataFrame) -> DataFrame:
    """Return the most recently published forecast for each zip code and day."""
    latest_df = get_latest_rows(
        zip_predictions.drop("cutoff"),
        ["zip_code", "ds"],
        ["published_at", "publish_id"],
    )
    return latest_df.select("zip_code", "ds", "yhat", "yhat_lower", "yhat_upper")
