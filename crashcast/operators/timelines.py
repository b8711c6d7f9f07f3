"""Time-ordered window functions that handle data skew.

A window processes all rows for a key in a single task. Skewed keys are split into time slices
instead. Each slice is its own window partition, seeded with an aggregate of the preceding slices.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import QuantileDiscretizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from crashcast.operators.joins import lookup
from crashcast.session import materialize

# Skew threshold: the maximum number of timestamps per key to process in a single task.
LONG_HISTORY = 500_000
# Expected number of sampled rows for a key at the skew threshold.
_SAMPLED_ROWS = 5_000
_SLICES_PER_TASK = 4

# F.min, F.max or F.sum: aggregate functions that can also merge their own partial results.
Combine = Callable[[Column], Column]


@dataclass(frozen=True)
class Timeline:
    """Adds window function columns. Timestamps in `moment` must be non-null and unique per key."""

    keys: Sequence[str]
    moment: str

    def so_far(
        self, df: DataFrame, name: str, agg_func: Combine, value: Column
    ) -> DataFrame:
        """Add a running aggregate of `value` per key, including the current row."""
        cumulative_window = self._in_order().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return df.withColumn(name, agg_func(value).over(cumulative_window))

    def previous(self, df: DataFrame, name: str, value: Column) -> DataFrame:
        """Add the previous row's value (lag), or null for the first row of each key."""
        return df.withColumn(name, F.lag(value).over(self._in_order()))

    def following(self, df: DataFrame, name: str, value: Column) -> DataFrame:
        """Add the next row's value (lead), or null for the last row of each key."""
        return df.withColumn(name, F.lead(value).over(self._in_order()))

    def _in_order(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(self.moment)


class _SlicedTimeline(Timeline):
    """Timeline for skewed keys. Requires a `slice` column that is non-decreasing in timestamp order."""

    def so_far(
        self, df: DataFrame, name: str, agg_func: Combine, value: Column
    ) -> DataFrame:
        return self._accumulate(
            df, name, agg_func, value, F.asc_nulls_first, Window.currentRow
        )

    def previous(self, df: DataFrame, name: str, value: Column) -> DataFrame:
        with_previous = self._accumulate(
            df, name, F.max, self._timed(value), F.asc_nulls_first, -1
        )
        return with_previous.withColumn(name, F.col(name)["value"])

    def following(self, df: DataFrame, name: str, value: Column) -> DataFrame:
        with_next = self._accumulate(
            df, name, F.min, self._timed(value), F.desc_nulls_first, -1
        )
        return with_next.withColumn(name, F.col(name)["value"])

    def _timed(self, value: Column) -> Column:
        return F.struct(self.moment, value.alias("value"))

    def _accumulate(
        self,
        df: DataFrame,
        name: str,
        agg_func: Combine,
        value: Column,
        sort_order: Callable[[str], Column],
        end: int,
    ) -> DataFrame:
        input_df = materialize(df).withColumn("term", value)
        agg_expr = agg_func(F.col("term"))
        key_window = Window.partitionBy(*self.keys).orderBy(sort_order("slice"))
        slice_window = Window.partitionBy(*self.keys, "slice").orderBy(
            sort_order(self.moment)
        )
        # A seed row aggregates the preceding slices. Its timestamp is null, so it sorts first in its slice.
        seed_rows = (
            input_df.groupBy(*self.keys, "slice")
            .agg(agg_expr.alias("term"))
            .withColumn(
                "term",
                agg_expr.over(key_window.rowsBetween(Window.unboundedPreceding, -1)),
            )
        )
        return (
            input_df.unionByName(seed_rows, allowMissingColumns=True)
            .withColumn(
                name,
                agg_expr.over(slice_window.rowsBetween(Window.unboundedPreceding, end)),
            )
            .filter(F.col(self.moment).isNotNull())
            .drop("term")
        )


def apply_over_timelines(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    step: Callable[[Timeline, DataFrame], DataFrame],
    source: DataFrame | None = None,
) -> DataFrame:
    """Apply `step(timeline, df)`. Every row must have non-null keys and a timezone-naive `time_col` value.

    Skewed keys are detected by sampling, which affects only the partitioning, never the result.
    If given, `source` is sampled instead: a cheaper DataFrame with the same keys and timestamps, duplicates allowed.
    """
    fraction = min(_SAMPLED_ROWS / LONG_HISTORY, 1.0)
    sample = (
        (df if source is None else source)
        .select(*keys, time_col)
        .sample(fraction, seed=0)
        .distinct()
    )
    skewed_keys = materialize(
        sample.groupBy(*keys)
        .count()
        .filter(F.col("count") > fraction * LONG_HISTORY)
        .dropna()
    )
    if skewed_keys.isEmpty():
        return step(Timeline(keys, time_col), df)
    unskewed_result = step(
        Timeline(keys, time_col), lookup(df, skewed_keys, keys, "left_anti")
    )
    sliced = _with_time_slices(
        materialize(lookup(df, skewed_keys, keys, "left_semi")), time_col
    )
    return unskewed_result.unionByName(
        step(_SlicedTimeline(keys, time_col), sliced).drop("slice")
    )


def _with_time_slices(df: DataFrame, time_col: str) -> DataFrame:
    """Bucket rows by time quantile into slices of roughly equal size, each a fraction of LONG_HISTORY."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    with_micros = df.withColumn(
        "micros", F.timestamp_diff("MICROSECOND", epoch, F.col(time_col)).cast("double")
    )
    num_slices = _SLICES_PER_TASK * (df.count() // LONG_HISTORY + 1)
    discretizer = QuantileDiscretizer(
        inputCol="micros",
        outputCol="slice",
        numBuckets=num_slices,
        relativeError=0.25 / num_slices,
    )
    return discretizer.fit(with_micros).transform(with_micros).drop("micros")
