"""Screen time series for level shifts and outliers before training.

Both checks compare sums of squares exactly, which for 64-bit counts needs more precision than any
Spark type provides. Spark therefore aggregates each series to daily values, histograms or sums,
and a small UDF finishes the calculation with Python's arbitrary-precision integers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashcast.operators.joins import broadcast_if_small, lookup
from crashcast.session import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

# Maximum number of distinct values per group for sigma clipping in a single task.
TASK_VALUES = 200_000
_MAX_BROADCAST_VALUES = 500_000


def level_shifts(
    observations: DataFrame,
    keys: Sequence[str],
    min_days: int = 28,
    max_percent: int = 80,
) -> DataFrame:
    """Split each series into segments with different means using binary segmentation.

    Each day's value is its maximum y. A segment is split at the point that minimizes the sum of squared errors
    (SSE), provided both sides have at least `min_days` values and less than `max_percent` of the SSE remains.
    """

    @F.arrow_udf("ARRAY<STRUCT<first: INT, days: BIGINT, mean_y: DOUBLE>>")
    def segment_series(series: pa.Array) -> pa.Array:
        segment_type = pa.struct(
            [("first", pa.int32()), ("days", pa.int64()), ("mean_y", pa.float64())]
        )
        results = [
            list(_segment_by_level(values, min_days, max_percent))
            for values in _iter_int_lists(series)
        ]
        return pa.array(results, pa.list_(segment_type))

    daily = observations.groupBy(*keys, "ds").agg(F.max("y").alias("y"))
    series = daily.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct("ds", "y"))).alias("series")
    )
    segments = series.select(
        *keys,
        F.col("series.ds").alias("dates"),
        F.inline(segment_series(F.col("series.y"))),
    )
    return segments.select(
        *keys,
        F.get("dates", "first").alias("start_ds"),
        F.get("dates", (F.col("first") + F.col("days") - 1).cast("int")).alias(
            "end_ds"
        ),
        "days",
        "mean_y",
    )


def _iter_int_lists(list_array: pa.Array) -> Iterator[list[int]]:
    return (row.values.to_numpy().tolist() for row in list_array)


def _segment_by_level(
    values: list[int], min_days: int, max_percent: int
) -> Iterator[tuple[int, int, float]]:
    prefix_sums = [0, *accumulate(values)]
    prefix_squares = [0, *accumulate(value * value for value in values)]
    pending = [(0, len(values))]
    while pending:
        start, end = pending.pop()
        n = end - start
        total = prefix_sums[end] - prefix_sums[start]
        # The fraction gain / weight equals n times the SSE reduction from a split.
        split_index, gain, weight = None, 0, 1
        for n_left in range(min_days, n - min_days + 1):
            imbalance = (
                n * (prefix_sums[start + n_left] - prefix_sums[start]) - n_left * total
            )
            if imbalance**2 * weight > gain * n_left * (n - n_left):
                split_index = start + n_left
                gain = imbalance**2
                weight = n_left * (n - n_left)
        scaled_sse = n * (prefix_squares[end] - prefix_squares[start]) - total**2
        if 100 * gain > (100 - max_percent) * scaled_sse * weight:
            pending += [(split_index, end), (start, split_index)]
        else:
            yield start, n, total / n


def outliers(
    observations: DataFrame,
    keys: Sequence[str],
    deviations: int = 3,
    all_short: bool = False,
) -> DataFrame:
    """Return the outliers found by iterative sigma clipping within each series and calendar quarter.

    Each iteration removes all values more than `deviations` standard deviations from the mean of the remaining
    values, exposing outliers that larger ones had masked. removed_in is the 1-based iteration number.
    Set `all_short` to skip the group size check when no series has more than TASK_VALUES observations.
    """
    group = [*keys, "quarter"]
    df = observations.withColumn("quarter", F.trunc("ds", "quarter"))
    clip_fn = _sigma_clip_in_tasks if all_short else _sigma_clip_by_group_size
    outlier_values = clip_fn(df.groupBy(*group, "y").count(), group, deviations)
    outliers_df = lookup(
        df,
        broadcast_if_small(outlier_values, _MAX_BROADCAST_VALUES),
        [*group, "y"],
        "inner",
    )
    return outliers_df.select(*observations.columns, "removed_in")


def _sigma_clip_by_group_size(
    counts: DataFrame, group: Sequence[str], deviations: int
) -> DataFrame:
    """Return (group, y, removed_in) for outliers. For groups too large for one task, each iteration is a Spark job."""
    counts = materialize(counts)
    large_groups = materialize(
        counts.groupBy(*group)
        .count()
        .filter(F.col("count") > TASK_VALUES)
        .select(*group)
    )
    outlier_values = _sigma_clip_in_tasks(
        lookup(counts, large_groups, group, "left_anti"), group, deviations
    )
    remaining = lookup(counts, large_groups, group, "left_semi")
    iteration = 0
    while not (
        bounds := materialize(_next_clip_ranges(remaining, group, deviations))
    ).isEmpty():
        iteration += 1
        is_inlier = F.col("y").between(F.col("low"), F.col("high")).alias("stays")
        flagged_df = materialize(
            lookup(remaining, bounds, group, "inner").select(*counts.columns, is_inlier)
        )
        outlier_values = outlier_values.union(
            flagged_df.filter(~F.col("stays")).select(*group, "y", F.lit(iteration))
        )
        remaining = flagged_df.filter("stays").drop("stays")
    return outlier_values


def _next_clip_ranges(
    counts: DataFrame, group: Sequence[str], deviations: int
) -> DataFrame:
    """Return the inclusive inlier range [low, high] for each group that has outliers in the next iteration."""

    @F.arrow_udf("STRUCT<low: BIGINT, high: BIGINT>")
    def compute_bounds(summaries: pa.Array) -> pa.Array:
        ranges = [
            _compute_clip_range(*map(int, summary), deviations)
            for summary in summaries.to_pylist()
        ]
        return pa.array(ranges, pa.struct([("low", pa.int64()), ("high", pa.int64())]))

    # Squares of 64-bit values overflow a decimal sum, but products of their 32-bit halves do not.
    y = F.col("y")
    count = F.col("count").cast("decimal(16)")
    upper, lower = (
        half.cast("decimal(10)")
        for half in (F.shiftright(y, 32), y.bitwiseAND(2**32 - 1))
    )
    terms = [
        F.lit(1),
        y.cast("decimal(19)"),
        upper * upper,
        upper * lower,
        lower * lower,
    ]
    summary = F.array(
        F.min(y), F.max(y), *[F.sum(term * count) for term in terms]
    ).alias("summary")
    ranges = (
        counts.groupBy(*group)
        .agg(summary)
        .withColumn("kept", compute_bounds("summary"))
        .select(*group, "summary", "kept.*")
    )
    return ranges.filter(
        (F.col("low") > F.col("summary")[0]) | (F.col("high") < F.col("summary")[1])
    ).drop("summary")


def _compute_clip_range(
    min_y: int,
    max_y: int,
    n: int,
    total: int,
    sum_upper_sq: int,
    sum_cross: int,
    sum_lower_sq: int,
    deviations: int,
) -> tuple[int, int]:
    sum_squares = (sum_upper_sq << 64) + (sum_cross << 33) + sum_lower_sq
    scaled_margin = math.isqrt(deviations**2 * (n * sum_squares - total**2))
    return max(-((scaled_margin - total) // n), min_y), min(
        (total + scaled_margin) // n, max_y
    )


def _sigma_clip_in_tasks(
    counts: DataFrame, group: Sequence[str], deviations: int
) -> DataFrame:
    """Return (group, y, removed_in) for outliers in groups with at most TASK_VALUES distinct values."""

    @F.arrow_udf("ARRAY<STRUCT<y: BIGINT, removed_in: INT>>")
    def find_outliers(values: pa.Array, counts: pa.Array) -> pa.Array:
        outlier_type = pa.struct([("y", pa.int64()), ("removed_in", pa.int32())])
        results = [
            list(_sigma_clip(*group, deviations))
            for group in zip(_iter_int_lists(values), _iter_int_lists(counts))
        ]
        return pa.array(results, pa.list_(outlier_type))

    histograms = counts.groupBy(*group).agg(
        F.sort_array(F.collect_list(F.struct("y", "count"))).alias("histogram")
    )
    return histograms.select(
        *group, F.inline(find_outliers(F.col("histogram.y"), F.col("histogram.count")))
    )


def _sigma_clip(
    values: list[int], counts: list[int], deviations: int
) -> Iterator[tuple[int, int]]:
    """Yield (value, iteration) for each outlier in a sorted histogram.

    Outliers are only removed from the two ends, so every iteration can reuse the same prefix sums.
    """
    moments = [
        [0, *accumulate(count * value**power for value, count in zip(values, counts))]
        for power in range(3)
    ]
    low, high, iteration = 0, len(values), 0
    while True:
        iteration += 1
        n, total, sum_squares = (moment[high] - moment[low] for moment in moments)
        threshold = deviations**2 * (n * sum_squares - total**2)
        previous_size = high - low
        while (n * values[low] - total) ** 2 > threshold:
            yield values[low], iteration
            low += 1
        while (n * values[high - 1] - total) ** 2 > threshold:
            high -= 1
            yield values[high], iteration
        if high - low == previous_size:
            return
