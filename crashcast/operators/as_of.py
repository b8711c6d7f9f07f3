"""As-of (point-in-time) joins that match each event to the value in effect at its timestamp."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashcast.operators.joins import lookup
from crashcast.operators.timelines import Timeline, apply_over_timelines
from crashcast.session import materialize

# For a key with up to this many changes, a linear scan of the changes is cheaper than sorting its events.
MAX_CHANGES_FOR_LOOKUP = 64


def as_of_join(
    events: DataFrame, changes: DataFrame, key: str, at: str, since: str, value: str
) -> DataFrame:
    """Add to each event the `value` of its key's latest change with `since` <= `at`, or null if there is none.

    Both time columns are timezone-naive. Ties between changes are broken by taking the greatest value.
    """
    deduped_changes = (
        changes.dropna(subset=[key, since])
        .groupBy(key, since)
        .agg(F.max(value).alias(value))
    )
    change = F.struct(since, value).alias("change")

    def join_by_array_scan(events_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        changes_by_key = changes_df.groupBy(key).agg(
            F.collect_list(change).alias("changes")
        )
        latest_change = F.array_max(
            F.filter("changes", lambda x: x[since] <= F.col(at))
        )
        return lookup(events_df, changes_by_key, [key]).select(
            *events.columns, latest_change[value].alias(value)
        )

    def join_by_forward_fill(events_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        timed_changes = changes_df.select(key, F.col(since).alias(at), change)
        latest_changes = _forward_fill_changes(
            events_df.select(key, at).dropna(), timed_changes, key, at
        )
        return lookup(events_df, latest_changes, [key, at]).select(
            *events.columns, F.col("change")[value]
        )

    hot_keys = (
        changes.groupBy(key)
        .count()
        .filter(F.col("count") > MAX_CHANGES_FOR_LOOKUP)
        .select(key)
    )
    if hot_keys.isEmpty():
        return join_by_array_scan(events, deduped_changes)
    hot_keys, join_inputs = materialize(hot_keys), (
        materialize(events),
        deduped_changes,
    )
    cold_key_result = join_by_array_scan(
        *[lookup(df, hot_keys, [key], "left_anti") for df in join_inputs]
    )
    return cold_key_result.union(
        join_by_forward_fill(
            *[lookup(df, hot_keys, [key], "left_semi") for df in join_inputs]
        )
    )


def _forward_fill_changes(
    event_times: DataFrame, changes: DataFrame, key: str, at: str
) -> DataFrame:
    """Union the event timestamps with the changes and forward-fill the latest change per key."""

    def forward_fill(timeline: Timeline, df: DataFrame) -> DataFrame:
        return timeline.so_far(df, "change", F.max, F.col("change"))

    combined = changes.unionByName(event_times, allowMissingColumns=True)
    return apply_over_timelines(
        combined.groupBy(key, at).agg(F.max("change").alias("change")),
        [key],
        at,
        forward_fill,
        combined,
    )
