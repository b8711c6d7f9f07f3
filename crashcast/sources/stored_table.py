"""A date-partitioned Parquet table with idempotent writes.

The layout is `by_month=2025-06-01/load_no=3/`, or `by_day=2025-06-17/load_no=3/` for large tables.
The files are plain Parquet that any tool can read. Every write overwrites whole partitions, and
only in the affected periods:

* An append writes the partitions for its load number, so a retry replaces them without adding duplicates.
  It periodically compacts a period's earlier loads into one partition to bound the partition count.
* An insert-only merge into a large period leaves existing files untouched. The new rows go into one
  of a few delta partitions with negative load numbers, which are freed by the period's next rewrite.
* A replaced partition that receives no rows is overwritten with an empty Parquet file.
* A change derived from the table's own rows is fully staged first. If the application stops
  during the partition swap, readers get the affected periods from the staged data,
  and the next write completes the swap.

A table supports one writer at a time and requires a file system with atomic directory renames.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from datetime import date, datetime
from functools import partial
from itertools import batched
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from crashcast.functions.dates import is_on_days
from crashcast.operators.joins import lookup
from crashcast.operators.latest import get_latest_rows
from crashcast.operators.partitioning import is_small_scan
from crashcast.session import literal_rows, materialize, scratch_space, run_concurrently
from crashcast.sources import folders

GRAINS = ("month", "day")
LOAD_COLUMN = "load_no"
BASE_LOAD = 0

# Every FOLD_EVERY loads, compact periods with more than half that many partitions. Compaction rewrites the period,
# so defer it until uncompacted loads reach _COMPACTION_RATIO of its size or it has MAX_LOADS partitions.
FOLD_EVERY = 32
MAX_LOADS = 1024
_COMPACTION_RATIO = 1 / 8

# Merges always rewrite periods below this size, which is cheaper than checking whether a rewrite is needed.
SPARED_BYTES = 2**25
ADDITION_LOADS = range(-1, -17, -1)

# Flags the placeholder rows that record which periods to swap, since a staged period may have no data rows.
_MARKER_COLUMN = "is_marker"
_EMPTY_FLAG = "_EMPTY"
_MAX_KEY_RANGES = 32
_FEW_PERIODS_THRESHOLD = 4
_MAX_CONCURRENT_JOBS = 8

# Spark's directory name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_PARTITION_PATH_PATTERN = re.compile(
    rf"/by_(\w+)=(?:([\d-]+)|{_NULL_PARTITION})/{LOAD_COLUMN}=(-?\d+)\Z"
)

# A period is identified by its start date. Rows with a null date belong to the period None.
Period = date | None


class Partition(NamedTuple):
    path: str
    grain: str
    period: Period
    load: int


def _parse_partition_path(path: str) -> Partition:
    grain, period_start, load = _PARTITION_PATH_PATTERN.search(path).groups()
    return Partition(
        path, grain, period_start and date.fromisoformat(period_start), int(load)
    )


class StoredTable:
    """A Parquet table at `path`, optionally partitioned by the date in column `day`.

    `grain` and `schema` apply only to a new table; an existing table keeps its own.
    `committed` returns the last load number visible to readers, or None if all loads are visible.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        day: str | None = None,
        grain: str = "month",
        schema: StructType | str | None = None,
        committed: Callable[[], int | None] = lambda: None,
    ):
        if grain not in GRAINS:
            raise ValueError(f"grain must be one of {GRAINS}, got {grain!r}")
        self.spark = spark
        self.path = path
        self.day = day
        self._committed = committed
        self._staged_rows = f"{path}/_staged/rows"
        self._swap_flag = f"{path}/_staged/swapping"
        if self._is_swapping():
            staged_df = spark.read.parquet(self._staged_rows)
            grain = next(name for name in GRAINS if f"by_{name}" in staged_df.columns)
            schema = staged_df.drop(_MARKER_COLUMN, f"by_{grain}", LOAD_COLUMN).schema
        elif partition := self._any_partition():
            grain, schema = partition.grain, None
        self.grain = grain
        self._period = f"by_{grain}"
        self._schema = schema

    def exists(self) -> bool:
        """Return whether the table has been created or written to."""
        return self._any_partition() is not None or self._is_swapping()

    @property
    def schema(self) -> StructType:
        """The table schema, excluding partition columns."""
        if isinstance(self._schema, str):
            self._schema = StructType.fromDDL(self._schema)
        if self._schema is None:
            partition = self._any_partition()
            if partition is None:
                raise FileNotFoundError(f"there is no table at {self.path}")
            self._schema = self.spark.read.parquet(partition.path).schema
        return self._schema

    def last_load(self) -> int:
        """Return the highest load number written so far."""
        staged_loads = (
            _collect_distinct_periods(self._staged(), F.col(LOAD_COLUMN))
            if self._is_swapping()
            else ()
        )
        return max(
            [
                BASE_LOAD,
                *staged_loads,
                *(partition.load for partition in self._partitions()),
            ]
        )

    def written_at(self, days: Collection[date]) -> int:
        """Return the last write time of the periods covering `days` in epoch milliseconds, or 0 if never written."""
        partitions = self._partitions(self._periods_of(days))
        return max(
            (
                folders.get_modification_time(self.spark, partition.path)
                for partition in partitions
            ),
            default=0,
        )

    def read(
        self, days: Collection[date] | None = None, load: int | None = None
    ) -> DataFrame:
        """Read committed rows, optionally filtered by days or load number. Other partitions are pruned."""
        partitions = self._partitions(
            None if days is None else self._periods_of(days), load
        )
        stored_df = (
            self._scan_as_swapped(partitions, load)
            if self._is_swapping()
            else self._scan(partitions)
        )
        if (committed_load := self._committed()) is not None:
            stored_df = stored_df.filter(F.col(LOAD_COLUMN) <= committed_load)
        df = stored_df.select(*self.schema.names)
        return df if days is None else df.filter(is_on_days(self.day, days))

    def read_keys(self, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Read the rows whose keys appear in `keys_df`. Range filters let Parquet skip non-matching pages."""
        return lookup(
            self.read().filter(_build_range_filter(keys_df, keys[0])),
            keys_df.select(*keys).distinct(),
            keys,
            "left_semi",
        )

    def create(self, schema: StructType) -> StoredTable:
        """Create an empty table with the given schema if it does not exist."""
        if not self.exists():
            self._schema = schema
            self._empty(f"{self._folder_of(None)}/{LOAD_COLUMN}={BASE_LOAD}")
        return self

    def overwrite(self, df: DataFrame, in_date_order: bool = False) -> None:
        """Overwrite the table with `df`, which must not read from this table."""
        self._prepare(df)
        self._write(self._arranged(df, BASE_LOAD, in_date_order), self._partitions())

    def append(self, df: DataFrame, load: int, in_date_order: bool = False) -> None:
        """Append rows under a load number, replacing any previous attempt. All earlier loads must be final."""
        self._prepare(df)
        self._write(
            self._arranged(df, load, in_date_order), self._partitions(load=load)
        )
        if load > BASE_LOAD and load % FOLD_EVERY == 0:
            # Exclude the latest non-empty load from compaction, since `last_load` relies on its directory.
            latest_load = self.last_load()
            for period in self._crowded_periods():
                self._fold(period, before=latest_load)

    def discard(self, load: int) -> None:
        """Roll back all rows appended under the given load number."""
        self.recover()
        self._empty_all(partition.path for partition in self._partitions(load=load))

    def replace_days(self, days: Collection[date], df: DataFrame | None = None) -> None:
        """Delete all rows for `days` and insert `df`, whose rows must fall on those days."""
        self._prepare(df)
        periods = self._periods_of(days)
        is_replaced = is_on_days(self.day, days)
        partitions = self._partitions(periods)
        new_df = (
            self._no_rows()
            if df is None
            else self._by_period(self._laid_out(df, allowed=is_replaced))
        )
        if self.grain == "day" or not partitions:
            self._write(new_df, partitions)
        else:
            self._rewrite(
                periods,
                self._scan(partitions)
                .filter(~is_replaced.eqNullSafe(True))
                .union(new_df),
            )

    def upsert(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str | Column] = (),
        days: Collection[date | None] | None = None,
    ) -> None:
        """Upsert rows by their non-null keys, avoiding a rewrite of large periods that only receive inserts.

        With `order_by`, keep the latest row for each incoming key, preferring the new row on ties.
        Without it, the new rows replace all existing rows with the same key. Pass `days`, covering
        both the existing and the new rows, to skip the scan for affected periods.
        """
        self._prepare(df)
        df = df.select(*self.schema.names)
        if self.exists():
            with scratch_space(self.spark):
                self._merge(materialize(df), keys, order_by, days)
        else:
            self.append(
                get_latest_rows(df, keys, order_by) if order_by else df, BASE_LOAD
            )

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> None:
        """Replace the table's data and schema with the result of `func`, which must preserve row dates."""
        self.recover()
        df = func(self.read())
        periods = {partition.period for partition in self._partitions()}
        self._schema = df.schema
        try:
            self._rewrite(periods, self._laid_out(df))
        finally:
            self._schema = df.schema if self._is_swapping() else None

    def recover(self) -> None:
        """Complete an interrupted partition swap. Called at the start of every write."""
        if self._is_swapping():
            self._swap(_collect_distinct_periods(self._staged(), F.col(self._period)))

    def _merge(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str | Column],
        days: Collection[date | None] | None,
    ) -> None:
        if days is not None:
            periods = self._periods_of(days)
        elif self.day is None or self.day in keys:
            periods = _collect_distinct_periods(df, self._period_of_row())
        else:
            periods = _collect_distinct_periods(
                df.union(self.read_keys(df, keys)), self._period_of_row()
            )
        if not periods:
            return
        partitions = self._partitions(periods)
        stored_df = self._scan(partitions).select(*self.schema.names)
        keys_df = df.select(*keys).distinct()
        if free_loads := self._free_loads(partitions):
            matched_df = materialize(
                lookup(
                    stored_df.filter(_build_range_filter(df, keys[0])),
                    keys_df,
                    keys,
                    "left_semi",
                )
            )
            merged_df = materialize(_merge_rows(matched_df, df, keys, order_by))
            delta_loads = self._add_beside(matched_df, merged_df, keys, free_loads)
            periods, merged_df = periods - delta_loads.keys(), merged_df.filter(
                self._load_of_period(delta_loads).isNull()
            )
            stored_df = self._scan(
                [partition for partition in partitions if partition.period in periods]
            )
        else:
            merged_df = _merge_rows(
                lookup(stored_df, keys_df, keys, "left_semi"), df, keys, order_by
            )
        if periods:
            # The keys of a small batch are broadcast, so unmatched rows are copied without a shuffle.
            unmatched_df = self._laid_out(lookup(stored_df, keys_df, keys, "left_anti"))
            self._rewrite(
                periods, unmatched_df.union(self._by_period(self._laid_out(merged_df)))
            )

    def _free_loads(self, partitions: Sequence[Partition]) -> dict[Period, int]:
        """Map each large period in `partitions` to an unused load number from ADDITION_LOADS, if one is available."""
        used_loads = {
            (partition.period, partition.load)
            for partition in partitions
            if partition.load < BASE_LOAD
            and not any(
                folders.glob_paths(self.spark, partition.path, f"{_EMPTY_FLAG}_*")
            )
        }
        periods = {partition.period for partition in partitions}
        large_periods = [
            period
            for period in periods
            if folders.size_in_bytes(self.spark, self._folder_of(period))
            >= SPARED_BYTES
        ]
        return {
            period: load
            for period in large_periods
            for load in reversed(ADDITION_LOADS)
            if (period, load) not in used_loads
        }

    def _add_beside(
        self,
        before: DataFrame,
        after: DataFrame,
        keys: Sequence[str],
        free_loads: Mapping[Period, int],
    ) -> dict[Period, int]:
        """Write delta partitions for insert-only periods and return their load numbers by period.

        `before` and `after` hold the affected keys' rows before and after the merge. An updated row is
        deferred to the rewrite that removes its old version, so readers never see both.
        """
        removed_df = materialize(before.exceptAll(after))
        updated_df = lookup(
            after, removed_df.select(*keys).distinct(), keys, "left_semi"
        )
        changed_periods = _collect_distinct_periods(
            removed_df.union(updated_df), self._period_of_row()
        )
        delta_loads = {
            period: load
            for period, load in free_loads.items()
            if period not in changed_periods
        }
        added_df = self._laid_out(after.exceptAll(before)).withColumn(
            LOAD_COLUMN, self._load_of_period(delta_loads)
        )
        self._write(self._by_period(added_df.dropna(subset=LOAD_COLUMN)), [])
        return delta_loads

    def _load_of_period(self, loads: Mapping[Period, int]) -> Column:
        """Look up the load number for each row's period, or null if the period is not in `loads`."""
        entries = ", ".join(
            f"'{period or _NULL_PARTITION}', {load}" for period, load in loads.items()
        )
        period_key = F.coalesce(
            self._period_of_row().cast("string"), F.lit(_NULL_PARTITION)
        )
        return F.try_element_at(
            F.expr(f"map({entries})").cast("map<string, bigint>"), period_key
        )

    def _crowded_periods(self) -> list[Period]:
        def should_compact(period: Period) -> bool:
            base_path = f"{self._folder_of(period)}/{LOAD_COLUMN}={BASE_LOAD}"
            base_bytes = (
                folders.size_in_bytes(self.spark, base_path)
                if folders.exists(self.spark, base_path)
                else 0
            )
            return base_bytes <= (1 - _COMPACTION_RATIO) * folders.size_in_bytes(
                self.spark, self._folder_of(period)
            )

        load_counts = Counter(
            partition.period for partition in self._partitions()
        ).items()
        return [
            period
            for period, count in load_counts
            if count >= MAX_LOADS or (2 * count > FOLD_EVERY and should_compact(period))
        ]

    def _fold(self, period: Period, before: int) -> None:
        """Compact a period's earlier loads into its base load. Overwriting the whole period drops their directories."""
        load = F.when(F.col(LOAD_COLUMN) < before, BASE_LOAD).otherwise(
            F.col(LOAD_COLUMN)
        )
        self._stage(
            [period],
            self._scan(self._partitions([period])).withColumn(LOAD_COLUMN, load),
        )
        df = (
            self._staged()
            .filter(~F.col(_MARKER_COLUMN))
            .drop(_MARKER_COLUMN, self._period)
        )
        writer = df.write.option("partitionOverwriteMode", "static").partitionBy(
            LOAD_COLUMN
        )
        writer.parquet(self._folder_of(period), "overwrite")
        if self._any_partition() is None:
            self._empty(f"{self._folder_of(period)}/{LOAD_COLUMN}={BASE_LOAD}")
        self._unstage()

    def _prepare(self, df: DataFrame | None) -> None:
        """Run recovery before a write. A new table without a schema takes it from the first DataFrame written."""
        self.recover()
        if self._schema is None and df is not None and not self.exists():
            self._schema = df.schema

    def _folder_of(self, period: Period) -> str:
        return f"{self.path}/{self._period}={period or _NULL_PARTITION}"

    def _partitions(
        self, periods: Collection[Period] | None = None, load: int | None = None
    ) -> list[Partition]:
        """List stored partitions, optionally filtered by periods or load number. Other directories are not listed."""
        period_globs = (
            ["*"]
            if periods is None
            else [str(period or _NULL_PARTITION) for period in periods]
        )
        pattern = f"{self._period}={{{','.join(period_globs)}}}/{LOAD_COLUMN}={'*' if load is None else load}"
        return [
            _parse_partition_path(path)
            for path in folders.glob_paths(self.spark, self.path, pattern)
        ]

    def _any_partition(self) -> Partition | None:
        for period_folder in folders.glob_paths(self.spark, self.path, "by_*=*"):
            for path in folders.glob_paths(
                self.spark, period_folder, f"{LOAD_COLUMN}=*"
            ):
                if self._a_file_in(path):
                    return _parse_partition_path(path)
        return None

    def _a_file_in(self, folder: str) -> str | None:
        return next(folders.glob_paths(self.spark, folder, "*.parquet"), None)

    def _periods_of(self, days: Iterable[date | None]) -> set[Period]:
        return {
            day.replace(day=1) if day and self.grain == "month" else day for day in days
        }

    def _period_of_row(self) -> Column:
        day = (F.col(self.day) if self.day else F.lit(None)).cast("date")
        return day if self.grain == "day" else F.trunc(day, "month")

    def _stored_schema(self) -> StructType:
        return (
            self.schema.toNullable().add(self._period, "date").add(LOAD_COLUMN, "long")
        )

    def _no_rows(self) -> DataFrame:
        return literal_rows(self.spark, [], self._stored_schema())

    def _scan(self, partitions: Sequence[Partition]) -> DataFrame:
        if not partitions:
            return self._no_rows()
        reader = self.spark.read.schema(self._stored_schema()).option(
            "basePath", self.path
        )
        return reader.parquet(*[partition.path for partition in partitions])

    def _scan_as_swapped(
        self, partitions: Sequence[Partition], load: int | None
    ) -> DataFrame:
        """Read the partitions as if the pending swap had completed. A swap always replaces whole periods."""
        staged_df = self._staged()
        staged_periods = _collect_distinct_periods(staged_df, F.col(self._period))
        unaffected_df = self._scan(
            [
                partition
                for partition in partitions
                if partition.period not in staged_periods
            ]
        )
        df = unaffected_df.union(
            staged_df.filter(~F.col(_MARKER_COLUMN)).drop(_MARKER_COLUMN)
        )
        return df if load is None else df.filter(F.col(LOAD_COLUMN) == load)

    def _laid_out(
        self, df: DataFrame, load: int = BASE_LOAD, allowed: Column | None = None
    ) -> DataFrame:
        period = self._period_of_row()
        if allowed is not None:
            period = F.when(allowed, period).otherwise(
                F.raise_error("a row is dated outside the days to replace")
            )
        cast_exprs = [
            f"CAST(`{field.name}` AS {field.dataType.simpleString()})"
            for field in self.schema
        ]
        return df.selectExpr(*cast_exprs).withColumns(
            {self._period: period, LOAD_COLUMN: F.lit(load).cast("long")}
        )

    def _by_period(self, df: DataFrame) -> DataFrame:
        """Rebalance by period so small periods produce one file and skewed periods are split across tasks."""
        return df.hint("rebalance", self._period) if self.day else df

    def _arranged(self, df: DataFrame, load: int, in_date_order: bool) -> DataFrame:
        """Prepare rows for writing. A roughly date-ordered scan has few months per task, so it needs no shuffle."""
        skip_shuffle = in_date_order and self.grain == "month" and not is_small_scan(df)
        return (
            self._laid_out(df, load)
            if skip_shuffle
            else self._by_period(self._laid_out(df, load))
        )

    def _write(self, df: DataFrame, replaced: Sequence[Partition]) -> None:
        """Overwrite the partitions present in `df` and truncate any in `replaced` that received no rows."""
        old_files = {
            partition.path: self._a_file_in(partition.path) for partition in replaced
        }
        overwrite_partitions(df, self._period, LOAD_COLUMN).parquet(self.path)
        self._empty_all(
            path
            for path, file in old_files.items()
            if file and folders.exists(self.spark, file)
        )
        self.create(self.schema)

    def _empty_all(self, paths: Iterable[str]) -> None:
        for batch in batched(paths, _MAX_CONCURRENT_JOBS):
            run_concurrently(
                self.spark, *[partial(self._empty, path) for path in batch]
            )

    def _empty(self, path: str) -> None:
        """Overwrite a directory with a schema-only Parquet file. A marker file prevents redundant rewrites."""
        marker_path = (
            f"{path}/{_EMPTY_FLAG}_{zlib.crc32(self.schema.simpleString().encode())}"
        )
        if not folders.exists(self.spark, marker_path):
            literal_rows(self.spark, [], self.schema).write.parquet(path, "overwrite")
            folders.touch(self.spark, marker_path)

    def _rewrite(self, periods: Collection[Period], df: DataFrame) -> None:
        """Replace periods with rows derived from them, staging the rows first."""
        self._stage(periods, df)
        self._swap(periods)

    def _stage(self, periods: Collection[Period], df: DataFrame) -> None:
        marker_rows = [(period, BASE_LOAD, True) for period in periods]
        markers_df = literal_rows(
            self.spark,
            marker_rows,
            f"{self._period} DATE, {LOAD_COLUMN} BIGINT, {_MARKER_COLUMN} BOOLEAN",
        ).coalesce(1)
        staged_df = df.withColumn(_MARKER_COLUMN, F.lit(False)).unionByName(
            markers_df, allowMissingColumns=True
        )
        staged_df.write.parquet(self._staged_rows, "overwrite")
        folders.set_flag(self.spark, self._swap_flag, True)

    def _staged(self) -> DataFrame:
        return self.spark.read.schema(
            self._stored_schema().add(_MARKER_COLUMN, "boolean")
        ).parquet(self._staged_rows)

    def _is_swapping(self) -> bool:
        return folders.flag_is_set(self.spark, self._swap_flag)

    def _swap(self, periods: Collection[Period]) -> None:
        df = self._staged().filter(~F.col(_MARKER_COLUMN)).drop(_MARKER_COLUMN)
        # With few periods, each task writes few files regardless of row distribution, so skip the rebalance.
        self._write(
            self._by_period(df) if len(periods) > _FEW_PERIODS_THRESHOLD else df,
            self._partitions(periods),
        )
        self._unstage()

    def _unstage(self) -> None:
        folders.set_flag(self.spark, self._swap_flag, False)
        self._empty(self._staged_rows)


def _merge_rows(
    stored_df: DataFrame,
    new_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
) -> DataFrame:
    """Return the latest row per key, preferring new rows on ties. Without `order_by`, return all new rows."""
    if not order_by:
        return new_df
    versions_df = stored_df.withColumn("is_new", F.lit(False)).union(
        new_df.withColumn("is_new", F.lit(True))
    )
    return get_latest_rows(versions_df, keys, [*order_by, "is_new"]).select(
        *new_df.columns
    )


def _build_range_filter(keys_df: DataFrame, key: str) -> Column:
    """Build a range filter covering all values of `key`. Integers are bucketed so outliers get their own range."""
    low, high = keys_df.agg(F.min(key), F.max(key)).first()
    if isinstance(low, datetime):
        # A datetime literal would be interpreted in Python's time zone, which may differ from the session's.
        return F.col(key).isNotNull()
    if low is None or not isinstance(keys_df.schema[key].dataType, IntegralType):
        return F.col(key).between(low, high)
    bucket = F.expr(f"`{key}` div {(high - low) // _MAX_KEY_RANGES + 1}")
    ranges = (
        keys_df.dropna(subset=key).groupBy(bucket).agg(F.min(key), F.max(key)).collect()
    )
    return F.expr(
        " OR ".join(
            f"`{key}` >= {min_key} AND `{key}` <= {max_key}"
            for _, min_key, max_key in ranges
        )
    )


def _collect_distinct_periods(df: DataFrame, period: Column) -> set[Period]:
    """Collect the distinct periods to the driver. The result size is bounded by the date range."""
    return {period_start for (period_start,) in df.select(period).distinct().collect()}


def overwrite_partitions(df: DataFrame, *columns: str) -> DataFrameWriter:
    """Return a writer that uses dynamic partition overwrite to replace only the partitions present in `df`."""
    return (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*columns)
    )
