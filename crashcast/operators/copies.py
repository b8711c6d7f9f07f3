"""Count duplicate rows in a table where nearly all rows are unique.

A plain groupBy runs a partial aggregation in each scan task. Here that barely reduces the data, and the
task holds its entire decoded split in a hash table. Instead, rows are shuffled first, with the partition count
scaled to the row count. Only rows with too many duplicates for one task are aggregated map-side.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashcast.operators.joins import broadcast_if_small

# Approximate maximum number of rows aggregated by one task.
ROWS_PER_TASK = 500_000
# Expected sample count for a row that occurs ROWS_PER_TASK times.
_SAMPLED_COPIES = 50
# A scan task that writes to more shuffle partitions than this buffers all of its output, so larger tables are
# scanned in several passes, each shuffling a subset of the rows. Beyond _MAX_PASSES, each pass gets more tasks.
TASKS_PER_PASS = 200
_MAX_PASSES = 4
_ROW_HASH_COLUMN = "hash_of_row"


def count_row_occurrences(df: DataFrame) -> DataFrame:
    """Return each distinct row with its `count`.

    Hashing and sampling affect only partitioning. Counts are exact because rows are compared on all columns.
    """
    num_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(df.count() / ROWS_PER_TASK),
    )
    # Partitioning by the columns directly would cause a second shuffle in the groupBy if any is floating-point.
    hashed = df.withColumn(_ROW_HASH_COLUMN, F.hash(*df.columns))
    skewed_hashes = _find_skewed_hashes(hashed)
    if skewed_hashes.isEmpty():
        parts = _partition_into_passes(hashed, num_partitions)
    else:
        non_skewed, skewed = (
            hashed.join(skewed_hashes, _ROW_HASH_COLUMN, how)
            for how in ("left_anti", "left_semi")
        )
        parts = [*_partition_into_passes(non_skewed, num_partitions), skewed]
    return reduce(
        DataFrame.union,
        [
            part.groupBy(*hashed.columns).count().drop(_ROW_HASH_COLUMN)
            for part in parts
        ],
    )


def _find_skewed_hashes(hashed: DataFrame) -> DataFrame:
    """Return the hashes estimated from a sample to occur in more than `ROWS_PER_TASK` rows."""
    fraction = min(_SAMPLED_COPIES / ROWS_PER_TASK, 1.0)
    counts = hashed.sample(fraction, seed=0).groupBy(_ROW_HASH_COLUMN).count()
    return broadcast_if_small(
        counts.filter(F.col("count") > fraction * ROWS_PER_TASK).select(
            _ROW_HASH_COLUMN
        ),
        ROWS_PER_TASK,
    )


def _partition_into_passes(hashed: DataFrame, num_partitions: int) -> list[DataFrame]:
    """Return one DataFrame per pass, with about `num_partitions` partitions in total and duplicates co-located."""
    num_passes = min(math.ceil(num_partitions / TASKS_PER_PASS), _MAX_PASSES)
    pass_dfs = (
        [
            hashed.filter(F.pmod(_ROW_HASH_COLUMN, F.lit(num_passes)) == n)
            for n in range(num_passes)
        ]
        if num_passes > 1
        else [hashed]
    )
    return [
        df.repartition(math.ceil(num_partitions / num_passes), _ROW_HASH_COLUMN)
        for df in pass_dfs
    ]
