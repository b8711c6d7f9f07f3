"""Helpers to key, materialize, sample and replicate rows, with no assumptions about their ids or other values."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashcast.operators.joins import lookup
from crashcast.operators.partitioning import repartition_by
from crashcast.session import materialize, session_settings

# Broadcast threshold for copy counts, at about 180 bytes per row in memory. Larger tables use a shuffle join.
BROADCAST_ROWS = 500_000

_COPIES_PER_TASK = 10_000
_STAGE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.block.size": 2**24,
}


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark clean up the shuffle files of each job in the block as soon as that job finishes."""
    with session_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    ):
        yield


def stage(df: DataFrame) -> DataFrame:
    """Materialize `df` in the shared folder so that it survives executor loss, and clean up its shuffle files."""
    with releasing_shuffles(df.sparkSession):
        return materialize(df, _STAGE_OPTIONS)


def digest(value: Column) -> Column:
    """Return the first 16 bytes of a value's SHA-256, enough to make collisions negligible in any corpus."""
    return F.substring(F.unhex(F.sha2(value, 256)), 1, 16)


def row_key() -> Column:
    """Hash all of a document's columns into a key, as ids may be null or duplicated. Only identical rows share one."""
    return digest(F.to_json(F.struct("*").withField("text", F.xxhash64("text")))).alias(
        "row_key"
    )


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Replicate each row `count_col` times, numbering the copies from 0 in copy_no.

    Rows with very high counts are expanded across multiple tasks. `df` is read twice, so it should be materialized.
    """
    count = F.col(count_col)
    low_count_rows = df.filter(count.between(1, _COPIES_PER_TASK)).withColumn(
        "copy_no", F.lit(0).cast("long")
    )
    chunk_starts = F.explode(F.sequence(F.lit(0), count - 1, F.lit(_COPIES_PER_TASK)))
    high_count_rows = repartition_by(
        df.filter(count > _COPIES_PER_TASK).withColumn("copy_no", chunk_starts),
        "copy_no",
    )
    chunk_end = F.least(count, F.col("copy_no") + _COPIES_PER_TASK) - 1
    return low_count_rows.unionByName(high_count_rows).withColumn(
        "copy_no", F.explode(F.sequence("copy_no", chunk_end))
    )


def apply_copy_counts(docs: DataFrame, copy_counts: DataFrame) -> DataFrame:
    """Drop or replicate documents according to `copy_counts`.

    For each row_key, `copy_counts` gives the number of input rows (`rows`) and of output rows (`copies`).
    """
    changes = stage(copy_counts.filter(F.col("copies") != F.col("rows")))
    num_changes, max_rows_per_key = changes.agg(F.count("*"), F.max("rows")).first()
    if not num_changes:
        return docs
    changes = changes.hint("broadcast" if num_changes <= BROADCAST_ROWS else "merge")
    joined = lookup(
        docs.select(row_key(), F.struct("*").alias("doc")), changes, ["row_key"]
    )

    exploded_copies = F.explode(
        F.array_repeat(F.lit(0), F.coalesce("copies", F.lit(1)).cast("int"))
    )
    result = (
        joined.filter(F.coalesce("rows", F.lit(1)) == 1)
        .select("doc", exploded_copies)
        .select("doc")
    )
    if max_rows_per_key > 1:
        # Identical rows are indistinguishable, so deduplicate them and replicate the remaining row.
        deduplicated = (
            joined.filter(F.col("rows") > 1)
            .groupBy("row_key", "copies")
            .agg(F.first("doc").alias("doc"))
        )
        result = result.union(repeat_rows(deduplicated, "copies").select("doc"))
    return result.select("doc.*")


def bounded_sample(df: DataFrame, size: int, per: str | None = None) -> DataFrame:
    """Sample the `size` distinct rows with the lowest hashes, overall or for each non-null value of the column `per`.

    The sample is independent of partitioning. An approximate count runs first so that the scan can filter
    down to about twice the sample size and no task receives a large group.
    """
    hashed = df.withColumn("draw", F.xxhash64(*df.columns))
    population = F.approx_count_distinct("draw").alias("population")
    is_candidate = (F.col("draw") / 2.0**64 + 0.5) * F.col("population") < 2 * size + 50
    if per is None:
        with_population = hashed.withColumn(
            "population", F.lit(hashed.agg(population).first()[0])
        )
        return (
            with_population.filter(is_candidate)
            .distinct()
            .orderBy("draw")
            .limit(size)
            .select(df.columns)
        )
    with_population = lookup(
        hashed, stage(hashed.groupBy(per).agg(population)), [per], "inner"
    )
    rank = F.rank().over(Window.partitionBy(per).orderBy("draw"))
    ranked = with_population.filter(is_candidate).distinct().withColumn("place", rank)
    return ranked.filter(F.col("place") <= size).select(df.columns)


def explode_tile_pairs(tile: Column, num_tiles: Column) -> Column:
    """Emit one (low, high) row for each pairing of `tile` with tiles 0 to `num_tiles` - 1.

    A group too large for one task is split into tiles. Any two of its rows share a tile pair.
    """

    def make_pair(other_tile: Column) -> Column:
        return F.struct(
            F.least(tile, other_tile).alias("low"),
            F.greatest(tile, other_tile).alias("high"),
        )

    return F.inline(F.transform(F.sequence(F.lit(0), num_tiles - 1), make_pair))
