"""Mix sources to target weights using pivotal sampling (dependent rounding).

A source's target gives each of its documents the same expected number of copies, such as 1.4. The
integer part is always included. Fractional parts are rounded pairwise: size-weighted probability moves
randomly between two documents until one reaches 0 or 1 (Deville and Tillé, "Unequal probability
sampling without replacement through a splitting method", 1998). This preserves each document's inclusion
probability and, unlike independent Bernoulli sampling, the total size. Each node of a reduction tree
rounds a bounded group and passes its one unresolved document to the next level.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashcast.llm.arrays import lengths_to_offsets
from crashcast.llm.rows import repeat_rows, row_key, stage, apply_copy_counts
from crashcast.llm.texts import Texts, with_text_columns
from crashcast.llm.words import find_word_boundaries
from crashcast.operators.joins import lookup
from crashcast.session import literal_rows, register_pickle_by_value

register_pickle_by_value(__name__)

FAN_IN = 1024


def round_robin_weights(weights: Sequence[float]) -> Column:
    """Assign weights to sources round-robin, in code point order with the null source last."""
    return F.lit(list(weights))[F.col("source_no") % len(weights)]


def named_weights(
    weights: Mapping[str | None, float], default_weight: float = 0.0
) -> Column:
    """Assign weights by source name, using `default_weight` for unlisted sources."""
    return F.coalesce(
        *(
            F.when(F.col("source").eqNullSafe(name), weight)
            for name, weight in weights.items()
        ),
        F.lit(default_weight),
    )


def plan_mix(
    docs: DataFrame,
    weight: Column,
    budget: float = 1.0,
    max_repeats: int = 2,
    seed: int = 0,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    Sizes are counts of words delimited by ASCII whitespace. `budget` times the corpus size is allocated to
    sources in proportion to `weight`, an expression over source, source_size and source_no (the zero-based
    index in code point order). Each target is capped at `max_repeats` times the source size, and the excess
    is redistributed by weight. A source's sampled size is within half a document of its target, and no
    document is included more than `max_repeats` times.

    Returns row_key, doc_id, source, size, source_size, target and copies for each row of `docs`, independent
    of partitioning. Null is treated as a regular source. Null or blank texts have size 0 and get no copies,
    and sources with a null or non-positive weight get none either. Duplicate rows count as separate documents,
    and ids may be null or duplicated. Other columns are ignored; empty input produces empty output.
    """
    if budget < 0 or max_repeats < 1 or fan_in < 2:
        raise ValueError(
            "budget must be at least 0, max_repeats at least 1 and fan_in at least 2"
        )
    word_counts_df = with_text_columns(
        docs.select(row_key(), "doc_id", "source", "text"), _count_words, "size BIGINT"
    )
    deduped_df = stage(
        word_counts_df.groupBy("row_key", "doc_id", "source", "size").agg(
            F.count("*").alias("rows")
        )
    )
    sources_df, max_source_rows = _compute_source_targets(
        deduped_df, weight, budget, max_repeats
    )

    source_key = F.array("source").alias("source_key")
    joined_df = lookup(
        deduped_df.select("*", source_key),
        sources_df.select("*", source_key).drop("source"),
        ["source_key"],
    )
    expected_copies = F.when(
        F.col("size") > 0, F.col("target") / F.col("source_size") * F.col("rows")
    ).otherwise(0.0)
    pending_df = joined_df.drop("source_key").withColumns(
        {"copies": F.floor(expected_copies), "chance": expected_copies % 1}
    )
    rounded_df = _round_probabilities(pending_df, max_source_rows, seed, fan_in)

    copies_per_row = F.expr("copies div rows") + (
        F.col("copy_no") < F.col("copies") % F.col("rows")
    ).cast("long")
    columns = [
        "row_key",
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        copies_per_row.alias("copies"),
    ]
    return repeat_rows(rounded_df, "rows").select(columns)


def mix_sources(
    docs: DataFrame,
    weight: Column,
    budget: float = 1.0,
    max_repeats: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Resample `docs` using the copy counts from `plan_mix`, preserving all columns."""
    plan_df = plan_mix(docs, weight, budget, max_repeats, seed)
    return apply_copy_counts(
        docs,
        plan_df.groupBy("row_key").agg(
            F.count("*").alias("rows"), F.sum("copies").alias("copies")
        ),
    )


def _count_words(texts: Texts) -> dict[str, np.ndarray]:
    starts, _ = find_word_boundaries(texts)
    return {"size": np.diff(np.searchsorted(starts, texts.offsets))}


def _compute_source_targets(
    deduped_df: DataFrame, weight: Column, budget: float, max_repeats: int
) -> tuple[DataFrame, int]:
    """Return each source's size, target and distinct row count (`nodes`), along with the largest such count."""
    aggregations = [
        F.sum(F.col("size") * F.col("rows")).alias("source_size"),
        F.count("*").alias("nodes"),
    ]
    clamped_weight = F.greatest(F.nanvl(weight.cast("double"), F.lit(0.0)), F.lit(0.0))
    sources_df = stage(
        _with_source_index(deduped_df.groupBy("source").agg(*aggregations))
        .withColumn("weight", clamped_weight)
        .drop("source_no")
    )
    total_words, uncapped_weight, max_source_rows = sources_df.agg(
        F.sum("source_size"), F.sum("weight"), F.max("nodes")
    ).first()

    # Water-filling: the rate, in words per unit of weight, rises each time more sources reach their cap.
    rate, capped_words = 0.0, 0
    cap = F.col("source_size") * max_repeats
    while (
        uncapped_weight
        and (next_rate := (budget * total_words - capped_words) / uncapped_weight)
        > rate
    ):
        rate = next_rate
        is_capped = F.col("weight") * rate >= cap
        sums = F.sum(F.when(is_capped, cap).otherwise(0)), F.sum(
            F.when(~is_capped, F.col("weight"))
        )
        capped_words, uncapped_weight = sources_df.agg(*sums).first()
    return (
        sources_df.withColumn("target", F.least(cap, F.col("weight") * rate)).drop(
            "weight"
        ),
        max_source_rows or 0,
    )


def _with_source_index(sources_df: DataFrame) -> DataFrame:
    """Add source_no. Sources can be high-cardinality (e.g. web hosts), so range partitions are numbered in parallel."""
    position_columns = {
        "range": F.spark_partition_id(),
        "serial": F.monotonically_increasing_id(),
    }
    sorted_df = stage(
        sources_df.orderBy(F.col("source").asc_nulls_last()).withColumns(
            position_columns
        )
    )
    # Collects only one row per partition to the driver.
    partition_stats = (
        sorted_df.groupBy("range")
        .agg(F.count("*"), F.min("serial"))
        .toArrow()
        .sort_by("range")
    )
    offsets = (
        lengths_to_offsets(partition_stats[1].to_numpy())[:-1]
        - partition_stats[2].to_numpy()
    )
    offsets_df = literal_rows(
        sources_df.sparkSession,
        zip(partition_stats[0].to_pylist(), offsets.tolist()),
        "range INT, shift BIGINT",
    )
    source_no = (F.col("serial") + F.col("shift")).alias("source_no")
    return sorted_df.join(F.broadcast(offsets_df), "range").select(
        *sources_df.columns, source_no
    )


def _round_probabilities(
    pending_df: DataFrame, max_nodes: int, seed: int, fan_in: int
) -> DataFrame:
    """Round each probability to 0 or 1 extra copies, processing each source's reduction tree level by level."""

    def round_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("row_key")
        num_nodes = group["nodes"][0].as_py()
        rng = np.random.default_rng([seed, num_nodes, *group["row_key"][0].as_py()])
        probs = pivotal_sample(
            group["chance"].to_numpy(), group["size"].to_numpy(), rng
        )
        probs = np.rint(probs) if num_nodes == 1 else probs
        updated_columns = {
            "copies": group["copies"].to_numpy() + (probs == 1),
            "chance": probs % 1,
        }
        return pa.table(
            {
                name: updated_columns.get(name, group[name])
                for name in group.column_names
            }
        )

    resolved_dfs = []
    while not resolved_dfs or max_nodes > 1:
        max_nodes = -(-max_nodes // fan_in)
        assigned_df = pending_df.withColumn("nodes", F.ceil(F.col("nodes") / fan_in))
        assigned_df = assigned_df.withColumn(
            "node", F.pmod(F.xxhash64("row_key", "nodes", F.lit(seed)), F.col("nodes"))
        )
        level_df = stage(
            assigned_df.groupBy("source", "node").applyInArrow(
                round_group, assigned_df.schema.toNullable()
            )
        )
        resolved_dfs.append(level_df.filter(F.col("chance") == 0))
        pending_df = level_df.filter(F.col("chance") > 0)
    return reduce(DataFrame.union, resolved_dfs)


def pivotal_sample(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Round all but at most one probability to 0 or 1, preserving each expected value and the size-weighted sum."""
    probs = probs.copy()
    fractional = rng.permutation(np.flatnonzero(probs % 1))
    while len(fractional) > 1:
        left, right = fractional[:-1:2], fractional[1::2]
        left_mass = probs[left] * sizes[left]
        total_mass = left_mass + probs[right] * sizes[right]
        max_left_mass = np.minimum(total_mass, sizes[left])
        min_left_mass = np.maximum(total_mass - sizes[right], 0)
        left_wins = (
            rng.random(len(left)) * (max_left_mass - min_left_mass)
            < left_mass - min_left_mass
        )
        winner = np.where(left_wins, left, right)
        loser = np.where(left_wins, right, left)
        probs[winner] = np.minimum(total_mass / sizes[winner], 1)
        probs[loser] = np.clip((total_mass - sizes[winner]) / sizes[loser], 0, 1)
        fractional = fractional[probs[fractional] % 1 > 0]
    return probs
