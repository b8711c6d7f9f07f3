from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from crashcast.llm.rows import bounded_sample, repeat_rows
from crashcast.session import literal_rows
from tests.comparison import collect_rows


def test_repeat_rows_spreads_large_repeat_counts_across_partitions(spark):
    df = literal_rows(
        spark, [("none", 0), ("few", 2), ("many", 95_001)], "name STRING, times BIGINT"
    )
    repeated_df = repeat_rows(df, "times").withColumn("task", F.spark_partition_id())
    aggregations = (
        F.count("*"),
        F.count_distinct("copy_no"),
        F.max("copy_no"),
        F.count_distinct("task") > 1,
    )
    summary = sorted(collect_rows(repeated_df.groupBy("name").agg(*aggregations)))
    assert summary == [("few", 2, 2, 1, False), ("many", 95_001, 95_001, 95_000, True)]


def test_bounded_sample_selects_lowest_hash_rows_per_group(spark):
    group_col = (
        F.when(F.col("id") < 3, "small")
        .when(F.col("id") < 4000, "large")
        .alias("group")
    )
    df = spark.range(4010, numPartitions=3).select(
        group_col, (F.col("id") % 2000).alias("value")
    )
    ranked_rows = collect_rows(df.distinct().orderBy(F.xxhash64("group", "value")))
    sample = collect_rows(bounded_sample(df, 10, per="group"))
    assert Counter(name for name, _ in sample) == {"large": 10, "small": 3}
    assert {row for row in sample if row[0] == "large"} == set(
        [row for row in ranked_rows if row[0] == "large"][:10]
    )
    assert collect_rows(bounded_sample(df, 10)) == ranked_rows[:10]
