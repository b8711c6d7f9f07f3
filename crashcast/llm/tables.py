"""Read corpus tables stored as NAME.parquet in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crashcast.operators.partitioning import repartition_small_scan
from crashcast.sources.tables import table_path

# Columns required by the built-in queries. Tables may have additional columns.
COLUMNS = {
    "documents": ("doc_id", "text", "lang", "source"),
    "labels": ("doc_id", "quality"),
    "benchmark": ("item_id", "text"),
    "embeddings": ("vec_id", "embedding"),
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with all its columns. Documents are repartitioned if there are too few files to use all cores."""
    df = spark.read.parquet(table_path(data_dir, name))
    if missing := [column for column in COLUMNS[name] if column not in df.columns]:
        raise ValueError(f"the table {name} has no column {', '.join(missing)}")
    return repartition_small_scan(df) if name == "documents" else df
