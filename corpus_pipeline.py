"""Build training shards from raw documents: filter by language, deduplicate, decontaminate, mix and tokenise.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py TABLES_FOLDER SHARDS_FOLDER

Each stage takes a SparkSession, the previous stage's output and the directory of input tables.
All stages except the last return rows from their input and preserve its schema. Every stage accepts nulls,
empty and very long texts, duplicate rows and empty tables; the underlying operators define how they are handled.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from crashcast.llm.decontamination import drop_contaminated
from crashcast.llm.language_id import filter_by_language_score, train_language_profiles
from crashcast.llm.mixing import round_robin_weights, mix_sources
from crashcast.llm.queries import MIX_BUDGET, MIX_MAX_REPEATS, MIX_WEIGHTS
from crashcast.llm.rows import stage
from crashcast.llm.simhash import drop_near_duplicates
from crashcast.llm.tables import read_corpus_table
from crashcast.llm.token_shards import write_token_shards
from crashcast.llm.tokenizer import Tokenizer
from crashcast.session import build_session, new_folder, scratch_space


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or does not clearly match a language in the lang column."""
    return filter_by_language_score(docs, train_language_profiles(docs))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest doc_id in each group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an exact or fuzzy match of an item in the benchmark table."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times so that the sources reach their target weights."""
    return mix_sources(
        docs, round_robin_weights(MIX_WEIGHTS), MIX_BUDGET, MIX_MAX_REPEATS
    )


def write_shards(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write token IDs in training order, by default to a new shared directory, and return the sequence index."""
    return write_token_shards(
        docs, folder or new_folder(spark, "token-shards"), Tokenizer.load()
    )


STAGES = [
    ("language_id", identify_language),
    ("simhash_dedup", remove_near_copies),
    ("decontamination", decontaminate),
    ("source_mix", mix),
    ("token_shards", write_shards),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Run all stages on the documents table, materializing intermediate results as Parquet."""
    stage_fns = [stage_fn for _, stage_fn in STAGES]
    if folder:
        stage_fns[-1] = partial(stage_fns[-1], folder=folder)
    with scratch_space(spark):
        docs = read_corpus_table(spark, sf_dir, "documents")
        for stage_fn in stage_fns[:-1]:
            docs = stage(stage_fn(spark, docs, sf_dir))
        return stage_fns[-1](spark, docs, sf_dir)


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("shards", help="a new folder for the shards")
    args = parser.parse_args()
    print(
        f"{run(build_session(), args.tables, args.shards).count()} sequences in {args.shards}"
    )


if __name__ == "__main__":
    main()
