"""Predefined corpus queries. Each takes a SparkSession and a directory of tables stored as NAME.parquet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashcast.llm.credentials import DETECTORS, scan_secrets
from crashcast.llm.decontamination import with_leaks
from crashcast.llm.embedding_dedup import with_near_duplicates
from crashcast.llm.language_id import train_language_profiles, with_languages
from crashcast.llm.mixing import round_robin_weights, plan_mix
from crashcast.llm.pseudo_likelihood import score_documents, train_masked_model
from crashcast.llm.quality import train_quality_classifier, with_quality_score
from crashcast.llm.simhash import group_near_duplicates
from crashcast.llm.suffix_dedup import remove_duplicate_substrings
from crashcast.llm.tables import read_corpus_table
from crashcast.llm.token_shards import write_token_shards
from crashcast.llm.tokenizer import Tokenizer
from crashcast.session import new_folder

MIX_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MIX_MAX_REPEATS = 2
MIN_QUALITY = 0.3


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a data mix 1.5 times the size of the corpus."""
    docs = read_corpus_table(spark, data_dir, "documents")
    plan = plan_mix(docs, round_robin_weights(MIX_WEIGHTS), MIX_BUDGET, MIX_MAX_REPEATS)
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's duplicate-substring statistics and a checksum of its deduplicated text."""
    docs = remove_duplicate_substrings(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    n_removed = F.aggregate(
        "removed",
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
    return docs.select(
        "doc_id",
        (F.octet_length("kept") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are held out from training for evaluation."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _fold(4) == 2
    predictions = with_languages(
        docs.select("doc_id", "text"), train_language_profiles(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.eqNullSafe(True).alias("held_out"), "lang_pred", "score"
    )


def token_shards(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the corpus as training shards, by default to a new shared folder, and return the sequence index."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return write_token_shards(
        docs, folder or new_folder(spark, "token-shards"), Tokenizer.load()
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count, its group, and whether it is the group's representative."""
    annotated = with_near_duplicates(
        read_corpus_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    )
    return annotated.drop("embedding")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of matched benchmark items and best-matching span."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    best_match = F.get("leaks", 0)
    return with_leaks(docs.select("doc_id", "text"), benchmark).select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size(F.array_distinct("leaks.item_id")).cast("long").alias("n_items"),
        F.coalesce(best_match["similarity"], F.lit(0.0)).alias("similarity"),
        *(best_match[field].alias(field) for field in ("item_id", "start", "end")),
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's findings as kind:start:end, plus counts and a checksum of the high-confidence ones."""

    def format_findings(findings: Column) -> Column:
        spans = F.transform(
            findings, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])
        )
        return F.array_join(spans, ",")

    def count_findings(kind: str) -> Column:
        return (
            F.size(F.filter("findings", lambda x: x["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return scan_secrets(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_findings(detector.kind) for detector in DETECTORS if detector.strong),
        F.sha2(format_findings(F.filter("findings", lambda x: x["strong"])), 256).alias(
            "base_sha256"
        ),
        format_findings(F.col("findings")).alias("spans"),
    )


def pseudo_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's masked pseudo-likelihood under a model trained on the full corpus."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return score_documents(docs, train_masked_model(docs))


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest doc_id in its near-duplicate group."""
    groups = group_near_duplicates(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return groups.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. Labels for a fifth of the documents are held out from training for evaluation."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = _fold(5) == 0
    scored = with_quality_score(
        docs.select("doc_id", "text"),
        train_quality_classifier(docs, labels.filter(~held_out)),
    )
    predicted = (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted")
    return scored.select(
        "doc_id", held_out.eqNullSafe(True).alias("held_out"), "score", predicted
    )


def _fold(num_folds: int) -> Column:
    """Assign a deterministic fold by doc_id. A null id gets a null fold, so it is neither trained on nor held out."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
