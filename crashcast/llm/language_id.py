"""Language identification by cross-parsing.

A text is greedily parsed, left to right, into the longest phrases that occur in a language's sample.
The phrase count times the logarithm of the sample length estimates the text's cross entropy
with that language (Ziv and Merhav, "A measure of relative entropy between individual sequences",
1993). The language with the lowest estimate is predicted.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashcast.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    sum_segments,
    expand_segments,
)
from crashcast.llm.automaton import Automata, build_suffix_automaton
from crashcast.llm.rows import bounded_sample, stage
from crashcast.llm.texts import Texts, with_text_columns
from crashcast.llm.words import Characters, lower_point
from crashcast.operators.partitioning import repartition_by
from crashcast.session import register_pickle_by_value

register_pickle_by_value(__name__)

UNDETERMINED = "und"
MIN_SCORE = 0.5

SAMPLE_DOCUMENTS = 1000
LANGUAGE_BYTES = 2**18
MODEL_BYTES = 2**22

# Texts are split into passages of this size for vectorized parsing. Each split adds at most one phrase per language.
PASSAGE_BYTES = 512

_SPACE = ord(" ")
_CHUNK_BYTES = 2**20


@dataclass(frozen=True)
class LanguageProfiles:
    """Languages in code point order, with the suffix automaton and byte length of each training sample."""

    languages: list[str]
    automata: Automata | None
    sample_bytes: np.ndarray

    def identify(self, texts: Texts) -> dict[str, np.ndarray]:
        """Predict the language of each text, returning the lang_pred and score columns."""
        if not self.languages:
            return {
                "lang_pred": np.full(len(texts), UNDETERMINED),
                "score": np.zeros(len(texts)),
            }
        normalized = _normalize_texts(texts)
        passages, passage_offsets = _passages(normalized)
        phrase_counts = self.automata.count_phrases(passages.data, passages.offsets)
        # Each phrase is encoded as either a position in the sample or a literal byte.
        bits = (
            np.stack([sum_segments(row, passage_offsets) for row in phrase_counts])
            * np.log2(self.sample_bytes + 256)[:, None]
        )
        best_idx = bits.argmin(axis=0)
        posterior = 1 / np.exp2(bits.min(axis=0) - bits).sum(axis=0)

        lengths = np.diff(normalized.offsets)
        unseen_positions = np.flatnonzero(
            ~self.automata.alphabets.take(
                np.repeat(best_idx * 256, lengths) + normalized.data
            )
        )
        alphabet_coverage = (
            lengths - np.diff(np.searchsorted(unseen_positions, normalized.offsets))
        ) / np.maximum(lengths, 1)
        predictions = np.where(
            lengths > 0, np.array(self.languages, object)[best_idx], UNDETERMINED
        )
        return {"lang_pred": predictions, "score": posterior * alphabet_coverage}


def train_language_profiles(
    labelled: DataFrame,
    sample_documents: int = SAMPLE_DOCUMENTS,
    language_bytes: int = LANGUAGE_BYTES,
    model_bytes: int = MODEL_BYTES,
) -> LanguageProfiles:
    """Build a suffix automaton for each value of the lang column, one task per language.

    Each language is trained on at most `language_bytes` of passages, sampled from anywhere in up to
    `sample_documents` of its distinct texts. With many languages, the samples shrink to fit `model_bytes`
    in total. The profiles are sent to every task and take about 16 times that size.
    Rows with a null language or no letters are ignored. The result is independent of partitioning.
    """
    valid_df = labelled.select("lang", "text").filter(
        F.isnotnull("lang") & F.col("text").rlike(r"\p{L}")
    )
    sample_df = stage(bounded_sample(valid_df, sample_documents, per="lang"))
    num_languages = sample_df.select("lang").distinct().count()
    max_passages = min(language_bytes, model_bytes // max(num_languages, 1)) // (
        PASSAGE_BYTES + 1
    )
    if not max_passages:
        raise ValueError(
            f"the sample of each of {num_languages} languages must have room for {PASSAGE_BYTES + 1} bytes"
        )

    split_df = with_text_columns(sample_df, _split_passages, "passages ARRAY<BINARY>")
    passages = repartition_by(
        split_df.select("lang", F.explode("passages").alias("passage")), "lang"
    ).distinct()
    row_number = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.xxhash64("passage"), "passage")
    )
    selected_df = passages.withColumn("place", row_number).filter(
        F.col("place") <= max_passages
    )
    profiles = selected_df.groupBy("lang").applyInArrow(
        _build_language_profile, "lang STRING, bytes BIGINT, automaton BINARY"
    )
    profiles = profiles.toArrow().sort_by("lang")
    tables = [
        np.frombuffer(table, np.uint32) for table in profiles["automaton"].to_pylist()
    ]
    return LanguageProfiles(
        profiles["lang"].to_pylist(),
        Automata(tables) if tables else None,
        profiles["bytes"].to_numpy(),
    )


def with_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add or replace lang_pred and score, using the full text and no other columns. Requires no shuffle.

    Case, digits and punctuation are ignored. The score, from 0 to 1, is the predicted language's posterior
    among the trained languages times the fraction of the text covered by its alphabet, so ties and unknown
    scripts score low. Ties go to the first language in code point order. Texts that are null or have no letters
    get "und" with score 0, as do all texts if no language was trained. Returns one row per input row.
    """
    return with_text_columns(
        docs, profiles.identify, "lang_pred STRING, score DOUBLE", _CHUNK_BYTES
    )


def filter_by_language_score(
    docs: DataFrame, profiles: LanguageProfiles, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows of `docs`, unchanged, that match a trained language with a score of at least `min_score`."""
    scored_df = with_languages(
        docs.select(F.struct("*").alias("doc"), "text"), profiles
    )
    return scored_df.filter(
        (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    ).select("doc.*")


def _normalize_texts(texts: Texts) -> Texts:
    """Normalize each text to lowercase words surrounded by single spaces. Texts with no letters become empty."""
    characters = Characters(texts)
    code_points = characters.map(
        lambda char: (
            lower_point(char) if unicodedata.category(char)[0] in "LM" else _SPACE
        ),
        "<u4",
    )
    in_word = code_points != _SPACE
    retained_indices = np.flatnonzero(in_word | np.roll(in_word, 1))
    joined = code_points[retained_indices].tobytes().decode("utf-32-le")
    parts = (
        joined[start:end]
        for start, end in pairwise(
            np.searchsorted(retained_indices, characters.offsets).tolist()
        )
    )
    return Texts.of(
        [f" {part}".encode() if any(map(str.isalpha, part)) else b"" for part in parts]
    )


def _passages(texts: Texts) -> tuple[Texts, np.ndarray]:
    """Split texts into passages over the same buffer, and return them with the index of each text's first passage."""
    passage_counts = -(-np.diff(texts.offsets) // PASSAGE_BYTES)
    text_idx, passage_idx = expand_segments(passage_counts)
    starts = texts.offsets[text_idx] + passage_idx * PASSAGE_BYTES
    return Texts(texts.data, np.append(starts, len(texts.data))), lengths_to_offsets(
        passage_counts
    )


def _split_passages(texts: Texts) -> dict[str, pa.Array]:
    passages, passage_offsets = _passages(_normalize_texts(texts))
    return {"passages": to_list_array(passages.to_arrow(), passage_offsets)}


def _build_language_profile(passages: pa.Table) -> pa.Table:
    sample = b"\n".join(passages.sort_by("place")["passage"].to_pylist())
    automaton = build_suffix_automaton(sample).tobytes()
    return pa.table(
        {"lang": passages["lang"][:1], "bytes": [len(sample)], "automaton": [automaton]}
    )
