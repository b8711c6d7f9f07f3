"""Document scoring by masked pseudo-likelihood (Salazar et al., "Masked language model scoring", 2020).

Each token is masked in turn and predicted from its left and right context, and the log-probabilities are
summed. Tokens are lowercased words and single symbols. The most frequent tokens get a dedicated network
unit; the rest are hashed to shared units by suffix. The network predicts the unit, and corpus-wide counts
give the token's probability within that unit. The vocabulary is never truncated: tasks receive a
fixed-size table of frequent token counts, and the remaining counts are fetched with a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashcast.llm.arrays import to_list_array, sum_segments, expand_segments
from crashcast.llm.averaging import train_with_parameter_averaging
from crashcast.llm.rows import stage
from crashcast.llm.texts import (
    Texts,
    iter_text_chunks,
    select_text_bytes,
    with_text_columns,
)
from crashcast.llm.window_network import (
    PADDING_UNIT,
    UNITS,
    WINDOW,
    RmsProp,
    WindowNetwork,
    iter_position_batches,
)
from crashcast.llm.words import Words
from crashcast.operators.joins import lookup
from crashcast.session import register_pickle_by_value

register_pickle_by_value(__name__)

# The token table sent to tasks has 2 ** TABLE_BITS entries of 14 bytes each.
TABLE_BITS = 19

# (data fraction, learning rate) per round. Each text is read once, and each round ends with parameter averaging.
# The first round is short so that hidden units are aligned across tasks before their weights diverge.
_TRAINING_SCHEDULE = ((0.1, 0.02), (0.3, 0.01), (0.6, 0.004))
_SHARED_UNITS = 256
_DEDICATED_UNITS = UNITS - _SHARED_UNITS
_COUNT_BATCH_SIZE = 2**22


@dataclass(frozen=True)
class TokenTable:
    """Hash table holding the most frequent token in each bucket, with its unit and log count."""

    tokens: np.ndarray
    units: np.ndarray
    log_counts: np.ndarray

    def find(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return whether each token is in the table, its unit, and its log count (0 if absent)."""
        indices = _hash_to_table_indices(tokens, len(self.tokens))
        in_table = self.tokens.take(indices) == tokens
        units = np.where(
            in_table, self.units.take(indices), _hash_to_shared_units(tokens)
        )
        return in_table, units, self.log_counts.take(indices) * in_table


@dataclass(frozen=True)
class MaskedModel:
    """A trained network and its full vocabulary counts, kept distributed as a (token, count) DataFrame."""

    counts: DataFrame
    table: TokenTable
    unit_counts: np.ndarray
    parameters: np.ndarray


def train_masked_model(
    docs: DataFrame, seed: int = 0, table_bits: int = TABLE_BITS
) -> MaskedModel:
    """Count all tokens in `docs` and train the network on them for one epoch.

    Each task runs gradient descent on its own partition, so the weights depend slightly on partitioning.
    Null and empty texts do not affect training, and duplicate texts count once per occurrence.
    """
    texts = select_text_bytes(docs)
    partial_counts = texts.mapInArrow(_count_tokens, "token BIGINT, count BIGINT")
    counts = stage(partial_counts.groupBy("token").agg(F.sum("count").alias("count")))
    table, unit_counts = _build_token_table(counts, table_bits)

    parameters = WindowNetwork.initial_parameters(unit_counts, seed)
    bucket = F.pmod(F.xxhash64("text", F.lit(seed)), F.lit(100))
    start = 0
    for fraction, rate in _TRAINING_SCHEDULE:
        end = start + round(100 * fraction)
        subset = texts.filter(bucket.between(start, end - 1))
        parameters = train_with_parameter_averaging(
            subset, parameters, partial(_descend, table=table, rate=rate)
        )
        start = end
    return MaskedModel(counts, table, unit_counts, parameters)


def score_documents(docs: DataFrame, model: MaskedModel) -> DataFrame:
    """Return doc_id, n_tokens, log_likelihood and pseudo_perplexity for the full text of each row in `docs`.

    log_likelihood is the sum of the tokens' natural log-probabilities, and pseudo_perplexity is
    exp(-log_likelihood / n_tokens). Tokens unseen in training get a count of 1. A text with no tokens, including
    a null text, has log_likelihood 0 and a null perplexity. Each input row produces one output row regardless of
    its id, and identical texts get the same score. Other columns are ignored, and texts are never shuffled.
    """
    kernel = partial(
        _score_texts,
        table=model.table,
        parameters=model.parameters,
        unit_logs=np.log1p(model.unit_counts),
    )
    schema = "n_tokens BIGINT, known DOUBLE, rare ARRAY<BIGINT>"
    scored = with_text_columns(docs.select("doc_id", "text"), kernel, schema)
    scored = stage(
        scored.drop("text").withColumn("row_no", F.monotonically_increasing_id())
    )

    # A count of 1 contributes log(1) = 0, so most of the vocabulary can be filtered out before the join.
    repeated_tokens = model.counts.filter(F.col("count") > 1).hint("merge")
    rare_counts = lookup(
        scored.select("row_no", F.explode("rare").alias("token")),
        repeated_tokens,
        ["token"],
        "inner",
    )
    rare_log_counts = rare_counts.groupBy("row_no").agg(
        F.sum(F.log("count")).alias("rare_logs")
    )
    total = F.col("known") + F.coalesce("rare_logs", F.lit(0.0))
    score_cols = total.alias("log_likelihood"), F.exp(
        -F.try_divide(total, "n_tokens")
    ).alias("pseudo_perplexity")
    return scored.join(rare_log_counts, "row_no", "left").select(
        "doc_id", "n_tokens", *score_cols
    )


def _tokenize(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return token hashes and per-text offsets. The low byte of each hash is a hash of the token's suffix."""
    words = Words.of(texts, keep_signs=True)
    return (
        words.hashes() * _SHARED_UNITS + words.ending_hashes(2) % _SHARED_UNITS
    ).view(np.int64), words.offsets


def _hash_to_shared_units(tokens: np.ndarray) -> np.ndarray:
    return _DEDICATED_UNITS + (tokens & (_SHARED_UNITS - 1))


def _hash_to_table_indices(tokens: np.ndarray, table_size: int) -> np.ndarray:
    return (tokens >> 32) & (table_size - 1)


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def aggregate_counts(buffer: list[np.ndarray]) -> pa.RecordBatch:
        return pa.record_batch(
            list(np.unique(np.concatenate(buffer), return_counts=True)),
            ["token", "count"],
        )

    buffer = []
    for _, texts in iter_text_chunks(batches):
        buffer.append(_tokenize(texts)[0])
        if sum(map(len, buffer)) >= _COUNT_BATCH_SIZE:
            yield aggregate_counts(buffer)
            buffer = []
    if buffer:
        yield aggregate_counts(buffer)


def _build_token_table(
    counts: DataFrame, table_bits: int
) -> tuple[TokenTable, np.ndarray]:
    """Return the token table to send to tasks and the corpus frequency of each unit."""
    size = 2**table_bits
    bucket = F.shiftright("token", 32).bitwiseAND(size - 1)
    top_tokens = (
        counts.filter(F.col("count") > 1)
        .groupBy(bucket)
        .agg(F.max(F.struct("count", "token")).alias("leader"))
    )
    top_tokens = (
        top_tokens.select("leader.*")
        .toArrow()
        .sort_by([("count", "descending"), ("token", "ascending")])
    )
    tokens = top_tokens["token"].to_numpy()
    frequencies = top_tokens["count"].to_numpy()
    suffix_counts = (
        counts.groupBy(F.col("token").bitwiseAND(_SHARED_UNITS - 1))
        .agg(F.sum("count"))
        .toArrow()
    )

    units = _hash_to_shared_units(tokens)
    unit_counts = np.zeros(UNITS)
    unit_counts[_hash_to_shared_units(suffix_counts[0].to_numpy())] = suffix_counts[
        1
    ].to_numpy()
    dedicated_units = np.arange(min(_DEDICATED_UNITS, len(tokens)))
    np.subtract.at(unit_counts, units[dedicated_units], frequencies[dedicated_units])
    units[dedicated_units], unit_counts[dedicated_units] = (
        dedicated_units,
        frequencies[dedicated_units],
    )

    table = TokenTable(
        np.zeros(size, np.int64), np.zeros(size, np.int16), np.zeros(size, np.float32)
    )
    indices = _hash_to_table_indices(tokens, size)
    table.tokens[indices], table.units[indices], table.log_counts[indices] = (
        tokens,
        units,
        np.log(frequencies),
    )
    return table, unit_counts


def _build_input_sequence(
    units: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' units as one padded input sequence, and the position of each unit in it."""
    positions = (
        np.arange(len(units)) + (expand_segments(np.diff(offsets))[0] + 1) * WINDOW
    )
    sequence = np.full(len(units) + len(offsets) * WINDOW, PADDING_UNIT)
    sequence[positions] = units
    return sequence, positions


def _descend(
    parameters: np.ndarray,
    batches: Iterator[pa.RecordBatch],
    table: TokenTable,
    rate: float,
) -> int:
    network = WindowNetwork(parameters)
    optimiser = RmsProp(parameters, rate)
    num_tokens = 0
    for _, texts in iter_text_chunks(batches):
        tokens, offsets = _tokenize(texts)
        sequence, _ = _build_input_sequence(table.find(tokens)[1], offsets)
        for masked_positions in iter_position_batches(sequence):
            optimiser.step(network.gradient(sequence, masked_positions))
        num_tokens += len(tokens)
    return num_tokens


def _score_texts(
    texts: Texts, table: TokenTable, parameters: np.ndarray, unit_logs: np.ndarray
) -> dict[str, object]:
    """Score each text without the log counts of its rare tokens, and return those tokens for a later join."""
    tokens, offsets = _tokenize(texts)
    in_table, units, log_counts = table.find(tokens)
    sequence, positions = _build_input_sequence(units, offsets)
    log_probs = (
        WindowNetwork(parameters).log_probabilities(sequence)[positions]
        + log_counts
        - unit_logs[units]
    )
    rare_indices = np.flatnonzero(~in_table)
    rare_tokens = to_list_array(
        tokens[rare_indices], np.searchsorted(rare_indices, offsets)
    )
    return {
        "n_tokens": np.diff(offsets),
        "known": sum_segments(log_probs, offsets),
        "rare": rare_tokens,
    }
