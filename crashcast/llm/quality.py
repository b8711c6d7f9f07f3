"""Document quality scoring with a subword classifier trained on labelled documents."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashcast.llm.averaging import train_with_parameter_averaging
from crashcast.llm.rows import bounded_sample, stage
from crashcast.llm.subword_model import (
    SubwordModel,
    extract_feature_bags,
    predict_positive_probability,
)
from crashcast.llm.texts import (
    Texts,
    iter_text_chunks,
    select_text_bytes,
    with_text_columns,
)
from crashcast.session import register_pickle_by_value

register_pickle_by_value(__name__)

SAMPLE_DOCUMENTS = 10_000

_NUM_EPOCHS = 3
_LEARNING_RATE = 0.3
# Each training task holds feature bags for about _TASK_BYTES of text and runs at least _MIN_STEPS steps per epoch.
_TASK_BYTES = 6 * 2**20
_MIN_STEPS = 1500


@dataclass(frozen=True)
class QualityClassifier:
    """Inference weights of a trained classifier: about 0.5 MB, regardless of the training set."""

    bucket_odds: np.ndarray
    bias: float

    def score(self, texts: Texts) -> dict[str, np.ndarray]:
        """Return the `score` column for a batch of texts."""
        return {
            "score": predict_positive_probability(texts, self.bucket_odds, self.bias)
        }


def train_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    sample_documents: int = SAMPLE_DOCUMENTS,
    seed: int = 0,
) -> QualityClassifier:
    """Train a classifier for a binary column of `labels` on the full text of up to `sample_documents` labelled `docs`.

    Text is the only model input. Rows with a null id or a label other than 0 or 1 are ignored, and null text
    is treated as empty. Multiple labels for a document are averaged; if an id has multiple texts, the first in
    code point order is used. With no labelled documents, every score is 0.5. Sampling and training order are
    hash-based, so the result is independent of partitioning.
    """
    targets = (
        labels.filter(F.col(label_col).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg(label_col).alias("target"))
    )
    matched_targets = stage(
        targets.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    sampled_targets = F.broadcast(bounded_sample(matched_targets, sample_documents))
    texts = select_text_bytes(docs, "doc_id").join(sampled_targets, "doc_id")
    examples = stage(texts.groupBy("doc_id", "target").agg(F.min("text").alias("text")))

    num_partitions = (
        examples.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ) // _TASK_BYTES + 1
    parameters = SubwordModel.initial_parameters(seed)
    for epoch in range(_NUM_EPOCHS):
        partition_id = F.pmod(
            F.xxhash64("doc_id", F.lit(epoch), F.lit(seed)), F.lit(num_partitions)
        ).cast("int")
        partitioned = examples.repartitionById(
            num_partitions, partition_id
        ).sortWithinPartitions("doc_id")
        parameters = train_with_parameter_averaging(
            partitioned, parameters, partial(_descend, sweep=epoch, seed=seed)
        )
    return QualityClassifier(*SubwordModel(parameters).log_odds())


def with_quality_score(docs: DataFrame, classifier: QualityClassifier) -> DataFrame:
    """Add or replace `score`, the probability of label 1 given the full text. Requires no shuffle.

    Each input row produces one output row. Null and empty texts get the model's score for an input with no features.
    """
    return with_text_columns(docs, classifier.score, "score DOUBLE")


def _descend(
    parameters: np.ndarray, batches: Iterator[pa.RecordBatch], sweep: int, seed: int
) -> int:
    """Train on one partition for epoch `sweep`. The learning rate decays linearly to zero across all epochs."""
    bags, labels = [], []
    for rows, texts in iter_text_chunks(batches):
        bags += extract_feature_bags(texts)
        labels += rows["target"].to_pylist()
    if bags:
        rng = np.random.default_rng([seed, sweep])
        order = np.concatenate(
            [rng.permutation(len(bags)) for _ in range(0, _MIN_STEPS, len(bags))]
        )
        learning_rates = _LEARNING_RATE * (
            1 - (sweep + np.arange(len(order)) / len(order)) / _NUM_EPOCHS
        )
        targets = np.array([(1 - label, label) for label in labels], np.float32)
        SubwordModel(parameters).descend(bags, targets, order, learning_rates)
    return len(bags)
