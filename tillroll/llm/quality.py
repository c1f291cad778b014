"""Document quality classifier: a factorisation machine (Rendle, 2010) on `extract_quality_features`."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, concat_ws, lit

from tillroll.llm.corpus import prepare_texts
from tillroll.llm.quality_features import (
    BUCKETS,
    Features,
    SparseRows,
    extract_quality_features,
)
from tillroll.llm.ragged import split_batches
from tillroll.llm.training import (
    Adam,
    SampleLimit,
    compute_balanced_weights,
    collect_labelled_sample,
    with_prediction,
)

RANK = 4
TRAINING_STEPS = 80
# Minimum number of sampled documents a hashed feature must appear in to be included in the model.
MIN_DOC_FREQUENCY = 5

_WEIGHT_RATE, _FACTOR_RATE = 0.1, 0.02
_HASHED_DECAY, _DENSE_DECAY = 1e-4, 1e-3
# Dense features are standardised, then clipped to this many standard deviations.
_MAX_DEVIATIONS = 6


@dataclass(frozen=True)
class FeatureSpace:
    """Feature matrix layout: the selected hash ``buckets``, followed by the dense statistics."""

    buckets: np.ndarray
    mean: np.ndarray
    deviation: np.ndarray

    @classmethod
    def of(cls, features: Features) -> "FeatureSpace":
        buckets = np.flatnonzero(np.bincount(features.buckets) >= MIN_DOC_FREQUENCY)
        n_samples = max(len(features.statistics), 1)
        mean = features.statistics.sum(axis=0) / n_samples
        variance = np.square(features.statistics - mean).sum(axis=0) / n_samples
        return cls(buckets, mean, np.sqrt(variance) + 0.01)

    @property
    def width(self) -> int:
        return len(self.buckets) + len(self.mean)

    def matrix(self, features: Features) -> SparseRows:
        bucket_to_column = np.full(BUCKETS, -1, np.int32)
        bucket_to_column[self.buckets] = np.arange(len(self.buckets))
        columns = bucket_to_column[features.buckets]
        is_known = columns >= 0
        dense = (features.statistics - self.mean) / self.deviation
        dense_rows, dense_columns = np.indices(dense.shape).reshape(2, -1)
        return SparseRows.of(
            np.concatenate([features.rows[is_known], dense_rows]),
            np.concatenate([columns[is_known], len(self.buckets) + dense_columns]),
            np.append(
                features.values[is_known], dense.clip(-_MAX_DEVIATIONS, _MAX_DEVIATIONS)
            ),
            len(dense),
        )


@dataclass(frozen=True)
class FactorisationMachine:
    """A linear model plus pairwise feature interactions, weighted by latent factor dot products."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def logits(self, inputs: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's logit and weighted sum of latent factors.

        The pairwise term equals (square of the sum - sum of the squares) / 2, so the cost is
        linear in the row's number of non-zero entries.
        """
        sums = inputs.times(np.hstack([self.weights, self.factors]))
        sum_squares = inputs.squared().times(
            np.square(self.factors).sum(axis=1, keepdims=True)
        )
        interactions = (np.square(sums[:, 1:]).sum(axis=1) - sum_squares[:, 0]) / 2
        return self.bias + sums[:, 0] + interactions, sums[:, 1:]


@dataclass(frozen=True)
class QualityModel:
    space: FeatureSpace
    machine: FactorisationMachine
    metadata: Sequence[str] = ()

    def scores(self, features: Features) -> np.ndarray:
        return _sigmoid(
            self.machine.logits(self.space.matrix(features))[0].astype(np.float64)
        )


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    bound: SampleLimit = SampleLimit(),
) -> QualityModel:
    """Train a quality model on a bounded sample of the documents that have a ``label``.

    Features come from the text and the ``metadata`` columns, which are treated as categorical with
    null as its own category. If no documents are labelled, every score is 0.5.
    """
    sample = collect_labelled_sample(
        docs.select("doc_id", "text", _metadata_tags(metadata)), labels, bound
    )
    features = extract_quality_features(
        sample["text"].combine_chunks(), sample["tags"].combine_chunks()
    )
    space = FeatureSpace.of(features)
    return QualityModel(
        space,
        fit_factorisation_machine(space, features, sample["label"].to_numpy()),
        metadata,
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Score each document's full text, returning ``doc_id``, ``score`` (0 to 1) and ``predicted``.

    Null text is scored as an empty string. Each input row produces one output row, even if its ID
    is duplicated or null. No shuffle is required.
    """
    prepared_df = prepare_texts(docs, _metadata_tags(model.metadata))
    return with_prediction(
        prepared_df.mapInArrow(
            partial(_score_batches, model), "doc_id long, score double"
        )
    )


def fit_factorisation_machine(
    space: FeatureSpace, features: Features, labels: np.ndarray
) -> FactorisationMachine:
    """Fit a factorisation machine by minimising logistic loss with weight decay."""
    inputs = space.matrix(features)
    sample_weights = compute_balanced_weights(labels)
    inputs_t = inputs.transposed(space.width)
    squared_inputs_t = inputs_t.squared()
    is_hashed = np.arange(space.width)[:, None] < len(space.buckets)
    decay = np.where(is_hashed, _HASHED_DECAY, _DENSE_DECAY)
    init_std = 0.02 if len(labels) else 0.0
    model = FactorisationMachine(
        bias=np.zeros(1, np.float32),
        weights=np.zeros((space.width, 1), np.float32),
        factors=np.random.default_rng(0)
        .normal(0, init_std, (space.width, RANK))
        .astype(np.float32),
    )
    bias_opt = Adam(model.bias, _WEIGHT_RATE)
    weight_opt = Adam(model.weights, _WEIGHT_RATE)
    factor_opt = Adam(model.factors, _FACTOR_RATE)

    for _ in range(TRAINING_STEPS):
        logits, factor_sums = model.logits(inputs)
        errors = ((_sigmoid(logits) - labels) * sample_weights).astype(np.float32)[
            :, None
        ]
        grads = inputs_t.times(np.hstack([errors, errors * factor_sums]))
        bias_opt.step(errors.sum())
        weight_opt.step(grads[:, :1] + decay * model.weights)
        factor_opt.step(
            grads[:, 1:] + (decay - squared_inputs_t.times(errors)) * model.factors
        )
    return model


def _metadata_tags(metadata: Sequence[str]) -> Column:
    tags = (concat_ws("=", lit(name), col(name).cast("string")) for name in metadata)
    return array(*tags).cast("array<string>").alias("tags")


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _score_batches(
    model: QualityModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        scores = model.scores(extract_quality_features(batch["text"], batch["tags"]))
        yield pa.record_batch({"doc_id": batch["doc_id"], "score": scores})
