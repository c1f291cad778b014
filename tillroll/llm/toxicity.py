"""Toxicity classifier: mean-pooled subword embeddings followed by a linear softmax layer.

A misspelt word shares most of its character n-grams with the word seen in training, so it gets a
similar score (Joulin et al., 2017). So does a harmless word with the same n-grams, unless it appears
in clean examples. The labelled data must therefore cover every language the model will score.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8

from tillroll.llm.corpus import limit_arrow_batch_size, prepare_texts, text_or_empty
from tillroll.llm.ragged import split_batches
from tillroll.llm.subwords import BUCKETS, SubwordBags
from tillroll.llm.training import (
    THRESHOLD,
    Adam,
    SampleLimit,
    compute_balanced_weights,
    collect_labelled_sample,
    with_prediction,
)

EMBEDDING_DIM = 8
TRAINING_STEPS = 100
# An n-gram gets an embedding only if its toxic-to-clean frequency ratio exceeds e ** MIN_LOG_RATIO.
MIN_LOG_RATIO = 1.0
# Weight of the clean class relative to the toxic class, since most of a corpus is clean.
CLEAN_WEIGHT = 2

_VECTOR_RATE = 10.0
_OUTPUT_RATE = 0.02
_BIAS_RATE = 0.1
_DECAY = 3e-9
_INITIAL_BIAS = 1.0, -1.0


@dataclass(frozen=True)
class ToxicityModel:
    """Embedding ``vectors`` for selected n-gram ``buckets`` (others are zero) and a softmax layer."""

    buckets: np.ndarray
    vectors: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def evidence(self) -> np.ndarray:
        """Return each embedding's contribution to the toxic logit minus the clean logit.

        Mean pooling and the output layer are both linear, so they can be applied in either order.
        """
        return self.vectors @ (self.output[:, 1] - self.output[:, 0])

    def probabilities(self, mean_evidence: np.ndarray) -> np.ndarray:
        """Return the softmax probabilities of the clean and toxic classes."""
        logits = self.bias + np.outer(mean_evidence, [0, 1])
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def train_toxicity(
    docs: DataFrame, labels: DataFrame, bound: SampleLimit = SampleLimit()
) -> ToxicityModel:
    """Fit a model to a bounded sample of the documents that have a ``label``.

    Text is the only feature. With no labelled documents, the model classifies every text as clean.
    """
    sample = collect_labelled_sample(docs.select("doc_id", "text"), labels, bound)
    return fit_toxicity(sample["text"].combine_chunks(), sample["label"].to_numpy())


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score each document's full text, returning ``doc_id``, ``score`` (0 to 1) and ``predicted``.

    A null or empty text is scored from the bias alone. Rows are scored independently, without a
    shuffle: each input row produces one output row, even if its id is duplicated or null.
    """
    return with_prediction(
        prepare_texts(docs).select("doc_id", _score(col("text"), model).alias("score"))
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return the documents that `score_toxicity` classifies as clean, with all their columns.

    This is a filter on a single scan, so no text is shuffled however many documents are toxic. Rows
    with a null id are dropped, and rows with a duplicate id are scored independently.
    """
    limit_arrow_batch_size(docs.sparkSession)
    is_clean = _score(make_valid_utf8(text_or_empty()), model) < THRESHOLD
    return docs.filter(col("doc_id").isNotNull() & is_clean)


def fit_toxicity(texts: pa.Array, labels: np.ndarray) -> ToxicityModel:
    """Jointly train the embeddings and softmax layer by gradient descent on cross-entropy loss.

    Only a few percent of a text's words make it toxic, and the model could overfit to the rest.
    N-grams more strongly associated with toxic texts therefore get a higher learning rate.
    """
    bags = SubwordBags.of(texts)
    buckets, log_ratios = _select_toxic_ngrams(bags, labels)
    bags = bags.restricted(buckets)
    model = ToxicityModel(
        buckets,
        vectors=np.zeros((len(buckets), EMBEDDING_DIM)),
        output=np.random.default_rng(0).normal(0, 0.5, (EMBEDDING_DIM, 2)),
        bias=np.array(_INITIAL_BIAS),
    )
    lr_scale = (log_ratios[:, None] - MIN_LOG_RATIO) ** 3
    vector_opt = Adam(model.vectors, _VECTOR_RATE * lr_scale)
    output_opt = Adam(model.output, _OUTPUT_RATE)
    bias_opt = Adam(model.bias, _BIAS_RATE)
    weights = compute_balanced_weights(labels) * np.where(labels, 1, CLEAN_WEIGHT)

    for _ in range(TRAINING_STEPS):
        # With two classes, the clean logit's error is the negative of the toxic logit's.
        errors = (
            model.probabilities(bags.means(model.evidence()))[:, 1] - labels
        ) * weights
        ngram_errors = np.outer(
            bags.totals(errors / np.maximum(bags.sizes, 1), len(buckets)), [-1, 1]
        )
        output_gradient = model.vectors.T @ ngram_errors
        vector_opt.step(
            ngram_errors @ model.output.T + _DECAY * model.vectors / lr_scale
        )
        output_opt.step(output_gradient)
        bias_opt.step(errors.sum() * np.array([-1, 1]))
    return model


def _select_toxic_ngrams(
    bags: SubwordBags, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets overrepresented in toxic texts and their smoothed log-count ratios."""
    deduplicated = bags.without_repeated_words()
    toxic_counts = deduplicated.totals(labels, BUCKETS)
    clean_counts = deduplicated.totals(1 - labels, BUCKETS)
    buckets = np.flatnonzero(toxic_counts)
    log_ratios = np.log(
        (toxic_counts[buckets] + 1)
        / (clean_counts[buckets] * toxic_counts.sum() / max(clean_counts.sum(), 1) + 1)
    )
    return buckets[log_ratios > MIN_LOG_RATIO], log_ratios[log_ratios > MIN_LOG_RATIO]


def _score(text: Column, model: ToxicityModel) -> Column:
    @arrow_udf("double")
    def toxicity_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        evidence = np.zeros(BUCKETS, np.float32)
        evidence[model.buckets] = model.evidence()
        for texts in batches:
            sub_batches = split_batches(
                [pa.record_batch({"text": texts})], "text", 2 << 20
            )
            means = [
                SubwordBags.of(batch["text"]).means(evidence) for batch in sub_batches
            ]
            yield pa.array(model.probabilities(np.concatenate(means))[:, 1])

    return toxicity_udf(text)
