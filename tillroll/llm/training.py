"""Utilities shared by the two classifiers: bounded sampling, an optimiser and thresholding."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    make_valid_utf8,
    min_by,
    octet_length,
    sha2,
    struct,
    xxhash64,
)

from tillroll.llm.corpus import text_or_empty
from tillroll.sources.workspace import scratch

THRESHOLD = 0.5


class SampleLimit(NamedTuple):
    """Maximum training sample size. Training uses about 40 bytes of memory per byte of text."""

    rows: int = 4_000
    text_bytes: int = 6_000_000


def collect_labelled_sample(
    docs: DataFrame, labels: DataFrame, bound: SampleLimit
) -> pa.Table:
    """Collect a bounded sample of ``docs`` with their ``label``, deduplicated by text.

    Each class gets half of ``bound`` and fills it with untruncated texts in order of hashed id, so
    the sample does not depend on partitioning. Null ids and labels other than 0 and 1 are ignored,
    and conflicting labels for a document resolve to 1.
    """
    valid_labels = labels.filter(col("label").isin(0, 1) & col("doc_id").isNotNull())
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    sort_key = xxhash64("doc_id")
    text_bytes = octet_length("text")
    byte_budget = bound.text_bytes // 2
    negatives, positives = (
        valid_labels.filter(col("label") == label)
        .orderBy(sort_key)
        .limit(bound.rows // 2)
        for label in (0, 1)
    )
    candidates = (
        docs.withColumn("text", make_valid_utf8(text_or_empty()))
        .join(broadcast(negatives.union(positives)), "doc_id")
        .groupBy(sha2("text", 256))
        .agg(min_by(struct("*"), sort_key).alias("row"))
        .select("row.*")
        .filter(text_bytes <= byte_budget)
    )
    with scratch(docs.sparkSession) as materialize:
        candidates = materialize(candidates)
        cumulative_bytes = F.sum(text_bytes).over(
            Window.partitionBy("label").orderBy(sort_key)
        )
        within_budget = candidates.select(
            "doc_id", (cumulative_bytes <= byte_budget).alias("fits")
        ).filter("fits")
        return (
            candidates.join(broadcast(within_budget), "doc_id", "semi")
            .toArrow()
            .sort_by("doc_id")
        )


def compute_balanced_weights(labels: np.ndarray) -> np.ndarray:
    """Return sample weights that give each class half of the total weight in the loss."""
    return 0.5 / np.bincount(labels, minlength=2)[labels]


def with_prediction(scored: DataFrame) -> DataFrame:
    """Add ``predicted``: 1 where the ``score`` is `THRESHOLD` or more, else 0."""
    return scored.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


class Adam:
    """In-place Adam optimiser for one array (Kingma and Ba, 2015). Allows per-row learning rates."""

    def __init__(self, parameter: np.ndarray, learning_rate: float | np.ndarray):
        self._parameter = parameter
        self._rate = learning_rate
        self._steps = 0
        self._mean = np.zeros_like(parameter)
        self._square = np.zeros_like(parameter)

    def step(self, gradient: np.ndarray) -> None:
        self._steps += 1
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.01 * (gradient * gradient - self._square)
        rms = np.sqrt(self._square / (1 - 0.99**self._steps)) + 1e-12
        self._parameter -= self._rate / (1 - 0.9**self._steps) * self._mean / rms
