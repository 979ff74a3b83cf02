"""A linear probe: a softmax layer trained on frozen features with full-batch gradient descent.

In each epoch, Spark sums the gradient over all examples in one pass and the weights are updated
once. The update is preconditioned by the inverse of the features' second-moment matrix, which
bounds the curvature of the loss (Böhning, 1992), so a few epochs are enough. The update rule is
independent of the number of examples, and partitioning only affects floating-point rounding.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from trainyard.batches import sum_over_partitions, to_matrix
from trainyard.operators.matrices import compute_component_stats


@dataclass(frozen=True)
class ProbeTrainingConfig:
    """Optimiser settings. Without momentum, a learning rate of up to 2 never increases the loss."""

    epochs: int = 15
    learning_rate: float = 2.0
    momentum: float = 0.9
    ridge: float = 0.01


def log_softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to log probabilities."""
    shifted = logits - logits.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))


def fit_probe(
    examples: DataFrame, classes: int, training: ProbeTrainingConfig
) -> list[np.ndarray]:
    """Return the weights after each epoch: a column per class, a row per feature, bias row last."""
    stats = compute_component_stats(examples, "features")
    mean = stats.mean
    scale = np.where(stats.deviation > 1e-12, stats.deviation, 1.0)
    width, examples = len(mean) + 1, examples["features", "label"]

    def mean_outer_product(
        right_fn: Callable[..., np.ndarray], size: int
    ) -> np.ndarray:
        """Average the outer products of standardised inputs and ``right_fn(inputs, labels)``."""

        def sum_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            total = np.zeros((width, size))
            for batch in batches:
                standardised = (to_matrix(batch["features"]) - mean) / scale
                inputs = np.column_stack([standardised, np.ones(len(batch))])
                total += inputs.T @ right_fn(inputs, batch["label"].to_numpy())
            return total

        sums = sum_over_partitions(examples, sum_partition, width * size)
        return sums.reshape(width, size) / max(stats.count, 1)

    moments = mean_outer_product(
        lambda inputs, _: inputs, width
    ) + training.ridge * np.eye(width)
    weights = np.zeros((width, classes))
    velocity = 0
    epoch_weights = []
    for _ in range(training.epochs):
        gradient = mean_outer_product(partial(_prediction_errors, weights), classes)
        velocity = training.momentum * velocity + np.linalg.solve(moments, gradient)
        weights = weights - training.learning_rate * velocity
        # Training uses standardised features; rescale so the returned weights apply to raw ones.
        coefficients = weights[:-1] / scale[:, None]
        epoch_weights.append(
            np.vstack([coefficients, weights[-1] - mean @ coefficients])
        )
    return epoch_weights


def _prediction_errors(
    weights: np.ndarray, inputs: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    errors = np.exp(log_softmax(inputs @ weights))
    errors[np.arange(len(labels)), labels] -= 1
    return errors


def evaluate_probe_epochs(
    examples: DataFrame, epoch_weights: list[np.ndarray], group_col: str
) -> DataFrame:
    """Return the count ``n`` and summed ``loss`` per group, epoch, label and prediction.

    All epochs are evaluated in a single pass.
    """
    bc_weights = examples.sparkSession.sparkContext.broadcast(epoch_weights)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = to_matrix(batch["features"])
            labels = batch["label"].to_numpy()
            for epoch, weights in enumerate(bc_weights.value, start=1):
                log_probs = log_softmax(features @ weights[:-1] + weights[-1])
                yield pa.record_batch(
                    {
                        group_col: batch[group_col],
                        "label": batch["label"],
                        "epoch": np.full(len(batch), epoch, dtype=np.int32),
                        "prediction": log_probs.argmax(axis=1).astype(np.int32),
                        "loss": -log_probs[np.arange(len(batch)), labels],
                    }
                )

    passthrough_ddl = examples.select(group_col, "label").schema.toDDL()
    return (
        examples.select(group_col, "label", "features")
        .mapInArrow(
            score_batches, f"{passthrough_ddl}, epoch int, prediction int, loss double"
        )
        .groupBy(group_col, "epoch", "label", "prediction")
        .agg(count("*").alias("n"), F.sum("loss").alias("loss"))
    )
