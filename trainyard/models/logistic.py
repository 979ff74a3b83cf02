"""Logistic regression by full-batch gradient descent that resumes exactly from checkpoints.

MLlib does not expose its optimiser state, so an interrupted MLlib run has to start over.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from trainyard.batches import sum_over_partitions, to_matrix
from trainyard.models.checkpoints import Checkpoint, CheckpointStore


def start_training(
    examples: DataFrame,
    num_features: int,
    store: CheckpointStore,
    until_step: int,
    learning_rate: float = 0.1,
    save_every: int = 5,
) -> np.ndarray:
    """Train from zero weights up to ``until_step``, as run 1, and return the weights."""
    details = {"learning_rate": learning_rate, "save_every": save_every, "run": 1}
    return _run_gradient_descent(
        examples, Checkpoint(0, np.zeros(num_features), details), store, until_step
    )


def resume_training(
    examples: DataFrame, store: CheckpointStore, until_step: int
) -> np.ndarray:
    """Resume from the latest checkpoint with its hyperparameters, incrementing the run number."""
    latest = store.latest()
    details = latest.details | {"run": latest.details["run"] + 1}
    return _run_gradient_descent(
        examples, latest._replace(details=details), store, until_step
    )


def _run_gradient_descent(
    examples: DataFrame, checkpoint: Checkpoint, store: CheckpointStore, until_step: int
) -> np.ndarray:
    weights = checkpoint.weights
    for step in range(checkpoint.step + 1, until_step + 1):
        weights = weights - checkpoint.details["learning_rate"] * _mean_gradient(
            examples, weights
        )
        if step % checkpoint.details["save_every"] == 0:
            store.save(Checkpoint(step, weights, checkpoint.details))
    return weights


def _mean_gradient(examples: DataFrame, weights: np.ndarray) -> np.ndarray:
    """Compute the mean log-loss gradient.

    Uses Arrow batches because Spark would recompile a column expression for each step's weights.
    """

    def sum_gradients(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros(len(weights) + 1)
        for batch in batches:
            features = to_matrix(batch["features"])
            probabilities = np.exp(-np.logaddexp(0, -features @ weights))
            total += np.append(
                (probabilities - batch["label"].to_numpy()) @ features, len(batch)
            )
        return total

    sums = sum_over_partitions(
        examples.select("features", "label"), sum_gradients, len(weights) + 1
    )
    return sums[:-1] / max(sums[-1], 1)
