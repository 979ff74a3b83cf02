"""Save model checkpoints during training and restore the latest one."""

from __future__ import annotations

import json
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from trainyard.batches import from_matrix, to_matrix
from trainyard.storage import list_partition_numbers, publish

_CHECKPOINT_SCHEMA = "weights array<double>, details string"


class Checkpoint(NamedTuple):
    """Model weights after a training step, with hyperparameters and other metadata."""

    step: int
    weights: np.ndarray
    details: dict


@dataclass(frozen=True)
class CheckpointStore:
    """A directory with one atomically written ``step=N`` partition per checkpoint."""

    spark: SparkSession
    folder: str

    def steps(self) -> list[int]:
        """Return the saved steps in numeric rather than lexicographic order."""
        return list_partition_numbers(self.spark, self.folder, "step")

    def save(self, checkpoint: Checkpoint) -> None:
        """Write a checkpoint. Its step must not already exist."""
        weights = from_matrix(checkpoint.weights.astype(np.float64).reshape(1, -1))
        row = pa.table(
            {"weights": weights, "details": [json.dumps(checkpoint.details)]}
        )
        writer = self.spark.createDataFrame(row).write
        publish(self.spark, f"{self.folder}/step={checkpoint.step}", writer.parquet)

    def latest(self) -> Checkpoint:
        """Load the checkpoint with the highest step."""
        steps = self.steps()
        if not steps:
            raise FileNotFoundError(
                f"there is no checkpoint to resume from in {self.folder}"
            )
        row = (
            self.spark.read.schema(_CHECKPOINT_SCHEMA)
            .parquet(f"{self.folder}/step={steps[-1]}")
            .toArrow()
        )
        details = json.loads(row["details"][0].as_py())
        return Checkpoint(steps[-1], to_matrix(row["weights"])[0].copy(), details)

    def table(self) -> DataFrame:
        """Return all checkpoints as a DataFrame of ``weights``, ``details`` (JSON) and ``step``."""
        schema = f"{_CHECKPOINT_SCHEMA}, step int"
        if not self.steps():
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.folder)
