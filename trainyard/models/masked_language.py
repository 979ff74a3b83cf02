"""A small masked language model with distributed training that resumes from checkpoints.

The model is log-bilinear (Mnih and Hinton, 2007): the embeddings of the context tokens, each
weighted by its offset, are summed into a hidden state that predicts the target token. A two-level
hierarchical softmax predicts the token's group and then its index within the group (Goodman, 2001),
so the loss is an exact cross-entropy at the cost of two small softmaxes. Each epoch re-masks the
text and splits it into a fixed number of mini-batches. Spark sums the gradient over all targets in
a mini-batch, and the global weights are updated once. The update rule is therefore independent of
corpus size, and partitioning only affects floating-point rounding.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from trainyard.batches import sum_over_partitions
from trainyard.execution import lookup_table
from trainyard.functions.draws import DEFAULT_SEED, KeyedRandom
from trainyard.models.checkpoints import Checkpoint, CheckpointStore
from trainyard.operators.masking import PAD_ID, MaskingConfig, mask_tokens
from trainyard.operators.metrics import masked_loss

logger = logging.getLogger(__name__)

_Weights = dict[str, np.ndarray]

_TARGET_BATCH_SIZE = 512
# Weights whose mean gradient stays well below this (e.g. those of rare words) are barely updated.
_SMALL_GRADIENT_THRESHOLD = 1e-3


@dataclass(frozen=True)
class MaskedLanguageModel:
    """Model and training hyperparameters. ``reach`` is the number of context tokens per side."""

    masking: MaskingConfig = MaskingConfig()
    dimensions: int = 16
    reach: int = 2
    learning_rate: float = 0.1
    steps_per_epoch: int = 16
    seed: int = DEFAULT_SEED

    def train(
        self, sequences: DataFrame, store: CheckpointStore, until_epoch: int
    ) -> None:
        """Train on ``word_ids``, checkpointing each epoch and resuming from the latest, if any."""
        if store.steps():
            last_epoch, weights, metadata = store.latest()
            if metadata["settings"] != asdict(self):
                raise ValueError(
                    f"the checkpoints were made with {metadata['settings']}"
                )
            run = metadata["run"] + 1
        else:
            last_epoch = 0
            weights = self._initial_weights()
            run = 1

        for epoch in range(last_epoch + 1, until_epoch + 1):
            weights, n_masked, loss = self._epoch(sequences, epoch, weights)
            logger.info(
                "epoch %d: mean loss %s over %d masked tokens", epoch, loss, n_masked
            )
            metadata = {
                "settings": asdict(self),
                "run": run,
                "n_masked": n_masked,
                "loss": loss,
            }
            store.save(Checkpoint(epoch, weights, metadata))

    def evaluate(self, sequences: DataFrame, weights: np.ndarray) -> DataFrame:
        """Return ``n_masked`` and the mean ``loss`` of ``weights`` on re-masked ``word_ids``."""
        bc_weights = sequences.sparkSession.sparkContext.broadcast(
            weights.astype(np.float32)
        )

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            params = self._named(bc_weights.value)
            for contexts, targets in self._examples(batches):
                hidden = (
                    params["embeddings"][contexts] * params["offset_weights"]
                ).sum(axis=1)
                log_p = sum(
                    term
                    for *_, term in _iter_prediction_stages(params, hidden, targets)
                )
                yield pa.record_batch({"target": targets, "log_p": log_p})

        masked_df = self._masked(sequences, "evaluation")
        scored_df = masked_df.mapInArrow(score_batches, "target int, log_p float")
        return masked_loss(scored_df, "target", "log_p", PAD_ID)

    def _masked(self, sequences: DataFrame, phase: str) -> DataFrame:
        rng = KeyedRandom(self.seed, f"mask for {phase}", "doc_id")
        masked_df = mask_tokens(sequences, "word_ids", rng, self.masking)
        step = rng.fork("step").below(self.steps_per_epoch).alias("step")
        return masked_df.select(step, "src_tokens", "tgt_tokens")

    def _shapes(self) -> dict[str, tuple[int, ...]]:
        group_size = math.isqrt(self.masking.vocabulary_size - 1) + 1
        return {
            "embeddings": (self.masking.vocabulary_size, self.dimensions),
            "offset_weights": (2 * self.reach + 1, self.dimensions),
            "to_group": (self.dimensions, group_size),
            "to_place": (self.dimensions, group_size),
            "group_bias": (1, group_size),
            "place_bias": (group_size, group_size),
        }

    def _named(self, weights: np.ndarray) -> _Weights:
        """Return views into the flat weight vector, keyed by parameter name."""
        shapes = self._shapes()
        parts = np.split(
            weights, np.cumsum([math.prod(shape) for shape in shapes.values()])
        )
        return {
            name: part.reshape(shape)
            for (name, shape), part in zip(shapes.items(), parts)
        }

    def _initial_weights(self) -> np.ndarray:
        size = sum(map(math.prod, self._shapes().values()))
        weights = np.random.default_rng(self.seed).normal(0, 0.1, size)
        params = self._named(weights)
        params["offset_weights"] += 1
        # Token ids are frequency ranks, so Zipf's law is a good initialisation for the biases.
        zipf = 1 / np.arange(1, params["place_bias"].size + 1).reshape(
            params["place_bias"].shape
        )
        params["place_bias"][:], params["group_bias"][:] = np.log(zipf), np.log(
            zipf.sum(axis=1)
        )
        return weights

    def _epoch(
        self, sequences: DataFrame, epoch: int, weights: np.ndarray
    ) -> tuple[np.ndarray, int, float | None]:
        """Run one Adagrad step per mini-batch; return the weights, target count and mean loss."""
        # Sorting clusters each mini-batch into a few row groups, so a step can skip the rest.
        masked_df = self._masked(sequences, f"epoch {epoch}")
        masked_df = lookup_table(masked_df.sortWithinPartitions("step"))
        grad_sq_sum = _SMALL_GRADIENT_THRESHOLD**2
        n_masked = 0
        loss = 0.0
        for step in range(self.steps_per_epoch):
            sums = self._gradient(masked_df.filter(col("step") == step), weights)
            gradient = sums[:-2] / max(sums[-2], 1)
            grad_sq_sum = grad_sq_sum + np.square(gradient)
            weights = weights - self.learning_rate * gradient / np.sqrt(grad_sq_sum)
            n_masked = n_masked + int(sums[-2])
            loss = loss + float(sums[-1])
        return weights, n_masked, loss / n_masked if n_masked else None

    def _gradient(self, masked_df: DataFrame, weights: np.ndarray) -> np.ndarray:
        """Return the summed gradient with the target count and the summed loss appended."""
        bc_weights = masked_df.sparkSession.sparkContext.broadcast(weights)

        def sum_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            sums = np.zeros(len(bc_weights.value) + 2)
            params = self._named(bc_weights.value)
            grads = self._named(sums)
            for contexts, targets in self._examples(batches):
                sums[-2:] += len(targets), _accumulate_gradients(
                    params, contexts, targets, grads
                )
            return sums

        sums = sum_over_partitions(masked_df, sum_partition, len(weights) + 2)
        bc_weights.unpersist()
        return sums

    def _examples(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield chunks of context token ids and target ids for the positions that have a target."""
        for batch in batches:
            inputs, targets = (
                column.flatten().to_numpy() for column in batch.columns[1:]
            )
            doc_idx = np.repeat(
                np.arange(len(batch)), batch["src_tokens"].value_lengths()
            )
            target_positions = np.flatnonzero(targets != PAD_ID)
            for start in range(0, len(target_positions), _TARGET_BATCH_SIZE):
                positions = target_positions[start : start + _TARGET_BATCH_SIZE]
                window = positions[:, None] + np.arange(-self.reach, self.reach + 1)
                clipped = window.clip(0, len(inputs) - 1)
                same_doc = (clipped == window) & (
                    doc_idx[clipped] == doc_idx[positions, None]
                )
                yield np.where(same_doc, inputs[clipped], PAD_ID), targets[positions]


def _accumulate_gradients(
    params: _Weights, contexts: np.ndarray, targets: np.ndarray, grads: _Weights
) -> float:
    """Add the gradient for ``targets`` to ``grads`` in place and return their summed loss."""
    rows = np.arange(len(targets))
    embeddings = params["embeddings"][contexts]
    hidden = np.einsum("tod,od->td", embeddings, params["offset_weights"])
    loss, hidden_grad = 0.0, np.zeros_like(hidden)
    for stage, parents, labels, errors, log_p in _iter_prediction_stages(
        params, hidden, targets
    ):
        loss -= float(log_p.sum())
        errors[rows, labels] -= 1
        hidden_grad += errors @ params[f"to_{stage}"].T
        grads[f"to_{stage}"] += hidden.T @ errors
        _scatter_add_rows(grads[f"{stage}_bias"], parents, errors)
    embed_grad = hidden_grad[:, None] * params["offset_weights"]
    _scatter_add_rows(
        grads["embeddings"], contexts.ravel(), embed_grad.reshape(contexts.size, -1)
    )
    grads["offset_weights"] += np.einsum("td,tod->od", hidden_grad, embeddings)
    return loss


def _iter_prediction_stages(
    params: _Weights, hidden: np.ndarray, targets: np.ndarray
) -> Iterator[tuple]:
    """Yield each softmax stage's name, parent nodes, labels, probabilities and label log-probs."""
    groups, members = np.divmod(targets, len(params["place_bias"]))
    for stage, parents, labels in (
        ("group", 0 * groups, groups),
        ("place", groups, members),
    ):
        logits = hidden @ params[f"to_{stage}"]
        bias = params[f"{stage}_bias"]
        logits += bias if len(bias) == 1 else bias[parents]
        logits -= logits.max(axis=1, keepdims=True)
        label_logits = logits[np.arange(len(labels)), labels]
        probs = np.exp(logits, out=logits)
        totals = probs.sum(axis=1)
        probs *= 1 / totals[:, None]
        yield stage, parents, labels, probs, label_logits - np.log(totals)


def _scatter_add_rows(
    matrix: np.ndarray, rows: np.ndarray, updates: np.ndarray
) -> None:
    """Add ``updates`` to the given ``rows`` of ``matrix`` in place, accumulating repeated rows."""
    if len(matrix) == 1:
        matrix += updates.sum(axis=0)
    else:
        flat_idx = rows.astype(np.intp)[:, None] * matrix.shape[1] + np.arange(
            matrix.shape[1]
        )
        np.add.at(matrix.reshape(-1), flat_idx.ravel(), updates.ravel())


def unigram_loss(tokens_df: DataFrame, token_col: str, is_masked_col: str) -> DataFrame:
    """Return ``n_masked`` and the ``loss`` of a corpus unigram model at the masked positions.

    This is the baseline a trained model has to beat. It only needs counts per distinct token.
    """
    counts = tokens_df.groupBy(token_col).agg(
        count("*").alias("times"), count_if(col(is_masked_col)).alias("masked")
    )
    return counts.selectExpr(
        "coalesce(sum(masked), 0) AS n_masked",
        "ln(sum(times)) - try_divide(sum(masked * ln(times)), sum(masked)) AS loss",
    )
