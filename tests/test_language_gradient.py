"""Finite-difference gradient check for the masked language model."""

import numpy as np
import pytest

from trainyard.models.masked_language import (
    MaskedLanguageModel,
    _accumulate_gradients,
    _iter_prediction_stages,
)
from trainyard.operators.masking import MaskingConfig


def test_softmax_is_consistent_and_gradient_matches_finite_difference():
    model = MaskedLanguageModel(MaskingConfig(vocabulary_size=25))
    rng = np.random.default_rng(0)
    weights = model._initial_weights()
    contexts = rng.integers(25, size=(40, 5))
    targets = rng.integers(25, size=40)
    hidden_state = rng.normal(size=(40, model.dimensions))
    for _, _, labels, probs, log_probs in _iter_prediction_stages(
        model._named(weights), hidden_state, targets
    ):
        np.testing.assert_allclose(probs.sum(axis=1), 1)
        np.testing.assert_allclose(np.log(probs[np.arange(40), labels]), log_probs)

    def compute_loss_and_gradient(params):
        gradient = np.zeros_like(params)
        return (
            _accumulate_gradients(
                model._named(params), contexts, targets, model._named(gradient)
            ),
            gradient,
        )

    perturbation = 1e-6 * rng.normal(size=len(weights))
    loss_delta = (
        compute_loss_and_gradient(weights + perturbation)[0]
        - compute_loss_and_gradient(weights - perturbation)[0]
    )
    assert compute_loss_and_gradient(weights)[1] @ perturbation == pytest.approx(
        loss_delta / 2, rel=1e-5
    )
