"""Tests for the train/test split and fraud model training on card payments."""

import math
from collections import Counter

import numpy as np
import pytest

from tests.support import are_finite, index_rows, query
from trainyard.plans.fraud import evaluation, training
from trainyard.sources.datasets import PAYMENT_COMPONENTS, PAYMENT_FEATURES


def get_valid_payments(tables, features=PAYMENT_FEATURES):
    payments = tables.rows("card_payments")
    return [
        p
        for p in payments
        if p["is_fraud"] in (0, 1) and are_finite(*map(p.get, features))
    ]


def assert_stratified(rows, payments):
    assert sorted((r["payment_id"], r["is_fraud"]) for r in rows) == sorted(
        (p["payment_id"], p["is_fraud"]) for p in payments
    )
    holdout_counts = Counter(row["is_fraud"] for row in rows if row["split"] == "test")
    assert holdout_counts.total() == math.ceil(len(rows) / 5)
    for label, class_size in Counter(row["is_fraud"] for row in rows).items():
        assert (
            abs(holdout_counts[label] - holdout_counts.total() * class_size / len(rows))
            < 1
        )


@query(training.fraud_stratified_split)
def test_split_preserves_class_proportions(rows, tables):
    assert_stratified(
        rows, [p for p in tables.rows("card_payments") if p["is_fraud"] is not None]
    )


@query(training.fraud_model_train)
def test_published_model_scores_every_valid_payment(rows, tables):
    assert_stratified(rows, get_valid_payments(tables))
    assert all(
        0 <= row["score"] <= 1 and row["prediction"] == (row["score"] > 0.5)
        for row in rows
    )


@query(training.tabular_model_comparison)
def test_leaderboard_ranks_models_on_same_holdout(rows, tables):
    n_payments = len(get_valid_payments(tables))
    assert set(index_rows(rows, "model")) == (
        set(training.CANDIDATE_CLASSIFIERS) if n_payments else set()
    )
    assert len({row["tp"] + row["fn"] for row in rows}) <= 1
    for row in rows:
        assert (
            row["n_test"] == -(-33 * n_payments // 100) == n_payments - row["n_train"]
        )
        assert row["tp"] + row["fp"] + row["fn"] + row["tn"] == row["n_test"]
        assert row["accuracy"] == (row["tp"] + row["tn"]) / row["n_test"]
        assert row["place"] == 1 + sum(
            other["accuracy"] > row["accuracy"] for other in rows
        )
        assert row["tp"] + row["fn"] < 50 or row["auc"] > 0.9


@query(training.training_checkpoint_resume)
def test_resumed_run_matches_uninterrupted_run(rows, tables):
    payments = get_valid_payments(tables, PAYMENT_COMPONENTS)
    assert len(rows) == (5 * 29 if payments else 0)
    checkpoint_rows = index_rows(rows, "step", "feature")
    weights = np.zeros(29)
    features = np.array(
        [[1, *map(payment.get, PAYMENT_COMPONENTS)] for payment in payments]
    )
    for step in range(1, 26 if payments else 0):
        errors = (1 + np.tanh(features @ weights / 2)) / 2 - [
            p["is_fraud"] for p in payments
        ]
        weights -= 0.1 * errors @ features / len(payments)
        if step % 5 == 0:
            checkpoint = [
                checkpoint_rows[step, name] for name in ("bias", *PAYMENT_COMPONENTS)
            ]
            assert [row["weight"] for row in checkpoint] == pytest.approx(
                weights, rel=1e-9
            )
            assert {row["run"] for row in checkpoint} == {1 if step <= 10 else 2}


@query(evaluation.fraud_decision_grid)
def test_grid_spans_feature_range_and_is_no_worse_than_no_fraud_baseline(rows, tables):
    payments = get_valid_payments(tables, ["v4", "v14"])
    grid = index_rows(rows, "i", "j")
    assert len(grid) == (200 * 200 if payments else 0)
    if payments:
        points = np.array([[payment["v4"], payment["v14"]] for payment in payments])
        feature_min = points.min(axis=0)
        feature_range = np.ptp(points, axis=0)
        assert [grid[3, 199]["v4"], grid[3, 199]["v14"]] == pytest.approx(
            feature_min + feature_range * [3 / 199, 1]
        )
    labels = np.array([payment["is_fraud"] for payment in payments])
    if labels.sum() >= 200:
        predictions = [
            grid[i, j]["prediction"]
            for i, j in np.rint((points - feature_min) / feature_range * 199)
        ]
        assert (labels == predictions).sum() >= (labels == 0).sum()
