"""Tests for the random forest and neural network implementations used on large training sets."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from tests.support import collect_sorted_tuples
from trainyard.execution import create_local_df, materialize
from trainyard.models.classifiers import TrainingSet, with_predicted_class, with_score

NUM_ROWS = 3000


@pytest.fixture(scope="module")
def examples(spark):
    rng = np.random.default_rng(0)
    features = rng.integers(20, size=(NUM_ROWS, 4)).astype(float)
    labels = np.digitize(
        features[:, 0] + features[:, 1] + 2 * rng.normal(size=NUM_ROWS), [15, 23]
    )
    rows = zip(range(NUM_ROWS), features.tolist(), labels.tolist())
    return materialize(
        create_local_df(spark, rows, "id int, features array<double>, label int")
    )


def test_single_tree_without_subsampling_matches_mllib(examples):
    training_set = TrainingSet(examples, "id", 4, 3)
    expected = collect_sorted_tuples(
        with_predicted_class(examples, training_set.fit_forest(1, 4, row_share=1.0))
    )
    training_set.max_bag_counts = 0
    assert (
        collect_sorted_tuples(
            with_predicted_class(examples, training_set.fit_forest(1, 4, row_share=1.0))
        )
        == expected
    )


def test_block_trained_network_matches_mllib_loss_after_reload(examples, tmp_path):
    training_set = TrainingSet(examples, "id", 4, 3)
    mllib_model = training_set.fit_network([3], iterations=30)
    training_set.max_unblocked_values = 0
    training_set.fit_network([3], iterations=30).save(str(tmp_path / "model"))
    mllib_loss, block_loss = (
        with_score(examples, model)
        .selectExpr("-avg(ln(if(label = 1, score, 1 - score)))")
        .first()
        for model in (mllib_model, PipelineModel.load(str(tmp_path / "model")))
    )
    assert block_loss[0] == pytest.approx(mllib_loss[0], rel=0.01)
