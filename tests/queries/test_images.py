"""Tests for image transforms (against NumPy reference implementations) and classifier outputs."""

import math

import numpy as np
import pytest
from numpy.lib.stride_tricks import sliding_window_view
from numpy.testing import assert_allclose

from tests.support import parametrize_queries, are_finite, group_rows, index_rows, query
from trainyard.plans.images import classifying, features, preparation, transfer
from trainyard.statements import read_statements


@pytest.fixture(scope="module")
def pictures(tables):
    return {
        row["file_path"]: np.reshape(
            row["pixels"], (row["height"], row["width"], row["channels"])
        )
        for row in tables.sql(read_statements()["usable_pictures"]).to_pylist()
    }


@pytest.fixture(scope="module")
def labelled(tables):
    return index_rows(
        tables.sql(read_statements()["image_sample_features"]).to_pylist(), "file_path"
    )


@query(preparation.image_edge_filters)
def test_edge_filters_match_reference(rows, pictures):
    def shift(image, dy, dx):
        for axis, offset in enumerate((dy, dx)):
            last = image.shape[axis] - 1
            image = image.take(
                last - abs(last - abs(np.arange(last + 1) + offset)), axis
            )
        return image

    results = index_rows(rows, "file_path", "kernel")
    assert len(results) == 4 * len(pictures)
    for path, img in pictures.items():
        neighbour_sum = (
            shift(img, -1, 0) + shift(img, 1, 0) + shift(img, 0, -1) + shift(img, 0, 1)
        )
        expected = {
            "sharpen": 5 * img - neighbour_sum,
            "laplacian": neighbour_sum - 4 * img,
            "sobel_x": sum(shift(img, k, 1) - shift(img, k, -1) for k in (-1, 0, 0, 1)),
            "sobel_y": sum(shift(img, 1, k) - shift(img, -1, k) for k in (-1, 0, 0, 1)),
        }
        for kernel, values in expected.items():
            assert (
                results[path, kernel]["pixels"] == values.clip(0, 255).ravel().tolist()
            )


def resize_channels(image):
    """Resize bilinearly to a shorter side of 16 pixels and return channel-first RGB."""
    weights = []
    for old_size in image.shape[:2]:
        new_size = 16 * old_size // min(image.shape[:2])
        coords = (np.arange(new_size) + 0.5) * old_size / new_size - 0.5
        weights.append(
            [np.interp(coords, range(old_size), basis) for basis in np.eye(old_size)]
        )
    return np.einsum("hwc,hi,wj->cij", image * np.ones(3), *weights, optimize=True)


@parametrize_queries(
    preparation.image_tensor_prepare, preparation.image_training_tensors
)
def test_tensors_are_crops_of_resized_image(name, rows, pictures):
    assert index_rows(rows, "file_path").keys() == pictures.keys()
    for row in rows:
        rgb = np.reshape(row["bgr_raw"], (3, 14, 14))[::-1]
        normalized = (rgb.T / 255 - [0.485, 0.456, 0.406]) / [0.229, 0.224, 0.225]
        assert_allclose(row["rgb_normalized"], normalized.T.ravel(), atol=1e-9)
        (crops,) = sliding_window_view(
            resize_channels(pictures[row["file_path"]]), rgb.shape
        )
        if name == "image_tensor_prepare":
            assert_allclose(
                rgb, crops[(len(crops) - 1) // 2, (len(crops[0]) - 1) // 2], atol=1e-9
            )
        else:
            assert np.isclose([crops, crops[..., ::-1]], rgb).all(axis=(3, 4, 5)).any()


@query(preparation.image_random_augment)
def test_augmented_copies_are_distinct_and_preserve_shape_and_label(rows, pictures):
    assert set(index_rows(rows, "file_path", "copy_no")) == {
        (p, n) for p in pictures for n in (1, 2, 3, 4)
    }
    for path, copies in group_rows(rows, "file_path").items():
        for copy in copies:
            assert (copy["height"], copy["width"], copy["channels"]) == pictures[
                path
            ].shape
            assert len(copy["pixels"]) == pictures[path].size
            assert 0 <= min(copy["pixels"]) and max(copy["pixels"]) <= 255
            assert copy["label"] == (path.split("/")[0] if "/" in path else None)
        assert (
            len({tuple(copy["pixels"]) for copy in copies}) == 4
            or not pictures[path].any()
        )


@query(classifying.image_classifiers_train)
def test_three_models_classify_every_image(rows, labelled):
    assert len(index_rows(rows, "model", "file_path")) == 3 * len(labelled)
    assert len({(row["file_path"], row["split"]) for row in rows}) == len(labelled)
    assert all(row["label"] == labelled[row["file_path"]]["label"] for row in rows)
    for predictions in group_rows(rows, "model").values():
        splits = group_rows(predictions, "split")
        assert len(splits["test"]) == math.ceil(len(labelled) / 7)
        train_labels = {row["label"] for row in splits["train"]} or {None}
        assert {row["prediction"] for row in predictions} <= train_labels


@query(transfer.image_transfer_train)
def test_best_epoch_is_flagged(rows, labelled):
    n_train = sum(
        round(0.8 * len(group))
        for group in group_rows(labelled.values(), "label").values()
    )
    assert set(index_rows(rows, "dataset", "epoch")) == {
        (dataset, epoch) for dataset in ("colour", "gray") for epoch in range(1, 16)
    }
    assert {(row["n_train"], row["n_val"]) for row in rows} == {
        (n_train, len(labelled) - n_train)
    }
    for epochs in group_rows(rows, "dataset").values():
        best = max(epochs, key=lambda row: (row["val_accuracy"], -row["epoch"]))
        assert [row for row in epochs if row["is_best"]] == [best]


@query(features.image_tsne_layout)
def test_tsne_layout_is_complete_and_centred(rows, labelled):
    assert index_rows(rows, "file_path").keys() == (
        labelled.keys() if len(labelled) > 30 else set()
    )
    assert all(are_finite(row["x"], row["y"]) for row in rows)
    if rows:
        layout = np.array([[row["x"], row["y"]] for row in rows])
        assert (np.abs(layout.mean(axis=0)) <= 1e-6 * layout.std(axis=0)).all()
