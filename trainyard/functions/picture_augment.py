"""Random, label-preserving image augmentations."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from numpy.random import Generator
from pyspark.sql import Column

from trainyard.functions.pictures import map_images, sample_bilinear


@dataclass(frozen=True)
class ImageAugmenter:
    """Applies flip, crop, affine warp, noise and brightness in random order, preserving image size.

    The crop, zoom and shift shares are fractions of the image's height and width. Ranges are
    symmetric around the identity transform.
    """

    flip_chance: float = 0.5
    max_crop_share: float = 0.3
    max_zoom_share: float = 0.2
    max_shift_share: float = 0.2
    max_turn_degrees: float = 25.0
    max_shear_degrees: float = 8.0
    max_noise: float = 0.05 * 255
    coloured_noise_chance: float = 0.5
    max_brightness_share: float = 0.2
    tint_chance: float = 0.2

    def pixels(self, seed: Column) -> Column:
        """Return the augmented pixels of a valid image. Deterministic for a given ``seed``."""
        return map_images(
            lambda images, seeds: np.stack(list(map(self._augment, images, seeds))),
            "smallint",
            seed,
        )

    def _augment(self, image: np.ndarray, seed: int) -> np.ndarray:
        rng = np.random.default_rng(seed)
        transforms = [
            self._flip,
            self._crop,
            self._warp,
            self._add_noise,
            self._brighten,
        ]
        rng.shuffle(transforms)
        for transform in transforms:
            image = transform(image, rng).clip(0, 255)
        return np.rint(image)

    def _flip(self, image: np.ndarray, rng: Generator) -> np.ndarray:
        return image[:, ::-1] if rng.random() < self.flip_chance else image

    def _crop(self, image: np.ndarray, rng: Generator) -> np.ndarray:
        margins = rng.uniform(0, self.max_crop_share, (2, 2))
        rows, columns = (
            leading * size + (np.arange(size) + 0.5) * (1 - leading - trailing) - 0.5
            for size, (leading, trailing) in zip(image.shape, margins)
        )
        return sample_bilinear(image[None], rows[:, None], columns)[0]

    def _warp(self, image: np.ndarray, rng: Generator) -> np.ndarray:
        dims = np.array(image.shape[:2])
        max_angles = np.radians([self.max_turn_degrees, self.max_shear_degrees])
        angle, shear = rng.uniform(-max_angles, max_angles)
        zoom = 1 + rng.uniform(-self.max_zoom_share, self.max_zoom_share, 2)
        shift = rng.uniform(-self.max_shift_share, self.max_shift_share, 2) * dims
        rotation = np.array(
            [[np.cos(angle), -np.sin(angle)], [np.sin(angle), np.cos(angle)]]
        )
        affine = rotation @ np.array([[1, 0], [np.tan(shear), 1]]) * zoom

        centre = (dims - 1) / 2
        target_coords = np.moveaxis(np.indices(dims), 0, -1) - centre - shift
        source_coords = target_coords @ np.linalg.inv(affine).T
        in_bounds = (np.abs(source_coords) <= dims / 2).all(axis=-1, keepdims=True)
        rows, columns = np.moveaxis(source_coords + centre, -1, 0)
        return sample_bilinear(image[None], rows, columns)[0] * in_bounds

    def _add_noise(self, image: np.ndarray, rng: Generator) -> np.ndarray:
        n_channels = image.shape[2] if rng.random() < self.coloured_noise_chance else 1
        stddev = rng.uniform(0, self.max_noise)
        return image + rng.normal(0, stddev, (*image.shape[:2], n_channels))

    def _brighten(self, image: np.ndarray, rng: Generator) -> np.ndarray:
        n_channels = image.shape[2] if rng.random() < self.tint_chance else 1
        max_delta = self.max_brightness_share
        return image * (1 + rng.uniform(-max_delta, max_delta, n_channels))
