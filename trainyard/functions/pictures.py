"""Column functions for decoded images, stored as ``height``, ``width``, ``channels``, ``pixels``.

``pixels`` holds values from 0 to 255 in row-major order with interleaved channels. All functions
except ``is_valid_image`` expect valid images. Those that need neighbouring pixels run in Arrow
batches, vectorised over images of the same shape.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import array, arrow_udf, expr, least, lit

from trainyard.batches import from_matrix, iter_row_slices, to_matrix

# Luminance weights of red, green and blue, in thousandths (ITU-R BT.601).
LUMINANCE_WEIGHTS = (299, 587, 114)

# Per-channel statistics that image models pretrained on ImageNet expect.
CHANNEL_MEANS = (0.485, 0.456, 0.406)
CHANNEL_STDS = (0.229, 0.224, 0.225)

# Standard 3x3 filter kernels, in row-major order.
KERNELS = {
    "sharpen": (0, -1, 0, -1, 5, -1, 0, -1, 0),
    "laplacian": (0, 1, 0, 1, -4, 1, 0, 1, 0),
    "sobel_x": (-1, 0, 1, -2, 0, 2, -1, 0, 1),
    "sobel_y": (-1, -2, -1, 0, 0, 0, 1, 2, 1),
}

# Approximate number of input- or output-sized arrays in memory while a batch function runs.
_WORKING_COPIES = 8

# Takes images shaped (count, height, width, channels) and a seed each; returns one row per image.
ImageBatchFunction = Callable[[np.ndarray, np.ndarray], np.ndarray]


def is_valid_image(min_side: int = 4, channels: Sequence[int] = (1, 3)) -> Column:
    """Check that an image is complete, large enough and, by default, gray or RGB. Never null."""
    return expr(f"""coalesce(
            channels IN ({", ".join(map(str, channels))})
            AND height >= {min_side} AND width >= {min_side}
            AND size(pixels) = double(height) * width * channels
            AND array_min(pixels) >= 0 AND array_max(pixels) <= 255
            AND NOT array_contains(pixels, -1S), -- null, and so unusable, if a value is null
            false)""")


def drop_alpha_channel() -> dict[str, Column]:
    """Return ``pixels`` and ``channels`` columns with the alpha (fourth) channel removed."""
    pixels_expr = "if(channels = 4, filter(pixels, (value, at) -> at % 4 < 3), pixels)"
    return {"pixels": expr(pixels_expr), "channels": least("channels", lit(3))}


def map_images(
    batch_fn: ImageBatchFunction, element_type: str, seed: Column | None = None
) -> Column:
    """Apply ``batch_fn`` to each image, returning an array of 'double' or 'smallint'."""
    dtype = {"double": np.float64, "smallint": np.int16}[element_type]

    @arrow_udf(f"array<{element_type}>")
    def apply(shapes: pa.Array, pixels: pa.Array, seeds: pa.Array) -> pa.Array:
        unique_shapes, shape_ids = np.unique(
            to_matrix(shapes).astype(int), axis=0, return_inverse=True
        )
        seeds = seeds.to_numpy().astype(np.uint64)

        def process_rows(rows: np.ndarray) -> np.ndarray:
            images = to_matrix(pixels.take(rows)).reshape(
                len(rows), *unique_shapes[shape_ids[rows[0]]]
            )
            return (
                batch_fn(images, seeds[rows])
                .reshape(len(rows), -1)
                .astype(dtype, copy=False)
            )

        # Process one image per shape to get its output length, so the output can be preallocated.
        rows_by_shape = [
            np.flatnonzero(shape_ids == shape_id)
            for shape_id in range(len(unique_shapes))
        ]
        samples = [process_rows(rows[:1])[0] for rows in rows_by_shape]
        offsets = np.append(
            0, np.array([len(sample) for sample in samples])[shape_ids].cumsum()
        )
        values = np.empty(offsets[-1], dtype)
        for shape, rows, sample in zip(unique_shapes, rows_by_shape, samples):
            positions = np.arange(len(sample))
            remaining = rows[1:]
            values[offsets[rows[0]] + positions] = sample
            for chunk in iter_row_slices(
                len(remaining), _WORKING_COPIES * max(shape.prod(), len(sample))
            ):
                values[offsets[remaining[chunk], None] + positions] = process_rows(
                    remaining[chunk]
                )
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)

    shape = array("height", "width", "channels")
    return apply(shape, "pixels", lit(0) if seed is None else seed)


def to_grayscale() -> Column:
    """Convert the pixels to rounded luminance. Grayscale images are unchanged."""
    weighted_sum = " + ".join(
        f"{weight} * pixels[at + {n}]" for n, weight in enumerate(LUMINANCE_WEIGHTS)
    )
    return expr(
        f"""if(channels = 1, pixels, transform(
            sequence(0, size(pixels) - 1, 3), at -> smallint(({weighted_sum} + 500) div 1000)))"""
    )


def apply_kernel(kernel: Sequence[int]) -> Column:
    """Cross-correlate each channel with a 3x3 kernel, using reflect padding; clip to 0..255."""

    def correlate(images: np.ndarray, _: np.ndarray) -> np.ndarray:
        padded = np.pad(images, ((0, 0), (1, 1), (1, 1), (0, 0)), mode="reflect")
        height, width = images.shape[1:3]
        total = np.zeros_like(images)
        for (row, column), weight in np.ndenumerate(np.reshape(kernel, (3, 3))):
            if weight:
                total += weight * padded[:, row : row + height, column : column + width]
        return np.rint(total).clip(0, 255)

    return map_images(correlate, "smallint")


def grid_means(cells: int = 4) -> Column:
    """Average-pool over a square grid, returning each cell's RGB means (0 to 1) in row-major order.

    This fixed feature extractor maps any image of at least ``cells`` pixels per side to a vector
    of the same length.
    """

    def average_pool(images: np.ndarray, _: np.ndarray) -> np.ndarray:
        divisors = 255
        for axis in (1, 2):
            edges = -(-np.arange(cells + 1) * images.shape[axis] // cells)
            images = np.add.reduceat(images, edges[:-1], axis=axis)
            divisors = np.multiply.outer(divisors, np.diff(edges))
        return _to_rgb(images / divisors[..., None])

    return map_images(average_pool, "double")


def to_model_tensor(
    resize: int = 256,
    crop: int = 224,
    normalize: bool = True,
    bgr: bool = False,
    seed: Column | None = None,
) -> Column:
    """Convert an image to a fixed-size, channels-first model input.

    Resizes the shorter side to ``resize`` with bilinear interpolation, then takes a square centre
    crop of side ``crop``. With a per-image ``seed``, as in training, takes a random crop instead
    and flips it horizontally with probability 0.5.
    """
    return to_model_tensors(resize, crop, [(normalize, bgr)], seed)


def to_model_tensors(
    resize: int,
    crop: int,
    variants: Sequence[tuple[bool, bool]],
    seed: Column | None = None,
) -> Column:
    """Concatenate the ``to_model_tensor`` output for each ``(normalize, bgr)``, resizing once."""
    if not 0 < crop <= resize:
        raise ValueError(f"cannot crop {crop} pixels from a side of {resize}")
    is_centre_crop = seed is None

    def preprocess(images: np.ndarray, seeds: np.ndarray) -> np.ndarray:
        dims = np.array(images.shape[1:3])
        resized_dims = resize * dims // dims.min()
        # Per image: the crop's top row, its left column, and whether to flip it.
        if is_centre_crop:
            crop_params = np.array([[*((resized_dims - crop) // 2), 0]])
        else:
            upper_bounds = [*(resized_dims - crop + 1), 2]
            crop_params = np.array(
                [np.random.default_rng(s).integers(upper_bounds) for s in seeds]
            )
        rows, columns = (
            (crop_params[:, [axis]] + np.arange(crop) + 0.5)
            * dims[axis]
            / resized_dims[axis]
            - 0.5
            for axis in (0, 1)
        )
        columns = np.where(crop_params[:, [2]], columns[:, ::-1], columns)
        cropped = _to_rgb(
            sample_bilinear(images, rows[:, :, None], columns[:, None, :])
        )
        normalised = (cropped / 255 - CHANNEL_MEANS) / CHANNEL_STDS
        tensors = [
            (normalised if normalize else cropped)[..., :: -1 if bgr else 1]
            for normalize, bgr in variants
        ]
        return np.concatenate(tensors, axis=3).transpose(0, 3, 1, 2)

    return map_images(preprocess, "double", seed)


def sample_bilinear(
    images: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Bilinearly interpolate each image at fractional coordinates, clamped to the image bounds.

    ``rows`` and ``columns`` broadcast to (count, new height, new width).
    """
    count, height, width, _ = images.shape
    rows = rows.clip(0, height - 1)
    columns = columns.clip(0, width - 1)
    top, left = rows.astype(int), columns.astype(int)
    bottom = np.minimum(top + 1, height - 1)
    right = np.minimum(left + 1, width - 1)
    dy = (rows - top)[..., None]
    dx = (columns - left)[..., None]
    image_index = np.arange(count)[:, None, None]
    upper, lower = (
        images[image_index, row, left] * (1 - dx) + images[image_index, row, right] * dx
        for row in (top, bottom)
    )
    return upper * (1 - dy) + lower * dy


def _to_rgb(images: np.ndarray) -> np.ndarray:
    return np.broadcast_to(images, (*images.shape[:3], 3))
