"""Load images from class directories, and preprocess and augment them for training."""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.functions.draws import SEED, uniform
from tallyforge.kernels.geometry import resize, turn_and_zoom
from tallyforge.operators.sampling import sample_rows
from tallyforge.sources.images import (
    IMAGE_FIELDS,
    as_cells,
    convert_images,
    read_files,
    read_images,
)

DATASET_DIR = "flowers"
MODEL_INPUT_SIZE = 224
MAX_TURN, MAX_ZOOM, MAX_CONTRAST = 0.1, 0.1, 0.2


def _parse_class_paths(files: DataFrame) -> DataFrame:
    parts = F.split("path", "/")
    return files.filter(F.array_size(parts) == 4).withColumns(
        {"split": parts[1], "class_name": parts[2]}
    )


def read_pictures(spark: SparkSession, root_dir: str) -> DataFrame:
    """Load all readable images, parsing ``split`` and ``class_name`` from their paths."""
    return _parse_class_paths(read_images(spark, root_dir, DATASET_DIR)).drop("path")


def sample_images(
    spark: SparkSession, root_dir: str, per_class: int = 5, seed: int = SEED
) -> DataFrame:
    """Sample training files from each class for inspection, without reading their contents."""
    train = _parse_class_paths(
        read_files(spark, root_dir, DATASET_DIR).drop("content")
    ).filter("split = 'train'")
    sampled = sample_rows(train, ["file_id"], per_class, ["class_name"], seed)
    return sampled.selectExpr(
        "class_name", "draw", "population AS class_size", "file_id", "path"
    )


def preprocess_image(image: np.ndarray) -> np.ndarray:
    """Normalize to [0, 1] and resize to the model input size. The result is large, so consume it in the same task."""
    return resize(image / 255, MODEL_INPUT_SIZE, MODEL_INPUT_SIZE)


def compute_channel_stats(images_df: DataFrame) -> DataFrame:
    """Return each image's original size and its per-channel mean and standard deviation after preprocessing."""

    def compute_stats(image: np.ndarray) -> dict:
        channels = preprocess_image(image).transpose(2, 0, 1).reshape(3, -1)
        height, width, _ = image.shape
        return {
            "height": height,
            "width": width,
            "channel_means": channels.mean(axis=1),
            "channel_stds": channels.std(axis=1),
        }

    fields = (
        "height INT, width INT, channel_means ARRAY<DOUBLE>, channel_stds ARRAY<DOUBLE>"
    )
    return convert_images(images_df, compute_stats, fields)


def _augment(image: np.ndarray, change: dict | None) -> dict:
    if change is None:
        return as_cells(image)
    warped = turn_and_zoom(
        image[:, ::-1] if change["mirrored"] else image, change["turns"], change["zoom"]
    )
    mean = warped.mean(axis=(0, 1))
    return change | as_cells(
        np.rint(np.clip(mean + change["contrast"] * (warped - mean), 0, 255)).astype(
            np.uint8
        )
    )


def augment_images(images_df: DataFrame, seed: int = SEED) -> DataFrame:
    """Apply a random flip, rotation, zoom and contrast adjustment to training images, and record the parameters.

    Parameters depend only on the seed and file ID, so task retries are deterministic. Images in
    other splits pass through unchanged, with null parameters.
    """

    def random_offset(limit: float, salt: str) -> Column:
        return limit * (2 * uniform("file_id", seed=f"{salt} {seed}") - 1)

    params = F.struct(
        (random_offset(1, "mirror") < 0).alias("mirrored"),
        random_offset(MAX_TURN, "turn").alias("turns"),
        (1 + random_offset(MAX_ZOOM, "zoom")).alias("zoom"),
        (1 + random_offset(MAX_CONTRAST, "contrast")).alias("contrast"),
    )
    images_with_params = images_df.withColumn(
        "change", F.when(F.col("split") == "train", params)
    )
    fields = (
        f"mirrored BOOLEAN, turns DOUBLE, zoom DOUBLE, contrast DOUBLE, {IMAGE_FIELDS}"
    )
    return convert_images(images_with_params, _augment, fields, ["change"])
