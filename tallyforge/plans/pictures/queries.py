"""Image queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyforge.plans.pictures.classifier import run_picture_classifier
from tallyforge.plans.pictures.preparation import (
    augment_images,
    compute_channel_stats,
    read_pictures,
    sample_images,
)
from tallyforge.sources.tables import read_table, table_path
from tallyforge.workspace import new_scratch_dir

IMAGE_TABLE = "image_files"


def image_preparation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return channel statistics for each image after resizing to 224 x 224 and normalizing to [0, 1]."""
    return compute_channel_stats(
        read_pictures(spark, table_path(data_dir, IMAGE_TABLE))
    )


def image_augmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all images, with random flip, rotation, zoom and contrast augmentation applied to the training split."""
    return augment_images(read_pictures(spark, table_path(data_dir, IMAGE_TABLE)))


def image_class_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly sample up to five training images per class."""
    return sample_images(spark, table_path(data_dir, IMAGE_TABLE))


def image_class_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted class and class probabilities for each image."""
    output_dir = new_scratch_dir(spark, "picture_classes")
    run_picture_classifier(spark, table_path(data_dir, IMAGE_TABLE), output_dir)
    return read_table(spark, f"{output_dir}/predictions")
