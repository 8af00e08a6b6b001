"""A classifier head trained on the output of a fixed feature extractor."""

from collections.abc import Callable

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.functions.arrays import arg_max
from tallyforge.operators.evaluation import (
    classification_report,
    confusion_matrix,
    curve_areas,
)
from tallyforge.operators.multiclass import Classes, fit_classes
from tallyforge.operators.training import class_probabilities, materialize_training_set
from tallyforge.plans.pictures.preparation import (
    augment_images,
    preprocess_image,
    read_pictures,
)
from tallyforge.sources.images import convert_images
from tallyforge.sources.tables import write_tables
from tallyforge.workspace import materialize

GRID, RINGS = 28, 6
CELL_RADII = np.hypot(*(np.indices((GRID, GRID)) - (GRID - 1) / 2)).ravel()
RING_OF_CELL = np.minimum(CELL_RADII * 2 * RINGS // GRID, RINGS - 1).astype(int)
RING_WEIGHTS = (RING_OF_CELL == np.arange(RINGS)[:, None]) / np.bincount(RING_OF_CELL)[
    :, None
]

FeatureExtractor = Callable[[np.ndarray], np.ndarray]


def ring_colours(picture: np.ndarray) -> np.ndarray:
    """Compute channel means and standard deviations per concentric ring; nearly rotation- and flip-invariant."""
    pool_size = len(picture) // GRID
    pooled_rows = picture.transpose(2, 0, 1).reshape(3, GRID, pool_size, -1).sum(axis=2)
    pooled = (
        (pooled_rows.reshape(-1, pool_size) @ np.full(pool_size, 1 / pool_size**2))
        .reshape(3, -1)
        .T
    )
    ring_means = RING_WEIGHTS @ pooled
    return np.hstack(
        [
            ring_means,
            np.sqrt(RING_WEIGHTS @ np.square(pooled - ring_means[RING_OF_CELL])),
        ]
    ).ravel()


def classify_pictures(
    images_df: DataFrame, extract: FeatureExtractor = ring_colours
) -> tuple[DataFrame, Classes]:
    """Fit on augmented training images; return predictions for all original images and the class index mapping."""

    def extract_features(images: DataFrame) -> DataFrame:
        extracted = convert_images(
            images,
            lambda image: {"values": extract(preprocess_image(image))},
            "values ARRAY<DOUBLE>",
        )
        return extracted.withColumn("features", array_to_vector(F.col("values"))).drop(
            "values"
        )

    # Reading and decoding the files is the slowest step, so materialize once for both training and inference.
    images_df = materialize(images_df)
    augmented = augment_images(images_df.filter("split = 'train'")).select(
        *images_df.columns
    )
    train = materialize_training_set(extract_features(augmented), ["file_id"])
    classes = fit_classes(train, "class_name")
    estimator = LogisticRegression(
        family="multinomial", regParam=0.01, maxIter=40, tol=1e-3
    )
    model = estimator.fit(classes.labelled(train, "class_name"))
    predicted = classes.name(arg_max(class_probabilities())).alias("predicted")
    columns = (
        "file_id",
        "split",
        "class_name",
        predicted,
        class_probabilities().alias("probabilities"),
    )
    return (
        materialize(model.transform(extract_features(images_df)).select(*columns)),
        classes,
    )


def run_picture_classifier(
    spark: SparkSession,
    images: str,
    output: str,
    extract: FeatureExtractor = ring_colours,
) -> dict[str, int]:
    """Classify an image directory; write predictions and the test confusion matrix, per-class metrics and ROC AUC."""
    predictions, classes = classify_pictures(read_pictures(spark, images), extract)
    test = predictions.filter("split = 'test'").withColumnRenamed(
        "class_name", "actual"
    )
    class_scores = test.select(
        "actual", F.posexplode("probabilities").alias("index", "score")
    )
    class_name = classes.name(F.col("index"))
    one_vs_rest = class_scores.withColumns(
        {"class_name": class_name, "positive": F.col("actual") == class_name}
    )
    reports = {
        "predictions": predictions,
        "confusion_matrix": confusion_matrix(test),
        "class_metrics": classification_report(test),
        "curve_areas": curve_areas(one_vs_rest, ["class_name"]),
    }
    return write_tables(reports, output)
