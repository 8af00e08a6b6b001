"""Unsupervised player segmentation and evaluation against ground-truth annotations."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.functions.arrays import empty_if_null
from tallyforge.functions.numbers import ratio_or_zero
from tallyforge.kernels.vectors import nearest_centre, refine_centres, squared_distances
from tallyforge.plans.frames.annotations import (
    attach_annotations,
    read_annotations,
    read_frames,
    true_pixels,
)
from tallyforge.plans.frames.pixels import standardized_pixels
from tallyforge.plans.frames.regions import (
    PLAYER_AREA_RANGE,
    label_foreground,
    merge_regions,
    compute_region_properties,
)
from tallyforge.sources.tables import create_small_table, write_and_reload
from tallyforge.workspace import materialize

NUM_CLUSTERS = 7
PITCH_COLOUR_SPREAD = 2.0
PLAYER_MERGE_DISTANCE = 0.05


def off_pitch_clusters(image: np.ndarray) -> np.ndarray:
    """Cluster pixels with k-means and return a mask of the clusters far from the frame's median colour.

    Farthest-point initialisation lets small areas of distinct colour, such as shirts, get their own cluster.
    """
    points = standardized_pixels(image)
    median = np.median(points, axis=0)
    initial_centres = median[None]
    while len(initial_centres) < NUM_CLUSTERS:
        initial_centres = np.vstack(
            [
                initial_centres,
                points[squared_distances(points, initial_centres).min(axis=1).argmax()],
            ]
        )
    centres = refine_centres(points, initial_centres, passes=10)
    is_foreground = (
        np.linalg.norm(centres[:, :3] - median[:3], axis=1) > PITCH_COLOUR_SPREAD
    )
    return is_foreground[nearest_centre(points, centres)].reshape(image.shape[:2])


def evaluate_masks(frames: DataFrame) -> DataFrame:
    """Compute IoU and Dice for each frame's ``mask`` (pixel indices) against its annotations; two empty masks score 0."""
    annotated_pixels = true_pixels(
        frames.select("file_id", "height", "width", "annotations").repartition(
            "file_id"
        )
    )
    ground_truth = annotated_pixels.groupBy("file_id").agg(
        F.collect_set("pixel").alias("truth")
    )
    true_mask = empty_if_null("truth")
    masks = {
        "truth": true_mask,
        "predicted": F.col("mask"),
        "shared": F.array_intersect("mask", true_mask),
    }
    areas = {
        f"{name}_pixels": F.array_size(pixels).cast("bigint")
        for name, pixels in masks.items()
    }
    intersection = F.col("shared_pixels")
    area_sum = F.col("truth_pixels") + F.col("predicted_pixels")
    scores = {
        "iou": ratio_or_zero(intersection, area_sum - intersection),
        "dice": ratio_or_zero(2 * intersection, area_sum),
    }
    frames_with_areas = frames.join(ground_truth, "file_id", "left").withColumns(areas)
    return frames_with_areas.select("file_id", "mask", *areas).withColumns(scores)


def mean_scores(scores: DataFrame) -> DataFrame:
    return scores.agg(F.avg("iou").alias("mean_iou"), F.avg("dice").alias("mean_dice"))


def run_segmentation(
    spark: SparkSession, images: str, output: str, shrink: int = 1
) -> dict[str, int]:
    """Segment the annotated frames under ``images`` and write masks, player centroids and mean scores."""
    annotated_frames = attach_annotations(
        read_frames(spark, images, shrink), read_annotations(spark, images)
    )
    labelled_frames = materialize(
        label_foreground(
            annotated_frames, off_pitch_clusters, most_pixels=PLAYER_AREA_RANGE[1]
        )
    )
    regions = compute_region_properties(
        labelled_frames.select(
            "file_id", "width", "foreground", "region_ids"
        ).repartition("file_id")
    )
    players = write_and_reload(
        merge_regions(regions, PLAYER_MERGE_DISTANCE), f"{output}/players"
    )
    player_counts = players.groupBy("file_id").agg(
        F.count("*").cast("int").alias("player_count")
    )
    scores = (
        evaluate_masks(labelled_frames.withColumnRenamed("foreground", "mask"))
        .join(player_counts, "file_id", "left")
        .fillna(0)
    )
    masks = write_and_reload(
        scores.select("file_id", "mask", "player_count", "truth_pixels", "iou", "dice"),
        f"{output}/masks",
    )
    num_frames, num_players, *means = masks.agg(
        F.count("*"), F.sum("player_count"), F.avg("iou"), F.avg("dice")
    ).first()
    write_and_reload(
        create_small_table(spark, [means], "mean_iou DOUBLE, mean_dice DOUBLE"),
        f"{output}/mean_scores",
    )
    return {"masks": num_frames, "players": num_players or 0, "mean_scores": 1}
