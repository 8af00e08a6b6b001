"""Connected-component labelling of foreground pixels and merging of regions that belong to the same player."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyforge.kernels.clusters import component_labels
from tallyforge.kernels.filters import label_regions
from tallyforge.operators.python_steps import convert_rows
from tallyforge.sources.images import convert_images

PLAYER_AREA_RANGE = (1, 20)
MIN_GRID_CELL_SIZE = 8.0
TOLERANCE = 1e-9

ForegroundDetector = Callable[[np.ndarray], np.ndarray]


def not_green(image: np.ndarray) -> np.ndarray:
    """Return a baseline foreground mask: pixels whose green channel does not exceed both red and blue."""
    return image[..., 1] <= np.maximum(image[..., 0], image[..., 2])


def label_foreground(
    frames: DataFrame,
    detector: ForegroundDetector = not_green,
    most_pixels: float = np.inf,
) -> DataFrame:
    """Replace each frame's image with parallel arrays of ``foreground`` pixel indices and their ``region_ids``.

    Regions larger than ``most_pixels`` are treated as background.
    """

    def label_image(image: np.ndarray) -> dict:
        mask = detector(image)
        pixels = np.flatnonzero(mask).astype(np.int32)
        region_ids = label_regions(mask)[pixels].astype(np.int32)
        within_size_limit = np.bincount(region_ids)[region_ids] <= most_pixels
        pixels = pixels[within_size_limit]
        region_ids = region_ids[within_size_limit]
        return {
            "height": mask.shape[0],
            "width": mask.shape[1],
            "foreground": pixels,
            "region_ids": region_ids,
        }

    return convert_images(
        frames,
        label_image,
        "height INT, width INT, foreground ARRAY<INT>, region_ids ARRAY<INT>",
    )


def explode_region_pixels(labelled_frames: DataFrame) -> DataFrame:
    """Return one row per foreground ``pixel`` (a flat index) with its ``region_id``."""
    pixel_regions = F.arrays_zip("foreground", "region_ids")
    return labelled_frames.select(
        "file_id", "width", F.inline(pixel_regions).alias("pixel", "region_id")
    )


def compute_region_properties(
    labelled_frames: DataFrame, area_range: tuple[int, int] = PLAYER_AREA_RANGE
) -> DataFrame:
    """Compute the area, centroid and half-open bounding box of regions within ``area_range`` (inclusive)."""
    coords = {
        "y": F.floor(F.col("pixel") / F.col("width")).cast("int"),
        "x": F.col("pixel") % F.col("width"),
    }
    regions = (
        explode_region_pixels(labelled_frames)
        .groupBy("file_id", "region_id")
        .agg(
            F.count("*").alias("pixel_count"),
            *[F.avg(coord).alias(f"centroid_{axis}") for axis, coord in coords.items()],
            *[F.min(coord).alias(f"min_{axis}") for axis, coord in coords.items()],
            *[
                (F.max(coord) + 1).alias(f"max_{axis}")
                for axis, coord in coords.items()
            ],
        )
    )
    return regions.filter(F.col("pixel_count").between(*area_range))


def _find_adjacent_regions(regions: DataFrame, distance: float) -> DataFrame:
    """Find region pairs in each frame with centroids closer than ``distance`` or overlapping bounding boxes.

    Boxes padded by half the distance overlap for every such pair, so only regions that share a grid cell are compared.
    """
    cell_size = max(2 * distance, MIN_GRID_CELL_SIZE)

    def explode_cells(axis: str) -> Column:
        lower = F.col(f"min_{axis}") - distance / 2
        upper = F.col(f"max_{axis}") - 1 + distance / 2
        return F.explode(
            F.sequence(F.floor(lower / cell_size), F.floor(upper / cell_size))
        ).alias(f"cell_{axis}")

    def index_by_cell(alias: str) -> DataFrame:
        return regions.select(
            "file_id",
            explode_cells("y"),
            explode_cells("x"),
            F.struct(*regions.drop("file_id").columns).alias(alias),
        )

    a, b = F.col("a"), F.col("b")

    def overlaps_on(axis: str) -> Column:
        return (a[f"min_{axis}"] < b[f"max_{axis}"]) & (
            b[f"min_{axis}"] < a[f"max_{axis}"]
        )

    is_near = (
        F.hypot(a["centroid_y"] - b["centroid_y"], a["centroid_x"] - b["centroid_x"])
        < distance - TOLERANCE
    )
    candidate_pairs = (
        index_by_cell("a")
        .join(index_by_cell("b"), ["file_id", "cell_y", "cell_x"])
        .filter(a["region_id"] < b["region_id"])
    )
    adjacent_pairs = candidate_pairs.filter(
        is_near | (overlaps_on("y") & overlaps_on("x"))
    )
    return adjacent_pairs.select(
        "file_id", F.array(a["region_id"], b["region_id"]).alias("link")
    )


def _find_connected_components(links: list[list[int]]) -> dict:
    region_ids, endpoints = np.unique(np.array(links, np.int32), return_inverse=True)
    return {
        "regions": region_ids,
        "groups": region_ids[
            component_labels(len(region_ids), *endpoints.reshape(-1, 2).T)
        ],
    }


def merge_regions(regions: DataFrame, distance: float) -> DataFrame:
    """Merge adjacent regions into connected components; an isolated region forms its own group.

    Components never span frames, so each frame is resolved in a single step instead of with iterative joins.
    """
    edges_by_frame = (
        _find_adjacent_regions(regions, distance)
        .groupBy("file_id")
        .agg(F.collect_set("link").alias("links"))
    )
    components = convert_rows(
        edges_by_frame,
        ["links"],
        _find_connected_components,
        "regions ARRAY<INT>, groups ARRAY<INT>",
    )
    region_groups = components.select(
        "file_id",
        F.inline(F.arrays_zip("regions", "groups")).alias("region_id", "group_id"),
    )
    area = F.col("pixel_count")
    return (
        regions.join(region_groups, ["file_id", "region_id"], "left")
        .groupBy("file_id", F.coalesce("group_id", "region_id").alias("group_id"))
        .agg(
            F.sort_array(F.collect_list("region_id")).alias("region_ids"),
            F.sum(area).alias("pixel_count"),
            *[
                (F.sum(area * F.col(name)) / F.sum(area)).alias(name)
                for name in ("centroid_y", "centroid_x")
            ],
        )
    )
