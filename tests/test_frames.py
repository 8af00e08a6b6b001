import json
import math
import tracemalloc
from fractions import Fraction
from itertools import product

import numpy as np
import pytest
from tallyforge.plans.frames import queries
from tallyforge.plans.frames.segmentation import run_segmentation
from tallyforge.sources.tables import read_table, table_path
from tests import brute_force
from tests.builders import image_files, png, store
from tests.support import data_dir, collect_sorted_tuples

HEIGHT, WIDTH = 18, 32
PIXEL_COORDS = list(product(range(HEIGHT), range(WIDTH)))
RNG = np.random.default_rng(7)


def make_pitch_image():
    return (np.array([40, 140, 50]) + RNG.integers(-3, 4, (HEIGHT, WIDTH, 3))).astype(
        np.uint8
    )


def box(top, left, bottom, right):
    return [
        60 * coord for coord in (left, top, right, top, right, bottom, left, bottom)
    ]


MATCH = make_pitch_image()
SPECKLED = make_pitch_image()
FLAT = np.full((HEIGHT, WIDTH, 3), (0, 99, 0), np.uint8)
MATCH[2:6, 3:6], MATCH[10:14, 20:23] = (220, 30, 30), (30, 30, 220)
SPECKLED[RNG.random((HEIGHT, WIDTH)) < 0.4] = (250, 250, 250)
IMAGES = [MATCH, SPECKLED, FLAT, MATCH]
POLYGONS = [
    [box(2, 3, 6, 6), box(10, 20, 14, 23), []],
    [
        [30, 30, 630, 30, 30, 630],
        [900, 100, 1500, 700, 1500, 100, 900, 700],
        box(-4, -4, 3, 3),
        [90, 990, 990, 990],
    ],
    [],
]
ANNOTATION_MANIFEST = {
    "images": [
        {"id": i, "file_name": name}
        for i, name in enumerate(["0.png", "1.png", "0.png", "cut.png", "lost.png"])
    ],
    "annotations": [
        {"id": 10 * image_id - i, "image_id": image_id, "segmentation": polygon}
        for image_id, polygons in enumerate(POLYGONS)
        for i, polygon in enumerate(polygons)
    ],
}
# The last two files are intentionally truncated.
FILES = {
    "frames/a/0.png": png(MATCH),
    "frames/a/1.png": png(SPECKLED),
    "frames/b/0.png": png(FLAT),
    "frames/c/0.png": png(MATCH),
    "frames/a/annotations.json": json.dumps(ANNOTATION_MANIFEST).encode("utf-8-sig"),
    "frames/b/annotations.json": json.dumps(
        {"images": ANNOTATION_MANIFEST["images"]}
    ).encode(),
    "frames/c/annotations.json": json.dumps(ANNOTATION_MANIFEST).encode()[:-20],
    "frames/a/cut.png": png(MATCH)[:-30],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return store(
        spark, tmp_path_factory.mktemp("frames"), image_files=image_files(FILES)
    )


def reference_lbp_and_gradient(image, y, x):
    def get_luma(dy, dx):
        red, green, blue = image[
            min(max(y + dy, 0), HEIGHT - 1), min(max(x + dx, 0), WIDTH - 1)
        ].tolist()
        return math.floor(
            Fraction(299 * red + 587 * green + 114 * blue, 1000) + Fraction(1, 2)
        )

    lbp_bits = [
        get_luma(*offset) >= get_luma(0, 0)
        for offset in [
            (-1, -1),
            (-1, 0),
            (-1, 1),
            (0, 1),
            (1, 1),
            (1, 0),
            (1, -1),
            (0, -1),
        ]
    ]
    transitions = sum(lbp_bits[i] != lbp_bits[i - 1] for i in range(8))
    sobel_x = sum(
        (2 - abs(offset)) * (get_luma(offset, 1) - get_luma(offset, -1))
        for offset in (-1, 0, 1)
    )
    sobel_y = sum(
        (2 - abs(offset)) * (get_luma(1, offset) - get_luma(-1, offset))
        for offset in (-1, 0, 1)
    )
    return sum(lbp_bits) if transitions <= 2 else 9, math.hypot(sobel_x, sobel_y)


def measure_peak_memory(func):
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def foreground(image):
    return [
        (y, x)
        for y, x in PIXEL_COORDS
        if not image[y, x, 1] > max(image[y, x, 0], image[y, x, 2])
    ]


def reference_regions(image):
    components = brute_force.connected_components(
        foreground(image), lambda a, b: math.dist(a, b) == 1
    )
    return {
        component[0][0] * WIDTH + component[0][1]: np.array(component)
        for component in components
        if len(component) <= 20
    }


def reference_merged_regions(distance_threshold):
    for file_id, image in enumerate(IMAGES):
        regions = reference_regions(image)

        def should_merge(a, b, regions=regions):
            a, b = regions[a], regions[b]
            boxes_overlap = (
                np.maximum(a.min(axis=0), b.min(axis=0))
                <= np.minimum(a.max(axis=0), b.max(axis=0))
            ).all()
            return (
                boxes_overlap
                or math.dist(a.mean(axis=0), b.mean(axis=0)) < distance_threshold - 1e-9
            )

        for component in brute_force.connected_components(regions, should_merge):
            pixels = np.vstack([regions[region_id] for region_id in component])
            yield file_id, component[0], component, len(pixels), *pixels.mean(axis=0)


def is_inside_polygon(polygon, y, x):
    vertices = list(zip(polygon[::2], polygon[1::2]))
    px, py, inside = 60 * x + 30, 60 * y + 30, False
    for (ax, ay), (bx, by) in (
        zip(vertices, vertices[1:] + vertices[:1]) if len(vertices) > 2 else ()
    ):
        collinear = (bx - ax) * (py - ay) == (by - ay) * (px - ax)
        if (
            collinear
            and min(ax, bx) <= px <= max(ax, bx)
            and min(ay, by) <= py <= max(ay, by)
        ):
            return True
        if (ay > py) != (by > py) and px < ax + Fraction(py - ay, by - ay) * (bx - ax):
            inside = not inside
    return inside


def test_segmentation_detects_synthetic_players_and_none_on_empty_pitch(spark, folder):
    match_row, _, flat_row = collect_sorted_tuples(
        queries.frame_segmentation(spark, folder)
    )
    assert match_row == (0, [y * WIDTH + x for y, x in foreground(MATCH)], 2, 24, 1, 1)
    assert flat_row == (2, [], 0, 0, 0, 0)


def test_large_frames_are_downsampled_before_segmentation(spark, tmp_path):
    large_frames = {"frames/a/0.png": png(MATCH.repeat(4, axis=0).repeat(4, axis=1))}
    manifests = {
        path: content for path, content in FILES.items() if path.endswith(".json")
    }
    input_path = table_path(
        store(spark, tmp_path, image_files=image_files(large_frames | manifests)),
        "image_files",
    )
    assert run_segmentation(spark, input_path, str(tmp_path), shrink=4) == {
        "masks": 1,
        "players": 2,
        "mean_scores": 1,
    }
    assert collect_sorted_tuples(
        read_table(spark, f"{tmp_path}/players").select("centroid_y", "centroid_x")
    ) == [(3.5, 4), (11.5, 21)]
    assert collect_sorted_tuples(read_table(spark, f"{tmp_path}/mean_scores")) == [
        (1, 1)
    ]
