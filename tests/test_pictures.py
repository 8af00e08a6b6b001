import numpy as np
import pytest
from tallyforge.plans.pictures import classifier, preparation, queries
from tallyforge.sources.tables import table_path
from tests.builders import image_files, png, store
from tests.support import collect_records, collect_sorted_tuples

RNG = np.random.default_rng(0)
COLOURED, GREY, TRANSPARENT = (
    RNG.integers(0, 256, (6, 9, channels), np.uint8) for channels in (3, 1, 4)
)
# Some of these files intentionally have corrupt contents or invalid paths.
FILES = {
    "flowers/train/rose/1.png": png(COLOURED),
    "flowers/train/wild iris+/2.png": png(GREY),
    "flowers/test/rose/3.png": png(TRANSPARENT),
    "flowers/train/rose/empty.png": b"",
    "flowers/train/rose/cut.png": png(COLOURED)[:80],
    "flowers/train/rose/notes.txt": png(COLOURED),
    "flowers/train/no_class.png": png(COLOURED),
    "frames/clip/frame.png": png(COLOURED),
}


@pytest.fixture(scope="module")
def packed(spark, tmp_path_factory):
    return store(
        spark, tmp_path_factory.mktemp("pictures"), image_files=image_files(FILES)
    )


def test_directory_source_matches_packed_table(spark, packed, tmp_path):
    for path, content in FILES.items():
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_bytes(content)
    sources = str(tmp_path), table_path(packed, "image_files")
    from_directory, from_table = (
        collect_sorted_tuples(preparation.read_pictures(spark, source).drop("file_id"))
        for source in sources
    )
    assert from_directory == from_table and len(from_table) == 3
    from_directory, from_table = (
        collect_sorted_tuples(preparation.sample_images(spark, source).select("path"))
        for source in sources
    )
    assert (
        sorted([*from_directory, ("flowers/train/rose/empty.png",)]) == from_table
        and len(from_table) == 4
    )


def test_preprocessed_image_statistics_match_reference_interpolation(spark, packed):
    def resize_1d(values):
        return np.interp(
            (np.arange(224) + 0.5) / 224,
            (np.arange(len(values)) + 0.5) / len(values),
            values,
        )

    actual = collect_sorted_tuples(queries.image_preparation(spark, packed))
    for row, image in zip(
        actual, (COLOURED, GREY[..., [0, 0, 0]], TRANSPARENT[..., :3]), strict=True
    ):
        resized = (
            np.apply_along_axis(resize_1d, 1, np.apply_along_axis(resize_1d, 0, image))
            / 255
        )
        assert row[3:] == (
            6,
            9,
            pytest.approx(resized.mean(axis=(0, 1))),
            pytest.approx(resized.std(axis=(0, 1))),
        )


def test_class_samples_are_distinct_and_independent_of_row_order(spark, tmp_path):
    rows = image_files(
        {
            f"flowers/train/{'rare' if i < 2 else 'common'}/{i}.jpg": b""
            for i in range(60)
        }
    )
    forward_dir, reversed_dir = (
        store(spark, tmp_path / str(step), image_files=rows[::step]) for step in (1, -1)
    )
    sample = collect_sorted_tuples(queries.image_class_sample(spark, forward_dir))
    assert sample == collect_sorted_tuples(
        queries.image_class_sample(spark, reversed_dir)
    )
    expected_common = [("common", rank, 58) for rank in range(1, 6)]
    assert [row[:3] for row in sample] == [
        *expected_common,
        ("rare", 1, 2),
        ("rare", 2, 2),
    ]
    assert len({row[3] for row in sample}) == 7 and max(row[3] for row in sample) > 10


def test_classifier_learns_colours_from_training_split_only(spark, tmp_path):
    colours = {"red": (200, 40, 40), "blue": (40, 40, 200), "gold": (200, 180, 30)}
    rng = np.random.default_rng(1)
    files = {
        f"flowers/{'train' if i < 12 else 'test'}/{name}/{i}.png": png(
            np.clip(rng.normal(colour, 30, (8, 8, 3)), 0, 255)
        )
        for name, colour in colours.items()
        for i in range(16)
    }
    extra_test_files = {
        "flowers/test/unseen/0.png": png(GREY),
        "flowers/test/red/copy.png": files["flowers/train/red/0.png"],
    }
    input_dir = store(
        spark, tmp_path, image_files=image_files(files | extra_test_files)
    )
    rows = collect_records(
        queries.image_class_model(spark, input_dir).orderBy("file_id")
    )
    assert rows[0]["probabilities"] == rows[-1]["probabilities"]
    assert len(rows) == 50 and all(
        sum(row["probabilities"]) == pytest.approx(1) for row in rows
    )
    assert all(
        row["predicted"] == sorted(colours)[np.argmax(row["probabilities"])]
        for row in rows
    )
    assert [
        row["class_name"] for row in rows if row["predicted"] != row["class_name"]
    ] == ["unseen"]


def test_ring_colours_returns_mean_and_std_of_cells_per_ring():
    image = preparation.preprocess_image(COLOURED)
    cells = image.reshape(28, 8, 28, 8, 3).mean(axis=(1, 3))
    ring_indices = np.minimum(np.hypot(*(np.indices((28, 28)) - 13.5)) * 12 // 28, 5)
    expected = [
        (cells[ring_indices == i].mean(axis=0), cells[ring_indices == i].std(axis=0))
        for i in range(6)
    ]
    assert classifier.ring_colours(image) == pytest.approx(
        np.ravel(expected), abs=1e-12
    )


def test_classifier_reads_each_image_once(spark, packed):
    images = preparation.read_pictures(spark, table_path(packed, "image_files"))
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    predictions, _ = classifier.classify_pictures(
        images.mapInArrow(count_rows, images.schema)
    )
    assert predictions.count() == rows_read.value == 3
