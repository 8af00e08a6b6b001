"""Builders for small test inputs. All people, payments and images are synthetic."""

import json
import struct
import zlib
from datetime import UTC, datetime, timedelta
from pathlib import Path

import numpy as np
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyforge.sources import schemas
from tallyforge.sources.tables import create_small_table, table_path
from tallyforge.workspace import materialize

NOON = datetime(2024, 12, 2, 12, tzinfo=UTC)
TEHRAN = {"lat": 35.7, "lng": 51.3}
ISFAHAN = {"lat": 32.6, "lng": 51.7}


def table(spark: SparkSession, schema: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from dicts, filling omitted columns with null."""
    column_names = StructType.fromDDL(schema).names
    return create_small_table(
        spark, [[row.get(name) for name in column_names] for row in rows], schema
    )


def store(spark: SparkSession, folder: Path, **tables: list[dict]) -> str:
    """Write input tables to a data directory and return its path."""
    for name, rows in tables.items():
        table(spark, schemas.TABLE_SCHEMAS[name], rows).coalesce(2).write.parquet(
            table_path(str(folder), name)
        )
    return str(folder)


def payment(name: str, seconds: float = 0, **changes: object) -> dict:
    """Build a valid payment timestamped ``seconds`` after noon, with field overrides from ``changes``."""
    return {
        "transaction_id": name,
        "event_time": NOON + timedelta(seconds=seconds),
        "customer_id": "cust_1",
        "merchant_id": "merch_1",
        "merchant_category": "retail",
        "payment_method": "mobile",
        "amount": 100.0,
        "location": TEHRAN,
        "device_info": {"os": "iOS"},
        "status": "approved",
        "commission_type": "flat",
        "commission_amount": 2.0,
        "vat_amount": 9.0,
        "total_amount": 111.0,
        "customer_type": "individual",
        "risk_level": 1,
        "failure_reason": None,
    } | changes


def payments(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return table(spark, schemas.PAYMENTS_SCHEMA, rows)


def payload(fields: dict, exclude: tuple[str, ...] = ()) -> str:
    message = {
        "timestamp": fields["event_time"].isoformat().replace("+00:00", "Z")
    } | fields
    return json.dumps(
        {
            name: value
            for name, value in message.items()
            if name not in ("event_time", *exclude)
        }
    )


def _png_filter_predictor(filter_type: int, left: int, up: int, upper_left: int) -> int:
    paeth = min(
        (left, up, upper_left), key=lambda value: abs(left + up - upper_left - value)
    )
    return (0, left, up, (left + up) // 2, paeth)[filter_type]


def png(image: np.ndarray, palette: np.ndarray | None = None) -> bytes:
    """Encode height x width x channels bytes or ``palette`` indices as PNG, cycling through the scanline filters."""
    height, width, channels = image.shape
    padded = np.pad(image.astype(int), ((1, 0), (1, 0), (0, 0)))
    scanlines = bytearray()
    for y in range(height):
        scanlines.append(y % 5)
        shifted_rows = (
            padded[y + 1, 1:],
            padded[y + 1, :-1],
            padded[y, 1:],
            padded[y, :-1],
        )
        for value, *neighbors in zip(*[row.ravel().tolist() for row in shifted_rows]):
            scanlines.append((value - _png_filter_predictor(y % 5, *neighbors)) % 256)
    color_type, palette_chunks = (
        ({1: 0, 2: 4, 3: 2, 4: 6}[channels], [])
        if palette is None
        else (3, [b"PLTE" + palette.tobytes()])
    )
    header = struct.pack(">IIBBBBB", width, height, 8, color_type, 0, 0, 0)
    chunks = (
        b"IHDR" + header,
        *palette_chunks,
        b"IDAT" + zlib.compress(scanlines),
        b"IEND",
    )
    encoded_chunks = [
        struct.pack(">I", len(chunk) - 4) + chunk + struct.pack(">I", zlib.crc32(chunk))
        for chunk in chunks
    ]
    return b"\x89PNG\r\n\x1a\n" + b"".join(encoded_chunks)


def encode_jpeg(spark: SparkSession, image: np.ndarray) -> bytes:
    jvm = spark._jvm
    image_io = jvm.javax.imageio.ImageIO
    output_stream = jvm.java.io.ByteArrayOutputStream()
    image_io.write(
        image_io.read(jvm.java.io.ByteArrayInputStream(png(image))),
        "jpg",
        output_stream,
    )
    return bytes(output_stream.toByteArray())


def image_files(files: dict[str, bytes]) -> list[dict]:
    return [
        {"file_id": file_id, "path": path, "content": content}
        for file_id, (path, content) in enumerate(files.items())
    ]


def make_labeled_examples(spark: SparkSession, sparse: bool) -> DataFrame:
    """Generate synthetic ``id``, ``features`` and ``label`` rows.

    Rows have 5 dense features or, with ``sparse``, 60 mostly zero features, stored as sparse vectors in most rows.
    """
    rng = np.random.default_rng(0)
    features = rng.normal(size=(2_048, 60 if sparse else 5)).round(2)
    features[rng.random(features.shape) < (0.9 if sparse else 0.2)] = 0
    labels = (
        3 * features[:, 0]
        + features[:, 1] ** 2
        - 2 * (features[:, 4] > 0)
        + rng.normal(0, 0.5, len(features))
    )
    features[:, 2] = 7
    vectors = [
        (
            Vectors.sparse(len(row), np.flatnonzero(row), row[row != 0])
            if sparse and i % 9
            else Vectors.dense(row)
        )
        for i, row in enumerate(features)
    ]
    rows = spark.sparkContext.parallelize(
        zip(range(len(features)), vectors, labels.tolist()), 2
    )
    return materialize(spark.createDataFrame(rows, ["id", "features", "label"]))
