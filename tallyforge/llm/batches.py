"""Helpers for processing Arrow batches with NumPy in chunks of bounded size."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyforge.session import get_shuffle_partitions
from tallyforge.workspace import spread

CHUNK_BYTES = 2**20

Columns = Mapping[str, object]


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return each list's start offset in the flattened array, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the parent list index of each element in the flattened array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + length - 1``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def chunk_text_batches(
    batches: Iterator[pa.RecordBatch], column: str, piece_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of roughly ``piece_bytes`` of text. Individual rows are never split."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).to_numpy()
        starts = run_starts(lengths_to_offsets(sizes)[:-1] // piece_bytes)
        for start, end in pairwise([*starts, batch.num_rows]):
            yield batch.slice(start, end - start)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    output_ddl: str,
    column: str = "text",
    piece_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to each chunk of ``df``, returning ``output_ddl`` rows. Null text is passed as an empty string."""
    schema = StructType.fromDDL(output_ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_text_batches(batches, column, piece_bytes):
            yield pa.record_batch(dict(func(chunk)), schema=arrow_schema)

    return spread(df.withColumn(column, F.coalesce(column, F.lit("")))).mapInArrow(
        process_partition, schema
    )


def _iter_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        starts = run_starts(batch["tile"].dictionary_encode().indices.to_numpy())
        for start, end in pairwise([*starts, batch.num_rows]):
            if buffer and (start or buffer[0]["tile"][0] != batch["tile"][0]):
                yield pa.concat_batches(buffer)
                buffer = []
            buffer.append(batch.slice(start, end - start))
    if buffer:
        yield pa.concat_batches(buffer)


def map_tiles(
    df: DataFrame,
    group_cols: Sequence[str],
    func: Callable[[pa.RecordBatch], Columns],
    output_ddl: str,
) -> DataFrame:
    """Apply ``func`` to each tile (rows with the same ``group_cols`` values). The caller must bound the tile size.

    Unlike a grouped map, this sends many small tiles to Python in one batch.
    """
    schema = StructType.fromDDL(output_ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = (
            pa.record_batch(dict(func(tile)), schema=arrow_schema)
            for tile in _iter_tiles(batches)
        )
        return (result for result in results if result.num_rows)

    keyed_df = df.withColumn("tile", F.concat_ws(" ", *group_cols))
    # Set the partition count explicitly so AQE does not coalesce small but compute-heavy partitions.
    partitioned_df = keyed_df.repartition(
        get_shuffle_partitions(df.sparkSession), "tile"
    )
    return partitioned_df.sortWithinPartitions("tile").mapInArrow(
        process_partition, schema
    )
