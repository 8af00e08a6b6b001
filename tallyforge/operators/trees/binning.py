"""Discretization of feature vectors into bin indices, stored in row blocks."""

import pickle
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyforge.functions.draws import uniform

# Approximate size of the random sample used to compute bin edges; all rows are then binned.
SAMPLE_ROWS = 10_000
SMALL_TRAINING_ROWS_CONF = "spark.tallyforge.smallTrainingRows"
MAX_BINS = 256
SPARSE_DENSITY_THRESHOLD = 0.25
BLOCK_ROWS, BLOCK_BYTES = 2**15, 2**25
# Per-row overhead in bytes, in addition to the bin entries.
LABEL_BYTES = 13
# Minimum number and target size of block partitions ("lanes").
FEWEST_LANES, LANE_BYTES = 2, 2**25


def is_large(train: DataFrame) -> bool:
    """Return whether ``train`` has enough rows to justify the cost of binning it into blocks."""
    return train.count() > int(
        train.sparkSession.conf.get(SMALL_TRAINING_ROWS_CONF, str(SAMPLE_ROWS))
    )


@dataclass(frozen=True)
class BinnedBlock:
    """Binned rows stored contiguously in ``entries``, with each row's entry count in ``lengths``.

    Dense rows store the bin index of every column. Sparse rows store ``column * bins + bin``, omitting columns
    whose value falls in the same bin as zero.
    """

    entries: np.ndarray
    lengths: np.ndarray

    def __len__(self) -> int:
        return len(self.lengths)

    @cached_property
    def owners(self) -> np.ndarray:
        """The row index of each entry."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def as_cells(self) -> pa.Array:
        """Serialize each row to bytes. Rows with the same bins, which no tree can distinguish, have equal bytes."""
        offsets = (np.append(0, self.lengths.cumsum()) * self.entries.itemsize).astype(
            np.int32
        )
        return pa.Array.from_buffers(
            pa.binary(),
            len(self),
            [None, pa.py_buffer(offsets), pa.py_buffer(self.entries)],
        )

    def entries_of(self, row_indices: np.ndarray) -> np.ndarray:
        """Return the entries for ``row_indices``, which must be strictly ascending."""
        if len(row_indices) == len(self):
            return self.entries
        lengths = self.lengths[row_indices]
        offsets = np.repeat(
            self.lengths.cumsum()[row_indices] - lengths.cumsum(), lengths
        )
        return self.entries.take(offsets + np.arange(len(offsets)))


def _vectors_to_coo(
    vectors: pa.StructArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert dense and sparse MLlib vectors to COO arrays of row indices, feature indices and stored values."""
    indices = vectors.field("indices")
    values = vectors.field("values")
    lengths = pc.list_value_length(values).to_numpy()
    row = np.repeat(np.arange(len(vectors)), lengths)
    feature = np.arange(len(row)) - (lengths.cumsum() - lengths)[row]
    feature[indices.is_valid().to_numpy(zero_copy_only=False)[row]] = (
        indices.flatten().to_numpy()
    )
    value = values.flatten().to_numpy()
    if not np.isfinite(value).all():
        raise ValueError("Features must be finite")
    return row, feature, value


@dataclass(frozen=True)
class FeatureBins:
    """A feature-to-column mapping and each column's bin ``edges``. Constant features share column 0."""

    column_of: np.ndarray
    edges: np.ndarray
    filled_per_row: float

    @property
    def columns(self) -> int:
        return len(self.edges)

    @property
    def count(self) -> int:
        """The number of bins per column. This is a power of two, so trailing bins may be unused."""
        return self.edges.shape[1]

    @property
    def is_sparse(self) -> bool:
        return self.filled_per_row < SPARSE_DENSITY_THRESHOLD * self.columns

    @property
    def entry_type(self) -> np.dtype:
        return np.min_scalar_type(self.edges.size if self.is_sparse else 0)

    @property
    def entries_per_row(self) -> float:
        return self.filled_per_row if self.is_sparse else self.columns

    @property
    def bytes_per_row(self) -> float:
        return self.entries_per_row * self.entry_type.itemsize + LABEL_BYTES

    @property
    def of_zero(self) -> np.ndarray:
        return (self.edges < 0).sum(axis=1).astype(np.uint8)

    def of_vectors(self, vectors: pa.StructArray) -> BinnedBlock:
        row, feature, value = _vectors_to_coo(vectors)
        column = self.column_of[feature]
        entry = column * self.count
        for bit in reversed(range(self.count.bit_length() - 1)):
            entry += (value > self.edges.take(entry + (2**bit - 1))) * 2**bit
        bin_index = entry - column * self.count
        if self.is_sparse:
            is_stored = bin_index != self.of_zero[column]
            lengths = np.bincount(row[is_stored], minlength=len(vectors))
            return BinnedBlock(
                entry[is_stored].astype(self.entry_type), lengths.astype(np.int32)
            )
        table = np.tile(self.of_zero, (len(vectors), 1))
        table[row, column] = bin_index
        return BinnedBlock(table.ravel(), np.full(len(vectors), self.columns, np.int32))

    def of_cells(self, encoded_rows: pa.ChunkedArray) -> BinnedBlock:
        entries = np.frombuffer(b"".join(encoded_rows.to_numpy()), self.entry_type)
        return BinnedBlock(
            entries, pc.binary_length(encoded_rows).to_numpy() // entries.itemsize
        )

    def table(self, block: BinnedBlock) -> np.ndarray:
        """Return the block as a dense (rows, columns) matrix of bin indices."""
        if not self.is_sparse:
            return block.entries.reshape(len(block), self.columns)
        table = np.tile(self.of_zero, (len(block), 1))
        column = block.entries // self.count
        row_offsets = np.repeat(np.arange(len(block)) * self.columns, block.lengths)
        table.ravel()[row_offsets + column] = block.entries - column * self.count
        return table

    def narrow_table(self, block: BinnedBlock, columns: np.ndarray) -> np.ndarray:
        """Return only the given ``columns`` of :meth:`table` for a sparse block."""
        output_cols = np.full(self.edges.shape, -1)
        output_cols[columns] = np.arange(len(columns))[:, None]
        matches = np.flatnonzero((output_cols >= 0).take(block.entries))
        table = np.tile(self.of_zero[columns], (len(block), 1))
        entries = block.entries.take(matches)
        table[
            block.lengths.cumsum().searchsorted(matches, side="right"),
            output_cols.take(entries),
        ] = (
            entries % self.count
        )
        return table

    def pieces(self, table: pa.Table) -> Iterator[pa.Table]:
        """Split ``table`` into block-sized chunks."""
        chunk_size = max(1, min(BLOCK_ROWS, BLOCK_BYTES // self.columns))
        return (
            table.slice(start, chunk_size)
            for start in range(0, table.num_rows, chunk_size)
        )

    def with_cells(self, df: DataFrame, *passthrough_cols: Column) -> DataFrame:
        """Select ``passthrough_cols`` and encode the binned ``features`` as the binary column ``cell``."""

        def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.drop_columns("vector").append_column(
                    "cell", self.of_vectors(batch["vector"]).as_cells()
                )

        schema = StructType([*df.select(*passthrough_cols).schema]).add(
            "cell", "binary"
        )
        return df.select(*passthrough_cols, _vector()).mapInArrow(encode, schema)

    def scored(self, score_fn: Callable[[np.ndarray], np.ndarray]) -> Column:
        """Return a column that applies ``score_fn`` to the bin matrix (:meth:`table`) of ``features``."""

        @F.arrow_udf("double")
        def score_vectors(vectors: pa.Array) -> pa.Array:
            return pa.array(
                score_fn(self.table(self.of_vectors(vectors))), pa.float64()
            )

        return score_vectors(_vector())


def _vector() -> Column:
    return F.unwrap_udt("features").alias("vector")


def _compute_bin_edges(
    stored_values: np.ndarray, num_rows: int, max_bins: int
) -> np.ndarray:
    """Compute midpoint edges for roughly equal-frequency bins, padding ``stored_values`` with zeros to ``num_rows``."""
    values, counts = np.unique(
        np.append(stored_values, np.zeros(num_rows - len(stored_values))),
        return_counts=True,
    )
    midpoints = (values[:-1] + values[1:]) / 2
    if len(midpoints) < max_bins:
        return midpoints
    steps = np.arange(max_bins - 1)
    cum_counts = counts.cumsum()
    indices = np.searchsorted(
        (cum_counts[:-1] + cum_counts[1:]) / 2,
        (steps + 1) * num_rows / max_bins,
        side="right",
    )
    distinct_indices = np.maximum.accumulate(indices - steps) + steps
    return midpoints[distinct_indices[distinct_indices < len(midpoints)]]


def fit_bins(
    train: DataFrame, key_cols: Sequence[str], num_rows: int, max_bins: int
) -> FeatureBins:
    """Fit up to ``max_bins`` bins per feature from a sample of ``train``, whose total row count is ``num_rows``."""
    if max_bins > MAX_BINS:
        raise ValueError(f"A feature can have at most {MAX_BINS} bins")
    sampled = train.filter(
        uniform(*key_cols, _vector()["values"], seed="bins") * num_rows < SAMPLE_ROWS
    ).select(_vector())
    vectors = sampled.limit(2 * SAMPLE_ROWS).toArrow()["vector"].combine_chunks()
    num_features = train.select("features").first()[0].size
    _, feature, value = _vectors_to_coo(vectors)
    values_by_feature = np.split(
        value[feature.argsort()],
        np.bincount(feature, minlength=num_features).cumsum()[:-1],
    )
    edges_by_feature = [
        _compute_bin_edges(values, len(vectors), max_bins)
        for values in values_by_feature
    ]
    non_constant = [
        i for i, feature_edges in enumerate(edges_by_feature) if len(feature_edges)
    ] or [0]
    column_of = np.zeros(num_features, np.intp)
    edges = np.full((len(non_constant) + 1, 2 ** (max_bins - 1).bit_length()), np.inf)
    for column, i in enumerate(non_constant, 1):
        column_of[i], edges[column, : len(edges_by_feature[i])] = (
            column,
            edges_by_feature[i],
        )
    return FeatureBins(column_of, edges, np.count_nonzero(value) / max(len(vectors), 1))


def cache_partition_blocks(
    df: DataFrame, pack_fn: Callable[[pa.Table], Iterator[tuple]]
) -> RDD:
    """Sort each partition, pack it into blocks with ``pack_fn``, and cache an RDD of (partition ID, blocks).

    Blocks are plain tuples because Spark pickles the classes of data by name and executors may not have this package.
    """

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if buffered_batches := list(batches):
            for block in pack_fn(pa.Table.from_batches(buffered_batches)):
                yield pa.record_batch({"block": [pickle.dumps(block)]})

    blocks = (
        df.sortWithinPartitions(*df.columns)
        .mapInArrow(serialize_blocks, "block BINARY")
        .rdd
    )
    partitions = blocks.mapPartitionsWithIndex(
        lambda index, rows: [(index, [pickle.loads(row.block) for row in rows])]
    )
    partitions.persist(StorageLevel.MEMORY_AND_DISK).count()
    return partitions
