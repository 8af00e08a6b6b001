"""Running Python on Arrow batches, for the few things that built-in expressions cannot do."""

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

ROWS_PER_CALL = 512

BatchModel = Callable[..., np.ndarray]
ModelLoader = Callable[[], BatchModel]


def _slice_batches(
    batches: Iterator[pa.RecordBatch], rows: int
) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(start, rows)
        for batch in batches
        for start in range(0, batch.num_rows, rows)
    )


def _concat_columns(kept: pa.RecordBatch, added: pa.RecordBatch) -> pa.RecordBatch:
    return pa.record_batch(
        [*kept.columns, *added.columns], names=[*kept.column_names, *added.column_names]
    )


def convert_rows(
    df: DataFrame,
    inputs: Sequence[str],
    convert: Callable[..., Mapping | None],
    outputs: str,
    rows_at_once: int = ROWS_PER_CALL,
) -> DataFrame:
    """Replace the ``inputs`` columns by ``outputs`` (DDL), which ``convert`` returns for each row.

    Fields that it leaves out are null, and ``None`` skips the row. Lower ``rows_at_once`` for large results.
    """
    inputs, added = list(inputs), StructType.fromDDL(outputs)
    layout = to_arrow_schema(added)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches, rows_at_once):
            results = list(map(convert, *batch.select(inputs).to_pydict().values()))
            kept = batch.filter(
                [result is not None for result in results]
            ).drop_columns(inputs)
            converted = [result for result in results if result is not None]
            yield _concat_columns(kept, pa.RecordBatch.from_pylist(converted, layout))

    return df.mapInArrow(run, StructType([*df.drop(*inputs).schema, *added]))


def expand_rows(
    df: DataFrame, inputs: Sequence[str], expand: Callable[..., Mapping], outputs: str
) -> DataFrame:
    """Like :func:`convert_rows`, where ``expand`` returns equally long columns that each become many rows."""
    inputs, added = list(inputs), StructType.fromDDL(outputs)
    layout = to_arrow_schema(added)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _slice_batches(batches, 1):
            result = pa.record_batch(
                expand(*[row[name][0].as_py() for name in inputs]), schema=layout
            )
            yield _concat_columns(
                row.drop_columns(inputs).take(np.zeros(result.num_rows, int)), result
            )

    return df.mapInArrow(run, StructType([*df.drop(*inputs).schema, *added]))


def score_batches(
    df: DataFrame,
    load_model: ModelLoader,
    outputs: Mapping[str, Sequence[str]],
    number_type: str = "DOUBLE",
) -> DataFrame:
    """Add array columns from a supplied model, such as logits or embeddings.

    ``outputs`` maps each new column to its input columns. ``load_model`` runs once per task, and the model takes
    one list per input and returns a matrix with one row per item.
    """
    added = StructType.fromDDL(
        ", ".join(f"{name} ARRAY<{number_type}>" for name in outputs)
    )
    layout = to_arrow_schema(added)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load_model()
        for batch in _slice_batches(batches, ROWS_PER_CALL):
            matrices = [
                np.asarray(model(*[batch[name].to_pylist() for name in inputs]))
                for inputs in outputs.values()
            ]
            columns = [
                pa.FixedSizeListArray.from_arrays(matrix.ravel(), matrix.shape[1])
                for matrix in matrices
            ]
            yield _concat_columns(
                batch, pa.record_batch(columns, names=layout.names).cast(layout)
            )

    return df.mapInArrow(run, StructType([*df.schema, *added]))
