"""Count the n-grams of a corpus for a Kneser-Ney model, with one shuffle per n-gram order.

A record is a sequence of word ids followed by counts. Records are stored in a matrix with one row per field. Each task
pre-aggregates its records before the shuffle and partitions them by the hash of the full n-gram, so no word or context
becomes a hot key. A task's records for one shard are shuffled as one compressed cell, at about five bytes per record.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyforge.llm.batches import (
    Columns,
    map_texts,
    lengths_to_offsets,
    ranges,
    run_starts,
)
from tallyforge.llm.hash_arrays import ShardedHashTable
from tallyforge.llm.hashing import hash_columns, hash_strings, split_words
from tallyforge.session import get_shuffle_partitions

# Token ids; 0 is reserved for out-of-vocabulary tokens.
START, END, FIRST_WORD = 1, 2, 3
# Words are never empty, so the hash of the empty string is safe to use as the end-of-text marker.
END_HASH = hash_strings(pa.array([""]))[0]
COUNT_CHUNK_BYTES = 6 * 2**20
# Per n-gram: its count and, as a context, the sum of its successors' counts and how many of those are 1, 2 and 3+.
NUM_STATISTICS = 5
PROPAGATED_FIELDS = (
    "occurrences",
    "count",
    "explained",
    "total",
    "once",
    "twice",
    "more",
)
# Per order: the number of n-grams with count 1, 2, 3, 4 and 5+, and the sum of all counts.
NUM_TALLIES = 6
CELL_SCHEMA = "shard INT, cell ARRAY<BINARY>, tally ARRAY<BIGINT>"


def tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct token hashes, each token's index into them, and the token count of each text.

    Tokens are the ASCII-lowercased words plus one end marker per text.
    """
    split = split_words(pc.ascii_lower(texts))
    codes = np.insert(
        split.codes, lengths_to_offsets(split.lengths)[1:], len(split.distinct)
    )
    return np.append(hash_strings(split.distinct), END_HASH), codes, split.lengths + 1


def padded(
    ids: np.ndarray, lengths: np.ndarray, pad_width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Prepend ``pad_width`` start markers to each text; return the padded ids and the tokens' positions in them."""
    sequence = np.full(len(ids) + len(lengths) * pad_width, START, ids.dtype)
    positions = ranges(
        lengths_to_offsets(lengths + pad_width)[:-1] + pad_width, lengths
    )
    sequence[positions] = ids
    return sequence, positions


def token_counts(documents: DataFrame) -> DataFrame:
    """Count the tokens in the ``text`` column and return ``token, count``, where ``token`` is a hash."""

    def count_tokens(piece: pa.RecordBatch) -> Columns:
        tokens, codes, _ = tokenize(piece["text"])
        return {"token": tokens.view(np.int64), "count": np.bincount(codes)}

    partial_counts = map_texts(
        documents.select("text"),
        count_tokens,
        "token BIGINT, count BIGINT",
        piece_bytes=COUNT_CHUNK_BYTES,
    )
    return partial_counts.groupBy("token").agg(F.sum("count").alias("count"))


def write_vocabulary(counts: DataFrame, vocabulary: ShardedHashTable) -> None:
    """Write each token's id and count to ``vocabulary``. Frequent tokens get small ids, which compress well."""

    def write_shard(key: tuple, rows: pa.Table) -> pa.Table:
        shard = key[0].as_py()
        rows = rows.sort_by([("count", "descending"), ("token", "ascending")])
        tokens = rows["token"].to_numpy().view(np.uint64)
        ids = np.where(
            tokens == END_HASH,
            END,
            FIRST_WORD + shard + vocabulary.shards * np.arange(len(tokens)),
        )
        vocabulary.write_shard(
            shard, tokens, np.column_stack([ids, rows["count"].to_numpy()])
        )
        return pa.table({"shard": [shard]})

    counts.groupBy(F.pmod("token", F.lit(vocabulary.shards))).applyInArrow(
        write_shard, "shard BIGINT"
    ).count()


def _downcast(numbers: np.ndarray) -> np.ndarray:
    return numbers.astype(np.min_scalar_type(numbers.max(initial=0)))


def _sum_by_ngram(records: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Group records by their n-gram of the given ``order``; return the n-gram hashes and the summed records."""
    keys = hash_columns(records[:order])
    sort_idx = np.argsort(keys)
    keys = keys[sort_idx]
    ends = np.append(run_starts(keys), len(keys))[1:] - 1
    sums = [
        np.diff(np.cumsum(field[sort_idx], dtype=np.int64)[ends], prepend=0)
        for field in records[order:]
    ]
    return keys[ends], np.vstack(
        [records[:order].take(sort_idx[ends], axis=1), *map(_downcast, sums)]
    )


def _encode_cells(
    records: np.ndarray, order: int, table: ShardedHashTable
) -> Iterator[dict]:
    """Pre-aggregate records and serialize them into one cell per shard.

    Each field is stored as its byte width followed by its compressed byte planes, least significant plane first.
    """
    keys, records = _sum_by_ngram(records, order)
    # Sorting by the first word makes that field compress to almost nothing.
    word_sort_idx = np.argsort(records[0].astype(np.uint16), kind="stable")
    shard_sort_idx, shard_slices = table.by_shard(keys[word_sort_idx])
    fields = map(_downcast, records.take(word_sort_idx[shard_sort_idx], axis=1))
    planes = [
        field.view(np.uint8).reshape(-1, field.itemsize).T.copy() for field in fields
    ]
    compress = zstandard.ZstdCompressor(level=1).compress
    for shard, shard_slice in shard_slices:
        cell = [
            bytes([len(plane)]) + compress(plane[:, shard_slice].tobytes())
            for plane in planes
        ]
        yield {"shard": shard, "cell": cell}


def _decode_cell(cell: list[bytes], num_fields: int) -> np.ndarray:
    """Deserialize a cell, filling missing trailing fields with zeros."""
    planes = [
        np.frombuffer(zstandard.decompress(field[1:]), np.uint8).reshape(field[0], -1)
        for field in cell
    ]
    record_bytes = np.zeros(
        (num_fields, planes[0].shape[1], max(map(len, planes))), np.uint8
    )
    for field, plane in zip(record_bytes, planes):
        for byte_idx, values in enumerate(plane):
            field[:, byte_idx] = values
    return record_bytes.view(f"<u{record_bytes.shape[2]}")[:, :, 0]


def _cells_to_table(cells: list[dict]) -> pa.Table:
    schema = pa.schema(
        {
            "shard": pa.int32(),
            "cell": pa.list_(pa.binary()),
            "tally": pa.list_(pa.int64()),
        }
    )
    return pa.Table.from_pylist(cells, schema)


def _count_highest_order(
    vocabulary: ShardedHashTable, tables: list[ShardedHashTable], piece: pa.RecordBatch
) -> Columns:
    tokens, codes, lengths = tokenize(piece["text"])
    sequence, positions = padded(
        _downcast(vocabulary.lookup(tokens)[:, 0])[codes], lengths, len(tables) - 1
    )
    words = [sequence[positions - lag] for lag in reversed(range(len(tables)))]
    cells = _cells_to_table(
        list(
            _encode_cells(
                np.vstack([*words, np.ones_like(words[0])]), len(tables), tables[-1]
            )
        )
    )
    return {name: cells[name].combine_chunks() for name in cells.column_names}


def _lower_order_cells(
    words: np.ndarray,
    occurrences: np.ndarray,
    counts: np.ndarray,
    table: ShardedHashTable,
) -> Iterator[dict]:
    """Yield cells with each n-gram's contribution to the ``PROPAGATED_FIELDS`` of its (n-1)-gram suffix and context.

    Most n-grams are singletons and emit no context record. A context infers their number from the occurrences that
    its other n-grams do not account for.
    """
    # A suffix uses its continuation count (distinct preceding words), or its raw count at the start of a text.
    continuations = np.where(words[1] == START, occurrences, 1)
    yield from _encode_cells(
        np.vstack([words[1:], occurrences, continuations]), len(words) - 1, table
    )
    emit_idx = np.flatnonzero((occurrences > 1) | (words[-2] == START))
    zeros = np.zeros((2, len(emit_idx)), np.uint8)
    counts = counts[emit_idx]
    successor_stats = (
        occurrences[emit_idx],
        counts,
        counts == 1,
        counts == 2,
        counts > 2,
    )
    yield from _encode_cells(
        np.vstack([words[:-1, emit_idx], zeros, *successor_stats]),
        len(words) - 1,
        table,
    )


def _compute_statistics(sums: np.ndarray, last_words: np.ndarray) -> np.ndarray:
    """Compute each n-gram's ``NUM_STATISTICS`` statistics from its summed ``PROPAGATED_FIELDS``."""
    occurrences, count, explained, total, once, twice, more = sums
    inferred_singletons = np.where(last_words >= FIRST_WORD, occurrences - explained, 0)
    return np.vstack(
        [count, total + inferred_singletons, once + inferred_singletons, twice, more]
    )


def _finalize_shard(
    tables: list[ShardedHashTable], order: int, rows: pa.Table
) -> pa.Table:
    """Aggregate and write one shard of n-grams of the given ``order``; return its tally and the lower-order cells."""
    shard = rows["shard"][0].as_py()
    is_highest_order = order == len(tables)
    num_fields = order + (1 if is_highest_order else len(PROPAGATED_FIELDS))
    decoded = [
        _decode_cell(cell, num_fields) for cell in rows["cell"].drop_null().to_pylist()
    ]
    keys, records = _sum_by_ngram(
        np.hstack([np.zeros((num_fields, 0), np.uint8), *decoded]), order
    )
    words = records[:order]
    occurrences = records[order]
    values = (
        records[order:]
        if is_highest_order
        else _compute_statistics(records[order:], words[-1])
    )
    # Don't store n-grams with multiple start markers: they only propagate the occurrences of a shorter n-gram.
    valid_idx = np.flatnonzero((words[1:2] != START).all(axis=0))
    tables[order - 1].write_shard(
        shard, keys[valid_idx], values.take(valid_idx, axis=1).T
    )

    counts = values[0, valid_idx].astype(np.int64)
    tally = np.reshape(rows["tally"].drop_null()[0].as_py(), (-1, NUM_TALLIES))
    tally[order - 1] = (
        *np.bincount(np.minimum(counts, 5), minlength=6)[1:],
        counts.sum(),
    )
    cells = [{"shard": shard, "tally": tally.ravel()}]
    seen_idx = np.flatnonzero(occurrences)
    if order > 1:
        cells += _lower_order_cells(
            words.take(seen_idx, axis=1),
            occurrences[seen_idx],
            values[0, seen_idx],
            tables[order - 2],
        )
    return _cells_to_table(cells)


def _finalize_order(
    cells: DataFrame, tables: list[ShardedHashTable], order: int
) -> DataFrame:
    def finalize(rows: pa.Table) -> pa.Table:
        return _finalize_shard(tables, order, rows)

    num_partitions = min(tables[0].shards, get_shuffle_partitions(cells.sparkSession))
    return (
        cells.repartitionById(num_partitions, "shard")
        .groupBy("shard")
        .applyInArrow(finalize, CELL_SCHEMA)
    )


def write_ngrams(
    documents: DataFrame, vocabulary: ShardedHashTable, tables: list[ShardedHashTable]
) -> list[list[int]]:
    """Write one table per n-gram order, starting with unigrams, and return the ``NUM_TALLIES`` tallies of each.

    All tables must have the same number of shards.
    """
    spark = documents.sparkSession
    tally_size = len(tables) * NUM_TALLIES
    count_ngrams = partial(_count_highest_order, vocabulary, tables)
    cells = map_texts(
        documents.select("text"),
        count_ngrams,
        CELL_SCHEMA,
        piece_bytes=COUNT_CHUNK_BYTES,
    )
    zero_tally = F.array_repeat(F.lit(0).cast("long"), tally_size).alias("tally")
    initial_tallies = spark.range(tables[0].shards, numPartitions=1).select(
        F.col("id").cast("int").alias("shard"), zero_tally
    )
    cells = cells.unionByName(initial_tallies, allowMissingColumns=True)
    for order in range(len(tables), 0, -1):
        cells = _finalize_order(cells, tables, order)
    totals = cells.agg(*[F.sum(F.col("tally")[i]) for i in range(tally_size)]).first()
    return np.reshape(totals, (-1, NUM_TALLIES)).tolist()
