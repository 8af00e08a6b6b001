"""Lookup tables from 64-bit hashes to rows of counts, stored as sorted arrays in Arrow files that workers memory-map.

A table is split into shards, each written by one task. Within a shard, the leading bits of a hash select a bucket of
about 16 entries and only the next 32 bits are stored as a fingerprint, giving a false positive rate of about 4e-9.
Rows are highly repetitive, so they are dictionary-encoded and each entry stores only a row index.
"""

import shutil
import uuid
from dataclasses import dataclass, field
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import SparkFiles

from tallyforge.llm.batches import lengths_to_offsets, run_starts
from tallyforge.llm.hashing import hash_columns
from tallyforge.sources.folders import task_file_system

RUN_BITS = 4
MAX_OPEN_SHARDS = 4_096


def _fetch_local_copy(filesystem: fs.FileSystem, path: str) -> str:
    """Return the path of a copy in the executor's SparkFiles directory, shared by its workers and fetched if missing."""
    cache_key = uuid.uuid5(
        uuid.NAMESPACE_URL, f"{path} {filesystem.get_file_info(path).mtime_ns}"
    ).hex
    local_path = Path(SparkFiles.get(cache_key))
    if not local_path.exists():
        temp_path = local_path.with_name(uuid.uuid4().hex)
        with filesystem.open_input_stream(path) as source, temp_path.open("wb") as sink:
            shutil.copyfileobj(source, sink)
        temp_path.replace(local_path)
    return str(local_path)


def _memory_map(location: str) -> pa.Buffer:
    """Memory-map a file, using a local copy if it is not on a mounted filesystem."""
    filesystem, path = task_file_system(location)
    with pa.memory_map(
        path
        if isinstance(filesystem, fs.LocalFileSystem)
        else _fetch_local_copy(filesystem, path)
    ) as mapped:
        return mapped.read_buffer()


def _split_keys(keys: np.ndarray, num_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Split each key into a bucket index and a 32-bit fingerprint. ``num_buckets`` must be a power of two."""
    leading_bits = keys >> (33 - num_buckets.bit_length())
    return (leading_bits >> 32).astype(np.intp), leading_bits.astype(np.uint32)


def _search_keys(
    arrays: dict[str, np.ndarray], keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of matched keys and their entry positions, using a vectorized binary search per bucket."""
    starts = arrays["starts"]
    fingerprints = arrays["keys"]
    buckets, targets = _split_keys(keys, len(starts) - 1)
    pos = starts[buckets].astype(np.intp)
    end = starts[buckets + 1].astype(np.intp)
    for bit in reversed(range(int((end - pos).max()).bit_length())):
        probe = pos + (1 << bit)
        pos = np.where(
            (probe <= end) & (fingerprints.take(probe - 1, mode="clip") < targets),
            probe,
            pos,
        )
    found = np.flatnonzero(pos < end)
    found = found[fingerprints[pos[found]] == targets[found]]
    return found, pos[found]


@dataclass
class ShardedHashTable:
    """A hash table stored as ``shards`` files in ``folder``, mapping each key to a row of ``width`` counts."""

    folder: str
    shards: int
    width: int
    _mapped: dict[int, dict[str, np.ndarray]] = field(default_factory=dict, repr=False)

    def by_shard(self, keys: np.ndarray) -> tuple[np.ndarray, list[tuple[int, slice]]]:
        """Return the indices that stably sort the keys by shard, and a ``(shard, slice)`` pair per shard present."""
        shard_ids = (keys.view(np.int64) % self.shards).astype(
            np.min_scalar_type(self.shards)
        )
        order = np.argsort(shard_ids, kind="stable")
        bounds = pairwise([*run_starts(shard_ids[order]), len(keys)])
        return order, [
            (int(shard_ids[order[start]]), slice(start, end)) for start, end in bounds
        ]

    def write_shard(self, shard: int, keys: np.ndarray, rows: np.ndarray) -> None:
        """Write a shard atomically, so task retries are safe. ``keys`` must be distinct."""
        order = np.argsort(keys)
        num_buckets = 1 << max(len(keys).bit_length() - RUN_BITS - 1, 0)
        buckets, fingerprints = _split_keys(keys[order], num_buckets)
        encoded_rows = pa.array(hash_columns(rows.T)).dictionary_encode()
        row_codes = encoded_rows.indices.to_numpy()
        unique_indices = np.zeros(len(encoded_rows.dictionary), np.intp)
        unique_indices[row_codes] = np.arange(len(row_codes))
        arrays = {
            "starts": lengths_to_offsets(
                np.bincount(buckets, minlength=num_buckets)
            ).astype(np.uint32),
            "keys": fingerprints,
            "row_numbers": row_codes[order].astype(
                np.min_scalar_type(len(unique_indices))
            ),
            "rows": rows[unique_indices].astype(np.int64).ravel(),
        }
        batch = pa.record_batch(
            {
                name: pa.ListArray.from_arrays([0, len(a)], a)
                for name, a in arrays.items()
            }
        )
        filesystem, folder = task_file_system(self.folder)
        filesystem.create_dir(folder)
        temp_path = f"{folder}/.{uuid.uuid4().hex}"
        with filesystem.open_output_stream(temp_path) as sink, pa.ipc.new_file(
            sink, batch.schema
        ) as writer:
            writer.write_batch(batch)
        filesystem.move(temp_path, f"{folder}/{shard}.arrow")

    def _shard(self, shard: int) -> dict[str, np.ndarray]:
        if shard not in self._mapped:
            if len(self._mapped) >= MAX_OPEN_SHARDS:
                self._mapped.popitem()
            batch = pa.ipc.open_file(
                _memory_map(f"{self.folder}/{shard}.arrow")
            ).get_batch(0)
            self._mapped[shard] = {
                name: batch[name].values.to_numpy() for name in batch.column_names
            }
        return self._mapped[shard]

    def lookup(self, keys: np.ndarray) -> np.ndarray:
        """Return the row of counts for each key, or zeros if the key is missing."""
        if not self.shards:
            return np.zeros((len(keys), self.width), np.int64)
        order, shard_slices = self.by_shard(keys)
        keys = keys[order]
        positions = [[]]
        rows = [np.zeros((1, self.width), np.int64)]
        for shard, shard_slice in shard_slices:
            arrays = self._shard(shard)
            found, entries = _search_keys(arrays, keys[shard_slice])
            positions.append(order[shard_slice][found])
            rows.append(
                arrays["rows"]
                .reshape(-1, self.width)
                .take(arrays["row_numbers"][entries], axis=0)
            )
        matched_positions = np.concatenate(positions).astype(np.intp)
        row_indices = np.zeros(len(keys), np.intp)
        row_indices[matched_positions] = np.arange(1, len(matched_positions) + 1)
        return np.concatenate(rows).take(row_indices, axis=0)
