"""Find near-duplicate embeddings using Euclidean p-stable LSH (Datar et al., 2004) and exact cosine verification.

For unit vectors, cosine similarity c corresponds to a distance of sqrt(2 - 2c). Each hash table buckets vectors by
several Gaussian projections, quantized into intervals a few times that distance wide. Buckets are compared by matrix
multiplication, large ones in tiles, and each tile emits link counts and a spanning forest instead of every pair.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyforge.functions.draws import SEED, random_index
from tallyforge.kernels.clusters import component_labels
from tallyforge.llm.batches import Columns, map_tiles
from tallyforge.llm.components import connected_components
from tallyforge.llm.hashing import mix64
from tallyforge.operators.skew import broadcast_if_small, lookup_join
from tallyforge.session import get_shuffle_partitions
from tallyforge.workspace import materialize, stored

TILE_VECTORS = 1_000
SMALL_BUCKET, PACKED_VECTORS = 32, 200
HASH_BATCH_SIZE = 1_000
# Quantization interval width, as a multiple of the distance at the similarity threshold.
BUCKET_WIDTH = 4.0


@dataclass(frozen=True)
class PStableLSH:
    """LSH with ``projections`` hashes per table and enough tables to miss a pair exactly at the cosine ``threshold``
    with probability at most ``miss_rate``. More projections give smaller buckets but require more tables.
    """

    threshold: float = 0.93
    projections: int = 12
    miss_rate: float = 0.01
    seed: int = SEED

    def __post_init__(self):
        if not 0 < self.threshold < 1:
            raise ValueError("threshold must lie strictly between 0 and 1")

    def tables(self) -> int:
        collision_prob = (
            math.erf(BUCKET_WIDTH / math.sqrt(2))
            - math.sqrt(2 / math.pi)
            * -math.expm1(-(BUCKET_WIDTH**2) / 2)
            / BUCKET_WIDTH
        )
        return math.ceil(
            math.log(self.miss_rate) / math.log1p(-(collision_prob**self.projections))
        )

    def buckets(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each unit vector's bucket in every hash table."""
        rng = np.random.default_rng(self.seed)
        shape = (self.projections, self.tables())
        offsets = rng.random(shape)
        directions = rng.standard_normal((unit_vectors.shape[1], *shape))
        width = BUCKET_WIDTH * math.sqrt(2 - 2 * self.threshold)
        intervals = (
            np.floor(np.tensordot(unit_vectors, directions / width, 1) + offsets)
            .astype(np.int64)
            .view(np.uint64)
        )
        multipliers = rng.integers(0, 2**64, shape, np.uint64)
        return mix64(
            (intervals * multipliers).sum(axis=1) + mix64(multipliers[0])
        ).view(np.int64)


def _normalize_embeddings(embeddings: pa.ListArray) -> np.ndarray:
    vectors = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _with_buckets(
    hashing: PStableLSH, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        dims = batch["embedding"].value_lengths().to_numpy()
        for dim in np.unique(dims):
            for chunk in pa.table(batch.filter(dims == dim)).to_batches(
                HASH_BATCH_SIZE
            ):
                yield chunk.append_column(
                    "buckets",
                    pa.array(
                        list(hashing.buckets(_normalize_embeddings(chunk["embedding"])))
                    ),
                )


def _link_tile(threshold: float, tile: pa.RecordBatch) -> Columns:
    """Return the tile-local link count and component ``root`` for each linked vector in the tile."""
    table, low, high = (tile[name][0].as_py() for name in ("table", "low", "high"))
    slices = tile["slice"].to_numpy()
    unit_vectors = _normalize_embeddings(tile["embedding"])
    rows = np.flatnonzero(slices == low)
    columns = np.flatnonzero(slices == high)
    is_similar = unit_vectors[rows] @ unit_vectors[columns].T >= threshold
    a, b = np.nonzero(np.triu(is_similar, 1) if low == high else is_similar)
    same_bucket = (
        tile["bucket"].to_numpy()[rows[a]] == tile["bucket"].to_numpy()[columns[b]]
    )
    a = rows[a[same_bucket]]
    b = columns[b[same_bucket]]
    # Count each pair only in the first hash table where it collides.
    for earlier_buckets in (
        tile["buckets"].flatten().to_numpy().reshape(tile.num_rows, table).T
    ):
        if not len(a):
            break
        no_collision = earlier_buckets[a] != earlier_buckets[b]
        a, b = a[no_collision], b[no_collision]
    ids = tile["original"].to_numpy()
    copies = tile["copies"].to_numpy()
    link_counts = np.bincount(
        np.append(a, b), copies[np.append(b, a)], len(ids)
    ).astype(np.int64)
    is_linked = link_counts > 0
    return {
        "original": ids[is_linked],
        "links": link_counts[is_linked],
        "root": ids[component_labels(len(ids), a, b)][is_linked],
    }


def _assign_tiles(hashed: DataFrame, num_tables: int, tile_vectors: int) -> DataFrame:
    """Assign vectors to comparison tiles, returning one row per vector and tile.

    Large buckets are split into slices, and each pair of slices forms a tile. Small buckets in a hash table share
    tiles, because one matrix product over a few hundred vectors is cheaper than many over two or three.
    """
    entries = hashed.select(
        "original", "space", F.posexplode("buckets").alias("table", "bucket")
    )
    entries = entries.select(
        "original", "table", F.xxhash64("space", "bucket").alias("bucket")
    )
    bucket_sizes = materialize(
        entries.groupBy("bucket")
        .agg(F.count("*").alias("members"))
        .filter("members > 1")
    )
    is_small = F.col("members") <= min(SMALL_BUCKET, tile_vectors)
    num_packs = 1 + (
        bucket_sizes.filter(is_small).agg(F.sum("members")).first()[0] or 0
    ) // (num_tables * PACKED_VECTORS)
    pack_id = (
        F.when(is_small, random_index(num_packs, "bucket"))
        .otherwise(F.col("bucket"))
        .alias("pack")
    )

    vectors = entries.join(broadcast_if_small(bucket_sizes), "bucket").join(
        hashed, "original"
    )
    num_slices = F.ceil(F.col("members") / tile_vectors)
    sliced = vectors.withColumns(
        {
            "slice": random_index(num_slices, "original"),
            "buckets": F.slice("buckets", 1, "table"),
        }
    )
    slice_pair = F.least("slice", "other").alias("low"), F.greatest(
        "slice", "other"
    ).alias("high")
    replicated = sliced.withColumn(
        "other", F.explode(F.sequence(F.lit(0), num_slices - 1))
    )
    return replicated.select(
        "table",
        pack_id,
        *slice_pair,
        "bucket",
        "slice",
        "original",
        "copies",
        "embedding",
        "buckets",
    )


def _is_comparable() -> Column:
    is_finite = F.forall(
        "embedding", lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    return (
        F.col("vec_id").isNotNull()
        & F.col("label").isNotNull()
        & is_finite
        & is_nonzero
    )


def find_near_duplicate_vectors(
    vectors: DataFrame,
    hashing: PStableLSH = PStableLSH(),
    tile_vectors: int = TILE_VECTORS,
) -> DataFrame:
    """Return ``vec_id, n_links, component_id, kept`` for each ``vec_id, embedding, label`` row.

    Vectors with the same label and dimension are linked if they share a bucket and their double-precision cosine
    similarity meets the threshold. ``n_links`` counts the other directly linked vectors, ``component_id`` is the
    smallest reachable id, and the vector with that id is marked ``kept``. Exact duplicates are hashed and compared
    only once. Vectors that are null, empty or zero, contain a null or non-finite value, or have a null label or id
    are kept and never linked. Duplicate rows count as one vector, as do rows that share an id, where the maximum
    ``(label, embedding)`` is used. Empty input returns an empty DataFrame.
    """
    valid_vectors = (
        vectors.filter(_is_comparable())
        .groupBy("vec_id")
        .agg(F.max(F.struct("label", "embedding")).alias("vector"))
    )
    space_key = F.xxhash64("vector.label", F.size("vector.embedding")).alias("space")
    fingerprinted = valid_vectors.select(
        "vec_id",
        "vector.embedding",
        space_key,
        F.unhex(F.md5(F.to_json("vector"))).alias("fingerprint"),
    )
    fingerprinted = stored(fingerprinted, "vectors")
    deduplicated = fingerprinted.groupBy("fingerprint", "space", "embedding").agg(
        F.min("vec_id").alias("original"), F.count("*").alias("copies")
    )
    hashed_schema = deduplicated.withColumn(
        "buckets", F.lit(None).cast("array<bigint>")
    ).schema
    repartitioned = deduplicated.repartition(
        get_shuffle_partitions(vectors.sparkSession), "original"
    )
    hashed = stored(
        repartitioned.mapInArrow(partial(_with_buckets, hashing), hashed_schema),
        "hashed-vectors",
    )
    compare_tile = partial(_link_tile, hashing.threshold)
    links_schema = "original BIGINT, links BIGINT, root BIGINT"
    tiles = _assign_tiles(hashed, hashing.tables(), tile_vectors)
    links = materialize(
        map_tiles(tiles, ["table", "pack", "low", "high"], compare_tile, links_schema)
    )
    components = connected_components(links.select("original", "root")).toDF(
        "original", "component"
    )

    link_counts = links.groupBy("original").agg(F.sum("links").alias("links"))
    results_by_fingerprint = hashed.join(
        link_counts.join(components, "original"), "original", "left"
    ).select(
        "fingerprint",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
        F.coalesce("component", "original").alias("component"),
    )
    results_by_id = lookup_join(
        fingerprinted.select("vec_id", "fingerprint"),
        results_by_fingerprint,
        ["fingerprint"],
    )
    component_id = F.coalesce("component", "vec_id")
    return (
        vectors.select("vec_id")
        .join(results_by_id, "vec_id", "left")
        .select(
            "vec_id",
            F.coalesce("links", F.lit(0)).alias("n_links"),
            component_id.alias("component_id"),
            component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
        )
    )
