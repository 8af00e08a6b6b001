"""Cluster near-duplicate documents using SuperMinHash LSH, exact shingle-set verification and union-find.

Candidate pairs are never materialized, since n near duplicates produce O(n^2) pairs. Documents connected by shared
bands form a neighbourhood, which one task processes as a block, verifying only pairs that would merge two groups.
A neighbourhood too large for one block is split into slices. Its most central document (the anchor) is replicated
to every slice, which merges most of the neighbourhood in one pass. Only the unmatched documents, those left outside
the anchor's group, then need comparisons across slices.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyforge.functions.draws import random_index
from tallyforge.llm.batches import (
    Columns,
    map_texts,
    map_tiles,
    lengths_to_offsets,
    lengths_to_parent_indices,
    ranges,
)
from tallyforge.llm.components import connected_components
from tallyforge.llm.super_minhash import SimilarityConfig, shingle_sets
from tallyforge.operators.ordering import top_k
from tallyforge.operators.skew import broadcast_if_small, find_hot_keys, lookup_join
from tallyforge.workspace import materialize, stored

BLOCK_SHINGLES = 500_000
# Fixed cost, in shingles, added to each document's weight so that the document count per block is also bounded.
DOCUMENT_OVERHEAD = 100
GROUP_SCHEMA = "doc_id BIGINT, group BIGINT"


def _sketch(similarity: SimilarityConfig, piece: pa.RecordBatch) -> Columns:
    doc_shingles = shingle_sets(piece["text"], similarity.shingle_words)
    return {
        "doc_id": piece["doc_id"],
        "n_shingles": [len(shingles) for shingles in doc_shingles],
        "fingerprint": [xxhash.xxh3_128_digest(shingles) for shingles in doc_shingles],
        "bands": list(similarity.bands(doc_shingles)),
    }


def _merge_similar_groups(
    similarity: SimilarityConfig, tile: pa.RecordBatch
) -> Columns:
    """Merge the groups of similar documents that share a band, keeping the most central document's ``group`` ID."""
    tile = tile.sort_by([("centrality", "descending"), ("doc_id", "descending")])
    doc_shingles = shingle_sets(tile["text"], similarity.shingle_words)
    bands = similarity.bands(doc_shingles)
    sizes = np.array([len(shingles) for shingles in doc_shingles])

    # Only shingles that occur more than once in the tile can be part of an intersection.
    _, codes, doc_freqs = np.unique(
        np.concatenate(doc_shingles), return_inverse=True, return_counts=True
    )
    is_shared = doc_freqs[codes] > 1
    codes = codes[is_shared]
    num_shared = np.bincount(
        lengths_to_parent_indices(sizes)[is_shared], minlength=len(doc_shingles)
    )
    offsets = lengths_to_offsets(num_shared)
    in_doc = np.zeros(len(doc_freqs), bool)

    group_ids = tile["group"].to_numpy()
    _, first_indices, inverse_indices = np.unique(
        group_ids, return_index=True, return_inverse=True
    )
    roots = first_indices[inverse_indices]
    for i in range(len(doc_shingles)):
        candidates = i + np.flatnonzero(roots[i:] != roots[i])
        max_overlap = np.minimum(num_shared[candidates], num_shared[i])
        candidates = candidates[
            similarity.reached(max_overlap, sizes[candidates] + sizes[i] - max_overlap)
        ]
        candidates = candidates[(bands[candidates] == bands[i]).any(axis=1)]
        if not len(candidates):
            continue
        doc_codes = codes[offsets[i] : offsets[i + 1]]
        in_doc[doc_codes] = True
        overlap = np.bincount(
            lengths_to_parent_indices(num_shared[candidates]),
            in_doc[codes[ranges(offsets[candidates], num_shared[candidates])]],
        )
        in_doc[doc_codes] = False
        roots_to_merge = np.append(
            roots[
                candidates[
                    similarity.reached(overlap, sizes[candidates] + sizes[i] - overlap)
                ]
            ],
            roots[i],
        )
        roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    return {"doc_id": tile["doc_id"], "group": group_ids[roots]}


def _shared_bands(representatives: DataFrame) -> DataFrame:
    """Return ``band, doc_id, weight, leader, members`` for the bands shared by multiple documents."""
    weight = (F.col("n_shingles") + DOCUMENT_OVERHEAD).alias("weight")
    doc_bands = representatives.select(
        F.col("original").alias("doc_id"), weight, F.explode("bands").alias("band")
    )
    band_stats = doc_bands.groupBy("band").agg(
        F.min("doc_id").alias("leader"), F.count("*").alias("members")
    )
    buckets = materialize(band_stats.filter("members > 1"))
    return materialize(doc_bands.join(broadcast_if_small(buckets), "band"))


def _assign_slices(
    members: DataFrame, keys: list[str], block_shingles: int, *extra_aggs: Column
) -> DataFrame:
    """Group by ``keys``, split each group into ``slices`` of about one block, and assign each row a ``slice`` index."""
    num_slices = F.least(F.ceil(F.sum("weight") / block_shingles), F.count("*")).alias(
        "slices"
    )
    sizes = materialize(
        members.groupBy(*keys).agg(
            num_slices, F.count("*").alias("documents"), *extra_aggs
        )
    )
    with_sizes = lookup_join(
        members,
        sizes.drop("documents"),
        keys,
        "inner",
        find_hot_keys(sizes, keys, "documents"),
    )
    return materialize(
        with_sizes.withColumn("slice", random_index(F.col("slices"), "doc_id"))
    )


def _assign_neighbourhoods(shared_bands: DataFrame, block_shingles: int) -> DataFrame:
    neighbourhoods = connected_components(shared_bands.select("doc_id", "leader")).toDF(
        "doc_id", "neighbourhood"
    )
    members = shared_bands.groupBy("doc_id").agg(
        F.max("weight").alias("weight"), F.sum("members").alias("centrality")
    )
    anchor = F.max(F.struct("centrality", "doc_id"))["doc_id"].alias("anchor")
    return _assign_slices(
        members.join(neighbourhoods, "doc_id"),
        ["neighbourhood"],
        block_shingles,
        anchor,
    )


def _cross_block_tiles(
    grouped: DataFrame, shared_bands: DataFrame, block_shingles: int
) -> DataFrame:
    """Return ``doc_id, low, high``, assigning documents to block pairs so that each unmatched document (``stray``)
    is compared with every document that shares a band with it."""
    members = grouped.select(
        "doc_id",
        "weight",
        "neighbourhood",
        (F.col("group") != F.col("anchor")).alias("stray"),
    )
    block_id = F.xxhash64("neighbourhood", "stray", "slice").alias("block")
    blocks = _assign_slices(members, ["neighbourhood", "stray"], block_shingles).select(
        "doc_id", "stray", block_id
    )
    doc_bands = materialize(
        shared_bands.select("doc_id", "band").join(blocks, "doc_id")
    )
    band_blocks = materialize(
        doc_bands.select("band", "stray", F.col("block").alias("other")).distinct()
    )
    anchor_group_pairs = doc_bands.filter("NOT stray").join(
        band_blocks.filter("stray").drop("stray"), "band"
    )
    block_pairs = anchor_group_pairs.unionByName(
        doc_bands.filter("stray").join(band_blocks.drop("stray"), "band")
    )
    low = F.least("block", "other").alias("low")
    high = F.greatest("block", "other").alias("high")
    return block_pairs.select("doc_id", low, high).distinct()


def _verified_edges(
    documents: DataFrame,
    shared_bands: DataFrame,
    similarity: SimilarityConfig,
    block_shingles: int,
) -> DataFrame:
    """Return ``doc_id, group`` edges with the same connected components as the graph of verified pairs."""
    merge_groups = partial(_merge_similar_groups, similarity)
    members = _assign_neighbourhoods(shared_bands, block_shingles)
    candidates = stored(
        documents.select("doc_id", "text").join(broadcast_if_small(members), "doc_id"),
        "suspects",
    )
    all_slices = F.sequence(F.lit(0), F.col("slices") - 1)
    target_slices = F.when(F.col("doc_id") == F.col("anchor"), all_slices).otherwise(
        F.array("slice")
    )
    blocks = candidates.withColumn("slice", F.explode(target_slices)).withColumn(
        "group", F.col("doc_id")
    )
    local_edges = materialize(
        map_tiles(
            blocks, ["neighbourhood", "slice"], merge_groups, GROUP_SCHEMA
        ).distinct()
    )

    grouped = candidates.filter("slices > 1").join(local_edges, "doc_id")
    if grouped.filter("group != anchor").isEmpty():
        return local_edges
    tiles = grouped.join(
        _cross_block_tiles(grouped, shared_bands, block_shingles), "doc_id"
    )
    return local_edges.unionByName(
        map_tiles(tiles, ["low", "high"], merge_groups, GROUP_SCHEMA)
    )


def near_duplicate_groups(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept`` for each ``doc_id, text`` row.

    ``component_id`` is the smallest ID in a connected component of near duplicates; that document is marked ``kept``.
    Texts are compared in full, and identical shingle sets are deduplicated first. Text that is null or has no words
    has no shingles and forms a singleton group. Rows with a null ID are never matched and are kept with a null
    component. Duplicate rows get the same result. Empty input returns an empty DataFrame. ``block_shingles`` limits
    the work per task and does not affect the result.
    """
    is_comparable = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    sketch_schema = (
        "doc_id BIGINT, n_shingles BIGINT, fingerprint BINARY, bands ARRAY<BIGINT>"
    )
    texts = documents.select("doc_id", "text")
    sketches = stored(
        map_texts(texts, partial(_sketch, similarity), sketch_schema), "sketches"
    )
    by_fingerprint = sketches.filter(is_comparable).groupBy(
        "fingerprint", "n_shingles", "bands"
    )
    representatives = stored(
        by_fingerprint.agg(F.min("doc_id").alias("original")), "originals"
    )
    edges = _verified_edges(
        documents, _shared_bands(representatives), similarity, block_shingles
    )
    components = connected_components(edges).toDF("original", "component")
    min_doc_id = F.coalesce("component", "original").alias("smallest")
    component_lookup = representatives.join(components, "original", "left").select(
        "fingerprint", min_doc_id
    )
    component_id = F.when(is_comparable, F.col("smallest")).otherwise(F.col("doc_id"))
    is_canonical = component_id.eqNullSafe(F.col("doc_id"))
    joined = lookup_join(sketches, component_lookup, ["fingerprint"])
    return joined.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        is_canonical.alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows of ``documents`` that :func:`near_duplicate_groups` keeps, with all their columns. Rows with
    the same ID and text are deduplicated."""
    duplicate_ids = materialize(
        near_duplicate_groups(documents, similarity).filter("NOT kept").select("doc_id")
    )
    rows = documents.select(
        "doc_id", F.xxhash64("text").alias("version"), F.struct("*").alias("row")
    )
    canonical_rows = rows.join(broadcast_if_small(duplicate_ids), "doc_id", "left_anti")
    return top_k(canonical_rows, ["version"], 1, ["doc_id", "version"]).select("row.*")
