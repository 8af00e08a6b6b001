"""Hot key detection and skew-aware joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyforge.functions.draws import random_index
from tallyforge.session import get_shuffle_partitions
from tallyforge.workspace import materialize

HOT_KEY_ROWS_CONF = "spark.tallyforge.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000
BROADCAST_BYTES_CONF = "spark.tallyforge.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 8 * 2**20
TILE_COLUMNS = ("tile_row", "tile_column")
JOIN_TILE_SIZE = 1_000


def get_hot_key_threshold(df: DataFrame) -> int:
    """Return the row count a key must exceed to be considered hot."""
    return int(df.sparkSession.conf.get(HOT_KEY_ROWS_CONF, str(DEFAULT_HOT_KEY_ROWS)))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the size of ``df``, estimated by casting rows to strings, is within the broadcast threshold."""
    max_bytes = int(
        df.sparkSession.conf.get(BROADCAST_BYTES_CONF, str(DEFAULT_BROADCAST_BYTES))
    )
    return (
        df.agg(F.sum(F.octet_length(F.struct("*").cast("string")))).first()[0] or 0
    ) <= max_bytes


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` is small enough; otherwise rely on a shuffle join and Spark's skew handling."""
    return F.broadcast(df) if fits_broadcast(df) else df


def _hash_keys(keys: Sequence[str]) -> Column:
    return F.xxhash64(F.lit(0), *keys)


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], count_column: str | None = None
) -> list[int]:
    """Return the hashes of keys that exceed the hot key threshold and would alone fill an average shuffle partition.

    The result size is bounded by the partition count, since no more keys than that can each fill a partition.
    ``count_column`` holds the row counts if ``df`` is already aggregated.
    """
    count = (F.sum(count_column) if count_column else F.count("*")).alias("rows")
    return _collect_oversized_keys(
        df.groupBy(_hash_keys(keys).alias("key")).agg(count),
        df.agg(count),
        get_hot_key_threshold(df),
    )


def find_hot_keys_from_totals(
    totals: DataFrame,
    keys: Sequence[str],
    count_column: str,
    threshold: int | None = None,
) -> list[int]:
    """Like :func:`find_hot_keys`, but use per-key totals to avoid a shuffle. Hot keys must exceed ``threshold`` rows."""
    key_counts = totals.select(
        _hash_keys(keys).alias("key"), F.col(count_column).alias("rows")
    )
    return _collect_oversized_keys(
        key_counts,
        totals.agg(F.sum(count_column)),
        get_hot_key_threshold(totals) if threshold is None else threshold,
    )


def _collect_oversized_keys(
    key_counts: DataFrame, total_count: DataFrame, threshold: int
) -> list[int]:
    num_partitions = get_shuffle_partitions(key_counts.sparkSession)
    candidates = (
        key_counts.filter(F.col("rows") > threshold)
        .orderBy(F.desc("rows"))
        .limit(num_partitions)
        .collect()
    )
    if not candidates:
        return []
    avg_partition_rows = total_count.first()[0] / num_partitions
    return [
        candidate.key
        for candidate in candidates
        if candidate.rows >= avg_partition_rows
    ]


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    hot: Sequence[int] | None = None,
) -> DataFrame:
    """Join ``facts`` to a lookup table of any size that has at most one row per join key.

    Rows with hot keys use a broadcast join to avoid a shuffle. Pass the result of :func:`find_hot_keys`
    as ``hot`` when it is cheaper to compute from another table than from ``facts``.
    """
    on = list(on)
    hot = find_hot_keys(facts, on) if hot is None else hot
    if not hot:
        return facts.join(lookup, on, how)
    is_hot = _hash_keys(on).isin(*hot)
    lookup = lookup.withColumns(
        {key: F.col(key).cast(facts.schema[key].dataType) for key in on}
    )
    hot_joined = facts.filter(is_hot).join(F.broadcast(lookup.filter(is_hot)), on, how)
    return facts.filter(~is_hot).join(lookup, on, how).unionByName(hot_joined)


def assign_join_tiles(
    left: DataFrame, right: DataFrame, on: Sequence[str], side: int
) -> tuple[DataFrame, DataFrame]:
    """Add ``TILE_COLUMNS`` to two DataFrames of distinct rows, so that a tile has about ``side`` rows from each.

    Each side of a hot key is salted into hash buckets and replicated once per bucket of the other side, so every
    left row shares exactly one tile with every right row that has the same key.
    """
    on = list(on)
    tile_row, tile_column = TILE_COLUMNS

    def count_buckets(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(*on).agg(F.ceil(F.count("*") / side).alias(name))

    grid = materialize(
        count_buckets(left, tile_row)
        .join(count_buckets(right, tile_column), on)
        .filter(F.greatest(tile_row, tile_column) > 1)
    )
    if grid.isEmpty():
        single_tile = {name: F.lit(0) for name in TILE_COLUMNS}
        return left.withColumns(single_tile), right.withColumns(single_tile)
    can_broadcast = fits_broadcast(grid)

    def salt_and_replicate(
        df: DataFrame, salt_column: str, replica_column: str
    ) -> DataFrame:
        with_grid = (
            df.join(F.broadcast(grid), on, "left")
            if can_broadcast
            else lookup_join(df, grid, on)
        )
        salt = random_index(F.coalesce(salt_column, F.lit(1)), *df.columns).alias(
            salt_column
        )
        replica_id = F.explode(
            F.sequence(F.lit(0), F.coalesce(replica_column, F.lit(1)) - 1)
        ).alias(replica_column)
        # Fix the partition count, or AQE would coalesce tiles based on their small input despite their large output.
        num_partitions = get_shuffle_partitions(df.sparkSession)
        return with_grid.select(*df.columns, salt, replica_id).repartition(
            num_partitions, *on, *TILE_COLUMNS
        )

    return salt_and_replicate(left, tile_row, tile_column), salt_and_replicate(
        right, tile_column, tile_row
    )


def tiled_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Perform a many-to-many inner join, distributing each hot key's output across tasks."""
    left, right = assign_join_tiles(
        left, right, on, min(JOIN_TILE_SIZE, get_hot_key_threshold(left))
    )
    return left.join(right, [*on, *TILE_COLUMNS]).drop(*TILE_COLUMNS)
