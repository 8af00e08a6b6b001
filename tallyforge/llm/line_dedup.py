"""Remove exact and near-duplicate lines across a corpus, using only built-in Spark functions.

Near duplicates are found with a partition-based edit distance join (Li et al., 2011). Each line is split into
``max_edits + 1`` segments, so any similar line must contain one of them unchanged. Segments are indexed by line
length, and each line probes the index with the few substrings that could match a segment.
"""

from functools import reduce
from itertools import product
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyforge.llm.edit_distance import (
    code_points,
    edit_distance,
    code_point_count,
    slice_code_points,
)
from tallyforge.operators.skew import (
    TILE_COLUMNS,
    broadcast_if_small,
    assign_join_tiles,
)
from tallyforge.session import configured, get_shuffle_partitions
from tallyforge.workspace import clean_up_shuffle_files, materialize, stored

MAX_EDITS = 2
MIN_FUZZY_LENGTH = 20
HOT_SEGMENT_LINES = 32
TILE_LINES = 200
PARITY_SPLITS = 20
TRIM_CHARS = " \t\r\f\v"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _materialize_with_shuffle_cleanup(rows: DataFrame, label: str) -> DataFrame:
    """Materialize ``rows`` and have Spark delete the shuffle files immediately, before the next large shuffle.

    Garbage collection is not reliable for this because it only frees shuffles that are no longer referenced.
    """
    with configured(rows.sparkSession, {SHUFFLE_CLEANUP_CONF: "true"}):
        return stored(rows, label)


def _document_key() -> Column:
    return F.struct("doc_id", F.xxhash64("text").alias("version")).alias("document")


def _trim_line(line: Column) -> Column:
    return F.btrim(line, F.lit(TRIM_CHARS))


def _first_occurrences(documents: DataFrame) -> DataFrame:
    """Return each distinct non-blank ``line`` with its ``line_id`` and its first position in the corpus (``place``)."""
    texts = documents.select(_document_key(), F.split("text", "\n").alias("lines"))
    exploded = texts.select(
        "document", F.posexplode_outer("lines").alias("number", "line")
    )
    by_line = exploded.groupBy(_trim_line(F.col("line")).alias("line"))
    distinct_lines = by_line.agg(
        F.min(F.struct("document", "number")).alias("place")
    ).filter("line != ''")
    return distinct_lines.withColumn("line_id", F.xxhash64("line"))


def _segment_key(
    max_edits: int, segment: int, length_diff: int = 0, shift: int = 0
) -> Column:
    """Build the join key for a segment of a line ``length_diff`` shorter, read from this line offset by ``shift``."""
    length = code_point_count("points") - length_diff
    start, end = (
        (length.cast("long") * n / (max_edits + 1)).cast("int")
        for n in (segment, segment + 1)
    )
    return F.xxhash64(
        length, F.lit(segment), slice_code_points("points", start + shift, end - start)
    )


def _with_segment_keys(
    lines: DataFrame, max_edits: int, min_fuzzy_length: int
) -> DataFrame:
    """Add each line's index keys (``segments``) and its additional probe keys (``shifted``).

    Some unchanged segment i has at most i edits before it and the rest after it, which bounds its shift. Lines
    shorter than ``min_fuzzy_length`` get no keys.
    """
    indices = range(max_edits + 1)
    keys = {
        "segments": [_segment_key(max_edits, segment) for segment in indices],
        "shifted": [
            _segment_key(max_edits, segment, length_diff, shift)
            for length_diff, segment in product(indices, indices)
            for shift in range(-segment, segment + 1)
            if (length_diff or shift)
            and abs(length_diff - shift) <= max_edits - segment
        ],
    }
    is_eligible = code_point_count("points") >= min_fuzzy_length
    key_columns = {
        name: F.when(is_eligible, F.array(*hashes).cast("array<bigint>"))
        for name, hashes in keys.items()
    }
    return (
        lines.withColumn("points", code_points("line"))
        .withColumns(key_columns)
        .drop("points")
    )


def _segment_matches(lines: DataFrame) -> DataFrame:
    """Return ``key, line_id, partner_id``, pairing each line with the representative of each segment it matches.

    The representative is a line with that segment from the earliest document. This limits the output to one row per
    probe key of each line, regardless of how many similar lines exist.
    """
    doc_order = F.coalesce(
        F.col("place.document.doc_id").try_cast("long"), F.lit(0)
    ).alias("age")
    index = lines.select("line_id", doc_order, F.explode("segments").alias("key"))
    representatives = index.groupBy("key").agg(
        F.min_by("line_id", "age").alias("partner_id")
    )
    probes = lines.select(
        "line_id", F.explode(F.concat("segments", "shifted")).alias("key")
    )
    return probes.join(representatives.hint("shuffle_hash"), "key").filter(
        "line_id != partner_id"
    )


def _as_partners(lines: DataFrame) -> DataFrame:
    return lines.withColumnsRenamed(
        {"line_id": "partner_id", "line": "partner", "place": "partner_place"}
    )


def _within_edit_limit(max_edits: int) -> Column:
    return edit_distance(F.col("line"), F.col("partner"), max_edits).isNotNull()


def _verify_matches(matches: DataFrame, lines: DataFrame, max_edits: int) -> DataFrame:
    """Return the later ``place`` of each candidate pair that is within the edit limit."""
    ids = F.least("line_id", "partner_id").alias("line_id"), F.greatest(
        "line_id", "partner_id"
    ).alias("partner_id")
    distinct_matches = matches.filter("line_id != partner_id").select(*ids).distinct()
    pairs = distinct_matches.join(lines, "line_id").join(
        _as_partners(lines), "partner_id"
    )
    # Repartition before computing edit distances to avoid skew from lines with many matches.
    repartitioned = pairs.repartition(
        get_shuffle_partitions(lines.sparkSession), "line_id", "partner_id"
    )
    grouped = repartitioned.groupBy(F.greatest("place", "partner_place").alias("place"))
    return (
        grouped.agg(F.bool_or(_within_edit_limit(max_edits)).alias("repeats"))
        .filter("repeats")
        .select("place")
    )


def _duplicates_in_small_groups(
    members: DataFrame, lines: DataFrame, known_duplicates: DataFrame, max_edits: int
) -> DataFrame:
    """Return the ``place`` of each line similar to an earlier line in the same small segment group.

    Known duplicates are not rechecked. The semi join stops at a line's first match and never materializes pairs.
    """
    keyed = stored(members.join(lines, "line_id"), "grouped-lines")
    probes = keyed.join(known_duplicates, "place", "left_anti").alias("line")
    is_duplicate = F.when(
        F.col("partner_place") < F.col("place"), _within_edit_limit(max_edits)
    )
    same_key = F.col("line.key") == F.col("earlier.key")
    return probes.join(
        _as_partners(keyed).alias("earlier"), [same_key, is_duplicate], "left_semi"
    ).select("place")


def _projection_keys(max_edits: int) -> Column:
    """Hash the line's projection onto each of ``2 * max_edits + 1`` character classes.

    An edit affects at most two classes, so similar lines share at least one key.
    """
    num_classes = 2 * max_edits + 1

    def hash_projection(class_id: Column) -> Column:
        return F.xxhash64(
            class_id,
            F.filter(
                F.split("line", ""),
                lambda char: F.ascii(char) % num_classes == class_id,
            ),
        )

    return F.transform(F.sequence(F.lit(0), F.lit(num_classes - 1)), hash_projection)


def _with_parities(lines: DataFrame) -> DataFrame:
    """Add bitmasks of character-count parity for the prefix and suffix at split points ``step`` characters apart.

    Suffixes are measured from the end of the line, so an edit flips at most two bits per split point.
    """
    bits = F.transform(
        F.split("line", ""),
        lambda char: F.pow(F.lit(2), F.ascii(char) % 32).cast("long"),
    )
    with_bits = lines.withColumns(
        {"bits": bits, "step": (F.length("line") / PARITY_SPLITS).cast("int")}
    )

    def parity(char_bits: Column, num_steps: Column) -> Column:
        prefix = F.slice(char_bits, 1, num_steps * F.col("step"))
        return F.aggregate(
            prefix, F.lit(0).cast("long"), lambda acc, x: acc.bitwiseXOR(x)
        )

    def pack(split: Column) -> Column:
        return F.shiftleft(parity(F.col("bits"), split), 32).bitwiseOR(
            parity(F.reverse("bits"), PARITY_SPLITS - split)
        )

    return with_bits.withColumn(
        "parities", F.transform(F.sequence(F.lit(1), F.lit(PARITY_SPLITS)), pack)
    ).drop("bits")


def _passes_parity_filter(max_edits: int) -> Column:
    """Build a cheap bitwise prefilter that accepts all similar pairs and rejects most other variants of a line."""
    left = F.col("line.parities")
    right = F.col("earlier.parities")
    middle_first = sorted(
        range(PARITY_SPLITS), key=lambda i: abs(i - PARITY_SPLITS // 2)
    )
    within_limit = reduce(
        and_,
        (
            F.bit_count(left[i].bitwiseXOR(right[i])) <= 2 * max_edits
            for i in middle_first
        ),
    )
    return (F.col("line.step") != F.col("earlier.step")) | within_limit


def _duplicates_in_hot_segments(
    hot_lines: DataFrame, known_duplicates: DataFrame, max_edits: int
) -> DataFrame:
    """Return the ``place`` of each hot-segment line that is similar to an earlier hot-segment line.

    Lines are regrouped by character class instead of position, and groups that are still large are tiled.
    Known duplicates are not rechecked. The semi join stops at a line's first match and never materializes pairs.
    """
    keyed = stored(
        _with_parities(hot_lines).withColumn(
            "key", F.explode(_projection_keys(max_edits))
        ),
        "crowded-lines",
    )
    probes, partners = assign_join_tiles(
        keyed.join(known_duplicates, "place", "left_anti"), keyed, ["key"], TILE_LINES
    )
    same_tile = [
        F.col(f"line.{name}") == F.col(f"earlier.{name}")
        for name in ("key", *TILE_COLUMNS)
    ]
    is_duplicate = F.when(
        (F.col("partner_place") < F.col("place")) & _passes_parity_filter(max_edits),
        _within_edit_limit(max_edits),
    )
    matched = probes.alias("line").join(
        _as_partners(partners).alias("earlier"), [*same_tile, is_duplicate], "left_semi"
    )
    return matched.select("place")


def _find_near_duplicate_lines(
    lines: DataFrame, max_edits: int, crowded_lines: int
) -> DataFrame:
    """Return the ``place`` of each distinct line that is within the edit limit of an earlier line."""
    clean_up_shuffle_files(lines.sparkSession)
    matches = _materialize_with_shuffle_cleanup(_segment_matches(lines), "line-matches")
    candidate_ids = matches.select(
        F.explode(F.array("line_id", "partner_id")).alias("line_id")
    ).distinct()
    texts = lines.select("line_id", "line", "place")
    candidates = stored(
        texts.join(broadcast_if_small(candidate_ids), "line_id", "left_semi"),
        "suspect-lines",
    )
    verified = materialize(_verify_matches(matches, candidates, max_edits))
    # Lines have now been compared with each segment's representative, but not yet with the rest of its group.
    group_sizes = materialize(matches.groupBy("key").count().filter("count > 1"))
    is_hot = F.col("count") > crowded_lines
    small_groups, hot_groups = (
        matches.select("key", "line_id").join(
            broadcast_if_small(group_sizes.filter(condition)), "key", "left_semi"
        )
        for condition in (~is_hot, is_hot)
    )
    duplicates = materialize(
        verified.unionByName(
            _duplicates_in_small_groups(small_groups, candidates, verified, max_edits)
        )
    )
    if hot_groups.isEmpty():
        return duplicates
    hot_lines = candidates.join(hot_groups, "line_id", "left_semi")
    return materialize(
        duplicates.unionByName(
            _duplicates_in_hot_segments(hot_lines, duplicates, max_edits)
        )
    )


def _rebuild_documents(rows: DataFrame) -> DataFrame:
    """Rebuild each ``document``, keeping only blank lines and the lines listed in ``numbers``."""
    blank_indices = F.array_compact(
        F.transform("lines", lambda line, index: F.when(_trim_line(line) == "", index))
    )
    with_lines = rows.withColumn("lines", F.split("document.text", "\n")).withColumn(
        "blanks", blank_indices
    )
    output_lines = F.transform(
        F.sort_array(F.concat("numbers", "blanks")), lambda index: F.get("lines", index)
    )
    num_lines = F.coalesce(
        F.array_size("lines") - F.array_size("blanks"), F.lit(0)
    ).cast("long")
    num_removed = num_lines - F.size("numbers")
    return with_lines.select(
        "document",
        F.array_join(output_lines, "\n").alias("text"),
        num_lines.alias("n_lines"),
        num_removed.alias("n_removed"),
    )


def dedup_lines(
    documents: DataFrame,
    max_edits: int = MAX_EDITS,
    min_fuzzy_length: int = MIN_FUZZY_LENGTH,
    crowded_lines: int = HOT_SEGMENT_LINES,
) -> DataFrame:
    """Return ``document`` (the input row), the deduplicated ``text``, ``n_lines`` and ``n_removed`` for each row.

    Lines are ordered by ``doc_id`` (nulls first), then by position in ``text``, and are trimmed before comparison.
    A line is removed if it equals an earlier line, or if both have at least ``min_fuzzy_length`` characters and are
    within ``max_edits`` edits, even if the earlier line is itself removed. Long lines are never truncated.

    Blank lines are preserved and not counted, so null and empty texts are returned unchanged. Rows with the same ID
    and text are treated as one document and get the same result; different texts with the same ID are ordered by
    hash. Empty input returns an empty DataFrame. ``crowded_lines`` is the hot-segment threshold: it selects between
    two exact search strategies and does not affect the result.
    """
    lines = _materialize_with_shuffle_cleanup(
        _with_segment_keys(_first_occurrences(documents), max_edits, min_fuzzy_length),
        "first-lines",
    )
    duplicates = _find_near_duplicate_lines(lines, max_edits, crowded_lines)
    clean_up_shuffle_files(documents.sparkSession)
    deduplicated = (
        lines.select("place")
        .join(broadcast_if_small(duplicates), "place", "left_anti")
        .select("place.*")
    )
    indices = deduplicated.groupBy(F.col("document").alias("key")).agg(
        F.collect_list("number").alias("numbers")
    )
    rows = documents.select(
        _document_key().alias("key"), F.struct("*").alias("document")
    ).join(indices, "key", "left")
    return _rebuild_documents(
        rows.withColumn("numbers", F.coalesce("numbers", F.array()))
    )
