"""Banded bit-parallel edit distance as a column expression.

For at most k edits, only the 2k + 1 central diagonals of the distance matrix matter. One 64-bit word stores a row of
that band for each edit count from 0 to k, with a bit set for every reachable diagonal (Wu and Manber, 1992), so each
character updates the whole band in a few bit shifts.
"""

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_SUPPORTED_EDITS = 4


def code_points(text: Column | str) -> Column:
    """Encode text as fixed-width UTF-32 for constant-time indexing; indexing a string scans from its start."""
    return F.encode(text, "UTF-32")


def code_point_count(encoded: Column | str) -> Column:
    return F.shiftright(F.octet_length(encoded), 2)


def slice_code_points(
    encoded: Column | str, start: Column, count: Column | int
) -> Column:
    """Return ``count`` characters of a :func:`code_points` column, beginning at the zero-based index ``start``."""
    return F.substr(encoded, 4 * start + 1, F.lit(4) * count)


def _bitwise_or(masks: Iterable[Column]) -> Column:
    return reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once regardless of how often ``body`` references it."""
    return F.transform(F.array(value), body)[0]


def _match_length(limit: Column, matches: Callable[[Column, Column], Column]) -> Column:
    """Binary search for the match length, up to ``limit``. ``matches(n, m)`` compares m characters at offset n."""

    def extend(length: Column, bit: Column) -> Column:
        step = F.call_function("shiftleft", F.lit(1), bit)
        return F.when(
            (length + step <= limit) & matches(length, step), length + step
        ).otherwise(length)

    return F.aggregate(
        F.sequence(F.log2(limit + 1).cast("int"), F.lit(0), F.lit(-1)), F.lit(0), extend
    )


def _banded_edit_distance(pattern: Column, text: Column, max_edits: int) -> Column:
    """Compute the edit distance of two :func:`code_points` columns whose lengths differ by at most ``max_edits``."""
    diagonals = range(2 * max_edits + 1)
    rows = range(max_edits + 1)
    # A guard bit after each row absorbs bits that an edit shifts out of the band.
    width = len(diagonals) + 1
    diagonal_mask = sum(1 << width * row for row in rows)
    band_mask = sum(diagonal_mask << bit for bit in diagonals)

    def apply_deletions(band: Column) -> Column:
        return _bitwise_or(F.shiftleft(band, (width + 1) * row) for row in rows)

    def advance(band: Column, position: Column) -> Column:
        text_char = slice_code_points(text, position, 1)
        pattern_chars = [
            slice_code_points(pattern, position + (bit - max_edits), 1)
            for bit in diagonals
        ]
        match_mask = _bitwise_or(
            F.when(pattern_chars[bit] == text_char, diagonal_mask << bit).otherwise(0)
            for bit in diagonals
        )
        reachable = apply_deletions(band)
        substitutions = F.shiftleft(reachable, width)
        insertions = F.shiftleft(reachable, width - 1)
        next_band = _bitwise_or(
            [reachable.bitwiseAND(match_mask), substitutions, insertions]
        )
        return F.when(band == 0, band).otherwise(next_band.bitwiseAND(band_mask))

    def extract_distance(band: Column) -> Column:
        diagonal = code_point_count(pattern) - code_point_count(text) + max_edits
        return F.coalesce(
            *[
                F.when(
                    F.getbit(apply_deletions(band), diagonal + width * row) == 1, row
                )
                for row in rows
            ]
        )

    positions = F.slice(
        F.sequence(F.lit(0), code_point_count(text)), 1, code_point_count(text)
    )
    return F.aggregate(
        positions, F.lit(1 << max_edits).cast("long"), advance, extract_distance
    )


def edit_distance(left: Column, right: Column, max_edits: int) -> Column:
    """Return the Levenshtein distance in code points, or null if it exceeds ``max_edits`` or either string is null.

    The common prefix and suffix are skipped because they never need an edit.
    """
    if not 0 <= max_edits <= MAX_SUPPORTED_EDITS:
        raise ValueError(
            f"The band for more than {MAX_SUPPORTED_EDITS} edits does not fit in 64 bits"
        )

    def compute_distance(a: Column, b: Column) -> Column:
        min_len = F.least(code_point_count(a), code_point_count(b))

        def prefix_matches(offset: Column, step: Column) -> Column:
            return slice_code_points(a, offset, step) == slice_code_points(
                b, offset, step
            )

        def suffix_matches(offset: Column, step: Column) -> Column:
            a_slice, b_slice = (
                slice_code_points(text, code_point_count(text) - offset - step, step)
                for text in (a, b)
            )
            return a_slice == b_slice

        def compare_trimmed(prefix_len: Column, suffix_len: Column) -> Column:
            trimmed = F.array(
                *[
                    slice_code_points(
                        text,
                        prefix_len,
                        code_point_count(text) - prefix_len - suffix_len,
                    )
                    for text in (a, b)
                ]
            )
            return _let(
                trimmed, lambda pair: _banded_edit_distance(pair[0], pair[1], max_edits)
            )

        def compare_after_prefix(prefix_len: Column) -> Column:
            return _let(
                _match_length(min_len - prefix_len, suffix_matches),
                lambda suffix_len: compare_trimmed(prefix_len, suffix_len),
            )

        return F.when(
            F.abs(code_point_count(a) - code_point_count(b)) <= max_edits,
            _let(_match_length(min_len, prefix_matches), compare_after_prefix),
        )

    return _let(
        code_points(left),
        lambda a: _let(code_points(right), lambda b: compute_distance(a, b)),
    )
