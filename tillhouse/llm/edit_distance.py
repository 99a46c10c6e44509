"""Spark column expressions for bounded Levenshtein distance and a cheap lower bound on it."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_get,
    call_function,
    get,
    least,
    lit,
    log2,
    sequence,
    shiftleft,
    split,
    transform,
    when,
)

from tillhouse.llm.frames import let
from tillhouse.operators.sieve import single_bit_mask

# The largest edit limit whose bit-parallel state fits in a single long.
MAX_EDITS = 4


def within_edits(
    left: Column, right: Column, limit: int, row_limit: Column | None = None
) -> Column:
    """Check whether the Levenshtein distance between two strings, in code points, is at most ``limit``.

    Only the band of diagonals within ``limit`` of the main diagonal affects the result. Each row of
    the band is packed into a long, with one bit field per edit count and one bit per diagonal reachable
    with that many edits. A few shifts advance the whole state by one character (after Wu and Manber, 1992).
    The common prefix and suffix do not affect the distance and are stripped first.

    ``row_limit`` optionally sets a tighter limit per DataFrame row, between 0 and ``limit``.
    """
    if not 0 <= limit <= MAX_EDITS:
        raise ValueError(f"the limit must be from 0 to {MAX_EDITS}")
    effective_limit = lit(limit) if row_limit is None else row_limit

    def strip_suffix_and_compare(pair: Column) -> Column:
        return let(
            _strip_common_affix(pair, F.right, F.left),
            lambda p: _within_band(p[0], p[1], limit, effective_limit),
        )

    return let(
        _strip_common_affix(array(left, right), F.left, F.right),
        strip_suffix_and_compare,
    )


def bigram_parity(text: Column) -> Column:
    """Return a 64-bit signature of bigram count parities per hash bucket. One edit flips at most four bits."""
    return let(
        _split_characters(text),
        lambda chars: aggregate(
            transform(chars, lambda char, i: F.hash(char, get(chars, i + 1))),
            lit(0).cast("long"),
            lambda parity, bigram_hash: parity.bitwiseXOR(single_bit_mask(bigram_hash)),
        ),
    )


def _strip_common_affix(
    pair: Column, take_affix: Callable, take_remainder: Callable
) -> Column:
    """Strip the common prefix or suffix from a pair of strings, finding its length by binary search."""
    min_length = least(F.length(pair[0]), F.length(pair[1]))

    def extend_affix(length: Column, bit: Column) -> Column:
        candidate = length + call_function("shiftleft", lit(1), bit)
        is_common = (candidate <= min_length) & (
            take_affix(pair[0], candidate) == take_affix(pair[1], candidate)
        )
        return when(is_common, candidate).otherwise(length)

    affix_length = aggregate(
        sequence(log2(min_length + 1).cast("int"), lit(0), lit(-1)),
        lit(0),
        extend_affix,
    )
    return let(
        affix_length,
        lambda length: transform(
            pair, lambda text: take_remainder(text, F.length(text) - length)
        ),
    )


def _within_band(left: Column, right: Column, limit: int, row_limit: Column) -> Column:
    # Each field has a guard bit to absorb bits shifted out of the band.
    field_width = 2 * limit + 2
    edit_counts = range(limit + 1)
    diagonals = range(-limit, limit + 1)

    def build_mask(cells: list[tuple[int, int]]) -> Column:
        return lit(
            sum(1 << (edits * field_width + diag + limit) for edits, diag in cells)
        ).cast("long")

    def build_match_mask(right_chars: Column, char: Column, index: Column) -> Column:
        checks = [(get(right_chars, index + diag) == char, diag) for diag in diagonals]
        return _bitwise_or_all(
            [
                when(eq, build_mask([(n, diag) for n in edit_counts])).otherwise(0)
                for eq, diag in checks
            ]
        )

    def advance_state(state: Column, match_mask: Column) -> Column:
        matched_then_inserted = [
            shiftleft(state.bitwiseAND(match_mask), edits * (field_width + 1))
            for edits in edit_counts
        ]
        substituted = shiftleft(state, field_width)
        deleted = shiftleft(state, field_width - 1)
        band_mask = build_mask(
            [(edits, diag) for edits in edit_counts for diag in diagonals]
        )
        return _bitwise_or_all(
            [*matched_then_inserted, substituted, deleted]
        ).bitwiseAND(band_mask)

    match_masks = let(
        _split_characters(right),
        lambda right_chars: transform(
            _split_characters(left),
            lambda char, i: build_match_mask(right_chars, char, i),
        ),
    )
    initial_state = build_mask(
        [(edits, diag) for edits in edit_counts for diag in range(edits + 1)]
    )
    len_diff = F.length(right) - F.length(left)
    is_match = (
        bit_get(
            aggregate(match_masks, initial_state, advance_state),
            len_diff + row_limit * field_width + limit,
        )
        == 1
    )
    return when(F.abs(len_diff) <= limit, is_match).otherwise(False)


def _split_characters(text: Column) -> Column:
    return when(text != "", split(text, "")).otherwise(array())


def _bitwise_or_all(values: list[Column]) -> Column:
    return reduce(lambda left, right: left.bitwiseOR(right), values)
