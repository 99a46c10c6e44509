"""Find long repeated substrings in a block of strings using the Burrows-Wheeler transform (BWT).

The suffix array intervals of all substrings of a given length are extended backwards by one symbol,
breadth first. When an interval's upper boundary is first visited, the two suffixes on either side
have a longest common prefix (LCP) of that length (Beller, Gog, Ohlebusch and Schnattinger, 2013).
LCP values are therefore found in increasing order, and the search stops at the minimum repeat
length: any boundary still unvisited has an LCP of at least that length.
"""

import numpy as np

_END_SYMBOL = 0


def find_repeat_starts(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of the byte positions that start a ``length``-byte substring that also occurs elsewhere."""
    symbols = np.insert(data.astype(np.uint16) + 1, offsets[1:], _END_SYMBOL)
    suffixes = suffix_array(symbols)
    has_min_lcp = lcp_array(symbols[suffixes - 1], length) == length
    is_repeat = np.empty(len(symbols), bool)
    is_repeat[suffixes] = has_min_lcp[:-1] | has_min_lcp[1:]
    return is_repeat[symbols != _END_SYMBOL]


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of sentinel-terminated strings. Sentinels sort first, by position."""
    size = len(symbols)
    is_end = symbols == _END_SYMBOL
    ranks = np.where(is_end, np.cumsum(is_end), symbols.astype(np.int64) + is_end.sum())
    depth = 1
    while True:
        bits = int(ranks.max()).bit_length()
        keys = ranks.copy()
        for step in range(1, 63 // bits):
            keys <<= bits
            keys[: max(size - step * depth, 0)] |= ranks[step * depth :]
        depth *= 63 // bits
        order = np.argsort(keys)
        ranks[order] = np.cumsum(np.diff(keys[order], prepend=-1) != 0)
        if ranks[order[-1]] == size:
            return order


def lcp_array(bwt: np.ndarray, limit: int) -> np.ndarray:
    """Return the LCP lengths of adjacent sorted suffixes, capped at ``limit`` and including both outer boundaries."""
    size = len(bwt)
    symbol_order = np.argsort(bwt, kind="stable")
    sorted_symbols = bwt[symbol_order].astype(np.int64)
    rank_keys = sorted_symbols * size + symbol_order
    # For each row: its LF mapping (the row of its suffix extended backwards) and the next row with the same symbol.
    lf_mapping = np.empty(size, np.int64)
    next_occurrence = np.empty(size, np.int64)
    lf_mapping[symbol_order] = np.arange(size)
    is_bucket_end = np.append(sorted_symbols[1:] != sorted_symbols[:-1], True)
    next_occurrence[symbol_order] = np.where(
        is_bucket_end, size, np.roll(symbol_order, -1)
    )

    # Sentinels are treated as distinct symbols, so each gets its own interval.
    upper = np.flatnonzero(is_bucket_end | (sorted_symbols == _END_SYMBOL)) + 1
    lower = np.append(0, upper[:-1])
    lcp = np.full(size + 1, limit, np.int32)
    lcp[0] = lcp[upper] = 0
    for depth in range(1, limit):
        if not len(upper):
            break
        widths = upper - lower
        interval_ids = np.repeat(np.arange(len(widths)), widths)
        rows = np.arange(len(interval_ids)) + (upper - np.cumsum(widths))[interval_ids]
        last_occurrences = np.flatnonzero(next_occurrence[rows] >= upper[interval_ids])
        boundaries = lf_mapping[rows[last_occurrences]] + 1
        is_unvisited = lcp[boundaries] == limit
        upper = boundaries[is_unvisited]
        interval_ids = interval_ids[last_occurrences[is_unvisited]]
        lcp[upper] = depth
        multi_row = np.flatnonzero(widths[interval_ids] > 1)
        starts = np.searchsorted(
            rank_keys,
            sorted_symbols[upper[multi_row] - 1] * size
            + lower[interval_ids[multi_row]],
        )
        lower = upper - 1
        lower[multi_row] = starts
    return lcp
