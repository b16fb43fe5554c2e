"""Banded edit distance between two word sequences."""

from collections.abc import Sequence

_STRIP_ROWS = 1024


def _banded_edit_distance(rows: Sequence, columns: Sequence, band: int) -> int:
    """Return the edit distance if it is at most `band`, otherwise some value greater than `band`.

    The DP matrix is split into strips of rows, and each strip visits only the columns reachable by
    a path within that cost. Each column of a strip is encoded as bit vectors of its vertical deltas
    (Myers, "A Fast Bit-Vector Algorithm for Approximate String Matching", 1999).
    """
    length_diff = len(columns) - len(rows)
    margin = (band - length_diff) // 2
    # Horizontal deltas along the previous strip's bottom row, and the cost at its first column.
    deltas, cost, prev_col = [1] * len(columns), 0, 0
    for first_row in range(0, len(rows), _STRIP_ROWS):
        strip = rows[first_row : first_row + _STRIP_ROWS]
        match_masks = {}
        for index, word in enumerate(strip):
            match_masks[word] = match_masks.get(word, 0) | 1 << index
        first_col = max(first_row - margin, 0)
        cost = cost + sum(deltas[prev_col:first_col]) + len(strip)
        prev_col = first_col
        strip_mask = (1 << len(strip)) - 1
        last_bit = len(strip) - 1
        v_pos, v_neg = strip_mask, 0
        for col in range(
            first_col, min(first_row + len(strip) + length_diff + margin, len(columns))
        ):
            match_mask = match_masks.get(columns[col], 0)
            delta = deltas[col]
            xv = match_mask | v_neg
            match_mask |= delta < 0
            xh = ((match_mask & v_pos) + v_pos) ^ v_pos | match_mask
            h_pos = v_neg | strip_mask & ~(xh | v_pos)
            h_neg = v_pos & xh
            deltas[col] = (h_pos >> last_bit) - (h_neg >> last_bit)
            h_pos = h_pos << 1 | (delta > 0)
            h_neg = h_neg << 1 | (delta < 0)
            v_pos = (h_neg | ~(xv | h_pos)) & strip_mask
            v_neg = h_pos & xv
    return cost + sum(deltas[prev_col:])


def edit_distance(left: Sequence, right: Sequence, max_distance: int) -> int | None:
    """Return the Levenshtein distance between two sequences, or None if it exceeds `max_distance`.

    The band starts narrow and widens as needed, so long, similar texts take near-linear time.
    """
    rows, columns = sorted((left, right), key=len)
    if len(columns) - len(rows) > max_distance:
        return None
    band = min(len(columns) - len(rows) + _STRIP_ROWS, max_distance)
    while (cost := _banded_edit_distance(rows, columns, band)) > band:
        if band == max_distance:
            return None
        band = min(4 * band, cost, max_distance)
    return cost
