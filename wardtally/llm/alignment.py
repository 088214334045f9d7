"""Banded sequence alignment using Myers' bit-parallel edit distance algorithm (JACM 1999)."""

from os.path import commonprefix

import numpy as np

_INITIAL_BAND_RADIUS = 32
_BLOCK_COLUMNS = 128


def within_edit_distance(first: np.ndarray, second: np.ndarray, max_edits: int) -> bool:
    """Return whether the Levenshtein distance between two sequences is at most `max_edits`.

    Near-duplicates align close to the diagonal, so a narrow band is tried first. The band is widened until it covers
    every alignment within `max_edits`, so the result is exact.
    """
    max_radius = (max_edits - abs(len(first) - len(second))) // 2
    if (
        max_radius < 0
        or max(len(first), len(second)) - np.isin(first, second).sum() > max_edits
    ):
        return False
    radius = _INITIAL_BAND_RADIUS
    while banded_distance(first, second, min(radius, max_radius)) > max_edits:
        if radius >= max_radius:
            return False
        radius *= 8
    return True


def banded_distance(rows: np.ndarray, columns: np.ndarray, radius: int) -> int:
    """Return an upper bound on the edit distance that is no worse than any alignment within the band.

    The band extends `radius` beyond the diagonals through the start and end corners of the DP matrix. The current
    column is encoded in the bit vectors `vp` and `vn` (positive and negative vertical deltas), covering only rows
    `top` to `bottom`. `score` is the column's value at `top`.
    """
    min_diagonal = min(0, len(rows) - len(columns)) - radius
    max_diagonal = max(0, len(rows) - len(columns)) + radius
    top = bottom = score = vp = vn = 0
    for start in range(0, len(columns), _BLOCK_COLUMNS):
        block = columns[start : start + _BLOCK_COLUMNS]
        rows_dropped = max(0, start + min_diagonal) - top
        rows_added = min(len(rows), start + len(block) + max_diagonal) - bottom
        vp |= _low_bits_mask(rows_added) << (bottom - top)
        score += (
            (vp & _low_bits_mask(rows_dropped)).bit_count()
            - (vn & _low_bits_mask(rows_dropped)).bit_count()
            + len(block)
        )
        vp = vp >> rows_dropped
        vn = vn >> rows_dropped
        top = top + rows_dropped
        bottom = bottom + rows_added
        band_mask = _low_bits_mask(bottom - top)
        for match_mask in np.packbits(
            block[:, None] == rows[top:bottom], axis=1, bitorder="little"
        ):
            xv = int.from_bytes(match_mask.tobytes(), "little") | vn
            d0 = (((xv & vp) + vp) ^ vp) | xv
            hp = (vn | ~(d0 | vp)) << 1 | 1
            hn = (vp & d0) << 1
            vp = (hn | ~(d0 | hp)) & band_mask
            vn = hp & d0 & band_mask
    return score + vp.bit_count() - vn.bit_count() + len(rows) - bottom


def edit_distances(query: bytes, candidates: list[bytes]) -> np.ndarray:
    """Return the edit distance from `query` to each of the `candidates`.

    The candidates are packed into a single bit vector, each followed by a guard bit that absorbs its carry.
    """
    texts = [query, *candidates]
    for _ in ("start", "end"):
        prefix_length = len(commonprefix(texts))
        texts = [text[prefix_length:][::-1] for text in texts]
    query, *candidates = texts
    offsets = np.cumsum([0, *(len(candidate) + 1 for candidate in candidates[:-1])])
    concatenated = np.frombuffer(b"\0".join([*candidates, b""]), np.uint8)
    symbols = np.unique(np.frombuffer(query, np.uint8))
    start_mask = sum(1 << offset for offset in offsets.tolist())
    data_mask = _low_bits_mask(len(concatenated) - 1) ^ start_mask >> 1
    packed_matches = np.packbits(
        symbols[:, None] == concatenated, axis=1, bitorder="little"
    )
    match_masks = dict(
        zip(
            symbols.tolist(),
            (int.from_bytes(bits.tobytes(), "little") for bits in packed_matches),
        )
    )
    vp, vn = data_mask, 0
    for symbol in query:
        xv = match_masks[symbol] | vn
        d0 = ((((xv & vp) + vp) ^ vp) | xv) & data_mask
        hp = (vn | (data_mask ^ (d0 | vp))) << 1 | start_mask
        hn = (vp & d0) << 1
        vp = (hn | (data_mask ^ (d0 | hp))) & data_mask
        vn = hp & d0
    return len(query) + np.add.reduceat(
        _unpack_bits(vp, len(concatenated)) - _unpack_bits(vn, len(concatenated)),
        offsets,
    )


def _unpack_bits(bit_vector: int, num_bits: int) -> np.ndarray:
    packed = np.frombuffer(bit_vector.to_bytes(num_bits // 8 + 1, "little"), np.uint8)
    return np.unpackbits(packed, count=num_bits, bitorder="little").astype(np.int64)


def _low_bits_mask(num_bits: int) -> int:
    return (1 << num_bits) - 1
