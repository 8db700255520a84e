"""Task-local suffix operations: computing the anchors used as partition keys, and fixed-depth radix sorting."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tallyloom.llm.arrays import mix64, run_start_mask

_DIGIT_BYTES = 8
_SCAN_WINDOWS = 1 << 15


class Runs(NamedTuple):
    """Runs of consecutive windows that share an anchor. A run can have internal duplicates only if ``recurs`` is set."""

    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    recurs: np.ndarray


def find_anchor_runs(data: np.ndarray, offsets: np.ndarray, window: int) -> Runs:
    """Group all windows of the texts at ``offsets`` in ``data`` into runs that share an anchor.

    A window's anchor is its minimizer: the lowest hash among its substrings of one third its length. It depends only
    on the window's content, so equal windows have equal anchors, and adjacent windows usually share an anchor.
    """
    empty = Runs(*[np.empty(0, np.int64)] * 4, np.empty(0, bool))
    return Runs(
        *map(np.concatenate, zip(empty, *_scan(data, offsets, window), strict=True))
    )


def find_first_prefix_match(
    data: np.ndarray, starts: np.ndarray, is_group_start: np.ndarray, depth: int
) -> np.ndarray:
    """For each suffix, return the index of the first suffix in its group with the same ``depth``-byte prefix.

    Uses a most-significant-digit radix sort that stops at ``depth``. Each pass reads the next eight bytes, sorts and
    splits the groups that differ on them, and drops singleton groups. The sort is stable, so each remaining group
    starts with its earliest suffix in input order.

    Args:
        starts: start offsets of the suffixes in ``data``, ordered by group.
        is_group_start: mask marking the first suffix of each group.
    """
    width = min(_DIGIT_BYTES, depth)
    digits = _radix_digits(data)
    order = np.arange(len(starts))
    is_group_start = is_group_start.copy()
    first_match = order.copy()
    positions = starts.copy()
    for offset in range(0, depth, width):
        digit = digits[min(offset, depth - width) :][positions] & _byte_mask(width)
        splits = run_start_mask(digit) & ~is_group_start
        if not splits.any():
            continue
        group_ids = np.cumsum(is_group_start)
        needs_sort = np.zeros(group_ids[-1] + 1, bool)
        needs_sort[group_ids[splits]] = True
        dst_idx = np.flatnonzero(needs_sort[group_ids])
        src_idx = dst_idx[np.lexsort((digit[dst_idx].byteswap(), group_ids[dst_idx]))]
        order[dst_idx], positions[dst_idx] = order[src_idx], positions[src_idx]
        is_group_start[dst_idx] |= run_start_mask(digit[src_idx])
        is_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        order = order[is_tied]
        positions = positions[is_tied]
        is_group_start = is_group_start[is_tied]
    first_match[order] = order[is_group_start][np.cumsum(is_group_start) - 1]
    return first_match


def _scan(data: np.ndarray, offsets: np.ndarray, window: int) -> Iterator[Runs]:
    last_starts = offsets[1:] - window
    boundaries = np.unique(np.concatenate([offsets, last_starts + 1]))
    for begin in range(0, len(data) - window + 1, _SCAN_WINDOWS):
        anchors, anchor_at_start = _compute_anchors(
            data[begin : begin + _SCAN_WINDOWS + window - 1], window
        )
        is_run_start = run_start_mask(anchors)
        is_run_start[
            boundaries[
                slice(*np.searchsorted(boundaries, [begin, begin + len(anchors)]))
            ]
            - begin
        ] = True
        run_starts = np.flatnonzero(is_run_start)
        text_idx = np.searchsorted(offsets, begin + run_starts, side="right") - 1
        n_windows = np.diff(run_starts, append=len(anchors))
        recurs = np.logical_or.reduceat(
            anchor_at_start & np.append(~is_run_start[1:], False), run_starts
        )
        columns = (
            text_idx,
            begin + run_starts - offsets[text_idx],
            n_windows,
            anchors[run_starts].view(np.int64),
            recurs,
        )
        in_bounds = begin + run_starts <= last_starts[text_idx]
        yield Runs(*(column[in_bounds] for column in columns))


def _compute_anchors(data: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's anchor and whether it is the hash of the first n-gram, which the next window drops."""
    ngram_size = max(1, window // 3)
    width = min(_DIGIT_BYTES, ngram_size)
    hashes = _radix_digits(data)[: len(data) - width + 1] & _byte_mask(width)
    for step in _doubling_steps(width, ngram_size):
        hashes = mix64(hashes[:-step]) + hashes[step:]
    minimizers = hashes = mix64(hashes)
    for step in _doubling_steps(1, window - ngram_size + 1):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
    return minimizers, minimizers == hashes[: len(minimizers)]


def _doubling_steps(length: int, target: int) -> Iterator[int]:
    while length < target:
        yield min(length, target - length)
        length *= 2


def _radix_digits(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes starting at each position as overlapping little-endian integers."""
    padded = np.concatenate([data, np.zeros(_DIGIT_BYTES, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=1)


def _byte_mask(width: int) -> np.uint64:
    return np.uint64((1 << 8 * width) - 1)
