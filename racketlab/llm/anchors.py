"""Split text into overlapping chunks so that identical windows fall in chunks with identical anchors.

A window's anchor is its quarter-length substring with the smallest hash, taking the leftmost on ties (a minimizer;
Roberts et al., 2004). It depends only on the window's contents. Adjacent windows usually share an anchor, and each
run of such windows forms a chunk. Every window belongs to exactly one chunk.
"""

from functools import cache

import numpy as np

from racketlab.llm.batches import find_run_boundaries

ANCHORED_CHUNKS_SCHEMA = "struct<start: array<int>, size: array<int>, anchor: array<int>, times: array<int>, bucket: array<bigint>>"

WINDOWS_PER_BLOCK = 1 << 16
ROLLING_HASH_BASE = 0x9E3779B97F4A7C15  # Any odd number works; this is 2 ** 64 divided by the golden ratio.
POSITION_MASK = np.uint64(2**32 - 1)


def stretches(text: bytes | None, window: int) -> dict[str, np.ndarray] | None:
    """Return each chunk's ``start``, ``size``, ``anchor`` offset and anchor hash (``bucket``).

    Periodic text produces runs of identical chunks, each starting one byte after the start of the previous chunk's
    last window. These are run-length encoded, with the count in ``times``. Text shorter than a window returns None.
    """
    if text is None or len(text) < window:
        return None
    n_windows = len(text) - window + 1
    blocks = [
        _find_anchor_changes(text, start, window)
        for start in range(0, n_windows, WINDOWS_PER_BLOCK)
    ]
    starts, anchors, buckets = map(np.concatenate, zip(*blocks, strict=True))
    run_starts = find_run_boundaries(anchors)[:-1]  # A chunk may span a block boundary.
    starts = starts[run_starts]
    anchors = anchors[run_starts]
    buckets = buckets[run_starts]
    sizes = np.diff(starts, append=n_windows) + (window - 1)

    is_new = np.ones(len(starts), bool)
    for i in np.flatnonzero((buckets[1:] == buckets[:-1]) & (sizes[1:] == sizes[:-1])):
        is_new[i + 1] = not text.startswith(
            text[starts[i] : starts[i] + sizes[i]], starts[i + 1]
        )
    first_indices = np.flatnonzero(is_new)
    span_fields = {"start": starts, "size": sizes, "anchor": anchors - starts}
    return {
        **{
            name: values[first_indices].astype(np.int32)
            for name, values in span_fields.items()
        },
        "times": np.diff(first_indices, append=len(starts)).astype(np.int32),
        "bucket": buckets[first_indices].view(np.int64),
    }


def _find_anchor_changes(
    text: bytes, start: int, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the offsets where the anchor changes in a block of windows, with each new anchor's position and hash."""
    anchor_len = max(1, window // 4)
    block = np.frombuffer(text, np.uint8)[
        start : start + WINDOWS_PER_BLOCK + window - 1
    ]
    powers, inverse_powers = _compute_hash_powers(WINDOWS_PER_BLOCK + window)
    prefix_sums = np.zeros(len(block) + 1, np.uint64)
    np.cumsum(block * powers[: len(block)], out=prefix_sums[1:])
    hashes = (prefix_sums[anchor_len:] - prefix_sums[:-anchor_len]) * inverse_powers[
        : len(prefix_sums) - anchor_len
    ]
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(ROLLING_HASH_BASE)

    minimizers = (hashes & ~POSITION_MASK) | np.arange(len(hashes), dtype=np.uint64)
    n_covered = 1
    n_candidates = window - anchor_len + 1
    while n_covered < n_candidates:
        step = min(n_covered, n_candidates - n_covered)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        n_covered += step
    run_starts = find_run_boundaries(minimizers)[:-1]
    anchors = (minimizers[run_starts] & POSITION_MASK).astype(np.int64)
    return start + run_starts, start + anchors, hashes[anchors]


@cache
def _compute_hash_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    return np.cumprod(np.full(n, ROLLING_HASH_BASE, np.uint64)), np.cumprod(
        np.full(n, pow(ROLLING_HASH_BASE, -1, 2**64), np.uint64)
    )
