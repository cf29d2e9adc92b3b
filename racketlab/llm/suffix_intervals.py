"""Find the maximal repeats in one bucket of chunks with a stack-based scan of its enhanced suffix array.

Suffixes with a common prefix form an LCP (longest common prefix) interval of the suffix array, and these intervals nest
like the nodes of a suffix tree (Abouelhoda, Kurtz and Ohlebusch, 2004). An interval's prefix is right-maximal. If its
suffixes are preceded by different bytes it is also left-maximal, and the interval lists all of its occurrences.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

LEFT_DIVERSE = -1


class AnchoredChunk(NamedTuple):
    content: bytes
    anchor: int
    copies: int


class LcpInterval(NamedTuple):
    """A suffix array range ``[first, end)`` whose suffixes share a prefix of ``length`` bytes."""

    first: int
    end: int
    length: int


def find_repeat_occurrences(
    bucket: Sequence[AnchoredChunk], min_length: int, nested: bool
) -> Iterator[tuple[int, int, bytes]]:
    """Yield (chunk index, offset, bytes) for every occurrence of a maximal repeat of at least ``min_length`` bytes.

    If ``nested`` is false, occurrences contained in a longer one are skipped; the result still covers the same bytes.
    """
    suffixes = _build_suffix_array(bucket, min_length)
    lcp_array = [
        _common_prefix_length(left[0], right[0]) for left, right in pairwise(suffixes)
    ]
    preceding_bytes = [
        bucket[chunk_idx].content[offset - 1] if offset else LEFT_DIVERSE
        for _, chunk_idx, offset in suffixes
    ]
    intervals = list(find_maximal_intervals(lcp_array, preceding_bytes, min_length))
    if nested:
        occurrences = {
            (*suffix[1:], length)
            for start, end, length in intervals
            for suffix in suffixes[start:end]
        }
    else:
        occurrences = _find_outermost_occurrences(suffixes, intervals)
    for chunk_idx, offset, length in occurrences:
        yield chunk_idx, offset, bucket[chunk_idx].content[offset : offset + length]


def find_maximal_intervals(
    lcp_array: Sequence[int], preceding_bytes: Sequence[int], min_length: int
) -> Iterator[LcpInterval]:
    """Yield the left-diverse LCP intervals, innermost first.

    ``lcp_array`` holds the prefix length each suffix shares with the next; ``preceding_bytes`` holds the byte before
    each suffix.
    """
    stack = [
        [0, 0, LEFT_DIVERSE]
    ]  # Open intervals as [prefix length, start index, common preceding byte].
    for position, (lcp, preceding_byte) in enumerate(
        zip([*lcp_array, 0], preceding_bytes, strict=False)
    ):
        start = position
        while stack[-1][0] > lcp:
            length, start, interval_preceding_byte = stack.pop()
            if interval_preceding_byte != preceding_byte:
                preceding_byte = LEFT_DIVERSE
            if preceding_byte == LEFT_DIVERSE and length >= min_length:
                yield LcpInterval(start, position + 1, length)
        if stack[-1][0] < lcp:
            stack.append([lcp, start, preceding_byte])
        elif stack[-1][2] != preceding_byte:
            stack[-1][2] = LEFT_DIVERSE


def _build_suffix_array(
    bucket: Sequence[AnchoredChunk], min_length: int
) -> list[tuple[bytes, int, int]]:
    """Return sorted (suffix, chunk index, offset) tuples for the positions where a maximal repeat can start.

    Occurrences are aligned on the anchor, so a maximal repeat starts where two chunks, read backwards from their
    anchors, first differ or one of them ends. A chunk with duplicates is added twice, as the whole chunk is a repeat.
    """
    reversed_prefixes = sorted(content[:anchor][::-1] for content, anchor, _ in bucket)
    match_lengths = {
        _common_prefix_length(left, right)
        for left, right in pairwise(reversed_prefixes)
    }
    suffixes = []
    for chunk_idx, (content, anchor, copies) in enumerate(bucket):
        offsets = [
            anchor - length
            for length in match_lengths
            if 0 < anchor - length <= len(content) - min_length
        ]
        suffixes += [
            (content[offset:], chunk_idx, offset)
            for offset in [0] * min(copies, 2) + offsets
        ]
    return sorted(suffixes)


def _find_outermost_occurrences(
    suffixes: list[tuple[bytes, int, int]], intervals: list[LcpInterval]
) -> Iterator[tuple[int, int, int]]:
    max_lengths = [0] * len(suffixes)
    for start, end, length in reversed(intervals):
        max_lengths[start:end] = [length] * (end - start)
    covered_end = (-1, 0)
    for chunk_idx, offset, length in sorted(
        (*suffix[1:], n) for suffix, n in zip(suffixes, max_lengths, strict=True) if n
    ):
        if (chunk_idx, offset + length) > covered_end:
            covered_end = (chunk_idx, offset + length)
            yield chunk_idx, offset, length


def _common_prefix_length(left: bytes, right: bytes) -> int:
    if right.startswith(left):
        return len(left)
    size = min(len(left), len(right))
    return (
        size
        - (
            (int.from_bytes(left[:size]) ^ int.from_bytes(right[:size])).bit_length()
            + 7
        )
        // 8
    )
