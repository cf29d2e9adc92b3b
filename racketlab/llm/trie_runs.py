"""Build the prefix trie of one sorted run of segments, using union-find over the common prefixes of adjacent segments.

Each segment starts as a component rooted at its own last node. Edges between adjacent segments are processed in
descending order of common prefix length. Each edge extends the roots of two components up to that depth and merges
them, creating the node at which they branch.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import pairwise
from typing import NamedTuple, Self

import xxhash

TURN_DIGEST_BYTES = 16
NO_NEIGHBOUR = -1

PARTIAL_NODE_SCHEMA = (
    "node_id binary, parent_id binary, depth bigint, conv_id bigint, parent_conv_id bigint, n_convs bigint, "
    "n_children bigint, n_leaves bigint, saved_tokens bigint, conv_ids array<bigint>, is_open boolean, "
    "has_open_parent boolean"
)


class Segment(NamedTuple):
    """Consecutive turns of a conversation (see ``trie_segments``), with totals rolled up from later segments."""

    conv_id: int | None
    base: int
    path: bytes
    n_words: Sequence[int]
    end_id: bytes | None
    goes_on: bool
    n_leaves: int
    saved_tokens: int


@dataclass(slots=True, eq=False)
class Node:
    """A trie node for the prefix of ``depth`` path steps shared by the run's segments ``first`` through ``last``.

    Step 1 is the digest of all turns preceding those segments.
    """

    depth: int
    first: int
    last: int
    ending: list[Segment] = field(default_factory=list)
    children: list[Self] = field(default_factory=list)
    conv_id: int | None = None
    n_leaves: int = 0
    saved_tokens: int = 0

    @property
    def is_junction(self) -> bool:
        """Whether a conversation continues from this node in another segment."""
        return bool(self.ending) and self.ending[-1].goes_on

    def lifted(self, depth: int) -> Self:
        """Return the ancestor at ``depth``, creating a chain of single-child nodes up to it."""
        node = self
        while node.depth > depth:
            node = Node(node.depth - 1, node.first, node.last, children=[node])
        return node


@dataclass(frozen=True)
class SortedRun:
    """A run of segments sorted by ``path``, ``goes_on`` and ``conv_id``.

    ``before`` and ``after`` are the common prefix lengths, in steps, with the adjacent segments outside the run. A node
    is open if it spans either run boundary or links consecutive segments of a conversation. Open nodes get partial
    counts, which sum to the node's totals.
    """

    segments: Sequence[Segment]
    before: int
    after: int

    def node_shares(self) -> Iterator[tuple]:
        """Yield one ``PARTIAL_NODE_SCHEMA`` row per node. Nodes at which segments start have no parent."""
        bfs_order = [
            (root, None, self.segments[root.first].path[:TURN_DIGEST_BYTES], None)
            for root in self._tops()
        ]
        for node, _, node_id, _ in bfs_order:
            bfs_order.extend(
                (child, node, self._id(child, node_id), node_id)
                for child in node.children
            )
        for node, *_ in reversed(bfs_order):
            self._sum_up(node)
        for node, parent, node_id, parent_id in bfs_order:
            location = (
                self.segments[node.first].base + node.depth - 1,
                node.conv_id,
                parent and parent.conv_id,
            )
            n_children = sum(not self._began_before(child) for child in node.children)
            counts = (
                node.last - node.first + 1,
                n_children,
                node.n_leaves,
                node.saved_tokens,
            )
            terminal_conv_ids = [
                seg.conv_id
                for seg in node.ending
                if not seg.goes_on and seg.conv_id is not None
            ]
            open_flags = self._is_open(node), parent is not None and self._is_open(
                parent
            )
            yield node_id, parent_id, *location, *counts, terminal_conv_ids, *open_flags

    def _tops(self) -> list[Node]:
        parents = list(range(len(self.segments)))
        roots = [
            Node(len(seg.path) // TURN_DIGEST_BYTES, idx, idx, [seg])
            for idx, seg in enumerate(self.segments)
        ]

        def find(idx: int) -> int:
            while parents[idx] != idx:
                parents[idx] = parents[parents[idx]]
                idx = parents[idx]
            return idx

        depths = [
            common_prefix_steps(seg.path, next_seg.path)
            for seg, next_seg in pairwise(self.segments)
        ]
        for edge in sorted(range(len(depths)), key=lambda edge: -depths[edge]):
            left, right = find(edge), find(edge + 1)
            branch_node = roots[left].lifted(depths[edge])
            right_node = roots[right].lifted(depths[edge])
            branch_node.last = right_node.last
            branch_node.ending += right_node.ending
            branch_node.children += right_node.children
            parents[right], roots[left] = left, branch_node
        return roots[0].lifted(0).children

    def _id(self, node: Node, parent_id: bytes) -> bytes:
        if node.ending and node.ending[0].end_id:
            return node.ending[0].end_id
        digest = self.segments[node.first].path[
            (node.depth - 1) * TURN_DIGEST_BYTES : node.depth * TURN_DIGEST_BYTES
        ]
        return xxhash.xxh128_digest(parent_id + digest)

    def _sum_up(self, node: Node) -> None:
        """Aggregate a node's statistics from its children and the segments that end at it.

        Conversations ending at a node sort before those that continue, so its last run determines whether it is a leaf.
        """
        sources = [*node.ending, *node.children]
        n_repeats = node.last - node.first + self._began_before(node)
        n_words = (
            self.segments[node.first].n_words[node.depth - 2] if node.depth > 1 else 0
        )
        is_leaf = not (node.children or node.is_junction or self._reaches_beyond(node))
        node.conv_id = min(
            (source.conv_id for source in sources if source.conv_id is not None),
            default=None,
        )
        node.saved_tokens = n_repeats * n_words + sum(
            source.saved_tokens for source in sources
        )
        node.n_leaves = is_leaf + sum(source.n_leaves for source in sources)

    def _began_before(self, node: Node) -> bool:
        return node.first == 0 and node.depth <= self.before

    def _reaches_beyond(self, node: Node) -> bool:
        return node.last == len(self.segments) - 1 and node.depth <= self.after

    def _is_open(self, node: Node) -> bool:
        is_continuation = node.depth == 1 and self.segments[node.first].base > 0
        return (
            self._began_before(node)
            or self._reaches_beyond(node)
            or node.is_junction
            or is_continuation
        )


def common_prefix_steps(left: bytes, right: bytes) -> int:
    size = min(len(left), len(right))
    differing_bits = (
        int.from_bytes(left[:size]) ^ int.from_bytes(right[:size])
    ).bit_length()
    return (8 * size - differing_bits) // (8 * TURN_DIGEST_BYTES)
