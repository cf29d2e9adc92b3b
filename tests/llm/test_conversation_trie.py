"""Tests for the conversation prefix trie. All chat turns are synthetic."""

import hashlib
import random
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from racketlab.llm.conversation_trie import COUNT_COLUMNS, PrefixTrie
from racketlab.llm.trie_segments import with_turn_position
from racketlab.runtime import settings
from tests.llm.support import documents, generate_text, add_conflicting_columns

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
CONVERSATIONS_SCHEMA = "conv_id bigint, turns array<struct<role: string, text: string>>"


def build_reference_trie_nodes(conversations: list[tuple]) -> Counter:
    """Build the expected trie nodes from ``(conv_id, turns)`` pairs, where each turn is ``(role, text)``."""
    ids_by_prefix = defaultdict(list)
    endings = defaultdict(list)
    for conv_id, turns in conversations:
        endings[tuple(turns)] += [] if conv_id is None else [conv_id]
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    n_children = Counter(prefix[:-1] for prefix in ids_by_prefix if prefix)
    n_leaves = Counter()
    saved_tokens = Counter()
    for prefix, ids in ids_by_prefix.items():
        for depth in range(len(prefix) + 1):
            n_leaves[prefix[:depth]] += not n_children[prefix]
            saved_tokens[prefix[:depth]] += (
                (len(ids) - 1) * len(prefix[-1][1].encode().split()) if prefix else 0
            )
    min_conv_ids = {
        prefix: min(set(ids) - {None}, default=None)
        for prefix, ids in ids_by_prefix.items()
    }
    return Counter(
        (
            *(
                min_conv_ids[prefix],
                len(prefix),
                min_conv_ids[prefix[:-1]] if prefix else None,
            ),
            *(len(ids), n_children[prefix], n_leaves[prefix], saved_tokens[prefix]),
            hashlib.sha256(
                ",".join(map(str, sorted(endings[prefix]))).encode()
            ).hexdigest(),
        )
        for prefix, ids in ids_by_prefix.items()
    )


def collect_trie_nodes(trie: PrefixTrie) -> Counter:
    nodes_df = trie.with_ending_digests().select(
        "conv_id", "depth", "parent_conv_id", *COUNT_COLUMNS, "ends_sha256"
    )
    return Counter(map(tuple, nodes_df.collect()))


def test_trie_matches_hand_computed_example(spark):
    hello = ("user", "how are you")
    fine = ("bot", "fine thanks")
    busy = ("bot", "busy")
    rows = [
        (4, [hello, fine]),
        (2, [hello, fine]),
        (3, [hello, busy]),
        (7, [hello]),
        (9, [("bot", "how are you")]),
    ]
    trie = PrefixTrie.of(documents(spark, rows, CONVERSATIONS_SCHEMA))
    assert sorted(node[:7] for node in collect_trie_nodes(trie)) == [
        (2, 0, None, 5, 2, 3, 11),
        (2, 1, 2, 4, 2, 2, 11),
        (2, 2, 2, 2, 0, 1, 2),
        (3, 2, 2, 1, 0, 1, 0),
        (9, 1, 2, 1, 0, 1, 0),
    ]
    nodes_by_id = {node.node_id: node for node in trie.nodes.collect()}
    assert all(
        nodes_by_id[node.parent_id].depth == node.depth - 1
        for node in nodes_by_id.values()
        if node.depth
    )
    ending_depths = {
        conv_id: nodes_by_id[row.node_id].depth
        for row in trie.endings.collect()
        for conv_id in row.conv_ids
    }
    assert ending_depths == {conv_id: len(turns) for conv_id, turns in rows}


@pytest.mark.parametrize(
    ("n_slices", "run_size", "segment_turns"), [(1, 10_000, 1), (23, 7, 256), (3, 1, 2)]
)
def test_trie_is_independent_of_partition_batch_and_segment_boundaries(
    spark, n_slices, run_size, segment_turns
):
    rng = random.Random(n_slices)
    turn_pool = [("user", "a"), ("user", "b c"), ("bot", "a"), ("", ""), ("us", "era")]
    conversations = [
        rng.choices(turn_pool, [8, 4, 2, 1, 1], k=rng.randint(0, 6)) for _ in range(500)
    ] + [turn_pool[:3]] * 250
    rows = list(zip(rng.sample(range(-100, 20_000), len(conversations)), conversations))
    spark_conf = {
        "spark.sql.shuffle.partitions": str(n_slices),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": str(run_size),
    }
    with settings(spark, spark_conf):
        trie = PrefixTrie.of(
            documents(spark, rows, CONVERSATIONS_SCHEMA), segment_turns
        )
        assert collect_trie_nodes(trie) == build_reference_trie_nodes(rows)
        assert max(len(row.conv_ids) for row in trie.endings.collect()) <= run_size


def test_edge_case_turns_are_ordered_deterministically(spark):
    long_text = generate_text(1, 100_000)
    rows = [
        (1, 5, "user", long_text),
        (1, None, None, None),
        (2, 0, "", ""),
        (2, 1, "user", long_text),
        (2, 1, "user", long_text),
    ]
    rows += [
        (3, 0, "b", "x y\x0bz"),
        (3, 0, "a", "z"),
        (None, 0, "a", "z"),
        (None, 1, "b", "x y\x0bz"),
    ]
    rows += [
        (None, 2, "c", "nameless"),
        (4, -1, "", None),
        (4, 0, "user", f"{long_text}!"),
    ]
    expected = [
        (1, [("", ""), ("user", long_text)]),
        (2, [("", ""), ("user", long_text), ("user", long_text)]),
        (3, [("a", "z"), ("b", "x y\x0bz")]),
        (None, [("a", "z"), ("b", "x y\x0bz"), ("c", "nameless")]),
        (4, [("", ""), ("user", f"{long_text}!")]),
    ]
    ordered_df = with_turn_position(
        add_conflicting_columns(documents(spark, rows, TURNS_SCHEMA))
    )
    assert collect_trie_nodes(
        PrefixTrie.of_turns(add_conflicting_columns(ordered_df))
    ) == build_reference_trie_nodes(expected)


def test_empty_and_duplicate_conversations_produce_root_only_trie(spark):
    trie = PrefixTrie.of(
        documents(spark, [(10, None), (9, []), (9, [])], CONVERSATIONS_SCHEMA)
    )
    assert list(collect_trie_nodes(trie)) == [
        (9, 0, None, 3, 0, 1, 0, hashlib.sha256(b"9,9,10").hexdigest())
    ]


def test_very_long_conversations(spark):
    turns = [("user", f"turn {i}") for i in range(20_000)]
    nodes_df = PrefixTrie.of(
        documents(
            spark, [(1, turns), (2, [*turns[:-1], (None, None)])], CONVERSATIONS_SCHEMA
        )
    ).nodes
    assert nodes_df.count() == 20_002
    assert tuple(nodes_df.where("depth = 0").select(*COUNT_COLUMNS).first()) == (
        2,
        1,
        2,
        2 * 19_999,
    )


def test_builds_trie_from_turns_of_skewed_conversations(spark):
    turn_counts = {7: 30_000, 8: 25_600, 9: 2}
    turns_df = spark.range(30_000).selectExpr(
        "id AS turn", "'user' AS role", "concat('turn ', id) AS text"
    )
    turns_df = turns_df.withColumn("conv_id", F.explode(F.lit(list(turn_counts))))
    turns_df = turns_df.where(
        F.col("turn") < F.get(F.lit(list(turn_counts.values())), F.col("conv_id") - 7)
    )
    nodes_pdf = (
        PrefixTrie.of_turns(with_turn_position(turns_df))
        .nodes.orderBy("depth")
        .toPandas()
    )
    conv_counts = [
        sum(depth <= n_turns for n_turns in turn_counts.values())
        for depth in range(30_001)
    ]
    saved_tokens = list(accumulate(2 * (n - 1) for n in conv_counts[:0:-1]))[::-1]
    assert list(nodes_pdf.n_convs) == conv_counts and list(nodes_pdf.saved_tokens) == [
        saved_tokens[0],
        *saved_tokens,
    ]
    assert list(nodes_pdf.n_children) == [1] * 30_000 + [0] and set(
        nodes_pdf.n_leaves
    ) == {1}
    assert list(nodes_pdf.parent_id[1:]) == list(nodes_pdf.node_id[:-1])


def test_empty_input_returns_no_nodes(spark):
    assert not collect_trie_nodes(
        PrefixTrie.of_turns(with_turn_position(documents(spark, [], TURNS_SCHEMA)))
    )
