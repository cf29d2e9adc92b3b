"""Build a conversation prefix trie to find shared prefixes and count the words saved by reusing them.

1. Split conversations into bounded segments whose paths hold one 128-bit digest per turn (``trie_segments``).
2. Sort the paths globally, with the id as the last sort key so that duplicates spread across tasks without skew.
3. Build a forest for each bounded sorted run using union-find (``trie_runs``). A subtree contained in a single run is
   finalized locally and rolled up into the counts of its ancestors.
4. Merge by aggregation only the nodes that span a run boundary or connect two segments.

The continuation segments of long conversations go through steps 2 and 3 in a preliminary pass. Each of their forests
is reduced to two sums, which are propagated to the preceding segments through one representative member.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, chain, groupby, pairwise
from operator import itemgetter
from typing import Self

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from racketlab.llm.batches import prepare_workers
from racketlab.llm.edit_distance import common_prefix_length
from racketlab.llm.staging import Stage, without_broadcast, staged, workspace
from racketlab.llm.trie_runs import (
    NO_NEIGHBOUR,
    PARTIAL_NODE_SCHEMA,
    TURN_DIGEST_BYTES,
    SortedRun,
    Segment,
    common_prefix_steps,
)
from racketlab.llm.trie_segments import TURNS_PER_SEGMENT, segments
from racketlab.operators.ordered import SkewSafeWindow
from racketlab.runtime import materialise

SUBTREE_SUM_COLUMNS = ("n_leaves", "saved_tokens")
COUNT_COLUMNS = ("n_convs", "n_children", *SUBTREE_SUM_COLUMNS)
ROWS_PER_BATCH = 10_000


@dataclass(frozen=True)
class PrefixTrie:
    """A trie with one node per distinct conversation prefix and a shared root at depth 0.

    ``nodes`` has ``node_id``, ``parent_id``, ``depth``, ``conv_id`` (the smallest member id, for looking up the node's
    turn), ``parent_conv_id``, ``n_convs`` (the member count), ``n_children`` and two subtree sums: ``n_leaves`` and
    ``saved_tokens`` (the words saved by processing each node once for all of its members).
    ``endings`` lists the ``conv_ids`` that end at each ``node_id``, in ascending order and split into bounded rows.

    Texts and conversations may have any length, and a null role or text is treated as empty. A null id counts as a
    member but is never listed. Other columns are ignored. Empty input produces no nodes, not even a root.
    ``segment_turns`` limits the number of turns per row and does not affect the counts.
    """

    nodes: DataFrame
    endings: DataFrame

    @classmethod
    def of_turns(
        cls, turns_df: DataFrame, segment_turns: int = TURNS_PER_SEGMENT
    ) -> Self:
        """Build the trie from rows of ``conv_id``, ``position``, ``role`` and ``text`` (see ``with_turn_position``).

        Positions may have gaps. Ties are broken by turn digest, and each duplicate row counts as a turn. A row with a
        null position is not a turn; it only records that the conversation exists, even if it has no turns.
        """
        member_turns_df = turns_df.select(
            F.struct("conv_id").alias("member"), "conv_id", "position", "role", "text"
        )
        return cls._build(member_turns_df, segment_turns)

    @classmethod
    def of(
        cls, conversations_df: DataFrame, segment_turns: int = TURNS_PER_SEGMENT
    ) -> Self:
        """Build the trie from rows with ``conv_id`` and ``turns``, an array of ``role`` and ``text`` structs.

        Conversations with null or empty ``turns`` end at the root. Each duplicate row counts as a separate member.
        """
        members_df = conversations_df.select(
            "conv_id", "turns", F.monotonically_increasing_id().alias("member")
        )
        turns_df = members_df.select(
            "member", "conv_id", F.posexplode_outer("turns").alias("position", "turn")
        )
        return cls._build(turns_df.select("*", "turn.role", "turn.text"), segment_turns)

    def with_ending_digests(self) -> DataFrame:
        """Return the nodes with ``ends_sha256``, the digest of the sorted, comma-separated ids ending at each node.

        The ids are hashed incrementally, so they need not fit in memory however many duplicates there are.
        """
        ids = (
            F.array_join(F.col("conv_ids").cast("array<string>"), ",")
            .cast("binary")
            .alias("ids")
        )
        sorted_df = self.endings.repartition("node_id").sortWithinPartitions(
            "node_id", F.col("conv_ids")[0]
        )
        digests_df = sorted_df.select("node_id", ids).mapInArrow(
            _compute_node_digests, "node_id binary, ends_sha256 string"
        )
        nodes_df = self.nodes.join(without_broadcast(digests_df), "node_id", "left")
        return nodes_df.fillna({"ends_sha256": hashlib.sha256().hexdigest()})

    @classmethod
    def _build(cls, turns_df: DataFrame, segment_turns: int) -> Self:
        prepare_workers(turns_df.sparkSession)
        with workspace(turns_df.sparkSession, "trie") as stage:
            partial_df = staged(
                _build_partial_tries(
                    _with_descendant_sums(
                        segments(turns_df, stage, segment_turns), stage
                    )
                ),
                "trie-nodes",
            )

        # The root of a continuation segment contributes only n_children; the previous segment counted the rest.
        is_counted = F.isnotnull("parent_id") | (F.col("depth") == 0)
        sum_exprs = (
            F.sum(F.when(is_counted | (name == "n_children"), F.col(name))).alias(name)
            for name in COUNT_COLUMNS
        )
        min_exprs = (
            F.min(name).alias(name)
            for name in ("parent_id", "conv_id", "parent_conv_id")
        )
        merged_df = staged(
            partial_df.where("is_open")
            .groupBy("node_id", "depth")
            .agg(*min_exprs, *sum_exprs),
            "trie-borders",
        )
        closed_df = partial_df.where("NOT is_open")
        parents_df = merged_df.selectExpr("node_id AS parent_id", "conv_id AS owner")
        resolved_df = (
            closed_df.where("has_open_parent")
            .select(*merged_df.columns)
            .union(merged_df)
        )
        resolved_df = resolved_df.join(parents_df, "parent_id", "left")
        resolved_df = resolved_df.withColumn(
            "parent_conv_id", F.coalesce("owner", "parent_conv_id")
        )
        columns = (
            "node_id",
            "parent_id",
            "conv_id",
            "depth",
            "parent_conv_id",
            *COUNT_COLUMNS,
        )
        node_dfs = [closed_df.where("NOT has_open_parent"), resolved_df]
        endings_df = partial_df.where(F.size("conv_ids") > 0).select(
            "node_id", "conv_ids"
        )
        return cls(
            DataFrame.union(*(df.select(*columns) for df in node_dfs)), endings_df
        )


def _with_descendant_sums(segments_df: DataFrame, stage: Stage) -> DataFrame:
    """Add ``SUBTREE_SUM_COLUMNS`` so that summing over a node's members gives its subtree totals in later segments."""
    terminal_df = segments_df.where("NOT goes_on").withColumns(
        dict.fromkeys(SUBTREE_SUM_COLUMNS, F.lit(0).cast("bigint"))
    )
    if (continuations_df := segments_df.where("base > 0")).isEmpty():
        return terminal_df
    roots_df = _build_partial_tries(
        continuations_df.withColumns(dict.fromkeys(SUBTREE_SUM_COLUMNS, F.lit(0)))
    ).where("parent_id IS NULL")
    totals_df = roots_df.groupBy(F.col("node_id").alias("end_id")).agg(
        *(F.sum(name).alias(name) for name in SUBTREE_SUM_COLUMNS)
    )
    representatives_df = (
        segments_df.where("goes_on")
        .groupBy("end_id")
        .agg(F.min("member").alias("member"))
        .join(totals_df, "end_id")
    )
    joined_df = stage(
        segments_df.where("goes_on")
        .join(representatives_df, ["end_id", "member"], "left")
        .withColumn("up", -F.col("base"))
    )
    bottom_up_window = SkewSafeWindow.of(
        joined_df, ["member"], ["up"], sized_like=joined_df
    )
    return terminal_df.union(
        bottom_up_window.running(
            {name: F.zeroifnull(name) for name in SUBTREE_SUM_COLUMNS}
        ).rows.select(*terminal_df.columns)
    )


def _build_partial_tries(segments_df: DataFrame) -> DataFrame:
    """Return ``PARTIAL_NODE_SCHEMA`` rows for all runs. A run is one Arrow batch of a partition of sorted segments."""
    sort_keys = "path", "goes_on", "conv_id"
    paths_df = (
        segments_df.select(*Segment._fields)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    # Range boundaries are sampled, so checkpoint to ensure both consumers see the same partitions.
    paths_df = materialise(paths_df.withColumn("slice_no", F.spark_partition_id()))
    boundary_lengths = _get_boundary_prefix_lengths(paths_df)
    schema = to_arrow_schema(StructType.fromDDL(PARTIAL_NODE_SCHEMA))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        next_prefix_len = None
        for batch, next_batch in pairwise(chain(batches, [None])):
            *fields, partition_ids = batch.to_pydict().values()
            run, (start_prefix_len, end_prefix_len) = (
                list(map(Segment, *fields)),
                boundary_lengths[partition_ids[0]],
            )
            prev_prefix_len = (
                start_prefix_len if next_prefix_len is None else next_prefix_len
            )
            next_prefix_len = (
                end_prefix_len
                if next_batch is None
                else common_prefix_steps(run[-1].path, next_batch["path"][0].as_py())
            )
            for rows in batched(
                SortedRun(run, prev_prefix_len, next_prefix_len).node_shares(),
                ROWS_PER_BATCH,
            ):
                yield pa.record_batch(list(zip(*rows, strict=True)), schema=schema)

    return paths_df.mapInArrow(process_partition, PARTIAL_NODE_SCHEMA)


def _get_boundary_prefix_lengths(paths_df: DataFrame) -> dict[int, tuple[int, int]]:
    """Map each non-empty partition to its common prefix lengths, in steps, with the previous and next partitions."""
    bounds_df = paths_df.groupBy("slice_no").agg(
        F.hex(F.min("path")).alias("first"), F.hex(F.max("path")).alias("last")
    )
    window = Window.orderBy("slice_no")
    bounds_df = bounds_df.withColumn("previous", F.lag("last").over(window))
    prefix_len = (
        common_prefix_length(F.col("previous"), F.col("first"))
        / (2 * TURN_DIGEST_BYTES)
    ).cast("int")
    lengths_df = bounds_df.select(
        "slice_no",
        F.when(F.isnull("previous"), NO_NEIGHBOUR)
        .otherwise(prefix_len)
        .alias("before"),
    )
    lengths_df = lengths_df.withColumn(
        "after", F.lead("before", default=NO_NEIGHBOUR).over(window)
    )
    return {
        partition_id: (before, after)
        for partition_id, before, after in lengths_df.collect()
    }


def _compute_node_digests(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def hash_ids(node_rows: Iterator[tuple[bytes, bytes]]) -> str:
        hasher = hashlib.sha256(next(node_rows)[1])
        for _, ids in node_rows:
            hasher.update(b"," + ids)
        return hasher.hexdigest()

    rows = chain.from_iterable(
        zip(*batch.to_pydict().values(), strict=True) for batch in batches
    )
    digests = (
        (node_id, hash_ids(node_rows))
        for node_id, node_rows in groupby(rows, itemgetter(0))
    )
    for chunk in batched(digests, ROWS_PER_BATCH):
        yield pa.record_batch(
            list(zip(*chunk, strict=True)), names=["node_id", "ends_sha256"]
        )
