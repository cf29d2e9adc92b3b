"""Spark jobs for gradient boosting. Each job handles any number of fits, such as all trials and folds of a search.

One job grows one level of every fit's three trees. Tasks route their rows to the open nodes and emit a partial
aggregate per node: a histogram for a large node, otherwise the raw rows. The partials are shuffled by fit and node,
and only the new splits are collected to the driver. Their number is bounded by ``num_leaves`` regardless of table
size. A level that produces only a few histograms skips this shuffle, and the driver does the final aggregation.

The folds of a trial sample the same rows and features, and mostly choose the same splits. Their partials for a node
are therefore shuffled as one bundle, which stores each row's bins only once.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import batched, chain, groupby
from operator import attrgetter
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from racketlab.functions.arrow import coalesce_batches, chunk_by_bytes, to_numpy
from racketlab.functions.numeric import SEED, splitmix64_hash
from racketlab.functions.probabilities import log_softmax
from racketlab.models.growth import (
    Rows,
    grow_branches,
    histogram_of,
    may_split,
    pruned,
    split_once,
)
from racketlab.models.residuals import N_CLASSES, Block, Residuals
from racketlab.models.row_blocks import PACKED_BYTES, in_blocks, unpacked
from racketlab.models.row_sets import Route, add_leaf_values
from racketlab.models.shards import FAN_IN, MAX_SHARD_ROWS
from racketlab.models.training_table import TrainingTable
from racketlab.models.trees import BRANCH_SCHEMA, Binning, Trees
from racketlab.operators.splitting import N_FOLDS
from racketlab.runtime import (
    RollingCheckpoint,
    parallelism,
    settings,
    repartition_for_compute,
)

ROOT_NODE_IDS = np.arange(N_CLASSES)
BLOCK_BYTES = 128 << 20
ROUNDS_PER_CHECKPOINT = 25
PARTS_PER_BATCH = 64
SHUFFLE_BATCH_BYTES = 4 << 20
GROW_BATCH_BYTES = 512 << 10
MAX_COLLECTED_HISTOGRAMS = 256
# A branch has at most ``num_leaves`` open nodes, so a task can fully grow one from as many rows as it scans
# (12 MB with 39 features).
MAX_TASK_ROWS = MAX_SHARD_ROWS

NODE_SORT_KEYS = [("fit", "ascending"), ("node", "ascending")]
# A level's shuffle files are never reused, so delete them as soon as the job ends.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Python workers sit idle while Spark fills a batch, and the default 64 MB requires repeated buffer reallocation.
SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(1 << 20)}

NODE_PARTIAL_TYPE = pa.struct(
    dict.fromkeys(["fit", "node", "key"], pa.int64())
    | dict.fromkeys(
        ["histogram", "figures", "bins", "statistics", "members"], pa.binary()
    )
)
BUNDLE_ARROW_SCHEMA = pa.schema(
    dict.fromkeys(["fit", "node", "n_rows"], pa.int64())
    | {"bins": pa.binary(), "parts": pa.list_(NODE_PARTIAL_TYPE)}
)
BUNDLE_SCHEMA = from_arrow_schema(BUNDLE_ARROW_SCHEMA)
GROWN_BRANCH_SCHEMA = f"fit bigint, node bigint, figures binary, {BRANCH_SCHEMA}"


class NodePartial(NamedTuple):
    """A partial aggregate for an open node, as serialised arrays: a histogram for a large node, otherwise raw rows.

    Within a bundle, ``bins`` may be replaced by ``members``, a bitmask over the bundle's rows.
    """

    fit: int
    node: int
    key: int
    histogram: bytes = b""
    figures: bytes = b""
    bins: bytes = b""
    statistics: bytes = b""
    members: bytes = b""

    @classmethod
    def total(cls, parts: Iterator[Self]) -> Self:
        fits, nodes, keys, *additive_fields, bins, statistics, _ = zip(
            *parts, strict=True
        )
        sums = (
            sum(map(np.frombuffer, buffers)).tobytes() for buffers in additive_fields
        )
        return cls(
            fits[0], nodes[0], keys[0], *sums, b"".join(bins), b"".join(statistics)
        )

    @property
    def nbytes(self) -> int:
        return (
            len(self.histogram)
            + len(self.bins)
            + len(self.statistics)
            + len(self.members)
        )


class NodeBundle(NamedTuple):
    """One node's partials from fits with identical settings, plus their shared rows. ``fit`` is the first such fit."""

    fit: int
    node: int
    n_rows: int
    bins: bytes
    parts: Sequence[NodePartial]

    def opened(self) -> Iterator[NodePartial]:
        for part in self.parts:
            if part.members:
                is_member = np.unpackbits(
                    np.frombuffer(part.members, np.uint8), count=self.n_rows
                ).view(bool)
                bins = (
                    np.frombuffer(self.bins, np.uint8)
                    .reshape(self.n_rows, -1)
                    .compress(is_member, axis=0)
                )
                part = part._replace(bins=bins.tobytes(), members=b"")
            yield part

    @property
    def nbytes(self) -> int:
        return len(self.bins) + sum(part.nbytes for part in self.parts)


class BoostingStep(NamedTuple):
    """The three trees of a completed round and the leaf values to add to the class scores."""

    trees: Trees
    values: np.ndarray


@dataclass(frozen=True)
class BoostingRound:
    """A fit's three in-progress trees. ``figures`` holds the metrics for the scores at the start of the round."""

    criterion: Residuals
    trees: Trees
    open_nodes: np.ndarray
    figures: np.ndarray | None = None

    @classmethod
    def start(cls, criterion: Residuals) -> Self:
        return cls(
            criterion,
            Trees.leaves(ROOT_NODE_IDS, splitmix64_hash(ROOT_NODE_IDS, SEED)),
            ROOT_NODE_IDS,
        )

    def is_large(self, nodes: np.ndarray, max_task_rows: int) -> np.ndarray:
        return (nodes < N_CLASSES) | (
            self.criterion.size(self.trees.totals[nodes].T) > max_task_rows
        )

    def parts(
        self,
        fit: int,
        label: int,
        bag: Rows,
        leaf_ids: np.ndarray,
        metrics: bytes,
        max_task_rows: int,
    ) -> Iterator[tuple[NodePartial, np.ndarray]]:
        """Yield the bagged rows' partials for the open nodes of a class's tree, each with the row indices it needs.

        The metrics are attached to the first root's partial.
        """
        nodes = self.open_nodes[self.trees.tree[self.open_nodes] == label]
        for node, is_large in zip(
            nodes.tolist(), self.is_large(nodes, max_task_rows), strict=True
        ):
            id_fields = (fit, node, int(self.trees.key[node]))
            row_indices = np.flatnonzero(leaf_ids == node)
            if is_large:
                histogram = histogram_of(
                    self.criterion, bag.take(row_indices)
                ).tobytes()
                yield NodePartial(
                    *id_fields, histogram, metrics if node == 0 else b""
                ), row_indices[:0]
            elif len(row_indices):
                yield NodePartial(
                    *id_fields,
                    statistics=bag.statistics.take(row_indices, axis=0).tobytes(),
                ), row_indices

    def grown(self, branches: pa.Table, max_task_rows: int) -> Self:
        """Return the round with a branch attached to each open node. Only children of large nodes can be open next."""
        nodes = to_numpy(branches["node"])
        trees = self.trees.grafted(nodes, Trees.of_branches(branches))
        split_nodes = nodes[
            self.is_large(nodes, max_task_rows) & (trees.left[nodes] != nodes)
        ]
        children = (trees.left[split_nodes, None] + [0, 1]).ravel()
        open_nodes = (
            children[may_split(self.criterion, trees, children)]
            if len(children)
            else children
        )
        metrics = (
            np.frombuffer(branches["figures"][0].as_py())
            if nodes[0] == 0
            else self.figures
        )
        return BoostingRound(self.criterion, trees, open_nodes, metrics)

    def step(self) -> BoostingStep:
        trees = pruned(self.trees, self.criterion.max_leaves)
        trees = replace(
            trees,
            feature=self.criterion.features[trees.tree, trees.feature].astype(np.int32),
        )
        return BoostingStep(trees, self.criterion.settings.leaf_values(trees))


@dataclass(frozen=True)
class ScoreLayout:
    """Each fit's index into a block's ``scores``, and the boosting steps not yet applied to those stored scores."""

    binning: Binning
    places: Mapping[int, int]
    steps: Mapping[int, Sequence[BoostingStep]]

    def read(self, rows: pa.Table) -> tuple[Block, Callable[[int], np.ndarray]]:
        """Return the rows unpacked into one block, and a function computing a fit's current scores by class and row."""
        block, stored_scores = self._stored(rows)
        bins_by_feature = np.ascontiguousarray(block.bins.T)

        def compute_scores(fit: int) -> np.ndarray:
            scores = np.ascontiguousarray(
                np.hstack([chunk[self.places[fit]] for chunk in stored_scores])
            )
            for trees, leaf_values in self.steps[fit]:
                scores += leaf_values.take(
                    trees.leaves_of(block.bins, ROOT_NODE_IDS, bins_by_feature)
                )
            return scores

        return block, compute_scores

    def rewrite(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_features = len(self.binning.features)
        routes = [
            [Route.of(*step, n_features) for step in steps]
            for steps in self.steps.values()
        ]
        for rows in (
            batch.slice(index, 1) for batch in batches for index in range(len(batch))
        ):
            block, [stored_scores] = self._stored(pa.table(rows))
            scores = stored_scores.take(
                [self.places[fit] for fit in self.steps], axis=0
            )
            add_leaf_values(scores, routes, block.bins, self.binning.n_bins)
            yield rows.drop_columns("scores").append_column(
                "scores", pa.array([scores.tobytes()])
            )

    def _stored(self, rows: pa.Table) -> tuple[Block, list[np.ndarray]]:
        columns = unpacked(rows.drop_columns("scores"), len(self.binning.features))
        block = Block(
            splitmix64_hash(columns["swing_id"], SEED),
            columns["label"],
            columns["fold_no"],
            columns["bins"],
        )
        shape = len(self.places), N_CLASSES
        return block, [
            np.broadcast_to(
                np.frombuffer(scores.as_buffer()).reshape(*shape, -1),
                (*shape, ids.as_buffer().size // 8),
            )
            for ids, scores in zip(rows["swing_id"], rows["scores"], strict=True)
        ]


@dataclass(frozen=True)
class ScoredTable:
    """The training table packed by ``in_blocks``. A block's ``scores`` are raw doubles by active fit, class and row."""

    table: TrainingTable
    frame: DataFrame
    layout: ScoreLayout

    @classmethod
    def start(cls, table: TrainingTable, priors: np.ndarray) -> Self:
        """Initialise every row's scores to ``priors``, indexed by fit and class."""
        fits = range(len(priors))
        layout = ScoreLayout(
            table.binning, dict(enumerate(fits)), dict.fromkeys(fits, ())
        )
        blocks = in_blocks(table.frame, max(1, PACKED_BYTES // priors.nbytes))
        return cls(table, blocks.withColumn("scores", F.lit(priors.tobytes())), layout)

    def grow_level(
        self, rounds: Mapping[int, BoostingRound]
    ) -> dict[int, BoostingRound]:
        """Grow all open nodes in a single scan and return the updated rounds, keyed by fit."""
        spark = self.frame.sparkSession
        n_partitions = self.table.n_partitions
        max_task_rows = self.table.task_bound(MAX_TASK_ROWS)
        grow = partial(
            _grow_branch_batches,
            {fit: round_.criterion for fit, round_ in rounds.items()},
        )
        bundles = self.frame.mapInArrow(
            partial(_scan, self.layout, rounds, max_task_rows), BUNDLE_SCHEMA
        )
        bundles = _tree_reduce_bundles(bundles, n_partitions)
        is_large = np.concatenate(
            [
                round_.is_large(round_.open_nodes, max_task_rows)
                for round_ in rounds.values()
            ]
        )
        if (
            is_large.all()
            and len(is_large) * min(n_partitions, FAN_IN) <= MAX_COLLECTED_HISTOGRAMS
        ):
            with settings(spark, SMALL_ARROW_BATCH_CONF):
                branches = pa.Table.from_batches(
                    grow(bundles.toArrow().sort_by(NODE_SORT_KEYS).to_batches())
                )
        else:
            with settings(spark, SMALL_ARROW_BATCH_CONF | SHUFFLE_CLEANUP_CONF):
                shuffled = bundles.repartitionById(
                    min(len(is_large), parallelism(spark)),
                    _round_robin_partition_key(rounds),
                )
                branches = (
                    shuffled.sortWithinPartitions("fit", "node")
                    .mapInArrow(grow, GROWN_BRANCH_SCHEMA)
                    .toArrow()
                )
        branches = branches.sort_by(NODE_SORT_KEYS)
        fits, starts, sizes = np.unique(
            to_numpy(branches["fit"]), return_index=True, return_counts=True
        )
        spans = zip(fits.tolist(), starts, sizes, strict=True)
        return {
            fit: rounds[fit].grown(branches.slice(start, size), max_task_rows)
            for fit, start, size in spans
        }

    def after(
        self,
        steps: Mapping[int, BoostingStep],
        n_scans: int,
        checkpoint: RollingCheckpoint,
    ) -> Self:
        """Return the updated table for the fits in ``steps``, after a round that took ``n_scans`` scans.

        Every scan replays the pending steps, so rounds with more scans trigger a checkpoint sooner.
        Checkpointing releases the previously stored scores, so this instance must not be scanned again.
        """
        layout = replace(
            self.layout,
            steps={fit: (*self.layout.steps[fit], step) for fit, step in steps.items()},
        )
        if n_scans * sum(map(len, layout.steps.values())) < ROUNDS_PER_CHECKPOINT:
            return replace(self, layout=layout)
        with settings(self.frame.sparkSession, SMALL_ARROW_BATCH_CONF):
            df = checkpoint.store(
                self.frame.mapInArrow(layout.rewrite, self.frame.schema.toNullable())
            )
        fit_indices = {fit: index for index, fit in enumerate(steps)}
        return replace(
            self,
            frame=df,
            layout=replace(layout, places=fit_indices, steps=dict.fromkeys(steps, ())),
        )


def _round_robin_partition_key(rounds: Mapping[int, BoostingRound]) -> Column:
    """Build a partition key that assigns open nodes to tasks round-robin, largest first.

    Hash partitioning could put the few large nodes in the same partition. The folds of a trial have identical
    settings and share a key, so that one task can grow their nodes together.
    """
    node_sizes = Counter()
    for fit, round_ in rounds.items():
        for node in round_.open_nodes.tolist():
            node_sizes[fit // N_FOLDS << 32 | node] += round_.criterion.size(
                round_.trees.totals[node]
            )
    sorted_keys_sql = ", ".join(f"{key}L" for key, _ in node_sizes.most_common())
    return F.expr(
        f"int(array_position(array({sorted_keys_sql}), shiftleft(fit DIV {N_FOLDS}, 32) | node))"
    )


def _scan(
    layout: ScoreLayout,
    rounds: Mapping[int, BoostingRound],
    max_task_rows: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    fits_by_trial = groupby(
        rounds, lambda fit: (fit // N_FOLDS, rounds[fit].criterion.settings)
    )
    trials = [{fit: rounds[fit] for fit in fits} for _, fits in fits_by_trial]
    for rows in coalesce_batches(batches, BLOCK_BYTES):
        block, compute_scores = layout.read(rows)
        yield from _to_record_batches(
            chain.from_iterable(
                _build_block_bundles(trial, block, compute_scores, max_task_rows)
                for trial in trials
            )
        )


def _build_block_bundles(
    rounds: Mapping[int, BoostingRound],
    block: Block,
    compute_scores: Callable[[int], np.ndarray],
    max_task_rows: int,
) -> Iterator[NodeBundle]:
    """Yield a block's bundles for the open nodes of fits that differ only in their held-out fold."""
    first_fit = min(rounds)
    statistics = {}
    metrics = {}
    shared_criterion = rounds[first_fit].criterion
    bag = shared_criterion.bag(block)
    labels = block.label[bag]
    folds = block.fold_no[bag]
    columns = block.bins.take(bag, axis=0).T.copy()
    for fit, round_ in rounds.items():
        log_proba = log_softmax(compute_scores(fit), axis=0)
        statistics[fit] = shared_criterion.statistics(
            labels, log_proba.take(bag, axis=1)
        )
        metrics[fit] = (
            round_.criterion.figures(block, log_proba).tobytes()
            if round_.figures is None
            else b""
        )

    for label, features in enumerate(shared_criterion.features):
        bins_by_feature, parts_by_node = columns.take(features, axis=0), defaultdict(
            list
        )
        bins = bins_by_feature.T.copy()
        for fit, round_ in rounds.items():
            [leaf_ids] = round_.trees.leaves_of(
                bins, ROOT_NODE_IDS[[label]], bins_by_feature
            )
            leaf_ids[folds == round_.criterion.held_out_fold] = -1
            rows = Rows(bins, statistics[fit][label])
            for part, row_indices in round_.parts(
                fit, label, rows, leaf_ids, metrics[fit], max_task_rows
            ):
                parts_by_node[part.node].append((part, row_indices))
        yield from (
            _pack_bundle(first_fit, bins, *zip(*group, strict=True))
            for group in parts_by_node.values()
        )


def _pack_bundle(
    fit: int,
    bins: np.ndarray,
    parts: Sequence[NodePartial],
    row_indices: Sequence[np.ndarray],
) -> NodeBundle:
    """Bundle the partials with the rows of ``bins`` that at least one of them references in ``row_indices``."""
    is_member = np.zeros((len(parts), len(bins)), bool)
    for mask, indices in zip(is_member, row_indices, strict=True):
        mask[indices] = True
    used_rows = np.flatnonzero(is_member.any(axis=0))
    parts = [
        (
            part._replace(members=np.packbits(mask.take(used_rows)).tobytes())
            if part.statistics
            else part
        )
        for part, mask in zip(parts, is_member, strict=True)
    ]
    return NodeBundle(
        fit,
        parts[0].node,
        len(used_rows),
        bins.take(used_rows, axis=0).tobytes(),
        parts,
    )


def _tree_reduce_bundles(bundles: DataFrame, n_sources: int) -> DataFrame:
    """Tree-reduce each node's partials with salted keys until at most ``FAN_IN`` sources remain per node."""
    while n_sources > FAN_IN:
        n_sources = math.ceil(n_sources / FAN_IN)
        salted = repartition_for_compute(
            bundles.withColumn("salt", F.spark_partition_id() % n_sources),
            "fit",
            "node",
            "salt",
        )
        sorted_bundles = salted.drop("salt").sortWithinPartitions("fit", "node")
        bundles = sorted_bundles.mapInArrow(
            lambda batches: _to_record_batches(_merge_bundles(batches)), BUNDLE_SCHEMA
        )
    return bundles


def _merge_bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[NodeBundle]:
    """Yield one bundle per trial and node, with one merged partial per fit. Input must be sorted by fit and node."""
    rows = (
        row
        for batch in batches
        for index in range(len(batch))
        for row in batch.slice(index, 1).to_pylist()
    )
    bundles = (
        NodeBundle(**row | {"parts": [NodePartial(**part) for part in row["parts"]]})
        for row in rows
    )
    for key, group in groupby(bundles, attrgetter("fit", "node")):
        parts = sorted(
            chain.from_iterable(map(NodeBundle.opened, group)), key=attrgetter("fit")
        )
        yield NodeBundle(
            *key,
            0,
            b"",
            [
                NodePartial.total(fit_parts)
                for _, fit_parts in groupby(parts, attrgetter("fit"))
            ],
        )


def _to_record_batches(bundles: Iterator[NodeBundle]) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_by_bytes(bundles, SHUFFLE_BATCH_BYTES):
        yield pa.record_batch(
            list(zip(*chunk, strict=True)), schema=BUNDLE_ARROW_SCHEMA
        )


def _grow_branch_batches(
    criteria: Mapping[int, Residuals], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    merged_parts = (part for bundle in _merge_bundles(batches) for part in bundle.parts)
    groups = groupby(
        merged_parts, lambda part: (criteria[part.fit].settings, bool(part.histogram))
    )
    part_chunks = chain.from_iterable(
        chunk_by_bytes(group, GROW_BATCH_BYTES) for _, group in groups
    )
    branch_rows = (
        (part.fit, part.node, part.figures, branch)
        for parts in part_chunks
        for part, branch in zip(
            parts,
            _grow_node_branches(criteria[parts[0].fit], parts).separated(),
            strict=True,
        )
    )
    for chunk in batched(branch_rows, PARTS_PER_BATCH):
        fits, nodes, metrics, branches = zip(*chunk, strict=True)
        yield pa.record_batch(
            {"fit": fits, "node": nodes, "figures": metrics}
            | Trees.as_branches(branches)
        )


def _grow_node_branches(criterion: Residuals, parts: Sequence[NodePartial]) -> Trees:
    """Grow one branch per fully merged partial. The nodes must be either all large or all small."""
    _, _, keys, histograms, _, bins, statistics, _ = zip(*parts, strict=True)
    if histograms[0]:
        sums = np.stack(
            [
                np.frombuffer(buffer).reshape(3, -1, criterion.n_bins)
                for buffer in histograms
            ],
            axis=1,
        )
        return split_once(criterion, sums, keys)
    statistics = [
        np.frombuffer(buffer, np.int32).reshape(-1, 2) for buffer in statistics
    ]
    node_indices = np.repeat(np.arange(len(parts)), list(map(len, statistics)))
    rows = Rows(
        np.frombuffer(b"".join(bins), np.uint8).reshape(len(node_indices), -1),
        np.concatenate(statistics),
    )
    return grow_branches(criterion, rows, node_indices, keys)
