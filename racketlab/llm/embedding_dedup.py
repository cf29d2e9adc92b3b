"""Find groups of near-duplicate embeddings using a pivot-permutation index.

1. Deduplicate identical vectors within a label into one point, represented by its nearest pivots (``pivots``).
2. In dense regions, group the points within half the maximum angle of a centre point into a clique. The triangle
   inequality guarantees that they are all linked, so their pairs are counted without being compared.
3. Use inverted pivot lists to retrieve candidate pairs that share enough pivots (``pivot_lists``).
4. Join the vectors only to points that have a candidate, and verify cosine similarity in double precision.
   Each tile emits a link count and a single edge per point instead of every pair.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from racketlab.functions.arrow import to_numpy
from racketlab.llm.batches import map_batches, map_small_groups, find_run_boundaries
from racketlab.llm.components import connected_components, to_star_edges
from racketlab.llm.pivot_lists import (
    MIN_SHARED_PIVOTS,
    TILE_KEYS,
    last_pivot,
    assign_tiles,
)
from racketlab.llm.pivots import N_PIVOTS, Pivots, count_shared_pivots
from racketlab.llm.staging import Stage, without_broadcast, staged, workspace
from racketlab.llm.vectors import normalize_rows

COSINE_THRESHOLD = 0.98
BLOCK_SIZE = 512
N_PROBED_CELLS = 3
ROUNDING_MARGIN = 1e-12


def find_near_duplicate_vectors(
    df: DataFrame,
    threshold: float = COSINE_THRESHOLD,
    n_pivots: int = N_PIVOTS,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.

    Rows with the same ``label`` are linked if the index pairs them and the cosine similarity of their ``embedding`` is
    at least ``threshold``. There are no false positives. Recall exceeds 99% at a similarity of 0.98 and is higher for
    closer pairs; a much lower threshold needs fewer pivots. ``n_links`` counts the other rows linked directly,
    ``component_id`` is the smallest id in the connected component, and ``kept`` flags the rows with that id.

    Rows with a null label are never linked, nor are vectors that are null, empty or zero or have a null or non-finite
    entry. Vectors may have any dimension, but only those of equal dimension are compared. Duplicate rows are linked to
    each other and get identical results. A null id is kept only if its component has no other id. Other columns are
    ignored, and empty input produces empty output. ``block_size`` limits the number of points compared at once.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be a cosine above 0")
    with workspace(df.sparkSession, "embedding-dedup") as stage:
        deduplicated = df.where("label IS NOT NULL").groupBy("label", "embedding")
        deduplicated = deduplicated.agg(
            F.count("*").alias("copies"), F.min("vec_id").alias("first_id")
        )
        points_df = stage(
            deduplicated.withColumns(
                {"point": F.monotonically_increasing_id(), "content": _content_hash()}
            )
        )
        permutation = (
            Pivots.fit(points_df, n_pivots)
            .permutation(F.col("embedding"))
            .alias("permutation")
        )
        index_df = points_df.select(
            "point", "copies", "label", F.size("embedding").alias("length"), permutation
        )
        index_df, vectors_df = stage(
            index_df.where("permutation IS NOT NULL")
        ), points_df.select("point", "embedding")
        index_df = _with_cliques(index_df, vectors_df, stage, threshold, block_size)

        tiled_df = assign_tiles(index_df, stage, block_size)
        candidates_df = map_small_groups(
            tiled_df,
            TILE_KEYS,
            _filter_candidate_rows,
            tiled_df.schema.toNullable().toDDL(),
        )
        verified_df = map_small_groups(
            candidates_df.join(without_broadcast(vectors_df), "point"),
            TILE_KEYS,
            partial(_verify_candidate_pairs, threshold=threshold),
            "point bigint, n_links bigint, partner bigint",
        )
        components_df = _assign_components(
            stage(verified_df.union(_infer_implicit_links(index_df))), points_df, stage
        )

    component_id = F.coalesce("component_id", "vec_id")
    return (
        df.select("vec_id", _content_hash().alias("content"))
        .join(without_broadcast(components_df), "content", "left")
        .select(
            "vec_id",
            F.zeroifnull("n_links").alias("n_links"),
            component_id.alias("component_id"),
        )
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )


def _content_hash() -> Column:
    """Return a 128-bit hash of the label and vector. The length is included because hashing skips null entries."""
    return F.struct(
        *(
            F.xxhash64(F.lit(half), "label", F.size("embedding"), "embedding").alias(
                half
            )
            for half in ("high", "low")
        )
    )


def _with_cliques(
    index_df: DataFrame,
    vectors_df: DataFrame,
    stage: Stage,
    threshold: float,
    block_size: int,
) -> DataFrame:
    """Add ``clique``: the id of a centre point within half the maximum angle, or null if there is none.

    A cell holds the points with the same nearest pivot, and one centre is sampled from each dense cell. A dense
    cluster may span several cells, so the matching centre of the largest cell is chosen.
    """
    cell_keys = ["label", "length", "pivot"]
    sample_hash = F.xxhash64("permutation", "point")
    cells = index_df.withColumn("pivot", F.col("permutation")[0]).groupBy(*cell_keys)
    cells = cells.agg(
        F.count("*").alias("n"), F.min_by("point", sample_hash).alias("point")
    )
    if (dense_cells_df := stage(cells.where(F.col("n") > block_size // 2))).isEmpty():
        return index_df.withColumn("clique", F.lit(None).cast("bigint"))

    centres_df = stage(
        dense_cells_df.join(vectors_df, "point").withColumnsRenamed(
            {"point": "clique", "embedding": "centre"}
        )
    )
    probes_df = index_df.select(
        "point",
        "label",
        "length",
        F.explode(F.slice("permutation", 1, N_PROBED_CELLS)).alias("pivot"),
    )
    candidates_df = probes_df.join(centres_df.drop("centre"), cell_keys).join(
        without_broadcast(vectors_df), "point"
    )
    candidates_df = candidates_df.join(centres_df.select("clique", "centre"), "clique")
    similarity = map_batches(
        _cosine_similarities, "double", F.col("embedding"), F.col("centre")
    )
    matches_df = candidates_df.where(
        similarity >= math.sqrt((1 + threshold) / 2) + ROUNDING_MARGIN
    )
    cliques_df = matches_df.groupBy("point").agg(
        F.max(F.struct("n", "clique")).clique.alias("clique")
    )
    return stage(index_df.join(without_broadcast(cliques_df), "point", "left"))


def _infer_implicit_links(index_df: DataFrame) -> DataFrame:
    """Return the links that need no comparison: those between exact duplicates and those within a clique."""
    members_df = index_df.where("clique IS NOT NULL")
    sizes_df = members_df.groupBy("clique").agg(F.sum("copies").alias("n"))
    duplicates_df = index_df.where("clique IS NULL AND copies > 1").selectExpr(
        "point", "copies - 1", "point AS partner"
    )
    return duplicates_df.union(
        members_df.join(sizes_df, "clique").selectExpr("point", "n - 1", "clique")
    )


def _assign_components(
    links_df: DataFrame, points_df: DataFrame, stage: Stage
) -> DataFrame:
    """Return ``n_links`` and ``component_id`` for each linked point, keyed by its ``content`` hash."""
    endpoints = "point", "partner"
    edges_df = links_df.where("point != partner").select(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("parent")
    )
    roots_df = connected_components(edges_df, stage).withColumnRenamed("node", "point")
    linked_df = (
        links_df.groupBy("point")
        .agg(F.sum("n_links").alias("n_links"))
        .join(without_broadcast(roots_df), "point", "left")
    )
    linked_df = linked_df.join(
        without_broadcast(points_df.select("point", "content", "first_id")), "point"
    )
    linked_df = stage(linked_df.withColumn("root", F.coalesce("root", "point")))
    component_ids_df = stage(
        linked_df.groupBy("root").agg(F.min("first_id").alias("component_id"))
    )
    return staged(
        linked_df.join(component_ids_df, "root").select(
            "content", "n_links", "component_id"
        ),
        "vector-groups",
    )


def _cosine_similarities(one: pa.ListArray, other: pa.ListArray) -> pa.Array:
    lengths = one.value_lengths().to_numpy()
    similarities = np.empty(len(one))
    for length in np.unique(lengths):
        left, right = (
            normalize_rows(to_numpy(side.filter(lengths == length)))
            for side in (one, other)
        )
        similarities[lengths == length] = (left * right).sum(axis=1)
    return pa.array(similarities)


def _generate_candidate_pairs(
    table: pa.Table,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the left row indices, right row indices and candidate pair mask for each tile that has candidates."""
    permutations, sides, points = (
        to_numpy(table[name]) for name in ("permutation", "side", "point")
    )
    depths = to_numpy(table["depth"])
    pivots = to_numpy(table["pivots"])
    cliques = to_numpy(table["clique"].fill_null(-1))
    cliques = np.where(cliques < 0, ~points, cliques)
    for start, stop in pairwise(
        find_run_boundaries(*(to_numpy(table[key]) for key in TILE_KEYS)).tolist()
    ):
        left = right = np.arange(start, stop)
        if has_two_sides := sides[start] > 0:
            left, right = left[sides[start:stop] == 1], left[sides[start:stop] == 2]
        if stop - start < 2 or not (len(left) and len(right)):
            continue
        n_shared_early, n_shared = count_shared_pivots(
            permutations[left], permutations[right], last_pivot(pivots[start])
        )
        is_candidate = (
            (n_shared >= MIN_SHARED_PIVOTS)
            & (n_shared_early == depths[start])
            & (cliques[left, None] != cliques[right])
        )
        if is_candidate.any():
            yield left, right, is_candidate if has_two_sides else np.triu(is_candidate)


def _filter_candidate_rows(table: pa.Table) -> Iterator[list[pa.Array]]:
    has_candidate = np.zeros(len(table), bool)
    for left, right, is_candidate in _generate_candidate_pairs(table):
        has_candidate[left[is_candidate.any(axis=1)]] = has_candidate[
            right[is_candidate.any(axis=0)]
        ] = True
    yield [column.combine_chunks() for column in table.filter(has_candidate).columns]


def _verify_candidate_pairs(
    table: pa.Table, threshold: float
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each linked point with its link count in the tile and a ``partner`` that keeps its component connected."""
    points = to_numpy(table["point"])
    row_counts = to_numpy(table["copies"])
    vectors = table["embedding"].combine_chunks()
    n_links = np.zeros(len(table), np.int64)
    partners = points.copy()
    for left, right, is_candidate in _generate_candidate_pairs(table):
        left_vectors, right_vectors = (
            normalize_rows(to_numpy(vectors.take(side))) for side in (left, right)
        )
        is_link = is_candidate & (left_vectors @ right_vectors.T >= threshold)
        n_links[left] += is_link @ row_counts[right]
        n_links[right] += row_counts[left] @ is_link
        left_matches, right_matches = np.nonzero(is_link)
        leaves, hubs = to_star_edges(left[left_matches], right[right_matches])
        partners[leaves] = points[hubs]
    yield points[n_links > 0], n_links[n_links > 0], partners[n_links > 0]
