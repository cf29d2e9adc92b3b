"""Near-duplicate detection with SimHash and pivot-based candidate filtering.

By the triangle inequality, two fingerprints within Hamming distance ``d`` differ by at most ``d`` in their distance to
any pivot. Pairs that exceed this bound for any pivot are pruned, and the remaining candidates are verified.

Pivot distances concentrate around 32, so they are too skewed to use as partition keys. Work is partitioned by cell
instead: a cell is a bucket of fingerprints that match outside a mask of free bits, and the masks are chosen so that
every near-duplicate pair shares a cell.
"""

import json
from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, count, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from racketlab.llm.batches import map_rows, map_small_groups, find_run_boundaries
from racketlab.llm.components import EDGE_SCHEMA, connected_components, to_star_edges
from racketlab.llm.corpus import document_key, temp_column_name
from racketlab.llm.staging import Stage, without_broadcast, staged, workspace

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2
MAX_CELL_SIZE = 256
HASH_SEED = 42
PIVOTS = np.array(
    [xxhash.xxh64_intdigest(bytes([number])) for number in range(32)], np.uint64
)

ALL_BITS_MASK = -1
CELL_KEYS = ["free_bits", "fixed_part"]


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash as a signed long. A bit is set if over half of the shingles' XXH64 hashes set it.

    A-Z are lowercased and words are split on ASCII whitespace. Text shorter than ``shingle_words`` words forms a single
    shingle. Null or blank text hashes to zero.
    """
    return map_rows(
        partial(_compute_simhash, shingle_words=shingle_words),
        "bigint",
        text.cast("binary"),
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``document``, ``fingerprint``, ``component_id`` and ``is_first`` for each input row.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits, so all blank texts fall in
    one group. ``component_id`` is the smallest id in the connected component, and is null only if all its ids are null.
    ``is_first`` flags that canonical document; duplicate rows get identical results. Other columns are ignored, and
    empty input produces empty output.
    """
    with workspace(docs.sparkSession, "simhash") as stage:
        fingerprints = stage(
            docs.select(
                document_key(),
                simhash(F.col("text"), shingle_words).alias("fingerprint"),
            )
        )
        nulls_last = F.struct(F.isnull("document.doc_id").alias("lacks_id"), "document")
        distinct = stage(
            fingerprints.groupBy("fingerprint").agg(F.min(nulls_last).alias("first"))
        )
        roots = find_fingerprint_components(
            distinct.select("fingerprint"), stage, max_distance
        )
        components = distinct.join(roots, "fingerprint", "left")
        components = stage(
            components.withColumn("root", F.coalesce("root", "fingerprint"))
        )
        canonical_docs = stage(
            components.groupBy("root").agg(F.min("first").document.alias("leader"))
        )
        canonical_lookup = stage(
            components.join(canonical_docs, "root").select("fingerprint", "leader")
        )
        groups = fingerprints.join(canonical_lookup, "fingerprint").select(
            "document.doc_id",
            "document",
            "fingerprint",
            F.col("leader.doc_id").alias("component_id"),
            (F.col("document") == F.col("leader")).alias("is_first"),
        )
        return staged(groups, "near-duplicates")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, the one with the smallest id, preserving all columns."""
    key = temp_column_name()
    canonical = find_near_duplicate_groups(docs, shingle_words, max_distance).where(
        "is_first"
    )
    # Matching the join key types exactly lets the join reuse the deduplication shuffle.
    deduped = docs.withColumn(
        key, document_key().cast(canonical.schema["document"].dataType)
    ).dropDuplicates([key])
    return deduped.join(
        without_broadcast(canonical.select(F.col("document").alias(key))), key, "semi"
    ).drop(key)


def find_fingerprint_components(
    fingerprints: DataFrame,
    stage: Stage,
    max_distance: int = MAX_HAMMING_DISTANCE,
    cell_size: int = MAX_CELL_SIZE,
) -> DataFrame:
    """Return ``fingerprint`` and ``root`` for each distinct fingerprint that is not the smallest in its component.

    Cells with more than ``cell_size`` fingerprints are split repeatedly by fixing more bits. This preserves every edge
    and bounds the comparisons per fingerprint, regardless of the number of near duplicates.
    """
    cell_size = max(
        cell_size, 2**max_distance
    )  # A cell with only max_distance free bits cannot be split.
    members = _explode_into_cells(
        fingerprints, F.lit(ALL_BITS_MASK), [ALL_BITS_MASK], max_distance
    )
    small_cells = []
    while True:
        oversized = stage(
            members.groupBy(*CELL_KEYS).count().where(F.col("count") > cell_size)
        )
        small_cells.append(members.join(oversized, CELL_KEYS, "anti"))
        # Safe to collect: the possible masks depend only on max_distance, and there are at most 1,000 at distance 2.
        masks = [
            row.free_bits for row in oversized.select("free_bits").distinct().collect()
        ]
        if not masks:
            break
        subcells = _explode_into_cells(
            members.join(oversized, CELL_KEYS, "semi"),
            F.col("free_bits"),
            masks,
            max_distance,
        )
        members = stage(subcells.distinct())  # Two oversized cells can share a subcell.
    find_edges = partial(_find_links_within_cells, max_distance=max_distance)
    edges = map_small_groups(
        reduce(DataFrame.unionByName, small_cells), CELL_KEYS, find_edges, EDGE_SCHEMA
    )
    return connected_components(edges, stage).withColumnRenamed("node", "fingerprint")


def _explode_into_cells(
    members: DataFrame, free_bits: Column, masks: list[int], max_distance: int
) -> DataFrame:
    """Explode each member into one row per subcell. Its current ``free_bits`` must be one of ``masks``."""
    submasks_json = json.dumps(
        {mask: _split_bit_mask(mask, max_distance) for mask in masks}
    )
    submasks = F.from_json(F.lit(submasks_json), "map<string, array<bigint>>")[
        free_bits.cast("string")
    ]
    cells = members.select("fingerprint", F.explode(submasks).alias("free_bits"))
    return cells.withColumn(
        "fixed_part", F.col("fingerprint").bitwiseAND(F.bitwise_not("free_bits"))
    )


def _split_bit_mask(free_bits: int, max_distance: int) -> list[int]:
    """Return submasks such that every combination of ``max_distance`` free bits is covered by at least one."""
    bits = np.int64(1) << np.arange(64)
    blocks = [
        int(block.sum())
        for block in np.array_split(bits[bits & free_bits != 0], max_distance + 3)
    ]
    return sorted({sum(subset) for subset in combinations(blocks, max_distance)})


def _find_links_within_cells(
    cells: pa.Table, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Scan each cell by distance to the first pivot, prune pairs with all pivots, verify them, and yield star edges."""
    sizes = np.diff(find_run_boundaries(*(cells[key].to_numpy() for key in CELL_KEYS)))
    fingerprints = cells["fingerprint"].to_numpy().view(np.uint64)
    distances = np.bitwise_count(fingerprints[:, None] ^ PIVOTS).astype(np.int8)
    sort_keys = (
        np.repeat(np.arange(len(sizes)), sizes) * 256 + distances[:, 0]
    )  # The stride prevents cross-cell pairs.
    order = np.argsort(sort_keys)
    fingerprints = fingerprints[order]
    distances = distances[order]
    sort_keys = sort_keys[order]

    edges, rows = [], np.arange(len(fingerprints))
    window_ends = np.searchsorted(sort_keys, sort_keys + max_distance, side="right")
    for offset in count(1):
        rows = rows[rows + offset < window_ends[rows]]
        candidates = rows[
            np.abs(distances[rows] - distances[rows + offset]).max(axis=1)
            <= max_distance
        ]
        pairs = np.stack([fingerprints[candidates], fingerprints[candidates + offset]])
        edges.append(pairs[:, np.bitwise_count(pairs[0] ^ pairs[1]) <= max_distance])
        if not len(rows):
            break
    yield to_star_edges(*np.concatenate(edges, axis=1).astype(np.int64))


def _compute_simhash(text: bytes | None, shingle_words: int) -> int:
    words = (text or b"").lower().split()
    if not words:
        return 0
    shifted = (
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(HASH_SEED)),
        np.uint64,
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])
