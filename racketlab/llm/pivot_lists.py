"""Partition pivot posting lists into tiles of bounded size. Only ids and pivot indices are shuffled, never vectors.

Two points are a candidate pair if they share ``MIN_SHARED_PIVOTS`` of their nearest pivots. The lowest shared pivot
cannot be among either point's highest few, so each point is indexed only under its remaining pivots (prefix filtering),
and each pair belongs to just the list of that lowest pivot. An oversized list is split by the next shared pivot while
this lowers the cost, and lists that remain oversized are split into blocks that are compared pairwise. Neither step
drops or duplicates a candidate pair.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from racketlab.llm.pivots import N_NEAREST_PIVOTS, PIVOT_BITS
from racketlab.llm.staging import Stage

MIN_SHARED_PIVOTS = 4

# A posting list holds points with the same label and length that share the ``depth`` pivots bit-packed in ``pivots``.
POSTING_LIST_KEYS = ["label", "length", "depth", "pivots"]
TILE_KEYS = [*POSTING_LIST_KEYS, "tile"]


def assign_tiles(index: DataFrame, stage: Stage, block_size: int) -> DataFrame:
    """Return each row of ``index`` once per tile it belongs to, with its ``TILE_KEYS`` and ``side``.

    Side 1 is compared with side 2, and side 0 with itself. Rows need ``point``, ``label``, ``length``, ``permutation``
    and ``clique``. Points in a clique are already known to be linked, so blocks of the same clique are never compared.
    """
    initial_columns = {
        "depth": F.lit(0),
        "pivots": F.lit(0).cast("bigint"),
        "place": F.lit(-1),
    }
    entries = _with_next_pivot(index.withColumns(initial_columns))
    tile_dfs = []
    for depth in range(1, MIN_SHARED_PIVOTS + 1):
        oversized = stage(
            _estimate_list_costs(entries, POSTING_LIST_KEYS, block_size).where(
                F.col("n") > block_size
            )
        )
        tile_dfs.append(
            entries.join(oversized, POSTING_LIST_KEYS, "anti").withColumns(
                {"tile": F.lit(-1), "side": F.lit(0)}
            )
        )
        if oversized.isEmpty():
            break
        entries = stage(entries.join(oversized, POSTING_LIST_KEYS, "semi"))
        lists_to_split = (
            stage(_select_lists_to_split(entries, oversized, block_size))
            if depth < MIN_SHARED_PIVOTS
            else oversized.limit(0)
        )
        tile_dfs.append(
            _assign_block_pairs(
                entries.join(lists_to_split, POSTING_LIST_KEYS, "anti"),
                stage,
                block_size,
            )
        )
        if lists_to_split.isEmpty():
            break
        entries = _with_next_pivot(
            entries.join(lists_to_split, POSTING_LIST_KEYS, "semi")
        )
    return reduce(DataFrame.unionByName, tile_dfs).drop("place")


def last_pivot(packed_pivots: int) -> int:
    return packed_pivots % 2**PIVOT_BITS


def _with_next_pivot(entries: DataFrame) -> DataFrame:
    """Extend each entry's key with every higher pivot that leaves enough pivots to reach ``MIN_SHARED_PIVOTS``."""
    positions = F.sequence(
        F.col("place") + 1, F.col("depth") + (N_NEAREST_PIVOTS - MIN_SHARED_PIVOTS)
    )
    pivots = F.shiftleft("pivots", PIVOT_BITS) + F.get(
        F.sort_array("permutation"), "place"
    )
    return entries.withColumn("place", F.explode(positions)).withColumns(
        {"pivots": pivots, "depth": F.col("depth") + 1}
    )


def _estimate_list_costs(
    entries: DataFrame, keys: list[str], block_size: int
) -> DataFrame:
    """Return each list's size ``n`` and ``cost``: the pairs not within a clique, plus ``block_size`` per entry."""
    clique_sizes = entries.groupBy(*keys, "clique").count()
    n = F.sum("count")
    clique_pairs = F.zeroifnull(F.sum(F.when(F.isnotnull("clique"), F.pow("count", 2))))
    return clique_sizes.groupBy(*keys).agg(
        n.alias("n"), (F.pow(n, 2) - clique_pairs + block_size * n).alias("cost")
    )


def _select_lists_to_split(
    entries: DataFrame, oversized: DataFrame, block_size: int
) -> DataFrame:
    sublists = _estimate_list_costs(
        _with_next_pivot(entries), POSTING_LIST_KEYS, block_size
    )
    sublists = sublists.withColumns(
        {"pivots": F.shiftright("pivots", PIVOT_BITS), "depth": F.col("depth") - 1}
    )
    split_costs = sublists.groupBy(*POSTING_LIST_KEYS).agg(
        F.sum("cost").alias("cost_of_parts")
    )
    return oversized.join(split_costs, POSTING_LIST_KEYS).where("cost_of_parts < cost")


def _assign_block_pairs(entries: DataFrame, stage: Stage, block_size: int) -> DataFrame:
    entries = entries.withColumn("kind", F.coalesce("clique", F.lit(-1)))
    block_counts = stage(
        entries.groupBy(*POSTING_LIST_KEYS, "kind").agg(
            F.ceil(F.count("*") / block_size).alias("n_blocks")
        )
    )
    blocks = block_counts.select(
        *POSTING_LIST_KEYS,
        "kind",
        F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)).alias("block")
    )
    left, right = (
        blocks.select(*POSTING_LIST_KEYS, F.struct("kind", "block").alias(name))
        for name in ("one", "other")
    )
    pairs = left.join(right, POSTING_LIST_KEYS).where(
        "one <= other AND (one.kind != other.kind OR one.kind = -1)"
    )
    pairs = stage(pairs.withColumn("tile", F.monotonically_increasing_id()))
    sides = pairs.selectExpr(
        *TILE_KEYS,
        "explode(IF(one = other, map(0, one), map(1, one, 2, other))) AS (side, place)"
    )
    bucketed = entries.join(block_counts, [*POSTING_LIST_KEYS, "kind"]).withColumn(
        "block", F.pmod(F.xxhash64("point"), "n_blocks")
    )
    tile_entries = bucketed.join(
        sides.select(*TILE_KEYS, "side", "place.*"),
        [*POSTING_LIST_KEYS, "kind", "block"],
    )
    return tile_entries.drop("kind", "block", "n_blocks")
