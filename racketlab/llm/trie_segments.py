"""Encode conversations as bounded-size sort keys to handle data skew.

Each conversation is split into segments with a fixed number of turns, so even one holding a third of all turns is
distributed across the cluster. A segment's ``path`` starts with a 128-bit digest of all preceding turns, followed by
one digest per turn. This prefix digest is the sum of the earlier segments' hashes, so a distributed running sum can
compute it without a sequential pass.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from racketlab.llm.staging import Stage
from racketlab.llm.trie_runs import TURN_DIGEST_BYTES
from racketlab.operators.ordered import SkewSafeWindow

TURNS_PER_SEGMENT = 256

# Hashes are summed as four 32-bit limbs, each modulo 2 ** 32.
LIMB_COLUMNS = [f"limb_{idx}" for idx in range(TURN_DIGEST_BYTES // 4)]


def with_turn_position(turns_df: DataFrame) -> DataFrame:
    """Return each row's ``conv_id``, ``role`` and ``text`` with its 1-based ``position`` in the conversation.

    A null ``turn`` sorts first, and a null role or text becomes an empty string. Ties on ``turn`` are broken by role
    and text, and duplicate rows count as separate turns. All rows with a null id form one conversation. Other columns
    are ignored.
    """
    content_cols = (
        F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")
    )
    cleaned_df = turns_df.select(
        F.struct("conv_id").alias("member"), "turn", *content_cols
    )
    # Use the partition id as the last sort key so that large groups of identical rows can also be split into slices.
    keyed_df = cleaned_df.withColumn("source", F.spark_partition_id())
    order_cols = ["turn", "role", "text", "source"]
    numbered = SkewSafeWindow.of(
        keyed_df, ["member"], order_cols, sized_like=cleaned_df
    ).numbered("position")
    return numbered.rows.select("member.conv_id", "position", "role", "text")


def segments(turns_df: DataFrame, stage: Stage, size: int) -> DataFrame:
    """Split the turns of each ``member`` into segments and return one row per segment.

    The input also requires ``conv_id``, ``position``, ``role`` and ``text``. ``base`` is the number of turns before a
    segment and ``n_words`` holds the word count of each of its turns. A full segment has an ``end_id``, which starts
    the next segment's path, and ``goes_on`` indicates whether the member has a next segment.
    """
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    digest = F.left(
        F.sha2(F.concat_ws(":", F.octet_length(role), role, text), 256),
        F.lit(2 * TURN_DIGEST_BYTES),
    )
    summary_cols = F.unhex(digest).alias("digest"), F.regexp_count(
        text, F.lit(r"\S+")
    ).alias("n_words")
    digests_df = stage(
        turns_df.select(
            "member", F.col("conv_id").cast("bigint"), "position", *summary_cols
        )
    )

    is_turn = F.isnotnull("position")
    turn_window = SkewSafeWindow.of(
        digests_df, ["member"], ["position", "digest"], sized_like=digests_df
    )
    depths_df = turn_window.running(sums={"depth": is_turn.cast("int")}).rows
    base = F.expr(f"greatest(depth - 1, 0) DIV {size} * {size} AS base")
    steps = F.sort_array(
        F.collect_list(F.when(is_turn, F.struct("depth", "digest", "n_words")))
    ).alias("steps")
    segments_df = depths_df.groupBy("member", "conv_id", base).agg(steps)
    turn_digests = F.unhex(F.array_join(F.transform("steps.digest", F.hex), "")).alias(
        "own"
    )
    return _prepend_prefix_digest(
        stage(
            segments_df.select(
                "member", "conv_id", "base", turn_digests, "steps.n_words"
            )
        ),
        stage,
        size,
    )


def _prepend_prefix_digest(
    segments_df: DataFrame, stage: Stage, size: int
) -> DataFrame:
    """Build each segment's path by prepending the digest of all preceding turns to its turn digests."""
    is_full = F.size("n_words") == size
    columns = ("member", "conv_id", "base", "n_words")
    is_short_conv = (F.col("base") == 0) & ~is_full
    short_paths_df = segments_df.where(is_short_conv).select(
        *columns,
        F.concat(F.lit(bytes(TURN_DIGEST_BYTES)), "own").alias("path"),
        F.lit(None).cast("binary").alias("end_id"),
        F.lit(False).alias("goes_on"),
    )
    if (long_convs_df := segments_df.where(~is_short_conv)).isEmpty():
        return short_paths_df

    hashes = {
        limb: F.pmod(F.xxhash64(F.lit(limb), "base", "own"), F.lit(2**32))
        for limb in LIMB_COLUMNS
    }
    running_sums = SkewSafeWindow.of(
        long_convs_df, ["member"], ["base"], sized_like=long_convs_df
    ).running(hashes, {"last": F.col("base")})
    long_paths_df = running_sums.rows.select(
        *columns,
        F.concat(
            _digest_from_limb_sums(
                [F.col(limb) - limb_hash for limb, limb_hash in hashes.items()]
            ),
            "own",
        ).alias("path"),
        F.when(is_full, _digest_from_limb_sums(list(map(F.col, LIMB_COLUMNS)))).alias(
            "end_id"
        ),
        (F.col("base") < F.col("last_overall")).alias("goes_on"),
    )
    return short_paths_df.union(stage(long_paths_df))


def _digest_from_limb_sums(sums: list[Column]) -> Column:
    return F.unhex(
        F.format_string("%08x" * len(sums), *(total % 2**32 for total in sums))
    )
