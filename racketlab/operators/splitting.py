"""Splits, folds and sampling. A player's swings are correlated, so splits group by player to prevent leakage."""

from collections.abc import Iterator, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from racketlab.functions.numeric import SEED, literal_at_index, random_sort_key
from racketlab.operators.joins import lookup_join
from racketlab.operators.ordered import SkewSafeWindow, top_k_per_group
from racketlab.operators.profiling import CLASS_COUNT_COLUMNS, class_count_aggregates
from racketlab.schema import CLASSES, LABEL_COLUMN
from racketlab.sources.tables import create_small_dataframe

SPLIT_NAMES = ("train", "test")
HOLDOUT_FRACTION = 0.2
VALIDATION_SEED = 124
N_FOLDS = 5
SUBSAMPLE_SIZE = 2_000


class LeakageError(ValueError):
    """Raised when a player has swings in both the train and test sets."""


def with_random_order(df: DataFrame, key: str, seed: int) -> DataFrame:
    """Add ``draw_no``, the row number in a reproducible random order, and the row count ``draw_no_overall``."""
    return (
        SkewSafeWindow.of(df, [], [random_sort_key(key, seed), key])
        .numbered("draw_no")
        .rows
    )


def sample_players(players: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Add ``is_drawn``, true for exactly ``fraction`` of the distinct players, rounded up."""
    if not 0 < fraction < 1:
        raise ValueError(
            f"the share to hold out must lie between 0 and 1, not {fraction}"
        )
    ratio = Fraction(fraction).limit_denominator(
        1_000_000
    )  # In floating point, a fifth of 15 rounds up to 4.
    is_sampled = (F.col("draw_no") - 1) * ratio.denominator < F.col(
        "draw_no_overall"
    ) * ratio.numerator
    return with_random_order(players, "player_id", seed).select(
        *players.columns, is_sampled.alias("is_drawn")
    )


def hold_out_players(
    swings: DataFrame, test_fraction: float = HOLDOUT_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add ``side``: 'test' for all swings of a random fraction of the players, otherwise 'train'."""
    players = sample_players(swings.select("player_id").distinct(), test_fraction, seed)
    return assign_split(swings, players.where("is_drawn").select("player_id"))


def get_listed_test_players(swings: DataFrame, entries: DataFrame) -> DataFrame:
    """Return players with any swing listed as 'test'. Holding them all out removes leakage from a saved split."""
    test_swing_ids = entries.where("side = 'test'").select("swing_id").distinct()
    return (
        swings.join(test_swing_ids, "swing_id", "left_semi")
        .select("player_id")
        .distinct()
    )


def assign_split(df: DataFrame, test_players: DataFrame) -> DataFrame:
    joined = lookup_join(
        df, test_players.withColumn("side", F.lit("test")), ["player_id"], "left"
    )
    return joined.select(*df.columns, F.coalesce("side", F.lit("train")).alias("side"))


def assert_no_player_leakage(split: DataFrame) -> None:
    n_leaking = find_leaking_players(split).count()
    if n_leaking:
        raise LeakageError(
            f"{n_leaking} players have swings on both sides of the split"
        )


def find_leaking_players(split: DataFrame) -> DataFrame:
    return (
        split.groupBy("player_id")
        .agg(F.count_distinct("side").alias("n_sides"))
        .where("n_sides > 1")
    )


def audit_split_entries(swings: DataFrame, entries: DataFrame) -> DataFrame:
    """Count, per player, the swings that a saved split assigns to train, test, both or neither."""
    flags = entries.groupBy("swing_id").agg(
        *(F.bool_or(F.col("side") == name).alias(name) for name in SPLIT_NAMES)
    )
    in_train, in_test = (F.col(name).eqNullSafe(True) for name in SPLIT_NAMES)
    return (
        swings.join(flags, "swing_id", "left")
        .groupBy("player_id")
        .agg(
            F.count("*").alias("n_swings"),
            F.count_if(in_train).alias("n_train"),
            F.count_if(in_test).alias("n_test"),
            F.count_if(in_train & in_test).alias("n_both"),
            F.count_if(~in_train & ~in_test).alias("n_unlisted"),
        )
        .withColumn("leaks", (F.col("n_train") > 0) & (F.col("n_test") > 0))
    )


def summarise_split_balance(split: DataFrame) -> DataFrame:
    """Return swing, player and class counts for the train and test sets, even if one is empty."""
    player_counts = split.groupBy("player_id", "side").agg(
        F.count("*").alias("n_swings"), *class_count_aggregates()
    )

    def build_summary(split_name: str) -> Column:
        def sum_in_split(value: Column) -> Column:
            return F.zeroifnull(F.sum(F.when(F.col("side") == split_name, value)))

        return F.struct(
            F.lit(split_name).alias("side"),
            sum_in_split(F.col("n_swings")).alias("n_swings"),
            sum_in_split(F.lit(1)).alias("n_players"),
            *(sum_in_split(F.col(name)).alias(name) for name in CLASS_COUNT_COLUMNS),
            (100 * sum_in_split(F.col("n_swings")) / F.sum("n_swings")).alias(
                "pct_swings"
            ),
        )

    return player_counts.agg(
        F.array(*map(build_summary, SPLIT_NAMES)).alias("sides")
    ).select(F.inline("sides"))


def assign_folds(players: DataFrame, n_folds: int = N_FOLDS) -> DataFrame:
    """Add ``fold_no``, ``fold_swings`` and ``fit_swings`` to ``(player_id, n_swings)`` rows.

    Equivalent to greedy assignment: sort players by descending swing count, break ties by id, and assign each to the
    smallest fold. That algorithm is sequential, but players with equal swing counts are assigned round-robin. A
    schedule is therefore computed per distinct swing count (at most sqrt(2N) for N swings), and each player's fold is
    looked up by their index among the players with that count.
    """
    size_window = SkewSafeWindow.of(players, ["n_swings"], ["player_id"])
    loads = [0] * n_folds
    schedule = []
    for size, n_players in sorted(
        size_window.rows.groupBy("n_swings").count().collect(), reverse=True
    ):
        phases = list(_round_robin_schedule(loads, size, n_players))
        schedule.append(
            (size, [{"first": start, "folds": folds} for start, _, folds in phases])
        )
        for _, length, folds in phases:
            for offset, fold in enumerate(folds):
                loads[fold] += size * len(range(offset, length, len(folds)))

    schedule_df = create_small_dataframe(
        players.sparkSession,
        schedule,
        "n_swings bigint, turns array<struct<first: bigint, folds: array<int>>>",
    )
    index = F.col("place") - 1
    phase = F.element_at(F.filter("turns", lambda phase: phase["first"] <= index), -1)
    fold_swings = literal_at_index(loads, "fold_no").cast("bigint")
    return (
        lookup_join(size_window.numbered("place").rows, schedule_df, ["n_swings"])
        .withColumn(
            "fold_no",
            F.get(
                phase["folds"],
                ((index - phase["first"]) % F.size(phase["folds"])).cast("int"),
            ),
        )
        .select(*players.columns, "fold_no", fold_swings.alias("fold_swings"))
        .withColumn("fit_swings", sum(loads) - F.col("fold_swings"))
    )


def _round_robin_schedule(
    loads: Sequence[int], size: int, n_players: int
) -> Iterator[tuple[int, int, list[int]]]:
    """Yield round-robin phases ``(start index, player count, folds)`` for players with ``size`` swings each.

    A fold's level is ``load // size``. Each phase cycles through the lowest folds until they reach the next level.
    """
    levels = sorted({load // size for load in loads})
    start = 0
    for level, next_level in zip(levels, [*levels[1:], None], strict=True):
        folds = sorted(
            (f for f, load in enumerate(loads) if load // size <= level),
            key=lambda f: loads[f] % size,
        )
        length = (
            n_players - start
            if next_level is None
            else min(n_players - start, (next_level - level) * len(folds))
        )
        if length:
            yield start, length, folds
        start += length


def balanced_sample(
    swings: DataFrame, size: int = SUBSAMPLE_SIZE, seed: int = SEED
) -> DataFrame:
    """Sample at most ``size`` swings, numbered per class in ``draw_no``.

    All swings are kept if they fit within ``size``. Otherwise, each class gets an equal quota.
    """
    quota = size if swings.count() <= size else size // len(CLASSES)
    return top_k_per_group(
        swings,
        [LABEL_COLUMN],
        [random_sort_key("swing_id", seed), "swing_id"],
        quota,
        "draw_no",
    )
