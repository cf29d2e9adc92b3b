"""Bootstrap confidence intervals for test metrics, resampling either swings or whole players."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from racketlab.functions import confusion
from racketlab.functions.arrow import map_vectors
from racketlab.functions.numeric import SEED
from racketlab.operators.evaluation import confusion_counts
from racketlab.operators.ordered import SkewSafeWindow
from racketlab.runtime import repartition_for_compute
from racketlab.schema import CLASSES, RUN_KEY

N_RESAMPLES = 1_000
CI_QUANTILES = (0.025, 0.975)
PLAYERS_PER_BLOCK = 1_024
CONFUSION_MATRIX_SHAPE = (len(CLASSES), len(CLASSES))


def bootstrap_swing_intervals(
    predictions: DataFrame,
    keys: Sequence[str] = RUN_KEY,
    n_resamples: int = N_RESAMPLES,
) -> DataFrame:
    """Compute 95% confidence intervals for accuracy and macro-F1 by resampling swings with replacement.

    Both metrics depend only on the confusion matrix, and a resampled matrix is a multinomial draw from the
    observed one. The input is therefore scanned once, and the resampling cost is independent of the row count.
    """

    def compute_intervals(cell_counts: np.ndarray, seed: np.ndarray) -> np.ndarray:
        nonzero = np.flatnonzero(cell_counts)
        resamples = np.zeros((n_resamples, len(cell_counts)))
        resamples[:, nonzero] = _make_rng(seed[0]).multinomial(
            cell_counts.sum(), cell_counts[nonzero] / cell_counts.sum(), n_resamples
        )
        matrices = resamples.reshape(-1, *CONFUSION_MATRIX_SHAPE)
        accuracy = matrices.trace(axis1=1, axis2=2) / cell_counts.sum()
        return np.quantile(
            [accuracy, confusion.compute_macro_f1(matrices)], CI_QUANTILES, axis=1
        ).T.ravel()

    counts_df = repartition_for_compute(
        confusion_counts(predictions, keys), F.xxhash64(*keys)
    )
    bounds = map_vectors(
        compute_intervals,
        F.array(*confusion.CELL_COLUMNS.values()),
        F.array(F.xxhash64(*keys)),
    )
    metrics = {"accuracy": confusion.accuracy(), "f1_macro": confusion.macro("f1")}
    metric_structs = [
        F.struct(
            F.lit(name).alias("metric"),
            confusion.total().alias("n_rows"),
            estimate.alias("estimate"),
            F.col("bounds")[2 * index].alias("ci_low"),
            F.col("bounds")[2 * index + 1].alias("ci_high"),
        )
        for index, (name, estimate) in enumerate(metrics.items())
    ]
    return counts_df.withColumn("bounds", bounds).select(
        *keys, F.inline(F.array(*metric_structs))
    )


def bootstrap_player_intervals(
    predictions: DataFrame,
    keys: Sequence[str] = RUN_KEY,
    n_resamples: int = N_RESAMPLES,
    players_per_block: int = PLAYERS_PER_BLOCK,
) -> DataFrame:
    """Compute 95% confidence intervals for macro-F1 by resampling players with replacement and pooling their swings.

    Each model's players are split into blocks of bounded size. Each block computes its exact share of every resample
    and aggregates its own players. If a model has several blocks, their results are then summed per resample.
    """
    cell_columns = list(confusion.CELL_COLUMNS.values())
    player_window = SkewSafeWindow.of(
        confusion_counts(predictions, [*keys, "player_id"]), keys, ["player_id"]
    )
    numbered_df = player_window.numbered("place").rows.withColumns(
        {
            "n_players": F.col("place_overall"),
            "block_no": F.expr(f"(place - 1) DIV {players_per_block}"),
        }
    )
    blocks_df = (
        repartition_for_compute(numbered_df, *keys, "block_no")
        .groupBy(*keys, "n_players", "block_no")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("place", F.array(*cell_columns).alias("cells")))
            ).alias("players")
        )
    )
    block_args = (
        F.flatten("players.cells"),
        F.array(F.xxhash64(*keys), "n_players", "block_no"),
    )

    def resample_block(counts: np.ndarray, block_metadata: np.ndarray) -> np.ndarray:
        """Return the block's observed confusion matrix, followed by its contribution to each resample."""
        seed, n_players, block_no = block_metadata.tolist()
        counts = counts.reshape(-1, len(cell_columns)).astype(float)
        n_draws = _sample_block_draw_counts(
            seed, n_players, block_no, players_per_block, n_resamples
        )
        sampled_players = _make_rng(seed, 0, block_no).integers(
            len(counts), size=n_draws.sum()
        )
        flat_indices = (
            np.repeat(np.arange(n_resamples) * len(counts), n_draws) + sampled_players
        )
        weights = np.bincount(
            flat_indices, minlength=n_resamples * len(counts)
        ).reshape(n_resamples, -1)
        return np.vstack([counts.sum(axis=0), weights @ counts]).ravel()

    def summarise_block(counts: np.ndarray, block_metadata: np.ndarray) -> np.ndarray:
        scores = confusion.compute_macro_f1(
            resample_block(counts, block_metadata).reshape(-1, *CONFUSION_MATRIX_SHAPE)
        )
        return np.append(scores[0], np.quantile(scores[1:], CI_QUANTILES))

    is_single_block = F.col("n_players") <= players_per_block
    single_block_df = blocks_df.where(is_single_block).select(
        *keys, "n_players", map_vectors(summarise_block, *block_args).alias("summary")
    )
    resample_no = F.col("resample_no")
    score = confusion.macro("f1")
    multi_block_df = (
        blocks_df.where(~is_single_block)
        .withColumn("pooled", map_vectors(resample_block, *block_args))
        .withColumn("resample_no", F.explode(F.sequence(F.lit(0), F.lit(n_resamples))))
        .groupBy(*keys, "n_players", resample_no)
        .agg(
            *(
                F.sum(F.get("pooled", resample_no * len(cell_columns) + index)).alias(
                    name
                )
                for index, name in enumerate(cell_columns)
            )
        )
        .groupBy(*keys, "n_players")
        .agg(
            F.array_prepend(
                F.percentile(F.when(resample_no > 0, score), list(CI_QUANTILES)),
                F.max(F.when(resample_no == 0, score)),
            ).alias("summary")
        )
    )
    return single_block_df.unionByName(multi_block_df).selectExpr(
        *keys,
        "n_players",
        "summary[0] AS estimate",
        "summary[1] AS ci_low",
        "summary[2] AS ci_high",
    )


def _make_rng(seed: int, *stream: int) -> np.random.Generator:
    return np.random.default_rng([SEED, int(seed) % 2**64, *stream])


def _sample_block_draw_counts(
    seed: int, n_players: int, block_no: int, block_size: int, n_resamples: int
) -> np.ndarray:
    """Sample how many of each resample's ``n_players`` draws fall into the given block.

    The range of blocks is repeatedly bisected, with the draws split binomially between the halves. Every block
    replays the splits on its own path with the same seeds, so the counts add up exactly without tasks communicating.
    """
    n_draws = np.full(n_resamples, n_players)
    start, end = 0, -(-n_players // block_size)
    while end - start > 1:
        middle = (start + end) // 2
        left_fraction = (
            (middle - start)
            * block_size
            / (min(end * block_size, n_players) - start * block_size)
        )
        left_draws = _make_rng(seed, 1, middle).binomial(n_draws, left_fraction)
        start, end, n_draws = (
            (start, middle, left_draws)
            if block_no < middle
            else (middle, end, n_draws - left_draws)
        )
    return n_draws
