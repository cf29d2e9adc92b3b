"""Create, save and validate player-disjoint splits."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from racketlab.functions.numeric import SEED
from racketlab.operators import splitting
from racketlab.operators.cleaning import filter_answered, filter_labelled
from racketlab.operators.profiling import player_sizes
from racketlab.runtime import run_concurrently, materialise, scratch_dir
from racketlab.schema import ID_COLUMNS, LABEL_COLUMN
from racketlab.sources import files
from racketlab.sources.sinks import write_parquet
from racketlab.sources.swing_files import read_swings
from racketlab.sources.tables import read_table, table_path

log = logging.getLogger(__name__)


def create_split(
    spark: SparkSession,
    source: str,
    output_dir: str,
    test_share: float = splitting.HOLDOUT_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Hold out a fraction of the players and write each answered swing's split assignment to ``split_entries``.

    Nothing is written if a player is in both the train and test sets. ``split_report.json`` records each set's size.
    """
    return split_swings(
        filter_answered(read_swings(spark, source)), output_dir, test_share, seed
    )


def split_swings(
    swings: DataFrame,
    output_dir: str,
    test_share: float = splitting.HOLDOUT_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Create and save a split like ``create_split``, but from an existing DataFrame such as the processed table."""
    spark = swings.sparkSession
    split = splitting.hold_out_players(swings.select(*ID_COLUMNS), test_share, seed)
    split_stats, _ = run_concurrently(
        spark,
        [
            splitting.summarise_split_balance(split).collect,
            lambda: splitting.assert_no_player_leakage(split),
        ],
    )
    write_parquet(split, table_path(output_dir, "split_entries"))
    files.write_json(
        spark, f"{output_dir}/split_report.json", [row.asDict() for row in split_stats]
    )
    for row in split_stats:
        log.info("%s: %d swings by %d players", row.side, row.n_swings, row.n_players)
    return load_split(spark, output_dir)


def load_split(spark: SparkSession, split_dir: str) -> DataFrame:
    """Read the split assignments written by ``create_split``."""
    schema = f"swing_id bigint, player_id bigint, {LABEL_COLUMN} int, side string"
    return spark.read.schema(schema).parquet(table_path(split_dir, "split_entries"))


def player_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out 20% of the players and return each answered swing's split assignment."""
    return create_split(
        spark, table_path(data_dir, "swings"), scratch_dir(spark, "split")
    )


def saved_split_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each player's swings by saved split assignment and flag leakage between the train and test sets."""
    return splitting.audit_split_entries(
        read_table(spark, data_dir, "swings"),
        read_table(spark, data_dir, "split_entries"),
    )


def split_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the saved split by player and return the size and class distribution of the train and test sets."""
    return splitting.summarise_split_balance(_read_labelled_split(spark, data_dir))


def validation_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each player to train, validation or test, holding out 20% of the training players for early stopping."""
    swings = _read_labelled_split(spark, data_dir)
    players = materialise(
        swings.groupBy("player_id", "side").agg(F.count("*").alias("n_swings"))
    )
    is_test = F.col("side") == "test"
    train_val_players = splitting.sample_players(
        players.where(~is_test), splitting.HOLDOUT_FRACTION, splitting.VALIDATION_SEED
    )
    split_name = F.when(F.col("is_drawn"), "validation").otherwise(F.col("side"))
    all_players = train_val_players.unionByName(
        players.where(is_test), allowMissingColumns=True
    )
    return all_players.select(
        "player_id", "n_swings", is_test.alias("is_test"), split_name.alias("side")
    )


def player_kfold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the training players to five folds of nearly equal size."""
    return splitting.assign_folds(
        player_sizes(_read_labelled_split(spark, data_dir).where("side = 'train'"))
    )


def balanced_subsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to 2,000 training swings with an equal quota per class."""
    training = _read_labelled_split(spark, data_dir).where("side = 'train'")
    return splitting.balanced_sample(training).select(
        LABEL_COLUMN, "draw_no", "swing_id", "player_id"
    )


def _read_labelled_split(spark: SparkSession, data_dir: str) -> DataFrame:
    swings = read_table(spark, data_dir, "swings")
    test_players = splitting.get_listed_test_players(
        swings, read_table(spark, data_dir, "split_entries")
    )
    return splitting.assign_split(
        filter_labelled(filter_answered(swings)).select(*ID_COLUMNS), test_players
    )
