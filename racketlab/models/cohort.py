"""Load and split the swings used for model training and testing."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from racketlab.models.features import Feature, features_excluding
from racketlab.operators import splitting
from racketlab.operators.cleaning import filter_answered, filter_labelled
from racketlab.operators.joins import lookup_join
from racketlab.operators.profiling import player_sizes
from racketlab.runtime import materialise
from racketlab.schema import ID_COLUMNS, IRRELEVANT_COLUMNS
from racketlab.sources import files
from racketlab.sources.swing_files import (
    read_swings_with_full_schema,
    read_preprocessed_csv,
)
from racketlab.sources.tables import read_with_schema, table_path

VALIDATION_FOLD = 1


@dataclass(frozen=True)
class Cohort:
    """Answered swings with their train/test split in ``side``. A player with any 'test' swing is a test player.

    ``prepared_features`` lists the already standardised features of preprocessed data, and is None for a raw export.
    """

    swings: DataFrame
    prepared_features: Sequence[Feature] | None = None

    @classmethod
    def load(cls, spark: SparkSession, swings_path: str, split_path: str) -> Self:
        _require_paths(spark, swings_path, split_path)
        swings = read_swings_with_full_schema(spark, swings_path)
        test_players = splitting.get_listed_test_players(
            swings, read_with_schema(spark, "split_entries", split_path)
        )
        return cls(
            splitting.assign_split(
                filter_answered(swings).drop(*IRRELEVANT_COLUMNS), test_players
            )
        )

    @classmethod
    def load_processed(
        cls, spark: SparkSession, processed_path: str, split_path: str
    ) -> Self:
        """Load the preparation job's output. Raise an error if a player appears in both the train and test sets."""
        _require_paths(spark, processed_path, split_path)
        swings, feature_names = read_preprocessed_csv(spark, processed_path)
        swings = materialise(swings)
        split_entries = read_with_schema(spark, "split_entries", split_path)
        splitting.assert_no_player_leakage(
            swings.join(
                split_entries.where(F.col("side").isin(*splitting.SPLIT_NAMES)),
                "swing_id",
            )
        )
        test_players = splitting.get_listed_test_players(swings, split_entries)
        return cls(
            splitting.assign_split(swings, test_players),
            [Feature(name) for name in feature_names],
        )

    @classmethod
    def in_folder(cls, spark: SparkSession, data_dir: str) -> Self:
        return cls.load(
            spark, table_path(data_dir, "swings"), table_path(data_dir, "split_entries")
        )

    @property
    def features(self) -> Sequence[Feature]:
        return (
            features_excluding(())
            if self.prepared_features is None
            else self.prepared_features
        )

    @property
    def training(self) -> DataFrame:
        return filter_labelled(self.swings).where("side = 'train'")

    @property
    def test(self) -> DataFrame:
        return filter_labelled(self.swings).where("side = 'test'")

    @cached_property
    def folded(self) -> DataFrame:
        """Training IDs, labels and features assigned to five folds, materialised once for all models and trials."""
        required_cols = {*ID_COLUMNS, *(feature.source for feature in self.features)}
        return with_folds(
            self.training.drop(
                *(name for name in self.swings.columns if name not in required_cols)
            )
        )


def with_folds(swings: DataFrame, n_folds: int = splitting.N_FOLDS) -> DataFrame:
    """Add ``fold_no``: player-disjoint folds of nearly equal size."""
    folds = splitting.assign_folds(player_sizes(swings), n_folds).select(
        "player_id", "fold_no"
    )
    return materialise(lookup_join(swings, folds, ["player_id"]))


def with_validation_fold(swings: DataFrame) -> DataFrame:
    """Add ``fold_no``: ``VALIDATION_FOLD`` for a random 20% of players and 0 for the rest."""
    players = splitting.sample_players(
        swings.select("player_id").distinct(),
        splitting.HOLDOUT_FRACTION,
        splitting.VALIDATION_SEED,
    )
    folds = players.select(
        "player_id",
        F.when(F.col("is_drawn"), VALIDATION_FOLD).otherwise(0).alias("fold_no"),
    )
    return lookup_join(swings, folds, ["player_id"])


def _require_paths(spark: SparkSession, *paths: str) -> None:
    if missing := [path for path in paths if not files.exists(spark, path)]:
        raise FileNotFoundError(f"cannot train without {' and '.join(missing)}")
