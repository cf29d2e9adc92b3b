"""Tune any MLlib classifier, along with its preprocessing, using cross-validation grouped by player."""

import threading
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cache, partial
from typing import Any, Self

import numpy as np
from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.param import Param
from pyspark.ml.tuning import CrossValidator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from racketlab.functions.confusion import compute_macro_f1
from racketlab.ml.evaluator import MacroF1Evaluator
from racketlab.ml.indicators import IndicatorEncoder
from racketlab.ml.standardiser import Standardiser
from racketlab.operators.splitting import N_FOLDS
from racketlab.runtime import run_concurrently, materialise
from racketlab.schema import BINARY_COLUMNS, BUCKET_COLUMNS

MAX_PARALLEL_FITS = 6

ParamGrid = Sequence[Mapping[Param, Any]]


class PreparedClassifier(Pipeline):
    """A pipeline that tunes only its last stage, so the preprocessing stages are fitted once per fold."""

    @classmethod
    def of_swings(cls, classifier: Estimator, sensor_columns: Sequence[str]) -> Self:
        """Build a pipeline that classifies raw swings on standardised sensors, binary columns and bucket indicators."""
        preprocessing_stages = [
            Standardiser(
                inputCols=sensor_columns, plainCols=BINARY_COLUMNS, outputCol="scaled"
            ),
            IndicatorEncoder(inputCols=BUCKET_COLUMNS, outputCol="indicators"),
            VectorAssembler(inputCols=["scaled", "indicators"], outputCol="features"),
        ]
        return cls(stages=[*preprocessing_stages, classifier])

    def fitMultiple(
        self, dataset: DataFrame, paramMaps: ParamGrid
    ) -> Iterator[tuple[int, PipelineModel]]:
        *stages, classifier = self.getStages()
        preprocessor = _CachedPreprocessor(Pipeline(stages=stages).fit(dataset))
        fit_results = classifier.fitMultiple(preprocessor.transform(dataset), paramMaps)
        # Multiple threads consume this iterator, and a generator would not be thread-safe.
        return map(
            lambda result: (result[0], PipelineModel([preprocessor, result[1]])),
            fit_results,
        )


class _CachedPreprocessor(Transformer):
    """Apply fitted preprocessing stages once per DataFrame and cache the result for all of a fold's models."""

    def __init__(self, stages: PipelineModel) -> None:
        super().__init__()
        self._lock = threading.Lock()
        self._prepared = cache(lambda df: materialise(stages.transform(df)))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        with self._lock:
            return self._prepared(dataset)


def build_player_cross_validator(
    estimator: Estimator, param_grid: ParamGrid, n_folds: int = N_FOLDS
) -> CrossValidator:
    """Build a ``CrossValidator`` that maximises macro-F1 over the player-disjoint ``fold_no`` added by ``with_folds``.

    MLlib's default random folds would leak a player's swings between training and validation, inflating the scores of
    models that memorise players.
    """
    return CrossValidator(
        estimator=estimator,
        estimatorParamMaps=list(param_grid),
        evaluator=MacroF1Evaluator(),
        foldCol="fold_no",
        numFolds=n_folds,
        parallelism=MAX_PARALLEL_FITS,
    )


@dataclass(frozen=True)
class CrossValidationResult:
    """Validation confusion matrices by parameter map and fold, and the best model refitted on all folds."""

    confusions: np.ndarray
    best_model: PipelineModel

    @classmethod
    def run(cls, estimator: Estimator, param_grid: ParamGrid, df: DataFrame) -> Self:
        """Run cross-validation on ``df``, which must have ``label`` and ``fold_no``. An empty fold raises an error."""
        validator = build_player_cross_validator(
            estimator, param_grid
        ).setCollectSubModels(True)
        cv_model = validator.fit(df)
        evaluator = validator.getEvaluator()
        fold_dfs = [
            df.where(F.col("fold_no") == fold)
            for fold in range(validator.getNumFolds())
        ]

        def compute_confusion_matrix(param_idx: int, fold: int) -> np.ndarray:
            return evaluator.confusion(
                cv_model.subModels[fold][param_idx].transform(fold_dfs[fold])
            )

        shape = len(param_grid), len(fold_dfs)
        matrices = run_concurrently(
            df.sparkSession,
            [partial(compute_confusion_matrix, *idx) for idx in np.ndindex(shape)],
        )
        return cls(np.reshape(matrices, shape + matrices[0].shape), cv_model.bestModel)

    @property
    def fold_scores(self) -> np.ndarray:
        return compute_macro_f1(self.confusions)
