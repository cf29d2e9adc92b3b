"""Class-balanced multinomial logistic regression, with grid search and nested cross-validation.

Final models are trained with MLlib. With few features, the many temporary cross-validation fits use ``newton``, which
minimises the same objective for all of them in shared scans. The number of one-hot indicators is unbounded, so models
with many indicators, or with indicators and few rows, are fitted with MLlib on sparse vectors, without a Hessian.
"""

import time
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import ClassVar, Self

import numpy as np
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from racketlab.functions.arrow import map_matrix
from racketlab.functions.confusion import compute_macro_f1
from racketlab.functions.numeric import literal_at_index
from racketlab.functions.probabilities import softmax
from racketlab.functions.vectors import nominal
from racketlab.ml.balanced_logistic import (
    MIN_NEWTON_ROWS,
    TOLERANCE,
    BalancedLogisticRegression,
    class_weights,
)
from racketlab.ml.evaluator import MacroF1Evaluator
from racketlab.models import newton
from racketlab.models.features import (
    Feature,
    feature_array,
    sort_in_vector_order,
    standardised,
    with_feature_vector,
)
from racketlab.models.shards import ShardedDataset
from racketlab.operators.profiling import class_count_aggregates
from racketlab.operators.splitting import N_FOLDS
from racketlab.runtime import run_concurrently, materialise
from racketlab.schema import CLASS_NAMES, CLASSES, LABEL_COLUMN

C_GRID = (0.01, 0.1, 1.0, 10.0, 100.0)

# Rare categories and outliers barely affect the objective, so their probabilities need a tight tolerance to converge.
FINAL_FIT_TOLERANCE = 1e-10
# The search only uses predicted labels, which converge much earlier than probabilities.
SEARCH_TOLERANCE = 1e-4
# Maximum feature count at which a search over a large dataset encodes indicators as dense columns.
MAX_DENSE_FEATURES = 128


def mllib_label() -> Column:
    """Return the MLlib label column. Its metadata declares three classes so an absent one still gets a probability."""
    return nominal(F.col(LABEL_COLUMN), len(CLASSES), "label")


@dataclass(frozen=True)
class LogisticModel:
    kind: ClassVar[str] = "logistic"

    features: Sequence[Feature]
    regression: LogisticRegressionModel
    class_sizes: Sequence[int]

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        features: Sequence[Feature],
        c_value: float = 1.0,
        tolerance: float = TOLERANCE,
    ) -> Self:
        """Fit by minimising the class-balanced log loss plus the L2 penalty ``||w||^2 / (2 * c_value)``."""
        estimator = BalancedLogisticRegression(
            labelCol=LABEL_COLUMN, inversePenalty=c_value, tol=tolerance
        )
        examples = materialise(
            with_feature_vector(rows, features).select(LABEL_COLUMN, "features")
        )
        class_sizes = list(examples.agg(*class_count_aggregates()).first())
        return cls(
            sort_in_vector_order(features),
            estimator.fit_counted(examples, class_sizes),
            class_sizes,
        )

    @classmethod
    def restore(
        cls,
        spark: SparkSession,
        path: str,
        features: Sequence[Feature],
        class_sizes: list[int],
    ) -> Self:
        return cls(
            features,
            LogisticRegressionModel.read().session(spark).load(path),
            class_sizes,
        )

    def store(self, spark: SparkSession, path: str) -> dict:
        self.regression.write().session(spark).overwrite().save(path)
        return {"class_sizes": list(self.class_sizes)}

    def score(self, rows: DataFrame) -> DataFrame:
        """Add the ``proba`` column. Classes absent from the training data get probability 0."""
        scored = self.regression.transform(with_feature_vector(rows, self.features))
        scored = scored.select(
            *rows.columns, vector_to_array("probability").alias("proba")
        )
        if all(self.class_sizes):
            return scored
        masked_probas = [
            F.get("proba", label) * int(self.class_sizes[label] > 0)
            for label in CLASSES
        ]
        return scored.withColumn(
            "proba", F.array(*(proba / sum(masked_probas) for proba in masked_probas))
        )

    def require_all_classes(self) -> None:
        if missing := [
            name
            for name, size in zip(CLASS_NAMES, self.class_sizes, strict=True)
            if size == 0
        ]:
            raise ValueError(f"the training swings lack the classes {missing}")

    def class_weights(self) -> dict[str, float]:
        return dict(zip(CLASS_NAMES, class_weights(self.class_sizes), strict=True))

    def coefficients(self) -> list[tuple[str, str, float]]:
        """Return ``(class name, feature, coefficient)`` for every class and feature."""
        entries = np.ndenumerate(self.regression.coefficientMatrix.toArray())
        return [
            (CLASS_NAMES[label], self.features[index].name, float(value))
            for (label, index), value in entries
        ]


@dataclass(frozen=True)
class GridSearchResult:
    """Macro-F1 and task time of each fit, indexed by ``C_GRID`` position and fold."""

    fold_scores: np.ndarray
    fold_sizes: list[int]
    fit_seconds: np.ndarray

    @property
    def best(self) -> int:
        return int(self.fold_scores.mean(axis=1).argmax())

    def folds(self) -> list[tuple[float, int, float, float]]:
        """Return ``(C value, fold, score, seconds)`` for every fit."""
        scores = np.ndenumerate(self.fold_scores)
        return [
            (C_GRID[c_index], fold, score, self.fit_seconds[c_index, fold])
            for (c_index, fold), score in scores
        ]


def search_grid(
    folded_swings: DataFrame, features: Sequence[Feature]
) -> GridSearchResult:
    """Cross-validate each inverse regularisation strength in ``C_GRID``."""
    has_indicators = any(feature.category is not None for feature in features)
    if has_indicators and (
        len(features) > MAX_DENSE_FEATURES or folded_swings.count() < MIN_NEWTON_ROWS
    ):
        return _search_sparse_grid(folded_swings, features)
    with ShardedDataset.pack(folded_swings, feature_array(features), N_FOLDS) as shards:
        problems = [
            newton.LogisticProblem(
                np.asarray,
                len(features),
                c_value,
                newton.row_weights(shards.counts, [fold]),
            )
            for c_value in C_GRID
            for fold in shards.folds
        ]
        solutions = newton.solve(shards, problems)
        scores = compute_macro_f1(
            newton.confusion_matrices_by_fold(shards, problems, solutions)
        )
    held_out_scores = scores.reshape(len(C_GRID), N_FOLDS, N_FOLDS).diagonal(
        axis1=1, axis2=2
    )
    seconds = np.reshape(
        [solution.seconds for solution in solutions], held_out_scores.shape
    )
    return GridSearchResult(
        held_out_scores, shards.counts.sum(axis=1).tolist(), seconds
    )


def evaluate_feature_subsets(
    swings: DataFrame, features: Sequence[Feature], subsets: Sequence[Sequence[int]]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the train and test row counts, and the untuned model's test confusion matrix for each feature subset.

    All subsets are fitted in shared scans.
    """
    folded_swings = swings.withColumn("fold_no", (F.col("side") == "test").cast("int"))
    with ShardedDataset.pack(
        folded_swings, feature_array(features), n_folds=2
    ) as shards:
        weights = newton.row_weights(shards.counts, held_out=[1])
        problems = [
            newton.LogisticProblem(
                partial(np.take, indices=subset, axis=1), len(subset), 1.0, weights
            )
            for subset in subsets
        ]
        matrices = newton.confusion_matrices_by_fold(
            shards, problems, newton.solve(shards, problems)
        )
    return shards.counts.sum(axis=1), matrices[:, 1].astype(np.int64)


def predict_out_of_fold(
    folded_swings: DataFrame, features: Sequence[Feature]
) -> DataFrame:
    """Add out-of-fold ``proba`` and ``c_value`` columns using nested cross-validation.

    Each fold's model is scaled, tuned and fitted on the other folds only. Those also serve as the inner folds for
    tuning, so all 125 fits share the same scans.
    """
    folds = range(N_FOLDS)
    raw_features = feature_array(features, missing=np.nan)
    scaler_jobs = [
        partial(standardised, features, folded_swings.where(F.col("fold_no") != fold))
        for fold in folds
    ]
    design_fns = [
        partial(_standardise, fitted)
        for fitted in run_concurrently(folded_swings.sparkSession, scaler_jobs)
    ]
    with ShardedDataset.pack(folded_swings, raw_features, N_FOLDS) as shards:
        # When inner == outer, only that fold is held out, which gives the refit on the other four folds.
        problems = {
            (outer, c_value, inner): newton.LogisticProblem(
                design_fns[outer],
                len(features),
                c_value,
                newton.row_weights(shards.counts, [outer, inner]),
            )
            for outer in folds
            for c_value in C_GRID
            for inner in folds
        }
        solutions = newton.solve(shards, list(problems.values()))
        scores = compute_macro_f1(
            newton.confusion_matrices_by_fold(
                shards, list(problems.values()), solutions
            )
        )

    inner_scores = scores.reshape(N_FOLDS, len(C_GRID), N_FOLDS, N_FOLDS).diagonal(
        axis1=2, axis2=3
    )
    best_c = [
        C_GRID[np.delete(inner_scores[outer], outer, axis=1).mean(axis=1).argmax()]
        for outer in folds
    ]
    solutions_by_key = dict(zip(problems, solutions, strict=True))
    weights = [solutions_by_key[outer, best_c[outer], outer].weights for outer in folds]

    def predict(x: np.ndarray, fold_no: np.ndarray) -> np.ndarray:
        fold_logits = [
            newton.compute_logits(
                newton.add_intercept(design_fns[fold](x)), weights[fold]
            )
            for fold in folds
        ]
        return softmax(np.stack(fold_logits)[fold_no, np.arange(len(x))])

    return folded_swings.withColumns(
        {
            "c_value": literal_at_index(best_c, "fold_no"),
            "proba": map_matrix(predict, raw_features, "fold_no"),
        }
    )


def _search_sparse_grid(
    folded_swings: DataFrame, features: Sequence[Feature]
) -> GridSearchResult:
    counts = np.zeros((N_FOLDS, len(CLASSES)), np.int64)
    evaluator = MacroF1Evaluator(labelCol=LABEL_COLUMN)
    examples = materialise(
        with_feature_vector(folded_swings, features).select(
            LABEL_COLUMN, "fold_no", "features"
        )
    )
    for fold_no, label, count in (
        examples.groupBy("fold_no", LABEL_COLUMN).count().collect()
    ):
        counts[fold_no, label] = count

    def fit_and_score(c_value: float, fold: int) -> tuple[float, float]:
        class_sizes = (counts.sum(axis=0) - counts[fold]).tolist()
        is_held_out = F.col("fold_no") == fold
        if not (any(class_sizes) and counts[fold].any()):
            return 0.0, 0.0
        estimator = BalancedLogisticRegression(
            labelCol=LABEL_COLUMN, inversePenalty=c_value, tol=SEARCH_TOLERANCE
        )
        start_time = time.perf_counter()
        model = estimator.fit_counted(examples.where(~is_held_out), class_sizes)
        seconds = time.perf_counter() - start_time
        return evaluator.evaluate(model.transform(examples.where(is_held_out))), seconds

    fit_jobs = [
        partial(fit_and_score, c_value, fold)
        for c_value in C_GRID
        for fold in range(N_FOLDS)
    ]
    results = np.reshape(
        run_concurrently(folded_swings.sparkSession, fit_jobs),
        (len(C_GRID), N_FOLDS, 2),
    )
    return GridSearchResult(
        results[..., 0], counts.sum(axis=1).tolist(), results[..., 1]
    )


def _standardise(features: Sequence[Feature], x: np.ndarray) -> np.ndarray:
    return np.nan_to_num(
        (x - [feature.mean for feature in features])
        / [feature.scale for feature in features]
    )
