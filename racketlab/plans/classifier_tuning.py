"""Tune MLlib classifiers with player-grouped cross-validation and save each best model as a ``PipelineModel``."""

import json
import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from racketlab.functions.confusion import compute_macro_f1
from racketlab.functions.numeric import SEED
from racketlab.ml.balanced_logistic import BalancedLogisticRegression
from racketlab.ml.evaluator import MacroF1Evaluator
from racketlab.ml.tuning import CrossValidationResult, ParamGrid, PreparedClassifier
from racketlab.models.cohort import Cohort, with_folds
from racketlab.models.features import COLLINEAR_FOR_LINEAR
from racketlab.models.logistic import C_GRID, SEARCH_TOLERANCE, mllib_label
from racketlab.runtime import run_concurrently, scratch_dir
from racketlab.schema import (
    BINARY_COLUMNS,
    BUCKET_COLUMNS,
    LABEL_COLUMN,
    SENSOR_COLUMNS,
)
from racketlab.sources import files
from racketlab.sources.partitioned_table import PartitionedTable, require_plain_name
from racketlab.sources.tables import create_small_dataframe

log = logging.getLogger(__name__)

TREE_DEPTHS = (5, 8, 12)
SENSOR_FEATURES = tuple(
    name for name in SENSOR_COLUMNS if name not in COLLINEAR_FOR_LINEAR
)
RELOAD_TOLERANCE = 1e-12
FOLD_RESULT_SCHEMA = (
    "classifier string, setting_no int, settings map<string, string>, fold_no int, n_swings bigint, "
    "confusion array<array<bigint>>, score double"
)


@dataclass(frozen=True)
class CandidateModel:
    """A classifier (or pipeline ending in one) on the ``features`` and ``label`` columns, with its parameter grid."""

    name: str
    classifier: Estimator
    grid: ParamGrid = ({},)


@dataclass(frozen=True)
class BestModelResult:
    classifier: str
    setting_no: int
    settings: dict[str, str]
    score: float
    model_dir: str
    test_confusion: list[list[int]]
    test_f1_macro: float


def default_candidates() -> list[CandidateModel]:
    """Return a class-balanced logistic regression with five C values and a Gini decision tree with three depths."""
    logistic = BalancedLogisticRegression(tol=SEARCH_TOLERANCE)
    tree = DecisionTreeClassifier(impurity="gini", seed=SEED)
    return [
        CandidateModel(
            "logistic",
            logistic,
            ParamGridBuilder().addGrid(logistic.inversePenalty, C_GRID).build(),
        ),
        CandidateModel(
            "tree", tree, ParamGridBuilder().addGrid(tree.maxDepth, TREE_DEPTHS).build()
        ),
    ]


def fold_results(spark: SparkSession, output_dir: str) -> PartitionedTable:
    """Return the table of per-fold validation results, partitioned by classifier."""
    return PartitionedTable(
        spark, f"{output_dir}/fold_results", FOLD_RESULT_SCHEMA, "classifier"
    )


def aggregate_cv_scores(folds: DataFrame) -> DataFrame:
    """Return one row per classifier and parameter set, with its results in fold order and their mean ``score``."""
    sorted_folds = F.array_sort(
        F.collect_list(F.struct("fold_no", "n_swings", "confusion", "score"))
    ).alias("folds")
    grid_results = folds.groupBy("classifier", "setting_no").agg(
        F.first("settings").alias("settings"), sorted_folds
    )
    return grid_results.selectExpr(
        "* EXCEPT (folds)",
        "folds.n_swings AS fold_swings",
        "folds.confusion AS fold_confusions",
        "folds.score AS fold_scores",
        "aggregate(folds.score, 0D, (total, score) -> total + score) / size(folds) AS score",
    )


def tune_classifiers(
    cohort: Cohort, candidates: Sequence[CandidateModel], output_dir: str
) -> BestModelResult:
    """Tune each candidate by macro-F1 over five folds of the training players, and evaluate the best on the test set.

    For each fold, both the preprocessing and the classifier are fitted on the other four. Each candidate overwrites
    its own ``fold_results`` partition and ``models/<name>``, which can be loaded with ``PipelineModel.load`` and
    accepts raw swings. Model selection includes candidates from earlier runs; ties go to the first one listed in this
    run. The result is written to ``winner.json``.
    """
    spark = cohort.swings.sparkSession
    names = [candidate.name for candidate in candidates]
    if not names or len(set(names)) < len(names):
        raise ValueError(f"tuning needs contenders with distinct names, not {names}")
    for name in names:
        require_plain_name(name)
    columns = "player_id", *SENSOR_FEATURES, *BINARY_COLUMNS, *BUCKET_COLUMNS
    train_df = with_folds(cohort.training.select(*columns, mllib_label()))
    results = fold_results(spark, output_dir)

    def tune_candidate(candidate: CandidateModel) -> list[tuple]:
        pipeline = PreparedClassifier.of_swings(candidate.classifier, SENSOR_FEATURES)
        validation = CrossValidationResult.run(pipeline, candidate.grid, train_df)
        _save_and_verify_model(
            validation.best_model, f"{output_dir}/models/{candidate.name}", cohort.test
        )
        return _build_fold_rows(candidate, validation)

    candidate_rows = run_concurrently(
        spark, [partial(tune_candidate, candidate) for candidate in candidates]
    )
    results.replace(
        create_small_dataframe(
            spark, [row for rows in candidate_rows for row in rows], FOLD_RESULT_SCHEMA
        )
    )

    input_order = F.nullifzero(
        F.array_position(F.lit(names), F.col("classifier"))
    ).asc_nulls_last()
    best = (
        aggregate_cv_scores(results.read())
        .orderBy(F.desc("score"), input_order, "classifier", "setting_no")
        .first()
    )
    model_dir = f"{output_dir}/models/{best.classifier}"
    predictions = PipelineModel.load(model_dir).transform(cohort.test)
    confusion_matrix = MacroF1Evaluator(labelCol=LABEL_COLUMN).confusion(predictions)
    test_metrics = confusion_matrix.tolist(), float(compute_macro_f1(confusion_matrix))
    best_result = BestModelResult(
        best.classifier,
        best.setting_no,
        best.settings,
        best.score,
        model_dir,
        *test_metrics,
    )
    files.write_json(spark, f"{output_dir}/winner.json", asdict(best_result))
    log.info("%s", best_result)
    return best_result


def tune_stock_classifiers(
    spark: SparkSession,
    swings: str,
    split: str,
    output_dir: str,
    only: str | None = None,
) -> BestModelResult:
    """Tune the logistic regression and decision tree, or the one named by ``only``, and save as MLlib pipelines."""
    candidates = [
        candidate
        for candidate in default_candidates()
        if only in (None, candidate.name)
    ]
    return tune_classifiers(Cohort.load(spark, swings, split), candidates, output_dir)


def tune_any_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cross-validate five logistic regressions and three trees; return fold results and the best one's test result."""
    output_dir = output_dir or scratch_dir(spark, "tuning")
    candidates = default_candidates()
    best_result = tune_classifiers(
        Cohort.in_folder(spark, data_dir), candidates, output_dir
    )
    is_best = (F.col("classifier") == best_result.classifier) & (
        F.col("setting_no") == best_result.setting_no
    )
    candidate_offset = F.when(F.col("classifier") == "tree", len(C_GRID)).otherwise(0)
    return aggregate_cv_scores(
        fold_results(spark, output_dir).read(*(c.name for c in candidates))
    ).select(
        (candidate_offset + F.col("setting_no")).alias("candidate_no"),
        "classifier",
        F.map_values("settings")[0].cast("double").alias("setting"),
        *("fold_swings", "fold_confusions", "fold_scores", "score"),
        is_best.alias("is_best"),
        F.when(is_best, F.lit(best_result.test_confusion))
        .cast("array<array<bigint>>")
        .alias("test_confusion"),
    )


def _build_fold_rows(
    candidate: CandidateModel, validation: CrossValidationResult
) -> list[tuple]:
    serialised_grid = [
        {k.name: json.dumps(v, default=str) for k, v in params.items()}
        for params in candidate.grid
    ]
    return [
        (
            candidate.name,
            index + 1,
            params,
            fold,
            matrix.sum(),
            matrix.tolist(),
            validation.fold_scores[index, fold],
        )
        for index, params in enumerate(serialised_grid)
        for fold, matrix in enumerate(validation.confusions[index])
    ]


def _save_and_verify_model(
    model: PipelineModel, model_dir: str, swings: DataFrame
) -> None:
    """Save the model and verify that the reloaded copy gives the same probabilities (or predictions) on raw swings."""
    model.write().overwrite().save(model_dir)
    for name, pipeline_model in (
        ("fitted", model),
        ("loaded", PipelineModel.load(model_dir)),
    ):
        scored = pipeline_model.transform(swings)
        output = (
            vector_to_array("probability")
            if "probability" in scored.columns
            else F.array("prediction")
        )
        swings = scored.select(*swings.columns, output.alias(name))
    max_abs_diff = F.array_max(
        F.zip_with("fitted", "loaded", lambda fitted, loaded: F.abs(fitted - loaded))
    )
    if n_mismatches := swings.where(max_abs_diff > RELOAD_TOLERANCE).count():
        raise RuntimeError(
            f"the model in {model_dir} scores {n_mismatches} swings unlike the one that was fitted"
        )
