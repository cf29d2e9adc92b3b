"""Pairwise model comparison on the swings scored by both models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from racketlab.operators.evaluation import select_valid_predictions, with_player_id
from racketlab.schema import CLASSES

MODEL_PAIR_KEY = ("experiment_id", "model_a", "model_b")
OUTCOME_CONDITIONS = {
    "n_swings": "true",
    "n_disagree": "pred_a != pred_b",
    "only_a_right": "pred_a = y_true AND pred_b != y_true",
    "only_b_right": "pred_a != y_true AND pred_b = y_true",
    "both_wrong": "pred_a != y_true AND pred_b != y_true",
}
CLASS_COUNT_CONDITIONS = {
    f"{name}_{label}": condition.format(label)
    for label in CLASSES
    for name, condition in {
        "true": "y_true = {0}",
        "said_a": "pred_a = {0}",
        "said_b": "pred_b = {0}",
        "hits_a": "pred_a = {0} AND y_true = {0}",
        "hits_b": "pred_b = {0} AND y_true = {0}",
    }.items()
}


def compare_model_pairs(predictions: DataFrame, swings: DataFrame) -> DataFrame:
    """Compute disagreement counts, the macro-F1 difference and a z-score for each model pair in an experiment.

    ``z_score`` is McNemar's test clustered by player, so a single player with many swings cannot dominate the result.
    It equals ``sum(d) / sqrt(sum(d ** 2))``, where ``d`` is the number of a player's swings that only ``model_a``
    predicts correctly minus the number that only ``model_b`` does. It is null if ``d`` is zero for every player.
    """
    count_conditions = OUTCOME_CONDITIONS | CLASS_COUNT_CONDITIONS
    count_exprs = (
        F.expr(f"count_if({condition}) AS {name}")
        for name, condition in count_conditions.items()
    )
    correct_diff = F.expr("double(only_a_right - only_b_right)")
    totals = (
        _pair_predictions(predictions, swings)
        .groupBy(*MODEL_PAIR_KEY, "player_id")
        .agg(*count_exprs)
        .groupBy(*MODEL_PAIR_KEY)
        .agg(
            *(F.sum(name).alias(name) for name in count_conditions),
            F.count("*").alias("n_players"),
            F.try_divide(
                F.sum(correct_diff), F.sqrt(F.sum(correct_diff * correct_diff))
            ).alias("z_score"),
        )
    )
    n_swings, *outcome_columns = OUTCOME_CONDITIONS
    f1_gap = (_macro_f1("a") - _macro_f1("b")).alias("f1_gap")
    return totals.select(
        *MODEL_PAIR_KEY, n_swings, "n_players", *outcome_columns, f1_gap, "z_score"
    )


def _pair_predictions(predictions: DataFrame, swings: DataFrame) -> DataFrame:
    """Return one row per swing and model pair. ``collect_set`` deduplicates predictions and avoids a self-join."""
    prediction_set = F.collect_set(F.struct("model", "y_pred")).alias("decisions")
    grouped = (
        select_valid_predictions(predictions)
        .groupBy("experiment_id", "swing_id", "y_true")
        .agg(prediction_set)
    )
    return (
        with_player_id(grouped.where("size(decisions) > 1"), swings)
        .select("*", F.inline("decisions").alias("model_a", "pred_a"))
        .select("*", F.inline("decisions").alias("model_b", "pred_b"))
        .where("model_a < model_b")
    )


def _macro_f1(side: str) -> Column:
    scores_sql = ", ".join(
        f"try_divide(2 * hits_{side}_{k}, true_{k} + said_{side}_{k})" for k in CLASSES
    )
    non_null_scores = F.expr(f"array_compact(array({scores_sql}))")
    return F.aggregate(
        non_null_scores, F.lit(0.0), lambda acc, score: acc + score
    ) / F.size(non_null_scores)
