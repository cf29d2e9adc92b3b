"""Classification metrics as column expressions over a confusion matrix stored in a single row.

``cell_count_aggregates`` reduces scored rows to nine counts, which are partially aggregated before the shuffle
regardless of group size. Every metric is then a projection of those counts.
"""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from racketlab.schema import CLASSES

CELL_COLUMNS = {
    (true, predicted): f"n_{true}_as_{predicted}"
    for true in CLASSES
    for predicted in CLASSES
}
CLASS_METRICS = ("precision", "recall", "f1")


def cell_count_aggregates() -> list[Column]:
    """Return one count aggregate over ``y_true`` and ``y_pred`` per confusion matrix cell."""
    return [
        F.expr(f"count_if(y_true = {true} AND y_pred = {predicted}) AS {name}")
        for (true, predicted), name in CELL_COLUMNS.items()
    ]


def confusion_matrix_column() -> Column:
    """Return the confusion matrix as nested arrays, indexed by true class and then predicted class."""
    return F.array(
        *(
            F.array(*(CELL_COLUMNS[true, predicted] for predicted in CLASSES))
            for true in CLASSES
        )
    )


def total() -> Column:
    return F.expr(_sum_over_classes_sql(_support_sql))


def correct_count() -> Column:
    return F.expr(_sum_over_classes_sql(lambda label: CELL_COLUMNS[label, label]))


def accuracy() -> Column:
    return F.try_divide(correct_count(), total())


def support(label: int) -> Column:
    return F.expr(_support_sql(label))


def is_class_present(label: int) -> Column:
    """Return whether the class appears in the true or predicted labels."""
    return F.expr(_is_class_present_sql(label))


def class_score(metric: str, label: int) -> Column:
    """Return the ``precision``, ``recall`` or ``f1`` of one class, or 0 if it is undefined."""
    return F.expr(_score(metric, label))


def macro(metric: str) -> Column:
    """Return the unweighted mean of a metric over the classes present."""
    sum_sql = _sum_over_classes_sql(lambda label: _score(metric, label))
    n_classes = _sum_over_classes_sql(
        lambda label: f"int({_is_class_present_sql(label)})"
    )
    return F.expr(f"try_divide({sum_sql}, {n_classes})")


def weighted(metric: str) -> Column:
    """Return the mean of a metric, weighted by class support."""
    sum_sql = _sum_over_classes_sql(
        lambda label: f"{_score(metric, label)} * {_support_sql(label)}"
    )
    return F.try_divide(F.expr(sum_sql), total())


def compute_confusion_matrix(
    y_true: np.ndarray, y_pred: np.ndarray, weights: np.ndarray | None = None
) -> np.ndarray:
    """Compute the confusion matrix from arrays of true and predicted labels."""
    return np.bincount(
        y_true * len(CLASSES) + y_pred, weights, len(CELL_COLUMNS)
    ).reshape(len(CLASSES), -1)


def compute_macro_f1(matrices: np.ndarray) -> np.ndarray:
    """Compute ``macro("f1")`` for confusion matrices in the last two axes of an array. An empty matrix scores 0."""
    denominators = matrices.sum(axis=-1) + matrices.sum(axis=-2)
    f1 = 2 * matrices.diagonal(axis1=-2, axis2=-1) / np.maximum(denominators, 1)
    return f1.sum(axis=-1) / np.maximum((denominators > 0).sum(axis=-1), 1)


def _sum_over_classes_sql(term: Callable[[int], str]) -> str:
    return f"({' + '.join(map(term, CLASSES))})"


def _support_sql(label: int) -> str:
    return _sum_over_classes_sql(lambda predicted: CELL_COLUMNS[label, predicted])


def _predicted_count_sql(label: int) -> str:
    return _sum_over_classes_sql(lambda true: CELL_COLUMNS[true, label])


def _is_class_present_sql(label: int) -> str:
    return f"{_support_sql(label)} + {_predicted_count_sql(label)} > 0"


def _score(metric: str, label: int) -> str:
    true_positives = CELL_COLUMNS[label, label]
    return {
        "precision": f"{true_positives} / greatest({_predicted_count_sql(label)}, 1)",
        "recall": f"{true_positives} / greatest({_support_sql(label)}, 1)",
        "f1": f"2 * {true_positives} / greatest({_predicted_count_sql(label)} + {_support_sql(label)}, 1)",
    }[metric]
