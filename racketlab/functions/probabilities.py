"""Expressions over the ``proba`` column: an array with one probability per class."""

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from racketlab.schema import CLASSES

HIGH_UNCERTAINTY_THRESHOLD = 0.5


def has_valid_probabilities() -> Column:
    """Return whether ``proba`` has exactly one value in [0, 1] for each class."""
    in_range = " AND ".join(f"get(proba, {label}) BETWEEN 0 AND 1" for label in CLASSES)
    return F.expr(f"size(proba) = {len(CLASSES)} AND {in_range}")


def confidence() -> Column:
    return F.array_max("proba")


def uncertainty() -> Column:
    return 1 - confidence()


def is_uncertain() -> Column:
    return uncertainty() > HIGH_UNCERTAINTY_THRESHOLD


def predicted_class() -> Column:
    """Return the most probable class, breaking ties by lowest label."""
    return F.expr("int(array_position(proba, array_max(proba)) - 1)")


def softmax(logits: np.ndarray, axis: int = -1) -> np.ndarray:
    """Convert logits to class probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=axis, keepdims=True))
    return exp_logits / exp_logits.sum(axis=axis, keepdims=True)


def log_softmax(logits: np.ndarray, axis: int = -1) -> np.ndarray:
    """Compute the log of ``softmax``. The result stays finite even where a probability would underflow to 0."""
    shifted = logits - logits.max(axis=axis, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=axis, keepdims=True))
