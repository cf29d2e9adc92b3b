from math import sqrt

import pytest

from racketlab.operators.head_to_head import compare_model_pairs
from tests.support import frame


def test_compares_model_pairs_on_shared_swings_clustered_by_player(spark):
    player_by_swing = {1: 10, 2: 10, 3: 10, 4: 20, 5: 20, 6: 30, 7: 30}
    predictions_by_model = {
        "boosting": [
            (1, 0, 0),
            (1, 0, 0),
            (2, 1, 1),
            (3, 1, 1),
            (4, 1, 0),
            (5, 0, 1),
            (6, 0, 0),
            (7, 1, 1),
            (8, 0, 0),
        ],
        "forest": [
            (1, 0, 1),
            (2, 1, 2),
            (3, 1, 1),
            (4, 1, 1),
            (5, 0, 2),
            (6, 1, 1),
            (8, 0, 1),
        ],
        "logistic": [(7, 1, 1)],
    }
    predictions = [
        {"experiment_id": 1, "model": model, "swing_id": swing_id, "y_true": y_true}
        | {"proba": [float(label == y_pred) for label in range(3)]}
        for model, rows in predictions_by_model.items()
        for swing_id, y_true, y_pred in rows
    ]
    swings = [
        {"swing_id": swing_id, "player_id": player_id}
        for swing_id, player_id in player_by_swing.items()
    ]
    pairs_df = compare_model_pairs(
        frame(spark, "predictions", predictions), frame(spark, "swings", swings)
    )
    first, second = sorted(pairs_df.collect())
    assert first[:9] == (1, "boosting", "forest", 5, 2, 4, 2, 1, 1)
    assert (first.f1_gap, first.z_score) == pytest.approx(
        ((1 / 2 + 2 / 3) / 2 - (2 / 3) / 3, (2 - 1) / sqrt(4 + 1))
    )
    assert tuple(second) == (1, "boosting", "logistic", 1, 1, 0, 0, 0, 0, 0.0, None)
