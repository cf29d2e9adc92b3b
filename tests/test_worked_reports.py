"""Check profiling, recording and experiment reports against hand-computed rows. All tables are synthetic."""

import json
from datetime import UTC, datetime
from math import inf, log, nan, pi, sqrt

import pytest

from racketlab.plans import (
    experiments,
    exploration,
    preparation,
    quality,
    recordings,
    splits,
)
from tests.support import create_arrow_table, read_csv_folder, write_part_file

# Scale factors from raw accelerometer (A) and gyroscope (G) counts to SI units.
A, G = 2 / 32768 * 9.81, 250 / 32768 * pi / 180
DAYS = [datetime(2024, 3, day, tzinfo=UTC) for day in (1, 2, 3)]


def result(training_seconds: int, n_scored: int, **fields) -> str:
    timing = {
        "total_training_time_seconds": training_seconds,
        "inference_time_seconds": 2,
    }
    return json.dumps({"timing": timing, "n_scored": n_scored, **fields})


TABLES = {
    "swings": [
        ("swing_id", "player_id", "testmode", "ax_mean", "ay_mean", "age", "gender"),
        (0, 1, 0, 1.0, 8.0, "20to29", 0),
        (1, 1, 0, 3.0, 6.0, "20to29", 0),
        (2, 1, 1, 5.0, 4.0, "30to39", 1),
        (3, 2, 1, 7.0, nan, None, 1),
        (4, 2, 1, 9.0, 0.0, "???", 1),
        (5, 3, 7, inf, 5.0, "20TO29", None),
    ],
    "split_entries": [
        ("swing_id", "side"),
        *2 * [(0, "train")],
        (1, "train"),
        (1, "test"),
        (3, "Test"),
        (99, "test"),
    ],
    "imu_samples": [
        ("player_id", "recording_id", "sample_no", "ax", "ay", "az", "gx", "gy", "gz"),
        *(
            (1, 1, n, ax, 0, 0, 3, 4, 0)
            for n, ax in [
                (4, 4),
                (0, 0),
                (1, 4),
                (1, 4),
                (2, 262145),
                (3, 0),
                (5, None),
            ]
        ),
        (1, 2, 0, 262144, 0, 0, 0, 0, 0),
    ],
    "predictions": [
        ("experiment_id", "model", "swing_id", "y_true", "proba"),
        (1, "forest", 0, 0, [1.0, 0.0, 0.0]),
        *2 * [(1, "gaussian", 0, 0, [0.75, 0.25, 0.0])],
    ],
    "trials": [
        ("experiment_id", "model", "trial_no", "score", "params"),
        *(
            (
                1,
                "forest",
                n,
                0.5 + 0.04 * min(n, 9),
                json.dumps({"n_estimators": 100 + 10 * n}),
            )
            for n in range(12)
        ),
        (2, "forest", 0, 0.9, '{"n_estimators": 400}'),
        (1, "boosting", 0, 0.6, '{"learning_rate": 0.1}'),
        (1, "boosting", 1, nan, '{"learning_rate": 0.2}'),
        (1, "boosting", 2, 0.8, '{"learning_rate": 0.'),
        (1, "boosting", 3, 0.8, '{"learning_rate": 0.3}'),
    ],
    "grid_scores": [("experiment_id", "c_value", "fold_no"), (1, 1.0, 0), (1, 1.0, 1)],
    "run_results": [
        ("result_id", "experiment_id", "model", "saved_at", "doc"),
        (
            1,
            1,
            "forest",
            DAYS[1],
            result(120, 500, cv_score=0.9, oob_score=0.75, n_estimators=190),
        ),
        (2, 1, "forest", DAYS[0], result(1, 1, cv_score=0.1)),
        (3, 1, "forest", DAYS[2], '{"cut'),
        (4, 1, "boosting", DAYS[0], result(120, 0, model_type="trees")),
        (5, 1, "gaussian", DAYS[0], None),
    ],
    "importances": [
        ("experiment_id", "model", "feature", "importance"),
        *(
            (1, "forest", name, value)
            for name, value in zip("abcde", [0.25, 0.16, 0.09, 0.04, nan], strict=True)
        ),
        *((1, "boosting", name, 100.0) for name in "abcdef"),
        (2, "forest", "a", 1.0),
    ],
    "feature_groups": [("feature", "feature_group"), ("a", "axis"), ("b", "axis")],
    "coefficients": [
        ("experiment_id", "class_name", "feature", "coefficient"),
        *(
            (1, "stable", name, value)
            for name, value in [
                ("b", 2.0),
                ("a", -2.0),
                ("a", -2.0),
                ("c", nan),
                ("d", 0.0),
            ]
        ),
    ],
}

# Maps each report to a SQL filter and the expected matching rows, sorted by all columns.
EXPECTED_REPORTS = {
    exploration.class_distribution: (
        "true",
        [(0, "Air Swing", 2, 40, 1.25, 1.5), (1, "Full Power", 3, 60, 5 / 6, 1.5)],
    ),
    exploration.player_class_counts: ("true", [(1, 2, 1, 0), (2, 0, 2, 0)]),
    exploration.player_size_histogram: (
        "n_players > 0",
        [(0, 1, 1.1, 1), (10, 2, 2.1, 1), (19, 2.9, 3, 1)],
    ),
    exploration.missing_values: (
        "column_name IN ('age', 'ax_mean', 'az_mean')",
        [("age", 1, 100 / 6, 1), ("ax_mean", 1, 100 / 6, 0), ("az_mean", 6, 100, 0)],
    ),
    exploration.describe_features: (
        "feature IN ('ax_mean', 'az_mean')",
        [("ax_mean", 5, 5, sqrt(10), 1, 3, 5, 7, 9), ("az_mean", 0, *[None] * 7)],
    ),
    exploration.class_feature_stats: (
        "feature = 'ax_mean'",
        [("ax_mean", 0, 2, 2, sqrt(2)), ("ax_mean", 1, 3, 7, 2)],
    ),
    exploration.feature_separability: (
        "rank_no <= 3",
        [
            ("ax_mean", 1.25, 2, 7, None, 3),
            ("ay_mean", 12.5 / 8.8, 7, 2, None, 2),
            ("gender", 5 / 3, 0, 1, None, 1),
        ],
    ),
    exploration.correlation_matrix: (
        "feature_1 = 'ax_mean' AND feature_2 IN ('ax_mean', 'ay_mean', 'az_mean')",
        [
            ("ax_mean", "ax_mean", 5, 1),
            ("ax_mean", "ay_mean", 4, -1),
            ("ax_mean", "az_mean", 0, None),
        ],
    ),
    exploration.high_correlation_pairs: (
        "true",
        [
            ("ax_mean", "ay_mean", -1, 1),
            ("ax_mean", "gender", sqrt(0.75), 2),
            ("ay_mean", "gender", -5 / sqrt(35), 3),
        ],
    ),
    splits.saved_split_audit: (
        "true",
        [
            (1, 3, 2, 1, 1, 1, True),
            (2, 2, 0, 0, 0, 2, False),
            (3, 1, 0, 0, 0, 1, False),
        ],
    ),
    splits.split_class_balance: (
        "true",
        [("test", 3, 1, 2, 1, 0, 75), ("train", 1, 1, 0, 1, 0, 25)],
    ),
    preparation.category_vocabulary: (
        "true",
        [
            ("age", "20TO29", 0, 1, None),
            ("age", "20to29", 1, 2, "age_20to29"),
            ("age", "30to39", 2, 1, "age_30to39"),
            ("gender", "0", 0, 2, None),
            ("gender", "1", 1, 2, None),
        ],
    ),
    preparation.scaler_parameters: (
        "feature IN ('ax_mean', 'gx_mean')",
        [("ax_mean", A, 4, 4 * A, sqrt(5) * A), ("gx_mean", G, 0, None, 1)],
    ),
    preparation.duplicate_columns: (
        "column_no IN (6, 9, 10)",
        [
            ("az_mean", 9, None),
            ("gx_mean", 10, "az_mean"),
            ("swing_count", 6, "teststage"),
        ],
    ),
    recordings.sample_outlier_filter: (
        "ax != 0",
        [
            (1, 1, 1, None, None, 4 * A, 0, 0, 3 * G, 4 * G, 0, 4 * A, 5 * G),
            (1, 4, 1, None, None, 4 * A, 0, 0, 3 * G, 4 * G, 0, 4 * A, 5 * G),
            (2, 0, 1, None, None, 16 * 9.81, 0, 0, 0, 0, 0, 16 * 9.81, 0),
        ],
    ),
    recordings.recording_axis_stats: (
        "axis = 'ax'",
        [
            (
                1,
                "ax",
                4,
                2 * A,
                16 / 3 * A * A,
                sqrt(16 / 3) * A,
                sqrt(8) * A,
                0,
                4 * A,
                0,
                -2,
            ),
            (2, "ax", 1, 16 * 9.81, None, None, *[16 * 9.81] * 3, None, None),
        ],
    ),
    recordings.recording_entropy: (
        "axis = 'ax'",
        [(1, "ax", 4, 2, log(2)), (2, "ax", 1, 1, 0)],
    ),
    recordings.recording_spectrum: (
        "recording_id = 1 AND sensor = 'a'",
        [
            (1, "a", 0, 0, 8 * A, 16 * A * A),
            (1, "a", 1, 12.5, 0, 0),
            (1, "a", 2, 25, 8 * A, 16 * A * A),
        ],
    ),
    recordings.recording_dominant_frequency: (
        "recording_id = 1",
        [(1, "a", 4, 25, 1, 25), (1, "g", 4, *[None] * 3)],
    ),
    quality.uncertainty_histograms: (
        "n_rows > 0",
        [
            (1, "confidence", 15, 0.75, 0.75 + 1 / 30, 2),
            (1, "uncertainty", 15, 0.25, 0.25 + 1 / 30, 2),
        ],
    ),
    experiments.model_results_load: (
        "experiment_id = 1",
        [
            (1, "boosting", "no_predictions", 1, 0, 4, 4, "trees", None),
            (1, "forest", "ok", 3, 1, 12, 1, None, 0.9),
            (1, "gaussian", "unreadable", 1, 2, 0, None, None, None),
            (1, "logistic", "no_result", 0, 0, 1, None, None, None),
        ],
    ),
    experiments.timing_comparison: (
        "true",
        [
            (1, "boosting", 2, None, None, None, 1, None),
            (1, "forest", 2, 4, None, None, 1, 1),
        ],
    ),
    experiments.boosting_learning_rate_trace: (
        "true",
        [
            (1, 1, 0.6, 0.1, 0.6, False),
            (1, 3, 0.8, None, 0.8, True),
            (1, 4, 0.8, 0.3, 0.8, False),
        ],
    ),
    experiments.forest_error_curve: (
        "point_no IN (1, 12)",
        [
            (1, 1, 0, 100, 50, 190, 25),
            (1, 12, 11, 210, 14, 190, 25),
            (2, 1, 0, 400, 10, None, None),
        ],
    ),
    experiments.forest_error_plateau: (
        "true",
        [(1, 12, True, 200), (2, 1, False, 250)],
    ),
    experiments.top_coefficients: (
        "true",
        [
            (1, "stable", 1, "a", -2, 2),
            (1, "stable", 2, "b", 2, 2),
            (1, "stable", 3, "d", 0, 0),
        ],
    ),
    experiments.combined_importance: (
        "feature IN ('a', 'e', 'f')",
        [(1, "a", 0.25, 100, 5), (1, "e", 0, 100, 0), (1, "f", 0, 100, 0)],
    ),
    experiments.diverse_feature_selection: (
        "pick_no IN (1, 2, 5)",
        [
            (1, 1, "a", "axis", 5, "diverse"),
            (1, 2, "c", None, 3, "diverse"),
            (1, 5, "f", None, 0, "diverse"),
            (2, 1, "ax_var", None, None, "fallback"),
            (2, 2, "gy_var", None, None, "fallback"),
            (2, 5, "a_entropy", None, None, "fallback"),
        ],
    ),
}


@pytest.fixture(scope="module")
def tables(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("worked-reports")
    for name, (columns, *rows) in TABLES.items():
        records = (dict(zip(columns, row, strict=True)) for row in rows)
        write_part_file(folder / f"{name}.parquet", create_arrow_table(name, records))
    return str(folder)


@pytest.mark.parametrize("report", EXPECTED_REPORTS, ids=lambda report: report.__name__)
def test_report_matches_expected_rows(spark, tables, report):
    condition, expected = EXPECTED_REPORTS[report]
    df = report(spark, tables).where(condition)
    assert [tuple(row) for row in df.orderBy(*df.columns).collect()] == [
        pytest.approx(row) for row in expected
    ]


def test_swing_preprocess_excludes_unanswered_rows_from_scaling_and_drops_first_category(
    spark, tables
):
    actual = (
        preparation.swing_preprocess(spark, tables)
        .orderBy("swing_id")
        .toArrow()
        .to_pydict()
    )
    assert actual["swing_id"] == [0, 1, 2, 3, 5]
    assert actual["ax_mean"] == pytest.approx(
        [-3 / sqrt(5), -1 / sqrt(5), 1 / sqrt(5), 3 / sqrt(5), None]
    )
    assert actual["ay_mean"] == pytest.approx(
        [9 / sqrt(35), 1 / sqrt(35), -7 / sqrt(35), None, -3 / sqrt(35)]
    )
    assert actual["az_mean"] == [None] * 5
    assert actual["gender"] == [0, 0, 1, 1, None]
    assert actual["indicators"] == [
        ["age_20to29"],
        ["age_20to29"],
        ["age_30to39"],
        [],
        [],
    ]


def test_swing_features_for_alternating_and_single_sample_recordings(spark, tables):
    # The valid samples in the first recording have ax = 0, 4, 0, 4 and a constant gyroscope magnitude of 5.
    peak = 16 * 9.81
    expected = {
        "n_samples": [4, 1],
        "ax_mean": [2 * A, peak],
        "ax_var": [16 / 3 * A**2, None],
        "ax_std": [4 / sqrt(3) * A, None],
        "ax_rms": [sqrt(8) * A, peak],
        "gy_mean": [4 * G, 0],
        "gy_var": [0, None],
        "a_max": [4 * A, peak],
        "a_mean": [2 * A, peak],
        "a_fft": [4 * A, peak],
        "a_psdx": [8 * A**2, peak**2],
        "a_kurt": [-2, None],
        "a_skewn": [0, None],
        "a_entropy": [log(2), 0],
        "g_max": [5 * G, 0],
        "g_fft": [5 * G, 0],
        "g_psdx": [25 * G**2, 0],
        "g_kurt": [None, None],
        "g_entropy": [0, 0],
    }
    features_df = (
        recordings.swing_feature_extraction(spark, tables)
        .orderBy("recording_id")
        .select(*expected)
    )
    assert features_df.toArrow().to_pydict() == {
        name: pytest.approx(values) for name, values in expected.items()
    }


def test_class_statistics_are_written_with_four_decimals(spark, tables, tmp_path):
    exploration.class_feature_stats(spark, tables, str(tmp_path))
    stats_pdf = (
        read_csv_folder(tmp_path / "class_statistics")
        .query("feature == 'ax_mean'")
        .sort_values("testmode")
    )
    assert stats_pdf.to_numpy().tolist() == [
        ["ax_mean", 0, 2, 2, 1.4142],
        ["ax_mean", 1, 3, 7, 2],
    ]
