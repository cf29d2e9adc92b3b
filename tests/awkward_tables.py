"""Small edge-case tables for the tests. All rows are synthetic, including the deliberately corrupted text."""

import json
import random
from collections.abc import Iterator
from datetime import UTC, date, datetime, timedelta
from math import inf, nan
from pathlib import Path

from racketlab.schema import AXES, MODELS, SENSOR_COLUMNS
from tests.support import create_arrow_table, write_part_file

START = datetime(2024, 3, 1, 22, tzinfo=UTC)
NULL_AND_NON_FINITE_VALUES = (None, nan, inf, -inf)
INVALID_JSON_OBJECTS = (
    None,
    "",
    "null",
    "[]",
    "[{}]",
    "7",
    '{"cv_score": 0.5',
    '{"cv_score": 0.5} tail',
    "{},{}",
    "{'a': 1}",
)


def swings(draw: random.Random) -> Iterator[dict]:
    for swing_id in range(90):
        sensors = {
            name: (
                draw.choice(NULL_AND_NON_FINITE_VALUES)
                if draw.random() < 0.1
                else round(draw.gauss(swing_id % 3, 2), 1)
            )
            for name in SENSOR_COLUMNS
        }
        handedness = draw.choice((0, 1, None))
        yield sensors | {
            "swing_id": swing_id - 5,
            "player_id": -1 if swing_id % 3 == 0 else draw.randrange(12),
            "test_date": draw.choice((date(2024, 3, 1), date(2024, 3, 2), None)),
            "testmode": draw.choice((0, 1, 1, 1, 2, 2, 9, -1, None)),
            "teststage": draw.randrange(4),
            "ax_mean": 0.1,
            "ay_mean": None,
            "az_mean": 5.0 if swing_id == 7 else nan,
            "gx_rms": sensors["gx_std"],
            # Varies overall, but is constant on rows where g_fft is not null.
            "a_fft": 0.3 if swing_id % 2 else swing_id * 1e6,
            "g_fft": swing_id / 7 if swing_id % 2 else None,
            "gender": draw.choice((0, 1, 2, 10, -1, None)),
            "age": draw.choice(
                (
                    "20to29",
                    "20to29",
                    "20–29",
                    "??? ",
                    "???",
                    "",
                    "\U0001f3d3",
                    "Ａ",
                    None,
                )
            ),
            "play_years": "2to5",
            "weight": draw.choice(
                ("70plus", "70Plus", "55to69", 'it\'s `a`, "b".c', None)
            ),
            "handedness": handedness,
            "hold_racket_handed": handedness,
            "newvar2": 1,
            "newvar4": draw.choice(("???", None)),
        }


def imu_samples(draw: random.Random) -> Iterator[dict]:
    def generate_noise(_) -> dict:
        return {
            axis: None if draw.random() < 0.02 else draw.randint(-20, 20)
            for axis in AXES
        }

    zero_readings = dict.fromkeys(AXES, 0)
    recordings = [
        (range(120), generate_noise),
        (range(0, 40, 3), generate_noise),
        ((-3, 0, 5, 20_000, 10**12), generate_noise),
        (range(1), lambda _: dict.fromkeys(AXES, 3)),
        (range(9), lambda _: dict.fromkeys(AXES, 777)),
        (
            range(8),
            lambda sample_no: zero_readings
            | {"ax": 100 * (sample_no == 0), "gx": 50 * (sample_no % 2)},
        ),
        (
            range(4),
            lambda sample_no: zero_readings
            | {"ax": 262_143 + sample_no, "gx": -(2**31), "gy": 2**31 - 1},
        ),
        (range(3), lambda _: dict.fromkeys(AXES, 2**31 - 1)),
    ]
    for recording_id, (sample_numbers, generate_readings) in enumerate(recordings):
        for sample_no in sample_numbers:
            sampled_at = (
                None
                if recording_id == 3
                else draw.choice((START + timedelta(hours=sample_no % 50), None))
            )
            ids = {
                "player_id": recording_id % 3,
                "recording_id": recording_id,
                "sample_no": sample_no,
            }
            yield ids | generate_readings(sample_no) | {
                "sampled_at": sampled_at,
                "testmode": (0, 1, 2, 9, None)[recording_id % 5],
            }


def split_entries(draw: random.Random) -> Iterator[dict]:
    for _ in range(80):
        yield {
            "swing_id": draw.randrange(100),
            "side": draw.choice(["train"] * 12 + ["test", "Test", "test ", None]),
        }


def predictions(draw: random.Random) -> Iterator[dict]:
    invalid_probas = (
        None,
        [],
        [0.5, 0.5],
        [0.1, 0.2, 0.3, 0.4],
        [10.0, 20.0, 70.0],
        [nan, 0.5, 0.5],
        [None, 0.5, 0.5],
    )
    experiments = [
        (
            200,
            (0, 1, 2, 7, None),
            lambda: draw.choice(
                [[draw.randrange(9) / 8 for _ in range(3)]] * 20 + [*invalid_probas]
            ),
        ),
        (
            20,
            (0, 1, 2),
            lambda: [draw.random(), draw.choice((0.0, -0.0, 0.1, 1.0)), draw.random()],
        ),
        (10, (0, 1, 2), lambda: [0.4, 0.4, 0.2]),
        (10, (1,), lambda: [0.0, draw.random(), 0.0]),
        (1, (2,), lambda: [0.5, 0.3, 0.2]),
        (3, (0,), lambda: None),
    ]
    for experiment_id, (n_swings, labels, generate_proba) in enumerate(experiments):
        for model in ("forest", "gaussian", "Forest"):
            for swing_id in range(n_swings):
                yield {
                    "experiment_id": experiment_id,
                    "model": model,
                    "swing_id": swing_id,
                    "y_true": draw.choice(labels),
                    "proba": generate_proba(),
                    "scored_at": draw.choice((START, START + timedelta(hours=2), None)),
                }


def run_results(draw: random.Random) -> Iterator[dict]:
    for result_id in range(90):
        timing = {
            "total_training_time_seconds": draw.choice((60, 60.0, 90.5, "slow", None)),
            "inference_time_seconds": draw.choice((0.5, 2)),
            "start_time": draw.choice(
                (
                    "2024-03-01T00:00:00",
                    "2024-03-01T07:32:48.453613",
                    "2024-02-30T00:00:00",
                )
            ),
            "end_time": draw.choice(("2024-03-02T10:00:00.5", "yesterday", 5)),
        }
        fields = {
            "model_type": "Some Model",
            "cv_score": draw.choice((0.9, 1, "0.8", [0.7], None)),
            "n_features": draw.choice((27, 2.5, 2**40, "27", True)),
            "n_scored": draw.choice((0, 100, 2**40)),
            "timing": draw.choice((timing, timing, timing, "unknown", {})),
            "oob_score": draw.choice((0.95, {"value": 0.95})),
            "n_estimators": 300,
        }
        document = json.dumps(
            {name: value for name, value in fields.items() if draw.random() < 0.9},
            indent=1,
        )
        yield {
            "result_id": result_id,
            "experiment_id": draw.randrange(8),
            "model": draw.choice((*MODELS, "Forest")),
            "saved_at": START + timedelta(days=draw.randrange(2)),
            "doc": (
                INVALID_JSON_OBJECTS[result_id // 3 % len(INVALID_JSON_OBJECTS)]
                if result_id % 3 == 0
                else document
            ),
        }


def trials(draw: random.Random) -> Iterator[dict]:
    for experiment_id, n_trials in ((0, 150), (1, 40), (2, 14), (9, 2)):
        for model in MODELS:
            for trial_no in range(n_trials):
                params = {
                    "n_estimators": draw.choice(
                        (*range(100, 130), 0, -5, 150.5, "200", None)
                    ),
                    "max_features": draw.choice(("sqrt", 0.5, None)),
                    draw.choice(("learning_rate", "Learning_Rate")): draw.choice(
                        (0.1, 1, "fast")
                    ),
                    "length_scale_bounds": draw.choice(
                        ("fixed", [0.001, 1000], [1], [1, 2, 3], [1, None], [1, "x"])
                    ),
                }
                is_scored = experiment_id != 9 and draw.random() < 0.9
                yield {
                    "experiment_id": experiment_id,
                    "model": model,
                    "trial_no": trial_no,
                    "trial_state": draw.choice(("COMPLETE", "FAIL")),
                    "score": draw.choice(
                        (0.9, 0.9001, 0.9005, 0.901)
                        if is_scored
                        else NULL_AND_NON_FINITE_VALUES
                    ),
                    "params": (
                        json.dumps(params)
                        if draw.random() < 0.9
                        else draw.choice(INVALID_JSON_OBJECTS)
                    ),
                    "started_at": draw.choice((START, None)),
                    "completed_at": START + timedelta(seconds=draw.uniform(-1, 9)),
                }


def grid_scores(draw: random.Random) -> Iterator[dict]:
    for experiment_id in (0, 1, 2, 3, 11):
        for c_value in (0.01, 1.0, 100.0):
            for fold_no in range(draw.randint(1, 3)):
                score = (
                    nan
                    if experiment_id == 3
                    else draw.choice((0.7, 0.7, 0.7, 0.7, 0.8, None, inf))
                )
                row = {
                    "experiment_id": experiment_id,
                    "c_value": c_value,
                    "fold_no": fold_no,
                    "score": score,
                }
                yield row | {"fit_seconds": draw.choice((1.5, 2.5, None, nan))}


def importances(draw: random.Random) -> Iterator[dict]:
    experiments = [
        (
            (
                *SENSOR_COLUMNS,
                "AX_VAR",
                "weight_70plus",
                "weight_55to69",
                "hold_racket_handed",
                "ax",
            ),
            0.3,
        ),
        ([name for name in SENSOR_COLUMNS if name.startswith(("ax", "ay"))], 0),
        (SENSOR_COLUMNS[:6], 1),
        (SENSOR_COLUMNS[:3], 0),
    ]
    for experiment_id, (features, invalid_fraction) in enumerate(experiments):
        for model in ("forest", "boosting"):
            for feature in features:
                values = (
                    (*NULL_AND_NON_FINITE_VALUES, 0.0, -1.0)
                    if draw.random() < invalid_fraction
                    else (0.25, 0.5, 2.0)
                )
                row = {
                    "experiment_id": experiment_id,
                    "model": model,
                    "feature": feature,
                }
                yield row | {"importance": draw.choice(values)}
    for experiment_id, model in ((7, "forest"), (8, "Forest")):
        for feature in SENSOR_COLUMNS:
            yield {
                "experiment_id": experiment_id,
                "model": model,
                "feature": feature,
                "importance": 1.0,
            }


def coefficients(draw: random.Random) -> Iterator[dict]:
    for class_name, features in (
        ("stable", (*SENSOR_COLUMNS, "AX_VAR")),
        ("Stable", SENSOR_COLUMNS[:4]),
    ):
        for feature in features:
            value = draw.choice(
                (*NULL_AND_NON_FINITE_VALUES, 0.0, 1.0, -1.0, 2.0, -2.0)
            )
            yield {
                "experiment_id": 1,
                "class_name": class_name,
                "feature": feature,
                "coefficient": value,
            }


def feature_groups(_: random.Random) -> Iterator[dict]:
    return (
        {"feature": name, "feature_group": name.split("_")[0]}
        for name in SENSOR_COLUMNS
    )


def swing_lines(draw: random.Random) -> Iterator[dict]:
    integers = ("7", "+7", "-0", '"12"', "007", str(2**63 - 1), "NA", "")
    values_by_column = {
        "player_id": integers,
        "Player_ID": (*integers, str(2**63)),
        "ax_mean": ("1.5", ".5", "5.", "-1E3", "1e-999", "NaN", '""', "3"),
        '"a, ""b"".c"': (
            "1",
            "2",
            "1e999",
            " 1",
            "1d",
            "Infinity",
            "٣",
            '"1,5"',
            "0x1F",
            "1_000",
        ),
        " unused": ("null", "N/A"),
        "file_id": ("2024-03-01", "4", "4", "4"),
    }
    for file_id in range(9):
        columns = draw.sample(
            list(values_by_column), draw.randint(1, len(values_by_column))
        )
        header = ",".join(columns)
        data_lines = [
            ",".join(draw.choice(values_by_column[name]) for name in columns)
            for _ in range(file_id % 5)
        ]
        for line_no, text in enumerate(
            [header, *data_lines, "", header, *data_lines[:1], f"{header},1"], start=1
        ):
            if (file_id, line_no) != (8, 1):
                yield {"file_id": file_id, "line_no": line_no, "line_text": text}


def write_edge_case_tables(data_dir: Path) -> None:
    """Write each table as three Parquet part files, adding duplicate rows to the tables that allow them."""
    draw = random.Random(5)
    generators_with_duplicates = (
        imu_samples,
        split_entries,
        predictions,
        run_results,
        trials,
        grid_scores,
        importances,
        coefficients,
    )
    for generator in (swings, feature_groups, *generators_with_duplicates, swing_lines):
        rows = list(generator(draw))
        if generator in generators_with_duplicates:
            rows += draw.choices(rows, k=len(rows) // 5)
        for part in range(3):
            write_part_file(
                data_dir / f"{generator.__name__}.parquet",
                create_arrow_table(generator.__name__, rows[part::3]),
            )
