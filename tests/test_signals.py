import numpy as np
import pandas as pd
import pytest

from racketlab.operators.signals import SEGMENT_SAMPLES, SWING_KEY, SegmentedRecordings
from racketlab.plans import recordings, recordings_sql
from racketlab.schema import AXES, CLASS_TITLES, unit_factor
from racketlab.sources.tables import read_table
from tests.support import assert_same_rows, get_physical_plan, run_sql


@pytest.mark.parametrize(
    ("summarise", "keys", "sql"),
    [
        (SegmentedRecordings.features, SWING_KEY, recordings_sql.SWING_FEATURES),
        (SegmentedRecordings.spectrum, ["recording_id"], recordings_sql.SPECTRA),
        (
            SegmentedRecordings.dominant_frequencies,
            ["recording_id"],
            recordings_sql.DOMINANT_FREQUENCIES,
        ),
    ],
    ids=["features", "spectrum", "dominant frequencies"],
)
def test_segmented_recordings_match_reference_sql(
    spark, awkward_data, eager_slicing, summarise, keys, sql
):
    segmented = SegmentedRecordings.of(
        read_table(spark, awkward_data, "imu_samples"), keys, segment_samples=7
    )
    assert_same_rows(summarise(segmented), run_sql(sql, awkward_data))


def test_feature_extraction_uses_one_scan_and_one_shuffle(spark, small_data, capsys):
    SegmentedRecordings.of(
        read_table(spark, small_data, "imu_samples"), SWING_KEY
    ).features().explain()
    plan = capsys.readouterr().out
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)


def test_multi_segment_spectrum_matches_numpy_fft(spark):
    n = (
        8 * SEGMENT_SAMPLES + 3
    )  # Use a prime length so the FFT cannot be factored into smaller transforms.
    readings = pd.DataFrame(
        np.random.default_rng(4).integers(-9_000, 9_000, (n, 6), np.int32), columns=AXES
    )
    samples = spark.createDataFrame(
        readings.assign(recording_id=1, sample_no=2 * np.arange(n))
    )
    spectrum = (
        SegmentedRecordings.of(samples)
        .spectrum()
        .where("sensor = 'g'")
        .toPandas()
        .sort_values("frequency_no")
    )
    gyro_magnitudes = np.linalg.norm(
        readings[["gx", "gy", "gz"]], axis=1
    ) * unit_factor("g")
    np.testing.assert_array_equal(spectrum.frequency_no, np.arange(n // 2 + 1))
    np.testing.assert_allclose(
        spectrum.magnitude, np.abs(np.fft.rfft(gyro_magnitudes)), rtol=1e-9, atol=1e-9
    )


@pytest.mark.parametrize("tables", ["data", "awkward_data"])
def test_approx_distinct_counts_are_within_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    samples = pd.read_parquet(f"{data_dir}/imu_samples.parquet")
    class_names = samples.testmode.map(dict(enumerate(CLASS_TITLES))).fillna(
        "Unlabelled"
    )
    groups = {"All": samples, **dict(list(samples.groupby(class_names)))}
    rows = recordings.distinct_counts_approx(spark, data_dir).collect()
    assert sorted(row.class_name for row in rows) == sorted(groups)
    for class_name, n_rows, *estimates in rows:
        assert n_rows == len(groups[class_name])
        assert estimates == pytest.approx(
            groups[class_name][list(SWING_KEY)].nunique().tolist(), rel=0.03
        )


def test_short_recording_features_are_computed_without_explode(spark):
    rows = [
        (1, 0, 3, 0, 4, 1, 1, 1),
        (1, 1, 9, 0, 12, 1, 1, 1),
        (1, 1, 9, 0, 12, 1, 1, 1),
        (2, 0, 1, 1, 1, 1, 1, 1),
    ]
    features = SegmentedRecordings.of(
        spark.createDataFrame(rows, ["recording_id", "sample_no", *AXES])
    ).features()
    assert "Generate" not in get_physical_plan(features)
    (two_sample, one_sample), scale = features.orderBy(
        "recording_id"
    ).collect(), unit_factor("a")
    assert (
        two_sample.n_samples,
        two_sample.g_skewn,
        two_sample.g_kurt,
        two_sample.g_entropy,
        one_sample.ax_var,
    ) == (2, None, None, 0, None)
    expected = 18 * scale**2, 15 * scale, -2, np.log(2)
    assert (
        two_sample.ax_var,
        two_sample.a_fft,
        two_sample.a_kurt,
        two_sample.a_entropy,
    ) == pytest.approx(expected)
