"""Column groups, class labels and unit conversions shared by every job."""

import math

LABEL_COLUMN = "testmode"
CLASSES = (0, 1, 2)
CLASS_TITLES = ("Air Swing", "Full Power", "Stable")
CLASS_NAMES = tuple(title.lower() for title in CLASS_TITLES)

MODELS = ("logistic", "forest", "boosting", "gaussian")
RUN_KEY = ("experiment_id", "model")

AXES = ("ax", "ay", "az", "gx", "gy", "gz")
SENSORS = ("a", "g")
AXIS_STATISTICS = ("mean", "var", "std", "rms")
SENSOR_STATISTICS = ("max", "mean", "fft", "psdx", "kurt", "skewn", "entropy")
SENSOR_COLUMNS = (
    *(f"{axis}_{statistic}" for statistic in AXIS_STATISTICS for axis in AXES),
    *(f"{sensor}_{statistic}" for statistic in SENSOR_STATISTICS for sensor in SENSORS),
)

ID_COLUMNS = ("swing_id", "player_id", LABEL_COLUMN)
BUCKET_COLUMNS = ("age", "play_years", "height", "weight")
BINARY_COLUMNS = ("gender", "handedness")
IRRELEVANT_COLUMNS = (
    "test_date",
    "teststage",
    "swing_count",
    "newvar1",
    "newvar2",
    "newvar3",
    "newvar4",
)
UNANSWERED_MARKER = "???"

# Sensor calibration: 32768 counts are 2 g on the accelerometer and 250 degrees per second on the gyroscope.
METRES_PER_SECOND_SQUARED_PER_COUNT = 2 / 32768 * 9.81
RADIANS_PER_SECOND_PER_COUNT = 250 / 32768 * math.pi / 180
COUNTS_PER_G = 32768 // 2
SAMPLES_PER_SECOND = 50


def unit_factor(name: str) -> float:
    """Return the conversion factor from raw counts to SI units for a sensor, an axis or one of their statistics."""
    return (
        METRES_PER_SECOND_SQUARED_PER_COUNT
        if name.startswith("a")
        else RADIANS_PER_SECOND_PER_COUNT
    )
