"""Feature definitions for each model, and the transformations that compute them from raw swings."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from racketlab.functions.numeric import finite_or_null_sql
from racketlab.functions.vectors import vector_size_metadata, to_sized_vector
from racketlab.ml.indicators import INDEX_SCHEMA, with_indicators
from racketlab.operators.preprocessing import fit_scaler_params
from racketlab.schema import AXES, BINARY_COLUMNS, BUCKET_COLUMNS, SENSOR_COLUMNS
from racketlab.sources.tables import create_small_dataframe

# Sensor columns excluded because of collinearity. Tree models only need near-duplicates removed.
COLLINEAR_FOR_TREES = ("g_entropy",)
COLLINEAR_FOR_LINEAR = (
    *(f"{axis}_rms" for axis in AXES),
    *("a_mean", "a_max", "g_mean", "gz_var", "g_entropy", "g_fft", "g_psdx"),
)


@dataclass(frozen=True)
class Feature:
    """A numeric column or a one-hot indicator such as ``weight_70plus``, with scaling parameters in raw units.

    If ``field`` is set, the feature is read from that column and treated as numeric regardless of its name.
    """

    name: str
    mean: float = 0.0
    scale: float = 1.0
    field: str | None = None

    @property
    def source(self) -> str:
        """The raw column that the feature is computed from."""
        buckets = (
            bucket for bucket in BUCKET_COLUMNS if self.name.startswith(f"{bucket}_")
        )
        return self.field or next(buckets, self.name)

    @property
    def category(self) -> str | None:
        """The ``source`` value that an indicator encodes, or None for a numeric feature."""
        return (
            None
            if self.field or self.source == self.name
            else self.name.removeprefix(f"{self.source}_")
        )

    def column(self, missing: float | None) -> Column:
        if self.category is not None:
            return F.col(self.source).eqNullSafe(self.category).cast("double")
        scaled_sql = (
            f"({finite_or_null_sql(self.source)} - {self.mean!r}D) / {self.scale!r}D"
        )
        return F.expr(
            scaled_sql
            if missing is None
            else f"coalesce({scaled_sql}, double('{missing}'))"
        )


def features_excluding(
    excluded: Sequence[str], names: Sequence[str] = SENSOR_COLUMNS + BINARY_COLUMNS
) -> list[Feature]:
    return [Feature(name) for name in names if name not in excluded]


LINEAR_FEATURES = tuple(features_excluding(COLLINEAR_FOR_LINEAR))
TREE_FEATURES = tuple(features_excluding(COLLINEAR_FOR_TREES))


def standardised(
    features: Sequence[Feature], rows: DataFrame, names: Sequence[str] = SENSOR_COLUMNS
) -> list[Feature]:
    """Return the features, with mean and scale fitted on ``rows`` for those in ``names`` (default: sensor columns)."""
    params_by_column = {
        scaler.feature: {
            "mean": (scaler.mean_value or 0.0) / scaler.unit_factor,
            "scale": scaler.scale_value / scaler.unit_factor,
        }
        for scaler in fit_scaler_params(
            rows, [feature.source for feature in features if feature.name in names]
        )
    }
    return [
        replace(feature, **params_by_column.get(feature.source, {}))
        for feature in features
    ]


def feature_array(features: Sequence[Feature], missing: float = 0.0) -> Column:
    """Build an ``array<double>`` feature column, replacing null and non-finite values with ``missing``."""
    return F.array(*(feature.column(missing) for feature in features))


def sort_in_vector_order(features: Sequence[Feature]) -> list[Feature]:
    """Sort numeric features first, followed by indicators in ``BUCKET_COLUMNS`` order."""
    return sorted(
        features,
        key=lambda feature: (
            -1 if feature.category is None else BUCKET_COLUMNS.index(feature.source)
        ),
    )


def with_feature_vector(rows: DataFrame, features: Sequence[Feature]) -> DataFrame:
    """Add the MLlib vector column ``features``, ordered by ``sort_in_vector_order``. Indicators are stored sparsely."""
    numeric = [feature for feature in features if feature.category is None]
    if len(numeric) == len(features):
        return rows.select(
            "*", to_sized_vector(feature_array(numeric), len(numeric), "features")
        )
    categories = {
        name: [feature.category for feature in features if feature.source == name]
        for name in BUCKET_COLUMNS
    }
    index_rows = [
        (name, category, i)
        for name, values in categories.items()
        for i, category in enumerate(values)
    ]
    sizes = {name: len(values) for name, values in categories.items()}
    rows = with_indicators(
        rows,
        create_small_dataframe(rows.sparkSession, index_rows, INDEX_SCHEMA),
        sizes,
        "indicators",
    )
    rows = rows.select(
        "*", to_sized_vector(feature_array(numeric), len(numeric), "numbers")
    )
    input_cols = ["numbers", "indicators"]
    rows = (
        VectorAssembler(inputCols=input_cols, outputCol="features")
        .transform(rows)
        .drop(*input_cols)
    )
    # Replace VectorAssembler's per-feature metadata, which would be serialised with every task of every iteration.
    return rows.withMetadata("features", vector_size_metadata(len(features)))
