"""Fit and apply one-hot encoding and sensor column standardisation."""

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from racketlab.functions.numeric import finite_or_null_sql, is_missing_sql
from racketlab.operators.cleaning import (
    has_no_unanswered_demographics,
    existing_columns,
)
from racketlab.operators.joins import MAX_BROADCAST_ROWS
from racketlab.operators.ordered import SkewSafeWindow
from racketlab.operators.profiling import unpivot_features
from racketlab.runtime import run_concurrently, materialise
from racketlab.schema import (
    BINARY_COLUMNS,
    BUCKET_COLUMNS,
    CLASSES,
    ID_COLUMNS,
    LABEL_COLUMN,
    SENSOR_COLUMNS,
    unit_factor,
)
from racketlab.sources import files
from racketlab.sources.sinks import write_parquet
from racketlab.sources.tables import create_small_dataframe

CATEGORY_SCHEMA = "column_name string, category string"
RACKET_HAND_COLUMN = "hold_racket_handed"


@dataclass(frozen=True)
class ScalerParams:
    """Standardisation parameters for one column. Mean and scale describe its finite values after unit conversion."""

    feature: str
    unit_factor: float
    n_values: int
    mean_value: float | None
    scale_value: float
    varies: bool

    def sql(self) -> str:
        """Return SQL for the standardised value: 0 if constant during fitting, null for null or non-finite input."""
        value = finite_or_null_sql(self.feature)
        if not self.varies:
            return f"abs({value}) * 0D"
        return f"({value} * {self.unit_factor!r}D - {self.mean_value!r}D) / {self.scale_value!r}D"


def fit_scaler_params(df: DataFrame, columns: Sequence[str]) -> list[ScalerParams]:
    """Compute the mean and population standard deviation of each sensor column in one scan."""
    if not columns:
        return []
    moments = (
        unpivot_features(df, columns)
        .groupBy("feature")
        .agg(
            F.count("value"),
            F.avg("value"),
            F.stddev_pop("value"),
            F.min("value") < F.max("value"),
        )
    )
    stats_by_feature = {feature: stats for feature, *stats in moments.collect()}
    scaler_params = []
    for name in columns:
        count, mean, stddev, varies = stats_by_feature.get(name, (0, None, None, False))
        if varies and not 0 < stddev < math.inf:
            raise ValueError(f"the values of {name} are too extreme to standardise")
        factor = unit_factor(name)
        scale = stddev * factor if varies else 1.0
        scaler_params.append(
            ScalerParams(
                name,
                factor,
                count,
                mean * factor if count else None,
                scale,
                bool(varies),
            )
        )
    return scaler_params


def count_categories(swings: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the rows for each non-null value of each column, casting the values to strings."""
    stack_args = ", ".join(f"'{name}', string({name})" for name in columns)
    return (
        swings.selectExpr(
            f"stack({len(columns)}, {stack_args}) AS (column_name, category)"
        )
        .where("category IS NOT NULL")
        .groupBy("column_name", "category")
        .agg(F.count("*").alias("n_swings"))
    )


def vocabulary(swings: DataFrame) -> DataFrame:
    """Index the bucket and binary column categories in sort order, with an indicator name for each encoded one."""
    is_binary = F.col("column_name").isin(*BINARY_COLUMNS)
    counts = count_categories(
        swings, existing_columns(swings, BUCKET_COLUMNS + BINARY_COLUMNS)
    )
    order = [F.when(is_binary, F.col("category").try_cast("int")), "category"]
    return (
        SkewSafeWindow.of(counts, ["column_name"], order)
        .numbered("place")
        .rows.select(
            "column_name",
            "category",
            (F.col("place") - 1).cast("int").alias("category_no"),
            "n_swings",
            F.when(
                ~is_binary & (F.col("place") > 1),
                F.concat_ws("_", "column_name", "category"),
            ).alias("indicator"),
        )
    )


def fit_categories(swings: DataFrame) -> DataFrame:
    """Return the bucket categories to one-hot encode, dropping each column's first category in code point order."""
    columns = existing_columns(swings, BUCKET_COLUMNS)
    if not columns:
        return create_small_dataframe(swings.sparkSession, [], CATEGORY_SCHEMA)
    categories = count_categories(swings, columns).drop("n_swings")
    baselines = categories.groupBy("column_name").agg(
        F.min("category").alias("category")
    )
    return materialise(
        categories.join(F.broadcast(baselines), categories.columns, "left_anti")
    )


def select_binary_columns(swings: DataFrame) -> list[str]:
    """Return the binary feature columns, excluding the racket hand if it duplicates ``handedness``."""
    columns = existing_columns(swings, [*BINARY_COLUMNS, RACKET_HAND_COLUMN])
    if {RACKET_HAND_COLUMN, "handedness"} <= set(columns) and swings.where(
        f"{RACKET_HAND_COLUMN} IS DISTINCT FROM handedness"
    ).isEmpty():
        columns.remove(RACKET_HAND_COLUMN)
    return columns


def list_processed_features(swings: DataFrame) -> DataFrame:
    """Return one row per ``feature`` produced by preprocessing. Expects swings with no unanswered demographics."""
    feature_rows = zip(
        [*existing_columns(swings, SENSOR_COLUMNS), *select_binary_columns(swings)]
    )
    indicators = fit_categories(swings).select(
        F.concat_ws("_", "column_name", "category")
    )
    return create_small_dataframe(
        swings.sparkSession, feature_rows, "feature string"
    ).union(indicators)


@dataclass(frozen=True)
class Preprocessor:
    """Preprocessing parameters fitted on swings with no unanswered demographics. Can also transform streams.

    ``categories`` stays a DataFrame at any cardinality. Only ``features`` and ``one_hot`` collect it to the driver.
    """

    scalings: list[ScalerParams]
    categories: DataFrame
    binary_columns: list[str]

    @classmethod
    def fit(cls, swings: DataFrame) -> Self:
        # The three scans read different columns, so together they read the table once.
        scans = [
            lambda: fit_scaler_params(swings, existing_columns(swings, SENSOR_COLUMNS)),
            lambda: fit_categories(swings),
            lambda: select_binary_columns(swings),
        ]
        return cls(*run_concurrently(swings.sparkSession, scans))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self | None:
        """Load a saved preprocessor, or return None if there is none at ``path``."""
        saved = files.read_json(spark, path)
        if saved is None:
            return None
        categories = spark.read.schema(CATEGORY_SCHEMA).parquet(_categories_path(path))
        return cls(
            [ScalerParams(**params) for params in saved["scalings"]],
            categories,
            saved["binary_columns"],
        )

    def save(self, spark: SparkSession, path: str, **metadata) -> None:
        """Write the categories as Parquet next to ``path``, then the other parameters as JSON to ``path``."""
        write_parquet(self.categories, _categories_path(path))
        scaler_params = [asdict(scaler) for scaler in self.scalings]
        files.write_json(
            spark,
            path,
            {
                **metadata,
                "scalings": scaler_params,
                "binary_columns": self.binary_columns,
            },
        )

    @property
    def features(self) -> list[str]:
        return [
            *(scaler.feature for scaler in self.scalings),
            *self.binary_columns,
            *self._indicator_names,
        ]

    def transform(
        self, swings: DataFrame, keep: Sequence[str] = ID_COLUMNS
    ) -> DataFrame:
        """Return the ``keep``, standardised sensor and binary columns, plus an array of active indicator names."""
        cardinalities = dict(self.categories.groupBy("column_name").count().collect())
        indicator_columns = []
        for column in filter(cardinalities.get, BUCKET_COLUMNS):
            indicator_columns.append(f"{column}_indicator")
            lookup = self.categories.where(F.col("column_name") == column).select(
                F.col("category").alias(column),
                F.concat_ws("_", "column_name", "category").alias(
                    indicator_columns[-1]
                ),
            )
            swings = swings.join(
                (
                    F.broadcast(lookup)
                    if cardinalities[column] <= MAX_BROADCAST_ROWS
                    else lookup
                ),
                column,
                "left",
            )
        return swings.select(
            *keep,
            *(
                F.expr(f"{scaler.sql()} AS {scaler.feature}")
                for scaler in self.scalings
            ),
            *self.binary_columns,
            F.array_compact(F.array(*indicator_columns))
            .cast("array<string>")
            .alias("indicators"),
        )

    def one_hot(self, processed: DataFrame) -> DataFrame:
        """Expand the ``indicators`` array from ``transform`` into one 0/1 column per indicator."""
        if not self._indicator_names:
            return processed.drop("indicators")
        # Parsing the flags as one CSV record keeps the query plan small, unlike one expression per indicator.
        schema = StructType(
            [StructField(name, IntegerType()) for name in self._indicator_names]
        )
        hex_names = F.split(
            F.lit(",".join(name.encode().hex().upper() for name in schema.names)), ","
        )
        flags_csv = F.aggregate(
            "indicators",
            F.lit(",".join("0" * len(schema))),
            lambda acc, name: F.overlay(
                acc,
                F.lit("1"),
                2 * F.array_position(hex_names, F.hex(name)).cast("int") - 1,
            ),
        )
        record = F.from_csv(
            flags_csv, schema.toDDL(), {"maxColumns": str(len(schema) + 1)}
        )
        return processed.select("*", F.inline(F.array(record))).drop("indicators")

    @cached_property
    def _indicator_names(self) -> list[str]:
        sorted_rows = sorted(self.categories.collect())
        return [
            f"{column}_{category}"
            for bucket in BUCKET_COLUMNS
            for column, category in sorted_rows
            if column == bucket
        ]


def summarise_preprocessing(
    swings: DataFrame, categories: DataFrame, binary_columns: Sequence[str]
) -> DataFrame:
    """Compare shape and player, class and missing-value counts before and after preprocessing, in one raw scan."""
    dtypes = dict(swings.dtypes)
    retained_columns = [
        *ID_COLUMNS,
        *existing_columns(swings, SENSOR_COLUMNS),
        *binary_columns,
    ]
    n_columns = len(retained_columns) + categories.count()

    def count_missing(columns: Sequence[str]) -> Column:
        flags = ", ".join(is_missing_sql(name, dtypes[name]) for name in columns)
        return F.expr(f"size(array_remove(array({flags}), false))")

    is_retained = has_no_unanswered_demographics(swings)
    count_exprs = {
        "rows": (F.lit(1), F.lit(1)),
        **{
            f"class_{label}": ((F.col(LABEL_COLUMN) == label).cast("int"),) * 2
            for label in CLASSES
        },
        "missing_values": (
            count_missing(list(dtypes)),
            count_missing(retained_columns),
        ),
    }
    player_counts = swings.groupBy("player_id").agg(
        *(
            F.sum(raw).alias(f"raw_{metric}")
            for metric, (raw, _) in count_exprs.items()
        ),
        *(
            F.sum(F.when(is_retained, value)).alias(f"kept_{metric}")
            for metric, (_, value) in count_exprs.items()
        ),
    )
    metrics = {
        **{
            metric: (F.sum(f"raw_{metric}"), F.sum(f"kept_{metric}"))
            for metric in count_exprs
        },
        "players": (F.count("raw_rows"), F.count("kept_rows")),
        "columns": (F.lit(len(dtypes)), F.lit(n_columns)),
        "features": (
            F.lit(len(dtypes) - len(ID_COLUMNS)),
            F.lit(n_columns - len(ID_COLUMNS)),
        ),
    }
    metric_structs = [
        F.struct(
            F.lit(metric).alias("metric"),
            F.zeroifnull(raw).cast("bigint").alias("raw_value"),
            F.zeroifnull(processed).cast("bigint").alias("processed_value"),
        )
        for metric, (raw, processed) in metrics.items()
    ]
    return player_counts.agg(F.array(*metric_structs).alias("lines")).select(
        F.inline("lines")
    )


def _categories_path(json_path: str) -> str:
    return f"{json_path.removesuffix('.json')}_categories"
