"""Profile the raw swings, including duplicate rows and rows with unanswered demographics."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from racketlab.operators import correlation, distributions, profiling
from racketlab.runtime import run_concurrently, materialise, scratch_dir
from racketlab.schema import CLASS_TITLES
from racketlab.sources import files
from racketlab.sources.sinks import write_csv
from racketlab.sources.swing_files import read_swings
from racketlab.sources.tables import read_table, table_path

ProfileFn = Callable[[DataFrame], DataFrame]


def _round_moments(class_moments: DataFrame) -> DataFrame:
    return class_moments.withColumns(
        {name: F.bround(name, 4) for name in ("mean_value", "std_value")}
    )


def _top_feature_densities(swings: DataFrame) -> DataFrame:
    return distributions.estimate_densities(
        swings, distributions.top_features_by_separability(swings)
    )


def _feature_correlations(swings: DataFrame) -> DataFrame:
    return correlation.compute_correlations(
        profiling.append_null_row(swings), profiling.numeric_features(swings)
    )


REPORT_TABLES: dict[str, ProfileFn] = {
    "distributions/feature_statistics": distributions.describe,
    "distributions/missing_values": profiling.missing_counts,
    "class_analysis/class_statistics": lambda swings: _round_moments(
        profiling.class_moments(swings)
    ),
    "class_analysis/feature_separability": profiling.separability,
}
CHART_TABLES: dict[str, ProfileFn] = {
    "distributions/feature_histograms": distributions.histograms_of_features,
    "distributions/class_boxplots": distributions.boxplots,
    "distributions/player_sizes": distributions.histogram_of_player_sizes,
    "class_analysis/class_distribution": profiling.class_balance,
    "class_analysis/classes_per_player": profiling.classes_per_player,
    "class_analysis/class_densities": _top_feature_densities,
}


def explore_swings(
    spark: SparkSession, source: str, output_dir: str, detailed: bool = False
) -> DataFrame:
    """Profile a raw export, write the results as CSV tables and ``summary.md``, and return summary statistics.

    If ``detailed`` is true, also write the data for histograms, box plots and violin plots.
    """
    swings = read_swings(spark, source)

    def write_table(name: str, profile_fn: ProfileFn) -> None:
        write_csv(profile_fn(swings), f"{output_dir}/{name}")

    def write_correlations() -> None:
        correlations = materialise(_feature_correlations(swings))
        write_csv(
            correlation.to_symmetric_matrix(correlations),
            f"{output_dir}/correlations/correlation_matrix",
        )
        write_csv(
            correlation.find_high_correlation_pairs(correlations),
            f"{output_dir}/correlations/high_correlations",
        )

    def write_summary() -> DataFrame:
        summary = materialise(profiling.summarise_dataset(swings))
        files.write_text(
            spark, f"{output_dir}/summary.md", render_summary_markdown(summary.first())
        )
        return summary

    tables = REPORT_TABLES | CHART_TABLES if detailed else REPORT_TABLES
    tasks = [
        write_summary,
        write_correlations,
        *(partial(write_table, *table) for table in tables.items()),
    ]
    return run_concurrently(spark, tasks)[0]


def render_summary_markdown(figures: Row) -> str:
    """Render the summary statistics as Markdown."""

    def format_metric(name: str, decimals: int = 0) -> str:
        return "n/a" if figures[name] is None else f"{figures[name]:,.{decimals}f}"

    class_rows = [
        f"| {title} | {format_metric(count_column)} | {format_metric('pct_' + count_column.removeprefix('n_'), 1)} |"
        for title, count_column in zip(
            CLASS_TITLES, profiling.CLASS_COUNT_COLUMNS, strict=True
        )
    ]
    lines = [
        "# Profile of the swings",
        "",
        f"{format_metric('n_swings')} swings by {format_metric('n_players')} players, with {format_metric('n_features')} numeric features.",
        f"A player has between {format_metric('min_per_player')} and {format_metric('max_per_player')} swings "
        f"(mean {format_metric('mean_per_player', 1)}, median {format_metric('median_per_player', 1)}).",
        "",
        "| Class | Swings | Percent |",
        "| --- | ---: | ---: |",
        *class_rows,
        "",
        f"Largest class over smallest: {format_metric('imbalance_ratio', 2)}.",
    ]
    return "\n".join(lines) + "\n"


def exploratory_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the profiling report for the swings table and return its summary statistics."""
    return explore_swings(
        spark, table_path(data_dir, "swings"), scratch_dir(spark, "exploration")
    )


def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and unanswered values in each column."""
    return profiling.missing_counts(read_table(spark, data_dir, "swings"))


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class distribution, imbalance ratio and balanced class weights."""
    return profiling.class_balance(read_table(spark, data_dir, "swings"))


def player_size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of swing counts per player."""
    return distributions.histogram_of_player_sizes(
        read_table(spark, data_dir, "swings")
    )


def player_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count swings by player and class."""
    return profiling.classes_per_player(read_table(spark, data_dir, "swings"))


def describe_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact descriptive statistics for each numeric feature."""
    return distributions.describe(read_table(spark, data_dir, "swings"))


def describe_features_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile all numeric features in a single scan, using approximate quartiles."""
    return distributions.describe_approx(read_table(spark, data_dir, "swings"))


def class_feature_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each feature's mean and standard deviation per class, and write a CSV copy rounded to four decimals."""
    moments = materialise(
        profiling.class_moments(read_table(spark, data_dir, "swings"))
    )
    write_csv(
        _round_moments(moments),
        f"{output_dir or scratch_dir(spark, 'class-analysis')}/class_statistics",
    )
    return moments


def feature_separability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by class separability."""
    return profiling.separability(read_table(spark, data_dir, "swings"))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation of every ordered feature pair using pairwise-complete rows."""
    return correlation.to_symmetric_matrix(
        _feature_correlations(read_table(spark, data_dir, "swings"))
    )


def high_correlation_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feature pairs with absolute correlation above 0.8, ranked strongest first."""
    return correlation.find_high_correlation_pairs(
        _feature_correlations(read_table(spark, data_dir, "swings"))
    )


def feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram with 30 equal-width bins for each numeric feature."""
    return distributions.histograms_of_features(read_table(spark, data_dir, "swings"))


def class_boxplots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts per class for the mean, variance and RMS of each axis."""
    return distributions.boxplots(read_table(spark, data_dir, "swings"))


def class_densities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-class densities for the top eight features by class separability."""
    return _top_feature_densities(read_table(spark, data_dir, "swings"))
