"""Compute exact token statistics for a corpus from a histogram of document lengths in tokens.

Cumulative sums over the histogram in descending length order give, for any limit, how many documents exceed it and by
how many tokens. Totals, quantiles and truncation statistics are all derived from these two values.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from racketlab.llm.staging import staged
from racketlab.operators.ordered import SkewSafeWindow

LIMITS_PER_ROW = 4096


def length_histogram(docs_df: DataFrame, n_tokens: Column) -> DataFrame:
    """Return one row per distinct ``n_tokens`` value, with its document count ``n_docs`` and the suffix sums.

    ``docs_from`` and ``tokens_from`` cover documents of at least this length; ``total_docs`` and ``total_tokens`` cover
    the whole corpus. ``shorter`` is the next smaller length, or -1. Null lengths count as 0 and duplicate rows are all
    counted. Empty input produces an empty result, here and in every report below.
    """
    lengths_df = docs_df.select(n_tokens.alias("n_tokens"))
    counts = lengths_df.groupBy(
        F.coalesce("n_tokens", F.lit(0)).cast("bigint").alias("n_tokens")
    )
    counts = staged(counts.agg(F.count("*").alias("n_docs")), "length-histogram")
    descending_window = SkewSafeWindow.of(counts, [], [-F.col("n_tokens")])
    sum_exprs = {
        "docs_from": F.col("n_docs"),
        "tokens_from": F.col("n_docs") * F.col("n_tokens"),
    }
    return (
        descending_window.running(sums=sum_exprs)
        .with_next("n_tokens")
        .rows.select(
            "n_tokens",
            "n_docs",
            *sum_exprs,
            F.coalesce("next_n_tokens", F.lit(-1)).alias("shorter"),
            F.col("docs_from_overall").alias("total_docs"),
            F.col("tokens_from_overall").alias("total_tokens"),
        )
    )


def percentiles(
    histogram_df: DataFrame, percents: Sequence[int] = (50, 90, 99, 100)
) -> DataFrame:
    """Return the nearest-rank percentile of ``n_tokens`` for each requested ``percent`` (1 to 100)."""
    return histogram_df.select(
        F.explode(_percentiles_at_length(percents)).alias("percent"), "n_tokens"
    )


def truncation_stats_at_limits(
    histogram_df: DataFrame, limits: Sequence[int]
) -> DataFrame:
    """Return ``truncation_stats_at_all_limits`` rows for the given limits, which may exceed the maximum length."""
    is_longest = F.col("docs_from") == F.col("n_docs")
    requested_limits = F.lit(sorted(set(limits))).cast("array<bigint>")
    row_limits = F.filter(
        requested_limits,
        lambda limit: (limit > F.col("shorter"))
        & ((limit <= F.col("n_tokens")) | is_longest),
    )
    return _compute_truncation_stats(
        histogram_df.withColumn("context_limit", F.explode(row_limits))
    )


def truncation_stats_at_all_limits(histogram_df: DataFrame) -> DataFrame:
    """Return truncation statistics for every ``context_limit`` from 0 to the maximum document length.

    ``n_docs`` counts documents of exactly that length and ``docs_truncated`` counts longer ones. ``tokens_kept`` and
    ``tokens_lost`` count the tokens retained and dropped by truncating to the limit. ``percentiles`` lists the integer
    percentiles whose value equals the limit.
    """
    # A gap between two lengths can span millions of limits, so explode it in two steps.
    range_starts = F.sequence(F.col("shorter") + 1, "n_tokens", F.lit(LIMITS_PER_ROW))
    limits = F.sequence(
        "first", F.least(F.col("first") + (LIMITS_PER_ROW - 1), "n_tokens")
    )
    return _compute_truncation_stats(
        histogram_df.withColumn("first", F.explode(range_starts)).withColumn(
            "context_limit", F.explode(limits)
        )
    )


def _compute_truncation_stats(df: DataFrame) -> DataFrame:
    """Compute truncation statistics for each ``context_limit``.

    Each input row must pair a limit with the smallest length at or above it, or with the maximum if there is none.
    """
    limit = F.col("context_limit")
    n_tokens = F.col("n_tokens")
    tokens_lost = F.greatest(
        F.col("tokens_from") - F.least(limit, n_tokens) * F.col("docs_from"), F.lit(0)
    )
    return df.select(
        limit,
        F.when(limit == n_tokens, F.col("n_docs")).otherwise(0).alias("n_docs"),
        (
            F.col("docs_from") - F.when(limit >= n_tokens, F.col("n_docs")).otherwise(0)
        ).alias("docs_truncated"),
        (F.col("total_tokens") - tokens_lost).alias("tokens_kept"),
        tokens_lost.alias("tokens_lost"),
        F.when(limit == n_tokens, _percentiles_at_length(range(1, 101)))
        .otherwise(F.array())
        .alias("percentiles"),
        "total_docs",
        "total_tokens",
    )


def _percentiles_at_length(percents: Sequence[int]) -> Column:
    n_shorter = F.col("total_docs") - F.col("docs_from")
    return F.filter(
        F.lit(list(percents)).cast("array<int>"),
        lambda percent: (percent * F.col("total_docs")).between(
            100 * n_shorter + 1, 100 * (n_shorter + F.col("n_docs"))
        ),
    )
