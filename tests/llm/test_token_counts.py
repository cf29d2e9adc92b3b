import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from racketlab.llm.reports import tokens_by_context_limit
from racketlab.llm.token_counts import (
    truncation_stats_at_all_limits,
    truncation_stats_at_limits,
    length_histogram,
    percentiles,
)
from tests.llm.support import documents, add_conflicting_columns

LENGTHS = [*random.Random(0).choices(range(3, 300), k=200), *[17] * 100, 0, None, 9000]


@pytest.fixture
def histogram(spark, eager_slicing):
    return length_histogram(
        add_conflicting_columns(documents(spark, zip(LENGTHS), "size int")),
        F.col("size"),
    )


def by_truncating(limit: int) -> tuple:
    lengths = np.array([length or 0 for length in LENGTHS])
    retained_tokens = np.minimum(lengths, limit).sum()
    return (
        limit,
        (lengths == limit).sum(),
        (lengths > limit).sum(),
        retained_tokens,
        lengths.sum() - retained_tokens,
    )


def test_stats_at_all_limits_match_per_document_truncation(histogram):
    rows = sorted(truncation_stats_at_all_limits(histogram).collect())
    assert [tuple(row[:5]) for row in rows] == [
        by_truncating(limit) for limit in range(9001)
    ]
    assert {(row.total_docs, row.total_tokens) for row in rows} == {
        (len(LENGTHS), sum(filter(None, LENGTHS)))
    }
    assert [percent for row in rows for percent in row.percentiles] == list(
        range(1, 101)
    )


def test_stats_at_selected_limits_and_percentiles_match_reference(histogram):
    limits = [0, 17, 500, 9000, 10**12]
    assert sorted(
        tuple(row[:5])
        for row in truncation_stats_at_limits(histogram, limits).collect()
    ) == list(map(by_truncating, limits))
    sorted_lengths = sorted(length or 0 for length in LENGTHS)
    expected = {
        percent: sorted_lengths[-(-percent * len(sorted_lengths) // 100) - 1]
        for percent in range(1, 101)
    }
    assert dict(percentiles(histogram, range(1, 101)).collect()) == expected


def test_small_corpus_matches_hand_computed_stats(spark, tmp_path):
    rows = [
        (1, "one two three"),
        (1, "one two three"),
        (None, "one"),
        (3, None),
        (4, ""),
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert sorted(
        tuple(row[:5])
        for row in tokens_by_context_limit(spark, str(tmp_path)).collect()
    ) == [
        (0, 2, 3, 0, 7),
        (1, 1, 2, 3, 4),
        (2, 0, 2, 5, 2),
        (3, 2, 0, 7, 0),
    ]


def test_counts_all_tokens_in_very_long_document(spark, tmp_path):
    documents(spark, [(1, " word" * 150_000), (2, "word")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    stats_df = tokens_by_context_limit(spark, str(tmp_path))
    assert tuple(stats_df.orderBy(F.desc(stats_df.columns[0])).first()[:5]) == (
        150_000,
        1,
        0,
        150_001,
        0,
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        truncation_stats_at_all_limits(
            length_histogram(documents(spark, []), F.length("text"))
        ).collect()
        == []
    )
