import random
from collections import Counter

import duckdb
import numpy as np
import pandas as pd
import pytest
import regex

from racketlab.llm.quality import LABELING_RULES, LabelModel, score_quality, measure
from racketlab.llm.reports import BASE_QUALITY_MEASURES_SQL, document_quality
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import assert_same_rows


def test_base_measures_match_reference_sql(spark, tmp_path):
    texts = [
        "a b c a b c d",
        "a a a a",
        "a a a",
        "x\nx\n \n \nx\r\nx",
        "a#b | <c> 5% & $*",
        generate_text(1, 49),
        generate_text(2, 50),
        f"{generate_text(3, 20)} {generate_text(4, 40)} {generate_text(3, 20)}",
        f"{generate_text(3, 20)} {generate_text(4, 39)} {generate_text(3, 20)}",
        generate_text(5, 50_000),
        "spam " * 50_000,
        "w" * 200_000,
    ]
    docs_df = add_conflicting_columns(
        documents(spark, [*enumerate(texts), *EDGE_CASE_ROWS])
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    with duckdb.connect() as connection:
        connection.register("documents", docs_df.select("doc_id", "text").toArrow())
        expected = connection.sql(BASE_QUALITY_MEASURES_SQL).to_arrow_table()
    result_df = document_quality(spark, str(tmp_path))
    assert_same_rows(result_df.select(*expected.column_names), expected)

    rows = {row.doc_id: row for row in result_df.collect()}
    assert [rows[doc_id].n_repeat_words for doc_id in (0, 1, 2)] == [6, 4, 0]
    assert (rows[3].n_dup_lines, rows[4].n_symbols) == (2, 8)
    assert [rows[doc_id].base_failed for doc_id in (5, 6, 7, 8)] == [
        True,
        False,
        False,
        True,
    ]
    assert not any(row.kept for row in rows.values() if row.base_failed)


def test_base_measures_match_python_reference(spark):
    rng = random.Random(1)
    fragments = ["a", "b", "é", "#", "<&>", "\u00a0", " ", " ", " ", "\n", "\r", "\x0b"]
    texts = ["".join(rng.choices(fragments, k=n)) for n in range(0, 900, 5)]
    for row in score_quality(documents(spark, enumerate(texts))).collect():
        text = texts[row.doc_id]
        words = text.encode().split()
        lines = [line for line in text.split("\n") if line.encode().split()]
        trigrams = list(zip(words, words[1:], words[2:]))
        counts = Counter(trigrams)
        repeated = {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
        assert (row.n_words, row.word_chars) == (
            len(words),
            len(b"".join(words).decode()),
        )
        assert (row.n_symbols, row.n_dup_lines) == (
            sum(map(text.count, "#*$%&|<>")),
            len(lines) - len(set(lines)),
        )
        assert row.n_repeat_words == len(repeated)
        assert row.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words))


def test_additional_measures_match_brute_force_on_full_text(spark):
    rng = random.Random(0)
    fragments = [
        "ab",
        "é",
        "Cd",
        "Ü",
        "中",
        "7",
        ".",
        "!",
        ",",
        "'",
        "##",
        " ",
        " ",
        " ",
        "\n",
        "\t",
    ]
    texts = ["".join(rng.choices(fragments, k=n)) for n in range(300)] + [
        "low " * 100_000 + "end. Next"
    ]
    patterns = {
        "n_other_chars": r"[^\p{L}\s]",
        "n_capitals": r"\p{Lu}",
        "n_letterless_words": r"(?<!\S)[^\p{L}\s]+(?!\S)",
        "n_odd_words": r"(?<!\S)(?!\p{P}?\p{L}[\p{Ll}\p{Lo}']*[.,!]?(?!\S))\S",
        "n_stacked_marks": r"(\p{P})\1+",
        "n_sentences": r"(?<=[\p{Ll}\p{Lo}])[.!](?=\s+[\p{Lu}\p{Lo}]|\s*\Z)",
    }
    for row in measure(documents(spark, enumerate(texts))).collect():
        expected = {
            name: len(regex.findall(pattern, texts[row.doc_id]))
            for name, pattern in patterns.items()
        }
        assert {name: row[name] for name in patterns} == expected
        assert row.n_distinct_words == len(set(texts[row.doc_id].split()))


def test_label_model_recovers_accuracies_without_labels(spark):
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.75, 0.6, 0.9])
    y_true = rng.choice([1, -1], (20_000, 1), p=[0.7, 0.3])
    votes = np.where(rng.random((20_000, 5)) < accuracies, y_true, -y_true) * (
        rng.random((20_000, 5)) < 0.7
    )
    model = LabelModel.fit(
        documents(spark, zip(votes.tolist()), "votes array<int>"), n_rules=5
    )
    assert (model.good_share, *model.accuracies) == pytest.approx(
        [0.7, *accuracies], abs=0.02
    )


def test_keeps_all_clean_documents_despite_one_failed_rule(spark):
    dup_line_text = f"{generate_text(99, 200)}\nShare this.\nShare this."
    rows = score_quality(
        documents(
            spark,
            enumerate([dup_line_text, *(generate_text(n, 90) for n in range(30))]),
        )
    ).collect()
    assert all(row.kept for row in rows)
    votes = dict(zip(LABELING_RULES, min(rows).votes, strict=True))
    assert votes["repeated_lines"] == -1


def test_quality_filter_agrees_with_held_out_labels(spark, data):
    scored_docs = (
        document_quality(spark, data)
        .toPandas()
        .merge(pd.read_parquet(f"{data}/labels.parquet"))
    )
    eligible_docs = scored_docs[scored_docs.n_words >= 50]
    assert eligible_docs.kept[eligible_docs.quality == 1].mean() > 0.98
    assert eligible_docs.kept[eligible_docs.quality == 0].mean() < 0.05


def test_empty_input_returns_no_rows(spark):
    assert score_quality(documents(spark, [])).collect() == []
