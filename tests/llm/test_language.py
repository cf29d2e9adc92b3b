import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from racketlab.llm import language
from racketlab.llm.language import LanguageBloomFilters, bloom_filter, ngram_hashes
from racketlab.llm.reports import predicted_languages
from tests.llm.support import (
    ENGLISH_SYLLABLES,
    GERMAN_SYLLABLES,
    documents,
    ngrams,
    generate_text,
    add_conflicting_columns,
)

LABELLED_DOCS_SCHEMA = "doc_id bigint, text string, lang string"


@pytest.fixture(scope="module")
def filters(spark) -> LanguageBloomFilters:
    rows = [
        (1, generate_text(1, 5000, ENGLISH_SYLLABLES), "en"),
        *[(None, generate_text(2, 5000, GERMAN_SYLLABLES), "de")] * 2,
    ]
    rows += [(3, None, "xx"), (4, "123", "yy"), (5, "слово", None)]
    return LanguageBloomFilters.fit(documents(spark, rows, LABELLED_DOCS_SCHEMA))


def test_identifies_language_of_held_out_documents(spark, data):
    labelled_pdf = pd.read_parquet(f"{data}/documents.parquet")
    predictions_pdf = predicted_languages(spark, data).toPandas().merge(labelled_pdf)
    held_out_pdf = predictions_pdf[predictions_pdf.held_out]
    assert len(predictions_pdf) == len(labelled_pdf)
    assert 0.2 < len(held_out_pdf) / len(labelled_pdf) < 0.3
    assert (held_out_pdf.lang_pred == held_out_pdf.lang).mean() > 0.99
    assert predictions_pdf.score.between(0, 1).all()


def test_held_out_documents_are_excluded_from_training(spark, tmp_path):
    rows = [
        (1, generate_text(1, 500), "en"),
        (5, generate_text(2, 500, GERMAN_SYLLABLES), "de"),
        (None, generate_text(3, 500), "en"),
    ]
    documents(spark, rows, LABELLED_DOCS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result = {
        tuple(row[:3]) for row in predicted_languages(spark, str(tmp_path)).collect()
    }
    assert result == {(1, False, "en"), (5, True, "en"), (None, False, "en")}


def test_identify_handles_edge_case_texts(spark, filters):
    mostly_german = generate_text(5, 60_000) + generate_text(
        6, 150_000, GERMAN_SYLLABLES
    )
    texts = [None, "", "12 ! ́ 😀", "SCHÜ", "thing", mostly_german]
    result = filters.identify(
        add_conflicting_columns(documents(spark, enumerate(texts)))
    ).collect()
    assert filters.languages == ("de", "en")
    assert [row.lang_pred for row in result] == ["und", "und", "und", "de", "en", "de"]
    assert [row.score for row in result[:3]] == [0, 0, 0]


def test_filters_out_unknown_scripts_without_modifying_retained_rows(spark, filters):
    docs_df = add_conflicting_columns(
        documents(
            spark, enumerate([generate_text(7, 30), "совсем другой язык", None, "42"])
        )
    )
    assert filters.keep_recognised(docs_df).collect() == docs_df.take(1)


def test_bloom_filter_scores_approximate_exact_ngram_sets(spark, filters):
    ngrams_by_lang = {
        "en": set(ngrams(generate_text(1, 5000, ENGLISH_SYLLABLES))),
        "de": set(ngrams(generate_text(2, 5000, GERMAN_SYLLABLES))),
    }
    texts = [
        generate_text(
            seed, 80, ENGLISH_SYLLABLES[: seed + 1] + GERMAN_SYLLABLES[seed:] + ["xo"]
        )
        for seed in range(13)
    ]
    for row in filters.identify(documents(spark, enumerate(texts))).collect():
        hit_rates = {
            lang: np.mean([ngram in lang_ngrams for ngram in ngrams(row.text)])
            for lang, lang_ngrams in ngrams_by_lang.items()
        }
        assert (row.lang_pred, row.score) == pytest.approx(
            Counter(hit_rates).most_common(1)[0], abs=0.005
        )


def test_batched_language_scoring_matches_unbatched(spark, monkeypatch):
    texts = {
        letter: generate_text(1, 300, [letter + vowel for vowel in "aeiou"])
        for letter in "bcdfg"
    }
    texts["same as b"] = texts["b"]
    docs_df = documents(
        spark,
        [(1, text, lang) for lang, text in texts.items()] + [(2, None, None)],
        LABELLED_DOCS_SCHEMA,
    )
    unbatched_rows = LanguageBloomFilters.fit(docs_df).identify(docs_df).collect()
    monkeypatch.setattr(language, "LANGUAGES_AT_ONCE", 2)
    batched_filters = LanguageBloomFilters.fit(docs_df)
    assert batched_filters.languages == ("b", "c")
    assert Counter(batched_filters.identify(docs_df).collect()) == Counter(
        unbatched_rows
    )
    assert [row.lang_pred for row in unbatched_rows] == [*"bcdfgb", "und"]


def test_false_positives_do_not_inflate_saturated_filter_scores():
    rng = np.random.default_rng(0)
    text = "".join(random.Random(0).choices("abcdefghijklmnopqrstuvwxyz", k=20_000))
    hash_subset = next(ngram_hashes(text)).view(np.int64)[-8000:].tolist()
    noise_filters = {
        f"noise{i}": bloom_filter(rng.integers(2**62, size=600_000)) for i in range(9)
    }
    predicted, score = LanguageBloomFilters.of(
        {**noise_filters, "sparse": bloom_filter(hash_subset)}.items()
    ).predict(text)
    assert (predicted, score) == ("sparse", pytest.approx(0.2, abs=0.01))


def test_breaks_ties_by_language_sort_order():
    shared_filter = bloom_filter(next(ngram_hashes("word")).view(np.int64).tolist())
    assert LanguageBloomFilters.of(
        [("b", shared_filter), ("a", shared_filter)]
    ).predict("Word!") == ("a", 1.0)


def test_ngram_hashes_are_independent_of_block_size(monkeypatch):
    text = generate_text(1, 50).replace(". ", " ... 12 ")
    expected = np.concatenate(list(ngram_hashes(text)))
    monkeypatch.setattr(language, "BLOCK_CHARS", 3)
    assert sorted(np.concatenate(list(ngram_hashes(text)))) == sorted(expected)


def test_empty_training_set_predicts_undetermined_language(spark):
    empty_filters = LanguageBloomFilters.fit(documents(spark, [], LABELLED_DOCS_SCHEMA))
    docs_df = documents(spark, [(1, "words"), (2, "42")])
    assert [row.lang_pred for row in empty_filters.identify(docs_df).collect()] == [
        "und",
        "und",
    ]
    assert [row.doc_id for row in empty_filters.keep_recognised(docs_df).collect()] == [
        1
    ]
    assert empty_filters.identify(documents(spark, [])).collect() == []
