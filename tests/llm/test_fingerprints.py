from itertools import accumulate, pairwise

import pytest
from pyspark.sql import functions as F

from racketlab.llm.fingerprints import (
    estimate_jaccard_similarity,
    phrase_lengths,
    with_signatures,
)
from tests.llm.support import (
    GERMAN_SYLLABLES,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    add_conflicting_columns,
)


def compare(spark, pairs: list[tuple], size: int) -> list[float]:
    pairs_df = add_conflicting_columns(documents(spark, pairs, "a string, b string"))
    signatures_df = with_signatures(pairs_df, {"fingerprint": "a", "other": "b"}, size)
    return [
        value
        for (value,) in signatures_df.select(
            estimate_jaccard_similarity(F.col("fingerprint"), F.col("other"), size)
        ).collect()
    ]


def build_phrase_dictionary(text: str) -> set[bytes]:
    """Build the reference LZ78 phrase dictionary of the text using a plain set."""
    phrases, phrase = set(), b""
    for byte in text.encode():
        phrase += bytes([byte])
        if phrase not in phrases:
            phrases.add(phrase)
            phrase = b""
    return phrases


def jaccard_similarity(left: str, right: str) -> float:
    return len(build_phrase_dictionary(left) & build_phrase_dictionary(right)) / len(
        build_phrase_dictionary(left) | build_phrase_dictionary(right)
    )


def test_phrase_lengths_match_reference_lz78_parse():
    assert build_phrase_dictionary("aababcabcdab") == {b"a", b"ab", b"abc", b"abcd"}
    assert build_phrase_dictionary("ééé") == {b"\xc3", b"\xa9", "é".encode()}
    for text in ("aababcabcdab", "ééé", generate_text(1, 500), ""):
        offsets = accumulate(phrase_lengths(text.encode()), initial=0)
        assert {
            text.encode()[start:stop] for start, stop in pairwise(offsets)
        } == build_phrase_dictionary(text)


@pytest.mark.parametrize(("size", "tolerance"), [(100_000, 1e-12), (128, 0.13)])
def test_estimated_similarity_approximates_exact_jaccard(spark, size, tolerance):
    text = generate_text(1, 900)
    other_texts = [
        text + " End.",
        text[:3000] + generate_text(2, 400),
        generate_text(3, 900),
        generate_text(4, 900, GERMAN_SYLLABLES),
    ]
    similarities = compare(spark, [(text, other) for other in other_texts], size)
    assert similarities == pytest.approx(
        [jaccard_similarity(text, other) for other in other_texts], abs=tolerance
    )
    assert similarities == sorted(similarities, reverse=True)


def test_similarity_of_identical_empty_and_null_texts(spark):
    texts = [text for _, text in EDGE_CASE_ROWS]
    assert compare(spark, [*zip(texts, texts), (None, ""), ("", "a")], 128) == [1.0] * (
        len(texts) + 1
    ) + [0.0]
    assert compare(spark, [], 128) == []


def test_signature_does_not_truncate_long_text(spark):
    prefix = generate_text(1, 40_000)
    [similarity] = compare(
        spark, [(prefix, prefix + generate_text(2, 40_000, GERMAN_SYLLABLES))], 128
    )
    assert 0.3 < similarity < 0.7
