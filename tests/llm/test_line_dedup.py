import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from racketlab.llm import line_dedup
from racketlab.llm.edit_distance import banded_edit_distance
from racketlab.llm.line_dedup import remove_repeated_lines, verify_candidate_pairs
from racketlab.llm.staging import workspace
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    generate_text,
    add_conflicting_columns,
)


def deduplicate_lines_brute_force(
    spark, texts: list[str], max_edits: int, min_chars: int
) -> dict[int, str]:
    lines = [
        (doc_id, line) for doc_id, text in enumerate(texts) for line in text.split("\n")
    ]
    lines_df = documents(
        spark, enumerate(line for _, line in lines), "place int, line string"
    )
    is_near_duplicate = f"least(length(a.line), length(b.line)) >= {min_chars} AND levenshtein(a.line, b.line) <= {max_edits}"
    duplicates_df = lines_df.alias("a").join(
        lines_df.alias("b"),
        F.expr(f"b.place < a.place AND (a.line = b.line OR {is_near_duplicate})"),
    )
    duplicate_positions = {
        row.place for row in duplicates_df.select("a.place").distinct().collect()
    }
    retained_lines = [
        (doc_id, line)
        for position, (doc_id, line) in enumerate(lines)
        if position not in duplicate_positions or not line.strip()
    ]
    return {
        doc_id: "\n".join(
            line for line_doc_id, line in retained_lines if line_doc_id == doc_id
        )
        for doc_id in range(len(texts))
    }


@pytest.mark.parametrize("max_edits", [0, 1, 2, 4])
def test_banded_edit_distance_matches_levenshtein_within_band(spark, max_edits):
    rng = random.Random(max_edits)
    originals = [
        "".join(rng.choices("ab^é😀", k=rng.randint(0, 14))) for _ in range(2000)
    ]
    pairs = [
        (text, apply_random_edits(text, rng.randint(0, 6), rng)) for text in originals
    ] + [(None, "a"), ("a", None)]
    pairs_df = documents(spark, pairs, "a string, b string")
    distances_df = pairs_df.select(
        banded_edit_distance(F.col("a"), F.col("b"), max_edits), F.levenshtein("a", "b")
    )
    for banded, exact in distances_df.collect():
        assert banded == (None if exact is None else min(exact, max_edits + 1))


def test_keeps_first_occurrence_of_exact_and_near_duplicate_lines(spark):
    texts = [
        "Subscribe to our weekly letter!\nFirst story.\n\nNo.",
        "Second story.\nSubscribe to our weekly letters\n\nNo.\nGo.",
        "Subscribe to the weekly letter!\nThird story.\nThird story.",
        "First story.",
    ]
    assert sorted(
        map(tuple, remove_repeated_lines(documents(spark, enumerate(texts))).collect())
    ) == [
        (0, texts[0], 4, 0),
        (1, "Second story.\n\nGo.", 5, 2),
        (2, "Subscribe to the weekly letter!\nThird story.", 3, 1),
        (3, "", 1, 1),
    ]


@pytest.mark.parametrize(
    ("max_edits", "min_chars", "bucket_size"), [(2, 1, 12), (1, 20, 256), (3, 5, 256)]
)
def test_similarity_join_matches_brute_force(spark, max_edits, min_chars, bucket_size):
    rng = random.Random(max_edits)
    templates = [generate_text(seed, rng.randint(1, 8)) for seed in range(25)] + [
        "ab",
        "abab",
    ]
    lines = [
        apply_random_edits(rng.choice(templates), rng.randint(0, 4), rng)
        for _ in range(300)
    ]
    lines += [
        f"Order {''.join(rng.choices('abcdefgh', k=rng.randint(5, 7)))} is sent"
        for _ in range(150)
    ]
    rng.shuffle(lines)
    texts = ["\n".join(lines[start : start + 5]) for start in range(0, len(lines), 5)]
    result_df = remove_repeated_lines(
        documents(spark, enumerate(texts)), max_edits, min_chars, bucket_size
    )
    assert dict(
        result_df.select("doc_id", "text").collect()
    ) == deduplicate_lines_brute_force(spark, texts, max_edits, min_chars)


def test_falls_back_to_remaining_candidates_when_top_candidates_do_not_match(
    spark, monkeypatch
):
    monkeypatch.setattr(line_dedup, "SECOND_TRIES", 2)
    rng = random.Random(5)
    texts = [
        f"The secret word is {''.join(rng.choices('ab', k=rng.randint(13, 15)))}"
        for _ in range(200)
    ]
    result_df = remove_repeated_lines(documents(spark, enumerate(texts)))
    assert dict(
        result_df.select("doc_id", "text").collect()
    ) == deduplicate_lines_brute_force(spark, texts, 2, 20)


def test_template_variants_need_few_comparisons_per_line(spark):
    line_col = F.format_string("Your order number %06d has been sent.", "id")
    lines_df = spark.range(2000).select(
        F.col("id").alias("line_id"), F.col("id").alias("place"), line_col.alias("line")
    )
    with workspace(spark, "test") as stage:
        verified_pdf = verify_candidate_pairs(
            lines_df.withColumn("n_chars", F.length("line")), stage, max_edits=2
        ).toPandas()
    assert set(verified_pdf.line_id[verified_pdf.is_close]) == set(range(1, 2000))
    assert len(verified_pdf) < 2 * 2000


def test_handles_edge_case_rows_and_very_long_texts(spark):
    long_line = generate_text(1, 20_000)
    many_lines = "\n".join(map(str, range(30_000)))
    rows = [*EDGE_CASE_ROWS, (1, long_line), (3, many_lines)]
    near_duplicates = [(2, f"x{long_line[:-1]}"), (4, f"{many_lines}\nnew")]
    result = remove_repeated_lines(
        add_conflicting_columns(documents(spark, rows + near_duplicates))
    ).collect()
    assert Counter((row.doc_id, row.text) for row in result) == Counter(
        [*rows, (2, ""), (4, "new")]
    )
    assert {
        (row.n_lines, row.n_removed_lines, row.line)
        for row in result
        if row.text is None
    } == {(0, 0, "mine")}


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(documents(spark, [])).collect() == []
