"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from racketlab.sources.tables import create_small_dataframe

ENGLISH_SYLLABLES = "th he in er an re on at en nd ti es or ing ed".split()
GERMAN_SYLLABLES = "sch ein ung ber keit ge ü ä ß zu ach pf lich".split()

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "document text_hash fingerprint component_id root node line line_no place kept bucket spans start others "
    "score lang_pred ids length offset rank block n n_tokens n_words votes count kept_text n_lines "
    "passages point copies content clique n_links whitened deviation family path depth a.b back`tick"
).split()

EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c "),
    (9004, "One"),
    (9005, "Two words"),
    (9006, "Ünï çödé İ 中文 😀 é \x00 \x1c   <|endoftext|> it's 123"),
    (9007, "a repeated row with one id and one text"),
    (9007, "a repeated row with one id and one text"),
    (9008, "one id, first of two texts"),
    (9008, "another wording altogether under that id"),
    (None, "a document that lacks an id"),
    (None, None),
    (-5, "a negative id\n\nand a blank line\n"),
]


def documents(
    spark: SparkSession,
    rows: Iterable[tuple],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    return create_small_dataframe(spark, rows, schema)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("mine")))


def generate_text(
    seed: int, n_words: int, syllables: list[str] = ENGLISH_SYLLABLES
) -> str:
    """Generate ``n_words`` random words, grouped into sentences of up to ten words."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return " ".join(
        " ".join(words[start : start + 10]).capitalize() + "."
        for start in range(0, n_words, 10)
    )


def apply_random_edits(
    text: str, n_edits: int, rng: random.Random, alphabet: str = "abé😀"
) -> str:
    """Apply ``n_edits`` random single-character insertions, deletions or substitutions to the text."""
    for _ in range(n_edits):
        position = rng.randint(0, len(text))
        inserted, n_deleted = rng.choice(
            [(rng.choice(alphabet), 0), (rng.choice(alphabet), 1), ("", 1)]
        )
        text = text[:position] + inserted + text[position + n_deleted :]
    return text


def ngrams(text: str) -> list[str]:
    """Return the character 3-grams and 5-grams used for language identification."""
    normalized = "    " + " ".join(re.findall(r"[^\W\d_]+", text.lower())) + " "
    return [
        normalized[stop - n : stop]
        for n in (3, 5)
        for stop in range(5, len(normalized) + 1)
    ]
