"""Score document quality with weak supervision, using only built-in Spark functions on the documents.

Each labeling rule votes positive, votes negative, or abstains. Expectation-maximisation estimates each rule's accuracy
from the agreement between rules, without labels (Dawid and Skene, 1979; Ratner et al., 2016). A document's score is the
posterior probability that it is good, so failing a single rule does not automatically reject it.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from racketlab.llm.corpus import let, text_or_empty
from racketlab.llm.staging import staged

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
WINDOW_WORDS = 3

# Metric patterns are counted after whitespace is normalised to single spaces. None of them matches within a run of
# lowercase words, so each such run is first collapsed to one letter, which avoids most of the scanning.
LOWERCASE_RUN_PATTERN = r" \p{Ll}++(?= )(?: \p{Ll}++(?= ))*+"
METRIC_PATTERNS = {
    "n_symbols": r"[#*$%&|<>]",
    "n_other_chars": r"[^\p{L}\p{M} ]",
    "n_capitals": r"\p{Lu}",
    "n_letterless_words": r" [^\p{L} ]++(?= )",
    "n_odd_words": r" (?!\p{P}?\p{L}[\p{Ll}\p{Lo}\p{M}'’-]*+[\"”)]?[.,;:!?]?[\"”)]? )[^ ]",
    "n_stacked_marks": r"(\p{Punct})\1++",
    "n_sentences": r"[.!?](?<=[\p{Ll}\p{Lo}].)(?= [\p{Lu}\p{Lo}]| \z)",
}

# Rule name -> (positive vote condition, negative vote condition). A rule abstains if neither holds.
LABELING_RULES = {
    "letters": (
        "n_other_chars < 0.08 * word_chars",
        "n_other_chars > 0.2 * word_chars",
    ),
    "ordinary_words": ("n_odd_words < 0.15 * n_words", "n_odd_words > 0.3 * n_words"),
    "sentences": (
        "n_words > 3 * n_sentences AND n_words < 40 * n_sentences",
        "n_words > 150 * (n_sentences + 1)",
    ),
    "symbols": ("false", "n_symbols > 0.1 * n_words"),
    "letterless_words": ("false", "n_letterless_words > 0.2 * n_words"),
    "capitals": ("false", "n_capitals > 0.3 * word_chars"),
    "stacked_marks": ("false", "n_stacked_marks > 0.1 * n_words"),
    "word_length": ("false", "word_chars < 3 * n_words OR word_chars > 12 * n_words"),
    "vocabulary": ("false", "n_distinct_words * n_distinct_words < 4 * n_words"),
    "repeated_phrases": ("false", "n_repeat_words > 0.3 * n_words"),
    "repeated_lines": ("false", "n_dup_lines > 0.3 * n_lines"),
}

# The prior on each rule's accuracy is 80%, weighted as 10 pseudo-votes.
PRIOR_ACCURACY = 0.8
PRIOR_VOTES = 10
# The rules are not truly independent, which makes unbounded estimates overconfident.
ACCURACY_RANGE = (0.5, 0.99)


@dataclass(frozen=True)
class LabelModel:
    """The estimated fraction of good documents, and each rule's accuracy when it does not abstain."""

    good_share: float
    accuracies: tuple[float, ...]

    @classmethod
    def fit(
        cls,
        votes_df: DataFrame,
        n_rules: int,
        max_iterations: int = 500,
        tolerance: float = 1e-9,
    ) -> Self:
        """Fit on the ``votes`` column. Collects only one count per vote pattern, so at most 3 ** n_rules rows."""
        patterns = sorted(votes_df.groupBy("votes").count().collect())
        votes = np.array([pattern for pattern, _ in patterns]).reshape(-1, n_rules)
        counts = np.array([count for _, count in patterns], float)
        good_share = 0.5
        accuracies = np.full(n_rules, PRIOR_ACCURACY)
        for _ in range(max_iterations):
            n_good = counts / (
                1 + np.exp(-_log_odds(good_share) - votes @ _log_odds(accuracies))
            )
            n_correct = n_good @ (votes > 0) + (counts - n_good) @ (votes < 0)
            estimates = (n_correct + PRIOR_ACCURACY * PRIOR_VOTES) / (
                counts @ (votes != 0) + PRIOR_VOTES
            )
            previous_params = (good_share, *accuracies)
            good_share = (n_good.sum() + 1) / (counts.sum() + 2)
            accuracies = estimates.clip(*ACCURACY_RANGE)
            if np.allclose(
                previous_params, (good_share, *accuracies), rtol=0, atol=tolerance
            ):
                break
        return cls(float(good_share), tuple(accuracies.tolist()))

    def probability(self, votes: Column) -> Column:
        evidence = sum(
            votes[i] * float(_log_odds(accuracy))
            for i, accuracy in enumerate(self.accuracies)
        )
        return 1 / (1 + F.exp(-evidence - float(_log_odds(self.good_share))))


def score_quality(docs: DataFrame, min_probability: float = 0.5) -> DataFrame:
    """Return ``doc_id``, quality metrics, ``votes``, ``p_good``, ``base_failed`` and ``kept`` for each input row.

    ``votes`` holds 1, -1 or 0 for each rule in ``LABELING_RULES``. ``base_failed`` flags texts under 50 words or with
    over half of their words in repeated phrases, which are never kept. The rest are kept if ``p_good`` is at least
    ``min_probability``. Null text has no words. Duplicate rows each count in the fit and get identical results.
    """
    metrics = staged(measure(docs), "measures")
    votes = (
        F.when(F.expr(neg), -1).when(F.expr(pos), 1).otherwise(0)
        for pos, neg in LABELING_RULES.values()
    )
    votes_df = metrics.withColumn("votes", F.array(*votes))
    model = LabelModel.fit(votes_df, len(LABELING_RULES))
    n_words = F.col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    scored = votes_df.withColumns(
        {"p_good": model.probability(F.col("votes")), "base_failed": base_failed}
    )
    return scored.withColumn(
        "kept", ~F.col("base_failed") & (F.col("p_good") >= min_probability)
    )


def measure(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the metrics the rules use. Words are split on ASCII whitespace; blank lines are ignored.

    Shared expressions are added as columns in separate steps so that Spark generates code for the sorts, set operations
    and regexes over them. Inside a higher-order function they would be interpreted. ``n_distinct_words`` compares words
    by their 64-bit hash.
    """
    words, lines = F.col("words"), F.col("lines")
    steps = [
        {"text": text_or_empty()},
        {
            "words": F.regexp_extract_all(
                "text", F.lit(r"\S+"), 0
            ),  # In Java, \s matches exactly ASCII whitespace.
            "lines": F.filter(F.split("text", "\n"), lambda line: line.rlike(r"\S")),
        },
        {"hashes": F.transform(words, lambda word: F.xxhash64(word))},
        {
            "spaced": F.concat_ws(" ", F.lit(""), words, F.lit("")),
            "windows": _sorted_windows(F.col("hashes")),
        },
        {"outline": F.regexp_replace("spaced", LOWERCASE_RUN_PATTERN, " a")},
    ]
    metrics = {
        "n_words": F.size(words),
        "word_chars": F.length("spaced") - F.size(words) - 1,
        "n_distinct_words": F.size(F.array_distinct("hashes")),
        "n_repeat_words": _count_words_in_repeated_windows(words, F.col("windows")),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        **{
            name: F.regexp_count("outline", F.lit(pattern))
            for name, pattern in METRIC_PATTERNS.items()
        },
    }
    prepared = reduce(DataFrame.withColumns, steps, docs.select("doc_id", "text"))
    return prepared.select(
        "doc_id", *(value.cast("bigint").alias(name) for name, value in metrics.items())
    )


def _sorted_windows(hashes: Column) -> Column:
    """Sort word windows packed as longs (high bits: hash, low bits: position), which sort far faster than strings."""

    def pack_window(first_hash: Column, start: Column) -> Column:
        next_hashes = (
            F.get(hashes, start + offset) for offset in range(1, WINDOW_WORDS)
        )
        return F.shiftleft(F.xxhash64(first_hash, *next_hashes), 32) + start

    n_windows = F.greatest(F.size(hashes) - (WINDOW_WORDS - 1), F.lit(0))
    return F.sort_array(F.transform(F.slice(hashes, 1, n_windows), pack_window))


def _count_words_in_repeated_windows(words: Column, windows: Column) -> Column:
    """Count the words covered by repeated windows. Hash matches are compared by text to rule out collisions."""

    def unpack_window(packed: Column) -> Column:
        start = packed.bitwiseAND(2**32 - 1).cast("int")
        phrase = F.array_join(F.slice(words, start + 1, WINDOW_WORDS), " ")
        return F.struct(phrase.alias("phrase"), start.alias("start"))

    candidates = F.transform(
        _filter_duplicate_keys(windows, lambda packed: F.shiftright(packed, 32)),
        unpack_window,
    )
    repeated = let(
        F.sort_array(candidates),
        lambda items: _filter_duplicate_keys(items, lambda item: item.phrase),
    )
    positions = F.transform(
        repeated,
        lambda window: F.sequence(window.start, window.start + (WINDOW_WORDS - 1)),
    )
    return F.size(F.array_distinct(F.flatten(positions)))


def _filter_duplicate_keys(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose ``key`` occurs more than once. ``items`` must be sorted by that key."""
    return F.filter(
        items,
        lambda item, i: key(item).isin(
            key(F.get(items, i - 1)), key(F.get(items, i + 1))
        ),
    )


def _log_odds(probability: float | np.ndarray) -> float | np.ndarray:
    return np.log(probability / (1 - probability))
