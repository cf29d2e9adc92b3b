"""Encode text as one fixed-width code per word, so that a search for repeated bytes finds repeated words.

Words are split on ASCII whitespace. Each code is a 32-bit hash, so two passages that differ in one word collide with a
probability of about one in four billion.
"""

import re

import numpy as np
import xxhash

CODE_WIDTH = 4
WORD_PATTERN = re.compile(rb"\S+")
PASSAGES_SCHEMA = "array<struct<start: int, stop: int, n_words: int>>"


def encode(text: bytes) -> bytes:
    return np.fromiter(map(xxhash.xxh32_intdigest, text.split()), "<u4").tobytes()


def locate_word_runs(text: bytes, runs: list[dict]) -> list[tuple[int, int, int]]:
    """Return the start byte offset, stop byte offset and word count of each run of words in the text."""
    word_spans = [match.span() for match in WORD_PATTERN.finditer(text)]
    return [
        (
            word_spans[run["start"]][0],
            word_spans[run["stop"] - 1][1],
            run["stop"] - run["start"],
        )
        for run in runs
    ]
