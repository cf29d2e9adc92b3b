"""Lempel-Ziv phrase fingerprints, whose similarity estimates how well one text compresses with another's dictionary.

The bytes of a text are parsed with LZ78: each phrase is the shortest continuation not yet in the dictionary. The
signature is the smallest hashes of the phrase set (Raff and Nicholas, 2017). No tokenizer or language is assumed.
"""

import gc
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from racketlab.functions.numeric import splitmix64_hash
from racketlab.llm.batches import map_rows, find_run_boundaries
from racketlab.llm.corpus import let

SIGNATURE_SIZE = 128
PHRASES_PER_BATCH = 1 << 16


def with_signatures(
    df: DataFrame, columns: Mapping[str, str], size: int = SIGNATURE_SIZE
) -> DataFrame:
    """Add signature columns without a shuffle. ``columns`` maps each output column to its source text column.

    A signature holds up to ``size`` of the smallest distinct 32-bit phrase hashes of the full text, in ascending
    order. Identical texts get identical signatures. Null and empty texts get an empty signature.
    Existing columns with an output name are replaced, and empty input produces empty output.
    """
    signature_fn = partial(_compute_signature, size=size)
    binary_cols = {name: F.col(text).cast("binary") for name, text in columns.items()}
    return df.withColumns(
        {
            name: map_rows(signature_fn, "array<int>", text)
            for name, text in binary_cols.items()
        }
    )


def estimate_jaccard_similarity(
    left: Column, right: Column, size: int = SIGNATURE_SIZE
) -> Column:
    """Estimate the Jaccard similarity of two phrase sets from signatures of the given ``size``.

    The smallest hashes of the union are a uniform sample of it, and each signature records which of them occur in its
    text. Two empty texts have a similarity of 1.
    """

    def compute_overlap_ratio(sample: Column) -> Column:
        intersection = F.array_intersect(sample, F.array_intersect(left, right))
        return F.when(F.size(sample) == 0, 1.0).otherwise(
            F.size(intersection) / F.size(sample)
        )

    return let(
        F.slice(F.sort_array(F.array_union(left, right)), 1, size),
        compute_overlap_ratio,
    )


def phrase_lengths(text: bytes) -> list[int]:
    """Return the LZ78 phrase lengths in order, ignoring a trailing phrase that is already in the dictionary trie."""
    node = root = {}
    lengths, length = [], 1
    for byte in text:
        if byte in node:
            node = node[byte]
            length += 1
        else:
            node[byte] = {}
            lengths.append(length)
            node, length = root, 1
    return lengths


@contextmanager
def _pause_gc() -> Iterator[None]:
    """Pause garbage collection. Scanning a trie's thousands of acyclic dicts for cycles would double parsing time."""
    gc.disable()
    try:
        yield
    finally:
        gc.enable()


@_pause_gc()
def _compute_signature(text: bytes | None, size: int) -> np.ndarray:
    """Return the ``size`` smallest distinct phrase hashes. A phrase hash is the sum of its (byte, offset) hashes."""
    remaining = np.frombuffer(text or b"", np.uint8)
    lengths = np.array(phrase_lengths(text or b""))
    signature = np.empty(0, np.int32)
    for start in range(0, len(lengths), PHRASES_PER_BATCH):
        batch_lengths = lengths[start : start + PHRASES_PER_BATCH]
        ends = batch_lengths.cumsum()
        offsets = np.arange(ends[-1]) - np.repeat(ends - batch_lengths, batch_lengths)
        hashes = np.add.reduceat(
            splitmix64_hash(remaining[: ends[-1]], offsets), ends - batch_lengths
        ).astype(np.int32)
        hashes = np.sort(np.concatenate([signature, hashes]))
        signature = hashes[find_run_boundaries(hashes)[:-1][:size]]
        remaining = remaining[ends[-1] :]
    return signature
