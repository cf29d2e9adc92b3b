"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its frequent n-grams. All filters share the same hash functions and are stored
together, one bit per language in every slot. ANDing an n-gram's slots gives a bitmask of the languages that contain
it. The predicted language is the one with the highest hit rate after correcting for its filter's false positive rate.
"""

import sys
import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import cache
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from racketlab.llm.batches import map_rows, parts, prepare_workers
from racketlab.llm.corpus import temp_column_name, text_or_empty, with_struct_fields
from racketlab.llm.staging import staged, workspace

UNDETERMINED = "und"
MIN_NGRAM_FREQUENCY = 1e-5
MIN_SCORE = 0.25

NGRAM_ORDERS = (3, 5)
BLOCK_CHARS = 1 << 20
SLOT_BITS = 20
LANGUAGES_AT_ONCE = 1024  # Each filter is 128 KB, so this caps a broadcast at 128 MB.
# Odd 64-bit multipliers: the base of the rolling n-gram hash, and the multipliers that map a hash to its slots.
ROLLING_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
SLOT_MULTIPLIERS = np.array([[0xBF58476D1CE4E5B9], [0x94D049BB133111EB]], np.uint64)
BYTE_TO_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    np.int64
)


@dataclass(frozen=True)
class LanguageBloomFilters:
    """Bloom filters with one ``slices`` row per eight ``languages`` and one false positive rate per language.

    At most ``LANGUAGES_AT_ONCE`` filters are held in memory. The rest stay in the ``later`` DataFrame, and texts are
    scored against one group of filters at a time.
    """

    languages: tuple[str, ...]
    slices: np.ndarray
    false_positive_rates: np.ndarray
    later: DataFrame | None = None

    @classmethod
    def fit(cls, docs: DataFrame, min_frequency: float = MIN_NGRAM_FREQUENCY) -> Self:
        """Fit filters on the full ``text`` of every row with a non-null ``lang``, including duplicate rows.

        Each filter holds the n-grams with a relative frequency of at least ``min_frequency`` in its language, so at
        most ``1 / min_frequency``. This excludes foreign passages, which would saturate every filter in a large corpus.
        """
        prepare_workers(docs.sparkSession)
        labelled = docs.where("lang IS NOT NULL").select(
            "lang", text_or_empty().alias("text")
        )
        with workspace(docs.sparkSession, "language") as stage:
            counts = labelled.mapInArrow(
                _count_ngrams, "lang string, ngram bigint, n bigint"
            )
            counts = stage(counts.groupBy("lang", "ngram").agg(F.sum("n").alias("n")))
            totals = stage(counts.groupBy("lang").agg(F.sum("n").alias("total")))
            frequent_ngrams = counts.join(totals, "lang").where(
                F.col("n") >= min_frequency * F.col("total")
            )
            profiles = frequent_ngrams.groupBy("lang").agg(
                F.collect_list("ngram").alias("ngrams")
            )
            filters = profiles.select(
                "lang", map_rows(bloom_filter, "binary", F.col("ngrams")).alias("bits")
            )
            return cls._first_of(staged(filters, "language-filters"))

    @classmethod
    def _first_of(cls, filters: DataFrame) -> Self:
        language_rows = (
            filters.select("lang").orderBy("lang").head(LANGUAGES_AT_ONCE + 1)
        )
        if len(language_rows) <= LANGUAGES_AT_ONCE:
            return cls.of(filters.collect())
        is_deferred = F.col("lang") >= language_rows[-1].lang
        return replace(
            cls.of(filters.where(~is_deferred).collect()),
            later=filters.where(is_deferred),
        )

    @classmethod
    def of(cls, filters: Iterable[tuple[str, bytes]]) -> Self:
        filters = sorted(filters)
        slices = np.zeros((-(-len(filters) // 8), 1 << SLOT_BITS), np.uint8)
        fill_ratios = []
        for index, (_, packed) in enumerate(filters):
            bits = np.unpackbits(np.frombuffer(packed, np.uint8))
            slices[index // 8] |= bits << (7 - index % 8)
            fill_ratios.append(bits.mean())
        return cls(
            tuple(language for language, _ in filters),
            slices,
            np.array(fill_ratios) ** len(SLOT_MULTIPLIERS),
        )

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and ``score`` to each row of ``docs``, using only its full ``text`` and no shuffle.

        ``score`` is the fraction of the text's n-grams found in the language. Ties go to the language that sorts first.
        The result is ``und`` with score 0 if the text is null or has no letters, or if the model has no languages.
        Duplicate rows get the same result, empty input gives empty output, and existing output columns are overwritten.
        """
        name = temp_column_name()
        return with_struct_fields(self._with_verdict(docs, name), F.col(name)).drop(
            name
        )

    def keep_recognised(
        self, docs: DataFrame, min_score: float = MIN_SCORE
    ) -> DataFrame:
        """Filter to rows scoring at least ``min_score``, or to rows with any letter if the model has no languages."""
        if not self.languages:
            return docs.where(F.col("text").rlike(r"\p{L}"))
        name = temp_column_name()
        is_recognised = (F.col(name).lang_pred != UNDETERMINED) & (
            F.col(name).score >= min_score
        )
        return self._with_verdict(docs, name).where(is_recognised).drop(name)

    def predict(self, text: str) -> tuple[str, float]:
        if not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        hits = np.zeros((len(self.slices), 8), np.int64)
        n_ngrams = 0
        for ngrams in ngram_hashes(text):
            slots = _hash_to_slots(ngrams)
            n_ngrams += len(ngrams)
            for counts, bit_slice in zip(hits, self.slices, strict=True):
                masks = np.bitwise_and.reduce(bit_slice.take(slots))
                counts += np.bincount(masks, minlength=256) @ BYTE_TO_BITS
        hit_rates = hits.ravel()[: len(self.languages)] / n_ngrams
        scores = (hit_rates - self.false_positive_rates) / np.maximum(
            1 - self.false_positive_rates, 1e-9
        )
        return self.languages[scores.argmax()], max(0.0, float(scores.max()))

    def _with_verdict(self, docs: DataFrame, name: str) -> DataFrame:
        group, candidate_col = self, temp_column_name()
        scored = docs.withColumn(name, self._verdict(docs))
        while group.later is not None:
            group = self._first_of(group.later)
            best = F.when(
                F.col(candidate_col).score > F.col(name).score, F.col(candidate_col)
            ).otherwise(F.col(name))
            scored = (
                scored.withColumn(candidate_col, group._verdict(docs))
                .withColumn(name, best)
                .drop(candidate_col)
            )
            scored = staged(scored, "language-scores")
        return scored

    def _verdict(self, docs: DataFrame) -> Column:
        model_bc = docs.sparkSession.sparkContext.broadcast(replace(self, later=None))
        return map_rows(
            lambda text: model_bc.value.predict(text),
            "lang_pred string, score double",
            text_or_empty(),
        )


def ngram_hashes(text: str) -> Iterator[np.ndarray]:
    """Yield n-gram hashes in blocks. Letters are lowercased, and each run of non-letters becomes one separator."""
    overlap = max(NGRAM_ORDERS) - 1
    codes = np.zeros(overlap, np.uint64)
    for start in range(0, len(text) + 1, BLOCK_CHARS):
        block = text[start : start + BLOCK_CHARS] + " " * (
            start + BLOCK_CHARS > len(text)
        )
        folded = _build_case_fold_table().take(
            np.frombuffer(block.encode("utf-32-le"), np.uint32)
        )
        follows_letter = np.concatenate([codes[-1:] != 0, folded[:-1] != 0])
        codes = np.concatenate(
            [codes[-overlap:], folded[(folded != 0) | follows_letter]]
        )
        hashes, selected_hashes = np.uint64(0), []
        for order in range(1, overlap + 2):
            hashes = (
                hashes + codes[overlap + 1 - order : len(codes) + 1 - order]
            ) * ROLLING_HASH_BASE
            if order in NGRAM_ORDERS:
                selected_hashes.append(hashes)
        yield np.concatenate(selected_hashes)


def bloom_filter(ngrams: list[int]) -> bytes:
    bits = np.zeros(1 << SLOT_BITS, bool)
    bits[_hash_to_slots(np.array(ngrams, np.int64).view(np.uint64))] = True
    return np.packbits(bits).tobytes()


def _hash_to_slots(ngrams: np.ndarray) -> np.ndarray:
    return (ngrams * SLOT_MULTIPLIERS >> np.uint64(64 - SLOT_BITS)).view(np.int64)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            for texts in parts(
                batch["text"].filter(pc.equal(batch["lang"], language)), BLOCK_CHARS
            ):
                blocks = (
                    block for text in texts.to_pylist() for block in ngram_hashes(text)
                )
                for ngrams in _coalesce_blocks(blocks):
                    distinct, counts = np.unique(
                        ngrams.view(np.int64), return_counts=True
                    )
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(language, len(distinct)),
                            "ngram": distinct,
                            "n": counts,
                        }
                    )


def _coalesce_blocks(blocks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    buffer, size = [], 0
    for block in blocks:
        buffer.append(block)
        size += len(block)
        if size >= BLOCK_CHARS * len(NGRAM_ORDERS):
            yield np.concatenate(buffer)
            buffer, size = [], 0
    if buffer:
        yield np.concatenate(buffer)


@cache
def _build_case_fold_table() -> np.ndarray:
    """Build a code point lookup table that maps letters and combining marks to lowercase and everything else to 0."""
    characters = map(chr, range(sys.maxunicode + 1))
    return np.fromiter(
        (
            ord(c.lower()[0]) if unicodedata.category(c)[0] in "LM" else 0
            for c in characters
        ),
        np.uint32,
    )
