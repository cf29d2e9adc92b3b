"""Exact substring deduplication: find and remove passages that occur more than once in a corpus.

A suffix array over the whole corpus would not fit on one machine, so it is built in buckets:

1. Split texts into chunks, such that all occurrences of a window land in the same bucket (``anchors``).
2. Fetch only the chunks that share a bucket. Deduplicate identical chunks (by ``stretch_id``) and keep a count.
3. Scan each bucket's suffix array for maximal repeats (``suffix_intervals``). An oversized bucket is first split
   by dividing its chunks into shorter ones, down to single windows if necessary.
4. Join the results back to every occurrence of the chunk.

Passage length can also be measured in words. The same search then runs on texts encoded with one code per word.

Texts are UTF-8 bytes of any length, null is treated as empty, and matches never cross document boundaries. Each row
counts as a document, so duplicate rows count as repeats. Empty input produces empty output.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, pairwise

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from racketlab.llm import anchors, word_codes
from racketlab.llm.batches import map_rows, map_small_groups, find_run_boundaries
from racketlab.llm.corpus import (
    document_key,
    let,
    with_document_attributes,
    with_struct_fields,
)
from racketlab.llm.edit_distance import common_prefix_length
from racketlab.llm.staging import Stage, without_broadcast, staged, workspace
from racketlab.llm.suffix_intervals import AnchoredChunk, find_repeat_occurrences

MIN_BYTES = 400
MIN_WORDS = 51
MAX_REMOVED_FRACTION = 0.5
BUCKET_SIZE = 512
BUCKET_SPLIT_FACTOR = 8
INITIAL_CONTEXT_BYTES = 64
ROWS_PER_BATCH = 10_000


def find_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    bucket_size: int = BUCKET_SIZE,
    min_words: int | None = None,
) -> DataFrame:
    """Add ``spans`` and ``passages`` to every row of ``docs``, replacing any existing columns with those names.

    ``spans`` lists the maximal byte ranges (``start``, ``stop``) covered by substrings of ``min_bytes`` that also
    occur elsewhere, including in the same document. ``passages`` lists the ranges covered by repeated sequences of
    ``min_words`` words, ignoring whitespace differences, each with its ``n_words``; it is empty without ``min_words``.
    ``bucket_size`` affects only the query plan.
    """
    with workspace(docs.sparkSession, "repeats") as stage:
        spans = _RepeatSearch(stage, min_bytes, bucket_size, nested=False).covered(
            _select_document_bytes(docs, _text_bytes()), unit=1
        )
    if min_words is None:
        no_passages = F.array().cast(word_codes.PASSAGES_SCHEMA).alias("passages")
        return with_document_attributes(
            docs,
            spans,
            lambda attrs: F.struct(
                F.coalesce(attrs.spans, F.array()).alias("spans"), no_passages
            ),
        )

    with workspace(docs.sparkSession, "repeats") as stage:
        encoded = stage(
            _select_document_bytes(
                docs, map_rows(word_codes.encode, "binary", _text_bytes())
            )
        )
        search = _RepeatSearch(
            stage, min_words * word_codes.CODE_WIDTH, bucket_size, nested=False
        )
        word_runs = search.covered(
            encoded, unit=word_codes.CODE_WIDTH
        ).withColumnRenamed("spans", "runs")

    def build_repeat_columns(attrs: Column) -> Column:
        udf_input = F.when(
            attrs.runs.isNotNull(),
            F.struct(_text_bytes().alias("text"), attrs.runs.alias("runs")),
        )
        passages = map_rows(
            lambda row: word_codes.locate_word_runs(**row) if row else [],
            word_codes.PASSAGES_SCHEMA,
            udf_input,
        )
        return F.struct(
            F.coalesce(attrs.spans, F.array()).alias("spans"),
            passages.alias("passages"),
        )

    return with_document_attributes(
        docs, spans.join(word_runs, "document", "full"), build_repeat_columns
    )


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    bucket_size: int = BUCKET_SIZE,
    min_words: int | None = None,
) -> DataFrame:
    """Run ``find_repeats``, then remove both the spans and the passages from every row with ``remove_spans``."""
    passages = F.transform("passages", lambda passage: passage.dropFields("n_words"))
    return remove_spans(
        find_repeats(docs, min_bytes, bucket_size, min_words),
        _merge_overlapping_spans(F.concat("spans", passages)),
    )


def remove_spans(docs: DataFrame, spans: Column) -> DataFrame:
    """Add or replace the ``spans``, ``kept_bytes`` and ``kept_text`` columns. Spans must be sorted and disjoint.

    ``kept_bytes`` is the text outside the spans. ``kept_text`` also drops any character that a span partly covers,
    and is null for null text.
    """
    return with_struct_fields(
        docs,
        let(spans, lambda ranges: let(_text_bytes(), partial(_strip_spans, ranges))),
    )


def drop_overtrimmed_documents(
    docs: DataFrame, max_removed_fraction: float = MAX_REMOVED_FRACTION
) -> DataFrame:
    """Keep rows from ``remove_spans`` that have a word left and lost at most ``max_removed_fraction`` of the bytes."""
    n_bytes = F.octet_length("text")
    return docs.where(
        F.col("kept_text").rlike(r"\S")
        & (n_bytes - F.length("kept_bytes") <= max_removed_fraction * n_bytes)
    )


def repeat_groups(
    docs: DataFrame, min_bytes: int = MIN_BYTES, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Return one row per repeat occurrence: ``repeat_id``, ``length``, ``n_occurrences``, ``doc_id``, ``start``.

    Each group is a maximal repeat with all of its occurrences, and every repeated substring of ``min_bytes`` is part of
    a group with exactly the same occurrences. A bucket sees only segments of a long repeat, so these are merged and
    extended to the repeat's true boundaries. Occurrences are deduplicated across rows with the same id and text.
    """
    with workspace(docs.sparkSession, "repeats") as stage:
        search = _RepeatSearch(stage, min_bytes, bucket_size, nested=True)
        chunks = search.shared_stretches(_select_document_bytes(docs, _text_bytes()))
        first = F.col("start") + F.col("offset")
        starts = F.explode(
            F.sequence(first, first + (F.col("copies") - 1) * F.col("period"), "period")
        ).alias("start")
        segments = chunks.join(search.repeats(chunks), "stretch_id").select(
            "repeat_id", "length", "document", starts
        )
        segments = stage(segments.distinct())
        chains = stage(_merge_section_chains(segments, stage))
        occurrences = stage(
            segments.drop("length").join(
                chains.select("repeat_id", "length"), "repeat_id"
            )
        )
        matched_docs = stage(occurrences.select("document").distinct())
        texts = stage(
            _select_document_bytes(docs, _text_bytes()).join(
                matched_docs, "document", "semi"
            )
        )
        extended = _apply_match_extensions(
            chains.join(
                _compute_match_extensions(occurrences, texts, stage), "repeat_id"
            ),
            "origin",
        )
        # Chains that extend to the same repeat share its first occurrence and length. Each of them has all of the
        # repeat's occurrences, so it is safe to keep any one.
        repeat_key = "home", "origin", "length"
        groups = stage(extended.dropDuplicates([*repeat_key, "n_occurrences"]))
        joined = occurrences.drop("length").join(groups, "repeat_id")
        repeat_id = F.md5(F.to_json(F.struct(*repeat_key)))
        start = F.col("start") - F.col("left")
        columns = (
            repeat_id.alias("repeat_id"),
            "length",
            "n_occurrences",
            "document.doc_id",
            start.alias("start"),
        )
        return staged(joined.select(*columns), "repeat-groups")


@dataclass(frozen=True)
class _RepeatSearch:
    stage: Stage
    min_bytes: int
    bucket_size: int
    nested: bool

    def covered(self, contents: DataFrame, unit: int) -> DataFrame:
        """Return the merged ``spans`` of each ``document`` that has a repeat, in whole units of ``unit`` bytes."""
        chunks = self.shared_stretches(contents)
        offset = F.col("offset")
        chunk_spans = self.stage(
            _merge_spans_by_key(
                self.repeats(chunks), "stretch_id", offset, offset + F.col("length")
            )
        )
        spans = chunks.join(chunk_spans, "stretch_id").withColumn(
            "span", F.explode("spans")
        )
        start = F.expr(f"(start + span.start + {unit - 1}) DIV {unit}")
        stop = F.expr(f"(start + (copies - 1) * period + span.stop) DIV {unit}")
        return staged(
            _merge_spans_by_key(spans, "document", start.cast("int"), stop.cast("int")),
            "repeated-spans",
        )

    def shared_stretches(self, contents: DataFrame) -> DataFrame:
        """Return the chunks that share a bucket, with their bytes. Each occurs ``copies`` times, ``period`` apart."""
        chunk_arrays = map_rows(
            partial(anchors.stretches, window=self.min_bytes),
            anchors.ANCHORED_CHUNKS_SCHEMA,
            F.col("bytes"),
        )
        chunked_docs = contents.select("document", chunk_arrays.alias("cut")).select(
            "document", "cut.*"
        )
        fields = chunked_docs.columns[1:]
        chunks = self.stage(
            chunked_docs.select("document", F.inline(F.arrays_zip(*fields)))
        )
        shared_buckets = self.stage(
            chunks.groupBy("bucket")
            .agg(F.sum("times").alias("n"))
            .where("n > 1")
            .drop("n")
        )
        candidates = chunks.join(shared_buckets, "bucket", "semi").groupBy("document")
        candidates = self.stage(
            candidates.agg(
                F.sort_array(F.collect_set(F.struct(*fields))).alias("wanted")
            )
        )
        texts = contents.join(without_broadcast(candidates), "document")

        def add_content(text: Column) -> Column:
            return F.transform(
                "wanted",
                lambda c: c.withField("content", F.substr(text, c.start + 1, c.size)),
            )

        fetched = texts.select(
            "document", F.inline(let(F.col("bytes"), add_content))
        ).withColumnRenamed("times", "copies")
        n_windows = F.col("size") - self.min_bytes + 1
        return self.stage(
            fetched.withColumns({"stretch_id": _chunk_id(), "period": n_windows})
        )

    def repeats(self, chunks: DataFrame, max_windows: int | None = None) -> DataFrame:
        """Return ``stretch_id``, ``offset``, ``length`` and ``repeat_id`` for the repeats within ``chunks``."""
        distinct = chunks.groupBy("stretch_id", "bucket", "anchor", "content")
        distinct = self.stage(distinct.agg(F.sum("copies").alias("copies")))
        oversized = self.stage(
            distinct.groupBy("bucket").count().where(F.col("count") > self.bucket_size)
        )
        matches = map_small_groups(
            distinct.join(oversized, "bucket", "anti"),
            ["bucket"],
            partial(_scan_buckets, min_bytes=self.min_bytes, nested=self.nested),
            "stretch_id binary, offset int, length int, repeat_id binary",
        )
        if not oversized.isEmpty():
            max_windows = max(1, (max_windows or self.min_bytes) // BUCKET_SPLIT_FACTOR)
            subchunks = self._divided(
                distinct.join(oversized, "bucket", "semi"), max_windows
            )
            submatches = subchunks.join(
                self.repeats(subchunks, max_windows), "stretch_id"
            )
            matches = matches.union(
                submatches.select(
                    "whole_id", F.col("shift") + F.col("offset"), "length", "repeat_id"
                )
            )
        return self.stage(matches)

    def _divided(self, chunks: DataFrame, max_windows: int) -> DataFrame:
        """Split chunks every ``max_windows`` windows, counting back from the anchor.

        The windows of a subchunk overlap except at the edges, and the bytes they share determine its new bucket key.
        """
        anchor = F.col("anchor")
        last_window = F.length("content") - self.min_bytes
        overlap_start = anchor - F.col("part") * max_windows
        first = F.greatest(overlap_start - max_windows + 1, F.lit(0))
        last = F.least(overlap_start, last_window)
        part_numbers = F.sequence(
            *(
                (offset / max_windows).cast("int")
                for offset in (anchor - last_window, anchor)
            )
        )
        overlap = F.substr(
            "content", overlap_start + 1, F.lit(self.min_bytes - max_windows + 1)
        )
        subchunks = chunks.withColumn("part", F.explode(part_numbers)).select(
            F.col("stretch_id").alias("whole_id"),
            first.alias("shift"),
            F.xxhash64("bucket", "part", overlap).alias("bucket"),
            (anchor - first).alias("anchor"),
            F.substr("content", first + 1, last - first + self.min_bytes).alias(
                "content"
            ),
            "copies",
        )
        return subchunks.withColumn("stretch_id", _chunk_id())


def _scan_buckets(
    table: pa.Table, min_bytes: int, nested: bool
) -> Iterator[Iterator[tuple]]:
    chunk_ids = table["stretch_id"].to_pylist()
    chunks = list(
        map(
            AnchoredChunk,
            *(table[field].to_pylist() for field in AnchoredChunk._fields),
        )
    )
    rows = (
        (
            chunk_ids[start + chunk_index],
            offset,
            len(repeat),
            xxhash.xxh128_digest(repeat),
        )
        for start, end in pairwise(
            find_run_boundaries(table["bucket"].to_numpy()).tolist()
        )
        for chunk_index, offset, repeat in find_repeat_occurrences(
            chunks[start:end], min_bytes, nested
        )
    )
    for batch in batched(rows, ROWS_PER_BATCH):
        yield zip(*batch, strict=True)


def _merge_section_chains(segments: DataFrame, stage: Stage) -> DataFrame:
    """Chain contiguous segments with the same occurrence layout. Return each chain's first id and total length."""
    origins = stage(
        segments.groupBy("repeat_id").agg(
            F.min(F.struct("document", "start")).start.alias("origin")
        )
    )
    layouts = (
        segments.join(origins, "repeat_id")
        .groupBy("repeat_id", "origin", "length")
        .agg(
            F.count("*").alias("n_occurrences"),
            F.min("document").alias("home"),
            F.bit_xor(F.xxhash64("document", F.col("start") - F.col("origin"))).alias(
                "layout"
            ),
        )
    )
    layout_key = ["home", "layout", "n_occurrences"]
    window = Window.partitionBy(*layout_key).orderBy("origin", "length")
    stop = F.col("origin") + F.col("length")
    is_new_chain = F.col("origin") > F.max(stop).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    chains = layouts.withColumn("starts_anew", is_new_chain).withColumn(
        "chain", F.count_if("starts_anew").over(window)
    )
    first_segment_id = F.min_by("repeat_id", F.struct("origin", "length")).alias(
        "repeat_id"
    )
    extent = F.min("origin").alias("origin"), (F.max(stop) - F.min("origin")).alias(
        "length"
    )
    return (
        chains.groupBy(*layout_key, "chain")
        .agg(first_segment_id, *extent)
        .drop("layout", "chain")
    )


def _compute_match_extensions(
    groups: DataFrame,
    texts: DataFrame,
    stage: Stage,
    context_bytes: int = INITIAL_CONTEXT_BYTES,
) -> DataFrame:
    """For each ``repeat_id``, count the bytes to the ``left`` and ``right`` that match across all occurrences.

    This is the common prefix length of the minimum and maximum contexts. Groups that match over all ``context_bytes``
    are extended recursively with a larger context.
    """
    start = F.col("start")
    left_length = F.least(start, F.lit(context_bytes))
    contexts = {
        "left": F.unhex(
            F.reverse(F.hex(F.substr("bytes", start - left_length + 1, left_length)))
        ),
        "right": F.substr("bytes", start + F.col("length") + 1, F.lit(context_bytes)),
    }
    # The aggregation sorts its input, so extract the contexts first to avoid carrying the full text per occurrence.
    context_df = (
        groups.join(texts, "document")
        .withColumns(contexts)
        .select("repeat_id", *contexts)
    )
    prefix_digits = {
        side: common_prefix_length(F.hex(F.min(side)), F.hex(F.max(side)))
        for side in contexts
    }
    match_lengths = (
        (n_digits / 2).cast("int").alias(side)
        for side, n_digits in prefix_digits.items()
    )
    extensions = stage(context_df.groupBy("repeat_id").agg(*match_lengths))
    needs_more_context = F.greatest(*contexts) == context_bytes
    if extensions.where(needs_more_context).isEmpty():
        return extensions
    pending = _apply_match_extensions(
        groups.join(stage(extensions.where(needs_more_context)), "repeat_id"), "start"
    )
    remaining = _compute_match_extensions(
        stage(pending.drop(*contexts)),
        texts,
        stage,
        context_bytes * BUCKET_SPLIT_FACTOR,
    )
    return (
        extensions.union(remaining)
        .groupBy("repeat_id")
        .agg(*(F.sum(side).cast("int").alias(side) for side in contexts))
    )


def _apply_match_extensions(df: DataFrame, start_col: str) -> DataFrame:
    left, right = F.col("left"), F.col("right")
    return df.withColumns(
        {start_col: F.col(start_col) - left, "length": F.col("length") + left + right}
    )


def _merge_spans_by_key(
    df: DataFrame, key: str, start: Column, stop: Column
) -> DataFrame:
    grouped = df.groupBy(key).agg(
        F.collect_set(F.struct(start.alias("start"), stop.alias("stop"))).alias("spans")
    )
    return grouped.withColumn("spans", _merge_overlapping_spans(F.col("spans")))


def _merge_overlapping_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans and return them in sorted order."""

    def merge(bounds: Column) -> Column:
        starts = F.filter(
            bounds[0],
            lambda start, i: F.coalesce(start > F.get(bounds[1], i - 1), F.lit(True)),
        )
        stops = F.filter(
            bounds[1],
            lambda stop, i: F.coalesce(stop < F.get(bounds[0], i + 1), F.lit(True)),
        )
        return F.zip_with(
            starts,
            stops,
            lambda start, stop: F.struct(start.alias("start"), stop.alias("stop")),
        )

    return let(F.array(F.sort_array(spans.start), F.sort_array(spans.stop)), merge)


def _strip_spans(spans: Column, text: Column) -> Column:
    starts = F.array_prepend(spans.stop, 0)
    stops = F.array_append(spans.start, F.length(text))

    def slice_text(start: Column, stop: Column) -> Column:
        return F.substr(text, start + 1, stop - start).cast("string")

    def align_to_char(position: Column, direction: int) -> Column:
        candidates = [position + direction * step for step in range(4)]
        boundaries = (
            F.when(~F.substr(text, pos + 1, F.lit(1)).between(b"\x80", b"\xbf"), pos)
            for pos in candidates
        )
        return F.coalesce(*boundaries, position)

    text_slices = F.zip_with(
        starts,
        stops,
        lambda a, b: slice_text(align_to_char(a, 1), align_to_char(b, -1)),
    )
    return F.struct(
        spans.alias("spans"),
        F.array_join(F.zip_with(starts, stops, slice_text), "")
        .cast("binary")
        .alias("kept_bytes"),
        F.when(F.isnotnull("text"), F.array_join(text_slices, "")).alias("kept_text"),
    )


def _select_document_bytes(docs: DataFrame, content: Column) -> DataFrame:
    return docs.select(document_key(), content.alias("bytes"))


def _text_bytes() -> Column:
    return F.coalesce(F.col("text"), F.lit("")).cast("binary")


def _chunk_id() -> Column:
    return F.unhex(F.left(F.sha2("content", 256), F.lit(32)))
