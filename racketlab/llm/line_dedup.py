"""Remove exact and near-duplicate lines across a corpus, using only built-in Spark functions.

Near duplicates are found with a segment-partition join (Pass-Join; Li, Deng, Wang and Feng, 2011). Each line is split
into ``max_edits + 1`` segments, so at least one is unedited. Segments are indexed by content, number and line length.
Each line probes the index with the few substrings that could be a segment of a line of equal or shorter length.

One earlier match is enough to drop a line, so not all pairs are enumerated. The best candidate is verified first, and
only unmatched lines move on to more candidates, and finally to all of them. Every line stays in the index throughout.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from racketlab.llm.corpus import document_key, let, with_document_attributes
from racketlab.llm.edit_distance import banded_edit_distance
from racketlab.llm.staging import Stage, without_broadcast, staged, workspace
from racketlab.operators.ordered import top_k_per_group

MAX_EDITS = 2
MIN_CHARS = 20
BUCKET_SIZE = 256
SECOND_TRIES = 16
PARITY_BITS = 64


def remove_repeated_lines(
    docs: DataFrame,
    max_edits: int = MAX_EDITS,
    min_chars: int = MIN_CHARS,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Remove duplicate lines from ``text`` in each row of ``docs``, and add ``n_lines`` and ``n_removed_lines``.

    Lines are split on ``\\n`` and ordered by ``doc_id`` (nulls first, ties broken by text hash) and position. A line
    is dropped if an earlier line is identical or, when both have at least ``min_chars`` code points, within
    ``max_edits`` edits. Blank lines are kept. Null text stays null and has no lines; text with all lines removed
    becomes empty. Rows with the same id and text count as one document and get the same result. Texts and lines may
    have any length, empty input gives empty output, and existing columns named like the two counts are overwritten.
    ``bucket_size`` affects only the query plan.
    """
    with workspace(docs.sparkSession, "line-dedup") as stage:
        lines = stage(_extract_distinct_lines(docs))
        verified = verify_candidate_pairs(
            lines.where(F.col("n_chars") >= min_chars), stage, max_edits, bucket_size
        )
        near_duplicates = verified.where("is_close").select("place").distinct()
        first_occurrences = lines.select("place.*").unionByName(
            near_duplicates.select(
                "place.document", F.col("place.line_no").alias("echo_no")
            ),
            allowMissingColumns=True,
        )
        kept_line_nos = F.array_except(
            F.collect_list("line_no"), F.collect_list("echo_no")
        ).alias("kept")
        kept_lines_by_doc = staged(
            first_occurrences.groupBy("document").agg(kept_line_nos), "kept-lines"
        )
    return with_document_attributes(
        docs, kept_lines_by_doc, lambda attributes: _rebuild_text(attributes.kept)
    )


def verify_candidate_pairs(
    lines: DataFrame, stage: Stage, max_edits: int, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Return one row per computed edit distance, with the later line's ``line_id`` and ``place``, and ``is_close``.

    Every line within ``max_edits`` of an earlier one has a row where ``is_close`` is true. ``lines`` must be distinct
    and have a unique ``line_id``, the ``line``, its ``n_chars`` and the sort key ``place``.
    """
    signatures = {"parity": _bigram_parity("line"), "layout": _position_parity("line")}
    matched = stage(
        _filter_lines_sharing_segment(lines, stage, max_edits).withColumns(signatures)
    )
    entries = _build_bucket_entries(matched, stage, max_edits, bucket_size)

    def verify(candidates: DataFrame) -> DataFrame:
        partners = matched.select(
            F.col("line_id").alias("partner_id"), F.col("line").alias("partner")
        )
        pairs = candidates.join(matched, "line_id").join(partners, "partner_id")
        is_close = (
            banded_edit_distance(F.col("line"), F.col("partner"), max_edits)
            <= max_edits
        )
        return stage(
            pairs.select("line_id", "place", "has_more", is_close.alias("is_close"))
        )

    pending_entries, verified = entries, []
    for select_candidates in (
        _select_best_candidate,
        _select_top_candidates,
        _select_all_candidates,
    ):
        verified.append(
            verify(
                select_candidates(
                    _find_earlier_candidates(pending_entries, entries, max_edits)
                )
            )
        )
        is_unresolved = (F.bool_or("has_more") & ~F.bool_or("is_close")).alias(
            "is_open"
        )
        unresolved = stage(
            verified[-1].groupBy("line_id").agg(is_unresolved).where("is_open")
        )
        if unresolved.isEmpty():
            break
        pending_entries = entries.join(unresolved, "line_id", "semi")
    return reduce(DataFrame.union, verified).drop("has_more")


def _extract_distinct_lines(docs: DataFrame) -> DataFrame:
    """Return the distinct non-blank lines, with the position of each first occurrence in ``place``."""
    lines = docs.select(document_key(), "text").select(
        "document", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    grouped_lines = lines.where(~_is_blank(F.col("line"))).groupBy("line")
    return grouped_lines.agg(
        F.min(F.struct("document", "line_no")).alias("place")
    ).withColumns(
        {"line_id": F.monotonically_increasing_id(), "n_chars": F.length("line")}
    )


def _filter_lines_sharing_segment(
    lines: DataFrame, stage: Stage, max_edits: int
) -> DataFrame:
    """Keep lines on either side of an index match with another line. The lookup shuffles only hashes and ids."""
    indexed, probes = _split_index_and_probe_lines(lines, max_edits)
    index = _explode_segments(indexed, max_edits, shifted=False).groupBy("bucket")
    index = stage(
        index.agg(F.min("line_id").alias("owner_id"), F.count("*").alias("n_owners"))
    )
    hits = (
        _explode_segments(probes, max_edits, shifted=True)
        .join(index, "bucket")
        .where("n_owners > 1 OR line_id != owner_id")
    )
    matched_ids = stage(
        hits.select(
            F.explode(F.array("line_id", "owner_id")).alias("line_id")
        ).distinct()
    )
    return lines.join(without_broadcast(matched_ids), "line_id", "semi")


def _build_bucket_entries(
    lines: DataFrame, stage: Stage, max_edits: int, bucket_size: int
) -> DataFrame:
    """Return an entry for each ``bucket`` a line is indexed in or probes. Only probes have a non-null ``surplus``.

    Oversized buckets, such as variants of one template, are split. The shared segment is removed from their lines and
    the remainder is partitioned again, until buckets are small enough or fewer characters than segments remain.
    """
    indexed, probes = _split_index_and_probe_lines(
        lines.select("line_id", "line", "n_chars", "parity", "layout", "place"),
        max_edits,
    )
    entry_dfs = []
    while True:
        indexed, probes = _explode_segments(
            indexed, max_edits, shifted=False
        ), _explode_segments(probes, max_edits, shifted=True)
        is_oversized = F.count_if(F.col("n_chars") > max_edits) > bucket_size
        buckets = stage(indexed.groupBy("bucket").agg(is_oversized.alias("is_crowded")))
        entries = indexed.drop("surplus").unionByName(probes, allowMissingColumns=True)
        entry_dfs.append(
            entries.drop("line", "n_chars").join(
                without_broadcast(buckets.where("NOT is_crowded")), "bucket", "semi"
            )
        )
        if (oversized := buckets.where("is_crowded")).isEmpty():
            return stage(reduce(DataFrame.union, entry_dfs))
        oversized = stage(oversized)
        indexed, probes = (
            stage(side.join(oversized, "bucket", "semi").distinct())
            for side in (indexed, probes)
        )


def _split_index_and_probe_lines(
    lines: DataFrame, max_edits: int
) -> tuple[DataFrame, DataFrame]:
    """Return the index and probe sides of the join. Each probe targets lines ``surplus`` characters shorter."""
    lines = lines.withColumn("bucket", F.lit(0).cast("bigint"))
    length_diffs = F.explode(F.lit(list(range(max_edits + 1))))
    return lines.withColumn("surplus", F.lit(0)), lines.withColumn(
        "surplus", length_diffs
    ).where("surplus <= n_chars")


def _explode_segments(lines: DataFrame, max_edits: int, shifted: bool) -> DataFrame:
    """Return one row per segment (per possible offset if ``shifted``), with its ``bucket`` and the rest of the line.

    Some unedited segment is preceded by as many edits as segments, so segment ``i`` shifts by at most ``i`` relative
    to the start of the line and by at most ``max_edits - i`` relative to its end.
    """
    segment_shifts = [
        [
            [segment, shift]
            for segment in range(max_edits + 1)
            for shift in (range(-segment, segment + 1) if shifted else [0])
            if abs(length_diff - shift) <= max_edits - segment
        ]
        for length_diff in range(max_edits + 1)
    ]
    segment = F.col("choice")[0]
    shift = F.col("choice")[1]
    target_length = F.col("n_chars") - F.col("surplus")
    start, stop = (
        (target_length.cast("bigint") * n / (max_edits + 1)).cast("int")
        for n in (segment, segment + 1)
    )
    position, width = start + shift + 1, stop - start
    # Indexing by character requires a linear scan, so slice ASCII lines as binary. Both paths give the same bytes.
    is_ascii = F.octet_length("line") == F.col("n_chars")
    byte_slice = F.substr(F.col("line").cast("binary"), position, width)
    content = F.when(is_ascii, byte_slice).otherwise(
        F.substr("line", position, width).cast("binary")
    )
    return (
        lines.withColumn("choice", F.explode(F.get(F.lit(segment_shifts), "surplus")))
        .where((position >= 1) & (stop + shift <= F.col("n_chars")))
        .withColumns(
            {
                "bucket": F.xxhash64("bucket", target_length, segment, content),
                "line": F.overlay("line", F.lit(""), position, width),
                "n_chars": F.col("n_chars") - width,
            }
        )
        .drop("choice")
    )


def _find_earlier_candidates(
    pending_entries: DataFrame, entries: DataFrame, max_edits: int
) -> DataFrame:
    """Return candidate pairs from index matches as ``line_id``, ``partner_id`` and ``gap``, their signature distance.

    Lines of equal length probe each other, so only the later line's probes are used. Pairs that differ at only a few
    positions get the smallest ``gap``, because bigrams alone give false positives on permuted digits.
    """
    partners = entries.where("surplus IS DISTINCT FROM 0").select(
        F.struct("*").alias("partner")
    )
    partner = F.col("partner")
    is_hit = (F.col("bucket") == partner.bucket) & (
        F.isnull("surplus") != F.isnull(partner.surplus)
    )
    bigram_dist = F.bit_count(F.col("parity").bitwiseXOR(partner.parity))
    hits = pending_entries.join(
        without_broadcast(partners),
        is_hit & (bigram_dist <= 4 * max_edits) & (partner.place < F.col("place")),
    )
    position_dist = F.least(
        F.bit_count(F.col("layout").bitwiseXOR(partner.layout)),
        F.lit(2 * max_edits + 1),
    )
    return hits.select(
        "line_id",
        partner.line_id.alias("partner_id"),
        (position_dist * PARITY_BITS + bigram_dist).alias("gap"),
    )


def _select_best_candidate(candidates: DataFrame) -> DataFrame:
    has_more = F.min("partner_id") != F.max("partner_id")
    return candidates.groupBy("line_id").agg(
        F.min_by("partner_id", "gap").alias("partner_id"), has_more.alias("has_more")
    )


def _select_top_candidates(candidates: DataFrame) -> DataFrame:
    ranked = top_k_per_group(
        candidates, ["line_id"], ["gap", "partner_id"], SECOND_TRIES, "rank"
    )
    return ranked.groupBy("line_id", "partner_id").agg(
        (F.max("rank") == SECOND_TRIES).alias("has_more")
    )


def _select_all_candidates(candidates: DataFrame) -> DataFrame:
    return candidates.select(
        "line_id", "partner_id", F.lit(False).alias("has_more")
    ).distinct()


def _bigram_parity(line: str) -> Column:
    """Build a signature by flipping one bit per character bigram. An edit removes up to two and adds up to two."""
    return _parity_signature(
        line,
        lambda characters, pos: F.hash(
            F.get(characters, pos - 1), F.get(characters, pos)
        ),
    )


def _position_parity(line: str) -> Column:
    """Build a signature by flipping one bit per (position, character). A substitution changes at most two bits."""
    return _parity_signature(
        line, lambda characters, pos: F.hash(pos, F.get(characters, pos))
    )


def _parity_signature(line: str, hash_at: Callable[[Column, Column], Column]) -> Column:
    def compute_parity(characters: Column) -> Column:
        def flip_bit(signature: Column, pos: Column) -> Column:
            bit = F.pmod(hash_at(characters, pos), PARITY_BITS)
            return signature.bitwiseXOR(
                F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)
            )

        return F.aggregate(
            F.sequence(F.lit(0), F.size(characters)), F.lit(0).cast("bigint"), flip_bit
        )

    return let(F.split(line, ""), compute_parity)


def _is_blank(line: Column) -> Column:
    return F.ltrim(line, F.lit(" \t\x0b\f\r")) == ""


def _rebuild_text(kept_line_nos: Column) -> Column:
    def build_result(lines: Column, line_nos: Column) -> Column:
        return F.struct(
            F.array_join(
                F.transform(line_nos, lambda line_no: F.get(lines, line_no)), "\n"
            ).alias("text"),
            F.coalesce(F.array_size(lines), F.lit(0)).cast("bigint").alias("n_lines"),
            F.coalesce(F.array_size(lines) - F.array_size(line_nos), F.lit(0))
            .cast("bigint")
            .alias("n_removed_lines"),
        )

    def rebuild(lines: Column) -> Column:
        blank_line_nos = F.array_compact(
            F.transform(lines, lambda line, line_no: F.when(_is_blank(line), line_no))
        )
        return let(
            F.sort_array(
                F.concat(blank_line_nos, F.coalesce(kept_line_nos, F.array()))
            ),
            lambda line_nos: build_result(lines, line_nos),
        )

    return let(F.split("text", "\n"), rebuild)
