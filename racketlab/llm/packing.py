"""Pack tokenized documents into training sequences with shortest-pack-first histogram packing (Krell et al., 2021).

The packing plan is computed from the histogram of piece lengths, whose size depends on the sequence length rather than
the corpus size. Pieces are then ranked by descending length and joined to the plan on that rank.
"""

import heapq
from collections.abc import Iterator, Mapping
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from racketlab.llm.corpus import let, temp_column_name, with_struct_fields
from racketlab.llm.staging import staged
from racketlab.llm.tokenizing import BYTES_PER_ID, token_ids
from racketlab.operators.joins import MAX_BROADCAST_ROWS
from racketlab.operators.ordered import SkewSafeWindow
from racketlab.sources.tables import create_small_dataframe

SEQUENCE_LENGTH = 2048
EOS_TOKEN_ID = 1


class Placement(NamedTuple):
    """Maps ``n`` pieces starting at ``first_rank`` to ``n`` sequences starting at ``first_sequence``, at ``offset``."""

    first_rank: int
    n: int
    first_sequence: int
    offset: int


def split_into_pieces(
    docs: DataFrame,
    tokenizer_path: str | Path,
    max_length: int = SEQUENCE_LENGTH,
    eos_token_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenize each row, append ``eos_token_id``, and split into pieces of ``max_length`` tokens plus any remainder.

    Columns: ``doc_id``, ``start`` (token offset in the document), ``length``, ``doc_tokens``, and ``ids`` as
    little-endian 32-bit integers. Null or empty text gives one piece with only the EOS token. Duplicate rows are kept.
    """

    def split_ids(ids: Column) -> Column:
        doc_tokens = (F.length(ids) / BYTES_PER_ID).cast("bigint")

        def build_piece(start: Column) -> Column:
            return F.struct(
                start.alias("start"),
                F.least(doc_tokens - start, F.lit(max_length)).alias("length"),
                doc_tokens.alias("doc_tokens"),
                F.substr(
                    ids, start * BYTES_PER_ID + 1, F.lit(max_length * BYTES_PER_ID)
                ).alias("ids"),
            )

        return F.transform(
            F.sequence(F.lit(0), doc_tokens - 1, F.lit(max_length)), build_piece
        )

    ids_with_eos = F.concat("ids", F.lit(eos_token_id.to_bytes(BYTES_PER_ID, "little")))
    tokenized = docs.select("doc_id", token_ids("text", tokenizer_path).alias("ids"))
    return tokenized.select("doc_id", F.inline(let(ids_with_eos, split_ids)))


def pack(pieces: DataFrame, max_length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it. Sequences are filled contiguously from 0.

    Pieces need ``doc_id``, ``start`` and a ``length`` from 1 to ``max_length``. Ties in length are broken by id and
    start, so packing is deterministic except for pieces that tie on all three. Other columns pass through and are
    shuffled at most once; existing output columns are overwritten. Empty input gives empty output.
    """
    spark = pieces.sparkSession
    row_id_col = temp_column_name()
    placement_col = temp_column_name()
    staged_pieces = staged(pieces, "pieces")
    metadata = staged_pieces.metadataColumn("_metadata")
    pieces = staged_pieces.withColumn(
        row_id_col,
        F.struct(metadata.row_index.alias("number"), metadata.file_name.alias("file")),
    )
    valid_length = F.when(F.col("length").between(1, max_length), F.col("length"))
    histogram = dict(pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(f"every piece must have a length from 1 to {max_length}")

    # Bin ranks into as many blocks as there are placements, which turns the range join into an equi-join.
    placements = list(shortest_pack_first(histogram, max_length))
    block_size = sum(histogram.values()) // max(len(placements), 1) + 1
    plan_rows = [
        (block, *placement)
        for placement in placements
        for block in range(
            placement.first_rank // block_size,
            (placement.first_rank + placement.n - 1) // block_size + 1,
        )
    ]
    plan = create_small_dataframe(
        spark,
        plan_rows,
        "block bigint, first_rank bigint, n bigint, first_sequence bigint, offset bigint",
    )
    plan = F.broadcast(plan) if len(plan_rows) <= MAX_BROADCAST_ROWS else plan

    keys = pieces.select(
        (-F.col("length")).alias("shortness"), "doc_id", "start", row_id_col
    )
    ranked = (
        SkewSafeWindow.of(keys, [], keys.columns)
        .numbered("rank")
        .rows.withColumn("rank", F.col("rank") - 1)
    )
    relative_rank = F.col("rank") - F.col("first_rank")
    assignments = (
        ranked.withColumn(
            "block", F.call_function("div", F.col("rank"), F.lit(block_size))
        )
        .join(plan, "block")
        .where((relative_rank >= 0) & (relative_rank < F.col("n")))
        .select(
            row_id_col,
            F.struct(
                (F.col("first_sequence") + relative_rank).alias("sequence_id"), "offset"
            ).alias(placement_col),
        )
    )
    return with_struct_fields(
        pieces.join(staged(assignments, "places"), row_id_col), F.col(placement_col)
    ).drop(row_id_col, placement_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with unpadded ``ids`` and its pieces' ``doc_ids`` and ``lengths`` in order."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces)
    return sequences.select(
        "sequence_id",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.length").alias("lengths"),
    )


def shortest_pack_first(
    histogram: Mapping[int, int], max_length: int
) -> Iterator[Placement]:
    """Assign pieces, longest first, to the shortest packs, opening new packs only when no existing pack has room.

    Packs with the same combination of lengths are tracked together as a range of consecutive sequences.
    """
    pack_heap: list[tuple[int, int, int]] = (
        []
    )  # Min-heap of (tokens used, first sequence, number of packs).
    rank = n_sequences = 0
    for length, n_remaining in sorted(histogram.items(), reverse=True):
        while n_remaining:
            if pack_heap and pack_heap[0][0] + length <= max_length:
                used_tokens, first_sequence, n_packs = heapq.heappop(pack_heap)
            else:
                # Open only as many packs as this length fills, since there may be too few shorter pieces to fill more.
                used_tokens = 0
                first_sequence = n_sequences
                n_packs = max(1, n_remaining // (max_length // length))
                n_sequences += n_packs
            n_placed = min(n_remaining, n_packs)
            yield Placement(rank, n_placed, first_sequence, used_tokens)
            heapq.heappush(pack_heap, (used_tokens + length, first_sequence, n_placed))
            if n_placed < n_packs:
                heapq.heappush(
                    pack_heap,
                    (used_tokens, first_sequence + n_placed, n_packs - n_placed),
                )
            rank = rank + n_placed
            n_remaining = n_remaining - n_placed
