"""Byte-level BPE encoding and decoding using the merge ranks from a tiktoken file.

Texts are pre-tokenized into pieces, and each batch's distinct pieces are bucketed by length. A bucket is a padded
matrix of token ids. Each iteration merges the leftmost lowest-rank pair in every row and shifts the remaining tokens
left; rows with no merges remaining are removed from the matrix. Pair ranks are looked up in a hash table.
"""

import base64
import heapq
import sys
from dataclasses import dataclass
from functools import cache
from itertools import accumulate, pairwise
from pathlib import Path
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import Column, SparkSession

from racketlab.llm.batches import (
    concatenate_lists,
    map_batches,
    parts,
    find_run_boundaries,
)
from racketlab.llm.corpus import text_or_empty

# Pre-tokenization pattern used with the byte-level rank files.
PRETOKENIZE_PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

BUCKET_WIDTHS = (4, 8, 12, 16, 24, 32, 64, 128, 256, 512)
ENCODE_CHUNK_SIZE = 2 << 20
NO_TOKEN = np.iinfo(
    np.int32
).max  # Sentinel for row padding and for the rank of an unmergeable pair.


@dataclass(frozen=True)
class ByteBpe:
    """Byte-level BPE tokenizer in which a token's id is its rank.

    ``pairs`` indexes every mergeable pair of ids, and ``merged`` holds the resulting token ids.
    """

    tokens: pa.Array
    byte_ids: np.ndarray
    pairs: pd.Index
    merged: np.ndarray
    too_new: regex.Pattern

    @classmethod
    def load(cls, path: str | Path) -> Self:
        lines = filter(None, Path(path).read_bytes().splitlines())
        return cls.of(
            {
                base64.b64decode(token): int(rank)
                for token, rank in map(bytes.split, lines)
            }
        )

    @classmethod
    def of(cls, ranks: dict[bytes, int]) -> Self:
        merges = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        id_to_token = {rank: token for token, rank in ranks.items()}
        return cls(
            pa.array(map(id_to_token.get, range(max(id_to_token) + 1)), pa.binary()),
            np.array([ranks[bytes([byte])] for byte in range(256)], np.int32),
            pd.Index(list(merges), np.int64),
            np.array([*merges.values(), NO_TOKEN], np.int32),
            _unsupported_letters_pattern(),
        )

    def encode(self, text: Column | str) -> Column:
        """Encode the full text to ids, matching tiktoken without special tokens. Null or empty text yields no ids."""
        broadcast = SparkSession.active().sparkContext.broadcast(self)
        return map_batches(
            lambda texts: broadcast.value.encode_batch(texts),
            "array<int>",
            text_or_empty(text),
        )

    def decode(self, ids: Column) -> Column:
        """Decode token ids to bytes. Return null if the list is null or contains an invalid id."""
        broadcast = SparkSession.active().sparkContext.broadcast(self)
        return map_batches(
            lambda id_lists: broadcast.value.decode_batch(id_lists), "binary", ids
        )

    def encode_batch(self, texts: pa.Array) -> pa.ListArray:
        encoded = []
        for chunk in parts(texts, ENCODE_CHUNK_SIZE):
            pieces = pa.array(
                [self._split(text) for text in chunk.to_pylist()], pa.list_(pa.string())
            )
            dict_array = pieces.values.dictionary_encode()
            encoded.append(
                concatenate_lists(
                    self._encode_pieces(dict_array.dictionary).take(dict_array.indices),
                    pieces.offsets,
                )
            )
        return pa.concat_arrays(encoded)

    def decode_batch(self, id_lists: pa.ListArray) -> pa.Array:
        decoded = []
        for chunk in parts(id_lists, ENCODE_CHUNK_SIZE):
            ids = chunk.flatten().fill_null(-1).to_numpy()
            tokens = self.tokens.take(
                pa.array(ids, mask=(ids < 0) | (ids >= len(self.tokens)))
            )
            offsets = np.cumulative_sum(
                chunk.value_lengths().fill_null(0).to_numpy(), include_initial=True
            )
            decoded.append(
                pc.binary_join(
                    pa.ListArray.from_arrays(offsets, tokens, mask=chunk.is_null()), b""
                )
            )
        return pa.concat_arrays(decoded)

    def _split(self, text: str) -> list[str]:
        if text.isascii() or not self.too_new.search(text):
            return PRETOKENIZE_PATTERN.findall(text)
        offsets = accumulate(
            map(len, PRETOKENIZE_PATTERN.findall(self.too_new.sub("\ufffd", text))),
            initial=0,
        )
        return [text[start:stop] for start, stop in pairwise(offsets)]

    def _encode_pieces(self, pieces: pa.StringArray) -> pa.ListArray:
        """Encode each piece. Token ids overwrite its byte ids in place, as it never has more tokens than bytes."""
        lengths = pc.binary_length(pieces).to_numpy()
        starts = np.cumulative_sum(lengths, include_initial=True)
        ids = self.byte_ids[np.frombuffer(pieces.buffers()[2], np.uint8, starts[-1])]
        for prev_width, width in pairwise((1, *BUCKET_WIDTHS)):
            rows = np.flatnonzero((lengths > prev_width) & (lengths <= width))
            is_filled = np.arange(width) < lengths[rows, None]
            positions = (starts[rows, None] + np.arange(width))[is_filled]
            matrix = np.full(is_filled.shape, NO_TOKEN, np.int32)
            matrix[is_filled] = ids[positions]
            ids[positions] = self._merge_rows(matrix)[is_filled]
        for row in np.flatnonzero(lengths > BUCKET_WIDTHS[-1]):
            ids[starts[row] : starts[row + 1]] = self._merge_long_row(
                ids[starts[row] : starts[row + 1]]
            )
        # A piece found in the vocabulary encodes as that single token, even if the merges would not produce it.
        vocab_ids = (
            pc.index_in(pieces.cast(pa.binary()), self.tokens).fill_null(-1).to_numpy()
        )
        ids[np.repeat(vocab_ids >= 0, lengths)] = NO_TOKEN
        ids[starts[:-1][vocab_ids >= 0]] = vocab_ids[vocab_ids >= 0]
        is_token = ids != NO_TOKEN
        return pa.ListArray.from_arrays(
            np.cumulative_sum(is_token, include_initial=True)[starts], ids[is_token]
        )

    def _merge_rows(self, ids: np.ndarray) -> np.ndarray:
        result, active_rows = np.full_like(ids, NO_TOKEN), np.arange(len(ids))
        ids = np.pad(
            ids, ((0, 0), (0, 1)), constant_values=NO_TOKEN
        )  # Sentinel neighbour for first and last tokens.
        ranks = self._ranks(ids, np.roll(ids, -1, axis=1))
        while len(ids):
            merge_pos = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(ids)), merge_pos]
            can_merge = min_ranks != NO_TOKEN
            result[active_rows[~can_merge], : ids.shape[1] - 1] = ids[~can_merge, :-1]
            ids, ranks, active_rows, merge_pos, min_ranks = (
                values[can_merge]
                for values in (ids, ranks, active_rows, merge_pos, min_ranks)
            )

            rows, is_unshifted = (
                np.arange(len(ids)),
                np.arange(ids.shape[1] - 1) <= merge_pos[:, None],
            )
            ids, ranks = (
                np.where(is_unshifted, values[:, :-1], values[:, 1:])
                for values in (ids, ranks)
            )
            ids[rows, merge_pos] = min_ranks
            ranks[rows, merge_pos - 1] = self._ranks(
                ids[rows, merge_pos - 1], min_ranks
            )
            ranks[rows, merge_pos] = self._ranks(min_ranks, ids[rows, merge_pos + 1])
        return result

    def _merge_long_row(self, row: np.ndarray) -> list[int]:
        """Apply the same merges using a heap, for long pieces where shifting after each merge would be quadratic."""
        ids = [*row.tolist(), NO_TOKEN]
        prev_pos = list(range(-1, len(row)))
        next_pos = list(range(1, len(row) + 2))

        @cache
        def get_rank(left: int, right: int) -> int:
            pair = left << 32 | right
            return (
                int(self.merged[self.pairs.get_loc(pair)])
                if pair in self.pairs
                else NO_TOKEN
            )

        heap = [
            rank << 32 | pos
            for pos, rank in enumerate(self._ranks(row[:-1], row[1:]).tolist())
        ]
        heapq.heapify(heap)
        while heap:
            rank, pos = divmod(heapq.heappop(heap), 1 << 32)
            if rank == NO_TOKEN:
                break
            if get_rank(ids[pos], ids[next_pos[pos]]) == rank:
                ids[pos], ids[next_pos[pos]] = rank, NO_TOKEN
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                for left, right in ((prev_pos[pos], pos), (pos, next_pos[pos])):
                    if (rank := get_rank(ids[left], ids[right])) != NO_TOKEN:
                        heapq.heappush(heap, rank << 32 | left)
        return ids[:-1]

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up each pair's merge rank. Missing pairs map to index -1, where ``merged`` holds ``NO_TOKEN``."""
        pairs = left.astype(np.int64) << 32 | right
        return self.merged[self.pairs.get_indexer(pairs.ravel())].reshape(pairs.shape)


@cache
def _unsupported_letters_pattern() -> regex.Pattern:
    """Build a regex for letters and numbers newer than tiktoken's Unicode version, which it splits as symbols."""
    alphanumeric = r"[\p{L}\p{N}]"
    regex_chars = "".join(
        regex.findall(alphanumeric, "".join(map(chr, range(sys.maxunicode + 1))))
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    probe = tiktoken.Encoding(
        "probe", pat_str=alphanumeric, mergeable_ranks=byte_ranks, special_tokens={}
    )
    codepoints = np.array(
        sorted(
            map(
                ord,
                set(regex_chars)
                - set(bytes(probe.encode_ordinary(regex_chars)).decode()),
            )
        )
    )
    if not len(codepoints):
        return regex.compile("(?!)")
    runs = pairwise(find_run_boundaries(codepoints - np.arange(len(codepoints))))
    ranges = "".join(
        f"{chr(codepoints[start])}-{chr(codepoints[stop - 1])}" for start, stop in runs
    )
    # Matching one broad range and refining with a lookbehind is much faster than searching all ranges directly.
    return regex.compile(f"[{chr(codepoints[0])}-{chr(codepoints[-1])}](?<=[{ranges}])")
