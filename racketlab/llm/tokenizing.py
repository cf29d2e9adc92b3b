"""Tokenize text using a ``tokenizers`` file, with a per-worker word cache where that gives identical token ids."""

from functools import lru_cache
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from racketlab.llm.batches import concatenate_lists, map_batches, parts
from racketlab.llm.corpus import text_or_empty

BYTES_PER_ID = 4
ID_LIST_TYPE = pa.list_(pa.uint32())

ENCODE_CHUNK_BYTES = 8 << 20
MAX_CACHED_WORDS = 1_000_000
MAX_CACHED_BYTES = 64 << 20
WORDS_PER_CALL = 512


def token_ids(text: Column | str, tokenizer_path: str | Path) -> Column:
    """Return the token ids of the full text, packed into one binary value as little-endian 32-bit integers.

    Null or empty text yields no ids. No special tokens are added, and any truncation or padding configured in the
    tokenizer file is disabled.
    """
    definition_broadcast = SparkSession.active().sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def encode_batch(texts: pa.Array) -> pa.Array:
        encoder = _create_encoder(definition_broadcast.value)
        return pa.concat_arrays(
            [
                _ids_to_binary(encoder.encode(chunk))
                for chunk in parts(texts, ENCODE_CHUNK_BYTES)
            ]
        )

    return map_batches(encode_batch, "binary", text_or_empty(text))


class TextEncoder:
    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return pa.array(
            [
                self.tokenizer.encode(text.as_py(), add_special_tokens=False).ids
                for text in texts
            ],
            ID_LIST_TYPE,
        )


class WordEncoder:
    """Encode text by concatenating cached per-word ids. The tokenizer must drop whitespace and mark word ends."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer = tokenizer
        self.words = pa.array([], pa.string())
        self.ids = pa.array([], ID_LIST_TYPE)
        vocabulary = tokenizer.get_vocab()
        suffix = tokenizer.model.end_of_word_suffix
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix)
            ]
        ] = True

    def encode(self, texts: pa.Array) -> pa.ListArray:
        words = pc.ascii_split_whitespace(
            _separate_punctuation(texts.cast(pa.string()))
        )
        dict_encoded = words.values.dictionary_encode()
        return concatenate_lists(
            self._recall(dict_encoded.dictionary).take(dict_encoded.indices),
            words.offsets,
        )

    def _recall(self, words: pa.Array) -> pa.ListArray:
        while (
            len(self.words) > MAX_CACHED_WORDS
            or self.words.nbytes + self.ids.nbytes > MAX_CACHED_BYTES
        ):
            n_retained = (
                len(self.words) // 2
            )  # Frequent words are cached early, so the newer half is cheaper to evict.
            self.words, self.ids = self.words[:n_retained], self.ids[:n_retained]
        cache_indices = pc.index_in(words, self.words).fill_null(-1).to_numpy().copy()
        is_alpha = pc.utf8_is_alpha(words).to_numpy(zero_copy_only=False)
        for mask, tokenize in (
            (is_alpha, self._tokenize_plain),
            (~is_alpha, self._tokenize),
        ):
            is_cache_miss = mask & (cache_indices < 0)
            cache_indices[is_cache_miss] = len(self.words) + np.arange(
                is_cache_miss.sum()
            )
            new_words = words.filter(is_cache_miss)
            new_ids = map(tokenize, batched(new_words.to_pylist(), WORDS_PER_CALL))
            self.words, self.ids = pa.concat_arrays(
                [self.words, new_words]
            ), pa.concat_arrays([self.ids, *new_ids])
        return self.ids.take(cache_indices)

    def _tokenize_plain(self, words: tuple[str, ...]) -> pa.ListArray:
        """Tokenize alphabetic words as one string, which is faster, then split the ids at end-of-word tokens.

        Falls back to ``_tokenize`` if the tokenizer split any word into several words.
        """
        ids = np.array(
            self.tokenizer.encode(" ".join(words), add_special_tokens=False).ids,
            np.uint32,
        )
        word_ends = np.flatnonzero(self.ends_word[ids]) + 1
        return (
            pa.ListArray.from_arrays(np.append(0, word_ends), ids)
            if len(word_ends) == len(words)
            else self._tokenize(words)
        )

    def _tokenize(self, words: tuple[str, ...]) -> pa.ListArray:
        encoding = self.tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
        return pa.ListArray.from_arrays(offsets, pa.array(encoding.ids, pa.uint32()))


@lru_cache(maxsize=1)
def _create_encoder(definition: str) -> TextEncoder | WordEncoder:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    text_encoder = TextEncoder(tokenizer)
    if not getattr(tokenizer.model, "end_of_word_suffix", None):
        return text_encoder
    word_encoder = WordEncoder(tokenizer)
    sample = pa.array([" Two  words,\tand\r\n\n3 more.) e.g...\x0b\x0c"])
    return (
        word_encoder
        if word_encoder.encode(sample) == text_encoder.encode(sample)
        else text_encoder
    )


def _separate_punctuation(texts: pa.StringArray) -> pa.StringArray:
    """Insert a space between a-z and a following full stop or comma.

    The tokenizer splits there anyway, and separating the punctuation first reduces cache misses.
    """
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset :][
        : len(texts) + 1
    ]
    content = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    punct_indices = (
        np.flatnonzero((content[1:] == ord(".")) | (content[1:] == ord(","))) + 1
    )
    punct_indices = punct_indices[
        (content[punct_indices - 1] >= ord("a"))
        & (content[punct_indices - 1] <= ord("z"))
    ]
    new_offsets = (
        offsets
        - offsets[0]
        + np.searchsorted(punct_indices, offsets - offsets[0]).astype(np.int32)
    )
    new_content = np.insert(content, punct_indices, ord(" "))
    return pa.StringArray.from_buffers(
        len(texts), pa.py_buffer(new_offsets), pa.py_buffer(new_content)
    )


def _ids_to_binary(ids: pa.ListArray) -> pa.Array:
    offsets = pc.multiply_checked(ids.offsets, pa.scalar(BYTES_PER_ID, pa.int32()))
    content = pa.py_buffer(ids.values.to_numpy().astype("<u4", copy=False))
    return pa.Array.from_buffers(
        pa.binary(), len(ids), [None, offsets.buffers()[1], content]
    )
