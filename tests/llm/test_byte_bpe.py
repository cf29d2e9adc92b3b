import hashlib
import random
from collections import Counter

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from racketlab.llm.byte_bpe import PRETOKENIZE_PATTERN, ByteBpe
from racketlab.llm.corpus import resolve_tokenizer_path
from racketlab.llm.reports import BYTE_BPE_RANKS_FILE, byte_bpe_round_trip
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    add_conflicting_columns,
)


@pytest.fixture(scope="module")
def bpe() -> ByteBpe:
    return ByteBpe.load(resolve_tokenizer_path(BYTE_BPE_RANKS_FILE))


@pytest.fixture(scope="module")
def library(bpe) -> tiktoken.Encoding:
    return to_tiktoken_encoding(bpe)


def to_tiktoken_encoding(bpe: ByteBpe) -> tiktoken.Encoding:
    ranks = {token: rank for rank, token in enumerate(bpe.tokens.to_pylist())}
    return tiktoken.Encoding(
        "test",
        pat_str=PRETOKENIZE_PATTERN.pattern,
        mergeable_ranks=ranks,
        special_tokens={},
    )


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_token_ids_match_tiktoken_and_decode_to_original_text(spark, library, tmp_path):
    multiscript_text = "".join(
        chr(code) + "'s a"
        for code in range(0, 0x3_4000, 13)
        if not 0xD800 <= code < 0xE000
    )
    texts = [
        generate_text(1, 40_000),
        generate_text(2, 3000).replace(" ", "").replace(".", ""),
        "a" * 20_001,
        " " * 999,
        multiscript_text,
    ]
    rows = [
        *enumerate(texts + ["a" * size for size in range(500, 520)]),
        *EDGE_CASE_ROWS,
    ]
    add_conflicting_columns(documents(spark, rows)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected = Counter()
    for doc_id, text in rows:
        token_ids = library.encode_ordinary(text or "")
        expected[
            doc_id,
            len(token_ids),
            sha256(" ".join(map(str, token_ids))),
            sha256(text or ""),
        ] += 1
    assert (
        Counter(map(tuple, byte_bpe_round_trip(spark, str(tmp_path)).collect()))
        == expected
    )


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.text(), min_size=1))
def test_arbitrary_batches_match_tiktoken_and_round_trip(bpe, library, texts):
    token_ids = bpe.encode_batch(pa.array(texts))
    assert token_ids.to_pylist() == [library.encode_ordinary(text) for text in texts]
    assert bpe.decode_batch(token_ids).to_pylist() == [text.encode() for text in texts]


def test_encoding_with_shuffled_vocabulary_matches_tiktoken():
    rng = random.Random(0)
    tokens = sorted({bytes(rng.choices(b"ab", k=rng.randint(2, 5))) for _ in range(30)})
    rng.shuffle(tokens)
    bpe = ByteBpe.of(
        {
            token: rank
            for rank, token in enumerate(
                [*(bytes([n]) for n in range(256)), *tokens, b"xyz"]
            )
        }
    )
    texts = [
        "xyz",
        *("".join(rng.choices("ab", k=size)) for size in [*range(1, 40), 700, 701]),
    ]
    assert bpe.encode_batch(pa.array(texts)).to_pylist() == list(
        map(to_tiktoken_encoding(bpe).encode_ordinary, texts)
    )


def test_null_or_invalid_token_ids_decode_to_null(spark, bpe):
    ids_df = documents(
        spark,
        zip([[64, 65], None, [], [64, None], [-1], [99_999], None]),
        "ids array<int>",
    )
    assert [
        value for (value,) in ids_df.select(bpe.decode(F.col("ids"))).collect()
    ] == [b"ab", None, b""] + [None] * 4


def test_encode_replaces_invalid_utf8_and_handles_empty_input(spark, bpe):
    corrupt_df = spark.range(1).select(
        F.lit(b"a\xffb").cast("string").alias("text")
    )  # Synthetic invalid UTF-8.
    assert (
        corrupt_df.select(bpe.decode(bpe.encode("text"))).first()[0] == "a�b".encode()
    )
    assert documents(spark, []).select(bpe.encode("text")).collect() == []
