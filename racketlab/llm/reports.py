"""One report per operator, each run on a full table in a data directory. Large outputs are replaced by digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from racketlab.llm import packing, token_counts
from racketlab.llm.byte_bpe import ByteBpe
from racketlab.llm.corpus import read_corpus, resolve_tokenizer_path
from racketlab.llm.embedding_dedup import find_near_duplicate_vectors
from racketlab.llm.html_text import extract_main_text
from racketlab.llm.language import LanguageBloomFilters
from racketlab.llm.line_dedup import remove_repeated_lines
from racketlab.llm.quality import score_quality
from racketlab.llm.repeats import MIN_WORDS, remove_spans, find_repeats, repeat_groups
from racketlab.llm.simhash import find_near_duplicate_groups
from racketlab.llm.staging import workspace
from racketlab.llm.vectors import is_finite_vector
from racketlab.llm.whitening import Moments, Whitening

WORD_TOKENIZER_FILE = "word_bpe_49k.json"
BYTE_BPE_RANKS_FILE = "byte_bpe_50k.tiktoken"
QUANTIZATION_STEPS = 256
N_LEADING_COMPONENTS = 4

# DuckDB query for the document_quality metrics that do not depend on a fitted model.
BASE_QUALITY_MEASURES_SQL = r"""
WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), words AS (
    SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), phrases AS (
    SELECT row_no, place, word || ' ' || lead(word, 1) OVER along || ' ' || lead(word, 2) OVER along AS phrase
    FROM words WINDOW along AS (PARTITION BY row_no ORDER BY place)
), repeated AS (
    SELECT row_no, place FROM phrases WHERE phrase IS NOT NULL QUALIFY count(*) OVER (PARTITION BY row_no, phrase) > 1
), covered AS (
    SELECT row_no, count(DISTINCT place + step) AS n FROM repeated, range(3) AS steps(step) GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN covered USING (row_no)
"""


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document piece's position in the packed 2,048-token sequences, with a checksum of its token ids."""
    pieces = packing.split_into_pieces(
        read_corpus(spark, data_dir),
        resolve_tokenizer_path(WORD_TOKENIZER_FILE, tokenizer_dir),
    )
    return packing.pack(
        pieces.select(
            "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's fingerprint in hexadecimal and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_corpus(spark, data_dir))
    return groups.select(
        "doc_id",
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's basic metrics, its labeling rule votes, and whether it passes the quality filter."""
    metric_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    scored = score_quality(read_corpus(spark, data_dir))
    return scored.select(
        "doc_id", *metric_cols, "base_failed", "kept", "p_good", "votes"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document after removing lines within edit distance 2 of an earlier line in the corpus."""
    docs = read_corpus(spark, data_dir).select("doc_id", "text")
    return remove_repeated_lines(docs).select(
        "doc_id", "n_lines", "n_removed_lines", "text"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the main content of each web page as plain text."""
    pages = extract_main_text(
        read_corpus(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is covered by repeated 400-byte substrings, and the text left without them.

    Fifty words are only about 300 bytes, so repeated passages of more than 50 words are counted as well.
    """
    repeats = find_repeats(
        read_corpus(spark, data_dir).select("doc_id", "text"), min_words=MIN_WORDS
    )
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    n_words = F.aggregate(
        "passages.n_words", F.lit(0).cast("bigint"), lambda acc, n: acc + n
    )
    return remove_spans(repeats, F.col("spans")).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
        (F.size("passages") > 0).alias("has_repeated_passage"),
        F.size("passages").cast("bigint").alias("n_repeated_passages"),
        n_words.alias("n_repeated_words"),
        "kept_text",
    )


def maximal_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every occurrence of each maximal repeat of at least 400 bytes, with its id, length and frequency."""
    return repeat_groups(read_corpus(spark, data_dir).select("doc_id", "text"))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 75% of the corpus; ``held_out`` flags the other 25%."""
    docs = read_corpus(spark, data_dir).select(
        "doc_id", "text", "lang", _is_held_out().alias("held_out")
    )
    filters = LanguageBloomFilters.fit(docs.where(~F.col("held_out")))
    return filters.identify(docs.drop("lang")).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's token count, with digests of its token ids and of the decoded bytes."""
    bpe = ByteBpe.load(resolve_tokenizer_path(BYTE_BPE_RANKS_FILE, tokenizer_dir))
    encoded = read_corpus(spark, data_dir).select(
        "doc_id", bpe.encode("text").alias("ids")
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2(bpe.decode(F.col("ids")), 256).alias("decoded_sha256"),
    )


def tokens_by_context_limit(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report the number of truncated documents and retained byte-level tokens at every context limit."""
    bpe = ByteBpe.load(resolve_tokenizer_path(BYTE_BPE_RANKS_FILE, tokenizer_dir))
    histogram = token_counts.length_histogram(
        read_corpus(spark, data_dir), F.size(bpe.encode("text"))
    )
    return token_counts.truncation_stats_at_all_limits(histogram)


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each embedding's same-label matches (cosine similarity >= 0.98), its group, and whether it is kept."""
    return find_near_duplicate_vectors(read_corpus(spark, data_dir, "embeddings"))


def whitened_embeddings(
    spark: SparkSession, data_dir: str, n_components: int = N_LEADING_COMPONENTS
) -> DataFrame:
    """Report the whitened value and fit metrics, with one row per valid embedding and leading component.

    Values are first quantized by rounding down to 256 steps per unit. The fit uses only the ``n`` distinct quantized
    vectors, so duplicates cannot bias the components. ``deviation`` is the exact squared distance from the mean,
    multiplied by ``n`` squared; it is null on 64-bit overflow.
    """
    quantized = F.transform(
        "embedding", lambda x: F.floor(x.cast("double") * QUANTIZATION_STEPS)
    ).alias("embedding")
    vectors = (
        read_corpus(spark, data_dir, "embeddings")
        .where(is_finite_vector("embedding"))
        .select("vec_id", quantized)
    )
    with workspace(spark, "whitening") as stage:
        distinct = stage(vectors.select("embedding").distinct())
        whitening = Whitening.fit(distinct, n_components)
        identity_error = whitening.identity_error(distinct)
    explained = F.lit(whitening.explained.tolist()).cast("array<double>")
    return (
        whitening.transform(
            vectors.withColumn("deviation", _sum_squared_deviations(whitening.moments))
        )
        .select(
            "vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")
        )
        .select(
            "vec_id",
            (F.col("place") + 1).alias("component"),
            F.lit(whitening.moments.n).cast("bigint").alias("n"),
            "deviation",
            "whitened",
            F.get(explained, "place").alias("explained"),
            F.lit(identity_error).alias("identity_error"),
        )
    )


def _sum_squared_deviations(moments: Moments) -> Column:
    sums = F.lit(moments.sums.tolist()).try_cast("array<bigint>")
    diffs = F.zip_with(
        "embedding",
        sums,
        lambda x, total: F.try_subtract(F.try_multiply(x, F.lit(moments.n)), total),
    )
    return F.aggregate(
        diffs,
        F.lit(0).cast("bigint"),
        lambda acc, diff: F.try_add(acc, F.try_multiply(diff, diff)),
    )


def _is_held_out() -> Column:
    """Assign 25% of ids to the holdout set by checksum. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
