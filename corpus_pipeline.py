"""Pipeline that converts raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER

Each stage consumes the full output of the previous one. All stages except the last preserve the input columns. Each
result is written to Parquet and read back, so losing an executor never forces an earlier stage to be recomputed.

Every stage processes texts of any length without truncation, accepts nulls in any column, and returns an empty table
for empty input. Extra columns pass through the first four stages unchanged, regardless of name; the last ignores them.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from racketlab.cli import session
from racketlab.llm import packing
from racketlab.llm.corpus import read_corpus, rewrite_texts, resolve_tokenizer_path
from racketlab.llm.language import LanguageBloomFilters
from racketlab.llm.line_dedup import remove_repeated_lines
from racketlab.llm.repeats import MIN_WORDS, drop_overtrimmed_documents, remove_repeats
from racketlab.llm.reports import WORD_TOKENIZER_FILE
from racketlab.llm.simhash import drop_near_duplicates
from racketlab.runtime import scratch_dir


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the labelled documents and drop texts that match no known language.

    Null texts and texts with no letters are dropped. Texts tied between languages and duplicate rows are kept.
    """
    return LanguageBloomFilters.fit(docs).keep_recognised(docs)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate and near-duplicate lines, keeping the first occurrence. A document may end up empty.

    Null and empty texts are unchanged. Null ids sort first, and ties on id are broken by a hash of the text.
    Duplicate rows are treated as one document, so they all get the same output text.
    """
    return rewrite_texts(docs, remove_repeated_lines, "text")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster.

    Null and blank texts form a single cluster. Null ids sort last, ties on id are broken by a hash of the text, and
    identical rows are deduplicated.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all occurrences of any remaining duplicate passage of at least 400 bytes or more than 50 words.

    A document is dropped if it loses more than half of its bytes or has no words, which includes null and empty texts.
    No occurrence is kept, so there is no tie-breaking, and duplicate rows that meet the threshold are all dropped.
    """
    return rewrite_texts(
        docs,
        lambda df: drop_overtrimmed_documents(remove_repeats(df, min_words=MIN_WORDS)),
        "kept_text",
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids, their checksum and its position in a packed sequence.

    A null or empty text yields one piece containing the end token. Duplicate rows are packed separately, and pieces of
    equal length are placed in id order.
    """
    pieces = packing.split_into_pieces(
        docs, resolve_tokenizer_path(WORD_TOKENIZER_FILE)
    )
    return packing.pack(pieces).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", cut_repeated_lines),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed pieces.

    Each stage writes a new table, named after the stage, under ``output_dir``. The default is a new scratch directory
    on shared storage.
    """
    output_dir = output_dir or scratch_dir(spark, "corpus")
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn documents.parquet into packed training sequences."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output_dir", help="where each stage writes its table")
    arguments = parser.parse_args()
    run(session(), arguments.data_dir, arguments.output_dir)
