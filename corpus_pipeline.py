"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the tables
described in ``quayside.llm.queries``. Every stage except the last returns exactly the document
``COLUMNS`` and drops any extra columns, regardless of name. Input texts are never truncated, and
every stage returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, when

from quayside.llm import (
    decontamination,
    frames,
    jaccard_join,
    language,
    packing,
    secret_scan,
)
from quayside.llm.queries import END_OF_DOCUMENT, TOKENIZER_FILE, read_table

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or are not in one of the corpus languages.

    Null and empty texts are dropped. The filter uses text and source, ignoring id and ``lang``.
    """
    model = language.train(read_table(spark, sf_dir))
    return language.filter_by_language(docs.select(*COLUMNS), model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates.

    Null ids are dropped and duplicate ids keep one row. Texts without words are all retained.
    """
    return jaccard_join.drop_near_duplicates(docs.select(*COLUMNS))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop contaminated documents and remove benchmark passages from the rest.

    Only the text of each row is checked. Null and empty texts are retained.
    """
    benchmark_df = read_table(spark, sf_dir, "benchmark")
    flagged_df = decontamination.mark_contamination(docs.select(*COLUMNS), benchmark_df)
    return _apply_clean_text(flagged_df.where(~col("contaminated")))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders, keeping all rows, including duplicates and null texts."""
    return _apply_clean_text(secret_scan.find_secrets(docs.select(*COLUMNS)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise each document and pack its chunks into sequences of 2048 tokens.

    A null or empty text yields only the end-of-document token. Rows are not deduplicated.
    """
    chunks_df = packing.pack_documents(docs, TOKENIZER_FILE, end_id=END_OF_DOCUMENT)
    return chunks_df.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each result as Parquet for the next stage."""
    docs = read_table(spark, sf_dir)
    previous_output = None
    for _, stage_fn in STAGES:
        output = frames.settle(stage_fn(spark, docs, sf_dir))
        if previous_output:
            previous_output.release()
        docs, previous_output = output.rows, output
    return docs


def _apply_clean_text(docs: DataFrame) -> DataFrame:
    """Replace ``text`` with ``clean_text`` and recompute ``n_chars`` for rows that changed."""
    is_changed = col("clean_text") != col("text")
    n_chars = when(is_changed, length("clean_text")).otherwise(col("n_chars"))
    return docs.withColumns({"n_chars": n_chars, "text": col("clean_text")}).select(
        *COLUMNS
    )
