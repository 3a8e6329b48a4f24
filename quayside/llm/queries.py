"""Predefined corpus jobs over a directory of Parquet tables. Each takes ``(spark, data_dir)``.

``documents``
    The corpus: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``.
``benchmark``
    Test items that must not be trained on: ``item_id`` and ``text``.
``pages``
    Raw web pages: ``page_id``, ``url`` and ``html``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
    when,
    zeroifnull,
)

from quayside.llm import (
    context_mixing,
    decontamination,
    jaccard_join,
    language,
    licenses,
    packing,
    passages,
    quality,
    secret_scan,
    unigrams,
)
from quayside.llm.token_counts import count_tokens

TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT = 1
TOKEN_LIMIT = 1024


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document: overlapping word counts and matched items."""
    items = read_table(spark, data_dir, "benchmark")
    return decontamination.mark_contamination(
        read_table(spark, data_dir), items
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        zeroifnull(array_max("spans.longest")).alias("longest_match"),
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's licenses. The score is the best containment, or 1 for a phrase match."""

    def format_labels(labels: Column) -> Column:
        return array_join(array_sort(array_distinct(labels)), ",")

    max_containment = coalesce(array_max("notices.containment"), lit(0.0))
    return licenses.scan_licenses(read_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size("places").cast("long").alias("n_base"),
        array_min("places.word").alias("first_word"),
        array_max("places.word").alias("last_word"),
        format_labels(col("places.label")).alias("base_labels"),
        format_labels(concat("places.label", "notices.label")).alias("labels"),
        when(size("places") > 0, 1.0).otherwise(max_containment).alias("score"),
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each document and page with a model trained on document labels."""
    docs = read_table(spark, data_dir)
    pages = read_table(spark, data_dir, "pages")
    columns = ("text", "host", "declared")
    doc_features = language.extract_document_features(docs).select("doc_id", *columns)
    page_features = language.extract_page_features(pages).select("page_id", *columns)
    features = doc_features.unionByName(page_features, allowMissingColumns=True)
    return language.identify_language(
        features, language.train(docs), ["doc_id", "page_id"]
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and whether it meets the limits for its language and source."""
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    evaluated = quality.evaluate_quality(read_table(spark, data_dir))
    return evaluated.select(
        "doc_id", *count_columns, "base_failed", "kept", "broken_rules"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a unigram and a context-mixing model.

    Both models are ASCII case-insensitive. A seventh of the documents, selected by a checksum of
    the id, is held out from training for both.
    """
    is_held_out = (crc32(col("doc_id").cast("string")) % 7).eqNullSafe(2)
    docs = read_table(spark, data_dir).select(
        "doc_id", "text", is_held_out.alias("held_out")
    )
    train_docs = docs.where(~col("held_out"))
    scored_docs = context_mixing.score(
        docs, context_mixing.train(train_docs, lower_case=True)
    )
    return unigrams.score(
        scored_docs, train_docs, ["doc_id", "held_out", "bits", "bits_per_byte"]
    ).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        col("log10_probability").alias("base_score"),
        (col("bits") * -math.log10(2)).alias("score"),
        "bits_per_byte",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each document's near-duplicate group and links (Jaccard >= 0.85, four-word shingles)."""
    docs = read_table(spark, data_dir)
    return jaccard_join.find_near_duplicate_groups(
        docs, shingle_words=4, threshold=0.85, count_links=True
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate the secrets in each document. The digest covers only matches of known patterns."""

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    def count_secrets(kind: str) -> Column:
        return size(F.filter("spans.kind", lambda span_kind: span_kind == kind)).cast(
            "long"
        )

    pattern_spans = F.filter(
        "spans", lambda span: span["kind"] != secret_scan.RANDOM_KIND
    )
    return secret_scan.find_secrets(read_table(spark, data_dir)).select(
        "doc_id",
        *(
            count_secrets(pattern.kind).alias(f"n_{pattern.kind}")
            for pattern in secret_scan.SECRET_PATTERNS
        ),
        sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the token limit."""
    counts = count_tokens(read_table(spark, data_dir), TOKENIZER_FILE)
    over_limit = col("n_tokens") > TOKEN_LIMIT
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", over_limit.alias("over_limit")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages that duplicate a passage in an earlier document."""
    return passages.remove_repeated_passages(read_table(spark, data_dir))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece's position and checksum."""
    pieces = packing.pack_documents(
        read_table(spark, data_dir), TOKENIZER_FILE, end_id=END_OF_DOCUMENT
    )
    return pieces.select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )
