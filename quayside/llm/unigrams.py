"""A word unigram model with add-one smoothing, used as a baseline for stronger language models.

The vocabulary grows with the corpus, so it stays distributed. The counts of its most frequent words
are broadcast, and only occurrences of the remaining words are joined against it.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    length,
    lit,
    log10,
    monotonically_increasing_id,
    struct,
    zeroifnull,
)

from quayside.llm import frames
from quayside.llm.kernels.arrays import RaggedArray, SlotTable
from quayside.llm.kernels.text import NON_WHITESPACE, TextBatch
from quayside.operators.joins import spread_join
from quayside.sources.scratch import Staged

_END_TOKEN = 0


def score(
    docs: DataFrame,
    training_docs: DataFrame,
    keep_columns: Sequence[str],
    *,
    broadcast_words: int = 250_000,
) -> DataFrame:
    """Score each row of ``docs`` using the token counts of ``training_docs``.

    Texts are split on ASCII whitespace, with A to Z lowercased and an end token appended; a null
    or empty text has only the end token. Returns ``keep_columns``, ``n_tokens``, ``n_known`` (tokens
    seen in training), ``train_tokens`` and ``log10_probability``. All unseen tokens share one
    out-of-vocabulary entry. ``broadcast_words`` affects only performance.
    """
    spark = docs.sparkSession
    token_counts = frames.count_keys(
        training_docs, lambda texts: _tokenize(texts).values
    )
    with frames.settle(token_counts, total=zeroifnull(F.sum("count"))) as vocabulary:
        min_count = _min_count_threshold(vocabulary.rows, broadcast_words)
        top_words = (
            vocabulary.rows.where(col("count") >= min_count).toArrow().sort_by("count")
        )
        lookup_table = SlotTable.of(
            top_words["key"].to_numpy(), np.log10(top_words["count"].to_numpy() + 1.0)
        )
        broadcast_table = spark.sparkContext.broadcast(lookup_table)

        def score_frequent_tokens(column: pa.Array) -> frames.Columns:
            tokens = _tokenize(TextBatch.of(column))
            log_counts, is_cached = broadcast_table.value.get(tokens.values)
            rare_tokens = tokens.where(~is_cached)
            return {
                "n_tokens": tokens.counts,
                "known": tokens.counts - rare_tokens.counts,
                "logs": RaggedArray(log_counts * is_cached, tokens.bounds).sums(float),
                "rare": rare_tokens.to_arrow(),
            }

        schema = "n_tokens long, known long, logs double, rare array<long>"
        score_struct = frames.make_block_udf(spark, score_frequent_tokens, schema)(
            frames.text_or_empty()
        )
        partial_scores = docs.select(
            struct(*keep_columns).alias("kept"), score_struct.alias("found")
        )
        indexed_scores = partial_scores.select(
            "kept", "found.*", monotonically_increasing_id().alias("row")
        )
        with frames.settle(indexed_scores) as staged_scores:
            return frames.settle(
                _add_rare_token_scores(staged_scores.rows, vocabulary)
            ).rows


def _tokenize(texts: TextBatch) -> RaggedArray:
    word_hashes = texts.lower().runs(NON_WHITESPACE).hashes()
    tokens = np.insert(word_hashes.values, word_hashes.bounds[1:], _END_TOKEN)
    return RaggedArray(tokens, word_hashes.bounds + np.arange(len(word_hashes.bounds)))


def _min_count_threshold(vocabulary: DataFrame, max_words: int) -> int:
    """Return the smallest power-of-two count threshold that selects at most ``max_words`` words."""
    histogram = dict(vocabulary.groupBy(length(F.bin("count"))).count().collect())
    cumulative_words = 0
    for bit_length in sorted(histogram, reverse=True):
        cumulative_words += histogram[bit_length]
        if cumulative_words > max_words:
            return 1 << bit_length
    return 1


def _add_rare_token_scores(partial_scores: DataFrame, vocabulary: Staged) -> DataFrame:
    """Join rare tokens against the vocabulary and add their contribution to each score."""
    total_tokens = vocabulary.figures["total"]
    rare_tokens = partial_scores.select("row", explode("rare").alias("key"))
    rare_scores = spread_join(rare_tokens, vocabulary.rows, ["key"]).groupBy("row")
    rare_scores = rare_scores.agg(
        count("*").alias("rare_known"),
        F.sum(log10(col("count") + 1)).alias("rare_logs"),
    )
    log_count_sum = col("logs") + zeroifnull("rare_logs")
    log_denominator = math.log10(total_tokens + vocabulary.count + 1)
    return partial_scores.join(rare_scores, "row", "left").select(
        "kept.*",
        "n_tokens",
        (col("known") + zeroifnull("rare_known")).alias("n_known"),
        lit(total_tokens).cast("long").alias("train_tokens"),
        (log_count_sum - col("n_tokens") * log_denominator).alias("log10_probability"),
    )
