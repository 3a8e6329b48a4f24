"""Filter documents by quality limits that adapt to each language and source.

Metrics are computed once per text and aggregated into quantile sketches per language and source.
Limits are derived from each sketch and joined back to the documents. They are outlier fences rather
than percentile cutoffs, so they drop nothing from a source without outliers.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    greatest,
    inline,
    lit,
    map_from_entries,
    size,
    struct,
    try_divide,
    try_element_at,
    when,
)

from quayside.llm import frames, quantile_sketch
from quayside.llm.kernels.arrays import RaggedArray, flag_group_starts, mix64
from quayside.llm.kernels.text import NON_WHITESPACE, TextBatch, byte_class
from quayside.operators.joins import lookup_join, spread_join

# Each class matches only the first UTF-8 byte of a character, so counts are in code points.
_CHARACTER_CLASSES = {
    "word_chars": byte_class(rb"[^\x20\x09-\x0D\x80-\xBF]"),
    "n_symbols": byte_class(rb"[#*$%&|<>]"),
    "n_letters": byte_class(rb"[A-Za-z\xC0-\xFF]"),
    "n_capitals": byte_class(rb"[A-Z]"),
}
_NOT_NEWLINE = byte_class(rb"[^\n]")

COUNT_COLUMNS = (
    "n_words",
    *_CHARACTER_CLASSES,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)


@dataclass(frozen=True)
class QualityRule:
    """An outlier check on the ratio of two ``COUNT_COLUMNS``.

    ``below`` and ``above`` are the minimum margins between the limits and the outer deciles, which
    matter when nearly all values are equal. None disables the limit on that side.
    """

    name: str
    part: str
    whole: str
    below: float | None = None
    above: float | None = None


RULES = (
    QualityRule("word_length", "word_chars", "n_words", below=1.5, above=2.0),
    QualityRule("symbols", "n_symbols", "n_words", above=0.1),
    QualityRule("letters", "n_letters", "word_chars", below=0.15),
    QualityRule("capitals", "n_capitals", "n_letters", above=0.2),
    QualityRule("duplicate_lines", "n_dup_lines", "n_lines", above=0.35),
    QualityRule("repeated_words", "n_repeat_words", "n_words", above=0.3),
)


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Add the ``COUNT_COLUMNS`` for each text. All are 0 for null or empty text.

    Words are runs of characters other than ASCII whitespace. ``n_lines`` counts non-blank lines,
    and ``n_dup_lines`` counts those that duplicate an earlier line. ``n_repeat_words`` counts the
    words covered by a word trigram that occurs more than once in the text.
    """
    schema = ", ".join(f"{name} long" for name in COUNT_COLUMNS)
    counts_udf = frames.make_block_udf(docs.sparkSession, _compute_counts, schema)
    return frames.with_struct_fields(docs, counts_udf(frames.text_or_empty()))


def evaluate_quality(
    docs: DataFrame,
    rules: tuple[QualityRule, ...] = RULES,
    *,
    min_words: int = 50,
    max_repeat_share: float = 0.5,
    fence_multiplier: float = 3.0,
    min_group: int = 100,
) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``source``, ``COUNT_COLUMNS`` and check results per input row.

    ``base_failed`` flags texts that are too short or repetitive regardless of language; these are
    excluded when computing limits. ``broken_rules`` lists the rules whose limits the text violates
    (see ``compute_adaptive_limits``); limits are inclusive. ``kept`` is true if both checks pass.
    A null language or source forms its own group. Null or empty text counts as too short, duplicate
    rows are counted separately, and other columns are ignored.
    """
    too_repetitive = col("n_repeat_words") > max_repeat_share * col("n_words")
    metrics = frames.settle(
        compute_text_metrics(docs.select("doc_id", "text", "lang", "source")).select(
            "doc_id",
            struct(
                *(col(key).cast("string").alias(key) for key in ("lang", "source"))
            ).alias("origin"),
            *COUNT_COLUMNS,
            ((col("n_words") < min_words) | too_repetitive).alias("base_failed"),
        )
    ).rows
    with frames.settle(
        sketch_rules(metrics.where(~col("base_failed")), rules)
    ) as sketches:
        limits = compute_adaptive_limits(
            sketches.rows, rules, fence_multiplier, min_group
        )
        limits_by_rule = map_from_entries(
            collect_list(struct("rule", struct("low", "high")))
        )
        limits = frames.settle(
            limits.groupBy("origin").agg(limits_by_rule.alias("limits"))
        )

    def label_violation(rule: QualityRule) -> Column:
        value = _ratio(rule)
        limit = try_element_at("limits", lit(rule.name))
        return when((value < limit["low"]) | (value > limit["high"]), rule.name)

    violations = array_compact(array(*map(label_violation, rules)))
    evaluated = lookup_join(metrics, limits, ["origin"], "left").select(
        "doc_id",
        "origin.*",
        *COUNT_COLUMNS,
        "base_failed",
        violations.alias("broken_rules"),
    )
    return evaluated.withColumn(
        "kept", ~col("base_failed") & (size("broken_rules") == 0)
    )


def sketch_rules(metrics: DataFrame, rules: tuple[QualityRule, ...]) -> DataFrame:
    """Build a quantile sketch per ``rule`` and ``origin`` (a struct of language and source)."""
    values = (
        struct(lit(r.name).alias("rule"), _ratio(r).alias("value")) for r in rules
    )
    long_form = metrics.select("origin", inline(array(*values)))
    return quantile_sketch.build_sketches(long_form, ["origin", "rule"], "value")


def compute_adaptive_limits(
    sketches: DataFrame,
    rules: tuple[QualityRule, ...],
    fence_multiplier: float,
    min_group: int,
) -> DataFrame:
    """Compute the ``low`` and ``high`` limits per ``origin`` and ``rule``; null means unbounded.

    Each limit lies beyond the outer decile by ``fence_multiplier`` times that decile's distance
    from the median. An origin with fewer than ``min_group`` texts falls back to the merged sketch
    of its language, or to the corpus-wide sketch if the language is also too small.
    """
    sketches = sketches.withColumn("language", struct("origin.lang"))

    def summarize(name: str, *keys: str) -> DataFrame:
        probabilities = {"lower": 0.1, "median": 0.5, "upper": 0.9}
        quantiles = quantile_sketch.estimate_quantiles(
            quantile_sketch.merge_sketches(sketches, keys), keys, probabilities
        )
        return quantiles.select(*keys, struct("size", *probabilities).alias(name))

    levels = summarize("own", "origin", "language", "rule")
    levels = spread_join(
        levels, summarize("parent", "language", "rule"), ["language", "rule"]
    )
    levels = spread_join(levels, summarize("corpus", "rule"), ["rule"])
    eligible_stats = (
        when(col(name)["size"] >= min_group, col(name)) for name in ("own", "parent")
    )
    stats = coalesce(*eligible_stats, col("corpus"))

    def compute_margin(decile: str, min_margins: dict[str, float | None]) -> Column:
        min_margin = coalesce(
            *(when(col("rule") == name, m) for name, m in min_margins.items())
        )
        spread = fence_multiplier * F.abs(stats[decile] - stats["median"])
        return when(min_margin.isNotNull(), greatest(spread, min_margin))

    low = stats["lower"] - compute_margin(
        "lower", {rule.name: rule.below for rule in rules}
    )
    high = stats["upper"] + compute_margin(
        "upper", {rule.name: rule.above for rule in rules}
    )
    return levels.select("origin", "rule", low.alias("low"), high.alias("high"))


def _ratio(rule: QualityRule) -> Column:
    return try_divide(rule.part, rule.whole)


def _compute_counts(column: pa.Array) -> frames.Columns:
    texts = TextBatch.of(column)
    words = texts.runs(NON_WHITESPACE)
    lines = texts.runs(_NOT_NEWLINE)
    has_words = np.searchsorted(words.starts, lines.ends) > np.searchsorted(
        words.starts, lines.starts
    )
    line_hashes = lines.hashes().where(has_words)
    is_duplicate_line, _ = _flag_duplicates(line_hashes)

    trigrams = words.hashes().windows(3)
    repeated_indices = np.flatnonzero(_flag_duplicates(trigrams)[1])
    trigram_starts = (
        repeated_indices
        + (words.bounds - trigrams.bounds)[trigrams.owners[repeated_indices]]
    )
    is_covered = np.zeros(len(words.starts), bool)
    is_covered[trigram_starts[:, None] + np.arange(3)] = True
    return {
        "n_words": words.counts,
        **{
            name: texts.count(char_class)
            for name, char_class in _CHARACTER_CLASSES.items()
        },
        "n_lines": line_hashes.counts,
        "n_dup_lines": RaggedArray(is_duplicate_line, line_hashes.bounds).sums(),
        "n_repeat_words": RaggedArray(is_covered, words.bounds).sums(),
    }


def _flag_duplicates(hashes: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks of values repeated within a row: all but one occurrence, and all of them."""
    keys = mix64(hashes.values, hashes.owners)
    order = np.argsort(keys)
    dup_indices = np.flatnonzero(~flag_group_starts(keys[order]))
    is_redundant, is_repeated = np.zeros((2, len(keys)), bool)
    is_redundant[order[dup_indices]] = is_repeated[order[dup_indices]] = is_repeated[
        order[dup_indices - 1]
    ] = True
    return is_redundant, is_repeated
