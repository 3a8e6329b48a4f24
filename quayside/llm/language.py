"""Identify languages with a Bayesian model that combines text and source metadata.

    posterior(language) ~ P(text | language) * P(declared tag | language)
                          * odds(TLD | language) * P(language | host)

The text likelihood comes from a naive Bayes model over byte trigrams. The host prior is estimated
from the host's other texts and smoothed hierarchically toward its domain, its top-level domain
(TLD) and the whole corpus. The reliability of declared tags is also estimated from the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    coalesce,
    col,
    count,
    element_at,
    get,
    greatest,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    struct,
    substring_index,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from quayside.llm import frames
from quayside.llm.kernels.arrays import RaggedArray
from quayside.llm.kernels.text import LETTER, TextBatch
from quayside.operators.joins import lookup_join, spread_join
from quayside.sources.scratch import Staged

UNDETERMINED = "und"

# Country-code TLDs whose sites are mostly written in one language.
TLDS_BY_LANGUAGE = {
    "de": ("at", "de"),
    "en": ("au", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe"),
    "fr": ("fr",),
    "it": ("it",),
    "ja": ("jp",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "zh": ("cn", "tw"),
}

# Caps the size of the broadcast model at 64 MB.
MAX_LANGUAGES = 256

_NUM_BUCKETS = 1 << 16
_MIN_NOISE = 0.05
_TLD_ODDS = 4.0
_HOST_LEVELS = ("suffix", "domain", "host")
_MARKUP_PATTERN = (
    r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*>|&#?\w+;"
)


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log-odds of each trigram hash bucket, relative to random noise."""

    languages: tuple[str, ...]
    log_odds: np.ndarray

    def shares(self, texts: pa.Array) -> np.ndarray:
        """Return each text's likelihoods, normalised to sum to 1: one per language, then noise."""
        trigrams = _hash_trigrams(texts)
        scores = np.zeros((len(texts), len(self.languages) + 1))
        for i, log_odds in enumerate(self.log_odds):
            # Each byte appears in three trigrams, so divide by 3 to avoid overcounting evidence.
            scores[:, i] = (
                RaggedArray(log_odds[trigrams.values], trigrams.bounds).sums(float) / 3
            )
        scores[trigrams.counts == 0, :-1] = -np.inf
        likelihoods = np.exp(scores - scores.max(axis=1, keepdims=True))
        return likelihoods / likelihoods.sum(axis=1, keepdims=True)


def train(labelled: DataFrame) -> LanguageModel:
    """Fit the trigram model on rows with a ``lang`` label. With no labels, the model is empty."""
    labelled = labelled.select(
        col("lang").cast("string"), frames.text_or_empty().alias("text")
    )
    labelled = labelled.where(col("lang") != UNDETERMINED)
    labels = labelled.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect()
    if len(labels) > MAX_LANGUAGES:
        raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")
    languages = tuple(sorted(row.lang for row in labels))

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[frames.Columns]:
        counts = np.zeros(len(languages) * _NUM_BUCKETS, np.int64)
        for block in frames.iter_blocks(batches):
            trigrams = _hash_trigrams(block["text"])
            lang_indices = pc.index_in(block["lang"], pa.array(languages)).to_numpy()
            np.add.at(
                counts,
                np.repeat(lang_indices * _NUM_BUCKETS, trigrams.counts)
                + trigrams.values,
                1,
            )
        yield {"cell": np.flatnonzero(counts), "count": counts[counts > 0]}

    partial_counts = frames.map_partitions(
        labelled, count_trigrams, "cell long, count long"
    )
    cell_counts = (
        partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros((len(languages), _NUM_BUCKETS))
    counts.flat[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()

    # Witten-Bell smoothing: more distinct trigrams means more probability mass for unseen ones.
    total = counts.sum(axis=1, keepdims=True)
    num_distinct = (counts > 0).sum(axis=1, keepdims=True)
    noise = np.maximum(num_distinct / (total + num_distinct + 1), _MIN_NOISE)
    odds = (1 - noise) * _NUM_BUCKETS * counts / np.maximum(total, 1) + noise
    return LanguageModel(languages, np.log(odds).astype(np.float32))


def identify_language(
    features: DataFrame,
    model: LanguageModel,
    ids: Sequence[str],
    *,
    min_confidence: float = 0.65,
    smoothing: float = 10.0,
) -> DataFrame:
    """Predict each row's language from its ``text``, ``host`` and ``declared`` tag.

    Returns the ``ids`` columns, the most probable ``language``, its probability ``confidence``,
    ``text_language`` (predicted from the text alone) and ``accepted``. Text that has no letters,
    or is closer to noise than to any known language, is labelled ``und``. Rows that are ``und``
    or below ``min_confidence`` are not accepted. Ties are broken alphabetically.

    Null tags are ignored, and rows without a host share one prior. ``smoothing`` is the weight of
    the parent level's prior, as a pseudo-count of texts. Every row is scored in full and
    contributes to the priors, including duplicates.
    """
    spark = features.sparkSession
    labels = [*model.languages, UNDETERMINED]
    broadcast_model = spark.sparkContext.broadcast(model)

    def score_texts(texts: pa.Array) -> frames.Columns:
        return {"shares": list(broadcast_model.value.shares(texts))}

    likelihoods = frames.make_block_udf(spark, score_texts, "shares array<double>")(
        frames.text_or_empty()
    )
    host = lower(coalesce("host", lit("")))
    tag = col("declared")
    declared_label = when(tag.isin(labels), tag).when(tag.isNotNull(), UNDETERMINED)
    tag_likelihood = get("shares", col("claim"))
    scored = frames.settle(
        features.select(
            struct(*ids).alias("ids"),
            regexp_extract(host, r"\.([^.]+)$", 1).alias("suffix"),
            substring_index(host, ".", -2).alias("domain"),
            host.alias("host"),
            (array_position(lit(labels), declared_label) - 1)
            .cast("int")
            .alias("claim"),
            likelihoods["shares"].alias("shares"),
        ),
        totals=_vector_sum("shares", len(labels)),
        honesty=(zeroifnull(F.sum(tag_likelihood)) + 0.9 * smoothing)
        / (count("claim") + smoothing),
    )
    priors = _compute_host_priors(scored, len(labels), smoothing)
    posteriors = lookup_join(scored.rows, priors, ["host"]).select(
        "ids",
        "shares",
        _posterior_weights(labels, scored.figures["honesty"]).alias("weights"),
    )

    def argmax_label(vector_col: str) -> Column:
        return element_at(
            lit(labels), array_position(vector_col, array_max(vector_col)).cast("int")
        )

    confidence = array_max("weights") / aggregate(
        "weights", lit(0.0), lambda acc, x: acc + x
    )
    return posteriors.select(
        "ids.*",
        argmax_label("weights").alias("language"),
        confidence.alias("confidence"),
        argmax_label("shares").alias("text_language"),
        (
            (argmax_label("weights") != UNDETERMINED) & (confidence >= min_confidence)
        ).alias("accepted"),
    )


def extract_page_features(pages: DataFrame) -> DataFrame:
    """Add the visible ``text``, ``host`` and ``declared`` language from ``url`` and ``html``."""
    tag_patterns = (
        r"""(?i)<html\b[^<>]*?\s(?:xml:)?lang\s*=\s*["']?([a-z]{2,3})(?![a-z])""",
        r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?([a-z]{2,3})\b""",
    )
    tags = (
        get(regexp_extract_all("html", lit(pattern)), 0) for pattern in tag_patterns
    )
    return pages.withColumns(
        {
            "text": regexp_replace("html", _MARKUP_PATTERN, " "),
            "host": regexp_extract("url", r"^(?:[^/]*//)?(?:[^/@]*@)?([^/:?#]*)", 1),
            "declared": lower(coalesce(*tags)),
        }
    )


def extract_document_features(docs: DataFrame) -> DataFrame:
    """Add ``host`` (taken from ``source``) and a null ``declared`` tag to plain-text documents."""
    null_tag = lit(None).cast("string")
    return docs.withColumns(
        {"host": col("source").cast("string"), "declared": null_tag}
    )


def filter_by_language(
    docs: DataFrame, model: LanguageModel, **options: float
) -> DataFrame:
    """Return the rows ``identify_language`` accepts, unchanged, regardless of id or ``lang``."""
    join_key = frames.make_temp_column_name(docs)
    keyed = docs.withColumn(
        join_key, struct("doc_id", xxhash64("text").alias("text"), "source")
    )
    predictions = identify_language(
        extract_document_features(keyed), model, [join_key], **options
    )
    rejected = frames.settle(
        predictions.where(~col("accepted")).select(join_key).distinct()
    )
    return lookup_join(keyed, rejected, [join_key], "left_anti").drop(join_key)


def _hash_trigrams(column: pa.Array) -> RaggedArray:
    """Hash the trigram centred on each letter byte to a bucket. Non-letter bytes are zeroed."""
    texts = TextBatch.of(pc.utf8_lower(column))
    is_letter = texts.flags(LETTER)
    codes = (texts.codes * is_letter).astype(np.uint32)
    prev_codes, next_codes = np.zeros((2, len(codes) + 1), np.uint32)
    prev_codes[1:], next_codes[:-1] = codes, codes
    prev_codes[texts.bounds] = next_codes[texts.bounds] = 0
    trigrams = prev_codes[:-1] << 16 | codes << 8 | next_codes[1:]
    buckets = RaggedArray(trigrams * np.uint32(0x9E3779B1) >> 16, texts.bounds).where(
        is_letter
    )
    return RaggedArray(buckets.values.astype(np.intp), buckets.bounds)


def _vector_sum(vector_col: str, size: int) -> Column:
    return array(*(zeroifnull(F.sum(col(vector_col)[i])) for i in range(size)))


def _compute_host_priors(scored: Staged, num_labels: int, smoothing: float) -> Staged:
    """Compute each host's ``prior`` over all its texts, and ``echo``, one text's weight in it.

    A text's leave-one-out prior is then ``prior - echo * shares``.
    """

    def smooth_priors(groups: DataFrame, keys: Sequence[str]) -> DataFrame:
        total_weight = col("texts") - 1 + smoothing
        prior = zip_with(
            "shares",
            "prior",
            lambda observed, parent: (observed + smoothing * parent) / total_weight,
        )
        self_weight = (1 + smoothing * col("echo")) / total_weight
        return groups.select(*keys, prior.alias("prior"), self_weight.alias("echo"))

    agg_exprs = F.sum("texts").alias("texts"), _vector_sum("shares", num_labels).alias(
        "shares"
    )
    total_weight = max(scored.count - 1, 0) + smoothing
    corpus_prior = {
        "prior": lit(
            [
                (total + smoothing / num_labels) / total_weight
                for total in scored.figures["totals"]
            ]
        ),
        "echo": lit(1 / total_weight),
    }
    texts = scored.rows.withColumn("texts", lit(1))
    with frames.settle(texts.groupBy(*_HOST_LEVELS).agg(*agg_exprs)) as hosts:
        priors = smooth_priors(
            hosts.rows.groupBy("suffix").agg(*agg_exprs).withColumns(corpus_prior),
            ["suffix"],
        )
        for depth in range(2, len(_HOST_LEVELS) + 1):
            groups = hosts.rows.groupBy(*_HOST_LEVELS[:depth]).agg(*agg_exprs)
            priors = smooth_priors(
                spread_join(groups, priors, _HOST_LEVELS[: depth - 1]),
                _HOST_LEVELS[:depth],
            )
        return frames.settle(priors.select("host", "prior", "echo"))


def _posterior_weights(labels: Sequence[str], tag_accuracy: float) -> Column:
    """Return the unnormalised posterior of each language."""
    declared_index, weights = col("claim"), []
    for i, label in enumerate(labels):
        text_likelihood = col("shares")[i]
        prior = greatest(col("prior")[i] - col("echo") * text_likelihood, lit(1e-12))
        error_prob = (1 - tag_accuracy) / max(len(labels) - 1, 1)
        tag_likelihood = (
            when(declared_index == i, tag_accuracy)
            .when(declared_index != i, error_prob)
            .otherwise(1.0)
        )
        tld_odds = when(
            col("suffix").isin(*TLDS_BY_LANGUAGE.get(label, ())), _TLD_ODDS
        ).otherwise(1.0)
        weights.append(text_likelihood * tag_likelihood * tld_odds * prior)
    return array(*weights)
