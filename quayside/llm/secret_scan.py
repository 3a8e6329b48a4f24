"""Detect secrets using known patterns and statistical randomness tests.

Every long run of key characters goes through a suite of randomness tests for its encoding.
Short strings pass such tests easily, so the cutoff is set per encoding and length by target-decoy
control of the false discovery rate (Elias and Gygi, 2007). For each candidate, a decoy of the
same length and alphabet is built from the surrounding words. The fraction of the corpus's decoys
that pass a cutoff is used to estimate how many non-random candidates pass it.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, try_divide, zeroifnull

from quayside.llm import frames
from quayside.llm.kernels.randomness import (
    ENCODINGS,
    infer_encoding,
    randomness_p_value,
)
from quayside.llm.kernels.text import TextBatch, byte_class

REDACTION_MARKER = "[REDACTED]"
MIN_LENGTH = 16

Cutoffs = Mapping[tuple[str, int], int]


class SecretPattern(NamedTuple):
    """A known secret pattern. A match counts if its ``group`` has ``least`` characters or more."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


# A credential assignment, a cloud access key id, and a long hexadecimal number.
SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        least=6,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", r"[0-9a-f]{24,}"),
)
RANDOM_KIND = "random"

_KEY_CHARACTER = "[A-Za-z0-9+/_-]"
_KEY_BYTES = byte_class(_KEY_CHARACTER.encode())
_CANDIDATE_PATTERN = re.compile(f"{_KEY_CHARACTER}{{{MIN_LENGTH},}}")
_BASE64URL_RUN, _BASE64_RUN, _BASE62_RUN = (
    re.compile(f"[{re.escape(ENCODINGS[name])}]{{{MIN_LENGTH},}}")
    for name in ("base64url", "base64", "base62")
)
# Plain words and numbers, alone or joined by separators, and UUIDs, which are random but public.
_NON_SECRET_PATTERN = re.compile(
    r"(?:(?:[A-Z]?[a-z]++|[A-Z]++|[0-9]++)?(?:[+/_-]|$))++"
    r"|(?i:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})"
)
_NON_ALPHABET_PATTERNS = {
    name: re.compile(f"[^{re.escape(alphabet)}]+")
    for name, alphabet in ENCODINGS.items()
}

# P-values are quantized to steps of 0.1 on a log10 scale. Randomness is rejected below p = 0.001.
_STEPS_PER_DECADE = 10
_REJECTION_SCORE = 3 * _STEPS_PER_DECADE
_DECOY_CONTEXT = 64

_FINDINGS_SCHEMA = (
    "spans array<struct<kind: string, start: long, end: long>>, clean_text string"
)


def find_secrets(docs: DataFrame, *, false_discovery_rate: float = 0.05) -> DataFrame:
    """Add the ``spans`` of detected secrets, and ``clean_text`` with those spans redacted.

    A span has a ``kind``, and a ``start`` and exclusive ``end`` in code points. The leftmost
    non-overlapping matches of each of the ``SECRET_PATTERNS`` are always reported. A candidate
    that passes the randomness tests is added with the kind ``random``, unless such a match already
    covers it. Spans are ordered by start and then by kind, in definition order. A null or empty
    text has no spans and is returned unchanged. Every row is scanned in full, regardless of its
    id, and the added columns replace existing columns of the same name.
    """
    cutoffs = fit_cutoffs(docs, false_discovery_rate)

    def scan_block(column: pa.Array) -> frames.Columns:
        needs_scan = _has_candidate(column)
        for rule in SECRET_PATTERNS:
            needs_scan |= pc.match_substring_regex(column, rule.pattern).to_numpy(
                zero_copy_only=False
            )
        spans = [[]] * len(column)
        clean_texts = [None] * len(column)
        for row_index in np.flatnonzero(needs_scan):
            text = column[row_index].as_py()
            spans[row_index] = _find_secret_spans(text, cutoffs)
            clean_texts[row_index] = _redact_spans(text, spans[row_index])
        return {"spans": spans, "clean_text": clean_texts}

    findings = frames.make_block_udf(docs.sparkSession, scan_block, _FINDINGS_SCHEMA)(
        frames.text_or_empty()
    )
    scanned_df = frames.with_struct_fields(docs, findings)
    return scanned_df.withColumn("clean_text", coalesce("clean_text", "text"))


def fit_cutoffs(docs: DataFrame, false_discovery_rate: float) -> Cutoffs:
    """Fit the maximum accepted non-randomness score for each encoding and length bucket.

    Each cutoff is the highest score whose estimated false discovery rate stays within the limit.
    Strings are deduplicated before counting. There are at most a few hundred strata.
    """

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[frames.Columns]:
        for block in frames.iter_blocks(batches):
            texts = block["text"].filter(_has_candidate(block["text"])).to_pylist()
            if samples := {
                sample for text in texts for sample in _iter_candidates_and_decoys(text)
            }:
                values, encodings, decoy_flags = zip(*samples)
                value_batch = TextBatch.of(pa.array(values))
                yield {
                    "value": value_batch.runs(_KEY_BYTES).hashes().values,
                    "encoding": encodings,
                    "band": list(map(_length_bucket, values)),
                    "doubt": list(map(_non_randomness_score, values, encodings)),
                    "decoy": decoy_flags,
                }

    schema = "value long, encoding string, band int, doubt int, decoy boolean"
    scored_df = frames.map_partitions(
        docs.select(frames.text_or_empty().alias("text")), score_partition, schema
    )
    histogram = scored_df.distinct().groupBy("encoding", "band", "doubt")
    histogram = histogram.agg(
        count_if("decoy").alias("decoys"), count_if(~col("decoy")).alias("targets")
    )
    stratum_window = Window.partitionBy("encoding", "band")
    cumulative_window = stratum_window.orderBy("doubt")
    decoy_pass_rate = try_divide(
        F.sum("decoys").over(cumulative_window), F.sum("decoys").over(stratum_window)
    )
    false_positives = zeroifnull(decoy_pass_rate) * F.sum("targets").over(
        stratum_window
    )
    # Random candidates are not false discoveries and are rarely rejected. Estimate the non-random
    # fraction from the rejection rates of candidates and decoys (Storey, 2002).
    rejection_rates = {
        name: (
            F.sum(col(name) * (col("doubt") >= _REJECTION_SCORE).cast("int")).over(
                stratum_window
            )
            + 1
        )
        / (F.sum(name).over(stratum_window) + 1)
        for name in ("targets", "decoys")
    }
    non_random_fraction = F.least(
        rejection_rates["targets"] / rejection_rates["decoys"], lit(1.0)
    )
    within_fdr = non_random_fraction * false_positives <= false_discovery_rate * F.sum(
        "targets"
    ).over(cumulative_window)
    cutoffs_df = (
        histogram.withColumn("controlled", within_fdr)
        .where(col("controlled") & (col("doubt") < _REJECTION_SCORE))
        .groupBy("encoding", "band")
        .agg(F.max("doubt"))
    )
    return {
        (encoding, bucket): cutoff for encoding, bucket, cutoff in cutoffs_df.collect()
    }


def _has_candidate(column: pa.Array) -> np.ndarray:
    """Return a mask of texts with a long run of key characters that is not a known non-secret."""
    runs = TextBatch.of(column).runs(_KEY_BYTES)
    long_run_indices = np.flatnonzero(runs.ends - runs.starts >= MIN_LENGTH)
    is_candidate = [
        not _NON_SECRET_PATTERN.fullmatch(run.decode())
        for run in runs.contents(long_run_indices)
    ]
    mask = np.zeros(len(column), bool)
    mask[
        np.searchsorted(
            runs.bounds, long_run_indices[np.array(is_candidate, bool)], "right"
        )
        - 1
    ] = True
    return mask


def _find_candidates(text: str) -> Iterator[tuple[re.Match, str]]:
    for run in _CANDIDATE_PATTERN.finditer(text):
        for segment in [run] if infer_encoding(run[0]) else _split_run(run):
            if not _NON_SECRET_PATTERN.fullmatch(segment[0]):
                yield segment, infer_encoding(segment[0])


def _split_run(run: re.Match) -> list[re.Match]:
    """Extract the long segments of a run that matches no encoding, such as a path.

    A key may contain separators itself, so the run is split on base64 separators, on base64url
    separators and on both. Slashes that only join plain words to a long segment are treated as
    path separators. Segments are sorted by start offset, then longest first.
    """
    search_args = run.string, *run.span()
    segments = [
        *_BASE64URL_RUN.finditer(*search_args),
        *_BASE62_RUN.finditer(*search_args),
    ]
    for segment in _BASE64_RUN.finditer(*search_args):
        if not _NON_SECRET_PATTERN.fullmatch(_BASE62_RUN.sub("", segment[0], count=1)):
            segments.append(segment)
    unique_segments = {
        (segment.start(), -segment.end()): segment for segment in segments
    }
    return [unique_segments[sort_key] for sort_key in sorted(unique_segments)]


def _iter_candidates_and_decoys(text: str) -> Iterator[tuple[str, str, bool]]:
    """Yield ``(value, encoding, is_decoy)`` for each candidate and, given enough text, its decoy."""
    candidates = list(_find_candidates(text))
    parts = []
    offsets = []
    cursor = 0
    prose_length = 0
    for run, _ in candidates:
        parts.append(text[cursor : run.start()])
        cursor = max(cursor, run.end())
        prose_length = prose_length + len(parts[-1])
        offsets.append(prose_length)
    prose = "".join([*parts, text[cursor:]])
    for (run, encoding), offset in zip(candidates, offsets):
        yield run[0], encoding, False
        length = len(run[0])
        context_size = _DECOY_CONTEXT * length
        context = (
            prose[offset : offset + context_size]
            + prose[max(offset - context_size, 0) : offset]
        )
        if len(decoy := _format_as_identifier(context, run[0], encoding)) == length:
            yield decoy, encoding, True


def _format_as_identifier(words: str, candidate: str, encoding: str) -> str:
    """Concatenate words into an identifier, since identifiers most closely resemble keys.

    The result uses the letter case that the encoding allows and the candidate's trailing digits.
    """
    alphabet = ENCODINGS[encoding]
    stem = candidate.rstrip(string.digits)
    convert_case = (
        str.upper
        if alphabet.isupper()
        else str.lower if alphabet.islower() else str.title
    )
    return (
        _NON_ALPHABET_PATTERNS[encoding].sub("", convert_case(words))[: len(stem)]
        + candidate[len(stem) :]
    )


def _length_bucket(value: str) -> int:
    """Return the log-scale length bucket. Each bucket spans a factor of about 1.4."""
    return int(2 * math.log2(len(value)))


def _non_randomness_score(value: str, encoding: str) -> int:
    """Score the evidence against randomness, from 0 to ``_REJECTION_SCORE``."""
    p_value = max(randomness_p_value(value, encoding), 1e-9)
    return min(int(-_STEPS_PER_DECADE * math.log10(p_value)), _REJECTION_SCORE)


def _find_secret_spans(text: str, cutoffs: Cutoffs) -> list[tuple[str, int, int]]:
    spans = [
        (rule.kind, *match.span())
        for rule in SECRET_PATTERNS
        for match in re.finditer(rule.pattern, text, re.ASCII)
        if len(match[rule.group]) >= rule.least
    ]
    is_covered = np.zeros(len(text), bool)
    for _, start, end in spans:
        is_covered[start:end] = True
    for run, encoding in _find_candidates(text):
        cutoff = cutoffs.get((encoding, _length_bucket(run[0])), -1)
        if (
            not is_covered[run.start() : run.end()].all()
            and _non_randomness_score(run[0], encoding) <= cutoff
        ):
            spans.append((RANDOM_KIND, *run.span()))
            is_covered[run.start() : run.end()] = True
    return sorted(spans, key=lambda span: span[1])


def _redact_spans(text: str, spans: list[tuple[str, int, int]]) -> str:
    parts, cursor = [], 0
    for _, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], REDACTION_MARKER]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
