"""Test secret scanning. All keys and passwords here are fake test data."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from quayside.llm import queries, secret_scan
from quayside.llm.kernels import randomness
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    generate_prose,
    make_document_rows,
    words,
    write_tables,
)

ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)


def generate_key(encoding, length, seed):
    return "".join(
        random.Random(seed).choices(randomness.ENCODINGS[encoding], k=length)
    )


def find_known_secret_spans(text):
    matches_by_kind = {
        "assign": [m for m in ASSIGNMENT_PATTERN.finditer(text) if len(m[2]) >= 6],
        "access": [m for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20],
        "hex": [m for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24],
    }
    spans = [
        (kind, *match.span())
        for kind, matches in matches_by_kind.items()
        for match in matches
    ]
    formatted_spans = [
        ":".join(map(str, span)) for span in sorted(spans, key=lambda span: span[1])
    ]
    return tuple(map(len, matches_by_kind.values())), formatted_spans


def test_known_patterns_match_brute_force(spark, tmp_path):
    rng = random.Random(3)
    fragments = [
        "PassWord",
        "token",
        "api_key",
        "toKen",
        "ſecret",
        "AKIA",
        "=",
        ": ",
        '"',
        " ",
        "😀",
    ]
    fragments += ["abc", "0123456789ab", "ABCDEFGH", "\n"]
    texts = [
        *EDGE_CASE_TEXTS,
        f"😀 token = '{generate_key('hex', 40, 1)}' and AKIA{generate_key('upper_base36', 16, 2)}",
        "secret=token = abcdefgh, password=12345 password=123456",
        *("".join(rng.choices(fragments, k=300)) for _ in range(40)),
    ]
    result = collect_sorted_by_id(
        queries.secret_spans(
            spark, write_tables(tmp_path, documents=make_document_rows(texts))
        )
    )
    for row, text in zip(result, texts, strict=True):
        counts, spans = find_known_secret_spans(text or "")
        assert row[1:5] == (
            *counts,
            hashlib.sha256(",".join(spans).encode()).hexdigest(),
        )
        assert set(spans) <= set(row.spans.split(","))


def test_detects_standalone_keys_and_ignores_long_identifiers(spark):
    encodings = ("base32", "base36", "base62", "base64", "base64url")
    keys = [generate_key(encodings[i % 5], 20 + i % 30, i) for i in range(150)]
    identifiers = [
        "".join(word.title() for word in words(6, i)) + str(i % 10) for i in range(300)
    ]
    identifiers += [
        "550e8400-e29b-41d4-a716-446655440000",
        "4088495698897153",
        "usr/local/share/doc/x11",
    ]
    texts = [
        f"{generate_prose(80, i)} {value} {generate_prose(80, -i)}"
        for i, value in enumerate(keys + identifiers)
    ]
    result = collect_sorted_by_id(
        secret_scan.find_secrets(create_documents_df(spark, texts))
    )
    detected = [row.text[span.start : span.end] for row in result for span in row.spans]
    assert len(set(detected) & set(keys)) >= 0.9 * len(keys)
    assert len(set(detected) - set(keys)) <= 0.05 * len(detected)


def test_detects_keys_in_paths_that_match_no_encoding(spark):
    # These keys and URLs are fake test data.
    segments = [generate_key("base62", 12, seed) for seed in range(3)]
    templates = {
        generate_key("base62", 32, 2): "GET /api/my-app/{} now",
        "-".join(segments): "https://example.test/my_app/{}/list",
        "/".join(segments): "sent as signed-{}_copy",
        "550e8400-e29b-41d4-a716-446655440000": "GET /api/my-long-application-name/{}",
    }
    texts = [template.format(value) for value, template in templates.items()]
    *secret_rows, clean_row = collect_sorted_by_id(
        secret_scan.find_secrets(create_documents_df(spark, texts))
    )
    detected = [
        [row.text[span.start : span.end] for span in row.spans] for row in secret_rows
    ]
    plain_key, dash_key, slash_key, _ = templates
    # The third text also parses as a path between two keys, so both interpretations are redacted.
    assert detected == [
        [plain_key],
        [dash_key],
        [f"signed-{segments[0]}", slash_key, f"{segments[2]}_copy"],
    ]
    assert [row.clean_text for row in secret_rows] == [
        "GET /api/my-app/[REDACTED] now",
        "https://example.test/my_app/[REDACTED]/list",
        "sent as [REDACTED]",
    ]
    assert (clean_row.spans, clean_row.clean_text) == ([], texts[-1])


def test_overlapping_spans_are_redacted_together(spark):
    texts = [
        f"é token={generate_key('hex', 32, 1)}, then {generate_key('base62', 32, 2)}.",
        "nothing here",
        None,
    ]
    result = collect_sorted_by_id(
        secret_scan.find_secrets(create_documents_df(spark, texts))
    )
    assert [span.kind for span in result[0].spans] == ["assign", "hex", "random"]
    assert [row.clean_text for row in result] == [
        "é [REDACTED], then [REDACTED].",
        *texts[1:],
    ]


@pytest.mark.parametrize("encoding", randomness.ENCODINGS)
@pytest.mark.parametrize("length", [16, 64])
def test_random_strings_have_low_rejection_rate(encoding, length):
    p_values = [
        randomness.randomness_p_value(generate_key(encoding, length, i), encoding)
        for i in range(500)
    ]
    assert sum(p_value < 0.001 for p_value in p_values) <= 10


def test_each_randomness_check_rejects_its_target_pattern():
    assert randomness.symbol_uniformity_p_value([1, 9, 4] * 10, 16) < 1e-6
    alphabet = randomness.ENCODINGS["base62"]
    assert (
        randomness.class_uniformity_p_value("someordinarylowercasewords", alphabet)
        < 1e-6
    )
    assert randomness.runs([0, 15, 1, 14, 2, 13] * 6, 16) < 1e-6
    assert randomness.serial_correlation_p_value(list(range(62))) < 1e-6
    assert (
        randomness.infer_encoding("00ff") == "hex"
        and randomness.infer_encoding("a+-") is None
    )


@pytest.mark.parametrize(
    ("statistic", "degrees"), [(3.841, 1), (15.507, 8), (82.529, 63)]
)
def test_chi_squared_tail_matches_five_percent_critical_values(statistic, degrees):
    assert randomness.chi_squared_tail(statistic, degrees) == pytest.approx(
        0.05, abs=1e-4
    )
