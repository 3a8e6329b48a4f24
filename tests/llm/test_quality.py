"""Test quality metrics against a brute-force reference, and adaptive per-source thresholds."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from quayside.llm import quality, quantile_sketch, queries
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    blank_separated,
    collect_sorted_by_id,
    create_df,
    generate_prose,
    make_document_rows,
    ngrams,
    write_tables,
)


def plain_measures(text):
    words = blank_separated(text)
    lines = [line for line in (text or "").split("\n") if blank_separated(line)]
    trigrams = ngrams(words, 3)
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + i
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for i in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def test_metrics_match_brute_force(spark, tmp_path):
    rng = random.Random(1)
    unique_words = [f"w{i}" for i in range(60)]
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            "".join(rng.choices(["a", "A", "é#", " ", "\n", "\r\n"], k=200))
            for _ in range(20)
        ),
        " ".join(unique_words[:49]),
        " ".join(unique_words[:50]),
        " ".join(unique_words[:45] + unique_words[:15]),
        " ".join(unique_words[:44] + unique_words[:15]),
    ]
    data_dir = write_tables(tmp_path, documents=make_document_rows(texts))
    result = collect_sorted_by_id(queries.quality_verdicts(spark, data_dir))
    assert [row[1:7] for row in result] == list(map(plain_measures, texts))
    assert [row.base_failed for row in result[-4:]] == [True, False, False, True]
    assert not any(row.kept and row.base_failed for row in result)


def test_merged_sketches_stay_within_error_bound(spark):
    rng = random.Random(2)
    values = [0.0] * 300 + [rng.lognormvariate(0, 3) for _ in range(1700)]
    df = spark.createDataFrame(
        [(i % 7, "all", v) for i, v in enumerate(values)], ["p", "k", "v"]
    )
    merged_df = quantile_sketch.merge_sketches(
        quantile_sketch.build_sketches(df, ["p", "k"], "v"), ["k"]
    )
    probabilities = {"low": 0.1, "middle": 0.5, "high": 0.99}
    estimates = quantile_sketch.estimate_quantiles(
        merged_df, ["k"], probabilities
    ).first()
    for name, probability in probabilities.items():
        exact = sorted(values)[math.ceil(probability * len(values)) - 1]
        assert estimates[name] == pytest.approx(
            exact, rel=quantile_sketch.RELATIVE_ERROR
        )


def test_thresholds_adapt_to_each_source(spark):
    def generate_markup(seed):
        return generate_prose(200, seed).replace(" ", "* ", 120)

    group_keys = [("en", "news")] * 40 + [(None, None)] * 30
    rows = [
        (i, generate_prose(200, i), *group_key)
        for i, group_key in enumerate(group_keys)
    ]
    rows += [(100 + i, generate_markup(i), "de", "wiki") for i in range(30)]
    cases = {
        200: (generate_markup(50), "en", "news"),
        201: (generate_markup(51), "de", "small"),
        202: (generate_markup(52), "en", "small"),
        203: (generate_prose(200, 53).upper(), None, None),
    }
    docs_df = create_df(
        spark, "documents", rows + [(i, *case) for i, case in cases.items()]
    )
    result = quality.evaluate_quality(docs_df, min_group=20).collect()
    rejected = {row.doc_id: row.broken_rules for row in result if not row.kept}
    assert rejected == {200: ["symbols"], 202: ["symbols"], 203: ["capitals"]}
