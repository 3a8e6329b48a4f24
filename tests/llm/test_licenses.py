"""Tests for the license scan against a brute-force comparison of every block and template."""

from __future__ import annotations

import random
from fractions import Fraction

import pytest

from quayside.llm import licenses, queries
from quayside.sources import scratch
from tests.compare import get_executed_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    normalised_words,
    generate_prose,
    make_document_rows,
    ngrams,
    write_tables,
)


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_candidate_filters_have_no_false_negatives(spark, threshold):
    rng = random.Random(threshold)

    def generate_text(num_words):
        return " ".join(rng.choices("abcdefg", [8, 5, 3, 2, 1, 1, 1], k=num_words))

    templates = [(f"t{i}", generate_text(rng.randint(2, 40))) for i in range(12)]
    texts = [generate_text(rng.randint(0, 150)) for _ in range(40)]
    stride = licenses.compute_block_stride(templates)
    result = collect_sorted_by_id(
        licenses.scan_licenses(
            create_documents_df(spark, texts), templates, threshold=threshold
        )
    )
    for row, text in zip(result, texts, strict=True):
        tokens, expected = text.split(), []
        for start in range(0, len(tokens), stride):
            block = set(ngrams(tokens[start : start + 2 * stride + 1], 2))
            for label, template in templates:
                template_bigrams = set(ngrams(template.split(), 2))
                if Fraction(
                    len(template_bigrams & block), len(template_bigrams)
                ) >= Fraction(str(threshold)):
                    expected.append(
                        (
                            start,
                            label,
                            len(template_bigrams & block) / len(template_bigrams),
                        )
                    )
        assert list(map(tuple, row.notices)) == sorted(expected)
    assert any(row.notices for row in result)


def test_labels_license_phrases_and_reworded_notices(spark, tmp_path):
    wrapped_notice = (
        "# Permission is hereby granted, free of charge, to any\n# human obtaining a copy of this\n"
        "# software and associated documentation files"
    )
    texts = [
        "CC-BY, cc  by\nAll Rights Reserved. Not acc by, nor general public licenses. cc",
        f"{generate_prose(60, 1)}\n{wrapped_notice}\n{generate_prose(60, 2)}",
        "Licensed under CC BY-NC 4.0 or the GNU General Public License",
        "The license is under the table, mit Brot.",
        *EDGE_CASE_TEXTS,
    ]
    result = collect_sorted_by_id(
        queries.license_labels(
            spark, write_tables(tmp_path, documents=make_document_rows(texts))
        )
    )
    assert [row.n_words for row in result] == [
        len(normalised_words(text)) for text in texts
    ]
    assert result[0][2:] == (3, 0, 4, "cc-by,reserved", "cc-by,reserved", 1.0)
    assert result[1][2:] == (0, None, None, "", "mit", 17 / 19)
    assert result[2][2:] == (2, 2, 10, "cc-by,gpl", "cc-by,cc-by-nc,gpl", 1.0)
    assert {row[2:] for row in result[3:]} == {(0, None, None, "", "", 0.0)}


def test_no_python_runs_on_executors(spark, data_dir, monkeypatch):
    plans = []

    def spy_stage(df):
        plans.append(get_executed_plan(df))
        return scratch.stage(df)

    monkeypatch.setattr(licenses, "stage", spy_stage)
    plans.append(get_executed_plan(queries.license_labels(spark, data_dir)))
    assert not any(
        keyword in plan for plan in plans for keyword in ("Python", "Arrow", "RDD")
    )


def test_rejects_single_word_template(spark):
    with pytest.raises(ValueError, match="two words"):
        licenses.scan_licenses(create_documents_df(spark, ["text"]), [("mit", "MIT")])
