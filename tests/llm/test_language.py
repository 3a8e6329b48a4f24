"""Tests for language identification: held-out accuracy and the weighting of each signal."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col

from quayside.llm import language, queries
from tests.llm.corpus import SYLLABLES, create_df, generate_prose

# This syllable occurs in every synthetic language, so the text alone is ambiguous.
AMBIGUOUS_TEXT = "an"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (i, generate_prose(300, i, lang), lang)
        for i, lang in enumerate([*SYLLABLES] * 20)
    ]
    return language.train(
        create_df(spark, "documents", [*rows, (None, None, "en"), (0, "x", None)])
    )


def test_identifies_language_of_held_out_documents(spark, data_dir):
    docs = queries.read_table(spark, data_dir)
    trained_model = language.train(docs.where("doc_id % 2 = 0"))
    held_out = language.extract_document_features(docs.where("doc_id % 2 = 1"))
    is_correct = (col("language") == col("lang")) & col("accepted")
    predictions = language.identify_language(held_out, trained_model, ["lang"])
    assert predictions.agg(avg(is_correct.cast("int"))).first()[0] > 0.98


def test_metadata_resolves_ambiguous_text_without_overriding_clear_text(spark, model):
    def make_html(lang, body):
        return f'<html lang="{lang}"><script>the thing</script><p>{body}</p></html>'

    crawl_rows = [
        (
            100 + i,
            f"http://{lang}.site-{lang}.com/{i}",
            make_html(lang, generate_prose(50, -i, lang)),
        )
        for i, lang in enumerate([*SYLLABLES] * 30)
    ]
    cases = {
        ("http://de.site-de.com/x", AMBIGUOUS_TEXT): "de",
        ("https://user@NEW.site-fr.com:8080/x", AMBIGUOUS_TEXT): "fr",
        ("http://unknown.de/", AMBIGUOUS_TEXT): "de",
        ("http://unknown.fr/", AMBIGUOUS_TEXT): "fr",
        ("http://a.org/", make_html("FR-ca", AMBIGUOUS_TEXT)): "fr",
        (
            None,
            f"<meta content='de' http-equiv='Content-Language'>{AMBIGUOUS_TEXT}",
        ): "de",
        ("http://de.site-de.com/y", make_html("de", generate_prose(40, 7, "en"))): "en",
        (
            "http://de.site-de.com/z",
            make_html("de", "совсем другой язык здесь " * 5),
        ): "und",
        ("http://de.site-de.com/", make_html("de", "123 456")): "und",
        ("not a url", None): "und",
    }
    pages = create_df(
        spark, "pages", [(i, *case) for i, case in enumerate(cases)] + crawl_rows
    )
    predictions = language.identify_language(
        language.extract_page_features(pages), model, ["page_id"]
    )
    predictions = sorted(predictions.where("page_id < 100").collect())
    assert [row.language for row in predictions] == list(cases.values())
    assert predictions[0].accepted and not any(
        row.accepted for row in predictions if row.language == "und"
    )


def test_posterior_uses_hierarchical_leave_one_out_prior(spark, model):
    hosts = [
        "a.x.org",
        "a.x.org",
        "a.x.org",
        "b.x.org",
        "c.y.org",
        "d.z.net",
        "d.z.net",
    ]
    texts = [
        AMBIGUOUS_TEXT,
        *(generate_prose(3, i, lang) for i, lang in enumerate(["de", "fr", "en"] * 2)),
    ]
    docs = create_df(
        spark, "documents", [(i, texts[i], None, host) for i, host in enumerate(hosts)]
    )
    predictions = language.identify_language(
        language.extract_document_features(docs), model, ["doc_id"], smoothing=2.0
    )
    text_probs = model.shares(pa.array(texts))
    for row in predictions.collect():
        prior = np.full(4, 1 / 4)
        labels = hosts[row.doc_id].split(".")
        for depth in range(4):
            suffix = ".".join(labels[3 - depth :])
            other_ids = [
                i for i, h in enumerate(hosts) if h.endswith(suffix) and i != row.doc_id
            ]
            prior = (text_probs[other_ids].sum(axis=0) + 2 * prior) / (
                len(other_ids) + 2
            )
        posterior = text_probs[row.doc_id] * prior
        assert row.confidence == pytest.approx(posterior.max() / posterior.sum())


def test_rows_with_duplicate_ids_are_classified_independently(spark, model):
    valid_text = generate_prose(30, 1)
    rows = [
        (1, valid_text),
        (1, "12345"),
        (None, valid_text),
        (None, None),
        (2, valid_text),
        (2, valid_text),
    ]
    result = language.filter_by_language(
        create_df(spark, "documents", rows), model
    ).collect()
    assert sorted(row.doc_id or 0 for row in result) == [0, 1, 2, 2]
    assert {row.text for row in result} == {valid_text}
