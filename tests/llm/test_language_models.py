"""Tests for unigram scores against brute force and the context-mixing model on held-out text."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from quayside.llm import context_mixing, queries, unigrams
from quayside.llm.kernels.mixer import Mixer, extract_events
from quayside.llm.kernels.text import TextBatch
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    blank_separated,
    collect_sorted_by_id,
    create_documents_df,
    generate_prose,
    make_document_rows,
    write_tables,
)

TEXTS = [*(generate_prose(150, seed) for seed in range(30)), *EDGE_CASE_TEXTS]
TRAINING_TEXTS = [generate_prose(300, seed) for seed in range(100)]


def compute_unigram_scores(texts, training_texts):
    def tokenize(text):
        return [*blank_separated(ascii_lower(text)), None]

    counts = Counter(token for text in training_texts for token in tokenize(text))
    total = counts.total()
    for tokens in map(tokenize, texts):
        log_prob = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        yield len(tokens), sum(
            token in counts for token in tokens
        ), total, pytest.approx(log_prob)


@pytest.fixture(scope="module")
def model(spark):
    return context_mixing.train(
        create_documents_df(spark, TRAINING_TEXTS), table_bits=18
    )


def test_query_excludes_held_out_documents_from_training(spark, tmp_path):
    data_dir = write_tables(tmp_path, documents=make_document_rows(TEXTS))
    result = collect_sorted_by_id(queries.language_model_scores(spark, data_dir))
    held_out = [zlib.crc32(str(i).encode()) % 7 == 2 for i in range(len(TEXTS))]
    training_texts = [
        text for text, is_held_out in zip(TEXTS, held_out) if not is_held_out
    ]
    assert [row.held_out for row in result] == held_out and any(held_out)
    assert [row[2:6] for row in result] == list(
        compute_unigram_scores(TEXTS, training_texts)
    )
    for row, text in zip(result, TEXTS):
        bits = -row.score / math.log10(2)
        assert 0 < bits < math.inf
        assert row.bits_per_byte == (
            pytest.approx(bits / len(text.encode())) if text else None
        )


def test_scores_match_brute_force_when_vocabulary_exceeds_broadcast_limit(spark):
    docs = create_documents_df(spark, TEXTS)
    result = collect_sorted_by_id(
        unigrams.score(docs, docs.where("doc_id < 20"), ["doc_id"], broadcast_words=20)
    )
    assert [row[1:] for row in result] == list(
        compute_unigram_scores(TEXTS, TEXTS[:20])
    )


def test_events_encode_each_byte_with_four_context_bytes_from_same_text():
    texts = ["", "ab", None, "héllo wörld", "x"]
    for text, events in zip(
        texts, extract_events(TextBatch.of(pa.array(texts))), strict=True
    ):
        padded = b"\xff" * 4 + (text or "").encode() + b"\xff"
        assert events.tolist() == [
            int.from_bytes(padded[i : i + 5]) for i in range(len(padded) - 4)
        ]


@pytest.mark.parametrize("history", [b" thi", b"zzzz", b"\xff" * 4])
def test_next_byte_probabilities_sum_to_one(model, history):
    events = np.array(
        [int.from_bytes(history + bytes([byte])) for byte in range(256)], np.uint64
    )
    assert (2 ** -model.mixer.code_lengths(model.table, events)).sum() == pytest.approx(
        1
    )


def test_trained_model_compresses_held_out_text_but_not_noise(model):
    text = generate_prose(2000, "held out")
    shuffled = "".join(random.Random(0).sample(text, len(text)))
    batch = TextBatch.of(
        pa.array([text, shuffled, generate_prose(2000, "held out", "de")])
    )
    held_out_bpb, noise_bpb, foreign_bpb = model.code_lengths(batch) / batch.sizes
    untrained_bpb = (
        context_mixing.MixingModel(model.table, Mixer()).code_lengths(batch)
        / batch.sizes
    )
    assert (
        held_out_bpb
        < untrained_bpb[0]
        < 8 * len(zlib.compress(text.encode(), 9)) / len(text)
    )
    assert min(noise_bpb, foreign_bpb) > 2 * held_out_bpb


def test_model_is_independent_of_partitioning(spark, model):
    retrained = context_mixing.train(
        create_documents_df(spark, TRAINING_TEXTS[::-1]).repartition(5), table_bits=18
    )
    assert np.array_equal(retrained.table, model.table)
    assert np.allclose(retrained.mixer.weights, model.mixer.weights)
