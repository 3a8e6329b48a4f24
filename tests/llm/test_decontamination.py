"""Tests for benchmark decontamination against a brute-force n-gram search."""

from __future__ import annotations

import hashlib

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quayside.llm import queries
from quayside.llm.decontamination import ItemIndex, mark_contamination
from quayside.llm.kernels.suffix_automaton import SuffixAutomaton
from quayside.llm.kernels.text import ALPHANUMERIC, TextBatch
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    create_df,
    normalised_words,
    generate_prose,
    make_document_rows,
    ngrams,
    words,
    write_tables,
)

abc_texts = st.text("abc", max_size=14)


def compute_expected_overlap(text, items, window):
    doc_tokens = normalised_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item_tokens = normalised_words(item)
        width = min(window, len(item_tokens))
        item_ngrams = set(ngrams(item_tokens, width)) if item_tokens else set()
        for start, ngram in enumerate(ngrams(doc_tokens, width)):
            if ngram in item_ngrams:
                matched_positions.update(range(start, start + width))
                matched_ids.add(item_id)
    return matched_positions, sorted(str(item_id) for item_id in matched_ids - {None})


@settings(deadline=None)
@given(st.lists(abc_texts, max_size=4), abc_texts)
def test_automaton_finds_longest_matching_suffix(items, text):
    lengths = {
        offset: length for offset, _, length in SuffixAutomaton(items).scan(text, 1)
    }
    for end in range(1, len(text) + 1):
        match_lengths = (
            end - i for i in range(end) if any(text[i:end] in item for item in items)
        )
        assert lengths.get(end, 0) == max(match_lengths, default=0)


@settings(deadline=None, max_examples=300)
@given(st.lists(abc_texts, max_size=5), st.text("abcd", max_size=30), st.integers(1, 5))
def test_index_finds_all_ngrams_of_overlapping_long_and_short_items(
    items, text, window
):
    def hash_tokens(texts):
        return TextBatch.of(pa.array(texts, pa.string())).runs(ALPHANUMERIC).hashes()

    items, text = {str(i): " ".join(item) for i, item in enumerate(items)}, " ".join(
        text
    )
    index = ItemIndex(list(items), hash_tokens(list(items.values())), window)
    spans = [span for _, span in index.occurrences(hash_tokens([text]))]
    matched_positions = {pos for span in spans for pos in range(span.first, span.stop)}
    matched_ids = sorted({item_id for span in spans for item_id in span.item_ids})
    assert (matched_positions, matched_ids) == compute_expected_overlap(
        text, items.items(), window
    )


def test_benchmark_overlap_matches_brute_force(spark, tmp_path):
    long_words = words(40, "long")
    other_words = words(20, "other")
    items = [
        (10, " ".join(long_words)),
        (9, " ".join(long_words[5:25] + other_words)),
        (9, "Short, item: É"),
        (None, "an item without id"),
        (3, None),
        (4, "?!"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        f"{generate_prose(50, 1)} {' '.join(long_words[:12])} stop",
        f"{generate_prose(247, 2)} {'; '.join(long_words[:13]).upper()}",
        f"{generate_prose(248, 2)} {' '.join(long_words[:13])}",
        f"{' '.join(long_words)} {generate_prose(900, 3)} {' '.join(other_words)}",
        "SHORT item É, short item é",
        "An item without ID",
    ]
    data_dir = write_tables(
        tmp_path, documents=make_document_rows(texts), benchmark=items
    )
    result = collect_sorted_by_id(queries.benchmark_overlap(spark, data_dir))
    for row, text in zip(result, texts, strict=True):
        positions, item_ids = compute_expected_overlap(text, items, 13)
        num_words = len(normalised_words(text))
        digest = hashlib.sha256(",".join(item_ids).encode())
        contaminated = bool(positions) and 20 * len(positions) >= num_words
        assert row[1:6] == (
            num_words,
            len(positions),
            len(item_ids),
            digest.hexdigest(),
            contaminated,
        )
    injected_rows = result[len(EDGE_CASE_TEXTS) :]
    assert [row.contaminated for row in injected_rows] == [
        False,
        True,
        False,
        True,
        True,
        True,
    ]
    assert [row.longest_match for row in injected_rows] == [0, 13, 13, 40, 3, 4]


@pytest.mark.parametrize("shard_bytes", [1 << 20, 30])
def test_redacts_matched_spans_regardless_of_shard_size(spark, shard_bytes):
    items = [
        (1, "one two three four"),
        (2, "three four five six"),
        (3, "seven eight nine"),
    ]
    text = "Ä b c d e f g h. One two three four five; i j seven eight nine!"
    marked_df = mark_contamination(
        create_documents_df(spark, [text, "one two three", None, text]),
        create_df(spark, "benchmark", items),
        window=3,
        max_coverage=0.5,
        shard_bytes=shard_bytes,
    )
    partial_match, full_match, null_doc, duplicate = collect_sorted_by_id(marked_df)
    assert (
        partial_match.clean_text
        == duplicate.clean_text
        == "Ä b c d e f g h. […]; i j […]!"
    )
    assert [tuple(span) for span in partial_match.spans] == [
        (8, 13, 4, ["1", "2"]),
        (15, 18, 3, ["3"]),
    ]
    assert full_match.contaminated and full_match.clean_text is None
    assert not null_doc.contaminated and null_doc.clean_text is None
