"""Test cached encoding and token counts against the reference tokenizer."""

from __future__ import annotations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quayside.llm import queries
from quayside.llm.kernels.encoder import CachedEncoder
from quayside.llm.kernels.text import TextBatch
from quayside.llm.token_counts import count_tokens
from tests.compare import get_executed_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    generate_prose,
    make_document_rows,
    write_tables,
)

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0   　'.,!?:é×ß漢😀²_\x00",
    *("  ", "'s", "'ll", "the", "A", "42", "<|endoftext|>", "<|", "é"),
]
fragments = st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8")
edge_case_texts = st.lists(fragments, max_size=25).map("".join)


@pytest.fixture(scope="module")
def cramped_encoder(tokenizer):
    return CachedEncoder(tokenizer.to_str(), slot_bits=4, capacity=2000)


@settings(deadline=None, max_examples=500)
@given(st.lists(edge_case_texts, max_size=5))
def test_token_ids_match_tokenizer_despite_cache_eviction(
    tokenizer, cramped_encoder, texts
):
    encoded = cramped_encoder.encode(TextBatch.of(pa.array(texts, pa.string())))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [ids.tolist() for ids in encoded] == expected


def test_query_token_counts_match_tokenizer(spark, tmp_path, tokenizer):
    texts = [
        " the" * 1024,
        " the" * 1025,
        "it's  <|endoftext|> over",
        *EDGE_CASE_TEXTS,
        *(generate_prose(400, seed, "fr") for seed in range(10)),
    ]
    result = collect_sorted_by_id(
        queries.token_counts(
            spark, write_tables(tmp_path, documents=make_document_rows(texts))
        )
    )
    for row, text in zip(result, texts, strict=True):
        count = len(tokenizer.encode(text or "", add_special_tokens=False))
        assert row[1:] == (len((text or "").encode()), count, count > 1024)
    assert [row.over_limit for row in result[:2]] == [False, True]


def test_count_tokens_avoids_shuffle_and_works_with_small_lookup_table(
    spark, tokenizer
):
    texts = [generate_prose(300, seed) for seed in range(5)]
    counts_df = count_tokens(
        create_documents_df(spark, texts), queries.TOKENIZER_FILE, table_entries=3
    )
    assert "Exchange" not in get_executed_plan(counts_df)
    assert [row.n_tokens for row in collect_sorted_by_id(counts_df)] == [
        len(tokenizer.encode(t)) for t in texts
    ]


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(create_documents_df(spark, ["text"]), "word_bpe_49k.json")
