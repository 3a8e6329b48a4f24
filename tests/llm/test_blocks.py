"""Tests for the array kernels and Spark helpers shared by all corpus operators."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from quayside.llm import frames
from quayside.llm.kernels.arrays import SlotTable, iter_partial_counts
from quayside.llm.kernels.text import ALPHANUMERIC, NON_WHITESPACE, TextBatch
from tests.llm.corpus import blank_separated, create_df, normalised_words

text_lists = st.lists(
    st.none() | st.text("abAZ é漢😀\n\x00\x1c_-9", max_size=40), max_size=6
)


@settings(deadline=None)
@given(text_lists)
def test_tokens_match_regex_and_hash_without_collisions(texts):
    batch = TextBatch.of(pa.array(["skipped", *texts], pa.string())[1:])
    for words, tokenize in (
        (batch.runs(NON_WHITESPACE), blank_separated),
        (batch.lower().runs(ALPHANUMERIC), normalised_words),
    ):
        tokens = words.contents(np.arange(len(words.starts)))
        assert tokens == [word.encode() for text in texts for word in tokenize(text)]
        assert words.counts.tolist() == [len(tokenize(text)) for text in texts]
        hashes = words.hashes().values.tolist()
        assert len(set(tokens)) == len(set(hashes)) == len(set(zip(tokens, hashes)))


def test_long_words_with_swapped_chunks_hash_differently():
    first, second, third = "a" * 8, "b" * 8, "c" * 8
    text = f"{first}{second}{third} {first}{third}{second} {second}{first}{third}"
    assert (
        len(set(TextBatch.of(pa.array([text])).runs(NON_WHITESPACE).hashes().values))
        == 3
    )


def test_partial_counts_sum_to_exact_totals_with_small_capacity():
    blocks = [
        np.random.default_rng(seed).zipf(1.3, 500).astype(np.uint64)
        for seed in range(20)
    ]
    totals = Counter()
    for keys, counts in iter_partial_counts([*blocks, blocks[0][:0]], capacity=400):
        totals.update(dict(zip(keys.tolist(), counts.tolist())))
    assert totals == Counter(np.concatenate(blocks).tolist())


def test_slot_table_returns_correct_values_despite_evictions():
    keys = np.arange(1000, dtype=np.uint64)
    table = SlotTable(6, np.int64)
    assert not table.get(keys)[1].any()
    table.put(keys[:500], -np.arange(500))
    values, found = table.get(keys)
    assert found[499] and not found[500:].any()
    assert (values[found] == -np.flatnonzero(found)).all()


def test_iter_blocks_limits_block_size_and_preserves_rows():
    sizes = [1000] * 1500 + [3 * frames.BLOCK_BYTES] + [0] * 5
    batch = pa.record_batch({"text": ["x" * size for size in sizes]})
    sizes_by_block = [
        [len(text) for text in block["text"].to_pylist()]
        for block in frames.iter_blocks([batch])
    ]
    assert [size for block in sizes_by_block for size in block] == sizes
    assert all(sum(block[:-1]) < frames.BLOCK_BYTES for block in sizes_by_block)


def test_deduplicate_by_id_keeps_one_row_per_id_and_drops_null_ids(spark):
    rows = [(1, "a"), (1, "b"), (1, None), (2, "c"), (2, "c"), (None, "d"), (3, None)]
    deduped_df = frames.deduplicate_by_id(
        create_df(spark, "documents", rows).select("doc_id", "text")
    )
    assert sorted(map(tuple, deduped_df.collect())) == [(1, "b"), (2, "c"), (3, None)]
