"""Test sequence packing for lossless round trips and optimal split points."""

from __future__ import annotations

import random
import zlib
from collections import Counter
from itertools import combinations, groupby, pairwise

import numpy as np
import pytest

from quayside.llm import packing, queries
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    create_df,
    generate_prose,
    make_document_rows,
    write_tables,
)


def encode_with_eos(tokenizer, text):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def test_packs_every_token_once_with_low_padding(spark, tmp_path, tokenizer):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_prose(rng.randint(1, 1500), seed) for seed in range(60)),
    ]
    pieces = queries.packed_pieces(
        spark, write_tables(tmp_path, documents=make_document_rows(texts))
    )
    pieces = sorted(
        pieces.collect(), key=lambda piece: (piece.sequence_id, piece.offset)
    )

    pieces_by_doc = [
        (doc_id, list(doc_pieces))
        for doc_id, doc_pieces in groupby(pieces, lambda piece: piece.doc_id)
    ]
    assert [doc_id for doc_id, _ in pieces_by_doc] == list(range(len(texts)))
    for doc_id, doc_pieces in pieces_by_doc:
        token_ids = np.array(encode_with_eos(tokenizer, texts[doc_id]), "<u4")
        offset = 0
        for piece in doc_pieces:
            checksum = zlib.crc32(token_ids[offset : offset + piece.length].tobytes())
            assert (piece.start, piece.doc_tokens, piece.ids_crc32) == (
                offset,
                len(token_ids),
                checksum,
            )
            offset += piece.length
        assert offset == len(token_ids)

    seq_lengths = {}
    for piece in pieces:
        assert (
            piece.offset == seq_lengths.get(piece.sequence_id, 0) and piece.length > 0
        )
        seq_lengths[piece.sequence_id] = piece.offset + piece.length
    assert max(seq_lengths.values()) <= 2048 and sum(
        seq_lengths.values()
    ) > 0.97 * 2048 * len(seq_lengths)


def test_sharding_preserves_order_and_is_independent_of_partitioning(
    spark, tokenizer, configure
):
    rows = [(seed**3 - 500, generate_prose(40, seed)) for seed in range(60)]
    rows = [(None, "no id"), *rows[:5], rows[4], *rows[5:]]

    def pack_and_collect(docs_df):
        pieces_df = packing.pack_documents(
            docs_df, queries.TOKENIZER_FILE, end_id=1, capacity=100, shard_bytes=1500
        )
        return sorted(
            packing.assemble_sequences(pieces_df, pad_id=7, capacity=100).collect()
        )

    sequences = pack_and_collect(create_df(spark, "documents", rows))
    token_stream = []
    for sequence in sequences:
        token_ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert len(token_ids) == (
            sequence.n_tokens if sequence.n_tokens.bit_count() == 1 else 100
        )
        assert set(token_ids[sequence.n_tokens :]) <= {7}
        token_stream += token_ids[: sequence.n_tokens]
    assert token_stream == [
        token for _, text in rows for token in encode_with_eos(tokenizer, text)
    ]
    assert len({sequence.sequence_id >> 32 for sequence in sequences}) > 3

    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    assert (
        pack_and_collect(create_df(spark, "documents", rows[::-1]).repartition(3))
        == sequences
    )


@pytest.mark.parametrize("heavy_ids", [[None] * 100, [7] * 100, range(100)])
def test_skewed_doc_ids_are_distributed_across_shards(spark, tokenizer, heavy_ids):
    rows = [
        (doc_id, generate_prose(150, seed)) for seed, doc_id in enumerate(heavy_ids)
    ]
    rows += [(doc_id, "Short.") for doc_id in range(100, 2100)]
    docs_df = create_df(spark, "documents", rows)
    tokens_per_shard = Counter()
    for piece in packing.pack_documents(
        docs_df, queries.TOKENIZER_FILE, end_id=1, shard_bytes=6000
    ).collect():
        tokens_per_shard[piece.sequence_id >> 32] += piece.length
    assert tokens_per_shard.total() == sum(
        len(encode_with_eos(tokenizer, text)) for _, text in rows
    )
    assert max(tokens_per_shard.values()) < tokens_per_shard.total() / 6


def test_splits_at_sentence_boundaries_when_padding_cost_is_low(spark, tokenizer):
    text = "This sentence costs 3.50 in all. " * 40
    pieces_df = packing.pack_documents(
        create_documents_df(spark, [text]),
        queries.TOKENIZER_FILE,
        end_id=1,
        capacity=50,
    )
    *leading_pieces, _ = sorted(pieces_df.collect(), key=lambda piece: piece.start)
    decoded = [
        tokenizer.decode(np.frombuffer(piece.ids, "<u4").tolist())
        for piece in leading_pieces
    ]
    assert decoded and all(part.endswith("in all.") for part in decoded)


@pytest.mark.parametrize("seed", range(20))
def test_split_cost_matches_brute_force_minimum(seed):
    rng, capacity = random.Random(seed), 12
    positions = np.cumsum([0, *(rng.randint(1, 8) for _ in range(11))]).tolist()
    penalties = [0, *rng.choices([0, 3, 20], k=10), 0]

    def compute_cost(splits):
        lengths = [end - start for start, end in pairwise(splits)]
        total_penalty = sum(penalties[positions.index(split)] for split in splits)
        return (
            sum(capacity - n for n in lengths) + total_penalty
            if max(lengths) <= capacity
            else np.inf
        )

    candidates = (
        inner_splits
        for count in range(11)
        for inner_splits in combinations(positions[1:-1], count)
    )
    min_cost = min(
        compute_cost([0, *inner_splits, positions[-1]]) for inner_splits in candidates
    )
    assert (
        compute_cost(
            packing.find_optimal_splits(positions, penalties, capacity).tolist()
        )
        == min_cost
    )
