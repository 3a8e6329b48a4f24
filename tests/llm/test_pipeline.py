"""End-to-end tests of the corpus pipeline, from documents to token IDs."""

from __future__ import annotations

from itertools import groupby

import numpy as np
import pytest

import corpus_pipeline
from quayside.llm.queries import read_table
from tests.llm.corpus import (
    apply_random_edits,
    generate_prose,
    make_document_rows,
    words,
    write_tables,
)
from tests.llm.test_odd_tables import write_edge_case_tables


def unpack_documents(pieces_df, tokenizer):
    sorted_pieces = sorted(
        pieces_df.collect(), key=lambda piece: (piece.sequence_id, piece.offset)
    )
    return {
        doc_id: tokenizer.decode(
            np.frombuffer(b"".join(p.ids for p in doc_pieces), "<u4").tolist()[:-1]
        )
        for doc_id, doc_pieces in groupby(sorted_pieces, lambda piece: piece.doc_id)
    }


def test_output_sequences_reflect_every_stage(spark, tmp_path, tokenizer, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    original = words(300, "original")
    benchmark_text = " ".join(words(30, "item"))
    texts = [
        *(generate_prose(200, seed) for seed in range(10)),
        " ".join(original),
        " ".join(original).upper(),
        " ".join(apply_random_edits(original, 2, 0)),
        "1234 5678 ...",
        None,
        f"{generate_prose(100, 'a')} {benchmark_text}",
        f"{generate_prose(900, 'b')} {benchmark_text}",
        # This password is fake test data.
        f"{generate_prose(100, 'c')} password=hunter22 end",
    ]
    data_dir = write_tables(
        tmp_path, documents=make_document_rows(texts), benchmark=[(1, benchmark_text)]
    )
    assert unpack_documents(corpus_pipeline.run(spark, data_dir), tokenizer) == {
        **dict(enumerate(texts[:11])),
        16: f"{generate_prose(900, 'b')} […]",
        17: f"{generate_prose(100, 'c')} [REDACTED] end",
    }


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES[:-1]).values())
def test_stage_returns_document_schema_for_edge_case_rows(spark, tmp_path, stage):
    data_dir = write_edge_case_tables(tmp_path)
    docs_df = read_table(spark, data_dir)
    output_df = stage(spark, docs_df, data_dir)
    projected_df = docs_df.select(*corpus_pipeline.COLUMNS)
    assert output_df.dtypes == projected_df.dtypes
    assert set() < set(output_df.collect()) <= set(projected_df.collect())


def test_empty_input_produces_no_sequences(spark, tmp_path):
    assert not corpus_pipeline.run(spark, write_tables(tmp_path)).collect()
