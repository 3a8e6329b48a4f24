"""Test every operator on empty tables, nulls, duplicates, huge texts and column name conflicts."""

from __future__ import annotations

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from itertools import product

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from quayside.llm import queries
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_prose,
    make_document_rows,
    table,
    write_tables,
)

ROWS = [
    *make_document_rows(EDGE_CASE_TEXTS),
    (100, generate_prose(120_000, "huge"), "en", "web", 0),
    *[(101, generate_prose(80, "repeated"), "en", "web", 1)] * 2,
    (102, generate_prose(80, "one"), None, None, None),
    (102, generate_prose(80, "another"), "de", None, -1),
    (None, generate_prose(80, "no id"), "en", "web", 5),
    (None, None, None, None, None),
    (-(2**63), generate_prose(80, "tie"), "", "", 0),
    (2**63 - 1, generate_prose(80, "tie"), "und", ".", 0),
]
CONFLICTING_COLUMNS = (
    *(
        "n_words",
        "N_HIT",
        "spans",
        "clean_text",
        "n_tokens",
        "bits",
        "found",
        "host",
        "shard",
    ),
    *(
        "row",
        "words",
        "count",
        "key",
        "node",
        "origin",
        "_spread",
        "held_out",
        "odd.name",
    ),
    *("digest", "place", "size"),
)

PER_ROW_QUERIES = (
    queries.benchmark_overlap,
    queries.license_labels,
    queries.languages,
    queries.quality_verdicts,
    queries.language_model_scores,
    queries.secret_spans,
    queries.token_counts,
    queries.packed_pieces,
)
PER_ID_QUERIES = (queries.near_duplicates, queries.repeated_passages)


def write_edge_case_tables(directory) -> str:
    data_dir = write_tables(
        directory, benchmark=[(None, None), (1, "Word"), (1, "Word"), (2, "")]
    )
    docs = table("documents", ROWS)
    for name in CONFLICTING_COLUMNS:
        docs = docs.append_column(name, pa.array(["clash"] * len(ROWS)))
    pq.write_table(docs, f"{data_dir}/documents.parquet")
    return data_dir


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run all cases concurrently, since each is too small to use more than one core."""
    data_dirs = {
        "odd": write_edge_case_tables(tmp_path_factory.mktemp("odd")),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }

    def run_query(query, dataset):
        df = query(spark.newSession(), data_dirs[dataset])
        return df.dtypes, df.collect()

    pool = ThreadPoolExecutor(6)
    yield {
        case: pool.submit(run_query, *case)
        for case in product(PER_ID_QUERIES + PER_ROW_QUERIES, data_dirs)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", PER_ROW_QUERIES + PER_ID_QUERIES)
def test_edge_cases_return_one_result_per_row_or_id(results, query):
    _, rows = results[query, "odd"].result()
    ids = [row[0] for row in ROWS]
    id_counts = Counter(row.doc_id for row in rows if not row.asDict().get("start"))
    assert id_counts == Counter(set(ids) - {None} if query in PER_ID_QUERIES else ids)


@pytest.mark.parametrize("query", PER_ROW_QUERIES + PER_ID_QUERIES)
def test_empty_input_returns_same_schema_and_no_rows(results, query):
    dtypes, _ = results[query, "odd"].result()
    assert results[query, "empty"].result() == (dtypes, [])
