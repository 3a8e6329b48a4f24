"""Test passage deduplication against a brute-force index of all sliding windows."""

from __future__ import annotations

import random
from collections import defaultdict
from fractions import Fraction

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from quayside.llm import passage_search, queries
from quayside.llm.kernels import compact_windows as kernel
from quayside.llm.kernels.arrays import RaggedArray, counts_to_offsets
from quayside.llm.kernels.compact_windows import find_compact_windows
from quayside.llm.passages import PassageMatchConfig, remove_repeated_passages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    apply_random_edits,
    normalised_words,
    generate_prose,
    make_document_rows,
    ngrams,
    words,
    write_tables,
)


def removed_words(row):
    return {pos for span in row.spans for pos in range(span.first, span.stop)}


def find_exact_duplicates(texts, width):
    seen = set()
    for text in texts:
        windows = ngrams(normalised_words(text), width)
        yield {
            start + i
            for start, window in enumerate(windows)
            if window in seen
            for i in range(width)
        }
        seen.update(windows)


def find_near_duplicates(texts):
    """Yield each text's offsets of 50-word windows with Jaccard >= 0.8 to one in an earlier text."""
    windows_by_shingle = defaultdict(set)
    for text in texts:
        windows = list(map(frozenset, ngrams(ngrams(normalised_words(text), 5), 46)))
        yield [
            start
            for start, window in enumerate(windows)
            if any(
                5 * len(window & candidate) >= 4 * len(window | candidate)
                for candidate in set().union(
                    *(windows_by_shingle[shingle] for shingle in window)
                )
            )
        ]
        for window in windows:
            for shingle in window:
                windows_by_shingle[shingle].add(window)


def replace_words(passage, *positions):
    return [
        f"changed{pos}" if pos in positions else word
        for pos, word in enumerate(passage)
    ]


def generate_fragments_and_variants(num_passages):
    """For each passage, yield one text per 5-gram, then variants with cumulative edits."""
    for passage_id in range(num_passages):
        passage = words(90, f"family {passage_id}")
        for pos, shingle in enumerate(ngrams(passage, 5)):
            yield " ".join(
                [
                    *words(25, (passage_id, pos)),
                    *shingle,
                    *words(25, (pos, passage_id, 1)),
                ]
            )
        for step in range(8):
            yield " ".join(passage)
            passage = apply_random_edits(passage, 1, (passage_id, step))


def count_removed_and_expected(spark, texts):
    """Count removed and total near-duplicate windows, tolerating edge words not in the source."""
    removed_per_doc = map(
        removed_words,
        collect_sorted_by_id(
            remove_repeated_passages(create_documents_df(spark, texts))
        ),
    )
    is_removed = [
        len(removed.intersection(range(start, start + 50))) >= 45
        for removed, starts in zip(
            removed_per_doc, find_near_duplicates(texts), strict=True
        )
        for start in starts
    ]
    return sum(is_removed), len(is_removed)


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 9), max_size=25), max_size=4), st.integers(1, 6)
)
def test_compact_windows_match_cartesian_tree_nodes_meeting_min_width(rows, width):
    def traverse(row, left, right):
        if right - left + 1 >= width:
            centre = min(range(left, right + 1), key=rows[row].__getitem__)
            yield from traverse(row, left, centre - 1)
            yield row, left, centre, right
            yield from traverse(row, centre + 1, right)

    values = np.array([value << 32 for row in rows for value in row], np.uint64)
    actual = find_compact_windows(
        RaggedArray(values, counts_to_offsets(np.array([*map(len, rows)], int))), width
    )
    expected = [
        node
        for row, row_values in enumerate(rows)
        for node in traverse(row, 0, len(row_values) - 1)
    ]
    assert list(zip(*(column.tolist() for column in actual))) == expected


def test_finds_all_exact_duplicates_despite_earlier_fragments(spark):
    rng = random.Random(0)
    passage = words(700, "passage")
    fragments = [passage[start : start + 9] for start in range(0, 700, 4)]
    quotes = [passage[rng.randrange(700) :][: rng.randint(8, 300)] for _ in range(25)]
    padded = [
        " ".join(
            words(rng.randint(0, 300), rng.random()) + part + words(5, rng.random())
        )
        for part in fragments + quotes
    ]
    small_vocab_texts = [" ".join(rng.choices("ab", k=200)) for _ in range(10)]
    texts = [*padded, *small_vocab_texts, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    config = PassageMatchConfig(words=12, shingle_words=3, threshold=1.0)
    result = collect_sorted_by_id(
        remove_repeated_passages(create_documents_df(spark, texts), config)
    )
    expected = list(find_exact_duplicates(texts, 12))
    assert list(map(removed_words, result[: len(padded)])) == expected[: len(padded)]
    assert all(
        removed_words(row) >= positions
        for row, positions in zip(result, expected, strict=True)
    )


def test_removes_near_duplicates_and_keeps_first_occurrence_and_clean_texts(
    spark, tmp_path
):
    passage = words(600, "passage")
    short_passage = " ".join(words(35, "short"))
    texts = [
        f"{generate_prose(100, 0)} {' '.join(passage)}",
        f"Before É: {', '.join(passage[100:151]).upper()}! After.",
        *(
            f"{generate_prose(90, seed)} {' '.join(apply_random_edits(passage, 5, seed))}"
            for seed in range(1, 11)
        ),
        *(
            f"{generate_prose(200, seed)} {short_passage} {generate_prose(99, -seed)}"
            for seed in range(20, 30)
        ),
        " ".join(words(80, "refrain") * 3),
        None,
    ]
    data_dir = write_tables(tmp_path, documents=make_document_rows(texts))
    result = collect_sorted_by_id(queries.repeated_passages(spark, data_dir))
    first_row = result[0]
    quoting_row = result[1]
    near_duplicates = result[2:12]
    clean_rows = result[12:]
    assert (first_row.n_removed, first_row.clean_text) == (0, texts[0])
    assert quoting_row[1:] == (54, 51, [(2, 53)], [0], "Before É: […]! After.")
    assert all(
        row.n_removed > 520 and min(removed_words(row)) >= 88 for row in near_duplicates
    )
    exact_matches = list(find_exact_duplicates(texts, 50))[2:12]
    assert sum(row.n_removed for row in near_duplicates) > sum(map(len, exact_matches))
    assert [(row.n_removed, row.clean_text) for row in clean_rows] == [
        (0, text) for text in texts[12:]
    ]


def test_removes_near_duplicate_when_earlier_texts_contain_each_shingle(spark):
    passage = words(60, "passage")
    shingle_docs = [
        [*shingle, *[f"filler{pos}"] * 45]
        for pos, shingle in enumerate(ngrams(passage, 5))
    ]
    texts = map(
        " ".join,
        [
            *shingle_docs,
            passage,
            replace_words(passage, 30),
            replace_words(passage, 20, 40),
        ],
    )
    *earlier_rows, near_duplicate, below_threshold = collect_sorted_by_id(
        remove_repeated_passages(create_documents_df(spark, texts))
    )
    assert (near_duplicate.spans, near_duplicate.source_ids) == (
        [(0, 60)],
        [len(shingle_docs)],
    )
    assert not any(row.n_removed for row in [*earlier_rows, below_threshold])


def test_finds_source_among_many_candidates_below_threshold(spark):
    passage = words(50, "passage")
    prefix_docs = [passage[:40] + [f"head{i}"] + words(9, i) for i in range(100)]
    suffix_docs = [words(9, -i) + [f"tail{i}"] + passage[10:] for i in range(100)]
    texts = map(
        " ".join, [*prefix_docs, *suffix_docs, passage, replace_words(passage, 25)]
    )
    *earlier_rows, near_duplicate = collect_sorted_by_id(
        remove_repeated_passages(create_documents_df(spark, texts))
    )
    assert (near_duplicate.spans, near_duplicate.source_ids) == ([(0, 50)], [200])
    assert not any(row.n_removed for row in earlier_rows)


def test_shared_quote_does_not_trigger_all_pairs_comparison(spark, monkeypatch):
    pair_counts = []
    original_pairs = passage_search._pairs

    def pairs_spy(*args):
        pairs_df = original_pairs(*args)
        pair_counts.append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr(passage_search, "_pairs", pairs_spy)
    quote = words(60, "quote")
    # The repeated word puts the quote's shingles in a window with very few distinct shingles.
    texts = [["la"] * 60 + quote + ["la"] * 60]
    texts += [words(30, i) + quote + words(30, f"after {i}") for i in range(60)]
    result = collect_sorted_by_id(
        remove_repeated_passages(create_documents_df(spark, map(" ".join, texts)))
    )
    assert result[0].n_removed == 0
    assert all(removed_words(row) >= set(range(30, 90)) for row in result[1:])
    assert sum(pair_counts) < 15 * len(texts)


def test_near_duplicate_recall_meets_target_despite_fragments_and_variants(spark):
    num_removed, num_expected = count_removed_and_expected(
        spark, list(generate_fragments_and_variants(10))
    )
    assert num_removed >= 0.97 * num_expected > 0


TOKEN_LISTS = st.lists(st.integers(0, 9), min_size=6, max_size=16)


@settings(deadline=None)
@given(TOKEN_LISTS, TOKEN_LISTS, st.integers(1, 6), st.integers(1, 10))
def test_prefix_probes_and_matches_have_no_false_negatives(
    query, source, width, threshold_tenths
):
    threshold = Fraction(threshold_tenths, 10)
    query_sets, source_sets = (
        list(map(set, ngrams(tokens, width))) for tokens in (query, source)
    )
    similar_pairs = [
        (pos, source_set)
        for pos, query_set in enumerate(query_sets)
        for source_set in source_sets
        if len(query_set & source_set) >= threshold * len(query_set | source_set)
    ]
    costs = np.array([source.count(token) for token in query])
    query, source, starts = (
        np.array(query),
        np.array(source),
        np.arange(len(query_sets)),
    )
    sizes = kernel.count_distinct_per_window(source, width)
    assert sizes.tolist() == list(map(len, source_sets))
    min_sizes = np.full(len(query), sizes.min())
    probes = list(
        kernel.generate_prefix_probes(query, starts, costs, min_sizes, width, threshold)
    )
    for start, source_set in similar_pairs:
        assert any(
            start in window_starts and query[pos] in source_set
            for pos, window_starts in probes
        )
    matched_starts = kernel.find_best_matches(query, starts, source, width, threshold)[
        0
    ]
    assert set(matched_starts.tolist()) == {start for start, _ in similar_pairs}


@settings(deadline=None)
@given(
    st.lists(st.tuples(TOKEN_LISTS, TOKEN_LISTS), min_size=1, max_size=4),
    st.integers(1, 6),
)
def test_batched_matching_finds_most_similar_window_for_each_pair(pairs, width):
    expected, rows = [], []
    for pair_index, (query, source) in enumerate(pairs):
        rows.append((query, range(len(query) - width + 1), source))
        for start, window in enumerate(ngrams(query, width)):
            query_set, source_sets = set(window), list(map(set, ngrams(source, width)))
            scores = [
                Fraction(len(query_set & source_set), len(query_set | source_set))
                for source_set in source_sets
            ]
            if max(scores) >= Fraction(1, 2):
                best_match = source_sets[scores.index(max(scores))]
                shared_positions = [
                    start + pos
                    for pos, token in enumerate(window)
                    if token in best_match
                ]
                expected.append(
                    [pair_index, start, shared_positions[0], shared_positions[-1]]
                )
    columns = (
        RaggedArray(np.concatenate(column), counts_to_offsets([*map(len, column)]))
        for column in zip(*rows)
    )
    assert (
        kernel.find_pairwise_matches(*columns, width, Fraction(1, 2)).T.tolist()
        == expected
    )
