"""Group near-duplicate documents by an exact Jaccard self-join of their word shingles.

Signatures are defined in ``kernels.partitions``. The join has four steps:

1. Deduplicate identical sets and count the segment subsets of all documents. Prune sets with enough
   subsets unique to their own copies: they have a zero-cost allocation, so match no other set.
2. Index the remaining sets' subsets and one-deletion neighbourhoods, and allocate each set's units
   based on posting list lengths.
3. Verify the candidates exactly (``jaccard_verify``).
4. Label the connected components of the similarity graph.

No probed list or candidate is ever dropped, so the components match an all-pairs comparison.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
    zeroifnull,
)

from quayside.llm import frames
from quayside.llm.components import smallest_reachable
from quayside.llm.jaccard_verify import find_verified_edges
from quayside.llm.kernels.arrays import RaggedArray, counts_to_offsets, mix64
from quayside.llm.kernels.partitions import (
    PartitionScheme,
    allocate_units,
    build_shingle_sets,
)
from quayside.llm.kernels.text import TextBatch
from quayside.operators.joins import lookup_join
from quayside.sources.scratch import Staged

_SET_SUMMARY_SCHEMA = "n_shingles long, sum long, mixed_sum long, needs array<struct<band: int, units: long>>"
_ENTRY_SCHEMA = "signature long, node long, size int, band int, segment int"
_LOOKUP_SCHEMA = "node long, list long, probes boolean, guest boolean, indexed boolean, centrality long"
_FINGERPRINT_COLUMNS = ["sum", "mixed_sum"]


def find_near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    count_links: bool = False,
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_shingles`` and ``component_id``.

    Text is split into words on ASCII whitespace, with A to Z lowercased. Each document is
    represented by its set of ``shingle_words``-word shingles; shorter texts produce one shingle.
    Two documents are linked if their Jaccard similarity is at least ``threshold``, and
    ``component_id`` is the minimum id in the connected component. A null text, or one without
    words, has an empty set and no links. Null and duplicate ids are handled by
    ``frames.deduplicate_by_id``; other columns are ignored.

    ``count_links`` adds each document's ``n_links``. This also requires verifying already connected
    sets, at a cost quadratic in the number of distinct texts in a group.
    """
    docs = frames.deduplicate_by_id(docs.select("doc_id", "text"))
    groups = _compute_groups(docs, shingle_words, threshold, count_links)
    return groups if count_links else groups.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the minimum-id row, unchanged, of each group from ``find_near_duplicate_groups``."""
    docs = frames.deduplicate_by_id(docs)
    duplicates = _compute_groups(docs, shingle_words, threshold, False).where(
        "doc_id != component_id"
    )
    return frames.exclude_ids(docs, frames.settle(duplicates.select("doc_id")))


def _compute_groups(
    docs: DataFrame, width: int, threshold: float, exhaustive: bool
) -> DataFrame:
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError(
            "the threshold must be above 0 and at most 1, and a shingle needs a word"
        )
    spark = docs.sparkSession
    scheme = PartitionScheme(Fraction(threshold).limit_denominator(10**6))
    docs = docs.select(col("doc_id").cast("long"), frames.text_or_empty().alias("text"))
    summarize_udf = frames.make_block_udf(
        spark, partial(_summarize_sets, width, scheme), _SET_SUMMARY_SCHEMA
    )
    summaries = frames.settle(
        frames.with_struct_fields(docs, summarize_udf("text")).drop("text")
    ).rows

    def compute_shingles(column: pa.Array) -> frames.Columns:
        return {"shingles": build_shingle_sets(TextBatch.of(column), width).to_arrow()}

    shingles = frames.make_block_udf(spark, compute_shingles, "shingles array<long>")(
        "text"
    )["shingles"]
    with (
        frames.settle(_deduplicate_sets(summaries)) as distinct_sets,
        frames.settle(
            _find_candidate_sets(docs, distinct_sets.rows, width, scheme)
        ) as candidates,
    ):
        candidate_docs = lookup_join(docs.toDF("node", "text"), candidates, ["node"])
        with (
            frames.settle(
                candidate_docs.select("node", "copies", shingles.alias("shingles"))
            ) as sets,
            _plan_lookups(sets.rows, scheme) as lookups,
            find_verified_edges(sets.rows, lookups.rows, scheme, exhaustive) as edges,
        ):
            neighbour_counts = (
                edges.rows.groupBy("a").agg(F.sum("partners")).toDF("node", "partners")
            )
            labels = distinct_sets.rows.join(smallest_reachable(edges), "node", "left")
            labels = labels.where("copies > 1 OR component IS NOT NULL")
            labels = labels.join(neighbour_counts, "node", "left").select(
                *_FINGERPRINT_COLUMNS,
                coalesce("component", "node").alias("least"),
                (col("copies") - 1 + zeroifnull("partners")).alias("n_links"),
            )
            labels = frames.settle(labels)
    return lookup_join(summaries, labels, _FINGERPRINT_COLUMNS, "left").select(
        "doc_id",
        "n_shingles",
        coalesce("least", "doc_id").alias("component_id"),
        zeroifnull("n_links").alias("n_links"),
    )


def _summarize_sets(
    width: int, scheme: PartitionScheme, column: pa.Array
) -> frames.Columns:
    """Compute each shingle set's size, 128-bit fingerprint and required units per band."""
    sets = build_shingle_sets(TextBatch.of(column), width)
    required_units: list[list[tuple[int, int]]] = [[] for _ in range(len(sets))]
    for band, rows in scheme.bands(sets.counts):
        for row, units in zip(
            rows.tolist(), scheme.units(sets.counts[rows], band).tolist()
        ):
            required_units[row].append((band, units))
    return {
        "n_shingles": sets.counts,
        "sum": sets.sums(np.uint64),
        "mixed_sum": RaggedArray(mix64(sets.values), sets.bounds).sums(np.uint64),
        "needs": required_units,
    }


def _deduplicate_sets(summaries: DataFrame) -> DataFrame:
    """Return one row per distinct non-empty set.

    Each row has the fingerprint, ``needs``, number of ``copies`` and minimum id as ``node``.
    """
    return (
        summaries.where("n_shingles > 0")
        .groupBy(*_FINGERPRINT_COLUMNS, "needs")
        .agg(F.min("doc_id").alias("node"), count("*").alias("copies"))
    )


def _find_candidate_sets(
    docs: DataFrame, distinct_sets: DataFrame, width: int, scheme: PartitionScheme
) -> DataFrame:
    """Return the ``node`` and ``copies`` of each set that may be similar to a different set.

    Every copy of a set contains all its subsets, so the minimum id containing a subset is a node.
    If the subset's document count equals that node's copy count, no other set contains it.
    """

    def generate_subset_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[frames.Columns]:
        for block in frames.iter_blocks(batches):
            for segmented in scheme.cut(
                build_shingle_sets(TextBatch.of(block["text"]), width)
            ):
                cells = segmented.filled_cells()
                yield {
                    "signature": segmented.signatures[cells],
                    "doc_id": block["doc_id"].to_numpy()[
                        segmented.rows[cells // segmented.per_set]
                    ],
                    "band": np.full(len(cells), segmented.band, np.int32),
                }

    subset_counts = (
        frames.map_partitions(
            docs, generate_subset_signatures, "signature long, doc_id long, band int"
        )
        .groupBy("signature")
        .agg(
            count("*").alias("copies"),
            F.min("doc_id").alias("node"),
            F.min("band").alias("band"),
        )
        .select("node", "band", "copies", lit(1).alias("spare"))
    )
    required_units = distinct_sets.select("node", "copies", inline("needs"))
    required_units = required_units.withColumn("spare", -col("units")).drop("units")
    return (
        required_units.unionByName(subset_counts)
        .groupBy("node", "band", "copies")
        .agg(F.sum("spare").alias("spare"))
        .where("spare < 0")
        .select("node", "copies")
        .distinct()
    )


def _plan_lookups(sets: DataFrame, scheme: PartitionScheme) -> Staged:
    """Determine whether each ``node`` ``probes`` or is ``indexed`` on each posting ``list``.

    ``guest`` marks a probe from a higher band. ``centrality`` is populated when the set has the
    list's signature, and is high when its subsets are shared by many other sets. Lists that are
    never probed produce no candidates and are filtered out.
    """
    subsets, deletions = (
        frames.map_partitions(
            sets, partial(_generate_signatures, scheme, deleted), _ENTRY_SCHEMA
        )
        for deleted in (False, True)
    )
    subset_counts = subsets.groupBy("signature").agg(
        count_if(_is_indexed()).alias("subsets"), (count("*") > 1).alias("shared")
    )
    # Deletions outnumber subsets, but only those matching a subset are shuffled more than once.
    with (
        frames.settle(subset_counts) as known,
        frames.settle(
            deletions.join(known.rows.drop("shared"), "signature")
        ) as matched_deletions,
        frames.settle(
            _count_postings(known.rows, matched_deletions.rows)
        ) as posting_counts,
    ):
        subset_entries = subsets.join(posting_counts.rows, "signature").withColumn(
            "deleted", lit(False)
        )
        deletion_entries = matched_deletions.rows.withColumns(
            {"deleted": lit(True), "deletions": lit(0)}
        )
        entry = struct("signature", "segment", "deleted", "subsets", "deletions")
        grouped_entries = subset_entries.unionByName(deletion_entries).groupBy(
            "node", "size", "band"
        )
        grouped_entries = grouped_entries.agg(collect_list(entry).alias("entries"))
        lookups = frames.settle(
            frames.map_partitions(
                grouped_entries, partial(_generate_lookups, scheme), _LOOKUP_SCHEMA
            )
        )
    with (
        lookups,
        frames.settle(
            lookups.rows.where("probes").select("list").distinct()
        ) as probed_lists,
    ):
        return frames.settle(lookups.rows.join(probed_lists.rows, "list", "left_semi"))


def _count_postings(known: DataFrame, matched_deletions: DataFrame) -> DataFrame:
    """Count indexed ``subsets`` and ``deletions`` per subset signature shared by multiple sets."""
    shared_subsets = known.where("shared").select(
        "signature", "subsets", lit(False).alias("indexed")
    )
    return (
        shared_subsets.union(
            matched_deletions.select("signature", "subsets", _is_indexed())
        )
        .groupBy("signature")
        .agg(F.max("subsets").alias("subsets"), count_if("indexed").alias("deletions"))
    )


def _is_indexed() -> Column:
    return expr("shiftright(size, band) = 1")


def _generate_signatures(
    scheme: PartitionScheme, deleted: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[frames.Columns]:
    """Yield signatures for all segment subsets, or for their one-token deletions if ``deleted``."""
    for block in frames.iter_blocks(batches, "shingles"):
        sets = RaggedArray.from_arrow(block["shingles"])
        for segmented in scheme.cut(
            RaggedArray(sets.values.view(np.uint64), sets.bounds)
        ):
            cells = segmented.cells if deleted else np.arange(len(segmented.signatures))
            set_indices, segments = np.divmod(cells, segmented.per_set)
            yield {
                "signature": segmented.deletions() if deleted else segmented.signatures,
                "node": block["node"].to_numpy()[segmented.rows][set_indices],
                "size": sets.counts[segmented.rows][set_indices],
                "band": np.full(len(cells), segmented.band, np.int32),
                "segment": segments,
            }


def _generate_lookups(
    scheme: PartitionScheme, batches: Iterator[pa.RecordBatch]
) -> Iterator[frames.Columns]:
    """Allocate each set's units and yield its posting list lookups.

    Segments without an entry match no other set and have zero cost.
    """
    for block in frames.iter_blocks(batches, "entries"):
        nodes, sizes, bands = (
            block[name].to_numpy() for name in ("node", "size", "band")
        )
        entry_counts = block["entries"].value_lengths().to_numpy()
        entries = frames.flatten_struct_lists(block["entries"])
        signatures, segments, deleted, subset_counts, deletion_counts = entries.values()
        is_indexed = np.repeat(sizes >> bands == 1, entry_counts)
        exact_matches = np.where(deleted, 0, subset_counts - is_indexed)
        one_deletion_matches = np.where(deleted, subset_counts, deletion_counts)
        frequency_scores = (1000 * np.log1p(exact_matches)).astype(np.int64)

        units = np.empty(len(segments), np.int64)
        centrality = np.empty(len(nodes), np.int64)
        for row, (start, end) in enumerate(
            pairwise(counts_to_offsets(entry_counts).tolist())
        ):
            band, row_segments = int(bands[row]), segments[start:end]
            n_segments = scheme.segment_count(band)
            costs = (
                np.bincount(row_segments, cost[start:end], n_segments)
                for cost in (exact_matches, one_deletion_matches)
            )
            units[start:end] = allocate_units(
                *costs, scheme.units(int(sizes[row]), band)
            )[row_segments]
            centrality[row] = frequency_scores[start:end].sum() // n_segments
        tie_break = (mix64(nodes) >> np.uint64(24)).astype(np.int64)
        centrality = np.repeat(centrality << 40 | tie_break, entry_counts)
        nodes = np.repeat(nodes, entry_counts)

        # Each signature has two posting lists: exact subset matches and matches after a deletion.
        for list_ids, has_signature, is_probe in (
            (
                signatures,
                ~deleted,
                np.where(deleted, units == 2, (units > 0) & (exact_matches > 0)),
            ),
            (
                ~signatures,
                deleted & is_indexed,
                ~deleted & (units == 2) & (deletion_counts > 0),
            ),
        ):
            is_used = has_signature | is_probe
            yield {
                "node": nodes[is_used],
                "list": list_ids[is_used],
                "probes": is_probe[is_used],
                "guest": (is_probe & ~is_indexed)[is_used],
                "indexed": (has_signature & is_indexed)[is_used],
                "centrality": pa.array(
                    centrality[is_used], mask=~has_signature[is_used]
                ),
            }
