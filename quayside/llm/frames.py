"""Run vectorised NumPy and Arrow code in Spark tasks, on blocks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, max_by, to_json
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quayside.llm.kernels.arrays import (
    counts_to_offsets,
    flag_group_starts,
    as_signed,
    iter_partial_counts,
)
from quayside.llm.kernels.text import TextBatch
from quayside.operators.joins import lookup_join
from quayside.session import set_defaults
from quayside.sources.code import ship_package
from quayside.sources.scratch import Staged, stage

Columns = Mapping[str, Any]

# Intermediate arrays are a few dozen times the size of their input block.
BLOCK_BYTES = 1 << 19

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def make_block_udf(
    spark: SparkSession, compute: Callable[..., Columns], schema: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that returns a struct with the fields of ``schema``.

    ``compute`` receives one Arrow array per argument and returns one value per row for each field.
    ``iter_blocks`` splits the rows into blocks based on the size of the first argument.
    """
    ship_package(spark)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def apply(*arrays: pa.Array) -> pa.Array:
        batch = pa.record_batch(list(arrays), [str(i) for i in range(len(arrays))])
        results = (
            _columns_to_batch(compute(*block.columns), arrow_schema)
            for block in iter_blocks([batch], "0")
        )
        return pa.concat_arrays([result.to_struct_array() for result in results])

    return arrow_udf(apply, spark_schema)


def map_partitions(
    rows: DataFrame,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``compute`` to each partition's Arrow batches, producing any number of rows."""
    ship_package(rows.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _columns_to_batch(columns, arrow_schema) for columns in compute(batches)
        )

    return rows.mapInArrow(apply, spark_schema)


def map_groups(
    dfs: Sequence[DataFrame], key: str, compute: Callable[..., Columns], schema: str
) -> DataFrame:
    """Group one DataFrame, or cogroup two, by ``key`` and map each group to any number of rows.

    ``compute`` receives a single Arrow batch per DataFrame, so the caller must bound group sizes.
    """
    ship_package(dfs[0].sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def apply(*groups: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            [_columns_to_batch(compute(*map(_table_to_batch, groups)), arrow_schema)]
        )

    grouped, *other_grouped = (df.groupBy(key) for df in dfs)
    if other_grouped:
        return grouped.cogroup(*other_grouped).applyInArrow(
            lambda left, right: apply(left, right), spark_schema
        )
    return grouped.applyInArrow(lambda group: apply(group), spark_schema)


def iter_blocks(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches so that a text or list column holds at most ``BLOCK_BYTES`` plus one row."""
    for batch in batches:
        values = batch[column]
        if pa.types.is_list(values.type):
            row_bytes = 8 * values.value_lengths().fill_null(0).to_numpy()
        else:
            row_bytes = pc.binary_length(values).fill_null(0).to_numpy()
        starts = np.flatnonzero(
            flag_group_starts(counts_to_offsets(row_bytes)[:-1] // BLOCK_BYTES)
        )
        for start, end in pairwise([*starts.tolist(), len(batch)]):
            yield batch.slice(start, end - start)


def flatten_struct_lists(lists: pa.ListArray) -> dict[str, np.ndarray]:
    """Flatten lists of structs into one array per field."""
    structs = lists.flatten()
    return {
        f.name: structs.field(f.name).to_numpy(zero_copy_only=False)
        for f in structs.type
    }


def build_struct_lists(
    row_indices: np.ndarray, count: int, **fields: np.ndarray
) -> pa.ListArray:
    """Build ``count`` lists of structs from flat field arrays and their ascending row indices."""
    structs = pa.StructArray.from_arrays(
        [as_signed(values) for values in fields.values()], list(fields)
    )
    offsets = np.searchsorted(row_indices, np.arange(count + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), structs)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def count_keys(
    docs: DataFrame, extract_keys: Callable[[TextBatch], np.ndarray]
) -> DataFrame:
    """Return the ``count`` of each 64-bit ``key`` over all texts, pre-aggregating per partition."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for keys, counts in iter_partial_counts(
            extract_keys(TextBatch.of(block["text"])) for block in iter_blocks(batches)
        ):
            yield {"key": keys, "count": counts}

    partial_counts = map_partitions(
        docs.select(text_or_empty().alias("text")),
        count_partition,
        "key long, count long",
    )
    return partial_counts.groupBy("key").agg(F.sum("count").alias("count"))


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as columns, overwriting existing columns of the same name."""
    temp_col = make_temp_column_name(rows)
    rows = rows.withColumn(temp_col, struct)
    fields = {
        field: col(temp_col)[field] for field in rows.schema[temp_col].dataType.names
    }
    return rows.withColumns(fields).drop(temp_col)


def make_temp_column_name(rows: DataFrame) -> str:
    """Return a temporary column name that is longer than any existing one, to avoid collisions."""
    return "_" * (max(map(len, rows.columns)) + 1)


def settle(rows: DataFrame, **figures: Column) -> Staged:
    """Materialise rows with ``stage`` and clean up the shuffle files that are no longer needed."""
    spark = rows.sparkSession
    changed_keys = set_defaults(spark, _SHUFFLE_CLEANUP_CONF)
    try:
        return stage(rows, **figures)
    finally:
        for key in changed_keys:
            spark.conf.unset(key)


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Drop rows with a null ``doc_id`` and keep one row per id.

    Among duplicates, the row whose text sorts last is kept. Ties are broken deterministically.
    """
    docs = docs.where(col("doc_id").isNotNull())
    duplicate_ids = settle(
        docs.groupBy("doc_id").count().where("count > 1").select("doc_id")
    )
    if not duplicate_ids.count:
        duplicate_ids.release()
        return docs
    duplicate_docs = lookup_join(docs, duplicate_ids, ["doc_id"], "left_semi")
    max_row = max_by(F.struct("*"), F.struct("text", to_json(F.struct("*"))))
    deduplicated_docs = (
        duplicate_docs.groupBy("doc_id").agg(max_row.alias("row")).select("row.*")
    )
    return deduplicated_docs.union(exclude_ids(docs, duplicate_ids))


def exclude_ids(docs: DataFrame, ids: Staged) -> DataFrame:
    """Anti-join ``docs`` with ``ids`` on ``doc_id``, preserving column order."""
    remaining_docs = lookup_join(docs, ids, ["doc_id"], "left_anti")
    return remaining_docs.select(
        *(f"`{name.replace('`', '``')}`" for name in docs.columns)
    )


def _table_to_batch(table: pa.Table) -> pa.RecordBatch:
    arrays = [column.combine_chunks() for column in table.columns]
    return pa.record_batch(arrays, table.schema.names)


def _columns_to_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = []
    for field in schema:
        values = columns[field.name]
        values = as_signed(values) if isinstance(values, np.ndarray) else values
        arrays.append(pa.array(values, field.type))
    return pa.record_batch(arrays, schema=schema)
