"""Compact the small files that frequent loads create in a partitioned table."""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    pmod,
    regexp_extract,
    xxhash64,
)

from quayside.sources.reports import create_report_df
from quayside.sources.tables import Table

log = logging.getLogger(__name__)

TARGET_BYTES = 128 * 1024 * 1024


@dataclass(frozen=True)
class CompactionReport:
    """The ``list_data_files`` output before a compaction, and the files that were superseded."""

    files_before: DataFrame
    superseded_files: DataFrame


def list_data_files(table: Table) -> DataFrame:
    """List each data file's partition values, ``path`` and ``length`` without opening it."""
    keys = table.partition_by
    folders = table.current_folders()
    if folders:
        files = table.spark.read.load(folders, "binaryFile", recursiveFileLookup=True)
    else:
        files = table.spark.range(0).selectExpr("string(NULL) AS path", "id AS length")
    values = (
        regexp_extract("path", f".*/{key}=(-?[0-9]+)/", 1).cast("int") for key in keys
    )
    return files.select(*values, "path", "length").toDF(*keys, "path", "length")


def compact(table: Table, target_bytes: int = TARGET_BYTES) -> CompactionReport:
    """Rewrite partitions that have more files than their size requires, leaving rows unchanged.

    All partitions are replaced atomically, so an interrupted compaction leaves the table unchanged
    and is safe to retry. Superseded files remain until a retention job expires them.
    """
    if target_bytes <= 0 or not table.partition_by:
        raise ValueError(
            "compaction needs a partitioned table and a target size above 0"
        )
    keys = list(table.partition_by)
    files = list_data_files(table)
    partition_stats = files.groupBy(*keys).agg(count("*"), F.sum("length")).collect()
    plan, num_tasks = [], 0
    for *partition, file_count, size_bytes in partition_stats:
        if file_count > (target_files := math.ceil(size_bytes / target_bytes)):
            plan.append(
                {
                    **dict(zip(keys, partition)),
                    "_first": num_tasks,
                    "_files": target_files,
                }
            )
            num_tasks += target_files
    if not plan:
        return CompactionReport(files, files.limit(0))

    # The plan has one row per partition, so it is safe to broadcast. Each task writes one file.
    plan_df = broadcast(create_report_df(table.spark, plan))
    partitions = [[entry[key] for key in keys] for entry in plan]
    df = table.read(partitions)
    task_id = col("_first") + pmod(
        xxhash64(monotonically_increasing_id()), col("_files")
    )
    repartitioned = df.join(plan_df, keys).withColumn("_task", task_id.cast("int"))
    repartitioned = repartitioned.repartitionById(num_tasks, "_task").select(
        *df.columns
    )
    table.replace_partitions(repartitioned, partitions, rebalance=False)
    log.info(
        "%s: rewrote %d partitions into %d files", table.path, len(plan), num_tasks
    )
    return CompactionReport(files, files.join(plan_df, keys, "left_semi"))
