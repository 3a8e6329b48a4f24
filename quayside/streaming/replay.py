"""Replay historical data through a streaming job to see what it would have stored and reported.

Stored rows or files are moved into an inbox folder in batches (waves), oldest first. For each wave
the job resumes from its checkpoint and processes all available input, as a scheduled run would.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from quayside.functions.calendar import timestamp_ntz_literal
from quayside.sources.archive import LineArchive
from quayside.sources.scratch import scratch_space
from quayside.sources.storage import Storage
from quayside.streaming.ingest import FileIngest, read_record_stream, read_row_stream
from quayside.streaming.job import StreamJob

DEFAULT_WAVES = 2


def replay_rows(
    job: StreamJob, source_dfs: Sequence[DataFrame], num_waves: int = DEFAULT_WAVES
) -> None:
    """Replay each DataFrame as a stream into a new job, in waves of equal ``received_at`` intervals."""
    storage = Storage(job.spark)
    wave_expr = _wave_index_expr(source_dfs, num_waves)
    with scratch_space(job.spark, "replay") as scratch:
        folders = [f"{scratch}/{index}" for index in range(len(source_dfs))]
        streams = []
        for df, folder in zip(source_dfs, folders):
            df.withColumn("wave", wave_expr).write.partitionBy("wave").parquet(folder)
            storage.make_folder(f"{folder}/inbox")
            streams.append(read_row_stream(job.spark, f"{folder}/inbox", df.schema))
        for wave in range(num_waves):
            for folder in folders:
                if storage.exists(f"{folder}/wave={wave}"):
                    storage.move(f"{folder}/wave={wave}", f"{folder}/inbox/{wave}")
            job.start(*streams).awaitTermination()


def replay_files(
    job: FileIngest, archive: LineArchive, num_waves: int = DEFAULT_WAVES
) -> None:
    """Replay archived files into a new job in scheduled order, split evenly across waves."""
    storage = Storage(job.spark)
    with scratch_space(job.spark, "replay") as scratch:
        staging_folder = f"{scratch}/waiting"
        inbox = f"{scratch}/inbox"
        names = archive.restore(staging_folder)
        restored_names = set(storage.names(staging_folder))
        storage.make_folder(inbox)
        records_df = read_record_stream(job.spark, inbox, archive.layout)
        for wave in range(num_waves):
            for name in names[
                wave * len(names) // num_waves : (wave + 1) * len(names) // num_waves
            ]:
                if name in restored_names:
                    storage.move(f"{staging_folder}/{name}", f"{inbox}/{name}")
            job.start(records_df).awaitTermination()


def _wave_index_expr(source_dfs: Sequence[DataFrame], num_waves: int) -> Column:
    arrivals_df = reduce(
        DataFrame.union, (df.select("received_at") for df in source_dfs)
    )
    start, end = arrivals_df.select(F.min("received_at"), F.max("received_at")).first()
    boundaries = (
        [start + (end - start) * wave / num_waves for wave in range(1, num_waves)]
        if start
        else []
    )
    return sum(
        (
            (col("received_at") > timestamp_ntz_literal(ts)).cast("int")
            for ts in boundaries
        ),
        lit(0),
    )
