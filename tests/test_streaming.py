"""Test streaming jobs with incremental batches, out-of-order data where supported, and failures."""

from __future__ import annotations

import os
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from quayside.layouts import EXPORTS, PACKAGES
from quayside.queries import deliveries_sql, streams_sql
from quayside.sources.dataset import SCHEMAS
from quayside.sources.scratch import stage
from quayside.streaming.alerts import CompletenessAlerts, MissingPackageAlerts
from quayside.streaming.declarations import LatestDeclarations
from quayside.streaming.ingest import (
    FileIngest,
    RowCuration,
    read_record_stream,
    read_row_stream,
)
from quayside.streaming.reports import DailyTrend, WeeklyRanking, WeightPerPackage
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.odd_tables import generate_edge_case_tables
from tests.rows import (
    ARRIVAL_TIME,
    create_df,
    make_source_line,
    raw_item,
    raw_package,
    write_lines,
    write_parquet,
)

ITEMS = ["raw_exports"]
BOTH = ["raw_exports", "raw_packages"]


@pytest.fixture(autouse=True)
def few_state_partitions(configure):
    configure("spark.sql.shuffle.partitions", 2)


class InboxFeeder:
    """Feed streaming jobs by writing Parquet files to an inbox directory for each input table."""

    def __init__(self, spark, folder, table_names):
        self.inboxes = {name: folder / name for name in table_names}
        self.streams = []
        for name, inbox in self.inboxes.items():
            inbox.mkdir()
            self.streams.append(read_row_stream(spark, str(inbox), SCHEMAS[name]))

    def add(self, **tables):
        for name, rows in tables.items():
            inbox = self.inboxes[name]
            write_parquet(inbox / f"{len(os.listdir(inbox))}.parquet", name, rows)

    def run(self, job):
        job.start(*self.streams).awaitTermination()


@pytest.mark.parametrize(
    ("job_class", "arguments", "inputs", "written_last", "sql"),
    [
        (RowCuration, [EXPORTS], ITEMS, "quarantine", deliveries_sql.CURATED_EXPORTS),
        (DailyTrend, [], ITEMS, "trend", streams_sql.DAILY_TREND),
        (WeeklyRanking, [], ITEMS, "ranking", streams_sql.WEEKLY_RANKING),
        (WeightPerPackage, [], BOTH, "daily", streams_sql.DAILY_WEIGHT),
        (
            CompletenessAlerts,
            [EXPORTS],
            ITEMS,
            "alerts",
            streams_sql.COMPLETENESS_ALERTS,
        ),
        (
            LatestDeclarations,
            [],
            ITEMS,
            "declarations",
            streams_sql.LATEST_DECLARATIONS,
        ),
        (MissingPackageAlerts, [], BOTH, "alerts", streams_sql.MISSING_PACKAGES),
    ],
    ids=["curation", "trend", "ranking", "weight", "completeness", "latest", "missing"],
)
def test_failures_and_batch_boundaries_do_not_change_result(
    spark,
    tmp_path,
    odd_dir,
    crash_once,
    job_class,
    arguments,
    inputs,
    written_last,
    sql,
):
    tables = {name: generate_edge_case_tables()[name] for name in inputs}
    if job_class is MissingPackageAlerts:
        tables = {
            name: sorted(rows, key=lambda row: row[-1]) for name, rows in tables.items()
        }
    feeder = InboxFeeder(spark, tmp_path, inputs)

    def add_batch(index):
        for name, rows in tables.items():
            feeder.add(
                **{name: rows[index * len(rows) // 3 : (index + 1) * len(rows) // 3]}
            )

    def create_job():
        return job_class(spark, str(tmp_path / "job"), *arguments)

    add_batch(0)
    feeder.run(create_job())

    # Simulate a crash between table writes, then one after all writes but before Spark's commit.
    add_batch(1)
    crash_once(getattr(create_job(), written_last))
    with pytest.raises(StreamingQueryException, match="simulated"):
        feeder.run(create_job())
    feeder.run(create_job())
    commits_dir = tmp_path / "job" / "checkpoint" / "commits"
    (commits_dir / "1").unlink()
    (commits_dir / ".1.crc").unlink(missing_ok=True)
    feeder.run(create_job())

    add_batch(2)
    job = create_job()
    feeder.run(job)
    if job_class is MissingPackageAlerts:
        job.close()
    assert_matches_sql(job.result(), sql, odd_dir)
    if job_class is RowCuration:
        rejects_sql = (
            f"FROM ({deliveries_sql.REJECTS}) WHERE source_name = 'exportaciones'"
        )
        assert_matches_sql(job.quarantine.read(), rejects_sql, odd_dir)


def test_weight_batch_updates_state_only_for_affected_declarations(spark, tmp_path):
    feeder = InboxFeeder(spark, tmp_path, BOTH)
    job = WeightPerPackage(spark, str(tmp_path / "job"))
    active_job = job.start(*feeder.streams, every="50 milliseconds")
    try:
        feeder.add(raw_exports=[raw_item(str(n << 20), weight="6") for n in range(200)])
        active_job.processAllAvailable()
        for index in range(6):
            feeder.add(
                raw_packages=[
                    raw_package(str(n << 20), "2") for n in (index, 199 - index)
                ]
            )
            active_job.processAllAvailable()
    finally:
        active_job.stop()
    assert_rows_equal(job.result(), [(date(2025, 4, 1), 12, 3)])
    batches = [
        batch for batch in active_job.queries[1].recentProgress if batch.numInputRows
    ]
    assert [batch.stateOperators[0].numRowsUpdated for batch in batches] == [200] + [
        2
    ] * 6


def test_pairs_are_aggregated_once_without_python_state_operator(spark, tmp_path):
    feeder = InboxFeeder(spark, tmp_path, BOTH)
    job = WeightPerPackage(spark, str(tmp_path / "job"))
    feeder.add(
        raw_exports=[raw_item("1", weight="6")], raw_packages=[raw_package("1", "2")]
    )
    feeder.run(job)
    feeder.add(
        raw_exports=[
            raw_item("1", weight="10"),
            raw_item("1", day="02042025", weight="12"),
        ]
    )
    feeder.add(raw_packages=[raw_package("1", "6")])
    query = job.start(*feeder.streams)
    query.awaitTermination()
    assert_rows_equal(
        job.result(), [(date(2025, 4, 1), 4, 2), (date(2025, 4, 2), 2, 3)]
    )
    assert [op.operatorName for op in query.lastProgress.stateOperators] == [
        "stateStoreSave"
    ]


def test_version_batches_write_incrementally_with_bounded_directory_count(
    spark, tmp_path
):
    job = LatestDeclarations(spark, str(tmp_path))
    for batch_id in range(20):
        arrival_time = ARRIVAL_TIME + timedelta(batch_id // 2)
        rows = [
            raw_item(str(n << 20), fob=str(batch_id), at=arrival_time) for n in (1, 2)
        ]
        with stage(job.reduce(create_df(spark, "raw_exports", rows))) as batch_df:
            job.apply(batch_df, batch_id)
        *older_dirs, latest_dir = job.declarations.current_folders()
        assert len(older_dirs) < 6
        assert batch_id % 4 == 3 or pq.read_table(latest_dir).num_rows == 2
    assert_rows_equal(
        job.result().drop("numeroident"),
        [(10, ARRIVAL_TIME + timedelta(9), 2, 37, 2)] * 2,
    )


def test_alerts_wait_for_package_stream_and_expired_state_is_evicted(spark, tmp_path):
    feeder = InboxFeeder(spark, tmp_path, BOTH)
    job = MissingPackageAlerts(spark, str(tmp_path / "job"))
    day = timedelta(1)
    later_arrival = ARRIVAL_TIME + timedelta(9)

    feeder.add(raw_exports=[*map(raw_item, "1234"), raw_item("5", at=later_arrival)])
    feeder.add(
        raw_packages=[
            raw_package("1", at=ARRIVAL_TIME - day),
            raw_package("9", at=ARRIVAL_TIME + day),
        ]
    )
    feeder.run(job)
    assert job.result().isEmpty()

    after_deadline = ARRIVAL_TIME + day + timedelta(microseconds=1)
    feeder.add(
        raw_packages=[
            raw_package("2", at=ARRIVAL_TIME + day),
            raw_package("3", at=after_deadline),
        ]
    )
    feeder.run(job)
    assert_rows_equal(job.result(), [(3, ARRIVAL_TIME), (4, ARRIVAL_TIME)])
    assert_rows_equal(
        job.recent.read().where("NOT overdue").select("numeroident"), [(5,)]
    )

    job.close()
    job.close()
    assert_rows_equal(
        job.result(), [(3, ARRIVAL_TIME), (4, ARRIVAL_TIME), (5, later_arrival)]
    )


def test_each_file_is_ingested_once_regardless_of_age(spark, tmp_path, crash_once):
    inbox = tmp_path / "in box"
    valid_line = make_source_line(raw_package(), PACKAGES)
    invalid_line = make_source_line(raw_package("Nº"), PACKAGES)
    write_lines(inbox / "first.txt", [valid_line, valid_line, invalid_line, ""])
    job = FileIngest(spark, str(tmp_path / "job"), PACKAGES)
    record_stream = read_record_stream(spark, str(inbox), PACKAGES)
    job.start(record_stream).awaitTermination()

    os.utime(write_lines(inbox / "año 2.txt", [valid_line]), (10**9, 10**9))
    crash_once(job.ledger)
    with pytest.raises(StreamingQueryException, match="simulated"):
        job.start(record_stream).awaitTermination()
    job.start(record_stream).awaitTermination()

    expected_ledger = [
        ("bultos", "first.txt", 3, 1, 1, 1),
        ("bultos", "año 2.txt", 1, 0, 1, 0),
    ]
    assert_rows_equal(job.result(), expected_ledger)
    assert job.curated.read().count() == 2
    assert_rows_equal(job.quarantine.read().select("numeroident"), [("Nº",)])
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
