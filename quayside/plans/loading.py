"""Curate raw data, load the valid rows into the warehouse and quarantine the rejects."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, zeroifnull

from quayside.concurrency import run_concurrently
from quayside.layouts import EXPORTS, PACKAGES, Layout
from quayside.operators import curation
from quayside.operators.joins import lookup_join
from quayside.operators.quality import infer_narrowest_types
from quayside.operators.repair import fill_dates_from_packages
from quayside.plans.warehouse import Warehouse
from quayside.sources.quarantine import Quarantine
from quayside.sources.reports import create_report_df
from quayside.sources.scratch import Staged, stage
from quayside.sources.tables import Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RowCounts:
    """Row counts for a source. Duplicate, valid and rejected rows add up to ``rows_read``."""

    rows_read: int
    duplicate_rows: int
    valid_rows: int
    rejected_rows: int


@dataclass(frozen=True)
class LoadReport:
    """The result of overwriting one source's table."""

    layout: Layout
    counts: RowCounts
    replaced: bool

    @property
    def source_name(self) -> str:
        return self.layout.source_name


@dataclass(frozen=True)
class CuratedSource:
    """A source's valid and rejected rows. Use as a context manager to release the staged data."""

    layout: Layout
    valid: DataFrame
    rejected: DataFrame
    counts: RowCounts
    staged: Staged

    def __enter__(self) -> CuratedSource:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.staged.release()

    def merge_rejects_into(self, quarantine: Quarantine) -> None:
        """Append the rejected rows that are not already quarantined."""
        if self.counts.rejected_rows:
            quarantine.append_missing(self.rejected)

    def narrowed(self) -> tuple[CuratedSource, list[Row]]:
        """Return a copy with whole-number columns cast to integers, and the inferred types."""
        inferred = infer_narrowest_types(
            self.valid, self.layout.number_columns
        ).collect()
        casts = {
            row.column_name: col(row.column_name).cast(row.stored_type)
            for row in inferred
        }
        return replace(self, valid=self.valid.withColumns(casts)), inferred

    def store(self, warehouse: Warehouse) -> LoadReport:
        """Quarantine the rejects and, if there are valid rows, overwrite the source's table."""
        table, writes = warehouse.table(self.layout), []
        if self.counts.rejected_rows:
            writes.append(lambda: warehouse.quarantine.append(self.rejected))
        if self.counts.valid_rows:
            writes.append(lambda: table.replace(self.valid))
        else:
            log.warning("no valid rows for %s; the table is left as it was", table.path)
            if not table.exists():
                table.clear(self.valid.schema)
        run_concurrently(warehouse.spark, *writes)
        return LoadReport(self.layout, self.counts, replaced=self.counts.valid_rows > 0)


def curate_source(
    raw_df: DataFrame,
    layout: Layout,
    within: Sequence[str] = (),
    fill_value: float | None = 0,
) -> CuratedSource:
    """Deduplicate, cast and validate raw rows, reading and counting the input in a single pass."""
    read_at = datetime.now()
    staged = stage(
        curation.validate(curation.deduplicate_rows(raw_df, layout, within), layout),
        read=zeroifnull(F.sum("copies")),
        valid=count_if(curation.is_valid(layout)),
    )
    num_read = staged.figures["read"]
    num_valid = staged.figures["valid"]
    counts = RowCounts(
        num_read, num_read - staged.count, num_valid, staged.count - num_valid
    )
    log.info("%s: %s", layout.source_name, counts)
    df = curation.valid_rows(staged.rows, layout, fill_value).select(
        *layout.columns, *within
    )
    df = curation.with_load_columns(df, layout, read_at)
    return CuratedSource(
        layout, df, curation.rejected_rows(staged.rows, layout), counts, staged
    )


def load_source(warehouse: Warehouse, raw_df: DataFrame, layout: Layout) -> LoadReport:
    """Curate a source's raw rows and write them to the warehouse."""
    with curate_source(raw_df, layout) as curated:
        return curated.store(warehouse)


def load_with_narrowed_types(
    warehouse: Warehouse, raw_df: DataFrame, layout: Layout
) -> DataFrame:
    """Like ``load_source``, but store columns that contain only whole numbers as integers.

    Code columns are not rounded. Returns the type chosen for each column and the reason.
    """
    with curate_source(raw_df, layout.with_unrounded_codes()) as curated:
        narrowed, inferred = curated.narrowed()
        narrowed.store(warehouse)
    return create_report_df(warehouse.spark, (row.asDict() for row in inferred))


def align_to_table_schema(table: Table, df: DataFrame) -> DataFrame:
    """Cast curated rows to the schema of a table whose types may have been narrowed.

    If a cast to integer would change a value, the table's column is first widened to double,
    which rewrites the table once.
    """
    dtypes = dict(df.dtypes)

    def get_mismatched_types() -> dict[str, str]:
        return {
            c: dtype
            for c, dtype in table.types().items()
            if dtypes.get(c, dtype) != dtype
        }

    if int_columns := [
        c for c, dtype in get_mismatched_types().items() if dtype == "bigint"
    ]:
        inferred = (
            infer_narrowest_types(df, int_columns)
            .where("stored_type = 'double'")
            .collect()
        )
        if casts := {
            row.column_name: col(row.column_name).cast("double") for row in inferred
        }:
            log.warning(
                "widening %s of %s to hold fractions", sorted(casts), table.path
            )
            table.replace(table.read().withColumns(casts))
    return df.withColumns(
        {c: col(c).cast(dtype) for c, dtype in get_mismatched_types().items()}
    )


def recover_dates(
    raw_exports: DataFrame, raw_packages: DataFrame, quarantine: Quarantine
) -> DataFrame:
    """Backfill missing export dates from package rows and return the rows that become valid.

    All other invalid export rows are quarantined unchanged.
    """
    invalid_df = stage(curation.get_invalid_rows(raw_exports, EXPORTS)).rows
    lookup_ids = stage(invalid_df.select("numeroident").distinct())
    packages = curation.parse_valid_rows(raw_packages, PACKAGES)
    packages = lookup_join(packages, lookup_ids, ["numeroident"], "left_semi")
    backfilled_df = stage(fill_dates_from_packages(invalid_df, packages)).rows
    quarantine.append(curation.rejected_rows(backfilled_df, EXPORTS))
    return curation.valid_rows(backfilled_df, EXPORTS)
