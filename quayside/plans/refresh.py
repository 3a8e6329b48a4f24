"""Full refresh: build curated tables, rejects, models and a quality report from delimited files.

Each step overwrites its output atomically, so an interrupted refresh is safe to rerun.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from quayside.concurrency import map_concurrently
from quayside.layouts import EXPORTS, LAYOUTS, Layout
from quayside.operators import quality
from quayside.operators.repair import repair_files
from quayside.plans.loading import CuratedSource, LoadReport, curate_source
from quayside.plans.warehouse import Warehouse
from quayside.sources.files import FileCheck, check_files, read_records
from quayside.sources.multiline import read_multiline_records
from quayside.sources.reports import create_report_df
from quayside.sources.storage import Storage

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RefreshReport:
    """Summary of the inputs and outputs of a refresh."""

    warehouse: Warehouse
    files: dict[str, FileCheck]
    loads: list[LoadReport]
    profile: DataFrame

    def row_accounts(self) -> DataFrame:
        """Return each source's input file and row counts alongside its stored row counts."""
        input_counts = [
            {
                "source_name": load.source_name,
                "files_read": len(self.files[load.source_name].readable),
                "files_skipped": len(self.files[load.source_name].skipped),
                "rows_read": load.counts.rows_read,
                "duplicate_rows": load.counts.duplicate_rows,
            }
            for load in self.loads
        ]
        stored_df = self.warehouse.stored_counts([load.layout for load in self.loads])
        stored_df = stored_df.toDF("source_name", "valid_rows", "rejected_rows")
        return create_report_df(self.warehouse.spark, input_counts).join(
            stored_df, "source_name"
        )


def refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    file_names: Mapping[str, Sequence[str] | None] | None = None,
    *,
    layouts: Sequence[Layout] = LAYOUTS,
    flat: bool = False,
    multiline: bool = False,
    repair: bool = False,
    narrow: bool = False,
    expected_year: int = quality.EXPECTED_YEAR,
    on_loaded: Callable[[LoadReport], None] | None = None,
) -> RefreshReport:
    """Rebuild the warehouse in ``output_dir`` from the files in ``input_dir/<source name>``.

    ``layouts`` define each source's field positions, delimiter and decimal separator.
    ``file_names`` lists the expected files per source and defaults to all files present. With
    ``flat``, all files are directly under ``input_dir`` and must be listed explicitly. Nothing is
    written if any source has no readable file.

    ``multiline`` allows line breaks in quoted fields. ``repair`` fixes malformed records and
    shifted fields. The two are mutually exclusive, and each needs extra passes over the data.
    ``narrow`` stores columns that contain only whole numbers as integers. ``on_loaded`` is called
    with each source's load report after that source is written.
    """
    if multiline and repair:
        raise ValueError("choose either multiline or repair")
    files, sources = {}, {}
    for layout in layouts:
        source = layout.source_name
        folder = input_dir if flat else f"{input_dir}/{source}"
        files[source] = find_files(
            spark, input_dir, layout, (file_names or {}).get(source), flat
        )
        paths = files[source].readable
        if multiline:
            sources[layout] = read_multiline_records(spark, folder, paths, layout)
        elif repair:
            sources[layout] = repair_files(spark, folder, paths, layout)
        else:
            sources[layout] = read_records(spark, paths, layout)

    warehouse = Warehouse(spark, output_dir)
    try:
        loads = replace_sources(warehouse, sources, on_loaded, narrow=narrow)
        warehouse.build_models()
        profile = report_quality(warehouse, expected_year)
    except Exception as error:
        log.error(
            "the refresh of %s failed and has to be run again: %s", output_dir, error
        )
        raise
    return RefreshReport(warehouse, files, loads, profile)


def find_files(
    spark: SparkSession,
    input_dir: str,
    layout: Layout,
    file_names: Sequence[str] | None = None,
    flat: bool = False,
) -> FileCheck:
    """Validate the given files in a source's input folder, defaulting to all files present."""
    if flat and file_names is None:
        raise ValueError(
            f"name the files of {layout.source_name}: sources share a flat folder"
        )
    folder = input_dir if flat else f"{input_dir}/{layout.source_name}"
    if file_names is None:
        file_names = Storage(spark).names(folder)
    return check_files(spark, [f"{folder}/{name}" for name in file_names], layout)


def replace_sources(
    warehouse: Warehouse,
    sources: Mapping[Layout, DataFrame],
    on_loaded: Callable[[LoadReport], None] | None = None,
    *,
    narrow: bool = False,
) -> list[LoadReport]:
    """Curate all sources before resetting the quarantine and writing each source sequentially."""

    def curate(layout: Layout) -> CuratedSource:
        if narrow:
            return curate_source(
                sources[layout], layout.with_unrounded_codes()
            ).narrowed()[0]
        return curate_source(sources[layout], layout)

    curated_sources = map_concurrently(warehouse.spark, curate, sources)
    loads = []
    with ExitStack() as stack:
        for curated in curated_sources:
            stack.enter_context(curated)
        warehouse.quarantine.reset()
        for curated in curated_sources:
            loads.append(curated.store(warehouse))
            if on_loaded:
                on_loaded(loads[-1])
    return loads


def report_quality(
    warehouse: Warehouse, expected_year: int = quality.EXPECTED_YEAR
) -> DataFrame:
    """Profile the stored export table, save the profile and log the recommendations."""
    exports = warehouse.table(EXPORTS).read()
    metrics_df = quality.profile(exports, EXPORTS.columns, expected_year)
    profile = warehouse.publish("quality_profile", metrics_df)
    for row in quality.build_recommendations(profile).collect():
        log.log(
            logging.INFO if row.rule == "all_clear" else logging.WARNING, row.message
        )
    return profile
