"""Quarantine table for rejected rows from all sources, stored as headerless semicolon-delimited CSV."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from quayside.layouts import LAYOUTS, Layout
from quayside.sources.tables import Table

# With these options all values round-trip unchanged, except that empty strings become null.
_LOSSLESS_CSV_OPTIONS = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


class Quarantine(Table):
    """Table of rejected rows with their source name, rejection reason and raw values.

    All sources share one schema; columns that a source does not have are null.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layouts: Sequence[Layout] = LAYOUTS,
        separator: str = ";",
    ) -> None:
        super().__init__(
            spark,
            path,
            file_format="csv",
            options=_LOSSLESS_CSV_OPTIONS | {"sep": separator},
        )
        value_columns = dict.fromkeys(
            column for layout in layouts for column in layout.columns
        )
        column_names = ["source_name", "reason", *value_columns]
        self._schema = StructType(
            [StructField(name, StringType()) for name in column_names]
        )

    def reset(self) -> None:
        """Discard the rejected rows from previous runs."""
        self.clear(self._schema)

    def append(self, rows: DataFrame, **marks: Any) -> None:
        """Append rejected rows from any source."""
        # Rejected rows are sparse across many tasks; rebalance to avoid one small file per task.
        super().append(self._in_all_columns(rows).hint("rebalance"), **marks)

    def append_compacting(self, rows: DataFrame, **marks: Any) -> None:
        """Append rejected rows with compaction, for jobs that append frequently."""
        super().append_compacting(self._in_all_columns(rows).hint("rebalance"), **marks)

    def append_missing(self, rows: DataFrame) -> None:
        """Append only the rejected rows not already stored, so that reruns are idempotent."""
        if self.exists():
            rows = self._in_all_columns(rows).replace("", None).subtract(self.read())
        self.append(rows)

    def _in_all_columns(self, rows: DataFrame) -> DataFrame:
        unknown_columns = set(rows.columns) - set(self._schema.names)
        if unknown_columns:
            raise ValueError(f"the quarantine has no columns {sorted(unknown_columns)}")
        return rows.to(self._schema)
