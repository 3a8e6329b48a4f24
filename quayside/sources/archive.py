"""Restore delimited files from an archive of their lines, so that past loads can be replayed.

The archive has a catalog of the configured files and one table of lines per source. Each file is
restored as a directory of part files, because one file may be too large for a single task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    encode,
    lit,
    regexp_replace,
    replace,
    shiftright,
    translate,
    url_decode,
    url_encode,
)

from quayside.layouts import Layout
from quayside.sources.storage import Storage

# Repartitioning splits a large file into chunks of 2**14 consecutive line IDs.
_PART_BITS = 14

# Compressed part files are not splittable, so cap the number of records in each.
_COMPRESSED_WRITE_OPTIONS = {"compression": "lz4", "maxRecordsPerFile": 1 << 17}


@dataclass(frozen=True)
class LineArchive:
    """The archived files of one source. The catalog is configuration, so it is always small."""

    layout: Layout
    catalog: DataFrame
    lines: DataFrame

    def readable_lines(self) -> DataFrame:
        """Return the lines of this source's files that the catalog marks as readable."""
        readable_files = self._listed().where("readable").select("file_name")
        return self.lines.join(readable_files, "file_name", "left_semi")

    def restore(self, output_dir: str, keep_order: bool = False) -> list[str]:
        """Restore the files to a new directory and return all cataloged files' names by due time.

        A file with no lines is not created, and an unreadable file is restored as an unreadable
        placeholder. Preserving line order requires a sort, so it is opt-in: ``keep_order`` writes
        sorted plain text. Otherwise the part files are compressed.
        """
        _write_files(
            self._contents(self.readable_lines()), [self], output_dir, keep_order
        )
        return self._complete(output_dir)

    def _contents(self, lines: DataFrame) -> DataFrame:
        # The text sink writes a string's bytes without re-encoding them.
        content = encode("line_text", self.layout.encoding).cast("string")
        encoded_name = _encode_file_name(col("file_name"))
        return lines.select(
            encoded_name.alias("file"), "line_id", content.alias("value")
        )

    def _complete(self, output_dir: str) -> list[str]:
        """Create placeholders for unreadable files and return all cataloged files' names."""
        storage = Storage(self.lines.sparkSession)
        names = []
        entries = self._listed().select(
            "due_at", _encode_file_name(col("file_name")), "readable"
        )
        for _, encoded_name, is_readable in sorted(entries.collect()):
            names.append(f"file={encoded_name}")
            if not is_readable:
                storage.make_folder(f"{output_dir}/{names[-1]}")
        return names

    def _listed(self) -> DataFrame:
        return self.catalog.where(col("source_name") == self.layout.source_name)


def restore_archives(
    archives: Sequence[LineArchive], output_dir: str
) -> dict[str, list[str]]:
    """Restore several sources' files, including uncataloged ones, to a single new directory.

    Returns the restored names of each source's cataloged files.
    """
    contents = []
    for archive in archives:
        uncataloged_lines = archive.lines.join(
            archive.catalog, "file_name", "left_anti"
        )
        contents.append(
            archive._contents(archive.readable_lines().unionByName(uncataloged_lines))
        )
    _write_files(reduce(DataFrame.union, contents), archives, output_dir)
    return {
        archive.layout.source_name: archive._complete(output_dir)
        for archive in archives
    }


def archived_name(restored_name: Column | str) -> Column:
    """Decode a restored file's name back to its catalog name."""
    encoded_name = regexp_replace(restored_name, "^file=", "")
    return url_decode(translate(encoded_name, "~", "%"))


def _write_files(
    lines: DataFrame,
    archives: Sequence[LineArchive],
    output_dir: str,
    keep_order: bool = False,
) -> None:
    parallelism = lines.sparkSession.sparkContext.defaultParallelism
    if keep_order:
        lines = lines.orderBy("file", "line_id")
    elif (
        sum(archive.lines.rdd.getNumPartitions() for archive in archives) < parallelism
    ):
        # Repartition a small archive, or a few tasks would write all its files sequentially.
        lines = lines.repartition(
            parallelism, "file", shiftright("line_id", _PART_BITS)
        )
    options = {} if keep_order else _COMPRESSED_WRITE_OPTIONS
    lines.drop("line_id").write.partitionBy("file").options(**options).text(output_dir)


def _encode_file_name(file_name: Column) -> Column:
    """URL-encode a file name, using ``~`` for ``%`` so that it is safe in paths and globs."""
    return translate(replace(url_encode(file_name), lit("*"), lit("%2A")), "%", "~")
