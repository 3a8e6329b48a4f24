"""Brute-force reference implementations of the jobs that cannot be expressed in SQL."""

from __future__ import annotations

import csv
import io
import math
import statistics
from collections import Counter, defaultdict
from collections.abc import Iterable

from quayside.functions.delimited import NULL_MARKERS
from quayside.layouts import Layout


def parse_multiline_records(lines: Iterable[str], layout: Layout) -> list[tuple]:
    """Parse records with the standard ``csv`` module and return the layout's fields."""
    lines = list(lines)
    reader = csv.reader(
        io.StringIO("\n".join(lines), newline="\n"), delimiter=layout.separator
    )
    records, first_line = [], 0
    for fields in reader:
        if lines[first_line].strip(" \t"):
            fields += [""] * layout.fields_needed
            values = (fields[field.position] for field in layout.fields)
            records.append(
                tuple(None if value in NULL_MARKERS else value for value in values)
            )
        first_line = reader.line_num
    return records


def clip_values(code_values: Iterable[tuple[int, float]]) -> list[tuple]:
    values_by_code = defaultdict(list)
    for code, value in code_values:
        if code and value > 0:
            values_by_code[code].append(value)
    result = []
    for code, values in values_by_code.items():
        inliers, iterations = values, 0
        while True:
            logs = [math.log(value) for value in inliers]
            mean, cutoff = statistics.fmean(logs), 3 * statistics.pstdev(logs) + 1e-9
            next_inliers = [
                value for value, log in zip(inliers, logs) if abs(log - mean) <= cutoff
            ]
            if len(next_inliers) == len(inliers):
                break
            inliers, iterations = next_inliers, iterations + 1
        result.append(
            (
                code,
                len(values),
                len(inliers),
                iterations,
                math.exp(mean),
                min(inliers),
                max(inliers),
            )
        )
    return result


def compute_product_groups(shipments: Iterable[tuple[int, int]]) -> list[tuple]:
    pair_counts = Counter(
        (exporter, code) for exporter, code in shipments if exporter and code
    )
    exporter_counts = Counter(exporter for exporter, _ in pair_counts.elements())
    groups = {exporter: {exporter} for exporter in exporter_counts}
    first_exporter_by_code = {}
    for (exporter, code), row_count in pair_counts.items():
        if row_count >= 3 and row_count * 5 >= exporter_counts[exporter]:
            merged = (
                groups[exporter]
                | groups[first_exporter_by_code.setdefault(code, exporter)]
            )
            groups.update(dict.fromkeys(merged, merged))
    return [(exporter, min(group), len(group)) for exporter, group in groups.items()]
