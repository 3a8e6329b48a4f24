"""Repair malformed records that the standard load would reject or misparse."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_max,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    expr,
    from_json,
    get,
    greatest,
    lit,
    log2,
    ltrim,
    posexplode,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from quayside.functions.delimited import has_unclosed_quote, is_blank, split_fields
from quayside.layouts import FieldKind, Layout
from quayside.operators.curation import is_valid, add_pushdown_barrier, cast_columns
from quayside.operators.joins import lookup_join, spread_join
from quayside.operators.ordering import with_preceding_aggregates
from quayside.sources.files import select_named_fields, read_lines
from quayside.sources.scratch import frees_scratch, stage

_LINE_BUCKET_BITS = 16
_NUM_CONTENT_TYPES = 4
_IS_WELL_FORMED = "surplus = 0 AND closed AND has_keys"

# Initial and maximum lookahead, in lines, for an incomplete record. It grows with each iteration.
_FIRST_REACH, _LONGEST_REACH = 32, 1 << 15

# Log-likelihoods are scaled to integers so that ties are not affected by floating-point error.
_LOG_SCALE = 1000

# Each inferred extra separator must make the line 20 times as likely to offset its penalty.
_FAULT_PENALTY = round(_LOG_SCALE * math.log(20))


@frees_scratch
def repair_files(
    spark: SparkSession, folder: str, paths: Sequence[str], layout: Layout
) -> DataFrame:
    """Read already validated files from ``folder`` and repair them as in ``repair_records``."""
    return _repair_lines(read_lines(spark, folder, paths, layout), layout)


@frees_scratch
def repair_records(lines: DataFrame, layout: Layout) -> DataFrame:
    """Parse lines into raw rows, rejoining split records and realigning shifted fields.

    Every non-blank line belongs to exactly one output row. ``line_id`` is the record's first
    line, ``line_count`` is the number of lines it spans, and ``repair`` is one of:

    ``intact``
        The line's field count matches the layout.
    ``rejoined``
        An incomplete line and the following lines formed a full record with a valid date and id.
    ``realigned``
        Extra separators inside fields had shifted later fields to the right. The affected fields
        are inferred from each position's content in intact lines: empty, integer, decimal or text.
    ``short``, ``long``
        The line has too few or too many fields, no repair applies, and it is parsed as is.

    A line with its own valid date and id is never appended to the previous line, even if the two
    would form a full record, because a wrong merge would corrupt a valid record.
    """
    return _repair_lines(lines, layout)


def fill_dates_from_packages(exports: DataFrame, packages: DataFrame) -> DataFrame:
    """Fill null dates in typed export rows from the package rows of the same declaration.

    A date stays null if the declaration has no package rows or their dates conflict.
    """
    unique_date = expr("if(min(fechaacept) = max(fechaacept), min(fechaacept), NULL)")
    package_dates = packages.groupBy("numeroident").agg(
        unique_date.alias("package_date")
    )
    return (
        spread_join(exports, package_dates, ["numeroident"], "left")
        .withColumn("fechaacept", coalesce("fechaacept", "package_date"))
        .select(*exports.columns)
    )


def _repair_lines(lines: DataFrame, layout: Layout) -> DataFrame:
    lines = lines.where(~is_blank(col("line_text")))
    line_summaries = stage(_summarise_lines(lines, layout)).rows
    rejoined = _rejoin_split_records(line_summaries, layout)
    rejoined_ids = stage(rejoined.select(explode("line_ids").alias("line_id")))
    single_lines = lookup_join(line_summaries, rejoined_ids, ["line_id"], "left_anti")

    def to_records(
        df: DataFrame, repair_expr: str, line_count_expr: str = "1"
    ) -> DataFrame:
        source = lit(layout.source_name).alias("source_name")
        metadata = expr(line_count_expr).alias("line_count"), expr(repair_expr).alias(
            "repair"
        )
        return df.select(source, "file_name", "line_id", *metadata, "raw.*")

    long_lines = _realign_fields(
        single_lines.where("surplus > 0"), _content_log_probs(lines, layout), layout
    )
    return (
        to_records(
            single_lines.where("surplus <= 0"), "if(surplus = 0, 'intact', 'short')"
        )
        .union(to_records(long_lines, "if(shifted, 'realigned', 'long')"))
        .union(to_records(rejoined, "'rejoined'", "size(line_ids)"))
    )


def _annotate_lines(lines: DataFrame, layout: Layout) -> DataFrame:
    """Parse each line independently and add validation columns.

    Adds ``fields``, ``surplus`` (field count minus layout width), ``raw`` (the named fields),
    ``closed`` (all quotes are closed) and ``has_keys`` (the date and id are valid).
    """
    line = col("line_text")
    parsed = (
        lines.withColumn("fields", split_fields(line, layout.separator))
        .withColumn("surplus", size("fields") - layout.width)
        .withColumn("closed", ~has_unclosed_quote(line, layout.separator))
    )
    named = select_named_fields(parsed, layout, parsed.columns).withColumn(
        "raw", struct(*layout.columns)
    )
    typed = cast_columns(named, layout)
    return typed.select(*parsed.columns, "raw", is_valid(layout).alias("has_keys"))


def _summarise_lines(lines: DataFrame, layout: Layout) -> DataFrame:
    """Annotate lines and null out the unneeded text of well-formed ones (the vast majority)."""
    text = expr(f"if({_IS_WELL_FORMED}, NULL, line_text)")
    return _annotate_lines(lines, layout).withColumn("line_text", text).drop("fields")


def _rejoin_split_records(line_summaries: DataFrame, layout: Layout) -> DataFrame:
    """Rebuild well-formed records that start at an incomplete ``line_id`` and span ``line_ids``."""
    fragments = stage(_get_fragments(line_summaries, layout)).rows
    record_lines = _find_record_ends(fragments, layout)
    record_lines = record_lines.withColumn("line_no", explode(sequence("head", "last")))
    grouped = record_lines.join(fragments, ["file_name", "line_no"]).groupBy(
        "file_name", "head"
    )
    fragment = struct("line_id", "line_text", "from_outside", "from_inside")
    grouped = grouped.agg(sort_array(collect_list(fragment)).alias("pieces"))

    def append_fragment(acc: Column, fragment: Column) -> Column:
        # A line break inside quotes is field data; one outside quotes is spurious and is dropped.
        line_break = when(acc["inside"], "\n").otherwise("")
        text = concat(acc["text"], line_break, fragment["line_text"])
        return struct(
            text.alias("text"),
            _next_parse_state(acc, fragment)["inside"].alias("inside"),
        )

    initial_state = struct(lit("").alias("text"), lit(False).alias("inside"))
    joined = grouped.select(
        "file_name",
        array_min("pieces.line_id").alias("line_id"),
        col("pieces.line_id").alias("line_ids"),
        aggregate("pieces", initial_state, append_fragment)["text"].alias("line_text"),
    )
    records = stage(
        add_pushdown_barrier(_annotate_lines(stage(joined).rows, layout)).where(
            _IS_WELL_FORMED
        )
    ).rows
    # A line that continues one record cannot also start another.
    continuation_ids = records.selectExpr(
        "explode(array_remove(line_ids, line_id)) AS line_id"
    )
    return records.join(continuation_ids, "line_id", "left_anti")


def _get_fragments(line_summaries: DataFrame, layout: Layout) -> DataFrame:
    """Return the malformed lines, with ``line_no`` numbered over all lines of their file.

    ``from_outside`` and ``from_inside`` hold the parse result for a line starting outside or inside
    quotes: the number of ``separators`` and whether the line ends ``inside`` quotes.
    """

    def parse_line(text: Column) -> Column:
        separator_count = size(split_fields(text, layout.separator)) - 1
        in_quotes = has_unclosed_quote(text, layout.separator)
        return struct(separator_count.alias("separators"), in_quotes.alias("inside"))

    line = col("line_text")
    bucket = shiftright("line_id", _LINE_BUCKET_BITS)
    lines = line_summaries.select("file_name", "line_id", "line_text", "has_keys")
    line_counter = {"line_no": lit(1)}
    lines = with_preceding_aggregates(
        lines, ["file_name"], col("line_id"), bucket, sums=line_counter
    )
    return lines.where(line.isNotNull()).withColumns(
        {
            "from_outside": parse_line(line),
            "from_inside": parse_line(concat(lit('"'), line)),
        }
    )


def _next_parse_state(state: Column, fragment: Column) -> Column:
    return when(state["inside"], fragment["from_inside"]).otherwise(
        fragment["from_outside"]
    )


def _find_record_ends(fragments: DataFrame, layout: Layout) -> DataFrame:
    """For each incomplete line ``head``, find the ``last`` line that completes the record, if any.

    Tracks separator counts rather than text, with a bounded lookahead in each iteration.
    """
    last_key_pos = max(
        field.position
        for field in layout.fields
        if field.kind in (FieldKind.DATE, FieldKind.ID)
    )
    state = col("state")
    expected_separators = layout.width - 1

    def is_incomplete(parse_state: Column) -> Column:
        return parse_state["separators"] < expected_separators + parse_state[
            "inside"
        ].cast("int")

    def advance_state(acc: Column, fragment: Column) -> Column:
        parsed = _next_parse_state(acc, fragment)
        next_state = parsed.withField(
            "separators", acc["separators"] + parsed["separators"]
        )
        is_next = is_incomplete(acc) & (fragment["line_no"] == acc["last"] + 1)
        return when(
            is_next, next_state.withField("last", fragment["line_no"])
        ).otherwise(acc)

    initial_state = col("from_outside").withField("last", col("line_no")).alias("state")
    can_start = col("has_keys") | (col("from_outside.separators") <= last_key_pos)
    pending = fragments.where(can_start).select(
        "file_name", col("line_no").alias("head"), initial_state
    )
    pending = pending.where(is_incomplete(state))
    continuations = fragments.where("NOT has_keys")
    next_lines = sort_array(
        collect_list(struct("line_no", "from_outside", "from_inside"))
    )
    iterations, lookahead = [], _FIRST_REACH
    while True:
        line_nos = explode(sequence(state["last"] + 1, state["last"] + lookahead))
        matched = pending.withColumn("line_no", line_nos).join(
            continuations, ["file_name", "line_no"]
        )
        matched = matched.groupBy("file_name", "head", "state").agg(
            next_lines.alias("ahead")
        )
        matched = matched.withColumns(
            {
                "limit": state["last"] + lookahead,
                "state": aggregate("ahead", state, advance_state),
            }
        )
        # Abandon records that have not reached their date and id fields within the lookahead.
        should_continue = is_incomplete(state) & (state["last"] == col("limit"))
        should_continue &= state["separators"] >= last_key_pos
        iterations.append(
            stage(matched.drop("ahead"), going_on=count_if(should_continue))
        )
        if not iterations[-1].figures["going_on"]:
            break
        pending = iterations[-1].rows.where(should_continue)
        lookahead = min(lookahead * _FIRST_REACH, _LONGEST_REACH)
    record_ends = reduce(DataFrame.union, (iteration.rows for iteration in iterations))
    record_ends = record_ends.where(
        (state["separators"] == expected_separators) & ~state["inside"]
    )
    return record_ends.select("file_name", "head", "state.last")


def _realign_fields(
    long_lines: DataFrame, log_probs: list[int], layout: Layout
) -> DataFrame:
    """Reparse lines with extra fields, mapping each layout position to its most likely field."""
    log_probs_col = from_json(lit(str(log_probs)), "array<int>")
    realigned = (
        long_lines.withColumn(
            "fields", split_fields(col("line_text"), layout.separator)
        )
        .withColumn("shifts", _most_likely_shifts(log_probs_col, layout))
        .withColumn(
            "fields", transform("shifts", lambda shift, i: col("fields")[i + shift])
        )
        .withColumn("shifted", array_max("shifts") > 0)
    )
    named = select_named_fields(realigned, layout, ["file_name", "line_id", "shifted"])
    return named.withColumn("raw", struct(*layout.columns))


def _classify_content(field: Column, layout: Layout) -> Column:
    """Classify a field with a cheap heuristic: empty (0), text (1), decimal (2) or integer (3)."""
    return (
        when(field == "", 0)
        .when(ltrim(field) >= ":", 1)
        .when(field.contains(layout.decimal_mark), 2)
        .otherwise(3)
    )


def _most_likely_shifts(log_probs: Column, layout: Layout) -> Column:
    """Return the most likely right shift within ``fields`` for each position of a long line.

    Uses the Viterbi algorithm, keeping the best path to every possible shift after each position.
    Shifts are non-decreasing, and each increase is penalised as an error. Paths store negated
    shifts so that taking the maximum breaks ties in favour of the path that shifts latest.
    """
    surplus = col("surplus")

    def make_path(score: Column, shifts: Column) -> Column:
        return struct(score.alias("score"), shifts.alias("shifts"))

    def penalise(path: Column, error_count: Column | int = 1) -> Column:
        return make_path(path["score"] - _FAULT_PENALTY * error_count, path["shifts"])

    def prefix_max_step(best: Column, level: Column) -> Column:
        stride = F.pow(lit(2), level).cast("int")
        return transform(
            best, lambda path, shift: greatest(path, get(best, shift - stride))
        )

    def viterbi_step(paths: Column, position: Column) -> Column:
        def extend_path(path: Column, shift: Column) -> Column:
            content_type = _classify_content(col("fields")[position + shift], layout)
            emission_score = log_probs[position * _NUM_CONTENT_TYPES + content_type]
            return make_path(
                path["score"] + emission_score, array_append(path["shifts"], -shift)
            )

        prefix_max = aggregate(
            sequence(lit(0), ceil(log2(surplus))), paths, prefix_max_step
        )
        predecessors = zip_with(
            paths, prefix_max, lambda path, best: greatest(path, penalise(best))
        )
        return transform(predecessors, extend_path)

    def init_path(shift: Column) -> Column:
        return penalise(
            make_path(lit(0), array().cast("array<int>")), (shift > 0).cast("int")
        )

    def finalise_path(path: Column, shift: Column) -> Column:
        """Penalise extra trailing fields only if the line also has shifted fields."""
        return penalise(path, ((shift > 0) & (shift < surplus)).cast("int"))

    initial_paths = transform(sequence(lit(0), surplus), init_path)
    paths = aggregate(
        sequence(lit(0), lit(layout.width - 1)), initial_paths, viterbi_step
    )
    return transform(
        array_max(transform(paths, finalise_path))["shifts"], lambda shift: -shift
    )


def _content_log_probs(lines: DataFrame, layout: Layout) -> list[int]:
    """Return scaled log probabilities of content types in intact lines, flattened by position."""
    parsed = lines.select(
        split_fields(col("line_text"), layout.separator).alias("fields")
    )
    intact_fields = when(size("fields") == layout.width, col("fields"))
    grouped = parsed.select(posexplode(intact_fields)).groupBy(
        "pos", _classify_content(col("col"), layout)
    )
    # Laplace smoothing avoids zero probabilities for unseen content types.
    counts = np.ones((layout.width, _NUM_CONTENT_TYPES))
    for position, content_type, count in grouped.count().collect():
        counts[position, content_type] += count
    log_probs = np.log(counts / counts.sum(axis=1, keepdims=True))
    return np.rint(_LOG_SCALE * log_probs).astype(int).ravel().tolist()
