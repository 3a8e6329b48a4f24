"""Read delimited files whose quoted fields may contain line breaks.

Spark's ``multiLine`` mode reads each file in a single task. This reader keeps files splittable:

1. Compute whether each line ends inside quotes, for both possible starting states (outside and
   inside quotes). Most lines preserve the quote state. Composing the transitions of the others,
   first within each split and then across a file's splits, gives the ranges of quoted lines.
2. A line that starts and ends outside quotes is a complete record. Project it to the layout's
   fields in the task that reads it.
3. For the remaining lines, collect only the fragments of the layout's fields, so an unclosed
   quote in any other field does not pull the rest of its file into one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    get,
    lag,
    last,
    lead,
    lit,
    max_by,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from quayside.functions.delimited import (
    has_unclosed_quote,
    is_blank,
    split_fields,
    unquote,
    normalize_nulls,
)
from quayside.layouts import Layout
from quayside.operators.joins import lookup_join
from quayside.operators.ordering import with_preceding_aggregates
from quayside.sources.files import (
    SPLIT_COLUMNS,
    check_files,
    parse_fields,
    read_lines_with_splits,
    split_order,
)
from quayside.sources.scratch import frees_scratch, stage

_PRESERVES_QUOTE_STATE = "from_inside > from_outside"


def extract_multiline(
    spark: SparkSession, folder: str, file_names: Iterable[str], layout: Layout
) -> DataFrame:
    """Extract ``file_name`` and the layout's fields for each record of the named files in a folder.

    A file's parts are ordered numerically by name.
    """
    file_check = check_files(spark, [f"{folder}/{name}" for name in file_names], layout)
    return read_multiline_records(spark, folder, file_check.readable, layout)


@frees_scratch
def read_multiline_records(
    spark: SparkSession, folder: str, paths: Sequence[str], layout: Layout
) -> DataFrame:
    """Read records like ``extract_multiline``, from already checked paths in ``folder``."""
    line = col("line_text")
    end_states = {
        "from_outside": has_unclosed_quote(line, layout.separator),
        "from_inside": ~line.contains('"')
        | has_unclosed_quote(_prepend_open_quote(line), layout.separator),
    }
    lines = stage(
        read_lines_with_splits(spark, folder, paths, layout).withColumns(end_states)
    ).rows
    transitions = stage(_quote_state_transitions(lines.drop("line_text"))).rows
    state_cols = ["line_no", "split_no", "starts_inside", "ends_inside"]
    boundaries = stage(
        transitions.where("is_line AND (starts_inside OR ends_inside)").select(
            *state_cols
        )
    )
    interior = transitions.where("ends_inside AND line_no < holds_until").selectExpr(
        "explode(sequence(line_no + 1, holds_until))", "split_no", "true", "true"
    )
    interior = stage(interior.toDF(*state_cols))

    # Joining against all lines is only necessary when a record spans three or more lines.
    multiline_df = lookup_join(
        lines.where(f"NOT {_PRESERVES_QUOTE_STATE}"), boundaries, ["line_no"]
    )
    if interior.count:
        multiline_df = multiline_df.unionByName(
            lookup_join(lines, interior, ["line_no"])
        )
    single_line_df = parse_fields(
        lines.where(~is_blank(line)), layout, ["line_no", "file_name"]
    )
    single_line_df = single_line_df.join(
        boundaries.rows.union(interior.rows), "line_no", "left_anti"
    ).drop("line_no")
    return single_line_df.union(_assemble_records(multiline_df, layout))


def _quote_state_transitions(lines: DataFrame) -> DataFrame:
    """Return the quote state before and after each line that may change it.

    ``holds_until`` is the last line that the resulting state applies to. Each split also gets a
    sentinel row (``is_line`` is false) that preserves the state and is numbered just before the
    split's first line.
    """
    split_window = Window.partitionBy(*SPLIT_COLUMNS).orderBy("line_no")
    file_window = Window.partitionBy("file_name").orderBy(*split_order())
    sentinels = lines.groupBy(*SPLIT_COLUMNS).agg(
        (F.min("line_no") - 1).alias("line_no"), F.max("line_no").alias("last_line")
    )
    identity = {
        "from_outside": lit(False),
        "from_inside": lit(True),
        "is_line": lit(False),
    }
    changes = lines.where(f"NOT {_PRESERVES_QUOTE_STATE}").withColumn(
        "is_line", lit(True)
    )
    transitions = sentinels.withColumns(identity).unionByName(
        changes, allowMissingColumns=True
    )
    transitions = stage(_compose_transitions(transitions, split_window)).rows

    splits = transitions.groupBy(*SPLIT_COLUMNS).agg(
        *(
            max_by(name, "line_no").alias(name)
            for name in ("from_outside", "from_inside")
        )
    )
    splits = _compose_transitions(splits, file_window).select(
        *SPLIT_COLUMNS,
        row_number().over(file_window).alias("split_no"),
        lag("from_outside", default=False).over(file_window).alias("entered_inside"),
    )
    ends_inside = expr("if(entered_inside, from_inside, from_outside)")
    range_end = coalesce(
        lead("line_no").over(split_window) - 1, F.max("last_line").over(split_window)
    )
    return transitions.join(splits, list(SPLIT_COLUMNS)).select(
        "line_no",
        "split_no",
        "is_line",
        lag(ends_inside).over(split_window).alias("starts_inside"),
        ends_inside.alias("ends_inside"),
        range_end.alias("holds_until"),
    )


def _compose_transitions(df: DataFrame, window: WindowSpec) -> DataFrame:
    """Replace each state transition with the composition of all transitions up to and including it.

    A transition preserves the state, toggles it, or resets it to a constant. The state after any
    transition is therefore the latest reset value (or the initial state if there is none),
    inverted once for each subsequent toggle.
    """
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    toggle_count = count_if(expr("from_outside AND NOT from_inside")).over(
        running_window
    )
    reset_offset = expr(
        "if(from_outside = from_inside, int(from_outside) + flips, NULL)"
    )
    df = df.withColumn("flips", toggle_count).withColumn(
        "fixed", last(reset_offset, True).over(running_window)
    )
    return df.withColumns(
        {
            "from_outside": expr("(coalesce(fixed, 0) + flips) % 2 = 1"),
            "from_inside": expr("(coalesce(fixed, 1) + flips) % 2 = 1"),
        }
    ).drop("flips", "fixed")


def _assemble_records(lines: DataFrame, layout: Layout) -> DataFrame:
    """Reassemble the layout's fields for records that span multiple lines."""
    line = col("line_text")
    line = when(col("starts_inside"), _prepend_open_quote(line)).otherwise(line)
    lines = lines.select(
        "file_name",
        "split_no",
        "line_no",
        (~col("ends_inside")).cast("int").alias("ends_record"),
        split_fields(line, layout.separator).alias("fields"),
    )
    sort_key = struct("split_no", "line_no")
    split_no = col("split_no")
    record_counter = {"record": col("ends_record")}
    lines = with_preceding_aggregates(
        stage(lines).rows, ["file_name"], sort_key, split_no, sums=record_counter
    )
    record_key = ["file_name", "record"]
    lines = with_preceding_aggregates(
        lines, record_key, sort_key, split_no, sums={"passed": size("fields") - 1}
    )

    def assemble_field(position: int) -> Column:
        fragment = get("fields", (position - col("passed")).try_cast("int"))
        keyed_fragment = when(
            fragment.isNotNull(), struct(sort_key, unquote(fragment).alias("text"))
        )
        return array_join(sort_array(collect_list(keyed_fragment))["text"], "\n")

    records = lines.groupBy(*record_key).agg(
        *(assemble_field(field.position).alias(field.name) for field in layout.fields)
    )
    return records.select(
        "file_name", *(normalize_nulls(name).alias(name) for name in layout.columns)
    )


def _prepend_open_quote(line: Column) -> Column:
    """Prepend an opening quote so that a line starting inside a quoted field parses on its own."""
    return concat(lit('"'), line)
