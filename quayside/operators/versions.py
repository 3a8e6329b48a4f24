"""Change detection and version history for declarations.

A delivery is the set of raw rows with the same ``received_at``. Each delivery is curated
independently, so rows are deduplicated only within it. A version is the set of valid rows for one
declaration in a delivery, and a later version fully replaces an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    floor,
    lit,
    struct,
    when,
    xxhash64,
)

from quayside.functions.calendar import MICROS_PER_DAY, timestamp_ntz_to_micros
from quayside.layouts import EXPORTS
from quayside.operators.joins import lookup_join
from quayside.operators.ordering import with_preceding_aggregates
from quayside.sources.scratch import stage

_MICROS_PER_BUCKET = MICROS_PER_DAY // 24


def compare_with_stored(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Classify each declaration's latest version as new, changed or unchanged against ``stored``.

    A version is unchanged if both sides contain the same rows with the same duplicate counts.
    """
    incoming = stage(incoming).rows
    latest_keys = stage(
        incoming.groupBy("numeroident").agg(F.max("received_at").alias("received_at"))
    )
    latest_rows = lookup_join(
        incoming, latest_keys, ["numeroident", "received_at"], "left_semi"
    )
    stored = lookup_join(stored, latest_keys, ["numeroident"], "left_semi")
    combined = stored.select(
        *EXPORTS.columns, lit(True).alias("is_stored")
    ).unionByName(latest_rows.select(*EXPORTS.columns, lit(False).alias("is_stored")))
    row_counts = combined.groupBy(*EXPORTS.columns).agg(
        count_if("is_stored").alias("stored"),
        count_if(~col("is_stored")).alias("delivered"),
    )
    return row_counts.groupBy("numeroident").agg(
        when(F.sum("stored") == 0, "new")
        .when(expr("every(stored = delivered)"), "unchanged")
        .otherwise("changed")
        .alias("change_kind"),
        F.sum("stored").alias("stored_rows"),
        F.sum("delivered").alias("delivered_rows"),
        expr("sum(fobunitario * nullif(stored, 0))").alias("stored_fob"),
        expr("sum(fobunitario * delivered)").alias("delivered_fob"),
    )


def build_version_history(deliveries: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row and validity period per new or changed version.

    Versions are compared by row count and two sums of 64-bit row hashes. Sums are order-independent
    and support partial aggregation, so no task has to hold all the rows of a version.
    """
    hash_sums = [
        F.sum(xxhash64(lit(seed), *EXPORTS.columns).cast("decimal(20)"))
        for seed in (1, 2)
    ]
    versions = deliveries.groupBy(
        "numeroident", col("received_at").alias("valid_from")
    ).agg(
        count("*").alias("item_rows"),
        F.sum("fobunitario").alias("total_fob"),
        struct(count("*"), *hash_sums).alias("content"),
    )

    keys = ["numeroident"]
    time_micros = timestamp_ntz_to_micros("valid_from")
    hour_bucket = floor(time_micros / _MICROS_PER_BUCKET)
    with_previous = with_preceding_aggregates(
        stage(versions).rows,
        keys,
        time_micros,
        hour_bucket,
        latest={"previous": col("content")},
    )
    changes = with_previous.where("NOT content <=> previous").drop(
        "content", "previous"
    )
    numbered = with_preceding_aggregates(
        stage(changes).rows, keys, time_micros, hour_bucket, sums={"n": lit(1)}
    )
    next_versions = numbered.selectExpr(
        "numeroident", "n - 1 AS n", "valid_from AS valid_to"
    )
    return numbered.join(
        next_versions.where("n >= 0"), ["numeroident", "n"], "left"
    ).select(
        "numeroident",
        (col("n") + 1).cast("int").alias("version_no"),
        "valid_from",
        "valid_to",
        "item_rows",
        "total_fob",
    )
