"""Skew-tolerant joins for data in which a hot key holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence
from uuid import uuid4

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    collect_set,
    explode,
    expr,
    lit,
    pmod,
    shiftright,
    substring,
    zeroifnull,
)

from quayside.sources.scratch import Staged, stage

BROADCAST_LIMIT_BYTES = 32 * 1024 * 1024

_KEY_RANGE_BITS = 10
_KEY_SLOTS = 1 << 16
_FILTER_WORDS = 1 << 19

# Spans of 2**0 to 2**21 days can cover any range within the years 1 to 9999.
_SPAN_LEVELS = 22


def spread_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join so that adaptive query execution (AQE) can split a hot key of ``rows`` across tasks.

    Spark splits a skewed join only if both sides are shuffled specifically for that join. It would
    skip the shuffle of a side that was just grouped by the same keys, and then send the whole hot
    key to one task. An extra, derived join key forces the shuffle.
    """
    hash_col = f"spread_{uuid4().hex[:8]}"
    key_hash = F.hash(*keys)
    joined = rows.withColumn(hash_col, key_hash).join(
        lookup.withColumn(hash_col, key_hash), [*keys, hash_col], how
    )
    return joined.drop(hash_col)


def lookup_join(
    rows: DataFrame, lookup: Staged, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Broadcast-join a staged lookup table if it is small; otherwise use ``spread_join``.

    Nothing is broadcast if broadcast joins are disabled for the session.
    """
    if lookup.size <= BROADCAST_LIMIT_BYTES and _is_broadcast_enabled(rows):
        return rows.join(broadcast(lookup.rows), list(keys), how)
    return spread_join(rows, lookup.rows.hint("merge"), keys, how)


def sparse_join(rows: DataFrame, lookup: Staged, key: str, how: str) -> DataFrame:
    """Run a ``left`` or ``left_anti`` ``lookup_join`` optimized for a low match rate.

    If the lookup table is large, a fixed-size bitmap of its key hashes is broadcast instead.
    Rows that cannot match bypass the shuffle, at the cost of a second scan.
    """
    if lookup.size <= BROADCAST_LIMIT_BYTES or not _is_broadcast_enabled(rows):
        return lookup_join(rows, lookup, [key], how)
    word_index = expr(f"pmod(shiftright(xxhash64(`{key}`), 6), {_FILTER_WORDS})")
    bit_mask = expr(f"shiftleft(1L, int(xxhash64(`{key}`) & 63))")
    bitmap = lookup.rows.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    probed = rows.withColumn("_word", word_index).join(
        broadcast(bitmap), "_word", "left"
    )
    may_match = zeroifnull("_bits").bitwiseAND(bit_mask) != 0
    candidates, unmatched = (
        probed.where(cond).drop("_word", "_bits") for cond in (may_match, ~may_match)
    )
    return lookup_join(candidates, lookup, [key], how).unionByName(
        unmatched, allowMissingColumns=True
    )


def prefilter_by_key_range(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """Drop most rows whose integer key is not near any key in ``wanted``, without a shuffle.

    The filter is a fixed-size map of the key ranges in ``wanted``. It allows false positives,
    so it must be followed by an exact join.
    """
    slot = pmod(shiftright(key, _KEY_RANGE_BITS), lit(_KEY_SLOTS)).cast("int")
    slot_mask = np.zeros(_KEY_SLOTS, np.uint8)
    slot_mask[wanted.select(collect_set(slot)).first()[0]] = 1
    return rows.where(substring(lit(slot_mask.tobytes()), slot + 1, 1) == lit(b"\x01"))


def join_days_in_range(ranges: DataFrame, days: DataFrame, day: str) -> DataFrame:
    """Join each row of ``ranges`` to the ``days`` from its ``start_date`` to its ``end_date``.

    The range join runs as an equi-join on spans that yields each pair once. A range expands to a
    few dozen rows at most, even if it is thousands of years long.
    """
    spans = stage(explode_enclosing_spans(days, day))
    return lookup_join(explode_covering_spans(ranges), spans, ["span"]).drop("span")


def explode_enclosing_spans(days: DataFrame, day: str) -> DataFrame:
    """Explode each row into one row per ``span`` that contains its day.

    A span is a dyadic interval: 1, 2, 4, ... days starting on a multiple of its own length.
    """
    span_ids = [
        _span_id_sql(f"shiftright(_day, {level})", level)
        for level in range(_SPAN_LEVELS)
    ]
    numbered = days.withColumn("_day", _day_number(day))
    return numbered.withColumn(
        "span", expr(f"explode(array({', '.join(span_ids)}))")
    ).drop("_day")


def explode_covering_spans(ranges: DataFrame) -> DataFrame:
    """Explode each row into the fewest spans that exactly cover ``start_date`` to ``end_date``.

    At each level, the spans inside the range merge pairwise into the next level, so only an
    unpaired span at either end is emitted. A reversed range produces no rows.
    """
    bounds = {"_from": _day_number("start_date"), "_to": _day_number("end_date")}
    levels = ranges.withColumns(bounds)
    levels = levels.withColumn(
        "_level", expr(f"explode(sequence(0, {_SPAN_LEVELS - 1}))")
    )
    contained = levels.withColumns(
        {
            "_first": expr("shiftright(_from - 1, _level) + 1"),
            "_last": expr("shiftright(_to + 1, _level) - 1"),
        }
    ).where("_first <= _last")
    unpaired = array(
        expr(f"if(_first % 2 = 1, {_span_id_sql('_first', '_level')}, NULL)"),
        expr(f"if(_last % 2 = 0, {_span_id_sql('_last', '_level')}, NULL)"),
    )
    return contained.select(*ranges.columns, explode(unpaired).alias("span")).dropna(
        subset="span"
    )


def _is_broadcast_enabled(rows: DataFrame) -> bool:
    return not rows.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")


def _day_number(day: str) -> Column:
    return expr(f"datediff(`{day}`, DATE '0001-01-01')")


def _span_id_sql(index: str, level: int | str) -> str:
    return f"bigint({index}) * {_SPAN_LEVELS} + {level}"
