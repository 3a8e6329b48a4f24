"""Find license notices with an exact set-containment join between text blocks and templates.

Tokens are word bigrams, ordered by corpus frequency, rarest first. Prefix, length and positional
filters (Xiao et al., WWW 2008) select the candidate (block, template) pairs to verify, with no false
negatives. No Python runs on the executors, the texts are read once, and only tokens that occur in a
template are shuffled.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Sequence
from fractions import Fraction
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_intersect,
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    expr,
    flatten,
    from_json,
    get,
    inline,
    lit,
    lower,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    size,
    struct,
    transform,
    when,
)

from quayside.operators.joins import lookup_join
from quayside.sources.scratch import stage

LabeledTexts = Sequence[tuple[str, str]]

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# (label, phrase) pairs. A phrase matches when its words appear consecutively.
PHRASES: LabeledTexts = (
    ("cc-by", "cc by"),
    ("gpl", "general public license"),
    ("reserved", "all rights reserved"),
)

# (label, template) pairs. Each template is a license's standard notice or opening sentence.
TEMPLATES: LabeledTexts = (
    ("agpl", "GNU Affero General Public License"),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    ("cc-by", "Creative Commons Attribution 4.0"),
    ("cc-by-nc", "CC BY-NC"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    ("cc-by-nd", "CC BY-ND"),
    ("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    ("cc-by-sa", "CC BY-SA"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    ("cc0", "CC0 1.0 Universal Public Domain Dedication"),
    ("gpl", "licensed under the GNU General Public License"),
    (
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation",
    ),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    ("lgpl", "GNU Lesser General Public License"),
    ("mit", "under the MIT License"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
    ),
    ("mpl-2.0", "subject to the terms of the Mozilla Public License, v. 2.0"),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)

# Limit total size because templates are broadcast and their tokens are embedded in the query plan.
MAX_TEMPLATE_WORDS = 20_000

_MIN_STRIDE = 32


def scan_licenses(
    docs: DataFrame,
    templates: LabeledTexts = TEMPLATES,
    phrases: LabeledTexts = PHRASES,
    threshold: float = 0.8,
) -> DataFrame:
    """Scan documents for license phrases and notices.

    Returns one row per input row, with ``doc_id``, ``n_words``, ``places`` and ``notices``.

    Words are runs of ASCII letters, digits and non-ASCII characters, lowercased and indexed from 0.
    ``places`` lists the start index (``word``) and ``label`` of each phrase match. ``notices``
    lists the ``first_word``, ``label`` and ``containment`` for each block that contains at least
    a ``threshold`` fraction of a template's distinct tokens.

    Blocks are two strides long (see ``compute_block_stride``) and overlap by half, so a notice fits
    in one block regardless of line wrapping. Null or empty text yields zero words and two empty
    lists. Rows with null or duplicate ids keep their own results, both lists are sorted, and other
    columns are ignored.
    """
    token_sets = [(label, _extract_bigrams(text)) for label, text in templates]
    if not templates or not all(tokens for _, tokens in token_sets):
        raise ValueError("give at least one template, each of two words or more")
    if sum(len(_split_words(text)) for _, text in templates) > MAX_TEMPLATE_WORDS:
        raise ValueError(f"the templates have more than {MAX_TEMPLATE_WORDS} words")
    vocabulary = set().union(*(tokens for _, tokens in token_sets))

    text = lower(coalesce(col("text").cast("string"), lit("")))
    doc_words = docs.select(
        "doc_id", regexp_extract_all(text, lit(WORD), 0).alias("words")
    )
    scanned = stage(
        doc_words.select(
            monotonically_increasing_id().alias("row"),
            "doc_id",
            size("words").cast("long").alias("n_words"),
            _places(phrases).alias("places"),
            _extract_template_tokens(vocabulary).alias("tokens"),
        )
    ).rows

    tokens = scanned.select("row", inline("tokens"))
    frequencies = dict(tokens.groupBy("token").count().collect())
    token_order = sorted(
        vocabulary, key=lambda token: (frequencies.get(token, 0), token)
    )
    ranks = {token: rank for rank, token in enumerate(token_order)}
    ranked = [
        {
            "template": template_id,
            "label": label,
            "wanted": sorted(ranks[token] for token in tokens),
            "overlap": math.ceil(Fraction(str(threshold)) * len(tokens)),
        }
        for template_id, (label, tokens) in enumerate(token_sets)
    ]
    matches = _containment_join(
        _build_blocks(tokens, token_order, compute_block_stride(templates)), ranked
    )

    notice = struct("first_word", "label", "containment")
    notices = matches.groupBy("row").agg(
        array_sort(collect_set(notice)).alias("notices")
    )
    return lookup_join(scanned, stage(notices), ["row"], "left").select(
        "doc_id", "n_words", "places", coalesce("notices", array()).alias("notices")
    )


def compute_block_stride(templates: LabeledTexts) -> int:
    """Return the block stride in words, which is at least the length of the longest template."""
    return max(_MIN_STRIDE, *(len(_split_words(text)) for _, text in templates))


def _split_words(text: str) -> list[str]:
    return re.findall(WORD, text.lower())


def _extract_bigrams(text: str) -> set[str]:
    return set(map(" ".join, pairwise(_split_words(text))))


def _find_word_positions(target_words: set[str]) -> Column:
    """Return the indices in the ``words`` column that match any of ``target_words``."""
    positions = transform(
        "words", lambda word, pos: when(word.isin(sorted(target_words)), pos)
    )
    return array_compact(positions)


def _places(phrases: LabeledTexts) -> Column:
    def match_phrases_at(pos: Column) -> Column:
        matches = (
            when(
                F.slice("words", pos + 1, len(_split_words(phrase)))
                == lit(_split_words(phrase)),
                struct(pos.cast("long").alias("word"), lit(label).alias("label")),
            )
            for label, phrase in phrases
        )
        return array_compact(array(*matches))

    first_words = {_split_words(phrase)[0] for _, phrase in phrases}
    phrase_matches = flatten(
        transform(_find_word_positions(first_words), match_phrases_at)
    )
    return phrase_matches.cast("array<struct<word: long, label: string>>")


def _extract_template_tokens(vocabulary: set[str]) -> Column:
    def build_bigram(pos: Column) -> Column:
        token = concat(get("words", pos), lit(" "), get("words", pos + 1))
        return struct(pos.alias("word"), token.alias("token"))

    bigrams = transform(
        _find_word_positions({token.split(" ")[0] for token in vocabulary}),
        build_bigram,
    )
    return F.filter(bigrams, lambda bigram: bigram["token"].isin(sorted(vocabulary)))


def _build_blocks(tokens: DataFrame, token_order: list[str], stride: int) -> DataFrame:
    """Return the sorted token ranks (``held``) of each block that contains a template token."""
    ranks = tokens.sparkSession.range(1).select(
        posexplode(_typed_literal(token_order, "array<string>")).alias("rank", "token")
    )
    block_start = (col("word") - col("word") % stride).cast("long")
    return (
        tokens.join(broadcast(ranks), "token")
        .withColumn("first_word", explode(array(block_start - stride, block_start)))
        .where("first_word >= 0")
        .groupBy("row", "first_word")
        .agg(array_sort(collect_set("rank")).alias("held"))
    )


def _containment_join(blocks: DataFrame, ranked: list[dict]) -> DataFrame:
    """Return the (block, template) pairs that share at least the template's ``overlap`` tokens."""
    templates = _build_template_table(blocks.sparkSession, ranked)
    min_overlap = min(template["overlap"] for template in ranked)

    # Prefix filter: two sorted sets with n tokens in common must still intersect after the last
    # n - 1 tokens of each are dropped.
    prefix_index = templates.selectExpr(
        "template",
        "overlap",
        "posexplode(slice(wanted, 1, size(wanted) - overlap + 1)) AS (in_template, rank)",
        "size(wanted) AS template_size",
    )
    probes = blocks.where(size("held") >= min_overlap).selectExpr(
        "*",
        f"posexplode(slice(held, 1, size(held) - {min_overlap} + 1)) AS (in_block, rank)",
    )
    length_filter = expr("size(held) >= overlap")
    positional_filter = expr(
        "least(size(held) - in_block, template_size - in_template) >= overlap"
    )
    candidates = (
        probes.join(broadcast(prefix_index), "rank")
        .where(length_filter & positional_filter)
        .select("row", "first_word", "held", "template")
        .distinct()
    )
    intersection_size = size(array_intersect("held", "wanted"))
    verified = candidates.join(broadcast(templates), "template").where(
        intersection_size >= col("overlap")
    )
    return verified.withColumn("containment", intersection_size / size("wanted"))


def _build_template_table(spark: SparkSession, ranked: list[dict]) -> DataFrame:
    schema = (
        "array<struct<template: int, label: string, wanted: array<int>, overlap: int>>"
    )
    return spark.range(1).select(inline(_typed_literal(ranked, schema)))


def _typed_literal(value: list, schema: str) -> Column:
    return from_json(lit(json.dumps(value)), schema)
