"""Helpers for building small test corpora. All words, languages and defects are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
}

SYLLABLES = {
    "en": ("th", "ing", "er", "wh", "ou", "ly", "ed", "sh", "an", "ea", "ck", "oo"),
    "de": ("sch", "ung", "ei", "ch", "ü", "pf", "keit", "ge", "zu", "ß", "an", "er"),
    "fr": ("eau", "oi", "é", "que", "ai", "ç", "eux", "ment", "è", "le", "an", "ou"),
}

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "Word",
    "nul\x00and\x1cseparator \x7f no break space\u0085next line",
    "İstanbul Kelvin STRASSE Straße ÉÈ éè ſ",
    "漢字だけの文。😀😀 emoji 👩‍👩‍👧 é",
    "x" * 70_000,
    "again and " * 3_000,
    "!!! ??? ... ***",
)


def words(count: int, seed: object, language: str = "en") -> list[str]:
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def generate_prose(count: int, seed: object, language: str = "en") -> str:
    """Generate text of ``count`` random words, split into sentences and lines."""
    rng = random.Random(f"marks {seed}")
    separators = rng.choices([" ", ", ", ". ", ".\n"], [30, 3, 3, 1], k=count)
    text = "".join(
        word + sep for word, sep in zip(words(count, seed, language), separators)
    )
    return re.sub(r"(?:^|\.\s)[a-z]", lambda match: match[0].upper(), text).strip()


def apply_random_edits(
    original: Sequence[str], num_edits: int, seed: object
) -> list[str]:
    """Return a copy with words randomly replaced, inserted or deleted."""
    rng = random.Random(str(seed))
    edited = list(original)
    for _ in range(num_edits):
        pos, (removed, added) = rng.randrange(len(edited)), rng.choice(
            [(1, 1), (0, 1), (1, 0)]
        )
        edited[pos : pos + removed] = [f"edit{rng.randrange(10**6)}"] * added
    return edited


def make_document_rows(
    texts: Iterable[str | None], lang: str = "en", first_id: int = 0
) -> list[tuple]:
    return [
        (i, text, lang, "web", len(text or ""))
        for i, text in enumerate(texts, first_id)
    ]


def table(name: str, rows: Iterable[Sequence]) -> pa.Table:
    schema = SCHEMAS[name]
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def create_df(spark: SparkSession, name: str, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(table(name, rows)).coalesce(2)


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its ``doc_id``."""
    return create_df(spark, "documents", make_document_rows(texts))


def write_tables(folder: Path, **rows_by_table: Iterable[Sequence]) -> str:
    for name in SCHEMAS:
        pq.write_table(
            table(name, rows_by_table.get(name, ())), folder / f"{name}.parquet"
        )
    return str(folder)


def collect_sorted_by_id(df: DataFrame) -> list:
    return sorted(df.collect(), key=lambda row: row.doc_id)


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def blank_separated(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def normalised_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def ngrams(items: Sequence, n: int) -> list[tuple]:
    return [tuple(items[i : i + n]) for i in range(len(items) - n + 1)]
