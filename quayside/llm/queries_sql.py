"""DuckDB reference SQL for the exactly computed columns of some ``queries``. Assumes unique ids."""

_LOWERCASE_TEXT = """translate(coalesce(text, ''),
    'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"""
_NON_WHITESPACE_PATTERN = r"'[^\x20\x09-\x0D]+'"
_ALPHANUMERIC_WORDS = (
    rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)
_WHITESPACE_SEPARATED_WORDS = (
    f"regexp_extract_all({_LOWERCASE_TEXT}, {_NON_WHITESPACE_PATTERN})"
)


def _windows(relation: str, ngram_size: int | str) -> str:
    """Build a subquery of each n-gram (``phrase``) in ``words`` and its 0-based offset (``place``)."""
    return f"""(
        SELECT *, string_agg(word, ' ') OVER (
            PARTITION BY line ORDER BY place ROWS BETWEEN CURRENT ROW AND width - 1 FOLLOWING
        ) AS phrase
        FROM (
            SELECT * EXCLUDE (words), {ngram_size} AS width, len(words) AS size,
                unnest(words) AS word, unnest(range(len(words))) AS place
            FROM (SELECT *, row_number() OVER () AS line FROM {relation}))
        QUALIFY place + width <= size)"""


BENCHMARK_OVERLAP = f"""
WITH texts AS (SELECT doc_id, {_ALPHANUMERIC_WORDS} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item, {_ALPHANUMERIC_WORDS} AS words FROM benchmark),
wanted AS (SELECT item, width, phrase FROM {_windows("items", "least(len(words), 13)")}),
sized AS (SELECT *, unnest((SELECT list(DISTINCT width) FROM wanted)) AS span FROM texts),
hits AS (
    SELECT doc_id, item, unnest(range(place, place + width)) AS word
    FROM {_windows("sized", "span")} JOIN wanted USING (width, phrase))
SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""

LICENSE_PHRASES = f"""
WITH texts AS (SELECT doc_id, {_ALPHANUMERIC_WORDS} AS words FROM documents),
phrases(phrase, label) AS (VALUES
    ('cc by', 'cc-by'), ('general public license', 'gpl'), ('all rights reserved', 'reserved')),
windows AS (FROM {_windows("texts", 2)} UNION ALL FROM {_windows("texts", 3)})
SELECT doc_id, n_words, count(place) AS n_base, min(place) AS first_word, max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM (SELECT doc_id, len(words) AS n_words FROM texts)
LEFT JOIN (FROM windows JOIN phrases USING (phrase)) USING (doc_id)
GROUP BY doc_id, n_words
"""

QUALITY_MEASURES = f"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, {_NON_WHITESPACE_PATTERN}) AS words,
        [line FOR line IN split(whole, chr(10)) IF regexp_matches(line, {_NON_WHITESPACE_PATTERN})] AS lines
    FROM documents),
repeated AS (
    FROM {_windows("(SELECT doc_id, words FROM texts)", 3)}
    QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT word) AS n
    FROM (SELECT doc_id, unnest(range(place, place + 3)) AS word FROM repeated) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words,
    coalesce(list_sum([length(word) FOR word IN words]), 0)::BIGINT AS word_chars,
    len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
    n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE texts AS (SELECT doc_id, {_WHITESPACE_SEPARATED_WORDS} AS words FROM documents),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, phrase FROM {_windows("texts", "least(len(words), 4)")}),
sizes AS MATERIALIZED (
    SELECT doc_id, count(phrase) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1),
pairs AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared
    FROM shingles x JOIN shingles y USING (phrase) GROUP BY a, b),
links AS MATERIALIZED (
    SELECT a, b FROM pairs JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared >= 85 * (x.n + y.n - shared)),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sizes UNION SELECT doc_id, b FROM reached JOIN links ON other = a)
SELECT doc_id, n AS n_shingles, min(other) AS component_id,
    (SELECT count(*) FROM links WHERE a = doc_id AND b != a) AS n_links
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n
"""

_ASSIGNMENT_PATTERN = r"""'(password|passwd|secret|token|api_?key)["'']?\x20*[:=]\x20*["'']?([a-z0-9+/_.=-]+)'"""

KNOWN_SECRET_COUNTS = f"""
WITH matches AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, {_ASSIGNMENT_PATTERN}, 2) AS assigned,
        regexp_extract_all(coalesce(text, ''), 'AKIA[A-Z0-9]+') AS keys,
        regexp_extract_all(coalesce(text, ''), '[0-9a-f]+') AS numbers
    FROM documents)
SELECT doc_id, len([found FOR found IN assigned IF length(found) >= 6]) AS n_assign,
    len([found FOR found IN keys IF length(found) >= 20]) AS n_access,
    len([found FOR found IN numbers IF length(found) >= 24]) AS n_hex
FROM matches
"""
