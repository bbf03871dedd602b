"""Expressions and common table expressions shared by the ``*_SQL`` statements."""

from functools import reduce

from starsift.functions.parsing import DECIMAL_PATTERN
from starsift.functions.stemming import STEM_STEPS
from starsift.schema import REVIEW_SCHEMA


def number(expr: str) -> str:
    """Return SQL that parses a decimal string as a finite double, or null if invalid."""
    value = f"TRY_CAST(trim({expr}) AS DOUBLE)"
    is_decimal = f"regexp_full_match({expr}, ' *{DECIMAL_PATTERN} *')"
    return f"CASE WHEN {is_decimal} AND isfinite({value}) THEN {value} END"


def parse_integer(expr: str, data_type: str, sign: str = "[+-]?") -> str:
    """Return SQL that parses a string as the given integer type, or null if invalid."""
    is_integer = f"regexp_full_match({expr}, '{sign}[0-9]+')"
    return f"CASE WHEN {is_integer} THEN TRY_CAST({expr} AS {data_type}) END"


def parse_date(expr: str) -> str:
    """Return SQL that parses a ``yyyy-MM-dd`` string as a date, or null if invalid."""
    is_iso_date = f"regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {expr} > '0001'"
    return f"CASE WHEN {is_iso_date} THEN TRY_CAST({expr} AS DATE) END"


def narrowest_type(expr: str) -> str:
    """Return a SQL aggregate that infers the narrowest type fitting all non-null strings."""
    return f"""CASE count({expr}) WHEN 0 THEN 'string'
        WHEN count({parse_integer(expr, "INT")}) THEN 'int'
        WHEN count({parse_integer(expr, "BIGINT")}) THEN 'bigint'
        WHEN count(*) FILTER (regexp_full_match({expr}, '{DECIMAL_PATTERN}')) THEN 'double'
        WHEN count({parse_date(expr)}) THEN 'date' ELSE 'string' END"""


def strip_non_ascii(expr: str) -> str:
    """Return SQL that removes non-ASCII characters from a string."""
    return rf"regexp_replace(nullif({expr}, ''), '[^\x00-\x7F]', '', 'g')"


def strip_punctuation(expr: str) -> str:
    """Return SQL that removes punctuation from a string."""
    return rf"regexp_replace({expr}, '[!-/:-@\[-_{{-~]', '', 'g')"


def draw(salt: str) -> str:
    """Return SQL for a deterministic pseudo-random number in [0, 1) per review ID."""
    return f"CAST('0x' || md5('{salt}:' || review_id)[:8] AS BIGINT) / 4294967296"


def ratio(numerator: str, denominator: str) -> str:
    """Return SQL for a division that yields null when the denominator is zero."""
    return f"({numerator}) / nullif({denominator}, 0)"


def stem(token: str) -> str:
    """Return SQL that stems a lowercase token."""
    stemmed = reduce(
        lambda expr, rule: f"regexp_replace({expr}, '{rule.pattern}', '{rule.replacement}', 'g')",
        (rule for step in STEM_STEPS for rule in step.rewrites),
        token,
    )
    return f"lower({stemmed})"


IS_COMPLETE = (
    "star_rating IS NOT NULL AND review_body IS NOT NULL AND review_date IS NOT NULL"
)
RATING = number("star_rating")
CLEAN_BODY = strip_punctuation(f"lower({strip_non_ascii('review_body')})")
WORD_COUNT = f"CAST(len(string_split({CLEAN_BODY}, ' ')) AS INT)"
TOKENS = f"regexp_extract_all(coalesce({CLEAN_BODY}, ''), '[a-z0-9]+')"

CLEANED_COLUMNS = f"""
    review_id, {CLEAN_BODY} AS clean_review_body, {RATING} AS star_rating, verified_purchase,
    product_category, helpful_votes, {WORD_COUNT} AS word_count"""

PRECISION = ratio("tp", "tp + fp")
RECALL = ratio("tp", "tp + fn")
ACCURACY = ratio("tp + tn", "tp + fp + fn + tn")
F1 = ratio(f"2 * {PRECISION} * {RECALL}", f"{PRECISION} + {RECALL}")
CONFUSION_COUNTS = """
    count(*) FILTER (positive AND probability > 0.5) AS tp,
    count(*) FILTER (NOT positive AND probability > 0.5) AS fp,
    count(*) FILTER (positive AND probability <= 0.5) AS fn,
    count(*) FILTER (NOT positive AND probability <= 0.5) AS tn"""


def usable(source: str = "reviews") -> str:
    """Build the ``usable`` CTE: complete rows with a numeric rating and a unique ``doc`` ID."""
    return f"""
usable AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, *, {RATING} AS rating, {WORD_COUNT} AS word_count
    FROM {source} WHERE {IS_COMPLETE} AND {RATING} IS NOT NULL)"""


def words(source: str = "usable") -> str:
    """Build the ``words`` CTE: each document's non-stop-word tokens and positions (``place``)."""
    return f"""
words AS MATERIALIZED (
    SELECT * FROM (
        SELECT doc, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place
        FROM (SELECT doc, {TOKENS} AS tokens FROM {source}))
    WHERE token NOT IN (SELECT lower(word) FROM stop_words WHERE strlen(word) = length(word)))"""


STEMS = f"""
stems AS MATERIALIZED (
    SELECT * FROM words
    JOIN (SELECT token, {stem("token")} AS stem FROM (SELECT DISTINCT token FROM words))
    USING (token))"""


def _rotate_left(expr: str, bits: int) -> str:
    return f"(({expr}) * {2**bits} % {2**32} + ({expr}) // {2 ** (32 - bits)})"


# The 32-bit MurmurHash3 of each stem with seed 42. The last block is the tail, which may be empty.
HASHES = f"""
hash_blocks AS (
    SELECT stem, list_transform(range(length(stem) // 4 + 1), lambda i: CAST(
        ascii(stem[4 * i + 1]) + 256 * ascii(stem[4 * i + 2]) + 65536 * ascii(stem[4 * i + 3])
        + 16777216 * ascii(stem[4 * i + 4]) AS HUGEINT) * {0xCC9E2D51} % {2**32}) AS scaled,
        list_transform(scaled, lambda k: {_rotate_left("k", 15)} * {0x1B873593} % {2**32}) AS mixed
    FROM (SELECT DISTINCT stem FROM stems)),
hash_states AS MATERIALIZED (
    SELECT stem, xor(xor(list_reduce(
        list_prepend(CAST(42 AS HUGEINT), mixed[:len(mixed) - 1]),
        lambda h, k: ({_rotate_left("xor(h, k)", 13)} * 5 + {0xE6546B64}) % {2**32}),
        mixed[-1]), length(stem)) AS h0
    FROM hash_blocks),
hashes AS (
    SELECT stem, xor(h0, h0 // 65536) * {0x85EBCA6B} % {2**32} AS h1,
        xor(h1, h1 // 8192) * {0xC2B2AE35} % {2**32} AS h2,
        CAST(xor(h2, h2 // 65536) AS BIGINT) AS hash
    FROM hash_states)"""

# ``term_counts`` covers all documents that have stems; ``idf`` is fitted on the usable ones.
TERM_WEIGHTS = """
term_counts AS MATERIALIZED (
    SELECT doc, CAST(hash % 262144 AS INT) AS slot, CAST(count(*) AS INT) AS term_count
    FROM stems JOIN hashes USING (stem) GROUP BY ALL),
idf AS (
    SELECT *, ln((n_docs + 1) / (doc_freq + 1)) AS idf FROM (
        SELECT slot, count(*) AS doc_freq, (SELECT count(*) FROM usable) AS n_docs
        FROM term_counts SEMI JOIN usable USING (doc) GROUP BY slot)),
tfidf AS (
    SELECT doc, slot, term_count * idf AS tfidf FROM term_counts JOIN idf USING (slot)
    WHERE idf <> 0)"""

WITH_USABLE = f"WITH {usable()}"
WITH_WORDS = f"{WITH_USABLE}, {words()}"
WITH_STEMS = f"{WITH_WORDS}, {STEMS}"
WITH_TERM_WEIGHTS = f"{WITH_STEMS}, {HASHES}, {TERM_WEIGHTS}"


def with_valid_scores(source: str = "score_log") -> str:
    """Build the ``judged`` CTE: rated rows with a valid probability, plus a ``positive`` label."""
    return f"""
WITH judged AS (
    SELECT *, star_rating > 3 AS positive FROM {source}
    WHERE star_rating IS NOT NULL AND NOT isnan(probability) AND probability BETWEEN 0 AND 1)"""


def score_with_model_weights(source: str, columns: str) -> str:
    """Build a query that scores the rows of ``source`` using the ``model_weights`` table."""
    return f"""
WITH bodies AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, * FROM {source} WHERE review_body IS NOT NULL),
named AS (
    SELECT doc, unnest(
        ['intercept', 'category=' || product_category, 'verified=' || verified_purchase,
         'votes=' || helpful_votes, 'words=' || {WORD_COUNT}]
        || list_transform({TOKENS}, lambda token: 'token=' || token)) AS feature
    FROM bodies),
margins AS (
    SELECT doc, coalesce(sum(weight), 0) AS margin
    FROM named LEFT JOIN model_weights USING (feature) GROUP BY doc)
SELECT {columns}, margin, 1 / (1 + exp(-margin)) AS probability,
    CAST(margin > 0 AS DOUBLE) AS prediction
FROM bodies JOIN margins USING (doc)"""


# ``filled_lines`` numbers the non-blank lines of each file. ``data_lines`` skips the header and
# parses each line into ``fields``. ``listed_lines`` repeats those rows once per manifest entry.
WITH_LINES = r"""
WITH filled_lines AS (
    SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY line_id) AS line_no
    FROM review_lines WHERE NOT regexp_full_match(line_text, '[ \t]*')),
data_lines AS (
    SELECT *, list_transform(
        regexp_extract_all(chr(9) || line_text, '\t("[^"]*"[^\t]*|"[^"]*|[^\t]*)', 1),
        lambda field: nullif(regexp_replace(field, '^"([^"]*)"?$', '\1'), '')) AS fields
    FROM filled_lines WHERE line_no > 1),
listed_lines AS (SELECT * FROM data_lines JOIN file_manifest USING (file_name))"""


def _typed_field(position: int, data_type: str) -> str:
    expr = f"fields[{position}]"
    if data_type == "string":
        return expr
    return parse_date(expr) if data_type == "date" else parse_integer(expr, data_type)


TYPED_FIELDS = ", ".join(
    f"{_typed_field(position, field.dataType.simpleString())} AS {field.name}"
    for position, field in enumerate(REVIEW_SCHEMA, start=1)
)
