"""Validation queries for the exported review files (``review_lines``) and their manifest."""

from pyspark.sql import DataFrame, SparkSession

from starsift.operators import validation
from starsift.plans.parallelism import spread
from starsift.plans.staging import scratch_path
from starsift.queries import sql_parts as sql
from starsift.schema import REVIEW_COLUMNS, REVIEW_HEADER
from starsift.sources.lines import mark_headers
from starsift.sources.tables import read_table


def _read_lines_with_header_flags(spark: SparkSession, folder: str) -> DataFrame:
    return mark_headers(spread(read_table(spark, folder, "review_lines")))


def _count_manifest_entries(spark: SparkSession, folder: str) -> DataFrame:
    return validation.count_listings(read_table(spark, folder, "file_manifest"))


def validate_review_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write valid lines as typed reviews, quarantine the rest, and return the quarantine table."""
    path = scratch_path(spark, "validated")
    _, quarantine = validation.validate_lines(
        _read_lines_with_header_flags(spark, folder), path
    )
    return quarantine


_HAS_BAD_NUMBER = " OR ".join(
    f"(parts[{idx}] <> '' AND {sql.parse_integer(f'parts[{idx}]', data_type, sign='')} IS NULL)"
    for idx, data_type in ((2, "BIGINT"), (5, "BIGINT"), (9, "INT"), (10, "INT"))
)

VALIDATE_REVIEW_FILES_SQL = f"""{sql.WITH_LINES}
SELECT line_id, file_name,
    CASE WHEN len(parts) <> 15 THEN 'field_count'
        WHEN '' IN (parts[3], parts[8], parts[14], parts[15]) THEN 'missing_value'
        WHEN NOT regexp_full_match(parts[8], '[1-5]') THEN 'bad_rating'
        WHEN {_HAS_BAD_NUMBER} THEN 'bad_number'
        WHEN {sql.parse_date("parts[15]")} IS NULL THEN 'bad_date' END AS reason,
    line_text
FROM (SELECT *, string_split(line_text, chr(9)) AS parts FROM data_lines)
WHERE reason IS NOT NULL"""


def audit_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Flag missing or unlisted files, duplicate manifest entries and header/schema mismatches."""
    lines = read_table(spark, folder, "review_lines")
    return validation.compare_with_manifest(
        lines, _count_manifest_entries(spark, folder)
    )


AUDIT_MANIFEST_SQL = f"""{sql.WITH_LINES},
names AS (SELECT file_name FROM review_lines UNION SELECT file_name FROM file_manifest),
counted AS (
    SELECT file_name,
        (SELECT count(*) FROM file_manifest m WHERE m.file_name = n.file_name) AS times_listed,
        (SELECT count(*) FROM data_lines d WHERE d.file_name = n.file_name) AS n_data_lines,
        (SELECT line_text = '{REVIEW_HEADER}' FROM filled_lines f
         WHERE f.file_name = n.file_name AND line_no = 1) AS header_ok
    FROM names n WHERE file_name IS NOT NULL)
SELECT *,
    CASE WHEN file_name NOT IN (SELECT file_name FROM review_lines) THEN 'missing'
        WHEN times_listed = 0 THEN 'unlisted' WHEN times_listed > 1 THEN 'repeated'
        ELSE 'ok' END AS status
FROM counted"""


def infer_review_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Infer each column's data type by scanning all files listed in the manifest."""
    observed_types = validation.types_seen(_read_lines_with_header_flags(spark, folder))
    return validation.types_of_listed_files(
        observed_types, _count_manifest_entries(spark, folder)
    )


INFER_REVIEW_SCHEMA_SQL = sql.WITH_LINES + " UNION ALL ".join(
    f"""
SELECT {position} AS position, '{column}' AS column_name,
    {sql.narrowest_type("text")} AS data_type,
    count(text) AS n_values
FROM (SELECT fields[{position}] AS text FROM listed_lines)"""
    for position, column in enumerate(REVIEW_COLUMNS, start=1)
)
