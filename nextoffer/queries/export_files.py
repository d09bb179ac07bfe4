"""Queries over archived delimited export files: parsing, ingestion, audits and recommendations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField

from nextoffer.plans import preparation, recommendation
from nextoffer.queries.cleaning import CLEAN_RECORDS_SQL, PRICE_SQL
from nextoffer.queries.histories import HISTORIES_OF_CLEANED_SQL
from nextoffer.queries.inputs import export_folder
from nextoffer.session import make_unique_path
from nextoffer.sources import tables
from nextoffer.sources.export_archive import parse_archive_records, audit_archive
from nextoffer.sources.export_files import read_export
from nextoffer.sources.export_format import DEFAULT_FORMAT, ExportFormat

_FIELD_NAMES = DEFAULT_FORMAT.names
_TIMESTAMP_FIELDS = [name for name in _FIELD_NAMES if name.endswith("_at")]
_TEXT_FORMAT = ExportFormat(
    tuple(StructField(name, StringType()) for name in _FIELD_NAMES)
)

LINES_SQL = """
SELECT file_name, line_no, line, CASE
    WHEN regexp_full_match(line || ';', '(("([^"]|"")*"|[^";]*);)*') THEN list_transform(
        regexp_extract_all(line || ';', '("([^"]|"")*"|[^";]*);', 1),
        lambda field: CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END
    ) END AS fields
FROM (
    SELECT *, coalesce(array_to_string(list_transform(
        regexp_extract_all(hex(raw_line), '..'), lambda byte: chr(('0x' || byte)::INT)), ''), '')
        AS line
    FROM export_lines QUALIFY line_no > min(line_no) OVER (PARTITION BY file_name)
)"""
_FIELDS_SQL = ", ".join(
    f"""CASE WHEN fields[{position}] NOT IN ('', 'NA', 'N/A', 'NULL', 'NaN', 'nan', 'null')
        THEN fields[{position}] END AS {name}"""
    for position, name in enumerate(_FIELD_NAMES, start=1)
)


def skip_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse archived lines into string fields, skipping bad lines and null-padding short ones."""
    return parse_archive_records(tables.export_lines(spark, data_dir), _TEXT_FORMAT)


SKIP_BAD_LINES_SQL = f"""
SELECT file_name, line_no, {_FIELDS_SQL} FROM ({LINES_SQL})
WHERE line <> '' AND len(fields) <= 12"""

_IDS_SQL = ", ".join(
    f"CASE WHEN regexp_full_match({name}, '[0-9]+') THEN TRY_CAST({name} AS BIGINT) END AS {name}"
    for name in ("customer_id", "subscription_id")
)
_TIMES_SQL = ", ".join(
    f"""CASE WHEN {name} IN (strftime(TRY_CAST({name} AS TIMESTAMP), '%Y-%m-%d'),
                             strftime(TRY_CAST({name} AS TIMESTAMP), '%Y-%m-%d %H:%M:%S'))
        THEN TRY_CAST({name} AS TIMESTAMP) END AS {name}"""
    for name in _TIMESTAMP_FIELDS
)
TYPED_LINES_SQL = f"""
SELECT * EXCLUDE monthly_price REPLACE ({_IDS_SQL}, {PRICE_SQL} AS price, {_TIMES_SQL})
FROM (SELECT *, price AS monthly_price FROM ({SKIP_BAD_LINES_SQL}))"""
_NUMBERED_SQL = """
SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS record_no,
       * EXCLUDE (file_name, line_no)"""


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the timestamps of accepted archive lines; invalid and day-first dates become null."""
    records = parse_archive_records(tables.export_lines(spark, data_dir))
    return records.select("file_name", "line_no", *_TIMESTAMP_FIELDS)


PARSE_DATES_SQL = f"SELECT file_name, line_no, {', '.join(_TIMESTAMP_FIELDS)} FROM ({TYPED_LINES_SQL})"


def read_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read export records with all fields as strings, numbered in file order."""
    export = read_export(spark, export_folder(spark, data_dir), _TEXT_FORMAT)
    return export.numbered_records().drop("unreadable")


READ_DELIMITED_SQL = f"{_NUMBERED_SQL} FROM ({SKIP_BAD_LINES_SQL})"


def ingest_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the export into a typed table in file order, quarantining and reporting bad lines."""
    export_dir = export_folder(spark, data_dir)
    return preparation.ingest_export(
        spark, export_dir, make_unique_path(spark, "ingest")
    )


INGEST_EXPORT_SQL = f"{_NUMBERED_SQL} FROM ({TYPED_LINES_SQL})"


def audit_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the skipped, padded and partially parsed lines in each export file."""
    return audit_archive(tables.export_lines(spark, data_dir))


_LOST_SQL = " OR ".join(
    f"given.{name} IS NOT NULL AND typed.{name} IS NULL" for name in _FIELD_NAMES
)
AUDIT_EXPORT_FILES_SQL = f"""
SELECT file_name, count(line) AS lines, count(*) FILTER (line = '') AS empty_lines,
       count(line) FILTER (fields IS NULL) AS bad_quotes,
       count(*) FILTER (len(fields) > 12) AS too_long,
       count(*) FILTER (len(fields) < 12 AND line <> '') AS too_short,
       count(*) FILTER (len(fields) = 12) AS complete,
       count(*) FILTER ({_LOST_SQL}) AS bad_values
FROM (SELECT DISTINCT file_name FROM export_lines) LEFT JOIN ({LINES_SQL}) USING (file_name)
LEFT JOIN ({SKIP_BAD_LINES_SQL}) given USING (file_name, line_no)
LEFT JOIN ({TYPED_LINES_SQL}) typed USING (file_name, line_no)
GROUP BY file_name"""


def recommend_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score export files with the stored matrix and write ranked offers to a date-stamped CSV."""
    return recommendation.recommend_from_files(
        spark,
        export_folder(spark, data_dir),
        tables.table_path(data_dir, "stored_matrix"),
        make_unique_path(spark, "recommend"),
    )


RECOMMEND_FROM_FILES_SQL = f"""
WITH records AS (
    SELECT *, row_number() OVER (ORDER BY file_name, line_no) AS source_order
    FROM ({TYPED_LINES_SQL})
), cleaned AS ({CLEAN_RECORDS_SQL}), histories AS ({HISTORIES_OF_CLEANED_SQL})
SELECT COLUMNS('^rec_'), history_key, customer_id,
       (SELECT strftime(max(latest_at), '%Y_%-m_%-d') FROM histories) AS stamp
FROM histories JOIN stored_matrix USING (history_key)"""
