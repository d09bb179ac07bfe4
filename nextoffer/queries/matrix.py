"""Queries to import, compare, merge and migrate the stored recommendation matrix."""

from pyspark.sql import DataFrame, SparkSession

from nextoffer.functions.lists import as_json
from nextoffer.operators import matrix
from nextoffer.plans.incremental import merge_matrix
from nextoffer.plans.training import import_matrix
from nextoffer.queries import inputs
from nextoffer.queries.histories import HISTORIES_SQL
from nextoffer.queries.training import TRANSITIONS_SQL
from nextoffer.session import make_unique_path
from nextoffer.sources.tables import prior_matrix, stored_matrix

_CELLS_SQL = "list_value(*COLUMNS('^rec_'))"
STORED_LISTS_SQL = f"""
SELECT history_key, list_filter(cells, lambda cell: cell IS NOT NULL) AS recs
FROM (SELECT history_key, {_CELLS_SQL} AS cells FROM stored_matrix)"""

# Expects a relation named "matrix".
RANKS_OF_MATRIX_SQL = f"""
SELECT history_key,
       row_number() OVER (PARTITION BY history_key ORDER BY min(cell_no))::INT AS rank,
       item, min(cell_no)::INT AS source_column
FROM (SELECT history_key, unnest(cells) AS item, generate_subscripts(cells, 1) AS cell_no
      FROM (SELECT history_key, {_CELLS_SQL} AS cells FROM matrix))
WHERE item IS NOT NULL GROUP BY history_key, item"""


def import_stored_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the wide matrix and save it in long format, with one row per key and product."""
    return import_matrix(
        stored_matrix(spark, data_dir), make_unique_path(spark, "import")
    )


IMPORT_STORED_MATRIX_SQL = f"WITH matrix AS (FROM stored_matrix) {RANKS_OF_MATRIX_SQL}"


def merge_matrix_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the newer matrix into the prior one, retaining rows for keys the newer one omits."""
    output_dir = make_unique_path(spark, "merge-matrix")
    merge_matrix(prior_matrix(spark, data_dir), 0, output_dir)
    return merge_matrix(stored_matrix(spark, data_dir), 1, output_dir)


MERGE_MATRIX_VERSIONS_SQL = """
SELECT history_key, CASE WHEN history_key IN (SELECT history_key FROM prior_matrix)
    THEN 'replaced' ELSE 'inserted' END AS action, * EXCLUDE history_key
FROM stored_matrix
UNION ALL BY NAME
SELECT 'kept' AS action, * FROM prior_matrix ANTI JOIN stored_matrix USING (history_key)"""


def matrix_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each key's recommendations between the prior and stored matrices."""
    return matrix.matrix_drift(
        prior_matrix(spark, data_dir), stored_matrix(spark, data_dir)
    )


MATRIX_DRIFT_SQL = f"""
WITH old AS (WITH matrix AS (FROM prior_matrix) {RANKS_OF_MATRIX_SQL}),
new AS ({IMPORT_STORED_MATRIX_SQL}),
compared AS (
    SELECT history_key, bool_or(old.rank IS DISTINCT FROM new.rank) AS differs,
           max(item) FILTER (old.rank = 1) AS old_top, max(item) FILTER (new.rank = 1) AS new_top,
           count(*) FILTER (old.rank <= 5 AND new.rank <= 5) AS overlap,
           avg(abs(old.rank - new.rank)) AS mean_shift
    FROM old FULL JOIN new USING (history_key, item) GROUP BY history_key
)
SELECT history_key,
       CASE WHEN p.history_key IS NULL THEN 'added' WHEN s.history_key IS NULL THEN 'removed'
            WHEN differs THEN 'changed' ELSE 'same' END AS change,
       old_top, new_top, coalesce(overlap, 0)::INT AS top_overlap, mean_shift
FROM prior_matrix p FULL JOIN stored_matrix s USING (history_key)
LEFT JOIN compared USING (history_key)"""


def matrix_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers covered by the stored matrix and by a retrained model, per history length."""
    return matrix.matrix_coverage(
        inputs.histories(spark, data_dir), stored_matrix(spark, data_dir)
    )


MATRIX_COVERAGE_SQL = f"""
SELECT len(prefix)::INT AS prefix_length, count(*) AS customers, count(DISTINCT prefix) AS prefixes,
       count(stored) AS in_stored, count(trained) AS in_trained,
       count(*) FILTER (stored IS NULL AND trained IS NULL) AS in_neither
FROM ({HISTORIES_SQL})
LEFT JOIN (SELECT history_key, true AS stored FROM stored_matrix) USING (history_key)
LEFT JOIN (SELECT DISTINCT prefix, true AS trained FROM ({TRANSITIONS_SQL})) USING (prefix)
GROUP BY ALL"""


def decode_matrix_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the stored matrix's string keys into products for migration to unambiguous keys."""
    decoded = matrix.decode_keys(stored_matrix(spark, data_dir))
    return decoded.withColumn("prefix", as_json("prefix"))


DECODE_MATRIX_KEYS_SQL = f"""
WITH RECURSIVE words AS (
    SELECT word FROM (SELECT unnest(recs) AS word FROM ({STORED_LISTS_SQL})) WHERE word <> ''
    UNION SELECT 'fim'
), readings(history_key, rest, reading) AS (
    SELECT history_key, history_key, []::VARCHAR[] FROM stored_matrix
    UNION ALL
    SELECT history_key, substr(rest, length(word) + 1), list_append(reading, nullif(word, 'fim'))
    FROM readings JOIN words ON starts_with(rest, word) WHERE len(reading) < 10
)
SELECT history_key,
       CASE count(reading) WHEN 0 THEN 'unknown' WHEN 1 THEN 'unique' ELSE 'ambiguous' END
           AS outcome,
       CASE count(reading) WHEN 1 THEN to_json(any_value(reading))::VARCHAR END AS prefix
FROM stored_matrix
LEFT JOIN (FROM readings WHERE rest = '' AND len(reading) > 0) USING (history_key)
GROUP BY history_key"""
