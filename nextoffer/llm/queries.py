"""Queries that run the corpus operators on a data directory. Each takes ``(spark, data_dir)``.

Results have flat schemas; long outputs such as token lists are reported as SHA-256 digests. Queries
expressible in SQL have a DuckDB equivalent in a ``*_SQL`` constant, and the tests compare the two.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, crc32, sha2, size

from nextoffer.llm import (
    bpe,
    decontamination,
    embeddings,
    language,
    minhash,
    pii,
    quality,
    secret_scan,
    url_filter,
)
from nextoffer.llm.pii_examples import generate_synthetic_annotations
from nextoffer.llm.spans import format_spans
from nextoffer.llm.tables import read_table

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
# Host, path and verdict of each URL rule.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]
_LOWER_SQL = "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 25% ``held_out`` split from training."""
    docs = read_table(spark, data_dir, "documents")
    model = language.train_language_model(docs.filter(~_is_held_out()))
    return language.identify_languages(docs, model).select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking pairs with word-bigram Jaccard of at least 0.8."""
    return minhash.near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=2
    )


NEAR_DUPLICATE_DOCUMENTS_SQL = rf"""
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id, array_to_string(words[start:start + 1], ' ') AS shingle
    FROM (SELECT doc_id, regexp_extract_all({_LOWER_SQL.format("text")}, '[^ \t-\r]+') AS words
          FROM documents), unnest(range(1, greatest(len(words), 2))) starts(start)
    WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL
), links AS (
    SELECT one, other
    FROM (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
          FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL)
    JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 80 * (a.n + b.n - shared)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION SELECT doc_id, links.other FROM reached JOIN links ON one = reached.other
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n"""


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, training without the labels of the 25% ``held_out`` split."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    scores = quality.score_quality(
        read_table(spark, data_dir, "documents"), labels
    ).scores
    return scores.withColumns({"kept": col("score") >= 0.5, "held_out": _is_held_out()})


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the rule-based spans."""
    model = pii.train_span_model(generate_synthetic_annotations(spark))
    detections = pii.find_pii(read_table(spark, data_dir, "documents"), model)
    return _span_report(detections, pii.RULE_KINDS, "chance")


def leaked_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the rule-based spans."""
    detections = secret_scan.find_secrets(read_table(spark, data_dir, "documents"))
    return _span_report(detections, secret_scan.RULE_KINDS, "p_value")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's 10-gram benchmark overlap: matched word count and matching items."""
    hits = decontamination.find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return hits.select(
        "doc_id",
        "n_words",
        "n_hit",
        _count("item_ids").alias("n_items"),
        _list_digest("item_ids").alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


_WORDS_SQL = rf"""coalesce(
    regexp_extract_all({_LOWER_SQL.format("text")}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'), [])"""
BENCHMARK_CONTAMINATION_SQL = f"""
WITH docs AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents), phrases AS (
    SELECT item_id, size, words[start:start + size - 1] AS phrase
    FROM (SELECT item_id::VARCHAR AS item_id, {_WORDS_SQL} AS words, least(len(words), 10) AS size
          FROM benchmark), unnest(range(1, len(words) - size + 2)) starts(start)
    WHERE size > 0
), passages AS (
    SELECT doc_id, start, size, words[start:start + size - 1] AS phrase
    FROM docs, (SELECT DISTINCT size FROM phrases),
         unnest(range(1, len(words) - size + 2)) starts(start)
), hits AS (
    SELECT doc_id, item_id, unnest(range(start, start + size)) AS word
    FROM passages JOIN phrases USING (size, phrase)
)
SELECT doc_id, len(any_value(words)) AS n_words, count(DISTINCT word) AS n_hit,
       count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       n_hit > 0 AS contaminated
FROM docs LEFT JOIN hits USING (doc_id) GROUP BY doc_id"""


def byte_pair_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count, with digests of its token IDs and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return bpe.encode(
        docs, bpe.load_vocabulary(VOCABULARY_FILE), decode_again=True
    ).select(
        "doc_id",
        _count("token_ids").alias("n_tokens"),
        _list_digest("token_ids").alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, matching rule and verdict. Unmatched pages are allowed."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge_urls(read_table(spark, data_dir, "pages"), rules)


URL_VERDICTS_SQL = f"""
WITH rules(domain, start, verdict) AS (VALUES {", ".join(map(str, URL_RULES))}), urls AS (
    SELECT page_id, {_LOWER_SQL.format("parts.host")} AS host, parts.path
    FROM (SELECT page_id, regexp_extract(url, '://([^/?#]*)([^?#]*)', ['host', 'path']) AS parts
          FROM (SELECT page_id, coalesce(url, '') AS url FROM pages))
)
SELECT page_id, host, path, domain || start AS rule, coalesce(verdict, 'allow') AS verdict
FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, start)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1"""


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's cluster and its neighbour count at cosine similarity 0.95 or higher."""
    return embeddings.find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings")
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 4 == 2


def _span_report(
    detections: DataFrame, rule_kinds: tuple[str, ...], score_field: str
) -> DataFrame:
    """Flatten ``spans`` into report columns. Spans with a null ``score_field`` are rule-based."""
    rule_spans = F.filter("spans", lambda span: span[score_field].isNull())

    def count_kind(kind: str) -> Column:
        return _count(F.filter(rule_spans, lambda span: span["kind"] == kind)).alias(
            f"n_{kind}"
        )

    return detections.select(
        "doc_id",
        *map(count_kind, rule_kinds),
        sha2(format_spans(rule_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def _count(values: Column | str) -> Column:
    return size(values).cast("long")


def _list_digest(column: str) -> Column:
    return sha2(array_join(col(column).cast("array<string>"), ","), 256)
