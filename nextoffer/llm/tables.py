"""Helpers for reading, cleaning and sampling corpus tables."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    make_valid_utf8,
    max_by,
    pmod,
    size,
    struct,
    xxhash64,
)

from nextoffer.llm.spans import replace_spans, with_text
from nextoffer.operators.joins import lookup_join
from nextoffer.session import stored
from nextoffer.sources.tables import table_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def sanitize_utf8(column: str = "text") -> Column:
    """Cast a column to string, replacing invalid UTF-8 with the Unicode replacement character."""
    return make_valid_utf8(col(column).cast("string")).alias(column)


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with an operator's columns."""
    return docs.select(col("doc_id").cast("long"), sanitize_utf8())


def deduplicate_by_id(df: DataFrame, key: str) -> DataFrame:
    """Drop null keys and deduplicate on ``key``, keeping the row that sorts last as a string.

    Only the keys and the rows with duplicate keys are shuffled.
    """
    df = df.filter(col(key).isNotNull())
    duplicate_ids = df.groupBy(key).count().filter(col("count") > 1).select(key)
    if duplicate_ids.count() == 0:
        return df

    duplicate_ids = stored(duplicate_ids, "repeated-ids")
    packed = df.select(key, struct("*").alias("row"))
    unique_rows, duplicate_rows = (
        lookup_join(packed, duplicate_ids, [key], how, facts_stored=True)
        for how in ("left_anti", "left_semi")
    )
    deduplicated = duplicate_rows.groupBy(key).agg(
        max_by("row", col("row").cast("string"))
    )
    return unique_rows.union(deduplicated).select("row.*")


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is not in ``excluded``, unchanged."""
    ids = stored(excluded.select("doc_id"), "unwanted")
    packed = docs.select("doc_id", struct("*").alias("row"))
    return lookup_join(packed, ids, ["doc_id"], "left_anti", facts_stored=True).select(
        "row.*"
    )


def replace_document_spans(
    docs: DataFrame, doc_spans: DataFrame, replacement: Callable[[Column], Column]
) -> DataFrame:
    """Return all documents, replacing the ``spans`` listed for each ``doc_id`` in ``doc_spans``."""
    doc_spans = stored(
        doc_spans.filter(size("spans") > 0).select("doc_id", "spans"), "spans"
    )
    packed = docs.select("doc_id", sanitize_utf8(), struct("*").alias("row"))
    joined = lookup_join(packed, doc_spans, ["doc_id"], "left", facts_stored=True)
    text = replace_spans(col("text"), col("spans"), replacement)
    return joined.select(with_text(col("row"), text, docs.columns))


def bounded_sample(df: DataFrame, key: str, limit: int) -> DataFrame:
    """Sample about ``limit`` rows by hashing ``key``, or return all rows if within the limit."""
    total = max(df.count(), 1)
    return df.filter(pmod(xxhash64(key), lit(total)) < limit).orderBy(key).limit(limit)
