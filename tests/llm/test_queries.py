"""Compare the named corpus queries with SQL or Python references on the smallest sample tables."""

import hashlib

import duckdb
import pytest
import tiktoken

from nextoffer.llm import bpe, queries
from tests.llm import test_pii, test_secret_scan
from tests.support import assert_rows_equal


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def database(folder):
    connection = duckdb.connect()
    for table in ("documents", "benchmark", "pages"):
        connection.execute(f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'")
    return connection


@pytest.fixture(scope="module")
def texts(database):
    return database.execute(
        "SELECT doc_id, coalesce(text, '') FROM documents"
    ).fetchall()


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    "name", ["near_duplicate_documents", "benchmark_contamination", "url_verdicts"]
)
def test_query_matches_reference_sql(spark, folder, database, name):
    result_df = getattr(queries, name)(spark, folder)
    expected = database.execute(getattr(queries, f"{name.upper()}_SQL"))
    assert result_df.columns == [column[0] for column in expected.description]
    assert_rows_equal(result_df, expected.fetchall())


@pytest.mark.parametrize(
    ("query", "plain"),
    [
        (queries.personal_data, test_pii),
        (queries.leaked_secrets, test_secret_scan),
    ],
)
def test_rule_span_counts_and_digests_match_reference(
    spark, folder, texts, query, plain
):
    def build_expected_row(doc_id, text):
        spans = plain.plain_spans(text)
        counts = [sum(span[0] == kind for span in spans) for kind in plain.PLAIN_RULES]
        return (
            doc_id,
            *counts,
            sha256(",".join(":".join(map(str, span)) for span in spans)),
        )

    assert_rows_equal(
        query(spark, folder).drop("spans"), [build_expected_row(*row) for row in texts]
    )


def test_token_digests_match_tiktoken(spark, folder, texts):
    ranks = bpe.load_vocabulary(queries.VOCABULARY_FILE).ranks
    reference_tokenizer = tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    encoded = [
        (doc_id, text, reference_tokenizer.encode_ordinary(text))
        for doc_id, text in texts
    ]
    expected = [
        (i, len(ids), sha256(",".join(map(str, ids))), sha256(text))
        for i, text, ids in encoded
    ]
    assert_rows_equal(queries.byte_pair_tokens(spark, folder), expected)
