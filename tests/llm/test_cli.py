"""End-to-end tests for each CLI command, from input files to output files."""

import pytest

from nextoffer.llm import cli, warc
from tests.llm.support import documents
from tests.support import collect_as_dict, create_df


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Run a command, writing DataFrame arguments to Parquet first, and return its output path."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def to_cli_arg(index, value):
        if isinstance(value, str):
            return value
        value.write.parquet(f"{tmp_path}/input-{index}")
        return f"{tmp_path}/input-{index}"

    def run_command(*args):
        cli.main(
            [*(to_cli_arg(*entry) for entry in enumerate(args)), f"{tmp_path}/output"]
        )
        return f"{tmp_path}/output"

    return run_command


def test_convert_archives_writes_text_records_referencing_source(spark, run, tmp_path):
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n<p>Hello</p>"
    header = b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:x:1>\r\nContent-Length: %d"
    (tmp_path / "crawl").mkdir()
    (tmp_path / "crawl/a.warc").write_bytes(
        b"\r\n\r\n".join([header % len(block), block, b""])
    )
    output = run("convert-archives", f"{tmp_path}/crawl")
    [(_, record)] = warc.read_archives(
        spark, f"{output}/warc_type=conversion"
    ).collect()
    assert b"WARC-Refers-To: <urn:x:1>\r\n" in record and record.endswith(
        b"\r\nHello\r\n\r\n"
    )


def test_judge_urls_applies_rules_file(spark, run, tmp_path):
    (tmp_path / "rules.csv").write_text(
        "host,path,verdict\norg,,allow\nexample.org,/ads/,block\n"
    )
    urls = ["http://example.org/", "http://example.org/ads/1", "http://example.net/"]
    pages = create_df(spark, list(enumerate(urls)), "page_id long, url string")
    output = run("judge-urls", "--default", "block", pages, f"{tmp_path}/rules.csv")
    verdicts = collect_as_dict(spark.read.parquet(output), "page_id", "verdict")
    assert verdicts == {0: "allow", 1: "block", 2: "block"}


def test_judge_urls_rejects_rules_with_mismatched_header(spark, run, tmp_path):
    (tmp_path / "rules.csv").write_text("verdict,host,path\nblock,org,/\n")
    pages = create_df(spark, [(0, "http://example.org/")], "page_id long, url string")
    with pytest.raises(Exception, match="rules.csv"):
        run("judge-urls", pages, f"{tmp_path}/rules.csv")


def test_score_quality_scores_every_document(spark, run, data_root):
    docs, labels = (
        f"{data_root}/sf0.001/{name}.parquet" for name in ("documents", "labels")
    )
    scores = collect_as_dict(
        spark.read.parquet(run("score-quality", docs, labels)), "doc_id", "score"
    )
    assert len(scores) == spark.read.parquet(docs).count()
    assert all(0 <= score <= 1 for score in scores.values())


def test_secrets_are_redacted(spark, run):
    # The password is a dummy test value.
    output = run(
        "redact-secrets",
        documents(spark, ["use password=hunter22 here", "plain", None]),
    )
    texts = collect_as_dict(spark.read.parquet(output), "doc_id", "text")
    assert texts == {0: "use [ASSIGN] here", 1: "plain", 2: None}


def test_group_embeddings_uses_cosine_threshold(spark, run):
    rows = [
        (0, [1.0, 0.0, 0.0]),
        (1, [1.0, 0.001, 0.0]),
        (2, [1.0, 0.0, 0.25]),
        (3, None),
    ]
    vectors = create_df(spark, rows, "vec_id long, embedding array<double>")
    output = run("group-embeddings", "--cosine", "0.99", vectors)
    assert collect_as_dict(spark.read.parquet(output), "vec_id", "component_id") == {
        0: 0,
        1: 0,
        2: 2,
        3: 3,
    }
