"""Tests for WARC processing. All records are synthetic, and some are deliberately corrupted."""

import base64
import gzip
import hashlib
import json
import random
import uuid
import zlib

import pyarrow as pa
import pytest

from nextoffer.llm import page_text
from nextoffer.llm.page_text import read_page
from nextoffer.llm.warc import build_derivatives, read_archives, write_archives
from tests.llm.support import with_conflicting_columns
from tests.support import create_df, get_physical_plan

SAMPLE_HTML = (
    '<!DOCTYPE html><title>Caf&eacute;  list</title><script>var t="</p>";</script><!-- <p>no -->'
    '<nav><a title="a > b" href="/a?x=1&amp;y=2">one</a></nav><p>Pão <b>e</b>\n1 < 2<br>end'
)
EXPECTED_TEXT = "one\nPão e 1 < 2\nend"


def sha1(data):
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def http(payload, *headers):
    return "\r\n".join(["HTTP/1.1 200 OK", *headers, "", ""]).encode() + payload


def warc(record_id, block, *headers, kind="response"):
    lines = [
        f"WARC-Type: {kind}",
        f"WARC-Record-ID: {record_id}",
        *headers,
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(["WARC/1.0", *lines, "", ""]).encode() + block + b"\r\n\r\n"


def parse_warc_record(record):
    raw_headers, _, body = bytes(record).partition(b"\r\n\r\n")
    headers = dict(
        line.split(": ", 1) for line in raw_headers.decode().split("\r\n")[1:]
    )
    block = body[: int(headers["Content-Length"])]
    assert body == block + b"\r\n\r\n" and headers["WARC-Block-Digest"] == sha1(block)
    return headers, block.decode()


def create_derivatives_df(spark, records):
    return build_derivatives(
        with_conflicting_columns(
            create_df(spark, [(r,) for r in records], "record binary")
        )
    )


def test_derivatives_are_linked_and_preserve_headers_and_digests(spark):
    payload = SAMPLE_HTML.encode("latin-1")
    block = http(
        payload, "content-type: text/html;", "\tcharset=ISO-8859-1", "X: a:1", "X: 2"
    )
    source_headers = [
        "WARC-Date: 2020-02-02T00:00:00Z",
        "WARC-Target-URI: http://a.example/é",
    ]
    result_df = create_derivatives_df(
        spark,
        [warc("<urn:1>", block, *source_headers, f"WARC-Block-Digest: {sha1(block)}")],
    )
    rows = {row.warc_type: row for row in result_df.collect()}
    (metadata_headers, metadata), (conversion_headers, text) = (
        parse_warc_record(rows[k].record) for k in ("metadata", "conversion")
    )

    assert text == EXPECTED_TEXT and "Exchange" not in get_physical_plan(result_df)
    assert (
        metadata_headers["WARC-Concurrent-To"] == conversion_headers["WARC-Record-ID"]
    )
    for kind, headers in (
        ("metadata", metadata_headers),
        ("conversion", conversion_headers),
    ):
        expected_id = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind}:<urn:1>')}>"
        assert headers["WARC-Record-ID"] == rows[kind].record_id == expected_id
        assert headers["WARC-Refers-To"] == rows[kind].refers_to == "<urn:1>"
        assert [
            f"{name}: {headers[name]}" for name in ("WARC-Date", "WARC-Target-URI")
        ] == source_headers

    metadata = json.loads(metadata)
    assert [f"{h['name']}: {h['value']}" for h in metadata.pop("warc_headers")][
        2:4
    ] == source_headers
    assert [h["value"] for h in metadata.pop("http_headers")] == [
        "text/html; charset=ISO-8859-1",
        "a:1",
        "2",
    ]
    assert metadata == {
        "status_line": "HTTP/1.1 200 OK",
        "block_digest": sha1(block),
        "payload_digest": sha1(payload),
        "intact": True,
        "title": "Café list",
        "links": ["/a?x=1&y=2"],
    }


def test_handles_malformed_and_edge_case_records(spark):
    compressed = gzip.compress(b"<p>packed")
    chunks = b"".join(
        b"%x\r\n%s\r\n" % (len(part), part)
        for part in (compressed[:9], compressed[9:], b"")
    )
    records = [
        *[None, b"", b"\xff\xfe junk", warc("request", b"GET /", kind="request")],
        *[warc("twice", http(b"")), warc("twice", http(b""))],
        warc(
            "chunked",
            http(chunks, "Transfer-Encoding: chunked", "Content-Encoding: gzip"),
        ),
        warc("image", http(b"\x89PNG\r\n\r\n\xff", "Content-Type: image/png")),
        warc(
            "bare line feeds",
            b"HTTP/1.0 200 OK\nX: \xe9\nContent-Type: text/plain\n\n<a>\r\n\r\nb",
        ),
        warc("no http", b"a.example. IN A", "Content-Type: text/dns"),
        warc("altered", http(b"new"), f"WARC-Payload-Digest: {sha1(b'old')}"),
        warc("cut off", http(b"whole text"))[:-9],
        warc("long", http(b"<p>word" * 200_000)),
    ]
    rows = create_derivatives_df(spark, records).collect()
    assert all(
        json.loads(parse_warc_record(r.record)[1])
        for r in rows
        if r.warc_type == "metadata"
    )
    assert {
        r.refers_to: parse_warc_record(r.record)[1]
        for r in rows
        if r.warc_type == "conversion"
    } == {
        "twice": "",
        "chunked": "packed",
        "bare line feeds": "<a>\r\n\r\nb",
        "altered": "new",
        "cut off": "whole",
        "long": "\n".join(["word"] * 200_000),
    }
    assert {row.refers_to for row in rows if not row.source_intact} == {
        "altered",
        "cut off",
    }
    assert len(rows) == 16 and len({bytes(row.record) for row in rows}) == 14
    assert create_derivatives_df(spark, []).collect() == []


def test_archive_read_convert_write_round_trip(spark, tmp_path):
    records = [
        warc(f"<urn:{i}>", http(f"WARC/1.0\r\n\r\n{SAMPLE_HTML}".encode()))
        for i in range(5)
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records[:3]))
    )
    (tmp_path / "in" / "b.warc").write_bytes(b"stray\r\n".join(records[3:]))
    responses_df = read_archives(spark, str(tmp_path / "in"))
    assert sorted(row.record for row in responses_df.collect()) == records

    derivatives_df = build_derivatives(responses_df, carry=["file"])
    write_archives(derivatives_df, str(tmp_path / "out"))
    reloaded_rows = read_archives(spark, str(tmp_path / "out")).collect()
    assert sorted(row.record for row in reloaded_rows) == sorted(
        row.record for row in derivatives_df.collect()
    )


def test_streamed_archives_preserve_binary_and_empty_blocks(spark, tmp_path, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    rng = random.Random(0)
    fragments = [
        b"\r",
        b"\n",
        b"\r\n",
        b"\r\n\r\n",
        b"WARC/1.0",
        b"\xff\x00",
        rng.randbytes(9000),
    ]
    blocks = [
        b"".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(200)
    ]
    records = [warc(f"<urn:{i}>", block) for i, block in enumerate([*blocks, b""])]
    files = {"a.gz": records[:90], "b.gz": records[100:], "empty.gz": []}
    files |= {f"last-{i}.gz": records[i : i + 1] for i in range(90, 100)}
    for name, file_records in files.items():
        (tmp_path / name).write_bytes(b"".join(map(gzip.compress, file_records)))
    rows = read_archives(spark, str(tmp_path)).collect()
    assert {
        name: [r.record for r in rows if r.file.endswith(name)] for name in files
    } == files


def test_corrupt_archive_raises_unless_skip_damage_is_set(spark, tmp_path):
    records = [warc(f"<urn:{i}>", random.Random(i).randbytes(5000)) for i in range(3)]
    (tmp_path / "cut.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records))[:-2000]
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_archives(spark, str(tmp_path)).collect()
    rows = read_archives(spark, str(tmp_path), skip_damage=True).collect()
    assert [row.record for row in rows[:2]] == records[:2]


COMPRESSORS = {
    "br": lambda data: pa.compress(data, "brotli", asbytes=True),
    "zstd": lambda data: pa.compress(data, "zstd", asbytes=True),
    "deflate": lambda data: zlib.compress(data, wbits=-zlib.MAX_WBITS),
}


@pytest.mark.parametrize("coding", COMPRESSORS)
def test_decompresses_payload_unless_already_decompressed(coding, monkeypatch):
    monkeypatch.setattr(page_text, "_MOST_INFLATED_BYTES", 1000)
    compress = COMPRESSORS[coding]
    assert (
        read_page(compress(SAMPLE_HTML.encode()), "text/html", coding)["text"]
        == EXPECTED_TEXT
    )
    assert read_page(SAMPLE_HTML.encode(), "text/html", coding)["text"] == EXPECTED_TEXT
    assert read_page(b"", "text/html", coding)["text"] == ""
    assert read_page(compress(b"a" * 10**6), "text/html", coding)["text"] is None


@pytest.mark.parametrize("coding", ["br", "zstd"])
def test_truncated_compressed_payload_returns_no_text(coding):
    assert (
        read_page(COMPRESSORS[coding](SAMPLE_HTML.encode())[:-20], "text/html", coding)[
            "text"
        ]
        is None
    )


@pytest.mark.parametrize(
    "broken", ["<a ", "<!--", "<script>", '<p x="', "<title>", "<", "<a href='"]
)
def test_repeated_unclosed_markup_parses_in_linear_time(broken):
    assert read_page(f"start {broken * 100_000}".encode(), None, "")["text"].startswith(
        "start"
    )


def test_unknown_charsets_fall_back_and_decompression_bombs_return_no_text(monkeypatch):
    monkeypatch.setattr(page_text, "_MOST_INFLATED_BYTES", 1000)
    assert read_page("é".encode(), "text/html; charset=made-up", "gzip")["text"] == "é"
    assert read_page(b'<meta charset="cp1252">\x80', "text/html", "")["text"] == "€"
    assert read_page(gzip.compress(b"a" * 10**6), "text/html", "gzip")["text"] is None
