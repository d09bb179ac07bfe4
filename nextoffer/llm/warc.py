"""Build WARC derivatives: a metadata record and a plain-text record for each response.

Headers, digests, identifiers and output records are all built with Spark expressions, without a
shuffle. Python is only used to decode each payload and strip its markup.
"""

import gzip
import io
import re
import uuid
import zlib
from collections.abc import Iterator, Sequence
from contextlib import suppress
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    format_string,
    get,
    inline,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    sha1,
    struct,
    substr,
    substring,
    substring_index,
    to_json,
    transform,
    translate,
    upper,
    when,
)

from nextoffer.llm.page_text import PAGE_SCHEMA, read_page
from nextoffer.llm.spans import let

_LINE_END = "\r\n"
_BLANK_LINE = _LINE_END * 2
_CONTENT_LENGTH = re.compile(rb"^content-length:\s*(\d{1,10})\s*$", re.I | re.M)
_READ_BATCH_BYTES = 8 * 2**20


def build_derivatives(records: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Convert each response in the binary ``record`` column into linked derivative records.

    Returns the ``carry`` columns and ``warc_type, record_id, refers_to, target_uri, block_digest,
    source_digest, source_intact, record``. Both derivatives reference their response by id. The
    ``metadata`` record is JSON with all of the response's WARC and HTTP headers in order, plus its
    digests, title and links. Its ``WARC-Concurrent-To`` header points to the ``conversion`` record,
    which holds the text. ``source_intact`` indicates whether the response matches its declared
    length and SHA-1 digests.

    Null and non-response records are skipped. A response that is not text or cannot be decoded
    yields only metadata; an empty page yields empty text. Headers missing from the response are
    omitted from the derivatives. Ids are derived from the response id, so duplicate rows and task
    retries produce identical records. Extra columns are ignored. Empty input produces empty output.
    """
    responses = _parse_responses(
        records.select(struct(*carry).alias("carried"), "record")
    )
    warc = col("warc")
    http = col("http")
    page = col("page")
    codings = concat_ws(
        ",",
        _get_header(http, "Transfer-Encoding"),
        _get_header(http, "Content-Encoding"),
    )
    content_type = when(
        col("status_line").isNotNull(), _get_header(http, "Content-Type")
    )
    content_type = content_type.otherwise(_get_header(warc, "Content-Type"))
    source_id = coalesce(_get_header(warc, "WARC-Record-ID"), sha1("record"))
    converted = responses.withColumns(
        {
            "page": arrow_udf(_read_pages, PAGE_SCHEMA)(
                "payload", content_type, codings
            ),
            "refers_to": _get_header(warc, "WARC-Record-ID"),
            "target_uri": _get_header(warc, "WARC-Target-URI"),
            "metadata_id": record_id(concat(lit("metadata:"), source_id)),
            "conversion_id": record_id(concat(lit("conversion:"), source_id)),
            "source_block_digest": digest(col("block")),
            "source_digest": digest(col("payload")),
        }
    ).withColumns(
        {
            "source_intact": _is_intact(),
            "conversion_id": when(page["text"].isNotNull(), col("conversion_id")),
        }
    )

    derivatives = array(
        _make_derivative(
            "metadata", "application/json", _metadata_json(), col("conversion_id")
        ),
        _make_derivative(
            "conversion", "text/plain; charset=utf-8", page["text"], lit(None)
        ),
    )
    headers = {
        "WARC-Type": col("warc_type"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": _get_header(warc, "WARC-Date"),
        "WARC-Target-URI": col("target_uri"),
        "WARC-Refers-To": col("refers_to"),
        "WARC-Concurrent-To": col("concurrent_to"),
        "WARC-Block-Digest": col("block_digest"),
        "Content-Type": col("content_type"),
    }
    return (
        converted.select(
            "*", inline(F.filter(derivatives, lambda d: d["content"].isNotNull()))
        )
        .withColumn("block_digest", digest(col("content").cast("binary")))
        .select(
            "carried.*",
            *("warc_type", "record_id", "refers_to", "target_uri"),
            *("block_digest", "source_digest", "source_intact"),
            format_record(headers, col("content")).alias("record"),
        )
    )


def format_record(headers: dict[str, Column], block: Column) -> Column:
    """Serialize a WARC 1.1 record to bytes, omitting null headers and adding ``Content-Length``."""
    block = block.cast("binary")
    fields = headers | {"Content-Length": octet_length(block).cast("string")}
    lines = [
        concat(lit(f"{name}: "), translate(v, _LINE_END, "  "))
        for name, v in fields.items()
    ]
    head = concat_ws(_LINE_END, lit("WARC/1.1"), *lines).cast("binary")
    return concat(head, lit(_BLANK_LINE.encode()), block, lit(_BLANK_LINE.encode()))


def digest(data: Column) -> Column:
    """Return the Base32 SHA-1 digest with a ``sha1:`` prefix, following the WARC convention."""

    def to_base32(hex_digest: Column) -> Column:
        parts = [
            conv(substring(hex_digest, 1 + start, 10), 16, 32)
            for start in range(0, 40, 10)
        ]
        digits = concat(*(lpad(part, 8, "0") for part in parts))
        return translate(
            digits,
            "0123456789ABCDEFGHIJKLMNOPQRSTUV",
            "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
        )

    return concat(lit("sha1:"), let(sha1(data), to_base32))


def record_id(name: Column) -> Column:
    """Build a record id from the version 5 UUID of ``name`` in the URL namespace."""

    def to_urn(hashed: Column) -> Column:
        variant = translate(substring(hashed, 17, 1), "0123456789abcdef", "89ab" * 4)
        parts = [
            substring(hashed, *span)
            for span in ((1, 8), (9, 4), (14, 3), (18, 3), (21, 12))
        ]
        return format_string(
            "<urn:uuid:%s-%s-5%s-%s%s-%s>", *parts[:3], variant, *parts[3:]
        )

    return let(sha1(concat(lit(uuid.NAMESPACE_URL.bytes), name.cast("binary"))), to_urn)


def read_archives(
    spark: SparkSession, path: str, skip_damage: bool = False
) -> DataFrame:
    """Read the plain or gzipped WARC files under ``path`` into one ``file, record`` row per record.

    Each file is read by a single task, since archives roll over at about a gigabyte. ``*.gz`` files
    are streamed one batch of records at a time; other files are loaded whole. Extra bytes between
    records are skipped, and a truncated file yields the data before the truncation. A corrupt
    ``*.gz`` file is indistinguishable from a read failure, so it fails the job unless
    ``skip_damage`` is set.
    """

    def extract_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["file"].to_pylist(), batch["piece"])
        )
        for name, chunks in groupby(rows, itemgetter(0)):
            records = _split_records(
                io.BufferedReader(_ReassembledStream(map(itemgetter(1), chunks)))
            )
            while record_batch := _next_record_batch(records):
                yield pa.record_batch(
                    {"file": [name] * len(record_batch), "record": record_batch}
                )

    file = col("_metadata.file_path").alias("file")
    reader = spark.read.options(
        recursiveFileLookup=True, ignoreCorruptFiles=skip_damage
    )
    streamed = reader.text(path, lineSep=_BLANK_LINE, pathGlobFilter="*.gz")
    streamed = streamed.select(file, col("value").cast("binary").alias("piece"))
    loaded = spark.read.load(path, format="binaryFile", recursiveFileLookup=True)
    loaded = loaded.filter(~file.endswith(".gz")).select(file, "content")
    return streamed.union(loaded).mapInArrow(
        extract_records, "file string, record binary"
    )


def write_archives(derivatives: DataFrame, path: str) -> None:
    """Write gzipped WARC files to the new directory ``path``, partitioned by record type."""
    trimmed = substring("record", 1, octet_length("record") - len(_BLANK_LINE)).cast(
        "string"
    )
    writer = derivatives.select("warc_type", trimmed.alias("value")).write.partitionBy(
        "warc_type"
    )
    writer.text(path, compression="gzip", lineSep=_BLANK_LINE)


def _parse_responses(records: DataFrame) -> DataFrame:
    """Parse responses into ``warc`` headers and ``block``, and blocks into ``http, payload``.

    Casting binary to string preserves byte offsets, so headers are found without decoding bodies.
    """
    record = col("record").cast("binary")
    block = col("block")
    warc_head = col("warc_head")
    http_head = col("http_head")
    declared_len = _get_header(col("warc"), "Content-Length").try_cast("int")
    actual_len = octet_length(record) - octet_length(warc_head) - 2 * len(_BLANK_LINE)
    block_start = octet_length(warc_head) + len(_BLANK_LINE) + 1

    header_text = substring_index(
        substring_index(block.cast("string"), _BLANK_LINE, 1), "\n\n", 1
    )
    head_end = octet_length(http_head) + 1
    sep_len = when(substring(block, head_end, 2) == lit(b"\n\n"), 2).otherwise(
        len(_BLANK_LINE)
    )
    payload = coalesce(substring(block, head_end + sep_len, octet_length(block)), block)
    return (
        records.withColumn(
            "warc_head", substring_index(record.cast("string"), _BLANK_LINE, 1)
        )
        .filter(
            warc_head.startswith("WARC/")
            & warc_head.rlike(r"(?im)^WARC-Type:\s*response\s*$")
        )
        .withColumn("warc", _parse_headers(warc_head))
        .withColumn(
            "block", substring(record, block_start, coalesce(declared_len, actual_len))
        )
        .withColumn(
            "http_head", when(substring(block, 1, 5) == lit(b"HTTP/"), header_text)
        )
        .withColumns(
            {
                "status_line": regexp_extract(http_head, r"^[^\r\n]*", 0),
                "http": _parse_headers(http_head),
                "payload": payload,
                "complete": coalesce(declared_len == octet_length(block), lit(False)),
            }
        )
    )


def _parse_headers(header_text: Column) -> Column:
    """Parse the headers after the first line into ``name, value`` pairs, joining folded lines."""

    def parse_field(line: Column) -> Column:
        name = substring_index(line, ":", 1)
        value = btrim(substr(line, length(name) + 2), lit(" \t"))
        return struct(name.alias("name"), value.alias("value"))

    unfolded = regexp_replace(header_text, r"\r?\n[ \t]+", " ")
    return transform(regexp_extract_all(unfolded, lit(r"\n([^\r\n]+)")), parse_field)


def _get_header(fields: Column, name: str) -> Column:
    matches = F.filter(fields, lambda field: lower(field["name"]) == name.lower())
    return get(matches, 0)["value"]


def _is_intact() -> Column:
    def check_digest(header: str, computed_col: str) -> Column:
        declared = regexp_substr(
            _get_header(col("warc"), header), lit("(?i)^sha1:[A-Z2-7]{32}$")
        )
        return coalesce(upper(declared) == upper(computed_col), lit(True))

    block_matches = check_digest("WARC-Block-Digest", "source_block_digest")
    return (
        col("complete")
        & block_matches
        & check_digest("WARC-Payload-Digest", "source_digest")
    )


def _metadata_json() -> Column:
    fields = {
        "warc_headers": "warc",
        "status_line": "status_line",
        "http_headers": "http",
        "block_digest": "source_block_digest",
        "payload_digest": "source_digest",
        "intact": "source_intact",
        "title": "page.title",
        "links": "page.links",
    }
    return to_json(
        struct(*(col(column).alias(name) for name, column in fields.items()))
    )


def _make_derivative(
    warc_type: str, content_type: str, content: Column, concurrent_to: Column
) -> Column:
    return struct(
        lit(warc_type).alias("warc_type"),
        col(f"{warc_type}_id").alias("record_id"),
        concurrent_to.cast("string").alias("concurrent_to"),
        lit(content_type).alias("content_type"),
        content.alias("content"),
    )


def _read_pages(
    payloads: pa.Array, content_types: pa.Array, codings: pa.Array
) -> pa.Array:
    dtype = pa.struct(
        {"title": pa.string(), "text": pa.string(), "links": pa.list_(pa.string())}
    )
    bodies = (payload.as_py() for payload in payloads)
    return pa.array(
        map(read_page, bodies, content_types.to_pylist(), codings.to_pylist()), dtype
    )


class _ReassembledStream(io.RawIOBase):
    """A byte stream that reassembles a file from chunks split on blank lines."""

    def __init__(self, chunks: Iterator[pa.BinaryScalar]):
        self._parts = (
            memoryview(part).cast("B")
            for index, chunk in enumerate(chunks)
            for part in (_BLANK_LINE.encode() * (index > 0), chunk.as_buffer())
            if len(part)
        )
        self._rest = b""

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        remaining = self._rest or next(self._parts, b"")
        size = min(len(buffer), len(remaining))
        buffer[:size], self._rest = remaining[:size], remaining[size:]
        return size


def _split_records(file: io.BufferedReader) -> Iterator[bytes]:
    stream = gzip.open(file) if file.peek(2).startswith(b"\x1f\x8b") else file
    header_lines = []
    with suppress(EOFError, gzip.BadGzipFile, zlib.error):
        while line := stream.readline():
            if header_lines or line.startswith(b"WARC/"):
                header_lines.append(line)
            if header_lines and not line.strip():
                length_match = _CONTENT_LENGTH.search(header := b"".join(header_lines))
                size = int(length_match[1]) if length_match else 0
                block, header_lines = stream.read(size), []
                yield header + block + _BLANK_LINE.encode() * (len(block) == size)


def _next_record_batch(records: Iterator[bytes]) -> list[bytes]:
    batch, size = [], 0
    while size < _READ_BATCH_BYTES and (record := next(records, None)):
        batch.append(record)
        size += len(record)
    return batch
