"""Text extraction from HTTP payloads, the step of WARC conversion that cannot be done in SQL."""

import html
import re
import zlib
from contextlib import suppress

import pyarrow as pa

PAGE_SCHEMA = "title string, text string, links array<string>"
# Real pages expand about 10x. A payload over this limit is treated as a decompression bomb.
_MOST_INFLATED_BYTES = 256 * 2**20
# Maps HTTP Content-Encoding values to Arrow codec names.
_ARROW_CODECS = {"br": "brotli", "zstd": "zstd"}

# Matches attributes up to the end of a tag. This and the other patterns allow a missing
# terminator, so malformed markup is scanned once instead of being retried at every position.
_REST_OF_TAG = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+>?"""
_BLOCKS = (
    "p|div|br|hr|li|ul|ol|dl|dt|dd|h[1-6]|table|tr|td|th|nav|main|aside|article|section|header|"
    "footer|blockquote|pre|form|figure|body"
)
_HIDDEN = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|(script|style|template|noscript)(?![\w-]).*?(?:</\1\s*>|\Z))",
    re.I | re.S,
)
_TITLE = re.compile(rf"<title(?![\w-]){_REST_OF_TAG}([^<]*)(?:</title\s*>)?", re.I)
_ANCHOR = re.compile(rf"<a\s({_REST_OF_TAG})", re.I)
_ATTRIBUTE = re.compile(
    r"""([^\s=>]++)\s*+(?:=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s>]*+)))?"""
)
_BLOCK_TAG = re.compile(rf"</?(?:{_BLOCKS})(?![\w-]){_REST_OF_TAG}", re.I)
_TAG = re.compile(rf"<[A-Za-z/!?]{_REST_OF_TAG}")
_CHARSET = re.compile(r"""charset\s*=\s*["']?([\w-]+)""", re.I)
_CHUNK_SIZE = re.compile(rb"(?:\r\n)?([0-9A-Fa-f]+)(?:;[^\r\n]*)? *\r\n")


def read_page(payload: bytes | None, content_type: str | None, codings: str) -> dict:
    """Extract a payload's ``title``, ``text`` and ``links``. The text is None if it is unreadable.

    ``codings`` lists the transfer and content encodings. A missing content type defaults to HTML.
    """
    media_type = (content_type or "text/html").partition(";")[0].strip().lower()
    is_html = media_type in ("text/html", "application/xhtml+xml")
    is_text = is_html or media_type == "text/plain"
    body = _unpack_payload(payload or b"", codings.lower()) if is_text else None
    if body is None:
        return {"title": None, "text": None, "links": []}
    content = _decode_body(body, content_type or "")
    return (
        _parse_html(content)
        if is_html
        else {"title": None, "text": content, "links": []}
    )


def _unpack_payload(payload: bytes, codings: str) -> bytes | None:
    """Dechunk and decompress a payload. Crawlers often do this already but keep the headers."""
    if "chunked" in codings and _CHUNK_SIZE.match(payload):
        chunks, offset = [], 0
        while (header := _CHUNK_SIZE.match(payload, offset)) and (
            size := int(header[1], 16)
        ):
            offset = min(header.end() + size, len(payload))
            chunks.append(payload[header.end() : offset])
        payload = b"".join(chunks)
    if "gzip" in codings or "deflate" in codings:
        with suppress(zlib.error):
            decompressor = zlib.decompressobj(zlib.MAX_WBITS | 32)
            decompressed = decompressor.decompress(payload, _MOST_INFLATED_BYTES)
            return None if decompressor.unconsumed_tail else decompressed
    if "deflate" in codings:
        with suppress(zlib.error):
            # Some servers omit the zlib header. Only a clean end of stream distinguishes raw
            # deflate from plain text.
            decompressor = zlib.decompressobj(-zlib.MAX_WBITS)
            decompressed = decompressor.decompress(payload, _MOST_INFLATED_BYTES)
            if decompressor.eof and not decompressor.unused_data:
                return decompressed
            if len(decompressed) == _MOST_INFLATED_BYTES:
                return None
    if codec_match := re.search(r"\b(?:br|zstd)\b", codings):
        return _decompress(payload, _ARROW_CODECS[codec_match[0]])
    return None if re.search(r"\bcompress\b", codings) else payload


def _decompress(payload: bytes, codec: str) -> bytes | None:
    """Decompress with an Arrow codec, returning None for corrupt or oversized payloads.

    If the codec fails but the payload is valid UTF-8, it is treated as already decompressed.
    """
    with suppress(OSError), pa.CompressedInputStream(
        pa.BufferReader(payload), codec
    ) as stream:
        body = bytearray()
        while len(body) <= _MOST_INFLATED_BYTES and (chunk := stream.read(2**16)):
            body += chunk
        return bytes(body) if len(body) <= _MOST_INFLATED_BYTES else None
    with suppress(UnicodeDecodeError):
        return payload.decode().encode()
    return None


def _decode_body(body: bytes, content_type: str) -> str:
    for declaration in (content_type, body[:1024].decode("latin-1")):
        if charset_match := _CHARSET.search(declaration):
            with suppress(LookupError, ValueError):
                # Re-encode to reject the lone surrogates that some codecs can produce.
                return (
                    body.decode(charset_match[1], "replace")
                    .encode()
                    .decode("utf-8-sig")
                )
    return body.decode("utf-8-sig", "replace")


def _parse_html(markup: str) -> dict:
    def to_plain_text(fragment: str) -> str:
        return " ".join(html.unescape(_TAG.sub("", fragment)).split())

    visible_html = _HIDDEN.sub("", markup)
    title_match = _TITLE.search(visible_html)
    blocks = filter(None, _BLOCK_TAG.split(_TITLE.sub("", visible_html)))
    return {
        "title": title_match and to_plain_text(title_match[1]),
        "text": "\n".join(filter(None, map(to_plain_text, blocks))),
        "links": [
            "".join(value).replace("&amp;", "&")
            for attributes in _ANCHOR.findall(visible_html)
            for name, *value in _ATTRIBUTE.findall(attributes)
            if name.lower() == "href"
        ],
    }
