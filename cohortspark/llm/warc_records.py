"""WARC 1.1 records (ISO 28500) and their Zstandard framing (the IIPC's ``.warc.zst`` format)."""

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator, Mapping
from urllib.parse import quote

import zstandard

# Magic numbers for the skippable dictionary and padding frames.
DICTIONARY_FRAME_MAGIC = 0x184D2A5D
PADDING_FRAME_MAGIC = 0x184D2A50

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BLANK_LINE = b"\r\n\r\n"

_URL_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="
_READ_BYTES = 16 << 10


def digest(content: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest used in WARC headers."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def build_page_record(page: Mapping, date: str) -> bytes:
    """Build a response record, or a revisit record if the page has an ``original``.

    Both include the HTTP headers, with ``Content-Length`` set to the size of the full payload.
    """
    original = page["original"]
    payload = page["payload"] or b""
    warc_headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(date, page["page_id"], page["url"], page["sha1"]),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(page['sha1']).decode()}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        warc_headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(
                date, original["page_id"], original["url"], page["sha1"]
            ),
            "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": page["payload_bytes"],
    }
    return _build_record(
        warc_headers, _header("HTTP/1.1 200 OK", http_headers) + payload
    )


def build_warcinfo_record(date: str) -> bytes:
    """Build the ``warcinfo`` record written at the start of each archive."""
    warc_headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": date,
        "Content-Type": "application/warc-fields",
    }
    return _build_record(
        warc_headers, b"software: cohortspark\r\nformat: WARC File Format 1.1\r\n"
    )


def split_message(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a WARC record or HTTP message into its headers (keyed by lowercase name) and body."""
    header, _, body = message.partition(BLANK_LINE)
    fields = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in fields}, body


def build_skippable_header(magic: int, size: int) -> bytes:
    """Build the header for a Zstandard skippable frame with ``size`` bytes of content."""
    return struct.pack("<II", magic, size)


def decompress_records(archive: bytes) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each record's frame."""
    view, offset = memoryview(archive), 0
    decompressor = zstandard.ZstdDecompressor()
    while offset < len(view):
        magic, size = struct.unpack_from("<II", view, offset)
        if magic == DICTIONARY_FRAME_MAGIC:
            dictionary = bytes(view[offset + 8 : offset + 8 + size])
            if dictionary.startswith(zstandard.FRAME_HEADER):
                dictionary = zstandard.decompress(dictionary)
            decompressor = zstandard.ZstdDecompressor(
                zstandard.ZstdCompressionDict(dictionary)
            )
        if magic & ~0xF == PADDING_FRAME_MAGIC:
            offset += 8 + size
            continue
        frame_decoder = decompressor.decompressobj()
        parts = []
        end = offset
        while not frame_decoder.eof:
            if end == len(view):
                raise ValueError(f"The record at byte {offset} is cut off")
            chunk = view[end : end + _READ_BYTES]
            parts.append(frame_decoder.decompress(chunk))
            end += len(chunk) - len(frame_decoder.unused_data)
        yield offset, end - offset, b"".join(parts)
        offset = end


def _build_record(warc_headers: Mapping[str, object], block: bytes) -> bytes:
    block_headers = {
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Length": len(block),
    }
    return _header("WARC/1.1", {**warc_headers, **block_headers}) + block + BLANK_LINE


def _header(start_line: str, fields: Mapping[str, object]) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([start_line, *lines]).encode() + BLANK_LINE


def _record_id(*key_parts: object) -> str:
    """Return a deterministic id, so a task writing a revisit can derive its response's id."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _target_uri(url: str | None) -> str:
    return quote(url, safe=_URL_SAFE_CHARS) if url else "about:blank"
