"""WARC records (ISO 28500) and their framing in Zstandard archives.

An archive may begin with a skippable frame containing a raw or compressed dictionary. Each record is then stored as
one Zstandard frame, so a reader can seek to any record. Other skippable frames contain no records.
"""

import base64
import hashlib
import io
import re
import struct
from collections.abc import Iterator, Mapping, Sequence

import zstandard

DICTIONARY_MAGIC = struct.pack("<I", 0x184D2A5D)
SKIPPABLE_MAGICS = {struct.pack("<I", 0x184D2A50 + variant) for variant in range(16)}
DICTIONARY_BYTES = 2**16
RLE_BLOCK_TYPE = 1
BLANK_LINE = b"\r\n\r\n"
VERSIONS = ("WARC/1.0", "WARC/1.1")
# Fields that the standard requires for every record, plus those required for specific record types.
REQUIRED_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
REQUIRED_BY_TYPE = {
    "request": ("warc-target-uri",),
    "resource": ("warc-target-uri",),
    "response": ("warc-target-uri",),
    "revisit": ("warc-target-uri", "warc-profile"),
}


def sha1_base32(data: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest conventionally used in WARC archives."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialise a record, omitting fields that are None and adding the block's length and digest."""
    fields = {
        **fields,
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": len(block),
    }
    lines = [
        VERSIONS[-1],
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + BLANK_LINE + block + BLANK_LINE


def parse_record(record: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """Parse a record into its WARC fields, HTTP headers (empty if not HTTP) and payload. Names are lowercased.

    Raises:
        ValueError: If the version, a required field, the length or a digest is invalid.
    """
    header, _, body = record.partition(BLANK_LINE)
    version, lines = _unfold_header_lines(header)
    if version not in VERSIONS:
        raise ValueError("the record does not begin with a known WARC version")
    if not all(re.match(r"[!-9;-~]+:", line) for line in lines):
        raise ValueError("a header line is malformed")
    fields = _parse_headers(lines)
    for name in (*REQUIRED_FIELDS, *REQUIRED_BY_TYPE.get(fields.get("warc-type"), ())):
        if not fields.get(name):
            raise ValueError(f"the field {name} is missing")
    block = body.removesuffix(BLANK_LINE)
    if len(block) == len(body) or parse_int64(fields["content-length"]) != len(block):
        raise ValueError("the block does not have the declared length")
    _check_digest(fields, "warc-block-digest", block)
    headers, payload = {}, block
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = block.partition(BLANK_LINE)
        headers = _parse_headers(_unfold_header_lines(http_header)[1])
    if fields["warc-type"] != "revisit" and "warc-truncated" not in fields:
        _check_digest(fields, "warc-payload-digest", payload)
    return fields, headers, payload


def parse_int64(text: str | None) -> int | None:
    """Parse a field value as a signed 64-bit integer, returning None if it is invalid."""
    return (
        int(text)
        if text
        and re.fullmatch(r"-?[0-9]{1,19}", text)
        and -(2**63) <= int(text) < 2**63
        else None
    )


def init_archive_compression(
    samples: Sequence[bytes], level: int
) -> tuple[bytes, zstandard.ZstdCompressor]:
    """Train a dictionary on sample records and return the archive's dictionary frame and record compressor.

    The frame is empty if there are too few samples to train a dictionary.
    """
    try:
        dictionary = zstandard.train_dictionary(
            DICTIONARY_BYTES, list(samples), k=1024, d=8, level=level
        )
    except zstandard.ZstdError:
        return b"", zstandard.ZstdCompressor(level, write_checksum=True)
    compressed = zstandard.compress(dictionary.as_bytes())
    frame = DICTIONARY_MAGIC + struct.pack("<I", len(compressed)) + compressed
    return frame, zstandard.ZstdCompressor(level, dictionary, write_checksum=True)


def read_frames(
    stream: io.BufferedReader, max_bytes: int
) -> Iterator[tuple[int, bytes | ValueError]]:
    """Yield each record frame's offset with its decompressed contents, or with an error if it is unreadable.

    Reading continues after a frame fails to decompress, but stops if the framing or the dictionary is corrupt.
    """
    decompressor = zstandard.ZstdDecompressor()
    while stream.peek(1):
        offset = stream.tell()
        try:
            magic = _take(stream, 4)
            if magic in SKIPPABLE_MAGICS:
                content = _take(
                    stream,
                    _check_size_limit(
                        int.from_bytes(_take(stream, 4), "little"), max_bytes
                    ),
                )
                if magic == DICTIONARY_MAGIC and offset == 0:
                    if content.startswith(zstandard.FRAME_HEADER):
                        content = _decompress(decompressor, content, max_bytes)
                    decompressor = zstandard.ZstdDecompressor(
                        zstandard.ZstdCompressionDict(content)
                    )
                continue
            frame = _read_frame_remainder(stream, magic, max_bytes)
        except (ValueError, zstandard.ZstdError) as error:
            yield offset, ValueError(f"{error}; the rest of the archive is unreadable")
            return
        try:
            yield offset, _decompress(decompressor, frame, max_bytes)
        except (ValueError, zstandard.ZstdError) as error:
            yield offset, ValueError(str(error))


def _read_frame_remainder(
    stream: io.BufferedReader, magic: bytes, max_bytes: int
) -> bytes:
    """Read to the end of a frame by following its block headers (RFC 8878), without decompressing it."""
    if magic != zstandard.FRAME_HEADER:
        raise ValueError("no Zstandard frame begins here")
    frame = bytearray(magic + _take(stream, 1))
    has_checksum, is_last = frame[4] & 0b100, False
    frame += _take(stream, zstandard.frame_header_size(bytes(frame)) - len(frame))
    while not is_last:
        frame += _take(stream, 3)
        header = int.from_bytes(frame[-3:], "little")
        is_last = header & 1
        block_type = header >> 1 & 0b11
        block_size = header >> 3
        frame += _take(stream, 1 if block_type == RLE_BLOCK_TYPE else block_size)
        _check_size_limit(len(frame), max_bytes)
    return bytes(frame + _take(stream, 4 if has_checksum else 0))


def _decompress(
    decompressor: zstandard.ZstdDecompressor, frame: bytes, max_bytes: int
) -> bytes:
    _check_size_limit(zstandard.frame_content_size(frame), max_bytes)
    return decompressor.decompress(frame, max_output_size=max_bytes)


def _check_size_limit(size: int, max_bytes: int) -> int:
    if size > max_bytes:
        raise ValueError(f"the frame exceeds {max_bytes} bytes")
    return size


def _take(stream: io.BufferedReader, size: int) -> bytes:
    data = stream.read(size)
    if len(data) < size:
        raise ValueError("the archive ends inside a frame")
    return data


def _unfold_header_lines(header: bytes) -> tuple[str, list[str]]:
    """Split a header into its start line and field lines, unfolding continuation lines."""
    start_line, *field_lines = re.sub(
        r"\r\n[ \t]+", " ", header.decode(errors="replace")
    ).split("\r\n")
    return start_line, field_lines


def _parse_headers(lines: Sequence[str]) -> dict[str, str]:
    return {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }


def _check_digest(fields: Mapping[str, str], name: str, data: bytes) -> None:
    algorithm, _, expected = fields.get(name, "").lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, data).digest()
        if (
            expected != digest.hex()
            and expected.rstrip("=")
            != base64.b32encode(digest).decode().rstrip("=").lower()
        ):
            raise ValueError(f"the field {name} does not match the record")
