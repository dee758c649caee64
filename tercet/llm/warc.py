"""Read and write Zstandard-compressed WARC archives of web pages."""

import io
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, count
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tercet.llm import warc_format
from tercet.llm.batches import BATCH_BYTES, limit_batch_bytes
from tercet.llm.corpus import document_key, settle, materialise_parquet
from tercet.llm.storage import resolve_uri, new_file, open_file
from tercet.operators.joins import skew_safe_join
from tercet.sources.files import Folder

ARCHIVE_SUFFIX = ".warc.zst"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
DICTIONARY_SAMPLE_BYTES = 2**20
RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "url": pa.string(),
        "page_id": pa.int64(),
        "refers_to": pa.int64(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "error": pa.string(),
    }
)


def write_archives(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    archive_bytes: int = 2**30,
    level: int = 3,
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html``; return each archive's name, record count and size.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id becomes a response, and
    the others become revisits with no payload. Deduplication shuffles digests rather than payloads, and salts hot
    digests. Each task streams its pages into archives of about ``archive_bytes``, each with its own compression
    dictionary. A ``_SUCCESS`` marker is written last, and is the only output for empty input.

    Null html becomes an empty payload, and a null or empty url becomes ``about:blank``. Characters that are invalid in
    a header are percent-encoded. A page with a null id is always a response and is never referenced by a revisit.
    Duplicate rows produce duplicate records of the same type. Other columns are ignored.

    Raises:
        FileExistsError: If ``path`` is not empty.
    """
    spark = pages.sparkSession
    if Folder(spark, path).children():
        raise FileExistsError(f"{path} is not empty")
    limit_batch_bytes(spark)
    folder = resolve_uri(spark, path)
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            _format_page_record(date, **page)
            for batch in batches
            for page in batch.to_pylist()
        )
        for archive_index in count():
            if not (
                samples := _take_until_size(
                    records, min(DICTIONARY_SAMPLE_BYTES, archive_bytes)
                )
            ):
                return
            name = f"part-{TaskContext.get().partitionId():06d}-{archive_index:04d}{ARCHIVE_SUFFIX}"
            dictionary_frame, compressor = warc_format.init_archive_compression(
                samples, level
            )
            with new_file(folder, name) as file:
                bytes_written = file.write(dictionary_frame)
                for n_records, record in enumerate(chain(samples, records), 1):
                    bytes_written += file.write(compressor.compress(record))
                    if bytes_written >= archive_bytes and n_records >= len(samples):
                        break
            yield pa.record_batch(
                {
                    "archive": [name],
                    "n_records": [n_records],
                    "n_bytes": [bytes_written],
                }
            )

    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    rows = pages.select(
        F.col("page_id").cast("long"),
        F.make_valid_utf8("url").alias("url"),
        payload.alias("payload"),
    )
    rows = rows.withColumn("key", document_key("page_id", "payload"))
    with_revisits = rows.join(
        materialise_parquet(_find_revisits(rows, min_revisit_bytes)), "key", "left"
    ).drop("key")
    # Sort deterministically so that a retried task produces the same archive boundaries.
    sorted_pages = with_revisits.sortWithinPartitions("page_id", "url", "payload")
    archives = settle(
        sorted_pages.mapInArrow(
            write_partition, "archive string, n_records long, n_bytes long"
        )
    )
    Folder(spark, path).publish_text("_SUCCESS", "")
    return archives


def read_archives(
    spark: SparkSession, path: str, strict: bool = True, max_record_bytes: int = 2**30
) -> DataFrame:
    """Recursively read all ``*.warc.zst`` files under ``path`` into a DataFrame with schema ``RECORD_SCHEMA``.

    Each task streams its archives: it loads the dictionary, decodes one frame per record, and validates the record's
    version, required fields, length and digests. A revisit has a null ``payload``; its ``payload_bytes`` and
    ``payload_digest`` describe the payload it references. ``page_id`` and ``refers_to`` are null for
    archives written by other tools.

    A record that is corrupt or exceeds ``max_record_bytes`` fails the job. If ``strict`` is False, it instead produces
    a row with only ``archive``, ``offset`` and ``error`` set.
    """

    def read_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for archive in chain.from_iterable(
            batch["path"].to_pylist() for batch in batches
        ):
            folder, _, name = archive.rpartition("/")
            with io.BufferedReader(
                open_file(quote(folder, safe=":/@"), name), 2**20
            ) as stream:
                for offset, record in warc_format.read_frames(stream, max_record_bytes):
                    row = _record_to_row(record)
                    if strict and "error" in row:
                        raise ValueError(f"{archive}, byte {offset}: {row['error']}")
                    rows.append({"archive": archive, "offset": offset, **row})
                    buffered_bytes += len(row.get("error") or record)
                    if buffered_bytes >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)

    files = spark.read.format("binaryFile").load(
        path, pathGlobFilter=f"*{ARCHIVE_SUFFIX}", recursiveFileLookup=True
    )
    return files.select("path").mapInArrow(read_files, from_arrow_schema(RECORD_SCHEMA))


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Return the ``key`` of each page that duplicates an earlier payload, with the original's id as ``refers_to``."""
    eligible = pages.where(
        F.col("page_id").isNotNull() & (F.length("payload") >= min_bytes)
    )
    digests = settle(eligible.select("key", F.sha2("payload", 256).alias("digest")))
    id_ranges = digests.groupBy("digest").agg(
        F.min("key.id").alias("refers_to"), F.max("key.id").alias("last")
    )
    duplicates = skew_safe_join(
        digests, id_ranges.where(F.col("refers_to") < F.col("last")), "digest"
    )
    return (
        duplicates.where(F.col("key.id") > F.col("refers_to"))
        .select("key", "refers_to")
        .distinct()
    )


def _take_until_size(records: Iterator[bytes], n_bytes: int) -> list[bytes]:
    """Consume records until their total size reaches ``n_bytes`` or the iterator is exhausted."""
    buffer = []
    while n_bytes > 0 and (record := next(records, None)):
        buffer.append(record)
        n_bytes -= len(record)
    return buffer


def _format_page_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    refers_to: int | None,
) -> bytes:
    digest = warc_format.sha1_base32(payload)
    is_revisit = refers_to is not None
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe=punctuation),
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        fields["WARC-Profile"] = REVISIT_PROFILE
        fields["WARC-Refers-To"] = _record_id(refers_to, digest)
        fields["WARC-Refers-To-Page-ID"] = refers_to
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    return warc_format.format_record(
        fields, http_header.encode() + (b"" if is_revisit else payload)
    )


def _record_id(page_id: int | None, digest: str) -> str:
    """Build a deterministic record id, so a revisit can derive its response's id without a lookup."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}:{digest}').urn}>"


def _record_to_row(record: bytes | ValueError) -> dict:
    if isinstance(record, ValueError):
        return {"error": str(record)}
    try:
        fields, headers, payload = warc_format.parse_record(record)
    except ValueError as error:
        return {"error": str(error)}
    if fields["warc-type"] == "revisit":
        payload = None
        size = warc_format.parse_int64(headers.get("content-length"))
        digest = fields.get("warc-payload-digest", "").partition(":")[2] or None
    else:
        size = len(payload)
        digest = warc_format.sha1_base32(payload)
    return {
        "record_id": fields["warc-record-id"],
        "record_type": fields["warc-type"],
        "url": fields.get("warc-target-uri"),
        "page_id": warc_format.parse_int64(fields.get("warc-page-id")),
        "refers_to": warc_format.parse_int64(fields.get("warc-refers-to-page-id")),
        "fields": fields,
        "payload": payload,
        "payload_bytes": size,
        "payload_digest": digest,
    }
