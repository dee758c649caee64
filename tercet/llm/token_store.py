"""Store token ids in entropy-coded files whose blocks can be decoded in parallel.

A store is a folder of ``.rans`` files plus an ``index`` table with one row per block. Each file starts with ``MAGIC``,
followed by sections that consist of a tag, the body's length and CRC-32, and the body. All numbers are little-endian.

- ``T``: a frequency table, computed over all ids in the blocks that follow it and shared by those blocks.
- ``B``: a block of whole documents, containing the document and lane counts, one ``DOCUMENT_DTYPE`` entry per
  document, the lane states (the checkpoint that decoding starts from) and the encoded words.
"""

import struct
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tercet.llm.batches import limit_batch_bytes, lengths_to_offsets
from tercet.llm.bpe import make_tokenizers_encoder
from tercet.llm.byte_level import Vocabulary
from tercet.llm.corpus import to_valid_utf8, settle
from tercet.llm.rans import FrequencyTable, decode_block, encode_block
from tercet.llm.storage import resolve_uri, new_file, open_file
from tercet.sources.tables import open_table, publish

MAGIC = b"RANSIDS1"
SECTION_HEADER_FORMAT = "<cQI"
BLOCK_HEADER_FORMAT = "<II"
DOCUMENT_DTYPE = np.dtype(
    [
        ("doc_id", "<i8"),
        ("is_anonymous", "?"),
        ("n_tokens", "<u4"),
        ("ids_crc32", "<u4"),
    ]
)
BLOCKS_PER_TABLE = 4
BLOCKS_PER_READ_TASK = 16


def write_texts(
    docs: DataFrame,
    path: str,
    vocabulary: Vocabulary,
    end_id: int = 0,
    block_tokens: int = 2**20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each text in full with the ``tokenizers`` library, write the token ids and return the block index.

    Texts are range-partitioned by ``id_col`` in a single shuffle, and each task encodes and writes its partition as a
    stream. The index is committed last, so an interrupted write leaves any existing store at ``path`` unchanged.

    Documents are stored in ascending id order, each followed by ``end_id``; a null or empty text is stored as just
    ``end_id``. Null ids sort first, and rows with duplicate ids are all stored, ordered by text. Documents are never
    split: a block ends with the document that brings it to about ``block_tokens``, regardless of its length. Empty
    input produces a store with no blocks. Other columns are ignored.
    """
    rows = docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        to_valid_utf8(text_col).alias("content"),
    )
    return _write_store(
        rows, path, lambda: make_tokenizers_encoder(vocabulary), end_id, block_tokens
    )


def write_ids(
    docs: DataFrame,
    path: str,
    end_id: int = 0,
    block_tokens: int = 2**20,
    id_col: str = "doc_id",
    ids_col: str = "ids",
) -> DataFrame:
    """Write pre-tokenized documents like ``write_texts``. Null arrays count as empty; null token ids are dropped."""
    ids = F.coalesce(F.array_compact(ids_col), F.array()).cast("array<int>")
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), ids.alias("content"))
    return _write_store(
        rows, path, lambda: lambda token_ids: token_ids, end_id, block_tokens
    )


def read_ids(spark: SparkSession, path: str) -> DataFrame:
    """Decode a store into ``doc_id``, ``start`` (global token offset), ``ids`` (with the end id) and ``ids_crc32``.

    Each task reads only the bytes for its range of blocks. A checksum mismatch in a stored section or a
    decoded document fails the job.
    """
    folder = resolve_uri(spark, path)
    index = open_table(spark, f"{path}/index").read()
    n_tasks = max(
        spark.sparkContext.defaultParallelism, index.count() // BLOCKS_PER_READ_TASK
    )

    def read_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = chain.from_iterable(batch.to_pylist() for batch in batches)
        for (name, table_offset), block_entries in groupby(
            entries, itemgetter("file", "table_offset")
        ):
            with open_file(folder, name) as file:
                if file.read_at(len(MAGIC), 0) != MAGIC:
                    raise ValueError(f"{name} is not a token file")
                freq_table = FrequencyTable.from_bytes(
                    _read_section(file, name, table_offset, b"T")
                )
                for entry in block_entries:
                    yield _unpack_block(
                        _read_section(file, name, entry["offset"], b"B"),
                        freq_table,
                        entry["start"],
                    )

    blocks = index.repartitionByRange(n_tasks, "start").sortWithinPartitions("start")
    return blocks.mapInArrow(
        read_blocks, "doc_id long, start long, ids array<int>, ids_crc32 long"
    )


def _write_store(
    rows: DataFrame, path: str, make_encoder: Callable, end_id: int, block_tokens: int
) -> DataFrame:
    limit_batch_bytes(rows.sparkSession)
    folder = resolve_uri(rows.sparkSession, path)
    subfolder = f"blocks-{uuid.uuid4().hex[:12]}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first := next(batches, None)) is None:
            return
        partition_id = TaskContext.get().partitionId()
        encode = make_encoder()
        name = f"{subfolder}/part-{partition_id:06d}.rans"
        encoded = (
            _append_end_token(batch["doc_id"], encode(batch["content"]), end_id)
            for batch in chain([first], batches)
        )
        with new_file(folder, name) as file:
            entries = [
                {"part": partition_id, "file": name, **entry}
                for entry in _write_file(file, encoded, block_tokens)
            ]
        yield pa.RecordBatch.from_pylist(entries)

    sorted_docs = rows.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "content"
    )
    schema = "part long, file string, table_offset long, offset long, n_docs long, n_tokens long, start long"
    blocks = settle(sorted_docs.mapInArrow(write_partition, schema))
    # The unpartitioned window is cheap because its input has only one row per task.
    partitions = blocks.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    partitions = partitions.select(
        "part",
        (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("before"),
    )
    index = (
        blocks.join(partitions, "part")
        .withColumn("start", F.col("start") + F.col("before"))
        .drop("part", "before")
    )
    return publish(index, f"{path}/index")


def _append_end_token(
    doc_ids: pa.Array, ids: pa.ListArray, end_id: int
) -> pa.RecordBatch:
    offsets = lengths_to_offsets(ids.value_lengths().to_numpy())
    flat_ids = np.insert(ids.flatten().to_numpy(), offsets[1:], end_id)
    terminated_ids = pa.ListArray.from_arrays(
        offsets + np.arange(len(offsets)), flat_ids
    )
    return pa.record_batch({"doc_id": doc_ids, "ids": terminated_ids})


def _coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_tokens: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate batches until each has at least ``min_tokens`` token ids; the last may have fewer."""
    pending = []
    for batch in batches:
        pending.append(batch)
        if (
            sum(len(pending_batch["ids"].values) for pending_batch in pending)
            >= min_tokens
        ):
            batch, pending = pa.concat_batches(pending), []
            yield batch
    if pending:
        yield pa.concat_batches(pending)


def _write_file(
    file: pa.NativeFile, batches: Iterable[pa.RecordBatch], block_tokens: int
) -> Iterator[dict]:
    """Write documents and yield one index entry per block, with ``start`` as the token offset within the file."""
    file.write(MAGIC)
    token_offset = 0
    for docs in _coalesce_batches(batches, BLOCKS_PER_TABLE * block_tokens):
        offsets = docs["ids"].offsets.to_numpy()
        dict_encoded = docs["ids"].values.dictionary_encode()
        symbols = dict_encoded.indices.to_numpy()
        freq_table = FrequencyTable.from_counts(
            dict_encoded.dictionary.to_numpy(), np.bincount(symbols)
        )
        table_offset = _write_section(file, b"T", freq_table.to_bytes())
        block_starts = np.flatnonzero(
            np.diff(offsets[:-1] // block_tokens, prepend=-1)
        ).tolist()
        for start, end in pairwise([*block_starts, len(docs)]):
            block = symbols[offsets[start] : offsets[end]]
            offset = _write_section(
                file, b"B", _pack_block(docs[start:end], block, freq_table)
            )
            block_stats = {
                "n_docs": end - start,
                "n_tokens": len(block),
                "start": token_offset,
            }
            yield {"table_offset": table_offset, "offset": offset, **block_stats}
            token_offset += len(block)


def _write_section(file: pa.NativeFile, tag: bytes, body: bytes) -> int:
    offset = file.tell()
    file.write(
        struct.pack(SECTION_HEADER_FORMAT, tag, len(body), zlib.crc32(body)) + body
    )
    return offset


def _read_section(
    file: pa.NativeFile, name: str, offset: int, expected_tag: bytes
) -> bytes:
    body_offset = offset + struct.calcsize(SECTION_HEADER_FORMAT)
    if body_offset <= file.size():
        tag, length, checksum = struct.unpack(
            SECTION_HEADER_FORMAT, file.read_at(body_offset - offset, offset)
        )
        if tag == expected_tag and body_offset + length <= file.size():
            body = file.read_at(length, body_offset)
            if zlib.crc32(body) == checksum:
                return body
    raise ValueError(f"the section at byte {offset} of {name} is damaged")


def _pack_block(
    docs: pa.RecordBatch, symbols: np.ndarray, freq_table: FrequencyTable
) -> bytes:
    entries = np.empty(len(docs), DOCUMENT_DTYPE)
    entries["doc_id"] = docs["doc_id"].fill_null(0).to_numpy()
    entries["is_anonymous"] = docs["doc_id"].is_null().to_numpy(zero_copy_only=False)
    entries["n_tokens"] = docs["ids"].value_lengths().to_numpy()
    entries["ids_crc32"] = _compute_checksums(
        docs["ids"].flatten().to_numpy(), lengths_to_offsets(entries["n_tokens"])
    )
    states, words = encode_block(symbols, freq_table)
    return (
        struct.pack(BLOCK_HEADER_FORMAT, len(entries), len(states))
        + entries.tobytes()
        + states.tobytes()
        + words.tobytes()
    )


def _unpack_block(
    body: bytes, freq_table: FrequencyTable, token_offset: int
) -> pa.RecordBatch:
    n_docs, n_lanes = struct.unpack_from(BLOCK_HEADER_FORMAT, body)
    entries = np.frombuffer(
        body, DOCUMENT_DTYPE, n_docs, struct.calcsize(BLOCK_HEADER_FORMAT)
    )
    encoded = body[struct.calcsize(BLOCK_HEADER_FORMAT) + entries.nbytes :]
    states = np.frombuffer(encoded, "<u8", n_lanes)
    words = np.frombuffer(encoded[8 * n_lanes :], "<u4")
    offsets = lengths_to_offsets(entries["n_tokens"])
    ids = decode_block(states, words, int(offsets[-1]), freq_table)
    checksums = _compute_checksums(ids, offsets)
    if (checksums != entries["ids_crc32"]).any():
        raise ValueError("a decoded document differs from its checksum")
    return pa.record_batch(
        {
            "doc_id": pa.array(
                entries["doc_id"].copy(), mask=entries["is_anonymous"].copy()
            ),
            "start": token_offset + offsets[:-1],
            "ids": pa.ListArray.from_arrays(offsets, ids),
            "ids_crc32": checksums,
        }
    )


def _compute_checksums(ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.array(
        [zlib.crc32(ids[start:end]) for start, end in pairwise(offsets.tolist())],
        np.int64,
    )
