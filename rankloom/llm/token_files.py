"""Compressed binary files of token ids, in document order.

A file is a row of groups. A group holds whole documents:

* ``TIDS``, then four little-endian 32-bit numbers: documents, blocks, bytes of the document table, and its checksum
* the document table, deflated: ids (64-bit), a byte each that is 1 for a null id, token counts (64-bit),
  then the group's shares of the ids 0 to 65,535 (32-bit, all first bytes, then all second ones, and so on)
* for each block of up to 4096 ids: size in bytes and checksum (32-bit each), then the range-coded ids
* the end mark ``ENDT``

Every block can be decoded with the shares alone, without the other blocks of its group.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankloom.llm import range_coder
from rankloom.llm.byte_files import read_byte_files, write_byte_files
from rankloom.llm.rows import text_or_empty
from rankloom.llm.tokenizing import read_definition, text_encoder
from rankloom.runtime import stored_copy

MAGIC, END_MARK = b"TIDS", "ENDT"
HEADER = struct.Struct("<4s4I")
BLOCK_HEADER = struct.Struct("<2I")
#: Ids that a task gathers before it writes a group.
GROUP_IDS = 5_000_000
#: Groups after which a new file starts, so that no file outgrows what a reading task can hold.
GROUPS_PER_FILE = 8


class DamagedTokenFile(ValueError):
    """A checksum or mark in a token file does not fit."""


def encode_group(doc_ids: list[int | None], tokens: list[np.ndarray]) -> bytes:
    ids = np.concatenate(tokens)
    if ids.size and ids.max() > 0xFFFF:
        raise ValueError("token files hold ids below 65,536")
    shares = range_coder.id_shares(ids)
    table = zlib.compress(
        np.array([doc_id or 0 for doc_id in doc_ids], "<i8").tobytes()
        + bytes(doc_id is None for doc_id in doc_ids)
        + np.array([len(t) for t in tokens], "<i8").tobytes()
        + shares.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(),
        1,
    )
    blocks = range_coder.encode(ids, shares)
    parts = [HEADER.pack(MAGIC, len(doc_ids), len(blocks), len(table), zlib.crc32(table)), table]
    for block in blocks:
        parts += [BLOCK_HEADER.pack(len(block), zlib.crc32(block)), block]
    return b"".join(parts)


def decode_groups(content: bytes) -> Iterator[tuple[list[int | None], np.ndarray, np.ndarray]]:
    """Document ids, token counts and all token ids of each group of a file."""
    data, at = memoryview(content), 0

    def take(size: int, checksum: int | None = None) -> memoryview:
        nonlocal at
        part = data[at : at + size]
        at += size
        if len(part) != size or (checksum is not None and zlib.crc32(part) != checksum):
            raise DamagedTokenFile(f"damaged near byte {at - size}")
        return part

    while at < len(data):
        magic, n_docs, n_blocks, table_size, table_sum = HEADER.unpack(take(HEADER.size))
        if magic != MAGIC:
            raise DamagedTokenFile(f"no group at byte {at - HEADER.size}")
        table = zlib.decompress(take(table_size, table_sum))
        if len(table) != 17 * n_docs + 4 * range_coder.IDS:
            raise DamagedTokenFile("the document table does not fit its header")
        doc_ids = np.frombuffer(table, "<i8", n_docs).tolist()
        missing = table[8 * n_docs : 9 * n_docs]
        counts = np.frombuffer(table, "<i8", n_docs, 9 * n_docs)
        shares = np.frombuffer(table, np.uint8, -1, 17 * n_docs).reshape(4, -1).T.copy().view("<u4").ravel()
        blocks = [take(*BLOCK_HEADER.unpack(take(BLOCK_HEADER.size))) for _ in range(n_blocks)]
        if take(len(END_MARK)) != END_MARK.encode():
            raise DamagedTokenFile(f"no end mark at byte {at - len(END_MARK)}")
        ids = range_coder.decode(blocks, int(counts.sum()), shares)
        yield [None if gone else doc_id for doc_id, gone in zip(doc_ids, missing)], counts, ids


def encode_partition(batches: Iterable[pa.RecordBatch], definition: str, end_id: int) -> Iterator[pa.RecordBatch]:
    encoder = text_encoder(definition)
    doc_ids: list[int | None] = []
    tokens: list[np.ndarray] = []
    size = 0

    def group() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([encode_group(doc_ids, tokens)], pa.binary())], ["data"])

    for batch in batches:
        for doc_id, ids in zip(batch.column("id").to_pylist(), encoder.encode(batch.column("text"), end_id)):
            doc_ids.append(doc_id)
            tokens.append(ids)
            size += len(ids)
            if size >= GROUP_IDS:
                yield group()
                doc_ids, tokens, size = [], [], 0
    if doc_ids:
        yield group()


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Write the token ids of all documents to the new folder ``path``, by ascending id.

    Each whole text is encoded and followed by ``end_id``.  A null text counts
    as empty, null ids come first, rows of equal id follow each other in an order
    set by their texts, other columns are ignored.  Ids must be integers.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_definition(tokenizer_path))
    ordered = (
        docs.select(F.col(id_column).cast("long").alias("id"), text_or_empty(text_column).alias("text"))
        .withColumn("mark", F.xxhash64("text"))
        .repartitionByRange("id", "mark")
        .sortWithinPartitions("id", "mark", "text")
        .drop("mark")
    )
    groups = ordered.mapInArrow(lambda batches: encode_partition(batches, shared.value, end_id), "data binary")
    write_byte_files(groups, path, END_MARK, GROUPS_PER_FILE)


def documents_of(batches: Iterable[pa.RecordBatch], with_ids: bool) -> Iterator[pa.RecordBatch]:
    """Decode files; one row per document with its place in the file."""
    for batch in batches:
        for path, content in zip(batch.column("path"), batch.column("content")):
            start = 0
            for doc_ids, counts, ids in decode_groups(content.as_py()):
                ends = np.cumsum(counts)
                coded = memoryview(ids.astype("<u4")).cast("B")
                sums = [zlib.crc32(coded[4 * (end - n) : 4 * end]) for end, n in zip(ends.tolist(), counts.tolist())]
                columns = {
                    "path": pa.array([path.as_py()] * len(doc_ids), pa.string()),
                    "id": pa.array(doc_ids, pa.int64()),
                    "start": pa.array(start + ends - counts),
                    "n_tokens": pa.array(counts),
                    "ids_crc32": pa.array(sums, pa.int64()),
                }
                if with_ids:
                    places = np.concatenate([[0], ends]).astype(np.int32)
                    columns["ids"] = pa.ListArray.from_arrays(pa.array(places), pa.array(ids.astype(np.int32)))
                yield pa.RecordBatch.from_pydict(columns)
                start += int(counts.sum())


def read_token_files(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """The documents of a folder of token files: ``path, id, start, n_tokens, ids_crc32, ids``.

    Starts count within a file; the checksum is that of the ids as
    little-endian unsigned 32-bit integers.  Files are decoded whole in any
    case; without ``with_ids`` the ids themselves are left out.
    """
    fields = "path string, id long, start long, n_tokens long, ids_crc32 long"
    return read_byte_files(spark, path).mapInArrow(
        lambda batches: documents_of(batches, with_ids), f"{fields}, ids array<int>" if with_ids else fields
    )


def with_global_starts(documents: DataFrame) -> DataFrame:
    """Count ``start`` over all files in name order and drop ``path``; only one row per file is gathered."""
    documents = stored_copy(documents, "token-documents")
    sizes = documents.groupBy("path").agg(F.sum("n_tokens").alias("size"))
    before = F.sum("size").over(Window.orderBy("path")) - F.col("size")
    return (
        documents.join(sizes.select("path", before.alias("before")), "path")
        .withColumn("start", F.col("start") + F.col("before"))
        .drop("path", "before")
    )
