"""Packing tokenised documents into training sequences by the sum-of-squares rule."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankloom.llm.rows import release_memory, small_side, text_or_empty
from rankloom.llm.tokenizing import read_definition, text_encoder
from rankloom.runtime import stored_copy

SEQUENCE_LENGTH = 4096
#: Token ids a task holds at once; it packs them, writes them and goes on.
WINDOW_IDS = 8_000_000
#: Partly filled sequences that one task joins in the last step.
MERGED_TOGETHER = 50_000


def pack_lengths(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Place items, longest first, into bins; return each item's bin and its offset there.

    Each item goes where the sum over all gaps of the squared number of open
    bins with that gap becomes smallest, a new bin included.
    """
    bins = np.empty(len(lengths), np.int64)
    offsets = np.empty(len(lengths), np.int64)
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    squares = np.zeros(capacity + 1, np.int64)  # open bins per gap; full bins count as none
    n_bins = 0
    for item in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[item])
        had, get = squares[size:], squares[: capacity + 1 - size]
        change = 2 * (get - had) + 2
        change[0] = 1 - 2 * had[0]  # the bin becomes full
        change[had == 0] = np.iinfo(np.int64).max
        best = int(change.argmin())
        new = 2 * squares[capacity - size] + 1 if size < capacity else 0
        if had[best] == 0 or new < change[best]:
            gap, chosen = capacity, n_bins
            n_bins += 1
        else:
            gap = size + best
            chosen = open_bins[gap].pop()
            squares[gap] -= 1
        bins[item], offsets[item] = chosen, capacity - gap
        if gap > size:
            open_bins[gap - size].append(chosen)
            squares[gap - size] += 1
    return bins, offsets


class _Window:
    """Pieces of documents waiting to be packed together."""

    def __init__(self) -> None:
        self.doc_ids: list = []
        self.pieces: list[int] = []
        self.starts: list[int] = []
        self.ids: list[np.ndarray] = []
        self.size = 0

    def add(self, doc_id: object, ids: np.ndarray, capacity: int) -> None:
        for piece, start in enumerate(range(0, len(ids), capacity)):
            self.doc_ids.append(doc_id)
            self.pieces.append(piece)
            self.starts.append(start)
            self.ids.append(ids[start : start + capacity])
        self.size += len(ids)

    def packed(self, capacity: int, first_bin: int, id_type: pa.DataType, with_ids: bool) -> pa.RecordBatch:
        lengths = np.array([len(ids) for ids in self.ids], np.int64)
        bins, offsets = pack_lengths(lengths, capacity)
        columns = {
            "id": pa.array(self.doc_ids, id_type),
            "piece": pa.array(self.pieces, pa.int32()),
            "start": pa.array(self.starts, pa.int64()),
            "length": pa.array(lengths),
            "bin": pa.array(first_bin + bins),
            "place": pa.array(offsets),
            "ids_crc32": pa.array([crc32(ids.tobytes()) for ids in self.ids], pa.int64()),
        }
        if with_ids:
            ends = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
            columns["ids"] = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(self.ids).view(np.int32)))
        return pa.RecordBatch.from_pydict(columns)


def pack_partition(
    batches: Iterable[pa.RecordBatch], definition: str, end_id: int, capacity: int, with_ids: bool
) -> Iterator[pa.RecordBatch]:
    encoder = text_encoder(definition)
    next_bin = TaskContext.get().partitionId() << 36
    window = _Window()
    for batch in batches:
        id_type = batch.schema.field("id").type
        for doc_id, ids in zip(batch.column("id").to_pylist(), encoder.encode(batch.column("text"), end_id)):
            window.add(doc_id, ids, capacity)
            if window.size >= WINDOW_IDS:
                yield window.packed(capacity, next_bin, id_type, with_ids)
                next_bin += len(window.ids)
                window = _Window()
    if window.size:
        yield window.packed(capacity, next_bin, id_type, with_ids)
    del window
    release_memory()


def merge_fills(frames: Iterable[pd.DataFrame], capacity: int) -> Iterator[pd.DataFrame]:
    """Pack partly filled sequences as if each were one item; say where each goes."""
    fills = pd.concat([pd.DataFrame({"bin": [], "fill": []}, dtype="int64"), *frames], ignore_index=True)
    bins, shifts = pack_lengths(fills["fill"].to_numpy(), capacity)
    first = pd.Series(fills["bin"].to_numpy()).groupby(bins).transform("min")
    yield pd.DataFrame({"bin": fills["bin"], "new_bin": first, "shift": shifts})


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
    sequence_length: int = SEQUENCE_LENGTH,
    with_ids: bool = True,
) -> DataFrame:
    """Pack all documents into sequences of at most ``sequence_length`` tokens.

    Returns ``id_column, piece, start, length, sequence_id, offset, ids_crc32,
    ids``, one row per piece, with the checksum of its ids as little-endian
    unsigned 32-bit integers; without ``with_ids`` the ids are left out.  A document is its token ids and ``end_id``; a null text
    counts as empty, so it has that one token.  Only documents longer than a
    sequence are cut, into full pieces and a last one that may be shorter.
    Pieces fill a sequence without gaps from offset 0.  Rows with a null or
    repeated id are packed like any other, other columns are ignored, and an
    empty table gives an empty result.

    Each task packs its own documents, longest first.  What then is left
    partly filled is packed once more as whole units, so the number of
    sequences stays close to the number of tokens divided by the length.
    """
    spark = docs.sparkSession
    ids = ["ids"] if with_ids else []
    shared = spark.sparkContext.broadcast(read_definition(tokenizer_path))
    id_type = docs.schema[id_column].dataType.simpleString()
    packed = stored_copy(
        docs.select(F.col(id_column).alias("id"), text_or_empty(text_column).alias("text")).mapInArrow(
            lambda batches: pack_partition(batches, shared.value, end_id, sequence_length, with_ids),
            f"id {id_type}, piece int, start long, length long, bin long, place long, ids_crc32 long"
            + (", ids array<int>" if with_ids else ""),
        ),
        "packed-pieces",
    )
    fills = stored_copy(packed.groupBy("bin").agg(F.sum("length").alias("fill")), "sequence-fills")
    smallest = fills.agg(F.min("fill")).first()[0] or 0
    loose = fills.filter(F.col("fill") <= sequence_length - smallest)
    tasks = loose.count() // MERGED_TOGETHER + 1
    moves = stored_copy(
        loose.repartition(tasks, "bin").mapInPandas(
            lambda frames: merge_fills(frames, sequence_length), "bin long, new_bin long, shift long"
        ),
        "sequence-moves",
    )
    return packed.join(small_side(moves), "bin", "left").select(
        F.col("id").alias(id_column),
        "piece",
        "start",
        "length",
        F.coalesce("new_bin", "bin").alias("sequence_id"),
        (F.col("place") + F.coalesce("shift", F.lit(0))).alias("offset"),
        "ids_crc32",
        *ids,
    )
