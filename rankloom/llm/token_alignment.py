"""Which tokens of two tokenizers cover the same bytes of a text, by sparse matrix products."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from rankloom.llm.rows import release_memory, text_or_empty
from rankloom.llm.tokenizing import WordEncoder, ranges, read_definition, text_blocks
from rankloom.runtime import stored_copy

#: How a byte-level tokenizer cuts a text before it merges bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Stands for a word whose tokens do not give its bytes back.
UNFAITHFUL = 0xFFFFFFFF
#: Links whose id pairs are looked up together; a longer document is looked up by itself.
BLOCK_LINKS = 2_000_000
#: Bytes of text whose matrices are multiplied at once.
SPAN_BYTES = 1 << 18
#: Tokens written out at once for a checksum.
WRITTEN_AT_ONCE = 1 << 20


class Csr(NamedTuple):
    """A sparse matrix by rows: row i has the columns ``columns[ends[i]:ends[i + 1]]``, each with value 1."""

    ends: np.ndarray
    columns: np.ndarray


def tokens_by_byte(lengths: np.ndarray) -> Csr:
    """Token-byte incidence of tokens that follow each other: one row per token."""
    ends = np.concatenate([[0], np.cumsum(lengths)])
    return Csr(ends, np.arange(ends[-1]))


def transposed(matrix: Csr, n_columns: int) -> Csr:
    rows = np.repeat(np.arange(len(matrix.ends) - 1), np.diff(matrix.ends))
    if len(matrix.columns) and (np.diff(matrix.columns) < 0).any():
        rows = rows[np.argsort(matrix.columns, kind="stable")]
    return Csr(np.concatenate([[0], np.cumsum(np.bincount(matrix.columns, minlength=n_columns))]), rows)


def product(left: Csr, right: Csr) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows, columns and values of ``left @ right``, row by row (Gustavson's order).

    Each entry of a left row fetches a whole right row; equal columns of one
    result row are then added up.
    """
    starts, sizes = right.ends[left.columns], np.diff(right.ends)[left.columns]
    rows = np.repeat(np.repeat(np.arange(len(left.ends) - 1), np.diff(left.ends)), sizes)
    columns = right.columns[ranges(starts, sizes)]
    same_row = rows[1:] == rows[:-1]
    if (same_row & (columns[1:] < columns[:-1])).any():
        order = np.lexsort((columns, rows))
        rows, columns = rows[order], columns[order]
        same_row = rows[1:] == rows[:-1]
    first = np.concatenate([[0], np.flatnonzero(~(same_row & (columns[1:] == columns[:-1]))) + 1])[: len(rows)]
    return rows[first], columns[first], np.diff(np.append(first, len(rows)))


class Alignment(NamedTuple):
    """Overlap links of the tokens ``a`` and ``b`` of a text, and each token's group.

    Tokens of both sides are in one group if no place between them ends a token on both sides.
    """

    a: np.ndarray
    b: np.ndarray
    shared_bytes: np.ndarray
    ends_together: np.ndarray
    group_a: np.ndarray
    group_b: np.ndarray


def align(lengths_a: np.ndarray, lengths_b: np.ndarray) -> Alignment:
    """Align two rows of tokens that cover the same bytes, given their lengths in bytes.

    Long rows are cut where tokens of both sides end, so the matrices of only
    ``SPAN_BYTES`` are held at once.
    """
    ends_a, ends_b = np.cumsum(lengths_a), np.cumsum(lengths_b)
    common = np.intersect1d(ends_a, ends_b, assume_unique=True)
    cuts = common[np.searchsorted(common, np.arange(SPAN_BYTES, common[-1] if len(common) else 0, SPAN_BYTES))]
    found, at_a, at_b = [], 0, 0
    for cut in [*np.unique(cuts).tolist(), *common[-1:].tolist()]:
        to_a, to_b = np.searchsorted(ends_a, cut) + 1, np.searchsorted(ends_b, cut) + 1
        by_byte_a, by_byte_b = tokens_by_byte(lengths_a[at_a:to_a]), tokens_by_byte(lengths_b[at_b:to_b])
        a, b, shared = product(by_byte_a, transposed(by_byte_b, len(by_byte_b.columns)))
        found.append((a + at_a, b + at_b, shared))
        at_a, at_b = to_a, to_b
    a, b, shared = map(np.concatenate, zip(*found)) if found else (np.zeros(0, np.int64),) * 3
    together = ends_a[a] == ends_b[b]
    groups = ends_a[a[together]]
    return Alignment(a, b, shared, together, np.searchsorted(groups, ends_a), np.searchsorted(groups, ends_b))


def shared_group_links(group_a: np.ndarray, group_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of tokens ``(a, b)`` in one group, the product of both token-group incidences."""
    n = int(max(group_a.max(initial=-1), group_b.max(initial=-1))) + 1
    own_a, own_b = (Csr(np.arange(len(group) + 1), group) for group in (group_a, group_b))
    a, b, _ = product(own_a, transposed(own_b, n))
    return a, b


def byte_level_tokens(definition: str) -> dict[bytes, int]:
    """Bytes and id of each token of a byte-level BPE file.

    The file writes a byte as a printable character: itself if it is
    one, else the next one from 256 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in printable]
    byte_of = {chr(byte): byte for byte in printable} | {chr(256 + n): byte for n, byte in enumerate(others)}
    model = json.loads(definition)["model"]
    merges = [pair if isinstance(pair, list) else pair.split(" ") for pair in model["merges"]]
    if any(model["vocab"]["".join(pair)] != 256 + n for n, pair in enumerate(merges)):
        raise ValueError("the ids of the byte-level tokenizer are not in the order of its merges")
    special = {token["content"] for token in json.loads(definition)["added_tokens"]}
    return {bytes(byte_of[c] for c in token): i for token, i in model["vocab"].items() if token not in special}


class Tokenizers:
    """A byte-level BPE (a) and a SentencePiece model (b), with the bytes of each token."""

    def __init__(self, definition: str, model: bytes) -> None:
        ids = byte_level_tokens(definition)
        self.a = tiktoken.Encoding("a", pat_str=SPLIT_PATTERN, mergeable_ranks=ids, special_tokens={})
        self.b = SentencePieceProcessor(model_proto=model)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.bytes_a = [b""] * (max(ids.values()) + 1)
        for token, i in ids.items():
            self.bytes_a[i] = token
        self.bytes_b = [
            b"" if self.b.is_control(i) or self.b.is_unknown(i)
            else bytes([int(piece[3:5], 16)]) if self.b.is_byte(i)
            else piece.replace("▁", " ").encode()
            for i, piece in enumerate(pieces)
        ]
        if len(self.bytes_a) * len(self.bytes_b) > UNFAITHFUL:
            raise ValueError("a pair of token ids must fit in 32 bits")
        self.lengths_a, self.lengths_b = (np.array([len(t) for t in table]) for table in (self.bytes_a, self.bytes_b))
        self.words_a = WordEncoder(self._encode_a)
        self.words_b = WordEncoder(self._encode_b, space=" \n", marks_apart=False)
        size = max(len(self.bytes_a), len(self.bytes_b))
        #: Every id in digits after each separator: none, next group, next token, other side.
        self.written = [b"%s%d" % (mark, i) for mark in (b"", b";", b",", b"|") for i in range(size)]
        self.size = size

    def _encode_a(self, words: list[str]) -> list[list[int]]:
        return self._faithful(words, [self.a.encode_ordinary(word) for word in words], self.bytes_a)

    def _encode_b(self, words: list[str]) -> list[list[int]]:
        # The model puts a blank before every text; a line feed after it keeps that apart from the word.
        ids = [found[2:] for found in self.b.encode([f"\n{word}" for word in words], num_threads=1)]
        return self._faithful(words, ids, self.bytes_b)

    @staticmethod
    def _faithful(words: list[str], ids: list[list[int]], table: list[bytes]) -> list[list[int]]:
        spelled = (b"".join(map(table.__getitem__, found)) == word.encode() for word, found in zip(words, ids))
        return [found if same else [UNFAITHFUL] for found, same in zip(ids, spelled)]

    def encode(self, texts: pa.StringArray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids of a blank and each text, one after the other, and where each text's ids end, for both sides.

        Texts that are empty or that a side does not give back have no ids.
        """
        spaced = pc.binary_join_element_wise("", texts, " ")
        sides = [encoder.encode_block(spaced) for encoder in (self.words_a, self.words_b)]
        left_out = pc.equal(texts, "").to_numpy(zero_copy_only=False)
        for ids, ends in sides:
            left_out[np.searchsorted(ends, np.flatnonzero(ids == UNFAITHFUL), "right")] = True
        sizes = [np.diff(ends, prepend=0) for _, ends in sides]
        return [
            (ids[np.repeat(~left_out, size)], np.cumsum(np.where(left_out, 0, size)))
            for (ids, _), size in zip(sides, sizes)
        ]

    def written_groups(self, a: np.ndarray, b: np.ndarray, found: Alignment) -> np.ndarray:
        """Where ``written`` has each id and the mark before it, as in ``a1,a2|b1;a3|b2``."""
        first_a, first_b = (np.diff(group, prepend=-1) > 0 for group in (found.group_a, found.group_b))
        before_b = np.searchsorted(found.group_b, found.group_a)
        before_a = np.searchsorted(found.group_a, found.group_b, "right")
        codes = np.empty(len(a) + len(b), np.int64)
        codes[np.arange(len(a)) + before_b] = a + self.size * np.where(first_a, 1, 2)
        codes[np.arange(len(b)) + before_a] = b + self.size * np.where(first_b, 3, 2)
        return codes

    def checksum(self, codes: np.ndarray) -> str:
        """SHA-256 of one text's written groups; empty without tokens."""
        if not len(codes):
            return ""
        codes[0] -= self.size  # nothing stands before the first group
        found = hashlib.sha256()
        for start in range(0, len(codes), WRITTEN_AT_ONCE):
            some = codes[start : start + WRITTEN_AT_ONCE].tolist()
            found.update(b"".join(map(self.written.__getitem__, some)))
        return found.hexdigest()


@lru_cache(maxsize=1)
def tokenizers_of(definition: str, model: bytes) -> Tokenizers:
    """One pair per worker process, so that later tasks know the words of earlier ones."""
    return Tokenizers(definition, model)


def align_partition(batches: Iterable[pa.RecordBatch], definition: str, model: bytes) -> Iterator[pa.RecordBatch]:
    both = tokenizers_of(definition, model)
    block, links_in_block = TaskContext.get().partitionId() << 36, 0
    for batch in batches:
        ids, at = batch.column("id"), 0
        for texts in text_blocks(batch.column("text")):
            (a, ends_a), (b, ends_b) = both.encode(texts)
            found = align(both.lengths_a[a], both.lengths_b[b])
            codes = both.written_groups(a, b, found)
            linked = found.a[found.ends_together]
            pairs = a[linked].astype(np.int64) * len(both.bytes_b) + b[found.b[found.ends_together]]
            # Every text ends a group, so a text's links are those whose tokens it has.
            ends = np.searchsorted(linked, ends_a)
            rows = []
            for start, end, first, last in zip([0, *ends], ends, [0, *(ends_a + ends_b)], ends_a + ends_b):
                if links_in_block and links_in_block + end - start > BLOCK_LINKS:
                    block, links_in_block = block + 1, 0
                links_in_block += end - start
                rows.append((block, both.checksum(codes[first:last]), pairs[start:end].astype("<u4").tobytes()))
            blocks, checksums, links = (pa.array(column) for column in zip(*rows))
            counts = [pa.array(np.diff(n, prepend=0).astype(np.int64)) for n in (ends_a, ends_b, ends)]
            yield pa.RecordBatch.from_arrays(
                [ids.slice(at, len(texts)), blocks, *counts, checksums, links],
                ["id", "block", "n_a", "n_b", "n_groups", "groups_sha256", "links"],
            )
            at += len(texts)
        release_memory()


def count_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many links of each block have each pair of ids; a block's rows follow each other."""
    waiting: list[bytes] = []
    current = None

    def counted() -> pa.RecordBatch:
        pairs, n = np.unique(np.frombuffer(b"".join(waiting), "<u4"), return_counts=True)
        return pa.RecordBatch.from_pydict({
            "block": pa.array(np.full(len(pairs), current, np.int64)), "pair": pa.array(pairs.astype(np.int64)),
            "n": pa.array(n.astype(np.int64)),
        })

    for batch in batches:
        for block, links in zip(batch.column("block").to_pylist(), batch.column("links").to_pylist()):
            if block != current and waiting:
                yield counted()
                waiting = []
            current = block
            waiting.append(links)
    if waiting:
        yield counted()


def sum_links(documents: pa.Table, counts: pa.Table) -> pa.Table:
    """Give the documents of a block the number of their links, of best ones, and the sum of the links' counts."""
    counts = counts.sort_by("pair")
    pairs, totals, best = (counts.column(name).to_numpy() for name in ("pair", "total", "best"))
    links = documents.column("links").to_pylist()
    at = np.searchsorted(pairs, np.frombuffer(b"".join(links), "<u4"))
    ends = np.cumsum([len(found) // 4 for found in links])

    def per_document(values: np.ndarray) -> pa.Array:
        sums = np.concatenate([[0], np.cumsum(values[at], dtype=np.int64)])[ends]
        return pa.array(np.diff(sums, prepend=0))

    columns = {name: documents.column(name) for name in ("id", "n_a", "n_b", "n_groups")}
    columns["n_links"] = pa.array(np.diff(ends, prepend=0).astype(np.int64))
    columns["n_best"], columns["count_sum"] = per_document(best), per_document(totals)
    return pa.table(columns | {"groups_sha256": documents.column("groups_sha256")})


def align_tokenizers(
    docs: DataFrame, byte_level_path: str, piece_model_path: str, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Align the tokens that two tokenizers make of every whole text, and count linked ids over all of them.

    Returns, one row per input row: ``id_column``; ``n_a`` and ``n_b``, the
    tokens of the byte-level BPE and of the SentencePiece model; ``n_groups``, the
    stretches between places where tokens of both end; ``n_links``, the pairs of
    tokens that end together; ``n_best``, those links whose pair of ids is the most
    frequent of all with that second id; ``count_sum``, how many links of all texts
    have the pair, added up over the text's links; and ``groups_sha256``.

    Both sides read a blank and the text; marker strings are ordinary text.  A text
    that is null or empty, or that a tokenizer does not give back byte for byte,
    has no tokens: zeros and an empty checksum.  Repeated rows and null ids count
    like others, other columns are ignored, an empty table gives an empty result.

    The links of a few million tokens form a block.  Each block looks up its own
    distinct pairs, so neither links nor the table of pairs meet in one place.
    """
    with open(piece_model_path, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast((read_definition(byte_level_path), file.read()))
    id_type = docs.schema[id_column].dataType.simpleString()
    aligned = stored_copy(
        docs.select(F.col(id_column).alias("id"), text_or_empty(text_column).alias("text")).mapInArrow(
            lambda batches: align_partition(batches, *shared.value),
            f"id {id_type}, block long, n_a long, n_b long, n_groups long, groups_sha256 string, links binary",
        ),
        "aligned-tokens",
    )
    pairs = stored_copy(
        aligned.select("block", "links").mapInArrow(count_pairs, "block long, pair long, n long"), "linked-pairs"
    )
    size_b = SentencePieceProcessor(model_file=piece_model_path).get_piece_size()
    totals = stored_copy(pairs.groupBy("pair").agg(F.sum("n").alias("total")), "pair-totals")
    id_b = (F.col("pair") % size_b).alias("id_b")
    highest = totals.groupBy(id_b).agg(F.max("total").alias("highest"))
    ranked = totals.select("*", id_b).join(highest, "id_b").select(
        "pair", "total", (F.col("total") == F.col("highest")).cast("long").alias("best")
    )
    # A block may be counted in several parts; one row per pair is enough to look it up.
    wanted = pairs.select("block", "pair").distinct().join(ranked, "pair")
    fields = "n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    summed = aligned.groupBy("block").cogroup(wanted.groupBy("block")).applyInArrow(sum_links, f"id {id_type}, {fields}")
    return summed.withColumnRenamed("id", id_column)
