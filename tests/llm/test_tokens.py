"""Encoding, packing and token files: exact round trips on small made-up documents."""

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rankloom.llm import packing, range_coder, token_files, tokenizing
from rankloom.llm.jobs import tokenizer_file
from rankloom.llm.tokenizing import SPACE, read_definition, text_encoder

BYTE_BPE, WORD_BPE = "byte_bpe_50k.json", "word_bpe_49k.json"
TEXTS = ["one two three", None, "", " lead  and   gaps \n\n x ", "é ü <|endoftext|> 你好", "word " * 9000, "one two three"]
DOCS = "doc_id long, text string, start string, ids int"


def plain_ids(name, text):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize("name", [BYTE_BPE, WORD_BPE])
def test_remembered_words_give_the_ids_of_the_whole_text(name):
    encoder = text_encoder(read_definition(tokenizer_file(name)))
    tokenizer = Tokenizer.from_file(tokenizer_file(name))

    @settings(max_examples=400, deadline=None)
    @given(st.text(st.sampled_from(list(SPACE.replace("-", "")) + list("  ab'sS9.!éΣ\x1ć你")), max_size=24))
    def check(text):
        found = [ids.tolist() for ids in encoder.encode(pa.array([text, "a b.c, d", text]), 9)]
        whole, other = (tokenizer.encode(t, add_special_tokens=False).ids + [9] for t in (text, "a b.c, d"))
        assert found == [whole, other, whole]

    check()


def test_words_met_again_stay_known_when_the_table_is_full(monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_WORDS", 40)
    asked = []

    def encode_words(words):
        asked.extend(words)
        return [[len(word), ord(word[-1])] if word else [] for word in words]

    encoder = tokenizing.WordEncoder(encode_words)
    for block in range(20):
        text = "".join(f" usual{i}" for i in range(5)) + "".join(f" rare{block}x{i}" for i in range(9))
        (ids,) = encoder.encode(pa.array([text]), 7)
        assert ids.tolist() == [n for word in text.split(" ")[1:] for n in (len(word) + 1, ord(word[-1]))] + [7]
    assert asked.count(" usual3") == 1 and asked.count(" rare3x3") == 1


@pytest.mark.parametrize("n", [0, 1, 4095, 4096, 4097, 13000])
def test_coded_ids_come_back(n):
    draw = np.random.default_rng(n)
    for ids in (draw.zipf(1.2, n) % 65536, draw.integers(0, 65536, n), np.full(n, 65535), np.arange(n) % 5):
        shares = range_coder.id_shares(ids)
        blocks = range_coder.encode(ids, shares)
        assert len(blocks) == -(-n // range_coder.BLOCK_IDS)
        assert np.array_equal(range_coder.decode(blocks, n, shares), ids)
        if blocks:
            last = n - (len(blocks) - 1) * range_coder.BLOCK_IDS
            assert np.array_equal(range_coder.decode(blocks[-1:], last, shares), ids[-last:])


def test_coded_words_take_less_room_than_deflated_ones():
    draw = np.random.default_rng(3)
    follower = draw.permutation(20000)
    ids = draw.zipf(1.3, 200_000) % 20000
    repeats = np.flatnonzero(draw.random(len(ids) - 1) < 0.3)
    ids[repeats + 1] = follower[ids[repeats]]
    blocks = range_coder.encode(ids, range_coder.id_shares(ids))
    deflated = [zlib.compress(part.astype("<u2").tobytes()) for part in np.split(ids, range(4096, len(ids), 4096))]
    assert sum(map(len, blocks)) < 0.9 * sum(map(len, deflated))


def test_token_files_hold_all_documents_in_order(spark, tmp_path):
    docs = spark.createDataFrame([(7 * i % 10, text, "x", 1) for i, text in enumerate(TEXTS)], DOCS).repartition(4)
    path = str(tmp_path / "files")
    token_files.write_token_files(docs, path, tokenizer_file(BYTE_BPE))
    rows = sorted(token_files.with_global_starts(token_files.read_token_files(spark, path)).collect(), key=lambda r: r["id"])
    start = 0
    for row, (doc_id, text) in zip(rows, sorted((7 * i % 10, text) for i, text in enumerate(TEXTS)), strict=True):
        ids = plain_ids(BYTE_BPE, text) + [0]
        assert (row["id"], row["start"], row["n_tokens"], row["ids"]) == (doc_id, start, len(ids), ids)
        start += len(ids)
    empty = str(tmp_path / "empty")
    token_files.write_token_files(docs.limit(0), empty, tokenizer_file(BYTE_BPE))
    assert token_files.read_token_files(spark, empty).collect() == []


def test_damaged_token_file_is_an_error():
    content = token_files.encode_group([3, None], [np.array([1, 2, 0]), np.array([0])]) + b"ENDT"
    ((doc_ids, counts, ids),) = token_files.decode_groups(content)
    assert (doc_ids, counts.tolist(), ids.tolist()) == ([3, None], [3, 1], [1, 2, 0, 0])
    for at in range(4, len(content)):
        with pytest.raises((token_files.DamagedTokenFile, zlib.error)):
            list(token_files.decode_groups(content[:at] + bytes([content[at] ^ 1]) + content[at + 1 :]))


def test_packed_sequences_are_gapless_and_hold_every_id(spark):
    rows = [(i, text, "x", 1) for i, text in enumerate(TEXTS * 3)] + [(None, "no id", "x", 1)]
    docs = spark.createDataFrame(rows, DOCS).repartition(3)
    packed = packing.pack_documents(docs, tokenizer_file(WORD_BPE), end_id=1)
    pieces = packed.collect()
    documents, sequences = {}, {}
    for p in sorted(pieces, key=lambda p: p["piece"]):
        assert p["start"] == len(documents.setdefault(p["doc_id"], []))
        assert p["length"] == len(p["ids"]) and (p["length"] == 4096 or p["ids"][-1] == 1)
        documents[p["doc_id"]] += p["ids"]
        sequences.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    assert documents == {doc_id: plain_ids(WORD_BPE, text) + [1] for doc_id, text, *_ in rows}
    for places in sequences.values():
        ends = [0] + [offset + length for offset, length in sorted(places)]
        assert [offset for offset, _ in sorted(places)] == ends[:-1] and ends[-1] <= 4096
    assert len(sequences) <= sum(map(len, documents.values())) / 4096 + 2
    sums = {(r["doc_id"], r["piece"]): r["ids_crc32"] for r in packed.drop("ids").collect()}
    assert sums == {(p["doc_id"], p["piece"]): checksum(p["ids"]) for p in pieces}
    assert packing.pack_documents(docs.limit(0), tokenizer_file(WORD_BPE), end_id=1).collect() == []


def test_packed_lengths_stay_near_the_bound():
    lengths = np.random.default_rng(1).integers(1, 1500, 4000)
    bins, offsets = packing.pack_lengths(lengths, 4096)
    fills = np.bincount(bins, lengths)
    assert fills.max() <= 4096 and len(fills) <= lengths.sum() / 4096 + 3
    assert (offsets + lengths <= 4096).all()
