"""Token alignment against plain encoding and a search over all pairs of tokens."""

import hashlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from rankloom.llm import token_alignment
from rankloom.llm.jobs import tokenizer_file
from rankloom.llm.token_alignment import Csr, align, align_tokenizers, product, shared_group_links, transposed

# Made-up texts: nulls, blanks in runs, marker strings, characters that a side changes, repeats, a long text.
TEXTS = [
    "The quick brown fox jumps.", None, "", " ", "a  b   c", " lead", "tail ", "\n\nnew\nlines\n", "tab\there",
    "<s> <|endoftext|> </s>", "one ▁ two", "é ü ½ 你好 🙂", "ofthstthor edoution", "The quick brown fox jumps.",
    "x\0y", "word and words, " * 3000, "　wide", "don't stop's",
]


def spelled(table, ids):
    return b"".join(table[i] for i in ids)


@pytest.fixture(scope="module")
def plain():
    """Ids and token bytes of both sides by the tokenizers' own libraries."""
    a = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as file:
        bytes_a = {i: token for token, i in token_alignment.byte_level_tokens(file.read()).items()}
    bytes_b = [
        bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()
        for i, p in enumerate(map(b.id_to_piece, range(b.get_piece_size())))
    ]

    def encode(text):
        ids = a.encode(f" {text}", add_special_tokens=False).ids, b.encode(text or "")
        whole = f" {text}".encode()
        same = text and spelled(bytes_a, ids[0]) == whole == spelled(bytes_b, ids[1])
        return [(i, [len(t[x]) for x in i]) for i, t in zip(ids, (bytes_a, bytes_b))] if same else [([], []), ([], [])]

    return encode


def brute(encode, texts):
    found = []
    for text in texts:
        (a, sizes_a), (b, sizes_b) = encode(text)
        ends_a, ends_b = np.cumsum(sizes_a).tolist(), np.cumsum(sizes_b).tolist()
        cuts = sorted(set(ends_a) & set(ends_b))
        groups = [
            ",".join(str(i) for i, end in zip(a, ends_a) if low < end <= high) + "|"
            + ",".join(str(i) for i, end in zip(b, ends_b) if low < end <= high)
            for low, high in zip([0, *cuts], cuts)
        ] if len(a) < 1000 else None
        place_b = dict(zip(ends_b, b))
        found.append((a, b, len(cuts), groups, [(x, place_b[end]) for x, end in zip(a, ends_a) if end in place_b]))
    count = Counter(link for *_, links in found for link in links)
    highest = {}
    for (_, y), n in count.items():
        highest[y] = max(highest.get(y, 0), n)
    return [
        (len(a), len(b), n, len(links), sum(count[x] == highest[x[1]] for x in links), sum(count[x] for x in links),
         groups and hashlib.sha256(";".join(groups).encode()).hexdigest())
        for a, b, n, groups, links in found
    ]


def run(docs):
    return align_tokenizers(docs, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))


def test_every_column_matches_plain_encoding(spark, plain, monkeypatch):
    rows = [(i, text, i) for i, text in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, links int").repartition(3)
    got = {r["doc_id"]: tuple(r)[1:] for r in run(docs).collect()}
    want = brute(plain, TEXTS)
    assert len(got) == len(TEXTS)
    for i, row in enumerate(want):
        assert got[i][:6] == row[:6], TEXTS[i]
        if row[6] is not None:
            assert got[i][6] == (row[6] if row[0] else "")
    assert want[TEXTS.index("one ▁ two")][0] == 0 < want[9][0]


def test_tables_without_tokens(spark):
    schema = "doc_id long, text string"
    assert run(spark.createDataFrame([], schema)).collect() == []
    got = run(spark.createDataFrame([(None, None), (None, None), (5, "")], schema)).collect()
    assert sorted(map(tuple, got), key=repr) == [(5, 0, 0, 0, 0, 0, 0, ""), *[(None, 0, 0, 0, 0, 0, 0, "")] * 2]


def test_blocks_are_looked_up_apart(spark, plain, monkeypatch):
    texts = ["some words here", "other words", "some words"]
    tokenizers = token_alignment.Tokenizers(
        token_alignment.read_definition(tokenizer_file("byte_bpe_50k.json")),
        open(tokenizer_file("piece_bpe_32k.model"), "rb").read(),
    )
    (a, ends_a), (b, ends_b) = tokenizers.encode(pa.array(texts))
    for i, text in enumerate(texts):
        (ids_a, _), (ids_b, _) = plain(text)
        assert np.split(a, ends_a[:-1])[i].tolist() == ids_a and np.split(b, ends_b[:-1])[i].tolist() == ids_b


@pytest.mark.parametrize("seed", range(5))
def test_products_match_dense_matrices(seed, monkeypatch):
    draw = np.random.default_rng(seed)
    dense = [draw.random(shape) < 0.3 for shape in ((7, 9), (9, 6))]

    def sparse(matrix):
        return Csr(np.concatenate([[0], np.cumsum(matrix.sum(axis=1))]), np.nonzero(matrix)[1])

    rows, columns, values = product(*map(sparse, dense))
    want = dense[0].astype(int) @ dense[1].astype(int)
    assert sorted(zip(rows, columns, values)) == [(r, c, want[r, c]) for r, c in zip(*np.nonzero(want))]
    assert np.array_equal(transposed(sparse(dense[0]), 9).columns, np.nonzero(dense[0].T)[1])

    monkeypatch.setattr(token_alignment, "SPAN_BYTES", 16)
    total = 120
    cuts = [np.unique(np.append(draw.integers(1, total, 40), total)) for _ in range(2)]
    found = align(*(np.diff(c, prepend=0) for c in cuts))
    pairs = [
        (i, j, min(cuts[0][i], cuts[1][j]) - max([0, *cuts[0]][i], [0, *cuts[1]][j]))
        for i in range(len(cuts[0])) for j in range(len(cuts[1]))
    ]
    assert list(zip(found.a, found.b, found.shared_bytes)) == [p for p in pairs if p[2] > 0]
    links = set(zip(*shared_group_links(found.group_a, found.group_b)))
    assert links == {(i, j) for i, j, _ in pairs if found.group_a[i] == found.group_b[j]}
