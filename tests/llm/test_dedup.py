"""Exact and near duplicates against brute force on small made-up documents."""

import hashlib
from collections import Counter

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from rankloom.llm import exact_dedup, near_dedup
from rankloom.llm.exact_dedup import trim_counters
from rankloom.operators.components import connected_components

DOCS = "doc_id long, text string, lang string, keep_id string, fingerprint int"
WORDS = "river stone cloud paper light north green seven table glass"


def rows_of(texts):
    return [(i, text, "en", "other", 7) for i, text in enumerate(texts)]


TEXTS = ["a b c", "a b c", "A b c", None, "", "solo", "a b c", "é ü", "é ü", " a b c"] + [WORDS] * 30


@pytest.mark.parametrize("counters", [1, 3, 4096])
def test_exact_duplicates_match_a_plain_grouping(spark, counters):
    docs = spark.createDataFrame(rows_of(TEXTS), DOCS).repartition(3)
    found = {r["doc_id"]: r for r in exact_dedup.exact_duplicates(docs, counters=counters).collect()}
    plain = [text or "" for text in TEXTS]
    for doc_id, text in enumerate(plain):
        same = [i for i, other in enumerate(plain) if other == text]
        row = found[doc_id]
        assert (row["keep_id"], row["group_size"], row["kept"]) == (max(same), len(same), doc_id == max(same))
        assert row["text_sha256"] == hashlib.sha256(text.encode()).hexdigest()
    assert len(found) == len(plain)


def test_exact_duplicates_of_repeated_and_null_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "x"), (1, "x"), (None, "x"), (None, "y")], "doc_id long, text string")
    rows = exact_dedup.exact_duplicates(docs).collect()
    assert sorted((str(r["doc_id"]), r["group_size"]) for r in rows if r["kept"]) == [("1", 3), ("None", 1)]
    assert exact_dedup.exact_duplicates(docs.limit(0)).collect() == []
    assert sorted(map(str, exact_dedup.drop_exact_duplicates(docs).collect())) == [
        "Row(doc_id=1, text='x')", "Row(doc_id=None, text='y')",
    ]


def test_trimmed_counters_keep_every_frequent_key():
    keys = [1, 2, 1, 3, 1, 4, 1, 5, 1, 6, 2, 1] * 5
    counts = Counter()
    for key in keys:
        counts = trim_counters(counts + Counter([key]), 2)
    assert 1 in counts and len(counts) <= 2


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text).encode().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(prints, radius):
    group = list(range(len(prints)))
    for i, one in enumerate(prints):
        for j, two in enumerate(prints[:i]):
            if (one ^ two).bit_count() <= radius and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def test_fingerprints_match_the_plain_definition():
    for text in ["", " \t", "One", "one two", "É a B c\x0bd e", WORDS, (WORDS + " ") * 9000]:
        assert near_dedup.simhash(text) & (2**64 - 1) == plain_fingerprint(text)


@pytest.mark.parametrize("tree_size", [2, 2048])
def test_links_connect_the_same_fingerprints_as_all_pairs(spark, tree_size):
    draw = np.random.default_rng(5)
    centres = draw.integers(0, 2**63, 6, dtype=np.uint64)
    prints = {int(c) for c in centres} | {0, 1, 2**63, 2**64 - 1}
    for _ in range(150):
        flipped = int(centres[draw.integers(6)])
        for bit in draw.integers(0, 64, draw.integers(1, 5)):
            flipped ^= 1 << int(bit)
        prints.add(flipped)
    prints = sorted(prints)
    signed = [(p - 2**64 if p >> 63 else p,) for p in prints]
    table = spark.createDataFrame(signed, "fingerprint long")
    parts = connected_components(near_dedup.fingerprint_links(table, 3, tree_size))
    found = {r["node"]: r["component"] for r in parts.collect()}
    own = [found.get(p, p) for (p,) in signed]
    expected = plain_groups(prints, 3)
    assert len(set(zip(own, expected))) == len(set(own)) == len(set(expected))


def test_near_duplicates_group_and_drop(spark):
    near = WORDS * 40
    texts = [near, near + " end", None, "", "  ", "other words here", near]
    docs = spark.createDataFrame(rows_of(texts), DOCS)
    rows = sorted(near_dedup.near_duplicates(docs).collect(), key=lambda r: r["doc_id"])
    prints = [plain_fingerprint(text or "") for text in texts]
    assert [r["fingerprint"] for r in rows] == [f"{p:016x}" for p in prints]
    assert [r["component_id"] for r in rows] == plain_groups(prints, 3)
    kept = near_dedup.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == set(plain_groups(prints, 3))
    assert near_dedup.near_duplicates(docs.limit(0)).collect() == []


def test_groups_that_share_an_id_or_have_none_are_dropped_apart(spark):
    one, two = WORDS * 40, "quite another text about other things " * 40
    bare = " ".join(map(str, range(200)))
    assert near_dedup.simhash(bare) != near_dedup.simhash(f"{bare} 200")
    rows = [(1, one), (1, two), (2, one), (3, two), (None, bare), (None, f"{bare} 200")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in near_dedup.drop_near_duplicates(docs).collect()]
    assert len(kept) == 3 and {(1, one), (1, two)} < set(kept)


def test_components_of_a_long_chain_and_odd_links(spark):
    chain = [(i, i + 1) for i in range(40)] + [(100, 99), (100, 100), (None, 3), (200, 200)]
    links = spark.createDataFrame(chain, "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert found == {i: 0 for i in range(41)} | {99: 99, 100: 99}
    assert connected_components(links.limit(0)).collect() == []
