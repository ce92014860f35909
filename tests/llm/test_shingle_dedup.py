"""Groups of similar documents against a comparison of all pairs."""

import random

import pytest

from rankloom.llm import shingle_dedup
from rankloom.llm.shingle_dedup import similar_documents


def shingles(text):
    words = (text or "").encode().lower().split()
    return {b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()


def brute(rows):
    sets = [(i, shingles(text)) for i, text in rows]
    group = list(range(len(rows)))
    for a, (_, one) in enumerate(sets):
        for b, (_, two) in enumerate(sets[:a]):
            if one and two and 100 * len(one & two) >= 80 * len(one | two) and group[a] != group[b]:
                group = [group[a] if g == group[b] else g for g in group]
    found = []
    for (i, own), g in zip(sets, group):
        ids = [j for (j, _), h in zip(sets, group) if g == h and j is not None]
        component = min(ids, default=None)
        found.append((i, len(own), component, i is not None and i == component))
    return sorted(found, key=repr)


def result(spark, rows, parts=5):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, name string, shard int")
    return sorted(map(tuple, similar_documents(docs.repartition(parts)).collect()), key=repr)


def made_up_documents(seed, groups=25):
    """Originals, chains of edited copies, exact copies, and a passage that most documents repeat."""
    pick = random.Random(seed)
    passage = " ".join(f"shared{i}" for i in range(30))
    rows = []
    for group in range(groups):
        words = [f"w{pick.randrange(3000)}" for _ in range(pick.choice([3, 5, 12, 40, 150, 400]))]
        if pick.random() < 0.7:
            words += passage.split()
        for _ in range(pick.randrange(1, 9)):
            rows.append(" ".join(words))
            words = list(words) if pick.random() < 0.8 else words
            for _ in range(pick.choice([0, 1, 1, 3])):
                words[pick.randrange(len(words))] = f"e{pick.randrange(3000)}"
    pick.shuffle(rows)
    return list(enumerate(rows))


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_groups_match_all_pairs(spark, seed):
    rows = made_up_documents(seed)
    assert result(spark, rows) == brute(rows)


def test_crowds_are_searched_in_pieces(spark, monkeypatch):
    monkeypatch.setattr(shingle_dedup, "PIECE", 7)
    base = [f"w{i}" for i in range(60)]
    # Each copy has one word of its own: similar to the original, but not to the other copies.
    rows = [(i, " ".join(base[: i % 50 + 4] + [f"own{i}"] + base[i % 50 + 5 :])) for i in range(1, 40)]
    rows.append((77, " ".join(base)))
    want = brute(rows)
    assert {component for _, _, component, _ in want} == {1}
    assert result(spark, rows) == want


def test_odd_rows(spark):
    rows = [
        (None, "a b c d e"), (4, "A b\tc d  e"), (5, None), (6, ""), (7, " \n"), (8, "one two"), (9, "ONE two"),
        (9, "ONE two"), (3, "É b c d"), (2, "é b c d"), (None, "lonely text of some words"), (10, "word " * 50_000),
    ]
    assert result(spark, rows) == brute(rows)
    assert result(spark, []) == []
