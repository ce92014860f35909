"""Spelling variants against a comparison of all pairs of words."""

import random
from collections import Counter

import pytest

from rankloom.llm.spelling import document_words, spelling_variants


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def brute(occurrences):
    count = {w: n for w, n in Counter(occurrences).items() if w and len(w) >= 7 and n >= 2}
    near = {w: [v for v in count if abs(len(v) - len(w)) < 2 and edits(v, w) == 1] for w in count}
    best = {w: min(vs, key=lambda v: (-count[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if count[v] >= 10 * count[w]}

    def root(word):
        return root(form[word]) if word in form else word

    return {(w, form.get(w), root(w), n, len(near[w]), count.get(form.get(w))) for w, n in count.items()}


def result(spark, occurrences):
    return {tuple(r) for r in spelling_variants(spark.createDataFrame([(w, 1) for w in occurrences], "word string, n int")).collect()}


def spoilt(pick, word):
    at = pick.randrange(len(word) + 1)
    return pick.choice([word[:at] + word[at + 1 :], word[:at] + pick.choice("aàbé") + word[at + pick.randrange(2) :]])


@pytest.mark.parametrize("seed", range(3))
def test_variants_match_all_pairs(spark, seed):
    pick = random.Random(seed)
    words = ["".join(pick.choices("abàé", k=pick.randrange(7, 15))) for _ in range(25)]
    occurrences = []
    for word in words:  # made-up misspellings of misspellings, each ten times rarer or nearly so
        for n in (pick.choice([300, 220]), pick.choice([30, 25]), 3, 2):
            occurrences += [word] * n
            word = spoilt(pick, word)
            occurrences += [spoilt(pick, word)] * 2
    want = brute(occurrences)
    assert any(form and root != form for _, form, root, *_ in want)
    assert result(spark, occurrences) == want


def test_ties_repeats_and_empty_tables(spark):
    words = ["aaaaaaa"] * 2 + ["aaaaaaaa"] * 20 + ["baaaaaa"] * 20 + ["zzzzzzzz"] + ["short"] * 9 + [None] * 4
    assert result(spark, words) == brute(words) == {
        ("aaaaaaa", "aaaaaaaa", "aaaaaaaa", 2, 2, 20), ("aaaaaaaa", None, "aaaaaaaa", 20, 1, None),
        ("baaaaaa", None, "baaaaaa", 20, 1, None),
    }
    assert result(spark, []) == set()


def test_words_of_texts(spark):
    rows = [(1, "Straßen-Ärzte ÀRBOLES señores\nWORDWORD9wordwords x", 0), (None, None, 1), (3, "", 2)]
    found = document_words(spark.createDataFrame(rows, "doc_id long, text string, word int")).collect()
    assert [tuple(r) for r in found] == [
        (1, "straßen"), (1, "Àrboles"), (1, "señores"), (1, "wordword"), (1, "wordwords"),
    ]
