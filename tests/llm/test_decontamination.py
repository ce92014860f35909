"""Benchmark items in documents against plain set containment."""

import random
import re

from rankloom.llm import decontamination

WORDS = [a + b for a in ("ba", "ke", "li", "mo", "nu", "ra") for b in ("ts", "rn", "sk", "ll", "x")]


def shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def test_contained_items_match_brute_force(spark):
    draw = random.Random(3)
    text = lambda n: " ".join(draw.choice(WORDS) for _ in range(n))
    items = [(i, text(n)) for i, n in enumerate([5, 6, 9, 14, 30, 60, 120, 4])] + [(8, None), (9, ""), (0, "ba x")]
    items += [items[4], (None, text(12))]
    docs = []
    for i in range(120):
        words = (draw.choice(items)[1] or "").split()
        for _ in range(draw.randrange(3)):
            if words:
                words[draw.randrange(len(words))] = "changed"
        docs.append((i, f"{text(draw.randrange(60))}. {' '.join(words).title()}, {text(draw.randrange(60))}", "x"))
    docs += [(120, None, "x"), (121, "", "x"), docs[0]]
    documents = spark.createDataFrame(docs, "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.contained_items(documents, benchmark).collect()
    expected = {}
    for doc_id, body, _ in docs:
        for item_id, item in items:
            own = shingles(item)
            if own and len(own & shingles(body)) >= 0.8 * len(own) - 1e-9:
                expected[doc_id, item_id] = round(len(own & shingles(body)) / len(own), 9)
    assert {(r["doc_id"], r["item_id"]): round(r["containment"], 9) for r in found} == expected
    assert len(found) == len(expected) > 40
    clean = decontamination.drop_contaminated(documents, benchmark)
    assert clean.columns == documents.columns
    assert {r["doc_id"] for r in clean.collect()} == {d[0] for d in docs} - {doc_id for doc_id, _ in expected}
    assert decontamination.contained_items(documents, benchmark.limit(0)).collect() == []
    assert decontamination.contained_items(documents.limit(0), benchmark).collect() == []
