"""Licence phrases against a plain search, and template spans of made-up texts."""

import random
import re

from rankloom.llm import licenses

GRANT = licenses.TEMPLATES["mit-grant"]


def plain_scan(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    starts, labels = [], set()
    for phrase, label in licenses.BASE_PHRASES.items():
        run = phrase.split()
        at = [i for i in range(len(words)) if words[i : i + len(run)] == run]
        starts += at
        labels |= {label} if at else set()
    return len(words), len(starts), min(starts, default=None), max(starts, default=None), ",".join(sorted(labels))


def test_phrases_match_a_plain_search(spark):
    draw = random.Random(2)
    pieces = ["gnu", "general", "public", "license", "Apache", "LICENSE", "cc", "by", "mit", "the", "under", "4", "é"]
    texts = [draw.choice(" -\n").join(draw.choice(pieces) for _ in range(draw.randrange(40))) for _ in range(400)]
    texts += [None, "", "MIT License", "cc-by by cc cc by", GRANT, "GNU General Public License " * 50]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, labels string")
    rows = sorted(licenses.scan_licenses(docs).collect(), key=lambda r: r["doc_id"])
    assert [tuple(r)[1:6] for r in rows] == [plain_scan(text) for text in texts]
    assert all(set(filter(None, r["base_labels"].split(","))) <= set(r["labels"].split(",")) for r in rows)
    assert licenses.scan_licenses(docs.limit(0)).collect() == []


def test_automaton_matches_are_the_longest_known_runs():
    draw = random.Random(4)
    runs = [[draw.randrange(3) for _ in range(9)] for _ in range(4)]
    known = {tuple(run[i:j]) for run in runs for i in range(9) for j in range(i + 1, 10)}
    text = [draw.randrange(4) for _ in range(300)]
    automaton = licenses.SuffixAutomaton(runs)
    for at, (state, length) in enumerate(automaton.matches(text), 1):
        longest = max((n for n in range(1, 10) if n <= at and tuple(text[at - n : at]) in known), default=0)
        assert length == longest
        found = {(r, e) for r, run in enumerate(runs) for e in range(9) if length and run[max(0, e + 1 - length) : e + 1] == text[at - length : at]}
        assert automaton.ends[state] == found


def test_template_spans_survive_small_edits():
    scanner = licenses.license_scanner()
    words = GRANT.split()
    edited = " ".join(["intro", "text"] + words[:12] + ["really"] + words[13:] + ["and", "more"])
    _, _, spans = scanner.scan(edited)
    assert [(s.label, s.first_word, s.last_word) for s in spans] == [("mit-grant", 2, 1 + len(words))]
    assert 0.8 < spans[0].covered < 1
    assert scanner.scan(" ".join(words[:8]))[2] == []
    assert [s.label for s in scanner.scan(f"{GRANT} {'filler ' * 50} {GRANT}")[2]] == ["mit-grant"] * 2
