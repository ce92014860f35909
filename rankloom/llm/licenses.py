"""Licence texts in documents, found with a suffix automaton of licence templates."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankloom.llm.rows import text_or_empty

#: Phrases that name a licence wherever their words stand in a row, and their labels.
BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Openings and core sentences of common public licences and notices, and their labels.
TEMPLATES = {
    "apache-2.0-notice": "licensed under the apache license version 2 0 you may not use this file except in"
    " compliance with the license you may obtain a copy of the license at",
    "bsd-conditions": "redistribution and use in source and binary forms with or without modification are permitted"
    " provided that the following conditions are met",
    "cc-by-notice": "this work is licensed under a creative commons attribution international license",
    "cc-by-nc": "licensed under cc by nc 4 0",
    "gpl-notice": "this program is free software you can redistribute it and or modify it under the terms of the gnu"
    " general public license as published by the free software foundation",
    "gpl-3-statement": "this work is licensed under the gnu general public license version 3",
    "isc-grant": "permission to use copy modify and or distribute this software for any purpose with or without fee is"
    " hereby granted",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and"
    " associated documentation files the software to deal in the software without restriction",
    "mpl-2.0-notice": "this source code form is subject to the terms of the mozilla public license v 2 0",
}
#: Shortest run of words that counts towards a template, and the share of it that must be covered.
MIN_MATCH_WORDS, MIN_COVERED = 3, 0.6
#: Most words between two chained matches.
MAX_GAP = 20
#: Bytes to words: A-Z in lower case; everything but digits, letters and non-ASCII bytes separates.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


class Span(NamedTuple):
    """A covered stretch of a text: template label, first and last word, covered share of the template."""

    label: str
    first_word: int
    last_word: int
    covered: float


class SuffixAutomaton:
    """All runs of words of several sequences; each state knows where its runs end in them."""

    def __init__(self, sequences: list[list[int]]) -> None:
        self.next: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        self.ends: list[set[tuple[int, int]]] = [set()]
        for number, sequence in enumerate(sequences):
            last = 0
            for place, word in enumerate(sequence):
                last = self._extend(last, word)
                self.ends[last].add((number, place))
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__, reverse=True):
            self.ends[self.link[state]] |= self.ends[state]
        self.ends[0] = set()

    def _state(self, length: int, edges: dict[int, int], link: int) -> int:
        self.next.append(edges)
        self.length.append(length)
        self.link.append(link)
        self.ends.append(set())
        return len(self.next) - 1

    def _split(self, state: int, word: int, target: int) -> int:
        """Give the run that ends at ``state`` and ``word`` a state apart from longer ones."""
        copy = self._state(self.length[state] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: int) -> int:
        target = self.next[last].get(word)
        if target is not None:  # another sequence begins alike
            exact = self.length[target] == self.length[last] + 1
            return target if exact else self._split(last, word, target)
        new = self._state(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            target = self.next[last][word]
            exact = self.length[target] == self.length[last] + 1
            self.link[new] = target if exact else self._split(last, word, target)
        return new

    def matches(self, words: list[int]) -> Iterator[tuple[int, int]]:
        """For each word, the state and length of the longest known run that ends there."""
        state = length = 0
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            yield state, length


class LicenseScanner:
    """Finds base phrases and covered template spans in the words of a text."""

    def __init__(self, phrases: dict[str, str], templates: dict[str, str]) -> None:
        texts = [*phrases, *templates.values()]
        self.labels = [*phrases.values(), *templates]
        self.n_phrases = len(phrases)
        self.numbers: dict[bytes, int] = {}
        runs = [[self.numbers.setdefault(w, len(self.numbers) + 1) for w in t.encode().split()] for t in texts]
        self.sizes = [len(run) for run in runs]
        self.automaton = SuffixAutomaton(runs)
        self.follows = np.zeros((len(self.numbers) + 1,) * 2, bool)
        for run in runs:
            self.follows[run[:-1], run[1:]] = True

    def scan(self, text: str) -> tuple[int, list[tuple[int, int]], list[Span]]:
        """Number of words, places ``(first word, phrase)`` of base phrases, and template spans."""
        words = text.encode().translate(WORD_BYTES).split()
        codes = np.fromiter(map(self.numbers.get, words, repeat(0)), np.int32, len(words))
        known = np.flatnonzero(self.follows[codes[:-1], codes[1:]])
        places: list[tuple[int, int]] = []
        found: list[tuple[int, int, int, int]] = []
        for run in np.split(known, np.flatnonzero(np.diff(known) > 1) + 1) if known.size else []:
            first = int(run[0])
            self._follow(codes[first : int(run[-1]) + 2].tolist(), first, places, found)
        return len(words), places, self._chain(found)

    def _follow(self, codes: list[int], first: int, places: list, found: list) -> None:
        """Read one run of known words; note phrases and the longest matches of templates."""
        steps = list(self.automaton.matches(codes))
        for at, (state, length) in enumerate(steps):
            longest = at + 1 == len(steps) or steps[at + 1][1] <= length
            for number, end in self.automaton.ends[state]:
                if number >= self.n_phrases:
                    if longest and length >= MIN_MATCH_WORDS:
                        found.append((number, first + at - length + 1, end - length + 1, length))
            while state:  # a phrase may be a shorter run that ends here
                size = self.automaton.length[state]
                for number, end in self.automaton.ends[state]:
                    whole = number < self.n_phrases and end + 1 == self.sizes[number]
                    link = self.automaton.length[self.automaton.link[state]]
                    if whole and link < self.sizes[number] <= min(size, length):
                        places.append((first + at - self.sizes[number] + 1, number))
                state = self.automaton.link[state]

    def _chain(self, found: list[tuple[int, int, int, int]]) -> list[Span]:
        """Join matches that follow each other in text and template; keep spans that cover enough of it."""
        spans = []
        open_chains: dict[int, list[int]] = {}  # template: first word, last word, template end, covered

        def close(number: int) -> None:
            first, last, _, covered = open_chains.pop(number)
            share = covered / self.sizes[number]
            if share >= MIN_COVERED:
                spans.append(Span(self.labels[number], first, last, min(share, 1.0)))

        for number, start, place, length in sorted(found, key=lambda m: (m[1], -m[3], m[0], m[2])):
            chain = open_chains.get(number)
            if chain and (start - chain[1] > MAX_GAP or (start > chain[1] and place == 0)):
                close(number)  # too far away, or the template begins again
            elif chain:
                overlap = max(0, chain[1] + 1 - start, chain[2] + 1 - place)
                if overlap >= length:
                    continue
                if place + overlap > chain[2]:
                    chain[1:] = start + length - 1, place + length - 1, chain[3] + length - overlap
                    continue
                if length <= chain[3] and start <= chain[1]:
                    continue
                close(number)
            open_chains[number] = [start, start + length - 1, place + length - 1, length]
        for number in list(open_chains):
            close(number)
        return sorted(spans, key=lambda span: (span.first_word, span.label))


@lru_cache(maxsize=1)
def license_scanner() -> LicenseScanner:
    return LicenseScanner(BASE_PHRASES, TEMPLATES)


def scan_licenses(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Find licence phrases and template texts in every whole text.

    Returns, one row per input row: ``id_column``; ``n_words``; ``n_base``,
    the places where a base phrase stands; ``first_word`` and ``last_word``,
    the smallest and largest start of these (null if none); ``base_labels``;
    ``labels``, which adds those of covered templates (both distinct, sorted,
    joined by commas); ``score``, the largest covered share of a phrase or
    template; and ``spans``, the covered template spans.  A null text counts as
    empty: no words, no labels, score 0.  Repeated rows are scanned each and
    other columns ignored.
    """
    fields = (
        "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double,"
        " spans array<struct<label: string, first_word: long, last_word: long, covered: double>>"
    )

    @F.pandas_udf(fields)
    def scanned(texts: pd.Series) -> pd.DataFrame:
        scanner, rows = license_scanner(), []
        for text in texts:
            n_words, places, spans = scanner.scan(text)
            starts = [start for start, _ in places]
            base = {scanner.labels[number] for _, number in places}
            labels = base | {span.label for span in spans}
            score = 1.0 if base else max((span.covered for span in spans), default=0.0)
            rows.append((
                n_words, len(places), min(starts, default=None), max(starts, default=None),
                ",".join(sorted(base)), ",".join(sorted(labels)), score, [span._asdict() for span in spans],
            ))
        frame = pd.DataFrame(rows, columns=[field.split()[0] for field in fields.split(", ")[:7]] + ["spans"])
        return frame.astype({"first_word": "Int64", "last_word": "Int64"})

    found = docs.select(F.col(id_column), scanned(text_or_empty(text_column)).alias("__found"))
    return found.select(id_column, "__found.*")
