"""Text quality learned without labels: heuristic votes, their estimated accuracies, a hashed linear scorer."""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankloom.llm.rows import text_or_empty
from rankloom.runtime import stored_copy

GOOD, BAD, NO_VOTE = "+", "-", "0"
#: The labellers: each finds a fault in texts whose measure is this high.
LABELLERS = {
    "sentences": -0.01,
    "letters": -0.75,
    "symbols": 0.05,
    "capitals": 0.4,
    "exclamations": 0.15,
    "stray_marks": 0.3,
    "compressed": -0.2,
    "echoes": 0.2,
    "one_word": 0.25,
    "word_length": 25.0,
}
#: Bytes from which a text's compressed size says something, and words from which their statistics do.
MIN_COMPRESSED, MIN_WORDS = 1000, 20
SYMBOLS = np.frombuffer(b"#$%&*+/<=>@[\\]^_`{|}~", np.uint8)
#: Bytes of letters and digits, and of marks: a mark that follows no letter or digit is a stray one.
IN_WORD = np.array([c >= 128 or chr(c).isalnum() for c in range(256)])
SENTENCE_END = np.isin(np.arange(256), [ord(c) for c in ".!?"])
MARKS = np.array([33 <= c < 127 for c in range(256)]) & ~IN_WORD
#: Hash buckets of the scorer, and documents of each class it is fitted on.
BUCKETS = 1 << 11
FITTED_PER_CLASS = 1500
#: Weight of one vote among the features; all shapes together weigh one.
VOTE_WEIGHT = 0.3
#: Score from which a text is kept.
MIN_SCORE = 0.5
#: Characters hashed at once, so that memory stays bounded for very long texts.
BLOCK = 1 << 20
#: ASCII characters by shape: letters and digits become one letter of their kind, white space a blank.
SHAPES = np.array(
    [ord("A" if c.isupper() else "a" if c.islower() else "0" if c.isdigit() else " " if c.isspace() else c)
     for c in map(chr, range(128))],
    np.uint32,
)


def measure(text: str) -> dict[str, float | None]:
    """What the labellers look at, over the whole text; higher is worse, None means nothing to measure."""
    data = text.encode("utf-8", "replace")
    codes = np.frombuffer(data, np.uint8)
    counts = np.bincount(codes, minlength=256)
    capitals, small, others = int(counts[65:91].sum()), int(counts[97:123].sum()), int(counts[192:].sum())
    letters = capitals + small + others
    visible = int(counts[33:127].sum()) + others
    tokens = data.split()
    words = len(tokens)
    if not words:
        return dict.fromkeys(LABELLERS)
    ends = IN_WORD[codes[:-2]] & SENTENCE_END[codes[1:-1]] & (codes[2:] <= 32)
    return {
        "sentences": -int(ends.sum()) / words if words >= MIN_WORDS else None,
        "symbols": int(counts[SYMBOLS].sum()) / max(visible, 1),
        "capitals": capitals / letters if letters else None,
        "exclamations": int(counts[ord("!")]) / words,
        "letters": -letters / max(visible, 1) if words >= MIN_WORDS else None,
        "stray_marks": int((MARKS[codes[1:]] & ~IN_WORD[codes[:-1]]).sum()) / words,
        "compressed": -len(zlib.compress(data, 1)) / len(data) if len(data) >= MIN_COMPRESSED else None,
        "echoes": sum(map(eq, tokens, islice(tokens, 1, None))) / words,
        "one_word": max(Counter(tokens).values()) / words if words >= MIN_WORDS else None,
        "word_length": visible / words,
    }


def votes(text: str) -> str:
    """One character per labeller: good, bad or no vote."""
    cast = []
    measures = measure(text)
    return "".join(
        NO_VOTE if measures[name] is None else BAD if measures[name] >= limit else GOOD
        for name, limit in LABELLERS.items()
    )


def estimate_posteriors(patterns: dict[str, int], rounds: int = 100) -> dict[str, float]:
    """The chance that documents of each vote pattern are good, by expectation-maximisation.

    A labeller's accuracy is how often it finds a fault in good and in bad
    documents, estimated from how its votes go with all the others. Each looks
    for one fault and texts may have another, so it is taken to miss at least
    half of the bad ones; a missing vote says nothing.
    """
    if not patterns:
        return {}
    table = np.array([list(pattern) for pattern in patterns])
    n = np.array(list(patterns.values()), float)
    clean, fault = (table == GOOD).astype(float), (table == BAD).astype(float)
    chance = 0.9 * 0.1 ** fault.sum(axis=1)
    for _ in range(rounds):
        in_good, in_bad = n * chance, n * (1 - chance)
        wrong = np.clip((in_good @ fault + 0.1) / (in_good @ (clean + fault) + 10), 0.001, 0.2)
        right = np.clip((in_bad @ fault + 1) / (in_bad @ (clean + fault) + 4), 0.2, 0.5)
        prior = (in_good.sum() + 1) / (n.sum() + 2)
        odds = np.log(prior / (1 - prior)) + clean @ np.log((1 - wrong) / (1 - right)) + fault @ np.log(wrong / right)
        chance = 1 / (1 + np.exp(-odds))
    return dict(zip(patterns, chance.tolist()))


def feature_vector(text: str, cast: str) -> np.ndarray:
    """Hashed features: the text's character shapes, in runs of one to four, and the votes ``cast`` on it.

    Shapes keep case, digits and punctuation but not the letters, so that no
    language or subject is preferred.
    """
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    counts = np.zeros(BUCKETS, np.int64)
    for start in range(0, len(codes), BLOCK):
        part = codes[start : start + BLOCK + 3]
        shapes = np.where(part < 128, SHAPES[np.minimum(part, 127)], np.uint32(ord("a")))
        mixed = np.zeros(len(part), np.uint32)
        for n in range(min(4, len(part))):
            mixed = (mixed[: len(part) - n] * np.uint32(0x9E3779B1)) ^ shapes[n:]
            own = mixed[:BLOCK] * np.uint32(0x85EBCA6B) + np.uint32(n)
            counts += np.bincount(own >> np.uint32(21), minlength=BUCKETS)
    vector = np.sqrt(counts / max(counts.sum(), 1))
    for name, vote in zip(LABELLERS, cast):
        vector[zlib.crc32(f"{name}{vote}".encode()) % BUCKETS] += VOTE_WEIGHT
    return vector


@dataclass
class QualityModel:
    """Weights per bucket, and the offset at which a text is as likely good as bad."""

    weights: np.ndarray
    offset: float = 0.0

    def score(self, text: str, cast: str) -> float:
        """The chance that a text with the votes ``cast`` is good; 0 for texts without words."""
        if not text.strip():
            return 0.0
        return float(1 / (1 + np.exp(-(feature_vector(text, cast) @ self.weights + self.offset))))


def fit_scorer(vectors: np.ndarray, chances: np.ndarray, rounds: int = 400, decay: float = 1e-4) -> QualityModel:
    """Logistic regression of the posterior chances on the vectors, both classes weighing the same."""
    good, bad = chances.sum(), (1 - chances).sum()
    if min(good, bad) < 0.5:
        return QualityModel(np.zeros(BUCKETS), 5.0 if good >= bad else -5.0)
    likely = chances >= 0.5
    sides = np.where(likely, 0.5 / max(likely.sum(), 1), 0.5 / max((~likely).sum(), 1)).astype(np.float32)
    chances = chances.astype(np.float32)
    inputs = np.hstack([vectors, np.ones((len(vectors), 1), vectors.dtype)])
    weights = speed = np.zeros(BUCKETS + 1, np.float32)
    for _ in range(rounds):
        ahead = weights + np.float32(0.9) * speed
        error = 1 / (1 + np.exp(-(inputs @ ahead))) - chances
        speed = np.float32(0.9) * speed - np.float32(2) * (inputs.T @ (sides * error) + np.float32(decay) * ahead)
        weights = weights + speed
    return QualityModel(weights[:-1], float(weights[-1]))


def vote_column(text: Column) -> Column:
    @F.pandas_udf("string")
    def cast(texts: pd.Series) -> pd.Series:
        return texts.map(votes)

    return cast(text)


def fit_quality_model(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    per_class: int = FITTED_PER_CLASS,
) -> QualityModel:
    """Learn what good texts look like from the labellers' votes on all of ``docs``.

    Documents with equal votes are counted together, so accuracies are
    estimated over all documents from at most ``3 ** labellers`` rows.  The
    scorer is fitted on at most ``per_class`` documents taken for good and as
    many taken for bad, chosen by a hash of id and text.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text")).filter(
        F.trim("text") != ""
    )
    counted = rows.groupBy(vote_column(F.col("text")).alias("votes")).agg(F.count("*").alias("n")).collect()
    patterns = {row["votes"]: row["n"] for row in sorted(counted)}
    chances = estimate_posteriors(patterns)
    sizes = {side: sum(n for p, n in patterns.items() if (chances[p] >= 0.5) == side) for side in (True, False)}
    shares = {side: min(1.0, 1.2 * per_class / max(n, 1)) for side, n in sizes.items()}

    def examples(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = []
            for place, text in zip(frame["place"], frame["text"]):
                cast = votes(text)
                chance = chances[cast]
                if place < shares[chance >= 0.5]:
                    found.append((place, chance, feature_vector(text, cast).astype("<f4").tobytes()))
            yield pd.DataFrame(found, columns=["place", "chance", "vector"])

    place = F.pmod(F.xxhash64("id", "text"), F.lit(1 << 30)) / (1 << 30)
    sample = stored_copy(
        rows.select(place.alias("place"), "text")
        .filter(F.col("place") < max(shares.values()))
        .mapInPandas(examples, "place double, chance double, vector binary"),
        "quality-examples",
    )
    taken = [
        row
        for side in (F.col("chance") >= 0.5, F.col("chance") < 0.5)
        for row in sample.filter(side).orderBy("place", "vector").limit(per_class).collect()
    ]
    vectors = np.array([np.frombuffer(row["vector"], "<f4") for row in taken], np.float32).reshape(-1, BUCKETS)
    return fit_scorer(vectors, np.array([row["chance"] for row in taken]))


def score_quality(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_score: float = MIN_SCORE
) -> DataFrame:
    """Score how good every whole text of ``docs`` is, with a model learned from the same texts without labels.

    Returns ``id_column, score, kept, votes``, one row per input row: the
    chance that the text is good, whether it is at least ``min_score``, and the
    labellers' votes in the order of ``LABELLERS`` (``+`` no fault, ``-`` fault,
    ``0`` nothing to measure).  Null texts and those without words have score 0
    and are not kept.  Repeated rows are scored each, null ids returned as they are,
    other columns ignored, and an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(fit_quality_model(docs, id_column, text_column))

    @F.pandas_udf("score double, votes string")
    def scored(texts: pd.Series) -> pd.DataFrame:
        cast = texts.map(votes)
        return pd.DataFrame({"score": [shared.value.score(t, v) for t, v in zip(texts, cast)], "votes": cast})

    found = docs.select(F.col(id_column), scored(text_or_empty(text_column)).alias("__found"))
    return found.select(
        id_column, "__found.score", (F.col("__found.score") >= min_score).alias("kept"), "__found.votes"
    )
