"""Language identification by sparse multinomial logistic regression on character n-grams."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankloom.llm.rows import release_memory

#: Hash buckets of the character 1- to 3-grams.
BUCKETS = 1 << 14
#: Characters hashed at once, so that memory stays bounded for very long texts.
BLOCK = 1 << 20
#: Documents per language that the classifier is fitted on.
FITTED_PER_LANGUAGE = 1500
UNDETERMINED = "und"


def ngram_counts(text: str) -> np.ndarray:
    """Hashed counts of the 1-, 2- and 3-grams of the whole lower-cased text."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), "<u4")
    counts = np.zeros(BUCKETS, np.int64)
    for start in range(0, len(codes), BLOCK):
        part = codes[start : start + BLOCK + 2]
        mixed = np.zeros(len(part), np.uint32)
        for n in range(min(3, len(part))):
            mixed = (mixed[: len(part) - n] * np.uint32(0x9E3779B1)) ^ part[n:]
            own = mixed[:BLOCK] * np.uint32(0x85EBCA6B) + np.uint32(n)
            counts += np.bincount(own >> np.uint32(18), minlength=BUCKETS)
    return counts


def document_frequencies(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """In how many texts of a partition each bucket occurs, and how many texts there are (bucket -1)."""
    seen, texts = np.zeros(BUCKETS, np.int64), 0
    for frame in frames:
        for text in frame["text"]:
            seen += ngram_counts(text) > 0
        texts += len(frame)
        release_memory()
    yield pd.DataFrame({"bucket": np.arange(-1, BUCKETS), "n": np.concatenate([[texts], seen])})


def weigh(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """TF-IDF vector of length one."""
    vector = np.log1p(counts) * idf
    return vector / max(np.sqrt(vector @ vector), 1e-12)


@dataclass
class LanguageModel:
    """Weights per bucket and language, inverse document frequencies and the calibrated temperature."""

    languages: list[str]
    weights: np.ndarray
    idf: np.ndarray
    temperature: float = 1.0

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its calibrated probability."""
        if not self.languages or text is None or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        chances = softmax(weigh(ngram_counts(text), self.idf) @ self.weights / self.temperature)
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])


def softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def fit_weights(
    vectors: list[tuple[np.ndarray, np.ndarray]],
    labels: list[int],
    n_labels: int,
    rate: float = 2.0,
    l1: float = 0.02,
    l2: float = 0.01,
    passes: int = 3,
) -> np.ndarray:
    """Follow-the-regularised-leader with an elastic-net penalty over sparse ``(buckets, values)`` rows."""
    pull = np.zeros((BUCKETS, n_labels))
    spread = np.zeros((BUCKETS, n_labels))

    def weights_of(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((1.0 + np.sqrt(n)) / rate + l2))

    order = np.random.default_rng(0)
    for _ in range(passes):
        for row in order.permutation(len(vectors)):
            at, values = vectors[row]
            z, n = pull[at], spread[at]
            weights = weights_of(z, n)
            error = softmax(values @ weights)
            error[labels[row]] -= 1
            slope = values[:, None] * error
            grown = n + slope**2
            pull[at] = z + slope - (np.sqrt(grown) - np.sqrt(n)) / rate * weights
            spread[at] = grown
    return weights_of(pull, spread)


def fit_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The temperature under which held-back scores give the labels the highest likelihood."""
    choices = np.geomspace(0.05, 20, 121)
    losses = [-np.log(softmax(scores / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in choices]
    return float(choices[int(np.argmin(losses))])


def fit_language_model(
    labelled: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "lang",
    per_language: int = FITTED_PER_LANGUAGE,
) -> LanguageModel:
    """Fit a model on the rows of ``labelled`` that have a text and a label.

    Document frequencies cover all these rows.  The weights are fitted on
    about ``per_language`` rows of each language, chosen by a hash of id and text, a
    fifth of which is held back for the temperature.  Without any such row the
    model knows no language and finds every text undetermined.
    """
    rows = labelled.select(
        F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.col(label_column).alias("label")
    ).filter("text is not null and label is not null")
    sizes = {row["label"]: row["n"] for row in rows.groupBy("label").agg(F.count("*").alias("n")).collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0)), np.zeros(BUCKETS))
    counted = (
        rows.select("text").mapInPandas(document_frequencies, "bucket int, n long").groupBy("bucket").agg(F.sum("n"))
    )
    seen = np.zeros(BUCKETS + 1)
    for bucket, n in counted.collect():
        seen[bucket + 1] = n
    idf = np.log((1 + seen[0]) / (1 + seen[1:])) + 1

    share = F.lit(0.0)
    for label, n in sizes.items():
        share = F.when(F.col("label") == label, min(1.0, per_language / n)).otherwise(share)
    chosen = rows.filter(F.pmod(F.xxhash64("id", "text"), F.lit(1 << 20)) < share * (1 << 20))

    def vectors(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            weighed = [weigh(ngram_counts(text), idf) for text in frame["text"]]
            places = [np.flatnonzero(vector).astype("<u2") for vector in weighed]
            yield pd.DataFrame({
                "label": frame["label"],
                "places": [at.tobytes() for at in places],
                "vals": [vector[at].astype("<f4").tobytes() for at, vector in zip(places, weighed)],
            })

    sample = chosen.mapInPandas(vectors, "label string, places binary, vals binary").orderBy("label", "places").collect()
    data = [(np.frombuffer(r["places"], "<u2").astype(np.int64), np.frombuffer(r["vals"], "<f4")) for r in sample]
    labels = [languages.index(r["label"]) for r in sample]
    held_back = [i for i in range(len(data)) if i % 5 == 4]
    used = [i for i in range(len(data)) if i % 5 != 4]
    weights = fit_weights([data[i] for i in used], [labels[i] for i in used], len(languages))
    model = LanguageModel(languages, weights, idf)
    if held_back:
        scores = np.array([data[i][1] @ weights[data[i][0]] for i in held_back])
        model.temperature = fit_temperature(scores, np.array([labels[i] for i in held_back]))
    return model


def predict_language(docs: DataFrame, model: LanguageModel, text: Column) -> Column:
    """A struct ``(lang_pred, score)`` for each whole text, read from nothing but the text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        release_memory()
        return pd.DataFrame([shared.value.predict(t) for t in texts], columns=["lang_pred", "score"])

    return predicted(text)


def fold(id_column: str) -> Column:
    """One of four parts of the rows, by the checksum of the id as text; null ids are in part 0."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % 4, F.lit(0))


def identify_languages(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "lang",
    held_out_fold: int = 2,
) -> DataFrame:
    """Predict the language of every document with a model learned from the other folds.

    Returns ``id_column, held_out, lang_pred, score``, one row per input row.
    Rows of ``held_out_fold`` are never learned from.  ``lang_pred`` is one
    of the learned labels, or ``und`` with score 0 if the text is null or has no letter
    or nothing could be learned; ``score`` is the calibrated probability.
    Repeated rows are predicted each, other columns are ignored, and an empty
    table gives an empty result.
    """
    model = fit_language_model(docs.filter(fold(id_column) != held_out_fold), id_column, text_column, label_column)
    return docs.select(
        F.col(id_column),
        (fold(id_column) == held_out_fold).alias("held_out"),
        predict_language(docs, model, F.col(text_column).cast("string")).alias("found"),
    ).select(id_column, "held_out", "found.*")


def drop_unidentified(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "lang",
    min_score: float = 0.5,
) -> DataFrame:
    """The rows of ``docs`` whose text is in a known language with at least ``min_score``, columns unchanged."""
    model = fit_language_model(docs, id_column, text_column, label_column)
    found = docs.select(docs["*"], predict_language(docs, model, F.col(text_column).cast("string")).alias("__found"))
    known = (F.col("__found.lang_pred") != UNDETERMINED) & (F.col("__found.score") >= min_score)
    return found.filter(known).drop("__found")
