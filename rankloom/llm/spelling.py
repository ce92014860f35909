"""Spelling variants of words: rare words one edit away from a much more frequent one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankloom.llm.rows import text_or_empty
from rankloom.runtime import stored_copy

#: Code points of the shortest word that is compared.
MIN_LENGTH = 7
#: How often a word must occur, and how many times as often its correct form.
MIN_COUNT, MIN_RATIO = 2, 10

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def document_words(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_length: int = MIN_LENGTH
) -> DataFrame:
    """``id_column, word``: every run of at least ``min_length`` Latin letters in the whole texts, A-Z in lower case.

    Letters are A-Z, a-z and U+00C0 to U+00FF.  A null text has none.
    """
    runs = F.regexp_extract_all(text_or_empty(text_column), F.lit(f"[A-Za-zÀ-ÿ]{{{min_length},}}"), 0)
    return docs.select(id_column, F.explode(runs).alias("run")).select(
        id_column, F.translate("run", UPPER, LOWER).alias("word")
    )


def _quarters(length: Column) -> list[Column]:
    """Where the quarters of a word begin and end: two chunks, each cut in two again."""
    half = F.floor(length / 2)
    return [F.lit(0), F.floor(length / 4), half, half + F.floor((length - half) / 2), length]


def _grams(word: str, length: Column) -> Column:
    """Keys of what one edit leaves of a word of ``length``, as found in ``word``.

    For each quarter, the key holds the gram before it and the gram after
    it.  The grams' places count from the nearer end of the word, so an edit that
    moves the second one by a place changes no key.
    """
    cuts = [cut.cast("int") for cut in _quarters(length)]
    return F.array(*[
        F.xxhash64(
            F.lit(quarter), length, F.substr(F.col(word), F.lit(1), before),
            F.substr(F.col(word), F.length(word) - (length - after) + 1, length - after),
        )
        for quarter, (before, after) in enumerate(zip(cuts, cuts[1:]))
    ])


def near_words(words: DataFrame) -> DataFrame:
    """Pairs ``(word, n, near, near_n)`` of ``words (word, n)`` that one edit turns into each other, both ways round.

    An edit inserts, deletes or replaces one code point.  One word of a pair gives
    its disjoint chunks, the other the grams that stand where a chunk of a word as
    long, or one longer, can be after an edit: at most one place off.  An edit
    spoils one chunk, so the other is common.  Half a word alone is too common a
    key in a large vocabulary; the spoilt half is therefore cut in two
    again, of which one part is common as well.
    """
    chunks = words.select(
        F.col("word").alias("longer"), F.col("n").alias("longer_n"), F.explode(_grams("word", F.length("word"))).alias("key")
    )
    lengths = F.explode(F.array(F.length("word"), F.length("word") + 1)).alias("length")
    grams = words.select("word", "n", lengths).select("word", "n", F.explode(_grams("word", F.col("length"))).alias("key"))
    # Words of one length meet both ways round; one is enough.
    once = (F.length("longer") > F.length("word")) | (F.col("longer") > F.col("word"))
    pairs = stored_copy(
        chunks.join(grams, "key").filter(once).filter(F.levenshtein("longer", "word", 1) == 1)
        .select("longer", "longer_n", "word", "n").distinct(),
        "near-words",
    )
    return pairs.select("word", "n", F.col("longer").alias("near"), F.col("longer_n").alias("near_n")).union(
        pairs.select("longer", "longer_n", "word", "n")
    )


def _roots(forms: DataFrame) -> DataFrame:
    """Follow ``forms (word, form)`` to the last; each pass doubles how far a word sees.

    Every step leads to a word at least ``MIN_RATIO`` times as frequent, so there are few steps and no circle.
    """
    roots = stored_copy(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        seen = roots.join(ahead, "root", "left")
        if seen.filter("further is not null").isEmpty():
            return roots
        roots = stored_copy(seen.select("word", F.coalesce("further", "root").alias("root")), "word-roots")


def spelling_variants(
    words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT, min_ratio: int = MIN_RATIO
) -> DataFrame:
    """Find the more frequent form of every word that may be a variant of one.

    ``words`` has one row per occurrence, with the word in the column ``word``.
    Returns one row per distinct word of at least ``min_length`` code points and
    ``min_count`` occurrences: ``word``; ``form``, the most frequent word that is one edit
    away, if it occurs at least ``min_ratio`` times as often, else null (of equally frequent
    ones the first in code-point order); ``root``, the last word that forms lead
    to, or the word itself; ``n``; ``n_near``, how many words are one edit away;
    and ``form_n``, the form's occurrences.  Null words are ignored, other columns
    too, and an empty table gives an empty result.
    """
    counted = stored_copy(
        words.filter(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n")).filter(
            F.col("n") >= min_count
        ),
        "words",
    )
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near"))
    near = near_words(counted).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    often = -F.col("best.rank") >= min_ratio * F.col("n")
    formed = stored_copy(
        counted.join(near, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(often, F.col("best.near")).alias("form"), F.when(often, -F.col("best.rank")).alias("form_n"),
        ),
        "word-forms",
    )
    return formed.join(_roots(formed.filter("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
