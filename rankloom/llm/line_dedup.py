"""Repeated and nearly repeated lines, found by sampled character windows and edit distance."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankloom.llm.rows import release_memory, small_side, text_or_empty
from rankloom.operators.components import connected_components
from rankloom.runtime import stored_copy

#: Lines are similar if at most one character in this many differs, counted on the longer line.
CHARACTERS_PER_EDIT = 5
#: Shortest line and window length of each class; short lines need short windows to share one.
WINDOWS = ((CHARACTERS_PER_EDIT, 3), (20, 6), (40, 12), (80, 16))
#: Windows sampled from a line, on average.
SAMPLED = 8
#: Lines with one window in common that are compared at once; of more, neighbours are linked first.
CROWD = 16
#: Characters hashed at once, few enough for the processor's cache.
BLOCK = 1 << 15

BASE, MIX = 0xD6E8FEB86659FD93, 0x9E3779B97F4A7C15
WINDOW_ROWS = "bits long, line_hash long, at int, size int"


def window_hashes(codes: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` characters from each place on; the last ``length - 1`` values mean nothing."""
    total, done = np.zeros(len(codes), np.uint64), 0
    run, width = codes.astype(np.uint64), 1
    while True:
        if length & width:
            total *= np.uint64(pow(BASE, width, 1 << 64))
            total[: len(codes) - done] += run[done:]
            done += width
        if done == length:
            break
        longer = run * np.uint64(pow(BASE, width, 1 << 64))
        longer[:-width] += run[width:]
        run, width = longer, 2 * width
    total ^= total >> np.uint64(32)
    total *= np.uint64(MIX)
    return total ^ (total >> np.uint64(29))


def sampled_windows(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield ``(text number, window hash, place in the text)`` of about ``SAMPLED`` windows of every text.

    A window is taken if its hash is low for the text's length, so similar texts
    take the same ones.  A text also takes windows of the class below
    if a text of that class can be similar to it.
    """
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    for kind, (shortest, length) in enumerate(WINDOWS):
        longest = WINDOWS[kind + 1][0] if kind + 1 < len(WINDOWS) else np.inf
        chosen = np.flatnonzero((sizes >= shortest) & (sizes - sizes // CHARACTERS_PER_EDIT < longest))
        blocks = np.cumsum(sizes[chosen]) // BLOCK
        for some in np.split(chosen, np.flatnonzero(np.diff(blocks)) + 1):
            if not some.size:
                continue
            ends = np.cumsum(sizes[some])
            codes = np.frombuffer("".join([texts[i] for i in some]).encode("utf-32-le", "surrogatepass"), "<u4")
            hashes = window_hashes(codes, length)
            share = np.minimum(SAMPLED / (sizes[some] - length + 1), 1)
            at = np.flatnonzero(hashes <= np.repeat((share * (2.0**64 - 4096)).astype(np.uint64), sizes[some]))
            text = np.searchsorted(ends, at, "right")
            inside = at + length <= ends[text]
            at, text = at[inside], text[inside]
            bits = hashes[at] & np.uint64(2**64 - len(WINDOWS)) | np.uint64(kind)
            yield some[text], bits.view(np.int64), at - (ends - sizes[some])[text]


def _window_rows(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        release_memory()
        frame = frame.drop_duplicates("line_hash")
        texts, names = frame["plain"].tolist(), frame["line_hash"].to_numpy()
        sizes = np.fromiter(map(len, texts), np.int32, len(texts))
        found = list(sampled_windows(texts))
        if found:
            text, bits, at = map(np.concatenate, zip(*found))
            yield pd.DataFrame({"bits": bits, "line_hash": names[text], "at": at.astype(np.int32), "size": sizes[text]})


def _meetings(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pairs of lines that share a window, from rows sorted by ``bits, line_hash, at``.

    Returns ``line_hash, other`` for pairs, and the window rows of crowds with ``other`` null.
    """
    carried = None
    for frame in frames:
        if carried is not None:
            frame = pd.concat([carried, frame], ignore_index=True)
        bits = frame["bits"].to_numpy()
        cut = int(np.searchsorted(bits, bits[-1])) if len(bits) else 0
        carried = frame.iloc[cut:]
        yield _meetings_of(frame.iloc[:cut])
    if carried is not None:
        yield _meetings_of(carried)


def _meetings_of(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.drop_duplicates(["bits", "line_hash"])
    bits, name, at, size = (rows[c].to_numpy() for c in ("bits", "line_hash", "at", "size"))
    _, group, members = np.unique(bits, return_inverse=True, return_counts=True)
    crowded = members[group] > CROWD
    first, found = np.arange(len(rows)), []
    for step in range(1, CROWD):
        first = first[first + step < len(rows)]
        first = first[(bits[first] == bits[np.minimum(first + step, len(rows) - 1)])]
        if step == 2:
            first = first[~crowded[first]]
        a, b = first, first + step
        shift = np.abs(at[a] - at[b]) + np.abs(size[a] - at[a] - size[b] + at[b])
        near = shift <= np.maximum(size[a], size[b]) // CHARACTERS_PER_EDIT
        found.append(pd.DataFrame({"line_hash": name[a[near]], "other": name[b[near]]}))
    pairs = pd.concat(found).drop_duplicates()
    return pd.concat([pairs.astype({"other": "Int64"}), rows[crowded]], ignore_index=True).astype(
        {"other": "Int64", "bits": "Int64", "at": "Int32", "size": "Int32"}
    )[["line_hash", "other", "bits", "at", "size"]]


def _plain() -> Column:
    """The text that is compared; it is stored beside the line only where they differ."""
    return F.coalesce("changed", "line")


def _similar(pairs: DataFrame, lines: DataFrame) -> DataFrame:
    """Links ``(a, b, x, y)`` between similar lines of ``pairs (line_hash, other)``: their keys and their hashes."""
    pairs = stored_copy(
        pairs.select(F.least("line_hash", "other").alias("x"), F.greatest("line_hash", "other").alias("y")).distinct(),
        "line-pairs",
    )
    wanted = stored_copy(pairs.select(F.col("x").alias("line_hash")).union(pairs.select("y")).distinct(), "paired-lines")
    texts = stored_copy(
        lines.join(small_side(wanted), "line_hash", "left_semi").select("line_hash", "key", _plain().alias("plain"))
        .dropDuplicates(["key"]),
        "line-texts",
    )
    a = texts.select(F.col("line_hash").alias("x"), F.col("key").alias("a"), F.col("plain").alias("one"))
    b = texts.select(F.col("line_hash").alias("y"), F.col("key").alias("b"), F.col("plain").alias("two"))
    within = "levenshtein(one, two, cast(greatest(length(one), length(two)) div {} as int)) >= 0"
    few, enough = (F.expr(within.format(n)) for n in (4 * CHARACTERS_PER_EDIT, CHARACTERS_PER_EDIT))
    alike = few | enough  # most similar lines differ little, which is found in a quarter of the time
    return stored_copy(pairs.join(a, "x").join(b, "y").filter(alike).select("a", "b", "x", "y"), "line-links")


def similar_line_links(lines: DataFrame) -> DataFrame:
    """Links ``(a, b)`` that connect the keys of similar ``lines (line, changed, key, line_hash)``.

    Lines that share a sampled window, at places that few enough edits can
    explain, are compared in full.  Where many lines share one, neighbours are
    compared first, then only lines that are not yet in one group: a crowd of copies
    does not cost all its pairs, and none is left out.
    """
    windows = lines.filter("line_hash is not null").select("line_hash", _plain().alias("plain")).mapInPandas(
        _window_rows, WINDOW_ROWS
    )
    order = ["bits", "line_hash", "at"]
    met = stored_copy(
        windows.repartition("bits").sortWithinPartitions(*order).mapInPandas(
            _meetings, "line_hash long, other long, bits long, at int, size int"
        ),
        "line-meetings",
    )
    links = _similar(met.filter("other is not null"), lines)
    hashes = links.select(F.col("x").alias("a"), F.col("y").alias("b"))
    groups = connected_components(hashes).withColumnRenamed("node", "line_hash")
    crowds = stored_copy(
        met.filter("other is null").drop("other").join(groups, "line_hash", "left")
        .withColumn("component", F.coalesce("component", "line_hash")),
        "line-crowds",
    )
    a, b = crowds.alias("a"), crowds.alias("b")
    shift = F.abs(F.col("a.at") - F.col("b.at")) + F.abs(F.expr("a.size - a.at - b.size + b.at"))
    apart = (F.col("a.bits") == F.col("b.bits")) & (F.col("a.component") < F.col("b.component"))
    near = shift * CHARACTERS_PER_EDIT <= F.greatest("a.size", "b.size")
    rest = a.join(b, apart & near).select("a.line_hash", F.col("b.line_hash").alias("other"))
    return links.union(_similar(rest, lines)).select("a", "b")


def repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every line of ``docs`` with the group of similar lines it belongs to, and whether it stays.

    Returns ``id_column, line_no, line, line_group, kept``.  Lines are compared
    in lower case without punctuation; of each group the first occurrence by id and
    position stays, one of a null id before all others.  ``line_group`` is a digest that all lines of
    a group have.  Lines without letters or digits always stay and have no group.
    A null text is one empty line, repeated rows give repeated lines of which one
    stays, other columns are ignored, and an empty table gives an empty result.

    Texts are stored once, with the lines, and only compared lines are copied; groups are
    settled on digests of 16 bytes.
    """
    plain = F.trim(F.regexp_replace(F.lower("line"), r"[^\p{L}\p{M}\p{N}]+", " "))
    lines = stored_copy(
        docs.select(
            F.col(id_column).alias("id"),
            F.monotonically_increasing_id().alias("row"),
            F.posexplode(F.split(text_or_empty(text_column), "\n")).alias("line_no", "line"),
        ).withColumn("plain", plain).select(
            "id", "row", "line_no", "line", F.when(F.col("plain") != F.col("line"), F.col("plain")).alias("changed"),
            F.when(F.col("plain") != "", F.unhex(F.md5("plain"))).alias("key"),
            F.when(F.col("plain") != "", F.xxhash64("plain")).alias("line_hash"),
        ),
        "lines",
    )
    place = F.struct("id", "row", "line_no")
    parts = connected_components(similar_line_links(lines)).select(F.col("node").alias("key"), "component")
    texts = lines.filter("key is not null").groupBy("key").agg(F.min(place).alias("first"), F.count("*").alias("n"))
    repeated = stored_copy(
        texts.join(parts, "key", "left").filter("n > 1 or component is not null")
        .select("key", "first", F.coalesce("component", "key").alias("group")),
        "repeated-lines",
    )
    kept = repeated.groupBy("group").agg(F.min("first").alias("keep"))
    labels = stored_copy(repeated.select("key", "group").join(kept, "group"), "line-labels")
    return lines.join(small_side(labels), "key", "left").select(
        F.col("id").alias(id_column), "line_no", "line",
        F.lower(F.hex(F.coalesce("group", "key"))).alias("line_group"),
        F.coalesce(place.eqNullSafe(F.col("keep")) | F.col("keep").isNull(), F.lit(True)).alias("kept"),
    )
