"""Near-duplicate documents by the Jaccard similarity of their word shingles, found through bottom-k sketches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from hashlib import md5
from itertools import islice, repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from rankloom.llm.rows import document_key, release_memory, small_side, text_or_empty
from rankloom.llm.tokenizing import ranges
from rankloom.operators.components import connected_components
from rankloom.runtime import stored_copy

SHINGLE_WORDS = 4
#: Documents are linked if they share at least this many hundredths of their joint shingles.
MIN_PERCENT = 80
#: Smallest hashes that a sketch retains.
RETAINED = 48
#: Two sketches of similar documents share half of these: of 48 hashes of their union each is common with a chance
#: of 0.8, and fewer than 24 are so once in a million pairs.
SHARED = RETAINED // 2
#: Similarity of sketches from which documents are compared in full, five standard deviations below the limit.
ESTIMATE = 0.5
#: Members of a list or group that are compared in one task at a time.
PIECE = 2048


def shingle_hashes(text: str, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's word shingles.

    A-Z is lower-cased and words are cut at ASCII white space.  A text of fewer
    words than a shingle is one shingle; a text without words has none.
    """
    words = text.encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    runs = zip(*(islice(words, i, None) for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    count = max(1, len(words) - shingle_words + 1)
    return np.unique(np.fromiter(map(xxh64_intdigest, map(b" ".join, runs), repeat(0)), np.uint64, count))


def _sketches(frames: Iterable[pd.DataFrame], shingle_words: int) -> Iterator[pd.DataFrame]:
    for frame in frames:
        release_memory()
        sets = [shingle_hashes(text, shingle_words) for text in frame.pop("text")]
        frame["n_shingles"] = [len(hashes) for hashes in sets]
        frame["name"] = [md5(hashes.tobytes()).digest() if len(hashes) else None for hashes in sets]
        frame["sketch"] = [hashes[:RETAINED].view(np.int64) for hashes in sets]
        yield frame


class HashSets:
    """Several sorted sets of hashes in one array."""

    def __init__(self, sets: list[np.ndarray]) -> None:
        self.sizes = np.array([len(s) for s in sets])
        self.ends = np.concatenate([[0], np.cumsum(self.sizes)])
        self.hashes = np.concatenate(sets)
        #: Each hash as its number among the distinct ones.
        distinct, self.codes = np.unique(self.hashes, return_inverse=True)
        self.marked = np.zeros(len(distinct), bool)

    def in_common(self, one: int, others: np.ndarray, below: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """How many hashes of each other set are in set ``one``, and how many are at most ``below``."""
        own = self.codes[self.ends[one] : self.ends[one + 1]]
        at = ranges(self.ends[others], self.sizes[others])
        starts = np.cumsum(self.sizes[others]) - self.sizes[others]
        self.marked[own] = True
        common = np.add.reduceat(self.marked[self.codes[at]], starts, dtype=np.int64)
        self.marked[own] = False
        if below is None:
            return common, self.sizes[others]
        return common, np.add.reduceat(self.hashes[at] <= np.repeat(below, self.sizes[others]), starts, dtype=np.int64)


def alike_sketches(sets: HashSets, one: int, others: np.ndarray) -> np.ndarray:
    """Estimate the similarity from the union of two sketches, up to where both are complete."""
    highest = np.where(sets.sizes == RETAINED, sets.hashes[sets.ends[1:] - 1], np.uint64(2**64 - 1))
    below = np.minimum(highest[one], highest[others])
    common, theirs = sets.in_common(one, others, below)
    own = np.searchsorted(sets.hashes[sets.ends[one] : sets.ends[one + 1]], below, "right")
    return common >= ESTIMATE * (own + theirs - common)


def alike_sets(sets: HashSets, one: int, others: np.ndarray) -> np.ndarray:
    """Compare whole sets of shingles."""
    common, theirs = sets.in_common(one, others)
    return 100 * common >= MIN_PERCENT * (sets.sizes[one] + theirs - common)


def spanning_links(
    sets: HashSets, first: np.ndarray, second: np.ndarray, alike: Callable[[HashSets, int, np.ndarray], np.ndarray]
) -> list[tuple[int, int]]:
    """Links that join the sets into the same groups as all alike pairs of a first and a second one would.

    A set is compared with those that no link connects it to yet, so a group of
    near copies costs few comparisons once it hangs together.
    """
    group, found = np.arange(len(sets.sizes)), []
    for one in first.tolist():
        others = second[group[second] != group[one]]
        if not len(others):
            continue
        near = others[alike(sets, one, others)]
        joined, at = np.unique(group[near], return_index=True)
        found += [(one, int(other)) for other in near[at]]
        group[np.isin(group, joined)] = group[one]
    return found


def _link_shards(
    frames: Iterable[pd.DataFrame], alike: Callable[[HashSets, int, np.ndarray], np.ndarray]
) -> Iterator[pd.DataFrame]:
    """Search every shard of a partition sorted by ``shard, low, high``; a shard may cross frames."""
    waiting: list[pd.DataFrame] = []
    current = None

    def searched() -> pd.DataFrame:
        rows = pd.concat(waiting, ignore_index=True)
        sets = HashSets([hashes.view(np.uint64) for hashes in rows["hashes"]])
        places = [np.flatnonzero(rows["piece"] == rows[side].iloc[0]) for side in ("low", "high")]
        names = rows["name"].to_numpy()
        return pd.DataFrame([(names[a], names[b]) for a, b in spanning_links(sets, *places, alike)], columns=["a", "b"])

    for frame in frames:
        release_memory()
        keys = [frame[name].to_numpy() for name in ("shard", "low", "high")]
        changes = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
        cuts = [0, *(np.flatnonzero(changes) + 1).tolist(), len(frame)]
        for start, end in zip(cuts, cuts[1:]):
            shard = tuple(key[start] for key in keys) if start < end else current
            if waiting and shard != current:
                yield searched()
                waiting = []
            current = shard
            waiting.append(frame.iloc[start:end])
    if waiting:
        yield searched()


def _links(members: DataFrame, alike: Callable[[HashSets, int, np.ndarray], np.ndarray]) -> DataFrame:
    """Links ``(a, b)`` that connect the alike ``members (shard, name, hashes)`` of every shard.

    A shard of more than ``PIECE`` members is cut, and each pair of pieces is
    searched by itself: no task holds a crowded shard, and no link is lost.
    """
    sizes = members.groupBy("shard").agg(F.ceil(F.count("*") / PIECE).cast("int").alias("pieces"), F.count("*").alias("n"))
    other = F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)).alias("other")
    dealt = (
        members.join(sizes.filter("n > 1"), "shard")
        .select("shard", "name", "hashes", "pieces", F.pmod(F.xxhash64("name"), "pieces").cast("int").alias("piece"))
        .select("*", other)
        .select("shard", F.least("piece", "other").alias("low"), F.greatest("piece", "other").alias("high"), "piece", "name", "hashes")
    )
    order = ["shard", "low", "high"]
    return dealt.repartition(*order).sortWithinPartitions(*order).mapInPandas(
        lambda frames: _link_shards(frames, alike), "a binary, b binary"
    )


def listed_sketches(distinct: DataFrame) -> DataFrame:
    """Members ``(shard, name, hashes)`` of the inverted lists that similar sketches are sure to share.

    Sketches that have ``SHARED`` hashes in common meet in a list even if each leaves
    out its ``SHARED - 1`` most frequent ones.  So a passage that many documents
    repeat makes no list unless they consist of little else.  Lists with the same
    members are searched once.
    """
    values = distinct.select("name", F.explode("sketch").alias("value"))
    frequent = values.groupBy("value").agg(F.count("*").alias("n")).filter("n > 1")
    needed = F.least(F.ceil(F.col("n_shingles") * MIN_PERCENT / 100), F.lit(SHARED))
    rarest = F.row_number().over(Window.partitionBy("name").orderBy("n", "value"))
    # Hashes that only one sketch has come first and make no list.
    listed = stored_copy(
        values.join(frequent, "value")
        .withColumn("place", rarest)
        .withColumn("shared", F.count("*").over(Window.partitionBy("name")))
        .join(distinct.select("name", "n_shingles"), "name")
        .filter(F.col("place") <= F.col("shared") - needed + 1)
        .select("value", "name"),
        "listed-sketches",
    )
    members = F.sum(F.xxhash64("name").cast("decimal(38,0)")).alias("members")
    lists = listed.groupBy("value").agg(F.count("*").alias("n"), members).filter("n > 1")
    once = lists.groupBy("n", "members").agg(F.min("value").alias("value"))
    return listed.join(once.select("value"), "value").join(distinct, "name").select(
        F.col("value").alias("shard"), "name", F.col("sketch").alias("hashes")
    )


def similar_documents(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Group documents that share at least 80 of 100 of their distinct word shingles.

    Returns ``id_column, n_shingles, component_id, kept``, one row per input row.
    ``component_id`` is the smallest id reachable over links, the row's own
    included, and ``kept`` says that the row has that id.  A text of fewer words than a
    shingle is one shingle.  A null text, or one without words, has no shingles and
    is linked with nothing.  Documents with equal shingles, repeated rows among
    them, count as one in the search.  A null id is no smallest id; a group
    without any id has none and keeps nothing.  Other columns are ignored, and an
    empty table gives an empty result.

    One hash function gives each document a sketch of its smallest hashes.
    Inverted lists of them bring sketches together, and the estimate from two
    sketches' union tells loose groups, within which whole sets are compared.
    """
    keyed = docs.select(
        F.col(id_column).alias("id"), text_or_empty(text_column).alias("text"),
        document_key(id_column, text_column).alias("document_key"),
    )
    id_type = docs.schema[id_column].dataType.simpleString()
    sketched = stored_copy(
        keyed.mapInPandas(
            lambda frames: _sketches(frames, shingle_words),
            f"id {id_type}, document_key string, n_shingles long, name binary, sketch array<long>",
        ),
        "sketches",
    )
    distinct = stored_copy(
        sketched.filter("name is not null").groupBy("name").agg(
            F.min("id").alias("first_id"), F.min("document_key").alias("document_key"),
            F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch"),
        ),
        "distinct-sketches",
    )
    loose = connected_components(_links(listed_sketches(distinct), alike_sketches)).withColumnRenamed("node", "name")
    members = stored_copy(
        loose.join(distinct, "name").select("document_key", "name", F.col("component").alias("shard")), "loose-groups"
    )

    def whole_sets(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            release_memory()
            frame["hashes"] = [shingle_hashes(text, shingle_words).view(np.int64) for text in frame.pop("text")]
            yield frame

    sets = stored_copy(
        keyed.select("document_key", "text").join(small_side(members), "document_key").dropDuplicates(["name"])
        .select("shard", "name", "text").mapInPandas(whole_sets, "shard binary, name binary, hashes array<long>"),
        "shingle-sets",
    )
    parts = connected_components(_links(sets, alike_sets)).withColumnRenamed("node", "name")
    linked = distinct.select("name", "first_id").join(parts, "name", "left").withColumn(
        "component", F.coalesce("component", "name")
    )
    smallest = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labels = linked.join(smallest, "component").select("name", "component_id")
    component = F.when(F.col("name").isNull(), F.col("id")).otherwise(F.col("component_id"))
    return sketched.join(labels, "name", "left").select(
        F.col("id").alias(id_column), "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(False)).alias("kept"),
    )
