"""Near-duplicate documents by SimHash fingerprints searched in BK-trees."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from rankloom.llm.rows import document_key, release_memory, rows_with_key, text_or_empty
from rankloom.operators.components import connected_components
from rankloom.runtime import stored_copy

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
#: Seed of the 64-bit shingle hash.
HASH_SEED = 42
#: Fingerprints in one BK-tree; larger shards are cut into trees of about this size.
TREE_SIZE = 2048
#: Hashes whose bits are counted at once.
BLOCK = 1 << 16


def simhash(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a text's word shingles, as a signed integer.

    A-Z is lower-cased and words are cut at ASCII white space.  A text of
    fewer words than a shingle is one shingle; a text without words gives 0.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    runs = zip(*(islice(words, i, None) for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    hashes = map(xxh64_intdigest, map(b" ".join, runs), repeat(HASH_SEED))
    ones = np.zeros(64, np.int64)
    for start in range(0, n, BLOCK):
        some = np.fromiter(islice(hashes, BLOCK), "<u8", min(BLOCK, n - start))
        ones += np.unpackbits(some.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def simhash_column(text: Column, shingle_words: int) -> Column:
    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        release_memory()
        return pd.Series([simhash(text, shingle_words) for text in texts], dtype="int64")

    return fingerprints(text)


def block_masks(max_distance: int) -> list[int]:
    """Masks such that 64-bit values at ``max_distance`` or less agree under at least one.

    The bits are cut into ``max_distance + 2`` blocks.  That many differing
    bits leave two blocks untouched, so every pair of blocks is one mask.
    """
    cuts = np.linspace(0, 64, max_distance + 3).astype(int).tolist()
    blocks = [(1 << high) - (1 << low) for low, high in zip(cuts, cuts[1:])]
    masks = [x | y for x, y in combinations(blocks, 2)]
    return [mask - (1 << 64) if mask >> 63 else mask for mask in masks]


def search_tree(tree: np.ndarray, queries: np.ndarray, radius: int) -> Iterator[tuple[int, np.ndarray]]:
    """Search all ``queries`` in the BK-tree of ``tree``; yield each node with the queries near it.

    A node's children are keyed by their Hamming distance to it.  A query at
    distance d from the node follows only edges d - radius to d + radius; a
    subtree that no query enters is never built.
    """
    pending = [(np.arange(len(tree)), np.arange(len(queries)))]
    while pending:
        members, asking = pending.pop()
        node, below = members[0], members[1:]
        away = np.bitwise_count(queries[asking] ^ tree[node]).astype(np.int8)
        near = asking[away <= radius]
        if near.size:
            yield int(node), near
        if below.size:
            edges = np.bitwise_count(tree[below] ^ tree[node]).astype(np.int8)
            for edge in np.unique(edges):
                follow = asking[np.abs(away - edge) <= radius]
                if follow.size:
                    pending.append((below[edges == edge], follow))


def spanning_links(tree: np.ndarray, queries: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that join all fingerprints within ``radius`` into the same groups as all their pairs would."""
    values, places = np.unique(np.concatenate([tree, queries]), return_inverse=True)
    group = np.arange(len(values))
    found = []
    for node, near in search_tree(tree, queries, radius):
        own = group[places[node]]
        others, first = np.unique(group[places[len(tree) + near]], return_index=True)
        for other, at in zip(others, first):
            if other != own:
                group[group == other] = own
                found.append((int(tree[node]), int(queries[near[at]])))
    return found


def link_shards(frames: Iterable[pd.DataFrame], radius: int) -> Iterator[pd.DataFrame]:
    """Search every shard of a partition sorted by ``mask, bits, low, high``; a shard may cross frames."""
    shard = ["mask", "bits", "low", "high"]
    carried = None
    for frame in frames:
        if carried is not None:
            frame = pd.concat([carried, frame], ignore_index=True)
        keys = frame[shard].to_numpy()
        starts = np.concatenate([[0], np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1])
        carried = frame.iloc[starts[-1]:]
        yield _links_of(frame, starts, radius)
    if carried is not None:
        yield _links_of(carried, np.array([0, len(carried)]), radius)


def _links_of(frame: pd.DataFrame, starts: np.ndarray, radius: int) -> pd.DataFrame:
    prints = frame["fingerprint"].to_numpy().view(np.uint64)
    piece, low, high = (frame[name].to_numpy() for name in ("piece", "low", "high"))
    found: list[tuple[int, int]] = []
    for start, end in zip(starts[:-1].tolist(), starts[1:].tolist()):
        if end - start == 2 and low[start] == high[start]:
            one, two = int(prints[start]), int(prints[start + 1])
            found += [(one, two)] if (one ^ two).bit_count() <= radius else []
            continue
        own, part = prints[start:end], piece[start:end]
        tree, queries = own[part == low[start]], own[part == high[start]]
        if len(tree) and len(queries):
            found += spanning_links(tree, queries, radius)
    pairs = np.array(found, np.uint64).reshape(-1, 2).view(np.int64)
    return pd.DataFrame({"a": pairs[:, 0], "b": pairs[:, 1]})


def fingerprint_links(prints: DataFrame, max_distance: int, tree_size: int = TREE_SIZE) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints at ``max_distance`` bits or fewer.

    Fingerprints that agree under a mask form a shard with a BK-tree of its
    own, so trees go only to the tasks that search them.  A shard of more
    than ``tree_size`` fingerprints is cut into pieces, and each pair of
    pieces is searched by itself: no task holds a crowded shard, no link is lost.
    """
    masked = prints.select(
        "fingerprint",
        F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in block_masks(max_distance)])).alias(
            "mask", "bits"
        ),
    )
    crowds = masked.groupBy("mask", "bits").agg(F.count("*").alias("n")).filter("n > 1")
    pieces = F.ceil(F.col("n") / tree_size).cast("int")
    dealt = (
        masked.join(crowds, ["mask", "bits"])
        .withColumn("pieces", pieces)
        .withColumn("piece", F.pmod(F.xxhash64("fingerprint"), F.col("pieces")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)))
        .select(
            "mask", "bits", F.least("piece", "other").alias("low"), F.greatest("piece", "other").alias("high"),
            "piece", "fingerprint",
        )
    )
    shard = ["mask", "bits", "low", "high"]
    return (
        dealt.repartition(*shard)
        .sortWithinPartitions(*shard)
        .mapInPandas(lambda frames: link_shards(frames, max_distance), "a long, b long")
    )


def near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group the rows of ``docs`` whose SimHash fingerprints are linked.

    Returns ``id_column, fingerprint, component_id, component, document_key``, one
    row per input row.  ``component`` names the group itself, as one id may stand in several groups.  Fingerprints (16 hex digits) are linked at ``max_distance``
    differing bits or fewer, and ``component_id`` is the smallest id reachable
    over links, the row's own included; it is null only if no row of the group
    has an id.  Null and empty texts have fingerprint zero and are linked like
    any other.  Other columns of ``docs`` are neither read nor returned, and an
    empty table gives an empty result.

    Equal fingerprints meet first, so a group of copies costs one row in the search.
    """
    prints = stored_copy(
        docs.select(
            F.col(id_column).alias("id"),
            simhash_column(text_or_empty(text_column), shingle_words).alias("fingerprint"),
            document_key(id_column, text_column).alias("document_key"),
        ),
        "fingerprints",
    )
    distinct = stored_copy(prints.groupBy("fingerprint").agg(F.min("id").alias("first_id")), "distinct-fingerprints")
    parts = connected_components(fingerprint_links(distinct, max_distance)).select(
        F.col("node").alias("fingerprint"), "component"
    )
    linked = distinct.join(parts, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labels = linked.join(smallest, "component").select("fingerprint", "component_id", "component")
    return prints.join(labels, "fingerprint").select(
        F.col("id").alias(id_column),
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id",
        "component",
        "document_key",
    )


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row of every group of ``near_duplicates``, with all its columns: the one of the smallest id."""
    groups = near_duplicates(docs, id_column, text_column)
    first = F.min(F.struct(F.col(id_column).isNull(), F.col(id_column), F.col("document_key"))).alias("first")
    kept = groups.groupBy("component").agg(first).select("first.document_key")
    return rows_with_key(docs, kept, id_column, text_column)
