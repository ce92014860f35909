"""Iterative undamped rank propagation over a flat edge table.

``x_0(u) = 1/N`` for every source; each iteration sends ``x(u) / d(u)`` along
every link and sums the shares per target (``y_k``); a source that nothing
links to keeps its seed (``x_k = coalesce(y_k, x_0)``); the result is ``y_K``,
so roots have no result row and rank can drain into dead ends.

Plan, per the scale the job is built for:

* Copies of an edge are folded once into ``(src, dst, mult)``; partial
  aggregation collapses a hot group of copies before the shuffle.
* Sources whose fan-out exceeds one partition's fair share are split into
  ``salts`` buckets by a hash of the target.  How many such sources can exist
  is bounded by ``links / chunk <= partitions``, and the table of them is
  counted and checked before it is broadcast.  The rank of a split source is
  replicated once per bucket, so no task ever holds a hub's whole fan-out.
* The folded, salted links carry their source's out-degree and are
  hash-partitioned and sorted on ``(src, salt)`` once and persisted.  A partition has up
  to ``LINKS_PER_PARTITION`` links, as long as every core has one: the fewer
  partitions, the more shares of one target are summed before they are shuffled.
  Roots send the same amount every iteration, so their inflow per target is computed once.
  An iteration then shuffles only ``y_k`` (node-sized) to meet the links and
  sums shares by target with map-side partial aggregation, which absorbs
  popular targets.
* Each iteration's ranks are checkpointed to the session's shared
  checkpoint folder, so the plan stays one iteration deep and a lost
  executor costs at most one iteration of recomputation.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankloom.operators.short_ids import full_ids, shorten_ids
from rankloom.runtime import GraphDataError, cut_lineage, shuffle_partitions

MIN_CHUNK = 10_000
# Folded links per partition of the cached link table when no count is given:
# a few hundred MB per task, so partitions fit in executor memory at any scale.
LINKS_PER_PARTITION = 4_000_000


class LinkGraph:
    """An edge table prepared once for repeated rank propagation.

    ``num_nodes`` is the declared N; when omitted it is the number of distinct
    ids among sources and targets.  ``split_threshold`` overrides the fan-out
    above which a source is split (by default the larger of ``MIN_CHUNK`` and
    one partition's share of links).  ``checkpoint_every`` sets how often the
    ranks are materialised; the last iteration always is.

    ``start`` (``node, rank``) gives the ranks that the first iteration sends
    out, in place of 1/N for every source; a source without a row there starts
    from 0.  ``counts`` names a column of ``edges`` that says how many links a
    row stands for; without it every row is one link.

    Roots (sources nothing links to) keep their seed forever, so what they
    send is computed once as a fixed inflow per target.  Every other source
    sends ``y_k(u) / d(u)``; the out-degree travels with the links, so an
    iteration joins only the node-sized ``y_k`` with the partitioned links.
    """

    def __init__(
        self,
        edges: DataFrame,
        num_nodes: int | None = None,
        *,
        start: DataFrame | None = None,
        counts: str | None = None,
        num_partitions: int | None = None,
        split_threshold: int | None = None,
        checkpoint_every: int = 1,
    ) -> None:
        self.spark = edges.sparkSession
        # The node table uses the session's shuffle width; the link table's
        # width is set from the cores and the number of folded links once they are counted.
        node_partitions = num_partitions or shuffle_partitions(self.spark)
        self.checkpoint_every = max(1, checkpoint_every)
        self._cached: list[DataFrame] = []
        self._placed: list[DataFrame] = []

        links = edges.groupBy("src", "dst").agg((F.sum(counts) if counts else F.count("*")).alias("mult"))
        links = links.persist(StorageLevel.MEMORY_AND_DISK)
        degrees = links.groupBy("src").agg(
            F.sum("mult").alias("out_degree"),
            F.count("*").alias("fanout"),
            F.max(F.col("dst").isNull()).alias("null_dst"),
        )
        targets = links.groupBy(F.col("dst").alias("src")).agg(F.lit(True).alias("is_target"))
        # Every id once: its out-links if it has any, and whether anything links to it.
        nodes = degrees.join(targets, "src", "full")
        if start is not None:
            started = start.select(F.col("node").alias("src"), F.col("rank").alias("seed"))
            nodes = nodes.join(started, "src", "left")
        nodes = self.nodes = self._keep(nodes.repartition(node_partitions, "src"))
        # One pass over the node table fills the cache and gives every total.
        stats = nodes.agg(
            F.count("*").alias("ids"),
            F.coalesce(F.sum("fanout"), F.lit(0)).alias("pairs"),
            F.coalesce(F.sum("out_degree"), F.lit(0)).alias("edges"),
            F.coalesce(F.max("fanout"), F.lit(0)).alias("max_fanout"),
            F.max(F.col("src").isNull() | F.coalesce(F.col("null_dst"), F.lit(False))).alias("has_null"),
        ).first()
        if stats["has_null"]:
            links.unpersist()
            self.release()
            raise GraphDataError("edge table holds a null src or dst")
        self.num_pairs = int(stats["pairs"])
        self.num_edges = int(stats["edges"])
        self.partitions = num_partitions or max(
            min(node_partitions, self.spark.sparkContext.defaultParallelism),
            math.ceil(self.num_pairs / LINKS_PER_PARTITION),
        )

        if num_nodes is None:
            num_nodes = int(stats["ids"])
        elif num_nodes <= 0:
            links.unpersist()
            self.release()
            raise GraphDataError(f"node count must be positive, got {num_nodes}")
        self.num_nodes = int(num_nodes)
        self.seed_value = 1.0 / self.num_nodes if self.num_nodes > 0 else 0.0
        seed = F.lit(self.seed_value) if start is None else F.coalesce("seed", F.lit(0.0))
        self.sources = nodes.filter(F.col("out_degree").isNotNull()).select(
            "src", "out_degree", "fanout", F.col("is_target").isNull().alias("is_root"), seed.alias("seed")
        )

        chunk = self.chunk = split_threshold or max(MIN_CHUNK, math.ceil(self.num_pairs / self.partitions))
        split = F.ceil(F.col("fanout") / F.lit(chunk)).cast("int").alias("salts")
        # The links carry what never changes about their source; a seed that all
        # sources share is no column of theirs.
        carried = ["out_degree", "is_root"] + (["seed"] if start is not None else [])
        heavy = self._keep(self.sources.filter(F.col("fanout") > chunk).select("src", split, *carried))
        self.num_heavy = heavy.count() if stats["max_fanout"] > chunk else 0
        # At most pairs / chunk sources can exceed chunk; checked before broadcast.
        bound = max(1, math.ceil(self.num_pairs / chunk))
        if self.num_heavy > bound:
            links.unpersist()
            self.release()
            raise AssertionError("split-source table exceeds its size bound")
        self.heavy = heavy.select("src", "salts") if self.num_heavy else None

        per_source = self.sources.select("src", *carried)
        dealt = None
        if self.heavy is not None:
            # Ranks are dealt anew to the parts in every step, at the session's shuffle width.
            self.partitions = num_partitions or max(self.partitions, node_partitions)
            # Light sources meet their degree by a balanced shuffle join; the
            # split ones get theirs from the bounded broadcast table.
            light = (
                links.join(F.broadcast(self.heavy.select("src")), "src", "left_anti")
                .join(per_source, "src")
                .select("src", "dst", "mult", *carried, F.lit(0).alias("salt"))
            )
            salt = F.pmod(F.xxhash64("dst"), F.col("salts")).cast("int").alias("salt")
            parts = links.join(F.broadcast(heavy), "src").select("src", "dst", "mult", *carried, salt)
            salted = light.unionByName(parts).repartition(self.partitions, "src", "salt")
            salted = salted.sortWithinPartitions("src", "salt")
        else:
            # Two tables that lie dealt and sorted alike are joined in place.
            dealt = self._deal(links, "src").persist(StorageLevel.MEMORY_AND_DISK)
            dealt.count()
            links.unpersist()
            salted = dealt.join(self._keep(self._deal(per_source, "src")), "src")
        self.links = self._keep(salted, StorageLevel.MEMORY_AND_DISK)
        # Fill the partitioned links, then drop the folded copy they came from,
        # so only one edge-sized table stays cached.
        self.links.count()
        (links if dealt is None else dealt).unpersist()
        self._settle_roots("seed" if start is not None else None)

    @classmethod
    def from_tables(
        cls, links: DataFrame, nodes: DataFrame, num_nodes: int, num_edges: int, partitions: int, chunk: int
    ) -> LinkGraph:
        """The graph whose ``links`` and ``nodes`` tables an earlier one prepared and stored."""
        graph = cls.__new__(cls)
        graph.spark, graph.nodes, graph.links = links.sparkSession, nodes, links
        graph.num_nodes, graph.num_edges, graph.partitions, graph.chunk = num_nodes, num_edges, partitions, chunk
        graph.checkpoint_every, graph._cached, graph._placed = 1, [], []
        graph.seed_value = 1.0 / num_nodes if num_nodes > 0 else 0.0
        graph.sources = nodes.filter(F.col("out_degree").isNotNull()).select(
            "src", "out_degree", "fanout", F.col("is_target").isNull().alias("is_root"),
            F.lit(graph.seed_value).alias("seed"),
        )
        graph.heavy = None
        if "salt" in links.columns:
            salts = F.ceil(F.col("fanout") / F.lit(chunk)).cast("int").alias("salts")
            graph.heavy = graph._keep(graph.sources.filter(F.col("fanout") > chunk).select("src", salts))
        graph._settle_roots(None)
        return graph

    def _settle_roots(self, seed: str | None) -> None:
        """Set what the iterations need besides the links: each link's seed and what roots send."""
        self.link_seed = F.col(seed) if seed else F.lit(self.seed_value)
        self.inner_links = self.links.filter(~F.col("is_root"))
        sent = (self.link_seed / F.col("out_degree")) * F.col("mult")
        inflow = self.links.filter(F.col("is_root")).select("dst", sent.alias("c"))
        self.root_inflow = self._keep(inflow.groupBy("dst").agg(F.sum("c").alias("c")))

    def _keep(self, df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> DataFrame:
        df = df.persist(level)
        self._cached.append(df)
        return df

    def release(self) -> None:
        """Drop the persisted link and source tables."""
        for df in self._cached + self._placed:
            df.unpersist()
        self._cached, self._placed = [], []

    # -- rank vectors -------------------------------------------------------

    def seed(self) -> DataFrame:
        """``x_0``: ``node, rank`` of every source, 1/N unless the graph was given other ranks to start from."""
        return self.sources.select(F.col("src").alias("node"), F.col("seed").alias("rank"))

    def carry(self, y: DataFrame | None) -> DataFrame:
        """``x_k`` as ``src, out_degree, rank``: ``y_k`` where a source received rank, else its seed."""
        if y is None:
            return self.sources.select("src", "out_degree", F.col("seed").alias("rank"))
        received = y.select(F.col("node").alias("src"), F.col("rank").alias("received"))
        return self.sources.join(received, "src", "left").select(
            "src",
            "out_degree",
            F.coalesce("received", "seed").alias("rank"),
        )

    def _deal(self, rows: DataFrame, column: str) -> DataFrame:
        return rows.repartition(self.partitions, column).sortWithinPartitions(column)

    def placed(self, ranks: DataFrame) -> DataFrame:
        """``ranks`` dealt by node as the links are by source; for the last two ``y_k`` this is kept."""
        return self._deal(ranks, "node")

    def _keep_placed(self, y: DataFrame) -> None:
        self._placed.append(self.placed(y).persist(StorageLevel.MEMORY_AND_DISK))
        if len(self._placed) > 2:
            self._placed.pop(0).unpersist()

    def _spread(self, ranks: DataFrame, links: DataFrame) -> DataFrame:
        """Shares ``dst, c`` of every link in ``links`` whose source has a row in ``ranks``."""
        share = ranks.select(F.col("node").alias("src"), F.col("rank").alias("r"))
        if self.heavy is not None:
            share = share.join(F.broadcast(self.heavy), "src", "left").select(
                "src",
                "r",
                F.explode(F.sequence(F.lit(0), F.coalesce(F.col("salts"), F.lit(1)) - 1)).alias("salt"),
            )
            flowing = links.join(share, ["src", "salt"])
        else:
            flowing = links.join(share, "src")
        return flowing.select("dst", ((F.col("r") / F.col("out_degree")) * F.col("mult")).alias("c"))

    @staticmethod
    def _gather(shares: DataFrame) -> DataFrame:
        return shares.groupBy(F.col("dst").alias("node")).agg(F.sum("c").alias("rank"))

    def first_step(self) -> DataFrame:
        """``y_1``: every source sends its seed; no join is needed."""
        sent = (self.link_seed / F.col("out_degree")) * F.col("mult")
        return self._gather(self.links.select("dst", sent.alias("c")))

    def next_step(self, y: DataFrame) -> DataFrame:
        """``y_{k+1}`` from ``y_k``: linked-to sources send ``y_k``, roots their fixed inflow."""
        ranks = self.placed(y) if self.heavy is None else y
        return self._gather(self._spread(ranks, self.inner_links).unionByName(self.root_inflow))

    def step(self, ranks: DataFrame) -> DataFrame:
        """One propagation from any rank vector ``node, rank``; nodes without out-links send nothing."""
        return self._gather(self._spread(ranks, self.links))

    def iterate(self, iterations: int) -> Iterator[tuple[int, DataFrame, DataFrame]]:
        """Yield ``(k, x_{k-1}, y_k)`` for k = 1..iterations.

        ``x_{k-1}`` (``src, out_degree, rank``) is a lazy frame, computed only
        if the caller uses it; ``y_k`` (``node, rank``) is materialised every
        ``checkpoint_every`` steps.
        """
        y = None
        for k in range(1, iterations + 1):
            x = self.carry(y)
            y = self.first_step() if y is None else self.next_step(y)
            if k % self.checkpoint_every == 0 or k == iterations:
                y = cut_lineage(y)
                self._keep_placed(y)
            yield k, x, y

    def final_ranks(self, iterations: int) -> DataFrame:
        """``y_K`` for K = ``iterations`` of at least 1, materialised."""
        y = None
        for _, _, y in self.iterate(iterations):
            pass
        return y


def link_ranks(
    edges: DataFrame,
    iterations: int,
    num_nodes: int | None = None,
    check: Callable[[int], None] | None = None,
    **options,
) -> DataFrame:
    """Ranks after ``iterations`` undamped steps: ``node, rank`` for every target.

    With ``iterations <= 0`` no step runs and the seed is returned.  The
    result is materialised before the prepared links are released.  ``check`` is
    called with the number of edges once all have been read, before the first step.
    """
    edges, names = shorten_ids(edges)
    graph = LinkGraph(edges, num_nodes, **options)
    try:
        if check is not None:
            check(graph.num_edges)
        ranks = graph.final_ranks(iterations) if iterations > 0 else cut_lineage(graph.seed())
    finally:
        graph.release()
    return full_ids(ranks, names)


def link_rank_step(edges: DataFrame, ranks: DataFrame) -> DataFrame:
    """One propagation of ``ranks`` over ``edges`` (``x`` in, ``y`` out)."""
    graph = LinkGraph(edges.select("src", "dst"), num_nodes=1)
    try:
        return cut_lineage(graph.step(ranks))
    finally:
        graph.release()


def rank_history(
    edges: DataFrame, iterations: int, num_nodes: int | None = None, **options
) -> DataFrame:
    """``iteration, node, rank``: ``y_k`` for k = 1..iterations, each tagged with k."""
    links, names = shorten_ids(edges.select("src", "dst"))
    graph = LinkGraph(links, num_nodes, **options)
    try:
        parts = [
            y.select(F.lit(k).cast("int").alias("iteration"), "node", "rank")
            for k, _, y in graph.iterate(iterations)
        ]
    finally:
        graph.release()
    if not parts:
        return edges.sparkSession.createDataFrame([], "iteration INT, node STRING, rank DOUBLE")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return full_ids(out, names)
