"""Streaming tables fed several files, stopped and resumed."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rankloom.plans.propagation import link_ranks
from rankloom.streaming.batch_log import BatchLog
from rankloom.streaming.jobs import (
    ARRIVALS,
    read_adjacency_table,
    read_degree_table,
    read_edge_table,
    read_link_ranks,
    read_rank_table,
    start_adjacency_table,
    start_degree_table,
    start_edge_ingest,
    start_link_ranking,
    start_rank_table,
    stored_stream,
)


def drop_files(folder, name, columns, batches):
    os.makedirs(folder, exist_ok=True)
    for i, rows in enumerate(batches):
        table = pa.table({c: [r[j] for r in rows] for j, c in enumerate(columns)})
        pq.write_table(table, os.path.join(folder, f"{name}-{i:03d}.parquet"))


def stream(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)


def wait(handles):
    for h in handles if isinstance(handles, tuple) else (handles,):
        h.awaitTermination()


PAIRS = [
    [("a", "b"), ("a", "b"), ("b", "c")],
    [(" a", "b"), ("c", "c"), ("a", "c")],
    [("c", "a"), ("A", "b")],
]


def expected_degrees(batches, side):
    out = {}
    for rows in batches:
        for s, d in rows:
            key = s if side == "out" else d
            out[key] = out.get(key, 0) + 1
    return out


def test_degrees_survive_a_restart(spark, scratch_dir):
    src = os.path.join(scratch_dir, "in")
    ckpt = os.path.join(scratch_dir, "ckpt")
    log = BatchLog(spark, os.path.join(scratch_dir, "table"))
    drop_files(src, "p", ["src", "dst"], PAIRS[:2])
    wait(start_degree_table(stream(spark, src, "src STRING, dst STRING"), "out", log, ckpt))
    # New files land while the job is stopped; the restart picks up only those.
    drop_files(src, "q", ["src", "dst"], PAIRS[2:])
    wait(start_degree_table(stream(spark, src, "src STRING, dst STRING"), "out", log, ckpt))
    got = dict(read_degree_table(log, "out").collect())
    assert got == expected_degrees(PAIRS, "out")


def test_replayed_batch_is_not_doubled(spark, scratch_dir):
    log = BatchLog(spark, os.path.join(scratch_dir, "table"))
    df = spark.createDataFrame([("a", 1)], "node STRING, out_degree BIGINT")
    assert log.write(0, {"degrees": df})
    assert not log.write(0, {"degrees": df})
    assert log.read("degrees", "node STRING, out_degree BIGINT").count() == 1


def test_in_degrees_and_adjacency(spark, scratch_dir):
    src = os.path.join(scratch_dir, "in")
    drop_files(src, "p", ["src", "dst"], PAIRS)
    log = BatchLog(spark, os.path.join(scratch_dir, "deg"))
    wait(start_degree_table(stream(spark, src, "src STRING, dst STRING"), "in", log, os.path.join(scratch_dir, "c1")))
    assert dict(read_degree_table(log, "in").collect()) == expected_degrees(PAIRS, "in")
    adj_log = BatchLog(spark, os.path.join(scratch_dir, "adj"))
    wait(start_adjacency_table(stream(spark, src, "src STRING, dst STRING"), adj_log, os.path.join(scratch_dir, "c2")))
    got = {r.node: r.outlinks for r in read_adjacency_table(adj_log).collect()}
    want = {}
    for rows in PAIRS:
        for s, d in rows:
            want.setdefault(s, []).append(d)
    assert got == {k: sorted(v) for k, v in want.items()}


def test_header_is_held_back_whenever_it_arrives(spark, scratch_dir):
    src = os.path.join(scratch_dir, "in")
    batches = [
        [(5, "A B"), (7, "B C x"), (8, "   ")],
        [(1, "3 3"), (6, "one")],
        [(0, "9 9"), (9, "C A")],
    ]
    drop_files(src, "l", ["line_no", "text"], batches)
    log = BatchLog(spark, os.path.join(scratch_dir, "edges"))
    wait(start_edge_ingest(stream(spark, src, "line_no BIGINT, text STRING"), log, os.path.join(scratch_dir, "c")))
    got = sorted(tuple(r) for r in read_edge_table(log).collect())
    assert got == [(5, "A", "B"), (7, "B", "C"), (9, "C", "A")]
    rejected = sorted(r.line_no for r in log.read("rejected", "line_no BIGINT, text STRING").collect())
    assert rejected == [6, 8]


def test_latest_rank_line_wins(spark, scratch_dir):
    src = os.path.join(scratch_dir, "in")
    batches = [
        [("part-r-00001", 0, "A\t0.5"), ("part-r-00000", 3, "B\t1.0E-4")],
        [("part-r-00000", 0, "A\t0.25"), ("part-r-00002", 0, "bad"), ("part-r-00002", 1, "C\tx")],
        [("part-r-00000", 4, "B\t2.0")],
    ]
    drop_files(src, "r", ["file", "line_no", "text"], batches)
    log = BatchLog(spark, os.path.join(scratch_dir, "ranks"))
    wait(start_rank_table(stream(spark, src, "file STRING, line_no BIGINT, text STRING"), log, os.path.join(scratch_dir, "c")))
    got = {r.node: (r.rank, r.file) for r in read_rank_table(log).collect()}
    assert got == {"A": (0.5, "part-r-00001"), "B": (2.0, "part-r-00000")}
    rejected = log.read("rejected", "file STRING, line_no BIGINT, text STRING").select(F.col("line_no"))
    assert sorted(r.line_no for r in rejected.collect()) == [0, 1]


def test_ranks_follow_the_links_across_a_restart(spark, scratch_dir):
    src, ckpt = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "ckpt")
    log = BatchLog(spark, os.path.join(scratch_dir, "table"))
    assert read_link_ranks(log).collect() == []
    for stop in (1, 3):
        drop_files(src, f"until{stop}", ["src", "dst"], PAIRS[:1] if stop == 1 else PAIRS[1:])
        wait(start_link_ranking(stream(spark, src, "src STRING, dst STRING"), log, ckpt, 3))
        so_far = [link for rows in PAIRS[:stop] for link in rows]
        want = dict(link_ranks(spark.createDataFrame(so_far, "src STRING, dst STRING"), 3).collect())
        assert dict(read_link_ranks(log).collect()) == pytest.approx(want)


def test_a_new_link_adds_one_row_to_the_adjacency_log(spark, scratch_dir):
    src = os.path.join(scratch_dir, "in")
    drop_files(src, "p", ["src", "dst"], [[("hub", str(i)) for i in range(50)], [("hub", "7"), ("hub", "7")]])
    log = BatchLog(spark, os.path.join(scratch_dir, "adj"))
    wait(start_adjacency_table(stream(spark, src, "src STRING, dst STRING"), log, os.path.join(scratch_dir, "c")))
    written = log.read("links", "src STRING, dst STRING, links BIGINT").groupBy("batch_id").count()
    assert dict(written.collect()) == {0: 50, 1: 1}
    ((node, outlinks),) = read_adjacency_table(log).collect()
    assert (node, outlinks) == ("hub", sorted([str(i) for i in range(50)] + ["7", "7"]))


def test_a_table_of_many_files_arrives_in_few_batches(spark, scratch_dir):
    links = [[(f"s{i % 7}", f"t{i}-{j}") for j in range(20)] for i in range(24)]
    drop_files(os.path.join(scratch_dir, "link_pairs.parquet"), "p", ["src", "dst"], links)
    log = BatchLog(spark, os.path.join(scratch_dir, "table"))
    edges = stored_stream(spark, scratch_dir, "link_pairs")
    wait(start_degree_table(edges, "out", log, os.path.join(scratch_dir, "c")))
    assert 1 < len(log.committed("degrees")) <= ARRIVALS + 1
    assert dict(read_degree_table(log, "out").collect()) == expected_degrees(links, "out")
