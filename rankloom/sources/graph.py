"""Graph files: a two-line header, then one ``src dst`` edge per line.

The header is the two lines with the smallest positions: ``N M`` (declared
node and edge counts) and then ``K`` (iterations).  It is found by position,
never by content, because an edge line such as ``2 2`` looks like a header.
Body lines are trimmed and split on runs of ASCII whitespace; the first token
is the source, the second the target, and later tokens are ignored.  Ids are
opaque strings compared byte for byte (``#`` is an ordinary id).

A body line with fewer than two tokens is malformed.  By default reading fails
when such a line would drop data; trailing blank lines are harmless.  With
``on_malformed="truncate"`` the edges stop silently before the first malformed
line, for files whose tail is known to be junk.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rankloom.functions.text import first_two_tokens, has_token, has_two_tokens
from rankloom.runtime import GraphDataError

EDGE_SCHEMA = "line_no BIGINT, src STRING, dst STRING"
HEADER_SCHEMA = "num_nodes BIGINT, num_edges BIGINT, num_iterations INT"

# Lines compressed at once on their way to the task that writes a graph file.
PACKED_LINES = 50_000

_INT_MIN, _INT_MAX = -(2**31), 2**31 - 1
_LONG_MIN, _LONG_MAX = -(2**63), 2**63 - 1


@dataclass(frozen=True)
class GraphHeader:
    """Declared counts of a graph file and the position where its body starts."""

    num_nodes: int
    num_edges: int
    num_iterations: int
    first_line: int
    second_line: int

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(
            [(self.num_nodes, self.num_edges, self.num_iterations)], HEADER_SCHEMA
        )


def _parse_int(text: str, low: int, high: int, what: str) -> int:
    if text is None or not re.fullmatch(r"[+-]?[0-9]+", text):
        raise GraphDataError(f"header {what} is not an integer: {text!r}")
    value = int(text)
    if not low <= value <= high:
        raise GraphDataError(f"header {what} is out of range: {text!r}")
    return value


def read_graph_header(lines: DataFrame) -> GraphHeader:
    """Parse and validate the header of a graph line table.

    Only the two smallest ``line_no`` are fetched (a distributed top-2), then
    their text by a pushed-down filter; the body is never scanned here.
    """
    first_two = [r[0] for r in lines.select("line_no").orderBy("line_no").limit(2).collect()]
    if len(first_two) < 2:
        raise GraphDataError("graph file has no header: fewer than two lines")
    rows = dict(
        lines.filter(F.col("line_no").isin(first_two)).select("line_no", "text").collect()
    )
    # Fields are split on ASCII whitespace only, matching the body rules.
    head_tokens = _ascii_split(rows[first_two[0]])
    if len(head_tokens) < 2:
        raise GraphDataError(f"first header line must hold 'N M': {rows[first_two[0]]!r}")
    num_nodes = _parse_int(head_tokens[0], _LONG_MIN, _LONG_MAX, "node count")
    num_edges = _parse_int(head_tokens[1], _LONG_MIN, _LONG_MAX, "edge count")
    iterations = _parse_int(
        (rows[first_two[1]] or "").strip(" \t\n\x0b\x0c\r"), _INT_MIN, _INT_MAX, "iteration count"
    )
    if num_nodes <= 0:
        raise GraphDataError(f"declared node count must be positive, got {num_nodes}")
    return GraphHeader(num_nodes, num_edges, iterations, first_two[0], first_two[1])


def _ascii_split(text: str | None) -> list[str]:
    return [t for t in re.split(r"[ \t\n\x0b\x0c\r]+", text or "") if t]


def body_lines(lines: DataFrame, header: GraphHeader) -> DataFrame:
    """Body lines with their first two tokens: ``line_no, text, src, dst, ntok``.

    ``ntok`` is the token count capped at 3 (0 blank, 1 one token, 2+ an edge).
    """
    src, dst, ntok = first_two_tokens(F.col("text"))
    return lines.filter(F.col("line_no") > F.lit(header.second_line)).select(
        "line_no", "text", src.alias("src"), dst.alias("dst"), ntok.alias("ntok")
    )


def _parsed_body(lines: DataFrame, header: GraphHeader) -> DataFrame:
    src, dst, _ = first_two_tokens(F.col("text"))
    return lines.filter(F.col("line_no") > F.lit(header.second_line)).select(
        "line_no",
        src.alias("src"),
        dst.alias("dst"),
        has_two_tokens(F.col("text")).alias("is_edge"),
        has_token(F.col("text")).alias("nonblank"),
    )


def _malformed_bounds() -> list[Column]:
    return [
        F.min(F.when(~F.col("is_edge"), F.col("line_no"))).alias("first_bad"),
        F.max(F.when(F.col("nonblank"), F.col("line_no"))).alias("last_nonblank"),
    ]


def _refuse_lost_lines(first_bad: int | None, last_nonblank: int | None) -> None:
    if first_bad is not None and last_nonblank is not None and last_nonblank >= first_bad:
        raise GraphDataError(f"malformed edge line at line_no {first_bad}")


def read_graph_once(lines: DataFrame) -> tuple[GraphHeader, DataFrame, Callable[[int], None]]:
    """Header, edges and a check, for jobs whose first action reads all edges anyway.

    Malformed lines are noted during that action, so the text is not scanned for them
    beforehand.  Call the check after it, with the number of edges it read, and before any
    result is used: it raises what :func:`read_graph` would have raised.
    """
    header = read_graph_header(lines)
    parsed = _parsed_body(lines, header)
    seen = Observation()
    edges = parsed.observe(seen, *_malformed_bounds()).filter("is_edge").select("line_no", "src", "dst")

    def check(num_edges: int) -> None:
        # Spark drops the observed part of a plan that turns out to give no rows.
        found = seen.get if num_edges else parsed.agg(*_malformed_bounds()).first().asDict()
        _refuse_lost_lines(found["first_bad"], found["last_nonblank"])

    return header, edges, check


def read_graph(
    lines: DataFrame, on_malformed: str = "error", header: GraphHeader | None = None
) -> tuple[GraphHeader, DataFrame]:
    """Header and edge table ``(line_no, src, dst)`` of a graph line table.

    ``on_malformed="error"`` raises with the first malformed line number when a
    non-blank line would be lost; ``"truncate"`` keeps only the lines before the
    first malformed one.  One aggregate pass finds both bounds.
    """
    if on_malformed not in ("error", "truncate"):
        raise ValueError("on_malformed must be 'error' or 'truncate'")
    header = header or read_graph_header(lines)
    # The validation pass keeps two line numbers and nothing else; whoever uses
    # the edges parses them in the same scan, so no copy of the graph stays cached.
    parsed = _parsed_body(lines, header)
    first_bad, last_nonblank = parsed.agg(*_malformed_bounds()).first()
    edges = parsed
    if first_bad is not None:
        if on_malformed == "error":
            _refuse_lost_lines(first_bad, last_nonblank)
        # Every line before the first malformed one is an edge; in error mode
        # everything after it is blank.
        edges = parsed.filter(F.col("line_no") < F.lit(first_bad))
    return header, edges.select("line_no", "src", "dst")


def read_graph_truncate(lines: DataFrame) -> tuple[GraphHeader, DataFrame]:
    return read_graph(lines, on_malformed="truncate")


def malformed_graph_lines(lines: DataFrame) -> DataFrame:
    """Body lines that are not edges: ``line_no, text, problem`` ('blank' or 'one_token')."""
    header = read_graph_header(lines)
    body = body_lines(lines, header)
    return body.filter(F.col("ntok") < 2).select(
        "line_no",
        "text",
        F.when(F.col("ntok") == 0, F.lit("blank")).otherwise(F.lit("one_token")).alias("problem"),
    )


def read_graph_file(
    spark: SparkSession, path: str, on_malformed: str = "error"
) -> tuple[GraphHeader, DataFrame]:
    """Read a graph text file from any Hadoop-compatible path."""
    from rankloom.sources.lines import require_single_file, text_lines

    require_single_file(spark, path)
    return read_graph(text_lines(spark, path), on_malformed)


def _pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def packed(lines: list[bytes]) -> pa.RecordBatch:
        text = b"\n".join(lines)
        return pa.RecordBatch.from_pydict(
            {"size": pa.array([len(text)], pa.int64()), "packed": [codec.compress(text, asbytes=True)]}
        )

    codec, lines = pa.Codec("zstd", compression_level=9), []
    for batch in batches:
        lines += batch.column(0).to_pylist()
        if len(lines) >= PACKED_LINES:
            yield packed(lines)
            lines = []
    if lines:
        yield packed(lines)


def _unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for size, packed in zip(*(column.to_pylist() for column in batch.columns)):
            text = pa.decompress(packed, decompressed_size=size, codec="zstd", asbytes=True)
            yield pa.RecordBatch.from_pydict({"text": [text]})


def packed_lines(lines: DataFrame) -> DataFrame:
    """Text ``lines`` in compressed blocks ``size, packed``, in the order they came in."""
    return lines.select(F.col("text").cast("binary")).mapInArrow(_pack, "size long, packed binary")


def write_graph(edges: DataFrame, path: str, iterations: int) -> tuple[DataFrame, DataFrame]:
    """Write an edge table as a graph file: ``N M``, ``K``, then ``src dst`` lines.

    A row whose id is empty, null or holds ASCII whitespace cannot be written
    and is returned as rejected instead.  N counts the distinct ids of the
    written rows.  The file is a single text file; an existing path is refused.
    The rows left out are stored as a table in ``<path>-rejected``.
    Returns ``(written_lines, rejected_rows)``: the lines as
    ``(line_no, text)`` with 0-based positions, and the rows left out.
    """
    spark = edges.sparkSession
    ws = r"[ \t\n\x0B\f\r]"
    ok = (
        F.col("src").isNotNull()
        & F.col("dst").isNotNull()
        & (F.length("src") > 0)
        & (F.length("dst") > 0)
        & ~F.col("src").rlike(ws)
        & ~F.col("dst").rlike(ws)
    )
    from rankloom.runtime import path_exists
    from rankloom.sources.lines import folder_lines

    if path_exists(spark, path):
        raise FileExistsError(f"{path} already exists")
    flagged = edges.select("src", "dst", ok.alias("ok"))
    written = flagged.filter("ok").select("src", "dst")
    flagged.filter(~F.col("ok")).select("src", "dst").write.parquet(f"{path}-rejected")
    num_edges = written.count()
    num_nodes = (
        written.select(F.col("src").alias("id"))
        .union(written.select(F.col("dst").alias("id")))
        .distinct()
        .count()
    )
    head = f"{num_nodes} {num_edges}\n{iterations}"
    # The format is one text file, so one task writes it, and that task puts the
    # header before the first lines it gets.  The shuffle before it keeps reading,
    # filtering, formatting and packing parallel.
    first = F.monotonically_increasing_id() == 0
    body = packed_lines(written.select(F.concat_ws(" ", "src", "dst").alias("text"))).repartition(1)
    body = body.mapInArrow(_unpack, "text binary").select(F.col("text").cast("string").alias("text"))
    if num_edges:
        body = body.select(F.when(first, F.concat(F.lit(f"{head}\n"), "text")).otherwise(F.col("text")).alias("text"))
    else:
        body = spark.createDataFrame([(head,)], "text STRING").coalesce(1)
    body.write.mode("errorifexists").text(path)
    rejected = spark.read.schema("src STRING, dst STRING").parquet(f"{path}-rejected")
    lines = folder_lines(spark, path).select("line_no", "text")
    return lines, rejected


__all__ = [
    "EDGE_SCHEMA",
    "GraphHeader",
    "HEADER_SCHEMA",
    "body_lines",
    "malformed_graph_lines",
    "read_graph",
    "read_graph_file",
    "read_graph_header",
    "read_graph_once",
    "read_graph_truncate",
    "write_graph",
]
