"""DuckDB statements that state the exact result of the named jobs.

Each constant is a self-contained query over the input tables registered as
views named ``link_lines``, ``link_pairs``, ``state_lines`` and ``rank_lines``.
They restate the rules of every job plainly, with no attention to scale, and
serve as the expected answers the Spark jobs are tested against.  Jobs whose
result is an estimate, an error or in no fixed order have no statement.
"""

from __future__ import annotations

# Whitespace-separated tokens of a line (RE2 syntax).
_TOKENS = r"regexp_extract_all({col}, '[^ \t\n\x0B\f\r]+')"
_NUMBER = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"

# Body edges of the graph file: all lines after the two smallest line_no.
_FILE_EDGES = f"""
hdr AS (SELECT line_no, text FROM link_lines ORDER BY line_no LIMIT 2),
body AS (
  SELECT line_no, text, {_TOKENS.format(col="text")} AS t
  FROM link_lines WHERE line_no > (SELECT max(line_no) FROM hdr)),
edges AS (SELECT line_no, t[1] AS src, t[2] AS dst FROM body WHERE len(t) >= 2),
head AS (
  SELECT CAST({_TOKENS.format(col="(SELECT text FROM hdr ORDER BY line_no LIMIT 1)")}[1] AS BIGINT) AS num_nodes,
         CAST({_TOKENS.format(col="(SELECT text FROM hdr ORDER BY line_no LIMIT 1)")}[2] AS BIGINT) AS num_edges,
         CAST(trim((SELECT text FROM hdr ORDER BY line_no DESC LIMIT 1), ' \t\n\r') AS INTEGER) AS num_iterations)"""

_PAIR_EDGES = """
edges AS (SELECT src, dst FROM link_pairs),
head AS (SELECT COUNT(*) AS num_nodes FROM (SELECT src FROM edges UNION SELECT dst FROM edges))"""

_STATE = f"""
st AS (SELECT line_no, text, {_TOKENS.format(col="text")} AS t FROM state_lines),
state AS (
  SELECT line_no, t[1] AS node, CAST(t[2] AS DOUBLE) AS rank,
         CASE WHEN len(t) > 2 THEN t[3:] ELSE [] END AS outlinks
  FROM st)"""


def _rank_chain(iterations: int) -> str:
    """CTEs x0, y1, x1, ..., y_K of the undamped recurrence over ``edges`` and ``head``."""
    parts = [
        "deg AS (SELECT src, COUNT(*) AS out_degree FROM edges GROUP BY src)",
        "links AS (SELECT src, dst, out_degree FROM edges JOIN deg USING (src))",
        "x0 AS (SELECT src AS node, CAST(1 AS DOUBLE) / (SELECT num_nodes FROM head) AS r FROM deg)",
    ]
    return ",\n".join([*parts, _steps(iterations)])


def _steps(iterations: int) -> str:
    """CTEs y1, x1, ..., y_K, x_K from ``links`` and ``x0``."""
    parts = []
    for k in range(1, iterations + 1):
        parts.append(
            f"y{k} AS (SELECT dst AS node, SUM(r / out_degree) AS r "
            f"FROM links JOIN x{k - 1} ON src = x{k - 1}.node GROUP BY dst)"
        )
        parts.append(
            f"x{k} AS (SELECT node, COALESCE(y{k}.r, x0.r) AS r FROM x0 LEFT JOIN y{k} USING (node))"
        )
    return ",\n".join(parts)


def _with(*blocks: str) -> str:
    return "WITH " + ",\n".join(b.strip() for b in blocks if b.strip()) + "\n"


def _history(iterations: int) -> str:
    return " UNION ALL ".join(
        f"SELECT CAST({k} AS INTEGER) AS iteration, node, r AS rank FROM y{k}"
        for k in range(1, iterations + 1)
    )


FILE_ITERATIONS = 10  # K declared in the graph file's header

# Ranks of the edge table after three iterations, N counted from its ids.
LINK_RANKS = _with(_PAIR_EDGES, _rank_chain(3)) + "SELECT node, r AS rank FROM y3"

# Ranks of the graph file with its declared N and K.
RANK_GRAPH_FILE = _with(_FILE_EDGES, _rank_chain(FILE_ITERATIONS)) + (
    f"SELECT node, r AS rank FROM y{FILE_ITERATIONS}"
)

# One more propagation of those ranks, with no carry-forward of unranked sources.
LINK_RANK_STEP = _with(_PAIR_EDGES, _rank_chain(3)) + """
SELECT l.dst AS node, SUM(y3.r / l.out_degree) AS rank
FROM links l JOIN y3 ON l.src = y3.node GROUP BY l.dst"""

RANK_HISTORY = _with(_PAIR_EDGES, _rank_chain(5)) + _history(5)

RANK_HISTORY_FILE = _with(_FILE_EDGES, _rank_chain(FILE_ITERATIONS)) + _history(FILE_ITERATIONS)

RANK_MASS_BY_ITERATION = _with(
    _FILE_EDGES,
    _rank_chain(FILE_ITERATIONS),
    "targets AS (SELECT DISTINCT dst AS node FROM edges)",
) + " UNION ALL ".join(
    f"""SELECT CAST({k} AS INTEGER) AS iteration,
       (SELECT COALESCE(SUM(r), 0) FROM y{k}) AS total_rank,
       (SELECT COALESCE(SUM(r), 0) FROM y{k} WHERE node NOT IN (SELECT src FROM deg)) AS dangling_rank,
       (SELECT COALESCE(SUM(r), 0) FROM x{k - 1} WHERE node NOT IN (SELECT node FROM targets)) AS root_rank"""
    for k in range(1, FILE_ITERATIONS + 1)
)

ITERATION_CHANGE = _with(_PAIR_EDGES, _rank_chain(10)) + " UNION ALL ".join(
    f"""SELECT CAST({k} AS INTEGER) AS iteration, COALESCE(SUM(d), 0) AS l1_change,
       COALESCE(MAX(d), 0) AS max_change, COUNT(*) FILTER (WHERE d <> 0) AS changed_nodes
FROM (SELECT abs(COALESCE(b.r, 0) - COALESCE(a.r, 0)) AS d
      FROM y{k - 1} a FULL OUTER JOIN y{k} b USING (node))"""
    for k in range(2, 11)
)

TOP_CONTRIBUTORS = _with(_PAIR_EDGES, _rank_chain(3)) + """
, best AS (SELECT node, r AS node_rank FROM y3 ORDER BY r DESC, node LIMIT 10),
shares AS (
  SELECT b.node, b.node_rank, l.src AS source, COUNT(*) * x2.r / l.out_degree AS share
  FROM links l JOIN best b ON l.dst = b.node JOIN x2 ON x2.node = l.src
  GROUP BY b.node, b.node_rank, l.src, x2.r, l.out_degree),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY node ORDER BY share DESC, source) AS INTEGER) AS position
  FROM shares)
SELECT node, node_rank, position, source, share FROM ranked WHERE position <= 5"""

TOP_RANKED = _with(_FILE_EDGES, _rank_chain(FILE_ITERATIONS)) + f"""
SELECT CAST(row_number() OVER (ORDER BY r DESC, node) AS INTEGER) AS position, node, r AS rank
FROM y{FILE_ITERATIONS} ORDER BY r DESC, node LIMIT 100"""

RANK_PERCENTILES = _with(_PAIR_EDGES, _rank_chain(3)) + """
, placed AS (SELECT node, r AS rank, row_number() OVER (ORDER BY r DESC, node) AS position,
                    COUNT(*) OVER () AS n FROM y3)
SELECT node, rank, position,
       CASE WHEN n <= 1 THEN 0.0 ELSE (position - 1) / CAST(n - 1 AS DOUBLE) END AS percentile
FROM placed"""

_HOST = (
    "CASE WHEN regexp_matches(node, '^https?://') THEN "
    "translate(regexp_extract(node, '^https?://([^/?#:]*)', 1), "
    "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') END"
)

RANK_BY_HOST = _with(_FILE_EDGES, _rank_chain(FILE_ITERATIONS)) + f"""
SELECT {_HOST} AS host, COUNT(*) AS nodes, SUM(r) AS total_rank, MAX(r) AS max_rank
FROM y{FILE_ITERATIONS} GROUP BY 1"""

# Per host: totals per iteration paired with the previous one, then when they settle.
RANK_CONVERGENCE_BY_HOST = _with(_FILE_EDGES, _rank_chain(FILE_ITERATIONS)) + f"""
, hist AS ({_history(FILE_ITERATIONS)}),
tot AS (SELECT {_HOST} AS host, iteration, SUM(rank) AS t FROM hist GROUP BY 1, 2),
hosts AS (SELECT DISTINCT host FROM tot WHERE host IS NOT NULL),
grid AS (SELECT host, k FROM hosts, range(2, {FILE_ITERATIONS} + 1) AS r(k)),
pair AS (
  SELECT g.host, g.k, COALESCE(c.t, 0) AS cur, COALESCE(p.t, 0) AS prev
  FROM grid g LEFT JOIN tot c ON c.host = g.host AND c.iteration = g.k
  LEFT JOIN tot p ON p.host = g.host AND p.iteration = g.k - 1),
ch AS (SELECT host, k, cur,
              CASE WHEN greatest(cur, prev) > 0 THEN abs(cur - prev) / greatest(cur, prev) ELSE 0 END AS change
       FROM pair),
agg AS (SELECT host, MAX(k) FILTER (WHERE change > 1e-6) AS last_moving,
               MAX(change) FILTER (WHERE k = {FILE_ITERATIONS}) AS final_change,
               MAX(cur) FILTER (WHERE k = {FILE_ITERATIONS}) AS total_rank
        FROM ch GROUP BY host)
SELECT host,
       CAST(CASE WHEN last_moving IS NULL THEN 2
                 WHEN last_moving < {FILE_ITERATIONS} THEN last_moving + 1 END AS INTEGER) AS settled_at,
       final_change, total_rank
FROM agg"""

TOP_RANKED_PER_HOST = _with(_FILE_EDGES, _rank_chain(FILE_ITERATIONS)) + f"""
, hosted AS (SELECT {_HOST} AS host, node, r AS rank FROM y{FILE_ITERATIONS}),
ranked AS (SELECT host, CAST(row_number() OVER (PARTITION BY host ORDER BY rank DESC, node) AS INTEGER)
                  AS position, node, rank FROM hosted WHERE host IS NOT NULL)
SELECT host, position, node, rank FROM ranked WHERE position <= 3"""

RANK_BY_DEGREE_BAND = _with(_FILE_EDGES, _rank_chain(FILE_ITERATIONS)) + f"""
, indeg AS (SELECT dst AS node, COUNT(*) AS in_degree FROM edges GROUP BY dst)
SELECT CAST(length(bin(in_degree)) - 1 AS INTEGER) AS band, COUNT(*) AS nodes,
       MIN(in_degree) AS min_in_degree, MAX(in_degree) AS max_in_degree,
       SUM(r) AS total_rank, MAX(r) AS max_rank
FROM y{FILE_ITERATIONS} JOIN indeg USING (node) GROUP BY 1"""

DEGREE_RANK_CORRELATION = _with(_FILE_EDGES, _rank_chain(FILE_ITERATIONS)) + f"""
, indeg AS (SELECT dst AS node, COUNT(*) AS in_degree FROM edges GROUP BY dst)
SELECT COUNT(*) AS nodes,
       CASE WHEN COUNT(*) >= 2 AND stddev_pop(in_degree) > 0 AND stddev_pop(r) > 0
            THEN corr(CAST(in_degree AS DOUBLE), r) END AS pearson
FROM y{FILE_ITERATIONS} JOIN indeg USING (node)"""

READ_GRAPH = _with(_FILE_EDGES) + "SELECT line_no, src, dst FROM edges"

READ_GRAPH_TRUNCATE = _with(_FILE_EDGES) + """
SELECT line_no, src, dst FROM edges
WHERE line_no < COALESCE((SELECT MIN(line_no) FROM body WHERE len(t) < 2), 9223372036854775807)"""

READ_GRAPH_HEADER = _with(_FILE_EDGES) + "SELECT num_nodes, num_edges, num_iterations FROM head"

MALFORMED_GRAPH_LINES = _with(_FILE_EDGES) + """
SELECT line_no, text, CASE WHEN len(t) = 0 THEN 'blank' ELSE 'one_token' END AS problem
FROM body WHERE len(t) < 2"""

OUT_DEGREES = _with(_FILE_EDGES) + "SELECT src AS node, COUNT(*) AS out_degree FROM edges GROUP BY src"

IN_DEGREES = _with(_FILE_EDGES) + "SELECT dst AS node, COUNT(*) AS in_degree FROM edges GROUP BY dst"

_ROLES = """
outd AS (SELECT src AS node, COUNT(*) AS out_degree, COUNT(*) FILTER (WHERE src = dst) AS loops
         FROM edges GROUP BY src),
ind AS (SELECT dst AS node, COUNT(*) AS in_degree FROM edges GROUP BY dst)"""

ROOT_NODES = _with(_FILE_EDGES, _ROLES) + """
SELECT node, out_degree FROM outd WHERE node NOT IN (SELECT node FROM ind)"""

DANGLING_NODES = _with(_FILE_EDGES, _ROLES) + """
SELECT node, in_degree FROM ind WHERE node NOT IN (SELECT node FROM outd)"""

SELF_LOOPS = _with(_FILE_EDGES, _ROLES) + "SELECT node, loops, out_degree FROM outd WHERE loops > 0"

REPEATED_EDGES = _with(_FILE_EDGES) + """
SELECT src, dst, COUNT(*) AS copies, MIN(line_no) AS first_line FROM edges
GROUP BY src, dst HAVING COUNT(*) >= 2"""

TOP_OUT_DEGREE = _with(_FILE_EDGES) + """
, d AS (SELECT src AS node, COUNT(*) AS out_degree FROM edges GROUP BY src)
SELECT CAST(row_number() OVER (ORDER BY out_degree DESC, node) AS INTEGER) AS position, node, out_degree,
       out_degree / CAST((SELECT COUNT(*) FROM edges) AS DOUBLE) AS share
FROM d ORDER BY out_degree DESC, node LIMIT 20"""

OUT_DEGREE_HISTOGRAM = _with(_FILE_EDGES) + """
, d AS (SELECT src, COUNT(*) AS out_degree FROM edges GROUP BY src)
SELECT out_degree, COUNT(*) AS sources, out_degree * COUNT(*) AS edges FROM d GROUP BY out_degree"""

_COUNTS = """
ids AS (SELECT src AS node FROM edges UNION SELECT dst FROM edges),
counts AS (
  SELECT (SELECT COUNT(*) FROM edges) AS edges,
         (SELECT COUNT(*) FROM ids) AS nodes,
         (SELECT COUNT(DISTINCT src) FROM edges) AS sources,
         (SELECT COUNT(DISTINCT dst) FROM edges) AS targets,
         (SELECT COUNT(*) FROM (SELECT src FROM edges EXCEPT SELECT dst FROM edges)) AS roots,
         (SELECT COUNT(*) FROM (SELECT dst FROM edges EXCEPT SELECT src FROM edges)) AS dangling,
         (SELECT COUNT(*) FROM edges WHERE src = dst) AS self_loops,
         (SELECT COUNT(*) FROM edges) - (SELECT COUNT(*) FROM (SELECT DISTINCT src, dst FROM edges))
           AS repeated_edges)"""

GRAPH_PROFILE = _with(_FILE_EDGES, _COUNTS) + """
SELECT num_nodes AS declared_nodes, num_edges AS declared_edges, num_iterations AS iterations,
       edges, nodes, sources, targets, roots, dangling, self_loops, repeated_edges
FROM head, counts"""

HEADER_CHECK = _with(_FILE_EDGES, _COUNTS) + """
SELECT 'nodes' AS "check", num_nodes AS declared, nodes AS observed, num_nodes = nodes AS ok FROM head, counts
UNION ALL SELECT 'edges', num_edges, edges, num_edges = edges FROM head, counts
UNION ALL SELECT 'iterations', num_iterations, NULL, num_iterations >= 1 FROM head"""

SEED_RANKS_DECLARED = _with(_FILE_EDGES) + """
SELECT DISTINCT src AS node, CAST(1 AS DOUBLE) / (SELECT num_nodes FROM head) AS rank FROM edges"""

SEED_STATE_FILE = _with(_FILE_EDGES) + """
SELECT src AS node, CAST(1 AS DOUBLE) / (SELECT num_nodes FROM head) AS rank,
       list(dst ORDER BY dst) AS outlinks
FROM edges GROUP BY src"""

SHARED_EDGES = _with(_FILE_EDGES) + """
, a AS (SELECT src, dst, COUNT(*) AS lines_count FROM edges GROUP BY src, dst),
b AS (SELECT src, dst, COUNT(*) AS pairs_count FROM link_pairs GROUP BY src, dst)
SELECT src, dst, lines_count, pairs_count FROM a JOIN b USING (src, dst)"""

BUILD_ADJACENCY = "SELECT src AS node, list(dst ORDER BY dst) AS outlinks FROM link_pairs GROUP BY src"

IN_LINKS = "SELECT dst AS node, list(src ORDER BY src) AS inlinks FROM link_pairs GROUP BY dst"

SEED_RANKS = _with(_PAIR_EDGES) + """
SELECT DISTINCT src AS node, CAST(1 AS DOUBLE) / (SELECT num_nodes FROM head) AS rank FROM edges"""

OUT_DEGREES_STREAM = "SELECT src AS node, COUNT(*) AS out_degree FROM link_pairs GROUP BY src"

IN_DEGREES_STREAM = "SELECT dst AS node, COUNT(*) AS in_degree FROM link_pairs GROUP BY dst"

ADJACENCY_STREAM = BUILD_ADJACENCY

RANK_CONTRIBUTIONS = _with(_STATE) + """
SELECT node AS src, unnest(outlinks) AS dst, rank / len(outlinks) AS contribution
FROM state WHERE len(outlinks) > 0"""

SUM_CONTRIBUTIONS = _with(_STATE) + """
, c AS (SELECT unnest(outlinks) AS dst, rank / len(outlinks) AS contribution
        FROM state WHERE len(outlinks) > 0)
SELECT dst AS node, SUM(contribution) AS rank FROM c GROUP BY dst"""

ITERATE_STATE_FILE = SUM_CONTRIBUTIONS

READ_STATE = _with(_STATE) + "SELECT node, rank, outlinks FROM state"

WRITE_STATE = _with(_STATE) + "SELECT node, rank, list_sort(outlinks) AS outlinks FROM state"

# Of a node on several lines the last one counts, by file name and line number.
_OLD_RANKS = f"""
rl AS (SELECT file, line_no, {_TOKENS.format(col="text")} AS t FROM rank_lines),
old AS (SELECT t[1] AS node, arg_max(CAST(t[2] AS DOUBLE), (file, line_no)) AS rank FROM rl GROUP BY 1)"""

READ_RANKS = _with(_OLD_RANKS) + "SELECT node, rank FROM old"

WRITE_RANKS = _with(_OLD_RANKS) + """
SELECT row_number() OVER (ORDER BY node) - 1 AS position, node, rank FROM old"""

_NEW_RANKS = """
c AS (SELECT unnest(outlinks) AS dst, rank / len(outlinks) AS contribution FROM state WHERE len(outlinks) > 0),
new AS (SELECT dst AS node, SUM(contribution) AS rank FROM c GROUP BY dst)"""

MERGE_RANKS = _with(_STATE, _OLD_RANKS, _NEW_RANKS) + """
SELECT node, COALESCE(new.rank, old.rank) AS rank FROM old FULL JOIN new USING (node)"""

STATE_GRAPH_PROFILE = _with(_STATE) + """
, entries AS (SELECT node, unnest(outlinks) AS dst FROM state)
SELECT COUNT(*) AS lines, CAST(SUM(len(outlinks)) AS BIGINT) AS links,
       COUNT(*) FILTER (WHERE len(outlinks) = 0) AS empty_lines,
       (SELECT COUNT(DISTINCT dst) FROM entries) AS targets,
       (SELECT COUNT(DISTINCT dst) FROM entries WHERE dst NOT IN (SELECT node FROM state)) AS missing_targets,
       (SELECT COUNT(DISTINCT node) FROM state WHERE node NOT IN (SELECT dst FROM entries)) AS unlinked,
       (SELECT COUNT(*) FROM entries WHERE node = dst) AS self_links,
       SUM(rank) AS rank_total, MAX(len(outlinks)) AS max_degree
FROM state"""

# Five more steps from the saved ranks; a node on several lines has all their links.
RESUME_RANK_RUN = _with(
    _STATE,
    """edges AS (SELECT node AS src, unnest(outlinks) AS dst FROM state)""",
    "deg AS (SELECT src, COUNT(*) AS out_degree FROM edges GROUP BY src)",
    "links AS (SELECT src, dst, out_degree FROM edges JOIN deg USING (src))",
    "x0 AS (SELECT node, arg_max(rank, line_no) AS r FROM state GROUP BY node)",
    _steps(5),
) + "SELECT node, r AS rank FROM y5"

_GROWN = """
old_edges AS (SELECT src, dst FROM edges),
all_edges AS (SELECT src, dst FROM old_edges UNION ALL SELECT src, dst FROM link_pairs),
old_ids AS (SELECT src AS node FROM old_edges UNION SELECT dst FROM old_edges),
new_ids AS (SELECT src AS node FROM link_pairs UNION SELECT dst FROM link_pairs)"""

RERANK_WITH_NEW_LINKS = _with(_FILE_EDGES, _GROWN) + f"""
, before AS (
  WITH {_rank_chain(FILE_ITERATIONS)} SELECT node, r FROM y{FILE_ITERATIONS}),
after AS (
  WITH edges AS (SELECT src, dst FROM all_edges),
  grown AS (SELECT num_nodes + (SELECT COUNT(*) FROM new_ids WHERE node NOT IN (SELECT node FROM old_ids))
            AS num_nodes FROM head),
  {_rank_chain(FILE_ITERATIONS).replace("FROM head", "FROM grown")} SELECT node, r FROM y{FILE_ITERATIONS})
SELECT node, before.r AS old_rank, after.r AS new_rank FROM after LEFT JOIN before USING (node)"""

RECRAWL_GRAPH = _with(_FILE_EDGES) + f"""
, old_deg AS (SELECT src AS node, COUNT(*) AS n FROM edges GROUP BY src),
now AS (SELECT src, dst FROM edges WHERE src NOT IN (SELECT src FROM link_pairs)
        UNION ALL SELECT src, dst FROM link_pairs),
new_deg AS (SELECT src AS node, COUNT(*) AS n FROM now GROUP BY src),
ids AS (SELECT src AS node FROM edges UNION SELECT dst FROM edges UNION SELECT src FROM now UNION SELECT dst FROM now),
after AS (
  WITH edges AS (SELECT src, dst FROM now),
  counted AS (SELECT COUNT(*) AS num_nodes FROM (SELECT src FROM now UNION SELECT dst FROM now)),
  {_rank_chain(FILE_ITERATIONS).replace("FROM head", "FROM counted")} SELECT node, r FROM y{FILE_ITERATIONS})
SELECT ids.node, COALESCE(old_deg.n, 0) AS old_links, COALESCE(new_deg.n, 0) AS new_links, after.r AS rank
FROM ids LEFT JOIN old_deg USING (node) LEFT JOIN new_deg USING (node) LEFT JOIN after USING (node)"""

RANK_HOSTS = _with(_FILE_EDGES) + f"""
, host_links AS (
  SELECT {_HOST.replace("node", "src")} AS src, {_HOST.replace("node", "dst")} AS dst FROM edges),
kept AS (SELECT src, dst FROM host_links WHERE src IS NOT NULL AND dst IS NOT NULL),
ranked AS (
  WITH edges AS (SELECT src, dst FROM kept),
  counted AS (SELECT COUNT(*) AS num_nodes FROM (SELECT src FROM kept UNION SELECT dst FROM kept)),
  {_rank_chain(FILE_ITERATIONS).replace("FROM head", "FROM counted")} SELECT node, r FROM y{FILE_ITERATIONS})
SELECT node AS host, r AS rank,
       (SELECT COUNT(DISTINCT src) FROM kept WHERE dst = node AND src <> dst) AS linking_hosts
FROM ranked"""

RANKS_STREAM = LINK_RANKS

LINK_FARMS = _with(_FILE_EDGES) + """,
near AS (SELECT src AS a, dst AS b FROM edges WHERE src <> dst UNION SELECT dst, src FROM edges WHERE src <> dst),
sizes AS (SELECT a, COUNT(*) AS n FROM near GROUP BY a),
linked AS (
  SELECT one.a, COUNT(*) AS n FROM near one JOIN near two ON one.b = two.a
  JOIN near three ON three.a = two.b AND three.b = one.a
  WHERE one.b < two.b GROUP BY one.a)
SELECT node, COALESCE(sizes.n, 0) AS neighbours, COALESCE(linked.n, 0) AS linked_pairs,
       CASE WHEN sizes.n > 1 THEN COALESCE(linked.n, 0) / (sizes.n * (sizes.n - 1) / 2) END AS density
FROM (SELECT src AS node FROM edges UNION SELECT dst FROM edges)
LEFT JOIN sizes ON sizes.a = node LEFT JOIN linked ON linked.a = node"""

MALFORMED_STATE_LINES = f"""
WITH st AS (SELECT line_no, {_TOKENS.format(col="text")} AS t FROM state_lines),
p AS (SELECT line_no, t[1] AS node, len(t) AS n,
             CASE WHEN regexp_full_match(t[2], {_NUMBER}) THEN TRY_CAST(t[2] AS DOUBLE) END AS rank
      FROM st),
c AS (SELECT node, COUNT(*) AS node_lines FROM p WHERE node IS NOT NULL GROUP BY node),
q AS (SELECT line_no, node,
             CASE WHEN n = 0 THEN 'blank' WHEN n = 1 THEN 'no_rank'
                  WHEN rank IS NULL OR isinf(rank) OR isnan(rank) THEN 'bad_rank'
                  WHEN rank < 0 THEN 'negative_rank'
                  WHEN node_lines > 1 THEN 'repeated_node' END AS problem
      FROM p LEFT JOIN c USING (node))
SELECT line_no, node, problem FROM q WHERE problem IS NOT NULL"""

MALFORMED_RANK_LINES = f"""
WITH rl AS (SELECT DISTINCT ON (file, line_no) file, line_no, {_TOKENS.format(col="text")} AS t FROM rank_lines),
p AS (SELECT file, line_no, t[1] AS node, len(t) AS n,
             CASE WHEN regexp_full_match(t[2], {_NUMBER}) THEN TRY_CAST(t[2] AS DOUBLE) END AS rank,
             lag(t[1]) OVER (PARTITION BY file ORDER BY line_no) AS prev_node
      FROM rl),
c AS (SELECT node, COUNT(*) AS node_lines FROM p WHERE node IS NOT NULL GROUP BY node),
q AS (SELECT file, line_no, node,
             CASE WHEN n = 0 THEN 'blank' WHEN n = 1 THEN 'no_rank' WHEN n > 2 THEN 'extra_tokens'
                  WHEN rank IS NULL OR isinf(rank) OR isnan(rank) THEN 'bad_rank'
                  WHEN node_lines > 1 THEN 'repeated_node'
                  WHEN prev_node IS NOT NULL AND node <= prev_node THEN 'out_of_order' END AS problem
      FROM p LEFT JOIN c USING (node))
SELECT file, line_no, node, problem FROM q WHERE problem IS NOT NULL"""

RANK_FILES_STREAM = f"""
WITH rl AS (SELECT file, line_no, {_TOKENS.format(col="text")} AS t FROM rank_lines),
p AS (SELECT file, line_no, t[1] AS node,
             CASE WHEN regexp_full_match(t[2], {_NUMBER}) THEN TRY_CAST(t[2] AS DOUBLE) END AS rank
      FROM rl),
ok AS (SELECT * FROM p WHERE node IS NOT NULL AND rank IS NOT NULL AND NOT isinf(rank) AND NOT isnan(rank))
SELECT node, arg_max(rank, (file, line_no)) AS rank, arg_max(file, (file, line_no)) AS file
FROM ok GROUP BY node"""

EDGES_STREAM = READ_GRAPH

INGEST_GRAPH_FILE = READ_GRAPH


def statements() -> dict[str, str]:
    """Job name to DuckDB statement, for every job with an exact, ordered-or-keyed result."""
    return {
        "link_ranks": LINK_RANKS,
        "rank_graph_file": RANK_GRAPH_FILE,
        "link_rank_step": LINK_RANK_STEP,
        "rank_history": RANK_HISTORY,
        "rank_history_file": RANK_HISTORY_FILE,
        "rank_mass_by_iteration": RANK_MASS_BY_ITERATION,
        "iteration_change": ITERATION_CHANGE,
        "top_contributors": TOP_CONTRIBUTORS,
        "top_ranked": TOP_RANKED,
        "rank_percentiles": RANK_PERCENTILES,
        "rank_by_host": RANK_BY_HOST,
        "top_ranked_per_host": TOP_RANKED_PER_HOST,
        "rank_convergence_by_host": RANK_CONVERGENCE_BY_HOST,
        "rank_by_degree_band": RANK_BY_DEGREE_BAND,
        "degree_rank_correlation": DEGREE_RANK_CORRELATION,
        "read_graph": READ_GRAPH,
        "read_graph_truncate": READ_GRAPH_TRUNCATE,
        "read_graph_header": READ_GRAPH_HEADER,
        "malformed_graph_lines": MALFORMED_GRAPH_LINES,
        "out_degrees": OUT_DEGREES,
        "in_degrees": IN_DEGREES,
        "root_nodes": ROOT_NODES,
        "dangling_nodes": DANGLING_NODES,
        "self_loops": SELF_LOOPS,
        "repeated_edges": REPEATED_EDGES,
        "top_out_degree": TOP_OUT_DEGREE,
        "out_degree_histogram": OUT_DEGREE_HISTOGRAM,
        "graph_profile": GRAPH_PROFILE,
        "header_check": HEADER_CHECK,
        "seed_ranks_declared": SEED_RANKS_DECLARED,
        "seed_state_file": SEED_STATE_FILE,
        "shared_edges": SHARED_EDGES,
        "build_adjacency": BUILD_ADJACENCY,
        "in_links": IN_LINKS,
        "seed_ranks": SEED_RANKS,
        "out_degrees_stream": OUT_DEGREES_STREAM,
        "in_degrees_stream": IN_DEGREES_STREAM,
        "adjacency_stream": ADJACENCY_STREAM,
        "read_state": READ_STATE,
        "write_state": WRITE_STATE,
        "read_ranks": READ_RANKS,
        "write_ranks": WRITE_RANKS,
        "merge_ranks": MERGE_RANKS,
        "state_graph_profile": STATE_GRAPH_PROFILE,
        "resume_rank_run": RESUME_RANK_RUN,
        "rerank_with_new_links": RERANK_WITH_NEW_LINKS,
        "recrawl_graph": RECRAWL_GRAPH,
        "rank_hosts": RANK_HOSTS,
        "link_farms": LINK_FARMS,
        "ranks_stream": RANKS_STREAM,
        "rank_contributions": RANK_CONTRIBUTIONS,
        "sum_contributions": SUM_CONTRIBUTIONS,
        "iterate_state_file": ITERATE_STATE_FILE,
        "malformed_state_lines": MALFORMED_STATE_LINES,
        "malformed_rank_lines": MALFORMED_RANK_LINES,
        "rank_files_stream": RANK_FILES_STREAM,
        "edges_stream": EDGES_STREAM,
        "ingest_graph_file": INGEST_GRAPH_FILE,
    }
