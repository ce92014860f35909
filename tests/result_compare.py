"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math

import duckdb

TABLES = ("link_lines", "link_pairs", "state_lines", "rank_lines")


def duck_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, [tuple(r) for r in rel.fetchall()]


def _key(row: tuple) -> tuple:
    return tuple("" if isinstance(v, float) else repr(v) for v in row)


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-18)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same(spark_rows: list, duck: list[tuple], rel: float = 1e-9) -> None:
    left = sorted((tuple(r) for r in spark_rows), key=_key)
    right = sorted(duck, key=_key)
    assert len(left) == len(right), f"row counts differ: {len(left)} vs {len(right)}"
    for a, b in zip(left, right):
        assert len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b)), f"{a} != {b}"
