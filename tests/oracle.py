"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

FEED_TABLES = ("market_fact", "product_dim", "region_dim", "erp_sales")


def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd, from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


def table_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in FEED_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _key(row) -> tuple:
    """The non-float part of a row, used to pair rows before comparing floats."""
    return tuple(
        ("f",) if isinstance(v, float) else (v.isoformat() if hasattr(v, "isoformat") else v)
        for v in row
    )


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, float) or isinstance(b, float):
        return a is not None and b is not None and math.isclose(float(a), float(b), rel_tol=rel)
    return _key((a,)) == _key((b,))


def _sort_key(row):
    return tuple((0, v) if isinstance(v, float) and not math.isnan(v) else (1, 0) if v is None else (2, 0)
                 if isinstance(v, float) else (3, str(v)) for v in row)


def assert_same_rows(spark_df, sql: str, folder: str, rel: float = 1e-7) -> None:
    """Same columns and the same multiset of rows; floats equal within ``rel``."""
    cols, expected = duckdb_rows(sql, folder)
    got = [tuple(r) for r in spark_df.collect()]
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    assert len(got) == len(expected), f"row count: spark {len(got)} vs duckdb {len(expected)}"
    by_key_a: dict = {}
    by_key_b: dict = {}
    for r in got:
        by_key_a.setdefault(_key(r), []).append(r)
    for r in expected:
        by_key_b.setdefault(_key(r), []).append(r)
    missing = [k for k in by_key_b if len(by_key_a.get(k, [])) != len(by_key_b[k])]
    assert not missing, f"groups differ, e.g. {missing[:3]}"
    for k, rows_b in by_key_b.items():
        rows_a = sorted(by_key_a[k], key=_sort_key)
        rows_b = sorted(rows_b, key=_sort_key)
        for ra, rb in zip(rows_a, rows_b):
            assert all(_close(x, y, rel) for x, y in zip(ra, rb)), f"row differs: {ra} vs {rb}"
