"""Shared fixtures: one local Spark session, the data folders, and a DuckDB comparer."""

from __future__ import annotations

import math
import os
import tempfile

import pytest

from smogcast.session import local_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    checkpoint = tempfile.mkdtemp(prefix="smogcast-tests-")
    session = local_session(cores=4, shuffle_partitions=8, extra={"spark.checkpoint.dir": checkpoint})
    session.sparkContext.setCheckpointDir(checkpoint)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


def duck_rows(data_dir: str, sql: str):
    """Run reference SQL in DuckDB with the delivered tables registered as views."""
    import duckdb

    con = duckdb.connect()
    for name in os.listdir(data_dir):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{os.path.join(data_dir, name)}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _same(a, b, rel: float, abs_: float) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def assert_same_rows(df, cols_rows, key=None, rel: float = 1e-9, abs_: float = 1e-9, max_report: int = 5):
    """Compare a Spark DataFrame with (columns, rows) from DuckDB, as multisets of rows.

    Columns are matched by name; rows are ordered by ``key`` (or all columns) first.
    """
    cols, rows = cols_rows
    assert list(df.columns) == list(cols), f"columns differ: {df.columns} vs {cols}"
    got = [tuple(r) for r in df.collect()]
    want = [tuple(r) for r in rows]
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs reference {len(want)}"
    idx = [cols.index(k) for k in key] if key else list(range(len(cols)))

    def sort_key(r):
        return tuple((x is None, str(_norm(x))) for x in (r[i] for i in idx))

    got.sort(key=sort_key)
    want.sort(key=sort_key)
    bad = []
    for g, w in zip(got, want):
        for c, x, y in zip(cols, g, w):
            if not _same(x, y, rel, abs_):
                bad.append((c, g, w))
                break
        if len(bad) >= max_report:
            break
    assert not bad, "mismatches:\n" + "\n".join(f"{c}: {g} != {w}" for c, g, w in bad)
