"""Shared fixtures: one local Spark session, DuckDB views over the same tables, and a
multiset comparison of results.

The folder holding ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd`` comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb
import pytest

from orderlens.session import build_session
from orderlens.sources.tables import SCHEMAS, table_path

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(DATA_ROOT, name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    warehouse = str(tmp_path_factory.mktemp("warehouse"))
    session = build_session("local[4]", "orderlens-tests", shuffle_partitions=8,
                            extra={"spark.sql.warehouse.dir": warehouse})
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    session.sparkContext.setLogLevel("ERROR")
    yield session


_duck_cache: dict[str, duckdb.DuckDBPyConnection] = {}


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per table of ``folder``."""
    if folder not in _duck_cache:
        con = duckdb.connect()
        for name in SCHEMAS:
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(folder, name)}')")
        _duck_cache[folder] = con
    return _duck_cache[folder]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, Decimal):
        return v.normalize() if v == v else None
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((1, ""))
        elif isinstance(v, float):
            out.append((0, f"{v:.6g}"))
        elif isinstance(v, (dt.date, dt.datetime)):
            out.append((0, v.isoformat()))
        else:
            out.append((0, repr(v)))
    return tuple(out)


def _same(a, b, rel):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, Decimal) or isinstance(b, Decimal):
        return Decimal(str(a)) == Decimal(str(b))
    return a == b


def assert_rows_equal(actual: list[tuple], expected: list[tuple], ordered: bool = False,
                      rel: float = 1e-9) -> None:
    """Rows are equal as multisets (or as lists when ``ordered``), floats within ``rel``."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    a = [tuple(_norm(v) for v in r) for r in actual]
    e = [tuple(_norm(v) for v in r) for r in expected]
    if not ordered:
        a.sort(key=_sort_key)
        e.sort(key=_sort_key)
    for i, (x, y) in enumerate(zip(a, e)):
        assert len(x) == len(y)
        for j, (p, q) in enumerate(zip(x, y)):
            assert _same(p, q, rel), f"row {i} col {j}: {x} != {y}"


def assert_matches_sql(df, sql: str, folder: str, ordered: bool = False, rel: float = 1e-9) -> None:
    """A Spark result equals DuckDB's result of ``sql`` over the tables of ``folder``."""
    actual = [tuple(r) for r in df.collect()]
    con = duck(folder)
    rel_ = con.sql(sql)
    expected = rel_.fetchall()
    assert [c for c in df.columns] == [c for c in rel_.columns], (df.columns, rel_.columns)
    assert_rows_equal(actual, expected, ordered=ordered, rel=rel)
