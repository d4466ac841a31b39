"""Compare a Spark DataFrame with DuckDB SQL over Parquet tables, as multisets of rows."""

from __future__ import annotations

import glob
import os
from collections import Counter
from decimal import Decimal

import duckdb


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(f"{folder}/*.parquet"):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if v != v else round(v, 9)
    if isinstance(v, Decimal):
        return str(v.normalize()) if v != 0 else "0"
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of_sql(con, sql: str):
    rel = con.sql(sql)
    table = rel.to_arrow_table() if hasattr(rel, "to_arrow_table") else rel.arrow()
    return list(table.column_names), table.to_pylist()


def assert_matches_sql(df, con, sql: str):
    cols, expected = rows_of_sql(con, sql)
    assert df.columns == cols, (df.columns, cols)
    got = df.toArrow().to_pylist()
    a = Counter(tuple(_norm(r[c]) for c in cols) for r in got)
    b = Counter(tuple(_norm(r[c]) for c in cols) for r in expected)
    assert a == b, {"only_spark": list((a - b).items())[:3], "only_sql": list((b - a).items())[:3]}
