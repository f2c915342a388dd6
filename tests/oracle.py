"""Compare a Spark result with reference SQL run by DuckDB over the same tables.

The Spark result is written to Parquet and both sides are compared inside
DuckDB as multisets of rows (EXCEPT ALL both ways), with doubles rounded and
NaN read as null, so even results of millions of rows compare quickly.
"""

from __future__ import annotations

import glob
import os
import tempfile

import duckdb


def connect(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(base_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normal(con, relation: str, columns: list[str], digits: int) -> str:
    types = dict(con.execute(f"SELECT column_name, column_type FROM (DESCRIBE {relation})").fetchall())
    parts = []
    for c in columns:
        q = f'"{c}"'
        t = types[c].upper()
        if t in ("DOUBLE", "FLOAT", "REAL") or t.startswith("DECIMAL"):
            e = f"CASE WHEN isnan({q}::DOUBLE) THEN NULL ELSE round({q}::DOUBLE, {digits}) END"
            e = f"CASE WHEN {e} = round({e}) THEN CAST(CAST({e} AS HUGEINT) AS VARCHAR) ELSE CAST({e} AS VARCHAR) END"
        elif "TIMESTAMP" in t or t == "DATE":
            e = f"CAST(CAST({q} AS TIMESTAMP) AS VARCHAR)"
        elif t in ("TINYINT", "SMALLINT", "INTEGER", "BIGINT", "HUGEINT", "UBIGINT", "UINTEGER"):
            e = f"CAST({q} AS VARCHAR)"
        else:
            e = f"CAST({q} AS VARCHAR)"
        parts.append(f"{e} AS {q}")
    return f"SELECT {', '.join(parts)} FROM {relation}"


def assert_matches_sql(df, sql: str, base_dir: str, digits: int = 6) -> int:
    """Assert the Spark DataFrame equals the SQL result as a multiset of rows."""
    out = tempfile.mkdtemp(prefix="run-oracle-")
    path = os.path.join(out, "result")
    df.write.parquet(path)
    con = connect(base_dir)
    con.execute(f"CREATE VIEW got AS SELECT * FROM read_parquet('{path}/*.parquet')")
    con.execute(f"CREATE VIEW want AS {sql}")
    got_cols = [r[0] for r in con.execute("SELECT column_name FROM (DESCRIBE got)").fetchall()]
    want_cols = [r[0] for r in con.execute("SELECT column_name FROM (DESCRIBE want)").fetchall()]
    assert sorted(got_cols) == sorted(want_cols), (got_cols, want_cols)
    g = _normal(con, "got", got_cols, digits)
    w = _normal(con, "want", got_cols, digits)
    n_got = con.execute("SELECT count(*) FROM got").fetchone()[0]
    n_want = con.execute("SELECT count(*) FROM want").fetchone()[0]
    extra = con.execute(f"SELECT * FROM ({g} EXCEPT ALL {w}) LIMIT 3").fetchall()
    missing = con.execute(f"SELECT * FROM ({w} EXCEPT ALL {g}) LIMIT 3").fetchall()
    assert n_got == n_want and not extra and not missing, (
        f"spark {n_got} rows, sql {n_want}; only in spark: {extra}; only in sql: {missing}"
    )
    return n_got
