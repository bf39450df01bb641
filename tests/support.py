"""Helpers shared by the tests: DuckDB over the same files and row comparison."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
from collections import Counter
from decimal import Decimal

import duckdb

from premia.plans import reference_sql

INPUT_TABLES = ("premium_charges", "contract_export", "accounting_close")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def canon(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, Decimal):
        return ("n", value.normalize() if value != 0 else Decimal(0))
    if isinstance(value, float):
        if math.isnan(value):
            return ("f", "nan")
        return ("f", float(f"{value:.9g}"))
    if isinstance(value, int):
        return ("n", Decimal(value))
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", value)
    return value


def canon_rows(rows):
    return [tuple(canon(v) for v in row) for row in rows]


def spark_rows(df):
    return canon_rows([tuple(r) for r in df.collect()])


def sql_rows(con, sql):
    return canon_rows(con.execute(sql).fetchall())


def assert_same_multiset(actual, expected, label=""):
    a, e = Counter(actual), Counter(expected)
    if a != e:
        missing = list((e - a).elements())[:5]
        extra = list((a - e).elements())[:5]
        raise AssertionError(
            f"{label}: {sum(a.values())} rows vs {sum(e.values())} expected\n"
            f"  missing (first 5): {missing}\n  unexpected (first 5): {extra}"
        )


def _normalized(con, relation_sql: str) -> str:
    """A SELECT over ``relation_sql`` with types made comparable across engines."""
    described = con.execute(f"DESCRIBE {relation_sql}").fetchall()
    cols = []
    for name, dtype, *_ in described:
        q = f'"{name}"'
        t = dtype.upper()
        if t.startswith("TIMESTAMP"):
            cols.append(f"CAST({q} AS TIMESTAMP) AS {q}")
        elif t in ("DOUBLE", "FLOAT", "REAL"):
            cols.append(f"round({q}, 9) AS {q}")
        elif t.startswith("DECIMAL") or t in ("HUGEINT", "INTEGER", "BIGINT", "SMALLINT", "TINYINT", "UBIGINT"):
            cols.append(f"CAST({q} AS DECIMAL(38, 9)) AS {q}")
        else:
            cols.append(q)
    return f"SELECT {', '.join(cols)} FROM ({relation_sql})"


def assert_same_as_sql(df, con, sql, label, scratch_dir=None):
    """The Spark result equals the rows of ``sql`` as a multiset (compared in DuckDB)."""
    folder = tempfile.mkdtemp(prefix="premia-compare-", dir=scratch_dir)
    out = os.path.join(folder, "result")
    df.write.parquet(out)
    got = _normalized(con, f"SELECT * FROM read_parquet('{out}/*.parquet')")
    want = _normalized(con, sql)
    got_cols = [r[0] for r in con.execute(f"DESCRIBE {got}").fetchall()]
    want_cols = [r[0] for r in con.execute(f"DESCRIBE {want}").fetchall()]
    assert got_cols == want_cols, f"{label}: columns {got_cols} vs {want_cols}"
    extra = con.execute(f"SELECT * FROM ({got}) EXCEPT ALL SELECT * FROM ({want})").fetchall()
    missing = con.execute(f"SELECT * FROM ({want}) EXCEPT ALL SELECT * FROM ({got})").fetchall()
    if extra or missing:
        n_got = con.execute(f"SELECT count(*) FROM ({got})").fetchall()[0][0]
        n_want = con.execute(f"SELECT count(*) FROM ({want})").fetchall()[0][0]
        raise AssertionError(
            f"{label}: {n_got} rows vs {n_want} expected; {len(extra)} unexpected, {len(missing)} missing\n"
            f"  unexpected (first 5): {extra[:5]}\n  missing (first 5): {missing[:5]}"
        )


def assert_matches_reference(df, con, name, ordered=False, order_columns=None):
    """The Spark result equals the reference SQL of ``name``; optionally also in order."""
    sql = reference_sql.statement(name)
    assert_same_as_sql(df, con, sql, name)
    if ordered:
        cols = order_columns or df.columns
        got = spark_rows(df.select(*cols))
        want = sql_rows(con, f"SELECT {', '.join(cols)} FROM ({sql})")
        assert got == want, f"{name}: same rows in a different order"


def assert_same_frames(a, b, label=""):
    """Two Spark DataFrames hold the same rows as a multiset (checked in Spark)."""
    extra = a.exceptAll(b)
    missing = b.exceptAll(a)
    n_extra, n_missing = extra.count(), missing.count()
    if n_extra or n_missing:
        raise AssertionError(
            f"{label}: {n_extra} unexpected, {n_missing} missing\n"
            f"  unexpected: {extra.take(5)}\n  missing: {missing.take(5)}"
        )
