"""Comparison of Spark results with DuckDB reference SQL over the same Parquet tables."""

import glob
import math
import os

import duckdb


def duck(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    if isinstance(v, bytes | bytearray):
        return bytes(v)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__), x if not isinstance(x, tuple) else str(x)) for x in row)


def assert_same_rows(spark_df, data_dir: str, sql: str, digits: int = 6, rel: float = 1e-6):
    rows = [tuple(r) for r in spark_df.collect()]
    cols = spark_df.columns
    dcols, drows = duck(data_dir, sql)
    assert [c.lower() for c in cols] == [c.lower() for c in dcols], (cols, dcols)
    assert len(rows) == len(drows), (len(rows), len(drows))
    a = sorted((tuple(_norm(v, digits) for v in r) for r in rows), key=_key)
    b = sorted((tuple(_norm(v, digits) for v in r) for r in drows), key=_key)
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=2 * 10 ** -digits), (ra, rb)
            elif isinstance(x, tuple) and isinstance(y, tuple):
                assert len(x) == len(y), (ra, rb)
                for p, q in zip(x, y):
                    if isinstance(p, float) and isinstance(q, float):
                        assert math.isclose(p, q, rel_tol=rel, abs_tol=2 * 10 ** -digits), (ra, rb)
                    else:
                        assert p == q, (ra, rb)
            else:
                assert x == y, (ra, rb)
