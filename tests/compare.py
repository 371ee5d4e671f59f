"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math

_DUCK_TO_SPARK = {
    "VARCHAR": "string", "BIGINT": "bigint", "INTEGER": "int", "DOUBLE": "double", "DATE": "date",
    "TIMESTAMP": "timestamp_ntz", "BOOLEAN": "boolean", "FLOAT": "float", "SMALLINT": "smallint",
    "TINYINT": "tinyint", "INTEGER[]": "array<int>",
}


def _canon(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (list, tuple)):
        return tuple(_canon(x) for x in v)
    return v


def _sort_key(row):
    key = []
    for v in row:
        if v is None:
            key.append((0, ""))
        elif isinstance(v, float):
            key.append((1, f"{v:.6e}"))
        elif isinstance(v, (dt.date, dt.datetime)):
            key.append((1, v.isoformat()))
        else:
            key.append((1, repr(v)))
    return key


def _same(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def spark_rows(df):
    return [tuple(_canon(v) for v in r) for r in df.collect()]


def duck_rows(con, sql):
    rel = con.sql(sql)
    cols = rel.columns
    types = [str(t) for t in rel.types]
    return cols, types, [tuple(_canon(v) for v in r) for r in rel.fetchall()]


def assert_same_result(df, con, sql, check_types: bool = True):
    cols, types, expected = duck_rows(con, sql)
    assert df.columns == cols, f"columns differ: {df.columns} vs {cols}"
    if check_types:
        spark_types = [f.dataType.simpleString() for f in df.schema.fields]
        duck_types = [_DUCK_TO_SPARK.get(t, t) for t in types]
        assert spark_types == duck_types, f"types differ: {spark_types} vs {duck_types}"
    got = sorted(spark_rows(df), key=_sort_key)
    want = sorted(expected, key=_sort_key)
    assert len(got) == len(want), f"row counts differ: {len(got)} vs {len(want)}"
    for g, w in zip(got, want):
        assert all(_same(a, b) for a, b in zip(g, w)), f"row differs:\n spark {g}\n duck  {w}"
