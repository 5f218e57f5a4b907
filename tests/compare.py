"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import contextlib
import datetime
import decimal
import io
import math

DUCK_TO_SPARK = {
    "BIGINT": "bigint", "INTEGER": "int", "VARCHAR": "string", "DATE": "date",
    "DOUBLE": "double", "TIMESTAMP": "timestamp_ntz", "BOOLEAN": "boolean",
}


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (1, f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return (1, f"{v:.6f}")
    if isinstance(v, (datetime.date, datetime.datetime)):
        return (1, v.isoformat())
    return (1, str(v))


def spark_rows(df):
    return [tuple(_norm(v) for v in row) for row in df.collect()]


def duck_rows(con, sql):
    rel = con.sql(sql)
    return rel.columns, [str(t) for t in rel.types], [tuple(_norm(v) for v in r) for r in rel.fetchall()]


def duck_type(t: str) -> str:
    t = t.upper()
    if t.startswith("DECIMAL"):
        return t.lower().replace(" ", "")
    return DUCK_TO_SPARK.get(t, t.lower())


def assert_same(df, con, sql):
    cols, types, expected = duck_rows(con, sql)
    assert df.columns == cols, f"columns {df.columns} != {cols}"
    spark_types = [f.dataType.simpleString() for f in df.schema.fields]
    assert spark_types == [duck_type(t) for t in types], f"types {spark_types} != {types}"
    got = spark_rows(df)
    assert len(got) == len(expected), f"row count {len(got)} != {len(expected)}"
    assert sorted(got) == sorted(expected)


def plan_of(df) -> str:
    """The physical plan as ``explain()`` prints it."""
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        df.explain()
    return text.getvalue()
