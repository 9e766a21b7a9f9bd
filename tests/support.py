"""Helpers for tests: a DuckDB connection over the tables and row multisets."""

from __future__ import annotations

import glob
import math
import os
from collections import Counter
from datetime import date, datetime

import duckdb
import pandas as pd


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with every ``*.parquet`` table of ``tables_dir`` as a view of its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _cell(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, date) and not isinstance(v, datetime):
        v = pd.Timestamp(v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if hasattr(v, "item"):
        return _cell(v.item())
    return v


def rows(pdf: pd.DataFrame) -> Counter:
    """The rows of a pandas frame as a multiset of normalised tuples."""
    pdf = pdf.astype(object).where(pdf.notna(), None)
    return Counter(tuple(_cell(v) for v in r) for r in pdf.itertuples(index=False, name=None))


def spark_rows(df) -> tuple[list[str], Counter]:
    pdf = df.toPandas()
    return list(pdf.columns), rows(pdf)


def sql_rows(con, sql: str) -> tuple[list[str], Counter]:
    pdf = con.execute(sql).fetchdf()
    return list(pdf.columns), rows(pdf)


def diff(a: Counter, b: Counter, n: int = 5) -> str:
    return (
        f"spark-only {sum((a - b).values())}: {list((a - b).elements())[:n]}\n"
        f"sql-only {sum((b - a).values())}: {list((b - a).elements())[:n]}"
    )


def collect_set(df) -> Counter:
    """Rows of a Spark DataFrame as a multiset of plain tuples."""
    return Counter(tuple(r) for r in df.collect())


def plan_text(df) -> str:
    """The physical plan as ``explain`` prints it."""
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()
