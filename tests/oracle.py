"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = (
    "deals deal_tsv purchases purchase_text copy_lines link_lines weight_lines age_lines "
    "embeddings customer orders lineitem events"
).split()


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every input table of ``data_dir`` as a view."""
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    return v


def normalized(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def compare(spark_df, con, sql: str, digits: int = 6) -> tuple[bool, str]:
    """Multiset comparison after rounding doubles to ``digits`` places."""
    got_rows = spark_df.collect()
    exp = con.execute(sql)
    exp_cols = [d[0] for d in exp.description]
    exp_rows = exp.fetchall()
    if list(spark_df.columns) != exp_cols:
        return False, f"columns differ: {spark_df.columns} vs {exp_cols}"
    got, want = normalized(got_rows, digits), normalized(exp_rows, digits)
    if got == want:
        return True, f"{len(got_rows)} rows"
    missing = list((want - got).items())[:3]
    extra = list((got - want).items())[:3]
    return False, f"{len(got_rows)} vs {len(exp_rows)} rows; missing {missing}; extra {extra}"
