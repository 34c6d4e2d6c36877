"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

TABLES = ("loan_requests", "partner_themes", "poverty_regions", "export_lines", "loan_snapshots", "export_manifest")


def duckdb_rows(base: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    try:
        con.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base}/{name}.parquet')")
        rel = con.sql(sql)
        cols = list(rel.columns)
        rows = rel.fetchall()
    finally:
        con.close()
    return cols, rows


def _norm(value, digits: int):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, digits)
    if hasattr(value, "tzinfo") and getattr(value, "tzinfo", None) is not None:
        return value.replace(tzinfo=None)
    return value


def normalise(rows, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def assert_same_rows(df, base: str, sql: str, digits: int = 9) -> None:
    """Same columns in the same order, and the same multiset of rows."""
    cols, expected = duckdb_rows(base, sql)
    assert df.columns == cols, f"columns differ: {df.columns} vs {cols}"
    got = normalise([tuple(r) for r in df.collect()], digits)
    want = normalise(expected, digits)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:3]}, extra e.g. {list(extra)[:3]}"
    )
