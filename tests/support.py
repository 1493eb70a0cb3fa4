"""Helpers for comparing Spark results with DuckDB statements and with each other."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("claims", "patients", "diagnosis_costs", "claim_file_lines")


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


def tables_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duckdb_result(tables: str, sql: str) -> pd.DataFrame:
    """Run sql in DuckDB with each table of the folder registered as a view."""
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    try:
        return con.execute(sql).df()
    finally:
        con.close()


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if hasattr(v, "isoformat"):
        return v.isoformat()[:10]
    if hasattr(v, "item"):
        return _norm_value(v.item())
    return v


def _rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        row = []
        for v in rec:
            if v is pd.NaT or v is pd.NA:
                v = None
            elif isinstance(v, float) and math.isnan(v):
                v = None
            row.append(_norm_value(v))
        out.append(tuple(row))
    return out


def _key(row: tuple) -> tuple:
    """Sort key that orders mixed values, NULLs first, floats rounded so near-equal ones tie."""
    out = []
    for v in row:
        if v is None:
            out.append((0, "", 0))
        elif isinstance(v, bool):
            out.append((1, "bool", int(v)))
        elif isinstance(v, (int, float)):
            out.append((1, "num", round(float(v), 6)))
        else:
            out.append((1, type(v).__name__, v))
    return tuple(out)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame,
                     order_by: list[str] | None = None,
                     rel: float = 1e-9, abs_tol: float = 1e-6) -> None:
    """Assert two frames hold the same rows as a multiset, floats within tolerance.

    With order_by, the actual rows must also come in the same sequence of those
    columns as the expected rows; rows tied on them may come in any order.
    NaN and NULL are both treated as missing, since pandas cannot tell them apart.
    """
    cols = list(actual.columns)
    assert cols == list(expected.columns), (cols, list(expected.columns))
    if order_by:
        sa = _rows(actual, order_by)
        se = _rows(expected, order_by)
        assert len(sa) == len(se), f"row counts differ: {len(sa)} vs {len(se)}"
        for i, (ra, re_) in enumerate(zip(sa, se)):
            _same_row(order_by, i, ra, re_, rel, abs_tol)
    a = sorted(_rows(actual, cols), key=_key)
    e = sorted(_rows(expected, cols), key=_key)
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    for i, (ra, re_) in enumerate(zip(a, e)):
        _same_row(cols, i, ra, re_, rel, abs_tol)


def _same_row(cols, i, ra, re_, rel, abs_tol) -> None:
    for c, va, ve in zip(cols, ra, re_):
        numeric_a = isinstance(va, (float, int)) and not isinstance(va, bool)
        numeric_e = isinstance(ve, (float, int)) and not isinstance(ve, bool)
        if numeric_a and numeric_e and (isinstance(va, float) or isinstance(ve, float)):
            assert math.isclose(float(va), float(ve), rel_tol=rel, abs_tol=abs_tol), (i, c, ra, re_)
        else:
            assert va == ve, (i, c, ra, re_)


def area_under_roc(scored, score: str, label: str) -> float:
    """Area under the ROC curve of a score against a boolean label, ties counted half."""
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    counts = scored.groupBy(F.col(score).alias("_s")).agg(
        F.count_if(F.col(label)).alias("_pos"), F.count_if(~F.col(label)).alias("_neg")
    )
    w = Window.orderBy("_s").rowsBetween(Window.unboundedPreceding, -1)
    ranked = counts.select(
        "_pos", "_neg", F.coalesce(F.sum("_neg").over(w), F.lit(0)).alias("_neg_below")
    )
    row = ranked.agg(
        F.sum(F.col("_pos") * (F.col("_neg_below") + 0.5 * F.col("_neg"))).alias("_hits"),
        F.sum("_pos").alias("_p"),
        F.sum("_neg").alias("_n"),
    ).first()
    if not row["_p"] or not row["_n"]:
        return float("nan")
    return float(row["_hits"]) / (float(row["_p"]) * float(row["_n"]))
