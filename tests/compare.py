"""Row-set comparison of Spark results with reference rows, tolerant to float rounding."""

import datetime as dt
import math


def norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    return v


def _sort_key(row):
    def k(v):
        if v is None:
            return (0, "")
        if isinstance(v, float):
            return (1, float(f"{v:.6g}"))
        if isinstance(v, tuple):
            return (2, tuple(k(x) for x in v))
        return (3, str(v))
    return tuple(k(v) for v in row)


def close(a, b, rel=1e-6, tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel, tol) for x, y in zip(a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=tol)
    return a == b


def assert_same_rows(spark_rows, spark_cols, ref_rows, ref_cols, keys=None, rel=1e-6, tol=1e-9):
    assert list(spark_cols) == list(ref_cols), f"columns differ: {spark_cols} vs {ref_cols}"
    left = [tuple(norm(v) for v in r) for r in spark_rows]
    right = [tuple(norm(v) for v in r) for r in ref_rows]
    assert len(left) == len(right), f"row counts differ: {len(left)} vs {len(right)}"
    idx = [list(spark_cols).index(k) for k in keys] if keys else list(range(len(spark_cols)))

    def key(r):
        return _sort_key(tuple(r[i] for i in idx)) + _sort_key(r)

    left.sort(key=key)
    right.sort(key=key)
    for a, b in zip(left, right):
        assert all(close(x, y, rel, tol) for x, y in zip(a, b)), f"row differs:\n spark {a}\n ref   {b}"
