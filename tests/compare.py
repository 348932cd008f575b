"""Compare query results with reference results, up to float rounding."""

from __future__ import annotations

import datetime as dt
import math


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return v
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def normalised_rows(rows, digits=9):
    return sorted((tuple(_norm(v, digits) for v in r) for r in rows), key=repr)


def close(a, b, rel=1e-9, abs_=1e-9):
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def assert_same_rows(actual, expected, key_len=None, rel=1e-9, abs_=1e-9):
    """Rows match as bags: same count, and after sorting by the key columns every
    value agrees (floats within the tolerances)."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    k = key_len

    def key(r):
        return repr(tuple(_norm(v, 6) for v in (r[:k] if k else r)))

    a = sorted((tuple(_norm(v, 17) for v in r) for r in actual), key=key)
    e = sorted((tuple(_norm(v, 17) for v in r) for r in expected), key=key)
    for x, y in zip(a, e):
        assert len(x) == len(y) and all(close(p, q, rel, abs_) for p, q in zip(x, y)), f"{x} != {y}"
