"""Fixed-length vector arithmetic on ``array<double>`` columns.

Spark has no dot product or element-wise sum for arrays. Higher-order functions
(``zip_with``, ``aggregate``) would work, but they fall out of whole-stage code
generation, so every operation here is unrolled over a known length ``d`` into
plain element expressions that stay inside the generated code.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

D = 4  # vector size of the models this package trains by default
UNROLLED = 16  # longer vectors are trained as whole arrays

ColumnOrName = Column | str


def _c(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def elem(v: ColumnOrName, k: int) -> Column:
    """Element ``k`` (0-based) of an array column."""
    return _c(v).getItem(k)


def elements(v: ColumnOrName, d: int = D) -> list[Column]:
    return [elem(v, k) for k in range(d)]


def dot(a: ColumnOrName, b: ColumnOrName, d: int = D) -> Column:
    """Dot product of two arrays of length ``d``."""
    total = elem(a, 0) * elem(b, 0)
    for k in range(1, d):
        total = total + elem(a, k) * elem(b, k)
    return total


def norm(a: ColumnOrName, d: int = D) -> Column:
    return F.sqrt(dot(a, a, d))


def elementwise(
    fn: Callable[..., Column], *vs: ColumnOrName | float, d: int = D
) -> Column:
    """Apply ``fn`` position by position; scalars and columns of scalars broadcast."""

    def pick(v, k):
        if isinstance(v, (int, float)):
            return F.lit(float(v))
        if isinstance(v, Scalar):
            return v.col
        return elem(v, k)

    return F.array(*[fn(*[pick(v, k) for v in vs]) for k in range(d)])


class Scalar:
    """Marks a scalar column so that :func:`elementwise` repeats it for every position."""

    def __init__(self, col: ColumnOrName):
        self.col = _c(col)


def add(a, b, d: int = D) -> Column:
    return elementwise(lambda x, y: x + y, a, b, d=d)


def sub(a, b, d: int = D) -> Column:
    return elementwise(lambda x, y: x - y, a, b, d=d)


def mul(a, b, d: int = D) -> Column:
    return elementwise(lambda x, y: x * y, a, b, d=d)


def scale(s: ColumnOrName, v: ColumnOrName, d: int = D) -> Column:
    """Scalar column ``s`` times vector ``v``."""
    return elementwise(lambda x, y: x * y, Scalar(s), v, d=d)


def square(v: ColumnOrName, d: int = D) -> Column:
    return elementwise(lambda x: x * x, v, d=d)


def constant(value: float, d: int = D) -> Column:
    """A vector of ``d`` copies of ``value``."""
    return F.array(*[F.lit(float(value)) for _ in range(d)])


def zeros(d: int = D) -> Column:
    return constant(0.0, d)


def ones(d: int = D) -> Column:
    return constant(1.0, d)


def is_finite(x: ColumnOrName) -> Column:
    """True when a double is not null, not NaN and not infinite."""
    x = _c(x)
    return (
        x.isNotNull()
        & ~F.isnan(x)
        & (x != F.lit(float("inf")))
        & (x != F.lit(float("-inf")))
    )


def all_finite(v: ColumnOrName, d: int = D) -> Column:
    """True when ``v`` is an array of exactly ``d`` finite, non-null doubles."""
    v = _c(v)
    cond = v.isNotNull() & (F.size(v) == d)
    # Element checks are only evaluated once the size is known to be right.
    elems = is_finite(elem(v, 0))
    for k in range(1, d):
        elems = elems & is_finite(elem(v, k))
    return F.when(cond, elems).otherwise(F.lit(False))


def all_at_least(v: ColumnOrName, bound: float, d: int = D) -> Column:
    v = _c(v)
    cond = elem(v, 0) >= bound
    for k in range(1, d):
        cond = cond & (elem(v, k) >= bound)
    return cond
