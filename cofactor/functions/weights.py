"""The least-squares weight and target of a co-occurrence count."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

X_MAX = 100.0  # counts above this get full weight
ALPHA = 0.75  # exponent of the weight below the cap
ETA = 0.05  # learning rate of the adaptive steps


def count_weight(x, x_max: float = X_MAX, alpha: float = ALPHA) -> Column:
    """``f(x) = 1`` if ``x > x_max`` else ``(x / x_max) ** alpha``."""
    if x_max <= 0:
        raise ValueError("x_max must be positive")
    x = F.col(x) if isinstance(x, str) else x
    return F.when(x > F.lit(x_max), F.lit(1.0)).otherwise(
        F.pow(x / F.lit(float(x_max)), F.lit(float(alpha)))
    )


def neg_log(x) -> Column:
    """``-ln x``, the target term of the fit."""
    x = F.col(x) if isinstance(x, str) else x
    return -F.log(x)
