"""Seeded randomness that does not depend on partitioning or row order.

``rand()`` and ``DataFrame.sample`` change with partitioning. Here every draw is
a hash of its coordinates instead, so a value is the same in every run, on every
cluster, and in any SQL engine with ``md5``:

    u(tag, a, b) = (n + 0.5) / 2**32

where ``n`` is the integer value of the first 8 hexadecimal digits of the md5
digest of the text ``"seed:tag:a:b"``. It lies strictly between 0 and 1.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

SEED = 8  # the seed the training setup uses for sampling and initialisation
TWO_32 = 4294967296.0
TWO_53 = 9007199254740992.0


def _lit_or_col(v) -> Column:
    if isinstance(v, Column):
        return v
    return F.lit(v)


def hash_uniform(tag: str, a, b, seed: int = SEED) -> Column:
    """The deterministic uniform ``u(tag, a, b)`` on (0, 1)."""
    text = F.concat_ws(":", F.lit(str(seed)), F.lit(tag), _lit_or_col(a).cast("string"),
                       _lit_or_col(b).cast("string"))
    n = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")
    return (n.cast("double") + F.lit(0.5)) / F.lit(TWO_32)


def hash_normal(tag1: str, tag2: str, a, b, seed: int = SEED) -> Column:
    """A standard normal draw by the Box-Muller transform of two hash uniforms."""
    u1 = hash_uniform(tag1, a, b, seed)
    u2 = hash_uniform(tag2, a, b, seed)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)


def fast_uniform(seed: int, *cols) -> Column:
    """A cheap hash uniform on [0, 1) for large tables, from ``xxhash64``.

    Not comparable across engines like :func:`hash_uniform`, but identical for
    identical inputs, so copies of a row are always kept or dropped together.
    """
    h = F.xxhash64(F.lit(seed), *cols)
    return F.shiftright(h, 11).bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / F.lit(TWO_53)
