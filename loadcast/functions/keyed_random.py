"""Random draws that depend only on a seed, a purpose and a row key.

Spark's ``rand``/``sample``/``randomSplit`` give different rows when the
input's partitioning changes. Here a draw is a pure function of its text
``"<seed>:<purpose>:<key parts>"``: the first 8 hex digits of its MD5 give
one uniform in (0, 1), the next 8 a second, independent one. The result is
the same on every rerun, after a lost executor, and under any partitioning,
and it runs as a JVM expression inside whole-stage code generation.

Different purposes (a split, a sample, noise for one column) give
independent draws for the same row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_32 = 4294967296.0


def _key_text(seed: int, purpose: str, key: list[str | Column]) -> Column:
    parts = [F.col(k) if isinstance(k, str) else k for k in key]
    return F.concat_ws(":", F.lit(str(seed)), F.lit(purpose), *[p.cast("string") for p in parts])


def _hex_uniform(digest: Column, start: int) -> Column:
    bits = F.conv(F.substring(digest, start, 8), 16, 10).cast("bigint")
    return (bits.cast("double") + F.lit(0.5)) / F.lit(_TWO_32)


def keyed_uniform(seed: int, purpose: str, key: list[str | Column]) -> Column:
    """Uniform draw in (0, 1) from ``md5("<seed>:<purpose>:<key>")``."""
    return _hex_uniform(F.md5(_key_text(seed, purpose, key)), 1)


def keyed_normal(seed: int, purpose: str, key: list[str | Column]) -> Column:
    """Standard normal draw (Box-Muller over two keyed uniforms)."""
    digest = F.md5(_key_text(seed, purpose, key))
    u1 = _hex_uniform(digest, 1)
    u2 = _hex_uniform(digest, 9)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)


def gaussian_noise(
    value: str | Column,
    seed: int,
    purpose: str,
    key: list[str | Column],
    intensity: float = 0.10,
    digits: int = 2,
) -> Column:
    """``round(x + |x| * intensity * z, digits)`` with a keyed normal ``z``.

    NULL stays NULL and 0 stays 0; the noise is proportional to the size of
    the value.
    """
    x = F.col(value) if isinstance(value, str) else value
    z = keyed_normal(seed, purpose, key)
    return F.round(x + F.abs(x) * F.lit(intensity) * z, digits)
