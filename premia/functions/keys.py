"""Stable surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def surrogate_key(col: Column) -> Column:
    """Non-negative 64-bit ID derived from the key text alone.

    The first 60 bits of the key's MD5 digest: the same in every run and on every
    executor, NULL for a NULL key, and collision-free in practice (the uniqueness
    checks would report a collision). Because the ID is a pure function of the key,
    facts compute it directly instead of joining the dimension.
    """
    return F.conv(F.substring(F.md5(col), 1, 15), 16, 10).cast("bigint")


def composite_key(*cols: Column, separator: str = "|") -> Column:
    """Pipe-joined text of the parts; NULL when any part is NULL.

    ``concat`` propagates NULL, unlike ``concat_ws``, which would silently skip a
    missing part and let two different rows share a key.
    """
    parts: list[Column] = []
    for i, col in enumerate(cols):
        if i:
            parts.append(F.lit(separator))
        parts.append(col.cast("string"))
    return F.concat(*parts)
