"""Full outer reconciliation of two keyed tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def reconcile(actual: DataFrame, expected: DataFrame, keys: Sequence[str],
              actual_prefix: str = "a_", expected_prefix: str = "e_") -> DataFrame:
    """Full outer equi-join on ``keys`` with coalesced key columns.

    NULL keys never match, so an unmatched row from either side appears once. Every
    non-key column keeps its side's prefix. Both sides are shuffled on the keys (a
    full outer join cannot broadcast), which scales with the reporting grain.
    """
    a = actual.select(
        *[F.col(k).alias(f"{actual_prefix}{k}") for k in keys],
        *[F.col(c).alias(f"{actual_prefix}{c}") for c in actual.columns if c not in keys],
    )
    e = expected.select(
        *[F.col(k).alias(f"{expected_prefix}{k}") for k in keys],
        *[F.col(c).alias(f"{expected_prefix}{c}") for c in expected.columns if c not in keys],
    )
    cond = [F.col(f"{actual_prefix}{k}") == F.col(f"{expected_prefix}{k}") for k in keys]
    joined = a.join(e, cond, "full_outer")
    return joined.select(
        *[F.coalesce(F.col(f"{actual_prefix}{k}"), F.col(f"{expected_prefix}{k}")).alias(k) for k in keys],
        *[c for c in joined.columns if c not in {f"{actual_prefix}{k}" for k in keys}
          and c not in {f"{expected_prefix}{k}" for k in keys}],
    )
