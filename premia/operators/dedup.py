"""Keep the newest row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__premia_rank"


def latest_per_key(df: DataFrame, key: str | Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first row under ``order`` (put newest first).

    Planned as ``row_number() = 1`` over a window, which Spark turns into a
    WindowGroupLimit on both sides of the shuffle: each map task already keeps only
    its best row per key, so a key repeated on a third of all rows shrinks to one row
    per task before it is shuffled. Give ``order`` enough columns to make the choice
    deterministic; rows equal on all of them are interchangeable.
    """
    keys = [key] if isinstance(key, str) else list(key)
    window = Window.partitionBy(*keys).orderBy(*order)
    return (
        df.withColumn(_RANK, F.row_number().over(window))
        .where(F.col(_RANK) == 1)
        .drop(_RANK)
    )
