"""Validity intervals cut into calendar weeks or months.

A contract that covers N days has about N/7 or N/30 pieces, which is enough for every report that does
not tell the days of a piece apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PIECE_GRAINS = ("week", "month")


def piece_start(day: Column, grain: str) -> Column:
    """First day of the piece holding ``day`` (weeks start on Monday)."""
    if grain not in PIECE_GRAINS:
        raise ValueError(f"piece grain must be one of {PIECE_GRAINS}")
    return F.trunc(day, grain)


def piece_end(start: Column, grain: str) -> Column:
    """Last day of the piece starting on ``start``."""
    return F.date_add(start, 6) if grain == "week" else F.last_day(start)


def month_pieces(df: DataFrame, start: str, end: str, piece_col: str = "piece", grain: str = "month") -> DataFrame:
    """One row per interval and calendar piece it touches; ``end`` >= ``start``."""
    pieces = F.sequence(
        piece_start(F.col(start), grain), piece_start(F.col(end), grain), F.expr(f"INTERVAL 1 {grain.upper()}")
    )
    return df.withColumn(piece_col, F.explode(pieces))

