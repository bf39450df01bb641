"""All-time running totals over a dense daily series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from premia.session import checkpoint_root


def dense_cumulative(daily: DataFrame, groups: Sequence[str], day: str, value: str,
                     out: str, last_day: str | None = None) -> DataFrame:
    """Running total of ``value`` per group over every day, quiet days carried forward.

    ``daily`` must already hold one row per group and day (aggregate first). Each group
    runs from its own first day to the last day of the whole input, or the last one in its
    column ``last_day``. The per-group
    spans (one row per group) are checkpointed to the session's checkpoint folder, so
    the aggregated input is computed once for them; the overall last day is a scalar
    subquery over the checkpointed spans, evaluated once and passed to every task as a
    value, and each group's days are generated from its own span. No step gathers the
    groups into one task, which matters when groups are customers. The running window
    then sees at most one row per group and day.
    """
    groups = list(groups)
    checkpoint_root(daily.sparkSession)
    spans = daily.groupBy(*groups).agg(F.min(day).alias("__first"), F.max(last_day or day).alias("__last")).checkpoint()
    end = spans.agg(F.max("__last")).scalar()
    spine = spans.select(*groups, F.explode(F.sequence(F.col("__first"), end)).alias(day))
    values = daily.select(
        *[F.col(g).alias(f"__v_{i}") for i, g in enumerate(groups)],
        F.col(day).alias("__v_day"), F.col(value).alias("__value"),
    )
    cond = [F.col(day) == F.col("__v_day")] + [
        F.col(g).eqNullSafe(F.col(f"__v_{i}")) for i, g in enumerate(groups)
    ]
    dense = spine.join(values, cond, "left").select(*groups, day, "__value")
    window = (
        Window.partitionBy(*groups).orderBy(day)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return dense.select(
        *groups, day,
        F.sum(F.coalesce(F.col("__value"), F.lit(0).cast(daily.schema[value].dataType))).over(window)
        .cast(daily.schema[value].dataType).alias(out),
    )
