"""The shared calendar (date dimension) and the time spine of the metric layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from premia.config import DEFAULT_CONFIG, ReportingConfig
from premia.functions import dates as D


def calendar_attributes(day) -> dict:
    """Calendar attributes of a date column, by name, in the dimension's column order."""
    return {
        "date_key": D.date_key(day),
        "calendar_date": day,
        "year": F.year(day).cast("bigint"),
        "quarter": F.quarter(day).cast("bigint"),
        "month": F.month(day).cast("bigint"),
        "month_short": F.date_format(day, "MMM"),
        "year_month": D.year_month(day),
        "month_start_date": D.month_start(day),
        "month_end_date": F.last_day(day),
        "week_number": D.sunday_week_number(day),
        "week_start_date": D.sunday_week_start(day),
        "is_weekend": D.is_weekend(day),
    }


def date_dimension(spark: SparkSession, cfg: ReportingConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per day from the calendar start to ``as_of`` plus ten years, inclusive.

    About 4,400 rows whatever the data size; generated from a range, not collected.
    """
    n_days = (cfg.calendar_end - cfg.calendar_start).days + 1
    days = spark.range(n_days).select(
        F.date_add(F.lit(cfg.calendar_start), F.col("id").cast("int")).alias("calendar_date")
    )
    return days.select(*[c.alias(n) for n, c in calendar_attributes(F.col("calendar_date")).items()])


def time_spine(dates: DataFrame) -> DataFrame:
    """The calendar as the single ``date_day`` column the metric layer densifies on."""
    return dates.select(F.col("calendar_date").alias("date_day"))
