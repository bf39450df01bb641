"""Distinct customers that add up: one bit per customer, product group and month.

A count of distinct customers can't be summed over months or groups, but their bitmaps can be joined.
Customers get numbers once; the bitmaps of a month then take one bit per customer, however many contracts
and days stand behind it. Every coarser grain comes exactly from this small table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from premia.functions import classify, dates as D
from premia.sources.sinks import TableStore, new_run_id

BITMAP_TABLES = ("customer_numbers", "customer_bitmaps")


def number_customers(months: DataFrame) -> DataFrame:
    """A number for every customer; store the result, since numbers differ from run to run.

    Numbers of one task follow each other, so they fill their bitmaps without a step that sees all customers.
    """
    return months.where("user_id is not null").select("user_id").distinct().withColumn("customer_number", F.monotonically_increasing_id())


def customer_bitmaps(months: DataFrame, numbers: DataFrame) -> DataFrame:
    """``customers``, a bitmap of 32,768 customer numbers, per product group, month and ``bucket`` of numbers."""
    month = F.trunc("calendar_date", "month").alias("month_start")
    # A customer ID with very many contracts is one row per group and month from here on.
    active = months.select("user_id", "product_group_key", month).distinct().join(numbers, "user_id")
    number = F.col("customer_number")
    return active.groupBy("product_group_key", "month_start", F.bitmap_bucket_number(number).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(number)).alias("customers"))


def store_customer_bitmaps(months: DataFrame, store: TableStore) -> DataFrame:
    """Number all customers of the contract-months and store their bitmaps; returns the bitmaps."""
    run = new_run_id()
    numbers = store.write(run, "customer_numbers", number_customers(months))
    bitmaps = store.write(run, "customer_bitmaps", customer_bitmaps(months, numbers), cluster_by=["month_start", "product_group_key"])
    store.commit(run, BITMAP_TABLES)
    return bitmaps


def count_customers(bitmaps: DataFrame, group_by: Sequence[str] = (), grain: str | None = None) -> DataFrame:
    """Exact distinct customers per ``group_by`` columns and period of a month or more."""
    period = [D.truncate_to_grain(F.col("month_start"), grain).alias("period_start")] if grain else []
    keys = ["period_start"] * len(period) + list(group_by)
    joined = bitmaps.groupBy(*period, *group_by, "bucket").agg(F.bitmap_or_agg("customers").alias("customers"))
    return joined.groupBy(*keys).agg(F.sum(F.bitmap_count("customers")).alias("active_customers"))


GRAINS = ("month", "quarter", "year")


def customers_by_grain(bitmaps: DataFrame) -> DataFrame:
    """Distinct customers per category and over all categories, for every month, quarter and year.

    ``grain`` tells the length of the period; ``all_categories`` marks the rows that count every customer once.
    """
    key = F.col("product_group_key")
    by_category = bitmaps.withColumn("product_category", F.when(key.isNotNull(), classify.product_category(key)))
    parts = []
    for grain in GRAINS:
        parts.append(count_customers(by_category, ["product_category"], grain).withColumn("all_categories", F.lit(False)))
        parts.append(count_customers(by_category, [], grain).withColumns({"product_category": F.lit(None).cast("string"), "all_categories": F.lit(True)}))
        parts[-2:] = [p.select(F.lit(grain).alias("grain"), "period_start", "all_categories", "product_category", "active_customers") for p in parts[-2:]]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
