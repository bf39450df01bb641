"""Approximate aggregates with stated error bounds.

Distinct customers use Spark's HyperLogLog++ (``approx_count_distinct``), whose
registers merge map-side, so the estimate costs a fixed-size buffer per group however
many rows a group holds. Quantiles use Spark's Greenwald-Khanna sketch
(``percentile_approx``); ``accuracy`` bounds the rank error at 1/accuracy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation asked of the distinct-count sketch. Spark turns 0.008 into
# 2^15 registers, whose standard error is about 0.57%, so a 2% error bound sits three
# and a half standard errors away. Twice the registers cost several times the time,
# because each register set is updated and merged per group.
DISTINCT_RSD = 0.008
# Rank accuracy of the quantile sketch: rank error at most 1/10000 of the group size.
QUANTILE_ACCURACY = 10_000


def approx_active_customers_by_month(fact: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct customers per month of the daily contract fact."""
    return fact.groupBy(F.trunc("calendar_date", "month").alias("metric_time")).agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("approx_active_customers"))


def _quantiles(df: DataFrame, group: str, value: str, count_name: str, qs: dict[str, float],
               accuracy: int) -> DataFrame:
    probs = list(qs.values())
    agg = df.groupBy(group).agg(
        F.count(F.lit(1)).cast("bigint").alias(count_name),
        F.percentile_approx(F.col(value).cast("double"), probs, accuracy).alias("q"),
    )
    return agg.select(group, count_name, *[F.col("q")[i].alias(name) for i, name in enumerate(qs)])


def approx_charge_amount_quantiles_by_party(ledger: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median, 90th and 99th percentile of processed charge amounts per partner."""
    processed = ledger.where((F.col("status") == "processed") & F.col("gross_premium_amount").isNotNull())
    return _quantiles(processed, "party", "gross_premium_amount", "amounts",
                      {"p50": 0.5, "p90": 0.9, "p99": 0.99}, accuracy)


def approx_premium_quantiles_by_group(staged: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Quartiles and 95th percentile of monthly premium per product group."""
    return _quantiles(staged, "product_group", "premium", "contracts",
                      {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}, accuracy)
