"""How long contracts stay, with running contracts counted only while they were observed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from premia.config import DEFAULT_CONFIG, ReportingConfig
from premia.functions import dates as D


def contract_retention(staged: DataFrame, cfg: ReportingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Kaplan-Meier estimate of the share of contracts still active, per product group and age in days.

    Contracts are first counted by product group and observed days, so that the windows see at most
    one row per day of age, however many contracts a group has.
    """
    as_of = F.lit(cfg.as_of)
    start, churn = D.utc_date(F.col("started_at")), D.utc_date(F.col("churned_at"))
    has_churned = F.coalesce(churn <= as_of, F.lit(False))
    days = F.greatest(F.datediff(F.when(has_churned, churn).otherwise(as_of), start), F.lit(0)).cast("bigint")
    by_age = staged.where(start <= as_of).groupBy("product_group", days.alias("days_since_start")).agg(
        F.count(F.lit(1)).alias("observed"), F.count_if(has_churned).alias("churned"))

    age = Window.partitionBy("product_group").orderBy("days_since_start")
    at_least = age.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    up_to = age.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        by_age.withColumn("at_risk", F.sum("observed").over(at_least))
        .withColumn("retention_rate", F.product(1 - F.col("churned") / F.col("at_risk")).over(up_to))
        .where(F.col("churned") > 0)
        .select("product_group", "days_since_start", "at_risk", "churned", "retention_rate")
    )
