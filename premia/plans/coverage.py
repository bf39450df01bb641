"""Contracts and customers in force on every day, from the days on which something changes.

A contract adds itself on its first day and takes itself off on the day after its last. Running sums over
these events give every day's figures, so that no contract is expanded into its days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from premia.config import DEFAULT_CONFIG, ReportingConfig
from premia.functions import money as M
from premia.plans.customers import MONTH_LENGTHS
from premia.sources.schemas import MONEY


def customer_coverage(contracts: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Spans that hold each customer's covered days once per group: ``user_id``, ``span_from`` and ``span_until``.

    Contracts that start on the same day count as the longest one, so that the window sees at most one
    row per customer and day.
    """
    longest = contracts.where(F.col("user_id").isNotNull()).groupBy(*groups, "user_id", "contract_start_date").agg(F.max("last_covered_day").alias("span_until"))
    earlier = Window.partitionBy(*groups, "user_id").orderBy("contract_start_date").rowsBetween(Window.unboundedPreceding, -1)
    covered = longest.withColumn("covered_until", F.max("span_until").over(earlier))
    return covered.select(
        *groups, "user_id", F.greatest("contract_start_date", F.date_add("covered_until", 1)).alias("span_from"), "span_until"
    ).where("span_from <= span_until")


def _on_and_off(span_from: str, span_until: str, amounts: dict[str, Column], once: dict[str, Column]) -> Column:
    """Two events of an interval: ``amounts`` come and go, the money in ``once`` counts on the first day only."""
    on = F.struct(F.col(span_from).alias("event_day"), *[v.alias(n) for n, v in (amounts | once).items()])
    off = F.struct(F.date_add(span_until, 1).alias("event_day"), *[(-v).alias(n) for n, v in amounts.items()],
                   *[F.lit(None).cast(MONEY).alias(n) for n in once])
    return F.inline(F.array(on, off))


def coverage_by_day(contracts: DataFrame, groups: Sequence[str] = (), day: str = "metric_time") -> DataFrame:
    """Customer metrics per group and covered day.

    ``contracts`` are contract intervals with the ``groups`` as columns. Returns the groups, ``day``,
    ``active_customers``, ``active_contracts``, ``total_daily_premium`` and ``total_acquired_premium``, for
    every day with a contract in force. A month's length decides what a contract earns on its days,
    so the premium runs as one sum per length.
    """
    groups = list(groups)
    one, per_day = F.lit(1).cast("bigint"), {f"premium_of_{n}": M.premium_per_day(F.col("monthly_premium"), F.lit(n)) for n in MONTH_LENGTHS}
    changes = contracts.select(*groups, _on_and_off("contract_start_date", "last_covered_day", {"contracts": one, **per_day}, {"acquired": M.money(F.col("monthly_premium"))}))
    people = customer_coverage(contracts, groups).select(*groups, _on_and_off("span_from", "span_until", {"customers": one}, {}))
    events = changes.unionByName(people, allowMissingColumns=True)
    running = ["customers", "contracts", *per_day]
    per_event_day = events.groupBy(*groups, "event_day").agg(*[F.sum(c).alias(c) for c in [*running, "acquired"]])
    # At most one row per group and day is left.
    by_day = Window.partitionBy(*groups).orderBy("event_day")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    spans = per_event_day.select(*groups, "event_day", F.date_sub(F.lead("event_day").over(by_day), 1).alias("until"),
                                 *[F.sum(c).over(so_far).alias(c) for c in running], "acquired").where("contracts > 0")
    days = spans.withColumn(day, F.explode(F.sequence("event_day", "until")))
    length = F.dayofmonth(F.last_day(F.col(day)))
    return days.select(
        *groups, day, F.coalesce("customers", F.lit(0)).cast("bigint").alias("active_customers"), F.col("contracts").alias("active_contracts"),
        M.money(F.coalesce(*[F.when(length == n, F.col(f"premium_of_{n}")) for n in MONTH_LENGTHS])).alias("total_daily_premium"),
        M.money(F.when(F.col(day) == F.col("event_day"), F.coalesce("acquired", M.zero())).otherwise(M.zero())).alias("total_acquired_premium"))


def customer_history(contracts: DataFrame, cfg: ReportingConfig = DEFAULT_CONFIG) -> DataFrame:
    """The customer dimension with history: spans of days on which a customer's cover stays the same.

    One row per customer and longest span with the same number of ``contracts``, of distinct
    ``product_groups`` and the same ``monthly_premium``, also if one contract replaces another. Days without
    cover have no row; ``is_current`` marks the span that holds ``as_of``.
    """
    one = F.lit(1).cast("bigint")
    changes = contracts.select("user_id", _on_and_off("contract_start_date", "last_covered_day", {"contracts": one, "monthly_premium": F.col("monthly_premium")}, {}))
    in_groups = customer_coverage(contracts.where("product_group_key is not null"), ["product_group_key"])
    groups = in_groups.select("user_id", _on_and_off("span_from", "span_until", {"product_groups": one}, {}))
    values = ["contracts", "product_groups", "monthly_premium"]
    # At most one row per customer and day is left, and none where everything stays as it was.
    moved = changes.unionByName(groups, allowMissingColumns=True).groupBy("user_id", "event_day").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast(MONEY if c == "monthly_premium" else "bigint").alias(c) for c in values]).where(" or ".join(f"{c} <> 0" for c in values))
    by_day = Window.partitionBy("user_id").orderBy("event_day")
    spans = moved.select("user_id", F.col("event_day").alias("valid_from"), F.date_sub(F.lead("event_day").over(by_day), 1).alias("valid_to"),
                         *[F.sum(c).over(by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias(c) for c in values])
    return spans.where("contracts > 0").withColumns({
        "monthly_premium": M.money(F.col("monthly_premium")), "is_current": F.lit(cfg.as_of).between(F.col("valid_from"), F.col("valid_to"))})


FLOWS = ("new_premium", "returning_premium", "increased_premium", "decreased_premium", "lost_premium")


def premium_bridge(months: DataFrame, cfg: ReportingConfig = DEFAULT_CONFIG) -> DataFrame:
    """What moved the monthly premium in force from one month end to the next, up to the last one by ``as_of``.

    ``months`` are contract-months. A customer's premium is compared with that of the month before: it is new
    or returning, rises, falls or is lost. Per month, closing = opening + new + returning + increased -
    decreased - lost.
    """
    month = F.trunc("calendar_date", "month")
    ends = months.where(F.col("covers_month_end") & (F.last_day("calendar_date") <= F.lit(cfg.as_of)))
    held = ends.groupBy("user_id", month.alias("month_start")).agg(F.sum("monthly_premium").alias("premium"))
    by_month = Window.partitionBy("user_id").orderBy("month_start")
    before, earlier, later = F.lag("premium").over(by_month), F.lag("month_start").over(by_month), F.lead("month_start").over(by_month)
    seen = held.withColumns({"before": before, "earlier": earlier, "following": F.add_months("month_start", 1)}).withColumn("stays", F.coalesce(later == F.col("following"), F.lit(False)))
    stayed = F.coalesce(F.col("earlier") == F.add_months("month_start", -1), F.lit(False))
    change = F.col("premium") - F.col("before")
    flow = lambda when, amount: M.money(F.when(when, amount).otherwise(M.zero()))
    here = {"new_premium": flow(F.col("earlier").isNull(), F.col("premium")), "returning_premium": flow(F.col("earlier").isNotNull() & ~stayed, F.col("premium")),
            "increased_premium": flow(stayed & (change > 0), change), "decreased_premium": flow(stayed & (change < 0), -change), "lost_premium": M.zero()}
    moves = F.array(F.struct("month_start", *[c.alias(n) for n, c in here.items()]),
                    F.struct(F.col("following").alias("month_start"), *[(flow(~F.col("stays"), F.col("premium")) if n == "lost_premium" else M.zero()).alias(n) for n in FLOWS]))
    sums = seen.select(F.inline(moves)).groupBy("month_start").agg(*[M.money(F.sum(n)).alias(n) for n in FLOWS])
    # One row per month from here on.
    last = F.when(F.last_day(F.lit(cfg.as_of)) == F.lit(cfg.as_of), F.trunc(F.lit(cfg.as_of), "month")).otherwise(F.add_months(F.trunc(F.lit(cfg.as_of), "month"), -1))
    spine = held.agg(F.min("month_start").alias("first")).where("first is not null").select(F.explode(F.sequence("first", last, F.expr("interval 1 month"))).alias("month_start"))
    every = spine.join(sums, "month_start", "left").select("month_start", *[F.coalesce(n, M.zero()).alias(n) for n in FLOWS])
    so_far = Window.orderBy("month_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    gain = F.col("new_premium") + F.col("returning_premium") + F.col("increased_premium") - F.col("decreased_premium") - F.col("lost_premium")
    return every.withColumn("closing_premium", M.money(F.sum(gain).over(so_far))).select(
        "month_start", M.money(F.col("closing_premium") - gain).alias("opening_premium"), *FLOWS, "closing_premium")
