"""Customer path: contract export to staged contracts, product group dimension, the
daily contract fact, the dashboard table and the monthly production layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from premia.config import DEFAULT_CONFIG, ReportingConfig
from premia.functions import classify, dates as D, money as M
from premia.functions.keys import surrogate_key
from premia.functions.text import display_name, normalize_lower, trim_whitespace
from premia.operators.intervals import month_pieces
from premia.plans.calendar import calendar_attributes
from premia.sources.schemas import MONEY
from premia.sources.sinks import clustered

STAGED_CONTRACT_COLUMNS = [
    "user_id", "premium", "product_group", "acquisition_date", "started_at", "churned_at",
    "is_active", "contract_duration_days",
]


def stage_contracts(contracts: DataFrame, cfg: ReportingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Valid, typed contracts. No deduplication: contracts carry no ID.

    A contract needs a user, a start and a positive premium. ``is_active`` is the
    state at export (no churn time, even a future one, means active). The duration
    runs from the start day to the churn day, or to ``as_of`` while active.
    """
    user = trim_whitespace(F.col("user_id"))
    start_day = D.utc_date(F.col("started_at"))
    end_day = F.coalesce(D.utc_date(F.col("churned_at")), F.lit(cfg.as_of))
    return contracts.where(
        F.col("user_id").isNotNull() & F.col("started_at").isNotNull()
        & F.col("premium").isNotNull() & (F.col("premium") > 0)
    ).select(
        user.alias("user_id"),
        F.col("premium").cast(MONEY).alias("premium"),
        normalize_lower(F.col("product_group")).alias("product_group"),
        F.col("acquisition_date"),
        F.col("started_at"),
        F.col("churned_at"),
        F.col("churned_at").isNull().alias("is_active"),
        F.datediff(end_day, start_day).cast("bigint").alias("contract_duration_days"),
    )


def product_group_name(key):
    return display_name(key)


def product_group_dimension(staged: DataFrame, cfg: ReportingConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per product group in valid contracts (NULL is a member too)."""
    keys = staged.select(F.col("product_group").alias("product_group_key")).distinct()
    key = F.col("product_group_key")
    return keys.select(
        surrogate_key(key).alias("product_group_id"),
        key,
        product_group_name(key).alias("product_group_name"),
        classify.product_category(key).alias("product_category"),
        F.lit(cfg.loaded_at).cast("timestamp").alias("loaded_at"),
    )


DAILY_FACT_COLUMNS = [
    "date_key", "product_group_id", "calendar_date", "user_id", "product_group_key",
    "monthly_premium", "daily_premium", "active_contract_count", "acquired_premium",
    "accumulated_acquired_premium", "acquisition_date", "contract_start_date",
    "contract_end_date", "is_active", "loaded_at",
]


def contract_intervals(staged: DataFrame, cfg: ReportingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per staged contract: its UTC days and the last covered day.

    A contract covers its start day through its churn day (or ``as_of`` while active),
    and at least its start day, even when it churns before it starts.
    """
    start = D.utc_date(F.col("started_at"))
    end = D.utc_date(F.col("churned_at"))
    return staged.select(
        F.col("user_id"),
        F.col("product_group").alias("product_group_key"),
        F.col("premium").alias("monthly_premium"),
        D.utc_date(F.col("acquisition_date")).alias("acquisition_date"),
        start.alias("contract_start_date"),
        end.alias("contract_end_date"),
        F.col("is_active"),
        F.greatest(start, F.coalesce(end, F.lit(cfg.as_of))).alias("last_covered_day"),
    )


# Order of a customer's contract-days for the running acquired total; columns after
# the day only make the order deterministic between contracts of the same day.
RUNNING_ORDER = ["calendar_date", "product_group_key", "contract_start_date", "monthly_premium",
                 "contract_end_date", "acquisition_date"]


MONTH_LENGTHS = (31, 30, 28, 29)


def acquired_steps(contracts: DataFrame) -> DataFrame:
    """Per customer, the spans of days between two contract starts, within which nothing is acquired.

    ``acquired_before`` is the customer's total up to the span, ``acquired_on_day`` what its first day adds
    and ``by_group`` the same per product group. A customer has at most one span per calendar day, however
    many contracts share the ID.
    """
    per_group = contracts.groupBy("user_id", "contract_start_date", "product_group_key").agg(F.sum("monthly_premium").alias("premium"))
    per_day = per_group.groupBy("user_id", "contract_start_date").agg(
        F.collect_list(F.struct("product_group_key", "premium")).alias("by_group"), F.sum("premium").alias("acquired_on_day"))
    by_day = Window.partitionBy("user_id").orderBy("contract_start_date")
    before = F.sum("acquired_on_day").over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    return per_day.select(
        "user_id", F.col("contract_start_date").alias("span_from"),
        F.date_sub(F.lead("contract_start_date").over(by_day), 1).alias("span_to"),
        F.coalesce(before, M.zero()).alias("acquired_before"), "acquired_on_day", "by_group")


def with_running_total(contracts: DataFrame) -> DataFrame:
    """Cut each contract's days into spans with a constant running total of its customer.

    Only a span's first day differs from the others: there the contracts that start on it come one after
    the other in RUNNING_ORDER. ``total_on_first_day`` and ``total_after`` hold both values, so that no
    window runs over contract-days. The join is on the customer alone; nothing after it needs a customer's
    rows together, so adaptive execution may split a customer who holds very many contracts.
    """
    same_start = (Window.partitionBy("user_id", "contract_start_date", "product_group_key")
                  .orderBy(*[F.col(c).asc_nulls_first() for c in RUNNING_ORDER[3:]])
                  .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    own = contracts.withColumn("acquired_in_group", F.sum("monthly_premium").over(same_start))
    steps = acquired_steps(contracts).withColumnRenamed("user_id", "step_user")
    overlap = ((F.col("user_id") == F.col("step_user")) & (F.col("span_from") <= F.col("last_covered_day"))
               & (F.col("span_from") >= F.col("contract_start_date")))
    # Sizes are underestimated here, and both sides grow with the contracts: no broadcast.
    spans = own.join(steps.hint("merge"), overlap)
    group = F.col("product_group_key")
    earlier_groups = F.aggregate("by_group", M.zero(), lambda total, g: M.money(total + F.when(
        group.isNotNull() & (g["product_group_key"].isNull() | (g["product_group_key"] < group)), g["premium"]).otherwise(M.zero())))
    starts = F.col("contract_start_date") == F.col("span_from")
    cut = spans.select(
        *contracts.columns, "acquired_in_group", "span_from", F.least("last_covered_day", "span_to").alias("span_until"),
        M.money(F.col("acquired_before") + earlier_groups + F.when(starts, F.col("acquired_in_group")).otherwise(M.zero())).alias("total_on_first_day"),
        M.money(F.col("acquired_before") + F.col("acquired_on_day")).alias("total_after"))
    return cut


CLUSTER_KEYS = ("product_group_key", "user_id")


def customer_daily_fact(staged: DataFrame, cfg: ReportingConfig = DEFAULT_CONFIG, running_total: bool = True,
                        in_key_order: bool = False) -> DataFrame:
    """One row per staged contract and covered day.

    ``in_key_order`` gives each task a range of CLUSTER_KEYS, in order, and each contract's days in
    order. It sorts spans of days, not days.

    Without ``running_total`` the column accumulated_acquired_premium is left out, and with it
    every shuffle but the one that spreads the contracts.

    daily_premium spreads the monthly premium over the days of each day's month; the
    full premium is acquired on the start day; accumulated_acquired_premium is the
    customer's running acquired total over their contract-days in RUNNING_ORDER.
    """
    contracts = contract_intervals(staged, cfg)
    spans = with_running_total(contracts) if running_total else contracts.withColumns(
        {"span_from": F.col("contract_start_date"), "span_until": F.col("last_covered_day")})
    # Spans are hundreds of times fewer than their days, so the tasks that expand them need a count of their own.
    tasks = int(staged.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spans = clustered(spans, CLUSTER_KEYS, ["span_from"], tasks) if in_key_order else spans.repartition(tasks)
    # What is the same on many days is computed once per span.
    spans = spans.withColumns({"product_group_id": surrogate_key(F.col("product_group_key")), **{
        f"premium_of_{n}": M.premium_per_day(F.col("monthly_premium"), F.lit(n)) for n in MONTH_LENGTHS}})

    day = F.col("calendar_date")
    month_length = F.dayofmonth(F.last_day(day))
    days = spans.withColumn("calendar_date", F.explode(F.sequence("span_from", "span_until")))
    acquired = F.when(day == F.col("contract_start_date"), F.col("monthly_premium")).otherwise(M.zero())
    with_acquired = days.withColumn("acquired_premium", M.money(acquired))
    accumulated = [F.when(day == F.col("span_from"), F.col("total_on_first_day")).otherwise(F.col("total_after"))
                   .alias("accumulated_acquired_premium")] if running_total else []
    return with_acquired.select(
        D.calendar_date_key(day, cfg.calendar_start, cfg.calendar_end).alias("date_key"),
        "product_group_id",
        day,
        F.col("user_id"),
        F.col("product_group_key"),
        F.col("monthly_premium"),
        F.coalesce(*[F.when(month_length == n, F.col(f"premium_of_{n}")) for n in MONTH_LENGTHS]).alias("daily_premium"),
        F.lit(1).cast("bigint").alias("active_contract_count"),
        F.col("acquired_premium"),
        *accumulated,
        F.col("acquisition_date"),
        F.col("contract_start_date"),
        F.col("contract_end_date"),
        F.col("is_active"),
        F.lit(cfg.loaded_at).cast("timestamp").alias("loaded_at"),
    )


def contract_months(staged: DataFrame, cfg: ReportingConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per staged contract and month it covers, about 30 times fewer than its days.

    The daily premium is the same on all days of a month, so sums over these rows equal those over
    the daily fact for every grouping that does not tell days of a month apart.
    ``calendar_date`` is the first covered day of the month, ``active_contract_count`` the number
    of covered days, ``daily_premium`` what was earned on them, and ``covers_month_end`` tells
    whether the contract was in force on the month's last day.
    """
    months = month_pieces(contract_intervals(staged, cfg), "contract_start_date", "last_covered_day", "month_start")
    month, start = F.col("month_start"), F.col("contract_start_date")
    first, last = F.greatest(start, month), F.least("last_covered_day", F.last_day(month))
    days = F.datediff(last, first) + 1
    return months.select(
        first.alias("calendar_date"),
        F.col("user_id"),
        F.col("product_group_key"),
        F.col("monthly_premium"),
        M.premium_over_days(M.prorate_daily(F.col("monthly_premium"), month), days).alias("daily_premium"),
        days.cast("bigint").alias("active_contract_count"),
        M.money(F.when(start >= month, F.col("monthly_premium")).otherwise(M.zero())).alias("acquired_premium"),
        F.col("is_active"),
        (last == F.last_day(month)).alias("covers_month_end"),
    )


KPI_COLUMNS = [
    "contract_start_date", "contract_end_date", "loaded_at", "calendar_date", "year", "quarter",
    "month", "month_short", "month_start_date", "year_month", "week_number", "is_weekend",
    "week_start_date", "product_group_key", "product_group_name", "product_category", "user_id",
    "active_contract_count", "daily_premium", "monthly_premium", "acquired_premium",
    "accumulated_acquired_premium",
]


def customer_kpis(fact: DataFrame, cfg: ReportingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each contract-day with calendar attributes and product group name and category.

    Calendar attributes come from the date dimension and group attributes from the
    product group dimension. Both are pure functions of the natural key, computed in
    place (NULL outside the calendar, NULL for a NULL group, as an unmatched lookup
    gives) so the widest table is built without a join.
    """
    day = F.col("calendar_date")
    in_cal = D.in_calendar(day, cfg.calendar_start, cfg.calendar_end)
    attrs = {name: F.when(in_cal, expr) for name, expr in calendar_attributes(day).items()}
    key = F.col("product_group_key")
    return fact.select(
        F.col("contract_start_date"),
        F.col("contract_end_date"),
        F.col("loaded_at"),
        attrs["calendar_date"].alias("calendar_date"),
        attrs["year"].alias("year"),
        attrs["quarter"].alias("quarter"),
        attrs["month"].alias("month"),
        attrs["month_short"].alias("month_short"),
        attrs["month_start_date"].alias("month_start_date"),
        attrs["year_month"].alias("year_month"),
        attrs["week_number"].alias("week_number"),
        attrs["is_weekend"].alias("is_weekend"),
        attrs["week_start_date"].alias("week_start_date"),
        key,
        F.when(key.isNotNull(), product_group_name(key)).alias("product_group_name"),
        F.when(key.isNotNull(), classify.product_category(key)).alias("product_category"),
        F.col("user_id"),
        F.col("active_contract_count"),
        F.col("daily_premium"),
        F.col("monthly_premium"),
        F.col("acquired_premium"),
        F.col("accumulated_acquired_premium"),
    )


def contract_exposure_by_group_month(fact: DataFrame) -> DataFrame:
    """Contract-days, distinct customers, earned and acquired premium per group and month.

    ``fact`` has contract-days or contract-months.
    """
    return fact.groupBy(
        F.col("product_group_key"), F.trunc(F.col("calendar_date"), "month").alias("month")
    ).agg(
        F.sum("active_contract_count").alias("contract_days"),
        F.countDistinct("user_id").alias("customers"),
        F.sum("daily_premium").alias("earned_premium"),
        F.sum("acquired_premium").alias("acquired_premium"),
    )
