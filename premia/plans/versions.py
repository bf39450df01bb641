"""Charge versions over time, and what they say about gaps to accounting.

A charge can be delivered again, so reports of the past were made from rows that have since
been replaced. The version history keeps the span in which each row was the current one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from premia.config import DEFAULT_CONFIG, ReportingConfig
from premia.functions import dates as D, money as M
from premia.operators.dedup import latest_per_key
from premia.plans.finance import DIFFERENCE, clean_charges, derived_values, latest_version_order, party_name

VERSION_VALUES = ["created_at", "charged_party", "premium_amount", "premium_currency", "status"]
LOADED_COLUMNS = ["transaction_id", "created_at", "charged_party", "premium_amount", "premium_currency", "raw_status", "ingested_at"]
#: Rows of one ID that a single task puts in order; those of IDs with more are split by load day.
ROWS_PER_TASK = 1_000_000
ID_GROUPS = 1 << 16


def _id_group() -> Column:
    return F.pmod(F.xxhash64("transaction_id"), F.lit(ID_GROUPS))


def _large_id_groups(raw: DataFrame, rows_per_task: int) -> list[int]:
    """The groups that an ID with more than ``rows_per_task`` rows can be in: at most one per so many rows."""
    known = raw.where(F.col("transaction_id").isNotNull())
    return [r[0] for r in known.groupBy(_id_group()).count().where(F.col("count") > rows_per_task).collect()]


def charge_version_history(raw: DataFrame, cfg: ReportingConfig = DEFAULT_CONFIG,
                           rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Every version of each charge with the time span in which it was the current one.

    At any time, the current row of an ID is the one with the latest ``created_at`` among those
    loaded so far, and of equal ones the one loaded last. In load order, a row thus becomes current
    if no earlier one was created later, and begins a version if its values differ from those of the
    row that was current before. Late-loaded older rows and identical repeats begin none.

    The charges are shuffled and sorted once. An ID that a large share of all rows has (such as a
    blank one) is spread over many tasks: its load days are put in order apart from each other, each
    starting from the newest row of earlier days. Counting the rows of IDs takes a pass of its own.
    """
    large = _large_id_groups(raw, rows_per_task)
    loaded = clean_charges(raw, cfg).where(F.col("ingested_at").isNotNull()).select(*LOADED_COLUMNS)
    key = ["transaction_id"]
    if large:
        key.append("load_day")
        loaded = loaded.withColumn("load_day", F.when(_id_group().isin(large), F.to_date("ingested_at")))
    # The status is worked out afterwards, so that it isn't shuffled.
    loaded = latest_per_key(loaded.repartition(*key), [*key, "ingested_at"], latest_version_order()).withColumn(
        "status", derived_values(cfg)["status"]).select(*key, F.col("ingested_at").alias("valid_from"), *VERSION_VALUES)

    values = F.struct(*VERSION_VALUES)
    in_load_order = Window.partitionBy(*key).orderBy("valid_from")
    latest_so_far = F.max("created_at").over(in_load_order.rowsBetween(Window.unboundedPreceding, -1))
    replaced = F.lag(values).over(in_load_order)
    next_version = F.lead("valid_from").over(in_load_order)
    by_day = Window.partitionBy("transaction_id").orderBy("load_day")
    if large:
        newest = loaded.where(F.col("load_day").isNotNull()).groupBy(*key).agg(
            F.max(F.struct("created_at", "valid_from", values.alias("values"))).alias("newest"))
        before = F.max("newest").over(by_day.rowsBetween(Window.unboundedPreceding, -1))
        loaded = loaded.join(newest.select(*key, before["values"].alias("before")), key, "left")
        latest_so_far = F.greatest(latest_so_far, F.col("before.created_at"))
        replaced = F.coalesce(replaced, "before")

    current = loaded.withColumn("latest_so_far", latest_so_far).where(
        F.coalesce(F.col("created_at") >= F.col("latest_so_far"), F.col("latest_so_far").isNull()))
    versions = current.withColumn("replaced", replaced).where(F.col("replaced").isNull() | ~values.eqNullSafe(F.col("replaced")))
    if large:
        first = versions.where(F.col("load_day").isNotNull()).groupBy(*key).agg(F.min("valid_from").alias("first"))
        versions = versions.join(first.select(*key, F.lead("first").over(by_day).alias("next_day_with_version")), key, "left")
        next_version = F.coalesce(next_version, "next_day_with_version")
    return versions.withColumn("valid_to", next_version).select(
        "transaction_id", *VERSION_VALUES, "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"))


def reconciliation_gap_causes(reconciliation: DataFrame, history: DataFrame,
                              cfg: ReportingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Whether load timing or failed charges explain each gap between finance and accounting.

    For every partner-month that differs, gross premium is summed in two other ways: from the
    versions that were current when the month ended, and with failed charges included. The
    first one that agrees with accounting names the likely cause.
    """
    day, amount, status = D.utc_date(F.col("created_at")), F.col("premium_amount"), F.col("status")
    month_end = F.add_months(D.month_start(day), 1).cast("timestamp")
    known_then = (F.col("valid_from") < month_end) & (F.col("valid_to").isNull() | (F.col("valid_to") >= month_end))
    gross = M.gross_premium(amount, status)
    with_failed = F.when(status == M.FAILED, F.abs(amount)).otherwise(gross)
    per_key = history.groupBy("charged_party", D.year_month(day).alias("month")).agg(
        F.sum(F.when(known_then, gross)).alias("then"), F.sum(F.when(F.col("is_current"), with_failed)).alias("failed"))
    total = lambda c: M.round_money(F.coalesce(F.sum(c), M.zero()))
    figures = per_key.groupBy(F.lower(party_name(F.col("charged_party"))).alias("party_name"), "month").agg(
        total("then").alias("gross_at_month_end"), total("failed").alias("gross_with_failed"))

    agrees = lambda c: F.abs(F.col(c) - F.col("accounting_premium")) < F.lit(cfg.tolerance).cast(M.MONEY)
    cause = F.when(agrees("gross_at_month_end"), "timing").when(agrees("gross_with_failed"), "failed charges").otherwise("unexplained")
    gaps = reconciliation.where(F.col("match_status") == DIFFERENCE).select(
        "party_name", "month", "finance_gross_premium", "accounting_premium")
    found = gaps.join(figures, ["party_name", "month"], "left").fillna(0, ["gross_at_month_end", "gross_with_failed"])
    return found.select(*gaps.columns, M.money(F.col("gross_at_month_end")).alias("gross_at_month_end"),
                        M.money(F.col("gross_with_failed")).alias("gross_with_failed"), cause.alias("likely_cause"))
