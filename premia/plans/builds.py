"""Whole reporting runs: each table is built over the whole input, written as a new
version, read back (which cuts the lineage the next table would otherwise recompute),
and all of a run's tables are published together at the end."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from premia.config import DEFAULT_CONFIG, ReportingConfig
from premia.plans import calendar, customers, finance, quality
from premia.sources.schemas import MONEY
from premia.sources.sinks import TableStore, new_run_id

FINANCE_TABLES = ("stage_charges", "premium_ledger", "party_dimension", "transaction_fact",
                  "monthly_premiums", "premium_reconciliation")
CUSTOMER_TABLES = ("stage_contracts", "product_group_dimension", "date_dimension", "time_spine",
                   "customer_daily_fact", "customer_kpis")
# Days split a customer holding a large share of all contract-days over several files,
# which stay consecutive in key order.
DAY_KEY = ("calendar_date",)


def _writer(store: TableStore, run: str, observed: dict[str, int] | None) -> Callable[..., DataFrame]:
    """Write a run's tables, and count what their row checks need in one scan each if ``observed`` is given."""
    def write(name: str, table: DataFrame, **layout: Sequence[str]) -> DataFrame:
        counts = quality.row_level_counts(name) if observed is not None else None
        return store.write(run, name, table, counts=counts, counted=observed, **layout)

    return write


def build_finance_reporting(charges: DataFrame, close: DataFrame, store: TableStore,
                            cfg: ReportingConfig = DEFAULT_CONFIG, run_id: str | None = None,
                            commit: bool = True, observed: dict[str, int] | None = None) -> dict[str, DataFrame]:
    """Stage, ledger, party dimension, fact, monthly premiums and reconciliation."""
    run = run_id or new_run_id()
    write = _writer(store, run, observed)
    staged = write("stage_charges", finance.stage_charges(charges, cfg))
    ledger = write("premium_ledger", finance.premium_ledger(staged))
    parties = write("party_dimension", finance.party_dimension(staged, cfg))
    fact = write("transaction_fact", finance.transaction_fact(ledger, cfg))
    monthly = write("monthly_premiums", finance.monthly_premiums(fact))
    recon = write("premium_reconciliation", finance.premium_reconciliation(monthly, close, cfg))
    if commit:
        store.commit(run, FINANCE_TABLES)
    return {"stage_charges": staged, "premium_ledger": ledger, "party_dimension": parties,
            "transaction_fact": fact, "monthly_premiums": monthly, "premium_reconciliation": recon}


def build_customer_reporting(spark: SparkSession, contracts: DataFrame, store: TableStore,
                             cfg: ReportingConfig = DEFAULT_CONFIG, run_id: str | None = None,
                             commit: bool = True, observed: dict[str, int] | None = None) -> dict[str, DataFrame]:
    """Staged contracts, dimensions, daily fact, KPI table and time spine.

    The export is parsed while the staged table is written, so malformed time text
    fails the run before any table of this run is published.
    """
    run = run_id or new_run_id()
    write = _writer(store, run, observed)
    staged = write("stage_contracts", customers.stage_contracts(contracts, cfg))
    groups = write("product_group_dimension", customers.product_group_dimension(staged, cfg))
    dates = write("date_dimension", calendar.date_dimension(spark, cfg))
    spine = write("time_spine", calendar.time_spine(dates))
    # Expanding the contracts again takes less than sorting or shuffling their days.
    days = customers.customer_daily_fact(staged, cfg, in_key_order=True)
    fact = write("customer_daily_fact", days)
    kpis = write("customer_kpis", customers.customer_kpis(days, cfg))
    if commit:
        store.commit(run, CUSTOMER_TABLES)
    return {"stage_contracts": staged, "product_group_dimension": groups, "date_dimension": dates,
            "time_spine": spine, "customer_daily_fact": fact, "customer_kpis": kpis}


@dataclass(frozen=True)
class CloseLoad:
    table: DataFrame
    null_counts: dict[str, int]

    @property
    def failed_checks(self) -> list[str]:
        return [c for c, n in self.null_counts.items() if n]


CLOSE_REQUIRED = ("party", "month", "premium")


def load_accounting_close(close: DataFrame, store: TableStore, run_id: str | None = None,
                          commit: bool = True, observed: dict[str, int] | None = None) -> CloseLoad:
    """Store the close as keyed in and count NULLs in party, month and premium.

    A nonzero count is an error-level check failure, but the rows are kept and stored.
    """
    run = run_id or new_run_id()
    counts = {} if observed is None else observed
    table = _writer(store, run, counts)("accounting_close", close)
    if commit:
        store.commit(run, ["accounting_close"])
    return CloseLoad(table, {c: counts[f"not_null.accounting_close.{c}"] for c in CLOSE_REQUIRED})


def write_daily_fact_partitioned(fact: DataFrame, store: TableStore, run_id: str | None = None,
                                 commit: bool = True) -> DataFrame:
    """Store the daily fact in monthly partitions, clustered by group and user."""
    run = run_id or new_run_id()
    with_month = fact.select(F.trunc("calendar_date", "month").alias("partition_month"), *fact.columns)
    store.write(run, "customer_daily_fact_monthly", with_month, partition_by=["partition_month"],
                cluster_by=customers.CLUSTER_KEYS, split_by=DAY_KEY)
    if commit:
        store.commit(run, ["customer_daily_fact_monthly"])
    table = store.spark.read.parquet(store.version_path("customer_daily_fact_monthly", run))
    return table.select("partition_month", *fact.columns)


def build_from_inputs(spark: SparkSession, charges: DataFrame, contracts: DataFrame, close: DataFrame,
                      store: TableStore, cfg: ReportingConfig = DEFAULT_CONFIG) -> dict[str, DataFrame]:
    """Store the raw inputs, then build all finance and customer tables from what was stored.

    Every field of the inputs is read once, before anything else is built, and all tables are
    published together at the end. An input that cannot be read whole thus replaces nothing.
    """
    run = new_run_id()
    inputs = {"premium_charges": charges, "contract_export": contracts, "accounting_close": close}
    raw = {name: store.write(run, name, df) for name, df in inputs.items()}
    finance_tables = build_finance_reporting(raw["premium_charges"], raw["accounting_close"], store, cfg, run, commit=False)
    customer_tables = build_customer_reporting(spark, raw["contract_export"], store, cfg, run, commit=False)
    store.commit(run, [*raw, *FINANCE_TABLES, *CUSTOMER_TABLES])
    return {**raw, **finance_tables, **customer_tables}


def restate_daily_fact(contracts: DataFrame, store: TableStore, cfg: ReportingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Replace the stored daily fact by that of a new export; returns how each month moved.

    A late-reported cancellation changes days, active flags and running totals far back, so the
    fact is built anew from the whole export. The same export again gives the same table.
    """
    before = store.read("customer_daily_fact")
    run = new_run_id()
    after = store.write(run, "customer_daily_fact", customers.customer_daily_fact(customers.stage_contracts(contracts, cfg), cfg, in_key_order=True))
    store.commit(run, ["customer_daily_fact"])

    def by_month(fact: DataFrame, name: str) -> DataFrame:
        return fact.groupBy(F.trunc("calendar_date", "month").alias("month_start")).agg(
            F.count(F.lit(1)).alias(f"days_{name}"), F.sum("daily_premium").cast(MONEY).alias(f"earned_{name}"))

    moved = by_month(before, "before").join(by_month(after, "after"), "month_start", "full_outer")
    days = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("days_before", "days_after")]
    earned = [F.coalesce(c, F.lit(0)).cast(MONEY).alias(c) for c in ("earned_before", "earned_after")]
    return moved.select("month_start", *days, *earned).withColumn(
        "earned_change", (F.col("earned_after") - F.col("earned_before")).cast(MONEY))


class NightlyBuildFailed(RuntimeError):
    """An error-level check failed; the tables and the report stay written."""


@dataclass(frozen=True)
class NightlyResult:
    report: DataFrame
    failed_checks: list[str]

    @property
    def succeeded(self) -> bool:
        return not self.failed_checks


def nightly_build(spark: SparkSession, charges: DataFrame, contracts: DataFrame, close: DataFrame,
                  store: TableStore, cfg: ReportingConfig = DEFAULT_CONFIG,
                  fail_on_error: bool = True) -> NightlyResult:
    """Load the close, build and publish finance and customer tables, then check them.

    Checks that are counts over rows take one scan of each table as it is written, the others run
    over all tables at the end. The report is written as its own table, and the run is stored as failed or succeeded. With ``fail_on_error`` the run raises NightlyBuildFailed when a check has
    status 'error' (warnings pass), after everything is written.
    """
    run = new_run_id()
    observed: dict[str, int] = {}
    close_load = load_accounting_close(close, store, run, commit=False, observed=observed)
    fin = build_finance_reporting(charges, close_load.table, store, cfg, run, commit=False, observed=observed)
    cust = build_customer_reporting(spark, contracts, store, cfg, run, commit=False, observed=observed)
    tables = {**fin, **cust, "premium_charges": charges, "accounting_close": close_load.table}
    report = store.write(run, "quality_report", quality.quality_report(tables, observed))
    failed = sorted(r["check_name"] for r in report.where(F.col("status") == "error").select("check_name").collect())
    store.commit(run, ["accounting_close", *FINANCE_TABLES, *CUSTOMER_TABLES, "quality_report"],
                 status="failed" if failed else "succeeded")
    result = NightlyResult(report.orderBy("check_name"), failed)
    if fail_on_error and failed:
        raise NightlyBuildFailed(f"{len(failed)} error-level checks failed: {', '.join(failed)}")
    return result
