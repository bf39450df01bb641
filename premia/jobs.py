"""Ready-to-run reports over a folder of input tables.

Each function takes a SparkSession and the folder that holds ``premium_charges``,
``contract_export`` and ``accounting_close`` as Parquet, reads the inputs it needs
with their declared schemas and returns the report as a lazy DataFrame. The folder
may be any path Spark can read (local, HDFS, object store).
"""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from premia.config import ReportingConfig
from premia.operators.lookup import StoredDimension
from premia.plans import builds, calendar, churn, closing, coverage, customer_bitmaps, customers, estimates, finance, metrics, quality, reports, retention, versions
from premia.session import ensure_utc
from premia.sources import readers
from premia.sources.sinks import TableStore, new_run_id


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def raw_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return readers.read_premium_charges(spark, table_path(data_dir, "premium_charges"))


def raw_close(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return readers.read_accounting_close(spark, table_path(data_dir, "accounting_close"))


def raw_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return readers.read_contract_export(spark, table_path(data_dir, "contract_export"))


# ---------------------------------------------------------------- finance tables

def staged_charges(spark: SparkSession, data_dir: str, cfg: ReportingConfig | None = None) -> DataFrame:
    cfg = cfg or ReportingConfig()
    return finance.stage_charges(raw_charges(spark, data_dir), cfg)


def ledger(spark: SparkSession, data_dir: str, cfg: ReportingConfig | None = None) -> DataFrame:
    cfg = cfg or ReportingConfig()
    return finance.premium_ledger(staged_charges(spark, data_dir, cfg))


def parties(spark: SparkSession, data_dir: str, cfg: ReportingConfig | None = None) -> DataFrame:
    cfg = cfg or ReportingConfig()
    return finance.party_dimension(staged_charges(spark, data_dir, cfg), cfg)


def transactions(spark: SparkSession, data_dir: str, cfg: ReportingConfig | None = None) -> DataFrame:
    cfg = cfg or ReportingConfig()
    return finance.transaction_fact(ledger(spark, data_dir, cfg), cfg)


def monthly_premiums(spark: SparkSession, data_dir: str, cfg: ReportingConfig | None = None) -> DataFrame:
    cfg = cfg or ReportingConfig()
    return finance.monthly_premiums(transactions(spark, data_dir, cfg))


def premium_reconciliation(spark: SparkSession, data_dir: str, cfg: ReportingConfig | None = None) -> DataFrame:
    cfg = cfg or ReportingConfig()
    monthly = finance.monthly_premiums(transactions(spark, data_dir, cfg), sort=False)
    return finance.premium_reconciliation(monthly, raw_close(spark, data_dir), cfg)


# ---------------------------------------------------------------- customer tables

def contract_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_contracts(spark, data_dir)


def staged_contracts(spark: SparkSession, data_dir: str, cfg: ReportingConfig | None = None) -> DataFrame:
    cfg = cfg or ReportingConfig()
    return customers.stage_contracts(raw_contracts(spark, data_dir), cfg)


def product_groups(spark: SparkSession, data_dir: str, cfg: ReportingConfig | None = None) -> DataFrame:
    cfg = cfg or ReportingConfig()
    return customers.product_group_dimension(staged_contracts(spark, data_dir, cfg), cfg)


def contract_days(spark: SparkSession, data_dir: str, cfg: ReportingConfig | None = None) -> DataFrame:
    """The daily fact without its running total, for reports that don't use it."""
    cfg = cfg or ReportingConfig()
    return customers.customer_daily_fact(staged_contracts(spark, data_dir, cfg), cfg, running_total=False)


def contract_months(spark: SparkSession, data_dir: str, cfg: ReportingConfig | None = None) -> DataFrame:
    """Contracts by covered month, for reports that don't tell days apart."""
    cfg = cfg or ReportingConfig()
    return customers.contract_months(staged_contracts(spark, data_dir, cfg), cfg)


def daily_fact(spark: SparkSession, data_dir: str, cfg: ReportingConfig | None = None) -> DataFrame:
    cfg = cfg or ReportingConfig()
    return customers.customer_daily_fact(staged_contracts(spark, data_dir, cfg), cfg)


def kpis(spark: SparkSession, data_dir: str, cfg: ReportingConfig | None = None) -> DataFrame:
    cfg = cfg or ReportingConfig()
    return customers.customer_kpis(daily_fact(spark, data_dir, cfg), cfg)


def exposure_by_group_month(spark: SparkSession, data_dir: str, cfg: ReportingConfig | None = None) -> DataFrame:
    cfg = cfg or ReportingConfig()
    return customers.contract_exposure_by_group_month(contract_months(spark, data_dir, cfg))


# ---------------------------------------------------------------- metric layer

def star_schema(spark: SparkSession, data_dir: str, cfg: ReportingConfig | None = None) -> metrics.StarSchema:
    cfg = cfg or ReportingConfig()
    return metrics.StarSchema(transactions=transactions(spark, data_dir, cfg),
                              customers_daily=contract_days(spark, data_dir, cfg),
                              customers_monthly=contract_months(spark, data_dir, cfg),
                              contracts=customers.contract_intervals(staged_contracts(spark, data_dir, cfg), cfg))


def _metric_query(metric_names, group_by=(), grain=None):
    def run(spark: SparkSession, data_dir: str, cfg: ReportingConfig | None = None) -> DataFrame:
        cfg = cfg or ReportingConfig()
        return metrics.query_metrics(star_schema(spark, data_dir, cfg), metric_names, group_by, grain, cfg)
    return run


CUSTOMER_METRICS = ["active_customers", "active_contracts", "total_daily_premium", "total_acquired_premium"]
FINANCE_METRICS = ["total_gross_premium", "total_net_premium", "refund_impact", "transaction_count"]


def customer_metrics_by_category(spark, data_dir, cfg=None):
    """Customer metrics per product category."""
    cfg = cfg or ReportingConfig()
    return _metric_query(CUSTOMER_METRICS, ["product_group__product_category"])(spark, data_dir, cfg) \
        .withColumnRenamed("product_group__product_category", "product_category")


def customer_metrics_by_product_group(spark, data_dir, cfg=None):
    """Customer metrics per product group display name."""
    cfg = cfg or ReportingConfig()
    return _metric_query(CUSTOMER_METRICS, ["product_group__product_group_name"])(spark, data_dir, cfg) \
        .withColumnRenamed("product_group__product_group_name", "product_group_name")


def customer_metrics_by_day(spark, data_dir, cfg=None):
    """Customer metrics per calendar day."""
    cfg = cfg or ReportingConfig()
    return _metric_query(CUSTOMER_METRICS, grain="day")(spark, data_dir, cfg) \
        .withColumnRenamed("metric_time", "calendar_date")


def customer_metrics_by_month(spark, data_dir, cfg=None):
    """Customer metrics per month (distinct customers recounted per month)."""
    cfg = cfg or ReportingConfig()
    return _metric_query(CUSTOMER_METRICS, grain="month")(spark, data_dir, cfg)


def customer_metrics_by_active_flag(spark, data_dir, cfg=None):
    """Customer metrics split by the contract's active flag at export."""
    cfg = cfg or ReportingConfig()
    return _metric_query(CUSTOMER_METRICS, ["is_active"])(spark, data_dir, cfg)


def cumulative_acquired_premium_by_month(spark, data_dir, cfg=None):
    """All-time acquired premium, as of each month's first covered day."""
    cfg = cfg or ReportingConfig()
    return _metric_query(["cumulative_acquired_premium"], grain="month")(spark, data_dir, cfg)


def cumulative_acquired_premium_by_category_day(spark, data_dir, cfg=None):
    """Daily all-time acquired premium per product category, quiet days carried."""
    cfg = cfg or ReportingConfig()
    df = _metric_query(["cumulative_acquired_premium"], ["product_group__product_category"], "day")(
        spark, data_dir, cfg)
    return df.select(F.col("product_group__product_category").alias("product_category"),
                     "metric_time", "cumulative_acquired_premium")


def metrics_across_facts_by_month(spark, data_dir, cfg=None):
    """Monthly gross premium next to cumulative acquired premium."""
    cfg = cfg or ReportingConfig()
    return _metric_query(["total_gross_premium", "cumulative_acquired_premium"], grain="month")(
        spark, data_dir, cfg)


def premium_metrics_by_party_type(spark, data_dir, cfg=None):
    """Finance metrics per partner type."""
    cfg = cfg or ReportingConfig()
    return _metric_query(FINANCE_METRICS, ["party__party_type"])(spark, data_dir, cfg) \
        .withColumnRenamed("party__party_type", "party_type")


def premium_metrics_by_party_name(spark, data_dir, cfg=None):
    """Finance metrics per partner display name."""
    cfg = cfg or ReportingConfig()
    return _metric_query(FINANCE_METRICS, ["party__party_name"])(spark, data_dir, cfg) \
        .withColumnRenamed("party__party_name", "party_name")


def premium_metrics_by_status_currency(spark, data_dir, cfg=None):
    """Finance metrics per status and currency (amounts never converted)."""
    cfg = cfg or ReportingConfig()
    return _metric_query(FINANCE_METRICS, ["status_key", "premium_currency"])(spark, data_dir, cfg)


def premium_metrics_by_month(spark, data_dir, cfg=None):
    """Finance metrics per UTC month."""
    cfg = cfg or ReportingConfig()
    return _metric_query(FINANCE_METRICS, grain="month")(spark, data_dir, cfg)


def premium_metrics_by_week(spark, data_dir, cfg=None):
    """Finance metrics per Monday-started week."""
    cfg = cfg or ReportingConfig()
    return _metric_query(FINANCE_METRICS, grain="week")(spark, data_dir, cfg)


def premium_metrics_by_quarter(spark, data_dir, cfg=None):
    """Finance metrics per calendar quarter."""
    cfg = cfg or ReportingConfig()
    return _metric_query(FINANCE_METRICS, grain="quarter")(spark, data_dir, cfg)


def premium_metrics_by_weekend(spark, data_dir, cfg=None):
    """Gross premium and count by the calendar's weekend flag."""
    cfg = cfg or ReportingConfig()
    return _metric_query(["total_gross_premium", "transaction_count"], ["date__is_weekend"])(
        spark, data_dir, cfg).withColumnRenamed("date__is_weekend", "is_weekend")


def active_customers_by_grain(spark, data_dir, cfg=None, store: TableStore | None = None):
    """Exact distinct customers per month, quarter and year, from customer bitmaps stored once."""
    cfg = cfg or ReportingConfig()
    return customer_bitmaps.customers_by_grain(
        customer_bitmaps.store_customer_bitmaps(contract_months(spark, data_dir, cfg), store or TableStore(spark)))


def customer_history(spark, data_dir, cfg=None, store: TableStore | None = None):
    """Store the customer dimension with history: spans of days with the same cover; returns the table."""
    cfg = cfg or ReportingConfig()
    store, run = store or TableStore(spark), new_run_id()
    contracts = customers.contract_intervals(staged_contracts(spark, data_dir, cfg), cfg)
    table = store.write(run, "customer_history", coverage.customer_history(contracts, cfg), cluster_by=["user_id"], split_by=["valid_from"])
    store.commit(run, ["customer_history"])
    return table


def portfolio_premium_bridge(spark, data_dir, cfg=None):
    """Why the monthly premium in force changed from each month end to the next."""
    cfg = cfg or ReportingConfig()
    return coverage.premium_bridge(contract_months(spark, data_dir, cfg), cfg)


def premium_by_partner_region(spark, data_dir, register: DataFrame, cfg=None):
    """Finance metrics per month and partner region, as a stored partner register has it on each day.

    ``register`` has ``party_key``, ``region_name``, ``valid_from`` and ``valid_to``.
    """
    cfg = cfg or ReportingConfig()
    party = StoredDimension(register, "party_key", ("region_name",), "valid_from", "valid_to")
    schema = dataclasses.replace(star_schema(spark, data_dir, cfg), dimensions={"party": party})
    by_region = metrics.query_metrics(schema, FINANCE_METRICS, ["party__region_name"], "month", cfg)
    return by_region.select(F.col("party__region_name").alias("region_name"), "metric_time", *FINANCE_METRICS)


def metric_query_service(spark, data_dir, cfg=None):
    """Every metric of both facts by month: a full request through the metric layer."""
    cfg = cfg or ReportingConfig()
    return _metric_query(list(metrics.METRICS), grain="month")(spark, data_dir, cfg)


# ---------------------------------------------------------------- built tables and checks

def reporting_tables(spark: SparkSession, data_dir: str, cfg: ReportingConfig | None = None) -> dict[str, DataFrame]:
    """Every reporting table of one run over ``data_dir``, as lazy plans.

    Nothing is written: a report over several tables is one Spark job, and Spark reuses
    identical shuffle stages across its branches, so e.g. the charge dedup runs once
    even though staged charges feed half of the checks. (Measured faster than
    checkpointing the shared tables first.)
    """
    cfg = cfg or ReportingConfig()
    charges = raw_charges(spark, data_dir)
    close = raw_close(spark, data_dir)
    staged = finance.stage_charges(charges, cfg)
    ledger_df = finance.premium_ledger(staged)
    fact = finance.transaction_fact(ledger_df, cfg)
    monthly = finance.monthly_premiums(fact, sort=False)
    contracts_staged = customers.stage_contracts(raw_contracts(spark, data_dir), cfg)
    daily = customers.customer_daily_fact(contracts_staged, cfg, running_total=False)
    dates = calendar.date_dimension(spark, cfg)
    return {
        "premium_charges": charges,
        "accounting_close": close,
        "stage_charges": staged,
        "premium_ledger": ledger_df,
        "party_dimension": finance.party_dimension(staged, cfg),
        "transaction_fact": fact,
        "monthly_premiums": monthly,
        "premium_reconciliation": finance.premium_reconciliation(monthly, close, cfg),
        "stage_contracts": contracts_staged,
        "product_group_dimension": customers.product_group_dimension(contracts_staged, cfg),
        "date_dimension": dates,
        "time_spine": calendar.time_spine(dates),
        "customer_daily_fact": daily,
        # The dashboard table is the only one here that shows the running total.
        "customer_kpis": customers.customer_kpis(customers.customer_daily_fact(contracts_staged, cfg), cfg),
    }


def check_not_null(spark, data_dir, cfg=None):
    """NULL rows found by each of the 24 declared not-null checks."""
    cfg = cfg or ReportingConfig()
    return quality.check_not_null(reporting_tables(spark, data_dir, cfg))


def check_unique(spark, data_dir, cfg=None):
    """Values repeated in a column declared unique."""
    cfg = cfg or ReportingConfig()
    return quality.check_unique(reporting_tables(spark, data_dir, cfg))


def check_accepted_values(spark, data_dir, cfg=None):
    """Values outside their declared lists."""
    cfg = cfg or ReportingConfig()
    return quality.check_accepted_values(reporting_tables(spark, data_dir, cfg))


def check_relationships(spark, data_dir, cfg=None):
    """Fact keys missing from their dimension."""
    cfg = cfg or ReportingConfig()
    return quality.check_relationships(reporting_tables(spark, data_dir, cfg))


def check_daily_grain(spark, data_dir, cfg=None):
    cfg = cfg or ReportingConfig()
    return quality.check_daily_grain(contract_days(spark, data_dir, cfg))


def check_gross_non_negative(spark, data_dir, cfg=None):
    cfg = cfg or ReportingConfig()
    return quality.check_gross_non_negative(transactions(spark, data_dir, cfg))


def check_net_within_gross(spark, data_dir, cfg=None):
    cfg = cfg or ReportingConfig()
    return quality.check_net_within_gross(transactions(spark, data_dir, cfg))


def check_monthly_grain(spark, data_dir, cfg=None):
    cfg = cfg or ReportingConfig()
    return quality.check_monthly_grain(finance.monthly_premiums(transactions(spark, data_dir, cfg), sort=False))


def check_negative_processed(spark, data_dir, cfg=None):
    cfg = cfg or ReportingConfig()
    return quality.check_negative_processed(staged_charges(spark, data_dir, cfg))


def check_single_currency(spark, data_dir, cfg=None):
    cfg = cfg or ReportingConfig()
    return quality.check_single_currency(transactions(spark, data_dir, cfg))


def quality_report(spark, data_dir, cfg=None):
    """All 44 checks with failure count and pass, warn or error."""
    cfg = cfg or ReportingConfig()
    return quality.quality_report(reporting_tables(spark, data_dir, cfg))


# ---------------------------------------------------------------- whole runs

def build_finance_reporting(spark, data_dir, cfg=None, store: TableStore | None = None):
    """Write the finance tables as one published run; returns the reconciliation."""
    cfg = cfg or ReportingConfig()
    store = store or TableStore(spark)
    built = builds.build_finance_reporting(raw_charges(spark, data_dir), raw_close(spark, data_dir), store, cfg)
    return built["premium_reconciliation"].orderBy("party_name", "month")


def build_customer_reporting(spark, data_dir, cfg=None, store: TableStore | None = None):
    """Write the customer tables as one published run; returns the daily fact."""
    cfg = cfg or ReportingConfig()
    store = store or TableStore(spark)
    built = builds.build_customer_reporting(spark, raw_contracts(spark, data_dir), store, cfg)
    return built["customer_daily_fact"]


def load_accounting_close(spark, data_dir, cfg=None, store: TableStore | None = None):
    """Store the close as keyed in (NULL counts are checked); returns its rows."""
    cfg = cfg or ReportingConfig()
    store = store or TableStore(spark)
    return builds.load_accounting_close(raw_close(spark, data_dir), store).table


def write_daily_fact_partitioned(spark, data_dir, cfg=None, store: TableStore | None = None):
    """Store the daily fact by month of calendar_date; returns the table as read back."""
    cfg = cfg or ReportingConfig()
    store = store or TableStore(spark)
    return builds.write_daily_fact_partitioned(daily_fact(spark, data_dir, cfg), store)


def nightly_build(spark, data_dir, cfg=None, store: TableStore | None = None, fail_on_error=False):
    """Load the close, build both paths, check every declaration; returns the report."""
    cfg = cfg or ReportingConfig()
    store = store or TableStore(spark)
    return builds.nightly_build(spark, raw_charges(spark, data_dir), raw_contracts(spark, data_dir),
                                raw_close(spark, data_dir), store, cfg, fail_on_error=fail_on_error).report


def build_from_csv_files(spark, csv_dir, cfg=None, store: TableStore | None = None):
    """Write all finance and customer tables from CSV deliveries; returns the reconciliation.

    ``csv_dir`` holds ``premium_charges``, ``contract_export`` and ``accounting_close``, each a
    folder of headed CSV files.
    """
    cfg = cfg or ReportingConfig()
    ensure_utc(spark)
    folder = csv_dir.rstrip("/")
    built = builds.build_from_inputs(
        spark, readers.read_charges_csv(spark, f"{folder}/premium_charges"),
        readers.read_contracts_csv(spark, f"{folder}/contract_export"),
        readers.read_closing_csv(spark, f"{folder}/accounting_close"), store or TableStore(spark), cfg)
    return built["premium_reconciliation"].orderBy("party_name", "month")


# ---------------------------------------------------------------- reports

def charge_version_history(spark, data_dir, cfg=None):
    """Every version of each charge with the time span in which it was the current one."""
    return versions.charge_version_history(raw_charges(spark, data_dir), cfg or ReportingConfig())


def reconciliation_gap_causes(spark, data_dir, cfg=None):
    """Whether load timing or failed charges explain each gap to accounting."""
    cfg = cfg or ReportingConfig()
    return versions.reconciliation_gap_causes(
        premium_reconciliation(spark, data_dir, cfg), charge_version_history(spark, data_dir, cfg), cfg)


def premium_development(spark, data_dir, cfg=None):
    """How each month's gross premium grew after the month, and what recent months will still gain."""
    cfg = cfg or ReportingConfig()
    return closing.premium_development(charge_version_history(spark, data_dir, cfg), cfg)


def close_premium_months(spark, data_dir, cfg=None, store=None):
    """Close the months that have ended since the last run; returns what each month booked."""
    cfg = cfg or ReportingConfig()
    return closing.booked_premiums(closing.close_months(store or TableStore(spark), charge_version_history(spark, data_dir, cfg), cfg))


def party_summary(spark, data_dir, cfg=None):
    cfg = cfg or ReportingConfig()
    return reports.party_summary(transactions(spark, data_dir, cfg))


def refund_rate_by_party(spark, data_dir, cfg=None):
    cfg = cfg or ReportingConfig()
    return reports.refund_rate_by_party(transactions(spark, data_dir, cfg))


def refund_rate_by_party_month(spark, data_dir, cfg=None):
    cfg = cfg or ReportingConfig()
    return reports.refund_rate_by_party_month(ledger(spark, data_dir, cfg))


def party_monthly_trend(spark, data_dir, cfg=None):
    cfg = cfg or ReportingConfig()
    return reports.party_monthly_trend(finance.monthly_premiums(transactions(spark, data_dir, cfg), sort=False))


def reconciliation_summary(spark, data_dir, cfg=None):
    cfg = cfg or ReportingConfig()
    return reports.reconciliation_summary(premium_reconciliation(spark, data_dir, cfg))


def reconciliation_exceptions(spark, data_dir, cfg=None):
    cfg = cfg or ReportingConfig()
    return reports.reconciliation_exceptions(premium_reconciliation(spark, data_dir, cfg))


def reconciliation_sensitivity(spark, data_dir, cfg=None):
    cfg = cfg or ReportingConfig()
    return reports.reconciliation_sensitivity(staged_charges(spark, data_dir, cfg), raw_close(spark, data_dir), cfg)


def charge_quality_profile(spark, data_dir, cfg=None):
    cfg = cfg or ReportingConfig()
    return reports.charge_quality_profile(raw_charges(spark, data_dir), staged_charges(spark, data_dir, cfg))


def duplicate_charge_ids(spark, data_dir, cfg=None):
    cfg = cfg or ReportingConfig()
    return reports.duplicate_charge_ids(raw_charges(spark, data_dir))


def berlin_month_shift(spark, data_dir, cfg=None):
    cfg = cfg or ReportingConfig()
    return reports.berlin_month_shift(staged_charges(spark, data_dir, cfg))


def late_arriving_charges(spark, data_dir, cfg=None):
    cfg = cfg or ReportingConfig()
    return reports.late_arriving_charges(raw_charges(spark, data_dir))


def status_value_counts(spark, data_dir, cfg=None):
    cfg = cfg or ReportingConfig()
    return reports.status_value_counts(staged_charges(spark, data_dir, cfg))


def portfolio_snapshot(spark, data_dir, cfg=None):
    cfg = cfg or ReportingConfig()
    return reports.portfolio_snapshot(staged_contracts(spark, data_dir, cfg))


def churn_by_product(spark, data_dir, cfg=None):
    cfg = cfg or ReportingConfig()
    return reports.churn_by_product(staged_contracts(spark, data_dir, cfg))


def contract_retention(spark, data_dir, cfg=None):
    cfg = cfg or ReportingConfig()
    return retention.contract_retention(staged_contracts(spark, data_dir, cfg), cfg)


def acquisition_cohort_churn(spark, data_dir, cfg=None):
    cfg = cfg or ReportingConfig()
    return reports.acquisition_cohort_churn(staged_contracts(spark, data_dir, cfg))


def contract_anomalies(spark, data_dir, cfg=None):
    cfg = cfg or ReportingConfig()
    return reports.contract_anomalies(staged_contracts(spark, data_dir, cfg))


def contract_days_outside_calendar(spark, data_dir, cfg=None):
    cfg = cfg or ReportingConfig()
    return reports.contract_days_outside_calendar(contract_days(spark, data_dir, cfg))


def overlapping_contracts(spark, data_dir, cfg=None):
    cfg = cfg or ReportingConfig()
    return reports.overlapping_contracts(staged_contracts(spark, data_dir, cfg), cfg)


# ---------------------------------------------------------------- estimates and scoring

def approx_active_customers_by_month(spark, data_dir, cfg=None):
    cfg = cfg or ReportingConfig()
    return estimates.approx_active_customers_by_month(contract_months(spark, data_dir, cfg))


def approx_charge_amount_quantiles_by_party(spark, data_dir, cfg=None):
    cfg = cfg or ReportingConfig()
    return estimates.approx_charge_amount_quantiles_by_party(ledger(spark, data_dir, cfg))


def approx_premium_quantiles_by_group(spark, data_dir, cfg=None):
    cfg = cfg or ReportingConfig()
    return estimates.approx_premium_quantiles_by_group(staged_contracts(spark, data_dir, cfg))


def churn_risk_scores(spark, data_dir, cfg=None):
    """Churn probability of every active contract, learned from how past contracts went on."""
    cfg = cfg or ReportingConfig()
    return churn.churn_risk_scores(staged_contracts(spark, data_dir, cfg), cfg)


def reconciliation_by_month(spark, data_dir, cfg=None):
    """Reconciliation outcomes and gross gap per close month."""
    cfg = cfg or ReportingConfig()
    return reports.reconciliation_by_month(premium_reconciliation(spark, data_dir, cfg))


def inforce_contracts_month_end(spark, data_dir, cfg=None):
    """Contracts, customers and monthly premium in force at each month end."""
    cfg = cfg or ReportingConfig()
    return reports.inforce_contracts_month_end(contract_months(spark, data_dir, cfg), cfg)
