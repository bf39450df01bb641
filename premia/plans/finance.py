"""Finance path: raw charges to staged charges, ledger, party dimension, transaction
fact, monthly premiums and the reconciliation against the accounting close."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from premia.config import DEFAULT_CONFIG, ReportingConfig
from premia.functions import classify, dates as D, money as M
from premia.functions.keys import surrogate_key
from premia.functions.text import display_name, normalize_lower, normalize_upper
from premia.operators.dedup import latest_per_key
from premia.operators.reconcile import reconcile
from premia.sources.schemas import MONEY

STAGED_CHARGE_COLUMNS = [
    "transaction_id", "created_at", "created_date_utc", "created_date_berlin", "charged_party",
    "premium_amount", "premium_currency", "raw_status", "status",
]

# Newest version first; then the latest load; the remaining columns only make the
# choice deterministic between rows that differ in content.
def latest_version_order() -> list:
    return [
        F.col("created_at").desc_nulls_last(),
        F.col("ingested_at").desc_nulls_last(),
        F.col("charged_party").asc_nulls_first(),
        F.col("premium_amount").asc_nulls_first(),
        F.col("premium_currency").asc_nulls_first(),
        F.col("raw_status").asc_nulls_first(),
    ]


def clean_charges(raw: DataFrame, cfg: ReportingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Row-wise cleaning of raw charges (no dedup): trimmed text, status, dates.

    Keeps ``ingested_at`` for the version order; rows without an ID are dropped.
    """
    return raw.where(F.col("transaction_id").isNotNull()).select(
        F.col("transaction_id"),
        F.col("created_at"),
        normalize_lower(F.col("charged_party")).alias("charged_party"),
        F.col("premium_amount").cast(MONEY).alias("premium_amount"),
        normalize_upper(F.col("premium_currency")).alias("premium_currency"),
        normalize_lower(F.col("status")).alias("raw_status"),
        F.col("ingested_at"),
    ).withColumns(derived_values(cfg))


def derived_values(cfg: ReportingConfig = DEFAULT_CONFIG) -> dict[str, Column]:
    """What follows from a cleaned charge's other columns."""
    return {
        "created_date_utc": D.zone_date(F.col("created_at"), cfg.reporting_zone),
        "created_date_berlin": D.zone_date(F.col("created_at"), cfg.local_zone),
        "status": classify.map_status(F.col("raw_status")),
    }


def stage_charges(raw: DataFrame, cfg: ReportingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Deduplicated, cleaned charges: the newest row per transaction ID.

    A blank ID is a key like any other; NULL IDs are dropped. A NULL ``created_at``
    ranks as the oldest version.
    """
    cleaned = clean_charges(raw, cfg)
    return latest_per_key(cleaned, "transaction_id", latest_version_order()).select(*STAGED_CHARGE_COLUMNS)


def premium_ledger(staged: DataFrame) -> DataFrame:
    """Per staged charge: sign-corrected amount, gross and net premium, UTC periods."""
    day = D.utc_date(F.col("created_at"))
    amount = F.col("premium_amount")
    status = F.col("status")
    return staged.select(
        F.col("transaction_id"),
        F.col("created_at"),
        day.alias("transaction_date"),
        D.year_month(day).alias("year_month"),
        F.year(day).cast("bigint").alias("transaction_year"),
        F.month(day).cast("bigint").alias("transaction_month_num"),
        F.col("charged_party").alias("party"),
        F.col("premium_currency"),
        status,
        F.col("raw_status"),
        M.corrected_amount(amount, status).alias("corrected_premium_amount"),
        M.net_premium(amount, status).alias("net_premium_amount"),
        M.gross_premium(amount, status).alias("gross_premium_amount"),
    )


def party_name(party_key):
    return display_name(party_key, underscores_to_spaces=True)


def party_dimension(staged: DataFrame, cfg: ReportingConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per partner key in staged charges (NULL is a member too).

    The distinct is a partial-then-final hash aggregate, so its input shrinks to one
    row per key per task before the shuffle.
    """
    keys = staged.select(F.col("charged_party").alias("party_key")).distinct()
    key = F.col("party_key")
    return keys.select(
        surrogate_key(key).alias("party_id"),
        key,
        party_name(key).alias("party_name"),
        classify.party_type(key).alias("party_type"),
        F.lit(cfg.loaded_at).cast("timestamp").alias("_loaded_at"),
    )


def transaction_fact(ledger: DataFrame, cfg: ReportingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every ledger transaction with its date and party keys.

    Both keys are pure functions of the natural key (the calendar day and the partner
    key), so they are computed in place: the same values a lookup in the date and
    party dimensions returns, without joining a dimension that grows with the data.
    """
    day = F.col("transaction_date")
    return ledger.select(
        F.col("transaction_id"),
        D.calendar_date_key(day, cfg.calendar_start, cfg.calendar_end).alias("date_key"),
        surrogate_key(F.col("party")).alias("party_id"),
        F.col("status").alias("status_key"),
        day,
        F.col("party").alias("party_key"),
        F.col("premium_currency"),
        F.col("gross_premium_amount"),
        F.col("net_premium_amount"),
        F.lit(cfg.loaded_at).cast("timestamp").alias("loaded_at"),
    )


def monthly_premiums(fact: DataFrame, sort: bool = True) -> DataFrame:
    """Gross, net and transaction count per partner name, type and UTC month.

    Aggregated first by partner key and month (partial aggregation on the map side),
    then the small result takes the partner's display name and type and is summed
    again, because keys such as 'a_b' and 'a b' share a name. Sums are rounded to
    cents only after the last sum.
    """
    per_key = fact.groupBy(
        F.col("party_key"), D.year_month(F.col("transaction_date")).alias("month")
    ).agg(
        F.sum("gross_premium_amount").alias("gross"),
        F.sum("net_premium_amount").alias("net"),
        F.count(F.lit(1)).alias("n"),
    )
    key = F.col("party_key")
    named = per_key.select(
        party_name(key).alias("party_name"),
        F.when(key.isNotNull(), classify.party_type(key)).alias("party_type"),
        "month", "gross", "net", "n",
    )
    result = named.groupBy("party_name", "party_type", "month").agg(
        M.round_money(F.sum("gross")).alias("gross_premium_amount"),
        M.round_money(F.sum("net")).alias("net_premium_amount"),
        F.sum("n").cast("bigint").alias("transaction_count"),
    )
    return result.orderBy("month", "party_name") if sort else result


MATCH = "Match"
DIFFERENCE = "Difference"
ACCOUNTING_MISSING = "Accounting value is missing"
FINANCE_MISSING = "Finance value is missing"
MATCH_STATUSES = (MATCH, DIFFERENCE, ACCOUNTING_MISSING, FINANCE_MISSING)


def match_status(finance_gross, accounting, diff, tolerance):
    return (
        F.when(accounting.isNull(), ACCOUNTING_MISSING)
        .when(finance_gross.isNull(), FINANCE_MISSING)
        .when(F.abs(diff) < F.lit(tolerance).cast(MONEY), MATCH)
        .otherwise(DIFFERENCE)
    )


def reconciliation_rows(finance: DataFrame, close: DataFrame,
                        cfg: ReportingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Reconcile finance rows (party_name, month, gross, net) with the close.

    The finance side joins on its lower-cased display name, the close on its trimmed,
    lower-cased party; both on month. A repeated close row repeats the finance row.
    """
    fin = finance.select(
        F.lower(F.col("party_name")).alias("party_name"), F.col("month"),
        F.col("gross_premium_amount").alias("gross"), F.col("net_premium_amount").alias("net"),
    )
    acc = close.select(
        normalize_lower(F.col("party")).alias("party_name"), F.col("month"),
        F.col("premium").cast(MONEY).alias("premium"),
    )
    joined = reconcile(fin, acc, ["party_name", "month"], "f_", "a_")
    gross, net, accounting = F.col("f_gross"), F.col("f_net"), F.col("a_premium")
    diff = M.difference(gross, accounting)
    return joined.select(
        "party_name", "month",
        gross.alias("finance_gross_premium"),
        net.alias("finance_net_premium"),
        accounting.alias("accounting_premium"),
        diff.alias("gross_vs_accounting_diff"),
        M.difference(gross, net).alias("refund_impact"),
        match_status(gross, accounting, diff, cfg.tolerance).alias("match_status"),
    )


def premium_reconciliation(monthly: DataFrame, close: DataFrame,
                           cfg: ReportingConfig = DEFAULT_CONFIG, sort: bool = True) -> DataFrame:
    """Monthly gross premium per partner against the accounting close."""
    rows = reconciliation_rows(monthly, close, cfg)
    return rows.orderBy("party_name", "month") if sort else rows
