"""Finance and portfolio reports built on the reporting tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from premia.config import DEFAULT_CONFIG, ReportingConfig
from premia.functions import classify, dates as D, money as M
from premia.functions.text import normalize_lower
from premia.operators.intervals import month_pieces
from premia.plans import finance
from premia.sources.schemas import MONEY


def _rate(numerator, denominator):
    """numerator / denominator as a double, NULL when the denominator is 0 or NULL."""
    return F.when(denominator != 0, numerator.cast("double") / denominator.cast("double"))


# ---------------------------------------------------------------- partners

def party_summary(fact: DataFrame) -> DataFrame:
    """Gross, net, refund count and share of gross per partner, plus a total row.

    One rollup gives the partner rows and the total row; the total gross used for the
    shares is a scalar subquery, evaluated once and broadcast as a value.
    """
    gross, net = F.col("gross_premium_amount"), F.col("net_premium_amount")
    rolled = fact.rollup("party_key").agg(
        F.grouping("party_key").alias("g"),
        F.sum(gross).alias("gross"),
        F.sum(net).alias("net"),
        F.count_if(F.col("status_key") == "refunded").alias("refund_count"),
    )
    total_gross = fact.agg(F.sum(gross)).scalar()
    is_total = F.col("g") == 1
    return rolled.select(
        F.when(~is_total, F.col("party_key")).alias("party_key"),
        is_total.alias("is_total"),
        M.round_money(F.col("gross")).alias("gross_premium"),
        M.round_money(F.col("net")).alias("net_premium"),
        F.col("refund_count").cast("bigint"),
        F.when(is_total, F.lit(1.0)).otherwise(_rate(F.col("gross"), total_gross)).alias("share_of_gross"),
    )


def refund_rate_by_party(fact: DataFrame) -> DataFrame:
    """Premium given back and its share of gross premium per partner."""
    agg = fact.groupBy("party_key").agg(
        F.sum("gross_premium_amount").alias("gross_premium"),
        F.count_if(F.col("status_key") == "refunded").cast("bigint").alias("refund_count"),
        F.sum("net_premium_amount").alias("net"),
    )
    refund = M.money(F.col("gross_premium") - F.col("net"))
    return agg.select(
        "party_key", "gross_premium", "refund_count", refund.alias("refund_amount"),
        _rate(refund, F.col("gross_premium")).alias("refund_rate"),
    )


def refund_rate_by_party_month(ledger: DataFrame) -> DataFrame:
    """Monthly refund rate per partner from the ledger."""
    agg = ledger.groupBy("party", "year_month").agg(
        F.coalesce(F.sum("gross_premium_amount"), M.zero()).alias("gross_premium"),
        F.coalesce(F.sum("net_premium_amount"), M.zero()).alias("net_premium"),
        F.count_if(F.col("status") == "refunded").cast("bigint").alias("refund_count"),
    )
    refund = M.money(F.col("gross_premium") - F.col("net_premium"))
    return agg.select(
        "party", "year_month", "gross_premium", "net_premium", "refund_count",
        refund.alias("refund_amount"), _rate(refund, F.col("gross_premium")).alias("refund_rate"),
    )


def party_monthly_trend(monthly: DataFrame) -> DataFrame:
    """Month-over-month change in gross premium per partner name.

    The window runs per partner over its months only, a few dozen rows each.
    """
    named = monthly.where(F.col("party_name").isNotNull() & F.col("month").isNotNull())
    month_day = F.to_date(F.concat(F.col("month"), F.lit("-01")))
    w = Window.partitionBy("party_name").orderBy("month")
    prev_month = F.lag("month").over(w)
    prev_gross = F.lag("gross_premium_amount").over(w)
    expected_prev = D.year_month(F.add_months(month_day, -1))
    with_prev = named.select(
        "party_name", "month", "gross_premium_amount",
        F.when(prev_month == expected_prev, prev_gross).alias("prev_gross"),
    )
    change = M.money(F.col("gross_premium_amount") - F.col("prev_gross"))
    return with_prev.select(
        "party_name", "month", "gross_premium_amount", "prev_gross",
        change.alias("change"), _rate(change, F.col("prev_gross")).alias("change_rate"),
    )


# ---------------------------------------------------------------- reconciliation

def reconciliation_summary(recon: DataFrame) -> DataFrame:
    """Counts per outcome and the absolute gap against accounting, gross and net."""
    both = F.col("finance_gross_premium").isNotNull() & F.col("accounting_premium").isNotNull()
    acc = F.col("accounting_premium")
    agg = recon.agg(
        F.count_if(F.col("match_status") == finance.MATCH).alias("match_count"),
        F.count_if(F.col("match_status") == finance.DIFFERENCE).alias("difference_count"),
        F.count_if(F.col("match_status") == finance.ACCOUNTING_MISSING).alias("accounting_missing_count"),
        F.count_if(F.col("match_status") == finance.FINANCE_MISSING).alias("finance_missing_count"),
        F.sum(F.when(both, F.abs(F.col("finance_gross_premium") - acc))).alias("gross_gap"),
        F.sum(F.when(both, F.abs(F.coalesce(F.col("finance_net_premium"), M.zero()) - acc))).alias("net_gap"),
        F.sum(F.when(both, F.col("finance_gross_premium"))).alias("gross_base"),
    )
    return agg.select(
        *[F.col(c).cast("bigint") for c in ("match_count", "difference_count",
                                             "accounting_missing_count", "finance_missing_count")],
        M.money(F.col("gross_gap")).alias("gross_gap"),
        M.money(F.col("net_gap")).alias("net_gap"),
        M.money(F.col("gross_base")).alias("gross_base"),
        _rate(F.col("gross_gap"), F.col("gross_base")).alias("gross_gap_share"),
        _rate(F.col("net_gap"), F.col("gross_base")).alias("net_gap_share"),
    )


def reconciliation_exceptions(recon: DataFrame) -> DataFrame:
    """Partner-months that differ from accounting, largest absolute gap first."""
    return recon.where(F.col("match_status") == finance.DIFFERENCE).select(
        "party_name", "month", "finance_gross_premium", "accounting_premium", "gross_vs_accounting_diff",
    ).orderBy(F.abs("gross_vs_accounting_diff").desc(), F.col("party_name").asc_nulls_first(),
              F.col("month").asc_nulls_first())


def reconciliation_sensitivity(staged: DataFrame, close: DataFrame,
                               cfg: ReportingConfig = DEFAULT_CONFIG) -> DataFrame:
    """The reconciliation gap under UTC or Berlin months, with or without sign correction.

    Each staged charge contributes to all four scenarios in a single pass (an array of
    four scenario rows per charge, pre-aggregated by partner key and month), then the
    close is reconciled against each scenario's monthly gross.
    """
    processed = F.col("status") == "processed"
    amount = F.col("premium_amount")
    scenarios = F.array(*[
        F.struct(
            F.lit(zone_label).alias("time_basis"),
            F.lit(corrected).alias("sign_corrected"),
            D.year_month(F.col(date_col)).alias("month"),
            M.money(F.when(processed, F.abs(amount) if corrected else amount).otherwise(M.zero())).alias("gross"),
        )
        for zone_label, date_col in (("UTC", "created_date_utc"), (cfg.local_zone, "created_date_berlin"))
        for corrected in (True, False)
    ])
    per_key = (
        staged.select(F.col("charged_party").alias("party_key"), F.explode(scenarios).alias("s"))
        .groupBy("s.time_basis", "s.sign_corrected", "party_key", "s.month")
        .agg(F.sum("s.gross").alias("gross"))
    )
    monthly = per_key.groupBy(
        "time_basis", "sign_corrected", finance.party_name(F.col("party_key")).alias("party_name"), "month",
    ).agg(M.round_money(F.sum("gross")).alias("gross"))
    fin = monthly.select("time_basis", "sign_corrected", F.lower("party_name").alias("party"), "month", "gross")
    scenario_keys = F.array(*[
        F.struct(F.lit(z).alias("time_basis"), F.lit(c).alias("sign_corrected"))
        for z in ("UTC", cfg.local_zone) for c in (True, False)
    ])
    acc = close.select(
        F.explode(scenario_keys).alias("k"), normalize_lower(F.col("party")).alias("party"),
        F.col("month"), F.col("premium").cast(MONEY).alias("accounting"),
    ).select("k.time_basis", "k.sign_corrected", "party", "month", "accounting")
    f, a = fin.alias("f"), acc.alias("a")
    joined = f.join(
        a,
        (F.col("f.time_basis") == F.col("a.time_basis")) & (F.col("f.sign_corrected") == F.col("a.sign_corrected"))
        & (F.col("f.party") == F.col("a.party")) & (F.col("f.month") == F.col("a.month")),
        "full_outer",
    )
    gross, accounting = F.col("f.gross"), F.col("a.accounting")
    diff = M.difference(gross, accounting)
    status = finance.match_status(gross, accounting, diff, cfg.tolerance)
    rows = joined.select(
        F.coalesce(F.col("f.time_basis"), F.col("a.time_basis")).alias("time_basis"),
        F.coalesce(F.col("f.sign_corrected"), F.col("a.sign_corrected")).alias("sign_corrected"),
        status.alias("match_status"),
        F.when(gross.isNotNull() & accounting.isNotNull(), F.abs(gross - accounting)).alias("gap"),
    )
    return rows.groupBy("time_basis", "sign_corrected").agg(
        F.count_if(F.col("match_status") == finance.MATCH).cast("bigint").alias("match_count"),
        F.count_if(F.col("match_status") == finance.DIFFERENCE).cast("bigint").alias("difference_count"),
        M.money(F.coalesce(F.sum("gap"), M.zero())).alias("gross_gap"),
    )


# ---------------------------------------------------------------- charge defects

def charge_quality_profile(raw: DataFrame, staged: DataFrame) -> DataFrame:
    """One row of raw and staged charge defect counts.

    Each count is its own aggregate; the single-value results are combined as scalar
    subqueries, so nothing but numbers reaches the final row.
    """
    raw_counts = raw.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(F.col("transaction_id").isNull()).alias("null_ids"),
    )
    duplicated = (
        raw.where(F.col("transaction_id").isNotNull()).groupBy("transaction_id").count()
        .agg(F.count_if(F.col("count") > 1))
    )
    repeated = repeated_row_count(raw)
    staged_counts = staged.agg(
        F.count(F.lit(1)).alias("staged_rows"),
        F.count_if(F.col("status") == "failed").alias("failed_charges"),
        F.count_if(F.col("raw_status") == "process").alias("status_typos"),
        F.count_if(F.col("status") == "unknown").alias("unknown_status"),
        F.count_if((F.col("status") == "processed") & (F.col("premium_amount") < 0)).alias("flipped_signs"),
        F.count_if((F.col("status") == "refunded") & (F.col("premium_amount") < 0)).alias("negative_refunds"),
    )
    staged_names = ("staged_rows", "failed_charges", "status_typos", "unknown_status", "flipped_signs",
                    "negative_refunds")
    staged_row = staged_counts.select(F.struct(*staged_names)).scalar()
    return raw_counts.select(
        F.col("raw_rows").cast("bigint"),
        F.col("null_ids").cast("bigint"),
        duplicated.scalar().cast("bigint").alias("duplicated_ids"),
        F.coalesce(repeated.scalar(), F.lit(0)).cast("bigint").alias("repeated_rows"),
        *[staged_row.getField(c).cast("bigint").alias(c) for c in staged_names],
    )


def repeated_row_count(df: DataFrame) -> DataFrame:
    """One value: rows beyond the first copy of rows identical in every column.

    Exact, in two steps. First only a 64-bit hash per row is shuffled, to find hash
    values held by more than one row; then only the rows holding such a hash are
    grouped on all their columns (a hash shared by different rows just costs a little
    extra grouping). So wide text columns are shuffled only for actual candidates.
    """
    row_hash = F.xxhash64(*[F.col(c) for c in df.columns]).alias("__row_hash")
    hashed = df.select("*", row_hash)
    shared = hashed.groupBy("__row_hash").count().where(F.col("count") > 1).select("__row_hash")
    candidates = hashed.join(shared, "__row_hash", "left_semi").drop("__row_hash")
    return candidates.groupBy(*df.columns).count().agg(F.sum(F.col("count") - 1))


VERSION_COLUMNS = ("created_at", "charged_party", "premium_amount", "premium_currency", "status")


def duplicate_charge_ids(raw: DataFrame) -> DataFrame:
    """Raw IDs delivered on more than one row, with versions and time range.

    Versions are counted by grouping on (ID, version columns) first, so NULLs compare
    equal and a heavily repeated ID is reduced map-side before the second grouping.
    """
    keyed = raw.where(F.col("transaction_id").isNotNull())
    versions = keyed.groupBy("transaction_id", *VERSION_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    return versions.groupBy("transaction_id").agg(
        F.sum("n").cast("bigint").alias("row_count"),
        F.count(F.lit(1)).cast("bigint").alias("versions"),
        F.min("created_at").alias("first_created_at"),
        F.max("created_at").alias("last_created_at"),
    ).where(F.col("row_count") > 1)


def berlin_month_shift(staged: DataFrame) -> DataFrame:
    """Staged charges whose Berlin month differs from their UTC month."""
    utc_month = D.year_month(F.col("created_date_utc"))
    berlin_month = D.year_month(F.col("created_date_berlin"))
    return staged.where(utc_month != berlin_month).select(
        "transaction_id", "created_at", utc_month.alias("utc_month"), berlin_month.alias("berlin_month"),
        "charged_party", "status",
        M.gross_premium(F.col("premium_amount"), F.col("status")).alias("gross_premium_amount"),
    )


MICROS_PER_DAY = 86_400_000_000


def late_arriving_charges(raw: DataFrame) -> DataFrame:
    """Raw rows loaded in a later UTC month than they were made, per partner and month."""
    created, ingested = F.col("created_at"), F.col("ingested_at")
    late = raw.where(
        F.col("transaction_id").isNotNull() & created.isNotNull()
        & (F.trunc(D.utc_date(ingested), "month") > F.trunc(D.utc_date(created), "month"))
    )
    processed = normalize_lower(F.col("status")).isin("process", "processed")
    delay_days = F.floor((F.unix_micros(ingested) - F.unix_micros(created)) / F.lit(MICROS_PER_DAY))
    return late.groupBy(
        normalize_lower(F.col("charged_party")).alias("party_key"), D.year_month(D.utc_date(created)).alias("month"),
    ).agg(
        F.count(F.lit(1)).cast("bigint").alias("late_rows"),
        M.money(F.coalesce(F.sum(F.when(processed, F.abs(F.col("premium_amount"))).otherwise(M.zero())), M.zero()))
        .alias("late_gross"),
        F.max(delay_days).cast("bigint").alias("max_delay_days"),
    )


def status_value_counts(staged: DataFrame) -> DataFrame:
    """Staged rows per cleaned raw status and the reporting status it maps to."""
    return staged.groupBy("raw_status", "status").agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))


# ---------------------------------------------------------------- contracts

def portfolio_snapshot(staged: DataFrame) -> DataFrame:
    """One row: contracts, active, churned, churn rate and premium figures."""
    active = F.col("is_active")
    agg = staged.agg(
        F.count(F.lit(1)).alias("contracts"),
        F.count_if(active).alias("active"),
        F.count_if(~active).alias("churned"),
        F.sum("premium").alias("total_premium"),
        F.sum(F.when(active, F.col("premium"))).alias("active_premium"),
        F.min("premium").alias("min_premium"),
        F.max("premium").alias("max_premium"),
    )
    return agg.select(
        F.col("contracts").cast("bigint"), F.col("active").cast("bigint"), F.col("churned").cast("bigint"),
        _rate(F.col("churned"), F.col("contracts")).alias("churn_rate"),
        M.money(F.col("total_premium")).alias("total_premium"),
        M.money(F.col("active_premium")).alias("active_premium"),
        M.round_money(F.col("total_premium") / F.col("contracts")).alias("avg_premium"),
        M.money(F.col("min_premium")).alias("min_premium"),
        M.money(F.col("max_premium")).alias("max_premium"),
    )


def churn_by_product(staged: DataFrame) -> DataFrame:
    """Contracts, premium, churned contracts and churn rate per product group."""
    agg = staged.groupBy("product_group").agg(
        F.count(F.lit(1)).cast("bigint").alias("contracts"),
        F.sum("premium").alias("monthly_premium"),
        F.count_if(~F.col("is_active")).cast("bigint").alias("churned"),
    )
    return agg.select(
        "product_group", "contracts", M.money(F.col("monthly_premium")).alias("monthly_premium"), "churned",
        _rate(F.col("churned"), F.col("contracts")).alias("churn_rate"),
    ).orderBy(F.col("monthly_premium").desc_nulls_last(), F.col("product_group").asc_nulls_first())


def acquisition_cohort_churn(staged: DataFrame) -> DataFrame:
    """Contracts, churned, churn rate and premium per start-month cohort."""
    agg = staged.groupBy(F.trunc(D.utc_date(F.col("started_at")), "month").alias("cohort_month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("contracts"),
        F.count_if(~F.col("is_active")).cast("bigint").alias("churned"),
        F.sum("premium").alias("monthly_premium"),
    )
    return agg.select(
        "cohort_month", "contracts", "churned", _rate(F.col("churned"), F.col("contracts")).alias("churn_rate"),
        M.money(F.col("monthly_premium")).alias("monthly_premium"),
    )


# English month abbreviations a mangled ID starts with, as in 'Sep-03'.
MONTH_ABBREVIATIONS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")
MANGLED_ID_PATTERN = "^(" + "|".join(MONTH_ABBREVIATIONS) + ")-[0-9]+$"


def contract_anomalies(staged: DataFrame, min_premium: str = "1.00") -> DataFrame:
    """Staged contracts with a date-mangled ID, a start before acquisition or a tiny premium."""
    mangled = F.coalesce(F.col("user_id").rlike(MANGLED_ID_PATTERN), F.lit(False))
    early = F.coalesce(F.col("started_at") < F.col("acquisition_date"), F.lit(False))
    low = F.coalesce(F.col("premium") < F.lit(min_premium).cast(MONEY), F.lit(False))
    return staged.select(
        "user_id", "product_group", "premium", "acquisition_date", "started_at",
        mangled.alias("mangled_id"), early.alias("start_before_acquisition"), low.alias("low_premium"),
    ).where(F.col("mangled_id") | F.col("start_before_acquisition") | F.col("low_premium"))


def contract_days_outside_calendar(fact: DataFrame) -> DataFrame:
    """Contract-days without a calendar key, per product group and year."""
    return fact.where(F.col("date_key").isNull()).groupBy(
        "product_group_key", F.year("calendar_date").cast("bigint").alias("year"),
    ).agg(
        F.count(F.lit(1)).cast("bigint").alias("days"),
        M.money(F.sum("daily_premium")).alias("daily_premium"),
    )


def overlapping_contracts(staged: DataFrame, cfg: ReportingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Pairs of a customer's contracts in one product group that share a covered day.

    Identical interval rows are first counted, so repeated export rows become one value
    with a multiplicity. Candidate pairs come from an equi-join on (customer, group,
    month) over month pieces, which only pairs intervals that touch a common month; a
    pair is kept at its first common month and checked for a shared day. Each value pair
    is then emitted once per underlying row pair, and each repeated value pairs with
    itself n*(n-1)/2 times.
    """
    values = (
        staged.where(F.col("user_id").isNotNull() & F.col("product_group").isNotNull())
        .select(
            "user_id", "product_group", "started_at",
            D.utc_date(F.col("started_at")).alias("s"),
            F.greatest(D.utc_date(F.col("started_at")),
                       F.coalesce(D.utc_date(F.col("churned_at")), F.lit(cfg.as_of))).alias("e"),
        )
        .groupBy("user_id", "product_group", "started_at", "s", "e")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    pieces = month_pieces(values, "s", "e", "m", "month")
    a, b = pieces.alias("a"), pieces.alias("b")
    order_a = F.struct(F.col("a.started_at"), F.col("a.s"), F.col("a.e"))
    order_b = F.struct(F.col("b.started_at"), F.col("b.s"), F.col("b.e"))
    first_common = F.greatest(F.trunc(F.col("a.s"), "month"), F.trunc(F.col("b.s"), "month"))
    pairs = a.join(
        b,
        (F.col("a.user_id") == F.col("b.user_id")) & (F.col("a.product_group") == F.col("b.product_group"))
        & (F.col("a.m") == F.col("b.m")),
        "inner",
    ).where(
        (order_a < order_b) & (F.col("a.m") == first_common)
        & (F.col("a.s") <= F.col("b.e")) & (F.col("b.s") <= F.col("a.e"))
    ).select(
        F.col("a.user_id").alias("user_id"), F.col("a.product_group").alias("product_group"),
        F.col("a.started_at").alias("start_a"), F.col("b.started_at").alias("start_b"),
        (F.datediff(F.least("a.e", "b.e"), F.greatest("a.s", "b.s")) + 1).cast("bigint").alias("overlap_days"),
        F.col("a.n").alias("rows_a"), F.col("b.n").alias("rows_b"),
    )
    self_pairs = values.where(F.col("n") > 1).select(
        "user_id", "product_group", F.col("started_at").alias("start_a"), F.col("started_at").alias("start_b"),
        (F.datediff("e", "s") + 1).cast("bigint").alias("overlap_days"),
        (F.col("n") - 1).alias("rows_a"), F.lit(None).cast("bigint").alias("rows_b"),
    )
    both = pairs.unionByName(self_pairs)
    # One row after the other, so that no array is longer than the repeats of a contract. The k-th repeat of
    # a value pairs with the k before it.
    one = F.lit(1).cast("bigint")
    each = both.withColumn("row_a", F.explode(F.sequence(one, "rows_a")))
    return each.withColumn("row_b", F.explode(F.sequence(one, F.coalesce("rows_b", "row_a")))).select(
        "user_id", "product_group", "start_a", "start_b", "overlap_days")


def reconciliation_by_month(recon: DataFrame) -> DataFrame:
    """Per close month: outcome counts and the absolute gross gap against accounting.

    Shows which monthly closes disagree most with finance, and whether a month's gaps
    come from differing figures or from figures missing on one side.
    """
    both = F.col("finance_gross_premium").isNotNull() & F.col("accounting_premium").isNotNull()
    gap = F.when(both, F.abs(F.col("finance_gross_premium") - F.col("accounting_premium")))
    agg = recon.groupBy("month").agg(
        F.count_if(F.col("match_status") == finance.MATCH).cast("bigint").alias("match_count"),
        F.count_if(F.col("match_status") == finance.DIFFERENCE).cast("bigint").alias("difference_count"),
        F.count_if(F.col("match_status") == finance.ACCOUNTING_MISSING).cast("bigint").alias("accounting_missing_count"),
        F.count_if(F.col("match_status") == finance.FINANCE_MISSING).cast("bigint").alias("finance_missing_count"),
        F.sum(gap).alias("gross_gap"),
        F.sum(F.when(both, F.col("finance_gross_premium"))).alias("gross_base"),
    )
    return agg.select(
        "month", "match_count", "difference_count", "accounting_missing_count", "finance_missing_count",
        M.money(F.coalesce(F.col("gross_gap"), M.zero())).alias("gross_gap"),
        _rate(F.col("gross_gap"), F.col("gross_base")).alias("gross_gap_share"),
    )


def inforce_contracts_month_end(months: DataFrame, cfg: ReportingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Contracts in force on each month's last day up to ``as_of``, per product category.

    ``months`` has one row per contract and month. Month ends after ``as_of`` are left out: active
    contracts are only followed up to ``as_of``, so later month ends would count only contracts with
    a future churn date.
    """
    day = F.last_day("calendar_date")
    month_ends = months.where(F.col("covers_month_end") & (day <= F.lit(cfg.as_of)))
    key = F.col("product_group_key")
    return month_ends.groupBy(
        day.alias("month_end"),
        F.when(key.isNotNull(), classify.product_category(key)).alias("product_category"),
    ).agg(
        F.count(F.lit(1)).cast("bigint").alias("contracts"),
        F.countDistinct("user_id").cast("bigint").alias("customers"),
        M.money(F.sum("monthly_premium")).alias("monthly_premium_in_force"),
    )
