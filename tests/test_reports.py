"""Reports against their reference SQL, plus their stated laws."""

import pytest
from pyspark.sql import functions as F

from premia import jobs
from tests.support import assert_matches_reference, duck

REPORTS = [
    "party_summary", "refund_rate_by_party", "refund_rate_by_party_month", "party_monthly_trend",
    "reconciliation_summary", "reconciliation_exceptions", "reconciliation_sensitivity",
    "charge_quality_profile", "duplicate_charge_ids", "berlin_month_shift", "late_arriving_charges",
    "status_value_counts", "portfolio_snapshot", "churn_by_product", "acquisition_cohort_churn",
    "contract_anomalies", "contract_days_outside_calendar", "overlapping_contracts",
    "reconciliation_by_month", "inforce_contracts_month_end",
]
ORDERED = {
    "reconciliation_exceptions": ["party_name", "month"],
    "churn_by_product": ["product_group"],
}


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", REPORTS)
def test_matches_reference_sql(spark, sf001, con, name):
    df = getattr(jobs, name)(spark, sf001)
    assert_matches_reference(df, con, name, ordered=name in ORDERED, order_columns=ORDERED.get(name))


@pytest.mark.parametrize("name", REPORTS)
def test_runs_on_odd_rows(spark, odd, name):
    """Nulls, repeated rows and repeated keys do not break any report."""
    getattr(jobs, name)(spark, odd).collect()


def test_party_summary_laws(spark, sf0001):
    df = jobs.party_summary(spark, sf0001)
    total = df.where("is_total").first()
    parts = df.where("NOT is_total").agg(F.sum("refund_count"), F.sum("share_of_gross")).first()
    assert total.share_of_gross == 1.0
    assert parts[0] == total.refund_count
    assert abs(parts[1] - 1.0) < 1e-9


def test_sensitivity_reproduces_reconciliation(spark, sf0001):
    sens = jobs.reconciliation_sensitivity(spark, sf0001).where("time_basis = 'UTC' AND sign_corrected").first()
    summary = jobs.reconciliation_summary(spark, sf0001).first()
    assert (sens.match_count, sens.difference_count, sens.gross_gap) == (
        summary.match_count, summary.difference_count, summary.gross_gap)


def test_refund_months_add_up_to_partner_totals(spark, sf0001):
    months = jobs.refund_rate_by_party_month(spark, sf0001).groupBy("party").agg(F.sum("refund_amount").alias("m"))
    parties = jobs.refund_rate_by_party(spark, sf0001)
    joined = parties.join(months, parties.party_key.eqNullSafe(months.party))
    assert joined.where(F.col("m") != F.col("refund_amount")).count() == 0
