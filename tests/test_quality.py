"""Quality checks: against their reference SQL, and each seen to pass and to fail."""

import pytest
from pyspark.sql import functions as F

from premia import jobs
from premia.plans import customers, finance, quality
from tests.support import assert_matches_reference, duck
from tests.test_finance import HAND_ROWS, charges


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.fixture(scope="module")
def tables(spark, sf001):
    return jobs.reporting_tables(spark, sf001)


@pytest.mark.parametrize("name", [
    "check_daily_grain", "check_gross_non_negative", "check_net_within_gross",
    "check_monthly_grain", "check_negative_processed", "check_single_currency",
])
def test_table_tests_match_reference_sql(spark, sf001, con, name):
    assert_matches_reference(getattr(jobs, name)(spark, sf001), con, name)


def test_report_has_every_declaration(tables):
    report = quality.quality_report(tables).collect()
    assert len(report) == 44
    assert len({r.check_name for r in report}) == 44
    statuses = {r.check_name: r.status for r in report}
    assert statuses["negative_processed"] in ("pass", "warn")


def test_checks_pass_on_clean_and_fail_on_dirty_rows(spark):
    clean = charges(spark, [r for r in HAND_ROWS if r[0] not in ("t2", "t6", "t7")])
    dirty = charges(spark, HAND_ROWS)

    def fact_of(raw):
        return finance.transaction_fact(finance.premium_ledger(finance.stage_charges(raw)))

    assert quality.check_net_within_gross(fact_of(clean)).count() == 0
    assert [r.transaction_id for r in quality.check_net_within_gross(fact_of(dirty)).collect()] == ["t6"]
    assert quality.check_negative_processed(finance.stage_charges(clean)).count() == 0
    assert [r.transaction_id for r in quality.check_negative_processed(finance.stage_charges(dirty)).collect()] == ["t2"]
    assert quality.check_single_currency(fact_of(clean)).count() == 0
    assert quality.check_single_currency(fact_of(dirty)).first().currency_count == 2
    assert quality.check_gross_non_negative(fact_of(dirty)).count() == 0
    broken = fact_of(dirty).withColumn("gross_premium_amount", F.lit(-1).cast("decimal(38,9)"))
    assert quality.check_gross_non_negative(broken).count() == fact_of(dirty).count()
    monthly = finance.monthly_premiums(fact_of(dirty), sort=False)
    assert quality.check_monthly_grain(monthly).count() == 0
    assert quality.check_monthly_grain(monthly.unionByName(monthly.limit(1))).count() == 1


def test_unique_and_relationship_checks_find_injected_defects(spark, tables):
    parties = tables["party_dimension"]
    missing_one = parties.where(F.col("party_key") != parties.where(F.col("party_key").isNotNull()).first().party_key)
    broken = dict(tables, party_dimension=missing_one.unionByName(missing_one.limit(1)))
    rel = quality.check_relationships(broken).where(F.col("column_name") == "party_key").collect()
    assert len(rel) == 1 and rel[0].row_count > 0
    uniq = quality.check_unique(broken).where(F.col("model") == "party_dimension").collect()
    assert {r.column_name for r in uniq} == {"party_id", "party_key"}
    assert all(r.row_count == 2 for r in uniq)


def test_daily_grain_reports_repeated_contracts(spark):
    from tests.test_customers import AS_OF, contract_rows
    row = ("u", "dog", "10.00", "2024-01-01 00:00:00", "2024-01-30 00:00:00", "2024-02-01 00:00:00")
    once = customers.customer_daily_fact(customers.stage_contracts(contract_rows(spark, [row]), AS_OF), AS_OF)
    twice = customers.customer_daily_fact(customers.stage_contracts(contract_rows(spark, [row, row]), AS_OF), AS_OF)
    assert quality.check_daily_grain(once).count() == 0
    grain = quality.check_daily_grain(twice).collect()
    assert len(grain) == 3 and all(r.row_count == 2 for r in grain)
